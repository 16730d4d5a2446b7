"""Helpers for building wide projections."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, max_by, struct, when


def alias_columns(columns: Mapping[str, Column | str]) -> list[Column]:
    """Alias each column, given as a ``Column`` or a name, to its key in ``columns``."""
    return [
        (col(column) if isinstance(column, str) else column).alias(name)
        for name, column in columns.items()
    ]


def compute_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, such as parsed JSON, so that each is evaluated once per row.

    With a plain projection, Catalyst would push down later filters and inline the expression at
    every reference to the column. Filters on a generator's output are not pushed down.
    """
    return df.select("*", inline(array(struct(*alias_columns(columns)))))


def first_matching_case(cases: Mapping[str, Column]) -> Column:
    """Return the key of the first true condition, or null if none is true."""
    (label, condition), *remaining_cases = cases.items()
    case_expr = when(condition, label)
    for label, condition in remaining_cases:
        case_expr = case_expr.when(condition, label)
    return case_expr


def last_non_null(value: Column, order_by: Column) -> Column:
    """Return an aggregate expression for the last non-null ``value``, ordered by ``order_by``."""
    return max_by(value, when(value.isNotNull(), order_by))
