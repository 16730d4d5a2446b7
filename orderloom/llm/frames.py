"""Helpers for building row keys and joining results back to the input rows.

Operators work on narrow DataFrames that identify each input row by its ``key``. The caller's
columns are packed into the ``row`` struct so that they can't collide with intermediate columns.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, lit, struct, transform, xxhash64

from orderloom.operators.columns import alias_columns
from orderloom.operators.joins import lookup

MAX_BROADCAST_ROWS = 100_000


def quoted_col(name: str) -> Column:
    """Return a column by its literal name, which may contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def fingerprint(*cols: Column) -> Column:
    """Return a 128-bit hash of the columns, wide enough to use as a key at any table size."""
    hash_inputs = _with_null_flags(cols)
    return struct(
        xxhash64(*hash_inputs).alias("high"),
        xxhash64(lit(1), *hash_inputs).alias("low"),
    )


def row_key(row_id: Column, *content_cols: Column) -> Column:
    """Return a struct that identifies a row and sorts by id (nulls last), then content hash."""
    return struct(
        row_id.isNull().alias("anonymous"),
        row_id.alias("id"),
        xxhash64(*_with_null_flags(content_cols)).alias("content"),
    )


def pack_row(
    df: DataFrame, placeholder_col: str | None = None, **extra_cols: Column
) -> DataFrame:
    """Pack all columns into the ``row`` struct and add ``extra_cols`` as top-level columns.

    ``placeholder_col`` names a column that will be replaced or dropped later. Its values are
    discarded and only its position is preserved.
    """
    fields = {
        name: lit(0) if name == placeholder_col else quoted_col(name)
        for name in df.columns
    }
    return df.select(
        struct(*alias_columns(fields)).alias("row"), *alias_columns(extra_cols)
    )


def unpack_row(df: DataFrame, extra_cols: Mapping[str, Column | str]) -> DataFrame:
    """Undo :func:`pack_row` and add ``extra_cols``, replacing packed columns of the same name."""
    columns = {
        name.lower(): F.col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
    }
    columns.update(zip(map(str.lower, extra_cols), alias_columns(extra_cols)))
    return df.select(*columns.values())


def join_summary(df: DataFrame, summary: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left-join a checkpointed table of per-source or per-stratum aggregates.

    Uses a broadcast join if it has at most ``MAX_BROADCAST_ROWS`` rows, else a shuffle join.
    """
    if summary.count() <= MAX_BROADCAST_ROWS:
        return df.join(broadcast(summary), list(on), "left")
    return lookup(df, summary, on)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, even if ``body`` uses it for every element of an array."""
    return transform(array(value), lambda bound: body(bound))[0]


def _with_null_flags(cols: Sequence[Column]) -> list[Column]:
    """Add null flags. Spark's hashes skip nulls, so (null, 'a') would collide with ('a', null)."""
    return [part for col in cols for part in (col.isNull(), col)]
