"""Marketplace name helpers. Names are uppercase in the snapshot log and lowercase elsewhere."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from orderloom.functions.text import map_literal_values
from orderloom.rules import TRACKING_MARKETPLACES

_log = logging.getLogger(__name__)


def select_marketplaces(
    requested: Sequence[str] | None, known: Sequence[str]
) -> tuple[str, ...]:
    """Return the ``requested`` marketplaces found in ``known``, in request order; None selects all.

    Unknown names are skipped with a warning, so that one typo doesn't stop a feed. Raises
    ``ValueError`` if no marketplace remains.
    """
    names = list(dict.fromkeys(known if requested is None else requested))
    if unknown := [name for name in names if name not in known]:
        _log.warning("Skipping unknown marketplaces: %s", unknown)
    if len(unknown) == len(names):
        raise ValueError(
            f"No known marketplace among {names}; choose from {list(known)}"
        )
    return tuple(name for name in names if name in known)


def is_from_marketplaces(marketplaces: Sequence[str]) -> Column:
    """Check whether a snapshot is from one of ``marketplaces``.

    The snapshot's value must match the uppercased name exactly, including case and whitespace.
    """
    return col("marketplace").isin([name.upper() for name in marketplaces])


def switch_on_marketplace(cases: Mapping[str, Column]) -> Column:
    """Choose a value by the snapshot's marketplace; null for any other marketplace."""
    marketplace = col("marketplace")
    (name, value), *remaining_cases = cases.items()
    case_expr = when(marketplace == name.upper(), value)
    for name, value in remaining_cases:
        case_expr = case_expr.when(marketplace == name.upper(), value)
    return case_expr


@cache
def marketplace_name() -> Column:
    """Return the lowercase name of a snapshot's marketplace, if it is a built-in one."""
    return map_literal_values(
        col("marketplace"), {name.upper(): name for name in TRACKING_MARKETPLACES}
    )
