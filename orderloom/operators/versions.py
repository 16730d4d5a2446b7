"""Deduplicate the two snapshot logs to each order's latest version, and derive status periods."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, timestamp_micros, unix_millis, when

from orderloom.functions.text import is_blank
from orderloom.functions.times import (
    from_epoch_millis,
    to_utc,
    timestamp_literal,
    utc_date,
)
from orderloom.operators.marketplaces import is_from_marketplaces
from orderloom.operators.sequences import collapse_runs
from orderloom.sources.schemas import WALM_ORDER

PAYLOAD_COLUMNS = ("items", "shipping_info", "buyer_info", "custom_fields")

# The version that sorts highest is kept, with nulls sorting lowest. Every column is a tie-breaker,
# so timestamp ties resolve deterministically regardless of input row order.
SNAPSHOT_PRECEDENCE = (
    "processed_at",
    "marketplace",
    "company_id",
    "order_id",
    "order_status",
    "enrichment_status",
    "order_created_at",
    *PAYLOAD_COLUMNS,
)
WALM_PRECEDENCE = (
    "created_at",
    "customerOrderId",
    "orderDate",
    "shippingInfo",
    "orderLines",
)


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Return the keys and ``precedence`` columns of the highest-sorting row for each key.

    Spark partially aggregates on the map side, so a hot key, such as a repeatedly reprocessed
    order, shuffles only one row per task.
    """
    latest = df.groupBy(*keys).agg(F.max(struct(*precedence)).alias("greatest"))
    return latest.select(*keys, "greatest.*")


def get_latest_snapshots(
    snapshots: DataFrame,
    *,
    since: datetime | None = None,
    marketplaces: Collection[str] | None = None,
    columns: Collection[str] = SNAPSHOT_PRECEDENCE,
    per: Sequence[str] = (),
) -> DataFrame:
    """Return the latest snapshot of each ``marketplace_order_id``.

    ``since`` keeps the orders whose latest snapshot was processed then or later. ``marketplaces``
    keeps those whose latest snapshot is from one of them; the others still hide older snapshots
    with their id. ``columns`` are those needed besides the id, and ``per`` adds columns to the
    key, such as marketplace and tenant where equal ids shouldn't hide each other.
    """
    keys = ["marketplace_order_id", *per]
    # Tie-breakers after the last required column can't affect the result, so they are pruned.
    last_required_index = max(
        SNAPSHOT_PRECEDENCE.index(name) for name in ("marketplace", *columns)
    )
    precedence = [
        name
        for name in SNAPSHOT_PRECEDENCE[: last_required_index + 1]
        if name not in keys
    ]
    if since is not None:
        snapshots = processed_between(snapshots, since)
    if marketplaces is None:
        latest = get_latest_rows(snapshots, keys, precedence)
    else:
        is_selected = is_from_marketplaces(marketplaces)
        pruned_snapshots = snapshots.withColumns(
            {
                name: when(is_selected, col(name))
                for name in PAYLOAD_COLUMNS
                if name in precedence
            }
        )
        latest = get_latest_rows(pruned_snapshots, keys, precedence).filter(is_selected)
    return latest.select(
        [name for name in snapshots.columns if name in (*keys, *columns)]
    )


def processed_between(
    snapshots: DataFrame, start: datetime, end: datetime | None = None
) -> DataFrame:
    """Filter to snapshots processed at or after ``start`` and, if given, before ``end``."""
    return _filter_time_range(snapshots, "processed_at", "processed_date", start, end)


def walm_created_between(
    raw: DataFrame, start: datetime, end: datetime | None = None
) -> DataFrame:
    """Filter to walm versions created at or after ``start`` and, if given, before ``end``."""
    return _filter_time_range(raw, "created_at", "created_date", start, end)


def get_latest_walm_orders(
    raw: DataFrame, *, ordered_since: datetime | None = None, per: Sequence[str] = ()
) -> DataFrame:
    """Return the latest version of each walm purchase order.

    ``ordered_since`` keeps the orders whose latest version has an order date at or after it.
    """
    keys = ["purchaseOrderId", *per]
    if ordered_since is None:
        latest = get_latest_rows(raw, keys, WALM_PRECEDENCE)
    else:
        is_recent = is_ordered_at_or_after(timestamp_literal(ordered_since))
        latest = get_latest_rows(
            _drop_versions_before_first_match(raw, is_recent), keys, WALM_PRECEDENCE
        ).filter(is_recent)
    return latest.select(*per, *WALM_ORDER.names)


def is_ordered_at_or_after(cutoff: Column) -> Column:
    """Check whether a walm version's order date is at or after ``cutoff``."""
    order_date_millis = col("orderDate")
    # The numeric comparison enables predicate pushdown to the scan.
    return (order_date_millis >= unix_millis(cutoff)) & (
        from_epoch_millis(order_date_millis) >= cutoff
    )


def get_distinct_versions(snapshots: DataFrame) -> DataFrame:
    """Return the distinct pairs of non-null order id and non-null processing time."""
    return (
        snapshots.select("marketplace_order_id", "processed_at")
        .filter("marketplace_order_id IS NOT NULL AND processed_at IS NOT NULL")
        .distinct()
    )


def get_status_versions(snapshots: DataFrame) -> DataFrame:
    """Return each order's status at each of its processing timestamps."""
    valid_snapshots = snapshots.filter(
        ~is_blank("marketplace_order_id") & col("processed_at").isNotNull()
    )
    return get_latest_snapshots(
        valid_snapshots, columns=["order_status"], per=["processed_at"]
    )


def status_periods(versions: DataFrame) -> DataFrame:
    """Collapse :func:`get_status_versions` output into contiguous validity periods (SCD Type 2)."""
    periods = collapse_runs(
        versions, ["marketplace_order_id"], ["processed_at"], "order_status"
    )
    return periods.selectExpr(
        "marketplace_order_id",
        "processed_at AS valid_from",
        "following.processed_at AS valid_to",
        "order_status",
        "run_length AS versions",
    )


def _filter_time_range(
    df: DataFrame,
    timestamp_col: str,
    partition_col: str,
    start: datetime,
    end: datetime | None,
) -> DataFrame:
    """Filter on a timestamp and, if present, its derived date column for partition pruning."""
    is_partitioned = partition_col in df.columns
    df = df.filter(col(timestamp_col) >= timestamp_literal(start))
    if is_partitioned:
        df = df.filter(col(partition_col) >= to_utc(start).date())
    if end is not None:
        df = df.filter(col(timestamp_col) < timestamp_literal(end))
        if is_partitioned:
            df = df.filter(col(partition_col) <= to_utc(end).date())
    return df


def _drop_versions_before_first_match(raw: DataFrame, condition: Column) -> DataFrame:
    """Drop the versions created before the earliest version that matches ``condition``.

    They can neither match nor supersede a version that does, so an hourly run can skip them.
    """
    null_timestamp_count, earliest_micros = (
        raw.filter(condition)
        .selectExpr("count_if(created_at IS NULL)", "min(unix_micros(created_at))")
        .first()
    )
    if null_timestamp_count:
        return raw
    start = timestamp_micros(lit(earliest_micros).cast("bigint"))
    if "created_date" in raw.columns:
        raw = raw.filter(col("created_date") >= utc_date(start))
    return raw.filter(col("created_at") >= start)
