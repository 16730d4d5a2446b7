"""Backfill a feed by replaying all of its scheduled runs over the logs in a single pass.

Each version is assigned to the one or two runs whose lookback window contains it, and the run
timestamp is added to the keys of the regular transformations. The output is partitioned by
``run_date``, and backfilling a date range overwrites only the partitions in that range.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode

from orderloom import rules
from orderloom.functions.statuses import BUILT_IN_STATUSES, StatusMapping
from orderloom.functions.times import add_duration, utc_date, sliding_window_ends
from orderloom.operators import order_documents, order_lines, versions
from orderloom.operators.canonical_events import (
    canonical_events,
    validate_events,
    with_iso_time,
)
from orderloom.operators.tracking_events import get_current_events
from orderloom.session import checkpointed
from orderloom.sources.inputs import Inputs
from orderloom.sources.published import PublishedTable

_RUN_KEY = ["run_at"]


@dataclass(frozen=True)
class DateRange:
    """The UTC dates from ``first`` to ``last``, inclusive."""

    first: date
    last: date

    def hold(self, day: Column) -> Column:
        """Return a boolean column that is true when ``day`` is within the range."""
        return day.between(self.first.isoformat(), self.last.isoformat())


def backfill_orders(
    inputs: Inputs,
    path: str,
    *,
    walm_tenant: str | None,
    days: DateRange | None = None,
    lookback: timedelta = rules.ORDER_LOOKBACK,
    interval: timedelta = rules.ORDER_INTERVAL,
    marketplaces: Sequence[str] | None = None,
    adapters: Mapping[str, order_lines.LineAdapter] | None = None,
    quarantine: str | None = None,
) -> PublishedTable:
    """Write the documents that each order run in ``days`` (default: all dates) would have sent.

    If a ``quarantine`` path is given, the orders those runs would have rejected are written there.
    """
    selected_marketplaces = order_lines.select_order_marketplaces(
        marketplaces, adapters
    )
    schedule = _BackfillSchedule(lookback, interval, days)
    latest_snapshots = recent_walm_orders = None
    if snapshot_marketplaces := order_lines.get_snapshot_marketplaces(
        selected_marketplaces
    ):
        snapshots = schedule.seen(
            inputs.read("orders_enriched"), "processed_at", versions.processed_between
        )
        latest_snapshots = versions.get_latest_snapshots(
            snapshots, marketplaces=snapshot_marketplaces, per=_RUN_KEY
        )
    if "walm" in selected_marketplaces:
        walm_orders = schedule.seen(
            inputs.read("walm_raw_orders"), "created_at", versions.walm_created_between
        )
        recent_walm_orders = versions.get_latest_walm_orders(
            walm_orders, per=_RUN_KEY
        ).filter(versions.is_ordered_at_or_after(add_duration("run_at", -lookback)))

    items = order_lines.extract_items(
        latest_snapshots,
        recent_walm_orders,
        selected_marketplaces,
        walm_tenant=walm_tenant,
        adapters=adapters,
        keep=_RUN_KEY,
    )
    # Duplicate lines don't affect the documents, only the line counts in the quarantine table.
    lines = (order_lines.order_lines if quarantine else order_lines.lines_with_repeats)(
        items, _RUN_KEY
    )
    orders = order_documents.assemble_orders(
        lines, per=_RUN_KEY, marketplace_order=selected_marketplaces
    )
    if quarantine:
        orders = checkpointed(orders)
        _publish(order_documents.rejected_orders(orders, _RUN_KEY), quarantine, days)
    return _publish(order_documents.documents(orders, _RUN_KEY), path, days)


def backfill_tracking(
    inputs: Inputs,
    path: str,
    *,
    days: DateRange | None = None,
    lookback: timedelta = rules.TRACKING_LOOKBACK,
    interval: timedelta = rules.TRACKING_INTERVAL,
    statuses: StatusMapping = BUILT_IN_STATUSES,
    with_aliases: bool = False,
    ladders: Mapping[str, rules.StatusPriority] | None = None,
) -> PublishedTable:
    """Write the events that each tracking run in ``days`` (default: all dates) would have sent.

    ``is_repeat`` flags events that the previous run also sent.
    """
    statuses.check()
    snapshots = _BackfillSchedule(lookback, interval, days).seen(
        inputs.read("orders_enriched"), "processed_at", versions.processed_between
    )
    raw_events = get_current_events(snapshots, ladders=ladders, per=_RUN_KEY)
    validated_events = validate_events(raw_events, inputs.read("tenants"))
    # If the latest snapshot predates the previous run, it was also the latest in that run.
    is_repeat = col("event_timestamp") < add_duration("run_at", -interval)
    aliases = inputs.read("status_aliases") if with_aliases else None
    events = canonical_events(validated_events, statuses, aliases, _RUN_KEY).withColumn(
        "is_repeat", is_repeat
    )
    return _publish(with_iso_time(events), path, days)


def _publish(df: DataFrame, path: str, days: DateRange | None) -> PublishedTable:
    output_df = df.withColumn("run_date", utc_date("run_at"))
    table = PublishedTable(df.sparkSession, path, output_df.schema, "run_date")
    table.replace(
        output_df, lambda day: days is None or str(days.first) <= day <= str(days.last)
    )
    return table


@dataclass(frozen=True)
class _BackfillSchedule:
    lookback: timedelta
    interval: timedelta
    days: DateRange | None

    def seen(
        self,
        df: DataFrame,
        timestamp_col: str,
        filter_between: Callable[[DataFrame, datetime, datetime], DataFrame],
    ) -> DataFrame:
        """Explode each row into one per run whose lookback contains it, adding ``run_at``."""
        run_at = explode(
            sliding_window_ends(timestamp_col, self.lookback, self.interval)
        )
        if self.days is None:
            return df.withColumn("run_at", run_at)
        start = datetime.combine(self.days.first, time()) - self.lookback
        end = datetime.combine(self.days.last + timedelta(days=1), time())
        exploded_df = filter_between(df, start, end).withColumn("run_at", run_at)
        return exploded_df.filter(self.days.hold(utc_date("run_at")))
