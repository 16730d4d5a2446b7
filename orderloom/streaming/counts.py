"""Streaming windowed counts of shipment events (for a dashboard) and failed delivery attempts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lit, timestamp_micros
from pyspark.sql.types import StructType

from orderloom import rules
from orderloom.functions.responses import is_accepted
from orderloom.functions.times import (
    to_microseconds,
    add_duration,
    time_bucket_index,
    sliding_window_ends,
)
from orderloom.operators.joins import build_key_filter
from orderloom.session import checkpointed
from orderloom.sources.inputs import Inputs
from orderloom.sources.schemas import BOOLEAN, DOUBLE, LONG, STRING, TIMESTAMP, record
from orderloom.sources.tables import KeyedTable
from orderloom.streaming.runner import Stream
from orderloom.streaming.state import (
    deduplicate_micro_batch,
    is_new_key,
    is_input_row,
    week_partition,
    with_running_totals,
)

_QUARTER_HOUR = timedelta(minutes=15)
_HOUR = timedelta(hours=1)

_STATUS_GROUP_SCHEMA = record(
    window_start=TIMESTAMP, company_id=STRING, event_status=STRING
)
_STATUS_COUNTS_SCHEMA = record(
    _STATUS_GROUP_SCHEMA, events=LONG, orders=LONG, late_events=LONG
)
_GROUP_ORDER_KEY = [*_STATUS_GROUP_SCHEMA.names, "order_id"]
_ATTEMPT_KEY = ["send_id", "attempt_no"]
_ATTEMPT_VALUE_COLUMNS = ["feed", "sent_at", "http_status"]
_FEED_WINDOW_SCHEMA = record(feed=STRING, window_start=TIMESTAMP)
_ERROR_RATES_SCHEMA = record(
    _FEED_WINDOW_SCHEMA, attempts=LONG, failed=LONG, error_rate=DOUBLE, alert=BOOLEAN
)


class _RunningTotalsStream(Stream):
    """Base class for counts where deduplication uses up the query's one stateful aggregation.

    Each micro-batch is aggregated separately and added to the stored totals of the affected
    groups. Only the week partitions that contain their windows are read.
    """

    def __init__(
        self,
        inputs: Inputs,
        folder: str,
        name: str,
        schema: StructType,
        keys: list[str],
    ):
        super().__init__(inputs, folder)
        self._table = KeyedTable(
            inputs.spark,
            f"{folder}/{name}",
            record(schema, week=LONG),
            keys,
            partition_by=["week"],
        )

    def read(self) -> DataFrame:
        """Return the current running totals."""
        return self._table.read().drop("week")

    def _totals(self, counts_df: DataFrame, count_cols: Sequence[str]) -> DataFrame:
        keys = self._table.keys
        sums = [F.sum(name).alias(name) for name in count_cols]
        week = week_partition("window_start").alias("week")
        batch_totals = checkpointed(counts_df.groupBy(*keys, week).agg(*sums))
        stored_totals = self._table.read_partitions_of(
            batch_totals, build_key_filter(batch_totals, keys)
        )
        return (
            batch_totals.union(stored_totals.select(batch_totals.columns))
            .groupBy(*keys, "week")
            .agg(*sums)
        )


class StatusCountsStream(_RunningTotalsStream):
    """Counts events, distinct orders and late events per 15-minute window, tenant and status.

    An event is late if it was stored more than ``late_after`` after its event time.
    """

    def __init__(
        self,
        inputs: Inputs,
        folder: str,
        late_after: timedelta = rules.TRACKING_LOOKBACK,
    ):
        super().__init__(
            inputs, folder, "counts", _STATUS_COUNTS_SCHEMA, _STATUS_GROUP_SCHEMA.names
        )
        self._late_after = late_after

    def _changes(self) -> DataFrame:
        start_micros = time_bucket_index(
            "event_timestamp", _QUARTER_HOUR
        ) * to_microseconds(_QUARTER_HOUR)
        events = self._inputs.stream("shipment_tracking").withColumns(
            {
                "window_start": timestamp_micros(start_micros),
                "is_late": col("created_at")
                > add_duration("event_timestamp", self._late_after),
            }
        )
        return with_running_totals(
            events.select(*_GROUP_ORDER_KEY, "is_late"), _GROUP_ORDER_KEY
        )

    def _apply(self, batch_df: DataFrame, label: str) -> None:
        per_order_counts = batch_df.groupBy(_GROUP_ORDER_KEY).agg(
            count_if(is_input_row()).alias("events"),
            is_new_key().cast("int").alias("orders"),
            count_if("is_late").alias("late_events"),
        )
        self._table.append(
            self._totals(per_order_counts, ["events", "orders", "late_events"]), label
        )


class ErrorAlertStream(_RunningTotalsStream):
    """Tracks each feed's error rate, retries included, over 1-hour windows sliding by 15 minutes.

    ``alert`` is set when the rate reaches the target. Attempts logged twice are deduplicated.
    """

    def __init__(self, inputs: Inputs, folder: str):
        super().__init__(
            inputs, folder, "rates", _ERROR_RATES_SCHEMA, _FEED_WINDOW_SCHEMA.names
        )

    def _changes(self) -> DataFrame:
        attempts = self._inputs.stream("delivery_attempts").select(
            *_ATTEMPT_KEY, *_ATTEMPT_VALUE_COLUMNS
        )
        return with_running_totals(attempts, _ATTEMPT_KEY)

    def _apply(self, batch_df: DataFrame, label: str) -> None:
        attempts = deduplicate_micro_batch(
            batch_df, _ATTEMPT_KEY, _ATTEMPT_VALUE_COLUMNS
        )
        window_end = explode(sliding_window_ends("sent_at", _HOUR, _QUARTER_HOUR))
        counts_df = attempts.withColumn("window_end", window_end).select(
            "feed",
            add_duration("window_end", -_HOUR).alias("window_start"),
            lit(1).alias("attempts"),
            (~is_accepted()).cast("int").alias("failed"),
        )
        error_rates = self._totals(counts_df, ["attempts", "failed"]).selectExpr(
            "*",
            "failed / attempts AS error_rate",
            f"100 * failed >= {rules.ERROR_PERCENT_TARGET} * attempts AS alert",
        )
        self._table.append(error_rates, label)
