"""Alerts for in-transit shipments that stop reporting tracking events."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    current_timestamp,
    explode,
    lead,
    struct,
    timestamp_micros,
)

from orderloom.functions.times import (
    timestamp_literal,
    to_microseconds,
    add_duration,
    time_bucket_index,
)
from orderloom.operators.joins import build_key_filter
from orderloom.rules import IN_TRANSIT_STATUSES
from orderloom.session import checkpointed
from orderloom.sources.inputs import Inputs
from orderloom.sources.schemas import LONG, STRING, TIMESTAMP, record
from orderloom.sources.tables import KeyedTable
from orderloom.streaming.runner import Stream
from orderloom.streaming.state import is_input_row, week_partition, with_running_totals

_LAST_EVENT_SCHEMA = record(
    event_timestamp=TIMESTAMP, id=STRING, company_id=STRING, event_status=STRING
)
_TIME_BUCKET_KEY = ["order_id", "span"]
_TIME_BUCKET_SCHEMA = record(
    order_id=STRING,
    span=TIMESTAMP,
    first_at=TIMESTAMP,
    last=_LAST_EVENT_SCHEMA,
    resumed_at=TIMESTAMP,
    week=LONG,
)


class SilentShipmentStream(Stream):
    """Detects gaps longer than the ``patience`` timeout after an order's in-transit events.

    Events are grouped into time buckets (``span``) of length ``patience``. A longer gap can only
    run from one bucket's last event to a later bucket's first, so only those two are stored per
    bucket, regardless of its event count. Each micro-batch recomputes the gaps of the affected
    orders, which lets a late event retract an alert. The streaming state tracks each order's week
    partitions, so all other partitions are pruned.

    A gap is stored as soon as it starts and is reported as an alert once its deadline passes, so
    no timer is needed for an order that never reports again.
    """

    def __init__(
        self, inputs: Inputs, folder: str, patience: timedelta = timedelta(hours=48)
    ):
        super().__init__(inputs, folder)
        self._spans = KeyedTable(
            inputs.spark,
            f"{folder}/spans",
            _TIME_BUCKET_SCHEMA,
            _TIME_BUCKET_KEY,
            partition_by=["week"],
        )
        self._patience = patience

    def read(self, as_of: datetime | None = None) -> DataFrame:
        """Return the alerts whose deadline has passed by ``as_of`` (default: the current time)."""
        now = current_timestamp() if as_of is None else timestamp_literal(as_of)
        return (
            self._spans.read()
            .select(
                "order_id",
                col("last.event_timestamp").alias("silent_since"),
                "last.company_id",
                "last.event_status",
                add_duration("last.event_timestamp", self._patience).alias("deadline"),
                "resumed_at",
            )
            .filter(
                col("event_status").isin(*IN_TRANSIT_STATUSES)
                & (col("deadline") <= now)
            )
            .filter("resumed_at IS NULL OR resumed_at > deadline")
        )

    def _changes(self) -> DataFrame:
        bucket_start_us = time_bucket_index(
            "event_timestamp", self._patience
        ) * to_microseconds(self._patience)
        events_df = self._inputs.stream("shipment_tracking").select(
            "order_id",
            timestamp_micros(bucket_start_us).alias("span"),
            col("event_timestamp").alias("first_at"),
            struct(_LAST_EVENT_SCHEMA.names).alias("last"),
        )
        return with_running_totals(
            events_df, ["order_id"], collect_set(week_partition("span")).alias("weeks")
        )

    def _apply(self, micro_batch_df: DataFrame, label: str) -> None:
        bucket_aggs = F.min("first_at").alias("first_at"), F.max("last").alias("last")
        aggregated_df = checkpointed(
            micro_batch_df.groupBy(*_TIME_BUCKET_KEY, "weeks", "total_rows").agg(
                *bucket_aggs
            )
        )
        partitions_df = aggregated_df.select("order_id", explode("weeks").alias("week"))
        existing_df = self._spans.read_partitions_of(
            partitions_df, build_key_filter(partitions_df, ["order_id"])
        )
        resumed_at = lead("first_at").over(
            Window.partitionBy("order_id").orderBy("span")
        )
        buckets_df = (
            aggregated_df.filter(is_input_row())
            .unionByName(existing_df, allowMissingColumns=True)
            .groupBy(_TIME_BUCKET_KEY)
            .agg(*bucket_aggs)
            .withColumns({"resumed_at": resumed_at, "week": week_partition("span")})
        )
        self._spans.append(buckets_df, label)
