"""Sync latency between each order version and its row in the tracking history."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, greatest, isnotnull, least

from orderloom.functions.text import is_blank
from orderloom.functions.times import seconds_between, add_duration
from orderloom.operators.joins import build_prefilter, salted_lookup
from orderloom.session import checkpointed
from orderloom.sources.inputs import Inputs
from orderloom.sources.schemas import BOOLEAN, DOUBLE, LONG, STRING, TIMESTAMP, record
from orderloom.sources.tables import KeyedTable
from orderloom.streaming.runner import Stream
from orderloom.streaming.state import week_partition

_VERSION_KEY_SCHEMA = record(marketplace_order_id=STRING, processed_at=TIMESTAMP)
_MATCH_SCHEMA = record(
    _VERSION_KEY_SCHEMA,
    stored_at=TIMESTAMP,
    latency_seconds=DOUBLE,
    is_logged=BOOLEAN,
    week=LONG,
)


class SyncLatencyStream(Stream):
    """Matches the snapshot stream with the history stream, regardless of arrival order.

    A history row matches the version with the same order and timestamp if it was created within
    ``horizon``. A stream-stream join would have to drop late rows to emit unmatched versions, and
    would fan out on duplicates. Instead, both sides are aggregated into one row per version.
    """

    def __init__(
        self, inputs: Inputs, folder: str, horizon: timedelta = timedelta(hours=24)
    ):
        super().__init__(inputs, folder)
        self._matches = KeyedTable(
            inputs.spark,
            f"{folder}/versions",
            _MATCH_SCHEMA,
            _VERSION_KEY_SCHEMA.names,
            partition_by=["week"],
        )
        self._horizon = horizon

    def read(self) -> DataFrame:
        """Return every version; ``stored_at`` and ``latency_seconds`` are null if unmatched."""
        return self._matches.read().filter("is_logged").drop("is_logged", "week")

    def _changes(self) -> DataFrame:
        versions_df = (
            self._inputs.stream("orders_enriched")
            .filter(~is_blank("marketplace_order_id") & isnotnull("processed_at"))
            .selectExpr(*_VERSION_KEY_SCHEMA.names, "true AS is_logged")
        )
        event_time = col("event_timestamp")
        history_df = (
            self._inputs.stream("shipment_tracking")
            .filter(
                col("created_at").between(
                    event_time, add_duration(event_time, self._horizon)
                )
            )
            .selectExpr(
                "order_id AS id",
                "event_timestamp AS processed_at",
                "created_at AS stored_at",
                "false AS is_logged",
            )
        )
        return versions_df.unionByName(history_df, allowMissingColumns=True)

    def _apply(self, micro_batch_df: DataFrame, label: str) -> None:
        columns = [*_VERSION_KEY_SCHEMA.names, "stored_at", "is_logged"]
        registry_df = self._inputs.read("order_registry").selectExpr(
            "id", "order_id AS marketplace_order_id"
        )
        aggregated_df = checkpointed(
            micro_batch_df.groupBy("id", *_VERSION_KEY_SCHEMA.names, "is_logged").agg(
                F.min("stored_at").alias("stored_at")
            )
        )
        history_df = aggregated_df.filter("NOT is_logged").drop("marketplace_order_id")
        registry_df = registry_df.transform(build_prefilter(history_df, ["id"]))
        resolved_df = salted_lookup(
            history_df, registry_df, ["id"], "processed_at", "inner"
        )
        combined_df = (
            aggregated_df.filter("is_logged")
            .select(columns)
            .union(resolved_df.select(columns))
        )
        updates_df = checkpointed(
            combined_df.groupBy(_VERSION_KEY_SCHEMA.names)
            .agg(
                F.min("stored_at").alias("stored_at"),
                bool_or("is_logged").alias("is_logged"),
            )
            .withColumn("week", week_partition("processed_at"))
        )
        self._matches.append(self._merged_with_earlier(updates_df), label)

    def _merged_with_earlier(self, updates_df: DataFrame) -> DataFrame:
        existing_df = self._matches.read_partitions_of(
            updates_df, build_prefilter(updates_df, _VERSION_KEY_SCHEMA.names)
        )
        lookup_df = existing_df.selectExpr(
            *_VERSION_KEY_SCHEMA.names, "struct(stored_at, is_logged) AS earlier"
        )
        return (
            updates_df.join(lookup_df, _VERSION_KEY_SCHEMA.names, "left")
            .withColumn("is_logged", greatest("is_logged", "earlier.is_logged"))
            .withColumn("stored_at", least("stored_at", "earlier.stored_at"))
            .withColumn("latency_seconds", seconds_between("processed_at", "stored_at"))
        )
