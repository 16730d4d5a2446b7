"""Tables maintained incrementally from the snapshot log, so readers can avoid a full scan."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, struct

from orderloom import rules
from orderloom.functions.times import sliding_window_ends
from orderloom.operators.versions import SNAPSHOT_PRECEDENCE
from orderloom.sources.inputs import Inputs
from orderloom.sources.schemas import LONG, SNAPSHOT, STRING, TIMESTAMP, record
from orderloom.sources.tables import KeyedTable
from orderloom.streaming.runner import Stream, TableStream
from orderloom.streaming.state import LatestVersionTracker, apply_watermark

_ORDER_KEY = ["marketplace_order_id"]
_SNAPSHOT_STATS_SCHEMA = record(
    marketplace_order_id=STRING, snapshots=LONG, first_processed_at=TIMESTAMP
)
_POLL_WINDOW_SCHEMA = record(
    window_end=TIMESTAMP,
    marketplace_order_id=STRING,
    snapshots=LONG,
    marketplace=STRING,
    order_status=STRING,
    enrichment_status=STRING,
    processed_at=TIMESTAMP,
)


def get_latest_snapshot_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table that stores the snapshots selected by :class:`LatestVersionTracker`."""
    schema = record(SNAPSHOT, digest=LONG, week=LONG)
    return KeyedTable(spark, path, schema, _ORDER_KEY, partition_by=["week"])


class CurrentOrdersStream(Stream):
    """Maintains each order's latest snapshot, snapshot count and earliest ``processed_at``."""

    def __init__(self, inputs: Inputs, folder: str):
        super().__init__(inputs, folder)
        self._orders = get_latest_snapshot_table(inputs.spark, f"{folder}/orders")
        self._tallies = KeyedTable(
            inputs.spark, f"{folder}/tallies", _SNAPSHOT_STATS_SCHEMA, _ORDER_KEY
        )
        self._versions = LatestVersionTracker(self._orders, SNAPSHOT_PRECEDENCE)

    def read(self) -> DataFrame:
        """Return one row per order."""
        join_key_expr = "struct(marketplace_order_id) AS order"
        stats_columns = _SNAPSHOT_STATS_SCHEMA.names[1:]
        return (
            self._orders.read()
            .selectExpr("*", join_key_expr)
            .join(
                self._tallies.read().selectExpr(join_key_expr, *stats_columns), "order"
            )
            .select(*SNAPSHOT.names, *stats_columns)
        )

    def _changes(self) -> DataFrame:
        return self._versions.follow(self._inputs.stream("orders_enriched"))

    def _apply(self, micro_batch_df: DataFrame, label: str) -> None:
        reduced_df = self._versions.reduce(micro_batch_df)
        stats_df = reduced_df.select(*_ORDER_KEY, "total_rows", "first_time").toDF(
            *_SNAPSHOT_STATS_SCHEMA.names
        )
        self._tallies.append(stats_df, label)
        self._orders.append(self._versions.newer(reduced_df, label), label)


class PollWindowStream(TableStream):
    """Maintains each order's latest snapshot in every sliding window a polling job would read.

    Windows have duration ``length`` and end on every multiple of ``step``. They accept late rows
    indefinitely unless ``max_lateness`` is set, which adds a watermark to bound the state.
    """

    def __init__(
        self,
        inputs: Inputs,
        folder: str,
        length: timedelta = rules.TRACKING_LOOKBACK,
        step: timedelta = rules.TRACKING_INTERVAL,
        max_lateness: timedelta | None = None,
    ):
        keys = ["window_end", "marketplace_order_id"]
        table = KeyedTable(inputs.spark, f"{folder}/windows", _POLL_WINDOW_SCHEMA, keys)
        super().__init__(inputs, folder, table)
        self._window_ends = sliding_window_ends("processed_at", length, step)
        self._max_lateness = max_lateness

    def _changes(self) -> DataFrame:
        precedence = SNAPSHOT_PRECEDENCE[
            : SNAPSHOT_PRECEDENCE.index("enrichment_status") + 1
        ]
        snapshots_df = self._inputs.stream("orders_enriched")
        windowed_df = snapshots_df.withColumn("window_end", explode(self._window_ends))
        return (
            apply_watermark(windowed_df, "window_end", self._max_lateness)
            .groupBy("window_end", "marketplace_order_id")
            .agg(
                count("*").alias("snapshots"),
                F.max(struct(*precedence)).alias("latest"),
            )
            .select("*", "latest.*")
        )
