"""Logs of feed runs and delivery attempts, used by health reports and redelivery."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit
from pyspark.sql.types import StructType

from orderloom.functions.times import timestamp_literal
from orderloom.operators.sequences import add_sequence_columns
from orderloom.sources.schemas import DELIVERY_ATTEMPT, FEED_RUN, LONG, record
from orderloom.sources.tables import Table

# The feeds allocate interleaved ids (even and odd), so they can log concurrently.
_FEEDS = ("orders", "tracking")
_SEND_KEY_COLUMNS = {"orders": "order_id", "tracking": "batch_no"}
_LAST_IDS_SCHEMA = record(run_id=LONG, last_id=LONG)


@dataclass
class FeedRun:
    """Metadata logged for one feed run. Streaming and repair jobs have no ``lookback``."""

    feed: str
    started_at: datetime
    lookback: timedelta | None = None
    query_ms: int | None = None
    query_error: str | None = None


class FeedLog:
    """The ``runs`` and ``attempts`` tables, with the ``feed_runs`` and ``delivery_attempts`` schemas.

    A new run and its sends get ids greater than all earlier ones. Each feed supports only one
    writer at a time.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.runs = Table(spark, f"{folder}/feed_runs", FEED_RUN)
        self.attempts = Table(spark, f"{folder}/delivery_attempts", DELIVERY_ATTEMPT)
        self._ids = {
            feed: Table(spark, f"{folder}/ids/{feed}", _LAST_IDS_SCHEMA)
            for feed in _FEEDS
        }
        self._one_row = spark.range(1, numPartitions=1)

    def start_from(self, runs: DataFrame, attempts: DataFrame) -> None:
        """Initialize a new log from existing runs and attempts. This is idempotent."""
        runs = self.runs.append(runs, "import")
        attempts = self.attempts.append(attempts, "import")
        ids = runs.select("run_id").union(
            attempts.select(greatest("run_id", "send_id"))
        )
        self._ids[_FEEDS[0]].append(ids.selectExpr("max(run_id) AS last_id"), "import")

    def tables(self) -> dict[str, DataFrame]:
        """Return both logs, keyed by the table names that ``Inputs`` expects."""
        return {
            "feed_runs": self.runs.read(),
            "delivery_attempts": self.attempts.read(),
        }

    def record(
        self, label: str, run: FeedRun, outcomes: DataFrame | None = None
    ) -> None:
        """Log a run and the attempts in its materialized ``outcomes``, unless ``label`` is logged."""
        if self.runs.has(label):
            return
        run_id = self._reserve_ids(
            label, run.feed, 0 if outcomes is None else outcomes.count()
        )
        common_columns = {"run_id": lit(run_id), "feed": lit(run.feed)}
        if outcomes is not None:
            sends = add_sequence_columns(
                outcomes, [], [_SEND_KEY_COLUMNS[run.feed]]
            ).withColumns(
                common_columns | {"send_id": run_id + len(_FEEDS) * col("position")}
            )
            attempts = (
                sends.drop("http_status", "error_kind", "response_text")
                .withColumnRenamed("market_place", "marketplace")
                .selectExpr("*", "posexplode(attempt_log) AS (index, attempt)")
                .selectExpr("*", "attempt.*", "index + 1 AS attempt_no")
            )
            self.attempts.append(_conform_to_schema(attempts, DELIVERY_ATTEMPT), label)
        lookback_minutes = (
            None if run.lookback is None else run.lookback // timedelta(minutes=1)
        )
        run_columns = {
            "started_at": timestamp_literal(run.started_at),
            "lookback_minutes": lit(lookback_minutes),
            "query_ms": lit(run.query_ms),
            "query_error": lit(run.query_error),
        }
        self.runs.append(
            _conform_to_schema(
                self._one_row.withColumns(common_columns | run_columns), FEED_RUN
            ),
            label,
        )

    def _reserve_ids(self, label: str, feed: str, send_count: int) -> int:
        """Reserve ids for a run and its sends, and return the run id, which is stable on resume."""
        order_feed_ids, tracking_feed_ids = (
            table.read() for table in self._ids.values()
        )
        [last_id] = (
            order_feed_ids.union(tracking_feed_ids)
            .selectExpr("greatest(max(last_id), 0)")
            .first()
        )
        run_id = last_id + 1 + (last_id + 1 + _FEEDS.index(feed)) % len(_FEEDS)
        reserved_ids = self._one_row.selectExpr(
            f"{run_id}L AS run_id", f"{run_id + len(_FEEDS) * send_count}L AS last_id"
        )
        return self._ids[feed].replace(reserved_ids, label).first().run_id


def _conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    missing_columns = {
        name: lit(None) for name in schema.names if name not in df.columns
    }
    return df.withColumns(missing_columns).select(
        [col(f.name).cast(f.dataType) for f in schema]
    )
