"""Incremental loading of JSON Lines landing files into date-partitioned tables.

Each load is a streaming query that processes new files and then stops, so rerunning or resuming it
is idempotent. Duplicate rows in the source files are preserved.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.functions.json_values import parse_json_record
from orderloom.functions.times import to_utc, utc_date
from orderloom.operators.columns import compute_once
from orderloom.sources import schemas
from orderloom.sources.inputs import NO_FILE_AGE_LIMIT_OPTIONS
from orderloom.sources.tables import Table
from orderloom.streaming.runner import start_stream

_QUARANTINE_SCHEMA = schemas.record(file=schemas.STRING, line=schemas.STRING)


class LogLoader:
    """Loads one log into ``table``. Lines that don't match its schema go to ``quarantine``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        *,
        time_column: str,
        date_column: str,
        cluster_by: Sequence[str] = (),
    ):
        table_schema = schemas.record(schema, **{date_column: schemas.DATE})
        self.table = Table(
            spark, f"{folder}/table", table_schema, partition_by=[date_column]
        )
        self.quarantine = Table(spark, f"{folder}/quarantine", _QUARANTINE_SCHEMA)
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._date = utc_date(f"record.{time_column}").alias(date_column)
        self._layout = [date_column, *cluster_by, time_column]

    def load(self, landing_dir: str, max_bytes_per_commit: int = 2**40) -> None:
        """Load the files in ``landing_dir`` that have not been processed yet."""
        lines = (
            self._spark.readStream.option("maxBytesPerTrigger", max_bytes_per_commit)
            .options(**NO_FILE_AGE_LIMIT_OPTIONS)
            .text(landing_dir)
            .selectExpr(
                "value", "_metadata.file_path AS file", "_metadata.file_block_start"
            )
            .filter("trim(value) != ''")
        )
        parsed_df = compute_once(
            lines, record=parse_json_record("value", self._schema)
        ).selectExpr(
            "record",
            "IF(record IS NULL, struct(file, value AS line), NULL) AS misfit",
            "xxhash64(file, file_block_start) AS origin",
        )
        start_stream(parsed_df, self._folder, self._commit).awaitTermination()

    def read(self, since: datetime | None = None) -> DataFrame:
        """Return the full log, or a superset of its rows from ``since`` onward.

        Each commit label ends with the commit's latest date, so older commits are pruned without
        listing their files.
        """
        min_date = str(date.min if since is None else to_utc(since).date())
        commits = self.table.commits(
            lambda commit: (commit.label.partition("+")[2] or min_date) >= min_date
        )
        return self.table.read_commits(commits)

    def _commit(self, parsed_df: DataFrame, label: str) -> None:
        parsed_df.persist()
        try:
            self.quarantine.append(
                parsed_df.filter("misfit IS NOT NULL").select("misfit.*"), label
            )
            valid_df = parsed_df.filter("record IS NOT NULL").select(
                "record.*", self._date, "origin"
            )
            # Range partitioning co-locates a tenant's rows but splits a large tenant across tasks.
            clustered_df = valid_df.repartitionByRange(*self._layout, "origin").drop(
                "origin"
            )
            [max_date] = valid_df.select(F.max(self._layout[0]).cast("string")).first()
            dated_label = f"{label}+{max_date or date.min}"
            self.table.append(
                clustered_df.sortWithinPartitions(self._layout), dated_label
            )
        finally:
            parsed_df.unpersist()


def snapshot_log(spark: SparkSession, folder: str) -> LogLoader:
    """Return the loader for the snapshot log in ``folder``.

    The log is partitioned by processing date and clustered by marketplace and tenant.
    """
    return LogLoader(
        spark,
        folder,
        schemas.SNAPSHOT,
        time_column="processed_at",
        date_column="processed_date",
        cluster_by=["marketplace", "company_id"],
    )


def walm_log(spark: SparkSession, folder: str) -> LogLoader:
    """Return the loader for the typed walm log in ``folder``, partitioned by version date."""
    return LogLoader(
        spark,
        folder,
        schemas.WALM_ORDER,
        time_column="created_at",
        date_column="created_date",
    )
