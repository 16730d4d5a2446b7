"""The tracking history table, with upsert support."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.times import utc_date
from orderloom.operators.history import NATURAL_KEY
from orderloom.operators.joins import build_prefilter
from orderloom.session import checkpointed
from orderloom.sources.schemas import DATE, HISTORY_ROW, record
from orderloom.sources.tables import KeyedTable


class HistoryTable:
    """A table of ``schemas.HISTORY_ROW`` rows, keyed by id and partitioned by UTC event date.

    The event timestamp is part of the natural key, so an upsert reads only the affected partitions
    and writes only the changed rows.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(
            spark,
            path,
            record(HISTORY_ROW, event_date=DATE),
            ["id"],
            partition_by=["event_date"],
        )

    def read(self) -> DataFrame:
        """Return the full history."""
        return self._table.read().drop("event_date")

    def read_merged(self, columns: Sequence[str]) -> DataFrame:
        """Return ``columns`` of the full history, for callers that read the result repeatedly.

        Merging upserts on read can shuffle every row, so the merged result is checkpointed.
        """
        df = self.read().select(*columns)
        return checkpointed(df) if len(self._table.live_commits()) > 1 else df

    def stream(self, max_files: int | None = None) -> DataFrame:
        """Stream the history's events, deduplicated by id across updates and compactions."""
        return self._table.stream(max_files).dropDuplicates(["id"])

    def read_for(self, events: DataFrame) -> DataFrame:
        """Return a superset of the rows that share a natural key with the resolved ``events``."""
        prefilter = build_prefilter(events, NATURAL_KEY)
        return self._table.read_partitions_of(self._dated(events), prefilter).drop(
            "event_date"
        )

    def upsert(self, df: DataFrame, label: str = "") -> None:
        """Insert or update rows by id, unless ``label`` is already committed.

        The natural key of an id must not change, since :meth:`read_for` uses it to find the row's
        versions. To correct an event's order, status or timestamp, use :meth:`replace`.
        """
        self._table.append(self._dated(df), label)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the history with ``df``, for example to bootstrap from another store's export."""
        self._table.replace(self._dated(df))

    @staticmethod
    def _dated(df: DataFrame) -> DataFrame:
        return df.withColumn("event_date", utc_date("event_timestamp"))
