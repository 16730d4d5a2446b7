"""Batch and streaming readers for the input tables, using their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.sources import schemas

SCHEMAS = {
    "orders_enriched": schemas.SNAPSHOT,
    "walm_raw_orders": schemas.WALM_ORDER,
    "order_registry": schemas.REGISTRY_ENTRY,
    "shipment_tracking": schemas.HISTORY_ROW,
    "ingest_requests": schemas.INGEST_REQUEST,
    "delivery_attempts": schemas.DELIVERY_ATTEMPT,
    "feed_runs": schemas.FEED_RUN,
    "tenants": schemas.TENANT,
    "status_aliases": schemas.STATUS_ALIAS,
    "facilities": schemas.FACILITY,
}

# By default, Spark's file stream source ignores files over a week older than the newest one.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}


def get_file_stream_options(max_files: int | None) -> dict[str, str]:
    """Return stream options that read files of any age, at most ``max_files`` per trigger."""
    return NO_FILE_AGE_LIMIT_OPTIONS | (
        {"maxFilesPerTrigger": str(max_files)} if max_files else {}
    )


class Inputs:
    """Reads tables stored under ``folder`` as ``<name>.parquet``, either a file or a directory.

    A DataFrame passed under a table's name overrides that table, which lets jobs read from a
    catalog, another connector or a table loaded by :mod:`orderloom.sources.landing`.
    ``folder`` may be another ``Inputs``, so any named query can run against such overrides.
    ``max_files_per_trigger`` limits the number of new files in each streaming micro-batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | Inputs | None = None,
        *,
        max_files_per_trigger: int | None = None,
        **overrides: DataFrame,
    ):
        if unknown_tables := overrides.keys() - SCHEMAS.keys():
            raise ValueError(f"Unknown tables: {sorted(unknown_tables)}")
        # Marketplace payloads contain duplicate JSON keys, which Spark would treat as malformed.
        spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
        if isinstance(folder, Inputs):
            folder, overrides = folder._folder, folder._frames | overrides
        self.spark = spark
        self._folder = folder
        self._max_files_per_trigger = max_files_per_trigger
        self._frames = overrides

    def read(self, name: str) -> DataFrame:
        """Return the current contents of a table as a batch DataFrame."""
        if name in self._frames:
            return self._frames[name]
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))

    def read_spread(self, name: str) -> DataFrame:
        """Like :meth:`read`, but repartition a table with at most two partitions across all cores.

        Use this for CPU-heavy work that parses every row.
        """
        df = self.read(name)
        if df.rdd.getNumPartitions() > 2:
            return df
        return df.repartition(self.spark.sparkContext.defaultParallelism)

    def stream(self, name: str) -> DataFrame:
        """Return a table as a streaming DataFrame that reads the oldest files first."""
        if name in self._frames:
            return self._frames[name]
        options = get_file_stream_options(self._max_files_per_trigger)
        reader = self.spark.readStream.schema(SCHEMAS[name]).options(**options)
        # The file source requires a directory or a glob; the braces turn a file path into a glob.
        return reader.parquet(self._path(f"{{{name}}}"))

    def _path(self, name: str) -> str:
        if self._folder is None:
            raise ValueError(f"Neither a folder nor a DataFrame was given for {name}")
        return f"{self._folder}/{name}.parquet"
