"""Spark session configuration, and the shared directory for checkpoints and scratch tables."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import cache

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

import orderloom
from orderloom.sources.files import HadoopFileSystem

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # JSON payloads compress well but are costly to parse, so even small partitions are CPU-heavy.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # A stream runs the same few dozen plans in every micro-batch; cache their generated code.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The legacy INT96 encoding has no statistics, so time filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Streams keep one state row per order, so the state store must be off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording the Python call site of every column makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_settings_lock = threading.Lock()


def build_session(
    app_name: str = "orderloom",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return a session with the library's defaults, extended or overridden by ``settings``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named in ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return _get_local_temp_dir().name


def new_work_dir(spark: SparkSession, name: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so the result survives executor loss.

    Upstream shuffle files are no longer needed afterwards, so Spark is asked to clean them up
    immediately instead of waiting for garbage collection.
    """
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_dir(spark))
    # A DataFrame captures this setting at creation, so other DataFrames are unaffected.
    with _settings_lock:
        previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
        try:
            rows = rows.select("*")
        finally:
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
    return rows.checkpoint()


def write_scratch_table(rows: DataFrame, name: str) -> DataFrame:
    """Materialize ``rows`` as a Parquet table that outlives the session, and read it back.

    Unlike :func:`checkpointed`, this allows column pruning and gives Spark accurate size statistics.
    A checkpoint inherits a size estimate, which each iteration of a join loop would square.
    """
    return _materialize_as_parquet(rows, new_work_dir(rows.sparkSession, name))


@contextmanager
def temporary_table(rows: DataFrame, name: str) -> Iterator[DataFrame]:
    """Like :func:`write_scratch_table`, but delete the table when the context exits.

    Any derived result that is needed afterwards must be materialized inside the ``with`` block.
    """
    shared_dir = get_shared_dir(rows.sparkSession)
    with HadoopFileSystem(rows.sparkSession, shared_dir).temporary_folder(
        shared_dir, name
    ) as temp_dir:
        yield _materialize_as_parquet(rows, f"{temp_dir}/rows")


def ship_library_to_executors() -> None:
    """Pickle this package's functions by value, so that executors don't need it installed."""
    cloudpickle.register_pickle_by_value(orderloom)


def _materialize_as_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="orderloom-", ignore_cleanup_errors=True)
