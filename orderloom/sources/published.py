"""Tables for external consumers: plain Parquet, with a stable directory per partition."""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderloom.sources.files import HadoopFileSystem

_PUBLISHED_PREFIX = "published-"


class PublishedTable:
    """A Parquet table with Hive-style ``<column>=<value>`` partitions, each overwritten in full.

    New files are written to a staging directory and moved into place once all are complete.
    Replaced files are archived under ``_superseded``, which readers ignore and which is outside
    every partition directory. Nothing is deleted, and only files written by this class are moved.
    If a run is interrupted while moving files, at most one partition is left incomplete and the
    others are either old or new; rerunning it repairs the table.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, partition_column: str
    ):
        self._spark = spark
        self._path = str(path).rstrip("/")
        self._schema = schema
        self._column = partition_column
        self._files = HadoopFileSystem(spark, self._path)

    def read(self) -> DataFrame:
        """Return the table, as any Parquet reader sees it."""
        return self._spark.read.schema(self._schema).parquet(self._path)

    def replace(
        self,
        df: DataFrame,
        partition_filter: Callable[[str], bool] = lambda value: True,
    ) -> None:
        """Overwrite the partitions in ``df`` and clear any others that match ``partition_filter``.

        The write is rebalanced, so large partitions are split across tasks and small ones share one.
        """
        write_id = uuid.uuid4().hex
        staging_dir = f"{self._path}/_staging/{write_id}"
        df.hint("rebalance", self._column).write.partitionBy(self._column).parquet(
            staging_dir
        )
        current_files = self._by_folder(self._path, _PUBLISHED_PREFIX)
        staged_files = self._by_folder(staging_dir, "part-")
        for partition in sorted(
            {
                *staged_files,
                *(p for p in current_files if partition_filter(p.partition("=")[2])),
            }
        ):
            partition_dir = f"{self._path}/{partition}"
            for name in current_files[partition]:
                archive_path = f"{self._path}/_superseded/{write_id}/{partition}/{name}"
                self._files.move(f"{partition_dir}/{name}", archive_path)
            for name in staged_files[partition]:
                self._files.move(
                    f"{staging_dir}/{partition}/{name}",
                    f"{partition_dir}/{_PUBLISHED_PREFIX}{name}",
                )

    def _by_folder(self, root: str, prefix: str) -> dict[str, list[str]]:
        files_by_partition = defaultdict(list)
        for path in self._files.glob(f"{root}/{self._column}=*/{prefix}*"):
            _, partition, name = path.rsplit("/", 2)
            files_by_partition[partition].append(name)
        return files_by_partition
