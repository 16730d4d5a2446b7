"""Output tables with atomic commits, backed by plain Parquet or JSON directories.

Every write is a regular Spark write to a new ``commit=...`` subdirectory, and becomes visible once
Spark writes its ``_SUCCESS`` marker. Nothing is overwritten or deleted, so readers never see a
partial write. A write may have a label, such as a run timestamp or a micro-batch id; a second write
with the same label is skipped, which makes reruns and replays idempotent. Concurrent writers are
not supported.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, rank
from pyspark.sql.types import StructType

from orderloom.operators.joins import RowFilter, build_key_filter, anti_join
from orderloom.session import checkpointed
from orderloom.sources.files import HadoopFileSystem
from orderloom.sources.inputs import get_file_stream_options
from orderloom.sources.schemas import BOOLEAN, STRING, record

_log = logging.getLogger(__name__)

_LABEL_PATTERN = re.compile(r"[\w.+-]*", re.ASCII)
_COMMIT_PATH_PATTERN = re.compile(
    r"/(commit=(\d+)-(add|fold|full)-([\w.+-]*)-[0-9a-f]{8})$"
)
# Above this many partitions, pruning with an IN list saves too little, so all partitions are read.
_MAX_LISTED = 1_000
_WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    "ignoreNullFields": "false",
}


@dataclass(frozen=True, order=True)
class Commit:
    """A completed write.

    ``kind`` is ``add`` for an append, ``full`` if it supersedes all earlier commits, or ``fold``
    for a minor compaction that supersedes all but the oldest live commit.
    """

    number: int
    path: str
    label: str
    kind: str


class Table:
    """A table that supports appends and full overwrites.

    If ``schema`` is omitted, it is taken from the written DataFrame or inferred from the files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        *,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.schema = schema
        self._file_format = file_format
        self._partition_by = list(partition_by)
        self._files = HadoopFileSystem(spark, self.path)

    def append(self, df: DataFrame, label: str = "") -> DataFrame:
        """Append ``df`` unless ``label`` is already committed, and read back that commit's rows."""
        return self._visible(self._scan([self._write(df, label, "add")]))

    def replace(self, df: DataFrame, label: str = "") -> DataFrame:
        """Like :meth:`append`, but ``df`` supersedes all earlier commits."""
        return self._visible(self._scan([self._write(df, label, "full")]))

    def read(self) -> DataFrame:
        """Return the table's rows."""
        return self._visible(self._scan(self.live_commits()))

    def read_commits(self, commits: Sequence[Commit]) -> DataFrame:
        """Return the rows written by ``commits``, without listing the files of other commits."""
        return self._visible(self._scan(commits))

    def stream(self, max_files: int | None = None) -> DataFrame:
        """Read the table as a stream, without its partition columns. Requires a schema.

        A row is emitted again whenever it is rewritten: by an overwrite, a compaction, or the retry
        of a write that was interrupted while its files were being committed.
        """
        reader = self.spark.readStream.format(self._file_format).schema(
            self._stored_schema()
        )
        reader = reader.options(
            recursiveFileLookup="true", **get_file_stream_options(max_files)
        )
        return self._visible(reader.load(f"{self.path}/commit=*")).drop(
            *self._partition_by
        )

    def commits(
        self, predicate: Callable[[Commit], bool] = lambda commit: True
    ) -> list[Commit]:
        """Return completed commits, oldest first, checking only those that match ``predicate``."""
        return [
            commit
            for commit in self._begun()
            if predicate(commit) and self._is_finished(commit)
        ]

    def live_commits(self) -> list[Commit]:
        """Return the commits that make up the table; a retention job may remove the others."""
        all_commits, live = self._begun(), []
        for commit in filter(self._is_finished, reversed(all_commits)):
            live.insert(0, commit)
            if commit.kind == "fold":
                full_commits = [
                    older
                    for older in all_commits
                    if older.kind == "full" and older < commit
                ]
                live.insert(
                    0,
                    next(
                        filter(
                            self._is_finished, [*reversed(full_commits), *all_commits]
                        )
                    ),
                )
            if commit.kind != "add":
                break
        return live

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return bool(self.commits(lambda commit: commit.label == label))

    def _begun(self) -> list[Commit]:
        """Return all commits, including incomplete ones, from a single directory listing."""
        return sorted(
            Commit(int(number), f"{self.path}/{name}", label, kind)
            for commit_path in self._files.glob(f"{self.path}/commit=*")
            for name, number, kind, label in _COMMIT_PATH_PATTERN.findall(commit_path)
        )

    def _is_finished(self, commit: Commit) -> bool:
        return self._files.exists(f"{commit.path}/_SUCCESS")

    def _write(self, df: DataFrame, label: str, kind: str) -> Commit:
        if not _LABEL_PATTERN.fullmatch(label):
            raise ValueError(
                f"A label may hold letters, digits and _.+- only: {label!r}"
            )
        if self.schema is None:
            self.schema = df.schema
        commits = self._begun()
        for commit in commits:
            if label and commit.label == label and self._is_finished(commit):
                _log.info("Keeping %s, which is committed already", commit.path)
                return commit
        number = commits[-1].number + 1 if commits else 1
        commit_path = (
            f"{self.path}/commit={number:09d}-{kind}-{label}-{uuid.uuid4().hex[:8]}"
        )
        writer = df.write.format(self._file_format).options(**_WRITE_OPTIONS)
        writer.partitionBy(self._partition_by).save(commit_path)
        _log.info("Committed %s", commit_path)
        return Commit(number, commit_path, label, kind)

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        """Read the raw rows of ``commits``, with a ``commit`` column that sorts in write order."""
        reader = self.spark.read.format(self._file_format).option("basePath", self.path)
        if self.schema is None:
            if not commits:
                raise FileNotFoundError(f"Nothing has been written to {self.path}")
        elif commits:
            reader = reader.schema(self._stored_schema())
        else:
            return self.spark.createDataFrame([], self._stored_schema()).limit(0)
        return reader.load([commit.path for commit in commits])

    def _stored_schema(self) -> StructType:
        return record(self.schema, commit=STRING)

    def _visible(self, raw_df: DataFrame) -> DataFrame:
        return (
            raw_df.drop("commit")
            if self.schema is None
            else raw_df.select(self.schema.names)
        )


class KeyedTable(Table):
    """A merge-on-read table in which the latest rows for a key supersede its earlier rows.

    An upsert writes only the changed rows, so its cost doesn't grow with the table. Readers merge
    these deltas, and :meth:`compact` consolidates them once they accumulate. Null is a valid key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        *,
        partition_by: Sequence[str] = (),
        max_commits: int = 100,
    ):
        super().__init__(spark, path, schema, partition_by=partition_by)
        self.keys = list(keys)
        self._max_commits = max_commits

    def append(
        self, df: DataFrame, label: str = "", removed: DataFrame | None = None
    ) -> DataFrame:
        """Upsert ``df``, and delete the existing rows of the keys in ``removed``."""
        if len(self.live_commits()) >= self._max_commits and not (
            label and self.has(label)
        ):
            self.compact()
        df = df.select(self.schema.names)
        if removed is not None:
            tombstones = removed.select(*self.keys, lit(True).alias("is_tombstone"))
            df = df.unionByName(tombstones, allowMissingColumns=True)
        return super().append(self._arranged(df), label)

    def replace(self, df: DataFrame, label: str = "") -> DataFrame:
        """Overwrite the table with ``df``."""
        return super().replace(self._arranged(df.select(self.schema.names)), label)

    def compact(self) -> None:
        """Merge the deltas into one commit to reduce the work done at read time.

        The whole table is rewritten only once the deltas reach a quarter of the base row count.
        """
        commits = self.live_commits()
        base_df = self._scan(commits[:1])
        delta_df = self._scan(commits[1:])
        if 4 * delta_df.count() < base_df.count():
            self._write(
                self._arranged(self._newest(delta_df).drop("commit")), "", "fold"
            )
        else:
            self.replace(self.read())

    def read(
        self, row_filter: RowFilter | None = None, without: str | None = None
    ) -> DataFrame:
        """Return the current rows, ignoring the commit labelled ``without`` if given.

        ``row_filter`` is applied before the merge, so that only the relevant rows are shuffled.
        It must keep either all versions of a key or none of them.
        """
        commits = self._commits_without(without)
        row_filter = row_filter or (lambda df: df)
        base_df = row_filter(self._scan(commits[:1]))
        if len(commits) <= 1:
            return self._visible(base_df)
        delta_df = row_filter(self._scan(commits[1:]))
        unchanged_df = anti_join(base_df, delta_df, self.keys)
        # A single delta commit has only one version per key, so skip the ranking and its shuffle.
        latest_df = delta_df if len(commits) == 2 else self._newest(delta_df)
        return self._visible(unchanged_df.unionByName(latest_df))

    def read_among(
        self,
        lookup_df: DataFrame,
        columns: Sequence[str] | None = None,
        without: str | None = None,
    ) -> DataFrame:
        """Return the current rows that match a row of ``lookup_df`` on ``columns``, which default
        to the table's keys.
        """
        columns = list(columns or self.keys)
        commits = self._commits_without(without)
        if not commits:
            return self.read(without=without)
        match_filter = build_key_filter(lookup_df, columns)
        if set(columns) <= set(self.keys) or len(commits) == 1:
            return self.read(match_filter, without)
        candidate_keys = checkpointed(
            match_filter(self._scan(commits)).select(self.keys)
        )
        return match_filter(self.read_among(candidate_keys, without=without))

    def read_partitions_of(
        self,
        df: DataFrame,
        row_filter: RowFilter | None = None,
        without: str | None = None,
    ) -> DataFrame:
        """Return the current rows of the partitions that occur in ``df``, pruning the others.

        ``row_filter`` works as in :meth:`read`. If keys can move between partitions, it must drop
        the keys whose current rows are in a pruned partition.
        """
        if not self._commits_without(without):
            return self.read(without=without)
        [partition_col] = self._partition_by
        values = (
            df.select(col(partition_col).cast("string"))
            .distinct()
            .take(_MAX_LISTED + 1)
        )
        dtype = self.schema[partition_col].dataType
        in_values = col(partition_col).isin(
            [lit(value).cast(dtype) for (value,) in values[:_MAX_LISTED]]
        )
        partition_filter = in_values if len(values) <= _MAX_LISTED else lit(True)
        row_filter = row_filter or (lambda raw_df: raw_df)
        return self.read(
            lambda raw_df: row_filter(raw_df.filter(partition_filter)), without
        )

    def _commits_without(self, label: str | None) -> list[Commit]:
        return [commit for commit in self.live_commits() if commit.label != label]

    def _newest(self, delta_df: DataFrame) -> DataFrame:
        version_rank = rank().over(
            Window.partitionBy(*self.keys).orderBy(desc("commit"))
        )
        return delta_df.withColumn("age", version_rank).filter("age = 1").drop("age")

    def _arranged(self, df: DataFrame) -> DataFrame:
        return df.hint("rebalance", *self._partition_by) if self._partition_by else df

    def _stored_schema(self) -> StructType:
        return record(self.schema, is_tombstone=BOOLEAN, commit=STRING)

    def _visible(self, raw_df: DataFrame) -> DataFrame:
        return super()._visible(raw_df.filter("is_tombstone IS NULL"))
