"""Per-key streaming state, managed by Spark's built-in streaming aggregation.

The state holds a few aggregates per key, never payloads. A micro-batch contains its input rows plus
one row of running totals for each of their keys; comparing the two identifies new data without
relying on a clock. Unlike ``dropDuplicates`` or a stateful function, an aggregation combines rows
on the map side, so an order stuck in a reprocessing loop doesn't skew a single task. By default
there is no watermark: arbitrarily late rows are processed, at the cost of one state row per key.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)

from orderloom.functions.times import time_bucket_index
from orderloom.operators.joins import build_key_filter
from orderloom.session import checkpointed
from orderloom.sources.tables import KeyedTable


def with_running_totals(
    stream_df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Add one row per updated key with its running ``total_rows`` count and any ``extra_aggs``."""
    totals_df = stream_df.groupBy(*keys).agg(
        count("*").alias("total_rows"), *extra_aggs
    )
    return stream_df.unionByName(totals_df, allowMissingColumns=True)


def is_input_row() -> Column:
    """Return a predicate that is true for input rows, false for :func:`with_running_totals` rows."""
    return isnull("total_rows")


def is_new_key() -> Column:
    """Return an aggregate expression that is true if no earlier micro-batch contained the key."""
    return count_if(is_input_row()) == F.max("total_rows")


def deduplicate_micro_batch(
    micro_batch_df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row by ``order_by`` for each new key in a micro-batch with running totals."""
    first_row = F.min(when(is_input_row(), struct(*order_by)))
    return (
        micro_batch_df.groupBy(*keys)
        .agg(first_row.alias("copy"), is_new_key().alias("is_new"))
        .filter("is_new")
        .select(*keys, "copy.*")
    )


def week_partition(time_col: Column | str) -> Column:
    """Return the week index used to partition streaming tables; null timestamps map to week 0."""
    return coalesce(time_bucket_index(time_col, timedelta(weeks=1)), lit(0))


def apply_watermark(
    stream_df: DataFrame, time_col: str, max_lateness: timedelta | None
) -> DataFrame:
    """Set a watermark so Spark evicts keys whose ``time_col`` is ``max_lateness`` behind the latest.

    Rows that arrive behind the watermark are dropped and reported as ``numRowsDroppedByWatermark``
    in the query progress. If ``max_lateness`` is None, state is never evicted.
    """
    if max_lateness is None:
        return stream_df
    return stream_df.withWatermark(
        time_col, f"{max_lateness.total_seconds():.0f} seconds"
    )


class LatestVersionTracker:
    """Finds stream rows that supersede their key's stored row in a table partitioned by ``week``.

    The first ``precedence`` column is a timestamp, and only its per-key maximum is needed from the
    state. A row can tie with the stored row only if it has exactly that timestamp, which puts both
    in the same week partition. Stored payloads are read only if the ``digest`` shows that the
    incoming row is not a duplicate.
    """

    def __init__(self, table: KeyedTable, precedence: Sequence[str]):
        self._table = table
        self._precedence = list(precedence)
        self._time = precedence[0]

    def follow(self, stream_df: DataFrame) -> DataFrame:
        """Add the running totals that :meth:`reduce` expects in each micro-batch."""
        time_aggs = F.max(self._time).alias("last_time"), F.min(self._time).alias(
            "first_time"
        )
        return with_running_totals(stream_df, self._table.keys, *time_aggs)

    def reduce(self, micro_batch_df: DataFrame) -> DataFrame:
        """Return each key's highest-precedence input row (``best``) and its running totals."""
        best_row = F.max(when(is_input_row(), struct(self._precedence))).alias("best")
        total_aggs = (
            F.max(name).alias(name)
            for name in ("total_rows", "first_time", "last_time")
        )
        return checkpointed(
            micro_batch_df.groupBy(self._table.keys).agg(best_row, *total_aggs)
        )

    def newer(self, reduced_df: DataFrame, label: str) -> DataFrame:
        """Return the rows to upsert under commit ``label``, with their ``digest`` and ``week``."""
        keys, time_col = self._table.keys, self._time
        latest_df = reduced_df.filter(f"best.`{time_col}` <=> last_time").select(
            *keys,
            "best.*",
            xxhash64("best", to_json("best", {"timeZone": "UTC"})).alias("digest"),
            week_partition("last_time").alias("week"),
        )
        if all(commit.label == label for commit in self._table.live_commits()):
            return latest_df

        version_key = struct(*keys, time_col).alias("version")
        sort_key = struct(self._precedence)
        digests_df = self._stored(latest_df, label).select(
            version_key, col("digest").alias("known")
        )
        joined_df = latest_df.select("*", version_key).join(
            digests_df, "version", "left"
        )
        candidates_df = checkpointed(joined_df.filter("NOT digest <=> known"))
        tied_df = self._stored(candidates_df.filter("known IS NOT NULL"), label)
        return (
            candidates_df.join(
                tied_df.select(version_key, sort_key.alias("rival")), "version", "left"
            )
            .filter(isnull("rival") | (sort_key > col("rival")))
            .select(latest_df.columns)
        )

    def _stored(self, df: DataFrame, label: str) -> DataFrame:
        return self._table.read_partitions_of(
            df, build_key_filter(df, self._table.keys), without=label
        )
