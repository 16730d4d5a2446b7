"""Join helpers that handle skewed keys.

A join side is broadcast only after a size check, either Spark's own or an explicit count.
Otherwise it is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

RowFilter = Callable[[DataFrame], DataFrame]

# Caps the prefilter's broadcast size, at eight bytes per hash.
MAX_PREFILTER_ROWS = 2_000_000
# The maximum number of items that Spark's freqItems can track.
_MAX_HOT_KEYS = 10_000


def lookup(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a ``lookup_df`` with few rows per key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a
    shuffle. A table just aggregated by the join key would reuse its partitioning, leaving the hot
    key in one task. Adding a hash of the key to the join keys forces a separate shuffle.
    """
    key_hash = _hash_join_keys(on)
    left, right = (side.withColumn("key_hash", key_hash) for side in (df, lookup_df))
    return left.join(right, ["key_hash", *on], how).drop("key_hash")


def salted_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    salt_by: str,
    how: str = "left",
) -> DataFrame:
    """Like :func:`lookup`, but always salts the join key with a hash of the ``salt_by`` column.

    Each ``lookup_df`` row is replicated only for the salts that occur with its key in ``df``, so
    ``df`` is read twice.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = df.withColumn("salt", pmod(xxhash64(salt_by), lit(4 * num_partitions)))
    replicated = salted.select(*on, "salt").distinct().join(lookup_df, list(on))
    return salted.join(replicated.repartition(*on, "salt"), [*on, "salt"], how).drop(
        "salt"
    )


def hot_keys(df: DataFrame, name: str) -> list:
    """Return the values of column ``name`` that would fill over a tenth of a shuffle partition.

    No rows are shuffled, and the result may include false positives. At most 10,000 values are
    returned regardless of table size; a value in fewer than 0.01% of the rows may be omitted.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.freqItems([name], 1 / min(10 * num_partitions, _MAX_HOT_KEYS)).first()[0]


def build_prefilter(changes: DataFrame, on: Sequence[str]) -> RowFilter:
    """Return a scan-time filter that drops rows whose key can't match ``changes``.

    This avoids shuffling a large table to join it to a small increment; AQE would detect the small
    side only after that shuffle had started. If ``changes`` has too many rows to broadcast their
    key hashes, the filter is a no-op.
    """
    if changes.count() > MAX_PREFILTER_ROWS:
        return lambda df: df
    key_hash = _hash_join_keys(on)
    changed_hashes = broadcast(changes.select(key_hash.alias("changed_hash")))
    return lambda df: df.join(
        changed_hashes, key_hash == col("changed_hash"), "left_semi"
    )


def semi_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose key is in ``right``, using null-safe equality."""
    return _null_safe_join(left, right, on, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose key is not in ``right``, using null-safe equality."""
    return _null_safe_join(left, right, on, "left_anti")


def build_key_filter(changes: DataFrame, on: Sequence[str]) -> RowFilter:
    """Return an exact filter for rows whose key is in ``changes``, applying a prefilter first."""
    prefilter = build_prefilter(changes, on)
    return lambda df: semi_join(prefilter(df), changes, on)


def _hash_join_keys(on: Sequence[str]) -> Column:
    """Hash the join keys as strings, so that equal int and bigint values get the same hash."""
    return xxhash64(*(col(name).cast("string") for name in on))


def _null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    right_keys = right.select(*(col(name).alias(f"other_{name}") for name in on))
    return left.join(
        right_keys, [col(name).eqNullSafe(col(f"other_{name}")) for name in on], how
    )
