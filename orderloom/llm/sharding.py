"""Assign rows to shards with best-fit-decreasing bin packing, keeping each group in one shard.

Spark computes each group's total size, ranks the groups by size and counts them per size. Only that
histogram is collected for bin packing, which yields rank ranges that are joined back to the groups.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from orderloom.llm.batches import lengths_to_offsets
from orderloom.llm.bin_packing import (
    Placement,
    best_fit_decreasing,
    compute_balanced_capacity,
)
from orderloom.llm.frames import fingerprint, pack_row, unpack_row
from orderloom.operators.joins import lookup
from orderloom.operators.sequences import add_sequence_columns
from orderloom.session import checkpointed

# Sizes are rounded up to this many significant bits, adding less than 0.05%. This leaves at most
# 110,000 distinct sizes, which bounds the data collected to the driver.
SIZE_BITS = 12
_RANKS_PER_PAGE = 128


def assign_shards(
    df: DataFrame,
    *,
    size: Column,
    group: Column,
    shards: int | None = None,
    capacity: int | None = None,
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` within the shard, both zero-based and contiguous.

    With ``capacity``, uses as few shards as best fit allows; a shard overflows only if a single
    group exceeds the capacity. With ``shards``, the capacity is an even share of the total size,
    and a group that does not fit anywhere goes to the least-loaded shard. If there are fewer groups
    than shards, each group gets its own shard.

    Rows with the same ``group``, including null, get consecutive slots in one shard, in an order
    that depends only on their values. Duplicate rows each count and each get a slot. A null or
    negative ``size`` is treated as 0, and each group has a minimum size of 1.
    """
    if (shards is None) == (capacity is None) or (
        capacity if shards is None else shards
    ) < 1:
        raise ValueError(
            "Give either a positive number of shards or a positive capacity"
        )
    items = checkpointed(
        pack_row(
            df, group=fingerprint(group), size=greatest(size.cast("bigint"), lit(0))
        )
    )
    group_sizes = checkpointed(
        items.groupBy("group")
        .agg(F.sum("size").alias("total"))
        .select("group", _round_up_size())
    )
    size_counts = dict(group_sizes.groupBy("size").count().collect())
    placements = list(
        best_fit_decreasing(
            size_counts,
            capacity or compute_balanced_capacity(size_counts, shards),
            shards,
        )
    )

    ranked = add_sequence_columns(
        group_sizes.selectExpr("group", "-size AS order"), [], ["order", "group"]
    )
    group_shards = (
        ranked.selectExpr(
            "group", "position - 1 AS rank", f"rank div {_RANKS_PER_PAGE} AS page"
        )
        .join(_build_rank_ranges(df.sparkSession, placements), "page")
        .filter("rank BETWEEN first_rank AND last_rank")
        .select("group", "shard")
    )
    sharded = lookup(items, group_shards, ["group"], "inner").select(
        "row",
        "shard",
        "group",
        xxhash64(col("row").cast("string")).alias("lot"),
        monotonically_increasing_id().alias("copy"),
    )
    numbered = add_sequence_columns(
        checkpointed(sharded), ["shard"], ["group", "lot", "copy"]
    )
    return unpack_row(numbered, {"shard": "shard", "slot": col("position") - 1})


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write the result of :func:`assign_shards` to a new directory, partitioned by shard.

    Each file contains a sorted range of slots, so multiple tasks can write a large shard.
    """
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _round_up_size() -> Column:
    shift_sql = f"greatest(length(bin(total)) - {SIZE_BITS}, 0)"
    mantissa_sql = f"shiftright(greatest(total, 1) - 1, {shift_sql}) + 1"
    return expr(f"shiftleft({mantissa_sql}, {shift_sql}) AS size")


def _build_rank_ranges(spark: SparkSession, placements: list[Placement]) -> DataFrame:
    """Return one row per placement and rank bucket (``page``) it overlaps, for an equi-join."""
    offsets = lengths_to_offsets(
        np.array([placement.items for placement in placements], dtype=np.int64)
    )
    shard_ids = pa.array([placement.number for placement in placements], pa.int32())
    ranges = pa.table(
        {"first_rank": offsets[:-1], "last_rank": offsets[1:] - 1, "shard": shard_ids}
    )
    pages_sql = (
        f"sequence(first_rank div {_RANKS_PER_PAGE}, last_rank div {_RANKS_PER_PAGE})"
    )
    return spark.createDataFrame(ranges).selectExpr(
        "*", f"explode({pages_sql}) AS page"
    )
