"""Skew-resistant row numbers, lag/lead values and exact percentiles within groups.

A window function processes each group in a single task, which fails when one looping order or one
tenant accounts for a third of a table. This module range-partitions oversized groups into slices
at sampled boundary rows. Windows run per slice, and a small table of each slice's size and first
and last rows corrects the results across slices. The boundaries only affect load balancing, never
the result.

The input is scanned more than once, so checkpoint it if it is expensive to compute.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    from_json,
    get,
    lag,
    lead,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

# Overrides the rows per slice, which default to a quarter of the average rows per task.
SLICE_ROWS_SETTING = "spark.orderloom.sliceRows"
_MIN_SLICE_ROWS = 200
# Slices grow beyond their target size rather than exceed this count. This caps the boundary list
# and slice metadata, the only data that is collected or broadcast, regardless of input size.
MAX_SLICES = 32_768
_SAMPLES_PER_SLICE = 8
_RESERVED_COLUMNS = {"position", "group_size", "previous", "following", "slice", "seam"}
_BOUNDARY_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def add_sequence_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    carry: Sequence[str] = (),
) -> DataFrame:
    """Add four window columns, partitioned by ``keys`` and sorted ascending by ``order_by``.

    ``position`` is the 1-based row number and ``group_size`` is the group's row count. ``previous``
    and ``following`` are structs of the adjacent rows' ``order_by`` and ``carry`` columns, null for
    the group's first and last row respectively. ``order_by`` must be unique within a group. If
    ``keys`` is empty, all rows form one group.
    """
    boundaries = _SliceBoundaries.of(df, keys, order_by)
    return boundaries.sequence(boundaries.assign(df), carry).drop("slice")


def collapse_runs(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Keep the first row of each run of consecutive rows with the same ``value_col``.

    Adds ``run_length``, plus ``previous`` and ``following`` structs with the ``order_by`` and
    ``value_col`` columns of the adjacent runs' first rows. Values are compared null-safely.
    """
    boundaries = _SliceBoundaries.of(df, keys, order_by)
    sliced_df = boundaries.assign(df)
    run_starts = (
        boundaries.sequence(sliced_df, [value_col])
        .filter(f"previous IS NULL OR NOT previous.`{value_col}` <=> `{value_col}`")
        .selectExpr(
            *sliced_df.columns, "position AS run_start", "group_size + 1 AS group_end"
        )
    )
    return boundaries.sequence(run_starts, [value_col, "run_start"]).select(
        *df.columns,
        col("previous").dropFields("run_start").alias("previous"),
        col("following").dropFields("run_start").alias("following"),
        expr("coalesce(following.run_start, group_end) - run_start AS run_length"),
    )


def value_at_rank(value_col: str, rank: Column) -> Column:
    """Aggregate :func:`add_sequence_columns` output to the ``value_col`` value at ``rank``.

    ``rank`` is an expression over ``group_size``, such as the median's position. Unlike Spark's
    exact percentile functions, this never holds a group's values in memory.
    """
    return F.max(when(col("position") == rank, col(value_col)))


def exact_median(value_col: str) -> Column:
    """Aggregate :func:`add_sequence_columns` output sorted by ``value_col`` to its exact median."""
    lower = value_at_rank(value_col, expr("(group_size + 1) div 2"))
    upper = value_at_rank(value_col, expr("group_size div 2 + 1"))
    return (lower + upper) / 2


@dataclass(frozen=True)
class _SliceBoundaries:
    """Range boundaries for oversized groups. ``is_cut`` is None if every group fits in one task."""

    keys: list[str]
    order: list[str]
    is_cut: Column | None = None
    number: Column | None = None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> _SliceBoundaries:
        if conflicts := _RESERVED_COLUMNS.intersection(df.columns):
            raise ValueError(
                f"Rename these columns, which ordering adds: {sorted(conflicts)}"
            )
        keys, order_by = list(keys), list(order_by)
        total_rows = df.count()
        rows_per_slice = _get_rows_per_slice(df.sparkSession, total_rows)
        stride = math.ceil(
            max(rows_per_slice, total_rows / MAX_SLICES) / _SAMPLES_PER_SLICE
        )
        sort_keys_df = df.select(*keys, *order_by)
        sort_key = struct(*keys, *order_by)
        group_hash_sql = f"xxhash64({', '.join(['0', *(f'`{key}`' for key in keys)])})"
        num_bounds, skewed_hashes, bounds_json = (
            sort_keys_df.filter(pmod(xxhash64(sort_key), lit(stride)) == 0)
            .withColumn(
                "nth", row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
            )
            .filter(col("nth") % _SAMPLES_PER_SLICE == 0)
            .agg(
                count("*"),
                collect_set(expr(group_hash_sql)),
                to_json(sort_array(collect_list(sort_key)), _BOUNDARY_JSON_OPTIONS),
            )
            .first()
        )
        if num_bounds == 0:
            return cls(keys, order_by)

        bounds = from_json(
            lit(bounds_json), ArrayType(sort_keys_df.schema), _BOUNDARY_JSON_OPTIONS
        )
        # Binary search for the number of boundaries at or before the row's sort key.
        slice_index = aggregate(
            lit([1 << bit for bit in reversed(range(num_bounds.bit_length()))]),
            lit(0),
            lambda acc, step: when(
                get(bounds, acc + step - 1) <= sort_key, acc + step
            ).otherwise(acc),
        )
        is_skewed = expr(
            f"{group_hash_sql} IN ({', '.join(f'{h}L' for h in skewed_hashes)})"
        )
        return cls(keys, order_by, is_skewed, when(is_skewed, slice_index).otherwise(0))

    def assign(self, df: DataFrame) -> DataFrame:
        return df if self.is_cut is None else df.withColumn("slice", self.number)

    def sequence(self, sliced_df: DataFrame, carry: Sequence[str]) -> DataFrame:
        row_struct = struct(*dict.fromkeys([*self.order, *carry]))
        slice_window = Window.partitionBy(
            *self.keys, *([] if self.is_cut is None else ["slice"])
        )
        ordered_window = slice_window.orderBy(*self.order)
        unbounded_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        windowed_df = sliced_df.withColumns(
            {
                "position": row_number().over(ordered_window).cast("bigint"),
                "group_size": count("*").over(unbounded_window),
                "previous": lag(row_struct).over(ordered_window),
                "following": lead(row_struct).over(ordered_window),
            }
        )
        if self.is_cut is None:
            return windowed_df

        slice_metadata = broadcast(self._seams(sliced_df, row_struct))
        return (
            windowed_df.join(
                slice_metadata, struct(*self.keys, "slice") == col("seam.at"), "left"
            )
            .withColumns(
                {
                    "position": expr("position + coalesce(seam.rows_before, 0)"),
                    "group_size": coalesce("seam.group_size", "group_size"),
                    "previous": coalesce("previous", "seam.previous"),
                    "following": coalesce("following", "seam.following"),
                }
            )
            .drop("seam")
        )

    def _seams(self, sliced_df: DataFrame, row_struct: Column) -> DataFrame:
        """Return the row offset, group size and adjacent rows for each slice of a split group."""
        slice_stats = (
            sliced_df.filter(self.is_cut)
            .groupBy(*self.keys, "slice")
            .agg(
                count("*").alias("slice_size"),
                F.min(row_struct).alias("first_row"),
                F.max(row_struct).alias("last_row"),
            )
        )
        group_window = Window.partitionBy(*self.keys)
        ordered_window = group_window.orderBy("slice")
        metadata = struct(
            struct(*self.keys, "slice").alias("at"),
            (F.sum("slice_size").over(ordered_window) - col("slice_size")).alias(
                "rows_before"
            ),
            F.sum("slice_size").over(group_window).alias("group_size"),
            lag("last_row").over(ordered_window).alias("previous"),
            lead("first_row").over(ordered_window).alias("following"),
        )
        return slice_stats.select(metadata.alias("seam"))


def _get_rows_per_slice(spark: SparkSession, total_rows: int) -> int:
    if configured_rows := spark.conf.get(SLICE_ROWS_SETTING, None):
        return int(configured_rows)
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(_MIN_SLICE_ROWS, total_rows // (4 * num_partitions))
