"""Approximate queries backed by sketches and Bloom filters that are far smaller than the logs."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    bit_or,
    col,
    count,
    create_map,
    explode,
    expr,
    floor,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    xxhash64,
)

from orderloom.functions.json_values import json_array, parse_json_column
from orderloom.functions.times import seconds_between, utc_date

# 2^14 registers: at most about 16 KB per sketch, for a standard error of 0.8%.
_HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# The count error is at most about 3.5 / 4,096 of all occurrences.
_MAX_TRACKED_ITEMS = 3_000
# Per-task sketches are first merged in groups of this size, so no single task merges them all.
_MERGE_FAN_IN = 1_000
# Bloom filter blocks of eight 64-bit words, sized at 12 bits per id: about 0.4% false positives.
_WORDS_PER_BLOCK = 8
_BITS_PER_ID = 12


def build_daily_order_sketches(snapshots: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the order ids for each tenant and UTC day."""
    # Hash first so that empty-string ids are counted; the sketch would otherwise ignore them.
    sketch = hll_sketch_agg(xxhash64("marketplace_order_id"), _HLL_PRECISION)
    return (
        snapshots.dropna(subset=["marketplace_order_id", "company_id", "processed_at"])
        .groupBy("company_id", utc_date("processed_at").alias("day"))
        .agg(count("*").alias("snapshots"), sketch.alias("sketch"))
    )


def active_orders(sketches: DataFrame) -> DataFrame:
    """Estimate distinct orders per tenant and day by merging sketches; null keys mark totals."""
    return sketches.cube("company_id", "day").agg(
        F.sum("snapshots").alias("snapshots"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_orders"),
    )


def estimate_ingest_lag_quantiles(history: DataFrame) -> DataFrame:
    """Estimate event ingestion lag quantiles per tenant and overall (null ``company_id``)."""
    percentiles = (50, 95, 99)
    lag = seconds_between("event_timestamp", "created_at")
    quantiles = percentile_approx(
        lag, [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        history.filter("created_at IS NOT NULL")
        .rollup("company_id")
        .agg(count("*").alias("events"), quantiles.alias("lags"))
        .selectExpr(
            "company_id",
            "events",
            *(f"lags[{i}] AS p{p}_seconds" for i, p in enumerate(percentiles)),
        )
    )


def hot_keys(snapshots: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find orders, tenants and SKUs with at least ``min_share`` of their dimension's occurrences.

    Each task keeps a fixed-size frequent-items sketch. The reporting threshold is 75% of
    ``min_share``, to allow for the sketch's estimation error.
    """
    if not 0.005 <= min_share <= 1:
        raise ValueError("The sketch can tell shares from 0.005 to 1 apart")
    report_threshold = 0.75 * min_share
    values_by_dimension = create_map(
        *(lit("order"), array("marketplace_order_id")),
        *(lit("tenant"), array("company_id")),
        *(lit("sku"), parse_json_column("items", json_array("seller_sku")).seller_sku),
    )
    sketch = expr(f"approx_top_k_accumulate(value, {_MAX_TRACKED_ITEMS})")
    merged_sketch_sql = f"approx_top_k_combine(sketch, {_MAX_TRACKED_ITEMS})"
    top_k = expr(
        f"approx_top_k_estimate({merged_sketch_sql}, {math.ceil(2 / min_share)})"
    )
    return (
        snapshots.select(explode(values_by_dimension).alias("dimension", "values"))
        .select("dimension", explode("values").alias("value"))
        .filter("value IS NOT NULL")
        .withColumn("task_group", floor(spark_partition_id() / _MERGE_FAN_IN))
        .groupBy("dimension", "task_group")
        .agg(count("*").alias("total"), sketch.alias("sketch"))
        .groupBy("dimension")
        .agg(F.sum("total").alias("total"), top_k.alias("top"))
        .select("dimension", inline("top").alias("value", "approx_count"), "total")
        .filter(col("approx_count") >= col("total") * report_threshold)
    )


def registry_filter(registry: DataFrame) -> DataFrame:
    """Build a blocked Bloom filter of the registry's order ids, with one row per block.

    All bits of an id are in one block, so the filter is built with an aggregation and probed with
    an equi-join. It never has to fit in a single machine's memory.
    """
    ids = registry.filter("order_id IS NOT NULL").select("order_id")
    approx_id_count = ids.select(approx_count_distinct("order_id")).first()[0]
    num_blocks = max(
        1, math.ceil(approx_id_count * _BITS_PER_ID / (64 * _WORDS_PER_BLOCK))
    )
    block_count = lit(num_blocks).cast("bigint")
    return (
        ids.groupBy(_get_block_index("order_id", block_count).alias("block"))
        .agg(
            array([bit_or(mask) for mask in _get_bit_masks("order_id")]).alias("words")
        )
        .withColumn("block_count", block_count)
    )


def maybe_registered(orders: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Add ``maybe_registered``, which is false only if the id is definitely not in the registry."""
    first_block = bloom_filter.select("block_count").first()
    block_count = lit(first_block[0] if first_block else 1).cast("bigint")
    bit_checks = [
        get("words", word_index).bitwiseAND(mask) != 0
        for word_index, mask in enumerate(_get_bit_masks("marketplace_order_id"))
    ]
    return (
        orders.withColumn(
            "block", _get_block_index("marketplace_order_id", block_count)
        )
        .join(bloom_filter, "block", "left")
        .select(
            *orders.columns,
            least(*bit_checks).eqNullSafe(True).alias("maybe_registered"),
        )
    )


def _get_block_index(column: str, block_count: Column) -> Column:
    return pmod(xxhash64(column), block_count)


def _get_bit_masks(column: str) -> list[Column]:
    """Return a single-bit mask per word of the block, each chosen by six bits of a second hash."""
    return [
        expr(
            f"shiftleft(1L, int(shiftrightunsigned(xxhash64(1, {column}), {6 * word_index}) & 63))"
        )
        for word_index in range(_WORDS_PER_BLOCK)
    ]
