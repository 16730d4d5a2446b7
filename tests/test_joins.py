"""Tests for joins on skewed and null keys."""

from __future__ import annotations

from pyspark.sql.functions import expr, lit

from orderloom.operators import joins
from orderloom.operators.joins import (
    semi_join,
    hot_keys,
    lookup,
    anti_join,
    build_prefilter,
)
from tests.comparing import collect_column, get_executed_plan, settings

SMALL_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


def test_lookup_uses_skew_join_against_aggregated_table(spark):
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "IF(id % 50 = 0, id, 1) AS key", "id"
    )
    lookup_df = spark.range(2_000).groupBy(expr("int(id % 1000) AS key")).count()
    with settings(spark, SMALL_CLUSTER_CONF):
        assert "skew=true" in get_executed_plan(lookup(skewed_df, lookup_df, ["key"]))


def test_lookup_does_not_match_null_keys(spark):
    df = spark.createDataFrame([("a",), (None,)], "key string")
    assert collect_column(
        lookup(df, df.withColumn("found", lit(1)), ["key"]), "found"
    ) == [None, 1]


def test_semi_and_anti_joins_are_null_safe(spark):
    left_df = spark.createDataFrame([("a",), ("b",), (None,)], "key string")
    right_df = spark.createDataFrame([("a",), ("a",), (None,)], "key string")
    assert collect_column(semi_join(left_df, right_df, ["key"]), "key") == [None, "a"]
    assert collect_column(anti_join(left_df, right_df, ["key"]), "key") == ["b"]


def test_prefilter_broadcasts_only_small_increments(spark, monkeypatch):
    target_df = spark.range(100).selectExpr("nullif(id, 0) AS key")
    changes_df = spark.createDataFrame([(7,), (None,), (500,)], "key int")
    assert collect_column(
        target_df.transform(build_prefilter(changes_df, ["key"])), "key"
    ) == [None, 7]
    monkeypatch.setattr(joins, "MAX_PREFILTER_ROWS", 2)
    assert target_df.transform(build_prefilter(changes_df, ["key"])) is target_df


def test_hot_keys_finds_all_skewed_keys_with_bounded_result_size(spark):
    df = spark.range(50_000).selectExpr(
        "IF(id % 5 = 0, -1, IF(id % 50 = 1, -2, id)) AS key"
    )
    detected_keys = hot_keys(df, "key")
    assert {-1, -2} <= set(detected_keys) and len(detected_keys) <= 80
    assert hot_keys(df.limit(0), "key") == []
