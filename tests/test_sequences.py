"""Compare sequence operators on sliced groups with a plain Python reference."""

from __future__ import annotations

import random
import statistics
from itertools import groupby

import pytest
from pyspark.sql.functions import count, spark_partition_id

from orderloom.operators.sequences import (
    SLICE_ROWS_SETTING,
    collapse_runs,
    add_sequence_columns,
    exact_median,
)
from tests.comparing import collect_as_dict, records, settings

_RANDOM = random.Random(5)
ROWS = [
    (
        _RANDOM.choice(["hot", "hot", None, f"cold{n % 40}"]),
        _RANDOM.choice([0, 0, 0, n % 7]),
        n,
        _RANDOM.choice(["a"] * 12 + ["b", None]),
    )
    for n in range(600)
]
SORTED_ROWS_BY_KEY = {
    key: sorted((row for row in ROWS if row[0] == key), key=lambda row: row[1:3])
    for key in {row[0] for row in ROWS}
}


@pytest.fixture(params=[8, 64, 10_000], ids="slices of {}".format)
def rows(spark, request):
    with settings(spark, {SLICE_ROWS_SETTING: request.param}):
        yield spark.createDataFrame(ROWS, "key string, time int, id int, value string")


def test_adds_position_group_size_and_adjacent_rows(rows):
    sequenced_df = add_sequence_columns(rows, ["key"], ["time", "id"]).selectExpr(
        "id", "array(position, group_size, previous.id, following.id) AS found"
    )
    expected = {}
    for group in SORTED_ROWS_BY_KEY.values():
        ids = [None, *(row[2] for row in group), None]
        for position in range(1, len(group) + 1):
            expected[ids[position]] = [
                position,
                len(group),
                ids[position - 1],
                ids[position + 1],
            ]
    assert collect_as_dict(sequenced_df, "id", "found") == expected


def test_collapses_runs_across_slice_boundaries(rows):
    runs_df = collapse_runs(rows, ["key"], ["time", "id"], "value")
    expected = {}
    for group in SORTED_ROWS_BY_KEY.values():
        group_runs = [list(run) for _, run in groupby(group, key=lambda row: row[3])]
        for run, next_run in zip(group_runs, [*group_runs[1:], None]):
            expected[run[0][2]] = [len(run), next_run and next_run[0][2]]
    actual_df = runs_df.selectExpr("id", "array(run_length, following.id) AS run")
    assert collect_as_dict(actual_df, "id", "run") == expected


def test_numbers_rows_globally_without_group_keys(rows):
    assert collect_as_dict(
        add_sequence_columns(rows, [], ["id"]), "id", "position"
    ) == {n: n + 1 for n in range(600)}


def test_exact_medians(rows):
    medians_df = (
        add_sequence_columns(rows, ["key"], ["id"])
        .groupBy("key")
        .agg(exact_median("id").alias("median"))
    )
    expected = {
        key: statistics.median(row[2] for row in group)
        for key, group in SORTED_ROWS_BY_KEY.items()
    }
    assert collect_as_dict(medians_df, "key", "median") == expected


def test_skewed_key_with_tied_timestamps_is_spread_across_partitions(spark):
    skewed_df = spark.range(30_000).selectExpr(
        "IF(id % 10 = 0, id, -1) AS key", "0 AS time", "id"
    )
    conf = {
        SLICE_ROWS_SETTING: 500,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with settings(spark, conf):
        sequenced_df = add_sequence_columns(skewed_df, ["key"], ["time", "id"])
        partition_sizes_df = sequenced_df.groupBy(spark_partition_id()).agg(
            count("position").alias("rows")
        )
        assert (
            max(partition["rows"] for partition in records(partition_sizes_df))
            < 30_000 / 3
        )


def test_rejects_column_name_collision(spark):
    with pytest.raises(ValueError, match="position"):
        add_sequence_columns(spark.range(1).toDF("position"), [], ["position"])
