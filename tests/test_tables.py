"""Test that output table writes are idempotent, atomic and never delete existing files."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from orderloom.session import checkpointed, new_work_dir, get_shared_dir
from orderloom.sources.schemas import INT, STRING, record
from orderloom.sources.tables import KeyedTable, Table
from tests.comparing import collect_as_dict, collect_column, get_executed_plan, records

KEY_VALUE_SCHEMA = record(key=STRING, value=INT)


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(list(rows), KEY_VALUE_SCHEMA).coalesce(1)


def test_append_is_idempotent_per_label(spark, tmp_path, pairs):
    table = Table(spark, tmp_path, KEY_VALUE_SCHEMA)
    assert records(table.read()) == []
    table.append(pairs(("a", 1)), "first")
    assert collect_column(table.append(pairs(("a", 2)), "first"), "value") == [1]
    table.append(pairs(("a", 3)))
    assert collect_column(Table(spark, tmp_path).read(), "value") == [1, 3]


def test_replace_keeps_previous_files_for_existing_readers(spark, tmp_path, pairs):
    table = Table(spark, tmp_path, KEY_VALUE_SCHEMA, partition_by=["key"])
    previous_df = table.replace(pairs(("01", 1)))
    table.replace(pairs())
    assert records(table.read()) == []
    assert records(previous_df) == [{"key": "01", "value": 1}]


def test_failed_write_leaves_table_unchanged(spark, tmp_path, pairs):
    table = Table(spark, tmp_path, KEY_VALUE_SCHEMA)
    table.replace(pairs(("a", 1)))
    failing_df = spark.range(4).selectExpr(
        "'b' AS key", "IF(id = 3, raise_error('stop'), 2) AS value"
    )
    with pytest.raises(Exception, match="stop"):
        table.replace(failing_df, "second")
    assert collect_column(table.read(), "value") == [1]
    assert collect_column(table.replace(pairs(("b", 2)), "second"), "value") == [2]


def test_ignores_commits_without_success_marker(spark, tmp_path, pairs):
    pairs(("a", 1)).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(str(tmp_path / "commit=000000001-add-run-0000abcd"))
    table = Table(spark, tmp_path, KEY_VALUE_SCHEMA)
    assert not table.has("run")
    assert records(table.read()) == []


def test_rejects_path_traversal_in_label(spark, tmp_path, pairs):
    with pytest.raises(ValueError, match="label"):
        Table(spark, tmp_path, KEY_VALUE_SCHEMA).append(pairs(), "../other")


def test_upsert_replaces_all_rows_for_key(spark, tmp_path, pairs):
    table = KeyedTable(spark, tmp_path, KEY_VALUE_SCHEMA, ["key"])
    table.append(pairs(("a", 1), ("a", 2), (None, 3), ("b", 4), ("c", 5)))
    table.append(pairs(("a", 6), (None, 7)), removed=pairs(("b", 0), ("a", 0)))
    table.append(pairs((None, 8)), "last")
    assert collect_as_dict(table.read(), "key", "value") == {"a": 6, None: 8, "c": 5}
    assert collect_as_dict(table.read(without="last"), "key", "value") == {
        "a": 6,
        None: 7,
        "c": 5,
    }
    assert collect_column(table.read_among(pairs((None, 0), ("b", 0))), "value") == [8]
    assert collect_column(
        table.read_among(pairs(("", 1), ("", 5), ("", 7)), ["value"]), "key"
    ) == ["c"]


def test_upserts_are_compacted_to_stay_within_max_commits(spark, tmp_path, pairs):
    table = KeyedTable(spark, tmp_path, KEY_VALUE_SCHEMA, ["key"], max_commits=3)
    for batch_id in range(5):
        table.append(pairs((str(batch_id % 2), batch_id)), f"batch.{batch_id}")
    assert len(table.live_commits()) <= 3
    table.append(pairs(("0", 99)), "batch.0")
    assert collect_as_dict(table.read(), "key", "value") == {"0": 4, "1": 3}


def test_compaction_merges_small_deltas_without_rewriting_base_commit(
    spark, tmp_path, pairs
):
    table = KeyedTable(spark, tmp_path, KEY_VALUE_SCHEMA, ["key"])
    expected = {str(n): n for n in range(40)}
    table.replace(pairs(*expected.items()))
    [base_commit] = table.live_commits()
    for deleted_key in ("1", "2"):
        table.append(pairs(("0", -1)))
        table.append(pairs(("0", int(deleted_key))), removed=pairs((deleted_key, 0)))
        table.compact()
        del expected[deleted_key]
    assert [commit == base_commit for commit in table.live_commits()] == [True, False]
    assert collect_as_dict(table.read(), "key", "value") == {**expected, "0": 2}


def test_checkpoints_are_written_to_shared_dir(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    existing_checkpoints = set(Path(shared_dir).glob("*/rdd-*"))
    df = checkpointed(spark.range(3))
    assert set(Path(shared_dir).glob("*/rdd-*")) - existing_checkpoints
    assert df.count() == 3
    assert new_work_dir(spark, "job").startswith(shared_dir)


def test_cluster_requires_configured_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_single_upsert_is_merged_without_window_function(spark, tmp_path):
    initial_df = spark.createDataFrame(
        [(1, "old"), (2, "old"), (None, "old")], "key int, value string"
    )
    table = KeyedTable(spark, tmp_path, initial_df.schema, ["key"])
    table.replace(initial_df)
    table.append(spark.createDataFrame([(2, "new"), (None, "new")], initial_df.schema))
    assert collect_as_dict(table.read(), "key", "value") == {
        1: "old",
        2: "new",
        None: "new",
    }
    assert "Window" not in get_executed_plan(table.read())
