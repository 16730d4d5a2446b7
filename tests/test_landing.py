"""Tests for landing file ingestion: lossless, idempotent loads and quarantine of invalid records."""

from __future__ import annotations

import shutil
from itertools import groupby

import pyarrow.parquet as pq
import pytest

from orderloom.functions.json_values import parse_json_record
from orderloom.operators.versions import get_latest_snapshots
from orderloom.sources.inputs import Inputs
from orderloom.sources.landing import snapshot_log, walm_log
from orderloom.sources.schemas import SNAPSHOT
from tests.comparing import collect_column, get_executed_plan, records
from tests.rows import ago, write_landing_file, snapshot, walm_order


@pytest.mark.parametrize(
    ("table", "loader"),
    [("orders_enriched", snapshot_log), ("walm_raw_orders", walm_log)],
)
def test_load_is_lossless_and_idempotent(spark, tmp_path, hostile_dir, table, loader):
    source_df = Inputs(spark, str(hostile_dir)).read(table)
    rows = records(source_df)
    loader(spark, tmp_path / "log").load(
        write_landing_file(tmp_path / "landing", "a.jsonl", rows[::2])
    )
    for _ in range(2):
        loader(spark, tmp_path / "log").load(
            write_landing_file(tmp_path / "landing", "b.jsonl", rows[1::2])
        )
    log = loader(spark, tmp_path / "log")
    assert records(log.table.read().select(source_df.columns)) == rows
    assert records(log.quarantine.read()) == []


def test_malformed_lines_are_quarantined(spark, tmp_path):
    # Synthetic, deliberately malformed lines.
    invalid_lines = [
        "7",
        "[{}]",
        "null",
        '{"order_id": "cut',
        '{"processed_at": "soon"}',
        "{} {}",
    ]
    log = snapshot_log(spark, tmp_path / "log")
    log.load(
        write_landing_file(
            tmp_path / "landing", "a.jsonl", [snapshot("1"), "", *invalid_lines]
        )
    )
    assert collect_column(log.table.read(), "marketplace_order_id") == ["1"]
    assert sorted(collect_column(log.quarantine.read(), "line")) == invalid_lines


def test_layout_clusters_by_tenant_and_supports_partition_pruning(spark, tmp_path):
    rows = [
        snapshot(
            str(n),
            ["MELI", "FALA"][n % 2],
            company_id=str(n % 3),
            processed_at=ago(n * 20),
        )
        for n in range(200)
    ]
    log = snapshot_log(spark, tmp_path / "log")
    log.load(write_landing_file(tmp_path / "landing", "a.jsonl", rows))
    part_files = list(tmp_path.glob("log/table/*/processed_date=*/*.parquet"))
    assert len({part_file.parent for part_file in part_files}) == 4
    for part_file in part_files:
        cluster_keys = pq.read_table(
            part_file, columns=["marketplace", "company_id"]
        ).to_pylist()
        contiguous_groups = [tuple(key.values()) for key, _ in groupby(cluster_keys)]
        assert len(contiguous_groups) == len(set(contiguous_groups))
    plan = get_executed_plan(get_latest_snapshots(log.table.read(), since=ago(65)))
    assert (
        ">= 2026-04-06)" in plan.split("PartitionFilters")[1].split("PushedFilters")[0]
    )


def test_records_with_wrong_schema_or_field_types_are_quarantined(spark, tmp_path):
    valid_record = snapshot("1", note="a key too many")
    other_record = walm_order("1")
    for loader, id_key, time_key in (
        (snapshot_log, "marketplace_order_id", "processed_at"),
        (walm_log, "purchaseOrderId", "created_at"),
    ):
        # Synthetic, deliberately malformed lines.
        invalid_lines = [
            other_record,
            {**valid_record, time_key: 1775487600000},
            {**valid_record, id_key: {"a": 1}},
        ]
        invalid_lines.append("{},null]}")
        if loader is walm_log:
            invalid_lines.append(walm_order("2", {"item": {"sku": ["nested"]}}))
        log = loader(spark, tmp_path / id_key)
        log.load(
            write_landing_file(
                tmp_path / time_key, "a.jsonl", [valid_record, *invalid_lines]
            )
        )
        assert collect_column(log.read(), id_key) == ["1"]
        assert log.quarantine.read().count() == len(invalid_lines)
        valid_record, other_record = other_record, valid_record


def test_json_fast_path_matches_full_validation(spark):
    # Synthetic edge cases and deliberately malformed lines.
    valid_lines = [
        '{"order_id":null}',
        '{"order_id": "1", "processed_at": "2026-04-06T12:00:00.5-03:00"}',
        '{"order_id":"1","order_id":"2"}',
        '{"order_id":"1","misfit":"x"}',
        '{"items":"' + r"\"é\\é" * 50_000 + '"}',
    ]
    invalid_lines = [
        '{"order_id":1}',
        '{"order_id":"1",}',
        '{"order_id":"1"}{"order_id":"2"}',
        r'{"order_id":"\\","items":["x"]}',
        r'{"order_id":"\q"}',
        '{"order_id":"\t"}',
        '{"ORDER_ID":"1"}',
        '{"processed_at":"2026"}',
        '{"processed_at":"2026-02-30","order_id":"1"}',
    ]
    # A leading space bypasses the fast path and forces per-field type validation.
    lines = [
        (index, line, f" {line}")
        for index, line in enumerate(valid_lines + invalid_lines)
    ]
    parsed_df = spark.createDataFrame(
        lines, "number int, plain string, padded string"
    ).select(
        "number",
        *(
            parse_json_record(name, SNAPSHOT).alias(name)
            for name in ("plain", "padded")
        ),
    )
    for index, plain, padded in parsed_df.collect():
        assert plain == padded and (plain is not None) == (index < len(valid_lines))
    assert "coalesce(CASE WHEN RLIKE(plain" in get_executed_plan(parsed_df)


def test_lookback_lists_only_files_from_recent_commits(spark, tmp_path):
    log = snapshot_log(spark, tmp_path / "log")
    log.load(
        write_landing_file(
            tmp_path / "landing",
            "a.jsonl",
            [snapshot("old", processed_at=ago(hours=99))],
        )
    )
    [old_commit] = (tmp_path / "log/table").iterdir()
    for commit_no in range(2, 500):
        shutil.copytree(
            old_commit,
            old_commit.with_name(
                old_commit.name.replace("000000001", f"{commit_no:09d}", 1)
            ),
        )
    log.load(write_landing_file(tmp_path / "landing", "b.jsonl", [snapshot("new")]))
    recent_df = log.read(since=ago(20))
    assert (
        collect_column(recent_df, "marketplace_order_id") == ["new"]
        and len(recent_df.inputFiles()) == 1
    )
    assert len(log.table.commits()) == 500
