"""Tests that CLI commands run the corresponding jobs with the given options."""

from __future__ import annotations

import json
from datetime import datetime

import pytest

from orderloom.cli import main
from orderloom.jobs.tenant_export import TenantExport
from orderloom.sources.history_table import HistoryTable
from orderloom.sources.inputs import Inputs
from orderloom.sources.tables import Table
from orderloom.streaming.counts import StatusCountsStream
from tests.comparing import collect_as_dict, collect_column
from tests.rows import (
    ACME,
    ago,
    event,
    registered,
    request,
    snapshot,
    stored,
    write_tables,
)

AS_OF = "--as-of 2026-04-06T11:00:00-04:00"


@pytest.fixture
def run(spark, tmp_path, capsys):
    alias = {"alias_id": 1, "raw_status": "shipped", "status": "in_transit"}
    write_tables(
        tmp_path / "data",
        orders_enriched=[snapshot("1"), snapshot("2", processed_at=ago(40))],
        order_registry=[registered("1")],
        shipment_tracking=[stored(n, "r1", "pending", ago(99)) for n in (1, 2)],
        ingest_requests=[request(1, event())],
        status_aliases=[alias],
    )

    def run_command(command: str) -> str:
        """Run a CLI command, expanding ``@name`` to ``tmp_path/name``, and return its stdout."""
        main([arg.replace("@", f"{tmp_path}/") for arg in command.split()], spark)
        return capsys.readouterr().out

    return run_command


def test_tracking_feed_prints_summary(run):
    stdout = run(
        f"tracking-feed --data @data --output @out {AS_OF} --lookback-minutes 45 --batch-size 1"
    )
    assert json.loads(stdout)["batches"] == 2


def test_order_feed_reads_loaded_snapshot_log(run, tmp_path):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "a.jsonl").write_text(
        json.dumps(snapshot("9"), default=datetime.isoformat)
    )
    run("load snapshots --landing @landing --output @log")
    stdout = run(
        f"order-feed --data @data --snapshot-log @log --output @out {AS_OF} --walm-tenant acme"
    )
    assert json.loads(stdout) == {
        "total_orders": 1,
        "successful": 1,
        "failed": 0,
        "errors": [],
    }


def test_history_import_to_export_end_to_end(spark, run, tmp_path):
    run("import-history --data @data --history @history")
    run(f"sync --data @data --history @history --output @sync {AS_OF} --with-aliases")
    assert (
        json.loads(run("ingest --data @data --history @history --output @ingest"))[
            "created"
        ]
        == 1
    )
    run("compact-history --history @history")
    run("export-history --history @history --output @export")
    exported_df = TenantExport(spark, tmp_path / "export").read(ACME)
    assert collect_column(exported_df, "event_status") == [
        "delivered",
        "in_transit",
        "pending",
    ]


@pytest.mark.parametrize(
    ("command", "table", "rows"),
    [
        ("query shipments.order_timeline", "", 2),
        ("monitor current-orders", "orders", 2),
        ("tracking-stream --max-files 1", "outbox", 1),
        ("order-stream --walm-tenant acme", "outbox", 2),
        ("ingest-stream --history @history", "replies", 1),
        (f"recover {AS_OF}", "outbox", 1),
    ],
)
def test_commands_write_output_tables(spark, run, tmp_path, command, table, rows):
    run(f"{command} --data @data --output @out")
    file_format = "json" if table == "outbox" else "parquet"
    assert (
        Table(spark, tmp_path / "out" / table, file_format=file_format).read().count()
        == rows
    )


@pytest.mark.parametrize(
    "command",
    [
        "backfill-orders --walm-tenant acme --adapter feri=orderloom.operators.feri:feri_lines",
        "backfill-tracking --days 2026-04-06 2026-04-06",
    ],
)
def test_backfills_write_plain_parquet(spark, run, tmp_path, command):
    run(f"{command} --data @data --output @out")
    assert spark.read.parquet(str(tmp_path / "out")).count() == 3


def test_query_includes_newly_ingested_event(spark, run, tmp_path):
    run("ingest --data @data --history @history --output @ingest")
    run("query shipments.order_timeline --data @data --history @history --output @out")
    assert collect_column(Table(spark, tmp_path / "out").read(), "event_status") == [
        "delivered"
    ]


def test_monitor_counts_each_history_event_once(spark, run, tmp_path):
    monitor_command = (
        "monitor status-counts --data @data --history @history --output @out"
    )
    history = HistoryTable(spark, tmp_path / "history")
    run("import-history --data @data --history @history")
    run(monitor_command)
    run("ingest --data @data --history @history --output @ingest")
    history.replace(history.read())
    run(monitor_command)
    counts_df = StatusCountsStream(Inputs(spark), tmp_path / "out").read()
    assert collect_as_dict(counts_df, "event_status", "events") == {
        "pending": 2,
        "delivered": 1,
    }


def test_stream_started_before_first_load_reads_committed_snapshots(
    spark, run, tmp_path
):
    monitor_command = (
        "monitor current-orders --data @data --snapshot-log @log --output @out"
    )
    run(monitor_command)
    (tmp_path / "landing").mkdir()
    line = json.dumps(snapshot("9"), default=datetime.isoformat)
    (tmp_path / "landing" / "a.jsonl").write_text(line)
    run("load snapshots --landing @landing --output @log")
    # Simulate an in-progress write, which stages its files in a _temporary directory.
    uncommitted_dir = (
        tmp_path
        / "log"
        / "table"
        / "commit=000000002-add--00000000"
        / "_temporary"
        / "0"
    )
    Inputs(spark, str(tmp_path / "data")).read("orders_enriched").write.parquet(
        str(uncommitted_dir)
    )
    run(monitor_command)
    assert collect_column(
        Table(spark, tmp_path / "out" / "orders").read(), "marketplace_order_id"
    ) == ["9"]


def test_dry_run_rejects_feed_log_option(run):
    with pytest.raises(SystemExit, match="needs --url"):
        run("tracking-feed --data @data --output @out --feed-log @log")
