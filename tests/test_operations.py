"""Tests for feed logging and the jobs that recover failed, missed or skipped records."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.errors import AnalysisException

from orderloom.jobs.backfill import backfill_orders
from orderloom.jobs.history_checks import update_history_with_checks
from orderloom.jobs.order_feed import run_order_feed
from orderloom.jobs.redelivery import redeliver_orders
from orderloom.jobs.replay import replay_skipped_events
from orderloom.jobs.tracking_feed import run_tracking_feed
from orderloom.operators.feri import feri_lines
from orderloom.operators.monitoring import tenant_health
from orderloom.plans import delivery, operations
from orderloom.plans.defaults import AS_OF
from orderloom.sources.feed_log import FeedLog
from orderloom.sources.history_table import HistoryTable
from orderloom.sources.inputs import Inputs
from orderloom.sources.landing import snapshot_log
from orderloom.sources.receivers import Sender
from orderloom.sources.schemas import REGISTRY_ENTRY
from orderloom.sources.tables import Table
from orderloom.streaming.order_feed import OrderFeedStream
from tests.comparing import collect_column, get_executed_plan, records
from tests.rows import (
    ACME,
    BETA,
    ago,
    event,
    write_landing_file,
    registered,
    request,
    snapshot,
    stored,
    write_table,
    write_tables,
)


def values(df, *columns: str) -> list[tuple]:
    return [tuple(row.values()) for row in records(df.select(*columns))]


def test_both_feeds_log_every_attempt_with_new_ids(spark, tmp_path):
    existing_attempt = {"send_id": 90, "attempt_no": 1, "run_id": 7}
    data_dir = write_tables(
        tmp_path / "data",
        orders_enriched=[snapshot("2"), snapshot("5")],
        delivery_attempts=[existing_attempt],
        feed_runs=[{"run_id": 95}],
    )
    new_attempts_df = operations.logged_feed_runs(spark, data_dir, folder=str(tmp_path))
    send_times = [AS_OF + timedelta(seconds=seconds) for seconds in range(4)]
    attempt_columns = [
        "order_id",
        "batch_no",
        "attempt_no",
        "sent_at",
        "http_status",
        "error_kind",
    ]
    assert values(new_attempts_df, "feed", "lookback_minutes", *attempt_columns) == [
        ("orders", 65, "2", None, 1, send_times[0], None, "timeout"),
        ("orders", 65, "2", None, 2, send_times[1], None, "timeout"),
        ("orders", 65, "2", None, 3, send_times[3], 200, None),
        ("orders", 65, "5", None, 1, send_times[0], None, "connection"),
        ("tracking", 20, None, 1, 1, send_times[0], None, "timeout"),
        ("tracking", 20, None, 1, 2, send_times[1], 200, None),
    ]
    run_ids, send_ids = (
        set(collect_column(new_attempts_df, name)) for name in ("run_id", "send_id")
    )
    assert (len(run_ids), len(send_ids)) == (2, 3) and min(run_ids | send_ids) > 95
    assert operations.logged_feed_runs(spark, data_dir, folder=str(tmp_path)).isEmpty()
    assert FeedLog(spark, tmp_path / "log").attempts.read().count() == 1 + 6


def test_failed_sends_are_reported_and_dequeued_after_redelivery(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", orders_enriched=[snapshot(order_id) for order_id in "123"]
    )
    inputs = Inputs(spark, data_dir)
    log = FeedLog(spark, tmp_path / "log")

    def make_sender(accepted_ids: str) -> Sender:
        return Sender(lambda request: (200 if request.key in accepted_ids else 429, ""))

    def redeliver(delay_minutes: int, accepted_ids: str) -> list[tuple]:
        options = {
            "as_of": ago(-delay_minutes),
            "walm_tenant": None,
            "sender": make_sender(accepted_ids),
        }
        report_df = redeliver_orders(
            inputs, log, tmp_path / "again", **options
        ).report()
        return values(report_df, "order_id", "outcome", "failed_sends")

    run_order_feed(
        inputs,
        tmp_path,
        as_of=AS_OF,
        walm_tenant=None,
        sender=make_sender("1"),
        log=log,
    )
    metrics_df = delivery.run_metrics(spark, Inputs(spark, **log.tables()))
    assert values(metrics_df, "runs", "units", "failed_units") == [(1, 3, 2)]
    assert redeliver(1, "2") == [("2", "delivered", 0), ("3", "failed", 2)]
    assert redeliver(2, "3") == [("3", "delivered", 0)]
    assert delivery.order_redelivery_queue(
        spark, Inputs(spark, **log.tables())
    ).isEmpty()


def test_failed_fetches_and_empty_runs_are_logged(spark, tmp_path):
    inputs = Inputs(spark, str(tmp_path / "data"))
    log = FeedLog(spark, tmp_path / "log")
    with pytest.raises(AnalysisException):
        run_tracking_feed(inputs, tmp_path / "out", as_of=AS_OF, log=log)
    write_tables(tmp_path / "data")
    run_tracking_feed(inputs, tmp_path / "out", as_of=AS_OF, log=log)
    failed_run, empty_run = records(log.runs.read())
    assert "PATH_NOT_FOUND" in failed_run["query_error"]
    assert empty_run["query_error"] is None and empty_run["query_ms"] > 0
    assert log.attempts.read().isEmpty()


def test_recovery_sends_missed_events_in_per_tenant_batches(spark, tmp_path):
    ages = {
        "superseded": [50, 45],
        "in an outage": [90, 90],
        "seen": [41],
        "still due": [20],
    }
    snapshots = [
        snapshot(order_id, processed_at=ago(age))
        for order_id in ages
        for age in ages[order_id]
    ]
    snapshots += [snapshot("of beta", company_id="beta", processed_at=ago(30))]
    successful_run = {"feed": "tracking", "started_at": ago(40), "lookback_minutes": 20}
    runs = [
        successful_run,
        successful_run,
        {**successful_run, "started_at": ago(25), "query_error": "down"},
    ]
    data_dir = write_tables(tmp_path, orders_enriched=snapshots, feed_runs=runs)
    sent_df = operations.missed_event_recovery(
        spark, data_dir, folder=str(tmp_path / "out")
    )
    assert values(
        sent_df, "marketplace_order_id", "company_id", "batch_no", "event_timestamp"
    ) == [
        ("in an outage", ACME, 1, ago(90).isoformat()),
        ("of beta", BETA, 1, ago(30).isoformat()),
        ("superseded", ACME, 1, ago(50).isoformat()),
    ]
    summary_df = Table(spark, tmp_path / "out/summary").read()
    assert values(summary_df, "batches", "successful") == [(2, 3)]


def test_skipped_events_are_replayed_once_orders_are_registered(spark, tmp_path):
    requests = [
        request(1, event("known"), event("logged", notes="first"), event("later")),
        request(2, event("logged", courier_name="Posta"), event("foreign")),
    ]
    snapshots = [
        snapshot("known"),
        snapshot("logged"),
        snapshot("foreign", company_id="beta"),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        ingest_requests=requests,
        order_registry=[registered("known")],
        orders_enriched=snapshots,
    )
    replayed_df = operations.skipped_event_replay(spark, data_dir, str(tmp_path))
    assert values(
        replayed_df, "marketplace_order_id", "outcome", "courier_name", "notes"
    ) == [
        ("foreign", "error", None, None),
        ("later", "skipped", None, None),
        ("logged", "created", "Posta", "first"),
        ("logged", "updated", "Posta", "first"),
    ]

    write_table(tmp_path / "data", "orders_enriched", [snapshot("later")])
    registry = Table(spark, tmp_path / "registry", REGISTRY_ENTRY)
    history = HistoryTable(spark, tmp_path / "history")
    for _ in range(2):
        next_replay = replay_skipped_events(
            Inputs(spark, data_dir),
            registry,
            history,
            tmp_path / "ingest",
            tmp_path / "replay",
            "next",
        )
        assert values(next_replay.event_outcomes, "position", "outcome") == [
            (3, "created")
        ]
    assert collect_column(registry.read(), "order_id") == [
        "foreign",
        "known",
        "later",
        "logged",
    ]
    assert history.read().count() == 3 and next_replay.still_skipped.isEmpty()


def test_adapter_is_consistent_across_backfill_batch_and_streaming(spark, tmp_path):
    def make_feri_snapshot(order_id: str, quantity: object, **columns) -> dict:
        return snapshot(order_id, "FERI", items=[{"unidades": quantity}], **columns)

    snapshots = [
        make_feri_snapshot("1", 2),
        make_feri_snapshot("2", "dos"),
        make_feri_snapshot("3", 1, processed_at=ago(9)),
        snapshot("3"),
    ]
    data_dir = write_tables(tmp_path / "data", orders_enriched=snapshots)
    documents_df = operations.marketplace_onboarding(
        spark, data_dir, folder=str(tmp_path)
    )
    assert collect_column(documents_df, "job") == [
        "backfill",
        "backfill",
        "run",
        "stream",
    ]
    distinct_df = documents_df.drop("job", "run_at").distinct()
    assert values(distinct_df, "order_id", "market_place", "sku.quantity") == [
        ("1", "feri", [2])
    ]
    quarantine_tables = [
        Table(spark, tmp_path / job / "rejected_orders") for job in ("run", "stream")
    ]
    for rejected_df in (
        *map(Table.read, quarantine_tables),
        spark.read.parquet(str(tmp_path / "rejected")),
    ):
        assert set(values(rejected_df, "order_id", "reason")) == {
            ("2", "missing_quantity")
        }

    invalid_options = {
        "walm_tenant": None,
        "adapters": {"feri": lambda df, *passthrough_columns: feri_lines(df)},
    }
    for job in (backfill_orders, OrderFeedStream):
        with pytest.raises(ValueError, match="adapter for 'feri'"):
            job(Inputs(spark, data_dir), tmp_path / "refused", **invalid_options)


def test_history_checks_report_each_update_stage(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        order_registry=[registered("1"), registered("2", BETA)],
        shipment_tracking=[stored(1, "r1", "pending", ago(99))],
        ingest_requests=[request(1, event())],
    )
    inputs = Inputs(spark, data_dir)
    history = HistoryTable(spark, tmp_path / "history")
    history.replace(inputs.read("shipment_tracking"))
    snapshots = [
        *map(snapshot, "13"),
        snapshot("2", company_id="beta", processed_at=ago(21)),
    ]
    landing = write_landing_file(tmp_path / "landing", "a.jsonl", snapshots)
    log = snapshot_log(spark, tmp_path)
    checks_df = update_history_with_checks(
        inputs, landing, log, history, tmp_path, as_of=AS_OF
    )
    assert set(values(checks_df, "*")) == {
        ("start", ACME, 1, 1, 0, 1),
        ("ingested", ACME, 2, 1, 1, 1),
        ("synced", ACME, 3, 1, 2, 0),
        *((stage, BETA, 0, 0, 0, 1) for stage in ("start", "ingested", "synced")),
    }


def run_update_with_checks(spark, base_dir, snapshots, **tables):
    inputs = Inputs(spark, write_tables(base_dir / "data", **tables))
    history = HistoryTable(spark, base_dir / "history")
    log = snapshot_log(spark, base_dir)
    history.replace(inputs.read("shipment_tracking"))
    landing = write_landing_file(base_dir / "landing", "a.jsonl", snapshots)
    return update_history_with_checks(
        inputs, landing, log, history, base_dir, as_of=AS_OF
    )


def test_history_checks_do_not_recompute_order_lookup_or_merge(
    spark, tmp_path, monkeypatch
):
    plans = []

    def spy_tenant_health(*args):
        health_df = tenant_health(*args)
        plans.append(get_executed_plan(health_df))
        return health_df

    monkeypatch.setattr(
        "orderloom.jobs.history_checks.tenant_health", spy_tenant_health
    )
    run_update_with_checks(
        spark,
        tmp_path,
        [snapshot("1")],
        order_registry=[registered("1")],
        shipment_tracking=[stored(1, "r1", "pending", ago(99))],
        ingest_requests=[request(1, event())],
    )
    assert ["Join" in plan for plan in plans] == [False] * 3
    # A history table without upserts has nothing to merge, so its files are scanned directly.
    assert ["FileScan" in plan for plan in plans] == [True, False, False]


def test_history_checks_count_duplicate_cross_tenant_and_null_rows(spark, tmp_path):
    checks_df = run_update_with_checks(
        spark,
        tmp_path,
        [
            snapshot(order_id, shipping_info={"shipping_id": 7, "status": "delivered"})
            for order_id in ("1", "1", "2", "unregistered", None)
        ],
        order_registry=[
            *map(registered, ["1", "1", "2", None]),
            registered("2", None, "r0"),
        ],
        shipment_tracking=[
            *[stored(1, "r1", "pending", ago(99))] * 2,
            stored(2, "r2", "delivered", ago(5), company_id=BETA, received_at=None),
            stored(3, None, None, None, company_id=None),
        ],
        ingest_requests=[request(1, event(), event())],
    )
    assert set(values(checks_df, "*")) == {
        ("start", ACME, 2, 1, 0, 1),
        ("ingested", ACME, 3, 1, 1, 1),
        ("synced", ACME, 4, 1, 2, 0),
        ("start", BETA, 1, 1, 0, 0),
        ("ingested", BETA, 1, 1, 0, 0),
        ("synced", BETA, 1, 1, 1, 0),
        *((stage, None, 1, 0, 0, 0) for stage in ("start", "ingested", "synced")),
    }


def test_history_checks_return_no_rows_for_empty_tables(spark, tmp_path):
    assert run_update_with_checks(spark, tmp_path, []).isEmpty()
