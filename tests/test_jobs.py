"""Tests for scheduled jobs and backfills: their outputs and their behavior on reruns."""

from __future__ import annotations

import json
import uuid
from datetime import date, timedelta

import pytest

from orderloom.functions.statuses import BUILT_IN_STATUSES
from orderloom.jobs.backfill import DateRange, backfill_orders, backfill_tracking
from orderloom.jobs.order_feed import run_order_feed
from orderloom.jobs.tracking_feed import run_tracking_feed, sync_to_history
from orderloom.operators.batching import unbatch_events
from orderloom.plans.defaults import AS_OF
from orderloom.sources.history_table import HistoryTable
from orderloom.sources.inputs import Inputs
from orderloom.sources.receivers import Sender
from orderloom.streaming.tracking_feed import TrackingFeedStream
from tests.comparing import collect_as_dict, collect_column, records
from tests.rows import (
    BETA,
    ago,
    make_input_df,
    registered,
    snapshot,
    walm_order,
    write_tables,
)


@pytest.fixture
def inputs(spark, tmp_path):
    snapshots = [
        snapshot("1"),
        snapshot("2", items=[{"quantity": 1}, {"quantity": "dos"}]),
        snapshot("3", items=[{}]),
        snapshot("4", company_id="nobody"),
        snapshot("old", processed_at=ago(hours=30)),
    ]
    registry = [registered("1"), registered("2", BETA)]
    data_dir = write_tables(
        tmp_path / "data",
        orders_enriched=snapshots,
        walm_raw_orders=[walm_order("5")],
        order_registry=registry,
    )
    return Inputs(spark, data_dir)


def test_order_feed_continues_after_failures_and_is_idempotent(inputs, tmp_path):
    inbox_dir = tmp_path / "inbox"
    output_dir = tmp_path / "orders"
    inbox_dir.mkdir()

    def handle_request(request):
        (inbox_dir / uuid.uuid4().hex).write_text(request.body)
        return (400, "no") if request.key == "2" else (201, "")

    for _ in range(2):
        run = run_order_feed(
            inputs,
            output_dir,
            as_of=AS_OF,
            walm_tenant="acme",
            sender=Sender(handle_request),
        )
    errors = ["Order 2 (meli): Failed: 400 - no"]
    assert records(run.summary) == [
        {"total_orders": 4, "successful": 3, "failed": 1, "errors": errors}
    ]
    assert collect_column(run.unreadable_items, "raw_value") == ["dos"]
    assert collect_as_dict(run.rejected_orders, "order_id", "reason") == {
        "3": "missing_quantity"
    }
    outbox_lines = [
        line
        for part in output_dir.glob("outbox/*/*.json")
        for line in part.read_text().splitlines()
    ]
    assert sorted(outbox_lines) == sorted(
        path.read_text() for path in inbox_dir.iterdir()
    )
    assert sorted(json.loads(line)["order"] for line in outbox_lines) == [
        "1",
        "2",
        "4",
        "C5",
    ]


def test_strict_order_feed_fails_before_writing_output(inputs, tmp_path):
    with pytest.raises(ValueError, match="dos"):
        run_order_feed(
            inputs, tmp_path / "orders", as_of=AS_OF, walm_tenant="acme", strict=True
        )
    assert not (tmp_path / "orders").exists()


def test_tracking_feed_accounts_for_every_event(inputs, tmp_path):
    sender = Sender(lambda request: (200, "") if request.key == "1" else (404, "gone"))
    for _ in range(2):
        run = run_tracking_feed(
            inputs, tmp_path / "events", as_of=AS_OF, batch_size=2, sender=sender
        )
    assert records(run.summary) == [
        {
            "fetched": 4,
            "valid": 3,
            "batches": 2,
            "successful": 2,
            "skipped": 0,
            "failed": 1,
            "errors": ["Batch 2: Failed: 404 - gone"],
        }
    ]
    assert collect_column(run.rejected_events, "reason") == ["unknown_tenant"]
    assert len(list(tmp_path.glob("events/outbox/commit=*"))) == 1


def test_feeds_succeed_with_empty_lookback_window(inputs, tmp_path):
    empty_window = {"as_of": AS_OF, "lookback": timedelta(0)}
    order_run = run_order_feed(
        inputs, tmp_path / "orders", walm_tenant="acme", **empty_window
    )
    tracking_run = run_tracking_feed(inputs, tmp_path / "events", **empty_window)
    for run in (order_run, tracking_run):
        [summary] = records(run.summary)
        assert not any(summary.values()) and None not in summary.values()
        assert records(run.outbox) == []


def test_tracking_feed_fails_fast_on_invalid_status_mapping(inputs, tmp_path):
    statuses = BUILT_IN_STATUSES.extended([("meli", "extraviado", "lost")])
    with pytest.raises(ValueError, match="lost"):
        run_tracking_feed(inputs, tmp_path / "events", as_of=AS_OF, statuses=statuses)
    assert not (tmp_path / "events").exists()


def test_overlapping_syncs_upsert_without_duplicates(spark, inputs, tmp_path):
    history = HistoryTable(spark, tmp_path / "history")
    first_sync = sync_to_history(inputs, history, tmp_path / "sync", as_of=AS_OF)
    counts = {
        "fetched": 4,
        "valid": 3,
        "created": 1,
        "updated": 0,
        "skipped": 1,
        "errors": 1,
    }
    assert records(first_sync.summary) == [counts]
    second_sync = sync_to_history(inputs, history, tmp_path / "sync", as_of=ago(-15))
    assert records(second_sync.summary) == [{**counts, "created": 0, "updated": 1}]
    [row] = records(history.read())
    assert (row["event_timestamp"], row["created_at"], row["received_at"]) == (
        ago(5),
        AS_OF,
        ago(-15),
    )


def test_backfill_rerun_overwrites_only_requested_day(spark, inputs, tmp_path):
    path = tmp_path / "replayed"
    sunday = date(2026, 4, 5)
    before = records(backfill_tracking(inputs, path).read())
    assert [
        row["marketplace_order_id"] for row in before if row["run_date"] == sunday
    ] == ["old"]
    monday_rows = [row for row in before if row["run_date"] != sunday]

    def rerun_sunday(*snapshots):
        corrected_inputs = Inputs(
            spark,
            tmp_path / "data",
            orders_enriched=make_input_df(spark, "orders_enriched", snapshots),
        )
        return records(
            backfill_tracking(
                corrected_inputs, path, days=DateRange(sunday, sunday)
            ).read()
        )

    after = rerun_sunday(
        snapshot("new", processed_at=ago(hours=30)), snapshot("not on that day")
    )
    assert [row["marketplace_order_id"] for row in after if row not in monday_rows] == [
        "new"
    ]
    assert records(spark.read.parquet(str(path))) == after
    assert rerun_sunday() == monday_rows


def test_backfill_lookback_extends_into_previous_day(spark, tmp_path):
    snapshots = [
        snapshot("1", processed_at=ago(2, hours=15)),
        snapshot("2", processed_at=ago(hours=17)),
    ]
    inputs = Inputs(spark, write_tables(tmp_path / "data", orders_enriched=snapshots))
    monday = DateRange(date(2026, 4, 6), date(2026, 4, 6))
    backfill_df = backfill_orders(
        inputs, tmp_path / "replayed", walm_tenant="acme", days=monday
    ).read()
    assert collect_as_dict(backfill_df, "run_at", "order_id") == {
        ago(hours=15): "1",
        ago(hours=14): "1",
    }


def test_order_feed_sends_after_dry_run_and_applies_corrected_tenant(inputs, tmp_path):
    run_order_feed(inputs, tmp_path, as_of=AS_OF, walm_tenant="typo")
    options = {"as_of": AS_OF, "sender": Sender(lambda request: (400, "no"))}
    live_run = run_order_feed(inputs, tmp_path, walm_tenant="typo", **options)
    assert collect_column(live_run.summary, "failed") == [4]
    corrected_run = run_order_feed(inputs, tmp_path, walm_tenant="acme", **options)
    assert collect_as_dict(corrected_run.outbox, "order", "client_id")["C5"] == "acme"


def test_large_alias_table_is_applied_in_batch_and_streaming(spark, tmp_path):
    aliases = [
        {"alias_id": n, "raw_status": f"w{n}", "status": "returned"}
        for n in range(5_000)
    ]
    order_snapshot = snapshot("1", shipping_info={"shipping_id": 7, "status": "W4999"})
    data_dir = write_tables(
        tmp_path / "data", orders_enriched=[order_snapshot], status_aliases=aliases
    )
    inputs = Inputs(spark, data_dir)
    default_run = run_tracking_feed(inputs, tmp_path, as_of=AS_OF)
    aliased_run = run_tracking_feed(inputs, tmp_path, as_of=AS_OF, with_aliases=True)
    stream = TrackingFeedStream(
        inputs, tmp_path / "stream", with_aliases=True, by_tenant=True
    )
    stream.catch_up()
    outboxes = [default_run.outbox, aliased_run.outbox, stream.outbox.read()]
    sent_statuses = [
        collect_column(unbatch_events(outbox), "event_status") for outbox in outboxes
    ]
    assert sent_statuses == [["pending"], ["returned"], ["returned"]]


def test_tracking_feed_rejects_batch_size_above_store_limit(inputs, tmp_path):
    with pytest.raises(ValueError, match="101"):
        run_tracking_feed(inputs, tmp_path, as_of=AS_OF, batch_size=101)
