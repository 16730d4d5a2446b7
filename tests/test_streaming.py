"""Test that streams match the batch results regardless of micro-batch boundaries and restarts."""

from __future__ import annotations

import re
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from orderloom.operators.batching import unbatch_events
from orderloom.operators.order_documents import from_payloads
from orderloom.plans import (
    delivery_sql,
    orders_sql,
    shipments_sql,
    store_sql,
    tracking_sql,
)
from orderloom.plans.defaults import AS_OF, WALM_TENANT
from orderloom.session import checkpointed
from orderloom.sources.feed_log import FeedLog
from orderloom.sources.history_table import HistoryTable
from orderloom.sources.inputs import SCHEMAS, Inputs
from orderloom.sources.receivers import Sender
from orderloom.sources.tables import Table
from orderloom.streaming.counts import ErrorAlertStream, StatusCountsStream
from orderloom.streaming.ingest import DedupeStream, IngestStream
from orderloom.streaming.order_feed import OrderFeedStream
from orderloom.streaming.silence import SilentShipmentStream
from orderloom.streaming.snapshots import CurrentOrdersStream, PollWindowStream
from orderloom.streaming.sync_latency import SyncLatencyStream
from orderloom.streaming.tracking_feed import TrackingFeedStream
from tests.comparing import (
    assert_matches_sql,
    collect_as_dict,
    collect_column,
    records,
    settings,
)
from tests.rows import ago, event, request, snapshot, stored, write_table, write_tables

STREAMED_TABLES = (
    "orders_enriched",
    "walm_raw_orders",
    "shipment_tracking",
    "ingest_requests",
    "delivery_attempts",
)


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": 2}):
        yield


@pytest.fixture(scope="module")
def in_thirds(spark, hostile_dir, tmp_path_factory) -> Inputs:
    """Split each streamed adversarial table into three micro-batches; only requests are sorted."""
    data_dir = tmp_path_factory.mktemp("thirds")
    for name in SCHEMAS:
        rows = pq.read_table(hostile_dir / f"{name}.parquet").to_pylist()
        if name == "ingest_requests":
            rows.sort(key=lambda row: (row["received_at"], row["request_id"]))
        chunk_size = len(rows) // 3 + 1 if name in STREAMED_TABLES else len(rows)
        for start in range(0, len(rows), chunk_size):
            write_table(data_dir, name, rows[start : start + chunk_size])
    return Inputs(spark, str(data_dir), max_files_per_trigger=1)


@pytest.fixture
def run_with_a_stop(monkeypatch):
    """Fail a stream right after it commits its second micro-batch to a table, then restart it."""

    def run(make_stream, fail_after_table: str):
        original_write = Table._write

        def write_then_fail(table, rows, label, full):
            commit = original_write(table, rows, label, full)
            if label.endswith(".1") and table.path.endswith(f"/{fail_after_table}"):
                raise RuntimeError("stopped on purpose")
            return commit

        with monkeypatch.context() as patch:
            patch.setattr(Table, "_write", write_then_fail)
            with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                make_stream().catch_up()
        stream = make_stream()
        stream.catch_up()
        return stream

    return run


@pytest.mark.parametrize(
    ("kind", "table", "sql"),
    [
        (CurrentOrdersStream, "orders", orders_sql.CURRENT_ORDERS),
        (PollWindowStream, "windows", orders_sql.POLL_WINDOW_SNAPSHOTS),
        (DedupeStream, "events", store_sql.FIRST_EVENT_COPIES),
        (StatusCountsStream, "counts", shipments_sql.STATUS_COUNTS),
        (ErrorAlertStream, "rates", delivery_sql.DELIVERY_ERROR_RATES),
        (SyncLatencyStream, "versions", delivery_sql.SYNC_LATENCIES),
    ],
    ids=[
        "current orders",
        "poll windows",
        "unique events",
        "counts",
        "error rates",
        "latency",
    ],
)
def test_output_tables_match_batch_after_restart(
    in_thirds, hostile_dir, tmp_path, run_with_a_stop, kind, table, sql
):
    stream = run_with_a_stop(lambda: kind(in_thirds, tmp_path), table)
    assert_matches_sql(stream.read(), sql, hostile_dir)


def test_silent_shipments_match_batch_after_restart(
    in_thirds, hostile_dir, tmp_path, run_with_a_stop
):
    stream = run_with_a_stop(lambda: SilentShipmentStream(in_thirds, tmp_path), "spans")
    assert_matches_sql(stream.read(AS_OF), shipments_sql.SILENT_SHIPMENTS, hostile_dir)


@pytest.mark.parametrize("table", ["sources", "orders"])
def test_order_documents_match_batch_after_restart(
    in_thirds, hostile_dir, tmp_path, run_with_a_stop, table
):
    stream = run_with_a_stop(
        lambda: OrderFeedStream(in_thirds, tmp_path, walm_tenant=WALM_TENANT), table
    )
    assert_matches_sql(stream.read(), orders_sql.ORDER_DOCUMENTS, hostile_dir)
    sent_documents = records(from_payloads(stream.outbox.read()))
    assert all(document in sent_documents for document in records(stream.read()))


def test_tracking_events_match_batch_after_restart(
    in_thirds, hostile_dir, tmp_path, run_with_a_stop
):
    stream = run_with_a_stop(
        lambda: TrackingFeedStream(in_thirds, tmp_path, batch_size=7), "orders"
    )
    assert_matches_sql(
        stream.read(), tracking_sql.CANONICAL_TRACKING_EVENTS, hostile_dir
    )
    sent_events = records(unbatch_events(stream.outbox.read()).drop("batch_no"))
    assert all(current_event in sent_events for current_event in records(stream.read()))
    assert max(collect_column(stream.outbox.read(), "event_count")) == 7
    assert len(stream.outbox.commits()) == 3


def test_history_matches_batch_after_restart(
    spark, in_thirds, hostile_dir, tmp_path, run_with_a_stop
):
    history = HistoryTable(spark, tmp_path / "history")
    history.replace(in_thirds.read("shipment_tracking"))
    history_df = run_with_a_stop(
        lambda: IngestStream(in_thirds, tmp_path, history), "history"
    ).read()
    sql = f"SELECT * EXCLUDE (stored_id) FROM ({store_sql.HISTORY_AFTER_INGEST})"
    assert_matches_sql(history_df.drop("id"), sql, hostile_dir)
    replies_df = (
        Table(spark, tmp_path / "replies")
        .read()
        .drop("created_ids", "updated_ids", "reason")
    )
    assert_matches_sql(replies_df, store_sql.INGEST_REPLIES, hostile_dir)


@pytest.fixture
def live(spark, tmp_path):
    """Return a factory for a stream over empty tables and a function that runs one micro-batch."""

    def make_stream(stream_cls, table_name: str, **options):
        stream = stream_cls(
            Inputs(spark, write_tables(tmp_path / "data")),
            tmp_path / "stream",
            **options,
        )

        def process_batch(*rows):
            write_table(tmp_path / "data", table_name, rows)
            stream.catch_up()

        return stream, process_batch

    return make_stream


def test_stale_and_duplicate_snapshots_emit_no_events(live):
    stream, process_batch = live(TrackingFeedStream, "orders_enriched")
    delivered_info = {"shipping_id": 7, "status": "delivered"}
    process_batch(snapshot("1"), snapshot("2"))
    process_batch(
        snapshot("1"), snapshot("2", processed_at=ago(9), shipping_info=delivered_info)
    )
    process_batch(
        snapshot("1", processed_at=ago(1), shipping_info=delivered_info),
        snapshot("2", processed_at=ago(1), company_id="nobody"),
    )
    sent_statuses = collect_column(unbatch_events(stream.outbox.read()), "event_status")
    assert sent_statuses == ["delivered", "dispatched", "dispatched"]
    assert collect_as_dict(stream.read(), "marketplace_order_id", "event_status") == {
        "1": "delivered"
    }
    assert collect_column(stream.rejected_events.read(), "reason") == ["unknown_tenant"]


def test_packs_are_updated_or_deleted_when_members_change(live):
    stream, process_batch = live(OrderFeedStream, "orders_enriched", walm_tenant="acme")

    def make_member(
        sku: str, pack_id: str, minutes_ago: int, quantity: int | None = 1
    ) -> dict:
        items = [{"seller_sku": sku, "quantity": quantity}]
        return snapshot(
            sku,
            items=items,
            custom_fields={"pack_id": pack_id},
            processed_at=ago(minutes_ago),
        )

    def get_skus_by_pack() -> dict:
        return collect_as_dict(
            stream.read().select("order_id", "sku.seller_sku"), "order_id", "seller_sku"
        )

    process_batch(
        make_member("A", "P", 9),
        make_member("C", "Q", 9),
        make_member("D", "same", 9),
        make_member("E", "R", 9),
    )
    process_batch(
        make_member("B", "P", 8), make_member("C", "P", 8), make_member("D", "same", 8)
    )
    assert get_skus_by_pack() == {"P": ["A", "B", "C"], "same": ["D"], "R": ["E"]}
    process_batch(
        make_member("A", "Q", 7),
        make_member("B", "too late", 30),
        make_member("E", "R", 7, quantity=None),
        snapshot("without an order number", "FALA"),
    )
    assert get_skus_by_pack() == {"P": ["B", "C"], "Q": ["A"], "same": ["D"]}
    assert collect_column(stream.outbox.read(), "order") == [
        "P",
        "P",
        "P",
        "Q",
        "Q",
        "R",
        "same",
    ]
    reasons = collect_as_dict(stream.rejected_orders.read(), "order_id", "reason")
    assert reasons == {"R": "missing_quantity", None: "missing_order_id"}


def test_change_detection_reads_digests_instead_of_full_documents(
    spark, live, monkeypatch
):
    stream, process_batch = live(OrderFeedStream, "orders_enriched", walm_tenant="acme")
    process_batch(snapshot("1"))
    read_schemas = []

    def capture_scans_and_checkpoint(df):
        plan = df._jdf.queryExecution().executedPlan().toString()
        read_schemas.extend(re.findall(r"ReadSchema: struct<(order_id:.*)", plan))
        return checkpointed(df)

    monkeypatch.setattr(
        "orderloom.streaming.order_feed.checkpointed", capture_scans_and_checkpoint
    )
    process_batch(snapshot("1", processed_at=ago(1)))
    assert "order_id:string,digest:bigint,is_tombstone:boolean>" in read_schemas
    assert not any(
        "shipping_id" in schema or "sku" in schema for schema in read_schemas
    )
    assert stream.outbox.read().count() == 1


def test_inactivity_triggers_alert_and_late_event_retracts_it(live):
    stream, process_batch = live(
        SilentShipmentStream, "shipment_tracking", patience=timedelta(hours=10)
    )
    process_batch(stored(1, "r1", "dispatched", ago(hours=20)))
    assert records(stream.read(ago(1, hours=10))) == []
    assert collect_as_dict(stream.read(ago(hours=10)), "order_id", "resumed_at") == {
        "r1": None
    }
    process_batch(stored(2, "r1", "delivered", ago(hours=1)))
    assert collect_as_dict(stream.read(AS_OF), "order_id", "resumed_at") == {
        "r1": ago(hours=1)
    }
    process_batch(stored(3, "r1", "in_transit", ago(hours=10)))
    assert records(stream.read(AS_OF)) == []


@pytest.mark.parametrize(("max_lateness", "kept"), [(None, 3), (timedelta(hours=2), 2)])
def test_late_event_is_dropped_only_when_max_lateness_is_set(live, max_lateness, kept):
    stream, process_batch = live(
        DedupeStream, "ingest_requests", max_lateness=max_lateness
    )
    process_batch(request(1, event()))
    late_events = [
        event(event_timestamp=timestamp)
        for timestamp in ("2026-04-06 13:00:00", "2026-01-01")
    ]
    process_batch(request(2, event(notes="repeat"), *late_events))
    assert collect_column(stream.read(), "notes") == [None] * kept


def test_window_closes_after_max_lateness(live):
    stream, process_batch = live(
        PollWindowStream, "orders_enriched", max_lateness=timedelta(hours=1)
    )
    process_batch(snapshot("1", processed_at=ago(10)))
    process_batch(
        snapshot("1", processed_at=ago(11)), snapshot("2", processed_at=ago(hours=5))
    )
    assert collect_as_dict(stream.read(), "marketplace_order_id", "snapshots") == {
        "1": 2
    }


def test_stream_with_sender_delivers_outbox_and_logs_attempts(spark, live, tmp_path):
    sender = Sender(lambda request: (201, "queued"))
    log = FeedLog(spark, tmp_path / "log")
    stream, process_batch = live(
        TrackingFeedStream, "orders_enriched", sender=sender, log=log
    )
    process_batch(snapshot("1"))
    assert collect_column(stream.outcomes.read(), "message") == ["Failed: 201 - queued"]
    attempts_df = log.attempts.read().join(log.runs.read(), ["run_id", "feed"])
    assert collect_as_dict(attempts_df, "feed", "response_text") == {
        "tracking": "queued"
    }


def test_state_store_excludes_payloads_and_ties_are_resolved_from_table(
    spark, live, tmp_path
):
    stream, process_batch = live(CurrentOrdersStream, "orders_enriched")
    for buyer in "bca":
        process_batch(snapshot("1", buyer_info=buyer))
    assert collect_as_dict(stream.read(), "buyer_info", "snapshots") == {"c": 3}
    state_df = spark.read.format("statestore").load(str(tmp_path / "stream/checkpoint"))
    state_values_df = state_df.select("value.*").drop("marketplace_order_id")
    assert "string" not in state_values_df.schema.simpleString()


@pytest.mark.parametrize("kind", [StatusCountsStream, SilentShipmentStream])
def test_micro_batch_reads_only_affected_week_partitions(live, tmp_path, kind):
    stream, process_batch = live(kind, "shipment_tracking")
    process_batch(
        stored(1, "r1", "dispatched", ago(hours=900)),
        stored(2, "r2", "dispatched", ago(60)),
    )
    oldest_file = min(tmp_path.glob("stream/*/commit=*/week=*/*.parquet"))
    original_bytes = oldest_file.read_bytes()
    oldest_file.write_text("made unreadable on purpose")
    process_batch(stored(3, "r2", "dispatched", ago(59)))
    oldest_file.write_bytes(original_bytes)
    assert stream.read().count() == 2


def test_stream_with_trigger_interval_keeps_running(live, tmp_path):
    stream, _ = live(CurrentOrdersStream, "orders_enriched")
    query = stream.start(every="100 milliseconds")
    try:
        for expected in (1, 2):
            write_table(tmp_path / "data", "orders_enriched", [snapshot("1")])
            query.processAllAvailable()
            assert collect_column(stream.read(), "snapshots") == [expected]
    finally:
        query.stop()
