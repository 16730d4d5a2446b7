"""Tests for the ingest job and the tracking history table it maintains."""

from __future__ import annotations

import re
import uuid

import pytest

from orderloom.jobs.ingest import run_ingest
from orderloom.jobs.tenant_export import TenantExport
from orderloom.operators.history import compute_changed_rows, upsert_events
from orderloom.operators.ingest import extract_accepted_events, validate_requests
from orderloom.operators.registry import resolve_events
from orderloom.sources.history_table import HistoryTable
from orderloom.sources.inputs import Inputs
from orderloom.sources.schemas import EVENT_DETAILS, HISTORY_ROW
from tests.comparing import collect_as_dict, collect_column, get_executed_plan, records
from tests.rows import (
    ACME,
    BETA,
    ago,
    event,
    make_input_df,
    registered,
    request,
    stored,
)

REGISTRY = [registered("1"), registered("1", entry="r1-again"), registered("2", BETA)]


@pytest.fixture
def history(spark, tmp_path):
    return HistoryTable(spark, tmp_path / "history")


@pytest.fixture
def ingest(spark, tmp_path, history):
    def run(*requests, run_id=None):
        input_dfs = make_input_df(spark, "ingest_requests", requests), make_input_df(
            spark, "order_registry", REGISTRY
        )
        return run_ingest(*input_dfs, history, tmp_path / "ingest", run_id)

    return run


def test_validation_reports_rejection_reasons(spark):
    requests_by_reason = {
        None: request(0, *[event(company_id=ACME.upper(), extra={"any": 1})] * 100),
        "bad_payload": request(1, body='{"events": {}}'),
        "empty": request(2),
        "too_many": request(3, *[{}] * 101),
        "missing_field": request(
            4, event(marketplace="feri"), {"marketplace_order_id": "1"}
        ),
        "bad_marketplace": request(
            5, event(company_id="acme"), event(marketplace="MELI")
        ),
        "bad_company_id": request(
            6, event(company_id=f"{ACME}\n", event_timestamp="soon")
        ),
        "bad_timestamp": request(7, event(), event(event_timestamp="2026-04-31")),
    }
    validated_df = validate_requests(
        make_input_df(spark, "ingest_requests", list(requests_by_reason.values()))
    )
    assert collect_as_dict(validated_df, "request_id", "reason") == dict(
        enumerate(requests_by_reason)
    )


def test_handles_new_duplicate_unmatched_cross_tenant_and_invalid_events(
    ingest, history
):
    result = ingest(
        request(1, event(courier_name="Rayo", notes="first")),
        request(2, event(event_timestamp="2026-04-06T10:00:00-04:00", notes="")),
        request(3, event("unknown"), event("2"), event("unknown")),
        request(4, {"marketplace_order_id": "1"}),
    )
    [row] = records(history.read())
    assert uuid.UUID(row["id"]).version == 8
    assert (row["order_id"], row["courier_name"], row["notes"]) == ("r1", "Rayo", "")
    assert (row["created_at"].second, row["received_at"].second) == (1, 2)

    created, duplicate, partial, invalid = records(result.replies)
    assert (created["status"], created["created_ids"]) == ("success", [row["id"]])
    assert (duplicate["created"], duplicate["updated_ids"]) == (0, [row["id"]])
    assert (partial["status"], partial["error_orders"]) == ("partial_success", ["2"])
    assert partial["skipped_orders"] == ["unknown", "unknown"]
    assert (invalid["http_status"], invalid["processed"]) == (400, 0)
    assert collect_column(result.rejected_requests, "body") == [
        '{"events": [{"marketplace_order_id": "1"}]}'
    ]


def test_ingest_is_idempotent(spark, ingest, history):
    duplicate_rows = [
        stored(n, "r1", "delivered", ago(60), notes="kept") for n in (1, 2)
    ]
    history.replace(make_input_df(spark, "shipment_tracking", duplicate_rows))
    ingest_request = request(
        1, event(courier_name="Rayo"), event(event_status="returned")
    )
    ingest(ingest_request)
    first_run_rows = records(history.read())
    assert [(row["courier_name"], row["notes"]) for row in first_run_rows].count(
        ("Rayo", "kept")
    ) == 2
    assert collect_column(ingest(ingest_request).event_outcomes, "outcome") == [
        "updated",
        "updated",
    ]
    assert records(history.read()) == first_run_rows


def test_interrupted_run_leaves_history_intact_and_resumes(
    spark, ingest, history, monkeypatch
):
    history.replace(
        make_input_df(
            spark, "shipment_tracking", [stored(1, "r1", "pending", ago(hours=50))]
        )
    )

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(HistoryTable, "upsert", raise_interrupt)
        ingest(request(1, event()), run_id="night")
    assert collect_column(history.read(), "event_status") == ["pending"]
    assert collect_column(
        ingest(request(1, event()), run_id="night").replies, "created"
    ) == [1]
    assert collect_column(history.read(), "event_status") == ["delivered", "pending"]


def test_events_with_boundary_timestamps_are_stored_once(ingest, history):
    timestamps = (
        "0001-01-01T00:00:00+05:00",
        "1582-10-10",
        "9999-12-31T23:59:59-05:00",
    )
    ingest_request = request(1, *(event(event_timestamp=ts) for ts in timestamps))
    assert collect_column(ingest(ingest_request).replies, "created") == [3]
    assert collect_column(ingest(ingest_request).replies, "updated") == [3]
    assert history.read().count() == 3


def test_upsert_prunes_unaffected_date_partitions(spark, history):
    rows = [stored(day, "r1", "pending", ago(hours=24 * day)) for day in range(5)]
    history.replace(make_input_df(spark, "shipment_tracking", rows))
    affected_df = history.read_for(
        make_input_df(spark, "shipment_tracking", [rows[0], rows[3]])
    )
    assert re.search(
        r"PartitionFilters: \[event_date#\d+ IN \(2026", get_executed_plan(affected_df)
    )
    assert collect_column(affected_df, "id") == [rows[0]["id"], rows[3]["id"]]


def test_upsert_matches_applying_events_sequentially(spark, hostile_dir):
    inputs = Inputs(spark, str(hostile_dir))
    events_df = extract_accepted_events(
        validate_requests(inputs.read("ingest_requests"))
    )
    registry_df = inputs.read("order_registry")
    rows = records(inputs.read("shipment_tracking"))
    merge_key = ("order_id", "event_status", "event_timestamp")
    resolved_events = records(
        resolve_events(events_df, registry_df).dropna(subset="order_id")
    )
    for incoming in sorted(
        resolved_events,
        key=lambda e: (e["received_at"], e["request_id"], e["position"]),
    ):
        matched_rows = [
            row
            for row in rows
            if all(row[name] == incoming[name] for name in merge_key)
        ]
        if not matched_rows:
            rows.append({name: incoming.get(name) for name in HISTORY_ROW.names})
            rows[-1]["created_at"] = incoming["received_at"]
        for row in matched_rows:
            row.update(
                {
                    n: incoming[n]
                    for n in (*EVENT_DETAILS.names, "received_at")
                    if incoming[n] is not None
                }
            )
    merged_df = upsert_events(inputs.read("shipment_tracking"), events_df, registry_df)
    assert records(merged_df.drop("id")) == records(
        make_input_df(spark, "shipment_tracking", rows).drop("id")
    )
    assert merged_df.select("id").distinct().count() == len(rows)


def test_export_isolates_tenants_and_overwrites_previous_export(spark, tmp_path):
    tenants = [ACME, ACME.upper(), "", "../a=b", "x" * 300]
    rows = [
        stored(n, "r1", "pending", ago(), company_id=tenant)
        for n, tenant in enumerate(tenants)
    ]
    export = TenantExport(spark, tmp_path)
    export.write(
        make_input_df(
            spark,
            "shipment_tracking",
            [stored(9, "r2", "pending", ago(), company_id=BETA)],
        )
    )
    export.write(make_input_df(spark, "shipment_tracking", rows))
    assert records(export.read(BETA)) == []
    assert not list(tmp_path.glob(f"tenant={BETA}/**/*.parquet"))
    assert spark.read.parquet(str(tmp_path)).count() == len(rows)
    for row in rows:
        assert collect_column(export.read(row["company_id"]), "id") == [row["id"]]
    assert len(list(tmp_path.glob("tenant=*/*.parquet"))) == len(tenants)


def test_computes_inserts_and_updates_in_single_scan_of_outcomes(
    spark, ingest, history
):
    existing_df = make_input_df(
        spark, "shipment_tracking", [stored(1, "r1", "delivered", ago(60))]
    )
    history.replace(existing_df)
    result = ingest(
        request(1, event(notes="updated"), event(event_status="pending", notes="added"))
    )
    changes_df = compute_changed_rows(result.event_outcomes, existing_df)
    assert collect_as_dict(changes_df, "event_status", "notes") == {
        "delivered": "updated",
        "pending": "added",
    }
    assert get_executed_plan(changes_df).count("FileScan") <= 1
