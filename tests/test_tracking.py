"""Test raw events, canonical events, status mapping and batching with hand-written inputs."""

from __future__ import annotations

import json

import pytest

from orderloom import rules
from orderloom.operators import status_words
from orderloom.operators.batching import batch_events, unbatch_events
from orderloom.operators.canonical_events import (
    canonical_events,
    validate_events,
    tracking_funnel,
    with_iso_time,
)
from orderloom.operators.tracking_events import get_current_events
from tests.comparing import collect_as_dict, collect_column, records
from tests.rows import ACME, BETA, TENANTS, ago, make_input_df, snapshot


@pytest.fixture
def events(spark):
    return lambda *rows, **options: get_current_events(
        make_input_df(spark, "orders_enriched", rows), **options
    )


@pytest.fixture
def tenants(spark):
    return make_input_df(spark, "tenants", TENANTS)


def test_newer_incomplete_snapshot_supersedes_older_complete_snapshot(events):
    events_df = events(
        snapshot("1", processed_at=ago(9)),
        snapshot("1", enrichment_status="PARTIAL"),
        snapshot(
            "2", "CENC", enrichment_status="PARTIAL", items=[{"status_name": "shipped"}]
        ),
        snapshot("3", shipping_info={"shipping_id": 1, "status": "null"}),
        snapshot("4", shipping_info={"status": "shipped"}),
    )
    assert collect_as_dict(events_df, "marketplace_order_id", "event_status") == {
        "2": "En Tránsito"
    }


def test_each_field_comes_from_first_item_that_provides_it(events):
    items = [
        {"status_name": "pendiente", "shipping_address": {"region": "Sur"}},
        {
            "shipping_address": {"city": "Alto", "region": "Norte"},
            "fulfillment": {"notes": "frágil"},
        },
        {"status_description": "later", "tracking_number": ""},
    ]
    [event] = records(events(snapshot("1", "CENC", items=items)))
    details = event["event_location"], event["notes"], event["tracking_number"]
    assert details == ("Alto, Sur", "frágil", "")


def test_status_priority_can_be_overridden(events):
    returned_order = snapshot("1", "FALA", items=[{"status": "Returned"}])
    priority = rules.StatusPriority(
        (("returned", ("returned",)), *rules.STATUS_PRIORITIES["fala"].rungs), "unknown"
    )
    assert records(events(returned_order)) == []
    assert collect_column(
        events(returned_order, ladders={"fala": priority}), "event_status"
    ) == ["returned"]


def test_rejection_reasons_apply_in_priority_order(events, tenants):
    raw_df = events(
        snapshot("\xa0", company_id=None),
        snapshot("2", company_id="\t", processed_at=None),
        snapshot(
            "3", shipping_info={"shipping_id": 1, "status": " "}, processed_at=None
        ),
        snapshot("4", company_id="Acme", processed_at=None),
        snapshot("5", company_id="acme "),
        snapshot("6"),
    )
    assert collect_as_dict(
        validate_events(raw_df, tenants), "marketplace_order_id", "reason"
    ) == {
        "\xa0": "missing_order_id",
        "2": "missing_company",
        "3": "missing_status",
        "4": "missing_timestamp",
        "5": "unknown_tenant",
        "6": None,
    }


def test_funnel_counts_are_zero_for_empty_input(spark, tenants):
    funnel_df = tracking_funnel(make_input_df(spark, "orders_enriched", []), tenants)
    expected = dict.fromkeys([*rules.TRACKING_MARKETPLACES, "all"], 0)
    assert collect_as_dict(funnel_df, "marketplace", "orders") == expected


def test_all_batches_except_last_are_full(events, tenants):
    snapshots = [
        snapshot(
            f"{n:03d}", processed_at=ago(n), company_id="beta" if n % 5 == 0 else "acme"
        )
        for n in range(250)
    ]
    valid_df = canonical_events(
        validate_events(events(*snapshots), tenants)
    ).checkpoint()
    batches_df = batch_events(valid_df)
    assert collect_as_dict(batches_df, "batch_no", "event_count") == {
        1: 100,
        2: 100,
        3: 50,
    }
    assert collect_as_dict(batches_df, "batch_no", "order_ids")[3] == [
        str(n) for n in range(200, 250)
    ]
    assert json.loads(collect_as_dict(batches_df, "batch_no", "body")[1])["events"][
        0
    ] == {
        "marketplace_order_id": "000",
        "marketplace": "meli",
        "company_id": BETA,
        "event_status": "dispatched",
        "event_timestamp": "2026-04-06T15:00:00+00:00",
        "courier_name": "Mercado Envíos",
    }
    assert records(unbatch_events(batches_df).drop("batch_no")) == records(
        with_iso_time(valid_df)
    )

    tenant_batches = records(batch_events(valid_df, 150, group_by=["company_id"]))
    batch_sizes = [
        (row["company_id"], row["batch_no"], row["event_count"])
        for row in tenant_batches
    ]
    assert batch_sizes == [(ACME, 1, 150), (ACME, 2, 50), (BETA, 1, 50)]


def test_status_catalog_includes_unused_and_excludes_unmapped_statuses(spark):
    items = [
        {"status": raw_status}
        for raw_status in ("Acknowledged", " acknowledged", "creado", "???")
    ]
    snapshots_df = make_input_df(
        spark, "orders_enriched", [snapshot("1", "WALM", items=items)]
    )
    alias = {
        "alias_id": 1,
        "marketplace": "walm",
        "raw_status": "Creado",
        "status": "pending",
    }
    catalog = records(
        status_words.build_status_catalog(
            snapshots_df, make_input_df(spark, "status_aliases", [alias])
        )
    )
    assert [tuple(row.values()) for row in catalog if row["occurrences"]] == [
        ("walm", "pending", "creado", "marketplace_alias", 1),
        ("walm", "ready_to_ship", "acknowledged", "built_in", 2),
    ]
    assert (
        len(catalog) == 4 * sum(map(len, rules.RAW_STATUSES_BY_CANONICAL.values())) + 1
    )
