"""Test report and audit queries on small inputs against hand-computed expected results."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from orderloom.plans import audits, delivery, orders, shipments, store, tracking
from orderloom.plans.defaults import AS_OF
from orderloom.sources.inputs import SCHEMAS, Inputs
from tests.comparing import records
from tests.rows import (
    ACME,
    BETA,
    TENANTS,
    ago,
    event,
    make_input_df,
    registered,
    request,
    snapshot,
    stored,
    make_walm_line,
    walm_order,
    write_tables,
)

MONDAY = date(2026, 4, 6)
TUESDAY = date(2026, 4, 7)


@pytest.fixture
def result(spark, tmp_path):
    """Run a query on the given tables, assert its rows are unique, and return them as a set."""

    def run(query, **tables) -> set[tuple]:
        rows = records(query(spark, write_tables(tmp_path, **tables)))
        row_set = {
            tuple(tuple(v) if isinstance(v, list) else v for v in r.values())
            for r in rows
        }
        assert len(row_set) == len(rows)
        return row_set

    return run


def attempt(
    send_id: int, run: int, status: int, attempt_no: int = 1, **columns
) -> dict:
    fields = {
        "send_id": send_id,
        "attempt_no": attempt_no,
        "run_id": run,
        "http_status": status,
    }
    return {
        "feed": "orders",
        "sent_at": ago(60),
        "marketplace": "meli",
        **fields,
        **columns,
    }


def test_status_daily_counts_are_sorted_by_day_descending(spark):
    rows = [
        stored(1, "r1", "pending", ago(60)),
        stored(2, "r1", "pending", ago(60)),
        stored(3, "r2", "Pending", ago(1)),
        stored(4, "r2", "returned", ago(hours=-9)),
        stored(5, "r3", "pending", ago(60.001)),
        stored(6, "r3", "pending", ago(1), received_at=None),
    ]
    inputs = Inputs(
        spark, shipment_tracking=make_input_df(spark, "shipment_tracking", rows)
    )
    assert shipments.status_daily_counts(spark, inputs).collect() == [
        (TUESDAY, "returned", 1, 1),
        (MONDAY, "Pending", 1, 1),
        (MONDAY, "pending", 2, 1),
    ]


def test_tenant_event_counts(result):
    rows = [
        stored(n, "r1", "pending", ago(age)) for n, age in enumerate([60, 60, 61, -999])
    ]
    rows += [stored(9, "r2", "pending", ago(1), company_id=BETA, received_at=None)]
    assert result(shipments.tenant_event_counts, shipment_tracking=rows) == {(ACME, 3)}


def test_tracking_coverage(result):
    registry = [*map(registered, "123"), registered("4", BETA), registered("5", None)]
    rows = [
        stored(1, "r1", "delivered", ago(5)),
        stored(2, "r1", "pending", ago(5), company_id=BETA),
        stored(3, "r2", "returned", ago(5)),
        stored(4, "r4", "cancelled", ago(5)),
        stored(5, "r5", "Delivered", ago(5)),
        stored(6, "unknown", "pending", ago(5)),
    ]
    assert result(
        shipments.tracking_coverage, order_registry=registry, shipment_tracking=rows
    ) == {
        (ACME, 3, 2, 1, 0.5),
        (BETA, 1, 0, 0, None),
        (None, 1, 1, 1, 1.0),
    }


def test_orders_in_transit(result):
    rows = [
        stored(1, "r1", "dispatched", ago(90), courier_name=" Posta\t"),
        stored(2, "r1", "delivered", ago(10), tracking_number="T1"),
        stored(3, "r1", "in_transit", ago(10), courier_name=" ", company_id=BETA),
        stored(4, "r2", "in_transit", ago(10)),
        stored(5, "r2", "delivery_failed", ago(5)),
        stored(6, "r3", "out_for_delivery", ago(-30)),
    ]
    assert result(shipments.orders_in_transit, shipment_tracking=rows) == {
        ("r1", BETA, "in_transit", ago(10), "Posta", "T1", ago(90), 1.5),
        ("r3", ACME, "out_for_delivery", ago(-30), None, None, ago(-30), -0.5),
    }


def test_order_timeline(result):
    early = ago(1) - timedelta(seconds=0.5)
    rows = [
        stored(2, "r1", "b", ago(1)),
        stored(1, "r1", "b", ago(1)),
        stored(3, "r1", "a", early),
    ]
    assert result(shipments.order_timeline, shipment_tracking=rows) == {
        ("h00003", "r1", ACME, 1, "a", early, None, None, False),
        ("h00001", "r1", ACME, 2, "b", ago(1), "a", 0.5, False),
        ("h00002", "r1", ACME, 3, "b", ago(1), "b", 0.0, True),
    }


def test_on_time_rate(result):
    snapshots = [snapshot(order, order_created_at=ago(hours=50)) for order in "1239"]
    snapshots += [snapshot("4", "CENC", company_id="beta")]
    rows = [
        stored(1, "r1", "delivered", ago(hours=2)),
        stored(2, "r1", "delivered", ago(1)),
        stored(3, "r2", "delivered", ago(119)),
    ]
    assert result(
        shipments.on_time_rate,
        orders_enriched=snapshots,
        order_registry=[*map(registered, "123"), registered("4", BETA)],
        shipment_tracking=rows,
    ) == {
        *(
            (*group, 3, 1, 1, 1, 50.0)
            for group in [(ACME, "meli"), (ACME, None), (None, "meli")]
        ),
        *(
            (*group, 1, 0, 0, 0, None)
            for group in [(BETA, "cenc"), (BETA, None), (None, "cenc")]
        ),
        (None, None, 4, 1, 1, 1, 50.0),
    }


def test_run_metrics(result):
    runs = [
        {"run_id": 1, "feed": "orders", "started_at": ago(60), "query_ms": 300},
        {"run_id": 2, "feed": "orders", "started_at": ago(0), "query_error": "down"},
        {"run_id": 3, "feed": "tracking", "started_at": ago(60), "query_ms": 100},
        {"run_id": 4, "feed": "tracking", "started_at": ago(hours=-9)},
    ]
    batch = {"feed": "tracking", "event_count": 100, "duration_ms": 4_999}
    attempts = [
        attempt(1, 1, 503),
        attempt(1, 1, 201, 2, duration_ms=5_000),
        *[attempt(2, 1, 429)] * 2,
        attempt(3, 3, 200, response_text='{"created": 99, "errors": 1}', **batch),
        attempt(4, 3, 200, **batch),
        attempt(5, 77, 500),
    ]
    assert result(delivery.run_metrics, feed_runs=runs, delivery_attempts=attempts) == {
        ("orders", MONDAY, 2, 1, 1, 2, 1, 1.0, 0.5, False, 300.0),
        ("tracking", MONDAY, 1, 0, 0, 200, 1, 200.0, 0.005, True, 100.0),
        ("tracking", TUESDAY, 1, 0, 0, 0, 0, 0.0, None, None, None),
    }


def test_order_redelivery_documents(result):
    statuses = {"1": [500, 200, 429, 500], "2": [500, 201], "gone": [500]}
    attempts = [
        attempt(
            10 * len(order) + 100 * len(codes) + n,
            1,
            code,
            order_id=order,
            sent_at=ago(9 - n),
        )
        for order, codes in statuses.items()
        for n, code in enumerate(codes)
    ] + [attempt(1, 1, 500, order_id="3", marketplace="fala")]
    selected_columns = ["order_id", "market_place", "sku.seller_sku", "failing_since"]
    actual = result(
        lambda *args: delivery.order_redelivery_documents(*args).select(
            selected_columns
        ),
        orders_enriched=[
            snapshot(order, processed_at=ago(hours=99)) for order in "123"
        ],
        delivery_attempts=attempts,
    )
    assert actual == {("1", "meli", ("A",), ago(7))}


def test_history_compaction(result):
    rows = [
        stored(1, "r1", "a", ago(9), company_id=BETA, received_at=ago(1), notes=""),
        stored(
            2, "r1", "a", ago(9), created_at=ago(20), notes="old", courier_name="kept"
        ),
        stored(3, "r1", "a", ago(9), received_at=None, courier_name="undated"),
        stored(4, "r1", "A", ago(9)),
    ]
    assert result(store.history_compaction, shipment_tracking=rows) == {
        ("h00001", "r1", BETA, "a", ago(9), None, "kept", None, "", ago(1), ago(20), 3),
        ("h00004", "r1", ACME, "A", ago(9), None, None, None, None, ago(9), ago(9), 1),
    }


def test_history_isolation_audit(result):
    owners = [
        ("r1", ACME),
        ("r1", BETA),
        ("r2", ACME),
        ("r3", "stranger"),
        ("r9", "stranger"),
    ]
    rows = [
        stored(n, order, "a", AS_OF, company_id=cid)
        for n, (order, cid) in enumerate(owners)
    ]
    assert result(
        store.history_isolation_audit,
        shipment_tracking=rows,
        order_registry=[
            registered("1"),
            registered("2", None),
            registered("3", "stranger"),
        ],
        tenants=[*TENANTS, {"company_name": "beta renamed", "company_uuid": BETA}],
    ) == {
        ("h00001", "r1", BETA, ACME, "wrong_tenant"),
        ("h00002", "r2", ACME, None, "wrong_tenant"),
        ("h00003", "r3", "stranger", "stranger", "unknown_tenant"),
        ("h00004", "r9", "stranger", None, "unknown_order"),
    }


def test_history_reconciliation(result):
    rows = [
        *(stored(n, "r3", "dispatched", ago(5)) for n in (1, 2)),
        stored(3, "r3", "delivered", ago(1)),
        stored(4, "r4", "dispatched", ago(6)),
        stored(5, "r5", "dispatched", ago(6)),
        stored(6, "r5", "cancelled", ago(6)),
    ]
    registry = [
        registered("1", BETA),
        *map(registered, "2345"),
        registered("2", entry="z"),
    ]
    assert result(
        store.history_reconciliation,
        orders_enriched=[snapshot(order) for order in "012345"],
        order_registry=registry,
        shipment_tracking=rows,
    ) == {
        ("0", "meli", None, "dispatched", None, "unregistered"),
        ("1", "meli", None, "dispatched", None, "unregistered"),
        ("2", "meli", "r2", "dispatched", None, "no_history"),
        ("3", "meli", "r3", "dispatched", "delivered", "stored"),
        ("4", "meli", "r4", "dispatched", "dispatched", "same_status"),
        ("5", "meli", "r5", "dispatched", "cancelled", "different_status"),
    }


def test_unmatched_event_orders(result):
    first, second = (AS_OF + timedelta(seconds=n) for n in (1, 2))
    requests = [
        request(1, event("1"), event("2"), event("2", company_id=ACME.upper())),
        request(2, event("2"), event("3")),
        request(3, event("4"), event("5", marketplace="nowhere")),
    ]
    assert result(
        store.unmatched_event_orders,
        ingest_requests=requests,
        order_registry=[registered("1", BETA)],
        orders_enriched=[snapshot("3", "FERI")] * 2,
    ) == {
        ("meli", "2", ACME, 3, 2, first, second, False),
        ("meli", "3", ACME, 1, 1, second, second, True),
    }


def test_tenant_mismatches(result):
    owners = [
        ("1", BETA),
        ("1", BETA),
        ("1", "a third"),
        ("2", None),
        ("3", BETA),
        ("3", ACME),
    ]
    assert result(
        store.tenant_mismatches,
        ingest_requests=[request(-5, event("1")), request(0, *map(event, "1234"))],
        order_registry=[
            registered(*owner, entry=str(n)) for n, owner in enumerate(owners)
        ],
    ) == {("1", ACME, ("a third", BETA), 2, AS_OF), ("2", ACME, (), 1, AS_OF)}


def test_order_id_bridge(result):
    snapshots = [
        snapshot("1", custom_fields={"pack_id": 70}),
        snapshot("2", "FALA", company_id="nobody"),
        snapshot("3", "CENC"),
        snapshot("4", "WALM"),
        snapshot("5", "FERI"),
        snapshot(" "),
    ]
    assert result(
        store.order_id_bridge,
        orders_enriched=snapshots,
        walm_raw_orders=[walm_order("3"), walm_order("4")],
        order_registry=[
            registered("1"),
            registered("1", entry="a"),
            registered("3", BETA),
        ],
    ) == {
        ("1", "meli", "70", ACME, "a"),
        ("2", "fala", None, None, None),
        ("3", "cenc", "3", ACME, None),
        ("4", "walm", "C4", ACME, None),
    }


def test_order_id_collisions(result):
    snapshots = [
        *[snapshot("1", processed_at=ago(9))] * 2,
        snapshot("1", "FALA"),
        snapshot("1", "FALA", company_id=None, processed_at=None),
        *[snapshot("2")] * 2,
        snapshot(" "),
        snapshot(" ", "FALA"),
    ]
    assert result(audits.order_id_collisions, orders_enriched=snapshots) == {
        ("1", "MELI", "acme", 2, ago(9), True),
        ("1", "FALA", "acme", 1, ago(5), False),
        ("1", "FALA", None, 1, None, True),
    }


def test_payload_key_drift(result):
    # The second shipping_info payload is intentionally truncated JSON.
    snapshots = [
        snapshot(
            "1",
            items=[{"a": 1}, 7, {"a": None, "A": 1}],
            shipping_info={"s": {"deep": 1}},
        ),
        snapshot("2", items=[{"a": 1}], shipping_info='{"s": 1', processed_at=ago(9)),
        snapshot("3", None, items={"x": 1}, shipping_info=None, buyer_info={"b": None}),
    ]
    assert result(audits.payload_key_drift, orders_enriched=snapshots) == {
        ("MELI", "items", "a", 2, ago(9), ago(5)),
        ("MELI", "items", "A", 1, ago(5), ago(5)),
        ("MELI", "shipping_info", "s", 1, ago(5), ago(5)),
        (None, "buyer_info", "b", 1, ago(5), ago(5)),
    }


def test_walm_source_reconciliation(result):
    shipped_line = make_walm_line("A", statuses=("Created", "Shipped"))
    items = {
        "2": [],
        "3": [{}, {}],
        "4": [{"status": "creado"}],
        "5": [{"status": "ENVIADO"}],
    }
    assert result(
        audits.walm_source_reconciliation,
        walm_raw_orders=[walm_order(order, shipped_line) for order in "1345"],
        orders_enriched=[
            snapshot("1"),
            *(snapshot(n, "WALM", items=i) for n, i in items.items()),
        ],
    ) == {
        ("1", 1, None, "Shipped", None, "raw_only"),
        ("2", None, 0, None, "Unknown", "enriched_only"),
        ("3", 1, 2, "Shipped", "Unknown", "lines_differ"),
        ("4", 1, 1, "Shipped", "Created", "status_differs"),
        ("5", 1, 1, "Shipped", "Shipped", "agree"),
    }


def test_product_identity_groups(result):
    edges = [
        ("B", "x"),
        ("C", "x"),
        ("C", "y"),
        ("A", "y"),
        ("D", " "),
        ("E", " "),
        (" ", "x"),
    ]
    items = [
        {"seller_sku": sku, "marketplace_item_id": id_, "quantity": 1}
        for sku, id_ in edges
    ]
    snapshots = [
        snapshot("1", items=items),
        snapshot("2", items=items[:1], company_id="beta"),
        snapshot("3", "FALA", items=[{"seller_sku": "F", "marketplace_sku": "x"}]),
    ]
    assert result(audits.product_identity_groups, orders_enriched=snapshots) == {
        *(("acme", sku, "A", 3, 4) for sku in "ABC"),
        *(("acme", sku, sku, 1, 1) for sku in "DEF"),
        ("beta", "B", "B", 1, 1),
    }


def test_tracking_number_fallback(result):
    shipment = {"shipping_id": 7, "status": "shipped"}
    snapshots = [
        snapshot("1", shipping_info={**shipment, "tracking_number": " "}),
        snapshot("2", shipping_info={**shipment, "tracking_number": ""}),
        snapshot(
            "3", "CENC", items=[{"status_name": "Entregada"}, {"sub_order_id": 31}]
        ),
        snapshot("4", "CENC", items=[{"status_name": "Entregada"}]),
        snapshot("5", "FALA", items=[{"status": "shipped"}]),
        snapshot("6", enrichment_status="FAILED"),
    ]
    assert result(tracking.tracking_number_fallback, orders_enriched=snapshots) == {
        ("1", "meli", " ", "tracking_number"),
        ("2", "meli", "7", "shipping_id"),
        ("3", "cenc", "31", "sub_order"),
        ("4", "cenc", "N/A", "none"),
        ("5", "fala", "N/A", "none"),
    }


def test_cenc_facility_couriers(result):
    facilities = {"1": [None, "3", 1], "2": [7], "3": ["siete", 7], "4": [99]}
    snapshots = [
        snapshot(
            order,
            "CENC",
            items=[{"facility_config_id": facility_id} for facility_id in facility_ids],
            shipping_info={"carrier": " Posta"},
            enrichment_status="FAILED",
        )
        for order, facility_ids in facilities.items()
    ]
    assert result(
        tracking.cenc_facility_couriers,
        orders_enriched=snapshots,
        facilities=[{"facility_id": 7, "courier_name": "Own fleet"}],
    ) == {
        ("1", 3, "Blue Express", " Posta"),
        ("2", 7, "Own fleet", " Posta"),
        ("3", None, None, " Posta"),
        ("4", 99, None, " Posta"),
    }


def test_unmapped_status_report(result):
    def make_snapshot(order_id: str, status: str, **columns) -> dict:
        return snapshot(
            order_id, shipping_info={"shipping_id": 7, "status": status}, **columns
        )

    snapshots = [
        make_snapshot("1", " Extravío"),
        make_snapshot("2", "EXTRAVÍO", company_id=None, processed_at=ago(9)),
        make_snapshot("3", "extravio", company_id="nobody", processed_at=None),
        make_snapshot("4", "created"),
        make_snapshot("5", " "),
    ]
    assert result(tracking.unmapped_status_report, orders_enriched=snapshots) == {
        ("meli", "extravío", 2, 1, ago(9), ago(5)),
        ("meli", "extravio", 1, 1, None, None),
    }


def test_status_normalization(result):
    status_names = ("En Tránsito", "en transito")
    items = [{"status": " Acknowledged", "status_name": name} for name in status_names]
    snapshots = [snapshot("1", code, items=items) for code in ("WALM", "FALA", "CENC")]
    snapshots += [snapshot("1", shipping_info={"status": ""}), snapshot("1", "meli")]
    assert result(tracking.status_normalization, orders_enriched=snapshots) == {
        ("walm", " Acknowledged", "ready_to_ship", True, 2),
        ("fala", " Acknowledged", "pending", True, 2),
        ("cenc", "En Tránsito", "in_transit", True, 1),
        ("cenc", "en transito", "pending", False, 1),
        ("meli", "", "pending", False, 1),
    }


def test_status_alias_catalog(result):
    raw_aliases = [
        (" ", "Lost", "lost"),
        (None, "lost ", "returned"),
        (None, "lost", "cancelled"),
        ("MELI", "lost", "lost"),
        ("meli", "lost", "Returned"),
    ]
    column_names = SCHEMAS["status_aliases"].names
    aliases = [
        dict(zip(column_names, (n, *alias))) for n, alias in enumerate(raw_aliases)
    ]
    assert result(tracking.status_alias_catalog, status_aliases=aliases) == {
        (None, "lost", "returned", 3, ("lost",), True),
        ("meli", "lost", None, 2, ("Returned", "lost"), False),
    }


def test_order_status_periods(result):
    rows = [
        (9, "paid"),
        (8, "paid"),
        (8, "paid"),
        (7, None),
        (6, "a tie's loser"),
        (6, "paid"),
    ]
    snapshots = [
        snapshot("1", processed_at=ago(age), order_status=status)
        for age, status in rows
    ]
    snapshots += [snapshot("1", processed_at=None), snapshot("")]
    assert result(orders.order_status_periods, orders_enriched=snapshots) == {
        ("1", ago(9), ago(7), "paid", 2),
        ("1", ago(7), ago(6), None, 1),
        ("1", ago(6), None, "paid", 1),
    }


def test_overwritten_sku_quantities(result):
    def make_items(*sku_quantities: tuple[str | None, int | None]) -> list[dict]:
        indexed = enumerate(sku_quantities)
        return [
            {"seller_sku": s, "quantity": q, "variation_id": n} for n, (s, q) in indexed
        ]

    snapshots = [
        snapshot(
            "1",
            items=make_items(
                ("A", 5), ("A", -2), ("a", 1), (None, 2**63 - 1), (None, 1)
            ),
        ),
        snapshot("rejected", items=make_items(("A", 1), ("A", 1), ("B", None))),
    ]
    assert result(orders.overwritten_sku_quantities, orders_enriched=snapshots) == {
        ("1", "A", "meli", 2, -2, 3),
        ("1", "None", "meli", 2, 1, None),
    }
