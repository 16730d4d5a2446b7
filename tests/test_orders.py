"""Tests for latest-version selection, order lines and order documents on hand-written cases."""

from __future__ import annotations

import json

import pytest
from pyspark.sql.functions import col, lit

from orderloom.operators import order_documents as nesting
from orderloom.operators.feri import feri_lines
from orderloom.operators.order_lines import (
    get_current_items,
    order_lines,
    unreadable_items,
)
from orderloom.operators.versions import get_latest_snapshots, get_latest_walm_orders
from orderloom.sources.inputs import Inputs
from tests.comparing import collect_as_dict, collect_column, records
from tests.rows import ago, make_input_df, snapshot, make_walm_line, walm_order


@pytest.fixture
def items(spark):
    def build_items(snapshots=(), walm_orders=(), **options):
        input_dfs = make_input_df(spark, "orders_enriched", snapshots), make_input_df(
            spark, "walm_raw_orders", walm_orders
        )
        return get_current_items(*input_dfs, walm_tenant="acme", **options)

    return build_items


def test_latest_snapshots_deduplicate_by_order_id(spark):
    snapshots_df = make_input_df(
        spark,
        "orders_enriched",
        [
            snapshot("shared", "MELI", processed_at=ago(9)),
            snapshot("shared", "FALA", processed_at=ago(8)),
            snapshot("shared", "WALM", processed_at=None),
            snapshot("tied", "CENC"),
            snapshot("tied", "MELI"),
            snapshot("tied", None),
            snapshot(None, "CENC"),
            snapshot(None, "CENC"),
        ],
    )
    latest = collect_as_dict(
        get_latest_snapshots(snapshots_df), "marketplace_order_id", "marketplace"
    )
    assert latest == {"shared": "FALA", "tied": "MELI", None: "CENC"}
    assert collect_column(
        get_latest_snapshots(snapshots_df, marketplaces=["meli"]),
        "marketplace_order_id",
    ) == ["tied"]
    assert get_latest_snapshots(snapshots_df, per=["marketplace"]).count() == 7


def test_deduplication_is_idempotent_and_commutes_with_lookback_filter(
    spark, hostile_dir
):
    snapshots_df = Inputs(spark, str(hostile_dir)).read("orders_enriched")
    latest_df = get_latest_snapshots(snapshots_df)
    assert records(
        get_latest_snapshots(latest_df.union(snapshots_df).repartition(5))
    ) == records(latest_df)
    recent_df = latest_df.filter(col("processed_at") >= ago(20))
    assert records(get_latest_snapshots(snapshots_df, since=ago(20))) == records(
        recent_df
    )


@pytest.mark.parametrize("created_at", [ago(hours=90), None])
def test_walm_lookback_filters_on_order_date_of_latest_version(spark, created_at):
    versions = [
        walm_order("on the cutoff", ordered=ago(65), created_at=created_at),
        walm_order("old but refreshed", ordered=ago(66)),
        walm_order("redated", ordered=ago(1), created_at=ago(9)),
        walm_order("redated", ordered=ago(99), created_at=ago(8)),
    ]
    recent_df = get_latest_walm_orders(
        make_input_df(spark, "walm_raw_orders", versions), ordered_since=ago(65)
    )
    assert collect_column(recent_df, "purchaseOrderId") == ["on the cutoff"]


def test_meli_logistic_types_map_to_labels(items):
    labels = {
        "self_service": "flex",
        "Blue Express": "bluexpress",
        "drop_off": "drop_off",
        None: "full",
    }
    snapshots = [
        snapshot(str(raw_type), shipping_info={"logistic_type": raw_type})
        for raw_type in labels
    ]
    actual = collect_as_dict(order_lines(items(snapshots)), "order_id", "logistic_type")
    assert actual == {str(raw_type): label for raw_type, label in labels.items()}


def test_cenc_items_are_deduplicated_before_sku_normalization(items):
    skus = ["A", "A", "A-1", "A-1-1", "A-11"]
    order = snapshot("1", "CENC", items=[{"seller_sku": sku} for sku in skus])
    assert collect_column(order_lines(items([order])), "seller_sku") == [
        "A",
        "A",
        "A-1",
        "A-11",
    ]


def test_items_with_unparseable_values_are_quarantined_not_defaulted(items):
    items_df = items(
        [
            snapshot(
                "1", "CENC", items=[{"quantity": "dos"}, {"arrival_date": ""}, {}]
            ),
            snapshot("2", "FALA", shipping_info={"promised_shipping_time": "mañana"}),
        ],
        [
            walm_order(
                "3",
                make_walm_line("A", "1.5", ("Created", "Shipped")),
                make_walm_line("B", "x", ()),
            )
        ],
    )
    assert [tuple(row.values()) for row in records(unreadable_items(items_df))] == [
        ("cenc", "1", 1, "quantity", "dos"),
        ("cenc", "1", 2, "promise", ""),
        ("fala", "2", 1, "promise", "mañana"),
        ("walm", "3", 1, "quantity", "1.5"),
        ("walm", "3", 2, "quantity", "x"),
    ]
    assert collect_as_dict(order_lines(items_df), "order_id", "quantity") == {"1": 1}
    with pytest.raises(ValueError, match="Unreadable order item"):
        unreadable_items(items_df, strict=True)


def test_skips_unknown_marketplaces_and_raises_if_none_remain(items):
    snapshots = [snapshot("1", "MELI"), snapshot("2", "CENC")]
    assert collect_column(
        order_lines(items(snapshots, marketplaces=["nope", "cenc"])), "order_id"
    ) == ["2"]
    for marketplaces in (["nope"], []):
        with pytest.raises(ValueError, match="No known marketplace"):
            items(snapshots, marketplaces=marketplaces)


@pytest.mark.parametrize(
    ("adapters", "complaint"),
    [
        ({"feri": lambda df: feri_lines(df).drop("status")}, "must return"),
        (
            {"feri": lambda df: feri_lines(df).withColumn("quantity", lit(1))},
            "must return",
        ),
        ({"meli": feri_lines}, "built-in"),
    ],
)
def test_rejects_invalid_adapters(items, adapters, complaint):
    with pytest.raises(ValueError, match=complaint):
        items(adapters=adapters)


def test_pack_merges_into_one_document_keeping_last_line_per_sku(items):
    def make_pack_order(order_id: str, age_minutes: int, quantity: int) -> dict:
        order_items = [{"seller_sku": "A", "quantity": quantity}]
        return snapshot(
            order_id,
            items=order_items,
            custom_fields={"pack_id": 9},
            order_created_at=ago(age_minutes),
        )

    lines_df = order_lines(
        items([make_pack_order("1", 60, 2), make_pack_order("2", 90, 3)])
    )
    [document] = records(nesting.documents(nesting.assemble_orders(lines_df)))
    assert (document["order_id"], document["order_created_at"]) == (
        "9",
        "2026-04-06T10:00:00-04:00",
    )
    assert [entry["quantity"] for entry in document["sku"]] == [3]
    summed_df = nesting.documents(
        nesting.assemble_orders(lines_df, on_repeated_sku="sum")
    )
    assert records(summed_df)[0]["sku"][0]["quantity"] == 5


def test_order_rejection_reasons(items):
    snapshots = [
        snapshot("1", "MELI", items=[{"quantity": 1}, {"seller_sku": "B"}]),
        snapshot("2", "CENC", items=[{}], order_created_at=None),
        snapshot("3", "FALA", items=[{}]),
        snapshot("4", "FALA", items=[{}], custom_fields={"order_number": "N4"}),
    ]
    assert collect_as_dict(
        nesting.assemble_orders(order_lines(items(snapshots))), "order_id", "reason"
    ) == {
        "1": "missing_quantity",
        "2": "missing_created_at",
        None: "missing_order_id",
        "N4": None,
    }


def test_payload_serializes_missing_values_explicitly(items):
    lines_df = order_lines(items([snapshot("1", "CENC", items=[{}])]))
    documents_df = nesting.documents(nesting.assemble_orders(lines_df))
    payloads_df = nesting.to_payloads(documents_df)
    expected_entry = {
        "quantity": 1,
        "name": "None",
        "market_place_match_id": "None",
        "order_item_id": "None",
    }
    assert list(
        json.loads(payloads_df.select(nesting.serialize_payload()).first()[0]).items()
    ) == [
        ("order", "1"),
        ("shipping_id", "None"),
        ("status", "paid"),
        ("shipping_status", "active"),
        ("logistic_type", "Unknown"),
        ("market_place", "cenc"),
        ("order_created_at", "2026-04-06T08:00:00-04:00"),
        ("shipping_promise_date", None),
        ("client_id", "acme"),
        ("sku", {"None": expected_entry}),
    ]
    assert records(nesting.from_payloads(payloads_df)) == records(documents_df)
