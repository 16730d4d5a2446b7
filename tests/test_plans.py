"""Tests for the physical plan properties that determine how the queries scale."""

from __future__ import annotations

import re

import pytest

from orderloom.plans import delivery, orders, shipments, store, tracking
from tests.comparing import get_executed_plan, settings


@pytest.fixture
def plan(spark, data_root):
    def explain(query) -> str:
        verbose_conf = {
            "spark.sql.maxMetadataStringLength": 2000,
            "spark.sql.debug.maxToStringFields": 500,
        }
        with settings(spark, verbose_conf):
            result_df = query(spark, str(data_root / "sf0.01"))
            return result_df._jdf.queryExecution().executedPlan().toString()

    return explain


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (orders.unified_order_lines, ["processed_at", "created_at"]),
        (tracking.unified_tracking_events, ["processed_at"]),
        (shipments.status_daily_counts, ["received_at"]),
    ],
)
def test_lookback_filter_is_pushed_down_to_scan(plan, query, columns):
    pushed_filters = " ".join(re.findall(r"PushedFilters: \[(.*?)\]", plan(query)))
    assert all(f"GreaterThanOrEqual({name}," in pushed_filters for name in columns)


def test_all_marketplaces_share_one_scan_and_one_shuffle(plan):
    events_plan = plan(tracking.canonical_tracking_events)
    assert (
        events_plan.count("orders_enriched.parquet") == count_shuffles(events_plan) == 1
    )
    assert "partial_max" in events_plan


@pytest.mark.parametrize("query", [orders.cenc_order_lines, orders.walm_order_lines])
def test_deduplication_within_snapshot_adds_no_shuffle(plan, query):
    assert count_shuffles(plan(query)) == 1


def test_documents_add_two_shuffles_after_version_deduplication(plan):
    documents_plan = plan(orders.order_documents)
    assert documents_plan.count("orders_enriched.parquet") == 1
    assert count_shuffles(documents_plan) == 2 + 2


@pytest.mark.parametrize(
    "query", [orders.order_documents, tracking.canonical_tracking_events]
)
def test_each_payload_is_parsed_once_without_python_udfs(plan, query):
    query_plan = plan(query)
    assert query_plan.count("from_json(") == 3
    assert not re.search("Python|InArrow|InPandas", query_plan)


def test_unused_payload_columns_are_pruned(plan):
    [schema] = re.findall(r"ReadSchema: (.*)", plan(tracking.item_status_rollup))
    assert "items" in schema and "shipping_info" not in schema


@pytest.mark.parametrize(
    "query", [delivery.order_delivery_summary, delivery.batch_delivery_summary]
)
def test_error_limit_is_applied_before_shuffle(plan, query):
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan(query))


def test_reports_avoid_redundant_scans_of_large_tables(plan):
    reconciliation_plan = plan(store.history_reconciliation)
    assert (
        reconciliation_plan.count("shipment_tracking.parquet") == 1
        and count_shuffles(reconciliation_plan) <= 5
    )
    assert plan(delivery.run_metrics).count("partial_max_by") == 1


def test_adapter_reuses_shuffle_of_built_in_marketplaces(spark, data_root):
    lines_df = orders.custom_marketplace_lines(spark, str(data_root / "sf0.001"))
    assert "ReusedExchange" in get_executed_plan(lines_df)
