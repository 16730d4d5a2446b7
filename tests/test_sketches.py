"""Test that approximate queries stay within their error bounds of the exact results."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right

import pytest

from orderloom.operators.sketches import maybe_registered, registry_filter
from orderloom.plans import audits, audits_sql
from tests.comparing import collect_as_dict, collect_column, records, run_duckdb_query
from tests.rows import make_input_df, registered


@pytest.fixture(params=["realistic", "hostile"])
def data_dir(request, data_root, hostile_dir) -> str:
    return str(hostile_dir if request.param == "hostile" else data_root / "sf0.1")


def test_approx_active_orders_within_error_bounds(spark, data_dir):
    approx_rows = records(audits.approx_active_orders(spark, data_dir))
    exact_rows = run_duckdb_query(audits_sql.EXACT_ACTIVE_ORDERS, data_dir)
    num_within_tolerance = 0
    for approx_row, exact_row in zip(approx_rows, exact_rows, strict=True):
        exact_count = exact_row.pop("orders")
        error = abs(approx_row.pop("approx_orders") - exact_count)
        assert approx_row == exact_row
        assert error <= max(3, 0.15 * exact_count)
        num_within_tolerance += error <= max(2, 0.05 * exact_count)
    assert num_within_tolerance >= 0.99 * len(exact_rows)


def test_approx_ingest_lag_quantiles_within_error_bounds(spark, data_dir):
    approx_rows = records(audits.approx_ingest_lag_quantiles(spark, data_dir))
    exact_rows = run_duckdb_query(audits_sql.EXACT_INGEST_LAGS, data_dir)
    for approx_row, exact_row in zip(approx_rows, exact_rows, strict=True):
        lags = exact_row["lags"]
        assert (approx_row["company_id"], approx_row["events"]) == (
            exact_row["company_id"],
            len(lags),
        )
        for percentile in (50, 95, 99):
            lag = approx_row[f"p{percentile}_seconds"]
            assert lag in lags
            assert bisect_right(lags, lag) >= math.floor(
                (percentile / 100 - 0.005) * len(lags)
            )
            assert bisect_left(lags, lag) < math.ceil(
                (percentile / 100 + 0.005) * len(lags)
            )


def test_approx_hot_keys_within_error_bounds(spark, data_dir):
    hot_keys = {
        (r["dimension"], r["value"]): r
        for r in records(audits.approx_hot_keys(spark, data_dir))
    }
    for exact_row in run_duckdb_query(audits_sql.EXACT_KEY_COUNTS, data_dir):
        count = exact_row["occurrences"]
        total = exact_row["total"]
        if approx_row := hot_keys.pop(
            (exact_row["dimension"], exact_row["value"]), None
        ):
            assert count >= 0.005 * total and approx_row["total"] == total
            assert abs(approx_row["approx_count"] - count) <= 0.0025 * total
        else:
            assert count < 0.01 * total
    assert hot_keys == {}


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark, data_dir):
    matches = audits.registered_order_prefilter(spark, data_dir)
    matches = collect_as_dict(matches, "marketplace_order_id", "maybe_registered")
    registered_ids = {
        row["order_id"] for row in run_duckdb_query("FROM order_registry", data_dir)
    }
    snapshot_rows = run_duckdb_query(
        "SELECT marketplace_order_id AS id FROM orders_enriched", data_dir
    )
    assert matches.keys() == {row["id"] for row in snapshot_rows} - {None}
    assert all(matches[order_id] for order_id in matches.keys() & registered_ids)
    unregistered_flags = [
        matches[order_id] for order_id in matches.keys() - registered_ids
    ]
    assert sum(unregistered_flags) <= 0.02 * len(unregistered_flags) + 5


def test_registry_filter_uses_under_two_bytes_per_order(spark):
    filter_df = registry_filter(
        spark.range(50_000).selectExpr("string(id) AS order_id")
    ).checkpoint()
    assert 64 * filter_df.count() < 2 * 50_000
    unregistered_df = spark.range(50_000, 100_000).selectExpr(
        "string(id) AS marketplace_order_id"
    )
    assert (
        maybe_registered(unregistered_df, filter_df).filter("maybe_registered").count()
        < 500
    )


def test_empty_registry_filter_matches_no_orders(spark):
    filter_df = registry_filter(
        make_input_df(spark, "order_registry", [registered(None)])
    )
    orders_df = spark.createDataFrame([("1",), ("",)], "marketplace_order_id string")
    assert collect_column(
        maybe_registered(orders_df, filter_df), "maybe_registered"
    ) == [False, False]
