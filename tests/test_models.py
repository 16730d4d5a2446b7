"""Tests for the models: holdout accuracy, data leakage and insufficient training data."""

from __future__ import annotations

import random
import statistics

import numpy as np
import pytest

from orderloom.models.alias_suggestions import suggest_aliases
from orderloom.models.outcome_odds import compute_outcome_probabilities
from orderloom.operators.status_words import apply_aliases
from orderloom.plans import forecasts, shipments_sql
from orderloom.plans.defaults import TRAINING_END
from orderloom.rules import CANONICAL_STATUSES
from orderloom.sources.inputs import Inputs
from orderloom.sources.tables import Table
from tests.comparing import (
    collect_as_dict,
    collect_column,
    records,
    settings,
    run_duckdb_query,
)
from tests.rows import ago, make_input_df, registered, snapshot, stored, write_tables

PAST, PRESENT = 400, 200


def test_late_orders_get_higher_risk_scores(spark, data_root, tmp_path):
    scored = records(
        forecasts.late_delivery_risk(spark, str(data_root / "sf0.1"), folder=tmp_path)
    )
    outcomes = run_duckdb_query(
        shipments_sql.ORDER_PROMISE_OUTCOMES, data_root / "sf0.1"
    )
    assert {row["marketplace_order_id"]: row["was_late"] for row in scored} == {
        row["marketplace_order_id"]: {"late": True, "on_time": False}.get(
            row["outcome"]
        )
        for row in outcomes
        if row["promised_at"] and row["order_created_at"]
        if row["order_created_at"] >= TRAINING_END
    }
    late_risks, on_time_risks = (
        [r["risk"] for r in scored if r["was_late"] is label] for label in (True, False)
    )
    auc = (np.sign(np.subtract.outer(late_risks, on_time_risks)).mean() + 1) / 2
    assert auc > 0.85
    assert collect_column(
        Table(spark, tmp_path / "quality").read(), "area_under_roc"
    ) == [pytest.approx(auc)]


def test_delivery_time_estimates_beat_median_baseline(spark, data_root, tmp_path):
    predictions = records(
        forecasts.delivery_time_estimate(
            spark, str(data_root / "sf0.1"), folder=tmp_path
        )
    )
    shipments = run_duckdb_query(
        shipments_sql.DISPATCHED_SHIPMENTS, data_root / "sf0.1"
    )
    holdout_hours = {
        s["order_id"]: s["took"]
        for s in shipments
        if s["dispatched_at"] >= TRAINING_END
    }
    assert {
        row["order_id"]: row["actual_hours"] for row in predictions
    } == holdout_hours
    training_hours = [
        s["took"]
        for s in shipments
        if s["order_id"] not in holdout_hours and s["took"] is not None
    ]
    median = statistics.median(training_hours)
    delivered = [row for row in predictions if row["actual_hours"] is not None]
    mae = statistics.mean(
        abs(row["predicted_hours"] - row["actual_hours"]) for row in delivered
    )
    baseline_mae = statistics.mean(
        abs(median - row["actual_hours"]) for row in delivered
    )
    assert mae < 0.75 * baseline_mae
    [metrics] = records(Table(spark, tmp_path / "quality").read())
    assert metrics.pop("iterations") > 25, "the fit runs until it converges"
    assert list(metrics.values()) == pytest.approx(
        [len(delivered), mae, median, baseline_mae]
    )


def shipped(data_dir, *orders: tuple[int, str | None, float]) -> str:
    """Write input tables for orders given as (age in hours, courier, delivery hours) tuples."""
    snapshots, history = [], []
    for n, (age, courier, hours) in enumerate(orders):
        shipping = {"logistic_type": courier}
        snapshots.append(
            snapshot(str(n), order_created_at=ago(hours=age), shipping_info=shipping)
        )
        history.append(
            stored(2 * n, f"r{n}", "dispatched", ago(hours=age), courier_name=courier)
        )
        history.append(stored(2 * n + 1, f"r{n}", "delivered", ago(hours=age - hours)))
    registry = [registered(str(n)) for n in range(len(orders))]
    return write_tables(
        data_dir,
        orders_enriched=snapshots,
        shipment_tracking=history,
        order_registry=registry,
    )


@pytest.mark.parametrize(
    "query", [forecasts.late_delivery_risk, forecasts.delivery_time_estimate]
)
def test_scores_are_independent_of_holdout_labels_and_partitioning(
    spark, tmp_path, query
):
    training_orders = [(PAST, "fast", 10), (PAST, "slow", 90)] * 15

    def compute_scores(dir_name: str, hours: float) -> list[float]:
        holdout_orders = [
            (PRESENT, courier, hours) for courier in ("fast", "unseen", None, "slow")
        ]
        result_df = query(
            spark, shipped(tmp_path / dir_name, *training_orders, *holdout_orders)
        )
        return [row[result_df.columns[-1]] for row in records(result_df)]

    fast, unseen, missing, slow = baseline_scores = compute_scores("quick", 1)
    assert 0 < fast < unseen == missing < slow
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        assert compute_scores("slow", 150) == baseline_scores


@pytest.mark.parametrize(("past", "hours"), [([], None), ([(PAST, "any", 10)], 10.0)])
def test_models_fall_back_with_insufficient_training_data(spark, tmp_path, past, hours):
    data_dir = shipped(tmp_path, *past, (PRESENT, "any", 99))
    assert collect_column(forecasts.late_delivery_risk(spark, data_dir), "risk") == [
        0.5
    ]
    assert collect_column(
        forecasts.delivery_time_estimate(spark, data_dir), "predicted_hours"
    ) == [hours]


def test_models_return_valid_scores_on_dirty_data(spark, hostile_dir):
    risks = collect_column(
        forecasts.late_delivery_risk(spark, str(hostile_dir), ago(30)), "risk"
    )
    assert risks and all(0 <= risk <= 1 for risk in risks)
    estimates = collect_column(
        forecasts.delivery_time_estimate(spark, str(hostile_dir)), "predicted_hours"
    )
    assert estimates and all(0 <= hours < np.inf for hours in estimates)
    suggestions = records(forecasts.status_alias_suggestions(spark, str(hostile_dir)))
    assert suggestions and all(0 < row["confidence"] <= 1 for row in suggestions)
    assert {row["suggested_status"] for row in suggestions} <= set(CANONICAL_STATUSES)


def test_outcome_probabilities_use_per_tenant_markov_chain(spark):
    transitions = [
        ("a", "b"),
        ("a", "delivered"),
        ("b", "a"),
        ("b", "returned"),
        ("b", "stuck"),
    ]
    rows = [
        ("large", *transition) for transition in [*transitions, ("delivered", "a")]
    ] + [("small", "a", "cancelled")]
    transitions_df = spark.createDataFrame(
        rows, "company_id string, from_status string, to_status string"
    )
    actual = [
        list(row.values())[2:]
        for row in records(compute_outcome_probabilities(transitions_df, moves=3))
    ]
    expected = [
        [2, 1 / 2 + 1 / 12, 0, 1 / 6],
        [3, 1 / 6, 0, 1 / 3 + 1 / 18],
        [1, 0, 1, 0],
    ]
    assert actual == list(map(pytest.approx, expected))


def test_alias_suggestions_use_spelling_and_context(spark):
    lifecycles = [
        ["pending", "handling", "shipped", "delivered"],
        ["pending", "handling", "shipped", "not_delivered", "returned"],
        ["pending", "cancelled"],
    ]
    # Synthetic unmapped statuses: a typo, two with no spelling similarity, and a negation.
    status_variants = {
        "cancelled": "Canceld",
        "handling": "zzyx",
        "shipped": "qoq",
        "not_delivered": "no entregado",
    }
    rng, snapshots = random.Random(2), []
    for order_id in range(240):
        for step, known_status in enumerate(lifecycles[order_id % 3]):
            status = (
                status_variants.get(known_status, known_status)
                if rng.random() < 0.2
                else known_status
            )
            snapshots.append(
                snapshot(
                    str(order_id),
                    processed_at=ago(-step),
                    shipping_info={"status": status},
                )
            )
    input_dfs = make_input_df(spark, "orders_enriched", snapshots), make_input_df(
        spark, "status_aliases", []
    )
    assert collect_as_dict(
        suggest_aliases(*input_dfs), "raw_status", "suggested_status"
    ) == {
        "canceld": "cancelled",
        "zzyx": "ready_to_ship",
        "qoq": "dispatched",
        "no entregado": "delivery_failed",
    }


def test_alias_suggestions_recover_held_out_aliases(spark, data_root):
    inputs = Inputs(spark, str(data_root / "sf0.1"))
    aliases_df = inputs.read("status_aliases")
    suggestions_df = suggest_aliases(
        inputs.read("orders_enriched"), aliases_df.limit(0)
    )
    labeled_rows = records(
        apply_aliases(suggestions_df, aliases_df).filter("source != 'default'")
    )
    correct_count = sum(
        row["occurrences"]
        for row in labeled_rows
        if row["suggested_status"] == row["status"]
    )
    assert correct_count > 0.5 * sum(row["occurrences"] for row in labeled_rows)
