"""Predict the risk of late delivery from features available when an order is placed."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, expr, greatest, lit, log1p

from orderloom.functions.json_values import json_array, json_object, parse_json_column
from orderloom.functions.text import first_non_null_element, folded
from orderloom.functions.times import hours_between
from orderloom.models.linear import FitResult, fit_and_save, time_of_week_bucket
from orderloom.operators.columns import compute_once, alias_columns
from orderloom.operators.promises import classify_promise_outcomes

_FEATURE_COLUMNS = (
    "marketplace",
    "company_uuid",
    "carrier",
    "region",
    "weekday",
    "quarter_day",
    "log_hours_promised",
    "log_items",
)
_CARRIER_KEYS = ("logistic_type", "shipment_provider", "method_code", "carrier")
_REGION_KEYS = ("receiver_address.state", "postal_address.state")
# Floating-point sums across partitions vary slightly between runs; rounding keeps scores stable.
_RISK_DIGITS = 4


def build_order_examples(
    linked_orders: DataFrame, history: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the features of each order with a promised date, and ``was_late`` if delivered.

    Statuses and tracking events are not used as features.
    """
    parsed_df = compute_once(
        linked_orders,
        shipping=parse_json_column(
            "shipping_info", json_object(*_CARRIER_KEYS, *_REGION_KEYS)
        ),
        goods=parse_json_column(
            "items", json_array("carrier", "shipping_address.region")
        ),
    )
    carrier = coalesce(
        *(f"shipping.{k}" for k in _CARRIER_KEYS),
        first_non_null_element("goods.carrier"),
    )
    region = coalesce(
        *(f"shipping.{key}" for key in _REGION_KEYS),
        first_non_null_element("goods.shipping_address.region"),
        parse_json_column(
            "buyer_info", json_object("shipping_address.State")
        ).shipping_address.State,
    )
    features_df = parsed_df.withColumns(
        {
            "carrier": folded(carrier),
            "region": folded(region),
            "item_count": array_size("goods"),
        }
    )
    outcomes = classify_promise_outcomes(
        features_df, history, as_of, keep=["carrier", "region", "item_count"]
    )
    hours_promised = greatest(hours_between("order_created_at", "promised_at"), lit(0))
    derived_columns = {
        "was_late": expr(
            "CASE outcome WHEN 'late' THEN true WHEN 'on_time' THEN false END"
        ),
        "weekday": time_of_week_bucket("order_created_at", 24),
        "quarter_day": time_of_week_bucket("order_created_at", 6),
        "log_hours_promised": log1p(hours_promised),
        "log_items": log1p("item_count"),
    }
    return (
        outcomes.dropna(subset=["order_created_at", "promised_at"])
        .select("*", *alias_columns(derived_columns))
        .select(
            "marketplace_order_id", "order_created_at", "was_late", *_FEATURE_COLUMNS
        )
    )


def train(examples: DataFrame, path: str) -> FitResult:
    """Train on the labelled ``examples``, save the model to ``path`` and return the saved model.

    The result's model is None unless both classes (late and on time) are present.
    """
    labelled_df = examples.dropna(subset="was_late").withColumn(
        "label", expr("double(was_late)")
    )
    num_examples, num_late = labelled_df.selectExpr(
        "count(*)", "count_if(was_late)"
    ).first()
    if num_late in (0, num_examples):
        return FitResult()
    return fit_and_save(
        LogisticRegression(),
        labelled_df,
        _FEATURE_COLUMNS,
        path,
        shrinkage=2 / num_examples,
    )


def score(examples: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Return each order's probability of being late as ``risk``, or 0.5 if ``model`` is None."""
    if model is None:
        scored_df = examples.withColumn("risk", lit(0.5))
    else:
        risk = F.round(vector_to_array("probability")[1], _RISK_DIGITS)
        scored_df = model.transform(examples).withColumn("risk", risk)
    return scored_df.select("marketplace_order_id", "marketplace", "was_late", "risk")


def quality(scored_df: DataFrame) -> DataFrame:
    """Compute the area under the ROC curve and the Brier score for the labelled orders.

    Risks are rounded to four decimals, so the exact curve needs at most 10,001 thresholds.
    """
    counts_by_risk = (
        scored_df.dropna(subset="was_late")
        .groupBy("risk")
        .agg(
            expr("double(count_if(was_late)) AS late"),
            expr("double(count_if(NOT was_late)) AS on_time"),
        )
    )
    # Count (late, on-time) pairs where the late order has the higher risk; ties count as half.
    concordant_pairs_sql = """
        aggregate(
            sort_array(collect_list(struct(risk, late, on_time))),
            named_struct('on_time', 0d, 'pairs', 0d),
            (below, step) -> named_struct(
                'on_time', below.on_time + step.on_time,
                'pairs', below.pairs + step.late * (below.on_time + step.on_time / 2))).pairs
    """
    return counts_by_risk.selectExpr(
        "bigint(coalesce(sum(late + on_time), 0)) AS labelled_orders",
        "sum(late) / sum(late + on_time) AS late_share",
        f"try_divide({concordant_pairs_sql}, sum(late) * sum(on_time)) AS area_under_roc",
        "sum(late * pow(1 - risk, 2) + on_time * pow(risk, 2)) / sum(late + on_time)"
        " AS brier_score",
    )
