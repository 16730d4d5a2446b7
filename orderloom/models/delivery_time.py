"""Predict the hours from dispatch to delivery using only the dispatch event.

Courier and distance have multiplicative effects on duration, so the model is log-linear. The log
transform also makes it target the median, which is robust to outliers such as stuck parcels.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expm1, expr, greatest, lit, log1p

from orderloom.models.linear import FitResult, fit_and_save, time_of_week_bucket
from orderloom.operators.sequences import add_sequence_columns, exact_median
from orderloom.operators.shipments import get_dispatched_shipments

_FEATURE_COLUMNS = ("company_id", "courier", "region", "weekday")


def build_shipment_examples(history: DataFrame) -> DataFrame:
    """Return the features of each dispatched shipment, with the ``hours`` label if delivered."""
    shipments = get_dispatched_shipments(history).drop("has_failed")
    return shipments.withColumn("weekday", time_of_week_bucket("dispatched_at", 24))


def train(examples: DataFrame, path: str) -> FitResult:
    """Train on the delivered ``examples``, save the model to ``path`` and return the saved model.

    The result's model is None if no shipment was delivered.
    """
    delivered_df = examples.dropna(subset="hours").withColumn("label", log1p("hours"))
    num_examples = delivered_df.count()
    if num_examples == 0:
        return FitResult()
    estimator = LinearRegression(solver="l-bfgs")
    return fit_and_save(
        estimator, delivered_df, _FEATURE_COLUMNS, path, shrinkage=5 / num_examples
    )


def predict_delivery_hours(
    examples: DataFrame, model: PipelineModel | None
) -> DataFrame:
    """Return each shipment's ``predicted_hours`` to two decimals, or null if ``model`` is None."""
    if model is None:
        predictions = examples.withColumn("predicted_hours", lit(None).cast("double"))
    else:
        hours = F.round(greatest(expm1("prediction"), lit(0.0)), 2)
        predictions = model.transform(examples).withColumn("predicted_hours", hours)
    return predictions.selectExpr(
        "order_id", "dispatched_at", "hours AS actual_hours", "predicted_hours"
    )


def quality(predictions: DataFrame, training_df: DataFrame) -> DataFrame:
    """Compare the model's mean absolute error with a baseline that predicts the training median."""
    delivered_df = training_df.dropna(subset="hours").select("order_id", "hours")
    median = (
        add_sequence_columns(delivered_df, [], ["hours", "order_id"])
        .agg(exact_median("hours"))
        .first()[0]
    )
    median = lit(median).cast("double")
    return predictions.agg(
        count("actual_hours").alias("delivered_shipments"),
        expr("avg(abs(predicted_hours - actual_hours)) AS model_error_hours"),
        median.alias("training_median_hours"),
        avg(F.abs(median - col("actual_hours"))).alias("median_error_hours"),
    )
