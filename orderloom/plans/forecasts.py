"""Predictions for current shipments based on historical shipment data."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from orderloom.functions.times import timestamp_literal
from orderloom.models import delivery_time, late_delivery
from orderloom.models.alias_suggestions import suggest_aliases
from orderloom.models.outcome_odds import compute_outcome_probabilities
from orderloom.operators.registry import link_orders
from orderloom.operators.shipments import transitions
from orderloom.plans.defaults import AS_OF, TRAINING_END
from orderloom.session import checkpointed, new_work_dir
from orderloom.sources.inputs import Inputs
from orderloom.sources.tables import Table


def late_delivery_risk(
    spark: SparkSession,
    data_dir: str,
    training_end: datetime = TRAINING_END,
    folder: str | None = None,
) -> DataFrame:
    """Score the late-delivery risk of each order placed since ``training_end``.

    The model is trained on earlier orders. It is saved in a new ``folder``, along with a table
    of evaluation metrics for the scored orders.
    """
    inputs = Inputs(spark, data_dir)
    folder = folder or new_work_dir(spark, "late-delivery")
    table_names = ("orders_enriched", "walm_raw_orders", "tenants", "order_registry")
    linked_orders = link_orders(*map(inputs.read, table_names))
    examples = checkpointed(
        late_delivery.build_order_examples(
            linked_orders, inputs.read("shipment_tracking"), AS_OF
        )
    )
    is_training = col("order_created_at") < timestamp_literal(training_end)
    model, iterations = late_delivery.train(
        examples.filter(is_training), f"{folder}/model"
    )
    predictions = Table(spark, f"{folder}/risks").replace(
        late_delivery.score(examples.filter(~is_training), model)
    )
    metrics = late_delivery.quality(predictions).withColumn(
        "iterations", lit(iterations)
    )
    Table(spark, f"{folder}/quality").replace(metrics)
    return predictions


def delivery_time_estimate(
    spark: SparkSession,
    data_dir: str,
    training_end: datetime = TRAINING_END,
    folder: str | None = None,
) -> DataFrame:
    """Predict the hours to delivery for each shipment dispatched since ``training_end``.

    The model is trained on earlier shipments. It is saved in a new ``folder``, along with a table
    comparing its error to a baseline that predicts the training median.
    """
    folder = folder or new_work_dir(spark, "delivery-time")
    history = Inputs(spark, data_dir).read("shipment_tracking")
    examples = checkpointed(delivery_time.build_shipment_examples(history))
    is_training = col("dispatched_at") < timestamp_literal(training_end)
    train_df = examples.filter(is_training)
    model, iterations = delivery_time.train(train_df, f"{folder}/model")
    predictions = Table(spark, f"{folder}/estimates").replace(
        delivery_time.predict_delivery_hours(examples.filter(~is_training), model)
    )
    metrics = delivery_time.quality(predictions, train_df).withColumn(
        "iterations", lit(iterations)
    )
    Table(spark, f"{folder}/quality").replace(metrics)
    return predictions


def delivery_outcome_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability of delivery, cancellation or return by tenant and shipment status."""
    return compute_outcome_probabilities(
        transitions(Inputs(spark, data_dir).read("shipment_tracking"))
    )


def status_alias_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a canonical status for each unmapped one, by spelling and position in histories."""
    inputs = Inputs(spark, data_dir)
    return suggest_aliases(
        inputs.read_spread("orders_enriched"), inputs.read("status_aliases")
    )
