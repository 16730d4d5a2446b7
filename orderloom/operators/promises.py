"""Compare delivery times with the dates promised by the marketplaces."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    count_if,
    expr,
    get,
    lit,
    transform,
    when,
)

from orderloom import rules
from orderloom.functions.json_values import json_array, json_object, parse_json_column
from orderloom.functions.times import (
    from_epoch_millis,
    timestamp_literal,
    read_time,
    add_duration,
)
from orderloom.operators.columns import compute_once, first_matching_case
from orderloom.operators.marketplaces import marketplace_name, switch_on_marketplace

# Snapshot columns that ``classify_promise_outcomes`` requires from ``registry.link_orders``.
PROMISE_SOURCE_COLUMNS = ("order_created_at", "items", "shipping_info")


def classify_promise_outcomes(
    linked_orders: DataFrame,
    history: DataFrame,
    as_of: datetime,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Classify each registered order as on time, late, closed, overdue, open or without a promise.

    ``linked_orders`` is the output of :func:`orderloom.operators.registry.link_orders`; its
    ``keep`` columns pass through.
    """
    final_states = (
        history.filter(col("event_status").isin(*rules.FINAL_STATUSES))
        .groupBy(col("order_id").alias("registry_id"))
        .agg(
            expr(
                "min(IF(event_status = 'delivered', event_timestamp, NULL)) AS delivered_at"
            ),
            expr("bool_or(event_status != 'delivered') AS is_closed"),
        )
    )
    promised_at = col("promised_at")
    delivered_at = col("delivered_at")
    outcome = first_matching_case(
        {
            "no_promise": promised_at.isNull(),
            "on_time": delivered_at <= promised_at,
            "late": delivered_at.isNotNull(),
            "closed": col("is_closed"),
            "overdue": promised_at < timestamp_literal(as_of),
            "open": lit(True),
        }
    )
    return (
        compute_once(
            linked_orders.filter("registry_id IS NOT NULL"),
            promised_at=_get_promised_at(),
        )
        .join(final_states, "registry_id", "left")
        .select(
            "marketplace_order_id",
            marketplace_name().alias("marketplace"),
            "company_uuid",
            "registry_id",
            "order_created_at",
            "promised_at",
            "delivered_at",
            outcome.alias("outcome"),
            *keep,
        )
    )


def compute_on_time_rate(outcomes: DataFrame) -> DataFrame:
    """Return the on-time delivery percentage per tenant and marketplace; null keys mark totals."""
    outcome = col("outcome")
    return (
        outcomes.cube("company_uuid", "marketplace")
        .agg(
            count("*").alias("orders"),
            *(
                count_if(outcome == name).alias(name)
                for name in ("on_time", "late", "overdue")
            ),
        )
        .withColumn(
            "on_time_percent", expr("try_divide(100 * on_time, on_time + late)")
        )
    )


@cache
def _get_promised_at() -> Column:
    created_at = col("order_created_at")
    shipping_info = parse_json_column(
        "shipping_info", json_object("promised_shipping_time")
    )
    arrival_dates = parse_json_column("items", json_array("arrival_date")).arrival_date
    fala_promise_array = transform(
        array(shipping_info.promised_shipping_time),
        lambda text: when(text.isNull(), created_at).otherwise(read_time(text)),
    )
    return switch_on_marketplace(
        {
            "meli": add_duration(created_at, rules.MELI_PROMISE_DURATION),
            "fala": get(fala_promise_array, 0),
            "cenc": array_max(transform(arrival_dates, read_time)),
            "walm": from_epoch_millis(col("walm.shippingInfo.estimatedShipDate")),
        }
    )
