"""Validate tracking store requests, extract their events and build the responses."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    count,
    count_distinct,
    exists,
    greatest,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from orderloom import rules
from orderloom.functions.json_values import parse_json_column
from orderloom.functions.text import is_blank, is_uuid
from orderloom.functions.times import read_time
from orderloom.operators.columns import compute_once, first_matching_case
from orderloom.operators.joins import lookup
from orderloom.operators.registry import get_known_order_ids, get_registered_orders
from orderloom.sources.schemas import (
    EVENT_DETAILS,
    EVENT_REQUIRED_FIELDS,
    EVENT_PAYLOAD,
)


def validate_requests(requests: DataFrame) -> DataFrame:
    """Parse and validate each request, adding a rejection ``reason`` that is null if it is valid.

    A single invalid event rejects the whole request. Accepted requests keep their parsed
    ``events``; rejected requests keep their raw ``body``.
    """
    events, timestamps, reason = _build_validation_columns()
    parsed = compute_once(compute_once(requests, events=events), instants=timestamps)
    return compute_once(parsed, reason=reason).selectExpr(
        "request_id",
        "received_at",
        "array_size(events) AS event_count",
        "reason IS NULL AS valid",
        "reason",
        "IF(reason IS NULL, arrays_zip(events, instants), NULL) AS events",
        "IF(reason IS NULL, NULL, body) AS body",
    )


def rejected_requests(validated: DataFrame) -> DataFrame:
    """Return the rejected requests with their reasons and bodies."""
    return validated.filter("NOT valid").select(
        "request_id", "received_at", "reason", "body"
    )


def extract_accepted_events(validated: DataFrame) -> DataFrame:
    """Explode accepted requests into one row per event, with a 1-based ``position``.

    Tenant ids are lowercased and timestamps are parsed, so formatting doesn't affect comparisons.
    """
    return validated.selectExpr(
        "request_id", "received_at", "posexplode(events) AS (index, entry)"
    ).selectExpr(
        "request_id",
        "received_at",
        "index + 1 AS position",
        "entry.events.marketplace",
        "entry.events.marketplace_order_id",
        "translate(entry.events.company_id, 'ABCDEF', 'abcdef') AS company_id",
        "entry.events.event_status",
        "entry.instants AS event_timestamp",
        *(f"entry.events.{name}" for name in EVENT_DETAILS.names),
    )


def replies(validated: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Build each request's response: its status, outcome counts and affected event and order ids.

    The collected lists stay small because an accepted request has at most 100 events.
    """

    def collect_ids(outcome: str, id_col: str) -> Column:
        entry = when(col("outcome") == outcome, struct("position", id_col))
        return sort_array(collect_list(entry))[id_col]

    request_outcomes = (
        outcomes.select(
            "request_id", "position", "outcome", "marketplace_order_id", "event_id"
        )
        .unionByName(validated.select("request_id", "reason"), allowMissingColumns=True)
        .groupBy("request_id")
        .agg(
            F.max("reason").alias("reason"),
            count("outcome").alias("processed"),
            collect_ids("created", "event_id").alias("created_ids"),
            collect_ids("updated", "event_id").alias("updated_ids"),
            collect_ids("skipped", "marketplace_order_id").alias("skipped_orders"),
            collect_ids("error", "marketplace_order_id").alias("error_orders"),
        )
    )
    return request_outcomes.selectExpr(
        "request_id",
        "IF(reason IS NULL, 200, 400) AS http_status",
        """CASE WHEN reason IS NOT NULL THEN 'error'
                WHEN size(skipped_orders) + size(error_orders) = 0 THEN 'success'
                ELSE 'partial_success' END AS status""",
        "processed",
        "bigint(size(created_ids)) AS created",
        "bigint(size(updated_ids)) AS updated",
        "bigint(size(skipped_orders)) AS skipped",
        "bigint(size(error_orders)) AS errors",
        "skipped_orders",
        "error_orders",
        "created_ids",
        "updated_ids",
        "reason",
    )


def find_unmatched_orders(
    events: DataFrame, registry: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Report unregistered orders referenced by events, flagging those in the snapshot log."""
    join_keys = ["marketplace_order_id"]
    snapshot_orders = (
        snapshots.select(join_keys).distinct().withColumn("in_snapshot_log", lit(True))
    )
    unmatched = (
        lookup(events, get_known_order_ids(registry), join_keys, "left_anti")
        .groupBy("marketplace", "marketplace_order_id", "company_id")
        .agg(
            count("*").alias("events"),
            count_distinct("request_id").alias("requests"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
    )
    return lookup(unmatched, snapshot_orders, join_keys).selectExpr(
        *unmatched.columns, "in_snapshot_log IS NOT NULL AS in_snapshot_log"
    )


def tenant_mismatches(events: DataFrame, registry: DataFrame) -> DataFrame:
    """Report events that reference an order registered only to other tenants."""
    join_keys = ["marketplace_order_id", "company_id"]
    registered = get_registered_orders(registry).select(join_keys)
    unmatched = (
        events.groupBy(join_keys)
        .agg(count("*").alias("events"), F.max("received_at").alias("last_received_at"))
        .join(registered, join_keys, "left_anti")
    )
    order_owners = registered.groupBy("marketplace_order_id").agg(
        sort_array(collect_list("company_id")).alias("owner_company_ids")
    )
    return lookup(
        unmatched, order_owners, ["marketplace_order_id"], "inner"
    ).selectExpr(
        "marketplace_order_id",
        "company_id AS claimed_company_id",
        "owner_company_ids",
        "events",
        "last_received_at",
    )


@cache
def _build_validation_columns() -> tuple[Column, Column, Column]:
    """Return expressions for a request's parsed events, their timestamps and rejection reason."""

    def has_missing_field(event: Column) -> Column:
        return greatest(
            *(is_blank(event[name]) for name in EVENT_REQUIRED_FIELDS.names)
        )

    event_count = array_size("events")
    reason = first_matching_case(
        {
            "bad_payload": event_count.isNull(),
            "empty": event_count == 0,
            "too_many": event_count > rules.MAX_BATCH_EVENTS,
            "missing_field": exists("events", has_missing_field),
            "bad_marketplace": exists(
                "events.marketplace",
                lambda name: ~name.isin(*rules.TRACKING_MARKETPLACES),
            ),
            "bad_company_id": exists(
                "events.company_id", lambda company_id: ~is_uuid(company_id)
            ),
            "bad_timestamp": exists("instants", lambda ts: ts.isNull()),
        }
    )
    timestamps = transform("events.event_timestamp", read_time)
    return parse_json_column("body", EVENT_PAYLOAD).events, timestamps, reason
