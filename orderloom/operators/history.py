"""Upsert events into the tracking history, and audit and reconcile its contents.

The store applies events one at a time, in arrival order. Aggregating the events by natural key
first gives the same result and requires no ordering between tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    to_json,
    unix_micros,
    when,
)

from orderloom.functions.text import derive_uuid
from orderloom.operators.columns import first_matching_case, last_non_null
from orderloom.operators.joins import lookup, salted_lookup
from orderloom.operators.registry import (
    get_known_order_ids,
    get_registered_orders,
    resolve_events,
)
from orderloom.session import checkpointed
from orderloom.sources.schemas import EVENT_DETAILS, HISTORY_ROW

NATURAL_KEY = ["order_id", "event_status", "event_timestamp"]
ARRIVAL_ORDER = ["received_at", "request_id", "position"]


def event_outcomes(
    resolved: DataFrame, registry: DataFrame, history: DataFrame
) -> DataFrame:
    """Add each resolved event's ``outcome`` and the ``event_id`` of its target history row.

    The first event for a natural key not yet in ``history`` is ``created``; other matched events
    are ``updated``. An event for another tenant's order is an ``error``, and one for an unknown
    order is ``skipped``. ``resolved`` is read more than once.
    """
    arrival_order = struct(*ARRIVAL_ORDER)
    matched = resolved.filter("order_id IS NOT NULL")
    stored_ids = history.groupBy(NATURAL_KEY).agg(F.min("id").alias("stored_id"))
    event_keys = (
        matched.groupBy(NATURAL_KEY)
        .agg(F.min(arrival_order).alias("first_arrival"))
        .join(stored_ids, NATURAL_KEY, "left")
        .withColumn("event_id", coalesce("stored_id", _generate_event_id()))
    )
    is_new = isnull("stored_id") & (arrival_order == col("first_arrival"))
    upserts = lookup(matched, event_keys, NATURAL_KEY, "inner").select(
        *resolved.columns,
        when(is_new, "created").otherwise("updated").alias("outcome"),
        "event_id",
    )
    known_orders = get_known_order_ids(registry).withColumn("outcome", lit("error"))
    unmatched = lookup(
        resolved.filter("order_id IS NULL"), known_orders, ["marketplace_order_id"]
    )
    return upserts.unionByName(
        unmatched.fillna({"outcome": "skipped"}), allowMissingColumns=True
    )


def compute_changed_rows(outcomes: DataFrame, history: DataFrame) -> DataFrame:
    """Return the history rows that the events insert or update, with their new values.

    An event overwrites ``received_at`` and its non-null detail fields on every row with its natural
    key; null fields keep their stored values. Unchanged rows are omitted.
    """
    arrival_order = struct(*ARRIVAL_ORDER)
    update_cols = [*EVENT_DETAILS.names, "received_at"]
    incoming = checkpointed(
        outcomes.filter("order_id IS NOT NULL")
        .groupBy(NATURAL_KEY)
        .agg(
            expr("bool_or(outcome = 'created') AS is_new"),
            F.min("event_id").alias("id"),
            min_by("company_id", arrival_order).alias("company_id"),
            F.min("received_at").alias("created_at"),
            *(
                last_non_null(col(name), arrival_order).alias(name)
                for name in update_cols
            ),
        )
    )
    updates = incoming.filter("NOT is_new").select(
        *NATURAL_KEY, struct(update_cols).alias("update")
    )
    merged_cols = {name: coalesce(f"update.{name}", name) for name in update_cols}
    updated = (
        lookup(history, updates, NATURAL_KEY, "inner")
        .filter(
            struct(*(merged_cols[name].alias(name) for name in update_cols))
            != struct(update_cols)
        )
        .withColumns(merged_cols)
    )
    inserted = incoming.filter("is_new")
    return inserted.select(HISTORY_ROW.names).union(updated.select(HISTORY_ROW.names))


def upsert_events(
    history: DataFrame, events: DataFrame, registry: DataFrame
) -> DataFrame:
    """Return the full ``history`` with ``events`` upserted, without writing it to the store."""
    resolved = checkpointed(resolve_events(events, registry))
    changes = checkpointed(
        compute_changed_rows(event_outcomes(resolved, registry, history), history)
    )
    return (
        history.join(changes, "id", "left_anti")
        .select(HISTORY_ROW.names)
        .union(changes)
    )


def compact_history(history: DataFrame) -> DataFrame:
    """Deduplicate by natural key, merging duplicate rows and counting them in ``copies``."""
    recency = struct("received_at", "id")
    return (
        history.groupBy(NATURAL_KEY)
        .agg(
            F.min("id").alias("id"),
            min_by("company_id", "id").alias("company_id"),
            *(
                last_non_null(col(name), recency).alias(name)
                for name in EVENT_DETAILS.names
            ),
            F.max("received_at").alias("received_at"),
            F.min("created_at").alias("created_at"),
            count("*").alias("copies"),
        )
        .select(*HISTORY_ROW.names, "copies")
    )


def filter_by_tenant(history: DataFrame, company_id: str) -> DataFrame:
    """Return the events visible to the given tenant."""
    return history.filter(col("company_id") == company_id)


def get_latest_statuses(history: DataFrame) -> DataFrame:
    """Return each order's ``last_status`` by event time, breaking ties by id."""
    return history.groupBy("order_id").agg(
        max_by("event_status", struct("event_timestamp", "id")).alias("last_status")
    )


def find_isolation_violations(
    history: DataFrame, registry: DataFrame, tenants: DataFrame
) -> DataFrame:
    """Return stored events with an unknown order, an unknown tenant or another tenant's order."""
    order_owners = registry.selectExpr(
        "id AS order_id", "company_id AS order_company_id", "1 AS is_order"
    )
    known_tenants = tenants.selectExpr(
        "company_uuid AS company_id", "1 AS is_tenant"
    ).distinct()
    violation = first_matching_case(
        {
            "unknown_order": isnull("is_order"),
            "wrong_tenant": expr("NOT order_company_id <=> company_id"),
            "unknown_tenant": isnull("is_tenant"),
        }
    )
    return (
        lookup(
            salted_lookup(history, order_owners, ["order_id"], "id"),
            known_tenants,
            ["company_id"],
        )
        .select(
            "id",
            "order_id",
            "company_id",
            "order_company_id",
            violation.alias("problem"),
        )
        .filter("problem IS NOT NULL")
    )


def get_expected_events(events: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the marketplace order, tenant and natural key of each current canonical event.

    ``order_id`` is null if the order is not registered to the event's tenant.
    """
    return events.join(
        get_registered_orders(registry), ["marketplace_order_id", "company_id"], "left"
    ).select("marketplace_order_id", "marketplace", "company_id", *NATURAL_KEY)


def reconcile_history(
    events: DataFrame, registry: DataFrame | None, history: DataFrame
) -> DataFrame:
    """Check whether the history reflects each order's current canonical event.

    Events and history are unioned and aggregated by natural key, then by order, so the history is
    read once and an order stuck in a loop can't skew a join. To check the same events repeatedly,
    persist the output of :func:`get_expected_events` and pass it with ``registry`` set to None.
    """
    resolved = events if registry is None else get_expected_events(events, registry)
    expected = resolved.selectExpr(
        *NATURAL_KEY,
        "IF(order_id IS NULL, marketplace_order_id, NULL) AS unregistered",
        "struct(marketplace_order_id, marketplace, company_id, event_status) AS event",
    )
    comparison = (
        expected.unionByName(
            history.select("id", *NATURAL_KEY), allowMissingColumns=True
        )
        .groupBy(*NATURAL_KEY, "unregistered")
        .agg(F.max("id").alias("id"), F.max("event").alias("event"))
        .groupBy("order_id", "unregistered")
        .agg(
            F.max("event").alias("event"),
            expr(
                "max_by(event_status, nvl2(id, (event_timestamp, id), NULL)) AS last_status"
            ),
            expr("bool_or(id IS NOT NULL AND event IS NOT NULL) AS is_stored"),
        )
        .filter("event IS NOT NULL")
        .select("*", "event.*")
    )
    match_status = first_matching_case(
        {
            "unregistered": isnull("order_id"),
            "no_history": isnull("last_status"),
            "stored": col("is_stored"),
            "same_status": expr("last_status = event_status"),
            "different_status": lit(True),
        }
    )
    return comparison.select(
        "marketplace_order_id",
        "marketplace",
        "company_id",
        "order_id",
        col("event_status").alias("expected_status"),
        col("last_status").alias("stored_status"),
        match_status.alias("verdict"),
    )


def find_repair_events(
    events: DataFrame, registry: DataFrame, history: DataFrame
) -> DataFrame:
    """Return the current events needed to bring registered orders' history up to date.

    An event qualifies if its order has no history, or if it is newer than the order's latest
    stored event and has a different status.
    """
    latest_stored = history.groupBy("order_id").agg(
        F.max(struct("event_timestamp", "id", "event_status")).alias("last")
    )
    is_status_update = (
        "event_timestamp > last.event_timestamp AND event_status != last.event_status"
    )
    return (
        events.join(
            get_registered_orders(registry), ["marketplace_order_id", "company_id"]
        )
        .join(latest_stored, "order_id", "left")
        .filter(f"last IS NULL OR ({is_status_update})")
        .select(events.columns)
    )


def _generate_event_id() -> Column:
    key = array(
        "order_id", "event_status", unix_micros("event_timestamp").cast("string")
    )
    return derive_uuid(to_json(key))
