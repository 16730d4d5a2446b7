"""Validate raw shipment events and normalize them to the tracking store's canonical schema."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, explode, isnull, lit

from orderloom import rules
from orderloom.functions.statuses import BUILT_IN_STATUSES, StatusMapping
from orderloom.functions.text import is_blank, trimmed_or_null
from orderloom.functions.times import iso_utc
from orderloom.operators.columns import first_matching_case, alias_columns
from orderloom.operators.status_words import apply_aliases
from orderloom.operators.tracking_events import (
    EVENT_SOURCE_COLUMNS,
    build_event_candidates,
)
from orderloom.operators.versions import get_latest_snapshots
from orderloom.sources.schemas import EVENT_DETAILS, RAW_EVENT


def validate_events(raw_events: DataFrame, tenants: DataFrame) -> DataFrame:
    """Add the tenant's ``company_uuid`` to each raw event, and a rejection ``reason`` if invalid.

    Split the result with :func:`canonical_events` and :func:`rejected_events`.
    """
    tenant_lookup = tenants.selectExpr("company_name AS company_id", "company_uuid")
    return raw_events.join(tenant_lookup, "company_id", "left").withColumn(
        "reason", _rejection_reason()
    )


def canonical_events(
    validated_df: DataFrame,
    statuses: StatusMapping = BUILT_IN_STATUSES,
    aliases: DataFrame | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the valid events with a canonical status, the tenant's UUID and trimmed details.

    Operator-defined ``aliases`` take precedence over ``statuses``. They are applied with a join,
    so the table can be of any size. ``event_timestamp`` remains a timestamp; use
    :func:`with_iso_time` to format it for sending.
    """
    valid_df = validated_df.filter("reason IS NULL")
    columns = [*keep, *canonical_columns(statuses)]
    if aliases is None:
        return valid_df.select(columns)
    with_raw_status = valid_df.select(*columns, col("event_status").alias("raw_status"))
    aliased_df = apply_aliases(with_raw_status, aliases, statuses).withColumn(
        "event_status", col("status")
    )
    return aliased_df.drop("raw_status", "status", "source")


def rejected_events(validated_df: DataFrame) -> DataFrame:
    """Return the invalid events unchanged, with their rejection ``reason``."""
    return validated_df.filter("reason IS NOT NULL").select(*RAW_EVENT.names, "reason")


def with_iso_time(events: DataFrame) -> DataFrame:
    """Format ``event_timestamp`` as an ISO 8601 string in UTC."""
    return events.withColumn("event_timestamp", iso_utc("event_timestamp"))


@cache
def canonical_columns(statuses: StatusMapping) -> list[Column]:
    """Return the column expressions that map a validated event to the canonical schema."""
    return alias_columns(
        {
            "marketplace_order_id": "marketplace_order_id",
            "marketplace": "marketplace",
            "company_id": "company_uuid",
            "event_status": statuses.normalize("event_status", col("marketplace")),
            "event_timestamp": "event_timestamp",
            **{name: trimmed_or_null(name) for name in EVENT_DETAILS.names},
        }
    )


def tracking_funnel(snapshots: DataFrame, tenants: DataFrame) -> DataFrame:
    """Count the orders that reach each stage of the tracking flow, per marketplace and overall."""
    marketplaces = rules.TRACKING_MARKETPLACES
    latest_df = get_latest_snapshots(
        snapshots, marketplaces=marketplaces, columns=EVENT_SOURCE_COLUMNS
    )
    stage_conditions = {
        "orders": "true",
        "enriched": "is_enriched",
        "fetched": "has_event",
        "valid": "has_event AND reason IS NULL",
        "skipped": "has_event AND reason IS NOT NULL",
    }
    stage_flags = validate_events(
        build_event_candidates(latest_df), tenants
    ).selectExpr(
        "explode(array(marketplace, 'all')) AS marketplace",
        *(f"{condition} AS {stage}" for stage, condition in stage_conditions.items()),
    )
    # Add placeholder rows so that marketplaces without orders are still reported.
    placeholder_df = snapshots.sparkSession.range(1, numPartitions=1).select(
        explode(lit([*marketplaces, "all"])).alias("marketplace")
    )
    return (
        stage_flags.unionByName(placeholder_df, allowMissingColumns=True)
        .groupBy("marketplace")
        .agg(*(count_if(stage).alias(stage) for stage in stage_conditions))
    )


@cache
def _rejection_reason() -> Column:
    return first_matching_case(
        {
            "missing_order_id": is_blank("marketplace_order_id"),
            "missing_company": is_blank("company_id"),
            "missing_status": is_blank("event_status"),
            "missing_timestamp": isnull("event_timestamp"),
            "unknown_tenant": isnull("company_uuid"),
        }
    )
