"""Map raw marketplace statuses to canonical ones, using built-in and operator-defined aliases."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    lit,
    min_by,
    nullif,
    posexplode,
    sort_array,
    when,
)

from orderloom import rules
from orderloom.functions.json_values import json_array, json_object, parse_json_column
from orderloom.functions.statuses import BUILT_IN_STATUSES, StatusMapping
from orderloom.functions.text import folded, is_blank
from orderloom.operators.columns import first_matching_case
from orderloom.operators.joins import lookup
from orderloom.operators.marketplaces import (
    is_from_marketplaces,
    marketplace_name,
    switch_on_marketplace,
)
from orderloom.operators.tracking_events import ITEM_STATUS_KEYS


def extract_raw_statuses(snapshots: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return every raw status in the snapshots: per shipment for meli, otherwise per item.

    ``position`` is the item's 1-based index within its order.
    """
    statuses = switch_on_marketplace(
        {
            "meli": array(
                parse_json_column("shipping_info", json_object("status")).status
            ),
            **{
                m: parse_json_column("items", json_array(key))[key]
                for m, key in ITEM_STATUS_KEYS.items()
            },
        }
    )
    return (
        snapshots.filter(is_from_marketplaces(rules.TRACKING_MARKETPLACES))
        .select(
            *keep,
            marketplace_name().alias("marketplace"),
            posexplode(statuses).alias("index", "raw_status"),
        )
        .filter("raw_status IS NOT NULL")
        .selectExpr(*keep, "index + 1 AS position", "marketplace", "raw_status")
    )


def build_status_vocabulary(
    snapshots: DataFrame, mapping: StatusMapping = BUILT_IN_STATUSES
) -> DataFrame:
    """Return each marketplace's distinct raw statuses with their counts and canonical statuses."""
    status = mapping.lookup("raw_status", col("marketplace"))
    return (
        extract_raw_statuses(snapshots)
        .groupBy("marketplace", "raw_status")
        .agg(count("*").alias("occurrences"))
        .select(
            "marketplace",
            "raw_status",
            coalesce(status, lit(rules.DEFAULT_STATUS)).alias("status"),
            status.isNotNull().alias("mapped"),
            "occurrences",
        )
    )


def find_unmapped_statuses(
    raw_events: DataFrame, mapping: StatusMapping = BUILT_IN_STATUSES
) -> DataFrame:
    """Report the raw event statuses that have no mapping and therefore default to pending."""
    is_unmapped = mapping.lookup("event_status", col("marketplace")).isNull()
    return (
        raw_events.filter(~is_blank("event_status") & is_unmapped)
        .groupBy("marketplace", folded("event_status").alias("raw_status"))
        .agg(
            count("*").alias("events"),
            count_distinct("company_id").alias("tenants"),
            F.min("event_timestamp").alias("first_seen"),
            F.max("event_timestamp").alias("last_seen"),
        )
    )


def invalid_aliases(aliases: DataFrame) -> DataFrame:
    """Return the aliases whose target isn't a canonical status."""
    return aliases.filter(~col("status").isin(*rules.CANONICAL_STATUSES))


def build_alias_catalog(aliases: DataFrame) -> DataFrame:
    """Resolve each raw status to its earliest valid alias, reporting invalid targets and conflicts.

    An alias with a null marketplace applies to all marketplaces.
    """
    is_valid = col("status").isin(*rules.CANONICAL_STATUSES)
    valid_status = when(is_valid, col("status"))
    return aliases.groupBy(
        nullif(folded("marketplace"), lit("")).alias("marketplace"),
        folded("raw_status").alias("raw_status"),
    ).agg(
        min_by("status", when(is_valid, col("alias_id"))).alias("status"),
        count("*").alias("aliases"),
        sort_array(collect_set(when(~is_valid, col("status")))).alias(
            "invalid_targets"
        ),
        (~F.min(valid_status).eqNullSafe(F.max(valid_status))).alias("conflicting"),
    )


def apply_aliases(
    words: DataFrame, aliases: DataFrame, mapping: StatusMapping = BUILT_IN_STATUSES
) -> DataFrame:
    """Add the canonical ``status`` of each row's ``raw_status``, and the ``source`` of the match.

    Marketplace-specific aliases take precedence, then general aliases, then ``mapping``.
    """
    catalog = build_alias_catalog(aliases).withColumnRenamed("raw_status", "word")
    marketplace_aliases = catalog.selectExpr(
        "marketplace", "word", "status AS marketplace_alias"
    )
    general_aliases = catalog.filter("marketplace IS NULL").selectExpr(
        "word", "status AS general_alias"
    )
    df = words.withColumn("word", folded("raw_status"))
    df = lookup(
        lookup(df, marketplace_aliases, ["marketplace", "word"]),
        general_aliases,
        ["word"],
    )
    status_by_source = {
        "marketplace_alias": col("marketplace_alias"),
        "general_alias": col("general_alias"),
        "built_in": mapping.lookup("word", col("marketplace")),
        "default": lit(rules.DEFAULT_STATUS),
    }
    source = first_matching_case(
        {name: status.isNotNull() for name, status in status_by_source.items()}
    )
    return df.select(
        *words.columns,
        coalesce(*status_by_source.values()).alias("status"),
        source.alias("source"),
    )


def build_status_catalog(
    snapshots: DataFrame, aliases: DataFrame, mapping: StatusMapping = BUILT_IN_STATUSES
) -> DataFrame:
    """List each marketplace's mappable raw statuses with their canonical statuses and log counts.

    Raw statuses with no occurrences identify aliases that could be removed. Canonical statuses
    with no occurrences are those that the marketplace never reports.
    """
    all_marketplaces = lit(list(rules.TRACKING_MARKETPLACES))
    built_in = snapshots.sparkSession.range(1, numPartitions=1).select(
        explode(
            lit(sorted({raw_status for _, raw_status, _ in mapping.entries}))
        ).alias("raw_status")
    )
    declared = built_in.union(aliases.select(folded("raw_status"))).select(
        explode(all_marketplaces).alias("marketplace"),
        "raw_status",
        lit(0).alias("occurrences"),
    )
    observed = extract_raw_statuses(snapshots).select(
        "marketplace", folded("raw_status"), lit(1)
    )
    status_counts = (
        declared.union(observed)
        .groupBy("marketplace", "raw_status")
        .agg(F.sum("occurrences").alias("occurrences"))
    )
    return (
        apply_aliases(status_counts, aliases, mapping)
        .filter("source != 'default'")
        .select("marketplace", "status", "raw_status", "source", "occurrences")
    )
