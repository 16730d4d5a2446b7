"""Data quality checks on the snapshot logs for issues that the feeds would silently ignore."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    flatten,
    isnull,
    lit,
    map_from_arrays,
    struct,
    transform,
)

from orderloom import rules
from orderloom.functions.json_values import (
    element_keys,
    json_array,
    object_keys,
    parse_json_column,
)
from orderloom.functions.statuses import roll_up_status
from orderloom.functions.text import is_blank
from orderloom.functions.times import utc_date
from orderloom.operators.columns import compute_once, first_matching_case
from orderloom.operators.joins import lookup
from orderloom.operators.versions import (
    PAYLOAD_COLUMNS,
    get_latest_snapshots,
    get_latest_walm_orders,
)


def snapshot_log_profile(snapshots: DataFrame) -> DataFrame:
    """Return control totals of the snapshot log per day and marketplace, for load validation."""
    return snapshots.groupBy(
        utc_date("processed_at").alias("processed_date"), "marketplace"
    ).agg(
        count("*").alias("snapshots"),
        count_distinct("marketplace_order_id").alias("orders"),
        F.max("processed_at").alias("last_processed_at"),
        expr("coalesce(sum(length(items)), 0) AS item_chars"),
    )


def walm_log_profile(walm_orders: DataFrame) -> DataFrame:
    """Return control totals of the walm log per day, for load validation."""
    statuses = flatten(
        array_compact("orderLines.orderLine.orderLineStatuses.orderLineStatus")
    )
    return walm_orders.groupBy(utc_date("created_at").alias("created_date")).agg(
        count("*").alias("versions"),
        count_distinct("purchaseOrderId").alias("purchase_orders"),
        coalesce(F.sum(array_size("orderLines.orderLine")), lit(0)).alias(
            "order_lines"
        ),
        coalesce(F.sum(array_size(statuses)), lit(0)).alias("line_statuses"),
    )


def payload_key_drift(snapshots: DataFrame) -> DataFrame:
    """Profile the top-level JSON keys per marketplace: count, first seen and last seen."""
    key_arrays = [
        (element_keys if name == "items" else object_keys)(name)
        for name in PAYLOAD_COLUMNS
    ]
    keys_by_column = map_from_arrays(lit(list(PAYLOAD_COLUMNS)), array(key_arrays))
    return (
        snapshots.select("*", explode(keys_by_column).alias("json_column", "json_keys"))
        .withColumn("json_key", explode("json_keys"))
        .groupBy("marketplace", "json_column", "json_key")
        .agg(
            count("*").alias("snapshots"),
            F.min("processed_at").alias("first_seen"),
            F.max("processed_at").alias("last_seen"),
        )
    )


def order_id_collisions(snapshots: DataFrame) -> DataFrame:
    """List the owners of each order id shared by multiple marketplaces or tenants.

    ``hidden`` is true for every owner except the one with the latest snapshot.
    """
    owners = (
        snapshots.filter(~is_blank("marketplace_order_id"))
        .groupBy("marketplace_order_id", "marketplace", "company_id")
        .agg(
            count("*").alias("snapshots"),
            F.max("processed_at").alias("last_processed_at"),
        )
    )
    ranking_key = struct("last_processed_at", "marketplace", "company_id")
    collisions = (
        owners.groupBy("marketplace_order_id")
        .agg(
            F.max(ranking_key).alias("winner"),
            expr("sum(snapshots) > max(snapshots) AS is_shared"),
        )
        .filter("is_shared")
    )
    return lookup(owners, collisions, ["marketplace_order_id"], "inner").select(
        *owners.columns, (ranking_key != col("winner")).alias("hidden")
    )


def walm_source_reconciliation(
    snapshots: DataFrame, walm_orders: DataFrame
) -> DataFrame:
    """Reconcile each walm order's line count and status between the raw and snapshot logs."""
    priorities = rules.STATUS_PRIORITIES["walm"]

    def build_comparison_columns(
        prefix: str, order_id_col: str, lines: Column, statuses: Column
    ) -> list[Column]:
        return [
            col(order_id_col).alias("purchase_order_id"),
            coalesce(array_size(lines), lit(0)).alias(f"{prefix}_lines"),
            coalesce(
                roll_up_status(statuses, priorities), lit(priorities.unknown)
            ).alias(f"{prefix}_status"),
        ]

    lines = col("orderLines.orderLine")
    line_statuses = transform(
        lines, lambda line: line.orderLineStatuses.orderLineStatus.status
    )
    raw_df = get_latest_walm_orders(
        walm_orders.filter("purchaseOrderId IS NOT NULL")
    ).select(
        build_comparison_columns(
            "raw", "purchaseOrderId", lines, flatten(array_compact(line_statuses))
        )
    )
    snapshots_with_id = snapshots.filter("marketplace_order_id IS NOT NULL")
    latest_df = get_latest_snapshots(
        snapshots_with_id, marketplaces=["walm"], columns=["items"]
    )
    items = col("elements")
    enriched_df = compute_once(
        latest_df, elements=parse_json_column("items", json_array("status"))
    ).select(
        build_comparison_columns(
            "enriched", "marketplace_order_id", items, items.status
        )
    )
    match_status = first_matching_case(
        {
            "raw_only": isnull("enriched_lines"),
            "enriched_only": isnull("raw_lines"),
            "lines_differ": expr("raw_lines != enriched_lines"),
            "status_differs": expr("raw_status != enriched_status"),
            "agree": lit(True),
        }
    )
    return raw_df.join(enriched_df, "purchase_order_id", "full").select(
        "purchase_order_id",
        "raw_lines",
        "enriched_lines",
        "raw_status",
        "enriched_status",
        match_status.alias("verdict"),
    )
