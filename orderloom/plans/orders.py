"""Order feed queries: current versions, lines, documents, and scheduled/backfill/streaming jobs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from orderloom import rules
from orderloom.jobs.backfill import backfill_orders
from orderloom.jobs.order_feed import run_order_feed
from orderloom.operators import order_documents as nesting
from orderloom.operators import order_lines, versions
from orderloom.operators.feri import feri_lines
from orderloom.plans.defaults import AS_OF, WALM_TENANT
from orderloom.plans.results import run_stream_to_completion, stored
from orderloom.session import checkpointed, new_work_dir
from orderloom.sources.inputs import Inputs
from orderloom.streaming.order_feed import OrderFeedStream
from orderloom.streaming.snapshots import CurrentOrdersStream, PollWindowStream


def latest_order_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each order in the snapshot log, the input to both feeds."""
    return versions.get_latest_snapshots(
        Inputs(spark, data_dir).read("orders_enriched")
    )


def latest_walm_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each purchase order in the typed walm log."""
    return versions.get_latest_walm_orders(
        Inputs(spark, data_dir).read("walm_raw_orders")
    )


def order_status_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist and return each order's status validity periods, for point-in-time queries."""
    statuses = versions.get_status_versions(
        Inputs(spark, data_dir).read("orders_enriched")
    )
    return stored(versions.status_periods(checkpointed(statuses)), "status-periods")


def meli_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of current meli orders. Orders in a pack use the pack ID as order ID."""
    return order_lines.order_lines(
        load_current_items(spark, data_dir, marketplaces=["meli"])
    )


def fala_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of current fala orders, keyed by order number."""
    return order_lines.order_lines(
        load_current_items(spark, data_dir, marketplaces=["fala"])
    )


def cenc_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of current cenc orders, with normalized SKUs and sub-orders as shipments."""
    return order_lines.get_lines_per_source_order(
        load_current_items(spark, data_dir, marketplaces=["cenc"])
    )


def walm_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of current walm purchase orders, with one row per line and status."""
    return order_lines.get_lines_per_source_order(
        load_current_items(spark, data_dir, marketplaces=["walm"])
    )


def unified_order_lines(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    lookback: timedelta = rules.ORDER_LOOKBACK,
    marketplaces: Sequence[str] | None = None,
) -> DataFrame:
    """Return the lines processed by one order feed run across the selected marketplaces."""
    items = load_current_items(
        spark, data_dir, marketplaces=marketplaces, since=as_of - lookback
    )
    return order_lines.order_lines(items)


def custom_marketplace_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of all current orders, with the feri marketplace added through an adapter."""
    return order_lines.order_lines(
        load_current_items(spark, data_dir, adapters={"feri": feri_lines})
    )


def order_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one nested document per current order: a header in local time and an entry per SKU."""
    lines = order_lines.lines_with_repeats(load_current_items(spark, data_dir))
    return nesting.documents(nesting.assemble_orders(lines))


def summed_order_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build order documents, summing quantities for a repeated SKU instead of keeping the last."""
    lines = order_lines.order_lines(load_current_items(spark, data_dir))
    return nesting.documents(nesting.assemble_orders(lines, on_repeated_sku="sum"))


def rejected_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine table of current orders that get no document, with the reason."""
    orders = nesting.assemble_orders(
        order_lines.order_lines(load_current_items(spark, data_dir))
    )
    return stored(nesting.rejected_orders(orders), "rejected-orders")


def rejected_order_items(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return the quarantine table of items with unparseable values.

    If ``strict`` is set, raise on any such item instead.
    """
    items = load_current_items(spark, data_dir)
    return stored(
        order_lines.unreadable_items(items, strict=strict), "unreadable-items"
    )


def overwritten_sku_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return document entries that keep only one line's quantity for a SKU with multiple lines."""
    lines = order_lines.order_lines(load_current_items(spark, data_dir))
    return nesting.find_overwritten_sku_quantities(lines)


def order_feed_run(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    lookback: timedelta = rules.ORDER_LOOKBACK,
    marketplaces: Sequence[str] | None = None,
) -> DataFrame:
    """Run the hourly order job once against an always-accepting receiver and return its outbox."""
    run = run_order_feed(
        Inputs(spark, data_dir),
        new_work_dir(spark, "order-feed"),
        as_of=as_of,
        lookback=lookback,
        marketplaces=marketplaces,
        walm_tenant=WALM_TENANT,
    )
    return nesting.from_payloads(run.outbox)


def order_feed_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the documents that each hourly run over the logs would have sent."""
    path = new_work_dir(spark, "order-backfill")
    table = backfill_orders(Inputs(spark, data_dir), path, walm_tenant=WALM_TENANT)
    return table.read().drop("run_date")


def order_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both logs through the order feed and return the table of current documents."""
    return run_stream_to_completion(
        OrderFeedStream, spark, data_dir, walm_tenant=WALM_TENANT
    ).read()


def current_orders_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the snapshot log into the table of current snapshots and return that table."""
    return run_stream_to_completion(CurrentOrdersStream, spark, data_dir).read()


def poll_window_snapshots(
    spark: SparkSession,
    data_dir: str,
    length: timedelta = rules.TRACKING_LOOKBACK,
    step: timedelta = rules.TRACKING_INTERVAL,
) -> DataFrame:
    """Stream the snapshot log and return each order's latest snapshot per sliding poll window."""
    return run_stream_to_completion(
        PollWindowStream, spark, data_dir, length=length, step=step
    ).read()


def load_current_items(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Apply :func:`orderloom.operators.order_lines.get_current_items` to logs in ``data_dir``."""
    inputs = Inputs(spark, data_dir)
    return order_lines.get_current_items(
        inputs.read("orders_enriched"),
        inputs.read("walm_raw_orders"),
        walm_tenant=WALM_TENANT,
        **options,
    )
