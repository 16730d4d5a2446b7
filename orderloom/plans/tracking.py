"""Tracking feed plans: raw and canonical events, status mapping and request batching.

The feed job can run as a single batch, a backfill or a stream.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from orderloom import rules
from orderloom.jobs.backfill import backfill_tracking
from orderloom.jobs.tracking_feed import run_tracking_feed
from orderloom.operators import canonical_events as canonical
from orderloom.operators import status_words, tracking_events
from orderloom.operators.batching import batch_events, unbatch_events
from orderloom.operators.versions import get_latest_snapshots
from orderloom.plans.defaults import AS_OF
from orderloom.plans.results import run_stream_to_completion, stored
from orderloom.session import checkpointed, new_work_dir
from orderloom.sources.inputs import Inputs
from orderloom.streaming.tracking_feed import TrackingFeedStream


def item_status_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current order's highest-ranked item status, using its marketplace's ranking."""
    return tracking_events.roll_up_item_statuses(_snapshots(spark, data_dir))


def meli_tracking_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meli order's current raw event; meli reports one status per shipment."""
    return tracking_events.get_current_events(
        _snapshots(spark, data_dir), marketplaces=["meli"]
    )


def fala_tracking_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fala order's current raw event, with any cancellation reason as its notes."""
    return tracking_events.get_current_events(
        _snapshots(spark, data_dir), marketplaces=["fala"]
    )


def walm_tracking_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each walm order's current raw event.

    The item-level carrier and tracking number take precedence over the order-level values.
    """
    return tracking_events.get_current_events(
        _snapshots(spark, data_dir), marketplaces=["walm"]
    )


def cenc_tracking_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cenc order's current raw event, with the address and notes from sub-orders."""
    return tracking_events.get_current_events(
        _snapshots(spark, data_dir), marketplaces=["cenc"]
    )


def unified_tracking_events(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    lookback: timedelta = rules.TRACKING_LOOKBACK,
    marketplaces: Sequence[str] | None = None,
) -> DataFrame:
    """Return the raw events in one feed run's lookback window for the selected marketplaces."""
    return tracking_events.get_current_events(
        _snapshots(spark, data_dir), marketplaces=marketplaces, since=as_of - lookback
    )


def canonical_tracking_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's current event in the tracking store's canonical schema."""
    return canonical.with_iso_time(load_current_canonical_events(spark, data_dir))


def rejected_tracking_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the quarantine table of current raw events with a missing field or unknown tenant."""
    return stored(
        canonical.rejected_events(_load_validated_events(spark, data_dir)),
        "rejected-events",
    )


def tracking_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders reaching each tracking pipeline stage, by marketplace and overall."""
    inputs = Inputs(spark, data_dir)
    return canonical.tracking_funnel(
        inputs.read("orders_enriched"), inputs.read("tenants")
    )


def tracking_number_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current event's tracking number and its source, using a fallback if missing."""
    return tracking_events.fill_missing_tracking_numbers(_snapshots(spark, data_dir))


def cenc_facility_couriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cenc order's reported carrier and the courier for its fulfilment facility."""
    inputs = Inputs(spark, data_dir)
    return tracking_events.resolve_facility_couriers(
        inputs.read("orders_enriched"), inputs.read("facilities")
    )


def status_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct raw status in the snapshot log to its canonical status."""
    return status_words.build_status_vocabulary(
        Inputs(spark, data_dir).read_spread("orders_enriched")
    )


def unmapped_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unmapped raw statuses in current events, which are sent as ``pending``."""
    return status_words.find_unmapped_statuses(
        tracking_events.get_current_events(_snapshots(spark, data_dir))
    )


def status_alias_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw status's active user-defined alias, flagging invalid targets and conflicts."""
    return status_words.build_alias_catalog(
        Inputs(spark, data_dir).read("status_aliases")
    )


def status_word_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each marketplace's built-in and aliased raw statuses with their occurrence counts."""
    inputs = Inputs(spark, data_dir)
    snapshots = inputs.read_spread("orders_enriched")
    return status_words.build_status_catalog(snapshots, inputs.read("status_aliases"))


def custom_status_mapping(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Map each current item or shipment to its canonical status, applying user-defined aliases.

    Aliases with a non-canonical target are skipped and written to the table in ``folder``.
    """
    inputs = Inputs(spark, data_dir)
    aliases = inputs.read("status_aliases")
    stored(status_words.invalid_aliases(aliases), "invalid-aliases", folder)
    latest_snapshots = get_latest_snapshots(
        inputs.read("orders_enriched"),
        columns=["marketplace", "items", "shipping_info"],
    )
    raw_statuses = status_words.extract_raw_statuses(
        latest_snapshots, keep=["marketplace_order_id"]
    )
    return status_words.apply_aliases(raw_statuses, aliases)


def event_batches(
    spark: SparkSession, data_dir: str, size: int = rules.MAX_BATCH_EVENTS
) -> DataFrame:
    """Batch all current canonical events into numbered JSON request bodies, in send order."""
    return batch_events(
        checkpointed(load_current_canonical_events(spark, data_dir)), size
    )


def tenant_event_batches(
    spark: SparkSession, data_dir: str, size: int = rules.MAX_BATCH_EVENTS
) -> DataFrame:
    """Batch events into request bodies by tenant and marketplace, numbered within each group."""
    events = checkpointed(load_current_canonical_events(spark, data_dir))
    return batch_events(events, size, group_by=["company_id", "marketplace"])


def tracking_feed_run(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    lookback: timedelta = rules.TRACKING_LOOKBACK,
    marketplaces: Sequence[str] | None = None,
    batch_size: int = rules.MAX_BATCH_EVENTS,
) -> DataFrame:
    """Run the tracking job once against a receiver that always accepts; return the sent events."""
    run = run_tracking_feed(
        Inputs(spark, data_dir),
        new_work_dir(spark, "tracking-feed"),
        as_of=as_of,
        lookback=lookback,
        marketplaces=marketplaces,
        batch_size=batch_size,
    )
    return unbatch_events(run.outbox)


def tracking_feed_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the events that each 15-minute run over the snapshot log would have sent."""
    path = new_work_dir(spark, "tracking-backfill")
    return backfill_tracking(Inputs(spark, data_dir), path).read().drop("run_date")


def tracking_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the snapshot log through the tracking feed and return each order's current event."""
    return run_stream_to_completion(TrackingFeedStream, spark, data_dir).read()


def load_current_canonical_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load current canonical events from ``data_dir``, without formatting timestamps as strings."""
    return canonical.canonical_events(_load_validated_events(spark, data_dir))


def _load_validated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    raw_events = tracking_events.get_current_events(inputs.read("orders_enriched"))
    return canonical.validate_events(raw_events, inputs.read("tenants"))


def _snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).read("orders_enriched")
