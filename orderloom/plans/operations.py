"""Feed operations: run logging, recovery of missed data, and marketplace onboarding.

Each query works on copies of the logs, registry and history, stored in ``folder``.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from orderloom import rules
from orderloom.functions.times import timestamp_literal
from orderloom.jobs.backfill import backfill_orders
from orderloom.jobs.ingest import run_ingest
from orderloom.jobs.order_feed import run_order_feed
from orderloom.jobs.redelivery import redeliver_orders
from orderloom.jobs.replay import replay_skipped_events
from orderloom.jobs.tracking_feed import recover_missed_events, run_tracking_feed
from orderloom.operators.batching import unbatch_events
from orderloom.operators.feri import feri_lines
from orderloom.operators.order_documents import from_payloads
from orderloom.plans.defaults import AS_OF, WALM_TENANT
from orderloom.session import new_work_dir
from orderloom.sources import drills
from orderloom.sources.feed_log import FeedLog
from orderloom.sources.history_table import HistoryTable
from orderloom.sources.inputs import Inputs
from orderloom.sources.schemas import EVENT_DETAILS, ORDER_DOCUMENT, REGISTRY_ENTRY
from orderloom.sources.tables import Table
from orderloom.streaming.order_feed import OrderFeedStream


def logged_feed_runs(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    folder: str | None = None,
) -> DataFrame:
    """Dry-run each feed once against mock receivers and return the newly logged attempts."""
    inputs = Inputs(spark, data_dir)
    folder = folder or new_work_dir(spark, "logged-runs")
    log = _copy_feed_log(inputs, folder)
    initial_commits = log.attempts.commits()
    order_sender = drills.build_dry_run_sender(drills.unreliable_order_receiver, as_of)
    batch_sender = drills.build_dry_run_sender(drills.unreliable_batch_receiver, as_of)
    run_order_feed(
        inputs,
        f"{folder}/orders",
        as_of=as_of,
        walm_tenant=WALM_TENANT,
        sender=order_sender,
        log=log,
    )
    run_tracking_feed(
        inputs, f"{folder}/tracking", as_of=as_of, sender=batch_sender, log=log
    )
    new_attempts = log.attempts.read_commits(
        log.attempts.commits(lambda commit: commit not in initial_commits)
    )
    return new_attempts.join(log.runs.read(), ["run_id", "feed"]).select(
        *(
            "run_id",
            "send_id",
            "feed",
            "lookback_minutes",
            "marketplace",
            "order_id",
            "batch_no",
        ),
        *("event_count", "attempt_no", "sent_at", "http_status", "error_kind"),
    )


def order_redelivery_run(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    folder: str | None = None,
) -> DataFrame:
    """Resend the redelivery queue to a mock receiver and return the outcome for each order."""
    inputs = Inputs(spark, data_dir)
    folder = folder or new_work_dir(spark, "redelivery")
    sender = drills.build_dry_run_sender(drills.unreliable_order_receiver, as_of)
    log = _copy_feed_log(inputs, folder)
    run = redeliver_orders(
        inputs, log, folder, as_of=as_of, walm_tenant=WALM_TENANT, sender=sender
    )
    return run.report()


def missed_event_recovery(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    lookback: timedelta = rules.TRACKING_LOOKBACK,
    folder: str | None = None,
) -> DataFrame:
    """Send and return events missed due to outages or polling.

    Events are sent in batches per tenant and marketplace.
    """
    folder = folder or new_work_dir(spark, "recovery")
    run = recover_missed_events(
        Inputs(spark, data_dir), folder, as_of=as_of, lookback=lookback
    )
    return unbatch_events(run.outbox)


def skipped_event_replay(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Register the log's orders, replay the events ingest skipped, and return their outcomes."""
    inputs = Inputs(spark, data_dir)
    folder = folder or new_work_dir(spark, "replay")
    history = HistoryTable(spark, f"{folder}/history")
    history.replace(inputs.read("shipment_tracking"))
    requests = inputs.read_spread("ingest_requests")
    ingest_dir = f"{folder}/ingest"
    run_ingest(requests, inputs.read("order_registry"), history, ingest_dir)
    registry = Table(spark, f"{folder}/registry", REGISTRY_ENTRY)
    replay = replay_skipped_events(
        inputs, registry, history, ingest_dir, f"{folder}/replay"
    )

    outcomes = replay.event_outcomes.drop(*EVENT_DETAILS.names)
    details = history.read().selectExpr("id AS event_id", *EVENT_DETAILS.names)
    return (
        outcomes.join(details, "event_id")
        .unionByName(outcomes.filter("event_id IS NULL"), allowMissingColumns=True)
        .select(
            *(
                "request_id",
                "position",
                "marketplace_order_id",
                "company_id",
                "event_status",
            ),
            *("event_timestamp", "outcome", *EVENT_DETAILS.names),
        )
    )


def marketplace_onboarding(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    folder: str | None = None,
) -> DataFrame:
    """Return feri documents from the backfill, scheduled run and stream, all using one adapter."""
    inputs = Inputs(spark, data_dir)
    folder = folder or new_work_dir(spark, "onboarding")
    feri_options = {
        "adapters": {"feri": feri_lines},
        "marketplaces": ["feri"],
        "walm_tenant": None,
    }
    backfill_table = backfill_orders(
        inputs, f"{folder}/backfill", quarantine=f"{folder}/rejected", **feri_options
    )
    run = run_order_feed(inputs, f"{folder}/run", as_of=as_of, **feri_options)
    stream = OrderFeedStream(inputs, f"{folder}/stream", **feri_options)
    stream.catch_up()
    outputs = {
        "backfill": backfill_table.read(),
        "run": from_payloads(run.outbox).withColumn("run_at", timestamp_literal(as_of)),
        "stream": stream.read().withColumn("run_at", lit(None)),
    }
    job_dfs = (
        df.select(lit(job).alias("job"), "run_at", *ORDER_DOCUMENT.names)
        for job, df in outputs.items()
    )
    return reduce(DataFrame.union, job_dfs)


def _copy_feed_log(inputs: Inputs, folder: str) -> FeedLog:
    log = FeedLog(inputs.spark, f"{folder}/log")
    log.start_from(inputs.read("feed_runs"), inputs.read("delivery_attempts"))
    return log
