"""Reports on past runs, built from the delivery attempt log and the scheduler's run log."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    max_by,
    sequence,
    struct,
    try_divide,
    unix_micros,
)

from orderloom import rules
from orderloom.functions.responses import (
    is_accepted,
    is_retryable,
    format_outcome_message,
)
from orderloom.functions.times import to_microseconds, time_bucket_index, utc_date
from orderloom.operators.delivery import (
    add_batch_send_counts,
    add_order_send_counts,
    summarize_sends,
)
from orderloom.operators.joins import lookup
from orderloom.operators.sequences import add_sequence_columns
from orderloom.operators.versions import get_distinct_versions
from orderloom.session import checkpointed

_SEND_SORT_COLUMNS = ["started_at", "send_id"]


def get_send_outcomes(attempts: DataFrame) -> DataFrame:
    """Return one row per send, with its start time and the outcome of its final attempt."""
    detail_cols = [
        name for name in attempts.columns if name not in ("send_id", "attempt_no")
    ]
    attempt = struct(col("attempt_no").alias("attempts"), *detail_cols)
    return (
        attempts.groupBy("send_id")
        .agg(
            F.min("sent_at").alias("started_at"),
            max_by(attempt, "attempt_no").alias("final"),
        )
        .select("send_id", "started_at", "final.*")
        .withColumns(
            {
                "ok": is_accepted(),
                "retryable": is_retryable(),
                "message": format_outcome_message(),
            }
        )
    )


def summarize_order_runs(sends: DataFrame) -> DataFrame:
    """Summarize each order feed run from the output of :func:`get_send_outcomes`."""
    return _summarize_by_run(_get_order_send_counts(sends))


def summarize_tracking_runs(sends: DataFrame) -> DataFrame:
    """Summarize each tracking feed run from the output of :func:`get_send_outcomes`."""
    return _summarize_by_run(_get_batch_send_counts(sends))


def redelivery_queue(sends: DataFrame) -> DataFrame:
    """Return the orders whose latest send failed, with the time they started failing."""
    order_sends = sends.filter("feed = 'orders' AND order_id IS NOT NULL").select(
        struct("marketplace", "order_id").alias("order"),
        struct(_SEND_SORT_COLUMNS).alias("turn"),
        "ok",
        "retryable",
        "message",
    )
    successes = (
        order_sends.filter("ok")
        .groupBy("order")
        .agg(F.max("turn").alias("last_success"))
    )
    return (
        lookup(order_sends.filter("NOT ok"), successes, ["order"])
        .filter("last_success IS NULL OR turn > last_success")
        .groupBy("order")
        .agg(
            count("*").alias("failed_sends"),
            F.min("turn.started_at").alias("failing_since"),
            expr("bool_or(last_success IS NOT NULL) AS ever_delivered"),
            max_by(struct("retryable", "message"), "turn").alias("last"),
        )
        .select("order.*", "failed_sends", "failing_since", "ever_delivered", "last.*")
    )


def get_documents_to_redeliver(queue: DataFrame, documents: DataFrame) -> DataFrame:
    """Return the current document of each order in the :func:`redelivery_queue`, if it has one."""
    queued_orders = queue.selectExpr(
        "order_id", "marketplace AS market_place", "failing_since"
    )
    return documents.join(queued_orders, ["order_id", "market_place"]).select(
        *documents.columns, "failing_since"
    )


def compute_run_metrics(runs: DataFrame, attempts: DataFrame) -> DataFrame:
    """Compute each feed's daily volume, and check its error rate and run time against the targets.

    A unit is an order in the order feed and an event in the tracking feed.
    """
    sends = add_batch_send_counts(
        get_send_outcomes(attempts).filter("feed IN ('orders', 'tracking')")
    )
    unit_counts = sends.selectExpr(
        "run_id",
        "IF(feed = 'orders', 1, counts.total_events) AS units",
        "IF(feed = 'orders', int(NOT ok), counts.failed) AS failed",
    )
    end_times = attempts.selectExpr(
        "run_id",
        "unix_micros(sent_at) + CAST(coalesce(duration_ms, 0) AS decimal(20)) * 1000 AS end_micros",
    )
    run_totals = (
        unit_counts.unionByName(end_times, allowMissingColumns=True)
        .groupBy("run_id")
        .agg(
            F.sum("units").alias("units"),
            F.sum("failed").alias("failed"),
            F.max("end_micros").alias("end_micros"),
        )
    )
    elapsed_micros = col("end_micros") - unix_micros("started_at")
    error_rate = try_divide("failed_units", "units")
    return (
        runs.join(run_totals, "run_id", "left")
        .groupBy("feed", utc_date("started_at").alias("run_date"))
        .agg(
            count("*").alias("runs"),
            count("query_error").alias("failed_runs"),
            count_if(
                elapsed_micros >= to_microseconds(rules.RUN_DURATION_TARGET)
            ).alias("slow_runs"),
            expr("coalesce(sum(units), 0) AS units"),
            expr("try_cast(coalesce(sum(failed), 0) AS bigint) AS failed_units"),
            avg("query_ms").alias("mean_query_ms"),
        )
        .select(
            *(
                "feed",
                "run_date",
                "runs",
                "failed_runs",
                "slow_runs",
                "units",
                "failed_units",
            ),
            expr("units / runs AS units_per_run"),
            error_rate.alias("error_rate"),
            (error_rate < rules.ERROR_PERCENT_TARGET / 100).alias("meets_target"),
            "mean_query_ms",
        )
    )


def count_versions_missed_by_runs(snapshots: DataFrame, runs: DataFrame) -> DataFrame:
    """Count order versions per day that were polled, superseded before a poll, or never covered."""
    count_exprs = (
        f"count_if(fate = '{status}') {status}"
        for status in ("seen", "superseded", "uncovered")
    )
    return (
        _classify_version_coverage(snapshots, runs)
        .groupBy(utc_date("processed_at").alias("processed_date"))
        .agg(count("*").alias("versions"), *map(expr, count_exprs))
    )


def find_missed_snapshots(snapshots: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the snapshots of versions that no tracking run polled while they were current."""
    missed = _classify_version_coverage(snapshots, runs).filter("fate != 'seen'")
    return snapshots.join(missed, ["marketplace_order_id", "processed_at"], "left_semi")


def _classify_version_coverage(snapshots: DataFrame, runs: DataFrame) -> DataFrame:
    """Classify each version as seen, superseded or uncovered in the ``fate`` column.

    Runs are bucketed by every hour that their lookback window overlaps, which turns the range join
    into an equi-join that yields one row per version.
    """
    polls = runs.filter(
        "feed = 'tracking' AND query_error IS NULL AND lookback_minutes >= 0"
    )
    polls = polls.selectExpr(
        "started_at",
        "timestamp_micros(unix_micros(started_at) - lookback_minutes * 60000000L) AS covers_from",
    )
    hour = timedelta(hours=1)
    # Clamp earlier times to the first run's hour, so long lookbacks don't add more buckets.
    first_hour = lit(
        polls.select(F.min(time_bucket_index("started_at", hour))).first()[0] or 0
    )
    hours_covered = sequence(
        greatest(time_bucket_index("covers_from", hour), first_hour),
        time_bucket_index("started_at", hour),
    )
    polls_by_hour = (
        polls.withColumn("hour", explode(hours_covered))
        .groupBy("hour")
        .agg(collect_set(struct("covers_from", "started_at")).alias("polls"))
    )

    versions = add_sequence_columns(
        checkpointed(get_distinct_versions(snapshots)),
        ["marketplace_order_id"],
        ["processed_at"],
    ).select(
        "marketplace_order_id",
        "processed_at",
        col("following.processed_at").alias("replaced_at"),
        greatest(time_bucket_index("processed_at", hour), first_hour).alias("hour"),
    )
    covering_polls = F.filter(
        "polls",
        lambda poll: col("processed_at").between(poll.covers_from, poll.started_at),
    )
    return (
        lookup(versions, polls_by_hour, ["hour"])
        .withColumn("polled_at", array_min(covering_polls.started_at))
        .selectExpr(
            "marketplace_order_id",
            "processed_at",
            """CASE WHEN polled_at IS NULL THEN 'uncovered'
                    WHEN polled_at >= replaced_at THEN 'superseded' ELSE 'seen' END AS fate""",
        )
    )


def _summarize_by_run(send_counts: DataFrame) -> DataFrame:
    sends = checkpointed(
        send_counts.select("run_id", *_SEND_SORT_COLUMNS, "counts", "errors")
    )
    return summarize_sends(sends, ["run_id"], _SEND_SORT_COLUMNS)


def _get_order_send_counts(sends: DataFrame) -> DataFrame:
    return add_order_send_counts(sends.filter("feed = 'orders'"))


def _get_batch_send_counts(sends: DataFrame) -> DataFrame:
    return add_batch_send_counts(sends.filter("feed = 'tracking'"))
