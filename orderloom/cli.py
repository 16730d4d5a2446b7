"""Command-line interface for schedulers and ``spark-submit``."""

from __future__ import annotations

import argparse
import importlib
import json
import logging
import os
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from orderloom import rules
from orderloom.jobs.backfill import DateRange, backfill_orders, backfill_tracking
from orderloom.jobs.history_checks import update_history_with_checks
from orderloom.jobs.ingest import run_ingest
from orderloom.jobs.order_feed import run_order_feed
from orderloom.jobs.redelivery import redeliver_orders
from orderloom.jobs.replay import replay_skipped_events
from orderloom.jobs.tenant_export import TenantExport
from orderloom.jobs.tracking_feed import (
    recover_missed_events,
    run_tracking_feed,
    sync_to_history,
)
from orderloom.operators.history import compact_history
from orderloom.session import build_session
from orderloom.sources.feed_log import FeedLog
from orderloom.sources.history_table import HistoryTable
from orderloom.sources.inputs import Inputs
from orderloom.sources.landing import snapshot_log, walm_log
from orderloom.sources.receivers import HttpReceiver, Sender
from orderloom.sources.schemas import REGISTRY_ENTRY
from orderloom.sources.tables import Table
from orderloom.streaming.counts import ErrorAlertStream, StatusCountsStream
from orderloom.streaming.ingest import DedupeStream, IngestStream
from orderloom.streaming.order_feed import OrderFeedStream
from orderloom.streaming.runner import Stream
from orderloom.streaming.silence import SilentShipmentStream
from orderloom.streaming.snapshots import CurrentOrdersStream, PollWindowStream
from orderloom.streaming.sync_latency import SyncLatencyStream
from orderloom.streaming.tracking_feed import TrackingFeedStream

TOKEN_VARIABLE = "ORDERLOOM_TOKEN"

_LOGS = {"snapshots": snapshot_log, "walm": walm_log}
_MONITORS = {
    "current-orders": CurrentOrdersStream,
    "poll-windows": PollWindowStream,
    "unique-events": DedupeStream,
    "status-counts": StatusCountsStream,
    "silent-shipments": SilentShipmentStream,
    "error-alerts": ErrorAlertStream,
    "sync-latency": SyncLatencyStream,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the command in ``argv``, creating a Spark session if none is provided."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("orderloom").setLevel(logging.INFO)
    args.run(spark or build_session(f"orderloom {args.command}"), args)


def _run_order_feed_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Deliver the recently changed orders as documents."""
    schedule = _build_schedule_kwargs(args, rules.ORDER_LOOKBACK)
    options = _build_order_kwargs(args) | _build_delivery_kwargs(spark, args) | schedule
    inputs = _inputs(spark, args, schedule)
    _print_summary(
        run_order_feed(inputs, args.output, strict=args.strict, **options).summary
    )


def _run_redeliver_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Redeliver the orders whose last delivery attempt failed."""
    run = redeliver_orders(
        _inputs(spark, args),
        folder=args.output,
        as_of=_resolve_as_of(args),
        walm_tenant=args.walm_tenant,
        adapters=dict(args.adapter),
        run_id=args.run_id,
        **_build_delivery_kwargs(spark, args),
    )
    outcomes = ("delivered", "failed", "no_document")
    _print_summary(
        run.report().selectExpr(*(f"count_if(outcome = '{o}') {o}" for o in outcomes))
    )


def _run_tracking_feed_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Deliver the events of recently changed orders in batches."""
    schedule = _build_schedule_kwargs(args, rules.TRACKING_LOOKBACK)
    run = run_tracking_feed(
        _inputs(spark, args, schedule),
        args.output,
        marketplaces=args.marketplaces,
        by_tenant=args.by_tenant,
        **_build_batch_kwargs(args) | _build_delivery_kwargs(spark, args) | schedule,
    )
    _print_summary(run.summary)


def _run_recover_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Deliver the events missed because of outages or polling gaps."""
    options = (
        _build_batch_kwargs(args)
        | _build_delivery_kwargs(spark, args)
        | _build_schedule_kwargs(args, rules.TRACKING_LOOKBACK)
    )
    run = recover_missed_events(
        _inputs(spark, args), args.output, since=args.since, **options
    )
    _print_summary(run.summary)


def _run_sync_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert the events of recently changed orders into the history."""
    schedule = _build_schedule_kwargs(args, rules.TRACKING_LOOKBACK)
    run = sync_to_history(
        _inputs(spark, args, schedule),
        HistoryTable(spark, args.history),
        args.output,
        marketplaces=args.marketplaces,
        with_aliases=args.with_aliases,
        **schedule,
    )
    _print_summary(run.summary)


def _run_ingest_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply the pending event requests to the history."""
    inputs = _inputs(spark, args)
    requests_df = inputs.read("ingest_requests")
    registry_df = inputs.read("order_registry")
    run = run_ingest(
        requests_df,
        registry_df,
        HistoryTable(spark, args.history),
        args.output,
        args.run_id,
    )
    count_columns = ("processed", "created", "updated", "skipped", "errors")
    _print_summary(
        run.replies.selectExpr(
            *(f"coalesce(sum({c}), 0) AS {c}" for c in count_columns)
        )
    )


def _run_replay_skipped_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Register the log's unknown orders, and replay the events that ingest skipped."""
    registry = Table(spark, args.registry, REGISTRY_ENTRY)
    history = HistoryTable(spark, args.history)
    replay = replay_skipped_events(
        _inputs(spark, args), registry, history, args.ingested, args.output, args.run_id
    )
    count_exprs = (
        f"count_if(outcome = '{o}') {o}"
        for o in ("created", "updated", "skipped", "error")
    )
    _print_summary(replay.event_outcomes.selectExpr(*count_exprs))


def _run_update_history_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load, ingest and sync into the history, and check every tenant after each step."""
    log = snapshot_log(spark, args.snapshot_log)
    history = HistoryTable(spark, args.history)
    update_history_with_checks(
        _inputs(spark, args),
        args.landing,
        log,
        history,
        args.output,
        as_of=_resolve_as_of(args),
    ).show()


def _run_backfill_orders_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the documents that past order runs would have sent."""
    inputs = _inputs(spark, args)
    date_range = args.days and DateRange(*args.days)
    backfill_orders(
        inputs,
        args.output,
        days=date_range,
        quarantine=args.quarantine,
        **_build_order_kwargs(args),
    )


def _run_backfill_tracking_command(
    spark: SparkSession, args: argparse.Namespace
) -> None:
    """Write the events that past tracking runs would have sent."""
    inputs = _inputs(spark, args)
    date_range = args.days and DateRange(*args.days)
    backfill_tracking(
        inputs, args.output, days=date_range, with_aliases=args.with_aliases
    )


def _run_order_stream_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the order feed as a stream."""
    options = _build_order_kwargs(args) | _build_delivery_kwargs(spark, args)
    _start_and_await_stream(
        OrderFeedStream(_build_stream_inputs(spark, args), args.output, **options), args
    )


def _run_tracking_stream_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the tracking feed as a stream."""
    options = (
        _build_batch_kwargs(args)
        | _build_delivery_kwargs(spark, args)
        | {"by_tenant": args.by_tenant}
    )
    _start_and_await_stream(
        TrackingFeedStream(_build_stream_inputs(spark, args), args.output, **options),
        args,
    )


def _run_ingest_stream_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the ingest job as a stream."""
    history = HistoryTable(spark, args.history)
    _start_and_await_stream(
        IngestStream(_build_stream_inputs(spark, args), args.output, history), args
    )


def _run_monitor_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one of the streams that maintain a monitoring table."""
    source_tables = {}
    if args.history:
        source_tables["shipment_tracking"] = HistoryTable(spark, args.history)
    if args.feed_log:
        source_tables["delivery_attempts"] = FeedLog(spark, args.feed_log).attempts
    _start_and_await_stream(
        _MONITORS[args.monitor](
            _build_stream_inputs(spark, args, **source_tables), args.output
        ),
        args,
    )


def _run_load_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load new JSON-lines landing files into a date-partitioned log."""
    _LOGS[args.log](spark, args.output).load(args.landing)


def _run_import_history_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Initialize the history from the shipment_tracking table."""
    HistoryTable(spark, args.history).replace(
        _inputs(spark, args).read("shipment_tracking")
    )


def _run_import_feed_log_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Initialize the feed log from the feed_runs and delivery_attempts tables."""
    seed_dfs = map(Inputs(spark, args.data).read, ("feed_runs", "delivery_attempts"))
    FeedLog(spark, args.feed_log).start_from(*seed_dfs)


def _run_compact_history_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the history's rows that share a natural key."""
    history = HistoryTable(spark, args.history)
    history.replace(compact_history(history.read()))


def _run_export_history_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the history into one folder per tenant."""
    TenantExport(spark, args.output).write(HistoryTable(spark, args.history).read())


def _run_query_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the result of a named query, such as shipments.on_time_rate, as a table."""
    module_name, _, function_name = args.name.rpartition(".")
    query = getattr(
        importlib.import_module(f"orderloom.plans.{module_name}"), function_name
    )
    options = {
        name: vars(args)[name] for name in ("as_of", "folder") if vars(args)[name]
    }
    overrides = FeedLog(spark, args.feed_log).tables() if args.feed_log else {}
    if args.history:
        overrides["shipment_tracking"] = HistoryTable(spark, args.history).read()
    inputs = Inputs(spark, _inputs(spark, args), **overrides)
    Table(spark, args.output).replace(query(spark, inputs, **options)).show()


def _parse_adapter(text: str) -> tuple[str, Callable]:
    name, _, function_path = text.partition("=")
    return name, pkgutil.resolve_name(function_path)


_OPTIONS = {
    "name": {"help": "module and function in orderloom.plans"},
    "log": {"choices": list(_LOGS)},
    "monitor": {"choices": list(_MONITORS)},
    "--data": {"required": True, "help": "folder of the input tables"},
    "--output": {"required": True, "help": "folder of what the job writes"},
    "--history": {"required": True, "help": "folder of the tracking history"},
    "--landing": {"required": True, "help": "folder of the landing files"},
    "--registry": {
        "required": True,
        "help": "folder of the registry that replays extend",
    },
    "--feed-log": {
        "required": True,
        "help": "folder of the log of runs and delivery attempts",
    },
    "--ingested": {"required": True, "help": "output folder of the ingest job"},
    "--quarantine": {"help": "folder for the rejected orders"},
    "--folder": {"help": "folder for what a query writes besides its result"},
    "--snapshot-log": {"required": True, "help": "loaded log to read snapshots from"},
    "--walm-log": {"help": "read walm orders from this loaded log instead of --data"},
    "--walm-tenant": {"required": True, "help": "tenant that owns the walm account"},
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "ISO time of the run; jobs default to now",
    },
    "--since": {
        "type": datetime.fromisoformat,
        "help": "ISO time up to which all is recovered",
    },
    "--lookback-minutes": {"type": int},
    "--marketplaces": {"nargs": "+"},
    "--adapter": {
        "type": _parse_adapter,
        "action": "append",
        "default": [],
        "help": "add a marketplace, as NAME=module:function",
    },
    "--run-id": {"help": "a run with an id that was used before resumes that run"},
    "--batch-size": {"type": int, "default": rules.MAX_BATCH_EVENTS},
    "--by-tenant": {
        "action": "store_true",
        "help": "never mix tenants or marketplaces in a batch",
    },
    "--strict": {"action": "store_true", "help": "fail on an unreadable item"},
    "--with-aliases": {
        "action": "store_true",
        "help": "apply the status_aliases table",
    },
    "--url": {
        "required": True,
        "help": f"receiver to POST to; the token is ${TOKEN_VARIABLE}",
    },
    "--connections": {"type": int, "default": 8, "help": "requests open at once"},
    "--days": {"nargs": 2, "type": date.fromisoformat, "metavar": ("FIRST", "LAST")},
    "--every": {
        "help": "keep running at an interval like '15 minutes' (default: catch up)"
    },
    "--max-files": {"type": int, "help": "files per increment"},
}
# A trailing "?" makes a normally required option optional for that command.
_JOB_OPTIONS = "--data --output --snapshot-log?"
_RUN_OPTIONS = f"{_JOB_OPTIONS} --as-of --lookback-minutes --run-id"
_STREAM_OPTIONS = "--data --output --every --max-files"
_DELIVERY_OPTIONS = "--url? --connections --feed-log?"
_ORDER_OPTIONS = "--walm-tenant --adapter"
_BATCH_OPTIONS = "--batch-size --with-aliases"
_HISTORY_OPTIONS = "--history --registry?"
_COMMANDS: dict[str, tuple[Callable[[SparkSession, argparse.Namespace], None], str]] = {
    "order-feed": (
        _run_order_feed_command,
        f"{_RUN_OPTIONS} {_DELIVERY_OPTIONS} {_ORDER_OPTIONS} --marketplaces --walm-log --strict",
    ),
    "redeliver": (
        _run_redeliver_command,
        f"{_JOB_OPTIONS} {_ORDER_OPTIONS} --walm-log --url --connections --feed-log --as-of --run-id",
    ),
    "tracking-feed": (
        _run_tracking_feed_command,
        f"{_RUN_OPTIONS} {_DELIVERY_OPTIONS} {_BATCH_OPTIONS} --marketplaces --by-tenant",
    ),
    "recover": (
        _run_recover_command,
        f"{_RUN_OPTIONS} {_DELIVERY_OPTIONS} {_BATCH_OPTIONS} --since",
    ),
    "sync": (
        _run_sync_command,
        f"{_RUN_OPTIONS} {_HISTORY_OPTIONS} --marketplaces --with-aliases",
    ),
    "ingest": (_run_ingest_command, f"--data --output {_HISTORY_OPTIONS} --run-id"),
    "replay-skipped": (
        _run_replay_skipped_command,
        f"{_JOB_OPTIONS} --history --registry --ingested --run-id",
    ),
    "update-history": (
        _run_update_history_command,
        f"--data --output {_HISTORY_OPTIONS} --snapshot-log --landing --as-of",
    ),
    "backfill-orders": (
        _run_backfill_orders_command,
        f"{_JOB_OPTIONS} {_ORDER_OPTIONS} --marketplaces --walm-log --days --quarantine",
    ),
    "backfill-tracking": (
        _run_backfill_tracking_command,
        f"{_JOB_OPTIONS} --days --with-aliases",
    ),
    "order-stream": (
        _run_order_stream_command,
        f"{_STREAM_OPTIONS} {_DELIVERY_OPTIONS} {_ORDER_OPTIONS} --marketplaces --snapshot-log? --walm-log",
    ),
    "tracking-stream": (
        _run_tracking_stream_command,
        f"{_STREAM_OPTIONS} {_DELIVERY_OPTIONS} {_BATCH_OPTIONS} --by-tenant --snapshot-log?",
    ),
    "ingest-stream": (
        _run_ingest_stream_command,
        f"{_STREAM_OPTIONS} {_HISTORY_OPTIONS}",
    ),
    "monitor": (
        _run_monitor_command,
        f"monitor {_STREAM_OPTIONS} --snapshot-log? --history? --registry? --feed-log?",
    ),
    "load": (_run_load_command, "log --landing --output"),
    "import-history": (_run_import_history_command, "--data --history"),
    "import-feed-log": (_run_import_feed_log_command, "--data --feed-log"),
    "compact-history": (_run_compact_history_command, "--history"),
    "export-history": (_run_export_history_command, "--history --output"),
    "query": (
        _run_query_command,
        f"name {_JOB_OPTIONS} --walm-log --history? --registry? --feed-log? --as-of --folder",
    ),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="orderloom")
    parser.set_defaults(snapshot_log=None, walm_log=None, registry=None)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options.split():
            flag, optional, _ = option.partition("?")
            subparser.add_argument(
                flag, **_OPTIONS[flag] | ({"required": False} if optional else {})
            )
    return parser


def _inputs(
    spark: SparkSession, args: argparse.Namespace, schedule: dict | None = None
) -> Inputs:
    overrides = {}
    if args.snapshot_log:
        since = schedule and schedule["as_of"] - schedule["lookback"]
        overrides["orders_enriched"] = snapshot_log(spark, args.snapshot_log).read(
            since
        )
    if args.walm_log:
        overrides["walm_raw_orders"] = walm_log(spark, args.walm_log).read()
    return Inputs(spark, args.data, **overrides, **_load_registry_override(spark, args))


def _build_stream_inputs(
    spark: SparkSession, args: argparse.Namespace, **source_tables: Table | HistoryTable
) -> Inputs:
    if args.snapshot_log:
        source_tables["orders_enriched"] = snapshot_log(spark, args.snapshot_log).table
    if args.walm_log:
        source_tables["walm_raw_orders"] = walm_log(spark, args.walm_log).table
    overrides = {
        name: table.stream(args.max_files) for name, table in source_tables.items()
    }
    overrides |= _load_registry_override(spark, args)
    return Inputs(spark, args.data, max_files_per_trigger=args.max_files, **overrides)


def _load_registry_override(
    spark: SparkSession, args: argparse.Namespace
) -> dict[str, DataFrame]:
    if (
        args.registry
        and (registry := Table(spark, args.registry, REGISTRY_ENTRY)).live_commits()
    ):
        return {"order_registry": registry.read()}
    return {}


def _resolve_as_of(args: argparse.Namespace) -> datetime:
    return args.as_of or datetime.now(timezone.utc)


def _build_schedule_kwargs(
    args: argparse.Namespace, default_lookback: timedelta
) -> dict:
    minutes = args.lookback_minutes
    lookback = default_lookback if minutes is None else timedelta(minutes=minutes)
    return {"as_of": _resolve_as_of(args), "lookback": lookback, "run_id": args.run_id}


def _build_order_kwargs(args: argparse.Namespace) -> dict:
    return {
        "walm_tenant": args.walm_tenant,
        "marketplaces": args.marketplaces,
        "adapters": dict(args.adapter),
    }


def _build_batch_kwargs(args: argparse.Namespace) -> dict:
    return {"batch_size": args.batch_size, "with_aliases": args.with_aliases}


def _build_delivery_kwargs(spark: SparkSession, args: argparse.Namespace) -> dict:
    if args.url is None:
        if args.feed_log:
            raise SystemExit(
                "--feed-log needs --url: a dry run would be logged as delivered"
            )
        return {}
    sender = Sender(
        HttpReceiver(args.url), os.environ.get(TOKEN_VARIABLE), tasks=args.connections
    )
    return {"sender": sender, "log": args.feed_log and FeedLog(spark, args.feed_log)}


def _start_and_await_stream(stream: Stream, args: argparse.Namespace) -> None:
    stream.start(args.every).awaitTermination()


def _print_summary(summary_df: DataFrame) -> None:
    print(json.dumps(summary_df.first().asDict(), ensure_ascii=False))
