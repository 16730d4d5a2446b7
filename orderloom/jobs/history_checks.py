"""Load, ingest and sync into one history table, with per-tenant health checks at each stage."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from orderloom.jobs.ingest import run_ingest
from orderloom.jobs.runs import build_run_label
from orderloom.jobs.tracking_feed import sync_to_history
from orderloom.operators.canonical_events import canonical_events, validate_events
from orderloom.operators.history import get_expected_events
from orderloom.operators.monitoring import HEALTH_COLUMNS, tenant_health
from orderloom.operators.tracking_events import get_current_events
from orderloom.session import checkpointed
from orderloom.sources.history_table import HistoryTable
from orderloom.sources.inputs import Inputs
from orderloom.sources.landing import LogLoader
from orderloom.sources.tables import Table


def update_history_with_checks(
    inputs: Inputs,
    landing_path: str,
    log_loader: LogLoader,
    history: HistoryTable,
    folder: str,
    *,
    as_of: datetime,
    period: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Load the files in ``landing_path`` into the log, ingest the requests and sync from the log.

    Returns :func:`~orderloom.operators.monitoring.tenant_health` for the live tables at each
    ``stage``: ``start``, ``ingested`` and ``synced``. A tenant's event count should never decrease,
    and its count of lagging orders should never increase. The check results and the jobs'
    quarantine tables are written to ``folder``.
    """
    spark = inputs.spark
    label = build_run_label(as_of, "checked update", period)
    log_loader.load(landing_path)
    inputs = Inputs(spark, inputs, orders_enriched=log_loader.read())
    registry = inputs.read("order_registry")
    validated_events = validate_events(
        get_current_events(inputs.read("orders_enriched")), inputs.read("tenants")
    )
    expected_events = checkpointed(
        get_expected_events(canonical_events(validated_events), registry)
    )
    checks_table = Table(spark, f"{folder}/checks")

    def run_health_check(stage: str) -> DataFrame:
        health = tenant_health(
            expected_events, None, history.read_merged(HEALTH_COLUMNS), as_of - period
        )
        return checks_table.append(
            health.select(lit(stage).alias("stage"), "*"), f"{label}_{stage}"
        )

    initial_health = run_health_check("start")
    run_ingest(
        inputs.read_spread("ingest_requests"),
        registry,
        history,
        f"{folder}/ingest",
        label,
    )
    post_ingest_health = run_health_check("ingested")
    sync_to_history(inputs, history, f"{folder}/sync", as_of=as_of)
    return initial_health.union(post_ingest_health).union(run_health_check("synced"))
