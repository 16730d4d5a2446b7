"""Redelivery job: resend the current version of every order whose last send failed."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from orderloom.jobs.runs import OutboxDispatcher, RunTables, build_run_label
from orderloom.operators import order_documents as nesting
from orderloom.operators import order_lines
from orderloom.operators.delivery_log import (
    get_documents_to_redeliver,
    redelivery_queue,
    get_send_outcomes,
)
from orderloom.sources.feed_log import FeedLog, FeedRun
from orderloom.sources.inputs import Inputs
from orderloom.sources.outboxes import get_order_outbox
from orderloom.sources.receivers import Sender
from orderloom.sources.tables import Table


@dataclass(frozen=True)
class RedeliveryResult:
    """Outputs of a redelivery run, read back from their tables."""

    starting_queue: DataFrame
    outcomes: DataFrame
    remaining_queue: DataFrame

    def report(self) -> DataFrame:
        """Return each queued order's delivery outcome and whether it is still pending."""
        order_key_expr = "struct(marketplace, order_id) AS order"
        send_outcomes = self.outcomes.withColumnRenamed(
            "market_place", "marketplace"
        ).selectExpr(order_key_expr, "ok", "attempts", "message")
        pending_orders = self.remaining_queue.selectExpr(
            order_key_expr, "failed_sends", "failing_since"
        )
        return (
            self.starting_queue.selectExpr(order_key_expr)
            .join(send_outcomes, "order", "left")
            .join(pending_orders, "order", "left")
            .selectExpr(
                "order.*",
                "nvl2(ok, IF(ok, 'delivered', 'failed'), 'no_document') AS outcome",
                "coalesce(attempts, 0) AS attempts",
                "message",
                "coalesce(failed_sends, 0) AS failed_sends",
                "failing_since",
            )
        )


def redeliver_orders(
    inputs: Inputs,
    log: FeedLog,
    folder: str,
    *,
    as_of: datetime,
    walm_tenant: str | None,
    sender: Sender,
    adapters: Mapping[str, order_lines.LineAdapter] | None = None,
    run_id: str | None = None,
) -> RedeliveryResult:
    """Send the current document of each order whose last send in ``log`` failed, regardless of age.

    Scheduled runs don't retry an order once it is outside their lookback window. Attempts are
    logged, so a later run sends only the orders that are still failing; these are listed in the
    ``queue`` table in ``folder``.
    """
    label = run_id or build_run_label(as_of, "redelivery", walm_tenant, adapters)
    selected_marketplaces = order_lines.select_order_marketplaces(None, adapters)
    with RunTables(inputs.spark, folder, label) as tables:
        dispatcher = OutboxDispatcher(tables, FeedRun("orders", as_of), sender, log)
        with dispatcher.fetching():
            queue = tables.write("starting_queue", _read_redelivery_queue(log))
            items = order_lines.get_current_items(
                inputs.read("orders_enriched"),
                inputs.read("walm_raw_orders"),
                walm_tenant=walm_tenant,
                adapters=adapters,
            )
            lines = order_lines.lines_with_repeats(items).join(
                queue, "order_id", "left_semi"
            )
            documents = nesting.documents(
                nesting.assemble_orders(lines, marketplace_order=selected_marketplaces)
            )
            payloads = nesting.to_payloads(get_documents_to_redeliver(queue, documents))
            outbox = get_order_outbox(inputs.spark, folder).append(payloads, label)
        outcomes = dispatcher.deliver(outbox)
    remaining_queue = Table(inputs.spark, f"{folder}/queue").replace(
        _read_redelivery_queue(log), dispatcher.label
    )
    return RedeliveryResult(queue, outcomes, remaining_queue)


def _read_redelivery_queue(log: FeedLog) -> DataFrame:
    return redelivery_queue(get_send_outcomes(log.attempts.read()))
