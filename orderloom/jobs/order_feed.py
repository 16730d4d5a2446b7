"""Hourly order job: build and deliver one JSON document per recently changed order."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from orderloom import rules
from orderloom.jobs.runs import OutboxDispatcher, RunTables, build_run_label
from orderloom.operators import order_documents as nesting
from orderloom.operators import order_lines
from orderloom.operators.delivery import add_order_send_counts, summarize_sends
from orderloom.session import checkpointed
from orderloom.sources.feed_log import FeedLog, FeedRun
from orderloom.sources.inputs import Inputs
from orderloom.sources.outboxes import get_order_outbox
from orderloom.sources.receivers import Sender


@dataclass(frozen=True)
class OrderFeedResult:
    """Outputs of an order feed run, read back from their tables."""

    unreadable_items: DataFrame
    rejected_orders: DataFrame
    outbox: DataFrame
    outcomes: DataFrame
    summary: DataFrame


def run_order_feed(
    inputs: Inputs,
    folder: str,
    *,
    as_of: datetime,
    walm_tenant: str | None,
    lookback: timedelta = rules.ORDER_LOOKBACK,
    marketplaces: Sequence[str] | None = None,
    adapters: Mapping[str, order_lines.LineAdapter] | None = None,
    sender: Sender = Sender(),
    log: FeedLog | None = None,
    strict: bool = False,
    run_id: str | None = None,
) -> OrderFeedResult:
    """Deliver the orders that changed in the ``lookback`` window before ``as_of``.

    Each step appends one commit to a table in ``folder``. Rerunning with the same parameters
    resumes at the first incomplete step, so nothing is written or sent twice; a new ``run_id``
    forces a fresh run. Invalid items and orders are quarantined, but with ``strict`` an unreadable
    item fails the run. Failed sends and an empty lookback window are not errors. The run and all
    its delivery attempts are recorded in ``log``, as are runs that fail while reading their inputs.
    """
    selected_marketplaces = order_lines.select_order_marketplaces(
        marketplaces, adapters
    )
    label = run_id or build_run_label(
        as_of, lookback, selected_marketplaces, walm_tenant, dict(adapters or {})
    )
    with RunTables(inputs.spark, folder, label) as tables:
        dispatcher = OutboxDispatcher(
            tables, FeedRun("orders", as_of, lookback), sender, log
        )
        with dispatcher.fetching():
            items = checkpointed(
                order_lines.get_current_items(
                    inputs.read("orders_enriched"),
                    (
                        inputs.read("walm_raw_orders")
                        if "walm" in selected_marketplaces
                        else None
                    ),
                    walm_tenant=walm_tenant,
                    marketplaces=selected_marketplaces,
                    since=as_of - lookback,
                    adapters=adapters,
                )
            )
            unreadable_items = order_lines.unreadable_items(items, strict=strict)
        unreadable_future = tables.write_meanwhile("unreadable_items", unreadable_items)
        lines = order_lines.order_lines(items)
        orders = checkpointed(
            nesting.assemble_orders(lines, marketplace_order=selected_marketplaces)
        )
        rejected_future = tables.write_meanwhile(
            "rejected_orders", nesting.rejected_orders(orders)
        )
        payloads = nesting.to_payloads(nesting.documents(orders))
        outbox = get_order_outbox(inputs.spark, folder).append(payloads, label)
        outcomes = dispatcher.deliver(outbox)
        send_counts = add_order_send_counts(
            outcomes.withColumnRenamed("market_place", "marketplace")
        )
        summary = tables.write(
            "summary", summarize_sends(send_counts, [], ["order_id"]), dispatcher.label
        )
    return OrderFeedResult(
        unreadable_future.result(), rejected_future.result(), outbox, outcomes, summary
    )
