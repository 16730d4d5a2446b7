"""Outbox tables that store the feeds' outgoing payloads as JSON Lines."""

from __future__ import annotations

from pyspark.sql import SparkSession

from orderloom.sources.schemas import EVENT_BATCH, ORDER_PAYLOAD
from orderloom.sources.tables import Table


def get_order_outbox(spark: SparkSession, folder: str) -> Table:
    """Return an order job's outbox: one payload per line, exactly as sent to the receiver."""
    return Table(spark, f"{folder}/outbox", ORDER_PAYLOAD, file_format="json")


def get_event_outbox(spark: SparkSession, folder: str) -> Table:
    """Return a tracking job's outbox: one request body per line, with its batch number."""
    return Table(spark, f"{folder}/outbox", EVENT_BATCH, file_format="json")
