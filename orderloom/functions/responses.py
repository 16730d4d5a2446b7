"""Classify a receiver's HTTP responses. These expressions read the delivery attempt columns
``feed``, ``http_status``, ``error_kind`` and ``response_text``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    left,
    lit,
    when,
)

from orderloom.functions.text import map_literal_values
from orderloom.rules import REQUEST_TIMEOUT_SECONDS

# Tracking feed error labels for failures with no HTTP response, keyed by error kind.
_TRACKING_ERRORS = {"connection": "Connection error", "request": "Request exception"}


def is_accepted() -> Column:
    """True for HTTP 200, and also for 201 in the order feed. Never null."""
    return expr("http_status <=> 200 OR (http_status <=> 201 AND feed <=> 'orders')")


def is_retryable() -> Column:
    """True for a server error or a timeout. Never null."""
    return expr("coalesce(http_status >= 500, error_kind <=> 'timeout')")


def format_outcome_message(timeout_seconds: float = REQUEST_TIMEOUT_SECONDS) -> Column:
    """Format a one-line summary of a delivery attempt, truncating any error response body."""
    status = col("http_status")
    error_kind = col("error_kind")
    is_order_feed = col("feed") == "orders"
    response_text = coalesce("response_text", lit(""))
    excerpt = left(response_text, when(is_order_feed, 100).otherwise(200))
    error_label = coalesce(
        when(is_order_feed, "Exception"),
        map_literal_values(error_kind, _TRACKING_ERRORS),
        lit("Unexpected exception"),
    )
    return (
        when(is_accepted(), concat(lit("Success: "), status))
        .when(status.isNotNull(), concat(lit("Failed: "), status, lit(" - "), excerpt))
        .when(error_kind == "timeout", f"Timeout after {timeout_seconds:g}s")
        .otherwise(concat_ws(": ", error_label, response_text))
    )
