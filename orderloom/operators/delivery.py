"""Deliver order documents and event batches, and summarize the outcomes.

Delivery is a side effect of evaluating the returned DataFrame, so write it to a table once and
read from that table. Delivery is at-least-once: a task retried after executor loss resends its
rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_list,
    expr,
    flatten,
    isnotnull,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from orderloom.functions.json_values import (
    json_object,
    object_keys,
    parse_json_column,
    extract_json_strings,
)
from orderloom.functions.responses import is_accepted, format_outcome_message
from orderloom.functions.text import read_integer
from orderloom.operators.columns import compute_once, alias_columns
from orderloom.operators.order_documents import serialize_payload
from orderloom.rules import MAX_LISTED_ERRORS
from orderloom.session import ship_library_to_executors
from orderloom.sources.receivers import Sender
from orderloom.sources.schemas import INT, LONG, STRING, TIMESTAMP, record

_RESPONSE_SCHEMA = record(http_status=INT, error_kind=STRING, response_text=STRING)
_ATTEMPT_SCHEMA = record(record(sent_at=TIMESTAMP, duration_ms=LONG), _RESPONSE_SCHEMA)
_RETRY_STATS_SCHEMA = record(attempts=INT, waited_seconds=INT)
_OUTCOME_SCHEMA = record(
    _RETRY_STATS_SCHEMA, _RESPONSE_SCHEMA, attempt_log=ArrayType(_ATTEMPT_SCHEMA)
)
_REPLY = json_object("created", "updated", "skipped", "errors")


def deliver_orders(payloads: DataFrame, sender: Sender) -> DataFrame:
    """Send each order payload and return its outcome, including ``ok`` and ``message``."""
    requests = payloads.select(
        col("order").alias("order_id"),
        "market_place",
        serialize_payload().alias("body"),
    )
    return _send_requests(requests, "order_id", sender, "orders")


def deliver_batches(batches: DataFrame, sender: Sender) -> DataFrame:
    """Send each event batch and return its outcome, with the response and its ``created`` count."""
    outcomes = _send_requests(batches.drop("order_ids"), "batch_no", sender, "tracking")
    response = when(col("ok"), parse_json_column("response_text", _REPLY))
    return (
        compute_once(outcomes, reply=response)
        .withColumn("created", read_integer(col("reply.created")))
        .drop("reply")
    )


def add_order_send_counts(sends: DataFrame) -> DataFrame:
    """Add the ``counts`` and ``errors`` columns used to summarize order sends.

    ``sends`` must contain ``order_id``, ``marketplace``, ``ok`` and ``message``.
    """
    order_label_sql = (
        "coalesce(order_id, 'unknown'), ' (', coalesce(marketplace, 'unknown'), ')'"
    )
    return sends.selectExpr(
        "*",
        "struct(1 AS total_orders, int(ok) AS successful, int(NOT ok) AS failed) AS counts",
        f"IF(ok, NULL, array(concat('Order ', {order_label_sql}, ': ', message))) AS errors",
    )


def add_batch_send_counts(sends: DataFrame) -> DataFrame:
    """Add the ``counts`` and ``errors`` columns used to summarize batch sends.

    A failed send counts all its events as failed. An accepted send uses the counts in its response,
    or counts all events as successful if the response has no JSON fields. ``sends`` must contain
    ``batch_no``, ``event_count``, ``ok``, ``message`` and ``response_text``.
    """
    ok = col("ok")
    event_count = col("event_count")
    has_fields = ok & (array_size(object_keys("response_text")) > 0)
    parsed = compute_once(
        sends, reply=when(has_fields, parse_json_column("response_text", _REPLY))
    )
    has_response = isnotnull("reply")

    def get_count(key: str) -> Column:
        # A receiver may return arbitrarily large counts; cast to decimal so sums don't overflow.
        return coalesce(read_integer(col(f"reply.{key}")), lit(0)).cast("decimal(20)")

    counts = {
        "batches": lit(1),
        "total_events": event_count,
        "successful": when(
            has_response, get_count("created") + get_count("updated")
        ).when(ok, event_count),
        "skipped": get_count("skipped"),
        "failed": when(ok, get_count("errors")).otherwise(event_count),
    }
    send_error = expr(
        "concat('Batch ', coalesce(string(batch_no), 'unknown'), ': ', message)"
    )
    response_errors = extract_json_strings("response_text", "details.error_messages")
    errors = when(~ok, array(send_error)).when(has_response, response_errors)
    return parsed.withColumns(
        {"counts": struct(*alias_columns(counts)), "errors": errors}
    )


def summarize_sends(
    send_counts: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Sum ``counts`` per group and list each group's first ``errors``, sorted by ``order_by``.

    With no keys, the result has exactly one row. Spark also applies the error limit on the map
    side, so a run in which every send failed is never collected into a single task.
    """
    failures = (
        compute_once(send_counts, messages=F.slice("errors", 1, MAX_LISTED_ERRORS))
        .filter("array_size(messages) > 0")
        .select(*keys, struct(*order_by, "messages").alias("failure"))
    )
    if keys:
        row_num = row_number().over(Window.partitionBy(*keys).orderBy("failure"))
        first_failures = (
            failures.withColumn("nth", row_num)
            .filter(col("nth") <= MAX_LISTED_ERRORS)
            .drop("nth")
        )
    else:
        first_failures = failures.orderBy("failure").limit(MAX_LISTED_ERRORS)
    sums = [
        expr(f"try_cast(coalesce(sum({name}), 0) AS bigint) AS {name}")
        for name in send_counts.schema["counts"].dataType.names
    ]
    error_messages = flatten(sort_array(collect_list("failure")).messages)
    return (
        send_counts.select(*keys, "counts.*")
        .unionByName(first_failures, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(*sums, F.slice(error_messages, 1, MAX_LISTED_ERRORS).alias("errors"))
    )


def _send_requests(
    requests: DataFrame, key_col: str, sender: Sender, feed: str
) -> DataFrame:
    ship_library_to_executors()
    schema = record(requests.drop("body").schema, _OUTCOME_SCHEMA)
    return (
        requests.repartition(sender.tasks, key_col, "body")
        .withColumn("key", col(key_col).cast("string"))
        .mapInArrow(sender.send_batches, schema)
        .withColumn("feed", lit(feed))
        .withColumns(
            {
                "ok": is_accepted(),
                "message": format_outcome_message(sender.timeout_seconds),
            }
        )
    )
