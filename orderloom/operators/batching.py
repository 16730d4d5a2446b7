"""Split canonical events into numbered batches and serialize them as request bodies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    expr,
    from_json,
    inline,
    lit,
    sort_array,
    struct,
    unix_micros,
)

from orderloom import rules
from orderloom.operators.canonical_events import with_iso_time
from orderloom.operators.sequences import add_sequence_columns
from orderloom.sources.schemas import CANONICAL_EVENT, EVENT_PAYLOAD

TENANT_AND_MARKETPLACE = ("company_id", "marketplace")


def validate_batch_size(batch_size: int) -> None:
    """Raise ``ValueError`` if ``batch_size`` is outside the range the tracking store accepts."""
    if not 1 <= batch_size <= rules.MAX_BATCH_EVENTS:
        raise ValueError(
            f"A batch holds 1 to {rules.MAX_BATCH_EVENTS} events, not {batch_size}"
        )


def batch_events(
    events: DataFrame,
    batch_size: int = rules.MAX_BATCH_EVENTS,
    *,
    group_by: Sequence[str] = (),
    marketplace_order: Sequence[str] = rules.TRACKING_MARKETPLACES,
) -> DataFrame:
    """Split events into consecutive batches of ``batch_size``, numbered from 1.

    Expects one event per order and timestamp. Events are sorted by ``marketplace_order``, then
    newest first, then by order id. With ``group_by``, each group is batched and numbered
    separately. Returns ``batch_no``, ``event_count``, ``order_ids`` and the JSON ``body``, which
    omits null fields. ``events`` is read more than once, so checkpoint it if it is expensive to
    compute.
    """
    if batch_size < 1:
        raise ValueError(f"The batch size must be positive, not {batch_size}")
    with_sort_keys = events.withColumns(
        {
            "turn": array_position(lit(list(marketplace_order)), col("marketplace")),
            "age": -unix_micros("event_timestamp"),
        }
    )
    sort_cols = ["turn", "age", "marketplace_order_id"]
    numbered_df = add_sequence_columns(
        with_iso_time(with_sort_keys), group_by, sort_cols
    )
    entry = struct("position", struct(CANONICAL_EVENT.names).alias("event"))
    return (
        numbered_df.groupBy(
            *group_by, expr(f"(position - 1) div {batch_size:d} + 1").alias("batch_no")
        )
        .agg(sort_array(collect_list(entry)).event.alias("events"))
        .selectExpr(
            *group_by,
            "batch_no",
            "size(events) AS event_count",
            "events.marketplace_order_id AS order_ids",
            "to_json(struct(events), map('ignoreNullFields', 'true')) AS body",
        )
    )


def unbatch_events(batches: DataFrame) -> DataFrame:
    """Explode the JSON bodies of ``batches`` into one row per event, with its ``batch_no``."""
    return batches.select("batch_no", inline(from_json("body", EVENT_PAYLOAD).events))
