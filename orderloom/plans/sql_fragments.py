"""Shared SQL fragments for the DuckDB reference queries in the ``*_sql`` modules.

These are implemented independently of the Spark expressions so that a bug in shared code
cannot affect both.
"""

from __future__ import annotations

AS_OF = "TIMESTAMPTZ '2026-04-06 15:00:00+00'"
CANONICAL_STATUSES = """('pending', 'ready_to_ship', 'dispatched', 'in_transit', 'out_for_delivery',
    'delivered', 'delivery_failed', 'cancelled', 'returned')"""
FINAL_STATUSES = "('delivered', 'cancelled', 'returned')"
IN_TRANSIT_STATUSES = "('dispatched', 'in_transit', 'out_for_delivery')"

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]+"
_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
    r"(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?"
)


def trim_whitespace(text: str) -> str:
    """Strip leading and trailing Unicode whitespace from ``text``."""
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g')"


def blank(text: str) -> str:
    """Check whether ``text`` is null, empty or only whitespace."""
    return f"(coalesce({trim_whitespace(text)}, '') = '')"


def try_parse_json(text: str) -> str:
    """Parse ``text`` as strict JSON, returning null if it is malformed.

    NaN, infinity and trailing commas are rejected explicitly because DuckDB accepts them.
    """
    strings_masked = rf"""regexp_replace({text}, '"([^"\\]|\\.)*"', '0', 'g')"""
    is_nonstandard = rf"regexp_matches({strings_masked}, '(?i),\s*[\]}}]|nan|inf')"
    return (
        f"(CASE WHEN json_valid({text}) AND NOT {is_nonstandard} THEN {text} END)::JSON"
    )


def value(doc: str, path: str) -> str:
    """Extract the scalar at a dotted path of a JSON document as a string."""
    return (
        f"(CASE WHEN json_type({doc}, '$.{path}') NOT IN ('OBJECT', 'ARRAY')"
        f" THEN json_extract_string({doc}, '$.{path}') END)"
    )


def elements(doc: str, path: str = "$") -> str:
    """Extract the JSON array at ``path`` as a list, or null if the value is not an array."""
    return f"IF(json_type({doc}, '{path}') = 'ARRAY', json_extract({doc}, '{path}[*]'), NULL)"


def extract_item_values(path: str) -> str:
    """Extract the value at ``path`` from each item in a snapshot."""
    return f"list_transform(item_list, lambda item: {value('item', path)})"


def first(values: str) -> str:
    """Return the first non-null element of a list."""
    return f"list_filter({values}, lambda x: x IS NOT NULL)[1]"


def try_parse_integer(text: str) -> str:
    """Parse ``text`` as a 64-bit integer, returning null if it is not a valid integer literal."""
    return f"IF(regexp_full_match({text}, '[+-]?[0-9]+'), TRY_CAST({text} AS BIGINT), NULL)"


def time(text: str) -> str:
    """Parse an ISO date or datetime as a timestamp (UTC by default), or null if invalid."""
    with_offset = (
        f"CASE WHEN length({text}) = 10 THEN {text} || ' 00:00:00Z'"
        rf" WHEN regexp_matches({text}, '(Z|[+-]\d\d:\d\d)$') THEN {text} ELSE {text} || 'Z' END"
    )
    is_iso_format = f"regexp_full_match({text}, '{_TIMESTAMP_PATTERN}') AND NOT starts_with({text}, '0000')"
    return (
        f"(CASE WHEN {is_iso_format} THEN TRY_CAST({with_offset} AS TIMESTAMPTZ) END)"
    )


def from_millis(millis: str) -> str:
    """Convert epoch milliseconds to a timestamp, or null outside the years 1 to 9999."""
    valid_millis = f"CASE WHEN {millis} BETWEEN -62135596800000 AND 253402300799999 THEN {millis} END"
    return f"make_timestamptz(({valid_millis}) * 1000)"


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def floor_to_minutes(timestamp: str, minutes: int) -> str:
    """Round a timestamp down to a multiple of ``minutes``."""
    micros = f"epoch_us({timestamp})"
    step = minutes * 60_000_000
    return f"make_timestamptz({micros} - ({micros} % {step} + {step}) % {step})"


def latest(snapshots: str, extra_keys: str = "") -> str:
    """Select the latest snapshot for each order.

    ``extra_keys`` lists additional partition columns and must include a trailing comma.
    """
    return f"""
    SELECT * FROM {snapshots}
    QUALIFY row_number() OVER (PARTITION BY {extra_keys} marketplace_order_id ORDER BY
        processed_at DESC, marketplace DESC, company_id DESC, order_id DESC, order_status DESC,
        enrichment_status DESC, order_created_at DESC, items DESC, shipping_info DESC,
        buyer_info DESC, custom_fields DESC) = 1"""


def select_latest_walm(versions: str, extra_keys: str = "") -> str:
    """Select the latest version of each purchase order.

    Nulls rank lowest, including those nested in structs and lists.
    """
    lines_sort_key = "create_sort_key(to_json(orderLines)::VARCHAR.replace('null', '!'), 'ASC NULLS FIRST')"
    return f"""
    SELECT * FROM {versions}
    QUALIFY row_number() OVER (PARTITION BY {extra_keys} purchaseOrderId ORDER BY
        created_at DESC, customerOrderId DESC, orderDate DESC, shippingInfo IS NULL,
        shippingInfo.methodCode DESC, shippingInfo.estimatedShipDate DESC, {lines_sort_key} DESC) = 1"""


def parsed(snapshots: str) -> str:
    """Parse snapshot JSON payloads into ``item_list``, ``shipping``, ``buyer`` and ``custom``."""
    return f"""
    SELECT *, {elements(try_parse_json("items"))} AS item_list, {try_parse_json("shipping_info")} AS shipping,
        {try_parse_json("buyer_info")} AS buyer, {try_parse_json("custom_fields")} AS custom
    FROM {snapshots}"""


def join_scheduled_runs(
    log: str, version_time: str, lookback: int, interval: int
) -> str:
    """Pair each ``log`` row with the ``run_at`` of each scheduled run whose lookback covers it."""
    return f"""(
    SELECT * FROM (
        SELECT *,
            {floor_to_minutes(version_time, interval)} + to_minutes({interval} * unnest([1, 2])) AS run_at
        FROM {log})
    WHERE {version_time} >= run_at - to_minutes({lookback}))"""
