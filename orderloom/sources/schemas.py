"""Explicit schemas for the input tables and the records passed between jobs."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
TIMESTAMP = TimestampType()
DATE = DateType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()


def record(*bases: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``bases``, followed by nullable ``fields``."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        [*base_fields, *(StructField(name, dtype) for name, dtype in fields.items())]
    )


SNAPSHOT = record(
    order_id=STRING,
    marketplace_order_id=STRING,
    marketplace=STRING,
    company_id=STRING,
    order_status=STRING,
    enrichment_status=STRING,
    order_created_at=TIMESTAMP,
    processed_at=TIMESTAMP,
    items=STRING,
    shipping_info=STRING,
    buyer_info=STRING,
    custom_fields=STRING,
)

_WALM_LINE_STATUS = record(status=STRING, trackingInfo=record(packageStatus=STRING))
_WALM_LINE = record(
    item=record(sku=STRING, productName=STRING),
    orderLineQuantity=record(amount=STRING),
    orderLineStatuses=record(orderLineStatus=ArrayType(_WALM_LINE_STATUS)),
)
WALM_ORDER = record(
    purchaseOrderId=STRING,
    customerOrderId=STRING,
    created_at=TIMESTAMP,
    orderDate=LONG,
    shippingInfo=record(methodCode=STRING, estimatedShipDate=LONG),
    orderLines=record(orderLine=ArrayType(_WALM_LINE)),
)

EVENT_DETAILS = record(
    event_location=STRING, courier_name=STRING, tracking_number=STRING, notes=STRING
)
HISTORY_ROW = record(
    record(
        id=STRING,
        order_id=STRING,
        company_id=STRING,
        event_status=STRING,
        event_timestamp=TIMESTAMP,
    ),
    EVENT_DETAILS,
    received_at=TIMESTAMP,
    created_at=TIMESTAMP,
)
REGISTRY_ENTRY = record(id=STRING, order_id=STRING, company_id=STRING)
INGEST_REQUEST = record(request_id=LONG, received_at=TIMESTAMP, body=STRING)

DELIVERY_ATTEMPT = record(
    send_id=LONG,
    attempt_no=INT,
    run_id=LONG,
    feed=STRING,
    sent_at=TIMESTAMP,
    duration_ms=LONG,
    marketplace=STRING,
    order_id=STRING,
    batch_no=INT,
    event_count=INT,
    http_status=INT,
    error_kind=STRING,
    response_text=STRING,
)
FEED_RUN = record(
    run_id=LONG,
    feed=STRING,
    started_at=TIMESTAMP,
    lookback_minutes=INT,
    query_ms=LONG,
    query_error=STRING,
)

TENANT = record(company_name=STRING, company_uuid=STRING)
STATUS_ALIAS = record(
    alias_id=LONG, marketplace=STRING, raw_status=STRING, status=STRING
)
FACILITY = record(facility_id=LONG, courier_name=STRING)

ORDER_LINE = record(
    marketplace=STRING,
    order_id=STRING,
    shipping_id=STRING,
    logistic_type=STRING,
    status=STRING,
    shipping_status=STRING,
    seller_sku=STRING,
    market_place_match_id=STRING,
    sku_name=STRING,
    quantity=LONG,
    order_created_at=TIMESTAMP,
    shipping_promise_date=TIMESTAMP,
    order_item_id=STRING,
    company_id=STRING,
)

ORDER_HEADER = record(
    shipping_id=STRING,
    status=STRING,
    shipping_status=STRING,
    logistic_type=STRING,
    market_place=STRING,
    order_created_at=STRING,
    shipping_promise_date=STRING,
    client_id=STRING,
)
SKU_DETAILS = record(
    quantity=LONG, name=STRING, market_place_match_id=STRING, order_item_id=STRING
)
ORDER_DOCUMENT = record(
    record(order_id=STRING),
    ORDER_HEADER,
    sku=ArrayType(record(record(seller_sku=STRING), SKU_DETAILS)),
)
# Wire format of an order document: the SKU entries are a JSON object keyed by seller SKU.
ORDER_PAYLOAD = record(
    record(order=STRING), ORDER_HEADER, sku=MapType(STRING, SKU_DETAILS)
)

RAW_EVENT = record(
    record(
        marketplace_order_id=STRING,
        company_id=STRING,
        event_status=STRING,
        event_timestamp=TIMESTAMP,
    ),
    EVENT_DETAILS,
    marketplace=STRING,
)
EVENT_REQUIRED_FIELDS = record(
    marketplace_order_id=STRING,
    marketplace=STRING,
    company_id=STRING,
    event_status=STRING,
    event_timestamp=STRING,
)
CANONICAL_EVENT = record(EVENT_REQUIRED_FIELDS, EVENT_DETAILS)
EVENT_PAYLOAD = record(events=ArrayType(CANONICAL_EVENT))
EVENT_BATCH = record(batch_no=LONG, event_count=INT, body=STRING)
