"""Small fuzzed test tables consisting mostly of edge cases.

IDs, timestamps and strings are drawn from small pools, so ties, duplicates and collisions are common.
The data deliberately includes malformed JSON, type mismatches and boundary values.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

from orderloom.plans.defaults import AS_OF
from orderloom.rules import CANONICAL_STATUSES
from tests.rows import write_table

_TENANTS = {
    "ana": "aaaaaaaa-0000-4000-8000-00000000000a",
    "ana_old": "aaaaaaaa-0000-4000-8000-00000000000a",
    "ñu": "bbbbbbbb-0000-4000-8000-00000000000b",
    " ": "cccccccc-0000-4000-8000-00000000000c",
}
_UUIDS = sorted(set(_TENANTS.values()))
_EDGE_CASE_STRINGS = [
    "",
    " ",
    "\t\xa0",
    " x ",
    "null",
    "None",
    "N/A",
    "{x}",
    "[]",
    "a\n",
    "\U0001f4e6",
    "￮",
]
_EDGE_CASE_VALUES = [
    None,
    None,
    True,
    0,
    -7,
    2.5,
    10**25,
    [],
    ["a"],
    {},
    {"a": "b"},
    *_EDGE_CASE_STRINGS,
]
_STATUS_VALUES = [
    *(
        "delivered",
        "Shipped",
        "ready_to_ship",
        "cancelled",
        "pending",
        " pending",
        "Created",
    ),
    *(
        "ACKNOWLEDGED",
        "EN TRÁNSITO",
        "en transito",
        "No entregada",
        "Lista\npara despacho",
    ),
    *("entregado", "devuelto", "en bodega", "En Bodega\xa0", "handling", "canceld"),
]
_QUANTITIES = [1, 1, 2, 3, "2", "+02", "-1", 0, None] * 4 + [
    " 1",
    "1.0",
    "١",
    "1\n",
    2**63 - 1,
    2**63,
]
_VALID_TIMESTAMPS = [
    *(
        "2026-04-05",
        "2026-04-05T00:00:00Z",
        "2026-04-04T21:00:00-03:00",
        "2026-04-05 03:30:00.5",
    ),
    *(
        "2026-04-06T14:50:00+00:00",
        "2026-04-07T13:50:00+23:00",
        "2026-04-05T02:59:59.999999Z",
    ),
    *("1969-12-31T23:59:59.5Z", "2024-02-29", "2026-04-06T14:20:00-00:30"),
]
_INVALID_TIMESTAMPS = [
    *(
        "2026-02-30",
        "2026-4-5",
        "2026-04-05T24:00:00",
        "2026-04-05T10:00",
        "2026-04-05Z",
        "now",
    ),
    *(
        "2026-04-05T10:00:00.1234567",
        "2026-04-05T10:00:60",
        " 2026-04-05",
        "2026-04-05\n",
    ),
]
_MINUTES_AGO = [
    -3,
    0,
    0,
    5,
    10,
    10,
    15,
    20,
    20,
    21,
    60,
    62,
    65,
    66,
    2130,
    2160,
    2880,
    5760,
    16000,
    20000,
]


def write_fuzzed_tables(output_dir: Path, seed: int, orders: int = 260) -> Path:
    """Generate all ten input tables and write them to ``output_dir``."""
    for name, rows in _FuzzedRowGenerator(seed, orders).tables().items():
        write_table(output_dir, name, rows)
    return output_dir


class _FuzzedRowGenerator:
    def __init__(self, seed: int, orders: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.orders = [str(index) for index in range(orders)]
        self.registry_ids = [f"r{index}" for index in range(2 * orders)]

    def tables(self) -> dict[str, list[dict]]:
        num_orders = len(self.orders)
        return {
            "orders_enriched": self.with_copies(
                [self.snapshot() for _ in range(4 * num_orders)]
            ),
            "walm_raw_orders": self.with_copies(
                [self.walm_order() for _ in range(num_orders)]
            ),
            "order_registry": [
                self.registry_entry(n) for n in range(len(self.registry_ids))
            ],
            "shipment_tracking": [self.history_row(n) for n in range(5 * num_orders)],
            "ingest_requests": [self.request(n) for n in range(num_orders)],
            "delivery_attempts": self.with_copies(
                [a for n in range(num_orders) for a in self.send(n)]
            ),
            "feed_runs": [self.run(n) for n in range(14)],
            "tenants": [
                {"company_name": n, "company_uuid": u} for n, u in _TENANTS.items()
            ],
            "status_aliases": [self.alias(n) for n in range(30)],
            "facilities": [
                {"facility_id": n, "courier_name": f"Bodega {n}"} for n in (2, 3)
            ],
        }

    def sometimes(self, probability: float) -> bool:
        return self.random.random() < probability

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.sample(rows, len(rows) // 8)
        return self.random.sample(rows, len(rows))

    def text(self, *choices: str) -> str | None:
        return (
            self.pick([None, None, *_EDGE_CASE_STRINGS])
            if self.sometimes(0.08)
            else self.pick(choices)
        )

    def value(self, *choices):
        return (
            self.pick(_EDGE_CASE_VALUES) if self.sometimes(0.08) else self.pick(choices)
        )

    def maybe(self, value):
        return None if self.sometimes(0.06) else value

    def several(self, factory) -> list:
        items = [factory() for _ in range(self.pick([0, 1, 1, 2, 3, 4]))]
        return items + items[: self.pick([0, 0, 1])]

    def order_id(self) -> str | None:
        return self.orders[0] if self.sometimes(0.2) else self.text(*self.orders)

    def time(self) -> datetime:
        if self.sometimes(0.02):
            return datetime(1969, 12, 31, 23, 58, 1, 500_000, timezone.utc)
        offset = timedelta(
            minutes=self.pick(_MINUTES_AGO), microseconds=self.pick([0, 0, 0, 1, -1])
        )
        return AS_OF - offset

    def time_text(self) -> str:
        return self.pick(
            _INVALID_TIMESTAMPS if self.sometimes(0.04) else _VALID_TIMESTAMPS
        )

    def json_object(self, **fields):
        return self.value(
            {key: value for key, value in fields.items() if not self.sometimes(0.1)}
        )

    def json_text(self, document) -> str | None:
        text = json.dumps(document, ensure_ascii=self.sometimes(0.5))
        corrupted = [
            None,
            "",
            text[:-1],
            text[1:],
            text + "}",
            f"{text},{text}",
            f"{text} x",
        ]
        corrupted += [
            text.replace('"', "'"),
            text.replace("null", "NaN"),
            text[:-1] + "," + text[-1],
        ]
        return (
            self.pick(corrupted)
            if self.sometimes(0.07)
            else self.pick([text, text, f" {text}\n"])
        )

    def fields(self, *names: str) -> dict:
        return {name: self.value(None, f"{name} 1", f" {name} 2\t") for name in names}

    def item(self):
        return self.json_object(
            seller_sku=self.value(
                "A", "A-1", "A-1-1", "A-11", "A-1\n", *self.orders[:40]
            ),
            quantity=self.value(*_QUANTITIES) if self.sometimes(0.3) else 1,
            unidades=self.value(*_QUANTITIES),
            status=self.value(*_STATUS_VALUES),
            status_name=self.value(*_STATUS_VALUES),
            arrival_date=self.maybe(self.time_text()),
            facility_config_id=self.value(None, 1, "3", 2, 99, "sin dato"),
            marketplace_item_id=self.value(*self.orders),
            shipping_address=self.json_object(**self.fields("city", "region")),
            fulfillment=self.json_object(**self.fields("notes")),
            producto=self.json_object(**self.fields("codigo", "aviso", "nombre")),
            **self.fields(
                "title", "variation_id", "marketplace_sku", "cancel_reason", "linea"
            ),
            **self.fields(
                "reason_detail", "tracking_number", "carrier_name", "carrier", "Status"
            ),
            **self.fields(
                "cancellation_reason", "order_item_id", "sub_order_id", "product_name"
            ),
            **self.fields("marketplace_product_id", "status_description"),
        )

    def snapshot(self) -> dict:
        shipping_info = self.json_object(
            status=self.value(*_STATUS_VALUES),
            shipping_id=self.value(self.random.randrange(20 * len(self.orders))),
            tracking_number=self.value(
                None, f"T{self.random.randrange(20 * len(self.orders))}"
            ),
            tracking_code=self.value(None, None, None, "N/A"),
            logistic_type=self.value(
                "fulfillment", "Fulfillment", "drop_off", "BLUEXPRESS", None
            ),
            promised_shipping_time=self.maybe(self.time_text()),
            compromiso=self.value(self.time_text()),
            receiver_address=self.json_object(**self.fields("city", "state")),
            postal_address=self.json_object(**self.fields("city", "state")),
            **self.fields(
                "substatus", "shipment_provider", "shipping_provider_type", "carrier"
            ),
            **self.fields("method_code", "guia", "estado", "transportista"),
        )
        buyer_info = self.json_object(
            shipping_address=self.json_object(**self.fields("City", "State", "city"))
        )
        custom_fields = self.json_object(
            pack_id=self.value(None, None, self.pick(self.orders)),
            order_number=self.value(*self.orders),
        )
        return {
            "order_id": self.text("o1", "o2"),
            "marketplace_order_id": self.order_id(),
            "marketplace": self.text(
                *["MELI", "FALA", "WALM", "CENC"] * 3, "FERI", "meli"
            ),
            "company_id": self.text("ana", "ana", "ana", "ana_old", "ñu", "Ana"),
            "order_status": self.text("paid", "paid", "closed"),
            "enrichment_status": self.text(*["COMPLETE"] * 6, "PARTIAL"),
            "order_created_at": self.maybe(self.time()),
            "processed_at": self.maybe(self.time()),
            "items": self.json_text(self.value(self.several(self.item))),
            "shipping_info": self.json_text(shipping_info),
            "buyer_info": self.json_text(buyer_info),
            "custom_fields": self.json_text(custom_fields),
        }

    def walm_order(self) -> dict:
        def make_line_status() -> dict | None:
            tracking_info = self.maybe({"packageStatus": self.text("PICKED_UP")})
            return self.maybe(
                {"status": self.text(*_STATUS_VALUES), "trackingInfo": tracking_info}
            )

        def make_order_line() -> dict | None:
            amount = self.pick(_QUANTITIES)
            return self.maybe(
                {
                    "item": self.maybe(
                        {"sku": self.text("A", "B"), "productName": self.text("a")}
                    ),
                    "orderLineQuantity": self.maybe(
                        {"amount": amount and str(amount) or None}
                    ),
                    "orderLineStatuses": self.maybe(
                        {"orderLineStatus": self.maybe(self.several(make_line_status))}
                    ),
                }
            )

        def make_epoch_millis() -> int | None:
            out_of_range = [None, 2**63 - 1, -(2**63), 253_402_300_800_000]
            valid_millis = int(self.time().timestamp() * 1000)
            return self.pick(out_of_range) if self.sometimes(0.08) else valid_millis

        return {
            "purchaseOrderId": self.order_id(),
            "customerOrderId": self.text(*self.orders),
            "created_at": self.maybe(self.time()),
            "orderDate": make_epoch_millis(),
            "shippingInfo": self.maybe(
                {
                    "methodCode": self.text("Value"),
                    "estimatedShipDate": make_epoch_millis(),
                }
            ),
            "orderLines": self.maybe(
                {"orderLine": self.maybe(self.several(make_order_line))}
            ),
        }

    def registry_entry(self, index: int) -> dict:
        order_id = self.orders[index] if index < 30 else self.text(*self.orders)
        tenant_uuid = _UUIDS[0] if index < 20 else self.maybe(self.pick(_UUIDS))
        return {
            "id": self.registry_ids[index],
            "order_id": order_id,
            "company_id": tenant_uuid,
        }

    def history_row(self, index: int) -> dict:
        return {
            "id": f"h{index}",
            "order_id": self.pick(
                ["r0", "gone", *self.registry_ids[: self.pick([0, 30, 999])]]
            ),
            "company_id": self.text(*_UUIDS, _UUIDS[0].upper(), "a/b=c") or "",
            "event_status": self.text(*CANONICAL_STATUSES, "dispatched", "delivered")
            or "",
            "event_timestamp": self.time(),
            "event_location": self.text(
                "Alto, Norte", "Bajo, Centro, Sur ", "Solo", "Valle,"
            ),
            "courier_name": self.text("Rayo", " RAYO", "Ñirel"),
            "tracking_number": self.text("T1", "T2"),
            "notes": self.pick([None, "", "frágil"]),
            "received_at": self.maybe(self.time()),
            "created_at": self.maybe(self.time()),
        }

    def request(self, request_id: int) -> dict:
        def make_event():
            fields = {
                "marketplace_order_id": self.pick([0, "unknown", *self.orders[:30]]),
                "marketplace": self.pick(["meli", "fala"]),
                "company_id": self.pick([*_UUIDS, _UUIDS[0], _UUIDS[0].upper()]),
                "event_status": self.pick(["delivered", "delivered", " odd"]),
                "event_timestamp": self.time_text(),
                **self.fields(
                    "event_location", "courier_name", "tracking_number", "notes", "more"
                ),
            }
            if self.sometimes(0.1):
                fields[self.pick(list(fields))] = self.pick(_EDGE_CASE_VALUES)
            return self.pick(_EDGE_CASE_VALUES) if self.sometimes(0.01) else fields

        events = (
            [make_event()] * self.pick([100, 101])
            if self.sometimes(0.03)
            else self.several(make_event)
        )
        body = self.json_text(self.value({"events": self.value(events)}))
        return {"request_id": request_id, "received_at": self.time(), "body": body}

    def send(self, send_id: int) -> list[dict]:
        feed = self.pick(["orders", "orders", "tracking", "tracking", "other"])

        def make_response_text() -> str | None:
            messages = self.value(
                [self.value(f"error {send_id}.{n}") for n in range(send_id % 13)]
            )
            counts = {
                k: self.value(1, "2")
                for k in ("created", "updated", "skipped", "errors")
            }
            body = self.json_object(
                **counts, details=self.json_object(error_messages=messages)
            )
            return self.pick([self.json_text(body)] * 4 + ["\U0001f4e6ñ" * 150])

        return [
            {
                "send_id": send_id,
                "attempt_no": attempt,
                "run_id": self.random.randrange(16),
                "feed": feed,
                "sent_at": self.time(),
                "duration_ms": self.pick([None, 0, 4_999, 5_000, 2**63 - 1]),
                "marketplace": self.pick(["meli", "cenc", "walm", None]),
                "order_id": self.text(*self.orders[:12]),
                "batch_no": self.maybe(send_id % 5),
                "event_count": self.pick([None, 1, 100, 2**31 - 1]),
                "http_status": self.pick(
                    [200, 200, 200, 201, 429, 500, 503, None, None]
                ),
                "error_kind": self.pick(
                    [None, "timeout", "connection", "request", "other"]
                ),
                "response_text": make_response_text(),
            }
            for attempt in self.pick([[1], [1], [1, 2], [2, 4]])
        ]

    def run(self, run_id: int) -> dict:
        return {
            "run_id": run_id,
            "feed": self.pick(["orders", "tracking", "tracking"]),
            "started_at": self.time(),
            "lookback_minutes": self.pick([20, 20, 20, 0, -5, 65, 1440]),
            "query_ms": self.maybe(self.random.randrange(900)),
            "query_error": self.pick([None] * 6 + [""]),
        }

    def alias(self, index: int) -> dict:
        return {
            "alias_id": 100 - index,
            "marketplace": self.pick([None, " ", "meli", "MELI ", "cenc"]),
            "raw_status": self.pick([*_STATUS_VALUES[-9:], "", "acknowledged"]),
            "status": self.pick(
                ["pending", "returned", "in_transit", "lost", "Pending"]
            ),
        }
