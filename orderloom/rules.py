"""Business rules and schedules, defined as data so that callers can extend or override them."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

# Marketplaces in the order in which each feed sends them.
ORDER_MARKETPLACES = ("walm", "cenc", "fala", "meli")
TRACKING_MARKETPLACES = ("meli", "fala", "walm", "cenc")

# Each feed's lookback window is five minutes longer than its interval, so that runs overlap.
ORDER_INTERVAL = timedelta(minutes=60)
ORDER_LOOKBACK = timedelta(minutes=65)
TRACKING_INTERVAL = timedelta(minutes=15)
TRACKING_LOOKBACK = timedelta(minutes=20)

LOCAL_TIMEZONE = "America/Santiago"
MAX_BATCH_EVENTS = 100
MAX_LISTED_ERRORS = 10
REQUEST_TIMEOUT_SECONDS = 30
MAX_RETRIES = 3

# Service-level objectives (SLOs) for both feeds.
ERROR_PERCENT_TARGET = 1
RUN_DURATION_TARGET = timedelta(seconds=5)

CANONICAL_STATUSES = (
    "pending",
    "ready_to_ship",
    "dispatched",
    "in_transit",
    "out_for_delivery",
    "delivered",
    "delivery_failed",
    "cancelled",
    "returned",
)
DEFAULT_STATUS = "pending"
IN_TRANSIT_STATUSES = ("dispatched", "in_transit", "out_for_delivery")
FINAL_STATUSES = ("delivered", "cancelled", "returned")

# Raw statuses that map to each canonical status, shared by all marketplaces.
RAW_STATUSES_BY_CANONICAL = {
    "pending": ("pending", "pendiente", "created", "acknowledged"),
    "ready_to_ship": ("ready_to_ship", "lista para despacho", "handling"),
    "dispatched": ("shipped", "enviado", "en tránsito"),
    "in_transit": ("transit", "in_transit"),
    "out_for_delivery": ("out_for_delivery", "en reparto"),
    "delivered": ("delivered", "entregada", "entregado"),
    "delivery_failed": (
        "not_delivered",
        "failed_delivery",
        "excepción",
        "delivery_failed",
    ),
    "cancelled": ("cancelled", "canceled", "cancelada", "cancelado"),
    "returned": ("returned", "devuelto"),
}

# Marketplace-specific overrides: (marketplace, raw status, canonical status).
MARKETPLACE_STATUS_OVERRIDES = (
    ("walm", "acknowledged", "ready_to_ship"),
    ("cenc", "en tránsito", "in_transit"),
)


@dataclass(frozen=True)
class StatusPriority:
    """Priority rules for rolling up an order's item statuses into a single status.

    ``rungs`` pairs each label with the lowercase patterns that match it, highest priority first.
    With ``substring``, a pattern may match anywhere in a status and ``%`` is a wildcard.
    """

    rungs: tuple[tuple[str, tuple[str, ...]], ...]
    unknown: str
    substring: bool = False


# Status priorities for each marketplace that reports item-level statuses.
STATUS_PRIORITIES = {
    "fala": StatusPriority(
        rungs=(
            ("delivered", ("delivered",)),
            ("shipped", ("shipped",)),
            ("ready_to_ship", ("ready_to_ship",)),
            ("canceled", ("canceled", "cancelled")),
            ("pending", ("pending",)),
        ),
        unknown="unknown",
    ),
    "walm": StatusPriority(
        rungs=(
            ("Delivered", ("delivered", "entregado")),
            ("Shipped", ("shipped", "enviado")),
            ("Acknowledged", ("acknowledged", "confirmado")),
            ("Created", ("created", "creado")),
            ("Cancelled", ("cancelled", "canceled", "cancelado")),
        ),
        unknown="Unknown",
    ),
    "cenc": StatusPriority(
        rungs=(
            ("Entregada", ("entregada", "delivered")),
            ("En Tránsito", ("tránsito", "shipped", "transit")),
            ("Lista para Despacho", ("lista%despacho", "ready")),
            ("Cancelada", ("cancelada", "cancelled", "deleted")),
            ("Pendiente", ("pendiente", "pending")),
        ),
        unknown="Desconocido",
        substring=True,
    ),
}

# Enrichment statuses that make a snapshot reliable enough for tracking, by marketplace.
TRACKABLE_ENRICHMENT_STATUSES = {
    "meli": ("COMPLETE",),
    "fala": ("COMPLETE",),
    "walm": ("COMPLETE",),
    "cenc": ("COMPLETE", "PARTIAL"),
}

# Map meli logistic types to order line labels and to event courier names.
MELI_LOGISTIC_LABELS = {
    "fulfillment": "full",
    "self_service": "flex",
    "cross_docking": "colecta",
    "xd_drop_off": "centro envio",
}
MELI_COURIERS = {
    "fulfillment": "Mercado Envíos Full",
    "self_service": "Mercado Envíos Flex",
    "cross_docking": "Mercado Envíos Colecta",
    "xd_drop_off": "Mercado Envíos Centro",
    "drop_off": "Mercado Envíos Drop Off",
}
MELI_PROMISE_DURATION = timedelta(hours=48)

# Fallback courier for shipments that don't specify one.
DEFAULT_COURIERS = {
    "meli": "Mercado Envíos",
    "fala": "Falabella Logistics",
    "walm": "Walmart Logistics",
}

# Courier name by cenc fulfillment facility id.
CENC_FACILITIES = {
    1: "Dropshipping",
    3: "Blue Express",
    4: "Intangibles",
    7: "Paris Fulfillment",
}

NO_TRACKING_NUMBER = "N/A"
