"""Test data builders for small input rows with sensible defaults. All names and ids are synthetic."""

from __future__ import annotations

import json
import os
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from orderloom.plans.defaults import AS_OF
from orderloom.sources.inputs import SCHEMAS

ACME = "aaaaaaaa-1111-4111-8111-aaaaaaaaaaaa"
BETA = "bbbbbbbb-2222-4222-8222-bbbbbbbbbbbb"
TENANTS = [
    {"company_name": "acme", "company_uuid": ACME},
    {"company_name": "beta", "company_uuid": BETA},
]


def ago(minutes: float = 0, hours: float = 0) -> datetime:
    """Return the timestamp at the given offset before the jobs' default ``as_of``."""
    return AS_OF - timedelta(minutes=minutes, hours=hours)


def make_input_df(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with an input table's schema; missing columns are null."""
    return spark.createDataFrame(_to_arrow_table(table, rows), SCHEMAS[table])


def write_table(folder: Path, table: str, rows: list[dict]) -> None:
    """Append a Parquet file to an input table, with a later mtime than the previous files."""
    table_dir = Path(folder) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    # Write to a hidden path first so a running stream never reads a partial file.
    staging_path = table_dir / "_incoming"
    pq.write_table(_to_arrow_table(table, rows), staging_path)
    os.utime(staging_path, (AS_OF.timestamp() + part_number,) * 2)
    staging_path.rename(table_dir / f"part-{part_number:03d}.parquet")


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables. Omitted tables are empty, except tenants, which uses ``TENANTS``."""
    for name in SCHEMAS:
        write_table(folder, name, {"tenants": TENANTS, **tables}.get(name, []))
    return str(folder)


def write_landing_file(folder: Path, name: str, rows: list[dict | str]) -> str:
    """Write a JSON Lines landing file; string rows are written verbatim."""
    folder.mkdir(exist_ok=True)
    lines = (
        r if isinstance(r, str) else json.dumps(r, default=datetime.isoformat)
        for r in rows
    )
    (folder / name).write_text("\n".join(lines))
    return str(folder)


def snapshot(order: str | None, marketplace: str | None = "MELI", **columns) -> dict:
    """Return a complete, recent order snapshot. List and dict payloads are serialized to JSON."""
    row = {
        "order_id": "log-1",
        "marketplace_order_id": order,
        "marketplace": marketplace,
        "company_id": "acme",
        "order_status": "paid",
        "enrichment_status": "COMPLETE",
        "order_created_at": ago(hours=3),
        "processed_at": ago(5),
        "items": [{"seller_sku": "A", "quantity": 1}],
        "shipping_info": {"shipping_id": 7, "status": "shipped"},
        **columns,
    }
    return {
        k: json.dumps(v) if isinstance(v, (list, dict)) else v for k, v in row.items()
    }


def make_walm_line(
    sku: str, amount: str | None = "1", statuses: tuple[str, ...] = ("Created",)
) -> dict:
    """Return a line item for a walm purchase order."""
    return {
        "item": {"sku": sku, "productName": sku.lower()},
        "orderLineQuantity": {"amount": amount},
        "orderLineStatuses": {
            "orderLineStatus": [{"status": status} for status in statuses]
        },
    }


def walm_order(
    order: str, *lines: dict, ordered: datetime | None = None, **columns
) -> dict:
    """Return a recent version of a walm purchase order."""
    return {
        "purchaseOrderId": order,
        "customerOrderId": f"C{order}",
        "created_at": ago(5),
        "orderDate": int((ordered or ago(30)).timestamp() * 1000),
        "orderLines": {"orderLine": list(lines or [make_walm_line("W")])},
        **columns,
    }


def event(order: str = "1", **fields) -> dict:
    """Return a valid event for an ingest request."""
    return {
        "marketplace_order_id": order,
        "marketplace": "meli",
        "company_id": ACME,
        "event_status": "delivered",
        "event_timestamp": "2026-04-06T14:00:00Z",
        **fields,
    }


def request(request_id: int, *events: dict, **columns) -> dict:
    """Return an ingest request received ``request_id`` seconds after ``as_of``."""
    return {
        "request_id": request_id,
        "received_at": AS_OF + timedelta(seconds=request_id),
        "body": json.dumps({"events": events}),
        **columns,
    }


def registered(
    order: str | None, tenant: str | None = ACME, entry: str | None = None
) -> dict:
    """Return an order registry entry whose id defaults to ``r`` + ``order``."""
    return {"id": entry or f"r{order}", "order_id": order, "company_id": tenant}


def stored(
    row_number: int, order: str, status: str, timestamp: datetime, **columns
) -> dict:
    """Return a tracking history row."""
    return {
        "id": f"h{row_number:05d}",
        "order_id": order,
        "company_id": ACME,
        "event_status": status,
        "event_timestamp": timestamp,
        "received_at": timestamp,
        "created_at": timestamp,
        **columns,
    }


def _to_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table]))
