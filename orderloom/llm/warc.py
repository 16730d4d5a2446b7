"""Write and read web pages as indexed WARC 1.1 archives with deduplicated payloads.

An archive is a folder. ``records`` holds ``.warc.gz`` files with one gzip member per record, and
``index`` holds the :mod:`~orderloom.llm.capture_index` of record locations. The folder must be
an absolute path or URI that both Spark and ``pyarrow.fs`` can access from every executor.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator, Mapping
from datetime import datetime, timezone
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    count,
    from_json,
    inline,
    lit,
    sha2,
    split,
    struct,
    to_json,
)

from orderloom.llm.batches import map_records
from orderloom.llm.capture_index import (
    BLOCK_LINES,
    PAGE_LINES,
    escape_url,
    lookup_index_lines,
    url_sort_key,
    write_index,
)
from orderloom.llm.frames import quoted_col
from orderloom.llm.member_files import read_members, write_members
from orderloom.operators.joins import lookup
from orderloom.session import checkpointed

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# WARC records require a target URI, so null URLs are written as this placeholder.
MISSING_URL_PLACEHOLDER = "about:invalid"
_HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_HEADER_TERMINATOR = b"\r\n\r\n"
# Cache responses so that a payload with many revisits is read only about once per task.
_RESPONSE_CACHE_SIZE = 16
_LOCATION_SCHEMA = "file string, offset bigint, length bigint"
_CAPTURE_SCHEMA = (
    "page_id bigint, url string, captured_at timestamp, record_type string, refers_to bigint, "
    f"payload binary, payload_digest string, {_LOCATION_SCHEMA}"
)


def write_archive(
    pages: DataFrame,
    folder: str,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    file_bytes: int = 1 << 30,
    block_lines: int = BLOCK_LINES,
    page_lines: int = PAGE_LINES,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> None:
    """Write one WARC record per row of ``pages``, plus an index, to a new ``folder``.

    The payload is the UTF-8 encoded HTML, or empty if the HTML is null. Identical payloads of at
    least ``min_revisit_bytes`` are deduplicated: the first page by integer id (nulls last), then
    URL, is written as a ``response``, and the others as ``revisit`` records that refer to it.
    Duplicate rows each produce the same record, and other columns are ignored. ``captured_at``
    defaults to the current time.
    """
    capture_time = (captured_at or datetime.now(timezone.utc)).astimezone(timezone.utc)
    warc_date = f"{capture_time:%Y-%m-%dT%H:%M:%SZ}"
    page_id = quoted_col(id_col).cast("bigint")
    page = struct(
        page_id.isNull().alias("anonymous"),
        page_id.alias("id"),
        quoted_col(url_col).alias("url"),
    )
    payloads = pages.select(
        page.alias("page"),
        coalesce(quoted_col(html_col), lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", sha2("payload", 256))
    originals = checkpointed(
        payloads.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page").alias("original"), count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )

    def write_partition(rows: Iterator[dict]) -> Iterator[dict]:
        members = (_build_capture_record(row, warc_date) for row in rows)
        stored = write_members(
            f"{folder}/records",
            ".warc.gz",
            members,
            file_bytes,
            _build_warcinfo_record(warc_date),
        )
        for metadata, file, offset, length in stored:
            yield metadata | {"file": file, "offset": offset, "length": length}

    metadata_schema = f"key string, digest string, is_revisit boolean, is_original boolean, {_LOCATION_SCHEMA}"
    metadata_df = checkpointed(
        map_records(
            payloads.join(originals, "digest", "left"), write_partition, metadata_schema
        )
    )
    write_index(
        _build_index_lines(metadata_df, capture_time),
        f"{folder}/index",
        block_lines,
        page_lines,
    )


def read_captures(
    urls: DataFrame, folder: str, *, match: str = "exact", url_col: str = "url"
) -> DataFrame:
    """Look up ``urls`` in an archive's index and read each matching record once, by byte range.

    Returns ``page_id``, ``url`` (percent-encoded), ``captured_at``, ``record_type``, ``refers_to``
    (the page id of a revisit's response), ``payload``, ``payload_digest`` (hex SHA-256), and the
    record's ``file``, ``offset`` and ``length``. Revisits are resolved to their response's payload,
    and a digest mismatch fails the job. URLs without captures produce no rows, and a null URL
    matches pages archived without a URL. See :func:`lookup_index_lines` for the ``match`` options.
    """
    index_lines = lookup_index_lines(
        urls.select(quoted_col(url_col)), f"{folder}/index", match
    )
    entry = from_json(
        split("line", " ", 3)[2],
        f"{_LOCATION_SCHEMA}, original struct<{_LOCATION_SCHEMA}>",
    )
    locations = checkpointed(index_lines.select(inline(array(entry))))

    def read_partition(rows: Iterator[dict]) -> Iterator[dict]:
        records_dir = f"{folder}/records"

        @lru_cache(_RESPONSE_CACHE_SIZE)
        def read_payload(**location: object) -> bytes:
            [(_, response)] = read_members(records_dir, [location])
            return parse_record(response)[1]

        for location, record in read_members(records_dir, rows):
            headers, payload = parse_record(record)
            if location["original"]:
                payload = read_payload(**location["original"])
            yield location | _record_to_row(headers, payload)

    # Location rows are far smaller than their records, so set the partition count explicitly
    # to stop Spark from coalescing these partitions.
    num_partitions = int(urls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned_df = locations.repartitionByRange(num_partitions, "file", "offset")
    return map_records(
        partitioned_df.sortWithinPartitions("file", "offset"),
        read_partition,
        _CAPTURE_SCHEMA,
    )


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse an uncompressed record into its WARC headers and HTTP body."""
    header_bytes, _, rest = record.partition(_HEADER_TERMINATOR)
    version, *fields = header_bytes.decode().split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError("Not a WARC record")
    headers = dict(field.split(": ", 1) for field in fields)
    return (
        headers,
        rest[: int(headers["Content-Length"])].partition(_HEADER_TERMINATOR)[2],
    )


def _serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    fields = {**headers, "Content-Length": len(block)}
    header_text = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{header_text}\r\n".encode() + block + _HEADER_TERMINATOR


def _build_warcinfo_record(warc_date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _build_record_id(warc_date),
        "WARC-Date": warc_date,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        headers, b"software: orderloom\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_capture_record(row: dict, warc_date: str) -> tuple[bytes, dict]:
    """Return a page's serialized WARC record and its index metadata."""
    page = row["page"]
    original = row["original"]
    digest = row["digest"]
    payload = row["payload"]
    is_revisit = original not in (None, page)
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _build_record_id(warc_date, page["id"], page["url"], digest),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _get_target_uri(page),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page["id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _build_record_id(
                warc_date, original["id"], original["url"], digest
            ),
            "WARC-Refers-To-Target-URI": _get_target_uri(original),
            "WARC-Refers-To-Date": warc_date,
            "Refers-To-Page-ID": original["id"],
        }
    block = (
        _HTTP_HEADER_TEMPLATE % len(payload)
        + _HEADER_TERMINATOR
        + (b"" if is_revisit else payload)
    )
    metadata = {
        "key": url_sort_key(page["url"]),
        "digest": digest,
        "is_revisit": is_revisit,
    }
    return _serialize_record(headers, block), metadata | {
        "is_original": original == page
    }


def _record_to_row(headers: dict[str, str], payload: bytes) -> dict:
    digest = hashlib.sha256(payload).hexdigest()
    if headers["WARC-Payload-Digest"] != f"sha256:{digest}":
        raise ValueError(
            f"The payload of {headers['WARC-Record-ID']} doesn't match its digest"
        )
    id_headers = {"page_id": "Page-ID", "refers_to": "Refers-To-Page-ID"}
    return {
        name: int(headers[field])
        for name, field in id_headers.items()
        if field in headers
    } | {
        "url": (
            None
            if headers["WARC-Target-URI"] == MISSING_URL_PLACEHOLDER
            else headers["WARC-Target-URI"]
        ),
        "captured_at": datetime.fromisoformat(headers["WARC-Date"]),
        "record_type": headers["WARC-Type"],
        "payload": payload,
        "payload_digest": digest,
    }


def _build_index_lines(metadata_df: DataFrame, capture_time: datetime) -> DataFrame:
    """Build index lines. Revisits include their response's location to avoid a second lookup."""
    location = struct("file", "offset", "length")
    responses = (
        metadata_df.filter("is_original")
        .groupBy("digest")
        .agg(F.min(location).alias("original"))
    )
    revisits = lookup(metadata_df.filter("is_revisit"), responses, ["digest"])
    entry = to_json(struct("digest", "file", "offset", "length", "original"))
    return revisits.unionByName(
        metadata_df.filter("NOT is_revisit"), allowMissingColumns=True
    ).select(concat_ws(" ", "key", lit(f"{capture_time:%Y%m%d%H%M%S}"), entry))


def _get_target_uri(page: dict) -> str:
    return MISSING_URL_PLACEHOLDER if page["url"] is None else escape_url(page["url"])


def _build_record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"
