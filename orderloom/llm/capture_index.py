"""A two-level index of web captures, keyed by URL with the host reversed.

Captures are sorted by key and written as gzip blocks of CDXJ lines. A sparse directory holds one
entry per block and is itself split into pages; only the page key ranges are broadcast. A lookup
binary-searches those ranges, then the matching page, and reads only blocks that may hold its keys.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import islice
from operator import itemgetter
from urllib.parse import quote

from pyspark.sql import DataFrame

from orderloom.llm.batches import map_records
from orderloom.llm.member_files import read_members, write_members
from orderloom.session import checkpointed

BLOCK_LINES = 1_000
PAGE_LINES = 2_000
# Caps the broadcast size. Enough for 400 billion captures at the default block and page sizes.
MAX_PAGES = 200_000
# Key ranges store truncated keys so that a very long URL can't bloat the directory.
RANGE_KEY_CHARS = 200
MATCH_TYPES = ("exact", "prefix", "domain")

_TARGET_FILE_BYTES = 256 << 20
_RANGE_SCHEMA = "first string, last string, file string, offset bigint, length bigint"
_PROBE_SCHEMA = "low string, high string, file string, offset bigint, length bigint"
_PRINTABLE_ASCII = "".join(map(chr, range(0x21, 0x7F)))
_URL_PATTERN = re.compile(
    r"(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?P<host>\[[^]]*]|[^/?#:]*)(?P<port>:[^/?#]*)?"
    r"(?P<path>[^?#]*)(?:\?(?P<query>[^#]*))?"
)


def escape_url(url: str) -> str:
    """Percent-encode whitespace, control characters and non-ASCII characters."""
    return quote(url, safe=_PRINTABLE_ASCII)


def url_sort_key(url: str | None) -> str:
    """Return a URL key like ``org,example,blog)/a?x=1``, so that a site's pages sort together.

    Ignores the scheme, credentials, ``www.``, default ports, fragment, trailing slash, case and
    query parameter order. Accepts any string, and treats null as the empty string.
    """
    parts = _URL_PATTERN.match(escape_url((url or "").strip()).lower())
    host = ",".join(reversed(parts["host"].strip(".").removeprefix("www.").split(".")))
    port = "" if parts["port"] in (None, ":", ":80", ":443") else parts["port"]
    query = "?" + "&".join(sorted(parts["query"].split("&"))) if parts["query"] else ""
    return f"{host}{port}){parts['path'].rstrip('/') or '/'}{query}"


def write_index(
    lines: DataFrame,
    index_dir: str,
    block_lines: int = BLOCK_LINES,
    page_lines: int = PAGE_LINES,
) -> None:
    """Write an index from a column of CDXJ lines (space-separated URL key, timestamp and JSON).

    Partitioning on the whole line avoids skew from URLs with very many captures. The pages table
    is written last, which makes the index visible to readers.
    """

    def write_partition(rows: Iterator[dict]) -> Iterator[dict]:
        def iter_blocks() -> Iterator[tuple[bytes, list[str]]]:
            for block in _batched((row["line"] for row in rows), block_lines):
                bounds = [
                    _extract_line_key(line)[:RANGE_KEY_CHARS]
                    for line in (block[0], block[-1])
                ]
                yield "".join(f"{line}\n" for line in block).encode(), bounds

        def iter_pages() -> Iterator[tuple[bytes, list[str]]]:
            for page in _batched(
                _stored(index_dir, ".cdxj.gz", iter_blocks()), page_lines
            ):
                content = "".join(f"{json.dumps(entry)}\n" for entry in page)
                yield content.encode(), [page[0]["first"], page[-1]["last"]]

        return _stored(index_dir, ".directory.gz", iter_pages())

    partitioned = checkpointed(lines.toDF("line")).repartitionByRange("line")
    ranges = map_records(
        partitioned.sortWithinPartitions("line"), write_partition, _RANGE_SCHEMA
    )
    ranges.write.parquet(f"{index_dir}/pages")


def lookup_index_lines(
    urls: DataFrame, index_dir: str, match: str = "exact"
) -> DataFrame:
    """Return each index ``line`` that matches a column of URLs, once even if several URLs match.

    ``match`` is ``exact`` for keys equal to the URL's key, ``prefix`` for keys that start with it,
    or ``domain`` for everything on the URL's host and its subdomains.
    """
    if match not in MATCH_TYPES:
        raise ValueError(f"match has to be one of {MATCH_TYPES}")
    spark = urls.sparkSession
    pages = spark.read.schema(_RANGE_SCHEMA).parquet(f"{index_dir}/pages")
    if pages.count() > MAX_PAGES:
        raise ValueError(
            "The index has too many pages; write it with more lines per page"
        )
    ranges = sorted(pages.toArrow().to_pylist(), key=itemgetter("first", "last"))
    broadcast_ranges = spark.sparkContext.broadcast(ranges)

    def find_pages(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            for low, high in _build_key_ranges(url_sort_key(row["url"]), match):
                yield from _find_overlapping_ranges(broadcast_ranges.value, low, high)

    page_probes = map_records(urls.toDF("url"), find_pages, _PROBE_SCHEMA).distinct()
    block_probes = _search_index_blocks(
        page_probes, index_dir, json.loads, _find_overlapping_ranges, _PROBE_SCHEMA
    )
    lines = _search_index_blocks(
        block_probes, index_dir, str, _find_lines_in_range, "line string"
    )
    return lines if match == "exact" else lines.distinct()


def _search_index_blocks(
    probes: DataFrame,
    index_dir: str,
    parse_line: Callable,
    find_in_range: Callable,
    schema: str,
) -> DataFrame:
    """Read the gzip member that each probe points to and return the entries in its key range."""

    def search_partition(rows: Iterator[dict]) -> Iterator[dict]:
        parse_member = lru_cache(1)(
            lambda content: list(map(parse_line, content.decode().splitlines()))
        )
        for probe, content in read_members(index_dir, rows):
            yield from find_in_range(parse_member(content), probe["low"], probe["high"])

    # Range partitioning co-locates a member's probes but still splits a hot member across tasks.
    sort_cols = ["file", "offset", "low"]
    sorted_probes = (
        checkpointed(probes)
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    return map_records(sorted_probes, search_partition, schema)


def _build_key_ranges(key: str, match: str) -> list[tuple[str, str]]:
    """Return half-open key ranges. Keys are printable ASCII, so space and DEL act as sentinels."""
    if match == "exact":
        return [(key, key + " ")]
    host = re.match("[^:)]*", key)[0]
    prefixes = [key] if match == "prefix" else [host + delimiter for delimiter in "),:"]
    return [(prefix, prefix + "\x7f") for prefix in prefixes]


def _find_overlapping_ranges(ranges: list[dict], low: str, high: str) -> Iterator[dict]:
    start = bisect_left(ranges, low[:RANGE_KEY_CHARS], key=itemgetter("last"))
    end = bisect_left(ranges, high, start, key=itemgetter("first"))
    return (entry | {"low": low, "high": high} for entry in ranges[start:end])


def _find_lines_in_range(lines: list[str], low: str, high: str) -> Iterator[dict]:
    start = bisect_left(lines, low)
    return (
        {"line": line}
        for line in lines[
            start : bisect_left(lines, high, start, key=_extract_line_key)
        ]
    )


def _extract_line_key(line: str) -> str:
    return line[: line.index(" ")]


def _stored(
    index_dir: str, suffix: str, members: Iterable[tuple[bytes, list[str]]]
) -> Iterator[dict]:
    for (first, last), file, offset, length in write_members(
        index_dir, suffix, members, _TARGET_FILE_BYTES
    ):
        yield {
            "first": first,
            "last": last,
            "file": file,
            "offset": offset,
            "length": length,
        }


def _batched(items: Iterator, size: int) -> Iterator[list]:
    while batch := list(islice(items, size)):
        yield batch
