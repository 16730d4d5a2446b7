"""Round-trip tests for WARC archives and their index. All pages and URLs are synthetic."""

from __future__ import annotations

import gzip
import re
import shutil

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException

from orderloom.llm import queries, queries_sql
from orderloom.llm.batches import map_records
from orderloom.llm.capture_index import url_sort_key
from orderloom.llm.member_files import read_members, write_members
from orderloom.llm.warc import parse_record, read_captures, write_archive
from tests.comparing import collect_column, records
from tests.llm import corpora
from tests.llm.corpora import prose, table

PAGE_SCHEMA = "page_id bigint, url string, html string"
HOSTS = [
    "example.org",
    "blog.example.org",
    "example.org:8080",
    "examples.org",
    "example.net",
]
PAGES = [(n, f"https://{HOSTS[n % 5]}/{n}", prose(n % 70, n % 70)) for n in range(200)]
PAGES += [(n, "http://example.com/hot", prose(1, 40)) for n in range(200, 300)]
PAGES += [(n, f"http://example.com/{'long' * 100}/{n}", "") for n in range(300, 330)]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archive")
    pages_df = table(spark, PAGES, PAGE_SCHEMA)
    write_archive(
        pages_df, str(archive_dir), file_bytes=9_000, block_lines=7, page_lines=3
    )
    return archive_dir


@pytest.mark.parametrize(
    ("url", "key"),
    [
        (
            "HTTPS://me@WWW.Blog.Example.org:443/A/?b=2&a=1#top",
            "org,example,blog)/a?a=1&b=2",
        ),
        ("example.org:8080", "org,example:8080)/"),
        ("http://[::1]/é x\n!", "[::1])/%c3%a9%20x%0a!"),
        (None, ")/"),
    ],
)
def test_url_sort_key_canonicalizes_urls(url, key):
    assert url_sort_key(url) == key


@pytest.mark.parametrize(
    ("match", "urls", "pattern"),
    [
        (
            "exact",
            ["www.example.com/hot/", PAGES[200][1], PAGES[310][1], "no.test"],
            "hot|/310",
        ),
        ("prefix", ["example.org/1", "example.org/15"], "//example.org/1"),
        ("domain", ["http://example.org/any"], r"example\.org"),
    ],
)
def test_index_lookups_match_full_scan(spark, archive, match, urls, pattern):
    captures_df = read_captures(
        table(spark, zip(urls), "url string"), str(archive), match=match
    )
    pages = sorted(
        (row["page_id"], row["url"], row["payload"].decode())
        for row in records(captures_df)
    )
    assert pages == [page for page in PAGES if re.search(pattern, page[1])]


def test_writes_standard_warc_with_revisits_referencing_responses(archive):
    all_captures = []
    for path in (archive / "records").iterdir():
        _, *parts = gzip.decompress(path.read_bytes()).split(b"WARC/1.1\r\n")
        warcinfo, *captures = (parse_record(b"WARC/1.1\r\n" + part) for part in parts)
        assert path.name.endswith(".warc.gz") and warcinfo[0]["WARC-Type"] == "warcinfo"
        all_captures += captures
    headers_by_id = {headers["WARC-Record-ID"]: headers for headers, _ in all_captures}
    revisits = [
        record for record in all_captures if record[0]["WARC-Type"] == "revisit"
    ]
    assert len(headers_by_id) == len(PAGES) and len(revisits) > 99
    for headers, payload in revisits:
        response = headers_by_id[headers["WARC-Refers-To"]]
        assert (payload, response["WARC-Type"]) == (b"", "response")
        assert response["WARC-Payload-Digest"] == headers["WARC-Payload-Digest"]


def test_read_fails_on_corrupt_record(spark, archive, tmp_path):
    corrupt_dir = shutil.copytree(archive, tmp_path / "damaged")
    for path in (corrupt_dir / "records").iterdir():
        path.write_bytes(path.read_bytes()[:-20] + bytes(20))
    with pytest.raises(PythonException):
        read_captures(table(spark, PAGES, PAGE_SCHEMA), str(corrupt_dir)).collect()


def test_task_retry_leaves_no_duplicate_files(spark, tmp_path):
    def flaky_write(rows):
        members = ((b"%d" % row["id"], row["id"]) for row in rows)
        for row_id, file, offset, length in write_members(
            str(tmp_path), ".gz", members, 100
        ):
            if row_id == 25 and TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("lost on purpose")
            yield {"id": row_id, "file": file, "offset": offset, "length": length}

    schema = "id bigint, file string, offset bigint, length bigint"
    locations = records(
        map_records(spark.range(40, numPartitions=1), flaky_write, schema)
    )
    assert {path.name for path in tmp_path.iterdir()} == {
        location["file"] for location in locations
    }
    actual = {
        location["id"]: int(content)
        for location, content in read_members(str(tmp_path), locations)
    }
    assert len(locations) == 40 and actual == {n: n for n in range(40)}


def test_query_matches_reference_sql_on_edge_case_rows(spark, tmp_path):
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" + "é" * 100
    rows = [(400, None, None), (401, "", "")]
    rows += [(402, "a b\r\nWARC-Type: x", warc_like_html), (403, None, warc_like_html)]
    rows += [(404, "twice", "x" * 100)] * 2 + [
        (405, "u", "x" * 100),
        (408, "u", prose(1, 200_000)),
    ]
    rows += [(406, "u", "x" * 99), (407, "u", "x" * 99), (None, "anonymous", "small")]
    pages_df = corpora.with_conflicting_columns(table(spark, PAGES + rows, PAGE_SCHEMA))
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    result = queries.archived_pages(spark, str(tmp_path))
    corpora.assert_matches_reference_sql(
        result, queries_sql.ARCHIVED_PAGES, tmp_path, "pages"
    )


def test_handles_empty_input(spark, tmp_path):
    write_archive(table(spark, [], PAGE_SCHEMA), str(tmp_path))
    assert (
        collect_column(
            read_captures(table(spark, PAGES, PAGE_SCHEMA), str(tmp_path)), "page_id"
        )
        == []
    )
