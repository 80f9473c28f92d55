"""Round-trip tests for WARC archives and their capture index."""

from __future__ import annotations

import gzip
from base64 import b32encode
from hashlib import sha1
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from oddsmill.llm import queries, warc
from oddsmill.llm.capture_index import CaptureIndex, url_key
from oddsmill.sources.files import Location
from tests.helpers import NOW, values

COLUMNS = "page_id long, url string, html string, digest string"

# Synthetic payload that mimics the start of another WARC record.
FAKE_RECORD_HEADER = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\né"
PAGES = [
    (1, "http://example.org/a", "same"),
    (2, "https://www.example.org/a#top", "same"),
    (None, "http://blog.example.org/", "same"),
    (3, None, None),
    (4, "", ""),
    (5, "http://example.org.evil.example/\r\nX: y z", FAKE_RECORD_HEADER),
    (6, "http://examples.org/" + "é" * 900, "x" * 3_000_000),
    *((page_id, "http://hot.example/", f"page {page_id}") for page_id in range(10, 60)),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    location = Location(spark, str(tmp_path_factory.mktemp("warc") / "crawl one"))
    pages = spark.createDataFrame([(*page, "clash") for page in PAGES], COLUMNS)
    warc.write_archives(pages, location, NOW, file_bytes=2000)
    return location, CaptureIndex.build(location, lines_per_block=3), pages


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("https://www.Example.org:443/A?y=1&x=2#top", "org,example)/a?x=2&y=1"),
        ("http://user@a.b.example:8080", "example,b,a:8080)/"),
        ("not a url", "not%20a%20url"),
        (None, "about:blank"),
    ],
)
def test_url_key_canonicalizes_urls(url, key):
    assert url_key(url) == key


def test_all_pages_round_trip_through_index(archive):
    location, index, pages = archive
    records = warc.fetch_records(index.look_up(pages), location)
    assert len(rows := records.collect()) == len(PAGES)
    assert {r.page_id: r.payload.decode() for r in rows} == {
        i: html or "" for i, _, html in PAGES
    }
    revisits = {r.page_id: r.refers_to for r in rows if r.record_type == "revisit"}
    assert revisits == {None: 2, 1: 2, 3: 4}


def test_lookups_return_only_matching_captures(spark, archive):
    location, index, _ = archive

    def fetch_ids(captures) -> list:
        return values(warc.fetch_records(captures, location), "page_id")

    urls = [
        ("http://hot.example",),
        ("http://hot.example/",),
        ("http://example.org/",),
        ("z",),
    ]
    assert fetch_ids(index.look_up(spark.createDataFrame(urls, "url string"))) == [
        *range(10, 60)
    ]
    assert fetch_ids(index.look_up_domain("example.org")) == [None, 1, 2]


def test_skewed_host_lookup_and_fetch_use_multiple_partitions(archive):
    location, index, _ = archive
    captures = index.look_up_domain("hot.example")
    for df in (captures, warc.fetch_records(captures, location)):
        partition_ids = values(df.select(spark_partition_id().alias("task")), "task")
        assert len(partition_ids) == 50 and len(set(partition_ids)) > 1


def test_output_files_are_standard_warc_archives(archive):
    location, *_ = archive
    contents = [
        gzip.decompress(f.read_bytes()) for f in Path(location.path).glob("*.warc.gz")
    ]
    assert all(
        content.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        for content in contents
    )
    assert b"".join(contents).count(b"\r\n\r\nsame\r\n\r\n") == 1
    scanned = warc.scan_archives(warc.read_captures(location), location)
    assert values(scanned, "page_id") == [None, *sorted(i for i, *_ in PAGES if i)]


def test_small_payloads_skip_revisits_and_duplicate_rows_are_kept(
    spark, tmp_path, as_if_large
):
    payloads = ["ab", "ab", "abc", "abc"]
    rows = [(i, "http://a.example/", html, None) for i, html in enumerate(payloads)]
    pages = spark.createDataFrame(rows + rows[3:], COLUMNS)
    location = Location(spark, str(tmp_path))
    warc.write_archives(pages, location, NOW, smallest_revisit=3)
    records = warc.fetch_records(CaptureIndex.build(location).look_up(pages), location)
    expected = [(0, None), (1, None), (2, 3), (3, None), (3, None)]
    assert values(records, "page_id", "refers_to") == expected


def test_empty_input_produces_no_captures(spark, tmp_path, archive):
    location = Location(spark, str(tmp_path))
    pages = archive[2]
    assert warc.write_archives(pages.limit(0), location, NOW).isEmpty()
    assert CaptureIndex.build(location).look_up(pages).isEmpty()


def test_archive_round_trip_returns_payload_sizes_and_digests(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    pages = values(queries.read_table(spark, data_dir, "pages"), "page_id", "html")
    payloads = [(page_id, html.encode()) for page_id, html in pages]
    expected = [(i, len(p), b32encode(sha1(p).digest()).decode()) for i, p in payloads]
    result = queries.archive_round_trip(spark, data_dir)
    assert values(result, "page_id", "payload_bytes", "payload_digest") == expected


def test_duplicate_payloads_use_max_page_id_as_response_record(
    spark, tmp_path, as_if_large
):
    pages = [(*page, None) for page in PAGES[:12] if page[0] is not None]
    spark.createDataFrame(pages, COLUMNS).write.parquet(str(tmp_path / "pages.parquet"))
    expected = []
    for page_id, _, html, _ in pages:
        canonical_id = max(
            other[0] for other in pages if (other[2] or "") == (html or "")
        )
        record = (
            ("response", None) if canonical_id == page_id else ("revisit", canonical_id)
        )
        expected.append((page_id, *record))
    result = queries.archive_round_trip(spark, str(tmp_path))
    assert values(result, "page_id", "record_type", "refers_to") == expected
