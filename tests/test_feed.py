"""Tests for feed fetching and publishing. Responses are mocked, so no sockets are opened."""

from __future__ import annotations

import http.client
import io
import json
import socket
from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, when

from oddsmill import KafkaTopic, schemas
from oddsmill.plans import producer, routes, scanner
from oddsmill.sources import feed
from oddsmill.sources.recorded_feed import RecordedFeed
from oddsmill.sources.topic import from_kafka_records, to_kafka_records
from tests.helpers import NOW, crash_on_commit, documents, create_df, page, values

URL = "http://feed.example/events"


@pytest.fixture
def answer(monkeypatch):
    """Provide a function that mocks the HTTP response and returns a list capturing sent bytes."""

    def mock_response(response: bytes | Exception) -> list[bytes]:
        sent = []

        def connect(connection: http.client.HTTPConnection) -> None:
            if isinstance(response, Exception):
                raise response
            connection.sock = SimpleNamespace(
                sendall=sent.append,
                makefile=lambda mode: io.BytesIO(response),
                close=lambda: None,
            )

        monkeypatch.setattr(http.client.HTTPConnection, "connect", connect)
        return sent

    return mock_response


@pytest.mark.parametrize(
    ("response", "expected"),
    [
        ('HTTP/1.1 200 OK\r\nContent-Length: 6\r\n\r\n["é"]'.encode(), (200, '["é"]')),
        (b"HTTP/1.1 429 Slow Down\r\nContent-Length: 2\r\n\r\n{}", (429, "{}")),
        (b"HTTP/1.1 200 OK\r\nContent-Length: 99\r\n\r\n[", (None, None)),
        (socket.timeout(), (None, None)),
    ],
)
def test_http_get(answer, response, expected):
    sent = answer(response)
    assert feed.http_get({"url": f"{URL}?limit=5&offset=10"}) == expected
    assert not sent or sent[0].startswith(b"GET /events?limit=5&offset=10 HTTP/1.1")


def test_page_urls_include_limit_and_offset(spark):
    scans = create_df(spark, "feed string", [{"feed": f"{URL}?closed=false"}])
    assert values(
        feed.with_page_url(feed.build_page_requests(scans, range(2, 4), 50)), "url"
    ) == [
        f"{URL}?closed=false&limit=50&offset=100",
        f"{URL}?closed=false&limit=50&offset=150",
    ]


def test_failed_pages_are_retried_and_every_attempt_is_stored(warehouse):
    statuses_by_offset = {0: [None, 503, 200], 1: [404, 200], 2: [500, 500, 500, 200]}

    def fake_transport(request):
        assert request["timeout"] == 7
        return statuses_by_offset[request["page_offset"]].pop(0), "[{}]"

    client = feed.FeedClient(
        tasks=2, backoff_seconds=0, transport=fake_transport, timeout_seconds=7
    )
    with pytest.raises(scanner.FeedOutage, match="offset 2"):
        scanner.scan_feed(URL, warehouse, client, limit=1, pages=3)
    attempts = values(
        warehouse.feed_pages, "page_id", "page_offset", "attempt", "http_status"
    )
    assert [row[1:] for row in attempts] == [
        *((0, 1, None), (0, 2, 503), (0, 3, 200)),
        *((1, 1, 404), (1, 2, 200)),
        *((2, 1, 500), (2, 2, 500), (2, 3, 500)),
    ]
    assert values(warehouse.error_log, "error_type") == ["http_error"]


def test_scan_fetches_pages_in_batches_until_end_of_feed(warehouse):
    def fake_transport(request):
        offsets = range(
            request["page_offset"], request["page_offset"] + request["page_limit"]
        )
        return 200, json.dumps([{"id": offset} for offset in offsets if offset < 11])

    client = feed.FeedClient(tasks=2, connections=2, transport=fake_transport)
    full_scan_df = scanner.scan_feed(URL, warehouse, client, limit=2)
    assert values(full_scan_df, "page_offset") == list(range(0, 12, 2))
    assert sum(len(json.loads(body)) for body in values(full_scan_df, "body")) == 11
    (first_page,) = scanner.scan_feed(
        URL, warehouse, client, limit=2, pages=1
    ).collect()
    assert first_page.page_offset == 0 and first_page.page_id > max(
        values(full_scan_df, "page_id")
    )
    run_ends = values(warehouse.run_ends, "status", "records_processed")
    assert run_ends == [("success", 1), ("success", 6)]


@pytest.mark.parametrize(("down", "landed"), [({2, 3}, 5), ({2}, 5), ({0, 1}, 3)])
def test_outage_fails_scan_at_first_unavailable_page(warehouse, down, landed):
    def fake_transport(request):
        page_index = request["page_offset"] // 2
        return (
            (503, "[]")
            if page_index in down
            else (200, "[1, 2]" if page_index < 8 else "[]")
        )

    client = feed.FeedClient(
        tasks=2, connections=1, backoff_seconds=0, transport=fake_transport
    )
    with pytest.raises(scanner.FeedOutage):
        scanner.scan_feed(URL, warehouse, client, limit=2)
    assert values(warehouse.run_ends, "status", "records_processed") == [
        ("failed", landed)
    ]
    assert warehouse.feed_pages.read().count() == landed


def test_scan_retries_truncated_page_and_ignores_failures_past_end_of_feed(warehouse):
    responses = {0: [(200, "[1, "), (200, "[1]")], 2: [(500, "")] * 3}
    client = feed.FeedClient(
        1, 2, 3, 0, lambda request: responses[request["page_offset"]].pop(0)
    )
    assert values(scanner.scan_feed(URL, warehouse, client, limit=2), "body") == [
        "[1, ",
        "[1]",
    ]


def test_scans_fail_independently_and_are_logged_as_separate_runs(spark, warehouse):
    recorded = [
        (7, 0, 200, "[1]"),
        (7, 1, 500, "down"),
        *((8, n, 200, "[1]") for n in range(3)),
    ]
    rows = (
        dict(zip(schemas.FEED_RESPONSES.names, (n, *row)))
        for n, row in enumerate(recorded)
    )
    source = RecordedFeed(
        create_df(spark, schemas.FEED_RESPONSES, rows), attempts=2, pages_at_once=2
    )
    scanned = scanner.scan_feeds(
        spark.range(7, 9).toDF("scan_id"), warehouse, source, limit=1
    )
    report = scanner.scan_report(scanned)
    assert values(report, *report.columns) == [
        (7, 0, 1, 200, "ok", 3, 1, "failed"),
        *((7, 1, attempt, 500, "http_error", 4, 0, "failed") for attempt in (1, 2)),
        *((8, offset, 1, 200, "ok", 3, 1, "success") for offset in range(3)),
        (8, 3, 1, 200, "ok", 2, 0, "success"),
    ]
    runs = warehouse.stage_runs.read().select("run_id", "metadata")
    assert values(
        runs.join(warehouse.run_ends.read(), "run_id"), "metadata", "status"
    ) == [
        ('{"scan_id":7,"limit":1}', "failed"),
        ('{"scan_id":8,"limit":1}', "success"),
    ]


@pytest.fixture
def pages(spark):
    rows = [
        page(1, [{"title": "a"}, 17, {"title": "a"}, {"title": None}]),
        page(2, [{"title": "lost"}], status=503),
        page(3, "<html>"),
        page(4, None, status=None),
    ]
    return create_df(spark, schemas.FEED_PAGES, rows)


def test_producer_logs_and_quarantines_failed_pages(pages, warehouse):
    assert producer.publish_pages(pages, warehouse.topic(), warehouse) == 4
    assert producer.publish_pages(pages, warehouse.topic(), warehouse) == 0
    assert warehouse.topic().read().count() == 4
    assert values(warehouse.page_log, "outcome", "body") == [
        ("http_error", '[{"title": "lost"}]'),
        ("no_response", None),
        ("not_array", "<html>"),
        ("ok", None),
    ]
    assert values(warehouse.error_log, "error_type") == [
        "http_error",
        "no_response",
        "not_array",
    ]
    assert values(warehouse.offset_log, "topic", "messages_count") == [
        ("market-events", 4)
    ]
    run_ends = values(warehouse.run_ends, "status", "records_processed")
    assert run_ends == [("success", 0), ("success", 4)]


@pytest.mark.parametrize("after", [False, True])
def test_each_failed_page_is_logged_once_despite_crash(pages, warehouse, after):
    with crash_on_commit("page_log", after):
        producer.publish_pages(
            pages.filter("page_id < 4"), warehouse.topic(), warehouse
        )
    producer.publish_pages(pages, warehouse.topic(), warehouse)
    errors = values(warehouse.error_log, "error_type")
    assert errors == ["Crash", "http_error", "no_response", "not_array"]


@pytest.mark.parametrize(
    "table", ["page_log", "bad_messages", "cleaned_docs", "market_events"]
)
def test_hourly_job_retry_adds_no_duplicates(pages, warehouse, table):
    with crash_on_commit(table):
        routes.refresh_from_feed(pages, warehouse.topic(), warehouse, NOW)
    routes.refresh_from_feed(pages, warehouse.topic(), warehouse, NOW)

    assert values(warehouse.market_events, "doc_id") == ["page:1:0", "page:1:2"]
    assert values(warehouse.raw_docs, "item_index") == [0, 2, 3]
    assert values(warehouse.bad_messages, "item_index") == [1]
    assert values(warehouse.rejected_docs, "item_index", "reason") == [
        (3, "null_title")
    ]
    assert values(warehouse.page_log, "page_id") == [1, 2, 3, 4]
    assert values(warehouse.run_ends, "status").count("failed") == 1
    stages = {"producer", "consumer", "cleaning", "postgres_load"}
    assert set(values(warehouse.stage_runs, "run_type")) == stages


@pytest.mark.parametrize(
    ("mode", "replace", "messages", "stored"),
    [("topic", True, 3, 1), ("collection", False, 0, 4), ("both", True, 3, 3)],
)
def test_fan_out(spark, pages, warehouse, mode, replace, messages, stored):
    warehouse.raw_docs.append(documents(spark, old={}))
    assert producer.fan_out(pages, warehouse.topic(), warehouse, mode, replace) == 3
    assert warehouse.topic().read().count() == messages
    assert len(set(values(warehouse.raw_docs, "doc_id"))) == stored


def test_fan_out_without_events_is_noop(spark, pages, warehouse):
    warehouse.raw_docs.append(documents(spark, old={}))
    producer.fan_out(
        pages.filter("page_id > 1"), warehouse.topic(), warehouse, replace=True
    )
    assert values(warehouse.raw_docs, "doc_id") == ["old"]
    with pytest.raises(ValueError, match="mode"):
        producer.fan_out(pages, warehouse.topic(), warehouse, "neither")


def test_messages_round_trip_through_kafka_records(spark):
    sent = create_df(
        spark, schemas.MESSAGES, [{"payload": b"{}", "page_id": 7, "item_index": 2}]
    )
    records = to_kafka_records(sent)
    assert records.columns == ["value", "headers"]
    headerless_records = records.withColumn("headers", when(lit(False), col("headers")))
    broker_records = records.union(headerless_records).selectExpr(
        "*",
        "'t' AS topic",
        "1 AS partition",
        "9L AS offset",
        "timestamp'2026-03-15 12:30:00Z' AS timestamp",
    )
    received = from_kafka_records(broker_records)
    assert received.dtypes == sent.dtypes
    assert values(received, *received.columns) == [
        ("t", 1, 9, NOW, b"{}", None, None),
        ("t", 1, 9, NOW, b"{}", 7, 2),
    ]


def test_kafka_streams_set_starting_offset_options(spark, warehouse, monkeypatch):
    monkeypatch.setattr(KafkaTopic, "_load", lambda topic, reader, options: options)
    topic = KafkaTopic(spark, "broker.example:9092", messages_per_batch=100)
    assert topic.stream() == {
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "100",
    }
    assert topic.tail(None, warehouse.progress("a"))["startingOffsets"] == "latest"
    for start in (NOW, datetime.fromisoformat("2026-03-15T13:30+01:00")):
        assert (
            topic.tail(start, warehouse.progress("a"))["startingTimestamp"]
            == "1773577800000"
        )
