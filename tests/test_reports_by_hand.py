"""Check reports against hand-computed results on synthetic rows with ties, nulls and boundaries."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from oddsmill.queries import catalogue
from tests.helpers import NOW, message, page, values, write_dataset

QUERIES = catalogue()


def at(seconds: float) -> datetime:
    return NOW + timedelta(seconds=seconds)


def march(day: int, hour: int = 0) -> datetime:
    return datetime(2026, 3, day, hour)


def table(columns: str, *rows: tuple, **defaults) -> list[dict]:
    return [
        {**defaults, **dict(zip(columns.split(), row, strict=True))} for row in rows
    ]


@pytest.fixture
def report(spark, tmp_path):
    def run_report(name: str, columns: str, **tables: list[dict]) -> list:
        data_dir = write_dataset(tmp_path / name, **tables)
        return values(QUERIES[name].run(spark, str(data_dir)), *columns.split())

    return run_report


def test_consumer_lag(report):
    offsets = table(
        "metric_id consumer_group partition_id msg_offset logged_at",
        (1, "rewound", 0, 9, at(0)),
        (2, "rewound", 0, 7, at(1)),
        (3, "rewound", 0, 2, at(1)),
        (4, "ahead", 0, 50, at(0)),
        (5, "headless", 1, 3, at(0)),
        (6, None, 0, 1, at(0)),
        (7, "unplaced", 0, None, at(0)),
        topic="events",
    )
    messages = [message(offset, {}) for offset in (2, 3, 3, 9)]
    columns = "consumer_group saved_offset head_offset offset_lag pending_messages"
    assert report(
        "consumer_lag", columns, offset_log=offsets, topic_messages=messages
    ) == [
        ("ahead", 50, 9, 0, 0),
        ("headless", 3, None, None, 0),
        ("rewound", 2, 9, 7, 2),
    ]


def test_topic_offset_audit(report):
    sent = [(5, 0), (6, 0), (6, 0), (8, -1), (12, 3)]
    messages = [message(offset, {}, sent_at=at(s)) for offset, s in sent] + [
        message(4, {}, 1)
    ]
    columns = "partition_id deliveries redeliveries gaps missing_offsets longest_gap out_of_order"
    assert report("topic_offset_audit", columns, topic_messages=messages) == [
        (0, 5, 1, 2, 4, 3, 1),
        (1, 1, 0, 0, 0, 0, 0),
    ]


def test_errors_by_run(report):
    runs = table(
        "run_id start_time end_time",
        (1, at(0), None),
        (2, at(10), at(99)),
        (3, at(10), at(20)),
        run_type="spark",
        status="failed",
    )
    errors = table(
        "error_id source_stage logged_at",
        (1, "spark", at(-1)),
        (2, "spark", at(0)),
        (3, "spark", at(9.5)),
        (4, "spark", at(20)),
        (5, "spark", at(20.000001)),
        (6, "Spark", at(1)),
    )
    columns = "error_id run_id seconds_into_run"
    assert report("errors_by_run", columns, stage_runs=runs, error_log=errors) == [
        (1, None, None),
        (2, 1, 0.0),
        (3, 1, 9.5),
        (4, 3, 10.0),
        (5, None, None),
        (6, None, None),
    ]


def test_run_failure_streaks(report):
    statuses = {"f": "failed", "s": "success", "r": "running", "F": "FAILED"}
    # Each pair of runs shares a start time, so run_id is the tiebreaker.
    rows = ((n, at(n // 2), statuses[code]) for n, code in enumerate("ffFsfrffsfff"))
    runs = table("run_id start_time status", *rows, run_type="spark")
    columns = "first_run_id failures last_failed_at recovered_at"
    assert report("run_failure_streaks", columns, stage_runs=runs) == [
        (4, 3, at(3), at(4)),
        (9, 3, at(5), None),
    ]


def test_run_duration_anomalies(report):
    # Stage "a" has a median of 10.5 s and a MAD of 1 s, so 15.5 s is exactly at the threshold.
    seconds = [("a", s) for s in (-1, 10, 10, 10, 11, 12, 15.5, 16)] + [
        ("b", s) for s in (1, 1, 2)
    ]
    rows = ((n, stage, at(s)) for n, (stage, s) in enumerate(seconds))
    defaults = {"start_time": NOW, "status": "success"}
    runs = table("run_id run_type end_time", *rows, (99, "a", None), **defaults)
    columns = "run_id duration_ms median_ms mad_ms direction"
    assert report("run_duration_anomalies", columns, stage_runs=runs) == [
        (0, -1000.0, 10500.0, 1000.0, "fast"),
        (7, 16000.0, 10500.0, 1000.0, "slow"),
        (10, 2000.0, 1000.0, 0.0, "slow"),
    ]


def test_weekly_category_report(report):
    events = table(
        "inserted_at category slug image",
        (datetime(2026, 2, 22, 23, 59), "a", "x", "i"),
        (march(2), "a", "x", "i"),
        (march(8, 23), "a", "x", ""),
        (march(8), "a", "", None),
        (march(9), "a", "y", "i"),
        (march(9), None, None, "i"),
        (None, "a", "z", "i"),
        icon="i",
    )
    columns = "week_start is_total category records events quality_pct records_change"
    assert report("weekly_category_report", columns, market_events=events) == [
        (date(2026, 2, 16), False, "a", 1, 1, 100, 1),
        (date(2026, 2, 16), True, None, 1, 1, 100, 1),
        (date(2026, 3, 2), False, "a", 3, 1, Decimal("33.33"), 3),
        (date(2026, 3, 2), True, None, 3, 1, Decimal("33.33"), 3),
        (date(2026, 3, 9), False, None, 1, 0, 100, 1),
        (date(2026, 3, 9), False, "a", 1, 1, 100, -2),
        (date(2026, 3, 9), True, None, 2, 1, 100, -1),
    ]


REFETCHES = table(
    "doc_id slug inserted_at category volume_num outcome_prices",
    ("1", "x", None, "old", 1, "[0.9]"),
    ("2", "x", march(1), "old", 10, '["0.5"]'),
    ("4", "x", march(4), "new", 7, '"[0.2, 0.8]"'),
    ("3", "x", march(4), "old", 20, "[0.6]"),
    ("5", "y", march(4), None, 3, '["none"]'),
    ("6", "y", march(5), None, None, "[]"),
    ("7", "", march(4), "new", 100, "[0.1]"),
)


def test_refetch_inflation(report):
    columns = "category events stored_rows stored_volume current_volume"
    assert report("refetch_inflation", columns, market_events=REFETCHES) == [
        (None, 1, 2, 3, None),
        ("new", 1, 4, 38, 7),
    ]


def test_daily_volume_growth(report):
    columns = "trade_date category events compared_events fallen_events volume_growth"
    assert report("daily_volume_growth", columns, market_events=REFETCHES) == [
        (date(2026, 3, 1), "old", 1, 0, 0, None),
        (date(2026, 3, 4), None, 1, 0, 0, None),
        (date(2026, 3, 4), "new", 1, 1, 1, -3),
    ]


def test_daily_price_bars(report):
    columns = "price_date open_price high_price low_price close_price observations previous_close"
    assert report("daily_price_bars", columns, market_events=REFETCHES) == [
        (date(2026, 3, 1), 0.5, 0.5, 0.5, 0.5, 1, None),
        (date(2026, 3, 4), 0.6, 0.6, 0.2, 0.2, 2, 0.5),
    ]


def test_series_leaders(report):
    rows = [
        ("p", "b", 2),
        ("o", "b", 2),
        ("q", "B", 4),
        ("r", "c", 1),
        ("s", "d", 1),
        ("t", "", 9),
    ]
    events = table("slug series_slug volume_num", *rows, ("u", "e", None), category="")
    columns = "rank series_slug events top_slug"
    assert report("series_leaders_per_category", columns, market_events=events) == [
        (1, "B", 1, "q"),
        (2, "b", 2, "o"),
        (3, "c", 1, "r"),
    ]


@pytest.mark.parametrize(
    ("name", "order"),
    [
        ("top_volume_events", "adcbe"),
        ("top_events_by_volume", "cbead"),
        ("top_events_detail", "bcead"),
    ],
)
def test_null_volume_sort_order(report, name, order):
    volumes = [None, Decimal("1.0050"), Decimal("1.0149"), None, -1]
    events = table("doc_id volume_num", *zip("abcde", volumes))
    assert report(name, "rank doc_id", market_events=events) == list(
        enumerate(order, 1)
    )


def raw(*docs: tuple[str, float, dict]) -> list[dict]:
    return table(
        "doc_id landed_at doc", *((i, at(s), json.dumps(doc)) for i, s, doc in docs)
    )


def test_event_change_history(report, as_if_large):
    states = [{"title": "a"}] * 5 + [
        {"title": "b", "closed": True},
        {"title": "a", "slug": None},
    ]
    docs = raw(
        *((str(n), min(n, 5), {"id": 7, **state}) for n, state in enumerate(states))
    )
    columns = "version valid_from valid_to documents changed_fields"
    assert report(
        "event_change_history", columns, raw_docs=docs + raw(("z", 0, {"id": ""}))
    ) == [
        (1, at(0), at(5), 5, []),
        (2, at(5), at(5), 1, ["closed", "title"]),
        (3, at(5), None, 1, ["closed", "title"]),
    ]


def test_load_current_events(report, as_if_large):
    docs = raw(
        ("a", 0, {"id": 10, "conditionId": "c"}),
        ("b", 0, {"id": "9", "conditionId": "c"}),
        ("c", 0, {"id": 9, "conditionId": "c"}),
        ("d", 1, {"id": 9, "title": None}),
        ("e", 0, {"id": ""}),
        ("f", 0, []),
    )
    assert report(
        "load_current_events", "source_id event_id outcome beaten_by", raw_docs=docs
    ) == [
        ("a", "10", "loaded", None),
        ("b", "9", "repeated_doc_id", "c"),
        ("c", "9", "repeated_condition_id", "a"),
        ("d", "9", "invalid", None),
        ("e", "", "invalid", None),
        ("f", None, "not_an_object", None),
    ]


IMAGE_EVENTS = table(
    "category image icon series_slug volume_num",
    ("b", "i", " ", "s", Decimal("1.0025")),
    ("b", "i", "c", "", Decimal("0.0075")),
    ("b", "", "c", None, None),
    ("", None, None, "s", None),
    ("B", "i", "c", "s", Decimal("-1.005")),
    (None, "i", "c", "s", Decimal(9)),
)


def test_category_completeness(report):
    count_columns = "rank category total_events with_images with_icons with_series"
    columns = f"{count_columns} completeness_pct avg_volume total_volume"
    assert report("category_completeness", columns, market_events=IMAGE_EVENTS) == [
        (1, "b", 3, 2, 3, 1, Decimal("33.33"), Decimal("0.51"), Decimal("1.01")),
        (2, "", 1, 0, 0, 1, 0, None, None),
        (3, "B", 1, 1, 1, 1, 100, Decimal("-1.01"), Decimal("-1.01")),
    ]


def test_quality_comparison_and_snapshot_freshness(report):
    snapshots = table(
        "collection_name taken_at document_count",
        ("raw", at(-3601), 99),
        ("raw", at(-3600), 8),
        ("raw", at(90), 5),
        (None, march(15), 1),
        ("old", march(14, 23), 1),
    )
    columns = (
        "data_source total_records unique_categories with_images with_icons quality_pct"
    )
    tables = {"market_events": IMAGE_EVENTS, "size_snapshots": snapshots}
    assert report("quality_comparison", columns, **tables) == [
        ("cleaned", 6, 3, 4, 5, Decimal("66.67")),
        ("raw", 8, None, None, None, None),
    ]
    columns = (
        "collection_name last_update minutes_since_last_update total_entries_today"
    )
    assert report("snapshot_freshness", columns, **tables) == [
        (None, march(15), 750.0, 1),
        ("raw", at(90), -1.5, 3),
    ]


RUNS = table(
    "status start_time end_time records_processed",
    ("success", at(-86_401), at(0), 100),
    ("success", at(-86_400), at(-86_399), 2),
    ("success", at(0), at(-0.5), None),
    ("failed", at(1800), None, None),
    ("running", at(-601), None, 0),
    ("running", at(-600), None, 0),
    run_type="load",
)
ERRORS = table(
    "source_stage logged_at", ("load", at(0)), ("load", at(0)), ("Load", at(0))
)


def test_recent_run_summary_and_daily_stage_health(report):
    columns = "status run_count total_records avg_duration_ms"
    assert report("recent_run_summary", columns, stage_runs=RUNS) == [
        ("failed", 1, 0, None),
        ("running", 2, 0, None),
        ("success", 2, 2, 250.0),
    ]
    columns = "log_date stage runs succeeded failed stuck success_pct errors"
    assert report("daily_stage_health", columns, stage_runs=RUNS, error_log=ERRORS) == [
        (date(2026, 3, 14), "load", 2, 2, 0, 0, 100, 0),
        (date(2026, 3, 15), "Load", 0, 0, 0, 0, None, 1),
        (date(2026, 3, 15), "load", 4, 1, 1, 1, 50, 2),
    ]


def test_batch_write_throughput(report):
    timings = [(10, 10), (10, 20), (0, 30), (80, 140), (7, 0), (None, 999)]
    batches = table(
        "row_count duration_ms", *timings, collection_name="raw", logged_at=NOW
    )
    batches.append({"logged_at": NOW})
    columns = (
        "collection_name batches total_rows timed_batches rows_per_second p50_ms p95_ms"
    )
    assert report("batch_write_throughput", columns, batch_log=batches) == [
        (None, 1, 0, 0, None, None, None),
        ("raw", 6, 107, 4, 500.0, 20, 140),
    ]


def test_operations_dashboard(report):
    counts = [(None, 5), (None, None), ("", None)]
    logs = {
        "stage_runs": RUNS,
        "error_log": ERRORS,
        "offset_log": table(
            "consumer_group messages_count", *counts, topic="t", logged_at=NOW
        ),
        "batch_log": table("logged_at row_count", (NOW, 3), (NOW, 3), (march(1), 9)),
    }
    assert report(
        "operations_dashboard_refresh", "panel label hour_start value", **logs
    ) == [
        ("consumed", "", march(15, 12), 0),
        ("errors", "Load", march(15, 12), 1),
        ("errors", "load", march(15, 12), 2),
        ("failed_runs", "load", march(15, 13), 1),
        ("published", "t", march(15, 12), 5),
        ("runs", "load", march(14, 12), 1),
        ("runs", "load", march(15, 12), 3),
        ("runs", "load", march(15, 13), 1),
        ("written", None, march(15, 12), 6),
    ]


def test_event_flow_audit(report):
    doc, array_doc = {"slug": "a"}, {"slug": [1, "x"]}
    sent = [
        message(1, doc, sent_at=at(-2)),
        message(1, doc, sent_at=at(-2)),
        message(65, doc),
    ]
    tables = {
        "feed_pages": [
            page(1, [doc, doc, array_doc, {"slug": ""}, "a"]),
            page(2, [doc], status=400),
        ],
        "topic_messages": [
            *sent,
            message(1, doc, partition=1),
            message(2, b'{"slug": "\xff"}'),
        ],
        "raw_docs": table(
            "doc landed_at", ('{"slug": 7}', at(5)), ('{"slug": "a"', at(-9))
        ),
        "market_events": table(
            "slug inserted_at", ("a", at(-2.5)), ("a", None), ("A", NOW)
        ),
    }
    columns = (
        "slug in_feed in_topic in_raw in_typed reached first_seen_at delay_seconds"
    )
    assert report("event_flow_audit", columns, **tables) == [
        ("7", 0, 0, 1, 0, "raw", at(5), None),
        ("A", 0, 0, 0, 1, "typed", None, None),
        ('[1,"x"]', 1, 0, 0, 0, "feed", NOW, None),
        ("a", 2, 3, 0, 2, "typed", at(-2), -0.5),
    ]
