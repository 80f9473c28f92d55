"""Check the physical plan properties that determine report performance on large tables."""

from __future__ import annotations

import re

import pytest

from oddsmill import open_dataset
from oddsmill.operators.cleaning import clean_documents
from oddsmill.operators.loading import validate_documents
from oddsmill.queries import catalogue
from tests.helpers import settings

QUERIES = catalogue()
REPORTS = [
    name
    for name, query in QUERIES.items()
    if query.area in ("events", "categories", "history")
]


@pytest.fixture
def plan(spark, data_root, capsys):
    def explain(query) -> str:
        data_dir = str(data_root / "sf0.001")
        df = QUERIES[query].run(spark, data_dir) if isinstance(query, str) else query
        with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


def get_scanned_columns(plan_text: str) -> set[str]:
    return set(
        re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: (.*)", plan_text)))
    )


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_python_udfs_cross_joins_and_description_scans(plan, name):
    plan_text = plan(name)
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan_text)
    assert "description" not in get_scanned_columns(plan_text)


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("top_categories_share", {"category"}),
        ("category_volume_leaders", {"category", "volume_num"}),
        ("category_quality_alerts", {"category", "image", "icon"}),
        ("status_distribution", {"end_date"}),
        ("topic_offset_audit", {"topic", "partition_id", "msg_offset", "sent_at"}),
        ("table_counts", set()),
    ],
)
def test_scans_prune_unused_columns(plan, name, columns):
    assert get_scanned_columns(plan(name)) == columns


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("active_events", "GreaterThan(end_date"),
        ("daily_insert_timeline", "GreaterThanOrEqual(inserted_at"),
        ("recent_run_summary", "GreaterThanOrEqual(start_time"),
        ("recent_raw_count", "EqualTo(collection_name,raw)"),
        ("category_completeness", "IsNotNull(category)"),
    ],
)
def test_filters_are_pushed_down(plan, name, pushed):
    assert pushed in re.search(r"PushedFilters: \[(.*?)\]", plan(name)).group(1)


@pytest.mark.parametrize(
    "name",
    ["top_volume_events", "top_events_detail", "event_preview", "latest_log_entries"],
)
def test_top_n_queries_avoid_shuffle(plan, name):
    plan_text = plan(name)
    assert "TakeOrderedAndProject" in plan_text
    assert "Exchange" not in plan_text


def test_series_leaders_apply_window_group_limit_before_shuffle(plan):
    assert re.search(
        r"WindowGroupLimit .*, 3, Partial", plan("series_leaders_per_category")
    )


def test_documents_are_parsed_once_and_not_shuffled(spark, data_root, plan):
    docs = open_dataset(spark, str(data_root / "sf0.001")).read("raw_docs")
    for df in (clean_documents(docs, strict=True), validate_documents(docs)):
        plan_text = plan(df.where("reason IS NULL"))
        assert plan_text.count("from_json(") == 1
        assert "Exchange" not in plan_text
