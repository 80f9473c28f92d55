from __future__ import annotations

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from oddsmill import cli, schemas
from oddsmill.queries import catalogue
from tests.helpers import write_stream_file, create_df, message, page, values

COMPLETE_FIELDS = {
    "image": "i",
    "icon": "i",
    "seriesSlug": "s",
    "resolutionSource": "r",
}


@pytest.fixture
def run(spark, capsys):
    def invoke_cli(*args) -> str:
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return invoke_cli


def test_list_shows_every_query_with_description(run):
    lines = run("list").splitlines()
    assert [line.split()[0] for line in lines] == list(catalogue())
    assert all(line.endswith(".") for line in lines)


def test_query_accepts_parameters_and_writes_output(run, data_root, tmp_path):
    data_dir = data_root / "sf0.001"
    run(
        "query",
        "top_categories_share",
        data_dir,
        "--set",
        "n=3",
        "--output",
        tmp_path / "top",
    )
    assert pq.read_table(tmp_path / "top")["rank"].to_pylist() == [1, 2, 3]
    assert "Active" not in run(
        "query", "status_distribution", data_dir, "--as-of", "9999-01-01"
    )
    with pytest.raises(SystemExit, match="parameters"):
        run("query", "category_list", data_dir, "--set", "n=3")
    with pytest.raises(SystemExit, match="no query"):
        run("query", "nothing", data_dir)


def test_jobs_and_reports_run_against_same_warehouse(spark, run, warehouse):
    warehouse_dir = warehouse.folder.path
    events = [
        {"category": "Chess", "volumeNum": 5, **COMPLETE_FIELDS},
        {"category": "Film"},
    ]
    warehouse.feed_pages.append(
        create_df(spark, schemas.FEED_PAGES, [page(1, events), page(2, "")])
    )

    assert "loaded=2" in run("refresh", warehouse_dir)
    assert "Film" in run("sql", "SELECT category FROM category_stats", warehouse_dir)
    assert "kept=1" in run("clean", warehouse_dir, "--strict")
    assert "updated=1" in run("load", warehouse_dir, "--merge")
    maintenance_commands = ("snapshot", "dashboards", "expire")
    for command in (
        *maintenance_commands,
        "stream-totals",
        "watch-runs",
        "watch-errors",
    ):
        run(command, warehouse_dir)
    assert "|2        |" in run("query", "recent_raw_count", warehouse_dir)
    assert "|postgres_load|success|2" in run("query", "run_summary", warehouse_dir)
    assert all(Path(line).is_dir() for line in run("tidy", warehouse_dir).splitlines())


def test_sync_flushes_partial_batch_and_console_prints_all_messages(run, warehouse):
    messages = [message(offset, {"title": f"t{offset}"}) for offset in range(60)]
    write_stream_file(warehouse.topic().location.path, schemas.MESSAGES, messages)
    output = run("sync", warehouse.folder.path, "--batch-size", 25, "--flush")
    assert "batches=3, landed=60" in output and "waiting=0, stored_rows=60" in output
    assert (
        len(run("stream-events", warehouse.folder.path, "--console").splitlines()) == 60
    )


def test_import_deduplicates_documents_by_id(run, warehouse, tmp_path):
    docs = [
        {"_id": {"$oid": "a1"}},
        {"_id": "b2"},
        {"_id": "b2"},
        {"_id": 3},
        {"title": "no id"},
    ]
    export_path = tmp_path / "export.jsonl"
    export_path.write_text("\n".join([*map(json.dumps, docs), "", "cut off {"]))
    assert run("import", export_path, warehouse.folder.path).strip() == "5"
    ids = values(warehouse.raw_docs, "doc_id")
    assert len(set(ids)) == 5
    assert {"a1", "b2", "3"} < set(ids)
