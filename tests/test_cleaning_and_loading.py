from __future__ import annotations

import json
from dataclasses import asdict
from datetime import timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from oddsmill import open_dataset, schemas
from oddsmill.operators import loading
from oddsmill.operators.cleaning import clean_documents
from oddsmill.operators.sync import sync_plan
from oddsmill.plans import loader
from oddsmill.plans.collections import (
    CleaningCounts,
    clean_collection,
    store_current_documents,
)
from oddsmill.plans.upsert import UnbalancedLoad
from tests.helpers import NOW, crash_on_commit, documents, create_df, values

COMPLETE_FIELDS = {"image": "i", "icon": None, "seriesSlug": 0, "resolutionSource": []}
LATER = NOW + timedelta(hours=1)


def test_key_removal_is_case_sensitive_and_top_level_only(spark):
    docs = documents(spark, a={"tags": [1], "Tags": 2, "b": {"tags": 1}, "z": None})
    cleaned = clean_documents(docs, strict=False).first()
    assert json.loads(cleaned.doc) == {"Tags": 2, "b": {"tags": 1}, "z": None}
    assert cleaned.removed_count == 1


@pytest.mark.parametrize("strict", [False, True])
def test_cleaning_is_idempotent(spark, awkward_dir, strict):
    first_pass = clean_documents(
        open_dataset(spark, str(awkward_dir)).read("raw_docs"), strict
    )
    second_pass = clean_documents(first_pass, strict)
    assert values(second_pass, "doc_id", "doc") == values(first_pass, "doc_id", "doc")
    assert set(values(second_pass, "removed_count")) == {None, 0}


def test_cleaning_quarantines_malformed_documents_and_logs_counts(spark, warehouse):
    warehouse.raw_docs.append(
        documents(spark, kept=COMPLETE_FIELDS, bare={}, broken="{")
    )
    counts = clean_collection(warehouse, strict=True)
    assert counts == CleaningCounts(
        source=3, kept=1, excluded=1, unreadable=1, stored=1
    )
    assert dict(values(warehouse.run_counts, "name", "value")) == asdict(counts)
    assert values(warehouse.unreadable_docs, "doc", "reason") == [
        ("{", "not_an_object")
    ]
    assert values(warehouse.batch_log, "collection_name", "row_count") == [
        ("cleaned", 1)
    ]
    assert values(warehouse.run_ends, "status", "records_processed") == [("success", 1)]


def test_append_cleans_only_new_documents_and_replace_can_empty_table(spark, warehouse):
    warehouse.raw_docs.append(documents(spark, a=COMPLETE_FIELDS, broken="{"))
    clean_collection(warehouse, strict=True)
    warehouse.raw_docs.append(documents(spark, b=COMPLETE_FIELDS))
    assert clean_collection(warehouse, strict=True, replace=False).stored == 2
    assert values(warehouse.unreadable_docs, "doc_id") == ["broken"]

    warehouse.raw_docs.replace(documents(spark))
    clean_collection(warehouse, strict=False)
    assert values(warehouse.cleaned_docs, "doc_id") == []


def test_rejected_documents_keep_first_failure_reason_and_original_payload(
    spark, warehouse
):
    docs = {
        "a_invalid": {"conditionId": "c", "title": None, "volume": "n/a"},
        "b_holder": {"conditionId": "c"},
        "c_repeat": {"conditionId": "", "condition_id": "c"},
        "d_long": {"slug": "é" * 256, "volume": True},
        "e_number": {"secondsDelay": 2**31},
        "f_plain": {"slug": "é" * 255, "endDate": "never"},
        "g_plain": {},
        "h_array": [],
    }
    counts = loader.full_load(documents(spark, **docs), warehouse, NOW)
    assert counts == loader.LoadCounts(8, 1, 3, 1, 3, rows_before=0, rows_after=3)
    assert values(warehouse.market_events, "doc_id") == [
        "b_holder",
        "f_plain",
        "g_plain",
    ]
    assert values(warehouse.rejected_docs, "doc_id", "reason", "kept_doc_id") == [
        ("a_invalid", "null_title", None),
        ("c_repeat", "repeated_condition_id", "b_holder"),
        ("d_long", "too_long", None),
        ("e_number", "bad_number", None),
        ("h_array", "not_an_object", None),
    ]
    for doc_id, doc in values(warehouse.rejected_docs, "doc_id", "doc"):
        assert json.loads(doc) == docs[doc_id]


def test_full_load_skips_empty_input_but_truncates_on_all_invalid_input(
    spark, warehouse
):
    loader.full_load(documents(spark, a={}), warehouse, NOW)
    assert loader.full_load(documents(spark), warehouse, NOW).rows_after == 1
    assert values(warehouse.market_events, "doc_id") == ["a"]
    assert loader.full_load(documents(spark, b="{"), warehouse, NOW).rows_after == 0


def test_load_with_row_count_mismatch_is_not_committed(spark, warehouse, monkeypatch):
    loader.full_load(documents(spark, old={}), warehouse, NOW)
    monkeypatch.setattr(
        loader, "stamp_rows", lambda *args: loading.stamp_rows(*args).limit(1)
    )
    with pytest.raises(UnbalancedLoad):
        loader.full_load(documents(spark, a={}, b={}), warehouse, NOW)
    assert values(warehouse.market_events, "doc_id") == ["old"]
    assert values(warehouse.run_ends, "status") == ["failed", "success"]
    assert values(warehouse.error_log, "error_type") == ["UnbalancedLoad"]


def test_merge_updates_only_mutable_columns_and_rejects_condition_id_conflicts(
    spark, warehouse
):
    old_doc = {"title": "old", "category": "old", "volume": 1}
    loader.full_load(
        documents(spark, known=old_doc, other={"conditionId": "c"}), warehouse, NOW
    )
    row_ids = dict(values(warehouse.market_events, "doc_id", "row_id"))
    docs = documents(
        spark,
        known={"title": "new", "category": "new", "conditionId": "d"},
        claims_taken={"conditionId": "c"},
        new={"conditionId": "d", "volume": 2},
    )
    result = loader.merge_load(docs, warehouse, LATER)
    assert (result.inserted, result.updated, result.rejected, result.stored) == (
        1,
        1,
        1,
        3,
    )
    columns = (
        "doc_id",
        "title",
        "category",
        "condition_id",
        "volume",
        "inserted_at",
        "updated_at",
    )
    assert values(warehouse.market_events, *columns) == [
        ("known", "new", "old", None, None, NOW, LATER),
        ("new", "", None, "d", Decimal(2), LATER, LATER),
        ("other", "", None, "c", None, NOW, NOW),
    ]
    assert values(warehouse.rejected_docs, "doc_id", "kept_doc_id") == [
        ("claims_taken", "other")
    ]
    merged_ids = dict(values(warehouse.market_events, "doc_id", "row_id"))
    assert merged_ids.pop("new") > max(row_ids.values())
    assert merged_ids == row_ids


def test_merge_is_idempotent(spark, awkward_dir):
    warehouse = open_dataset(spark, str(awkward_dir)).working_copy(
        "raw_docs", "market_events"
    )
    loader.merge_load(warehouse.raw_docs.read(), warehouse, NOW)
    first_pass = values(warehouse.market_events, *schemas.MARKET_EVENTS.names)
    assert loader.merge_load(warehouse.raw_docs.read(), warehouse, NOW).inserted == 0
    assert values(warehouse.market_events, *schemas.MARKET_EVENTS.names) == first_pass
    assert len({row[0] for row in first_pass}) == len(first_pass)
    for file in warehouse.market_events.read().inputFiles():
        assert (
            pq.read_schema(file.removeprefix("file://")).names
            == schemas.MARKET_EVENTS.names
        )


def test_failed_merge_leaves_table_unchanged(spark, warehouse):
    loader.full_load(documents(spark, a={"title": "old"}), warehouse, NOW)
    with crash_on_commit("market_events"):
        loader.merge_load(documents(spark, a={"title": "new"}), warehouse, NOW)
    assert values(warehouse.market_events, "title") == ["old"]


def test_prices_are_compared_as_parsed_json(spark):
    prices = {
        "spelled": "[ 1.0, 2e3 ]",
        "quoted": '"[1,2000]"',
        "texts": '["1","2000"]',
    }
    prices["cut"] = "[1"
    defaults = {"title": "", "description": ""}
    rows = [
        {"doc_id": key, "outcome_prices": text, **defaults}
        for key, text in prices.items()
    ]
    events = create_df(spark, schemas.MARKET_EVENTS, rows)
    docs = documents(
        spark, **dict.fromkeys(prices, {"outcomePrices": [1, 2000]}) | {"cut": {}}
    )
    assert values(sync_plan(docs, events), "doc_id", "changed_columns") == [
        ("cut", []),
        ("quoted", ["outcome_prices"]),
        ("spelled", []),
        ("texts", ["outcome_prices"]),
    ]


def test_store_current_documents_preserves_original_payload(spark, warehouse):
    warehouse.raw_docs.append(
        documents(spark, a='{"id": 7}', b='{"id": "7",  "tags": []}', c="{}")
    )
    current = store_current_documents(warehouse)
    assert values(current, "event_id", "versions", "doc") == [
        ("7", 2, '{"id": "7",  "tags": []}')
    ]
