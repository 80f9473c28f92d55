"""Jobs that send events from fetched pages to the topic or the raw collection."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from oddsmill.functions.times import utc_now
from oddsmill.operators.pages import (
    as_documents,
    as_messages,
    classify_pages,
    page_elements,
    page_errors,
    page_events,
)
from oddsmill.plans.collections import store_documents
from oddsmill.sources.scratch import scratch_scope, stage
from oddsmill.sources.table import Table
from oddsmill.sources.topic import Topic
from oddsmill.sources.warehouse import Warehouse

FAN_OUT_MODES = ("topic", "collection", "both")


def publish_pages(pages: DataFrame, topic: Topic, warehouse: Warehouse) -> int:
    """Publish the elements of pages not yet in ``page_log`` and return the message count.

    Delivery is at-least-once: pages are logged only after their messages and errors are written.
    If a run fails in between, the retry resends them; the consumer deduplicates by page and index.
    """
    cycle = warehouse.page_log.version + 1
    with warehouse.log.run("producer", topic=topic.name) as run, scratch_scope(
        warehouse.spark
    ):
        classified_df = stage(
            classify_pages(_filter_unlogged_pages(pages, warehouse.page_log))
        )
        message_count = classified_df.agg(F.sum("published")).first()[0] or 0
        if message_count:
            topic.publish(as_messages(page_elements(classified_df)))
            warehouse.log.sent(topic.name, message_count)
        _log_new_errors(
            page_errors(classified_df, utc_now()), warehouse, key=f"publish-{cycle}"
        )
        warehouse.page_log.append(classified_df.withColumn("cycle", lit(cycle)))
        run.records = message_count
    return message_count


def _log_new_errors(errors: DataFrame, warehouse: Warehouse, key: str) -> None:
    """Log a cycle's errors. A retry may include new pages, and appends only their errors."""
    if warehouse.error_log.find(key):
        join_keys = ["source_stage", "context_json"]
        errors = errors.join(warehouse.error_log.read(), join_keys, "left_anti")
        key = ""
    warehouse.log.errors(errors, key)


def _filter_unlogged_pages(pages: DataFrame, page_log: Table) -> DataFrame:
    """Return the pages not in the log. Ids are compared first to avoid reading old bodies."""
    if not page_log.exists():
        return pages
    logged_ids_df = page_log.read().select("page_id")
    min_new_id = (
        pages.join(logged_ids_df, "page_id", "left_anti")
        .agg(F.min("page_id"))
        .first()[0]
    )
    is_candidate = col("page_id") >= lit(min_new_id)
    return pages.filter(is_candidate).join(
        logged_ids_df.filter(is_candidate), "page_id", "left_anti"
    )


def fan_out(
    pages: DataFrame,
    topic: Topic,
    warehouse: Warehouse,
    mode: Literal["topic", "collection", "both"] = "both",
    replace: bool = False,
) -> int:
    """Send the events of one fetch to the topic, ``raw_docs`` or both, and return their count.

    With ``replace``, the collection is overwritten. If there are no events, neither sink changes.
    """
    if mode not in FAN_OUT_MODES:
        raise ValueError(f"mode must be one of {FAN_OUT_MODES}, not {mode!r}")
    with warehouse.log.run("producer", mode=mode) as run, scratch_scope(
        warehouse.spark
    ):
        events_df = stage(page_events(classify_pages(pages)))
        run.records = events_df.count()
        if run.records and mode != "collection":
            topic.publish(as_messages(events_df))
            warehouse.log.sent(topic.name, run.records)
        if run.records and mode != "topic":
            part = store_documents(
                as_documents(events_df, utc_now()), warehouse.raw_docs, replace
            )
            warehouse.log.batch("raw", part)
    return run.records
