"""End-to-end pipelines for a scheduler to call.

Every stage is idempotent and reads the stored output of the previous stage. To retry after a
failure, call the same function again.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, get_json_object, lit

from oddsmill.plans.collections import clean_collection, clean_delivery
from oddsmill.plans.loader import LoadCounts, MergeResult, full_load, merge_load
from oddsmill.plans.maintenance import collect_snapshots
from oddsmill.plans.producer import publish_pages
from oddsmill.sources.changes import get_files_since
from oddsmill.sources.topic import Topic
from oddsmill.sources.warehouse import Warehouse
from oddsmill.streaming.batching import landed_batches, get_pending_messages
from oddsmill.streaming.consumer import land_topic


@dataclass(frozen=True)
class CycleCounts:
    """Metrics for one ``sync_cycle``. Fields from ``waiting`` onward describe its end state."""

    batches: int
    landed: int
    unreadable: int
    loaded: int
    rejected: int
    waiting: int
    stored_rows: int
    raw_bytes: int


def ingest_cycle(pages: DataFrame, topic: Topic, warehouse: Warehouse) -> int:
    """Run the five-minute job: publish new pages, land new messages and return the landed count."""
    publish_pages(pages, topic, warehouse)
    return land_topic(topic, warehouse)


def refresh_from_feed(
    pages: DataFrame, topic: Topic, warehouse: Warehouse, as_of: datetime
) -> LoadCounts:
    """Run the hourly job: ingest, clean every document and reload the typed table."""
    ingest_cycle(pages, topic, warehouse)
    clean_collection(warehouse, strict=False)
    return full_load(warehouse.cleaned_docs.read(), warehouse, as_of)


def refresh_incrementally(
    warehouse: Warehouse, as_of: datetime, landed_before: datetime | None = None
) -> MergeResult:
    """Clean and merge the raw documents added since the last call, including late arrivals.

    Documents that landed at or after ``landed_before`` are deferred to a later call. A consumer
    may run concurrently. After a failure, the next call resumes the same batch.
    """
    with warehouse.unrefreshed_docs.take(landed_before) as batch:
        cleaned = clean_delivery(batch.docs, warehouse, batch.key)
        return merge_load(cleaned.read(), warehouse, as_of, batch.key)


def sync_cycle(
    topic: Topic, warehouse: Warehouse, as_of: datetime, flush: bool = False
) -> CycleCounts:
    """Run one incremental cycle of the long-running deployment: land, clean, load and measure.

    Only full batches are landed, timestamped by send time. Each partition's remaining messages
    wait for the next cycle, unless ``flush`` is set for the final cycle.
    """
    if not topic.messages_per_batch:
        raise ValueError("a standing consumer needs a topic with messages_per_batch")
    log = landed_batches(warehouse)
    start_version = log.version
    land_topic(topic, warehouse, flush=flush, dated_by_sender=True)
    batches_df = get_files_since(log.snapshot(), start_version).read()
    batch_count, landed_count, unreadable_count = batches_df.agg(
        count("*"), F.sum("landed"), F.sum("quarantined")
    ).first()
    # Resume any load interrupted by a failed cycle before processing the new documents.
    refresh_count = 1 + warehouse.unrefreshed_docs.is_interrupted()
    merges = [refresh_incrementally(warehouse, as_of) for _ in range(refresh_count)]
    raw_size_df = collect_snapshots(warehouse, as_of).filter(
        col("collection_name") == "raw"
    )
    return CycleCounts(
        batches=batch_count,
        landed=landed_count or 0,
        unreadable=unreadable_count or 0,
        loaded=sum(merge.inserted + merge.updated for merge in merges),
        rejected=sum(merge.rejected for merge in merges),
        waiting=get_pending_messages(warehouse).count(),
        stored_rows=merges[-1].stored,
        raw_bytes=int(
            raw_size_df.select(get_json_object("metadata", "$.size_bytes")).first()[0]
        ),
    )


def rebuild_from_topic(
    topic: Topic, warehouse: Warehouse, as_of: datetime
) -> LoadCounts:
    """Run a manual rebuild: land the topic, clean in strict mode and reload the typed table."""
    land_topic(topic, warehouse)
    clean_collection(warehouse, strict=True)
    return full_load(warehouse.cleaned_docs.read(), warehouse, as_of)


def reconcile_pages(warehouse: Warehouse) -> DataFrame:
    """Return each logged page's cycle, outcome, and published, landed and quarantined counts."""
    landed_df = warehouse.raw_docs.read().select("page_id", lit(True).alias("readable"))
    quarantined_df = warehouse.bad_messages.read().select(
        "page_id", lit(False).alias("readable")
    )
    counts_df = (
        landed_df.unionByName(quarantined_df)
        .groupBy("page_id")
        .agg(
            count_if("readable").alias("landed"),
            count_if(~col("readable")).alias("quarantined"),
        )
    )
    pages_df = warehouse.page_log.read().select(
        "page_id", "cycle", "outcome", "published"
    )
    return pages_df.join(counts_df, "page_id", "left").fillna(
        0, ["landed", "quarantined"]
    )
