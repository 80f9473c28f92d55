"""Measure table and collection sizes, and report on the size snapshot history."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, time, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    desc,
    greatest,
    lit,
    struct,
    to_json,
    try_divide,
    when,
)

from oddsmill.functions.times import (
    as_utc,
    elapsed,
    in_lookback_window,
    timestamp_ntz_literal,
)
from oddsmill.operators.ordered import asof_join
from oddsmill.operators.parsing import field, with_fields
from oddsmill.operators.ranking import top

# A snapshot of the raw collection older than this is considered stale.
SNAPSHOT_VALIDITY = timedelta(hours=1)


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows in each table. For Parquet, only the file footers are read."""
    counts = (
        df.agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, counts)


def build_size_snapshots(
    totals: Mapping[str, DataFrame], as_of: datetime, first_id: int
) -> DataFrame:
    """Build one snapshot per collection from ``rows`` and ``bytes``, with sizes as JSON metadata."""
    size_bytes = col("bytes")
    avg_doc_size = call_function("div", size_bytes, greatest("rows", lit(1)))
    metadata = to_json(
        struct(size_bytes.alias("size_bytes"), avg_doc_size.alias("avg_doc_size"))
    )
    snapshots = (
        df.select(
            lit(snapshot_id).alias("snapshot_id"),
            timestamp_ntz_literal(as_of).alias("taken_at"),
            lit(name).alias("collection_name"),
            col("rows").alias("document_count"),
            metadata.alias("metadata"),
        )
        for snapshot_id, (name, df) in enumerate(totals.items(), first_id)
    )
    return reduce(DataFrame.unionByName, snapshots)


def get_recent_peak(
    snapshots: DataFrame, as_of: datetime, collection: str = "raw"
) -> DataFrame:
    """Return one row with ``peak``: the collection's maximum count in the past hour, or NULL."""
    is_recent = in_lookback_window("taken_at", as_of, SNAPSHOT_VALIDITY)
    recent = snapshots.filter((col("collection_name") == collection) & is_recent)
    return recent.agg(F.max("document_count").alias("peak"))


def recent_raw_count(snapshots: DataFrame, as_of: datetime) -> DataFrame:
    """Return the maximum (not necessarily latest) raw document count in the past hour, or 0."""
    return get_recent_peak(snapshots, as_of).select(
        coalesce("peak", lit(0)).alias("raw_count")
    )


def summarize_snapshot_history(snapshots: DataFrame) -> DataFrame:
    """Return the snapshot count, time range and peak document count for each collection."""
    return snapshots.groupBy("collection_name").agg(
        count("*").alias("entries"),
        F.max("document_count").alias("max_documents"),
        F.min("taken_at").alias("first_entry"),
        F.max("taken_at").alias("last_entry"),
    )


def snapshot_freshness(snapshots: DataFrame, as_of: datetime) -> DataFrame:
    """Return the age of the latest snapshot for each collection measured since midnight UTC."""
    midnight = datetime.combine(as_utc(as_of).date(), time.min)
    last_update = F.max("taken_at")
    return (
        snapshots.filter(col("taken_at") >= timestamp_ntz_literal(midnight))
        .groupBy("collection_name")
        .agg(
            last_update.alias("last_update"),
            elapsed(last_update, timestamp_ntz_literal(as_of), "minute").alias(
                "minutes_since_last_update"
            ),
            count("*").alias("total_entries_today"),
        )
    )


def get_latest_snapshots(snapshots: DataFrame, n: int = 10) -> DataFrame:
    """Return the latest ``n`` snapshots, with ``size_bytes`` extracted from metadata as a string."""
    columns = ("snapshot_id", "taken_at", "collection_name", "document_count")
    latest = top(snapshots, n, desc("taken_at"), desc("snapshot_id"))
    parsed = with_fields(latest, col("metadata"), texts=["size_bytes"])
    return parsed.select("rank", *columns, field("size_bytes").alias("size_bytes"))


def compute_cleaned_to_raw_ratio(snapshots: DataFrame) -> DataFrame:
    """Compute each cleaned count as a percentage of the raw count as of that time, unless stale."""

    def get_counts(collection: str) -> DataFrame:
        has_count = (col("collection_name") == collection) & col(
            "document_count"
        ).isNotNull()
        return snapshots.filter(has_count).select(
            "snapshot_id", "taken_at", "document_count"
        )

    order_cols = ("taken_at", "snapshot_id")
    joined = asof_join(
        get_counts("cleaned"), get_counts("raw"), [], order_cols, order_cols
    )
    is_fresh = col("taken_at") - col("match.taken_at") <= lit(SNAPSHOT_VALIDITY)
    raw_snapshot = when(is_fresh, col("match"))
    return joined.select(
        "snapshot_id",
        "taken_at",
        col("document_count").alias("cleaned_count"),
        raw_snapshot["snapshot_id"].alias("raw_snapshot_id"),
        raw_snapshot["document_count"].alias("raw_count"),
        try_divide(col("document_count") * 100.0, raw_snapshot["document_count"]).alias(
            "kept_pct"
        ),
    )
