"""Schemas for all stored tables. Timestamps are in UTC and stored without a time zone."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIMESTAMP_NTZ = TimestampNTZType()


def schema(*base_fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from ``base_fields`` followed by the given nullable columns."""
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


FEED_PAGES = schema(
    page_id=LONG,
    fetched_at=TIMESTAMP_NTZ,
    page_limit=INT,
    page_offset=INT,
    http_status=INT,
    body=STRING,
)
SCANNED_PAGES = schema(*FEED_PAGES, scan_id=LONG, attempt=INT)

# Recorded feed responses for the requests of earlier scans.
FEED_RESPONSES = schema(
    answer_id=LONG, scan_id=LONG, page_offset=LONG, http_status=INT, body=STRING
)

# A message's position in its topic, and the feed page and item it came from.
POSITION_COLUMNS = ("topic", "partition_id", "msg_offset")
LINEAGE_COLUMNS = ("page_id", "item_index")

TOPIC_MESSAGES = schema(
    topic=STRING,
    partition_id=LONG,
    msg_offset=LONG,
    sent_at=TIMESTAMP_NTZ,
    payload=BINARY,
)
MESSAGES = schema(*TOPIC_MESSAGES, page_id=LONG, item_index=INT)

RAW_DOCS = schema(doc_id=STRING, landed_at=TIMESTAMP_NTZ, doc=STRING)

# Stored documents include their source message's metadata, which is null for imported documents.
DOCUMENTS = schema(*RAW_DOCS, *(field for field in MESSAGES if field.name != "payload"))
CLEANED_DOCS = schema(*DOCUMENTS, removed_count=INT)

MARKET_EVENTS = schema(
    row_id=LONG,
    doc_id=STRING,
    condition_id=STRING,
    question_id=STRING,
    slug=STRING,
    title=STRING,
    description=STRING,
    question=STRING,
    category=STRING,
    series_slug=STRING,
    resolution_source=STRING,
    image=STRING,
    icon=STRING,
    resolution_title=STRING,
    question_type=STRING,
    outcomes=STRING,
    outcome_prices=STRING,
    volume=DecimalType(20, 2),
    volume_num=DecimalType(20, 4),
    start_date=TIMESTAMP_NTZ,
    end_date=TIMESTAMP_NTZ,
    game_start_datetime=TIMESTAMP_NTZ,
    seconds_delay=INT,
    seconds_since_start=LONG,
    inserted_at=TIMESTAMP_NTZ,
    updated_at=TIMESTAMP_NTZ,
)

# Maximum length, in characters, of the typed table's string columns.
MAX_STRING_LENGTHS = {
    "doc_id": 50,
    "condition_id": 100,
    "question_id": 100,
    "slug": 255,
    "category": 100,
    "series_slug": 255,
    "resolution_source": 255,
    "question_type": 50,
}

TYPED_STREAM = schema(
    id=STRING,
    title=STRING,
    category=STRING,
    active=STRING,
    closed=STRING,
    volume=DOUBLE,
    liquidity=DOUBLE,
)

PAGE_LOG = schema(*FEED_PAGES, cycle=INT, outcome=STRING, published=LONG)

# Quarantined records are stored in full: as text in doc, or as message bytes in payload.
QUARANTINE = schema(*DOCUMENTS, payload=BINARY, reason=STRING, kept_doc_id=STRING)

STAGE_RUNS = schema(
    run_id=LONG,
    run_type=STRING,
    start_time=TIMESTAMP_NTZ,
    end_time=TIMESTAMP_NTZ,
    status=STRING,
    records_processed=LONG,
    error_message=STRING,
    metadata=STRING,
)
RUN_ENDS = schema(
    end_id=LONG,
    run_id=LONG,
    end_time=TIMESTAMP_NTZ,
    status=STRING,
    records_processed=LONG,
    error_message=STRING,
)
RUN_COUNTS = schema(run_id=LONG, name=STRING, value=LONG)
OFFSET_LOG = schema(
    metric_id=LONG,
    logged_at=TIMESTAMP_NTZ,
    topic=STRING,
    partition_id=LONG,
    msg_offset=LONG,
    messages_count=LONG,
    reported_lag=LONG,
    consumer_group=STRING,
)
BATCH_LOG = schema(
    batch_id=LONG,
    logged_at=TIMESTAMP_NTZ,
    collection_name=STRING,
    row_count=LONG,
    duration_ms=LONG,
)
TRIGGER_LOG = schema(
    started_at=TIMESTAMP_NTZ,
    consumer_group=STRING,
    trigger_number=LONG,
    trigger_ms=LONG,
    handling_ms=LONG,
    first_sent_at=TIMESTAMP_NTZ,
    last_sent_at=TIMESTAMP_NTZ,
    largest_payload=INT,
)
ERROR_LOG = schema(
    error_id=LONG,
    logged_at=TIMESTAMP_NTZ,
    source_stage=STRING,
    error_type=STRING,
    error_message=STRING,
    stack_trace=STRING,
    context_json=STRING,
)
SIZE_SNAPSHOTS = schema(
    snapshot_id=LONG,
    taken_at=TIMESTAMP_NTZ,
    collection_name=STRING,
    document_count=LONG,
    insert_count=INT,
    insert_duration_ms=INT,
    metadata=STRING,
)

# Date-partitioned tables and the timestamp column that determines the partition.
DATE_PARTITION_COLUMNS = {
    "market_events": "inserted_at",
    "stage_runs": "start_time",
    "run_ends": "end_time",
    "offset_log": "logged_at",
    "batch_log": "logged_at",
    "error_log": "logged_at",
    "size_snapshots": "taken_at",
}

# Schemas of an exported dataset's tables, keyed by Parquet file or folder name.
DATASET_TABLES = {
    "feed_pages": FEED_PAGES,
    "topic_messages": TOPIC_MESSAGES,
    "raw_docs": RAW_DOCS,
    "market_events": MARKET_EVENTS,
    "stage_runs": STAGE_RUNS,
    "run_ends": RUN_ENDS,
    "offset_log": OFFSET_LOG,
    "batch_log": BATCH_LOG,
    "error_log": ERROR_LOG,
    "size_snapshots": SIZE_SNAPSHOTS,
}

# An export may also include recorded feed responses.
EXPORT_TABLES = {**DATASET_TABLES, "feed_answers": FEED_RESPONSES}
