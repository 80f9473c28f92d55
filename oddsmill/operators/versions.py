"""Build each event's change history (SCD Type 2) from its refetched documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, count, struct, when
from pyspark.sql.types import ArrayType

from oddsmill import schemas
from oddsmill.functions.metrics import presence_flag
from oddsmill.operators.ordered import (
    sort_into_blocks,
    with_previous_value,
    with_running_aggregate,
)
from oddsmill.operators.parsing import field, with_fields
from oddsmill.sources.scratch import stage

TRACKED_KEYS = ("slug", "title", "category", "closed")

EVENT_VERSIONS = schemas.schema(
    event_id=schemas.STRING,
    version=schemas.LONG,
    valid_from=schemas.TIMESTAMP_NTZ,
    valid_to=schemas.TIMESTAMP_NTZ,
    **dict.fromkeys(TRACKED_KEYS, schemas.STRING),
    documents=schemas.LONG,
    changed_fields=ArrayType(schemas.STRING),
)


def event_versions(docs: DataFrame) -> DataFrame:
    """Collapse an event's consecutive documents with equal tracked values into one version row.

    Documents are compared in landing order. A version is valid until the next one begins, and
    reverting to earlier values starts a new version. Rows are processed in blocks, so even an
    event with a billion refetches does not produce an oversized task.
    """
    parsed = with_fields(docs, col("doc"), texts=["id", *TRACKED_KEYS])
    state = struct(*(field(key).alias(key) for key in TRACKED_KEYS))
    event_id = field("id").alias("event_id")
    event_states = parsed.select(event_id, "landed_at", "doc_id", state.alias("now"))
    # Stage first, or sampling for the sort would parse every document a second time.
    staged = stage(event_states.filter(presence_flag("event_id")))
    ordered = sort_into_blocks(staged, "event_id", "landed_at", "doc_id")
    is_new_version = ~col("now").eqNullSafe(col("previous"))
    lagged = stage(with_previous_value(ordered, ["event_id"], col("now")))
    numbered = with_running_aggregate(
        lagged, ["event_id"], ["place"], is_new_version.cast("long")
    )
    versions = stage(
        numbered.groupBy("event_id", col("running").alias("version")).agg(
            F.min("landed_at").alias("valid_from"),
            count("*").alias("documents"),
            F.max(when(is_new_version, struct("now", "previous"))).alias("change"),
        )
    )
    next_versions = versions.select(
        "event_id",
        (col("version") - 1).alias("version"),
        col("valid_from").alias("valid_to"),
    )
    current = col("change.now")
    previous = col("change.previous")
    changed_fields = (
        when(previous.isNotNull() & ~current[key].eqNullSafe(previous[key]), key)
        for key in sorted(TRACKED_KEYS)
    )
    return (
        versions.join(next_versions, ["event_id", "version"], "left")
        .withColumns({key: current[key] for key in TRACKED_KEYS})
        .withColumn("changed_fields", array_compact(array(*changed_fields)))
        .select(*EVENT_VERSIONS.names)
    )
