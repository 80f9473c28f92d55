"""Entity resolution: group documents by event and select each event's latest version."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    nullif,
)

from oddsmill import schemas
from oddsmill.functions.metrics import presence_flag
from oddsmill.operators.components import with_connected_components
from oddsmill.operators.loading import flatten_events
from oddsmill.operators.parsing import field, is_object, with_fields
from oddsmill.operators.ranking import latest_per_key
from oddsmill.operators.skew import Lookup
from oddsmill.sources.scratch import stage

CURRENT_DOCS = schemas.schema(
    *schemas.RAW_DOCS,
    event_id=schemas.STRING,
    versions=schemas.LONG,
    first_landed_at=schemas.TIMESTAMP_NTZ,
)


def with_event_id(df: DataFrame, json_col: Column) -> DataFrame:
    """Add ``event_id``, the feed's top-level ``id`` as a string, or NULL for unparseable JSON."""
    return with_fields(df, json_col, texts=["id"]).withColumn("event_id", field("id"))


def latest_versions(docs_df: DataFrame) -> DataFrame:
    """Return the latest full document for each event, with the event's version count."""
    return latest_per_key(
        with_event_id(docs_df, col("doc")).filter(presence_flag("event_id")),
        ["event_id"],
        ["landed_at", "doc_id"],
        schemas.RAW_DOCS.names,
        count("*").alias("versions"),
        F.min("landed_at").alias("first_landed_at"),
    )


def identity_groups(docs_df: DataFrame) -> DataFrame:
    """Group parseable documents that are transitively linked by id, slug or condition id.

    The graph is built on identifiers instead of documents, so an event contributes only two or
    three nodes regardless of how often it was fetched.
    """
    identifiers_df = stage(_extract_identifiers(docs_df))
    edges_df = identifiers_df.select("node", explode("identifiers").alias("other"))
    nodes_df = identifiers_df.groupBy("node").agg(
        F.min("doc_id").alias("first"), count("*").alias("docs")
    )
    labelled_df = stage(with_connected_components(nodes_df, edges_df))
    groups_df = labelled_df.groupBy("component").agg(
        F.min("first").alias("group_id"),
        F.sum("docs").alias("group_size"),
        count_if(col("node").startswith("id:")).alias("group_events"),
    )
    group_columns = ("group_id", "group_size", "group_events")
    node_groups_df = Lookup(groups_df, "component").attach(
        labelled_df, spread_by="node"
    )
    doc_groups_df = Lookup(
        node_groups_df.select("node", *group_columns), "node"
    ).attach(identifiers_df, spread_by="doc_id")
    return doc_groups_df.select("doc_id", *group_columns)


def _extract_identifiers(docs_df: DataFrame) -> DataFrame:
    """Extract each document's identifiers, prefixed by type. The first non-null is its ``node``."""
    ids_by_type = {
        "id": field("id"),
        "slug": col("slug"),
        "condition": col("condition_id"),
    }
    prefixed_ids = [
        concat(lit(f"{k}:"), nullif(value, lit(""))) for k, value in ids_by_type.items()
    ]
    flattened_df = flatten_events(docs_df, "slug", "condition_id", texts=["id"]).filter(
        is_object()
    )
    return flattened_df.select(
        "doc_id",
        coalesce(*prefixed_ids, concat(lit("doc:"), col("doc_id"))).alias("node"),
        array(*prefixed_ids[1:]).alias("identifiers"),
    )
