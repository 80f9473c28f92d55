"""Queries that clean and profile the raw document collection."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, json_object_keys, sort_array

from oddsmill.operators import cleaning, identity, loading
from oddsmill.operators.parsing import field
from oddsmill.plans.collections import (
    clean_collection,
    store_change_history,
    store_current_documents,
)
from oddsmill.queries import common as sql
from oddsmill.reports import quality
from oddsmill.sources.dataset import open_dataset


def _read_raw_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_dataset(spark, data_dir).read_for_parsing("raw_docs")


def _run_cleaning(spark: SparkSession, data_dir: str, strict: bool) -> DataFrame:
    warehouse = open_dataset(spark, data_dir).working_copy("raw_docs")
    clean_collection(warehouse, strict)
    kept_keys = sort_array(array_distinct(json_object_keys("doc"))).alias("kept_keys")
    return warehouse.cleaned_docs.read().select(
        "doc_id", "doc", kept_keys, "removed_count"
    )


def clean_documents_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop unwanted keys from every parseable document, and return the cleaned collection."""
    return _run_cleaning(spark, data_dir, strict=False)


CLEAN_DOCUMENTS_ALL_SQL = f"""
SELECT doc_id, json_merge_patch(j, '{json.dumps(dict.fromkeys(cleaning.DROPPED_KEYS))}') AS doc,
       {sql.KEPT_KEYS} AS kept_keys, (len(json_keys(j)) - len(kept_keys))::INT AS removed_count
FROM {sql.DOCUMENTS} WHERE j IS NOT NULL
"""


def clean_documents_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean only the documents that have an image, an icon, a series and a resolution source."""
    return _run_cleaning(spark, data_dir, strict=True)


CLEAN_DOCUMENTS_STRICT_SQL = (
    f"{CLEAN_DOCUMENTS_ALL_SQL} AND {sql.PASSES_STRICT_CLEANING}"
)


def event_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each event's slug, title, category and closed status."""
    return store_change_history(open_dataset(spark, data_dir).working_copy("raw_docs"))


EVENT_CHANGE_HISTORY_SQL = f"""
WITH sightings AS (
    SELECT {sql.text("id")} AS event_id, landed_at, doc_id,
           [{sql.text("category")}, {sql.text("closed")}, {sql.text("slug")}, {sql.text("title")}]
               AS now
    FROM {sql.DOCUMENTS} WHERE event_id <> ''
), compared AS (
    SELECT *, lag(now) OVER (PARTITION BY event_id ORDER BY landed_at, doc_id) AS previous
    FROM sightings
), numbered AS (
    SELECT *, count(*) FILTER (now IS DISTINCT FROM previous)
        OVER (PARTITION BY event_id ORDER BY landed_at, doc_id) AS version
    FROM compared
), versions AS (
    SELECT *, count(*) OVER (PARTITION BY event_id, version) AS documents
    FROM numbered QUALIFY now IS DISTINCT FROM previous
)
SELECT event_id, version, landed_at AS valid_from,
       lead(landed_at) OVER (PARTITION BY event_id ORDER BY version) AS valid_to,
       now[3] AS slug, now[4] AS title, now[1] AS category, now[2] AS closed, documents,
       [['category', 'closed', 'slug', 'title'][i] FOR i IN [1, 2, 3, 4]
        IF version > 1 AND now[i] IS DISTINCT FROM previous[i]] AS changed_fields
FROM versions
"""


def cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents kept and excluded by strict cleaning, and failures per required key."""
    return cleaning.cleaning_summary(_read_raw_docs(spark, data_dir))


CLEANING_SUMMARY_SQL = f"""
SELECT count(*) AS source_docs, count(*) - count(j) AS unreadable,
       count(j) FILTER ({sql.PASSES_STRICT_CLEANING}) AS kept,
       count(j) - kept AS excluded,
       count(j) FILTER ({sql.is_missing_or_empty("image")}) AS lacks_image,
       count(j) FILTER ({sql.is_missing_or_empty("icon")}) AS lacks_icon,
       count(j) FILTER ({sql.is_missing_or_empty("seriesSlug")}) AS lacks_series,
       count(j) FILTER ({sql.is_missing_or_empty("resolutionSource")}) AS lacks_source
FROM {sql.DOCUMENTS}
"""


def document_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the frequency and JSON types of the documents' top-level fields."""
    return quality.profile_fields(_read_raw_docs(spark, data_dir))


DOCUMENT_FIELD_PROFILE_SQL = f"""
WITH objects AS (SELECT j FROM {sql.DOCUMENTS} WHERE j IS NOT NULL),
entries AS (
    SELECT field_name, value::VARCHAR AS value,
           CASE WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                WHEN json_type(value) = 'VARCHAR' THEN 'string'
                ELSE lower(json_type(value)) END AS type
    FROM (SELECT unnest(json_keys(j)) AS field_name, unnest(j -> '$.*') AS value FROM objects)
)
SELECT field_name, count(*) AS documents, {sql.count_where("type = 'null'")} AS null_values,
       count(*) FILTER (value = '""') AS empty_strings,
       list_sort(list(DISTINCT type)) AS json_types,
       {sql.percent("count(*)", "SELECT count(*) FROM objects")} AS present_pct
FROM entries GROUP BY field_name
"""


def normalize_event_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each document's three date fields as timestamps, and count its unparseable values."""
    return loading.normalize_timestamps(_read_raw_docs(spark, data_dir))


NORMALIZE_EVENT_DATES_SQL = f"""
SELECT doc_id, start_date, end_date, game_start_datetime,
       (start_date IS NULL AND {sql.truthy("startDate")})::INT
       + (end_date IS NULL AND {sql.truthy("endDate")})::INT
       + (game_start_datetime IS NULL AND {sql.truthy("gameStartDatetime")})::INT AS lost_values
FROM {sql.validated_documents(sql.DOCUMENTS)} WHERE j IS NOT NULL
"""


def raw_vs_cleaned_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare quality metrics across raw, strictly cleaned and typed data."""
    dataset = open_dataset(spark, data_dir)
    return quality.compute_quality_by_stage(
        dataset.read_for_parsing("raw_docs"), dataset.read("market_events")
    )


RAW_VS_CLEANED_QUALITY_SQL = f"""
WITH objects AS (SELECT * FROM {sql.validated_documents(sql.DOCUMENTS)} WHERE j IS NOT NULL)
{sql.quality_figures("raw", "objects")}
UNION ALL {sql.quality_figures("cleaned", "objects")} WHERE {sql.PASSES_STRICT_CLEANING}
UNION ALL {sql.quality_figures("typed", "market_events")}
"""


def latest_event_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the latest document for each event, and return it with its version count."""
    latest_docs = store_current_documents(
        open_dataset(spark, data_dir).working_copy("raw_docs")
    )
    return loading.flatten_events(
        latest_docs, "category", "volume_num", texts=["title"]
    ).select(
        "event_id",
        "versions",
        "first_landed_at",
        "doc_id",
        "landed_at",
        field("title").alias("title"),
        "category",
        "volume_num",
    )


LATEST_EVENT_VERSIONS_SQL = f"""
SELECT {sql.text("id")} AS event_id, count(*) OVER event AS versions,
       min(landed_at) OVER event AS first_landed_at, doc_id, landed_at,
       {sql.text("title")} AS title, {sql.text("category")} AS category,
       {sql.numeric(sql.text("volumeNum"), "DECIMAL(20, 4)")} AS volume_num
FROM {sql.DOCUMENTS} WHERE {sql.text("id")} <> ''
WINDOW event AS (PARTITION BY {sql.text("id")})
QUALIFY row_number() OVER (event ORDER BY landed_at DESC, doc_id DESC) = 1
"""


def event_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that refer to the same event across refetches, slug changes and new ids."""
    return identity.identity_groups(_read_raw_docs(spark, data_dir))


EVENT_IDENTITY_GROUPS_SQL = f"""
WITH RECURSIVE objects AS (
    SELECT doc_id, nullif({sql.text("id")}, '') AS id, nullif({sql.text("slug")}, '') AS slug,
           nullif({sql.CONDITION_ID}, '') AS condition_id
    FROM {sql.DOCUMENTS} WHERE j IS NOT NULL
), names AS (
    SELECT doc_id, unnest(['d' || doc_id, 'i' || id, 's' || slug, 'c' || condition_id]) AS name
    FROM objects
), stars AS (
    SELECT doc_id, min(doc_id) OVER (PARTITION BY name) AS hub FROM names WHERE name IS NOT NULL
), links AS (
    SELECT doc_id AS a, hub AS b FROM stars UNION SELECT hub, doc_id FROM stars
), reached AS (
    SELECT a AS doc_id, a AS origin FROM links GROUP BY a HAVING a = min(b)
    UNION
    SELECT b, origin FROM reached JOIN links ON a = doc_id
)
SELECT doc_id, group_id, count(*) OVER members AS group_size,
       count(DISTINCT id) OVER members AS group_events
FROM (SELECT doc_id, min(origin) AS group_id FROM reached GROUP BY doc_id)
JOIN objects USING (doc_id)
WINDOW members AS (PARTITION BY group_id)
"""
