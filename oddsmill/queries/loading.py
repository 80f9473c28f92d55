"""Load ``raw_docs`` directly into ``market_events``; cleaning drops no keys the loader reads."""

from __future__ import annotations

from dataclasses import asdict
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    expr,
    lit,
    to_date,
    when,
)

from oddsmill.functions.ids import message_id
from oddsmill.operators.loading import SOURCE_KEYS
from oddsmill.operators.sync import sync_plan
from oddsmill.plans.loader import (
    validate_load,
    full_load,
    load_current,
    merge_load,
    prepared_merge,
)
from oddsmill.plans.maintenance import sort_events
from oddsmill.plans.routes import refresh_incrementally
from oddsmill.queries import common as sql
from oddsmill.queries.common import EXPORT_TIME
from oddsmill.schemas import POSITION_COLUMNS
from oddsmill.sources.dataset import open_dataset
from oddsmill.streaming.loader import load_topic

# How long before ``as_of`` each of the three incremental refreshes runs.
REFRESH_AGES = (timedelta(days=1), timedelta(hours=1), timedelta(0))


def load_events_full(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Load all valid documents into an empty ``market_events`` table and return it."""
    warehouse = open_dataset(spark, data_dir).working_copy("raw_docs")
    full_load(warehouse.raw_docs.read(), warehouse, as_of)
    return warehouse.market_events.read()


LOAD_EVENTS_FULL_SQL = f"""
SELECT doc_id, {", ".join(SOURCE_KEYS)}, {sql.NOW} AS inserted_at, {sql.NOW} AS updated_at
FROM {sql.loaded(sql.DOCUMENTS, "doc_id")}
"""


def load_events_upsert(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Upsert documents into ``market_events`` and return every row with its merge action."""
    warehouse = open_dataset(spark, data_dir).working_copy("raw_docs", "market_events")
    merged_df = merge_load(warehouse.raw_docs.read(), warehouse, as_of).rows
    columns = (
        "condition_id",
        "title",
        "description",
        "category",
        "volume",
        "volume_num",
    )
    audit_columns = ("inserted_at", "updated_at")
    return merged_df.select(
        "doc_id", "action", *columns, "outcome_prices", *audit_columns
    )


LOAD_EVENTS_UPSERT_SQL = f"""
WITH valid AS (SELECT * FROM {sql.validated_documents(sql.DOCUMENTS)} WHERE fault IS NULL)
SELECT doc_id, 'kept' AS action, condition_id, title, description, category, volume, volume_num,
       outcome_prices, inserted_at, updated_at
FROM market_events ANTI JOIN valid USING (doc_id)
UNION ALL
SELECT doc_id, 'updated', old.condition_id, new.title, new.description, old.category, new.volume,
       new.volume_num, new.outcome_prices, old.inserted_at, {sql.NOW}
FROM market_events old JOIN valid new USING (doc_id)
UNION ALL
SELECT doc_id, 'inserted', condition_id, title, description, category, volume, volume_num,
       outcome_prices, {sql.NOW}, {sql.NOW}
FROM valid
ANTI JOIN market_events known USING (doc_id)
ANTI JOIN market_events taken USING (condition_id)
QUALIFY condition_id IS NULL OR doc_id = min(doc_id) OVER (PARTITION BY condition_id)
"""


def overlapping_loads(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Stream the topic into ``market_events`` during a merge; return every row with its source."""
    dataset = open_dataset(spark, data_dir)
    warehouse = dataset.working_copy("raw_docs", "market_events")
    with prepared_merge(
        warehouse.raw_docs.read(), warehouse, as_of, key="scheduled"
    ) as commit:
        load_topic(dataset.topic(), warehouse)
        merged_df = commit().rows
    position = concat_ws(":", lit("m"), *POSITION_COLUMNS)
    messages_by_doc_id = dataset.topic().read().groupBy(message_id().alias("doc_id"))
    joined_df = merged_df.join(
        messages_by_doc_id.agg(F.min(position).alias("position")), "doc_id", "left"
    )
    is_streamed = col("position").isNotNull() & (col("action") == "kept")
    message_key = expr("coalesce('c:' || condition_id, position)")
    return joined_df.select(
        when(is_streamed, message_key)
        .otherwise(expr("'d:' || doc_id"))
        .alias("load_key"),
        when(is_streamed, "streamed").otherwise(col("action")).alias("action"),
        *("row_id", "doc_id", "condition_id", "volume_num"),
    )


# Which message is kept per condition ID depends on batch boundaries; a batch keeps its first.
OVERLAPPING_LOADS_SQL = f"""
WITH streamed AS (
    SELECT * FROM {sql.loaded_messages("true")} ANTI JOIN market_events USING (condition_id)
)
SELECT coalesce('c:' || condition_id, concat_ws(':', 'm', topic, partition_id, msg_offset))
           AS load_key,
       'streamed' AS action, condition_id, volume_num
FROM streamed
UNION ALL
SELECT 'd:' || doc_id, action, condition_id, volume_num FROM ({LOAD_EVENTS_UPSERT_SQL}) merged
WHERE action <> 'inserted'
   OR NOT EXISTS (FROM streamed WHERE streamed.condition_id = merged.condition_id)
"""


def load_current_events(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Load the latest valid document per event and return each document's load outcome."""
    warehouse = open_dataset(spark, data_dir).working_copy("raw_docs")
    return load_current(warehouse.raw_docs.read(), warehouse, as_of)


_DOCUMENTS_BY_EVENT = f"""(
    SELECT doc_id AS source_id, {sql.text("id")} AS event_id, {sql.text("id")} AS doc_id,
           landed_at, j
    FROM {sql.DOCUMENTS}
)"""

LOAD_CURRENT_EVENTS_SQL = f"""
WITH checked AS (
    SELECT *, fault IS NULL AND {sql.is_non_empty("event_id")} AS is_valid FROM {sql.validated_documents(_DOCUMENTS_BY_EVENT)}
), latest AS (
    SELECT *, first_value(source_id) OVER (
        PARTITION BY event_id, is_valid ORDER BY landed_at DESC, source_id DESC
    ) AS latest_id
    FROM checked
), claims AS (
    SELECT *, if(condition_id IS NULL, source_id, first_value(source_id) OVER (
        PARTITION BY condition_id, is_valid AND source_id = latest_id ORDER BY event_id
    )) AS holder_id
    FROM latest
)
SELECT source_id, event_id,
       CASE WHEN j IS NULL THEN 'not_an_object' WHEN NOT is_valid THEN 'invalid'
            WHEN source_id <> latest_id THEN 'repeated_doc_id'
            WHEN source_id <> holder_id THEN 'repeated_condition_id' ELSE 'loaded' END AS outcome,
       CASE outcome WHEN 'repeated_doc_id' THEN latest_id
                    WHEN 'repeated_condition_id' THEN holder_id END AS beaten_by
FROM claims
"""


def incremental_refresh(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Merge newly landed documents in three runs; summarize the table by insert date after each."""
    warehouse = open_dataset(spark, data_dir).working_copy("raw_docs", "market_events")
    sort_events(warehouse)
    summaries = []
    for run_number, age in enumerate(REFRESH_AGES, 1):
        merged_df = refresh_incrementally(
            warehouse, as_of - age, as_of - age if age else None
        ).rows
        daily_summary_df = merged_df.groupBy(
            to_date("inserted_at").alias("insert_date")
        ).agg(
            count_if(col("action") == "inserted").alias("inserted"),
            count_if(col("action") == "updated").alias("updated"),
            count("*").alias("stored_rows"),
            F.sum("volume_num").alias("total_volume"),
        )
        summaries.append(
            daily_summary_df.select(lit(run_number).alias("run_number"), "*")
        )
    return reduce(DataFrame.unionByName, summaries)


INCREMENTAL_REFRESH_SQL = f"""
WITH runs(run_number, run_at) AS (
    VALUES (1, {sql.NOW} - INTERVAL 1 DAY), (2, {sql.NOW} - INTERVAL 1 HOUR), (3, {sql.NOW})
), valid AS (
    SELECT doc_id, condition_id, volume_num,
           coalesce((SELECT min(run_number) FROM runs WHERE landed_at < run_at), 3) AS taken_in
    FROM {sql.validated_documents(sql.DOCUMENTS)} WHERE fault IS NULL
), admitted AS (
    SELECT * FROM valid
    ANTI JOIN market_events known USING (doc_id)
    ANTI JOIN market_events taken USING (condition_id)
    QUALIFY condition_id IS NULL
        OR row_number() OVER (PARTITION BY condition_id ORDER BY taken_in, doc_id) = 1
), stored AS (
    SELECT run_number, inserted_at, false AS is_new, taken_in,
           if(taken_in <= run_number, new.volume_num, old.volume_num) AS volume_num
    FROM market_events old LEFT JOIN valid new USING (doc_id), runs
    UNION ALL
    SELECT runs.run_number, own.run_at, true, taken_in, volume_num
    FROM admitted JOIN runs own ON own.run_number = taken_in
    JOIN runs ON runs.run_number >= taken_in
)
SELECT run_number, inserted_at::DATE AS insert_date,
       {sql.count_where("is_new AND taken_in = run_number")} AS inserted,
       {sql.count_where("NOT is_new AND taken_in = run_number")} AS updated,
       count(*) AS stored_rows, sum(volume_num)::DECIMAL(30, 4) AS total_volume
FROM stored GROUP BY ALL
"""


def load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the documents a full load rejects and return each with its rejection reason."""
    warehouse = open_dataset(spark, data_dir).working_copy("raw_docs")
    rejected_df = validate_load(warehouse.raw_docs.read(), warehouse)
    return rejected_df.select("doc_id", "reason", "kept_doc_id")


LOAD_REJECTS_SQL = f"""
SELECT doc_id, coalesce(fault, 'repeated_condition_id') AS reason, kept_doc_id
FROM (
    SELECT *, if(fault IS NULL AND condition_id IS NOT NULL,
                 min(doc_id) OVER (PARTITION BY condition_id, fault), NULL) AS kept_doc_id
    FROM {sql.validated_documents(sql.DOCUMENTS)}
)
WHERE fault IS NOT NULL OR kept_doc_id <> doc_id
"""


def load_reconciliation(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Reload ``market_events`` and reconcile the source, loaded and rejected document counts."""
    warehouse = open_dataset(spark, data_dir).working_copy("raw_docs", "market_events")
    counts = full_load(warehouse.raw_docs.read(), warehouse, as_of)
    count_columns = (
        lit(value).cast("bigint").alias(name) for name, value in asdict(counts).items()
    )
    return spark.range(1).select(*count_columns, lit(counts.balanced).alias("balanced"))


LOAD_RECONCILIATION_SQL = f"""
SELECT *, if(source_docs = 0, rows_before, loaded) AS rows_after,
       unreadable + invalid + repeated + loaded = source_docs AS balanced
FROM (
    SELECT (SELECT count(*) FROM raw_docs) AS source_docs,
           {sql.count_where("reason = 'not_an_object'")} AS unreadable,
           {sql.count_where("reason IN ('null_title', 'too_long', 'bad_number')")} AS invalid,
           {sql.count_where("reason = 'repeated_condition_id'")} AS repeated,
           (SELECT count(*) FROM {sql.loaded(sql.DOCUMENTS, "doc_id")}) AS loaded,
           (SELECT count(*) FROM market_events) AS rows_before
    FROM ({LOAD_REJECTS_SQL})
)
"""


def incremental_sync_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the action an incremental load would take for each document or stored row."""
    dataset = open_dataset(spark, data_dir)
    return sync_plan(
        dataset.read_for_parsing("raw_docs"), dataset.read("market_events")
    )


def _normalized_prices_sql(json_expr: str) -> str:
    """Build SQL that minifies JSON and strips a trailing ``.0`` from unquoted numbers in arrays."""
    minified = f"CASE WHEN json_valid({json_expr}) THEN nullif(json({json_expr})::VARCHAR, 'null') END"
    normalized = rf"regexp_replace({minified}, '\.0([],])', '\1', 'g')"
    return f"if({minified} LIKE '[%', {normalized}, {minified})"


INCREMENTAL_SYNC_PLAN_SQL = f"""
SELECT doc_id, action, if(action = 'changed', differing, []) AS changed_columns
FROM (
    SELECT doc_id,
        [name FOR name IN [
            if(new.description IS DISTINCT FROM old.description, 'description', NULL),
            if({_normalized_prices_sql("new.outcome_prices")}
               IS DISTINCT FROM {_normalized_prices_sql("old.outcome_prices")}, 'outcome_prices', NULL),
            if(new.title IS DISTINCT FROM old.title, 'title', NULL),
            if(new.volume IS DISTINCT FROM old.volume, 'volume', NULL),
            if(new.volume_num IS DISTINCT FROM old.volume_num, 'volume_num', NULL)
        ] IF name IS NOT NULL] AS differing,
        CASE WHEN new.doc IS NULL THEN 'stored_only'
             WHEN new.j IS NULL THEN 'unreadable'
             WHEN old.row_id IS NULL THEN 'new'
             WHEN len(differing) > 0 THEN 'changed'
             ELSE 'unchanged' END AS action
    FROM {sql.validated_documents(sql.DOCUMENTS)} new FULL JOIN market_events old USING (doc_id)
)
"""
