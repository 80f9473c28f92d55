"""Shared query helpers: the export timestamp and reusable fragments for the reference SQL."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from oddsmill.operators.cleaning import DROPPED_KEYS
from oddsmill.sources.dataset import open_dataset

# Default as-of time: when the example tables were exported.
EXPORT_TIME = datetime(2026, 3, 15, 12, 30)

NOW = f"TIMESTAMP '{EXPORT_TIME}'"


def read_market_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``market_events`` from the exported dataset."""
    return open_dataset(spark, data_dir).read("market_events")


def json_object(expr: str) -> str:
    """Build SQL that returns ``expr`` if it is a valid JSON object, else NULL."""
    return f"CASE WHEN json_valid({expr}) THEN if(json_type({expr}) = 'OBJECT', {expr}, NULL) END"


def json_list(expr: str) -> str:
    """Build SQL that parses a JSON array, possibly string-encoded, defaulting to an empty list."""
    decoded = f"CASE WHEN json_valid({expr}) THEN {expr} ->> '$' END"
    return (
        f"coalesce(CASE WHEN json_valid({decoded}) THEN ({decoded}) -> '$[*]' END, [])"
    )


def text(key: str) -> str:
    """Build SQL that extracts a top-level field of the JSON object ``j`` as text."""
    return f"(j ->> '$.{key}')"


def truthy(key: str) -> str:
    """Build SQL that checks if a field of ``j`` is present and not null, false, zero or empty."""
    falsy_values = """'null', 'false', '0', '0.0', '-0.0', '""', '[]', '{}'"""
    return f"coalesce((j -> '$.{key}')::VARCHAR NOT IN ({falsy_values}), false)"


def is_missing_or_empty(key: str) -> str:
    """Build SQL that checks if a field of ``j`` is missing, '' or an array containing ''."""
    return f"""(NOT json_exists(j, '$.{key}') OR {text(key)} IS NOT DISTINCT FROM ''
        OR list_contains(j ->> '$.{key}[*]', ''))"""


def numeric(expr: str, sql_type: str) -> str:
    """Build SQL that casts text in decimal notation to ``sql_type``, or NULL if invalid."""
    pattern = r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*"
    return f"TRY_CAST(if(regexp_full_match({expr}, '{pattern}'), {expr}, NULL) AS {sql_type})"


def json_number(key: str) -> str:
    """Build SQL that extracts a field of ``j`` as a double if it is a JSON number, else NULL."""
    is_number = f"json_type(j, '$.{key}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"CASE WHEN {is_number} THEN {text(key)}::DOUBLE END"


def timestamp(key: str) -> str:
    """Build SQL that parses a field of ``j`` (epoch seconds or ISO-style text) as a timestamp."""
    pattern = (
        r"(?i)\d{4}-\d\d?-\d\d?(T([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d(\.\d{1,6})?Z)?"
    )
    formats = "['%Y-%m-%d', '%Y-%m-%dT%H:%M:%SZ', '%Y-%m-%dT%H:%M:%S.%fZ']"
    return f"""CASE
        WHEN {json_number(key)} <> 0 AND {json_number(key)} >= -62135596800
            AND {json_number(key)} < 253402300800
        THEN make_timestamp(({text(key)}::DECIMAL(24, 6) * 1000000)::BIGINT)
        WHEN regexp_full_match({text(key)}, '{pattern}') AND {text(key)} NOT LIKE '0000%'
        THEN try_strptime(upper({text(key)}), {formats}) END"""


def is_non_empty(column: str) -> str:
    """Build SQL that checks if a string column is neither NULL nor empty."""
    return f"coalesce({column} <> '', false)"


def count_where(condition: str) -> str:
    """Build SQL that counts the rows matching ``condition``."""
    return f"count(*) FILTER ({condition})"


def ratio(total: str, count: str, digits: int = 20) -> str:
    """Build SQL for exact division, rounded half away from zero to two decimal places."""
    scaled = f"(abs({total})::DECIMAL(33, 4) * 10000)::HUGEINT"
    hundredths = (
        f"sign({total}) * (({scaled} + 50 * ({count})) // nullif(100 * ({count}), 0))"
    )
    return f"(({hundredths})::DECIMAL(30, 0) * 0.01)::DECIMAL({digits}, 2)"


def percent(numerator: str, denominator: str) -> str:
    """Build SQL for an exact percentage, rounded to two decimal places."""
    return ratio(f"100 * ({numerator})", denominator, digits=5)


def seconds_between(start: str, end: str) -> str:
    """Build SQL for the fractional seconds elapsed from ``start`` to ``end``."""
    return f"(epoch_us({end}) - epoch_us({start})) / 1e6"


HAS_ARTWORK = f"{is_non_empty('image')} AND {is_non_empty('icon')}"

STATUS = f"""CASE
    WHEN end_date > {NOW} THEN 'Active' WHEN end_date IS NULL THEN 'Unknown' ELSE 'Ended' END"""

PASSES_STRICT_CLEANING = " AND ".join(
    f"NOT {is_missing_or_empty(key)}"
    for key in ("image", "icon", "seriesSlug", "resolutionSource")
)

KEPT_KEYS = f"list_sort([k FOR k IN json_keys(j) IF k NOT IN {DROPPED_KEYS}])"

CONDITION_ID = (
    f"if({truthy('conditionId')}, {text('conditionId')}, {text('condition_id')})"
)

# Raw documents, topic deliveries and deduplicated messages, each with its JSON object in column j.
DOCUMENTS = f"(SELECT *, {json_object('doc')} AS j FROM raw_docs)"
DELIVERIES = f"""(
    SELECT *, {json_object("content")} AS j
    FROM (SELECT *, try(decode(payload)) AS content FROM topic_messages)
)"""
MESSAGES = f"(SELECT DISTINCT * FROM {DELIVERIES})"

# Feed pages with their fetch outcome, and the exploded elements of successful pages.
PAGE_OUTCOME = """CASE
    WHEN http_status IS NULL THEN 'no_response'
    WHEN http_status >= 400 THEN 'http_error'
    WHEN NOT coalesce(json_valid(body), false) THEN 'not_array'
    WHEN json_type(body) <> 'ARRAY' THEN 'not_array'
    ELSE 'ok' END"""
PAGES = f"(SELECT *, {PAGE_OUTCOME} AS outcome FROM feed_pages)"
ELEMENTS = f"""(
    SELECT page_id, (position - 1)::INT AS item_index, element::VARCHAR AS element,
           if(json_type(element) = 'OBJECT', element, NULL) AS j
    FROM (
        SELECT page_id, unnest(elements) AS element, generate_subscripts(elements, 1) AS position
        FROM (SELECT page_id, if(outcome = 'ok', body, '[]') -> '$[*]' AS elements FROM {PAGES})
    )
)"""

# The latest row per event, with the event's total row count and volume.
LATEST_ROWS = """(
    SELECT *, count(*) OVER (PARTITION BY slug) AS all_rows,
           sum(volume_num) OVER (PARTITION BY slug) AS all_volume
    FROM market_events WHERE slug <> ''
    QUALIFY row_number() OVER (
        PARTITION BY slug ORDER BY inserted_at DESC NULLS LAST, doc_id DESC
    ) = 1
)"""


def validated_documents(documents: str) -> str:
    """Build SQL that flattens documents (``doc_id``, ``j``) and sets ``fault`` on invalid ones."""

    def text_or_empty(key: str) -> str:
        return f"if(json_exists(j, '$.{key}'), {text(key)}, '')"

    def json_text(key: str) -> str:
        return f"if({truthy(key)}, (j -> '$.{key}')::VARCHAR, NULL)"

    def parse_integer(key: str, sql_type: str) -> str:
        return f"TRY_CAST({numeric(text(key), 'DECIMAL(30, 0)')} AS {sql_type})"

    return f"""(
    SELECT *, CASE
        WHEN j IS NULL THEN 'not_an_object'
        WHEN title IS NULL THEN 'null_title'
        WHEN greatest(length(slug), length(series_slug), length(resolution_source)) > 255
          OR greatest(length(condition_id), length(question_id), length(category)) > 100
          OR greatest(length(doc_id), length(question_type)) > 50 THEN 'too_long'
        WHEN volume IS NULL AND {text("volume")} IS NOT NULL
          OR volume_num IS NULL AND {text("volumeNum")} IS NOT NULL
          OR seconds_delay IS NULL AND {text("secondsDelay")} IS NOT NULL
          OR seconds_since_start IS NULL AND {text("secondsSinceStart")} IS NOT NULL
        THEN 'bad_number' END AS fault
    FROM (
        SELECT *,
            {CONDITION_ID} AS condition_id,
            if({truthy("questionID")}, {text("questionID")}, {text("question_id")}) AS question_id,
            {text("slug")} AS slug,
            {text_or_empty("title")} AS title,
            {text_or_empty("description")} AS description,
            {text_or_empty("question")} AS question,
            {text("category")} AS category,
            {text("seriesSlug")} AS series_slug,
            {text("resolutionSource")} AS resolution_source,
            {text("image")} AS image,
            {text("icon")} AS icon,
            {text("resolutionTitle")} AS resolution_title,
            {text("questionType")} AS question_type,
            {json_text("outcomes")} AS outcomes,
            {json_text("outcomePrices")} AS outcome_prices,
            {numeric(text("volume"), "DECIMAL(20, 2)")} AS volume,
            {numeric(text("volumeNum"), "DECIMAL(20, 4)")} AS volume_num,
            {timestamp("startDate")} AS start_date,
            {timestamp("endDate")} AS end_date,
            {timestamp("gameStartDatetime")} AS game_start_datetime,
            {parse_integer("secondsDelay", "INT")} AS seconds_delay,
            {parse_integer("secondsSinceStart", "BIGINT")} AS seconds_since_start
        FROM {documents}
    )
)"""


def loaded(documents: str, order_by: str) -> str:
    """Build SQL that selects valid documents, keeping the first per condition id in sort order."""
    return f"""(
    SELECT * FROM {validated_documents(documents)} WHERE fault IS NULL
    QUALIFY condition_id IS NULL
        OR row_number() OVER (PARTITION BY condition_id ORDER BY {order_by}) = 1
)"""


def loaded_messages(condition: str) -> str:
    """Build the ``loaded`` SQL for distinct messages matching ``condition``, in log order."""
    messages = f"(SELECT *, '' AS doc_id FROM {MESSAGES} WHERE {condition})"
    return loaded(messages, "topic, partition_id, msg_offset")


def quality_figures(source: str, relation: str) -> str:
    """Build SQL for one row of quality metrics over typed rows, labelled with ``source``."""
    return f"""
SELECT '{source}' AS data_source, count(*) AS total_records,
       count(DISTINCT category) AS unique_categories,
       {count_where(is_non_empty("image"))} AS with_images,
       {count_where(is_non_empty("icon"))} AS with_icons,
       {count_where(is_non_empty("series_slug"))} AS with_series,
       {percent(count_where(HAS_ARTWORK), "count(*)")} AS quality_pct
FROM {relation}"""


def completeness(relation: str) -> str:
    """Build SQL for the completeness report over typed rows."""
    complete_count = count_where(f"{HAS_ARTWORK} AND {is_non_empty('series_slug')}")
    return f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, category)::INT AS rank, category,
       count(*) AS total_events,
       {count_where(is_non_empty("image"))} AS with_images,
       {count_where(is_non_empty("icon"))} AS with_icons,
       {count_where(is_non_empty("series_slug"))} AS with_series,
       {percent(complete_count, "count(*)")} AS completeness_pct,
       {ratio("sum(volume_num)", "count(volume_num)")} AS avg_volume,
       round(sum(volume_num), 2)::DECIMAL(30, 2) AS total_volume
FROM {relation} WHERE category IS NOT NULL GROUP BY category ORDER BY rank LIMIT 15"""
