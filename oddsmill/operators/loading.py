"""Load documents into the typed table: flattening, validation, audit columns and upserts."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime
from functools import cache, reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    length,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    struct,
    to_date,
    when,
)

from oddsmill import schemas
from oddsmill.functions import values
from oddsmill.functions.times import timestamp_ntz_literal, normalize_timestamp
from oddsmill.operators.parsing import field, is_object, with_fields
from oddsmill.operators.skew import Lookup
from oddsmill.session import run_concurrently
from oddsmill.sources.scratch import stage

# Source document keys for each typed column, grouped by how their values are converted.
ID_KEYS = {
    "condition_id": ("conditionId", "condition_id"),
    "question_id": ("questionID", "question_id"),
}
DEFAULTED_KEYS = {
    "title": "title",
    "description": "description",
    "question": "question",
}
TEXT_KEYS = {
    "slug": "slug",
    "category": "category",
    "series_slug": "seriesSlug",
    "resolution_source": "resolutionSource",
    "image": "image",
    "icon": "icon",
    "resolution_title": "resolutionTitle",
    "question_type": "questionType",
}
JSON_KEYS = {"outcomes": "outcomes", "outcome_prices": "outcomePrices"}
NUMBER_KEYS = {
    "volume": "volume",
    "volume_num": "volumeNum",
    "seconds_delay": "secondsDelay",
    "seconds_since_start": "secondsSinceStart",
}
DATE_KEYS = {
    "start_date": "startDate",
    "end_date": "endDate",
    "game_start_datetime": "gameStartDatetime",
}

SOURCE_KEYS = {
    **ID_KEYS,
    **{
        column: (key,)
        for keys in (DEFAULTED_KEYS, TEXT_KEYS, JSON_KEYS, NUMBER_KEYS, DATE_KEYS)
        for column, key in keys.items()
    },
}

# Columns that are overwritten when an existing document is reloaded.
REFRESHED_COLUMNS = ("title", "description", "volume", "volume_num", "outcome_prices")

# Deduplication by condition id keeps the first document in this order. Imported documents
# have only a doc_id, and sort before those from the topic.
ARRIVAL_ORDER = (*schemas.LINEAGE_COLUMNS, *schemas.POSITION_COLUMNS, "doc_id")

# Deduplication by doc_id keeps the last valid document in this order.
LANDING_ORDER = ("landed_at", "source_id", "seat")


@cache
def typed_column(name: str) -> Column:
    """Build the expression for a typed table column from a document's parsed fields."""
    sources = [field(key) for key in SOURCE_KEYS[name]]
    if name in ID_KEYS:
        return values.first_truthy(*sources)
    if name in DEFAULTED_KEYS:
        return values.default_if_missing(*sources)
    if name in JSON_KEYS:
        return values.json_or_null(*sources)
    if name in NUMBER_KEYS:
        return values.coerce_numeric(*sources, schemas.MARKET_EVENTS[name].dataType)
    if name in DATE_KEYS:
        return normalize_timestamp(*sources)
    return values.as_text(*sources)


def flatten_events(
    docs: DataFrame,
    *columns: str,
    variants: Iterable[str] = (),
    texts: Iterable[str] = (),
) -> DataFrame:
    """Add the given typed columns (all 22 by default) and the parsed ``fields`` struct.

    ``variants`` and ``texts`` list extra keys to read in the same parse. Values that cannot be
    converted become NULL; ``validate_documents`` distinguishes these from missing values.
    """
    names = columns or tuple(SOURCE_KEYS)
    text_keys = [TEXT_KEYS[name] for name in names if name in TEXT_KEYS]
    variant_keys = [
        key for name in names if name not in TEXT_KEYS for key in SOURCE_KEYS[name]
    ]
    parsed = with_fields(
        docs,
        col("doc"),
        variants=[*variant_keys, *variants],
        texts=[*text_keys, *texts],
    )
    return parsed.withColumns({name: typed_column(name) for name in names})


@cache
def _violation_reason() -> Column:
    too_long = (
        length(name) > limit for name, limit in schemas.MAX_STRING_LENGTHS.items()
    )
    invalid_number = (
        col(name).isNull() & values.as_text(field(key)).isNotNull()
        for name, key in NUMBER_KEYS.items()
    )
    return (
        when(~is_object(), "not_an_object")
        .when(col("doc_id").isNull(), "null_doc_id")
        .when(col("title").isNull(), "null_title")
        .when(reduce(or_, too_long), "too_long")
        .when(reduce(or_, invalid_number), "bad_number")
    )


def validate_documents(docs: DataFrame) -> DataFrame:
    """Flatten documents and set ``reason`` on those that violate a row-level constraint.

    ``doc`` is retained only for rows that are rejected or could be rejected by a later step.
    """
    validated = flatten_events(docs).withColumn("reason", _violation_reason())
    may_be_rejected = col("reason").isNotNull() | col("condition_id").isNotNull()
    if "shares_id" in docs.columns:
        may_be_rejected |= col("shares_id").isNotNull()
    return validated.withColumn("doc", when(may_be_rejected, col("doc"))).drop("fields")


def stage_checked(docs: DataFrame) -> DataFrame:
    """Run ``validate_documents``, deduplicate valid rows by ``doc_id`` and stage the result.

    Duplicates get the reason ``repeated_doc_id``. Duplicate ids are detected from the id column
    alone, and only their rows are compared. Each staged row has a unique id in ``seat``. Staging
    lets later steps read columns instead of parsing again.
    """

    def stage_with_unique_id(rows: DataFrame) -> DataFrame:
        return stage(rows.withColumn("seat", monotonically_increasing_id()))

    counts = (
        docs.groupBy("doc_id")
        .count()
        .filter(col("doc_id").isNotNull() & expr("count > 1"))
    )
    if counts.isEmpty():
        return stage_with_unique_id(validate_documents(docs))
    duplicate_ids = Lookup(
        counts.select("doc_id", lit(True).alias("shares_id")), "doc_id"
    )
    flagged = duplicate_ids.attach(
        docs, spread_by="source_id" if "source_id" in docs.columns else "doc"
    )
    staged = stage_with_unique_id(validate_documents(flagged))
    is_candidate = col("reason").isNull() & col("shares_id").isNotNull()
    sort_key = struct(*(name for name in LANDING_ORDER if name in staged.columns))
    latest = (
        staged.filter(is_candidate)
        .groupBy("doc_id")
        .agg(max_by("seat", sort_key).alias("winner"))
    )
    is_duplicate = is_candidate & (col("seat") != col("winner"))
    reject_columns = {
        "reason": when(is_duplicate, "repeated_doc_id").otherwise(col("reason")),
        "kept_doc_id": when(is_duplicate, col("doc_id")),
    }
    classified = (
        Lookup(latest, "doc_id")
        .attach(staged, spread_by="seat")
        .withColumns(reject_columns)
    )
    return stage_with_unique_id(classified.drop("winner", "seat", "shares_id"))


def reject_duplicates(
    validated: DataFrame, stored: DataFrame | None = None
) -> DataFrame:
    """Reject valid rows whose condition id is owned by another document, named in ``kept_doc_id``.

    The owner is the ``stored`` row with that id, or otherwise the first document with it in
    ``ARRIVAL_ORDER``. Most rows have no condition id and are not shuffled.
    """
    is_candidate = col("reason").isNull() & col("condition_id").isNotNull()
    candidates = validated.filter(is_candidate)
    sort_key = struct(*(name for name in ARRIVAL_ORDER if name in candidates.columns))
    owners = candidates.groupBy("condition_id").agg(
        min_by("doc_id", sort_key).alias("holder"), count("*").alias("claims")
    )
    if stored is None:
        owners = owners.filter(col("claims") > 1)
    else:
        owners = _resolve_key_conflicts(owners, stored)
    conflicts = Lookup(owners.select("condition_id", "holder"), "condition_id")
    is_duplicate = col("holder") != col("doc_id")
    classified = conflicts.attach(candidates, spread_by="doc_id").withColumns(
        {
            "reason": when(is_duplicate, "repeated_condition_id"),
            "kept_doc_id": when(is_duplicate, col("holder")),
        }
    )
    return validated.filter(~is_candidate).unionByName(
        classified.drop("holder"), allowMissingColumns=True
    )


def _resolve_key_conflicts(owners: DataFrame, stored: DataFrame) -> DataFrame:
    stored_owners = (
        stored.join(owners, "condition_id", "left_semi")
        .groupBy("condition_id")
        .agg(F.min("doc_id").alias("stored_holder"))
    )
    return (
        owners.join(stored_owners, "condition_id", "left")
        .filter((col("claims") > 1) | col("stored_holder").isNotNull())
        .withColumn("holder", coalesce("stored_holder", "holder"))
    )


def split_valid_and_rejected(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the valid rows (null ``reason``) and the rejected rows (non-null ``reason``)."""
    return df.filter(col("reason").isNull()), df.filter(col("reason").isNotNull())


def enforce_constraints(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split documents into typed rows for a new table and rejected rows with a reason."""
    return split_valid_and_rejected(reject_duplicates(stage_checked(docs)))


def stamp_rows(rows: DataFrame, as_of: datetime, row_id: Column) -> DataFrame:
    """Add ``row_id`` and both audit timestamps (``as_of``) to valid rows; return all 26 columns."""
    audit_columns = {
        "row_id": row_id,
        "inserted_at": timestamp_ntz_literal(as_of),
        "updated_at": timestamp_ntz_literal(as_of),
    }
    return rows.withColumns(audit_columns).select(*schemas.MARKET_EVENTS.names)


def in_expiry_order(events: DataFrame) -> DataFrame:
    """Range-partition and sort rows so each file covers one end date range per insertion day.

    Most files are then either fully expired or fully retained when retention runs. The row id
    spreads a heavily skewed end date, including NULL, across several tasks.
    """
    order = to_date("inserted_at"), "end_date", "row_id"
    return events.repartitionByRange(*order).sortWithinPartitions(*order)


class MergePlan(NamedTuple):
    """The changes needed to upsert a batch into the typed table.

    ``matches`` holds the stored rows to update, and ``updates`` has the ``doc_id`` and ``update``
    struct for each. The remaining documents are either inserts (``admitted``) or ``rejected``.
    """

    matches: DataFrame
    updates: Lookup
    admitted: DataFrame
    rejected: DataFrame


def plan_merge(
    stored: DataFrame, validated: DataFrame, facts: Iterable[str] = ()
) -> MergePlan:
    """Plan an upsert of the ``stage_checked`` output, reading only the keys of stored rows.

    ``stored`` must include all rows that share a key with a document. ``facts`` lists extra stored
    columns to include in ``matches``. If the matches are too large to broadcast, only documents
    that might match are shuffled and staged again.
    """
    valid, invalid = split_valid_and_rejected(validated)
    matches = Lookup(
        stored.select("doc_id", *facts).join(valid, "doc_id", "left_semi"), "doc_id"
    )
    stored_ids = matches.rows.select("doc_id", lit(True).alias("is_stored"))
    if matches.is_small:
        valid = valid.join(broadcast(stored_ids), "doc_id", "left")
    else:
        valid = matches.through_sieve(
            valid, lambda rows: stage(rows.join(stored_ids, "doc_id", "left"))
        )
    update = struct(*REFRESHED_COLUMNS).alias("update")
    classified, updates = run_concurrently(
        validated.sparkSession,
        lambda: reject_duplicates(valid.filter("is_stored IS NULL"), stored),
        lambda: Lookup(valid.filter("is_stored").select("doc_id", update), "doc_id"),
    )
    inserts, duplicates = split_valid_and_rejected(classified)
    return MergePlan(
        matches=matches.rows,
        updates=updates,
        admitted=inserts,
        rejected=invalid.unionByName(duplicates, allowMissingColumns=True),
    )


def apply_updates(stored: DataFrame, updates: Lookup, as_of: datetime) -> DataFrame:
    """Apply updates to the stored rows and set ``action`` to ``updated`` or ``kept``.

    An update overwrites only ``REFRESHED_COLUMNS``, even with nulls. Stored rows are shuffled
    only if the measured size of the updates is too large to broadcast, and then only the rows
    that might have an update.
    """
    update_rows = broadcast(updates.rows) if updates.is_small else updates.rows
    matched = col("update").isNotNull()
    changes = {name: col("update")[name] for name in REFRESHED_COLUMNS}
    changes["updated_at"] = timestamp_ntz_literal(as_of)
    return (
        updates.through_sieve(
            stored, lambda candidates: candidates.join(update_rows, "doc_id", "left")
        )
        .withColumns(
            {n: when(matched, new).otherwise(col(n)) for n, new in changes.items()}
        )
        .withColumn("action", when(matched, "updated").otherwise("kept"))
        .drop("update")
    )


def normalize_timestamps(docs: DataFrame) -> DataFrame:
    """Parse the three dates of each readable document and count truthy values that fail."""
    parse_failures = (
        (col(name).isNull() & values.is_truthy(field(key))).cast("int")
        for name, key in DATE_KEYS.items()
    )
    parsed = flatten_events(docs, *DATE_KEYS).filter(is_object())
    return parsed.select("doc_id", *DATE_KEYS, sum(parse_failures).alias("lost_values"))
