"""Clean schemaless documents by filtering out incomplete ones and dropping unused keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    map_filter,
    size,
    to_json,
    when,
)

from oddsmill.functions.values import is_lacking
from oddsmill.operators.parsing import field, is_object, with_entries, with_fields

# Keys required in strict mode, mapped to their names in the summary.
REQUIRED_KEYS = {
    "image": "image",
    "icon": "icon",
    "seriesSlug": "series",
    "resolutionSource": "source",
}

# Top-level keys removed during cleaning: display flags, volatile metrics and nested lists.
# Keys are case-sensitive, and the feed uses two spellings of liquidityAmm.
DROPPED_KEYS = (
    "active",
    "archived",
    "closed",
    "commentsEnabled",
    "competitive",
    "cyom",
    "deploying",
    "enableNegRisk",
    "featured",
    "liquidity",
    "liquidityAmm",
    "LiquidityAmm",
    "liquidityClob",
    "markets",
    "negRiskAugmented",
    "new",
    "openInterest",
    "pendingDeployment",
    "requiresTranslation",
    "restricted",
    "series",
    "showAllOutcomes",
    "showMarketImages",
    "sortBy",
    "subcategory",
    "tags",
    "volume1mo",
    "volume1wk",
    "volume1yr",
    "volume24hr",
)


def any_missing_or_empty(values: Iterable[Column]) -> Column:
    """Check whether any of the JSON values is missing, ``""`` or an array containing ``""``."""
    return reduce(or_, map(is_lacking, values), lit(False))


def filter_by_required_fields(
    parsed_df: DataFrame, keys: Iterable[str] = REQUIRED_KEYS
) -> DataFrame:
    """Drop rows where any of ``keys`` is missing or empty in ``entries``. Keep unparseable rows."""
    entries = col("entries")
    return parsed_df.filter(
        entries.isNull() | ~any_missing_or_empty(entries[key] for key in keys)
    )


def entries_without_keys(keys: Sequence[str] = DROPPED_KEYS) -> Column:
    """Return the ``entries`` map with ``keys`` removed."""
    return map_filter("entries", lambda key, _: ~key.isin(*keys))


def drop_fields(parsed_df: DataFrame, keys: Sequence[str] = DROPPED_KEYS) -> DataFrame:
    """Rewrite ``doc`` from its ``entries`` without ``keys``, and add ``removed_count``.

    Documents with none of the keys keep their original text, so cleaning is idempotent.
    """
    removed_count = when(col("entries").isNotNull(), size("entries") - size("kept"))
    updated_columns = {
        "doc": when(removed_count > 0, to_json("kept")).otherwise(col("doc")),
        "removed_count": removed_count,
    }
    return (
        parsed_df.withColumn("kept", entries_without_keys(keys))
        .withColumns(updated_columns)
        .drop("kept")
    )


def clean_documents(docs_df: DataFrame, strict: bool) -> DataFrame:
    """Drop unused keys and, if ``strict``, keep only documents that have the required keys.

    Documents that are not JSON objects pass through unchanged, with a ``reason``. There is no
    shuffle, so this also works on streaming DataFrames.
    """
    parsed_df = with_entries(docs_df, col("doc"))
    cleaned_df = drop_fields(
        filter_by_required_fields(parsed_df) if strict else parsed_df
    )
    reason = when(col("entries").isNull(), "not_an_object")
    return cleaned_df.withColumn("reason", reason).drop("entries")


def cleaning_summary(docs_df: DataFrame) -> DataFrame:
    """Return one row counting what strict cleaning would keep and exclude, and failures per key."""
    missing_checks = {
        f"lacks_{name}": is_lacking(field(key)) for key, name in REQUIRED_KEYS.items()
    }
    flags_df = with_fields(docs_df, col("doc"), variants=REQUIRED_KEYS).select(
        is_object().alias("readable"),
        *(
            (is_object() & is_missing).alias(name)
            for name, is_missing in missing_checks.items()
        ),
    )
    is_excluded = reduce(or_, map(col, missing_checks))
    return flags_df.agg(
        count("*").alias("source_docs"),
        count_if(~col("readable")).alias("unreadable"),
        count_if(col("readable") & ~is_excluded).alias("kept"),
        count_if(is_excluded).alias("excluded"),
        *(count_if(name).alias(name) for name in missing_checks),
    )
