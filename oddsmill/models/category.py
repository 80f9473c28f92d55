"""Predict an event's category from its text using complement naive Bayes.

The classes are imbalanced. The complement variant weights a token by how rare it is outside a
category, so majority classes do not dominate minority ones. The model is a table with one row
per co-occurring token and label, and scoring is a join against it, so it scales to any number of
labels and tokens.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    count_distinct,
    create_map,
    explode,
    lit,
    log,
    lower,
    min_by,
    nullif,
    struct,
    substring_index,
    trim,
)

from oddsmill.functions.times import timestamp_ntz_literal
from oddsmill.models.features import prefix_tokens, words
from oddsmill.operators.skew import Lookup
from oddsmill.reports.history import latest_rows
from oddsmill.sources.scratch import stage

# Token weight by source field. Descriptions are long and mostly settlement rules.
FIELD_WEIGHTS = {"title": 1.0, "description": 0.1}

# Evidence is summed as fixed-point integers so that scores do not depend on row order.
_FIXED_POINT_SCALE = 1_000_000


def predict_categories(events_df: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on labelled events inserted before ``cutoff`` and predict a label for all others.

    Labels are trimmed, lowercased categories, which normalizes inconsistent values in the feed.
    ``confidence`` is the predicted label's share of the total score. Events with no informative
    tokens fall back to the majority label, with its share of the training set as the confidence.
    """
    label = nullif(lower(trim("category")), lit(""))
    is_before_cutoff = col("inserted_at").isNull() | (
        col("inserted_at") < timestamp_ntz_literal(cutoff)
    )
    tokens = concat(
        *(prefix_tokens(array_distinct(words(name)), name) for name in FIELD_WEIGHTS)
    )
    latest_df = latest_rows(events_df, [*FIELD_WEIGHTS, "category", "inserted_at"])
    examples_df = stage(
        latest_df.select(
            "slug",
            label.alias("label"),
            (label.isNotNull() & is_before_cutoff).alias("is_training"),
            tokens.alias("tokens"),
        )
    )
    training_df = examples_df.filter("is_training")
    scoring_df = examples_df.filter(~col("is_training"))

    tokens_df = scoring_df.select("slug", explode("tokens").alias("token"))
    scores_df = (
        Lookup(_compute_token_weights(training_df), "token")
        .attach(tokens_df, spread_by="slug", how="inner")
        .groupBy("slug", "candidate")
        .agg(F.sum("evidence").alias("score"))
    )
    predictions_df = scores_df.groupBy("slug").agg(
        min_by("candidate", struct(-col("score"), "candidate")).alias("best"),
        (F.max("score") / F.sum("score")).alias("share"),
    )
    majority_label, majority_share = _get_majority_label(training_df)
    return scoring_df.join(predictions_df, "slug", "left").select(
        "slug",
        "label",
        coalesce("best", lit(majority_label).cast("string")).alias("predicted"),
        coalesce("share", lit(majority_share).cast("double")).alias("confidence"),
    )


def _compute_token_weights(training_df: DataFrame) -> DataFrame:
    """Compute the weight of each ``token`` per ``candidate`` label, keeping only positive weights.

    A weight is the scaled log ratio of a token's overall frequency to its frequency in other labels.
    """
    pair_counts_df = stage(
        training_df.select("label", explode("tokens").alias("token"))
        .groupBy("token", "label")
        .agg(F.count("*").alias("together"))
    )
    total_tokens, vocab_size = pair_counts_df.agg(
        F.sum("together"), count_distinct("token")
    ).first()
    for join_key, salt_key in (("token", "label"), ("label", "token")):
        totals_df = pair_counts_df.groupBy(join_key).agg(
            F.sum("together").alias(f"with_{join_key}")
        )
        pair_counts_df = Lookup(totals_df, join_key).attach(
            pair_counts_df, spread_by=salt_key
        )

    def smoothed_frequency(count: Column, total: Column) -> Column:
        return (count + 1) / (total + vocab_size)

    total_col = lit(total_tokens or 0)
    overall_freq = smoothed_frequency(col("with_token"), total_col)
    complement_freq = smoothed_frequency(
        col("with_token") - col("together"), total_col - col("with_label")
    )
    field_weights = create_map(
        *(lit(x) for pair in FIELD_WEIGHTS.items() for x in pair)
    )
    field_weight = field_weights[substring_index("token", ":", 1)]
    evidence = F.round(
        _FIXED_POINT_SCALE * field_weight * log(overall_freq / complement_freq)
    ).cast("long")
    weights_df = pair_counts_df.select(
        "token", col("label").alias("candidate"), evidence.alias("evidence")
    )
    return weights_df.filter("evidence > 0")


def _get_majority_label(training_df: DataFrame) -> tuple[str | None, float | None]:
    label_counts_df = training_df.groupBy("label").count()
    majority_label = min_by("label", struct(-col("count"), "label"))
    return label_counts_df.agg(majority_label, F.max("count") / F.sum("count")).first()
