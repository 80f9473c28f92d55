"""Predict an event's final volume with ridge regression on features known at listing time."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    count,
    lit,
    ln,
    lower,
    trim,
    when,
)

from oddsmill.functions.times import elapsed, timestamp_ntz_literal
from oddsmill.models.features import prefix_tokens, with_features, words
from oddsmill.reports.history import latest_rows
from oddsmill.sources.scratch import stage

# Small enough for the normal equation solver, which needs only one pass over the events.
NUM_FEATURES = 1 << 10

# Regularization: a feature seen in this many events gets about half its unregularized weight.
PRIOR_EVENTS = 20

# Targets are rounded to multiples of 1 / TARGET_STEPS so that floating-point sums are exact.
TARGET_STEPS = 1 << 8

# Thresholds on the number of days open. An event gets one feature per threshold it reaches.
OPEN_DAYS_BUCKETS = (0, 1, 2, 4, 8, 16, 32, 64, 128, 256)


def predict_volumes(events_df: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on events that ended before ``cutoff`` and predict the log volume of later ones.

    ``actual`` is the observed log volume, available once an event is fetched after its end date.
    """
    feature_columns = (
        "title",
        "category",
        "series_slug",
        "question_type",
        "start_date",
        "end_date",
    )
    latest_df = latest_rows(events_df, [*feature_columns, "volume_num", "inserted_at"])
    has_final_volume = (col("volume_num") > 0) & (col("inserted_at") > col("end_date"))
    examples_df = stage(
        latest_df.filter(col("end_date").isNotNull()).select(
            "slug",
            when(has_final_volume, ln("volume_num")).alias("actual"),
            (col("end_date") < timestamp_ntz_literal(cutoff)).alias("is_past"),
            _build_feature_tokens().alias("tokens"),
        )
    )
    training_df = examples_df.filter(
        col("is_past") & col("actual").isNotNull()
    ).withColumn("target", F.round(col("actual") * TARGET_STEPS) / TARGET_STEPS)
    scoring_df = examples_df.filter(~col("is_past"))

    training_count, min_target, max_target = training_df.agg(
        count("*"), F.min("target"), F.max("target")
    ).first()
    if min_target == max_target:
        return scoring_df.select(
            "slug", "actual", lit(min_target).cast("double").alias("predicted")
        )
    regression = LinearRegression(
        labelCol="target",
        solver="normal",
        regParam=PRIOR_EVENTS / training_count,
        standardization=False,
    )
    model = regression.fit(with_features(training_df, NUM_FEATURES))
    predictions_df = model.transform(with_features(scoring_df, NUM_FEATURES))
    return predictions_df.select("slug", "actual", col("prediction").alias("predicted"))


def _build_feature_tokens() -> Column:
    days_open = elapsed(col("start_date"), col("end_date"), "minute") / (24 * 60)
    category = lower(trim("category"))
    metadata_tokens = [
        # Category is the strongest predictor. Encode it twice to limit the impact of a hash collision.
        concat(lit("category:"), category),
        concat(lit("topic:"), category),
        concat(lit("type:"), col("question_type")),
        *(when(days_open >= days, f"open:{days}") for days in OPEN_DAYS_BUCKETS),
        when(days_open.isNull(), "open:unknown"),
    ]
    return concat(
        array_compact(array(*metadata_tokens)),
        prefix_tokens(words("series_slug"), "series"),
        words("title"),
    )
