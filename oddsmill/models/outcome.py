"""Predict the probability that an event's first outcome wins by calibrating its opening price."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    lower,
    max_by,
    min_by,
    struct,
    trim,
    when,
)

from oddsmill.functions.times import timestamp_ntz_literal
from oddsmill.operators.skew import Lookup
from oddsmill.reports.history import FETCH_ORDER
from oddsmill.reports.prices import get_price_observations
from oddsmill.sources.scratch import stage

PRICE_BANDS = 10

# Shrinkage: a group with this many settled events is adjusted by half of its mean residual.
PRICE_BAND_PRIOR_WEIGHT = 40
CATEGORY_PRIOR_WEIGHT = 150


def predict_outcomes(events_df: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on events settled before ``cutoff`` and predict a ``probability`` for the rest.

    The opening market price is adjusted by the mean residual of its price band, then by the
    remaining residual of its category. Adjustments for small groups are shrunk toward zero.
    """
    price = col("price")
    fetch_order = struct(*FETCH_ORDER)
    open_fetch_order = when((price > 0) & (price < 1), fetch_order)
    price_summary_df = (
        get_price_observations(events_df)
        .groupBy("slug")
        .agg(
            min_by(struct("price", "category"), open_fetch_order).alias("opening"),
            max_by(price, fetch_order).alias("last_price"),
            F.max("inserted_at").alias("last_seen"),
        )
    )
    won = when(col("last_price").isin(0, 1), col("last_price").cast("int"))
    examples_df = stage(
        price_summary_df.filter(col("opening").isNotNull()).select(
            "slug",
            col("opening.price").alias("first_price"),
            won.alias("won"),
            (
                won.isNotNull() & (col("last_seen") < timestamp_ntz_literal(cutoff))
            ).alias("is_training"),
            floor(col("opening.price") * PRICE_BANDS).alias("band"),
            coalesce(lower(trim("opening.category")), lit("")).alias("category"),
        )
    )
    estimates_df = examples_df.withColumn("probability", col("first_price"))
    estimates_df = _calibrate_by_group(estimates_df, "band", PRICE_BAND_PRIOR_WEIGHT)
    estimates_df = _calibrate_by_group(estimates_df, "category", CATEGORY_PRIOR_WEIGHT)
    predictions_df = estimates_df.filter(~col("is_training"))
    return predictions_df.select("slug", "first_price", "won", "probability")


def _calibrate_by_group(
    estimates_df: DataFrame, group_key: str, prior_weight: int
) -> DataFrame:
    residual = (col("won") - col("probability")).cast("decimal(8,6)")
    shift = F.sum(residual).cast("double") / (count("*") + prior_weight)
    shifts_df = (
        estimates_df.filter("is_training").groupBy(group_key).agg(shift.alias("shift"))
    )
    adjusted_probability = col("probability") + coalesce("shift", lit(0.0))
    joined_df = Lookup(shifts_df, group_key).attach(estimates_df, spread_by="slug")
    return joined_df.withColumn(
        "probability", _clip_probability(adjusted_probability)
    ).drop("shift")


def _clip_probability(value: Column) -> Column:
    return least(greatest(value, lit(0.0)), lit(1.0))
