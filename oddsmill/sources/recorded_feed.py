"""A feed backed by recorded responses, for replaying a scan without a server."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    row_number,
    sequence,
    when,
)

from oddsmill.functions.times import timestamp_ntz_literal, utc_now
from oddsmill.operators.pages import classify_pages

_PAGE_KEY = ["scan_id", "page_offset"]


@dataclass(frozen=True)
class RecordedFeed:
    """Serves requests by joining them to recorded ``schemas.FEED_RESPONSES`` rows.

    Successive attempts for a page get its responses in ``answer_id`` order, with the last one
    repeated for any further attempts. A page with no recorded responses is returned as empty.
    """

    answers: DataFrame
    attempts: int = 3
    pages_at_once: int = 256

    def fetch(self, requests_df: DataFrame) -> DataFrame:
        """Replay the responses for the requested pages. See ``FeedClient.fetch``."""
        window = Window.partitionBy(*_PAGE_KEY)
        is_recorded = col("answer_id").isNotNull()
        row_num = row_number().over(window.orderBy("answer_id"))
        repeat_until = when(
            row_num == count("*").over(window), self.attempts
        ).otherwise(row_num)
        responses_df = requests_df.join(self.answers, _PAGE_KEY, "left").withColumns(
            {
                "http_status": when(is_recorded, col("http_status")).otherwise(200),
                "body": when(is_recorded, col("body")).otherwise("[]"),
                "turn": row_num,
                "through": repeat_until,
            }
        )
        within_limit_df = responses_df.filter(col("turn") <= self.attempts)
        classified_df = classify_pages(
            within_limit_df.withColumn("answer", col("body"))
        )
        first_success = F.min(when(col("outcome") == "ok", col("turn"))).over(window)
        cutoff_df = classified_df.withColumn(
            "last", coalesce(first_success, lit(self.attempts))
        )
        attempts_df = cutoff_df.withColumn(
            "attempt", explode(sequence("turn", "through"))
        )
        return attempts_df.filter("attempt <= last").select(
            *requests_df.columns,
            *("attempt", "http_status", col("answer").alias("body")),
            timestamp_ntz_literal(utc_now()).alias("fetched_at"),
            (col("attempt") == col("last")).alias("is_final"),
        )
