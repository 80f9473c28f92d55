"""Reader for document store exports in JSON Lines format."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, try_variant_get

from oddsmill.functions.times import timestamp_ntz_literal
from oddsmill.functions.values import as_text
from oddsmill.operators.parsing import field, with_fields


def read_json_lines(spark: SparkSession, path: str, as_of: datetime) -> DataFrame:
    """Read each non-blank line as a raw document and deduplicate by id.

    The id is the document's ``_id``, either a plain value or ``{"$oid": ...}``. Documents without
    one and malformed lines get a generated UUID.
    """
    lines_df = spark.read.text(path).filter(col("value").rlike(r"\S"))
    object_id = try_variant_get(field("_id"), "$['$oid']", "string")
    doc_id = coalesce(object_id, as_text(field("_id")), expr("uuid()"))
    docs_df = with_fields(lines_df, col("value"), variants=["_id"]).select(
        doc_id.alias("doc_id"),
        timestamp_ntz_literal(as_of).alias("landed_at"),
        col("value").alias("doc"),
    )
    return docs_df.dropDuplicates(["doc_id"])
