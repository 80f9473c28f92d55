"""Build a training mix from raw documents: filter, deduplicate, anonymise, mix and tokenize.

Each stage takes the Spark session, the previous stage's output, and the table directory. All
stages except the last preserve the input columns. See each stage's operator for how it handles
NULL or empty text, duplicate rows, empty tables and extra columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from oddsmill.llm import queries
from oddsmill.llm.mixing import Mix
from oddsmill.llm.pii import replace_personal_data
from oddsmill.llm.quality import filter_by_quality
from oddsmill.llm.simhash import drop_near_duplicates
from oddsmill.sources.scratch import new_scratch_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality classifier, or all if there are no training labels."""
    return filter_by_quality(docs, queries.train_quality_model(docs, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate group. All blank and NULL texts form one group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def anonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogate values and recompute ``n_chars`` if the column exists."""
    anonymised_df = replace_personal_data(docs, queries.get_surrogate_key(spark))
    if "n_chars" not in docs.columns:
        return anonymised_df
    length = coalesce(F.length("text").cast("long"), "n_chars")
    return anonymised_df.withColumn("n_chars", length)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight. Each document appears zero to three times and keeps its id."""
    return Mix(docs, queries.SOURCE_WEIGHTS).documents()


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the packed ``token_ids`` and token count for each row of the training mix.

    Checksums of the ids and the decoded text let consumers verify both.
    """
    return queries.tokenize_with_checksums(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("personal_data", anonymise),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output in the shared scratch folder.

    Each output is deleted once the next is written, so no copy of the original PII remains.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    previous_dir = None
    for name, stage_fn in STAGES:
        result_df = stage_fn(spark, docs, sf_dir)
        output_dir = new_scratch_folder(spark, name)
        result_df.write.parquet(output_dir.path)
        if previous_dir:
            previous_dir.discard()
        docs = spark.read.schema(result_df.schema).parquet(output_dir.pattern)
        previous_dir = output_dir
    return docs
