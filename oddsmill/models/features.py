"""Text tokenization and feature hashing for the models."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    lower,
    regexp_extract_all,
    transform,
)


def words(column: str) -> Column:
    """Tokenize a text column into lowercase runs of letters. NULL yields an empty array."""
    return regexp_extract_all(lower(coalesce(column, lit(""))), lit(r"\p{L}+"), 0)


def prefix_tokens(tokens: Column, prefix: str) -> Column:
    """Prefix each token so that the same word in different fields yields distinct features."""
    return transform(tokens, lambda token: concat(lit(f"{prefix}:"), token))


def with_features(df: DataFrame, num_features: int) -> DataFrame:
    """Hash ``tokens`` into a binary ``features`` vector of length ``num_features``.

    Feature hashing needs no vocabulary, so model size does not depend on the data.
    """
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=num_features, binary=True
    )
    return hashing_tf.transform(df)
