"""Exact token counts, computed by merging each slice's distinct words together in rank order."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame

from oddsmill.llm.texts import apply_text_kernel, text_or_empty
from oddsmill.llm.vocabularies import load_vocabulary


def with_token_counts(
    docs: DataFrame, vocabulary_path: str, text: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, matching the count from the vocabulary's reference tokenizer.

    BOS and EOS tokens are not counted, and texts are not truncated. Empty and NULL texts have 0
    tokens. All rows are kept, including duplicates, and an existing ``n_tokens`` is replaced. Empty
    input returns no rows. Only the driver needs the vocabulary file, and there is no shuffle.
    """
    vocabulary = load_vocabulary(vocabulary_path)

    def count_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(vocabulary.count(texts), pa.int64())

    return docs.withColumn(
        "n_tokens", apply_text_kernel(count_tokens, "long", text_or_empty(text))
    )
