"""Small test corpora. All texts, names, numbers and keys in these tests are synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tests.helpers import create_df

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "One two",
    "Ünïcödé İstanbul ſtraße 日本語のテキスト 😀😀",
    "nul\x00byte, no\xa0break and　wide  spaces\x85",
    "a" * 3000,
    " " * 700,
    "<s> <|endoftext|> it's</s>",
]


def prose(seed: int, words: int) -> str:
    """Generate sentences of random pseudo-words."""
    rng = random.Random(seed)
    syllables = "ba ko ri ten mo la sun vi de par".split()
    tokens = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )
    return " ".join(token + "." * (rng.random() < 0.1) for token in tokens)


def documents(
    spark: SparkSession, texts: Sequence[str | None], **columns: Sequence
) -> DataFrame:
    """Create a DataFrame with one document per text, numbered from 0 unless ``doc_id`` is given."""
    columns = {"doc_id": range(len(texts)), "text": texts, **columns}
    rows = (dict(zip(columns, values)) for values in zip(*columns.values()))
    return create_df(spark, DOCUMENTS, rows).repartition(3)


def collect_by_id(df: DataFrame, value_col: str, key_col: str = "doc_id") -> dict:
    return dict(df.select(key_col, value_col).collect())
