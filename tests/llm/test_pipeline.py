"""End-to-end tests for the five-stage corpus pipeline."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit, sha2
from tokenizers import Tokenizer

import corpus_pipeline
from oddsmill.llm.queries import ENCODING_VOCABULARY, read_table
from oddsmill.llm.vocabularies import tokenizer_file
from oddsmill.sources.scratch import stage
from tests.helpers import values
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, prose


def run_stages(spark, docs_df, folder) -> list:
    """Return the input and each stage's output, asserting that all but the last share a schema."""
    stage_dfs = [docs_df]
    for _, transform in corpus_pipeline.STAGES:
        assert stage_dfs[-1].dtypes == docs_df.dtypes
        stage_dfs.append(stage(transform(spark, stage_dfs[-1], str(folder))))
    return stage_dfs


def test_each_stage_produces_expected_output(spark, data_root):
    data_dir = data_root / "sf0.01"
    source_df = read_table(spark, str(data_dir), "documents")
    _, filtered_df, deduped_df, masked_df, mixed_df, encoded_df = run_stages(
        spark, source_df, data_dir
    )

    labels = collect_by_id(read_table(spark, str(data_dir), "labels"), "quality")
    filtered_texts = collect_by_id(filtered_df, "text")
    assert sum(
        (doc_id in filtered_texts) == label for doc_id, label in labels.items()
    ) > 0.97 * len(labels)

    deduped_texts = collect_by_id(deduped_df, "text")
    masked_texts = collect_by_id(masked_df, "text")
    assert len(set(deduped_texts.values())) == len(deduped_texts) < len(filtered_texts)
    assert deduped_texts.keys() == masked_texts.keys() and deduped_texts != masked_texts
    assert masked_df.filter("n_chars <> length(text)").isEmpty()

    copies = Counter(values(mixed_df, "doc_id"))
    assert 1 < max(copies.values()) <= 3 and set(copies) < set(masked_texts)
    digests_df = mixed_df.select("doc_id", sha2("text", 256).alias("sha"))
    assert values(encoded_df, "doc_id", "decoded_sha256") == values(
        digests_df, "doc_id", "sha"
    )
    tokenizer = Tokenizer.from_file(tokenizer_file(ENCODING_VOCABULARY))
    for doc_id, ids in values(encoded_df, "doc_id", "token_ids")[::20]:
        assert (
            np.frombuffer(ids, "<u4").tolist()
            == tokenizer.encode(masked_texts[doc_id]).ids
        )


@pytest.mark.parametrize(
    "texts", [[*EDGE_CASE_TEXTS * 2, prose(1, 200_000)], []], ids=["odd", "empty"]
)
def test_handles_edge_case_rows_and_column_name_collisions(spark, data_root, texts):
    docs_df = documents(spark, texts, doc_id=[None, *range(-len(texts), 0)])
    docs_df = docs_df.drop("n_chars")
    collision_df = docs_df.withColumns(
        dict.fromkeys(["score", "row", "size", "token_ids"], lit("x"))
    )
    *_, mixed_df, encoded_df = run_stages(spark, collision_df, data_root / "sf0.001")
    assert encoded_df.count() == mixed_df.count() and encoded_df.isEmpty() == (
        not texts
    )
