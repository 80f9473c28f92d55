"""Tests for the quality classifier: gradients, full-text coverage and held-out accuracy."""

from __future__ import annotations

from dataclasses import astuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from oddsmill.llm import quality, queries
from oddsmill.llm.ragged import RaggedArray
from tests.helpers import values
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, prose

LABELS = "doc_id long, quality int"


def junk(seed: int, words: int) -> str:
    return prose(seed, words).replace(" ", "$$$ ")


def probabilities(model: quality.QualityModel, texts: list[str]) -> np.ndarray:
    return model.probabilities(RaggedArray.of_bytes(pa.array(texts)))


@pytest.fixture(scope="module")
def model(spark) -> quality.QualityModel:
    docs_df = documents(
        spark, [(prose if i % 2 else junk)(i, 80) for i in range(60)] + [None]
    )
    labels = [(i, i % 2) for i in range(60)] + [(1, 1), (2, None), (None, 0), (999, 0)]
    return quality.train(
        docs_df, spark.createDataFrame(labels, LABELS), most_documents=40
    )


def test_gradients_match_finite_differences(model):
    rng = np.random.default_rng(0)
    weights = [rng.normal(0, 0.2, param.shape) for param in astuple(model)]
    network = quality.QualityModel(*weights)
    text = prose(1, 99)
    texts = RaggedArray.of_bytes(pa.array([text]))
    for param, gradient in zip(weights, network.gradients(texts, np.ones(1))):
        step = rng.normal(0, 1e-7, param.shape)
        initial_loss = -np.log(probabilities(network, [text])[0])
        param += step
        loss_delta = -np.log(probabilities(network, [text])[0]) - initial_loss
        assert loss_delta == pytest.approx((gradient * step).sum(), rel=1e-2)


def reference_score(model: quality.QualityModel, text: bytes) -> float:
    """Score a text with a naive forward pass, one window position at a time."""
    size = quality.CHUNK_BYTES
    width = quality.FILTER_BYTES
    max_offset = len(text) - quality.CHUNK_BYTES
    num_strides = max(0, -(-max_offset // (size - width + 1)))
    logits = []
    for i in range(num_strides + 1):
        chunk = text[i * max_offset // max(num_strides, 1) :][:size].ljust(
            size, b"\xff"
        )
        windows = (chunk[start : start + width] for start in range(size - width + 1))
        pooled = np.max(
            [model.filters[range(width), list(w)].sum(axis=0) for w in windows], axis=0
        )
        activations = np.maximum(pooled @ model.hidden + model.hidden_bias, 0)
        logits.append(activations @ model.output + model.output_bias[0])
    return 1 / (1 + np.exp(-np.mean(logits)))


def test_quality_scores_trains_on_full_text_without_label_leakage(spark, tmp_path):
    def generate_text(doc_id: int) -> str:
        """Generate a text. Low-quality ones differ only in a short span about 10% of the way in."""
        return prose(doc_id, 60) + " $$$ ### " * (1 - doc_id % 2) + prose(-doc_id, 540)

    ids = list(range(90))
    held_out = [crc32(str(doc_id).encode()) % 3 == 1 for doc_id in ids]
    docs = pa.table({"doc_id": ids, "text": [generate_text(doc_id) for doc_id in ids]})
    pq.write_table(docs, tmp_path / "documents.parquet")
    flipped_labels = pa.table(
        {"doc_id": ids, "quality": [n % 2 ^ held_out[n] for n in ids]}
    )
    pq.write_table(flipped_labels, tmp_path / "labels.parquet")
    rows = queries.quality_scores(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [row.predicted for row in rows] == [doc_id % 2 for doc_id in ids]

    train_labels_df = spark.createDataFrame(
        [(n, n % 2) for n in ids if not held_out[n]], LABELS
    )
    reference_model = quality.train(
        spark.createDataFrame(docs).repartition(5), train_labels_df
    )
    expected = [
        reference_score(reference_model, generate_text(i).encode()) for i in range(6)
    ]
    assert [row.score for row in rows[:6]] == pytest.approx(expected, rel=1e-3)


def test_end_of_long_text_affects_score(model):
    clean_score, noisy_score = probabilities(
        model, [prose(99, 3000), prose(99, 3000) + junk(99, 30_000)]
    )
    assert clean_score > 0.9 and noisy_score < 0.1


def test_edge_case_scores_depend_only_on_text(spark, model):
    docs_df = documents(spark, EDGE_CASE_TEXTS * 2).withColumn("score", lit("clash"))
    scores = [
        score
        for _, score in values(quality.with_quality(docs_df, model), "doc_id", "score")
    ]
    assert scores == pytest.approx(
        [probabilities(model, [t or ""])[0] for t in EDGE_CASE_TEXTS * 2]
    )
    assert all(0 <= score <= 1 for score in scores)


def test_filter_keeps_high_quality_rows_unchanged(spark, model):
    docs_df = documents(spark, [prose(70, 99), junk(71, 99)]).withColumn(
        "score", lit("own")
    )
    assert values(quality.filter_by_quality(docs_df, model), "doc_id", "score") == [
        (0, "own")
    ]


def test_untrained_model_predicts_probability_one_half(spark):
    untrained_model = quality.train(
        documents(spark, []), spark.createDataFrame([], LABELS)
    )
    assert probabilities(untrained_model, ["", "text"]).tolist() == [0.5, 0.5]
    assert quality.with_quality(documents(spark, []), untrained_model).isEmpty()


def test_held_out_accuracy(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    true_labels = collect_by_id(
        queries.read_table(spark, data_dir, "labels"), "quality"
    )
    rows = queries.quality_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    for label, min_recall in ((1, 0.99), (0, 0.95)):
        eval_rows = [
            row for row in rows if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in eval_rows]) >= min_recall
