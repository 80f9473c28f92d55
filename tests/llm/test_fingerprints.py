"""Tests for locally consistent parsing and the fingerprints derived from it."""

from __future__ import annotations

from itertools import groupby

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from oddsmill.llm import fingerprints
from oddsmill.llm.fingerprints import fingerprint, estimate_similarity, parse, phrases
from oddsmill.llm.ragged import RaggedArray
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, prose


def compute_root_fingerprints(texts: list[bytes]) -> list[int]:
    roots = []
    for level in parse(RaggedArray.of_bytes(pa.array(texts, pa.binary()))):
        roots += zip(
            level.starts[level.is_whole_text], level.names[level.is_whole_text]
        )
    return [root_hash for _, root_hash in sorted(roots)]


@given(st.lists(st.text("ab c", min_size=1, max_size=60).map(str.encode), max_size=6))
def test_root_fingerprint_depends_only_on_text(texts):
    root_hashes = compute_root_fingerprints(texts)
    assert root_hashes == [compute_root_fingerprints([text])[0] for text in texts]
    assert len(set(root_hashes)) == len(set(texts))


def reference_boundaries(symbols: list[int]) -> list[int]:
    """Compute the phrase start indices for one parse level without vectorization."""
    labels = symbols
    for _ in range(4):
        differences = [1, *(a ^ b for a, b in zip(labels, labels[1:]))]
        bits = [(diff & -diff).bit_length() - 1 for diff in differences]
        labels = [2 * bit + (label >> bit & 1) for label, bit in zip(labels, bits)]
    interior_indices = range(2, len(symbols) - 1)
    return [
        0,
        *(i for i in interior_indices if labels[i - 1] > labels[i] < labels[i + 1]),
    ]


@given(st.binary(min_size=1, max_size=200))
def test_boundaries_match_deterministic_coin_tossing_for_levels_without_runs(text):
    symbols, starts = list(text), list(range(len(text)))
    for level in parse(RaggedArray.of_bytes(pa.array([text]))):
        if len(list(groupby(symbols))) == len(symbols):
            assert level.starts.tolist() == [
                starts[i] for i in reference_boundaries(symbols)
            ]
        symbols, starts = level.names.tolist(), level.starts.tolist()


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.sampled_from([*"abc ", "a" * 9, "ab" * 20, prose(1, 9)])),
    st.integers(1, 99),
)
def test_fingerprint_is_independent_of_window_size(fragments, window_bytes):
    text = pa.array(["".join(fragments).encode()])
    expected = fingerprints._compute_sketches(text)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(fingerprints, "WINDOW_BYTES", window_bytes)
        assert fingerprints._compute_sketches(text) == expected


def test_each_level_covers_text_with_bounded_mean_phrase_length():
    text = (prose(1, 3000) + "=" * 999 + "ab" * 999).encode()
    num_symbols = len(text)
    for level in parse(RaggedArray.of_bytes(pa.array([text]))):
        assert level.sizes.sum() == len(text)
        assert num_symbols / 12 <= len(level.names) <= num_symbols * 2 / 3
        num_symbols = len(level.names)


def test_interior_phrases_are_shift_invariant(spark):
    passage = prose(1, 1000)
    offsets = [0, 1, 2, 37, 1001]
    texts = [
        prose(offset, 999)[:offset] + passage + prose(-1 - offset, 40)
        for offset in offsets
    ]
    phrase_sets = [set() for _ in offsets]
    for row in (
        phrases(documents(spark, [*texts, None, ""])).filter("level <= 3").collect()
    ):
        start = row.start - offsets[row.doc_id]
        if 400 <= start < len(passage) - 400:
            phrase_sets[row.doc_id].add((row.level, start, row.size, row.name))
    assert len(phrase_sets[0]) > 200 and all(
        actual == phrase_sets[0] for actual in phrase_sets
    )


def test_fingerprints_match_iff_texts_match(spark):
    texts = [*EDGE_CASE_TEXTS, prose(1, 60_000)] * 2
    sketches = collect_by_id(
        documents(spark, texts).withColumn("print", fingerprint("text")), "print"
    )
    for i, left in enumerate(texts):
        for j, right in enumerate(texts):
            assert (sketches[i] == sketches[j]) == ((left or "") == (right or ""))
    assert documents(spark, []).select(fingerprint("text")).isEmpty()


def test_similarity_reflects_text_overlap(spark):
    a, b, c = (prose(seed, 2000) for seed in range(3))
    pairs = [
        (a, a),
        (None, ""),
        (a, "x" + a),
        (a + b, c + a),
        (a, b),
        (a, ""),
        (a * 2, a),
    ]
    rows = [(i, *pair) for i, pair in enumerate(pairs)]
    pairs_df = spark.createDataFrame(rows, "n int, a string, b string")
    fingerprints_df = pairs_df.select(
        "n", fingerprint("a").alias("a"), fingerprint("b").alias("b")
    )
    similarity = collect_by_id(
        fingerprints_df.withColumn("alike", estimate_similarity(col("a"), col("b"))),
        "alike",
        "n",
    )
    assert (
        similarity[0] == similarity[1] == 1
        and similarity[2] > 0.9
        and similarity[5] == 0
    )
    assert (
        0.2 < similarity[3] < 0.55 and similarity[4] < 0.2 and 0.3 < similarity[6] < 0.7
    )
