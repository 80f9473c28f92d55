"""Test token counting, encoding and decoding against the reference tokenizer libraries."""

from __future__ import annotations

import random
import struct
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from oddsmill.llm import bpe, queries
from oddsmill.llm.lexicon import Lexicon, compile_lexicon
from oddsmill.llm.merging import MergeTable
from oddsmill.llm.ragged import RaggedArray
from oddsmill.llm.token_counts import with_token_counts
from oddsmill.llm.vocabularies import load_vocabulary, tokenizer_file
from tests.helpers import values
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, prose

PIECES = tokenizer_file("piece_bpe_32k.model")
BYTES = tokenizer_file("byte_bpe_50k.json")
PIECE_LIBRARY = SentencePieceProcessor(model_file=PIECES)
BYTE_LIBRARY = Tokenizer.from_file(BYTES)

TEXTS = [
    *EDGE_CASE_TEXTS,
    prose(1, 30_000),
    prose(2, 400).replace(" ", ""),
    "one",
    "=" * 999,
]
FRAGMENTS = st.sampled_from([*" \n\t▁\xa0 é'.1", "the", "'ll", "<s>", "<|endoftext|>"])
TRICKY_TEXTS = st.lists(FRAGMENTS | st.characters(codec="utf-8"), max_size=20).map(
    "".join
)


def reference_token_ids(text: str | None) -> list[int]:
    return BYTE_LIBRARY.encode(text or "", add_special_tokens=False).ids


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.fixture(scope="module")
def vocabularies():
    return load_vocabulary(PIECES), load_vocabulary(BYTES)


@settings(deadline=None, max_examples=300)
@given(texts=st.lists(TRICKY_TEXTS, min_size=1, max_size=5))
def test_token_counts_match_reference_tokenizers(vocabularies, texts):
    piece_counts, byte_bpe_counts = (
        vocab.count(pa.array(texts)).tolist() for vocab in vocabularies
    )
    assert piece_counts == [len(PIECE_LIBRARY.encode(text)) for text in texts]
    assert byte_bpe_counts == [len(reference_token_ids(text)) for text in texts]


@pytest.mark.parametrize(
    "alphabet", ["的一是不了人我在有他这中大来上国，。", "のにはをたがでてとし日本語"]
)
def test_long_text_without_spaces_uses_vectorized_merge(
    vocabularies, monkeypatch, alphabet
):
    monkeypatch.delattr(MergeTable, "_merge_one")
    text = "".join(random.Random(0).choices(alphabet, k=20_000))
    counts = [vocab.count(pa.array(["", text]))[1] for vocab in vocabularies]
    assert counts == [len(PIECE_LIBRARY.encode(text)), len(reference_token_ids(text))]


def test_with_token_counts_handles_edge_cases(spark):
    docs = documents(spark, TEXTS).withColumn("n_tokens", lit("clash"))
    counts = values(with_token_counts(docs, PIECES), "doc_id", "n_tokens")
    assert counts == [
        (i, len(PIECE_LIBRARY.encode(text or ""))) for i, text in enumerate(TEXTS)
    ]
    assert with_token_counts(docs.limit(0), PIECES).isEmpty()


def test_rejects_unsupported_vocabulary():
    with pytest.raises(ValueError, match="supported"):
        load_vocabulary(tokenizer_file("word_bpe_49k.json"))


def test_lexicon_shares_suffixes_and_matches_exact_words_only(tmp_path):
    entries = {b"walk": (1,), b"walking": (1, 9), b"talk": (2,), b"talking": (2, 9)}
    (tmp_path / "lexicon").write_bytes(compile_lexicon(entries))
    lexicon = Lexicon(str(tmp_path / "lexicon"))
    words = [b"talking", b"wal", b"walk", b"", b"walkings", b"\xff"]
    is_known, ids = lexicon.look_up(RaggedArray.of_lists(words, np.uint8))
    assert is_known.tolist() == [True, False, True, False, False, False]
    assert (ids.values.tolist(), ids.lengths.tolist()) == ([2, 9, 1], [2, 1])
    assert lexicon.states == len("walking") + 2


@pytest.mark.parametrize("lexicon_words", [0, 40, 10_000])
def test_token_ids_and_round_trip_are_independent_of_lexicon_size(spark, lexicon_words):
    docs = documents(spark, TEXTS).withColumn("token_ids", lit("clash"))
    result = bpe.decode(bpe.encode(docs, BYTES, lexicon_words=lexicon_words), BYTES)
    rows = values(result, "doc_id", "token_ids", "decoded")
    assert rows == [
        (i, pack_token_ids(reference_token_ids(text)), text or "")
        for i, text in enumerate(TEXTS)
    ]


def test_encode_and_decode_uses_single_arrow_eval_node(spark):
    docs = documents(spark, TEXTS).withColumns(
        dict.fromkeys(["token_ids", "decoded"], lit("x"))
    )
    result = bpe.encode_and_decode(docs, BYTES)
    assert result.columns == docs.columns
    rows = values(result, "doc_id", "token_ids", "decoded")
    assert rows == [
        (i, pack_token_ids(reference_token_ids(text)), text or "")
        for i, text in enumerate(TEXTS)
    ]
    assert (
        result._jdf.queryExecution().sparkPlan().toString().count("ArrowEvalPython")
        == 1
    )
    assert bpe.encode_and_decode(docs.limit(0), BYTES).isEmpty()


def test_duplicate_texts_are_processed_once():
    seen = []

    def compute_lengths(texts: pa.Array) -> pa.Array:
        seen.extend(texts.to_pylist())
        return pa.array(map(len, texts.to_pylist()))

    texts = pa.array(["cut off", "one", "one", "", "three", "one", ""]).slice(1)
    assert bpe.once_per_text(compute_lengths)(texts).to_pylist() == [3, 3, 0, 5, 3, 0]
    assert seen == ["one", "", "three"]


def test_encoding_returns_token_ids_for_every_duplicate_text(spark):
    texts = [text for n in range(12) for text in [prose(n, 30)] * (1 + n % 3)] + [
        None,
        "",
    ]
    docs = documents(spark, texts).coalesce(1)
    for encoded in (bpe.encode(docs, BYTES), bpe.encode_and_decode(docs, BYTES)):
        rows = sorted(encoded.collect(), key=lambda row: row.doc_id)
        assert [row.text for row in rows] == texts
        for row in rows:
            expected = BYTE_LIBRARY.encode(row.text or "", add_special_tokens=False).ids
            assert np.frombuffer(row.token_ids, "<u4").tolist() == expected


def test_find_frequent_words_returns_most_common_words(spark):
    docs = documents(spark, ["a a a a b b b", "c c d d e", None])
    assert [sorted(bpe.find_frequent_words(docs, limit)) for limit in (3, 9)] == [
        [*"ab"],
        [*"abcd"],
    ]
    assert bpe.encode(docs.limit(0), BYTES).isEmpty()


def test_decode_handles_malformed_token_ids(spark):
    ids = [reference_token_ids("😀")[0], 99_999, 50_256]
    df = spark.createDataFrame(
        [(0, pack_token_ids(ids) + b"\x01"), (1, None)], "n int, token_ids binary"
    )
    expected = {0: BYTE_LIBRARY.decode(ids, skip_special_tokens=False), 1: ""}
    assert collect_by_id(bpe.decode(df, BYTES), "decoded", "n") == expected


def test_token_queries_match_reference_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    counts, digests = [], []
    for doc_id, text in values(
        queries.read_table(spark, data_dir, "documents"), "doc_id", "text"
    ):
        piece_count, ids = len(PIECE_LIBRARY.encode(text)), reference_token_ids(text)
        counts.append((doc_id, len(text.encode()), piece_count, piece_count > 4096))
        hashes = (
            sha256(content).hexdigest()
            for content in (pack_token_ids(ids), text.encode())
        )
        digests.append((doc_id, len(ids), *hashes))
    for query, expected in (
        (queries.token_counts, counts),
        (queries.token_round_trip, digests),
    ):
        result = query(spark, data_dir)
        assert values(result, *result.columns) == expected
