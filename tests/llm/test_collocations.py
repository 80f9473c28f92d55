from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import duckdb
import pyarrow.parquet as pq
import pytest

from oddsmill.llm import grams, queries
from oddsmill.llm.collocations import PhraseGraph
from tests.helpers import create_df, values
from tests.llm.corpus import EDGE_CASE_TEXTS, documents

COLUMNS = ("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def reference_counts(texts: list, langs: list, longest: int = 4) -> dict[str, Counter]:
    """Count n-grams per language. The empty n-gram is counted once per word."""
    counts = defaultdict(Counter)
    for text, lang in zip(texts, langs):
        for segment in re.split(
            "[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = re.findall("[^ \t]+", segment)
            for start in range(len(words)):
                for stop in range(start, min(start + longest, len(words)) + 1):
                    counts["und" if lang is None else lang][
                        tuple(words[start:stop])
                    ] += 1
    return counts


def reference_collocations(
    texts: list, langs: list, min_count: int, top_k: int
) -> list[tuple]:
    rows = []
    for lang, freq in reference_counts(texts, langs).items():
        candidates = [
            phrase for phrase, n in freq.items() if len(phrase) > 1 and n >= min_count
        ]
        subsumed = {
            longer[start:stop]
            for longer in candidates
            for start in range(len(longer))
            for stop in range(start + 2, len(longer) + 1)
            if stop - start < len(longer)
            and 100 * freq[longer] >= 80 * freq[longer[start:stop]]
        }
        scored = []
        for phrase in set(candidates) - subsumed:
            splits = [
                (k, freq[phrase[:k]], freq[phrase[k:]]) for k in range(1, len(phrase))
            ]
            score, _, *split_counts = min(
                (2_000_000 * freq[phrase] // (x + y), k, x, y) for k, x, y in splits
            )
            scored.append(
                (" ".join(phrase), freq[phrase], *split_counts, freq[()], score)
            )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        rows += [(lang, rank, *row) for rank, row in enumerate(scored[:top_k], 1)]
    return sorted(rows)


def generate_repetitive_text(seed: int, num_words: int) -> str:
    """Generate text from a small vocabulary so that phrases repeat, overlap and tie on score."""
    rng = random.Random(seed)
    words = rng.choices(
        ["a", "A", "b", "É", "é", "x\xa0y", "😀", "￿", "of the"], k=num_words
    )
    separators = rng.choices(
        [" ", "\t ", ", ", ".", "\x0b", " ! "], [40, 4, 1, 1, 1, 1], k=num_words
    )
    return "".join(word + separator for word, separator in zip(words, separators))


@pytest.fixture
def tiny_buckets(monkeypatch):
    """Force many chunks, skewed prefixes of every length and a two-stage shuffle on small texts."""
    monkeypatch.setattr(grams, "FAN_OUT", 9)
    monkeypatch.setattr(grams, "STRETCH_BYTES", 301)
    monkeypatch.setattr(grams, "BUCKET_BYTES", 2000)
    monkeypatch.setattr(grams, "PLANNING_SHARE", 0.5)


def test_top_collocations_match_python_reference(spark, data_root):
    docs = pq.read_table(data_root / "sf0.01" / "documents.parquet").to_pydict()
    result_df = queries.top_collocations(spark, str(data_root / "sf0.01"))
    assert result_df.dtypes == list(
        zip(COLUMNS, ["string", "bigint", "string", *["bigint"] * 5])
    )
    assert values(result_df, *COLUMNS) == reference_collocations(
        docs["text"], docs["lang"], 30, 2000
    )


def test_top_collocations_match_duckdb_with_multiple_buckets(spark, data_root):
    data_dir = data_root / "sf0.1"
    with duckdb.connect() as connection:
        connection.read_parquet(str(data_dir / "documents.parquet")).create_view(
            "documents"
        )
        expected = sorted(connection.sql(queries.TOP_COLLOCATIONS_SQL).fetchall())
    assert values(queries.top_collocations(spark, str(data_dir)), *COLUMNS) == expected


def test_edge_case_texts_match_reference_with_many_buckets(
    spark, as_if_large, tiny_buckets
):
    texts = [
        *EDGE_CASE_TEXTS * 3,
        generate_repetitive_text(0, 6000),
        "la " * 500,
        *(generate_repetitive_text(n % 30, 80) for n in range(60)),
    ]
    langs = [[None, "und", "", "de AT", "61"][i % 5] for i in range(len(texts))]
    docs_df = documents(spark, texts, lang=langs).selectExpr(
        "*", "1 AS phrase", "2 AS bucket"
    )
    graph = PhraseGraph.build(docs_df, min_count=3)
    assert values(graph.counts(), "lang", "phrase", "weight") == sorted(
        (lang, " ".join(phrase), count)
        for lang, counts in reference_counts(texts, langs).items()
        for phrase, count in counts.items()
        if count >= 3
    )
    assert values(graph.collocations(150), *COLUMNS) == reference_collocations(
        texts, langs, 3, 150
    )


def test_repeated_passage_forms_single_path_until_graph_branches(spark, tiny_buckets):
    passage = [f"w{i}" for i in range(400)]
    texts = [" ".join(passage)] * 3 + [
        "a b c d e f",
        "a b c d e g",
        "p q r s t",
        "q r s",
    ] * 2
    graph = PhraseGraph.build(documents(spark, texts), min_count=2)
    assert values(graph.paths, "words", "weight") == [
        ([*"abcde"], 4),
        ([*"cdef"], 2),
        ([*"cdeg"], 2),
        ([*"pqrs"], 2),
        ([*"qrst"], 2),
        (passage, 3),
    ]
    nodes = values(graph.shorter.filter("length = 3 AND phrase LIKE 'w%'"), "phrase")
    assert nodes == ["w0 w1 w2", "w397 w398 w399"]


def test_scores_are_exact_when_intermediates_exceed_int64(spark):
    counts = {"": 2**63 - 1, "a": 2**62 + 1, "b": 2**62, "a b": 2**62}
    rows = [
        dict(lang="x", phrase=p, length=len(p.split()), weight=counts[p])
        for p in counts
    ]
    ngrams_df = create_df(
        spark, "lang string, phrase string, length int, weight long", rows
    )
    paths_df = create_df(spark, "lang string, words array<string>, weight long", [])
    assert values(PhraseGraph(paths_df, ngrams_df, 4).collocations(), "score") == [
        999_999
    ]


@pytest.mark.parametrize("texts", [[], [None, "", " ,. "]])
def test_input_without_words_returns_no_collocations(spark, texts):
    assert (
        PhraseGraph.build(documents(spark, texts), min_count=1).collocations(5).count()
        == 0
    )
