"""Tests for water-filling allocation and sampling accuracy against per-source targets."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest
from pyspark.sql.functions import lit

from oddsmill.llm import queries
from oddsmill.llm.mixing import Mix, cycling_weights, named_weights
from tests.helpers import values
from tests.llm.corpus import collect_by_id, documents


def test_redistributes_excess_until_no_source_exceeds_cap(spark, as_if_large):
    # Sources sort by code point as B, a, b, é, NULL, so their weights are 5, 2, 1, 5 and 2.
    sizes = {"B": 10, "a": 60, "b": 400, "é": 0, None: 530}
    sources = [
        source for source, size in sizes.items() for _ in range(max(1, size // 10))
    ]
    texts = [" w\t" * 10 if sizes[source] else None for source in sources]
    docs_df = documents(spark, texts, source=sources).withColumn("copies", lit("clash"))
    mix = Mix(docs_df, cycling_weights(5, 2, 1))
    rows = mix.report().collect()
    targets = {sources[row.doc_id]: row.target for row in rows}
    assert targets == pytest.approx(
        {"B": 30, "a": 180, "b": 790 / 3, "é": 0, None: 1580 / 3}
    )
    for source, target in targets.items():
        source_rows = [row for row in rows if sources[row.doc_id] == source]
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert abs(sum(row.taken for row in source_rows) - target) <= 5
        assert (
            max(row.copies for row in source_rows)
            - min(row.copies for row in source_rows)
            <= 1
        )

    mixed_df = mix.documents()
    assert mixed_df.columns == docs_df.columns
    assert Counter(values(mixed_df, "doc_id")) == Counter(
        {row.doc_id: row.copies for row in rows}
    )


def test_sample_depends_on_seed_but_not_partitioning(spark):
    docs_df = documents(spark, ["a b"] * 40, source=["x"] * 40)

    def sample_ids(df, seed: int) -> list:
        return values(
            Mix(df, cycling_weights(1), share=0.5, seed=seed).documents(), "doc_id"
        )

    ids = sample_ids(docs_df, 0)
    assert len(ids) == 20 and ids == sample_ids(
        docs_df.repartition(5), 0
    ) != sample_ids(docs_df, 1)


def test_oversized_budget_respects_caps_and_skips_unweighted_source(spark):
    docs_df = documents(
        spark, ["a", "a", "b c", "d"], source=[*"xxyz"], doc_id=[1, 1, None, 3]
    )
    report_df = Mix(docs_df, named_weights({"x": 1, "y": 9}), share=50).report()
    assert values(report_df, "doc_id", "taken") == [(None, 6), (1, 3), (1, 3), (3, 0)]


def test_handles_empty_input(spark):
    assert Mix(documents(spark, []), cycling_weights(1)).documents().isEmpty()


def test_long_document_is_counted_without_truncation(spark):
    docs_df = documents(spark, ["word " * 1_000_000, "a b"], source=[*"xy"])
    report_df = Mix(docs_df, cycling_weights(1)).report()
    assert values(report_df, "size", "target", "taken") == [
        (2, 6, 6),
        (10**6, 10**6 - 4, 10**6),
    ]


def reference_targets(sizes: Counter) -> dict[str, Fraction]:
    """Compute water-filling targets as exact fractions, capping one source per iteration."""
    uncapped = dict(zip(sorted(sizes), cycle([5, 2, 1])))
    targets = {}
    while True:
        level = Fraction(sizes.total() - sum(targets.values()), sum(uncapped.values()))
        over_cap = [
            source
            for source, weight in uncapped.items()
            if level * weight > 3 * sizes[source]
        ]
        if not over_cap:
            return targets | {
                source: level * weight for source, weight in uncapped.items()
            }
        targets[over_cap[0]] = 3 * sizes[over_cap[0]]
        del uncapped[over_cap[0]]


def test_source_mix_is_within_half_a_document_of_each_target(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    source_by_id = collect_by_id(
        queries.read_table(spark, data_dir, "documents"), "source"
    )
    report_pdf = queries.source_mix(spark, data_dir).toPandas()
    by_source = report_pdf.groupby(report_pdf.doc_id.map(source_by_id))
    assert (
        len(report_pdf) == len(source_by_id)
        and (report_pdf.taken <= 3 * report_pdf["size"]).all()
    )
    sizes = Counter()
    for doc_id, text in collect_by_id(
        queries.read_table(spark, data_dir, "documents"), "text"
    ).items():
        sizes[source_by_id[doc_id]] += len(text.encode().split())
    assert by_source.target.first().to_dict() == pytest.approx(reference_targets(sizes))
    assert (
        (by_source.taken.sum() - by_source.target.first()).abs()
        <= by_source["size"].max() / 2
    ).all()
