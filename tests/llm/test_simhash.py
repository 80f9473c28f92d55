"""Test SimHash grouping against brute force and verify the Golay key guarantees."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit
from xxhash import xxh64_intdigest

from oddsmill.llm import queries
from oddsmill.llm.golay import nearby_indices
from oddsmill.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.helpers import values
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose


def plain_simhash(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def find_near_duplicate_pairs(
    fingerprints: dict[int, int], distance: int
) -> list[tuple[int, int]]:
    pairs = combinations(fingerprints.items(), 2)
    return [
        (a, b) for (a, x), (b, y) in pairs if ((x ^ y) % 2**64).bit_count() <= distance
    ]


def test_words_within_hamming_distance_two_share_golay_index():
    masks = [1 << a | 1 << b for a in range(23) for b in range(a + 1)]
    for word in random.Random(0).sample(range(1 << 23), 60):
        position, index = nearby_indices(
            np.array([word, *(word ^ mask for mask in masks)])
        )
        assert set(Counter(position.tolist()).values()) <= {1, 6}
        assert (
            len(set(position[np.isin(index, index[position == 0])])) == len(masks) + 1
        )


@pytest.mark.parametrize(
    ("distance", "bucket_size"), [(3, 2048), (3, 4), (1, 2048), (6, 2048)]
)
def test_near_duplicate_edges_yield_same_components_as_brute_force(
    spark, distance, bucket_size
):
    rng, nodes = random.Random(distance), set()
    for cluster_id in range(250):
        centre = rng.getrandbits(64)
        for num_flips in [0, distance, distance + 1] + [2] * 60 * (cluster_id == 0):
            nodes.add(
                (centre ^ sum(1 << bit for bit in rng.sample(range(64), num_flips)))
                - 2**63
            )
    nodes_df = spark.createDataFrame([(node,) for node in nodes], "node long")
    edges = find_near_duplicate_edges(nodes_df, distance, bucket_size).collect()
    expected = find_near_duplicate_pairs({node: node for node in nodes}, distance)
    assert find_connected_components(nodes, edges) == find_connected_components(
        nodes, expected
    )


def test_grouping_handles_edge_cases_and_exact_and_near_duplicates(spark, as_if_large):
    text = prose(1, 3000)
    texts = [
        *EDGE_CASE_TEXTS,
        text,
        text.upper(),
        text + " end",
        prose(2, 300_000),
        "ONE  TWO",
    ]
    fingerprints = dict(enumerate(map(plain_simhash, texts)))
    expected = find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 3)
    )
    groups = near_duplicate_groups(
        documents(spark, texts).withColumn("fingerprint", lit("x"))
    )
    rows = values(groups, "doc_id", "fingerprint", "component_id")
    unsigned_rows = [
        (i, fingerprint % 2**64, component) for i, fingerprint, component in rows
    ]
    assert unsigned_rows == [(i, fingerprints[i], expected[i]) for i in fingerprints]
    assert expected[12] == 10 and expected[13] == 13


def test_simhash_groups_matches_reference_on_sample_data(spark, data_root):
    path = str(data_root / "sf0.001")
    texts = dict(
        queries.read_table(spark, path, "documents").select("doc_id", "text").collect()
    )
    fingerprints = {doc_id: plain_simhash(text) for doc_id, text in texts.items()}
    expected = find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 3)
    )
    rows = values(
        queries.simhash_groups(spark, path), "doc_id", "fingerprint", "component_id"
    )
    assert rows == [
        (i, f"{fingerprints[i]:016x}", expected[i]) for i in sorted(fingerprints)
    ]


def test_deduplication_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    a, b, c = (prose(seed, 50) for seed in range(3))
    docs = documents(spark, [a, a, a, b, b, c], doc_id=[7, 7, 9, None, 7, None])
    deduplicated = drop_near_duplicates(docs.withColumn("identity", lit("own")))
    assert deduplicated.columns == [*docs.columns, "identity"]
    assert set(values(deduplicated, "doc_id", "text")) == {(7, a), (7, b), (None, c)}
    assert deduplicated.count() == 3


def test_text_column_is_shuffled_once(spark, data_root, as_if_large, capsys):
    docs = queries.read_table(spark, str(data_root / "sf0.001"), "documents")
    drop_near_duplicates(docs).explain("formatted")
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert (
        sum("text#" in columns or "row#" in columns for columns in exchange_inputs) == 1
    )


def test_deduplication_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
