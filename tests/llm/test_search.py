"""Test exact top-k search against a brute-force reference implementation."""

from __future__ import annotations

import math
import random

import duckdb

from oddsmill.llm import queries
from oddsmill.llm.search import quantize, top_k
from tests.helpers import values

SPARSE_VECTORS = "id long, terms array<long>, weights array<long>"


def brute_force_top_k(query_rows: list, items: list, k: int) -> list[tuple]:
    hits = []
    for query_id, *query in query_rows:
        scored = sorted(
            (
                -sum(a * b for s, a in zip(*query) for t, b in zip(*item) if s == t),
                item_id,
            )
            for item_id, *item in items
            if item_id != query_id
        )
        hits += [
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(scored[:k], 1)
        ]
    return sorted(hits)


def run_top_k(spark, query_rows: list, items: list, k: int, **options) -> list[tuple]:
    dfs = (spark.createDataFrame(rows, SPARSE_VECTORS) for rows in (query_rows, items))
    return values(top_k(*dfs, k, **options), "query_id", "rank", "id", "score")


def test_top_k_handles_ties_and_duplicates_across_blocks_and_shards(spark):
    rng = random.Random(1)
    rows = []
    for row_id in range(150):
        terms = [0] * (row_id % 2) + rng.choices(range(60), k=rng.randint(0, 6))
        rows.append((row_id, terms, [rng.randint(-2, 2) for _ in terms]))
    items = rows + rows[3:5] * 9
    result = run_top_k(spark, rows[::7], items, 4, block_size=8, shard_size=50)
    assert result == brute_force_top_k(rows[::7], items, 4)


def test_top_k_handles_duplicate_queries_and_fewer_than_k_items(spark):
    rows = [(1, [0], [2]), (2, [0], [3]), (3, [], [])]
    assert run_top_k(spark, rows[:1] * 2, rows, 5) == [(1, 1, 2, 6), (1, 2, 3, 0)]


def test_large_scores_saturate_instead_of_overflowing(spark):
    items = [(2, [0], [2**20]), (3, [0], [2**62]), (4, [0], [-(2**62)])]
    result = run_top_k(spark, [(1, [0], [2**20])], items, 3)
    assert result == [(1, 1, 3, 2**63 - 1), (1, 2, 2, 2**40), (1, 3, 4, 1 - 2**63)]


def test_top_k_is_empty_when_either_input_has_no_valid_rows(spark):
    invalid_rows = [
        (None, [0], [1]),
        (5, None, None),
        (6, [0], [None]),
        (7, [0, 1], [1]),
    ]
    assert run_top_k(spark, [(1, [0], [1])], invalid_rows, 2) == []
    assert run_top_k(spark, invalid_rows, [(1, [0], [1])], 2) == []


def test_quantize_floors_values_and_drops_invalid_vectors(spark):
    vectors = [[0.5, -0.001], None, [1.0, None], [math.nan], [-math.inf], []]
    rows = [(*row, "clash") for row in enumerate(vectors)]
    df = spark.createDataFrame(rows, "n long, vector array<float>, weights string")
    assert values(quantize(df, "n", "vector", 256), "id", "weights") == [
        (0, [128, -1]),
        (5, []),
    ]


def test_nearest_embeddings_matches_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.1"
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW embeddings AS FROM '{data_dir}/embeddings.parquet'"
        )
        expected = sorted(connection.sql(queries.NEAREST_EMBEDDINGS_SQL).fetchall())
    result = queries.nearest_embeddings(spark, str(data_dir))
    assert values(result, "query_id", "rank", "vec_id", "score") == expected
