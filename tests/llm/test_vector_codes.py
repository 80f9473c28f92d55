from __future__ import annotations

import math
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from oddsmill.llm import queries
from oddsmill.llm.vector_codes import compress, reassign
from tests.helpers import create_df, values

EMBEDDINGS = "vec_id long, embedding array<float>, label int"


def reference_codes(rows: list[dict]) -> list[tuple]:
    """Compute the expected query rows by brute-force product quantization with Python integers."""
    non_null = (row for row in rows if row["embedding"] is not None)
    valid = [
        r
        for r in non_null
        if all(x is not None and math.isfinite(x) for x in r["embedding"])
    ]
    valid.sort(key=lambda row: (row["vec_id"], row["embedding"]))
    vectors = [[math.floor(4096 * x) for x in row["embedding"]] for row in valid]
    dim = len(vectors[0]) // 8
    codes = [""] * len(valid)
    errors = [0] * len(valid)
    codebooks = []

    def find_nearest_centroid(
        point: list[int], codebook: list[list[int]]
    ) -> tuple[int, int]:
        return min(
            (sum((a - b) ** 2 for a, b in zip(point, c)), i)
            for i, c in enumerate(codebook)
        )

    for subspace in range(8):
        points = [vector[subspace * dim : (subspace + 1) * dim] for vector in vectors]
        codebook = points[:16]
        for _ in range(6):
            assignments = [
                find_nearest_centroid(point, codebook)[1] for point in points
            ]
            for index in set(assignments):
                members = [
                    point
                    for point, cluster in zip(points, assignments)
                    if cluster == index
                ]
                codebook[index] = [
                    sum(column) // len(members) for column in zip(*members)
                ]
        for row_index, point in enumerate(points):
            distance, index = find_nearest_centroid(point, codebook)
            codes[row_index] += f"{index:02x}"
            errors[row_index] += distance
        codebooks += [str(x) for centroid in codebook for x in centroid]
    label_errors = Counter()
    digest = sha256(",".join(codebooks).encode()).hexdigest()
    for row, error in zip(valid, errors):
        label_errors[row["label"]] += error
    encoded = zip(valid, codes, errors)
    return sorted(
        (r["vec_id"], code, e, label_errors[r["label"]], digest)
        for r, code, e in encoded
    )


def check_query(spark, folder):
    result = queries.compressed_embeddings(spark, str(folder))
    assert result.columns == [
        "vec_id",
        "code",
        "error",
        "label_error",
        "codebooks_sha256",
    ]
    rows = pq.read_table(folder / "embeddings.parquet").to_pylist()
    assert values(result, *result.columns) == reference_codes(rows)


def test_compressed_embeddings_matches_reference_k_means_on_sample_data(
    spark, data_root
):
    check_query(spark, data_root / "sf0.01")


@pytest.mark.parametrize("count", [3, 90])
def test_handles_ties_duplicates_nulls_and_small_inputs(
    spark, tmp_path, as_if_large, count
):
    grid = np.random.default_rng(1).integers(-2, 2, (count, 16)) / 4096
    vectors = [
        *grid.tolist(),
        None,
        *([x] + [0.0] * 15 for x in (None, math.nan, -math.inf)),
    ]
    rows = [
        {"vec_id": -n, "embedding": v, "label": n % 3 or None}
        for n, v in enumerate(vectors)
    ]
    df = create_df(spark, EMBEDDINGS, rows + rows[:2] * 3).selectExpr(
        "*", "1 AS code", "2 AS row"
    )
    df.repartition(3).write.parquet(str(tmp_path / "embeddings.parquet"))
    check_query(spark, tmp_path)


@settings(deadline=None, max_examples=300)
@given(
    st.integers(0, 2**32),
    st.integers(1, 9),
    st.integers(1, 3),
    st.sampled_from([2, 5, 1000]),
)
def test_reassign_finds_nearest_centroid_from_any_assignment(
    seed, num_centroids, dim, spread
):
    rng = np.random.default_rng(seed)
    points, centroids = (
        rng.integers(-spread, spread, (n, dim)) for n in (40, num_centroids)
    )
    result = reassign(points, centroids, rng.integers(num_centroids, size=40))
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert result.entries.tolist() == distances.argmin(axis=1).tolist()
    assert result.distances.tolist() == distances.min(axis=1).tolist()


def test_reassign_prunes_candidates_by_distance_to_assigned_centroid():
    centroids = np.array([[10], [0], [-30], [1000]])
    points = np.array([[4], [5], [-14], [-16]])
    result = reassign(points, centroids, owners=np.array([1, 1, 1, 1]))
    assert result.candidates.tolist() == [0, 1, 1, 2]
    assert result.entries.tolist() == [1, 0, 1, 2]


def test_short_vectors_are_zero_padded_and_reconstructed_from_codes(spark):
    vectors = {None: [0.5], 1: [], 2: [0.25, -1.0, 2.0]}
    df = create_df(
        spark, EMBEDDINGS, [{"vec_id": i, "embedding": v} for i, v in vectors.items()]
    )
    compressed = compress(df, parts=2, rounds=1)
    restored = compressed.codes.withColumn("restored", compressed.restore())
    assert values(restored, "vec_id", "code", "error", "restored") == [
        (None, b"\2\0", 0, [0.5, 0, 0, 0]),
        (1, b"\0\0", 0, [0, 0, 0, 0]),
        (2, b"\1\1", 0, [0.25, -1, 2, 0]),
    ]


@pytest.mark.parametrize(
    ("vectors", "errors"), [([], []), ([None], []), ([[], []], [0, 0])]
)
def test_compress_handles_empty_training_data(spark, vectors, errors):
    df = create_df(spark, EMBEDDINGS, [{"vec_id": 1, "embedding": v} for v in vectors])
    assert values(compress(df, rounds=1).codes, "error") == errors


def test_compress_rejects_components_that_would_overflow(spark):
    with pytest.raises(ValueError, match="overflow"):
        compress(create_df(spark, EMBEDDINGS, [{"vec_id": 1, "embedding": [1e30]}]))
