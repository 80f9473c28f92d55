"""Vector compression using product quantization, with codebooks trained by ball k-means.

Each vector is split into subvectors, and each subvector is encoded as the index of its nearest
centroid. A cluster's points lie in a ball around its centroid. Another centroid can be closer to
one of them only if the hyperplane bisecting the two centroids intersects that ball, which makes it
a neighbour. Points closer than the first such hyperplane form the stable region and need no
comparisons. A point in the annulus between the k-th hyperplane and the next is compared with only
the k nearest neighbours. All arithmetic is on integers, so codes exactly match brute-force search.

Vectors are never shuffled. Each iteration reads the vectors with their codes and checkpoints them
with their new codes to shared storage, so losing an executor reruns only its own tasks. Each task
emits one row of partial sums, and only their total, which is the size of the codebooks, is
collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    array_size,
    col,
    conv,
    flatten,
    from_json,
    get,
    greatest,
    lit,
    posexplode,
    struct,
    substring,
    transform,
)
from pyspark.sql.types import StructType

from oddsmill.llm.ragged import RaggedArray
from oddsmill.llm.texts import limit_arrow_batches
from oddsmill.sources.scratch import new_scratch_folder

# Each centroid index is stored in one byte.
MAX_CODEBOOK_SIZE = 256

_MAX_DISTANCE = np.iinfo(np.int64).max
_ITERATION_SCHEMA = "vector binary, code binary, error long, sums array<long>"


class Assignment(NamedTuple):
    """Each point's nearest centroid, squared distance, and number of other centroids compared."""

    entries: np.ndarray
    distances: np.ndarray
    candidates: np.ndarray


@dataclass(frozen=True)
class QuantizedVectors:
    """``codes`` has one row per vector. ``codebooks`` has axes (subvector, centroid, dimension)."""

    codes: DataFrame
    codebooks: np.ndarray
    scale: int

    @property
    def digest(self) -> str:
        """The SHA-256 of the flattened codebooks, serialized as comma-separated decimals."""
        return sha256(
            ",".join(map(str, self.codebooks.ravel().tolist())).encode()
        ).hexdigest()

    def restore(self, code: str = "code") -> Column:
        """Reconstruct the approximate vector from its code, at the original scale."""
        codebooks = from_json(
            lit(str(self.codebooks.tolist())), "array<array<array<long>>>"
        )

        def decode(codebook: Column, part: Column) -> Column:
            return get(
                codebook, conv(F.hex(substring(code, part + 1, 1)), 16, 10).cast("int")
            )

        return transform(
            flatten(transform(codebooks, decode)), lambda x: x / self.scale
        )


def compress(
    df: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    keep: Sequence[str] = (),
    scale: int = 4096,
    parts: int = 8,
    n_centroids: int = 16,
    rounds: int = 6,
) -> QuantizedVectors:
    """Train codebooks on all vectors, and compute each one's ``code`` and quantization ``error``.

    Each component x is converted to floor(scale * x). Codebooks are initialized from the vectors
    with the smallest ids. Each iteration updates every centroid to the floored mean of its cluster;
    centroids of empty clusters are unchanged. Ties go to the lower index. The code has one byte per
    subvector, and the error is the sum of the subvectors' squared distances.

    Vectors that are NULL, or contain NULL, NaN or infinity, are dropped. The rest are zero-padded
    to the maximum length, rounded up to a multiple of ``parts``. Duplicate rows are all used in
    training and encoded. Rows with the same id are ordered by vector, and NULL ids sort last. With
    fewer vectors than ``n_centroids`` the codebooks are smaller, and empty input returns no rows.
    Only the id and the columns in ``keep`` are passed through, so other names cannot collide; a
    ``code`` or ``error`` among them is replaced. Raises ``ValueError`` if distances could overflow
    64 bits.
    """
    if not 0 < n_centroids <= MAX_CODEBOOK_SIZE or parts < 1 or rounds < 0:
        raise ValueError(
            f"need 1 to {MAX_CODEBOOK_SIZE} entries, a part or more, and 0 rounds or more"
        )
    spark = df.sparkSession
    limit_arrow_batches(spark)
    state = df.select(
        struct(id_column, *keep).alias("row"),
        col(vector_column).cast("array<double>").alias("vector"),
    ).filter(_is_finite(col("vector")))
    sub_dim, storage_dtype = _infer_subvector_layout(state, scale, parts)
    seed_df = state.orderBy(col("row")[id_column].asc_nulls_last(), "vector").limit(
        n_centroids
    )
    seeds = _to_integers(
        seed_df.toArrow()["vector"].combine_chunks(), scale, parts * sub_dim
    )
    codebooks = seeds.reshape(len(seeds), parts, sub_dim).swapaxes(0, 1)

    prev_folder = None
    for remaining in reversed(range(rounds + 1)):
        assigned = _assign(state, codebooks, scale, storage_dtype)
        assigned = assigned if remaining else assigned.drop("vector")
        folder = new_scratch_folder(spark, "vector-codes")
        assigned.write.parquet(folder.path)
        if prev_folder:
            prev_folder.discard()
        checkpoint = spark.read.schema(assigned.schema).parquet(folder.pattern)
        prev_folder = folder
        state = checkpoint.filter(col("code").isNotNull()).drop("sums")
        if remaining:
            codebooks = _update_centroids(codebooks, checkpoint)
    passthrough = [
        col("row")[n].alias(n) for n in (id_column, *keep) if n not in ("code", "error")
    ]
    return QuantizedVectors(
        state.select(*passthrough, "code", "error"), codebooks, scale
    )


def reassign(
    points: np.ndarray, centroids: np.ndarray, owners: np.ndarray
) -> Assignment:
    """Find each point's nearest centroid, starting from its current assignment in ``owners``.

    Each ball's radius is computed from the given points, so it is at most the radius across all
    tasks. A point on a bisecting hyperplane is treated as beyond it, so ties go to the lower index.
    """
    best = owners.astype(np.intp)
    distances = _squared_norm(points - centroids[owners])
    centroid_distances = _squared_norm(centroids[:, None] - centroids[None])
    np.fill_diagonal(centroid_distances, _MAX_DISTANCE)
    neighbour_order = np.argsort(centroid_distances, axis=1, kind="stable")

    n_candidates = np.zeros(len(points), np.intp)
    for cluster in np.flatnonzero(np.bincount(owners)):
        members = np.flatnonzero(owners == cluster)
        # Squared bound (2d)^2: a centroid more than 2d from the current one cannot be closer.
        search_bounds = 4 * distances[members]
        sorted_distances = centroid_distances[cluster, neighbour_order[cluster]]
        neighbour_distances = sorted_distances[sorted_distances <= search_bounds.max()]
        n_candidates[members] = np.searchsorted(
            neighbour_distances, search_bounds, "right"
        )

    active = np.flatnonzero(n_candidates)
    for rank in range(n_candidates.max(initial=0)):
        candidates = neighbour_order[owners[active], rank]
        dist = _squared_norm(points[active] - centroids[candidates])
        best_dist = distances[active]
        is_better = (dist < best_dist) | (
            (dist == best_dist) & (candidates < best[active])
        )
        best[active[is_better]], distances[active[is_better]] = (
            candidates[is_better],
            dist[is_better],
        )
        active = active[n_candidates[active] > rank + 1]
    return Assignment(best, distances, n_candidates)


def _assign(
    state: DataFrame, codebooks: np.ndarray, scale: int, dtype: np.dtype
) -> DataFrame:
    """Return each packed vector with its new code, plus one row of partial ``sums`` per task."""
    parts, n_centroids, sub_dim = codebooks.shape
    has_codes = "code" in state.columns

    def unpack(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the subvectors and their assignments, which all start at centroid 0."""
        if has_codes:
            points = RaggedArray.of_bytes(
                batch["vector"].cast(pa.binary())
            ).values.view(dtype)
            labels = RaggedArray.of_bytes(batch["code"].cast(pa.binary())).values
        else:
            points = _to_integers(batch["vector"], scale, parts * sub_dim)
            labels = np.zeros(len(batch) * parts, np.uint8)
        return points.reshape(len(batch), parts, sub_dim), labels.reshape(
            len(batch), parts
        )

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, n_centroids, sub_dim + 1), np.int64)
        assigned = None
        for batch in filter(len, batches):
            points, labels = unpack(batch)
            codes = np.empty_like(labels)
            errors = np.zeros(len(batch), np.int64)
            for part in range(parts):
                subvectors = points[:, part].astype(np.int64)
                assignment = reassign(subvectors, codebooks[part], labels[:, part])
                codes[:, part] = assignment.entries
                errors += assignment.distances
                for position, values in enumerate([*subvectors.T, 1]):
                    np.add.at(sums[part, :, position], assignment.entries, values)
            assigned = pa.record_batch(
                {
                    "row": batch["row"],
                    "vector": _pack_rows(points.astype(dtype)),
                    "code": _pack_rows(codes),
                    "error": errors,
                    "sums": pa.nulls(len(batch), pa.list_(pa.int64())),
                }
            )
            yield assigned
        if assigned is not None:
            yield pa.RecordBatch.from_pylist([{"sums": sums.ravel()}], assigned.schema)

    schema = StructType(
        [state.schema["row"], *StructType.fromDDL(_ITERATION_SCHEMA)]
    ).toNullable()
    return state.drop("error").mapInArrow(assign_partition, schema)


def _update_centroids(codebooks: np.ndarray, assigned: DataFrame) -> np.ndarray:
    parts, n_centroids, sub_dim = codebooks.shape
    totals = (
        assigned.select(posexplode("sums"))
        .groupBy("pos")
        .agg(F.sum("col").alias("total"))
    )
    sums = (
        totals.toArrow()
        .sort_by("pos")["total"]
        .to_numpy()
        .reshape(parts, n_centroids, sub_dim + 1)
    )
    counts = sums[:, :, -1:]
    return np.where(counts > 0, sums[:, :, :-1] // np.maximum(counts, 1), codebooks)


def _infer_subvector_layout(
    vectors: DataFrame, scale: int, parts: int
) -> tuple[int, np.dtype]:
    """Return the subvector dimension and the smallest integer dtype that fits every component."""
    magnitude = greatest(array_max("vector"), -array_min("vector"))
    max_dim, max_magnitude = vectors.agg(
        F.max(array_size("vector")), F.max(magnitude)
    ).first()
    sub_dim = -(-(max_dim or 0) // parts)
    bound = abs(scale) * (max_magnitude or 0.0) + 1
    if 16 * bound * bound * parts * sub_dim >= _MAX_DISTANCE:
        raise ValueError(
            f"at scale {scale}, components as large as {max_magnitude} overflow 64 bits"
        )
    return sub_dim, np.min_scalar_type(-int(bound) - 1)


def _is_finite(vector: Column) -> Column:
    """Check that no element is NaN or infinite. Returns NULL instead of true if any is NULL."""
    nan, pos_inf, neg_inf = (
        array_contains(vector, float(x)) for x in ("nan", "inf", "-inf")
    )
    return ~(nan | pos_inf | neg_inf)


def _to_integers(vectors: pa.Array, scale: int, length: int) -> np.ndarray:
    points = np.zeros((len(vectors), length), np.int64)
    has_value = np.arange(length) < vectors.value_lengths().to_numpy()[:, None]
    points[has_value] = np.floor(vectors.flatten().to_numpy() * scale)
    return points


def _pack_rows(rows: np.ndarray) -> pa.Array:
    return RaggedArray(rows.ravel(), np.arange(len(rows) + 1) * rows[0].size).to_arrow()


def _squared_norm(differences: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", differences, differences)
