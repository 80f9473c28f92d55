"""Exact top-k search by inner product, with term-at-a-time accumulation.

Queries are partitioned into blocks and items into shards, and each (block, shard) pair forms a cell
of bounded size. Each cell builds an inverted index of its items, accumulates scores term by term
in a dense array, and selects a local top k per query. The local results are then merged. Nothing is
broadcast, so both sides may be of any size.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    concat,
    count,
    desc,
    explode,
    floor,
    forall,
    isnan,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

from oddsmill.llm.ragged import lengths_to_bounds

QUERIES_PER_BLOCK = 8192
ITEMS_PER_SHARD = 8192

# Queries scored together, sized so that their scores fit in the CPU cache.
QUERIES_PER_TILE = 16

# Posting lists covering at least this fraction of a shard are stored densely to avoid indexed adds.
DENSITY_THRESHOLD = 1 / 8

_LONG = np.iinfo(np.int64)
_HITS_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("id", pa.int64()), ("score", pa.int64())]
)


def quantize(
    vectors: DataFrame, id_column: str, vector_column: str, scale: int
) -> DataFrame:
    """Convert dense vectors to ``top_k`` input, quantizing each component to ``floor(scale * x)``.

    Vectors that are NULL or contain a NULL, NaN or infinite component are dropped.
    """
    dense = col(vector_column).cast("array<double>")
    is_valid = forall(
        dense, lambda x: x.isNotNull() & ~isnan(x) & (F.abs(x) < math.inf)
    )
    return vectors.filter(is_valid).select(
        col(id_column).cast("long").alias("id"),
        transform(dense, lambda _, position: position.cast("long")).alias("terms"),
        transform(dense, lambda x: floor(x * scale)).alias("weights"),
    )


def top_k(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    exclude_self: bool = True,
    block_size: int = QUERIES_PER_BLOCK,
    shard_size: int = ITEMS_PER_SHARD,
) -> DataFrame:
    """Return the top ``k`` items per query as ``query_id``, ``rank``, ``id`` and ``score``.

    Both inputs hold sparse vectors: an ``id`` and equal-length integer arrays ``terms`` and
    ``weights``. Other columns are ignored, and rows with a NULL in any of the three are dropped.
    Items that share no term with a query score 0, and ties go to the smaller id. With
    ``exclude_self``, items with the query's id are excluded. Duplicate items are ranked
    separately; queries are deduplicated by id, keeping the greatest vector. Scores are clamped to
    the 64-bit range. If either input is empty, the result is empty.
    """
    unique_queries = (
        _filter_valid_rows(queries)
        .groupBy("id")
        .agg(F.max(struct("terms", "weights")).alias("vector"))
    )
    unique_items = (
        _filter_valid_rows(items)
        .groupBy("id", "terms", "weights")
        .agg(count("*").alias("copies"))
    )
    num_blocks = max(1, math.ceil(_filter_valid_rows(queries).count() / block_size))
    num_shards = max(1, math.ceil(_filter_valid_rows(items).count() / shard_size))
    query_cells = unique_queries.select(
        "id",
        "vector.*",
        _hash_partition_id(num_blocks, "id").alias("block"),
        _explode_partition_ids(num_shards).alias("shard"),
    )
    item_cells = unique_items.select(
        "*",
        _explode_partition_ids(num_blocks).alias("block"),
        _hash_partition_id(num_shards, "id", "weights").alias("shard"),
    )

    def search(cell_queries: pa.Table, cell_items: pa.Table) -> pa.Table:
        return _search_cell(cell_queries, cell_items, k, exclude_self)

    hits = (
        query_cells.groupBy("block", "shard")
        .cogroup(item_cells.groupBy("block", "shard"))
        .applyInArrow(search, "query_id long, id long, score long")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    return hits.select("query_id", rank.alias("rank"), "id", "score").filter(
        col("rank") <= k
    )


def _filter_valid_rows(df: DataFrame) -> DataFrame:
    array_columns = (col(name).cast("array<long>") for name in ("terms", "weights"))
    typed = df.select(col("id").cast("long"), *array_columns)
    has_no_nulls = size(array_compact(concat("terms", "weights"))) == 2 * size("terms")
    return typed.filter(
        col("id").isNotNull() & (size("terms") == size("weights")) & has_no_nulls
    )


def _hash_partition_id(num_partitions: int, *columns: str) -> Column:
    return pmod(xxhash64(*columns), lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(num_partitions - 1)))


class _Postings:
    """Inverted index mapping each term to the rows that contain it and its weight in each."""

    def __init__(self, table: pa.Table, dtype: type):
        term_lists = table["terms"].combine_chunks()
        terms = term_lists.flatten().to_numpy()
        rows = term_lists.value_parent_indices().to_numpy()
        weights = table["weights"].combine_chunks().flatten().to_numpy().astype(dtype)
        order = np.lexsort((rows, terms))
        terms = terms[order]
        rows = rows[order]
        weights = weights[order]
        # Sum the weights of duplicate terms within a row.
        is_group_start = np.ones(len(terms), bool)
        is_group_start[1:] = (terms[1:] != terms[:-1]) | (rows[1:] != rows[:-1])
        starts = np.flatnonzero(is_group_start)
        self.terms, counts = np.unique(terms[starts], return_counts=True)
        self.bounds = lengths_to_bounds(counts)
        self.rows = rows[starts]
        self.weights = np.add.reduceat(weights, starts, dtype=dtype)
        self.size = table.num_rows

    def of(self, term_idx: int) -> tuple[np.ndarray, np.ndarray]:
        span = slice(self.bounds[term_idx], self.bounds[term_idx + 1])
        return self.rows[span], self.weights[span]

    def dense_lists(self) -> dict[int, np.ndarray]:
        """Return the long posting lists as dense weight vectors, keyed by term index."""
        dense = {}
        for term_idx in np.flatnonzero(
            np.diff(self.bounds) >= DENSITY_THRESHOLD * self.size
        ):
            rows, weights = self.of(term_idx)
            dense[term_idx] = np.zeros(self.size, weights.dtype)
            dense[term_idx][rows] = weights
        return dense


def _search_cell(
    queries: pa.Table, items: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    if not queries.num_rows or not items.num_rows:
        return _HITS_SCHEMA.empty_table()
    items = items.sort_by("id")
    items = items.take(
        np.repeat(np.arange(len(items)), np.minimum(items["copies"].to_numpy(), k))
    )
    dtype = _score_type(queries, items)
    postings = _Postings(items, dtype)
    score_queries = partial(_accumulate_scores, postings, postings.dense_lists(), dtype)
    item_ids, hits = items["id"].to_numpy(), []
    for start in range(0, queries.num_rows, QUERIES_PER_TILE):
        tile = queries.slice(start, QUERIES_PER_TILE)
        query_ids = tile["id"].to_numpy()
        scores = score_queries(_Postings(tile, dtype))
        if dtype is object:
            scores = np.clip(scores, _LONG.min + 1, _LONG.max).astype(np.int64)
        excluded_score = np.iinfo(scores.dtype).min
        if exclude_self:
            scores[query_ids[:, None] == item_ids] = excluded_score
        rows, columns = np.nonzero(_top_k_mask(scores, k) & (scores != excluded_score))
        hits.append(
            pa.table(
                [query_ids[rows], item_ids[columns], scores[rows, columns]],
                _HITS_SCHEMA.names,
            )
        )
    return pa.concat_tables(hits).cast(_HITS_SCHEMA)


def _score_type(queries: pa.Table, items: pa.Table) -> type:
    """Return the narrowest dtype that holds every score in this cell without overflow."""

    def max_l1_norm(table: pa.Table) -> float:
        weight_lists = table["weights"].combine_chunks()
        abs_weights = np.abs(weight_lists.flatten().to_numpy().astype(float))
        return np.bincount(
            weight_lists.value_parent_indices().to_numpy(), abs_weights
        ).max(initial=1)

    upper_bound = max_l1_norm(queries) * max_l1_norm(items)
    return (
        np.int32 if upper_bound < 2**30 else np.int64 if upper_bound < 2**62 else object
    )


def _accumulate_scores(
    items: _Postings, dense: dict[int, np.ndarray], dtype: type, queries: _Postings
) -> np.ndarray:
    scores = np.zeros((queries.size, items.size), dtype)
    _, query_term_indices, item_term_indices = np.intersect1d(
        queries.terms, items.terms, True, return_indices=True
    )
    for query_term_idx, item_term_idx in zip(query_term_indices, item_term_indices):
        rows, query_weights = queries.of(query_term_idx)
        if item_term_idx not in dense:
            columns, item_weights = items.of(item_term_idx)
            scores[np.ix_(rows, columns)] += np.outer(query_weights, item_weights)
        elif len(rows) == queries.size:
            scores += np.outer(query_weights, dense[item_term_idx])
        else:
            scores[rows] += np.outer(query_weights, dense[item_term_idx])
    return scores


def _top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the ``k`` highest scores per row, breaking ties by lowest column index."""
    kth = max(0, scores.shape[1] - k)
    threshold = np.partition(scores, kth, axis=1)[:, [kth]]
    is_above = scores > threshold
    is_tied = scores == threshold
    return is_above | (
        is_tied & (is_tied.cumsum(axis=1) <= k - is_above.sum(axis=1, keepdims=True))
    )
