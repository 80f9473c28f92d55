"""Connected components by randomised contraction.

Each iteration merges every node into the lowest-hash node among itself and its neighbours, then
drops the resulting self-loops. The graph shrinks by a constant factor per iteration regardless of
topology, so a path of a million edges takes about twenty iterations, each cheaper than the last.
See Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from oddsmill.operators.skew import Lookup
from oddsmill.sources.scratch import stage

_ENDPOINT_COLUMNS = ("component", "other")


def with_connected_components(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Label each distinct ``node`` with its connected ``component``.

    ``edges_df`` holds undirected edges between ``node`` and ``other``. Each iteration is staged to
    truncate the lineage, so losing an executor recomputes at most one iteration.
    """
    labelled_df = nodes_df.withColumn("component", col("node"))
    edges_df = _normalize_edges(
        edges_df.select(col("node").alias("component"), "other")
    )
    for seed in count():
        if edges_df.isEmpty():
            return labelled_df
        leader_lookup = Lookup(_choose_leaders(edges_df, seed), "component")
        labelled_df = _apply_merges(leader_lookup, labelled_df, spread_by="node")
        if not leader_lookup.is_small:
            labelled_df = stage(labelled_df)
        reversed_edges_df = _apply_merges(
            leader_lookup, edges_df, spread_by="other"
        ).select(
            col("other").alias("component"), col("component").alias("other"), "link"
        )
        edges_df = _normalize_edges(
            _apply_merges(leader_lookup, reversed_edges_df, spread_by="link")
        )


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    """Deduplicate undirected edges, drop self-loops and add a ``link`` hash for salting."""
    distinct_df = (
        edges_df.filter(col("component") != col("other"))
        .select(
            least(*_ENDPOINT_COLUMNS).alias("component"),
            greatest(*_ENDPOINT_COLUMNS).alias("other"),
        )
        .distinct()
    )
    return stage(distinct_df.withColumn("link", xxhash64(*_ENDPOINT_COLUMNS)))


def _choose_leaders(edges_df: DataFrame, seed: int) -> DataFrame:
    """Return the nodes that merge into a neighbour, with that neighbour as ``leader``."""
    endpoints = (
        struct(xxhash64(lit(seed), name), col(name).alias("node"))
        for name in _ENDPOINT_COLUMNS
    )
    return (
        edges_df.select(
            explode(array(*_ENDPOINT_COLUMNS)).alias("end"),
            least(*endpoints).alias("lowest"),
        )
        .groupBy(col("end").alias("component"))
        .agg(F.min("lowest")["node"].alias("leader"))
        .filter(col("leader") != col("component"))
    )


def _apply_merges(leader_lookup: Lookup, df: DataFrame, spread_by: str) -> DataFrame:
    joined_df = leader_lookup.attach(df, spread_by)
    return joined_df.withColumn("component", coalesce("leader", "component")).drop(
        "leader"
    )
