"""Check the large-data paths of the skew-handling operators against plain Python results."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    sort_array,
    spark_partition_id,
    when,
)

from oddsmill.operators import ordered, skew
from oddsmill.operators.components import with_connected_components
from tests.helpers import create_df, settings, values

pytestmark = pytest.mark.usefixtures("as_if_large")


def generate_skewed_readings(count: int, seed: int) -> list[dict]:
    """Generate rows, a third of which share the same key and time."""
    rng = random.Random(seed)
    keys = [None, "hot", "a", f"only {seed}"]
    return [
        (
            {"id": n, "key": "hot", "time": 10}
            if n % 3 == 0
            else {"id": n, "key": rng.choice(keys), "time": rng.randint(-30, 30)}
        )
        for n in range(count)
    ]


def to_df(spark, rows):
    return create_df(spark, "id long, key string, time long", rows)


def test_asof_join(spark):
    left = generate_skewed_readings(150, seed=1)
    right = generate_skewed_readings(60, seed=2)
    order = ("time", "id")
    joined_df = ordered.asof_join(
        to_df(spark, left), to_df(spark, right), ["key"], order, order
    )

    def find_match_id(row):
        earlier = [
            r for r in right if r["key"] == row["key"] and r["time"] <= row["time"]
        ]
        return (
            max(earlier, key=lambda r: (r["time"], r["id"]))["id"] if earlier else None
        )

    assert values(joined_df, "id", "match.id") == [
        (row["id"], find_match_id(row)) for row in left
    ]


def test_block_size_is_bounded_with_skewed_sort_keys(spark):
    blocks_df = ordered.sort_into_blocks(
        to_df(spark, generate_skewed_readings(300, seed=3)), "key", "time", "id"
    )
    assert (
        max(values(blocks_df.groupBy("block").count(), "count"))
        <= 2**ordered.BLOCK_BITS
    )


def test_number_rows(spark):
    rows = generate_skewed_readings(100, seed=4)
    numbered = ordered.number_rows(to_df(spark, rows), "time", "id").collect()
    expected = sorted(rows, key=lambda row: (row["time"], row["id"]))
    assert [(row["rank"], row.id) for row in numbered] == [
        (rank, row["id"]) for rank, row in enumerate(expected, start=1)
    ]


def test_order_statistics(spark):
    rows = generate_skewed_readings(200, seed=5)
    groups = defaultdict(list)
    for row in rows:
        groups[row["key"]].append(row["time"])
    ranks = {
        "first": lambda n: lit(1),
        "p90": lambda n: n * 9 / 10,
        "last": lambda n: n,
    }
    actual = ordered.order_statistics(
        to_df(spark, rows), ["key"], "time", ranks
    ).collect()
    assert {row.key: row[1:] for row in actual} == {
        key: (min(times), sorted(times)[math.ceil(len(times) * 9 / 10) - 1], max(times))
        for key, times in groups.items()
    }


def test_large_lookup_distributes_hot_key_across_partitions(spark):
    df = spark.range(3000).withColumn(
        "key", when(col("id") < 2900, 0).otherwise(col("id"))
    )
    lookup = skew.Lookup(spark.range(2950).selectExpr("id AS key", "id AS fact"), "key")
    assert not lookup.is_small
    with settings(spark, {"spark.sql.shuffle.partitions": "8"}):
        joined_df = lookup.attach(df, spread_by="id")
        rows = joined_df.withColumn("task", spark_partition_id()).collect()
    assert sorted(row.id for row in rows) == list(range(3000))
    assert all(row.fact == (row.key if row.key < 2950 else None) for row in rows)
    assert max(sum(row.task == task for row in rows) for task in range(8)) < 500


@pytest.mark.parametrize(
    "words", [1, 8, skew.SIEVE_WORDS], ids=["overfull", "crowded", "roomy"]
)
def test_bloom_filter_does_not_change_lookup_results(spark, monkeypatch, words):
    monkeypatch.setattr(skew, "SIEVE_WORDS", words)
    key_expr = (
        "CAST(CASE WHEN id % 3 = 0 THEN 20 WHEN id > 9 THEN id END AS INT) AS key"
    )
    df = spark.range(3000).selectExpr("id", key_expr)
    lookup_df = spark.range(0, 3000, 20).selectExpr("id AS key", "-id AS fact")
    rows = (
        skew.Lookup(lookup_df, "key")
        .attach_to_few(df.union(df), spread_by="id")
        .collect()
    )
    assert sorted(row.id for row in rows) == sorted(2 * list(range(3000)))
    expected_by_key = {n: -n for n in range(0, 3000, 20)}
    assert all(row.fact == expected_by_key.get(row.key) for row in rows)
    assert rows[0].asDict().keys() == {"id", "key", "fact"}


def test_bloom_filter_excludes_unmatched_rows_from_join(spark, monkeypatch):
    original_attach = skew.Lookup.attach
    join_input_counts = []

    def count_and_attach(lookup, df, spread_by):
        join_input_counts.append(df.count())
        return original_attach(lookup, df, spread_by)

    monkeypatch.setattr(skew.Lookup, "attach", count_and_attach)
    lookup = skew.Lookup(spark.range(0, 100_000, 100).withColumn("fact", lit(1)), "id")
    joined_df = lookup.attach_to_few(spark.range(100_000), spread_by="id")
    assert tuple(joined_df.agg(F.count("*"), F.sum("fact")).first()) == (100_000, 1000)
    assert 1000 <= join_input_counts[0] < 1010


def test_connected_components_on_long_chain_star_and_degenerate_edges(spark):
    chain = [(n, n + 1) for n in range(100)]
    star = [(200, n) for n in range(201, 300)]
    degenerate_edges = [(300, 300), (301, 302), (302, 301), (301, 302), (303, None)]
    edges = [
        {"node": src, "other": dst} for src, dst in chain + star + degenerate_edges
    ]
    edges_df = create_df(spark, "node long, other long", edges)
    expected = [range(101), range(200, 300), [300], [301, 302], [303], [304]]
    nodes_df = create_df(
        spark, "node long", [{"node": n} for group in expected for n in group]
    )
    components_df = (
        with_connected_components(nodes_df, edges_df)
        .groupBy("component")
        .agg(sort_array(collect_list("node")).alias("members"))
    )
    assert values(components_df, "members") == [list(group) for group in expected]
