"""Collocation extraction (phrases whose parts mostly co-occur) using a weighted de Bruijn graph.

Edges are the maximum-length n-grams, weighted by count. Each edge connects its prefix node to its
suffix node. When one incoming and one outgoing edge each carry a node's full weight, they are
merged, so a passage that only ever repeats in full is compacted into a single unary path. Its
inner nodes have the same weight as the path and are neither stored nor scored.

Consecutive edges of a unary path always occur one word apart, so their first occurrences are
adjacent. A single sort by that position finds all paths of any length without graph traversal.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_sort,
    call_function,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    lag,
    lit,
    posexplode,
    sequence,
    shiftright,
    size,
    split,
    struct,
    when,
)

from oddsmill.llm.grams import PLACE_BITS, find_frequent_phrases
from oddsmill.operators.ordered import sort_into_blocks, with_running_aggregate
from oddsmill.operators.skew import Lookup
from oddsmill.sources.scratch import stage

# Scores are Dice coefficients in millionths.
SCORE_SCALE = 1_000_000


@dataclass(frozen=True)
class PhraseGraph:
    """The de Bruijn graph of a corpus, restricted to frequent phrases.

    ``paths`` has the ``lang``, ``words`` and ``weight`` of each unary path, and so lists the
    corpus's boilerplate. Paths are split after 4,096 edges. ``shorter`` has the ``lang``,
    ``phrase``, ``length`` and ``weight`` of nodes not inside any path, and of all shorter phrases.
    """

    paths: DataFrame
    shorter: DataFrame
    longest: int

    @classmethod
    def build(
        cls, docs: DataFrame, longest: int = 4, min_count: int = 30
    ) -> PhraseGraph:
        """Build the graph of frequent phrases per ``lang`` from the full ``text`` of ``docs``.

        ASCII letters are lowercased. Texts are split into segments at ``.,;:!?`` and line breaks,
        then into words at spaces and tabs. Phrases may overlap but never cross segments. NULL and
        empty texts have no words, a NULL language becomes ``und``, and rows are not deduplicated.
        Very long texts are processed in chunks without affecting the counts. Empty input yields an
        empty graph. Other columns are not read, so their names cannot collide.
        """
        if longest < 2 or min_count < 1:
            raise ValueError("phrases need at least two words and one occurrence")
        counts = stage(find_frequent_phrases(docs, longest, min_count))
        edges, nodes = (
            counts.filter(col("length") == n) for n in (longest, longest - 1)
        )
        paths = stage(_unary_paths(edges, nodes, longest))
        non_edges = counts.filter(col("length") < longest).drop("anchor")
        shorter = non_edges.join(
            _inner_nodes(paths, longest), ["lang", "phrase"], "left_anti"
        )
        return cls(paths, stage(shorter), longest)

    def counts(self) -> DataFrame:
        """Return the ``lang``, ``phrase``, ``length`` and ``weight`` of every frequent phrase."""
        return self._outer_counts().unionByName(_inner_nodes(self.paths, self.longest))

    def collocations(
        self, most: int | None = None, covered_percent: int = 80
    ) -> DataFrame:
        """Score each language's phrases of two or more words by association strength.

        Splitting a phrase with count ``a`` into two parts with counts ``l`` and ``r`` scores
        floor(2,000,000 a / (l + r)). The lowest-scoring split is used, the leftmost on ties. ``n``
        is the language's total word count. A phrase is dropped if a longer phrase containing it has
        at least ``covered_percent`` of its count. If ``most`` is set, only that many are returned
        per language, with a ``rank`` ordered by score, then count, then the phrase's bytes.
        """
        if not 0 <= covered_percent <= 100:
            raise ValueError("covered_percent must lie between 0 and 100")
        phrases = (
            self._outer_counts().filter("length >= 2").withColumnRenamed("weight", "a")
        )
        is_covered = _to_decimal("cover") * 100 >= _to_decimal("a") * covered_percent
        candidates = phrases.join(
            _max_extension_counts(self.counts()), ["lang", "phrase"], "left"
        )
        scored = self._weakest_cuts(
            candidates.filter(~coalesce(is_covered, lit(False)))
        )
        selected = scored if most is None else _top_k_per_language(scored, most)
        totals = self.shorter.filter("length = 0").select(
            "lang", col("weight").alias("n")
        )
        rank_cols = [] if most is None else ["rank"]
        with_totals = Lookup(totals, "lang").attach(selected, spread_by="phrase")
        return with_totals.select(
            "lang", *rank_cols, "phrase", "a", "l", "r", "n", "score"
        )

    def _outer_counts(self) -> DataFrame:
        """Return phrase counts excluding inner nodes, which are fully covered by their edges."""
        return self.shorter.unionByName(
            _path_ngrams(self.paths, self.longest, margin=0)
        )

    def _weakest_cuts(self, phrases: DataFrame) -> DataFrame:
        cut, length = col("cut"), col("length")
        splits = phrases.withColumn("cut", explode(sequence(lit(1), length - 1)))
        sides = posexplode(array(_slice_phrase(cut), _slice_phrase(cut - length)))
        parts = splits.select("lang", "phrase", "a", "cut", sides.alias("side", "part"))
        part_counts = self.counts().filter(length.between(1, self.longest - 1))
        weights = Lookup(
            part_counts.selectExpr("lang", "phrase AS part", "weight"), "lang", "part"
        )
        left, right = (
            F.max(when(col("side") == side, col("weight"))) for side in (0, 1)
        )
        joined = weights.attach(parts, spread_by="phrase").repartition("lang", "phrase")
        paired = joined.groupBy("lang", "phrase", "a", "cut").agg(
            left.alias("l"), right.alias("r")
        )
        numer = _to_decimal("a") * 2 * SCORE_SCALE
        denom = _to_decimal("l") + _to_decimal("r")
        scored = struct(
            call_function("div", numer, denom).alias("score"), "cut", "l", "r"
        )
        min_scores = paired.groupBy("lang", "phrase", "a").agg(
            F.min(scored).alias("weakest")
        )
        return min_scores.select("lang", "phrase", "a", "weakest.*")


def _unary_paths(edges: DataFrame, nodes: DataFrame, longest: int) -> DataFrame:
    """Merge consecutive edges into paths where both carry the full weight of their shared node."""
    endpoints = {
        "source": _slice_phrase(lit(longest - 1)),
        "target": _slice_phrase(lit(1 - longest)),
    }
    node_weights = nodes.selectExpr(
        "lang", "phrase AS source", "weight", "true AS drains_source"
    )
    joined = edges.withColumns(endpoints).join(
        node_weights, ["lang", "source", "weight"], "left"
    )
    partition_cols = "lang", "weight", "piece"
    window = Window.partitionBy(*partition_cols).orderBy("anchor", "phrase")
    continues_path = col("drains_source") & (
        lag("target").over(window) == col("source")
    )
    path_edges = (
        joined.withColumn("piece", shiftright("anchor", PLACE_BITS))
        .withColumn("begins", ~coalesce(continues_path, lit(False)))
        .withColumn("path", count_if("begins").over(window))
    )
    new_words = when(col("begins"), col("phrase")).otherwise(_slice_phrase(lit(-1)))
    ordered = array_sort(
        collect_list(struct("anchor", "phrase", new_words.alias("added")))
    )
    words = split(array_join(ordered["added"], " "), " ").alias("words")
    return (
        path_edges.groupBy(*partition_cols, "path")
        .agg(words)
        .select("lang", "words", "weight")
    )


def _path_ngrams(paths: DataFrame, length: int, margin: int) -> DataFrame:
    """Return each path's n-grams of ``length`` words, skipping ``margin`` n-grams at each end."""
    last_start = size("words") - length + 1 - margin
    starts = explode(sequence(lit(1 + margin), last_start)).alias("start")
    phrase = array_join(F.slice("words", col("start"), length), " ").alias("phrase")
    exploded = paths.filter(last_start > margin).select("*", starts)
    return exploded.select("lang", phrase, lit(length).alias("length"), "weight")


def _inner_nodes(paths: DataFrame, longest: int) -> DataFrame:
    return _path_ngrams(paths, longest - 1, margin=1)


def _max_extension_counts(counts: DataFrame) -> DataFrame:
    """Return each phrase's highest extension count, which a one-word extension always attains."""
    subphrases = explode(
        array(_slice_phrase(col("length") - 1), _slice_phrase(1 - col("length")))
    )
    covered = counts.filter("length >= 3").select(
        "lang", subphrases.alias("phrase"), "weight"
    )
    return covered.groupBy("lang", "phrase").agg(F.max("weight").alias("cover"))


def _top_k_per_language(scored: DataFrame, most: int) -> DataFrame:
    """Return each language's top phrases, ranked in blocks so no task sorts a whole language."""
    with_sort_keys = scored.withColumns(
        {"by_score": -col("score"), "by_count": -col("a")}
    )
    ordered = sort_into_blocks(with_sort_keys, "lang", "by_score", "by_count", "phrase")
    ranked = with_running_aggregate(ordered, ["lang"], ["place"], lit(1))
    return ranked.withColumnRenamed("running", "rank").filter(col("rank") <= most)


def _slice_phrase(num_words: Column) -> Column:
    """Return the first ``num_words`` words of ``phrase``, or the last ones if negative."""
    return call_function("substring_index", col("phrase"), lit(" "), num_words)


def _to_decimal(col_name: str) -> Column:
    """Cast a count column to decimal so that sums and products can exceed 64 bits."""
    return col(col_name).cast("decimal(20,0)")
