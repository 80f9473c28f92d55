"""Resample sources to match target mixture weights, using capped water-filling.

The word budget is allocated by weight. A source whose allocation exceeds the epoch limit is
capped, and the excess is redistributed among the others until no source is above its cap. A
source with 2.4 epochs then contributes two copies of every document, plus a third copy of
documents sampled in seeded random order until its word count is closest to the target.

Only one narrow row per document is shuffled. The sampling plan has one row per source, so texts
are replicated within their existing partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    count,
    count_if,
    create_map,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    shiftright,
    struct,
    substr,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from oddsmill.operators.ordered import (
    BLOCK_BITS,
    sort_into_blocks,
    with_running_aggregate,
)
from oddsmill.operators.skew import Lookup
from oddsmill.sources.scratch import stage

MAX_EPOCHS = 3

# Maps a source's name and zero-based index to its weight.
Weights = Callable[[Column, Column], Column]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def cycling_weights(*weights: float) -> Weights:
    """Assign weights round-robin to sources sorted by code point, with NULL last."""
    return lambda _, index: get(lit(list(weights)), (index % len(weights)).cast("int"))


def named_weights(weights: Mapping[str, float], default: float = 0) -> Weights:
    """Assign weights by source name, using ``default`` for unlisted and NULL sources."""
    lookup = create_map(
        *(lit(x) for name, w in weights.items() for x in (name, float(w)))
    )
    return lambda source, _: coalesce(
        try_element_at(lookup, source), lit(float(default))
    )


class Mix:
    """A sampling plan for ``docs`` with a budget of ``share`` times their total word count.

    A document's size is its word count, split on ASCII whitespace; NULL and blank texts have size
    0. NULL is treated as a separate source. Sources with no words or zero weight are not sampled,
    and the mix falls short of its budget if all sources are capped. Each source ends up within
    half a document of its target. Sampling hashes the seed, id and text, so it is deterministic
    and rows with the same id and text get the same number of copies. Empty input yields empty
    output. Long texts are never truncated. Other columns are preserved regardless of their names.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: Weights,
        share: float = 1.0,
        max_epochs: float = MAX_EPOCHS,
        seed: int = 0,
    ):
        self._docs, self._seed = docs, seed
        size = regexp_count(coalesce("text", lit("")), lit(_WORD_PATTERN)).cast("long")
        self._sized = stage(docs.select("doc_id", size.alias("size"), *self._keys()))
        sources = _compute_source_weights(self._sized, weights)
        total_words, max_source_docs = sources.agg(
            F.sum("source_size"), F.max("documents")
        ).first()
        cap = col("source_size") * float(max_epochs)
        words_per_weight = _solve_words_per_weight(
            sources, cap, share * (total_words or 0)
        )
        targets = sources.withColumn(
            "target", least(cap, words_per_weight * col("weight"))
        )
        full_epochs = floor(try_divide("target", "source_size"))
        targets = targets.withColumn("whole", coalesce(full_epochs, lit(0)))
        cutoffs = _compute_sampling_cutoffs(self._sized, targets, max_source_docs or 0)
        plan = targets.join(cutoffs, "source_key", "left")
        plan_columns = "source_key", "source_size", "target", "whole", "cutoff"
        self._plan = Lookup(plan.select(*plan_columns), "source_key")

    def report(self) -> DataFrame:
        """Return sampling statistics for each input row.

        Columns: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``copies``.
        """
        sampled_words = (col("copies") * col("size")).alias("taken")
        copies_df = self._with_copies(self._sized)
        return copies_df.select(
            "doc_id", "size", "source_size", "target", sampled_words, "copies"
        )

    def documents(self) -> DataFrame:
        """Return the resampled documents, one row per copy, with their original columns."""
        copies_df = self._with_copies(
            self._docs.select(struct("*").alias("row"), *self._keys())
        )
        repeats = explode(array_repeat(lit(0), col("copies")))
        return copies_df.select("row", repeats).select("row.*")

    def _keys(self) -> tuple[Column, Column]:
        """Return a null-safe join key that sorts by source (NULL last) and the sampling hash."""
        source_key = coalesce(concat(lit("+"), "source"), lit("~"))
        sampling_hash = xxhash64(lit(self._seed), "doc_id", "text")
        return source_key.alias("source_key"), sampling_hash.alias("draw")

    def _with_copies(self, df: DataFrame) -> DataFrame:
        extra_copy = when(col("draw") <= col("cutoff"), 1).otherwise(0)
        joined_df = self._plan.attach(df, spread_by="draw")
        return joined_df.withColumn("copies", (col("whole") + extra_copy).cast("int"))


def _compute_source_weights(doc_sizes: DataFrame, weights: Weights) -> DataFrame:
    sources = doc_sizes.groupBy("source_key").agg(
        F.sum("size").alias("source_size"), count("*").alias("documents")
    )
    ranked_df = with_running_aggregate(
        sort_into_blocks(sources, "source_key"), [], ["place"], lit(1)
    )
    key = col("source_key")
    source = when(key.startswith("+"), substr(key, lit(2)))
    weight = greatest(weights(source, col("running") - 1).cast("double"), lit(0.0))
    return stage(ranked_df.select(*sources.columns, weight.alias("weight")))


def _solve_words_per_weight(sources: DataFrame, cap: Column, budget: float) -> float:
    """Compute the water-filling level: the words per unit of weight for uncapped sources.

    Every iteration except the last caps at least one more source and raises the level.
    """
    level, prev_num_capped = 0.0, None
    while True:
        is_capped = cap <= level * col("weight")
        num_capped, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return level
        level = max(level, (budget - (capped_words or 0)) / uncapped_weight)
        prev_num_capped = num_capped


def _compute_sampling_cutoffs(
    doc_sizes: DataFrame, targets: DataFrame, max_source_docs: int
) -> DataFrame:
    """Return each source's highest sampling hash that gets an extra copy after the full epochs."""
    remainder = col("target") - col("whole") * col("source_size")
    remainders = Lookup(
        targets.select("source_key", remainder.alias("remainder")), "source_key"
    )
    # Hashes are uniform, so their top bits split even the largest source into small blocks.
    prefix_bits = max(8, max_source_docs.bit_length() - BLOCK_BITS)
    sizes_by_hash = doc_sizes.groupBy("source_key", "draw").agg(
        F.sum("size").alias("size")
    )
    blocks = sizes_by_hash.withColumn("block", shiftright("draw", 64 - prefix_bits))
    running_totals = with_running_aggregate(
        blocks, ["source_key"], ["draw"], col("size")
    )
    return (
        remainders.attach(running_totals, spread_by="draw")
        .filter(col("running") - col("size") / 2 < col("remainder"))
        .groupBy("source_key")
        .agg(F.max("draw").alias("cutoff"))
    )
