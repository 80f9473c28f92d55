"""Near-duplicate detection using SimHash and Golay-code fuzzy hashing.

A fingerprint is treated as a ring of ``max_distance + 1`` blocks. If two fingerprints are within
that Hamming distance, then by the pigeonhole principle some block matches exactly, and can be
chosen so that the next two differ in at most two bits in total (Qin and Xiao, "Pigeonring",
VLDB 2018). A blocking key is therefore an exact block plus a Golay index of the 23-bit segment
that follows it. At distance 3 this yields about 21 keys of 28 bits per fingerprint, and
near-duplicates always share at least one.

Fingerprints are deduplicated first, then bucketed by key. Candidate pairs in each bucket are
verified by Hamming distance, and only a spanning forest of the resulting edges is kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from oddsmill.llm.golay import INDEX_BITS, WORD_BITS, nearby_indices
from oddsmill.llm.texts import bytes_or_empty, apply_text_kernel
from oddsmill.operators.components import with_connected_components
from oddsmill.operators.skew import Lookup
from oddsmill.sources.scratch import stage

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42

# Larger buckets are salted into slices of about this size; each pair of slices gets its own bucket.
BUCKET_SIZE = 2048


def simhash(text: str | Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash: the bitwise majority of the XXH64 hashes of the word shingles.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than one
    shingle is treated as a single shingle; NULL or blank text has fingerprint 0.
    """
    kernel = partial(_compute_fingerprints, shingle_words=shingle_words)
    return apply_text_kernel(kernel, "long", bytes_or_empty(text))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the component's min id).

    Documents share a component if they are connected by a chain of fingerprints, each at most
    ``max_distance`` bits from the next. Blank and NULL texts are matched like any other. Duplicate
    rows are preserved, and ``component_id`` is NULL only if every id in the component is NULL.
    Columns other than ``doc_id`` and ``text`` are ignored, and empty input returns no rows. Long
    texts are not truncated.
    """
    return _with_representatives(docs, shingle_words, max_distance, bucket_size).select(
        "identity.doc_id", "fingerprint", col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per component, the one with the smallest id, with all its columns.

    Rows with the same id and text are also deduplicated. See ``near_duplicate_groups`` for details.
    """
    members = _with_representatives(docs, shingle_words, max_distance, BUCKET_SIZE)
    # A single string key lets the window and the join share one shuffle of the texts.
    representatives = members.filter(col("identity") == col("keeper"))
    representative_keys = representatives.select(
        to_json("identity").alias("key")
    ).distinct()
    keyed_docs = docs.select(to_json(_row_key()).alias("key"), struct("*").alias("row"))
    tiebreaker = to_json(col("row").withField("text", lit("")))
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(tiebreaker))
    deduplicated = keyed_docs.withColumn("place", row_number).filter("place = 1")
    return deduplicated.join(representative_keys, "key").select("row.*")


def _row_key() -> Column:
    """Build a key that distinguishes rows with duplicate or NULL ids and sorts by id, NULL last."""
    doc_id = col("doc_id")
    return struct(
        doc_id.isNull().alias("no_id"), doc_id, xxhash64("text").alias("text_hash")
    )


def _with_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int, bucket_size: int
) -> DataFrame:
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    members = stage(docs.select(_row_key().alias("identity"), fingerprint))
    nodes = stage(
        members.groupBy(col("fingerprint").alias("node")).agg(
            F.min("identity").alias("first"), F.count("*").alias("copies")
        )
    )
    edges = find_near_duplicate_edges(nodes.select("node"), max_distance, bucket_size)
    labelled = stage(with_connected_components(nodes, edges))
    components = labelled.groupBy("component").agg(
        F.min("first").alias("keeper"), F.sum("copies").alias("members")
    )
    component_lookup = Lookup(
        components.filter("members > 1").drop("members"), "component"
    )
    duplicates = component_lookup.attach(labelled, spread_by="node", how="inner")
    lookup = Lookup(
        duplicates.select(col("node").alias("fingerprint"), "keeper"), "fingerprint"
    )
    joined = lookup.attach(members, spread_by="identity")
    return joined.withColumn("keeper", coalesce("keeper", "identity"))


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return ``node``-``other`` edges spanning the similarity graph of distinct fingerprints."""
    if not 0 <= max_distance < 32:
        raise ValueError("max_distance must lie between 0 and 31")
    keyed = fingerprints.mapInArrow(
        partial(_keys, blocks=max_distance + 1), "key long, node long"
    )
    sizes = keyed.groupBy("key").count().filter(col("count") > bucket_size)
    hot_keys = Lookup(
        sizes.select("key", ceil(col("count") / bucket_size).alias("n")), "key"
    )
    n_salts = coalesce("n", lit(1))
    salt = pmod(xxhash64("node"), n_salts)
    salted = hot_keys.attach(keyed, spread_by="node").select(
        "key",
        "node",
        salt.alias("own"),
        explode(sequence(lit(0), n_salts - 1)).alias("met"),
    )
    bucket = xxhash64("key", least("own", "met"), greatest("own", "met"))
    return (
        salted.select(bucket.alias("bucket"), "node")
        .repartition("bucket")
        .sortWithinPartitions("bucket", "node")
        .mapInArrow(
            partial(_link_buckets, max_distance=max_distance), "node long, other long"
        )
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    majority_bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(texts.to_pylist()):
        words = text.lower().split()
        shingles = zip(
            *(words[shift:] for shift in range(min(shingle_words, len(words))))
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8"
        )
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        majority_bits[row] = bits.sum(axis=0, dtype=np.uint32) > len(hashes) // 2
    return pa.array(np.packbits(majority_bits, bitorder="little").view("<i8"))


def _keys(batches: Iterator[pa.RecordBatch], blocks: int) -> Iterator[pa.RecordBatch]:
    bounds = [block * 64 // blocks for block in range(blocks + 3)]
    for batch in batches:
        nodes = batch["node"].to_numpy()
        for block in range(blocks):
            start = bounds[block]
            end = bounds[block + 1]
            segment_end = bounds[block + 3]
            block_bits = _extract_rotated_bits(nodes, start, min(end - start, 32))
            segment = _extract_rotated_bits(
                nodes, end % 64, min(segment_end - end, WORD_BITS)
            )
            position, golay_index = nearby_indices(segment)
            keys = ((block << 32 | block_bits[position]) << INDEX_BITS) | golay_index
            yield pa.record_batch([keys, nodes[position]], ["key", "node"])


def _extract_rotated_bits(
    fingerprints: np.ndarray, start: int, width: int
) -> np.ndarray:
    bits = fingerprints.view(np.uint64)
    rotated = (bits >> start) | (bits << (64 - start) % 64)
    return (rotated & ((1 << width) - 1)).astype(np.int64)


def _link_buckets(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield each bucket's edges. Input must be sorted by bucket; a bucket may span batches."""
    buckets = nodes = np.empty(0, np.int64)
    for batch in batches:
        buckets = np.concatenate([buckets, batch["bucket"].to_numpy()])
        nodes = np.concatenate([nodes, batch["node"].to_numpy()])
        last_bucket_start = np.searchsorted(buckets, buckets[-1])
        yield _spanning_edges(
            buckets[:last_bucket_start], nodes[:last_bucket_start], max_distance
        )
        buckets = buckets[last_bucket_start:]
        nodes = nodes[last_bucket_start:]
    yield _spanning_edges(buckets, nodes, max_distance)


def _spanning_edges(
    buckets: np.ndarray, nodes: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    bits = nodes.view(np.uint64)
    left = np.arange(len(nodes))
    root = np.arange(len(nodes))
    for offset in count(1):
        left = left[left + offset < len(nodes)]
        left = left[buckets[left] == buckets[left + offset]]
        if not len(left):
            break
        matches = left[
            np.bitwise_count(bits[left] ^ bits[left + offset]) <= max_distance
        ]
        root = _unite(root, matches, matches + offset)
    has_edge = nodes != nodes[root]
    return pa.record_batch([nodes[has_edge], nodes[root[has_edge]]], ["node", "other"])


def _unite(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge pairs with vectorized union-find. Paths are fully compressed on entry and on return."""
    while (disjoint := root[left] != root[right]).any():
        root_pairs = root[left[disjoint]], root[right[disjoint]]
        root[np.maximum(*root_pairs)] = np.minimum(*root_pairs)
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
    return root
