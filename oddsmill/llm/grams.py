"""Exact word n-gram counting over a corpus.

Each word starts one n-gram, made up of its language, the word and the following words up to the
maximum length. N-grams that reach the end of a segment (*piece*) early are padded with empty words.
Full n-grams are the edges of a de Bruijn graph; padded ones mark segment ends. A shorter phrase's
count is the total count of its one-word extensions plus the number of segments it ends. Only the
n-grams are therefore shuffled, and all shorter counts are rolled up from them level by level.

N-grams are pre-aggregated within each task and shuffled as compressed blocks, one per bucket. Each
n-gram is partitioned by its shortest non-skewed prefix, so one bucket has the full count of that
prefix and all its extensions. A skewed prefix, such as a language or "of the", is spread across
many buckets, whose subtotals are summed afterwards. If there are so many buckets that blocks would
be too small, the shuffle takes two hops, with another aggregation in between.
"""

from __future__ import annotations

import math
import re
from collections import deque
from collections.abc import Callable, Iterator
from functools import partial
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, desc, lit, octet_length, unhex

from oddsmill.llm.ragged import RaggedArray, positions_in_runs
from oddsmill.llm.texts import limit_arrow_batches, text_or_empty

PIECE_BREAKS = b".,;:!?\n\x0b\x0c\r"
BLANKS = b" \t"

# Chunk size for tokenization, and the approximate amount of text whose n-grams go to one bucket.
STRETCH_BYTES = 3 << 20
BUCKET_BYTES = 4 << 20

# Maximum number of blocks per chunk. One shuffle hop handles 64 GB of text; two handle a petabyte.
FAN_OUT = 1 << 14

# Skewed prefixes are detected from a sample, which affects only partitioning, never the counts.
PLANNING_SHARE = 1 / 128
MOST_CROWDED = 1 << 20

# An anchor encodes a word's corpus position: task, segment, and this many bits of segment offset.
PLACE_BITS = 12
_PIECE_BITS = 28

_SEPARATORS = re.escape(PIECE_BREAKS + BLANKS)
_IS_BREAK = np.isin(np.arange(256), list(PIECE_BREAKS))
_IS_LETTER = ~_IS_BREAK & ~np.isin(np.arange(256), list(BLANKS))
_SPACE = ord(" ")
_FOLDED = np.where(_IS_LETTER, list(bytes(range(256)).lower()), _SPACE).astype(np.uint8)
_EMPTY_WORD = b" "
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_BLOCKS = "bucket long, lane long, words binary, numbers binary"
_COUNTED = "lang string, phrase string, length int, weight long, anchor long"


class NGrams(NamedTuple):
    """N-grams as indices into ``words``: languages in ``fields[0]``, k-th words in ``fields[k]``.

    Each entry in ``words`` ends in a space. An anchor is the position of an n-gram's first
    occurrence.
    """

    words: pa.Array
    fields: list[np.ndarray]
    weights: np.ndarray
    anchors: np.ndarray


def find_frequent_phrases(
    docs: DataFrame, longest: int, min_count: int, unknown_lang: str = "und"
) -> DataFrame:
    """Return phrases of up to ``longest`` words seen at least ``min_count`` times in a language.

    Each row has ``lang``, ``phrase``, ``length`` in words, the count as ``weight``, and the
    ``anchor`` of the first occurrence. The empty phrase holds the language's total word count.
    """
    limit_arrow_batches(docs.sparkSession)
    lang = F.hex(coalesce("lang", lit(unknown_lang)))
    texts = docs.select(
        concat(lang, lit(" ")).cast("binary").alias("lang"),
        concat(text_or_empty("text"), lit("\n")).cast("binary").alias("text"),
    )
    total_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_buckets = total_bytes // BUCKET_BYTES + 1
    extract_ngrams = partial(_iter_ngrams, longest=longest, stretch_bytes=STRETCH_BYTES)
    skewed = _find_skewed_prefixes(texts, extract_ngrams, num_buckets)
    num_hops = next(n for n in count(1) if FAN_OUT**n >= num_buckets)
    fan_out = math.ceil(num_buckets ** (1 / num_hops))

    def partition_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Before the last hop a bucket spans many final ones; the lane salts it to limit group size.
        lane = TaskContext.get().partitionId() % fan_out ** (num_hops - 1)
        for grams in extract_ngrams(batches):
            yield _pack_ngrams(grams, skewed, fan_out, lane)

    def make_rebucket(target_buckets: int) -> Callable[[pa.Table], pa.Table]:
        def rebucket(blocks: pa.Table) -> pa.Table:
            lane = blocks["lane"][0].as_py() // fan_out
            return pa.table(
                _pack_ngrams(_unpack_ngrams(blocks)[0], skewed, target_buckets, lane)
            )

        return rebucket

    def aggregate_bucket(blocks: pa.Table) -> pa.Table:
        return pa.concat_tables(_count_by_level(*_unpack_ngrams(blocks), min_count))

    groups = texts.mapInArrow(partition_ngrams, _BLOCKS).groupBy("bucket", "lane")
    for hop in range(2, num_hops + 1):
        groups = groups.applyInArrow(make_rebucket(fan_out**hop), _BLOCKS).groupBy(
            "bucket", "lane"
        )
    subtotals = groups.applyInArrow(aggregate_bucket, _COUNTED)
    totals = subtotals.groupBy("lang", "phrase", "length").agg(
        F.sum("weight").alias("weight"), F.min("anchor").alias("anchor")
    )
    frequent = totals.where(col("weight") >= min_count)
    return frequent.withColumn("lang", unhex("lang").cast("string"))


def _find_skewed_prefixes(
    texts: DataFrame, extract_ngrams: partial, num_buckets: int
) -> np.ndarray:
    """Return the hashes of prefixes whose n-grams would fill at least an eighth of a bucket."""
    if num_buckets == 1:
        return np.zeros(0, np.int64)

    def count_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for grams in extract_ngrams(batches):
            # All n-grams share the empty prefix, so it holds the total count and sorts first.
            yield pa.record_batch({"prefix": [0], "grams": [len(grams.weights)]})
            for hashes in _prefix_hashes(grams.words, grams.fields[:-1]):
                yield pa.record_batch(
                    [*np.unique(hashes, return_counts=True)], ["prefix", "grams"]
                )

    sample = texts.sample(max(PLANNING_SHARE, 1 / num_buckets), seed=0)
    grouped = sample.mapInArrow(count_prefixes, "prefix long, grams long").groupBy(
        "prefix"
    )
    totals = grouped.agg(F.sum("grams").alias("grams")).where("grams > 1")
    # For each prefix length, at most eight prefixes per bucket can be skewed.
    top_k = totals.orderBy(desc("grams"), "prefix").limit(
        min(32 * num_buckets, MOST_CROWDED)
    )
    prefixes, counts = (column.to_numpy() for column in top_k.toArrow().columns)
    return prefixes[8 * num_buckets * counts >= counts.max(initial=0)]


def _iter_ngrams(
    batches: Iterator[pa.RecordBatch], longest: int, stretch_bytes: int
) -> Iterator[NGrams]:
    """Yield each n-gram once, using word-aligned chunks with lookahead for trailing n-grams."""
    word_tail_re = re.compile(b"[^%b]*" % _SEPARATORS)
    lookahead_re = re.compile(
        b"(?:[%b]+[^%b]+){0,%d}" % (BLANKS, _SEPARATORS, longest - 1)
    )
    segment_id = TaskContext.get().partitionId() << _PIECE_BITS
    for batch in batches:
        data, bounds = RaggedArray.of_bytes(batch["text"].cast(pa.binary()))
        langs = batch["lang"].cast(pa.binary()).dictionary_encode()
        start = 0
        next_position = 0
        while start < len(data):
            stop = word_tail_re.match(
                data.data, min(start + stretch_bytes, len(data))
            ).end()
            lookahead_end = lookahead_re.match(data.data, stop).end()
            words, starts, segments = _tokenize(data[start:lookahead_end])
            if num_words := np.searchsorted(starts, stop - start):
                pad_id = len(words.dictionary)
                word_ids = words.indices.to_numpy()
                words_per_text = np.diff(
                    np.searchsorted(starts[:num_words], bounds - start)
                )
                fields = [
                    np.repeat(langs.indices.to_numpy() + pad_id + 1, words_per_text)
                ]
                word_ids = np.pad(word_ids, (0, longest))
                padded_segments = np.pad(segments, (0, longest))
                for step in range(longest):
                    in_segment = (
                        padded_segments[step : step + num_words] == segments[:num_words]
                    )
                    fields.append(
                        np.where(in_segment, word_ids[step : step + num_words], pad_id)
                    )
                positions = positions_in_runs(
                    np.diff(segments[:num_words], prepend=0) > 0
                )
                positions[segments[:num_words] == 1] += next_position
                positions %= 1 << PLACE_BITS
                segment_ids = segment_id + np.cumsum(positions == 0)
                next_position = positions[-1] + 1
                segment_id = segment_ids[-1]
                vocab_parts = [
                    words.dictionary,
                    pa.array([_EMPTY_WORD]),
                    langs.dictionary,
                ]
                anchors = segment_ids << PLACE_BITS | positions
                yield NGrams(
                    pa.concat_arrays(vocab_parts),
                    fields,
                    np.ones_like(anchors),
                    anchors,
                )
            start = stop
            next_position = next_position if lookahead_end > stop else 0


def _tokenize(data: np.ndarray) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
    """Return the lowercased words, their byte offsets and their 1-based segment numbers."""
    folded = np.append(_FOLDED[data], np.uint8(_SPACE))
    is_letter = folded != _SPACE
    follows_letter = np.append(False, is_letter[:-1])
    starts = np.flatnonzero(is_letter & ~follows_letter)
    segment_starts = np.searchsorted(starts, np.flatnonzero(_IS_BREAK[data]))
    segments = 1 + np.cumsum(
        np.bincount(segment_starts, minlength=len(starts) + 1)[:-1]
    )
    return (
        _dictionary_encode_words(folded[is_letter | follows_letter]),
        starts,
        segments,
    )


def _dictionary_encode_words(word_bytes: np.ndarray) -> pa.DictionaryArray:
    bounds = np.flatnonzero(np.append(True, word_bytes == _SPACE)).astype(np.int32)
    return RaggedArray(word_bytes, bounds).to_arrow().dictionary_encode()


def _prefix_hashes(words: pa.Array, fields: list[np.ndarray]) -> Iterator[np.ndarray]:
    """Yield one hash per n-gram for each prefix length. Hashes are consistent across tasks."""
    vocab = words.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(words)
    )
    hashes = np.zeros(len(fields[0]), np.uint64)
    for field in fields:
        hashes = hashes * _ODD_MULTIPLIER + word_hashes[field]
        yield hashes.view(np.int64)


def _pack_ngrams(
    grams: NGrams, skewed: np.ndarray, num_buckets: int, lane: int
) -> pa.RecordBatch:
    """Aggregate n-grams and compress their words, weights, anchors and depths by bucket.

    An n-gram's depth is its number of skewed prefixes.
    """
    words, fields, weights, anchors = _aggregate_ngrams(grams)
    partition_keys, depths = _compute_partition_keys(words, fields, skewed)
    bucket_ids = (partition_keys % num_buckets).astype(np.min_scalar_type(num_buckets))
    order = np.argsort(bucket_ids, kind="stable")
    buckets, starts = np.unique(bucket_ids[order], return_index=True)
    # Anchors mostly increase within a block, so they compress far better when delta-encoded.
    deltas = np.diff(anchors[order], prepend=0)
    deltas[starts] = anchors[order[starts]]
    numbers = np.column_stack([weights[order], deltas, depths[order]]).astype(
        "<i8", copy=False
    )

    compress = zstandard.ZstdCompressor(level=1).compress
    word_blocks = []
    number_blocks = []
    rows = np.column_stack([field[order] for field in fields])
    for start, stop in pairwise([*starts, len(order)]):
        word_blocks.append(
            compress(RaggedArray.of_bytes(words.take(rows[start:stop].ravel())).values)
        )
        number_blocks.append(compress(numbers[start:stop].view(np.uint8).T.tobytes()))
    columns = [
        buckets.astype(np.int64),
        np.full(len(buckets), lane),
        word_blocks,
        number_blocks,
    ]
    return pa.record_batch(columns, ["bucket", "lane", "words", "numbers"])


def _aggregate_ngrams(grams: NGrams) -> NGrams:
    group_ids, first_rows = deque(_group_by_prefix(grams.fields), maxlen=1).pop()
    fields = [field[first_rows] for field in grams.fields]
    return NGrams(
        grams.words, fields, *_aggregate_groups(group_ids, grams.weights, grams.anchors)
    )


def _compute_partition_keys(
    words: pa.Array, fields: list[np.ndarray], skewed: np.ndarray
) -> list[np.ndarray]:
    """Return the hash of each n-gram's shortest non-skewed prefix, and the n-gram's depth."""
    prefixes = _prefix_hashes(words, fields)
    skew_index = pd.Index(skewed)
    keys = next(prefixes).copy()
    depths = np.zeros(len(keys), np.int16)
    skewed_rows = np.arange(len(keys))
    for hashes in prefixes:
        skewed_rows = skewed_rows[skew_index.get_indexer(keys[skewed_rows]) >= 0]
        keys[skewed_rows] = hashes[skewed_rows]
        depths[skewed_rows] += 1
    return [keys, depths]


def _group_by_prefix(
    fields: list[np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each prefix length, yield each n-gram's group ID and each group's first row index."""
    group_ids = np.zeros(len(fields[0]), np.int64)
    for field in fields:
        group_ids = pd.factorize(
            group_ids * (int(field.max()) + 1) + field, size_hint=len(field)
        )[0]
        yield group_ids, np.flatnonzero(
            np.diff(np.maximum.accumulate(group_ids), prepend=-1)
        )


def _unpack_ngrams(blocks: pa.Table) -> tuple[NGrams, np.ndarray]:
    """Decode compressed blocks into n-grams and their depths."""
    decompress = zstandard.ZstdDecompressor().decompress

    def decode_numbers(block: bytes) -> np.ndarray:
        numbers = (
            np.frombuffer(decompress(block), np.uint8)
            .reshape(3 * 8, -1)
            .T.copy()
            .view("<i8")
        )
        np.cumsum(numbers[:, 1], out=numbers[:, 1])
        return numbers

    weights, anchors, depths = np.concatenate(
        [*map(decode_numbers, blocks["numbers"].to_pylist())]
    ).T
    text = b"".join(map(decompress, blocks["words"].to_pylist()))
    words = _dictionary_encode_words(np.frombuffer(text, np.uint8))
    fields = list(words.indices.to_numpy().reshape(len(weights), -1).T)
    return NGrams(words.dictionary, fields, weights, anchors), depths


def _aggregate_groups(
    group_ids: np.ndarray, weights: np.ndarray, anchors: np.ndarray
) -> list[np.ndarray]:
    """Return the total weight and minimum anchor of each group."""
    totals = np.zeros(group_ids.max() + 1, np.int64)
    min_anchors = np.full_like(totals, np.iinfo(np.int64).max)
    np.add.at(totals, group_ids, weights)
    np.minimum.at(min_anchors, group_ids, anchors)
    return [totals, min_anchors]


def _count_by_level(
    grams: NGrams, depths: np.ndarray, min_count: int
) -> Iterator[pa.Table]:
    """Yield a bucket's frequent phrase counts and all skewed-prefix subtotals, longest first."""
    words, fields, weights, anchors = grams
    vocab = pc.binary_slice(words, 0, -1).cast(pa.string())
    pad_id = pc.index(vocab, "").as_py()
    child_rows = np.arange(len(weights))
    for length, (group_ids, first_rows) in reversed(
        list(enumerate(_group_by_prefix(fields)))
    ):
        # Roll up each phrase's one-word extensions; the padding word accounts for segment ends.
        weights, anchors = _aggregate_groups(group_ids[child_rows], weights, anchors)
        child_rows = first_rows
        is_phrase = (fields[length][first_rows] != pad_id) | (length == 0)
        selected = np.flatnonzero(
            is_phrase & ((weights >= min_count) | (depths[first_rows] > length))
        )
        lang, *parts = (
            vocab.take(field[first_rows[selected]]) for field in fields[: length + 1]
        )
        phrase = (
            pc.binary_join_element_wise(*parts, " ")
            if parts
            else pa.repeat("", len(selected))
        )
        stats = (
            np.full(len(selected), length, np.int32),
            weights[selected],
            anchors[selected],
        )
        yield pa.table(
            [lang, phrase, *stats], ["lang", "phrase", "length", "weight", "anchor"]
        )
