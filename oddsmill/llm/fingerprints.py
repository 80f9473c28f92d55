"""Document fingerprinting using locally consistent parsing.

A text is parsed into a hierarchy of phrases. At each level, deterministic coin tossing (Cole and
Vishkin, 1986) reduces the symbols to six labels such that adjacent labels differ, and a phrase
starts at every local minimum; runs of one symbol are split into pairs. Each phrase is identified by
a hash of its symbols (its *name*), and these hashes are the symbols of the next level. Boundaries
depend on only a few neighbours, so identical substrings yield identical phrases at any offset,
except near their ends.

A fingerprint is the root hash of the text, followed by a bottom-k sketch of its phrase hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    inline,
    lit,
    lower,
    regexp_extract_all,
    size,
    sort_array,
    substr,
    when,
)

from oddsmill.llm.ragged import RaggedArray, lengths_to_bounds, positions_in_runs
from oddsmill.llm.texts import bytes_or_empty, apply_text_kernel

SKETCH_SIZE = 64

# Unrelated texts in the same language share most phrases shorter than this.
SHORTEST_PHRASE_BYTES = 8

# Coin-tossing rounds needed to reduce 64-bit hashes to six labels: 128, 14, 8, 6.
TOSSES = 4

# Small enough for the lowest level's arrays to fit in the CPU cache.
SLICE_BYTES = 128 << 10

# Longer texts are parsed in windows of this size, without affecting the result.
WINDOW_BYTES = 1 << 20

# A boundary depends on the five preceding symbols. An even size also keeps a run's pairs aligned.
_CONTEXT = 6

_NAME_DIGITS, _HASH_DIGITS = 16, 8


class ParseLevel(NamedTuple):
    """The phrases at one parse level. ``starts`` are byte offsets across all texts in the slice."""

    names: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    is_whole_text: np.ndarray


def fingerprint(text: str | Column) -> Column:
    """Compute a text's fingerprint of at most 528 hex digits. NULL is treated as empty text.

    The result depends only on the text, so equal texts have equal fingerprints. Very long texts
    are parsed in full, one window at a time, using two to three times their size in memory.
    """
    return lower(
        F.hex(
            apply_text_kernel(
                _compute_sketches, "binary", bytes_or_empty(text), SLICE_BYTES
            )
        )
    )


def estimate_similarity(first: str | Column, second: str | Column) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two texts' phrases from their fingerprints.

    Returns 1 for equal fingerprints, including those of empty texts, and NULL if either is NULL.
    """
    left = _extract_sketch_hashes(first)
    right = _extract_sketch_hashes(second)
    sample = F.slice(sort_array(array_union(left, right)), 1, SKETCH_SIZE)
    shared = array_intersect(sample, array_intersect(left, right))
    return when(size(sample) == 0, 1.0).otherwise(size(shared) / size(sample))


def phrases(docs: DataFrame, min_bytes: int = SHORTEST_PHRASE_BYTES) -> DataFrame:
    """Return the ``doc_id``, ``level``, ``start``, ``size`` and ``name`` of each parsed phrase.

    Offsets and sizes are in UTF-8 bytes. Join on ``name`` to find passages shared between
    documents. Empty and NULL texts have no phrases, and columns other than ``doc_id`` and ``text``
    are ignored.
    """

    def extract_phrases(texts: pa.Array) -> pa.Array:
        return _phrase_lists(RaggedArray.of_bytes(texts), min_bytes)

    return_type = "array<struct<level:long,start:long,size:long,name:long>>"
    parsed = apply_text_kernel(
        extract_phrases, return_type, bytes_or_empty("text"), SLICE_BYTES
    )
    return docs.select("doc_id", parsed.alias("parsed")).select(
        "doc_id", inline("parsed")
    )


def parse(texts: RaggedArray) -> Iterator[ParseLevel]:
    """Yield parse levels bottom-up, dropping each text once it is reduced to a single phrase."""
    symbols, starts = texts.values, np.arange(len(texts.values))
    sizes = np.ones(len(symbols), np.int64)
    is_first = np.zeros(len(symbols), bool)
    is_first[texts.bounds[:-1][texts.lengths > 0]] = True
    while len(symbols):
        is_boundary = _find_phrase_starts(symbols, np.flatnonzero(is_first))
        splits = np.flatnonzero(is_boundary)
        symbols, sizes = _hash_phrases(symbols, is_boundary, splits), np.add.reduceat(
            sizes, splits
        )
        starts, is_first = starts[splits], is_first[splits]
        is_root = is_first & np.roll(is_first, -1)
        yield ParseLevel(symbols, starts, sizes, is_root)
        if is_root.any():
            symbols, starts, sizes, is_first = (
                x[~is_root] for x in (symbols, starts, sizes, is_first)
            )


def parse_in_windows(text: np.ndarray) -> Iterator[ParseLevel]:
    """Yield one text's parse levels per window, carrying over each level's incomplete phrase."""
    carryover: list[tuple[np.ndarray, np.ndarray, np.ndarray, int]] = []
    for offset in range(0, len(text), WINDOW_BYTES):
        window = text[offset : offset + WINDOW_BYTES]
        is_last = offset + WINDOW_BYTES >= len(text)
        incoming = (
            window,
            offset + np.arange(len(window)),
            np.ones(len(window), np.int64),
        )
        for height in count():
            if height == len(carryover):
                carryover.append((*(column[:0] for column in incoming), 0))
            *buffered, num_consumed = carryover[height]
            symbols, starts, sizes = map(np.concatenate, zip(buffered, incoming))
            is_boundary = _find_phrase_starts(symbols, np.zeros(1, np.intp))
            splits = num_consumed + np.flatnonzero(is_boundary[num_consumed:])
            stop = len(symbols)
            if not is_last:
                splits, stop = splits[:-1], splits[-1]
            tail = max(stop - _CONTEXT, 0)
            carryover[height] = symbols[tail:], starts[tail:], sizes[tail:], stop - tail
            if not len(splits):
                break
            hashes = _hash_phrases(symbols[:stop], is_boundary[:stop], splits)
            incoming = hashes, starts[splits], np.add.reduceat(sizes[:stop], splits)
            yield ParseLevel(*incoming, is_whole_text=incoming[2] == len(text))
            if incoming[2][0] == len(text):
                return


def _hash_phrases(
    symbols: np.ndarray, is_boundary: np.ndarray, splits: np.ndarray
) -> np.ndarray:
    terms = (symbols + np.uint64(1)) * _PLACE_FACTORS.take(
        positions_in_runs(is_boundary), mode="wrap"
    )
    return _splitmix64(np.add.reduceat(terms, splits))


def _find_phrase_starts(symbols: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    labels = symbols
    for _ in range(TOSSES):
        labels = _deterministic_coin_toss(labels, text_starts)
    is_boundary = (labels < np.roll(labels, 1)) & (labels < np.roll(labels, -1))

    equals_prev = symbols == np.roll(symbols, 1)
    equals_prev[text_starts] = False
    equals_next = np.roll(equals_prev, -1)
    runs = np.flatnonzero(equals_prev | equals_next)
    is_boundary[runs] = (positions_in_runs(~equals_prev[runs]) % 2 == 0) & equals_next[
        runs
    ]

    # Avoid single-symbol phrases at either end of a text so that every level shrinks.
    is_boundary[(text_starts + 1) % len(symbols)] = False
    is_boundary[text_starts - 1] = False
    is_boundary[text_starts] = True
    return is_boundary


def _deterministic_coin_toss(labels: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Encode the index and value of the lowest bit where each label differs from the previous."""
    differences = labels ^ np.roll(labels, 1)
    differences[text_starts] = 1
    lowest_bit = differences & -differences
    return 2 * np.bitwise_count(lowest_bit - 1) + ((labels & lowest_bit) != 0)


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the output function of the SplitMix64 generator."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


_PLACE_FACTORS = _splitmix64(np.arange(1, 33, dtype=np.uint64)) | np.uint64(1)


def _compute_sketches(batch: pa.Array) -> pa.Array:
    texts = RaggedArray.of_bytes(batch)
    root_hashes = np.zeros(texts.rows, ">u8")
    level_keys = [np.empty(0, np.uint64)]
    is_long = texts.rows == 1 and len(texts.values) > WINDOW_BYTES
    for level in parse_in_windows(texts.values) if is_long else parse(texts):
        mask = (level.sizes >= SHORTEST_PHRASE_BYTES) | level.is_whole_text
        hashes = level.names[mask]
        text_ids = _text_indices(texts, level.starts[mask])
        root_hashes[text_ids[level.is_whole_text[mask]]] = hashes[
            level.is_whole_text[mask]
        ]
        level_keys.append(text_ids.astype(np.uint64) << 40 | hashes >> 24)

    keys = np.concatenate(level_keys)
    keys.sort()
    chunks = np.split(keys, np.searchsorted(keys, keys[WINDOW_BYTES::WINDOW_BYTES]))
    partial_sketches = [
        _bottom_k_per_text(_occurrence_hashes(chunk)) for chunk in chunks
    ]
    bottom_k = _bottom_k_per_text(np.concatenate(partial_sketches))

    lengths = np.bincount((bottom_k >> 32).astype(np.int64), minlength=texts.rows)
    values = np.insert(
        bottom_k.astype(">u4"),
        np.repeat(lengths_to_bounds(lengths)[:-1], 2),
        root_hashes.view(">u4"),
    )
    return RaggedArray(values, lengths_to_bounds(lengths + 2)).to_arrow()


def _occurrence_hashes(keys: np.ndarray) -> np.ndarray:
    """Hash each occurrence of a phrase separately so that repeats count towards similarity."""
    occurrence = positions_in_runs(_run_start_mask(keys)).astype(np.uint64)
    return keys >> 40 << 32 | _splitmix64((keys << 24) + occurrence) >> 32


def _bottom_k_per_text(hashes: np.ndarray) -> np.ndarray:
    hashes = np.sort(hashes)
    hashes = hashes[_run_start_mask(hashes)]
    return hashes[positions_in_runs(_run_start_mask(hashes >> 32)) < SKETCH_SIZE]


def _phrase_lists(texts: RaggedArray, min_bytes: int) -> pa.Array:
    level_tables = [np.empty((4, 0), np.int64)]
    for height, level in enumerate(parse(texts), 1):
        heights = np.full_like(level.sizes, height)
        columns = heights, level.starts, level.sizes, level.names.view(np.int64)
        level_tables.append(np.stack(columns)[:, level.sizes >= min_bytes])
    table = np.concatenate(level_tables, axis=1)
    table = table[:, np.argsort(table[1], kind="stable")]
    offsets = np.searchsorted(table[1], texts.bounds).astype(np.int32)
    table[1] -= texts.bounds[_text_indices(texts, table[1])]
    structs = pa.StructArray.from_arrays(
        list(table), ["level", "start", "size", "name"]
    )
    return pa.ListArray.from_arrays(offsets, structs)


def _text_indices(texts: RaggedArray, places: np.ndarray) -> np.ndarray:
    return np.searchsorted(texts.bounds, places, "right") - 1


def _run_start_mask(values: np.ndarray) -> np.ndarray:
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def _extract_sketch_hashes(fingerprint: str | Column) -> Column:
    sketch = substr(fingerprint, lit(_NAME_DIGITS + 1))
    return regexp_extract_all(sketch, lit(f".{{{_HASH_DIGITS}}}"), 0)
