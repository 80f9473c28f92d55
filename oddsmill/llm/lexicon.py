"""A minimal acyclic finite-state transducer (FST) from words to token ids, stored in a flat file.

Each arc consumes one byte or the end-of-word marker and emits zero or more ids. Ids are emitted
as soon as the prefix determines them, so most suffixes emit nothing, and states with identical
arcs are merged (Mihov and Maurel, "Direct construction of minimal acyclic subsequential
transducers", 2000).
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import groupby
from os.path import commonprefix

import numpy as np

from oddsmill.llm.ragged import RaggedArray, lengths_to_bounds, concat_ranges

# An arc's label is 0 for end-of-word, otherwise the byte value plus 1.
_LABELS = 257
_WORD = np.dtype("<i8")

Ids = tuple[int, ...]
Arc = tuple[int, Ids, int]


def compile_lexicon(entries: Mapping[bytes, Ids]) -> bytes:
    """Build the FST and serialize it as the start state, the arc count and four arc columns."""
    states: dict[tuple[Arc, ...], int] = {(): 0}

    def build_state(words: list[bytes], depth: int, num_emitted: int) -> int:
        arcs = []
        for byte, group in groupby(words, lambda word: word[depth : depth + 1]):
            group = list(group)
            prefix_ids = commonprefix([entries[word] for word in group])
            target = build_state(group, depth + 1, len(prefix_ids)) if byte else 0
            arcs.append((byte[0] + 1 if byte else 0, prefix_ids[num_emitted:], target))
        return states.setdefault(tuple(arcs), len(states))

    start_state = build_state(sorted(entries), 0, 0)
    # States are numbered in insertion order, so the keys are already sorted. The last arc is a
    # sentinel that keeps binary search results in bounds.
    arcs = [
        (state * _LABELS + label, ids, target)
        for state, state_arcs in enumerate(states)
        for label, ids, target in state_arcs
    ]
    keys, outputs, targets = zip(*arcs, (len(states) * _LABELS, (), 0))
    ids = RaggedArray.of_lists(outputs, np.int64)
    columns = [[start_state, len(keys)], keys, targets, ids.bounds, ids.values]
    return np.concatenate(columns).astype(_WORD).tobytes()


class Lexicon:
    """A compiled lexicon, memory-mapped so that all tasks on a machine share one copy."""

    def __init__(self, path: str):
        data = np.asarray(np.memmap(path, _WORD, "r"))
        self._start, num_arcs = data[:2]
        columns = np.split(data[2:], [num_arcs, 2 * num_arcs, 3 * num_arcs + 1])
        self._keys, self._targets, self._outputs = *columns[:2], RaggedArray(
            columns[3], columns[2]
        )

    @property
    def states(self) -> int:
        return int(self._keys[-1]) // _LABELS

    def look_up(self, words: RaggedArray) -> tuple[np.ndarray, RaggedArray]:
        """Return a mask of the known words and their token ids, using a vectorized traversal."""
        labels = np.insert(words.values.astype(np.int64) + 1, words.bounds[1:], 0)
        lengths = words.lengths + 1
        starts = lengths_to_bounds(lengths)[:-1]
        path = np.zeros(len(labels), np.int64)
        is_known = np.zeros(words.rows, bool)
        rows = np.arange(words.rows)
        pos = starts
        state = np.full(words.rows, self._start)
        while len(rows):
            search_keys = state * _LABELS + labels[pos]
            path[pos] = arc = np.searchsorted(self._keys, search_keys)
            has_arc = self._keys[arc] == search_keys
            is_end = labels[pos] == 0
            is_known[rows[has_arc & is_end]] = True
            is_active = has_arc & ~is_end
            rows = rows[is_active]
            pos = pos[is_active] + 1
            state = self._targets[arc[is_active]]
        outputs = self._outputs.take(
            path[concat_ranges(starts[is_known], lengths[is_known])]
        )
        return is_known, outputs.joined(lengths_to_bounds(lengths[is_known]))
