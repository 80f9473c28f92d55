"""Vectorized byte-pair encoding (BPE) merges over a batch of sequences.

The sequences are stored in one ragged array. At each step, every sequence merges its lowest-ranked
pair (leftmost on ties), and only the two adjacent pairs are looked up again. A sequence is removed
from the array once it has no mergeable pairs. Long sequences, such as text without spaces, are
first split between all adjacent symbols that no merge can span.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable
from functools import cached_property

import numpy as np
import pandas as pd

from oddsmill.llm.ragged import RaggedArray, lengths_to_bounds

# One merge per step is quadratic in sequence length. Longer sequences that cannot be split, such as
# a run of one character, use a priority queue that applies the same merges in the same order.
MAX_SYNCHRONOUS_LENGTH = 512

_END = 2**31 - 1
_NO_MERGE = np.int64(_END) << 32


class MergeTable:
    """BPE merge rules, mapping each symbol pair to its rank and merged symbol."""

    def __init__(self, merges: Iterable[tuple[int, int, int, int]]):
        left, right, ranks, results = np.array(list(merges), np.int64).reshape(-1, 4).T
        self._pairs = pd.Index(left << 32 | right)
        # Missing pairs get index -1, which selects the trailing _NO_MERGE sentinel.
        self._ranks = np.append(ranks << 32, _NO_MERGE)
        self._results = results

    def merge(self, sequences: RaggedArray) -> RaggedArray:
        """Apply the merge rules to each sequence of base symbols and return the result."""
        if sequences.lengths.max(initial=0) <= MAX_SYNCHRONOUS_LENGTH:
            return self._merge_synchronously(sequences)
        symbols = sequences.values.astype(np.int64)
        can_split = self._seams.get_indexer(symbols[:-1] << 32 | symbols[1:]) < 0
        segment_bounds = np.union1d(sequences.bounds, np.flatnonzero(can_split) + 1)
        merged = self._merge_stretches(RaggedArray(sequences.values, segment_bounds))
        return merged.joined(np.searchsorted(segment_bounds, sequences.bounds))

    @cached_property
    def _seams(self) -> pd.Index:
        """The pairs of adjacent base symbols that at least one merge rule can join."""
        left, right = np.divmod(self._pairs.to_numpy(), 1 << 32)

        def resolve_edge_symbols(side: np.ndarray) -> np.ndarray:
            edge_symbols = np.arange(
                np.max([left, right, self._results], initial=0) + 1
            )
            edge_symbols[self._results] = side
            while (edge_symbols != edge_symbols[edge_symbols]).any():
                edge_symbols = edge_symbols[edge_symbols]
            return edge_symbols

        return pd.Index(
            np.unique(
                resolve_edge_symbols(right)[left] << 32
                | resolve_edge_symbols(left)[right]
            )
        )

    def _merge_stretches(self, sequences: RaggedArray) -> RaggedArray:
        is_short = sequences.lengths <= MAX_SYNCHRONOUS_LENGTH
        if is_short.all():
            return self._merge_synchronously(sequences)
        long = sequences.take(np.flatnonzero(~is_short))
        rows = [
            self._merge_one(row.tolist())
            for row in np.split(long.values, long.bounds[1:-1])
        ]
        short = self._merge_synchronously(sequences.take(np.flatnonzero(is_short)))
        return short.mingled(RaggedArray.of_lists(rows, np.int32), is_short)

    def _entries(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer(left.astype(np.int64) << 32 | right)

    def _merge_synchronously(self, sequences: RaggedArray) -> RaggedArray:
        symbols = np.insert(
            sequences.values.astype(np.int32), sequences.bounds[1:], _END
        )
        rule_ids = self._entries(symbols, np.roll(symbols, -1))
        rows = np.arange(sequences.rows)
        lengths = sequences.lengths + 1
        done_symbols = [symbols[:0]]
        done_rows = [rows[:0]]
        done_lengths = [lengths[:0]]
        while len(rows):
            priorities = self._ranks[rule_ids] + np.arange(len(symbols))
            min_priorities = np.minimum.reduceat(
                priorities, lengths_to_bounds(lengths)[:-1]
            )
            has_merge = min_priorities < _NO_MERGE
            keep_mask = np.repeat(has_merge, lengths)
            done_symbols.append(symbols[~keep_mask])
            done_rows.append(rows[~has_merge])
            done_lengths.append(lengths[~has_merge] - 1)

            pos = min_priorities[has_merge] & 0xFFFFFFFF
            symbols[pos] = self._results[rule_ids[pos]]
            rule_ids[pos] = self._entries(symbols[pos], symbols[pos + 2])
            rule_ids[pos - 1] = self._entries(symbols[pos - 1], symbols[pos])
            keep_mask[pos + 1] = False
            symbols = symbols[keep_mask]
            rule_ids = rule_ids[keep_mask]
            rows = rows[has_merge]
            lengths = lengths[has_merge] - 1
        tokens = np.concatenate(done_symbols)
        merged = RaggedArray(
            tokens[tokens != _END], lengths_to_bounds(np.concatenate(done_lengths))
        )
        return merged.take(np.argsort(np.concatenate(done_rows), kind="stable"))

    @cached_property
    def _by_pair(self) -> dict[int, tuple[int, int]]:
        return dict(
            zip(self._pairs.tolist(), zip(self._ranks.tolist(), self._results.tolist()))
        )

    def _merge_one(self, symbols: list[int]) -> list[int]:
        size, rules = len(symbols), self._by_pair
        symbols.append(_END)
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 2))

        def get_rule(pos: int) -> tuple[int, int] | None:
            return (
                rules.get(symbols[pos] << 32 | symbols[next_pos[pos]])
                if pos >= 0
                else None
            )

        heap = [rule[0] + pos for pos in range(size) if (rule := get_rule(pos))]
        heapq.heapify(heap)
        while heap:
            priority = heapq.heappop(heap)
            pos = priority & 0xFFFFFFFF
            rule = get_rule(pos)
            if not rule or rule[0] + pos != priority:
                continue
            right_pos = next_pos[pos]
            symbols[pos], symbols[right_pos] = rule[1], _END
            next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
            for neighbour in (prev_pos[pos], pos):
                if rule := get_rule(neighbour):
                    heapq.heappush(heap, rule[0] + neighbour)
        return [symbol for symbol in symbols if symbol != _END]
