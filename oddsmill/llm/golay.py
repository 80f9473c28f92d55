"""Fuzzy hashing with the perfect binary Golay code.

Every 23-bit word is within Hamming distance 3 of exactly one of 4,096 codewords. A word's *indices*
identify the codewords that it and its 23 neighbours decode to; there are either one or six.
Two words within Hamming distance 2 share a neighbour, and therefore an index.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

WORD_BITS, INDEX_BITS, CHECK_BITS = 23, 12, 11
MAX_INDICES = 6

# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR_POLYNOMIAL = 0b110001110101


def _compute_syndrome(words: np.ndarray) -> np.ndarray:
    for bit in reversed(range(CHECK_BITS, WORD_BITS)):
        words = words ^ ((words >> bit) & 1) * (
            GENERATOR_POLYNOMIAL << (bit - CHECK_BITS)
        )
    return words


def _build_index_masks() -> np.ndarray:
    """Build per-syndrome XOR masks that map a word's top 12 bits to its indices, padded with -1."""
    bit_masks = [1 << bit for bit in range(WORD_BITS)]
    errors = np.array(
        [sum(bits) for size in range(4) for bits in combinations(bit_masks, size)]
    )
    error_by_syndrome = errors[np.argsort(_compute_syndrome(errors))]
    probe_masks = np.array([0, *bit_masks])
    syndromes = np.arange(1 << CHECK_BITS)[:, None]
    codeword_masks = (
        probe_masks ^ error_by_syndrome[syndromes ^ _compute_syndrome(probe_masks)]
    )
    index_masks = np.full((len(syndromes), MAX_INDICES), -1, np.int16)
    for syndrome, row in enumerate((codeword_masks >> CHECK_BITS).tolist()):
        distinct = sorted(set(row))
        index_masks[syndrome, : len(distinct)] = distinct
    return index_masks


_INDEX_MASKS = _build_index_masks()


def nearby_indices(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of (position in ``words``, index) for every index of each word."""
    index_masks = _INDEX_MASKS[_compute_syndrome(words)]
    position, slot = np.nonzero(index_masks >= 0)
    return position, (words[position] >> CHECK_BITS) ^ index_masks[position, slot]
