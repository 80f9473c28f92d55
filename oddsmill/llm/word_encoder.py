"""Encode text with the tokenizers library, caching token ids per distinct word."""

from __future__ import annotations

import codecs
import json
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from oddsmill.llm.ragged import RaggedArray, lengths_to_bounds
from oddsmill.llm.vocabularies import byte_alphabet, validate_byte_level

# An encoder's word cache stops growing at this size. Frequent words tend to be cached early.
MAX_CACHE_BYTES = 8 << 20
WORDS_PER_CALL = 1024

# A run of Latin letters with an optional leading space is a single pre-token.
_PLAIN_WORD_PATTERN = r"\A ?[A-Za-zÀ-ÖØ-öø-ɏ]+\z"


def read_tokenizer(path: str) -> str:
    """Return a tokenizer file's JSON text after validating that it describes byte-level BPE."""
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    validate_byte_level(json.loads(tokenizer_json))
    return tokenizer_json


class WordEncoder:
    """A caching encoder that matches ``Tokenizer.encode(text, add_special_tokens=False)``."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # Plain words can skip pre-tokenization, which is almost half of the encoding cost.
        self._model = Tokenizer(self._tokenizer.model)
        self._alphabet = "".join(byte_alphabet())

        added_tokens = {
            i: t.content for i, t in self._tokenizer.get_added_tokens_decoder().items()
        }
        byte_lengths = {
            i: len(token) for token, i in self._tokenizer.get_vocab().items()
        }
        byte_lengths |= {i: len(token.encode()) for i, token in added_tokens.items()}
        self._token_bytes = np.zeros(max(byte_lengths) + 1, np.int64)
        self._token_bytes[list(byte_lengths)] = list(byte_lengths.values())
        self._added = list(added_tokens.values())
        self._added_pairs = [
            a << 8 | b for t in self._added for a, b in pairwise(t.encode())
        ]

        self._known = pa.array([], pa.string())
        self._known_ids = RaggedArray.of_lists([], np.int32)

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text. ``texts`` must not contain nulls."""
        data, bounds = RaggedArray.of_bytes(texts)
        word_bounds = self._edges(data, bounds)
        words = RaggedArray(data, word_bounds).to_arrow(pa.string()).dictionary_encode()
        ids = self._recall(words.dictionary).take(words.indices.to_numpy())
        return ids.joined(np.searchsorted(word_bounds, bounds))

    def _edges(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the offsets of token boundaries that can be inferred from ASCII bytes alone."""
        is_letter = (data | 0x20) - ord("a") < 26
        is_visible = data - ord("!") < 94
        is_newline = data == ord("\n")
        split_mask = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
        split_mask |= is_visible[:-1] & (is_newline | (data == ord(" ")))[1:]
        # The last whitespace character before a letter is split from any preceding whitespace.
        newline_before_letter = is_newline[:-1] & is_letter[1:]
        split_mask |= newline_before_letter
        split_mask[:-1] |= newline_before_letter[1:]
        offsets = np.flatnonzero(split_mask) + 1
        byte_pairs = data[offsets - 1].astype(np.uint16) << 8 | data[offsets]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets[~np.isin(byte_pairs, self._added_pairs)]] = True
        is_boundary[bounds] = True
        return np.flatnonzero(is_boundary)

    def _recall(self, words: pa.Array) -> RaggedArray:
        cache_indices = pc.index_in(words, self._known)
        uncached_words = words.filter(cache_indices.is_null())
        uncached_ids = self._encode_words(uncached_words)
        is_cached = cache_indices.is_valid().to_numpy(zero_copy_only=False)
        ids = self._known_ids.take(cache_indices.drop_null().to_numpy()).mingled(
            uncached_ids, is_cached
        )
        if self._known.nbytes < MAX_CACHE_BYTES:
            self._known = pa.concat_arrays([self._known, uncached_words])
            self._known_ids = self._known_ids.followed_by(uncached_ids)
        return ids

    def _encode_words(self, words: pa.Array) -> RaggedArray:
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN)
        for token in filter(str.isalpha, self._added):
            is_plain = pc.and_not(is_plain, pc.match_substring(words, token))
        plain_bytes = RaggedArray.of_bytes(words.filter(is_plain))
        other_words = words.filter(pc.invert(is_plain))
        mapped_text = codecs.charmap_decode(
            plain_bytes.values.tobytes(), "strict", self._alphabet
        )[0]
        mapped_words = [
            mapped_text[start:end]
            for start, end in pairwise(plain_bytes.bounds.tolist())
        ]
        plain_ids = self._ask(self._model, mapped_words, plain_bytes.bounds)
        other_ids = self._ask(
            self._tokenizer,
            other_words.to_pylist(),
            RaggedArray.of_bytes(other_words).bounds,
        )
        return plain_ids.mingled(other_ids, is_plain.to_numpy(zero_copy_only=False))

    def _ask(
        self, tokenizer: Tokenizer, words: list[str], byte_bounds: np.ndarray
    ) -> RaggedArray:
        """Encode words in batches and split the flat output into token ids per word.

        Tokens cover every input byte, so their byte lengths determine the word boundaries.
        """

        def encode_batch(start: int) -> list[int]:
            batch = [words[start : start + WORDS_PER_CALL]]
            options = {"is_pretokenized": True, "add_special_tokens": False}
            return tokenizer.encode_batch_fast(batch, **options)[0].ids

        encoded_batches = map(encode_batch, range(0, len(words), WORDS_PER_CALL))
        ids = np.fromiter(chain.from_iterable(encoded_batches), np.int32)
        return RaggedArray(
            ids, np.searchsorted(lengths_to_bounds(self._token_bytes[ids]), byte_bounds)
        )
