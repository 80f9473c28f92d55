"""Load published BPE vocabularies into merge tables.

Two formats are supported: byte-level BPE in the ``.json`` format of the tokenizers library, and
SentencePiece BPE with byte fallback in a ``.model`` file. Files that need other features, such as
a normalizer, are rejected because the results would silently differ from the reference library.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from oddsmill.llm.merging import MergeTable
from oddsmill.llm.ragged import RaggedArray, lengths_to_bounds

# Latin, Greek and Cyrillic lie below this code point; their letters are stable across Unicode versions.
_STABLE_CODE_POINT_LIMIT = 0x530


def _stable_chars_in_category(category: str) -> str:
    characters = map(chr, range(_STABLE_CODE_POINT_LIMIT))
    return "".join(
        c for c in characters if unicodedata.category(c).startswith(category)
    )


# The standard byte-level BPE pre-tokenization regex, with explicit character classes for those scripts.
_LETTER = _stable_chars_in_category("L")
_DIGIT = _stable_chars_in_category("N")
_BLANK = r"\t-\r \x85\xa0"
_PRE_TOKEN_PATTERN = re.compile(
    f"'s|'t|'re|'ve|'m|'ll|'d| ?[{_LETTER}]+| ?[{_DIGIT}]+| ?[^{_BLANK}{_LETTER}{_DIGIT}]+"
    f"|[{_BLANK}]+(?![^{_BLANK}])|[{_BLANK}]+"
)

# SentencePiece represents a space with this character.
_SPACE_MARK = "▁"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Words(NamedTuple):
    """Dictionary-encoded words of each text: ``numbers`` holds indices into ``distinct``."""

    distinct: pa.Array
    numbers: RaggedArray


def split_words(texts: pa.Array) -> Words:
    """Split texts where a space follows a visible character. No token spans such a boundary."""
    data, bounds = RaggedArray.of_bytes(texts)
    space_offsets = np.flatnonzero(data == 0x20)
    padded = np.concatenate([np.zeros(3, np.uint8), data])
    third_last = padded[space_offsets]
    second_last = padded[space_offsets + 1]
    last = padded[space_offsets + 2]
    # All non-ASCII whitespace and the space marker have one of these lead bytes in UTF-8.
    maybe_whitespace = (second_last == 0xC2) | (
        (third_last >= 0xE1) & (third_last <= 0xE3)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_offsets[(last > 0x20) & ~maybe_whitespace]] = True
    is_boundary[bounds] = True
    word_bounds = np.flatnonzero(is_boundary)
    words = RaggedArray(data, word_bounds).to_arrow(pa.string()).dictionary_encode()
    return Words(
        words.dictionary,
        RaggedArray(words.indices.to_numpy(), np.searchsorted(word_bounds, bounds)),
    )


class PieceVocabulary:
    """A SentencePiece BPE model. Special tokens such as ``<s>`` are treated as ordinary text."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        ids = [
            i
            for i in range(model.get_piece_size())
            if not any(check(i) for check in special_checks)
        ]
        scores = {model.id_to_piece(i): model.get_score(i) for i in ids}
        probe = "  ﬁA\t "
        _require(model.is_byte(model.piece_to_id("<0x00>")), "byte fallback")
        _require(
            model.normalize(probe) == f" {probe}".replace(" ", _SPACE_MARK),
            "no normalizer",
        )
        _require(
            not any(_SPACE_MARK in p.lstrip(_SPACE_MARK) for p in scores), "word pieces"
        )

        characters = sorted(set(chain.from_iterable(scores)))
        pieces = dict.fromkeys([*characters, *scores])
        symbols = {piece: symbol_id for symbol_id, piece in enumerate(pieces)}
        ranks = {
            score: rank for rank, score in enumerate(sorted(set(scores.values()))[::-1])
        }
        self._table = MergeTable(
            (
                symbols[piece[:split_at]],
                symbols[piece[split_at:]],
                ranks[score],
                symbols[piece],
            )
            for piece, score in scores.items()
            for split_at in range(1, len(piece))
            if piece[:split_at] in symbols and piece[split_at:] in symbols
        )
        self._characters = pd.Index([ord(character) for character in characters])
        # An out-of-vocabulary symbol falls back to one token per byte. The last four entries are
        # for unknown characters of one to four bytes.
        token_counts = [
            1 if piece in scores else len(piece.encode()) for piece in symbols
        ]
        self._costs = np.array([*token_counts, 1, 2, 3, 4])

    def count(self, texts: pa.Array) -> np.ndarray:
        prefixed = pc.if_else(
            pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, "")
        )
        words = split_words(prefixed)
        text = (
            RaggedArray.of_bytes(words.distinct)
            .values.tobytes()
            .decode()
            .replace(" ", _SPACE_MARK)
        )
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64)
        symbols = self._characters.get_indexer(code_points)
        is_unknown = symbols < 0
        extra_bytes = np.searchsorted(
            [0x80, 0x800, 0x10000], code_points[is_unknown], "right"
        )
        symbols[is_unknown] = len(self._costs) - 4 + extra_bytes
        lengths = pc.utf8_length(words.distinct).to_numpy()
        merged = self._table.merge(RaggedArray(symbols, lengths_to_bounds(lengths)))
        tokens_per_word = RaggedArray(self._costs[merged.values], merged.bounds).sums()
        return RaggedArray(
            tokens_per_word[words.numbers.values], words.numbers.bounds
        ).sums()


class ByteVocabulary:
    """A byte-level BPE model. Each added token found in a text is encoded as a single token."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        validate_byte_level(spec)
        vocab = spec["model"]["vocab"]
        merges = (
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        )
        ranks = {(left, right): rank for rank, (left, right) in enumerate(merges)}
        self._table = MergeTable(
            (vocab[left], vocab[right], rank, vocab[left + right])
            for (left, right), rank in ranks.items()
        )
        alphabet = byte_alphabet()
        self._byte_ids = np.array([vocab[char] for char in alphabet], np.int32)

        added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self._added = sorted(added_tokens, key=len, reverse=True)
        self._added_ids = RaggedArray.of_lists(
            [[added_tokens[token]] for token in self._added], np.int32
        )
        added_regex = "|".join(map(re.escape, self._added)) or "(?!)"
        self._added_pattern = re.compile(f"({added_regex})")
        self._unusual = re.compile(
            f"[^\\x00-{chr(_STABLE_CODE_POINT_LIMIT - 1)}]|{added_regex}"
        )

        char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
        id_to_bytes = {
            token_id: token.encode() for token, token_id in added_tokens.items()
        }
        for token, token_id in vocab.items():
            id_to_bytes.setdefault(
                token_id, bytes(char_to_byte[char] for char in token)
            )
        # The last row is an empty sentinel for out-of-range ids.
        rows = [
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 2)
        ]
        self._spellings = RaggedArray.of_lists(rows, np.uint8)

    def count(self, texts: pa.Array) -> np.ndarray:
        words = split_words(texts)
        tokens_per_word = self.encode_words(words.distinct.to_pylist()).lengths
        return RaggedArray(
            tokens_per_word[words.numbers.values], words.numbers.bounds
        ).sums()

    def encode_words(self, words: list[str]) -> RaggedArray:
        """Encode each word as token ids by applying the BPE merges."""
        pre_tokens_by_word = self._pre_tokens(words)
        pre_tokens = pa.array(chain.from_iterable(pre_tokens_by_word), pa.string())
        added_indices = pc.index_in(pre_tokens, pa.array(self._added, pa.string()))
        is_plain = added_indices.is_null()
        plain_bytes = RaggedArray.of_bytes(pre_tokens.filter(is_plain))
        ids = self._table.merge(
            RaggedArray(self._byte_ids[plain_bytes.values], plain_bytes.bounds)
        )
        if ids.rows < len(pre_tokens):
            added_ids = self._added_ids.take(added_indices.drop_null().to_numpy())
            ids = ids.mingled(added_ids, is_plain.to_numpy(zero_copy_only=False))
        return ids.joined(
            lengths_to_bounds(
                np.fromiter(map(len, pre_tokens_by_word), np.int64, len(words))
            )
        )

    def spell(self, ids: RaggedArray) -> RaggedArray:
        """Decode each sequence of token ids to bytes, skipping unknown ids."""
        clipped_ids = np.minimum(ids.values, self._spellings.rows - 1)
        return self._spellings.take(clipped_ids).joined(ids.bounds)

    def _pre_tokens(self, words: list[str]) -> list[list[str]]:
        from tokenizers.pre_tokenizers import ByteLevel

        # Letter classification in other scripts varies by Unicode version, so only the library's
        # own pre-tokenizer is guaranteed to match its output.
        pre_tokenizer = ByteLevel(add_prefix_space=False)

        def fallback_split(word: str) -> Iterator[str]:
            for index, part in enumerate(self._added_pattern.split(word)):
                spans = (
                    [(part, (0, None))]
                    if index % 2
                    else pre_tokenizer.pre_tokenize_str(part)
                )
                yield from (part[start:end] for _, (start, end) in spans)

        needs_fallback = self._unusual.search
        split = _PRE_TOKEN_PATTERN.findall
        return [
            list(fallback_split(word)) if needs_fallback(word) else split(word)
            for word in words
        ]


def load_vocabulary(path: str) -> PieceVocabulary | ByteVocabulary:
    return PieceVocabulary(path) if path.endswith(".model") else ByteVocabulary(path)


def byte_alphabet() -> list[str]:
    """Return each byte's vocabulary character: itself if visible, else the next from U+0100 up."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    replacements = iter(range(0x100, 0x200))
    return [chr(byte if byte in visible else next(replacements)) for byte in range(256)]


def validate_byte_level(spec: dict) -> None:
    """Reject a tokenizer spec whose tokens could span the boundaries used by ``split_words``."""
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    _require(
        model["type"] == "BPE" and not any(map(model.get, unsupported_options)),
        "plain BPE",
    )
    _require(not spec["normalizer"], "no normalizer")
    _require(pre_tokenizer.get("type") == "ByteLevel", "byte-level pre-tokens")
    _require(pre_tokenizer.get("use_regex", True), "the standard split")
    _require(not pre_tokenizer["add_prefix_space"], "no space in front of a text")
    for token in spec["added_tokens"]:
        flags = (
            token["lstrip"],
            token["rstrip"],
            token["single_word"],
            " " in token["content"],
        )
        _require(not any(flags), "added tokens that ignore white space")


def _require(condition: bool, requirement: str) -> None:
    if not condition:
        raise ValueError(f"only vocabularies with {requirement} are supported")
