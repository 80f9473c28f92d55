"""Byte-level BPE encoding and decoding, with a compiled lexicon for frequent words.

The corpus's most frequent words are tokenized once and compiled with their ids into a transducer
that executors memory-map. Other words fall back to exact BPE merging, so the lexicon affects only
speed, never the ids. Ids are packed as little-endian uint32, the format that trainers read.

Duplicate texts within one Arrow slice, such as documents upsampled by mixing, are encoded once.
"""

from __future__ import annotations

from functools import partial
from itertools import pairwise

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    length,
    lit,
    octet_length,
    split,
)

from oddsmill.llm.lexicon import Lexicon, compile_lexicon
from oddsmill.llm.ragged import RaggedArray
from oddsmill.llm.texts import Kernel, apply_text_kernel, text_or_empty
from oddsmill.llm.vocabularies import ByteVocabulary, split_words
from oddsmill.sources.scratch import new_scratch_folder, scratch_scope, stage

MAX_LEXICON_WORDS = 1 << 17
MAX_WORD_BYTES = 32
ID_BYTES = 4


def find_frequent_words(
    docs: DataFrame, max_words: int, text_col: str = "text"
) -> list[str]:
    """Return up to ``max_words`` of the most frequent repeated words, excluding ties at the cutoff."""
    word = explode(split(text_or_empty(text_col), " ")).alias("word")
    words_df = docs.select(word).filter(octet_length("word").between(1, MAX_WORD_BYTES))
    with scratch_scope(docs.sparkSession):
        counts_df = stage(words_df.groupBy("word").count().filter("count > 1"))
        # A corpus of n words has fewer than sqrt(2n) distinct frequencies; only the highest matter.
        histogram_df = counts_df.groupBy("count").agg(count("*").alias("words"))
        remaining, cutoff_count = max_words, 0
        for bucket in (
            histogram_df.orderBy(desc("count")).limit(max_words + 1).collect()
        ):
            remaining -= bucket.words
            if remaining < 0:
                cutoff_count = bucket["count"]
                break
        return (
            counts_df.filter(col("count") > cutoff_count).toArrow()["word"].to_pylist()
        )


def encode(
    docs: DataFrame,
    vocabulary_path: str,
    text_col: str = "text",
    lexicon_words: int = MAX_LEXICON_WORDS,
) -> DataFrame:
    """Add packed ``token_ids`` that match the tokenizers library's output for the full text.

    No special tokens are added, and nothing is truncated. Empty and NULL texts produce no ids.
    All rows are kept, including duplicates, and an existing ``token_ids`` column is overwritten.
    An empty input returns an empty DataFrame.
    """
    encoder = once_per_text(
        _build_encoder(docs, ByteVocabulary(vocabulary_path), text_col, lexicon_words)
    )
    return docs.withColumn(
        "token_ids", apply_text_kernel(encoder, "binary", text_or_empty(text_col))
    )


def decode(
    docs: DataFrame, vocabulary_path: str, token_ids_col: str = "token_ids"
) -> DataFrame:
    """Decode packed token ids, including special tokens, into a ``decoded`` text column.

    NULL decodes to an empty string. Unknown ids and a trailing partial id are skipped, and invalid
    UTF-8 bytes become replacement characters. An existing ``decoded`` column is overwritten.
    """
    decoder = partial(_decode_slice, vocabulary=ByteVocabulary(vocabulary_path))
    packed = coalesce(token_ids_col, lit(b""))
    complete_ids = packed.substr(lit(1), length(packed) - length(packed) % ID_BYTES)
    return docs.withColumn(
        "decoded", apply_text_kernel(decoder, "string", complete_ids)
    )


def encode_and_decode(
    docs: DataFrame,
    vocabulary_path: str,
    text_col: str = "text",
    lexicon_words: int = MAX_LEXICON_WORDS,
) -> DataFrame:
    """Add ``token_ids`` and ``decoded``, equivalent to ``encode`` followed by ``decode``.

    Saves memory by using one Python worker per task, where chaining those calls would use two.
    """
    vocabulary = ByteVocabulary(vocabulary_path)
    encoder = _build_encoder(docs, vocabulary, text_col, lexicon_words)

    @once_per_text
    def round_trip(texts: pa.Array) -> pa.Array:
        packed = encoder(texts)
        decoded = _decode_slice(packed, vocabulary)
        return pa.StructArray.from_arrays([packed, decoded], ["ids", "text"])

    result = apply_text_kernel(
        round_trip, "struct<ids binary, text string>", text_or_empty(text_col)
    )
    output_cols = {"token_ids": col("decoded.ids"), "decoded": col("decoded.text")}
    return docs.withColumn("decoded", result).withColumns(output_cols)


def once_per_text(kernel: Kernel) -> Kernel:
    """Wrap ``kernel`` to process only the distinct texts in a slice, without changing results."""

    def apply_to_distinct(texts: pa.Array) -> pa.Array:
        dict_array = texts.dictionary_encode()
        if len(dict_array.dictionary) == len(texts):
            return kernel(texts)
        return kernel(dict_array.dictionary).take(dict_array.indices)

    return apply_to_distinct


def _build_encoder(
    docs: DataFrame, vocabulary: ByteVocabulary, text_col: str, lexicon_words: int
) -> Kernel:
    """Build a kernel that encodes text to packed ids, using a lexicon of frequent words in ``docs``."""
    words = [f" {word}" for word in find_frequent_words(docs, lexicon_words, text_col)]
    lexicon_name = _distribute_lexicon(docs.sparkSession, vocabulary, words)

    def encode_slice(texts: pa.Array) -> pa.Array:
        distinct_words, indices = split_words(texts)
        hit_mask, hit_ids = Lexicon(SparkFiles.get(lexicon_name)).look_up(
            RaggedArray.of_bytes(distinct_words)
        )
        miss_ids = vocabulary.encode_words(distinct_words.filter(~hit_mask).to_pylist())
        ids = (
            hit_ids.mingled(miss_ids, hit_mask)
            .take(indices.values)
            .joined(indices.bounds)
        )
        return RaggedArray(ids.values.astype("<u4"), ids.bounds).to_arrow()

    return encode_slice


def _decode_slice(packed: pa.Array, vocabulary: ByteVocabulary) -> pa.Array:
    id_bytes = RaggedArray.of_bytes(packed)
    text_bytes = vocabulary.spell(
        RaggedArray(id_bytes.values.view("<u4"), id_bytes.bounds // ID_BYTES)
    )
    texts = (
        text.decode(errors="replace") for text in text_bytes.to_arrow().to_pylist()
    )
    return pa.array(texts, pa.string())


def _distribute_lexicon(
    spark: SparkSession, vocabulary: ByteVocabulary, words: list[str]
) -> str:
    """Compile the lexicon and distribute it to all executors, including those that start later."""
    ids = vocabulary.encode_words(words)
    flat_ids = ids.values.tolist()
    ids_per_word = (
        tuple(flat_ids[start:end]) for start, end in pairwise(ids.bounds.tolist())
    )
    lexicon_file = new_scratch_folder(spark, "lexicon")
    lexicon_file.write_bytes(
        compile_lexicon(dict(zip(map(str.encode, words), ids_per_word)))
    )
    spark.sparkContext.addFile(lexicon_file.qualified)
    return lexicon_file.name
