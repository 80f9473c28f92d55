"""ORC storage for token ids, supporting parallel training reads and single-document lookups.

Documents are range-partitioned and sorted by id into shards, one ORC file each. A row holds the
document id, its token ids as integers (which ORC run-length encodes), and its token offset within
the shard. Files are split into stripes that tasks read independently. The row index stores min/max
statistics for every column per thousand documents, plus a Bloom filter on their ids, so queries by
id or token position read only the row groups that can match.

A manifest with one row per shard records the shard's global token offset. It is written last, so a
folder without it is not a valid store. Texts are shuffled once; token ids are never shuffled.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    greatest,
    least,
    lit,
    spark_partition_id,
    xxhash64,
)

from oddsmill.llm.texts import (
    ARROW_BATCH_BYTES,
    limit_arrow_batches,
    iter_slices,
    text_or_empty,
)
from oddsmill.llm.word_encoder import WordEncoder, read_tokenizer
from oddsmill.operators.ordered import get_block_id, with_running_aggregate
from oddsmill.operators.skew import Lookup
from oddsmill.sources.files import Location

STRIPE_BYTES = 8 << 20
ROWS_PER_INDEX_ENTRY = 1000
BLOOM_FILTER_FPP = 0.01

_ENCODED_SCHEMA = "doc_id long, offset long, n_tokens long, token_ids array<int>"
_STORED_SCHEMA = f"{_ENCODED_SCHEMA}, shard int"
_MANIFEST_SCHEMA = "shard int, first_token long, tokens long, documents long"


@dataclass(frozen=True)
class TokenStore:
    """A tokenized dataset stored as ORC shards and a manifest under ``folder``.

    All read methods return ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and
    ``token_ids``.
    """

    folder: Location

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        eos_id: int = 0,
        shards: int | None = None,
        stripe_bytes: int = STRIPE_BYTES,
    ) -> TokenStore:
        """Tokenize each row's ``text``, append ``eos_id``, and write rows sorted by ``doc_id``.

        NULL and empty texts are stored as just the EOS token, and texts are never split or
        truncated. Duplicate rows are preserved. Rows with the same id are ordered by text hash, and
        NULL ids sort last. Empty input creates an empty store. Other columns are not read, so their
        names cannot collide. ``shards`` defaults to the number of shuffle partitions. The folder
        must not already contain a store; existing data is never overwritten.
        """
        text = text_or_empty("text")
        df = docs.select(col("doc_id").cast("long"), text.alias("text"))
        sort_keys = asc_nulls_last("doc_id"), xxhash64("text")
        partitioned = df.repartitionByRange(*([shards] if shards else []), *sort_keys)
        encoded = _encode(
            partitioned.sortWithinPartitions(*sort_keys), tokenizer_path, eos_id
        )
        options = {
            "compression": "zstd",
            "orc.write.format": "0.12",
            "orc.stripe.size": stripe_bytes,
            "orc.rows.between.memory.checks": ROWS_PER_INDEX_ENTRY,
            "orc.row.index.stride": ROWS_PER_INDEX_ENTRY,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": BLOOM_FILTER_FPP,
        }
        writer = encoded.withColumn("shard", spark_partition_id()).write.options(
            **options
        )
        writer.orc((self.folder / "shards").path)

        shard_sizes = (
            self._rows()
            .groupBy("shard")
            .agg(F.sum("n_tokens").alias("tokens"), count("*").alias("documents"))
        )
        blocks = shard_sizes.withColumn("block", get_block_id("shard"))
        running_totals = with_running_aggregate(blocks, [], ["shard"], col("tokens"))
        first_token = (col("running") - col("tokens")).alias("first_token")
        manifest = running_totals.select("shard", first_token, "tokens", "documents")
        manifest.write.orc((self.folder / "manifest").path)
        return self

    def manifest(self) -> DataFrame:
        """Read the ``first_token`` offset and ``tokens`` and ``documents`` counts per ``shard``."""
        return self.folder.spark.read.schema(_MANIFEST_SCHEMA).orc(
            (self.folder / "manifest").pattern
        )

    def read(self) -> DataFrame:
        """Read all documents. Spark splits the files across tasks at stripe boundaries."""
        return self._with_starts(self._rows())

    def look_up(self, doc_ids: Iterable[int]) -> DataFrame:
        """Read documents by id, pruning row groups with min/max statistics and Bloom filters."""
        return self._with_starts(self._rows().filter(col("doc_id").isin(list(doc_ids))))

    def span(self, start: int, stop: int) -> DataFrame:
        """Read the tokens at global positions ``[start, stop)``, as one slice per document."""
        shard_start = col("first_token")
        shard_end = col("first_token") + col("tokens")
        shards = self.manifest().filter((shard_start < stop) & (shard_end > start))
        bounds = shards.agg(
            F.min("shard"), F.max("shard"), F.min(shard_start), F.max(shard_start)
        ).first()
        min_shard, max_shard, min_base, max_base = (value or 0 for value in bounds)
        shard = col("shard")
        offset = col("offset")
        df = self._rows()
        preceding = df.filter((shard == min_shard) & (offset <= start - min_base))
        first_doc_offset = preceding.agg(F.max(offset)).first()[0] or 0
        df = df.filter(
            (shard > min_shard) | ((shard == min_shard) & (offset >= first_doc_offset))
        )
        df = df.filter(
            (shard < max_shard) | ((shard == max_shard) & (offset < stop - max_base))
        )
        slice_start = greatest("start", lit(start))
        length = least(col("start") + col("n_tokens"), lit(stop)) - slice_start
        ids = F.slice(
            "token_ids",
            (slice_start - col("start") + 1).cast("int"),
            length.cast("int"),
        )
        sliced_columns = {"start": slice_start, "n_tokens": length, "token_ids": ids}
        return self._with_starts(df).filter(length > 0).withColumns(sliced_columns)

    def _rows(self) -> DataFrame:
        return self.folder.spark.read.schema(_STORED_SCHEMA).orc(
            (self.folder / "shards").pattern
        )

    def _with_starts(self, df: DataFrame) -> DataFrame:
        shard_offsets = Lookup(self.manifest().select("shard", "first_token"), "shard")
        start = (col("first_token") + col("offset")).alias("start")
        joined = shard_offsets.attach(df, spread_by="offset")
        return joined.select("doc_id", start, "n_tokens", "token_ids")


def _encode(docs: DataFrame, tokenizer_path: str, eos_id: int) -> DataFrame:
    limit_arrow_batches(docs.sparkSession)
    tokenizer_definition = read_tokenizer(tokenizer_path)

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer threading, since Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder, offset = None, 0
        for batch in batches:
            encoder = encoder or WordEncoder(tokenizer_definition)
            row_index = 0
            for texts in iter_slices(batch["text"], 2 * ARROW_BATCH_BYTES):
                ids = encoder.encode(texts)
                with_eos = np.insert(ids.values, ids.bounds[1:], eos_id)
                bounds = ids.bounds + np.arange(len(ids.bounds))
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].slice(row_index, len(texts)),
                        "offset": offset + bounds[:-1],
                        "n_tokens": np.diff(bounds),
                        "token_ids": pa.ListArray.from_arrays(
                            bounds.astype(np.int32), with_eos
                        ),
                    }
                )
                offset = offset + bounds[-1]
                row_index = row_index + len(texts)

    return docs.mapInArrow(encode_shard, _ENCODED_SCHEMA)
