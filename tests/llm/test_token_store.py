from __future__ import annotations

import struct
import zlib
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyarrow import orc
from pyspark.errors import AnalysisException
from pyspark.sql.functions import spark_partition_id
from tokenizers import Tokenizer

from oddsmill.llm import queries
from oddsmill.llm.token_store import TokenStore
from oddsmill.llm.vocabularies import tokenizer_file
from oddsmill.llm.word_encoder import WordEncoder, read_tokenizer
from oddsmill.sources.files import Location
from tests.helpers import count_scanned_rows, settings, values
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose

DOCUMENTS = 8000
FRAGMENTS = [
    *" \n\t\r'.<|>1é×ß語\x00\x1c\x85\xa0",
    "  ",
    "s",
    "re",
    "The",
    "<|endoftext|>",
    "😀",
]


def get_vocabulary_file() -> str:
    return tokenizer_file(queries.ENCODING_VOCABULARY)


@cache
def both_encoders() -> tuple[Tokenizer, WordEncoder]:
    return Tokenizer.from_file(get_vocabulary_file()), WordEncoder(
        read_tokenizer(get_vocabulary_file())
    )


def reference_token_ids(text: str | None) -> list[int]:
    return [*both_encoders()[0].encode(text or "", add_special_tokens=False).ids, 0]


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory) -> TokenStore:
    """Build a single-shard token store with even document IDs and many ORC stripes."""
    texts = [prose(seed, 30) for seed in range(DOCUMENTS)]
    docs = documents(spark, texts, doc_id=range(0, 2 * DOCUMENTS, 2))
    location = Location(spark, str(tmp_path_factory.mktemp("tokens")))
    return TokenStore(location).write(
        docs, get_vocabulary_file(), shards=1, stripe_bytes=1 << 16
    )


@examples(deadline=None, max_examples=500)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=4)
)
def test_word_encoder_matches_reference_tokenizer(texts):
    ids, offsets = both_encoders()[1].encode(pa.array(texts, pa.string()))
    actual = [[*ids[start:end], 0] for start, end in zip(offsets, offsets[1:])]
    assert actual == [reference_token_ids(text) for text in texts]


def check_query(spark, folder):
    expected, start = [], 0
    for doc in (
        pq.read_table(folder / "documents.parquet").sort_by("doc_id").to_pylist()
    ):
        ids = reference_token_ids(doc["text"])
        packed = struct.pack(f"<{len(ids)}I", *ids)
        expected.append((doc["doc_id"], start, len(ids), zlib.crc32(packed)))
        start += len(ids)
    result = queries.stored_tokens(spark, str(folder))
    assert result.dtypes == [
        (n, "bigint") for n in ("doc_id", "start", "n_tokens", "ids_crc32")
    ]
    assert [tuple(row) for row in result.orderBy("start").collect()] == expected


def test_stored_tokens_matches_reference_on_sample_data(spark, data_root):
    check_query(spark, data_root / "sf0.001")


def test_stores_edge_case_long_and_duplicate_rows_across_shards(
    spark, tmp_path, as_if_large
):
    texts = [*EDGE_CASE_TEXTS, prose(1, 100_000), "twice", "twice", "without an id"]
    ids = [*range(50, 50 - len(EDGE_CASE_TEXTS), -1), -(2**62), 45_000, 45_000, None]
    docs = documents(spark, texts, doc_id=ids).selectExpr(
        "*", "1 AS shard", "'x' AS offset"
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    check_query(spark, tmp_path)


def test_empty_input_creates_empty_store(spark, tmp_path):
    empty_store = TokenStore(Location(spark, str(tmp_path))).write(
        documents(spark, []), get_vocabulary_file()
    )
    assert empty_store.read().count() == empty_store.span(0, 9).count() == 0


def test_write_fails_if_store_exists(spark, store):
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        store.write(documents(spark, ["other"]), get_vocabulary_file())


def test_pyarrow_reads_sorted_orc_stripes_with_row_index(store):
    (path,) = Path(store.folder.path).glob("shards/*.orc")
    reader = orc.ORCFile(path)
    assert (
        reader.nstripes > 3
        and reader.row_index_stride == 1000
        and reader.file_version == "0.12"
    )
    assert reader.read(["doc_id"])["doc_id"].to_pylist() == list(
        range(0, 2 * DOCUMENTS, 2)
    )
    assert reader.read_stripe(0)["token_ids"][3].as_py() == reference_token_ids(
        prose(3, 30)
    )


def test_single_orc_file_is_split_across_partitions(spark, store):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "64k"}):
        partition_counts = store.read().groupBy(spark_partition_id()).count()
        counts = values(partition_counts, "count")
    assert len(counts) > 3 and sum(counts) == DOCUMENTS


def test_lookup_scans_one_row_group_and_none_for_missing_id(spark, store):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        result = store.look_up([5000])
        assert values(result, "token_ids") == [reference_token_ids(prose(2500, 30))]
        assert 0 < count_scanned_rows(result) <= 1000
        # This ID is within a row group's min/max range, so only the Bloom filter can rule it out.
        assert count_scanned_rows(store.look_up([5001])) == 0
        start = result.first().start
        assert 0 < count_scanned_rows(store.span(start + 1, start + 9)) <= 1000


@pytest.mark.parametrize(("first", "stop"), [(0, 1), (37, 512), (300, 10**9), (9, 9)])
def test_span_reads_across_document_and_shard_boundaries(spark, tmp_path, first, stop):
    texts = [prose(seed, 20) for seed in range(12)]
    small_store = TokenStore(Location(spark, str(tmp_path)))
    small_store.write(documents(spark, texts), get_vocabulary_file(), shards=4)
    chunks = values(small_store.span(first, stop), "start", "token_ids")
    all_tokens = [token for text in texts for token in reference_token_ids(text)]
    assert [token for _, ids in chunks for token in ids] == all_tokens[first:stop]
