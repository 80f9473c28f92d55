"""Queries that apply each operator to a full table, given a Spark session and an input folder.

The folder holds ``documents``, ``labels``, ``embeddings`` and ``pages`` as ``<table>.parquet``.
"""

from __future__ import annotations

import zlib
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    struct,
)

from oddsmill.functions.times import utc_now
from oddsmill.llm import bpe, quality, search, vector_codes, warc
from oddsmill.llm.capture_index import CaptureIndex
from oddsmill.llm.collocations import PhraseGraph
from oddsmill.llm.html_text import with_main_text
from oddsmill.llm.mixing import Mix, cycling_weights
from oddsmill.llm.pii import replace_personal_data
from oddsmill.llm.simhash import near_duplicate_groups
from oddsmill.llm.texts import bytes_or_empty
from oddsmill.llm.token_counts import with_token_counts
from oddsmill.llm.token_store import TokenStore
from oddsmill.llm.vocabularies import tokenizer_file
from oddsmill.operators.skew import Lookup
from oddsmill.sources.files import Location
from oddsmill.sources.scratch import new_scratch_folder

CONTEXT_TOKENS = 4096
SOURCE_WEIGHTS = cycling_weights(5, 2, 1)
COUNTING_VOCABULARY = "piece_bpe_32k.model"
ENCODING_VOCABULARY = "byte_bpe_50k.json"

# Anyone who knows the key can test guesses at the original values. Set your own for real data.
SURROGATE_KEY_CONF = "spark.oddsmill.surrogate.secret"
EXAMPLE_KEY = "example key"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet((Location(spark, folder) / f"{name}.parquet").pattern)


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS weights
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.weights, v.weights)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 5
"""


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the exact top five neighbours by inner product for every fiftieth vector."""
    vectors = search.quantize(
        read_table(spark, folder, "embeddings"), "vec_id", "embedding", 256
    )
    neighbours = search.top_k(vectors.filter(col("id") % 50 == 0), vectors, k=5)
    return neighbours.withColumnRenamed("id", "vec_id")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and the smallest id among its near duplicates."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def surrogate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Replace each document's PII with surrogates and count the replacements."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return replace_personal_data(docs, get_surrogate_key(spark), count_as="n_replaced")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page, removing menus, adverts and markup."""
    pages = with_main_text(read_table(spark, folder, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context window."""
    docs = read_table(spark, folder, "documents")
    docs_with_size = docs.select(
        "doc_id", "text", _byte_count(bytes_or_empty("text")).alias("n_bytes")
    )
    counts = with_token_counts(
        docs_with_size, tokenizer_file(COUNTING_VOCABULARY)
    ).drop("text")
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return checksums of each document's token ids and decoded text."""
    return tokenize_with_checksums(read_table(spark, folder, "documents")).drop(
        "token_ids"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report the words sampled per document, with source weights cycling through 5, 2 and 1."""
    return Mix(read_table(spark, folder, "documents"), SOURCE_WEIGHTS).report()


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write pages to WARC archives and read them back by URL through the capture index."""
    pages = read_table(spark, folder, "pages")
    archive_dir = new_scratch_folder(spark, "archives")
    warc.write_archives(pages, archive_dir, utc_now())
    records = warc.fetch_records(
        CaptureIndex.build(archive_dir).look_up(pages), archive_dir
    )
    return records.select(
        "page_id",
        _byte_count(col("payload")).alias("payload_bytes"),
        warc.payload_digest(col("payload")).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality using a model trained with a third of the labels held out."""
    docs = read_table(spark, folder, "documents")
    scored = quality.with_quality(docs, train_quality_model(docs, folder))
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def compressed_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each vector as eight codebook indexes, with its error and its label's total error."""
    compressed = vector_codes.compress(
        read_table(spark, folder, "embeddings"), keep=["label"]
    )
    # Wrap the label in a struct to make the join null-safe.
    codes = compressed.codes.withColumn("label", struct("label"))
    label_errors = Lookup(
        codes.groupBy("label").agg(F.sum("error").alias("label_error")), "label"
    )
    return label_errors.attach(codes, spread_by="vec_id").select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(compressed.digest).alias("codebooks_sha256"),
    )


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip token ids through ORC and return each document's position, length and checksum."""

    @arrow_udf("long")
    def checksum(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.values.to_numpy().astype("<u4")
        offsets = id_lists.offsets.to_pylist()
        return pa.array(
            [zlib.crc32(ids[start:end]) for start, end in pairwise(offsets)], pa.int64()
        )

    store = TokenStore(new_scratch_folder(spark, "tokens"))
    store.write(
        read_table(spark, folder, "documents"), tokenizer_file(ENCODING_VOCABULARY)
    )
    stored = store.read().withColumn("ids_crc32", checksum("token_ids"))
    return stored.drop("token_ids")


TOP_COLLOCATIONS_SQL = rf"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(piece, '[^ \t]+') AS words
    FROM (
        SELECT lang, unnest(regexp_split_to_array(
            translate(text, '{ascii_uppercase}', '{ascii_lowercase}'), '[.,;:!?\n-\r]'
        )) AS piece
        FROM documents
    )
), counts AS (
    SELECT lang, string_split(phrase, ' ') AS words, phrase, count(*) AS f
    FROM (
        SELECT lang, array_to_string(words[start : start + extra], ' ') AS phrase
        FROM (SELECT *, generate_subscripts(words, 1) AS start FROM pieces), range(4) AS r (extra)
        WHERE start + extra <= len(words)
    )
    GROUP BY lang, phrase HAVING f >= 30
), covers AS (
    SELECT lang, words[first + 1 : first + size] AS words, max(f) AS cover
    FROM counts, range(3) AS firsts (first), range(2, 4) AS sizes (size)
    WHERE size < len(counts.words) AND first + size <= len(counts.words) GROUP BY ALL
), scored AS (
    SELECT c.lang, c.phrase, c.f AS a, x.f AS l, y.f AS r,
           (2000000 * c.f::HUGEINT // (x.f + y.f))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS cut FROM counts) c
    JOIN counts x ON x.lang = c.lang AND x.words = c.words[:cut]
    JOIN counts y ON y.lang = c.lang AND y.words = c.words[cut + 1:]
    ANTI JOIN covers v ON v.lang = c.lang AND v.words = c.words AND 100 * cover >= 80 * c.f
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, cut) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
"""


def top_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each language's top 2,000 collocations of two to four words seen at least 30 times."""
    graph = PhraseGraph.build(
        read_table(spark, folder, "documents"), longest=4, min_count=30
    )
    return graph.collocations(most=2000, covered_percent=80)


def train_quality_model(docs: DataFrame, folder: str) -> quality.QualityModel:
    """Train the quality model on ``docs``, excluding the held-out labels."""
    labels = read_table(docs.sparkSession, folder, "labels")
    return quality.train(docs, labels.filter(~_is_held_out()))


def tokenize_with_checksums(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, the SHA-256 of the ids and decoded text, and the ids."""
    tokenizer_path = tokenizer_file(ENCODING_VOCABULARY)
    return bpe.encode_and_decode(docs.select("doc_id", "text"), tokenizer_path).select(
        "doc_id",
        (_byte_count(col("token_ids")) / bpe.ID_BYTES).cast("long").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def get_surrogate_key(spark: SparkSession) -> str:
    return spark.conf.get(SURROGATE_KEY_CONF, EXAMPLE_KEY)


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def _byte_count(content: Column) -> Column:
    return length(content).cast("long")
