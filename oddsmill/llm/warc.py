"""Write pages to WARC 1.1 archives and read records back.

Each record is its own gzip member, so it can be read by offset and length. Tasks write uniquely
named files and emit one *capture* row per record. Spark commits the captures table, and only the
files it lists are considered valid, so task failures and retries are safe.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime
from functools import lru_cache, partial
from typing import NamedTuple
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    conv,
    count,
    lit,
    lpad,
    make_valid_utf8,
    regexp_extract_all,
    sha1,
    shiftright,
    struct,
    transform,
    translate,
    when,
)

from oddsmill.llm.stores import FileStore, unique_attempt_name, gzip_member
from oddsmill.llm.texts import bytes_or_empty, map_rows
from oddsmill.operators.skew import Lookup
from oddsmill.sources.files import Location

FILE_BYTES = 1 << 30

# The standard profile URI for a revisit whose payload matches an earlier record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisits/identical-payload-digest"

_SPARK_BASE_32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_STANDARD_BASE_32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_VISIBLE_ASCII = "".join(map(chr, range(0x21, 0x7F)))
_CAPTURE_SCHEMA = "url string, digest string, is_revisit boolean, file string, offset long, length long"
_RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload binary"
)


class Record(NamedTuple):
    """A record's WARC header fields, keyed by lowercase name, and its HTTP message body."""

    fields: dict[str, str]
    payload: bytes

    @property
    def page_id(self) -> int | None:
        return (
            int(self.fields["warc-page-id"]) if "warc-page-id" in self.fields else None
        )


def payload_digest(payload: Column) -> Column:
    """Return the payload's SHA-1 digest in uppercase Base32, the format WARC tools use."""
    hex_chunks = regexp_extract_all(sha1(payload), lit(".{10}"), 0)
    digits = concat_ws(
        "", transform(hex_chunks, lambda chunk: lpad(conv(chunk, 16, 32), 8, "0"))
    )
    return translate(digits, _SPARK_BASE_32, _STANDARD_BASE_32)


def target_uri(url: str | None) -> str:
    """Percent-encode the URL for use in a header, or return ``about:blank`` if it is missing."""
    return quote(url, safe=_VISIBLE_ASCII) if url else "about:blank"


def write_archives(
    pages: DataFrame,
    folder: Location,
    captured_at: datetime,
    smallest_revisit: int = 0,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html``, and return the captures.

    Payloads of at least ``smallest_revisit`` bytes are deduplicated: the page with the largest id
    is written as a response and the others as revisits. Rows tied for that id are all responses,
    and NULL ids sort lowest. NULL HTML becomes an empty payload; other columns are ignored. The
    folder must be new. Empty input produces no archives and an empty captures table.
    """
    payload = bytes_or_empty("html")
    payloads_df = pages.select(
        col("page_id").cast("long"),
        make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
        payload_digest(payload).alias("digest"),
    )
    digests_df = (
        payloads_df.filter(F.length("payload") >= smallest_revisit)
        .groupBy("digest")
        .agg(
            F.max(struct("page_id", "url")).alias("original"),
            count("*").alias("copies"),
        )
    )
    original_lookup = Lookup(digests_df.filter("copies > 1").drop("copies"), "digest")
    is_not_original = ~col("page_id").eqNullSafe(col("original.page_id"))
    records_df = original_lookup.attach(payloads_df, spread_by="page_id").withColumn(
        "original", when(is_not_original, col("original"))
    )
    date = captured_at.strftime("%Y-%m-%dT%H:%M:%SZ")
    write_partition = partial(
        _write_files, folder=folder.qualified, date=date, file_bytes=file_bytes
    )
    captures = map_rows(records_df, write_partition, _CAPTURE_SCHEMA)
    timestamp = lit(captured_at.strftime("%Y%m%d%H%M%S"))
    captures.withColumn("timestamp", timestamp).write.parquet(
        (folder / "captures").path
    )
    return read_captures(folder)


def read_captures(folder: Location) -> DataFrame:
    """Read the captures table, which holds the location of each record in the folder's archives."""
    reader = folder.spark.read.schema(f"{_CAPTURE_SCHEMA}, timestamp string")
    return reader.parquet((folder / "captures").pattern)


def fetch_records(captures: DataFrame, folder: Location) -> DataFrame:
    """Range-read captures as ``page_id``, ``url``, ``record_type``, ``refers_to`` and ``payload``.

    A revisit takes ``payload`` and ``refers_to`` from the record at its ``original`` location.
    Reads are distributed across the shuffle partitions by file and 1 MiB offset range.
    """
    locations_df = captures.select("file", "offset", "length", "original")
    partitioned_df = _repartition_locations(
        locations_df, "file", shiftright("offset", 20)
    )
    sorted_df = partitioned_df.sortWithinPartitions("file", "offset")
    return map_rows(
        sorted_df, partial(_fetch_captures, folder=folder.qualified), _RECORD_SCHEMA
    )


def scan_archives(files: DataFrame, folder: Location) -> DataFrame:
    """Scan each distinct ``file`` without an index, returning the schema of ``fetch_records``.

    Archives from other tools are supported if each record is a gzip member. Revisits are returned
    with an empty payload, and records other than responses and revisits are skipped.
    """
    file_names_df = _repartition_locations(files.select("file").distinct(), "file")
    return map_rows(
        file_names_df,
        partial(_scan_warc_files, folder=folder.qualified),
        _RECORD_SCHEMA,
    )


def parse_record(content: bytes) -> Record:
    header, _, rest = content.partition(b"\r\n\r\n")
    version, *lines = header.decode(errors="replace").split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError("not a WARC record")
    fields = {
        name.lower(): value.strip()
        for name, _, value in (x.partition(":") for x in lines)
    }
    block = rest[: int(fields["content-length"])]
    is_http = fields.get("content-type", "").startswith("application/http")
    return Record(fields, block.partition(b"\r\n\r\n")[2] if is_http else block)


def _repartition_locations(locations_df: DataFrame, *keys: str | Column) -> DataFrame:
    """Set the partition count, or Spark would size tasks by these small rows, not the data read."""
    num_partitions = int(
        locations_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return locations_df.repartition(num_partitions, *keys)


def _format_record(fields: dict[str, object], block: bytes) -> bytes:
    lines = (
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    header = f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}\r\n\r\n"
    return gzip_member(b"".join([header.encode(), block, b"\r\n\r\n"]))


def _file_header(file_name: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _format_record(
        fields, b"software: oddsmill\r\nformat: WARC File Format 1.1\r\n"
    )


def _page_record(page: dict, uri: str, date: str) -> bytes:
    def build_record_id(page_id: int | None, uri: str) -> str:
        return (
            f"<{uuid5(NAMESPACE_URL, f'{uri} {date} {page_id} {page['digest']}').urn}>"
        )

    original = page["original"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": build_record_id(page["page_id"], uri),
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    ) % len(page["payload"])
    if not original:
        return _format_record(fields, http_header + page["payload"])
    original_uri = target_uri(original["url"])
    fields["WARC-Profile"] = REVISIT_PROFILE
    fields["WARC-Refers-To"] = build_record_id(original["page_id"], original_uri)
    fields["WARC-Refers-To-Target-URI"] = original_uri
    fields["WARC-Refers-To-Date"] = date
    return _format_record(fields, http_header)


def _write_files(
    pages: Iterator[dict], folder: str, date: str, file_bytes: int
) -> Iterator[tuple]:
    store, page = FileStore(folder), next(pages, None)
    while page:
        file_name = f"{unique_attempt_name()}.warc.gz"
        with store.create(file_name) as file:
            offset = file.write(_file_header(file_name, date))
            while page:
                uri = target_uri(page["url"])
                length = file.write(_page_record(page, uri, date))
                yield uri, page["digest"], bool(
                    page["original"]
                ), file_name, offset, length
                offset, page = offset + length, next(pages, None)
                if offset >= file_bytes:
                    break


def _fetch_captures(captures: Iterator[dict], folder: str) -> Iterator[tuple]:
    store = FileStore(folder)

    @lru_cache(maxsize=8)
    def read_record(file: str, offset: int, length: int) -> Record:
        return parse_record(store.read_member(file, offset, length))

    for capture in captures:
        record = read_record(capture["file"], capture["offset"], capture["length"])
        yield _record_to_row(
            record, read_record(**capture["original"]) if capture["original"] else None
        )


def _scan_warc_files(files: Iterator[dict], folder: str) -> Iterator[tuple]:
    store = FileStore(folder)
    for row in files:
        for record in map(parse_record, store.read_members(row["file"])):
            if record.fields.get("warc-type") in ("response", "revisit"):
                yield _record_to_row(record, None)


def _record_to_row(record: Record, original: Record | None) -> tuple:
    url = record.fields.get("warc-target-uri")
    record_type = record.fields["warc-type"]
    refers_to = original.page_id if original else None
    return record.page_id, url, record_type, refers_to, (original or record).payload
