"""A two-level index from URLs to the captures in a folder of WARC archives.

Each capture is a CDXJ line that starts with its SURT key, which reverses the host so that all
pages of a domain sort together. The lines are globally sorted and stored in compressed blocks.
A sparse block index (the directory file) holds the first key of each block. A lookup is a binary
search in the block index, a range read of one block, and a binary search in that block.

The sorted lines are range-partitioned into shards, each with its own blocks and block index.
Partitioning on the full line lets even the captures of a single URL span multiple shards.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache, partial
from hashlib import sha1
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    concat_ws,
    explode,
    from_json,
    lit,
    struct,
    to_json,
    when,
)

from oddsmill.llm.stores import FileStore, unique_attempt_name, gzip_member
from oddsmill.llm.texts import map_rows, apply_text_kernel, text_or_empty
from oddsmill.llm.warc import read_captures, target_uri
from oddsmill.operators.skew import Lookup
from oddsmill.sources.files import Location

LINES_PER_BLOCK = 1024

# Together, these limits cap the shard list sent to every lookup task at 16 MB.
MAX_SHARDS = 1 << 14
MAX_KEY_LENGTH = 480

_LOCATION_SCHEMA = "file string, offset long, length long"
_ENTRY_SCHEMA = f"url string, digest string, {_LOCATION_SCHEMA}, original struct<{_LOCATION_SCHEMA}>"
_SHARD_SCHEMA = "name string, first_key string, last_key string"

# Upper bound for prefix scans. Keys are visible ASCII terminated by a space, so this sorts last.
_KEY_UPPER_BOUND = "\x7f"

_URL_PATTERN = re.compile(
    r"(?:([a-z][a-z0-9+.-]*)://(?:[^/?#@]*@)?(\[[^\]/]*\]|[^/?#:]*)(:\d*)?)?([^?#]*)\??([^#]*)"
)
_DEFAULT_PORTS = {"http": ":80", "https": ":443"}


def url_key(url: str | None) -> str:
    """``https://www.Example.org/a?y=1&x=2#top`` has the key ``org,example)/a?x=2&y=1``."""
    scheme, host, port, path, query = _URL_PATTERN.match(
        target_uri(url).lower()
    ).groups("")
    key = path + ("?" + "&".join(sorted(query.split("&"))) if query else "")
    if scheme:
        port = "" if port in (":", _DEFAULT_PORTS.get(scheme)) else port
        key = f"{_reversed_host(host)}{port}){'' if path else '/'}{key}"
    if len(key) > MAX_KEY_LENGTH:
        key = key[: MAX_KEY_LENGTH - 40] + sha1(key.encode()).hexdigest()
    return key or "-"


class CaptureIndex:
    """An index of the archives in ``folder``, stored in its ``index`` subfolder."""

    def __init__(self, folder: Location):
        self._folder = folder / "index"

    @classmethod
    def build(
        cls, folder: Location, lines_per_block: int = LINES_PER_BLOCK
    ) -> CaptureIndex:
        """Index every capture. Revisit entries also store the location of the original payload."""
        index = cls(folder)
        captures_df = read_captures(folder)
        location = struct("file", "offset", "length")
        payloads_df = captures_df.groupBy("digest").agg(
            F.min(when(~col("is_revisit"), location)).alias("original"),
            bool_or("is_revisit").alias("is_revisited"),
        )
        originals_lookup = Lookup(
            payloads_df.filter("is_revisited").drop("is_revisited"), "digest"
        )
        original = when(col("is_revisit"), col("original")).alias("original")
        entry = to_json(struct("url", "digest", "file", "offset", "length", original))
        lines_df = originals_lookup.attach(captures_df, spread_by="offset").select(
            _surt_key("url").alias("key"),
            concat_ws(" ", "timestamp", entry).alias("rest"),
        )
        num_shards = min(
            MAX_SHARDS, int(folder.spark.conf.get("spark.sql.shuffle.partitions"))
        )
        sort_cols = "key", "rest"
        sorted_df = lines_df.repartitionByRange(
            num_shards, *sort_cols
        ).sortWithinPartitions(*sort_cols)
        write_shard = partial(
            _write_shard, folder=index._folder.qualified, block_size=lines_per_block
        )
        map_rows(sorted_df, write_shard, _SHARD_SCHEMA).write.parquet(
            (index._folder / "shards").path
        )
        return index

    def look_up(self, urls_df: DataFrame) -> DataFrame:
        """Return each capture whose key matches an input ``url`` once, for ``fetch_records``.

        URLs that differ only in scheme, case, fragment, ``www.`` or query parameter order share
        a key. A NULL or empty URL matches pages that were written without a URL.
        """
        return self._starting_with(urls_df.select(concat(_surt_key("url"), lit(" "))))

    def look_up_domain(self, domain: str) -> DataFrame:
        """Return the captures for a host and all its subdomains."""
        prefixes = [
            (_reversed_host(domain.lower()) + delimiter,) for delimiter in "),:"
        ]
        return self._starting_with(
            self._folder.spark.createDataFrame(prefixes, "prefix string")
        )

    def _starting_with(self, prefixes_df: DataFrame) -> DataFrame:
        manifest_df = self._folder.spark.read.schema(_SHARD_SCHEMA).parquet(
            (self._folder / "shards").pattern
        )
        shards = sorted(
            (f"{first} ", f"{last} ", name)
            for name, first, last in manifest_df.collect()
        )
        first_keys, last_keys, names = (
            [shard[column] for shard in shards] for column in range(3)
        )

        def find_shards(batch: pa.Array) -> pa.Array:
            matching_shards = (
                names[
                    bisect_left(last_keys, prefix) : bisect_left(
                        first_keys, prefix + _KEY_UPPER_BOUND
                    )
                ]
                for prefix in batch.to_pylist()
            )
            return pa.array(matching_shards, pa.list_(pa.string()))

        distinct_df = prefixes_df.toDF("prefix").distinct()
        routed_df = distinct_df.withColumn(
            "shards", apply_text_kernel(find_shards, "array<string>", col("prefix"))
        )
        probes_df = routed_df.select(explode("shards").alias("shard"), "prefix")
        # A single probe may match an entire shard, so base parallelism on the shard count.
        partitioned_df = probes_df.repartition(max(1, len(shards)), "shard")
        sorted_df = partitioned_df.sortWithinPartitions("shard", "prefix")
        matches_df = map_rows(
            sorted_df,
            partial(_search_shards, folder=self._folder.qualified),
            "entry string",
        )
        return matches_df.select(
            from_json("entry", _ENTRY_SCHEMA).alias("entry")
        ).select("entry.*")


def _reversed_host(host: str) -> str:
    return ",".join(reversed(host.removeprefix("www.").rstrip(".").split(".")))


def _surt_key(url: str) -> Column:
    def compute_keys(urls: pa.Array) -> pa.Array:
        return pa.array(map(url_key, urls.to_pylist()), pa.string())

    return apply_text_kernel(compute_keys, "string", text_or_empty(url))


def _write_shard(
    lines: Iterator[dict], folder: str, block_size: int
) -> Iterator[tuple]:
    store = FileStore(folder)
    name = unique_attempt_name()
    block_index = []
    offset = 0
    blocks = batched(lines, block_size)
    block = next(blocks, None)
    if not block:
        return
    with store.create(f"{name}.cdxj.gz") as file:
        while block:
            text = "".join(f"{line['key']} {line['rest']}\n" for line in block)
            length = file.write(gzip_member(text.encode()))
            block_index.append((block[0]["key"], offset, length))
            offset, last_key, block = (
                offset + length,
                block[-1]["key"],
                next(blocks, None),
            )
    with store.create(f"{name}.directory.gz") as file:
        file.write(gzip_member(json.dumps(block_index).encode()))
    yield name, block_index[0][0], last_key


def _search_shards(probes: Iterator[dict], folder: str) -> Iterator[tuple]:
    """Yield matching entries. Probes arrive sorted, so each block index and block is read once."""
    store = FileStore(folder)

    @lru_cache(maxsize=1)
    def read_block_index(shard: str) -> tuple[list[str], list[list]]:
        entries = json.loads(b"".join(store.read_members(f"{shard}.directory.gz")))
        return [f"{key} " for key, *_ in entries], [
            location for _, *location in entries
        ]

    @lru_cache(maxsize=2)
    def read_block(shard: str, offset: int, length: int) -> list[str]:
        return (
            store.read_member(f"{shard}.cdxj.gz", offset, length).decode().splitlines()
        )

    for probe in probes:
        low = probe["prefix"]
        high = probe["prefix"] + _KEY_UPPER_BOUND
        first_keys, locations = read_block_index(probe["shard"])
        for location in locations[
            max(0, bisect_left(first_keys, low) - 1) : bisect_left(first_keys, high)
        ]:
            lines = read_block(probe["shard"], *location)
            for line in lines[bisect_left(lines, low) : bisect_left(lines, high)]:
                yield (line.split(" ", 2)[2],)
