"""Client for the events feed, an HTTP endpoint serving JSON arrays with limit/offset pagination."""

from __future__ import annotations

import http.client
import json
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timezone
from itertools import chain
from typing import Protocol

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, format_string, lit, sequence, when
from pyspark.sql.pandas.types import to_arrow_schema

from oddsmill import schemas
from oddsmill.operators.pages import MIN_HTTP_ERROR_STATUS

# Pickle this module by value so that executors can run it without the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAGE_LIMIT = 100
TIMEOUT_SECONDS = 30

# Maximum number of pages whose responses a task buffers in memory.
PAGES_PER_CHUNK = 64

Response = tuple[int | None, str | None]

_RESPONSE_SCHEMA = schemas.schema(
    attempt=schemas.INT,
    http_status=schemas.INT,
    body=schemas.STRING,
    fetched_at=schemas.TIMESTAMP_NTZ,
    is_final=schemas.BOOLEAN,
)


class Feed(Protocol):
    """A source of page responses for a scan."""

    attempts: int
    pages_at_once: int

    def fetch(self, requests_df: DataFrame) -> DataFrame:
        """Fetch the requested pages. See ``FeedClient.fetch``."""


def http_get(request: Mapping) -> Response:
    """GET the request's ``url``. Return (status, body), or (None, None) on a transport error."""
    try:
        try:
            timeout = request.get("timeout", TIMEOUT_SECONDS)
            response = urllib.request.urlopen(request["url"], timeout=timeout)
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            return response.status, response.read().decode("utf-8", errors="replace")
    except (OSError, http.client.HTTPException):
        return None, None


def _is_valid_response(status: int | None, body: str | None) -> bool:
    """Check for a non-error status and a well-formed JSON array. NaN counts as invalid JSON."""
    try:
        page = json.loads(body, parse_constant=int)
        return status < MIN_HTTP_ERROR_STATUS and isinstance(page, list)
    except (TypeError, ValueError, RecursionError):
        return False


@dataclass(frozen=True)
class FeedClient:
    """An HTTP feed client that makes at most ``tasks * connections`` concurrent requests."""

    tasks: int = 8
    connections: int = 4
    attempts: int = 3
    backoff_seconds: float = 1.0
    transport: Callable[[Mapping], Response] = http_get
    timeout_seconds: float = TIMEOUT_SECONDS

    @property
    def pages_at_once(self) -> int:
        return self.tasks * self.connections

    def fetch(self, requests_df: DataFrame) -> DataFrame:
        """Request each page until its response is valid, at most ``attempts`` times.

        Returns one row per attempt, with the request's columns plus ``attempt``, ``http_status``,
        ``body``, ``fetched_at`` and ``is_final``, which marks a page's last attempt. Every action
        on the result sends the requests again, so write it to storage before using it.
        """
        schema = schemas.schema(*requests_df.schema, *_RESPONSE_SCHEMA)
        arrow_schema = to_arrow_schema(schema)

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with ThreadPoolExecutor(self.connections) as pool:
                for batch in batches:
                    for start in range(0, batch.num_rows, PAGES_PER_CHUNK):
                        chunk = batch.slice(start, PAGES_PER_CHUNK).to_pylist()
                        responses = list(chain(*pool.map(self._page, chunk)))
                        yield pa.RecordBatch.from_pylist(responses, arrow_schema)

        partitioned_df = with_page_url(requests_df).repartition(
            self.tasks, "scan_id", "page_offset"
        )
        return partitioned_df.mapInArrow(fetch_partition, schema)

    def _page(self, request: Mapping) -> list[dict]:
        responses = []
        for attempt in range(1, self.attempts + 1):
            status, body = self.transport({**request, "timeout": self.timeout_seconds})
            fetched_at = datetime.now(timezone.utc).replace(tzinfo=None)
            is_final = attempt == self.attempts or _is_valid_response(status, body)
            response = attempt, status, body, fetched_at, is_final
            responses.append({**request, **dict(zip(_RESPONSE_SCHEMA.names, response))})
            if is_final:
                break
            time.sleep(self.backoff_seconds * 2 ** (attempt - 1))
        return responses


def with_page_url(requests_df: DataFrame) -> DataFrame:
    """Add a ``url`` column built from ``feed``, ``page_limit`` and ``page_offset``."""
    separator = when(col("feed").contains("?"), "&").otherwise("?")
    url = format_string(
        "%s%slimit=%d&offset=%d", "feed", separator, "page_limit", "page_offset"
    )
    return requests_df.withColumn("url", url)


def build_page_requests(
    scans_df: DataFrame, pages: range, limit: int = PAGE_LIMIT
) -> DataFrame:
    """Build one request per scan and page. Page numbers are zero-based."""
    offsets = sequence(lit(pages[0] * limit), lit(pages[-1] * limit), lit(limit))
    return scans_df.withColumns(
        {"page_limit": lit(limit), "page_offset": explode(offsets)}
    )
