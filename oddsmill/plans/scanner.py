"""Limit/offset pagination over feeds, with pages and scans fetched in parallel.

A feed's length is unknown, so pages are fetched in batches (waves) that double in size. A scan ends
at the first page that is not full or that fails on every attempt. All responses up to and including
that page are landed unmodified, and any responses beyond it are discarded.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    format_string,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
    to_json,
    when,
)

from oddsmill import schemas
from oddsmill.functions.times import utc_now
from oddsmill.operators.pages import classify_pages, page_errors
from oddsmill.operators.skew import Lookup
from oddsmill.session import run_concurrently
from oddsmill.sources.feed import PAGE_LIMIT, Feed, FeedClient, build_page_requests
from oddsmill.sources.id_ranges import number_staged_rows, reserve_ids
from oddsmill.sources.log import new_log_id
from oddsmill.sources.scratch import scratch_scope, stage
from oddsmill.sources.table import Part, Snapshot, Table
from oddsmill.sources.warehouse import Warehouse

MAX_WAVE_SIZE = 4096

FEED_SCANS = schemas.schema(
    run_id=schemas.LONG,
    scan_id=schemas.LONG,
    status=schemas.STRING,
    records_processed=schemas.LONG,
    error_message=schemas.STRING,
)


class FeedOutage(RuntimeError):
    """The scan is incomplete because a page before the end of the feed failed on every attempt."""


class ScanResult(NamedTuple):
    """The ``responses`` as stored in ``feed_pages``, and one ``FEED_SCANS`` row per scan."""

    responses: DataFrame
    scans: DataFrame


def scan_feed(
    url: str,
    warehouse: Warehouse,
    client: FeedClient | None = None,
    limit: int = PAGE_LIMIT,
    pages: int | None = None,
) -> DataFrame:
    """Ingest one feed, or only its first ``pages`` pages, and return the stored responses.

    Raises ``FeedOutage`` if the scan fails. Responses already landed are not rolled back.
    """
    scan_df = warehouse.spark.range(1).select(
        col("id").alias("scan_id"), lit(url).alias("feed")
    )
    result = scan_feeds(scan_df, warehouse, client or FeedClient(), limit, pages)
    if error_message := result.scans.first().error_message:
        raise FeedOutage(f"{url}: {error_message}")
    return result.responses


def scan_feeds(
    scans: DataFrame,
    warehouse: Warehouse,
    source: Feed,
    limit: int = PAGE_LIMIT,
    pages: int | None = None,
) -> ScanResult:
    """Run one scan per row of ``scans``. Each row must have a unique ``scan_id``.

    An HTTP source also requires a ``feed`` column with each scan's URL. Each scan is logged as a
    separate run, and a failed scan does not stop the others.
    """
    scans_table = warehouse.table("feed_scans", FEED_SCANS)
    log = warehouse.log
    response_parts, scan_parts = [], []
    with scratch_scope(warehouse.spark):
        staged_df = stage(scans.withColumn("seat", monotonically_increasing_id()))
        scan_index, index_range_size, active_count = number_staged_rows(staged_df)
        active_df = staged_df.withColumns(
            {
                "lane": scan_index,
                "run_id": scan_index + new_log_id(),
                "records_processed": lit(0),
            }
        )
        metadata = to_json(struct("scan_id", lit(limit).alias("limit")))
        log.runs("fetch", active_df.withColumn("metadata", metadata))
        page_range = range(pages or source.pages_at_once)
        try:
            while active_count:
                response_part, updated_df = _run_wave(
                    active_df, index_range_size, page_range, warehouse, source, limit
                )
                updated_df = (
                    updated_df.fillna("success", ["status"]) if pages else updated_df
                )
                finished_part = scans_table.append(
                    updated_df.filter("status IS NOT NULL")
                )
                log.ends(finished_part.read())
                response_parts.append(response_part)
                scan_parts.append(finished_part)
                active_df = updated_df.filter("status IS NULL").select(
                    *active_df.columns
                )
                active_count -= finished_part.rows
                page_range = range(
                    page_range.stop,
                    page_range.stop + min(2 * len(page_range), MAX_WAVE_SIZE),
                )
        except BaseException as error:
            failure_columns = {
                "status": lit("failed"),
                "error_message": lit(str(error)),
            }
            log.ends(active_df.withColumns(failure_columns))
            raise
    return ScanResult(
        _read(warehouse.feed_pages, response_parts), _read(scans_table, scan_parts)
    )


def scan_report(result: ScanResult) -> DataFrame:
    """Return one row per request with its response details and its scan's final status."""
    responses_df = result.responses.withColumn(
        "body_bytes", octet_length("body").cast("bigint")
    )
    status_lookup = Lookup(
        result.scans.selectExpr("scan_id", "status AS scan_status"), "scan_id"
    )
    requests_df = classify_pages(responses_df).select(
        "scan_id",
        col("page_offset").cast("bigint"),
        *("attempt", "http_status", "outcome", "body_bytes"),
        col("published").cast("int").alias("items"),
    )
    return status_lookup.attach(requests_df, spread_by="page_offset")


def _run_wave(
    scans: DataFrame,
    index_range_size: int,
    page_range: range,
    warehouse: Warehouse,
    source: Feed,
    limit: int,
) -> tuple[Part, DataFrame]:
    """Land one batch of pages; return its part and the scans, with ``status`` set if finished."""
    first_id = reserve_ids(
        warehouse.feed_pages,
        "page_id",
        index_range_size * len(page_range) * source.attempts,
    )
    page_index = (
        col("lane") * len(page_range)
        + expr(f"page_offset DIV {limit}")
        - page_range.start
    )
    page_id = first_id + page_index * source.attempts + col("attempt") - 1
    fetched_df = source.fetch(build_page_requests(scans, page_range, limit))
    classified_df = classify_pages(
        fetched_df.withColumns({"page_id": page_id, "answer": col("body")})
    )
    responses_df = stage(
        classified_df.withColumn("body", col("answer")).drop("answer", "elements")
    )

    is_failure = col("outcome") != "ok"
    offset = col("page_offset")
    end_pages_df = responses_df.filter(
        col("is_final") & (is_failure | (col("published") < limit))
    )
    first_end_page = F.min(struct(offset, is_failure.alias("is_failure"))).alias("end")
    end_lookup = Lookup(end_pages_df.groupBy("scan_id").agg(first_end_page), "scan_id")
    is_in_range = col("end").isNull() | (offset <= col("end.page_offset"))
    in_range_df = end_lookup.attach(responses_df, spread_by="page_id").filter(
        is_in_range
    )

    counts_df = in_range_df.groupBy("scan_id", "end").count()
    scan_failed = col("end.is_failure")
    error_message = format_string(
        "the page at offset %d could not be read", "end.page_offset"
    )
    progress_columns = {
        "records_processed": col("records_processed") + col("count"),
        "status": when(scan_failed, "failed").when(~scan_failed, "success"),
        "error_message": when(scan_failed, error_message),
    }
    response_part, updated_df, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.feed_pages.append(in_range_df),
        lambda: stage(scans.join(counts_df, "scan_id").withColumns(progress_columns)),
        lambda: warehouse.log.errors(
            page_errors(in_range_df.filter("is_final"), utc_now())
        ),
    )
    warehouse.log.batch("feed_pages", response_part)
    return response_part, updated_df


def _read(table: Table, parts: list[Part]) -> DataFrame:
    return Snapshot(table, (), tuple(part.folder.name for part in parts)).read()
