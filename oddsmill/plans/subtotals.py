"""Table row counts and sizes, aggregated from stored per-file subtotals."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, octet_length

from oddsmill import schemas
from oddsmill.sources import changes
from oddsmill.sources.changes import FILE_COLUMN
from oddsmill.sources.table import ConcurrentRewriteError, Table

# Compact the subtotals once they span this many parts, dropping entries for replaced files.
MOST_PIECES = 32

_SUBTOTALS = schemas.schema(file=schemas.STRING, rows=schemas.LONG, bytes=schemas.LONG)


def measure(table: Table) -> DataFrame:
    """Return one row with the table's ``rows`` and the UTF-8 ``bytes`` of any ``doc`` column.

    Only files committed since the last call are read. Files removed by an overwrite or a delete
    are excluded from the totals.
    """
    sidecar = changes.get_sidecar_table(table, "subtotals", _SUBTOTALS)
    (last_version,) = changes.get_last_progress(sidecar, changes.NO_VERSION)
    sidecar_snapshot = sidecar.snapshot()
    table_snapshot = table.snapshot()
    # Deduplicate, since concurrent jobs may have measured the same file.
    subtotals_df = changes.filter_to_live_files(
        sidecar_snapshot.read(), table_snapshot
    ).distinct()
    if len(sidecar_snapshot.folders) >= MOST_PIECES:
        with suppress(ConcurrentRewriteError):
            subtotals_df = sidecar.replace(
                subtotals_df, sidecar_snapshot.emptied()
            ).read()
    new_files = changes.get_files_since(table_snapshot, last_version)
    if changes.has_input(new_files):
        doc_bytes = octet_length("doc") if "doc" in table.schema.names else lit(0)
        grouped_by_file = changes.with_file_name(new_files).groupBy(FILE_COLUMN)
        new_subtotals_df = grouped_by_file.agg(
            count("*").alias("rows"), F.sum(doc_bytes).alias("bytes")
        )
        part = sidecar.write(new_subtotals_df)
        sidecar.commit(part, changes.make_progress_key(table_snapshot.version))
        subtotals_df = (
            subtotals_df.union(part.read()).distinct()
            if sidecar_snapshot.folders
            else part.read()
        )
    return subtotals_df.agg(
        *(coalesce(F.sum(column), lit(0)).alias(column) for column in ("rows", "bytes"))
    )
