"""The pipeline's tables, stored under a single warehouse directory."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from oddsmill import schemas
from oddsmill.session import configure
from oddsmill.sources.arrivals import IncrementalReader
from oddsmill.sources.files import Location
from oddsmill.sources.log import PipelineLog
from oddsmill.sources.sharing import SharedTable
from oddsmill.sources.table import Table, by_day
from oddsmill.sources.topic import DEFAULT_TOPIC, FolderTopic

# Tables that need a total commit order, as jobs read them incrementally or allocate IDs for them.
SHARED_TABLES = (
    "feed_pages",
    "raw_docs",
    "cleaned_docs",
    "market_events",
    "size_snapshots",
)


class Warehouse:
    """The persistent state of one pipeline. ``initial`` maps table names to their initial rows."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        initial: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = configure(spark)
        self.folder = Location(spark, path)
        self._initial = dict(initial or {})

        self.feed_pages = self.table("feed_pages", schemas.SCANNED_PAGES)
        self.raw_docs = self.table("raw_docs", schemas.DOCUMENTS)
        self.cleaned_docs = self.table("cleaned_docs", schemas.CLEANED_DOCS)
        self.market_events = self.table("market_events", schemas.MARKET_EVENTS)
        self.unrefreshed_docs = IncrementalReader(self.raw_docs, "refresh")

        # Quarantine tables for each stage. The page log lists all pages and stores bad ones in full.
        self.page_log = self.table("page_log", schemas.PAGE_LOG)
        self.bad_messages = self.table("bad_messages", schemas.QUARANTINE)
        self.unreadable_docs = self.table("unreadable_docs", schemas.QUARANTINE)
        self.rejected_docs = self.table("rejected_docs", schemas.QUARANTINE)

        self.stage_runs = self.table("stage_runs", schemas.STAGE_RUNS)
        self.run_ends = self.table("run_ends", schemas.RUN_ENDS)
        self.run_counts = self.table("run_counts", schemas.RUN_COUNTS)
        self.offset_log = self.table("offset_log", schemas.OFFSET_LOG)
        self.batch_log = self.table("batch_log", schemas.BATCH_LOG)
        self.error_log = self.table("error_log", schemas.ERROR_LOG)
        self.size_snapshots = self.table("size_snapshots", schemas.SIZE_SNAPSHOTS)
        self.trigger_log = self.table("trigger_log", schemas.TRIGGER_LOG)
        self.log = PipelineLog(
            stage_runs=self.stage_runs,
            run_ends=self.run_ends,
            run_counts=self.run_counts,
            offset_log=self.offset_log,
            batch_log=self.batch_log,
            error_log=self.error_log,
        )

    def table(self, name: str, schema: StructType, layout: str | None = None) -> Table:
        """Return the table called ``name``. It is empty until its first commit."""
        table_cls = SharedTable if name in SHARED_TABLES else Table
        layout = (
            by_day(schemas.DATE_PARTITION_COLUMNS[name])
            if name in schemas.DATE_PARTITION_COLUMNS
            else layout
        )
        return table_cls(self.folder / name, schema, self._initial.get(name), layout)

    def unused_folders(self) -> list[str]:
        """List superseded or uncommitted directories across all tables."""
        tables = (self.table(name, StructType()) for name in self.folder.child_names())
        return [folder for table in tables for folder in table.unused_folders()]

    def topic(
        self,
        files_per_batch: int | None = None,
        messages_per_batch: int | None = None,
        bytes_per_trigger: int | None = None,
    ) -> FolderTopic:
        """Return the warehouse's file-backed topic, for pipelines that run without a broker."""
        path = (self.folder / "topic").path
        limits = files_per_batch, messages_per_batch, bytes_per_trigger
        return FolderTopic(self.spark, path, DEFAULT_TOPIC, *limits)

    def progress(self, consumer: str) -> Location:
        """Return the checkpoint location of the stream called ``consumer``."""
        return self.folder / "progress" / consumer
