"""Read-only access to the pipeline's ten tables, from an export or a live warehouse."""

from __future__ import annotations

from abc import ABC, abstractmethod
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from oddsmill.operators.upkeep import merge_run_end_reports
from oddsmill.schemas import DATASET_TABLES, EXPORT_TABLES
from oddsmill.session import configure
from oddsmill.sources.files import Location
from oddsmill.sources.scratch import new_scratch_folder
from oddsmill.sources.spread import repartition_for_parsing
from oddsmill.sources.topic import FolderTopic
from oddsmill.sources.warehouse import Warehouse


def open_dataset(spark: SparkSession, path: str) -> Dataset:
    """Open the dataset at ``path``, detecting a warehouse by the run log that every job writes."""
    folder = Location(configure(spark), path)
    return (
        LiveDataset(folder)
        if (folder / "stage_runs").exists()
        else ExportedDataset(folder)
    )


def read_runs_since(warehouse: Warehouse, start_date: date) -> DataFrame:
    """Read at least the runs started on or after ``start_date``, merged with their end reports.

    A report is dated after its run's start, but the previous day is also read to handle clock skew.
    """
    run_ends_df = warehouse.run_ends.read_since(start_date - timedelta(days=1))
    return merge_run_end_reports(
        warehouse.stage_runs.read_since(start_date), run_ends_df
    ).drop("applied")


class Dataset(ABC):
    """Provides access to the tables in ``schemas.DATASET_TABLES`` by name."""

    def __init__(self, folder: Location):
        self.spark = folder.spark
        self.folder = folder

    @abstractmethod
    def read(self, name: str) -> DataFrame:
        """Read a table as a batch DataFrame."""

    @abstractmethod
    def stream(self, name: str) -> DataFrame:
        """Read a log table as a streaming DataFrame."""

    @abstractmethod
    def topic(self, messages_per_batch: int | None = None) -> FolderTopic:
        """Return the dataset's messages as a consumable topic."""

    def read_since(self, name: str, start_date: date) -> DataFrame:
        """Read rows from ``start_date`` on. Only date-partitioned tables exclude older rows."""
        return self.read(name)

    def read_for_parsing(self, name: str) -> DataFrame:
        """Like ``read``, but repartitioned to parallelize JSON parsing."""
        return repartition_for_parsing(self.read(name))

    def working_copy(self, *names: str, **initial: DataFrame) -> Warehouse:
        """Create a warehouse in the shared scratch folder, seeded with this dataset's named tables.

        Keyword arguments supply the initial rows of additional tables. All others start empty.
        """
        for name in names:
            initial[name] = (
                self.read_for_parsing(name) if name == "raw_docs" else self.read(name)
            )
        return Warehouse(
            self.spark, new_scratch_folder(self.spark, "warehouse").path, initial
        )


class ExportedDataset(Dataset):
    """A dataset with one Parquet file or folder per table, named ``<table>.parquet``."""

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(EXPORT_TABLES[name]).parquet(
            self._location(name).pattern
        )

    def stream(self, name: str) -> DataFrame:
        reader = self.spark.readStream.schema(DATASET_TABLES[name])
        return reader.parquet(self._location(name).stream_pattern)

    def topic(self, messages_per_batch: int | None = None) -> FolderTopic:
        path = self._location("topic_messages").path
        return FolderTopic(self.spark, path, messages_per_batch=messages_per_batch)

    def _location(self, name: str) -> Location:
        location = self.folder / f"{name}.parquet"
        # Fail fast, since a streaming read would treat a missing table as empty.
        if not location.exists():
            raise FileNotFoundError(f"the dataset has no table at {location.path}")
        return location


class LiveDataset(Dataset):
    """A dataset backed by a live warehouse, with end reports merged into the run log."""

    def __init__(self, folder: Location):
        super().__init__(folder)
        self._warehouse = Warehouse(folder.spark, folder.path)

    def read(self, name: str) -> DataFrame:
        schema = EXPORT_TABLES[name]
        if name == "topic_messages":
            return self.topic().read().select(*schema.names)
        df = self._warehouse.table(name, schema).read()
        if name == "stage_runs":
            return merge_run_end_reports(df, self.read("run_ends")).select(
                *schema.names
            )
        return df

    def stream(self, name: str) -> DataFrame:
        return self._warehouse.table(name, DATASET_TABLES[name]).stream()

    def read_since(self, name: str, start_date: date) -> DataFrame:
        if name == "stage_runs":
            return read_runs_since(self._warehouse, start_date)
        return self._warehouse.table(name, DATASET_TABLES[name]).read_since(start_date)

    def topic(self, messages_per_batch: int | None = None) -> FolderTopic:
        return self._warehouse.topic(messages_per_batch=messages_per_batch)
