"""The typed table partitioned by insert date, so that jobs touch only the days they need."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, to_date
from pyspark.sql.types import DateType

from oddsmill import schemas
from oddsmill.functions.times import timestamp_ntz_literal
from oddsmill.sources.files import Location
from oddsmill.sources.table import create_empty_df

DAY = "insert_date"
EVENTS_BY_DAY = schemas.schema(*schemas.MARKET_EVENTS, insert_date=DateType())


@dataclass(frozen=True)
class DailyEvents:
    """Events in ``insert_date=<day>`` partitions, plus a default one for null ``inserted_at``."""

    folder: Location

    def write(self, events: DataFrame) -> None:
        """Overwrite the date partitions present in ``events``, leaving the others untouched.

        Rebalancing avoids small files and splits any partition too large for a single task.
        """
        rebalanced_df = events.withColumn(DAY, to_date("inserted_at")).hint(
            "rebalance", DAY
        )
        writer = rebalanced_df.write.partitionBy(DAY).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").parquet(self.folder.path)

    def reload_day(self, events: DataFrame, day: date) -> None:
        """Overwrite one date partition from ``events``, scanning only that day's time range."""
        midnight = datetime.combine(day, time.min)
        start = timestamp_ntz_literal(midnight)
        end = timestamp_ntz_literal(midnight + timedelta(days=1))
        self.write(
            events.filter((col("inserted_at") >= start) & (col("inserted_at") < end))
        )

    def read(self) -> DataFrame:
        """Read all partitions, including the ``insert_date`` column."""
        return self._read(list(self.folder.child_names(f"{DAY}=*")))

    def read_days(self, start_date: date, end_date: date) -> DataFrame:
        """Read an inclusive date range without listing the files of other partitions."""
        lower_bound = f"{DAY}={start_date}"
        upper_bound = f"{DAY}={end_date}"
        return self._read(
            [
                name
                for name in self.folder.child_names()
                if lower_bound <= name <= upper_bound
            ]
        )

    def _read(self, partition_names: list[str]) -> DataFrame:
        if not partition_names:
            return create_empty_df(self.folder.spark, EVENTS_BY_DAY)
        reader = self.folder.spark.read.schema(EVENTS_BY_DAY).option(
            "basePath", self.folder.path
        )
        return reader.parquet(
            *((self.folder / name).pattern for name in partition_names)
        )


def day_summary(events: DataFrame) -> DataFrame:
    """Return the row count, total volume and document id range for each insert date."""
    return events.groupBy(DAY).agg(
        count("*").alias("records"),
        F.sum("volume_num").alias("total_volume"),
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
    )
