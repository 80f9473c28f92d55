"""Repartitioning to parallelize JSON parsing when the input has few Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame

PARSING_TASKS_CONF = "spark.oddsmill.parsingTasks"


def repartition_for_parsing(df: DataFrame) -> DataFrame:
    """Repartition ``df`` to the partition count configured by ``PARSING_TASKS_CONF``, if set.

    A row group cannot be split across tasks and expands to about ten times its size as JSON. Set
    this option for an export with fewer row groups than cores, and leave it unset otherwise.
    """
    num_partitions = int(df.sparkSession.conf.get(PARSING_TASKS_CONF, "0"))
    return df.repartition(num_partitions) if num_partitions else df
