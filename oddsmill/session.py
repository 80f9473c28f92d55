"""SparkSession creation and configuration."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # A full feed page is over 100 KB, so the default of 4,096 rows would take 0.5 GB per task.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    # One hourly run generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Tables pass explicit partition and file paths. Listing a few hundred doesn't need a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

CONCURRENT_FILES = 4


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, the spark-submit setting applies."""
    builder = SparkSession.builder.appName("oddsmill")
    if master:
        builder = builder.master(master)
    return configure(
        builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()
    )


def configure(spark: SparkSession) -> SparkSession:
    """Apply the two settings the jobs require. Also works on externally created sessions."""
    # JSON allows duplicate keys in an object. Keep the last value instead of letting Spark
    # reject the document.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Jobs write to two or three output partitions. Without a concurrent writer for each, every
    # task would first sort all of its documents.
    writers_key = "spark.sql.maxConcurrentOutputFileWriters"
    spark.conf.set(writers_key, max(int(spark.conf.get(writers_key)), CONCURRENT_FILES))
    return spark


def run_concurrently[T](spark: SparkSession, *jobs: Callable[[], T]) -> list[T]:
    """Run independent Spark jobs concurrently, in the caller's job group and scratch scope."""
    make_inheritable = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [
            pool.submit(make_inheritable(copy_context().run), job) for job in jobs
        ]
    return [future.result() for future in futures]
