"""Staging of intermediate results in the cluster's shared checkpoint folder.

Staging truncates lineage and tolerates executor loss. Unlike ``checkpoint()``, it supports column
pruning and gives the planner accurate size statistics.

Each application stages its data in a single folder, which is deleted when the application exits.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from oddsmill.sources.files import Location

_scope: ContextVar[Location | None] = ContextVar("scratch_scope", default=None)


def get_scratch_root(spark: SparkSession) -> Location:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="oddsmill-"))
        path = sc.getCheckpointDir()
    return Location(spark, path)


def new_scratch_folder(spark: SparkSession, prefix: str) -> Location:
    """Return a unique path under the scratch root that is cleaned up when the application exits."""
    app_path = _get_application_folder(
        get_scratch_root(spark).path, spark.sparkContext.applicationId
    )
    folder = Location(spark, app_path)
    if not folder.exists():
        folder.create_folder()
        folder.discard_on_exit()
    return folder / f"{prefix}-{uuid4().hex}"


@cache
def _get_application_folder(shared: str, application_id: str) -> str:
    return f"{shared.rstrip('/')}/oddsmill-{application_id}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete all data staged inside the ``with`` block on exit."""
    folder = new_scratch_folder(spark, "scratch")
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.discard()


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to Parquet and return a DataFrame backed by the written files.

    Outside a ``scratch_scope`` the files are kept until the application exits, since the result
    may be read at any later time.
    """
    return _write(rows, {})[0]


def stage_with_size(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like ``stage``, but also return the data size in bytes, measured by writing uncompressed."""
    staged_df, folder = _write(
        rows, {"compression": "none", "parquet.enable.dictionary": "false"}
    )
    return staged_df, folder.size()[1]


def _write(rows: DataFrame, options: dict[str, str]) -> tuple[DataFrame, Location]:
    spark = rows.sparkSession
    scope = _scope.get()
    folder = scope / uuid4().hex if scope else new_scratch_folder(spark, "stage")
    rows.write.options(**options).parquet(folder.path)
    return spark.read.schema(rows.schema).parquet(folder.pattern), folder
