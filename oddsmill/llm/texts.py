"""Helpers for applying Python functions to text columns in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from oddsmill.llm.ragged import RaggedArray

# Kernels use tens of times their input size in memory, so limit each call to about this size.
SLICE_BYTES = 2 << 20
ARROW_BATCH_BYTES = 8 << 20

Kernel = Callable[[pa.Array], pa.Array]


def text_or_empty(text: str | Column) -> Column:
    """Replace NULL with an empty string, and invalid UTF-8 with replacement characters."""
    return make_valid_utf8(coalesce(text, lit("")))


def bytes_or_empty(text: str | Column) -> Column:
    """Return the text as UTF-8 bytes, or empty bytes for NULL."""
    return coalesce(text, lit("")).cast("binary")


def limit_arrow_batches(spark: SparkSession) -> None:
    """Lower Spark's 64 MB Arrow batch limit, as the JVM and Python hold several copies of each."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", ARROW_BATCH_BYTES)


def apply_text_kernel(
    kernel: Kernel, result_type: str, texts: Column, slice_bytes: int = SLICE_BYTES
) -> Column:
    """Apply ``kernel`` as an Arrow UDF to a non-null string or binary column.

    Only ``texts`` is serialized to Python. A text larger than ``slice_bytes`` gets its own slice
    and is never split.
    """

    def apply_to_slices(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(chunk) for chunk in iter_slices(batch, slice_bytes)]
        )

    limit_arrow_batches(SparkSession.active())
    # Mark as nondeterministic so the optimizer doesn't rerun the kernel for each use of the result.
    return arrow_udf(apply_to_slices, result_type).asNondeterministic()(texts)


def iter_slices(texts: pa.Array, slice_bytes: int) -> Iterator[pa.Array]:
    is_string = pa.types.is_string(texts.type) or pa.types.is_large_string(texts.type)
    texts = texts.cast(pa.string() if is_string else pa.binary())
    offsets = RaggedArray.of_bytes(texts).bounds
    start = 0
    while start < len(texts):
        end = max(
            start + 1,
            np.searchsorted(offsets, offsets[start] + slice_bytes, "right") - 1,
        )
        yield texts.slice(start, end - start)
        start = end


def map_rows(
    df: DataFrame, convert: Callable[[Iterator[dict]], Iterable[tuple]], schema_ddl: str
) -> DataFrame:
    """Stream each partition through ``convert``, bounding input and output Arrow batch sizes."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, estimated_bytes = [], 0
        for row in convert(row for batch in batches for row in batch.to_pylist()):
            buffer.append(row)
            estimated_bytes += 1024 + (
                len(row[-1]) if isinstance(row[-1], bytes) else 0
            )
            if estimated_bytes >= ARROW_BATCH_BYTES:
                yield pa.record_batch(list(zip(*buffer)), schema=schema)
                buffer, estimated_bytes = [], 0
        if buffer:
            yield pa.record_batch(list(zip(*buffer)), schema=schema)

    limit_arrow_batches(df.sparkSession)
    return df.mapInArrow(map_partition, schema_ddl)
