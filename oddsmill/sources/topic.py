"""Topics of keyless messages, backed by a Kafka broker or by a directory that emulates one.

Both return DataFrames with the ``schemas.MESSAGES`` schema, so jobs can use them interchangeably.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from copy import copy
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    lit,
    make_dt_interval,
    struct,
    unix_micros,
    when,
)

from oddsmill import schemas
from oddsmill.functions.times import EPOCH, as_utc, timestamp_ntz_literal
from oddsmill.sources.files import Location
from oddsmill.sources.spread import repartition_for_parsing
from oddsmill.sources.table import Table, conform_to_schema, create_empty_df

DEFAULT_TOPIC = "market-events"

# Kafka triggers can only be limited by message count, so byte limits assume this message size.
TYPICAL_MESSAGE_BYTES = 2048

PARTITION_KEY = ("topic", "partition_id")

# The last offset to skip in each partition.
START_POSITIONS = schemas.schema(
    topic=schemas.STRING, partition_id=schemas.LONG, resumed_after=schemas.LONG
)


def filter_after_offsets(messages: DataFrame, offsets: DataFrame) -> DataFrame:
    """Keep messages after their partition's ``resumed_after`` offset, or all if it has none.

    ``offsets`` must be a stored table. It has one row per partition, and Spark broadcasts it
    automatically based on its file size.
    """
    return messages.join(offsets, list(PARTITION_KEY), "left").filter(
        col("resumed_after").isNull() | (col("msg_offset") > col("resumed_after"))
    )


class Topic(ABC):
    """The topic interface used by producers and consumers."""

    spark: SparkSession
    name: str
    messages_per_batch: int | None
    _trigger_bounds: dict[str, str]

    @property
    def has_bounded_triggers(self) -> bool:
        """Whether streams are rate limited and may need several triggers to consume the backlog."""
        return bool(self._trigger_bounds)

    def unbounded(self) -> Topic:
        """Return a copy without rate limits, whose streams read the whole backlog in one trigger."""
        unbounded_topic = copy(self)
        unbounded_topic._trigger_bounds = {}
        return unbounded_topic

    @abstractmethod
    def read(self) -> DataFrame:
        """Read all messages currently in the topic."""

    @abstractmethod
    def stream(self) -> DataFrame:
        """Stream messages from the earliest offset."""

    def stream_for_parsing(self) -> DataFrame:
        """Return ``stream`` with enough parallelism for a job that parses before it shuffles."""
        return repartition_for_parsing(self.stream())

    @abstractmethod
    def tail(self, start: datetime | None, checkpoint: Location) -> DataFrame:
        """Stream each partition from its first message sent at or after ``start``.

        Without ``start``, or in a partition with no such message, the stream begins after the last
        message. Starting offsets are resolved once; a restart resumes from its checkpoint.
        """

    @abstractmethod
    def publish(self, messages: DataFrame) -> None:
        """Publish rows with ``payload``, ``sent_at``, ``page_id`` and ``item_index`` columns."""


class FolderTopic(Topic):
    """A topic stored as Parquet files.

    Either ``files_per_batch`` or ``bytes_per_trigger`` limits each trigger, to a minimum of one
    file. The consumer splits that input into batches of ``messages_per_batch``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        name: str = DEFAULT_TOPIC,
        files_per_batch: int | None = None,
        messages_per_batch: int | None = None,
        bytes_per_trigger: int | None = None,
    ):
        if files_per_batch and bytes_per_trigger:
            raise ValueError("bound a trigger by files or by bytes, not by both")
        self.spark = spark
        self.name = name
        self.location = Location(spark, path.rstrip("/"))
        self.messages_per_batch = messages_per_batch
        limits = {
            "maxFilesPerTrigger": files_per_batch,
            "maxBytesPerTrigger": bytes_per_trigger,
        }
        self._trigger_bounds = {
            option: str(limit) for option, limit in limits.items() if limit
        }

    def read(self) -> DataFrame:
        if not self.location.exists():
            return create_empty_df(self.spark, schemas.MESSAGES)
        return self.spark.read.schema(schemas.MESSAGES).parquet(self.location.pattern)

    def stream(self) -> DataFrame:
        reader = self.spark.readStream.schema(schemas.MESSAGES).options(
            **self._trigger_bounds
        )
        return reader.parquet(self.location.stream_pattern)

    def tail(self, start: datetime | None, checkpoint: Location) -> DataFrame:
        offsets = Table(checkpoint / "start_positions", START_POSITIONS)
        if not offsets.exists():
            is_new = (
                col("sent_at") >= timestamp_ntz_literal(start) if start else lit(False)
            )
            before_first_new = F.min(when(is_new, col("msg_offset"))) - 1
            last_skipped = coalesce(before_first_new, F.max("msg_offset"))
            offsets.replace(
                self.read()
                .groupBy(*PARTITION_KEY)
                .agg(last_skipped.alias("resumed_after"))
            )
        return filter_after_offsets(self.stream(), offsets.read()).select(
            *schemas.MESSAGES.names
        )

    def publish(self, messages: DataFrame) -> None:
        """Append messages, distributing each page's items across partitions by item index.

        There is no broker to assign offsets, so the page ID is used as the offset. Republishing a
        page therefore only produces duplicate rows with the same partition and offset.
        """
        with_offsets = messages.withColumns(
            {
                "topic": lit(self.name),
                "partition_id": col("item_index"),
                "msg_offset": col("page_id"),
            }
        )
        conform_to_schema(with_offsets, schemas.MESSAGES).write.mode("append").parquet(
            self.location.path
        )


class KafkaTopic(Topic):
    """A topic on a Kafka broker. Requires the spark-sql-kafka package on the classpath.

    Each trigger reads approximately ``bytes_per_trigger`` if set, otherwise ``messages_per_batch``.
    ``options`` are passed to the connector.
    """

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        name: str = DEFAULT_TOPIC,
        messages_per_batch: int | None = None,
        options: dict[str, str] | None = None,
        bytes_per_trigger: int | None = None,
    ):
        self.spark = spark
        self.name = name
        self.messages_per_batch = messages_per_batch
        self._connection = {
            "kafka.bootstrap.servers": bootstrap_servers,
            **(options or {}),
        }
        max_offsets = (
            -(-(bytes_per_trigger or 0) // TYPICAL_MESSAGE_BYTES) or messages_per_batch
        )
        self._trigger_bounds = (
            {"maxOffsetsPerTrigger": str(max_offsets)} if max_offsets else {}
        )

    def read(self) -> DataFrame:
        return self._load(self.spark.read, {"startingOffsets": "earliest"})

    def stream(self) -> DataFrame:
        return self._stream({"startingOffsets": "earliest"})

    def tail(self, start: datetime | None, checkpoint: Location) -> DataFrame:
        if start is None:
            return self._stream({"startingOffsets": "latest"})
        return self._stream(
            {
                "startingTimestamp": str(
                    (as_utc(start) - EPOCH) // timedelta(milliseconds=1)
                ),
                "startingOffsetsByTimestampStrategy": "latest",
            }
        )

    def publish(self, messages: DataFrame) -> None:
        writer = to_kafka_records(messages).write.format("kafka")
        writer.options(**self._connection, topic=self.name).save()

    def _stream(self, start_options: dict[str, str]) -> DataFrame:
        return self._load(self.spark.readStream, start_options | self._trigger_bounds)

    def _load(self, reader, read_options: dict[str, str]) -> DataFrame:
        options = {
            **self._connection,
            **read_options,
            "subscribe": self.name,
            "includeHeaders": "true",
        }
        return from_kafka_records(reader.format("kafka").options(**options).load())


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to keyless Kafka records, with the feed page and item index as headers."""
    headers = [
        struct(
            lit(name).alias("key"),
            col(name).cast("string").cast("binary").alias("value"),
        )
        for name in schemas.LINEAGE_COLUMNS
    ]
    return messages.select(
        col("payload").alias("value"), array(*headers).alias("headers")
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to ``schemas.MESSAGES``."""

    def extract_header(name: str) -> Column:
        header = get(F.filter("headers", lambda entry: entry["key"] == name), 0)
        return (
            header["value"]
            .cast("string")
            .try_cast(schemas.MESSAGES[name].dataType)
            .alias(name)
        )

    micros = unix_micros("timestamp").cast("decimal(20,0)")
    return records.select(
        "topic",
        col("partition").cast("bigint").alias("partition_id"),
        col("offset").alias("msg_offset"),
        (
            timestamp_ntz_literal(EPOCH) + make_dt_interval(secs=micros / 1_000_000)
        ).alias("sent_at"),
        col("value").alias("payload"),
        *map(extract_header, schemas.LINEAGE_COLUMNS),
    )
