"""Message topics backed by Kafka, or by a Parquet directory when no broker is available.

Both backends use the columns ``msg_no``, ``received_at``, ``msg_key`` and ``payload``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col
from pyspark.sql.streaming import DataStreamReader

from firegrid.schemas import MESSAGE_SCHEMA, ColumnTypes, to_ddl
from firegrid.sources import storage
from firegrid.sources.append_table import AppendTable
from firegrid.sources.files import repartition_small_scan, nullify_non_finite

KAFKA_SCHEME = "kafka://"
BATCH_BYTES_PER_CORE = 32 * 1024 * 1024


@dataclass(frozen=True)
class BatchLimit:
    """Maximum input per micro-batch; the remainder is deferred to the next one."""

    files: int | None = None
    file_bytes: int | None = None
    kafka_messages: int = 1_000_000

    def max_bytes(self, spark: SparkSession) -> int:
        """Return the byte limit for a batch of files, by default a few tasks' worth per core."""
        return (
            self.file_bytes
            or BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        )


def create_file_stream_reader(
    spark: SparkSession, schema: ColumnTypes, limit: BatchLimit
) -> DataStreamReader:
    """Create a stream reader that processes files as they arrive, oldest first."""
    reader = spark.readStream.schema(to_ddl(schema)).option(
        "recursiveFileLookup", "true"
    )
    if limit.files:
        return reader.option("maxFilesPerTrigger", limit.files)
    return reader.option("maxBytesPerTrigger", limit.max_bytes(spark))


def stream_parquet(
    spark: SparkSession, path: str, schema: ColumnTypes, limit: BatchLimit
) -> DataFrame:
    """Stream a Parquet directory or a single file, which Spark only accepts as a glob pattern.

    Messages are expensive to decode, so a backlog of a few large files is repartitioned across cores.
    """
    parent, separator, name = (
        storage.require_path(spark, path, "stream input").rstrip("/").rpartition("/")
    )
    df = create_file_stream_reader(spark, schema, limit).parquet(
        f"{parent}{separator}{{{name}}}"
    )
    if "payload" in schema:
        df = repartition_small_scan(df, like=AppendTable(spark, path, schema).read())
    return nullify_non_finite(df, schema)


class FolderTopic:
    """A topic backed by Parquet files. The producer supplies ``msg_no`` and ``received_at``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._table = AppendTable(spark, path, MESSAGE_SCHEMA)

    def create(self) -> FolderTopic:
        """Create the directory so that consumers can start before the first message arrives."""
        if not storage.exists(self.spark, self.path):
            storage.make_dir(self.spark, self.path)
        return self

    def stream(self, limit: BatchLimit) -> DataFrame:
        """Stream all existing messages, then new ones as they arrive."""
        return stream_parquet(self.spark, self.path, MESSAGE_SCHEMA, limit)

    def replay(self) -> DataFrame:
        """Read all existing messages as a batch, without affecting consumer progress."""
        storage.require_path(self.spark, self.path, "topic")
        return self._table.read()

    def publish(self, messages: DataFrame, batch_id: str | None = None) -> None:
        """Append messages, exactly once if ``batch_id`` is given."""
        self._table.append(messages, batch_id)

    def in_order(self, df: DataFrame, key: Column, sort_col: str) -> DataFrame:
        """Sort globally by ``sort_col`` so that messages stay ordered across part files."""
        return df.orderBy(sort_col)


class KafkaTopic:
    """A Kafka topic; the broker supplies offsets and timestamps. Requires Spark's Kafka connector.

    Ordering is only guaranteed within a partition, so jobs use the same key for messages whose order
    matters. Delivery is at-least-once; the alert store deduplicates redelivered messages.
    """

    def __init__(self, spark: SparkSession, servers: str, name: str):
        self.spark = spark
        self.servers = servers
        self.name = name

    def create(self) -> KafkaTopic:
        """Do nothing; topic creation is left to the broker."""
        return self

    def stream(self, limit: BatchLimit) -> DataFrame:
        """Stream new messages, starting from the latest offsets if there is no checkpoint."""
        reader = self.spark.readStream.option(
            "maxOffsetsPerTrigger", limit.kafka_messages
        )
        return self._load(reader, "latest")

    def replay(self) -> DataFrame:
        """Read all retained messages as a batch, without affecting consumer offsets."""
        return self._load(self.spark.read, "earliest")

    def publish(self, messages: DataFrame, batch_id: str | None = None) -> None:
        """Send messages and wait for all in-sync replicas to acknowledge them."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "kafka.acks": "all",
            "topic": self.name,
        }
        to_kafka_records(messages).write.format("kafka").options(**options).mode(
            "append"
        ).save()

    def in_order(self, df: DataFrame, key: Column, sort_col: str) -> DataFrame:
        """Repartition and sort so that one producer sends each key's messages in ``sort_col`` order."""
        partition_key = coalesce(key, col(sort_col).cast("string"))
        return df.repartition(partition_key).sortWithinPartitions(sort_col)

    def _load(self, reader, starting_offsets: str) -> DataFrame:
        options = {"kafka.bootstrap.servers": self.servers, "subscribe": self.name}
        records = (
            reader.format("kafka")
            .options(**options, startingOffsets=starting_offsets)
            .load()
        )
        return from_kafka_records(records)


Topic = FolderTopic | KafkaTopic


def open_topic(spark: SparkSession, location: str) -> Topic:
    """Return a ``KafkaTopic`` for ``kafka://host:port[,host:port]/name``, else a ``FolderTopic``."""
    if not location.startswith(KAFKA_SCHEME):
        return FolderTopic(spark, location)
    servers, _, name = location.removeprefix(KAFKA_SCHEME).partition("/")
    if not (servers and name):
        raise ValueError(f"expected {KAFKA_SCHEME}host:port/topic, got {location}")
    return KafkaTopic(spark, servers, name)


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to the message schema."""
    return records.selectExpr(
        "offset AS msg_no",
        "timestamp AS received_at",
        "CAST(key AS STRING) AS msg_key",
        "CAST(value AS STRING) AS payload",
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to key/value records for Spark's Kafka sink."""
    return messages.selectExpr("msg_key AS key", "payload AS value")
