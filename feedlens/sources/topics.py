"""Message topics backed by Kafka or by a directory that emulates it.

Both backends accept messages with a JSON ``value`` and a map of ``headers``, and both are read as
``MESSAGE_SCHEMA``, so jobs are independent of the backend.
"""

import logging
import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    col,
    current_timestamp,
    element_at,
    lit,
    map_entries,
    map_from_arrays,
    map_values,
    shiftleft,
    spark_partition_id,
    transform,
    unix_micros,
    xxhash64,
)

from feedlens.operators.rows import range_bucket_id
from feedlens.schemas import TABLE_SCHEMAS
from feedlens.session import text_codec
from feedlens.sources import folders
from feedlens.sources.tables import DEFAULT_BATCH_BYTES, stream_files, table_path

log = logging.getLogger(__name__)

MESSAGE_SCHEMA = f"{TABLE_SCHEMAS['feed_messages']}, headers MAP<STRING, STRING>"

# Default topic for producers and consumers.
DEFAULT_TOPIC = "web-data-stream"

# Producer settings: wait for acks from all replicas and preserve ordering across retries.
_PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "3",
    "kafka.max.in.flight.requests.per.connection": "1",
}

# Large Kafka partitions are split into tasks of at most this many messages.
_MESSAGES_PER_TASK = 250_000

# A Kafka message ID packs the partition into the high bits and the offset into the low bits.
_OFFSET_BITS = 48


def headers_from(*columns: str) -> Column:
    """Build a message headers map from the given columns, cast to strings."""
    values = array(*(col(name).cast("string") for name in columns))
    return map_from_arrays(lit(list(columns)), values).alias("headers")


def header(name: str, data_type: str) -> Column:
    """Extract a message header as a typed column."""
    return col("headers")[name].try_cast(data_type).alias(name)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector and forwards ``options`` to it."""

    servers: str
    name: str = DEFAULT_TOPIC
    options: Mapping[str, str] = field(default_factory=dict)

    def read_options(self) -> dict[str, str]:
        """Return the connector options for a consumer."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "latest",
            "includeHeaders": "true",
            "maxRecordsPerPartition": str(_MESSAGES_PER_TASK),
            **self.options,
        }

    def write_options(self) -> dict[str, str]:
        """Return the connector options for a producer."""
        address = {"kafka.bootstrap.servers": self.servers, "topic": self.name}
        return {**address, **_PRODUCER_OPTIONS, **self.options}

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a stream."""
        return from_kafka(
            spark.readStream.format("kafka").options(**self.read_options()).load()
        )

    def from_start(self) -> "KafkaTopic":
        """Return a copy of this topic whose new streams start from the earliest offsets."""
        return replace(self, options={**self.options, "startingOffsets": "earliest"})

    def read(self, spark: SparkSession, deliveries: str = "*") -> DataFrame:
        """Read all retained messages. ``deliveries`` is ignored, as Kafka cannot filter by it."""
        reader = spark.read.format("kafka").options(**self.from_start().read_options())
        return from_kafka(reader.load())

    def send(self, messages: DataFrame, delivery_id: Column | None = None) -> None:
        """Send unkeyed messages at least once. Kafka cannot deduplicate by ``delivery_id``."""
        to_kafka(messages).write.format("kafka").options(**self.write_options()).save()


def from_kafka(df: DataFrame) -> DataFrame:
    """Convert Kafka rows to ``MESSAGE_SCHEMA``, keeping the first value of duplicate headers."""
    keys = col("headers.key")
    values = col("headers.value")
    distinct_keys = array_distinct(keys)
    first_values = transform(
        distinct_keys,
        lambda key: element_at(values, array_position(keys, key).cast("int")).cast(
            "string"
        ),
    )
    partition = col("partition")
    return df.select(
        (shiftleft(partition.cast("long"), _OFFSET_BITS) + col("offset")).alias(
            "message_id"
        ),
        partition.alias("topic_partition"),
        col("timestamp").alias("arrived_at"),
        col("value").cast("string").alias("value"),
        map_from_arrays(distinct_keys, first_values).alias("headers"),
    )


def to_kafka(messages: DataFrame) -> DataFrame:
    """Convert messages to the schema expected by the Kafka sink."""
    return messages.select(
        col("value").cast("binary").alias("value"),
        map_entries(col("headers").cast("MAP<STRING, BINARY>")).alias("headers"),
    )


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic. Messages are published in atomic groups called *deliveries*."""

    path: str
    batch_bytes: int = DEFAULT_BATCH_BYTES

    @classmethod
    def of_table(cls, data_dir: str) -> "FolderTopic":
        """Return the topic recorded in the ``feed_messages`` input table."""
        return cls(table_path(data_dir, "feed_messages"))

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a stream, starting with the existing messages."""
        return stream_files(spark, self.path, MESSAGE_SCHEMA, self.batch_bytes)

    def from_start(self) -> "FolderTopic":
        """Return this topic unchanged, since new streams always start from the first message."""
        return self

    def read(self, spark: SparkSession, deliveries: str = "*") -> DataFrame:
        """Read the messages whose delivery ID matches the ``deliveries`` glob (all by default)."""
        reader = spark.read.schema(MESSAGE_SCHEMA).option("recursiveFileLookup", "true")
        if deliveries == "*":
            return reader.parquet(self.path)
        pattern = f"{folders.escape_glob(self.path)}/delivery={deliveries}"
        return (
            reader.parquet(pattern)
            if folders.matches(spark, pattern)
            else reader.parquet()
        )

    def send(self, messages: DataFrame, delivery_id: Column | None = None) -> None:
        """Send messages, assigning each an ID, partition and arrival time as a broker would.

        ``delivery_id`` identifies each message's delivery. Deliveries already in the topic are
        skipped, so retries with the same IDs are idempotent.
        """
        spark = messages.sparkSession
        delivery_id = lit(uuid.uuid4().hex) if delivery_id is None else delivery_id
        staging_dir = self._stage(
            messages.select(
                xxhash64(delivery_id, map_values("headers"), "value").alias(
                    "message_id"
                ),
                spark_partition_id().alias("topic_partition"),
                current_timestamp().alias("arrived_at"),
                "value",
                "headers",
                delivery_id.alias("delivery"),
            )
        )
        delivered = set(folders.child_names(spark, self.path))
        for name in folders.child_names(spark, staging_dir):
            if name in delivered:
                log.warning(
                    "%s already has %s, which is not sent again", self.path, name
                )
            else:
                folders.publish(spark, f"{staging_dir}/{name}", f"{self.path}/{name}")

    def replay(self, messages: DataFrame, num_chunks: int) -> Iterator[int]:
        """Replay recorded messages unchanged, in arrival order, in roughly equal chunks.

        Each iteration publishes one chunk and yields its index.
        """
        spark = messages.sparkSession
        sort_keys = [unix_micros("arrived_at"), col("message_id")]
        chunk_id = range_bucket_id(messages, sort_keys, num_chunks)
        staging_dir = self._stage(messages.withColumn("delivery", chunk_id))
        replay_id = uuid.uuid4().hex
        for index in range(num_chunks):
            chunk_dir = f"{staging_dir}/delivery={index}"
            if folders.exists(spark, chunk_dir):
                folders.publish(
                    spark, chunk_dir, f"{self.path}/delivery={replay_id}-{index}"
                )
            yield index

    def _stage(self, messages: DataFrame) -> str:
        staging_dir = folders.staging_folder(self.path)
        codec = text_codec(messages.sparkSession)
        messages.write.partitionBy("delivery").parquet(staging_dir, compression=codec)
        return staging_dir


Topic = FolderTopic | KafkaTopic


def topic_at(address: str) -> Topic:
    """Create a topic from ``kafka://servers[/name][?option=value&...]`` or a directory path."""
    url = urlsplit(address)
    if url.scheme != "kafka":
        return FolderTopic(address)
    return KafkaTopic(
        url.netloc, url.path.strip("/") or DEFAULT_TOPIC, dict(parse_qsl(url.query))
    )
