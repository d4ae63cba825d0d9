"""Data quality jobs for the topic: validation, deduplication and partition health metrics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    octet_length,
    sha2,
    unhex,
    when,
    zeroifnull,
)

from feedlens.functions import json_text
from feedlens.functions.times import arrival_epoch_seconds, finite_or_null
from feedlens.operators import wire
from feedlens.operators.analyses import STATS_WINDOW, flatten_window
from feedlens.operators.rows import with_columns_evaluated_once
from feedlens.schemas import WIRE_FIELDS
from feedlens.sources.results import BatchTable, TimePartitionedTable, latest_by
from feedlens.streaming import runner
from feedlens.streaming.runner import EVERY_MINUTE, Output

CLEAN = "clean"
QUARANTINE = "quarantine"


def rejection_reason() -> Column:
    """Return the reason a decoded message fails validation, or null if it is valid."""
    text = wire.message_text()
    missing_time_reason = (
        when(text.isNull() | (text == ""), "empty")
        .when(~json_text.begins_with_object(text), "unreadable")
        .otherwise("no_event_time")
    )
    is_missing_source = col("source").isNull() | (col("source") == "")
    return when(col("event_time").isNull(), missing_time_reason).when(
        is_missing_source, "no_source"
    )


def start_validation(
    messages: DataFrame, folder: str, trigger: str = EVERY_MINUTE
) -> Output:
    """Validate messages and route them to the ``verdict=clean`` or ``verdict=quarantine`` partition.

    Valid messages are stored as parsed records, rejected ones with their raw value and the reason.
    Both partitions share one sink, so each message is parsed once and written to exactly one.
    """
    is_rejected = col("reason").isNotNull()
    validated = with_columns_evaluated_once(
        wire.decode(messages), reason=rejection_reason()
    ).select(
        "message_id",
        "arrived_at",
        when(is_rejected, col("value").cast("string")).alias("value"),
        "reason",
        *(
            when(~is_rejected, col(name)).alias(name)
            for name in (*WIRE_FIELDS, "event_time")
        ),
        when(is_rejected, QUARANTINE).otherwise(CLEAN).alias("verdict"),
    )
    return runner.start_appending(validated, "validation", folder, trigger, ["verdict"])


def accepted(validated: DataFrame) -> DataFrame:
    """Return the valid records from the output of ``start_validation``."""
    clean = validated.filter(col("verdict") == CLEAN)
    return clean.select("message_id", "arrived_at", *WIRE_FIELDS, "event_time")


def filter_quarantined(validated: DataFrame) -> DataFrame:
    """Return the rejected messages from the output of ``start_validation``."""
    rejected = validated.filter(col("verdict") == QUARANTINE)
    return rejected.select("message_id", "arrived_at", "value", "reason")


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate messages by value and drop those without a valid event time.

    Partial aggregation combines duplicates before the shuffle.
    """
    value = col("value").cast("string").alias("value")
    deduplicated = messages.groupBy(value).agg(F.min("message_id").alias("message_id"))
    return wire.with_valid_event_time(wire.decode(deduplicated)).select(
        "value",
        "source",
        "event_time",
        "message_id",
        unhex(sha2("value", 256)).alias("digest"),
    )


def sends_table(spark: SparkSession, folder: str) -> TimePartitionedTable:
    """Return the table of deduplicated messages written by ``start_resend_filter``."""
    schema = "value STRING, source STRING, event_time TIMESTAMP, message_id BIGINT, digest BINARY"
    return TimePartitionedTable(spark, folder, schema, "event_time")


def start_resend_filter(
    messages: DataFrame, folder: str, trigger: str = EVERY_MINUTE
) -> Output:
    """Deduplicate producer retries, no matter how late they arrive.

    Batches are deduplicated against the output table, so executors hold no state. Duplicates share
    an event time, so each batch is compared only with the digests stored for its own event times.
    """
    table = sends_table(messages.sparkSession, folder)

    def append_new(batch_id: int, batch: DataFrame) -> None:
        table.insert_new(batch_id, deduplicate_messages(batch), ["digest"])

    return runner.start_batches(messages, "resend_filter", table, trigger, append_new)


def topic_health(messages: DataFrame, window: str = STATS_WINDOW) -> DataFrame:
    """Aggregate volume, missing event times and latency per topic partition and arrival window."""
    latency = finite_or_null(wire.latency(arrival_epoch_seconds()))
    grouped = wire.decode(messages).groupBy(
        "topic_partition", F.window("arrived_at", window)
    )
    metrics = grouped.agg(
        count("*").alias("messages"),
        F.sum(zeroifnull(octet_length("value"))).alias("value_bytes"),
        count_if(col("event_time").isNull()).alias("undated"),
        avg(latency).alias("avg_latency"),
        F.max(latency).alias("max_latency"),
    )
    return flatten_window(metrics).drop("window_end")


def health_table(spark: SparkSession, folder: str) -> BatchTable:
    """Return the output table of ``start_topic_health``."""
    schema = (
        "topic_partition INT, window_start TIMESTAMP, messages BIGINT, value_bytes BIGINT, "
        "undated BIGINT, avg_latency DOUBLE, max_latency DOUBLE"
    )
    return BatchTable(
        spark, folder, schema, latest_by("topic_partition", "window_start")
    )


def start_topic_health(
    messages: DataFrame,
    folder: str,
    trigger: str = EVERY_MINUTE,
    late_limit: str | None = None,
) -> Output:
    """Upsert ``topic_health`` metrics. ``late_limit`` watermarks the arrival time to bound state."""
    metrics = topic_health(
        runner.with_optional_watermark(messages, "arrived_at", late_limit)
    )
    table = health_table(messages.sparkSession, folder)
    return runner.start_upserting(metrics, "topic_health", table, trigger)


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stream and return the quarantined messages with their rejection reasons."""
    return filter_quarantined(
        runner.run_on_recorded_topic(spark, data_dir, start_validation)
    )


def stream_drop_resent_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate messages caused by producer retries."""
    deduplicated = runner.run_on_recorded_topic(spark, data_dir, start_resend_filter)
    return deduplicated.drop("digest")


def stream_topic_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor volume, invalid messages and latency per topic partition on the stream."""
    return runner.run_on_recorded_topic(spark, data_dir, start_topic_health)
