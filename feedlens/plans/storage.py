"""Maintenance jobs for the archive, the record store and the statistics table."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, min_by, try_divide

from feedlens.functions.times import (
    DAY,
    MINUTE,
    arrival_epoch_seconds,
    arrival_sort_key,
    floor_time,
    day_start_epoch,
    utc_date,
)
from feedlens.operators import wire
from feedlens.operators.analyses import content_length
from feedlens.operators.rows import join_lookup, range_bucket_id, sample_per_group
from feedlens.schemas import ENRICHED_SCHEMA, REDDIT, TABLE_SCHEMAS, WIRE_SCHEMA
from feedlens.sources import folders
from feedlens.sources.archive import Archive
from feedlens.sources.results import (
    DEFAULT_FILE_BYTES,
    DailyTable,
    TimePartitionedTable,
)
from feedlens.sources.tables import read_records, read_table

log = logging.getLogger(__name__)

# Window durations of the statistics table, in minutes. Each is a multiple of the first.
STATS_GRAINS = (5, 60, 1440)

_STORE_SCHEMA = (
    f"origin STRING, origin_id BIGINT, {WIRE_SCHEMA}, processing_timestamp BIGINT"
)

# Deduplication key. Timestamps come first so that sorting rarely needs to compare strings.
_RECORD_KEY = (
    "timestamp",
    "producer_timestamp",
    "source",
    "dataset_url",
    "title",
    "content",
)


class RecordStore:
    """Record table that merges in topic messages without inserting duplicates."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = TimePartitionedTable(spark, path, _STORE_SCHEMA, "timestamp")

    def load(self, records: DataFrame) -> None:
        """Seed the store with ``records`` unless it is already initialized."""
        origin_columns = {"origin": lit("stored"), "origin_id": col("record_id")}
        self.table.seed(records.withColumns(origin_columns))

    def merge(self, messages: DataFrame) -> None:
        """Insert messages that have a valid event time and are not already stored.

        Messages are matched and deduplicated on the six wire fields, keeping the earliest arrival.
        """
        valid_messages = wire.with_valid_event_time(wire.decode(messages))
        deduplicated = valid_messages.groupBy(*_RECORD_KEY).agg(
            lit("topic").alias("origin"),
            min_by("message_id", arrival_sort_key()).alias("origin_id"),
            F.min(arrival_epoch_seconds()).alias("processing_timestamp"),
        )
        self.table.insert_new(self.table.next_batch(), deduplicated, _RECORD_KEY)

    def read(self) -> DataFrame:
        """Return all records with their origin columns."""
        return self.table.read()


def stats_at_grains(
    records: DataFrame, grains: Sequence[int] = STATS_GRAINS
) -> DataFrame:
    """Compute per-source statistics at each grain (in minutes) in a single pass.

    Sums and counts are rolled up from the finest grain, so averages weight all records equally.
    """
    latency = wire.latency(col("processing_timestamp"))
    with_length = wire.with_valid_event_time(records).withColumn(
        "length", content_length()
    )
    base_start = floor_time("event_time", min(grains) * MINUTE).alias("start")
    base_stats = with_length.groupBy(base_start, "source").agg(
        count("*").alias("records"),
        count(latency).alias("timed"),
        F.sum(latency).alias("latency"),
        F.sum("length").alias("length"),
        F.max("length").alias("longest"),
        F.min("length").alias("shortest"),
    )
    window_start = floor_time("start", col("grain_minutes") * MINUTE).alias(
        "window_start"
    )
    return (
        base_stats.withColumn("grain_minutes", explode(lit(list(grains))))
        .groupBy("grain_minutes", window_start, "source")
        .agg(
            F.sum("records").alias("record_count"),
            try_divide(F.sum("latency"), F.sum("timed")).alias("avg_latency"),
            (F.sum("length") / F.sum("records")).alias("avg_content_length"),
            F.max("longest").alias("max_content_length"),
            F.min("shortest").alias("min_content_length"),
        )
    )


def backfill_stats(
    records: DataFrame, path: str, day: date | None = None
) -> DailyTable:
    """Recompute the statistics table for one UTC day, or for every day that has records."""
    if day is not None:
        # Filter on the raw column so that Parquet predicate pushdown can skip the other days.
        records = records.filter(
            col("timestamp").between(
                day_start_epoch(day) - 1, day_start_epoch(day) + DAY
            )
        )
    stats = stats_at_grains(records).withColumn("event_date", utc_date("window_start"))
    table = DailyTable(records.sparkSession, path, stats.schema)
    table.replace_days(
        stats if day is None else stats.filter(col("event_date") == day), day
    )
    return table


def daily_samples(records: DataFrame, size: int = 50, seed: int = 0) -> DataFrame:
    """Return a deterministic uniform sample of up to ``size`` records per source and UTC day."""
    keys = ["source", "event_date"]
    dated_records = wire.with_valid_event_time(records).withColumn(
        "event_date", utc_date("event_time")
    )
    group_sizes = dated_records.groupBy(*keys).agg(count("*").alias("group_size"))
    sampled = join_lookup(
        sample_per_group(dated_records, keys, ["record_id"], size, seed),
        group_sizes,
        keys,
    )
    return sampled.select(*keys, "seq", "group_size", "record_id", "title", "content")


def sample_records(
    spark: SparkSession, data_dir: str, size: int = 50, seed: int = 0
) -> DataFrame:
    """Deterministically sample up to ``size`` stored records per source and day for inspection."""
    return daily_samples(read_records(spark, data_dir), size, seed)


def read_archive_by_source(
    spark: SparkSession, data_dir: str, source: str = REDDIT
) -> DataFrame:
    """Archive the stored records partitioned by source and read back one source's partition."""
    schema = f"record_id BIGINT, {ENRICHED_SCHEMA}"
    archive = Archive(spark, folders.work_folder(spark, "archive"), schema)
    archive.append(
        wire.enrich(read_records(spark, data_dir), col("processing_timestamp"))
    )
    return archive.read(source)


def compact_archive(
    spark: SparkSession,
    data_dir: str,
    num_appends: int = 3,
    file_bytes: int = DEFAULT_FILE_BYTES,
) -> DataFrame:
    """Archive the stored records in several appends, compact the archive and return it."""
    records = read_records(spark, data_dir)
    archive = Archive(
        spark, folders.work_folder(spark, "archive"), TABLE_SCHEMAS["feed_records"]
    )
    bucket_col = range_bucket_id(records, [col("record_id")], num_appends)
    for bucket_id in range(num_appends):
        archive.append(records.filter(bucket_col == bucket_id))
    for file_counts in archive.compact(file_bytes).toLocalIterator():
        log.info("source %r: %d files before compaction, %d after", *file_counts)
    return archive.read()


def merge_messages_into_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the stored records from the topic, inserting only missing records."""
    store = RecordStore(spark, folders.work_folder(spark, "store"))
    store.load(read_records(spark, data_dir))
    store.merge(read_table(spark, data_dir, "feed_messages"))
    return store.read()


def backfill_source_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill per-source statistics at 5-minute, hourly and daily grain, partitioned by day."""
    table = backfill_stats(
        read_records(spark, data_dir), folders.work_folder(spark, "stats")
    )
    return table.read().drop("event_date")
