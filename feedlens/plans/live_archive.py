"""Downstream batch analyses of the archive written by the streaming job."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, zeroifnull

from feedlens.functions.times import arrival_epoch_seconds
from feedlens.operators import wire
from feedlens.plans import producer, storage, stories
from feedlens.sources import folders
from feedlens.sources.tables import read_records
from feedlens.sources.topics import FolderTopic
from feedlens.streaming.feed import start_archive
from feedlens.streaming.runner import AVAILABLE_NOW


def analyse_archive(
    spark: SparkSession, archive_dir: str, output_dir: str
) -> DataFrame:
    """Write statistics, story revisions and a replay of an archive to a new ``output_dir``.

    Returns one row per source with counts read back from the archive and the three outputs.
    """
    records = read_records(spark, archive_dir)
    stats = storage.backfill_stats(records, f"{output_dir}/stats").read()
    revisions = folders.stored(stories.revisions(records), f"{output_dir}/revisions")
    topic = FolderTopic(f"{output_dir}/topic")
    producer.replay(records, topic)

    row_count = count("*")
    finest_grain_stats = stats.filter(col("grain_minutes") == min(storage.STATS_GRAINS))
    source_counts = (
        records.groupBy("source").agg(row_count.alias("archived_rows")),
        finest_grain_stats.groupBy("source").agg(
            row_count.alias("windows"), F.sum("record_count").alias("counted_records")
        ),
        revisions.groupBy("source").agg(
            row_count.alias("revisions"),
            count_if(col("valid_to").isNull()).alias("stories"),
        ),
        wire.decode(topic.read(spark))
        .groupBy("source")
        .agg(row_count.alias("replayed_messages")),
    )
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), source_counts
    )
    totals = (zeroifnull(F.sum(name)).alias(name) for name in combined.columns[1:])
    return combined.groupBy("source").agg(*totals)


def analyse_live_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the stream, then run statistics, story history and replay using only the archive."""
    work_dir = folders.work_folder(spark, "live-archive")
    messages = FolderTopic.of_table(data_dir).stream(spark)
    start_archive(
        messages, f"{work_dir}/archive", AVAILABLE_NOW, arrival_epoch_seconds()
    ).finish()
    return analyse_archive(spark, f"{work_dir}/archive", f"{work_dir}/analysis")
