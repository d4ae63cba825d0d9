"""Streaming story and source jobs: catalog, sessions, silence alerts, pickups and distinct titles.

A late message may change any earlier result, so by default none of these jobs drops late data.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    lead,
    lit,
    nullif,
    trim,
    when,
)

from feedlens.functions.text import headline
from feedlens.functions.times import HOUR, MINUTE, floor_time, seconds_between
from feedlens.operators import wire
from feedlens.operators.analyses import flatten_window
from feedlens.operators.rows import cached, join_lookup
from feedlens.operators.sequences import with_running_max
from feedlens.plans.stories import catalog_table, initialize_catalog, upsert_sightings
from feedlens.schemas import HACKERNEWS, NEWS, REDDIT
from feedlens.sources.results import BatchTable, TimePartitionedTable, latest_by
from feedlens.streaming import runner
from feedlens.streaming.runner import EVERY_MINUTE, Output

SESSION_GAP = 30 * MINUTE
SILENCE_THRESHOLD = 15 * MINUTE
PICKUP_LOOKBACK = HOUR
FORUMS = (REDDIT, HACKERNEWS)

# 2^14 registers give a standard error of 0.8% in at most 16 KB; small sets take far less.
_TITLE_SKETCH_BITS = 14


def start_catalog(
    messages: DataFrame,
    folder: str,
    trigger: str = EVERY_MINUTE,
    stored: DataFrame | None = None,
) -> Output:
    """Upsert the stream into the story catalog, optionally seeded from the ``stored`` records."""
    table = catalog_table(messages.sparkSession, folder)
    if stored is not None:
        initialize_catalog(table, stored)
    records = wire.decode(messages).select("source", "title", "content", "timestamp")
    upsert_batch = partial(upsert_sightings, table)
    return runner.start_batches(records, "story_catalog", table, trigger, upsert_batch)


def spans(records: DataFrame, keys: list[str], gap: int) -> DataFrame:
    """Aggregate the first and last event time and row count per key and ``gap``-second bucket.

    A bucket cannot contain a gap longer than ``gap``, so no session boundary is lost, and even a
    heavily skewed key is reduced to one row per bucket before the shuffle.
    """
    time_bucket = floor_time("event_time", gap).alias("period")
    return records.groupBy(*keys, time_bucket).agg(
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
        count("*").alias("sightings"),
    )


def merge_sessions(
    key_spans: DataFrame,
    gap: int = SESSION_GAP,
    keys: Sequence[str] = ("title", "source"),
) -> DataFrame:
    """Sessionize each key by merging spans that overlap or are at most ``gap`` seconds apart."""
    window_spec = Window.partitionBy(*keys).orderBy("first_seen")
    prev_max_end = F.max("last_seen").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_start_flags = key_spans.withColumn(
        "starts", seconds_between(prev_max_end, "first_seen") > gap
    )
    with_session_ids = with_start_flags.withColumn(
        "session", count_if("starts").over(window_spec)
    )
    sessions = with_session_ids.groupBy(*keys, "session").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("sightings").alias("sightings"),
    )
    return sessions.drop("session")


def sessions_table(
    spark: SparkSession, folder: str, gap: int = SESSION_GAP
) -> BatchTable:
    """Return the output table of ``start_sessions``."""
    schema = "source STRING, title STRING, first_seen TIMESTAMP, last_seen TIMESTAMP, sightings BIGINT"
    return BatchTable(spark, folder, schema, lambda df: merge_sessions(df, gap))


def start_sessions(
    messages: DataFrame,
    folder: str,
    trigger: str = EVERY_MINUTE,
    gap: int = SESSION_GAP,
) -> Output:
    """Incrementally maintain a table of story sessions.

    Each batch appends its own sessions, and the table merges those within ``gap`` seconds of each
    other. A late message can thus extend a session or merge two with no sessions held in memory.
    """
    story_records = wire.filter_story_records(wire.decode(messages)).select(
        "source", "title", "event_time"
    )
    table = sessions_table(messages.sparkSession, folder, gap)

    def append_sessions(batch_id: int, batch: DataFrame) -> None:
        table.commit(
            batch_id, merge_sessions(spans(batch, ["source", "title"], gap), gap)
        )

    return runner.start_batches(
        story_records, "story_sessions", table, trigger, append_sessions
    )


def silences(source_spans: DataFrame, gap: int = SILENCE_THRESHOLD) -> DataFrame:
    """Find intervals longer than ``gap`` seconds in which a source delivered no messages.

    An ongoing silence has a null ``silent_until`` and is measured against the latest event time
    across all sources.
    """
    max_event_time = source_spans.agg(F.max("last_seen")).scalar()
    next_start = lead("first_seen").over(
        Window.partitionBy("source").orderBy("first_seen")
    )
    activity_gaps = source_spans.filter(col("source").isNotNull()).select(
        "source",
        col("last_seen").alias("silent_from"),
        next_start.alias("silent_until"),
    )
    return activity_gaps.filter(
        seconds_between("silent_from", coalesce("silent_until", max_event_time)) > gap
    )


def silences_table(spark: SparkSession, folder: str) -> BatchTable:
    """Return the table of alerts written by ``start_silence_alerts``."""
    return BatchTable(
        spark, folder, "source STRING, silent_from TIMESTAMP, silent_until TIMESTAMP"
    )


def activity_table(spark: SparkSession, folder: str) -> BatchTable:
    """Return the table of activity spans that ``start_silence_alerts`` stores under ``folder``."""
    schema = (
        "source STRING, first_seen TIMESTAMP, last_seen TIMESTAMP, sightings BIGINT"
    )
    return BatchTable(spark, f"{folder}/_activity", schema)


def start_silence_alerts(
    messages: DataFrame,
    folder: str,
    trigger: str = EVERY_MINUTE,
    gap: int = SILENCE_THRESHOLD,
) -> Output:
    """Maintain a table of ``silences``, refreshed on every batch.

    The query is stateless. Each source's spans of continuous activity are stored in a table, which
    has one row per alert plus one per source regardless of how long the feed has run.
    """
    event_times = wire.with_valid_event_time(wire.decode(messages)).select(
        "source", "event_time"
    )
    table = silences_table(messages.sparkSession, folder)
    activity = activity_table(messages.sparkSession, folder)

    def refresh_alerts(batch_id: int, batch: DataFrame) -> None:
        all_spans = (
            spans(batch, ["source"], gap).drop("period").unionByName(activity.read())
        )
        activity.replace(batch_id, merge_sessions(all_spans, gap, ["source"]))
        table.replace(batch_id, silences(activity.read(), gap))

    return runner.start_batches(event_times, "silences", table, trigger, refresh_alerts)


def filter_headline_records(records: DataFrame) -> DataFrame:
    """Return the news and forum records that have a valid event time and a headline."""
    news_and_forums = wire.with_valid_event_time(records).filter(
        col("source").isin(NEWS, *FORUMS)
    )
    with_title = news_and_forums.filter(trim("title") != "")
    return with_title.select(
        "message_id", "source", headline("title").alias("headline"), "event_time"
    )


def find_forum_pickups(
    headline_records: DataFrame, reach: int = PICKUP_LOOKBACK
) -> DataFrame:
    """Find forum records whose headline appeared in the news feed up to ``reach`` seconds earlier.

    This is an as-of join implemented as a running maximum over both sides in time order, which
    avoids a many-to-many join explosion when both sides repeat a headline every minute.
    """
    with_forum_flag = headline_records.withColumn("in_forum", col("source") != NEWS)
    news_time = when(~col("in_forum"), col("event_time"))
    # News sorts first on ties, and the id spreads large runs of duplicates across tasks.
    order_cols = ["event_time", "in_forum", "message_id"]
    matched = with_running_max(
        with_forum_flag, ["headline"], order_cols, news_time, "news_time"
    )
    is_within_lookback = seconds_between("news_time", "event_time") <= reach
    return matched.filter(col("in_forum") & is_within_lookback).drop("in_forum")


def pickups_table(spark: SparkSession, folder: str) -> BatchTable:
    """Return the output table of ``start_pickups``, with the latest news match per message."""

    def keep_latest_match(df: DataFrame) -> DataFrame:
        by_message = df.groupBy("message_id", "source", "headline", "event_time")
        return by_message.agg(F.max("news_time").alias("news_time"))

    schema = (
        "message_id BIGINT, source STRING, headline STRING, event_time TIMESTAMP, "
        "news_time TIMESTAMP"
    )
    return BatchTable(spark, folder, schema, keep_latest_match)


def sightings_table(spark: SparkSession, folder: str) -> TimePartitionedTable:
    """Return the table of headline records that ``start_pickups`` stores under ``folder``."""
    schema = "message_id BIGINT, source STRING, headline STRING, event_time TIMESTAMP"
    return TimePartitionedTable(spark, f"{folder}/_sightings", schema, "event_time")


def start_pickups(
    messages: DataFrame,
    folder: str,
    trigger: str = EVERY_MINUTE,
    reach: int = PICKUP_LOOKBACK,
) -> Output:
    """Maintain a table of ``find_forum_pickups`` results, regardless of arrival order or lateness.

    Each batch is matched against stored records with the same headlines and nearby event times.
    A forum message is updated when it matches a more recent news message than before.
    """
    spark = messages.sparkSession
    headline_records = filter_headline_records(wire.decode(messages))
    history_table = sightings_table(spark, folder)
    table = pickups_table(spark, folder)

    def match_batch(batch_id: int, batch: DataFrame) -> None:
        with cached(batch):
            history_table.commit(batch_id, batch)
            nearby_records = history_table.read_near(batch, reach + 1)
            headlines = batch.select("headline").distinct()
            candidates = join_lookup(
                nearby_records, headlines, ["headline"], "left_semi"
            )
            table.commit(batch_id, find_forum_pickups(candidates, reach))

    return runner.start_batches(
        headline_records, "story_pickups", table, trigger, match_batch
    )


def title_variety(records: DataFrame, window: str = "60 minutes") -> DataFrame:
    """Count messages and approximate distinct titles (HyperLogLog) per window and source."""
    sketch = hll_sketch_agg(nullif("title", lit("")), _TITLE_SKETCH_BITS)
    return flatten_window(
        records.groupBy(F.window("event_time", window), "source").agg(
            count("*").alias("messages"),
            hll_sketch_estimate(sketch).alias("distinct_titles"),
        )
    )


def variety_table(spark: SparkSession, folder: str) -> BatchTable:
    """Return the output table of ``start_title_variety``."""
    schema = (
        "window_start TIMESTAMP, window_end TIMESTAMP, source STRING, messages BIGINT, "
        "distinct_titles BIGINT"
    )
    return BatchTable(spark, folder, schema, latest_by("window_start", "source"))


def start_title_variety(
    messages: DataFrame,
    folder: str,
    trigger: str = EVERY_MINUTE,
    late_limit: str | None = None,
) -> Output:
    """Upsert ``title_variety`` counts. A ``late_limit`` bounds the state (one sketch per group)."""
    title_counts = title_variety(
        runner.with_optional_watermark(wire.decode(messages), "event_time", late_limit)
    )
    table = variety_table(messages.sparkSession, folder)
    return runner.start_upserting(title_counts, "title_variety", table, trigger)


def stream_story_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long each story stays in its feed by sessionizing its repeated occurrences."""
    return runner.run_on_recorded_topic(spark, data_dir, start_sessions)


def stream_source_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert when a source is silent for over 15 minutes and close it when data resumes."""
    return runner.run_on_recorded_topic(spark, data_dir, start_silence_alerts)


def stream_story_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find forum messages whose headline appeared in the news feed within the previous hour."""
    return runner.run_on_recorded_topic(spark, data_dir, start_pickups)


def stream_approx_distinct_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct titles per source and hour on the stream."""
    return runner.run_on_recorded_topic(spark, data_dir, start_title_variety)
