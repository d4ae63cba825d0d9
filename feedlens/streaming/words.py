"""Additional streaming word count jobs: finalized windows, all-time totals and a leaderboard."""

import logging
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    greatest,
    lit,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from feedlens.functions import text
from feedlens.functions.times import MIN_EPOCH_SECOND, MICROS_PER_SECOND
from feedlens.operators import wire
from feedlens.operators.analyses import CONTENT_WINDOW, explode_words, flatten_window
from feedlens.operators.rows import cached, top_n_per_group
from feedlens.sources import folders
from feedlens.sources.results import BatchTable, TimePartitionedTable, latest_by
from feedlens.sources.tables import read_records, read_table
from feedlens.sources.topics import FolderTopic
from feedlens.streaming import runner
from feedlens.streaming.runner import AVAILABLE_NOW, EVERY_MINUTE, Output

log = logging.getLogger(__name__)

WATERMARK_DELAY = "10 minutes"


def closed_window_words(
    records: DataFrame, window: str = CONTENT_WINDOW, delay: str = WATERMARK_DELAY
) -> DataFrame:
    """Count content words per window, with a watermark that only records with words can advance.

    Spark's watermark starts in 1970 and would drop earlier events as late. Event times are therefore
    shifted by a whole number of days so that year 1 maps to 1970, then shifted back in the output.
    """

    def shift_timestamp(time_col: str, seconds: int) -> Column:
        return timestamp_micros(unix_micros(time_col) + seconds * MICROS_PER_SECOND)

    shifted_records = wire.with_valid_event_time(records).withColumn(
        "clock", shift_timestamp("event_time", -MIN_EPOCH_SECOND)
    )
    words = explode_words(shifted_records, "content", "clock").withWatermark(
        "clock", delay
    )
    counts = words.groupBy(F.window("clock", window), "word").count()
    return counts.select(
        shift_timestamp("window.start", MIN_EPOCH_SECOND).alias("window_start"),
        shift_timestamp("window.end", MIN_EPOCH_SECOND).alias("window_end"),
        col("word").alias("words"),
        "count",
    )


def start_closed_windows(
    messages: DataFrame,
    folder: str,
    trigger: str = EVERY_MINUTE,
    delay: str = WATERMARK_DELAY,
) -> Output:
    """Append each window's word counts once the watermark has passed it, then evict its state.

    A stateless companion query counts all words that arrive for each window.
    ``count_dropped_late_words`` compares the two outputs.
    """
    records = wire.decode(messages).select("content", "timestamp")
    arrivals = arrivals_table(messages.sparkSession, folder)

    def record_arrivals(batch_id: int, batch: DataFrame) -> None:
        with_word_count = wire.with_valid_event_time(batch).select(
            "event_time", F.size(text.words("content")).alias("words")
        )
        max_event_time = F.max(when(col("words") > 0, col("event_time")))
        window_totals = with_word_count.groupBy(
            F.window("event_time", CONTENT_WINDOW)
        ).agg(
            F.sum(greatest("words", lit(0))).alias("words"),
            (max_event_time - lit(delay).cast("interval")).alias("watermark"),
        )
        arrivals.commit(batch_id, flatten_window(window_totals))

    counts = closed_window_words(records, delay=delay)
    counts_output = runner.start_appending(counts, "closed_windows", folder, trigger)
    arrivals_output = runner.start_batches(
        records, "closed_window_arrivals", arrivals, trigger, record_arrivals
    )
    return replace(counts_output, companions=(arrivals_output,))


def arrivals_table(spark: SparkSession, folder: str) -> BatchTable:
    """Return the table of per-window input word counts and watermarks for ``start_closed_windows``."""

    def merge_arrivals(rows: DataFrame) -> DataFrame:
        agg_exprs = (
            F.sum("words").alias("words"),
            F.max("watermark").alias("watermark"),
        )
        return rows.groupBy("window_end").agg(*agg_exprs)

    schema = "window_end TIMESTAMP, words BIGINT, watermark TIMESTAMP"
    return BatchTable(spark, f"{folder}/_arrivals", schema, merge_arrivals)


def count_dropped_late_words(spark: SparkSession, folder: str) -> int:
    """Count the late words dropped by ``start_closed_windows`` since its first run in ``folder``.

    The count is exact whenever both of its queries have caught up with the topic.
    """
    arrivals = arrivals_table(spark, folder).read()
    closed_windows = arrivals.filter(
        col("window_end") <= arrivals.agg(F.max("watermark")).scalar()
    )
    emitted_counts = spark.read.schema("count BIGINT").parquet(folder)
    signed_counts = closed_windows.select("words").union(
        emitted_counts.select(-col("count"))
    )
    return signed_counts.agg(zeroifnull(F.sum("words"))).first()[0]


def word_totals(records: DataFrame, streamed: bool) -> DataFrame:
    """Aggregate the occurrence count and the first and last event time of each content word.

    Records without a valid event time are ignored. Polling produces duplicate content, so records
    are pre-aggregated by content and each distinct text is tokenized once.
    """
    content_totals = (
        wire.with_valid_event_time(records)
        .groupBy("content")
        .agg(
            count("*").alias("total"),
            count_if(lit(streamed)).alias("streamed"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
        )
    )
    return _merge_totals(explode_words(content_totals, "content", "*"))


def _merge_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("word").agg(
        F.sum("total").alias("total"),
        F.sum("streamed").alias("streamed"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def totals_table(spark: SparkSession, folder: str) -> BatchTable:
    """Return the output table of ``start_word_totals``, which accumulates totals across batches."""
    schema = "word STRING, total BIGINT, streamed BIGINT, first_seen TIMESTAMP, last_seen TIMESTAMP"
    return BatchTable(spark, folder, schema, _merge_totals)


def start_word_totals(
    messages: DataFrame,
    folder: str,
    trigger: str = EVERY_MINUTE,
    stored: DataFrame | None = None,
) -> Output:
    """Maintain all-time word totals, optionally seeded from the ``stored`` records."""
    table = totals_table(messages.sparkSession, folder)
    if stored is not None:
        table.seed(word_totals(stored, streamed=False))

    def upsert_batch(batch_id: int, batch: DataFrame) -> None:
        table.commit(batch_id, word_totals(batch, streamed=True))

    records = wire.decode(messages).select("content", "timestamp")
    return runner.start_batches(records, "word_totals", table, trigger, upsert_batch)


def leaderboard_table(spark: SparkSession, folder: str) -> TimePartitionedTable:
    """Return the output table of ``start_leaderboard``. A batch replaces the windows it changed."""
    schema = "window_start TIMESTAMP, window_end TIMESTAMP, rank INT, word STRING, count BIGINT"
    return TimePartitionedTable(
        spark, folder, schema, "window_start", latest_by("window_start")
    )


def start_leaderboard(
    messages: DataFrame,
    folder: str,
    trigger: str = EVERY_MINUTE,
    size: int = 10,
    window: str = "60 minutes",
    slide: str = "15 minutes",
    late_limit: str | None = None,
) -> Output:
    """Maintain the ``size`` most frequent title words per sliding window.

    Counts only increase, so a window's new top words are among its previous top words and the words
    that the batch updated. Only those are ranked, and only the windows that changed are read and
    written. A ``late_limit`` bounds the state.
    """
    records = runner.with_optional_watermark(
        wire.decode(messages), "event_time", late_limit
    )
    words = explode_words(records, "title", "event_time")
    counts = flatten_window(
        words.groupBy(F.window("event_time", window, slide), "word").count()
    )
    table = leaderboard_table(messages.sparkSession, folder)

    def get_top_words(rows: DataFrame) -> DataFrame:
        return top_n_per_group(rows, ["window_start"], [desc("count"), "word"], size)

    def update_leaderboard(batch_id: int, updated_counts: DataFrame) -> None:
        with cached(get_top_words(updated_counts)) as batch_top:
            previous_top = table.read_near(batch_top).join(
                batch_top, "window_start", "left_semi"
            )
            candidates = batch_top.unionByName(previous_top).groupBy(
                "window_start", "window_end", "word"
            )
            table.commit(
                batch_id, get_top_words(candidates.agg(F.max("count").alias("count")))
            )

    return runner.start_batches(
        counts, "leaderboard", table, trigger, update_leaderboard
    )


def stream_closed_window_words(
    spark: SparkSession, data_dir: str, num_chunks: int = 3
) -> DataFrame:
    """Count content words with bounded state, emitting each window once it has closed."""
    folder = folders.work_folder(spark, "closed-windows")
    topic = FolderTopic(f"{folder}/topic")
    for _ in topic.replay(read_table(spark, data_dir, "feed_messages"), num_chunks):
        output = start_closed_windows(
            topic.stream(spark), f"{folder}/words", AVAILABLE_NOW
        )
        runner.supervise([output])
    dropped_count = count_dropped_late_words(spark, f"{folder}/words")
    log.info(
        "%d words came after their window had closed and were dropped", dropped_count
    )
    return output.read()


def stream_upsert_word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each batch of the stream into a table of all-time word totals."""
    stored = read_records(spark, data_dir)
    return runner.run_on_recorded_topic(
        spark, data_dir, start_word_totals, stored=stored
    )


def stream_sliding_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ten most frequent title words per one-hour window, sliding every 15 minutes."""
    return runner.run_on_recorded_topic(spark, data_dir, start_leaderboard)
