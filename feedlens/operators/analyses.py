"""Windowed aggregations over the feed.

Each takes batch or streaming records with an ``event_time`` and runs a single aggregation. Partial
aggregation before the shuffle reduces a hot word or source to one row per task. Windows are
epoch-aligned and end-exclusive; records with a null event time are dropped.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    explode,
    length,
    lit,
    when,
)

from feedlens.functions.text import MIN_WORD_LENGTH, STOP_WORDS, is_word, pieces, tokens
from feedlens.schemas import (
    API_SOURCES,
    DATASET,
    HACKERNEWS,
    KNOWN_SOURCES,
    NEWS,
    REDDIT,
    WIKIPEDIA,
)

# Window durations.
STATS_WINDOW = "5 minutes"
CONTENT_WINDOW = "10 minutes"
SOURCE_WINDOW = "15 minutes"
DATASET_WINDOW = "30 minutes"

# Output name of the word column for each API source.
WORD_COLUMNS = {
    NEWS: "title_words",
    REDDIT: "words",
    WIKIPEDIA: "title_words",
    HACKERNEWS: "title_words",
}


def explode_words(
    df: DataFrame,
    text_col: str,
    *keep_cols: Column | str,
    stop_words: Sequence[str] = STOP_WORDS
) -> DataFrame:
    """Explode ``text_col`` into one row per ``word`` occurrence, retaining ``keep_cols``."""
    exploded = df.select(*keep_cols, explode(tokens(text_col)).alias("word"))
    return exploded.filter(is_word(col("word"), stop_words))


def count_content_words_by(records: DataFrame, *keys: str) -> DataFrame:
    """Return the ``count`` of each content ``word`` by ``keys``, for groups spanning many polls.

    Most texts in such a group are duplicates, so each is tokenized once and weighted by its count.
    """
    content_counts = records.groupBy(*keys, "content").count()
    words = explode_words(content_counts, "content", *keys, "count")
    return words.groupBy(*keys, "word").agg(F.sum("count").alias("count"))


def flatten_window(df: DataFrame) -> DataFrame:
    """Replace the ``window`` struct with ``window_start`` and ``window_end`` at its position."""
    window_index = df.columns.index("window")
    return df.select(
        *df.columns[:window_index],
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
        *df.columns[window_index + 1 :],
    )


def content_word_counts(
    records: DataFrame,
    window: str = CONTENT_WINDOW,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Count each lowercased content word per window, across all sources."""
    windowed = records.select(F.window("event_time", window), "content")
    words = explode_words(windowed, "content", "window", stop_words=stop_words)
    return flatten_window(words.groupBy("window", col("word").alias("words")).count())


def content_length() -> Column:
    """Return the length of ``content`` in code points, or 0 if it is null."""
    return coalesce(length("content"), lit(0))


def source_stats(records: DataFrame, window: str = STATS_WINDOW) -> DataFrame:
    """Compute count, mean latency and content length of enriched records per window and source."""
    with_length = records.withColumn("content_length", content_length())
    return flatten_window(
        with_length.groupBy(F.window("event_time", window), "source").agg(
            count("*").alias("record_count"),
            avg("latency_seconds").alias("avg_latency"),
            avg("content_length").alias("avg_content_length"),
            F.max("content_length").alias("max_content_length"),
            F.min("content_length").alias("min_content_length"),
        )
    )


def source_word_counts(
    records: DataFrame,
    sources: Sequence[str] = API_SOURCES,
    window: str = SOURCE_WINDOW,
) -> DataFrame:
    """Count each case-sensitive ``word`` per API source and window.

    Counts title words of at least ``MIN_WORD_LENGTH``. Reddit posts use both title and body, and
    are skipped if either is null. Wikipedia titles are short, so no minimum length applies to them.
    """
    source, text = col("source"), col("title")
    if REDDIT in sources:
        text = when(source == REDDIT, concat(text, lit(" "), "content")).otherwise(text)
    filtered = records.filter(source.isin(*sources))
    windowed = filtered.select(
        "source", F.window("event_time", window), text.alias("text")
    )
    exploded = windowed.select(
        "source", explode(pieces("text")).alias("word"), "window"
    )
    words = exploded.filter((source == WIKIPEDIA) | (length("word") >= MIN_WORD_LENGTH))
    return flatten_window(words.groupBy("source", "word", "window").count())


def dataset_counts(records: DataFrame, window: str = DATASET_WINDOW) -> DataFrame:
    """Count fallback records per dataset and window."""
    filtered = records.filter(col("source") == DATASET)
    return flatten_window(
        filtered.groupBy("dataset_url", F.window("event_time", window)).count()
    )


def other_source_counts(records: DataFrame, window: str = SOURCE_WINDOW) -> DataFrame:
    """Count records per window for each source without a dedicated analysis."""
    filtered = records.filter(~col("source").isin(*KNOWN_SOURCES))
    return flatten_window(
        filtered.groupBy("source", F.window("event_time", window)).count()
    )


def source_analysis(records: DataFrame, source: str) -> DataFrame:
    """Return word counts, dataset counts or plain record counts, depending on the source."""
    if source in WORD_COLUMNS:
        counts = source_word_counts(records, [source]).drop("source")
        return counts.withColumnRenamed("word", WORD_COLUMNS[source])
    if source == DATASET:
        return dataset_counts(records)
    return other_source_counts(records.filter(col("source") == source)).drop("source")
