"""Word frequency reports over the stored records."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    get,
    lit,
    ln,
    lower,
    posexplode_outer,
    size,
    sort_array,
    transform,
    trim,
    unix_seconds,
    window,
)

from feedlens.functions import text
from feedlens.functions.json_text import bind
from feedlens.functions.times import HOUR, floor_time, utc_date
from feedlens.operators import analyses
from feedlens.operators.analyses import count_content_words_by, flatten_window
from feedlens.operators.rows import join_lookup, top_n_per_group
from feedlens.operators.wire import with_valid_event_time
from feedlens.sources import folders
from feedlens.sources.tables import read_records, read_table


def _count_terms(
    documents: DataFrame, terms: Column, term_col: str, *group_cols: str
) -> DataFrame:
    """Compute term frequency (``count``) and document frequency (``texts``) per group and term.

    Sorting each document's terms makes duplicates adjacent, so both metrics come from a single
    aggregation without a distinct count.
    """
    sorted_terms = documents.select(*group_cols, sort_array(terms).alias("terms"))
    exploded = sorted_terms.select(
        "*", posexplode_outer("terms").alias("index", term_col)
    )
    is_duplicate = get("terms", col("index") - 1).eqNullSafe(col(term_col))
    return (
        exploded.filter(col(term_col).isNotNull())
        .groupBy(*group_cols, term_col)
        .agg(count("*").alias("count"), count_if(~is_duplicate).alias("texts"))
    )


def rank_words_by_window(records: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the most frequent content words per window, breaking ties by word."""
    counts = analyses.content_word_counts(
        with_valid_event_time(records)
    ).withColumnRenamed("words", "word")
    ranked = top_n_per_group(counts, ["window_start"], [desc("count"), "word"], top_n)
    return ranked.select("window_start", "window_end", "rank", "word", "count")


def rank_words_by_source(records: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the top (word, window) rows by count for each API source, using a single scan."""
    counts = analyses.source_word_counts(with_valid_event_time(records))
    ranked = top_n_per_group(
        counts, ["source"], [desc("count"), "word", "window_start"], top_n
    )
    return ranked.select(
        "source", "rank", "word", "window_start", "window_end", "count"
    )


def daily_word_counts(records: DataFrame, stop_list: DataFrame) -> DataFrame:
    """Count content words per UTC day, excluding those in the ``word`` column of ``stop_list``.

    Stop words are lowercased and trimmed before matching. The list can be any size: it is joined
    to the aggregated counts, which have no hot keys, and broadcast only if Spark finds it small.
    """
    dated_records = with_valid_event_time(records).withColumn(
        "event_date", utc_date("event_time")
    )
    counts = count_content_words_by(dated_records, "event_date")
    stop_words = stop_list.select(trim(lower("word")).alias("word")).distinct()
    # An anti-join would be pushed below the aggregation and run on every word occurrence.
    flagged = counts.join(stop_words.withColumn("stopped", lit(True)), "word", "left")
    return flagged.filter(col("stopped").isNull()).select("event_date", "word", "count")


def first_fetch_word_counts(records: DataFrame) -> DataFrame:
    """Count content words per window, using only the first fetch of each distinct document."""
    fetches = with_valid_event_time(records).filter(col("content") != "")
    documents = fetches.groupBy("source", "title", "content").agg(
        F.min("event_time").alias("first")
    )
    windowed = documents.select(window("first", analyses.CONTENT_WINDOW), "content")
    return flatten_window(
        _count_terms(windowed, text.words("content"), "word", "window")
    )


def rising_words(
    records: DataFrame, lookback_hours: int = 6, top_n: int = 10
) -> DataFrame:
    """Return the top trending title words per hour, relative to the lookback window.

    A word must appear in at least two distinct titles in that hour.
    """
    hour_start = floor_time("event_time", HOUR).alias("hour_start")
    titles = (
        with_valid_event_time(records)
        .filter(col("title").isNotNull())
        .select(hour_start, "title")
        .distinct()
    )
    title_words = titles.select(
        "hour_start", explode(text.distinct_words("title")).alias("word")
    )
    counts = title_words.groupBy("hour_start", "word").agg(count("*").alias("titles"))

    word_window = Window.partitionBy("word").orderBy(unix_seconds("hour_start"))
    lookback_count = F.sum("titles").over(
        word_window.rangeBetween(-lookback_hours * HOUR, -HOUR)
    )
    scored = (
        counts.withColumn("earlier", coalesce(lookback_count, lit(0)))
        .filter(col("titles") >= 2)
        .withColumn(
            "score",
            lookback_hours * (col("titles") + 1) / (col("earlier") + lookback_hours),
        )
    )
    ranked = top_n_per_group(scored, ["hour_start"], [desc("score"), "word"], top_n)
    return ranked.select("hour_start", "rank", "word", "titles", "earlier", "score")


def distinctive_words(records: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the words that contribute most to each source's KL divergence from the whole feed."""
    counts = count_content_words_by(records.filter(col("source").isNotNull()), "source")
    # After aggregation, each window partition holds one row per source.
    feed_count = F.sum("count").over(Window.partitionBy("word"))
    counts = folders.reliable_checkpoint(counts.withColumn("in_feed", feed_count))

    source_totals = counts.groupBy("source").agg(F.sum("count").alias("source_size"))
    source_share = col("count") / col("source_size")
    feed_share = col("in_feed") / counts.agg(F.sum("count")).scalar()
    scored = join_lookup(counts, source_totals, ["source"]).withColumn(
        "score", source_share * ln(source_share / feed_share)
    )
    ranked = top_n_per_group(scored, ["source"], [desc("score"), "word"], top_n)
    return ranked.select("source", "rank", "word", "count", "score")


def recurring_phrases(records: DataFrame, min_doc_freq: int = 3) -> DataFrame:
    """Return bigrams and trigrams found in at least ``min_doc_freq`` distinct content values."""

    def build_ngrams(tokens: Column) -> Column:
        def append_token(prefixes: Column, offset: int) -> Column:
            return transform(
                prefixes,
                lambda prefix, i: concat(prefix, lit(" "), get(tokens, i + offset)),
            )

        return bind(
            append_token(tokens, 1),
            lambda bigrams: concat(bigrams, append_token(bigrams, 2)),
        )

    documents = records.filter(col("content").isNotNull()).select("content").distinct()
    ngrams = array_compact(bind(text.word_slots("content"), build_ngrams))
    recurring = _count_terms(documents, ngrams, "phrase").filter(
        col("texts") >= min_doc_freq
    )
    return recurring.select(
        "phrase", size(text.pieces("phrase")).alias("size"), "texts", "count"
    )


def vocabulary_by_day(records: DataFrame) -> DataFrame:
    """Count total, distinct, new and cumulative distinct words per source and UTC day."""
    dated_records = with_valid_event_time(records).withColumn(
        "event_date", utc_date("event_time")
    )
    counts = count_content_words_by(dated_records, "source", "event_date")
    # In both windows, each partition holds one row per day.
    first_seen_date = F.min("event_date").over(Window.partitionBy("word", "source"))
    daily_counts = (
        counts.withColumn("is_new", col("event_date") == first_seen_date)
        .groupBy("source", "event_date")
        .agg(
            F.sum("count").alias("occurrences"),
            count("*").alias("distinct_words"),
            count_if("is_new").alias("new_words"),
        )
    )
    cumulative_window = Window.partitionBy("source").orderBy("event_date")
    return daily_counts.withColumn(
        "known_words", F.sum("new_words").over(cumulative_window)
    )


def top_words_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 20 most frequent content words in each 10-minute window."""
    return rank_words_by_window(read_records(spark, data_dir))


def top_source_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top 20 (word, window) counts for each API source."""
    return rank_words_by_source(read_records(spark, data_dir))


def content_words_custom_stop_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count content words per day, excluding those in the ``stop_words`` table."""
    stop_list = read_table(spark, data_dir, "stop_words")
    return daily_word_counts(read_records(spark, data_dir), stop_list)


def content_words_once_per_story(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count content words on each document's first fetch, so polling does not inflate counts."""
    return first_fetch_word_counts(read_records(spark, data_dir))


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 trending title words per hour, relative to the previous six hours."""
    return rising_words(read_records(spark, data_dir))


def distinctive_source_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 content words that best distinguish each source from the whole feed."""
    return distinctive_words(read_records(spark, data_dir))


def content_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bigrams and trigrams that recur across distinct content values."""
    return recurring_phrases(read_records(spark, data_dir))


def vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track daily vocabulary growth per source."""
    return vocabulary_by_day(read_records(spark, data_dir))
