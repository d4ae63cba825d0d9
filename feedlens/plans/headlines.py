"""Headline analyses: word co-occurrence, keyword ranking, clustering and source lead/lag."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    get,
    greatest,
    least,
    monotonically_increasing_id,
    posexplode_outer,
    size,
    trim,
    when,
)

from feedlens.functions import text
from feedlens.functions.times import seconds_between
from feedlens.operators.graphs import connected_components, weighted_pagerank
from feedlens.operators.pairs import frequent_pairs
from feedlens.operators.rows import join_lookup
from feedlens.operators.sequences import exact_median
from feedlens.operators.wire import with_valid_event_time
from feedlens.sources.folders import reliable_checkpoint
from feedlens.sources.tables import read_records


def _distinct_titles(records: DataFrame) -> DataFrame:
    return records.filter(col("title").isNotNull()).select("title").distinct()


def _word_sets(records: DataFrame) -> DataFrame:
    """Tokenize each distinct title into a set of words, dropping empty sets."""
    word_sets = _distinct_titles(records).select(
        monotonically_increasing_id().alias("set_id"),
        text.distinct_words("title").alias("words"),
    )
    return reliable_checkpoint(word_sets).filter(size("words") > 0)


def _memberships(word_sets: DataFrame) -> DataFrame:
    return word_sets.select("set_id", explode("words").alias("member"))


def word_pairs(records: DataFrame, min_support: int = 2) -> DataFrame:
    """Return word pairs found in at least ``min_support`` distinct titles, with their lift."""
    word_sets = _word_sets(records)
    total_titles = word_sets.agg(count("*")).scalar()
    support_product = col("sets_a").cast("double") * col("sets_b")
    return frequent_pairs(_memberships(word_sets), min_support).select(
        col("member_a").alias("word_a"),
        col("member_b").alias("word_b"),
        col("shared").alias("titles"),
        col("sets_a").alias("titles_a"),
        col("sets_b").alias("titles_b"),
        (col("shared").cast("double") * total_titles / support_product).alias("lift"),
    )


def rank_words_by_textrank(records: DataFrame) -> DataFrame:
    """Score words with TextRank, weighting edges by adjacency counts in distinct titles."""
    titles = _distinct_titles(records).select(text.words("title").alias("words"))
    tokens = titles.select("words", posexplode_outer("words").alias("index", "word"))
    word = col("word")
    next_word = get("words", col("index") + 1)
    edges = (
        tokens.filter(word != next_word)
        .groupBy(
            least(word, next_word).alias("a"), greatest(word, next_word).alias("b")
        )
        .agg(count("*").alias("weight"))
    )
    return weighted_pagerank(edges).toDF("word", "link_weight", "score")


def cluster_words(
    records: DataFrame, min_support: int = 2, max_ratio: int = 5
) -> DataFrame:
    """Cluster words into connected components, each labelled by its first word in sort order.

    Two words share an edge if they co-occur in at least ``min_support`` titles and their Jaccard
    similarity is at least ``1 / max_ratio``. Words whose frequency ratio exceeds ``max_ratio``
    cannot reach that threshold, so those pairs are never generated.
    """
    pairs = frequent_pairs(
        _memberships(_word_sets(records)), min_support, max_ratio=max_ratio
    )
    union_size = col("sets_a") + col("sets_b") - col("shared")
    similar_pairs = pairs.filter(col("shared") * max_ratio >= union_size)
    edges = reliable_checkpoint(
        similar_pairs.select("member_a", "member_b").toDF("a", "b")
    )

    edge_vertices = edges.select(explode(array("a", "b")).alias("word"))
    degrees = edge_vertices.groupBy("word").agg(count("*").alias("links"))
    clusters = connected_components(edges).toDF("word", "theme")
    cluster_sizes = clusters.groupBy("theme").agg(count("*").alias("theme_words"))
    enriched = join_lookup(clusters.join(degrees, "word"), cluster_sizes, ["theme"])
    return enriched.select("word", "theme", "theme_words", "links")


def lead_and_lag(records: DataFrame) -> DataFrame:
    """Compute shared headline counts, lead counts and median lead time per pair of sources.

    Headlines are deduplicated to their earliest event time per source before the self-join.
    """
    valid_records = with_valid_event_time(records).filter(
        (col("source") != "") & (trim("title") != "")
    )
    first_seen = valid_records.groupBy(
        text.headline("title").alias("headline"), "source"
    ).agg(F.min("event_time").alias("time"))
    shared_headlines = (
        first_seen.toDF("headline", "source_a", "time_a")
        .join(first_seen.toDF("headline", "source_b", "time_b"), "headline")
        .filter(col("source_a") < col("source_b"))
    )
    pair_keys = ["source_a", "source_b"]
    lead_seconds = seconds_between("time_a", "time_b").alias("lead")
    lead_histogram = reliable_checkpoint(
        shared_headlines.groupBy(*pair_keys, lead_seconds).count()
    )

    pair_counts = lead_histogram.groupBy(*pair_keys).agg(
        F.sum("count").alias("shared"),
        F.sum(when(col("lead") > 0, col("count")).otherwise(0)).alias("a_first"),
        F.sum(when(col("lead") < 0, col("count")).otherwise(0)).alias("b_first"),
    )
    medians = exact_median(lead_histogram, pair_keys, "lead").withColumnRenamed(
        "median", "median_lead_seconds"
    )
    return pair_counts.join(medians, pair_keys)


def title_word_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find co-occurring headline words and compute their lift."""
    return word_pairs(read_records(spark, data_dir))


def rank_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank headline words by TextRank centrality rather than frequency."""
    return rank_words_by_textrank(read_records(spark, data_dir))


def word_theme_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster frequently co-occurring headline words into themes."""
    return cluster_words(read_records(spark, data_dir))


def source_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report shared headline counts and lead/lag statistics for each pair of sources."""
    return lead_and_lag(read_records(spark, data_dir))
