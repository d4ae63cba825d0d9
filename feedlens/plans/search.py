"""Inverted index for finding the stored stories that contain a counted or trending word."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    ln,
    lower,
    size,
)

from feedlens.functions import text
from feedlens.operators.rows import join_lookup, top_n_per_group
from feedlens.sources import folders
from feedlens.sources.tables import read_records

INDEX_SCHEMA = (
    "word STRING, record_id BIGINT, count BIGINT, stories BIGINT, weight DOUBLE"
)

# Standard BM25 parameters: term frequency saturation and document length normalisation.
_K1, _B = 1.2, 0.75


def story_words(records: DataFrame) -> DataFrame:
    """Return term frequencies and document length for the latest record of each story."""
    stories = records.filter((col("source") != "") & (col("title") != ""))
    newest_first = [desc("processing_timestamp"), desc("record_id")]
    latest = top_n_per_group(stories, ["title", "source"], newest_first, 1)
    tokenized = latest.withColumn(
        "words", text.words(concat_ws(" ", "title", "content"))
    )
    tokens = tokenized.withColumn("length", size("words")).withColumn(
        "word", explode("words")
    )
    return tokens.groupBy("record_id", "length", "word").count()


def write_index(records: DataFrame, path: str) -> None:
    """Write one BM25-weighted ``INDEX_SCHEMA`` row per word and story to a new directory.

    Files are sorted by word to enable data skipping. A very common word spans multiple files.
    """
    with folders.scratch_folder(records.sparkSession, "postings") as temp_dir:
        postings = folders.stored(story_words(records), f"{temp_dir}/postings")
        doc_count, token_count = postings.agg(
            count_distinct("record_id"), F.sum("count")
        ).first()
        doc_freqs = postings.groupBy("word").agg(count("*").alias("stories"))
        term_freq = col("count")
        relative_length = col("length") * (doc_count / (token_count or 1))
        tf_weight = (
            (_K1 + 1) * term_freq / (term_freq + _K1 * (1 - _B + _B * relative_length))
        )
        weight = ln((doc_count + 1) / (col("stories") + 0.5)) * tf_weight
        index = join_lookup(postings, doc_freqs, ["word"]).select(
            "word", "record_id", "count", "stories", weight.alias("weight")
        )
        index.hint("rebalance", "word").sortWithinPartitions("word").write.parquet(path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read an index written by ``write_index``."""
    return spark.read.schema(INDEX_SCHEMA).parquet(path)


def search(index: DataFrame, terms: Sequence[str], limit: int = 20) -> DataFrame:
    """Return the top stories for case-insensitive ``terms``, with ``matches`` and ``score``."""
    postings = index.filter(col("word").isin(*(lower(lit(term)) for term in terms)))
    scored = postings.groupBy("record_id").agg(
        count("*").alias("matches"), F.sum("weight").alias("score")
    )
    return scored.orderBy(desc("score"), "record_id").limit(limit)


def index_stories_for_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an inverted index over the latest record of each stored story and read it back."""
    path = folders.work_folder(spark, "index")
    write_index(read_records(spark, data_dir), path)
    return read_index(spark, path)
