"""Approximate aggregates using mergeable sketches. Each task shuffles one sketch per group."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    when,
)

from feedlens.functions.times import finite_or_null, utc_date
from feedlens.operators import wire
from feedlens.operators.analyses import explode_words
from feedlens.sources import folders
from feedlens.sources.tables import read_records

# 2^15 HyperLogLog registers give a standard error of 0.6%.
_VOCABULARY_SKETCH_BITS = 15

# A quantile's rank error is at most the record count divided by this value.
_QUANTILE_ACCURACY = 10_000

# A frequent-items sketch of size k has a count error of at most (this / k) * total item count.
_FREQUENT_ITEMS_ERROR = 3.5


def vocabulary_sketches(records: DataFrame) -> DataFrame:
    """Compute exact word ``occurrences`` and a HyperLogLog ``sketch`` per source and UTC day."""
    dated_records = wire.with_valid_event_time(records).withColumn(
        "event_date", utc_date("event_time")
    )
    words = explode_words(dated_records, "content", "source", "event_date")
    return words.groupBy("source", "event_date").agg(
        count("*").alias("occurrences"),
        hll_sketch_agg("word", _VOCABULARY_SKETCH_BITS).alias("sketch"),
    )


def vocabulary_sizes(sketches: DataFrame) -> DataFrame:
    """Roll up ``vocabulary_sketches`` into distinct word estimates by day, source and overall."""
    level = (
        when(grouping("source") == 1, "all")
        .when(grouping("event_date") == 1, "source")
        .otherwise("day")
    )
    estimates = sketches.rollup("source", "event_date").agg(
        level.alias("level"),
        F.sum("occurrences").alias("occurrences"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_words"),
    )
    return estimates.filter(col("occurrences") > 0).select(
        "level", "source", "event_date", "occurrences", "distinct_words"
    )


def latency_quantiles(records: DataFrame) -> DataFrame:
    """Compute approximate p50/p95/p99 and the maximum finite latency per source and UTC day."""
    latency = finite_or_null(wire.latency(col("processing_timestamp")))
    latencies = (
        wire.with_valid_event_time(records)
        .withColumn("latency", latency)
        .filter(latency.isNotNull())
    )
    quantiles = percentile_approx("latency", [0.5, 0.95, 0.99], _QUANTILE_ACCURACY)
    return latencies.groupBy("source", utc_date("event_time").alias("event_date")).agg(
        count("*").alias("records"),
        *(
            quantiles[index].alias(name)
            for index, name in enumerate(("p50", "p95", "p99"))
        ),
        F.max("latency").alias("max_latency"),
    )


def heavy_hitter_words(records: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return every word with a relative frequency of at least ``min_share`` in its source.

    False positives are possible, but none below ``min_share / 2``. The count error is less than
    ``min_share / 4`` of the source's total word count.
    """
    threshold = 0.75 * min_share
    max_error = 0.25 * min_share
    top_k = math.ceil(1 / (threshold - max_error))
    max_items_tracked = math.ceil(_FREQUENT_ITEMS_ERROR / max_error)
    top_words = call_function(
        "approx_top_k", col("word"), lit(top_k), lit(max_items_tracked)
    )
    top_words_by_source = (
        explode_words(records, "content", "source")
        .groupBy("source")
        .agg(count("*").alias("source_words"), top_words.alias("leaders"))
    )
    candidates = top_words_by_source.select(
        "source", inline("leaders").alias("word", "estimate"), "source_words"
    )
    return candidates.filter(col("estimate") >= threshold * col("source_words"))


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate vocabulary size per source and day, merging the stored sketches for totals."""
    sketches = vocabulary_sketches(read_records(spark, data_dir))
    return vocabulary_sizes(
        folders.stored(sketches, folders.work_folder(spark, "vocabulary"))
    )


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latency per source and day, which the mean does not capture."""
    return latency_quantiles(read_records(spark, data_dir))


def approx_heavy_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each source's most frequent words without keeping a count for every word."""
    return heavy_hitter_words(read_records(spark, data_dir))
