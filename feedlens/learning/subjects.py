"""Text clustering and topic modelling for stories."""

import numpy as np
from pyspark.ml.clustering import LDA, KMeans
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    desc,
    explode,
    inline,
    lit,
    unwrap_udt,
)

from feedlens.functions.text import distinct_words
from feedlens.operators.rows import top_n_per_group
from feedlens.schemas import API_SOURCES
from feedlens.session import shuffle_partitions
from feedlens.sources.folders import reliable_checkpoint
from feedlens.sources.tables import read_records

NUM_SUBJECTS = 12

# Words are hashed into a fixed number of buckets, so model size is independent of feed size.
CLUSTER_NUM_FEATURES = 1 << 14
TOPIC_NUM_FEATURES = 1 << 16

# K-means has converged when no centroid moves by more than this cosine distance.
TOLERANCE = 1e-6
_MAX_ITERATIONS = 2**31 - 1

# Terms above this document frequency are not topic-specific and are progressively downweighted.
_COMMON_TERM_DOC_FRACTION = 0.05


def get_distinct_story_texts(records: DataFrame) -> DataFrame:
    """Deduplicate API records by content, returning ``words``, min ``record_id`` and ``records``.

    Row order is deterministic, so a seed gives the same model regardless of input partitioning.
    """
    api_records = records.filter(
        col("source").isin(*API_SOURCES) & (col("content") != "")
    )
    texts = api_records.groupBy("content").agg(
        F.min("record_id").alias("record_id"), count("*").alias("records")
    )
    repartitioned_df = texts.repartition(
        shuffle_partitions(records.sparkSession), "record_id"
    )
    tokenised_df = repartitioned_df.sortWithinPartitions("record_id").select(
        "record_id", "records", distinct_words("content").alias("words")
    )
    return reliable_checkpoint(tokenised_df).filter(F.size("words") > 0)


def _build_hashing_tf(width: int) -> HashingTF:
    return HashingTF(
        inputCol="words", outputCol="features", numFeatures=width, binary=True
    )


def cluster_texts(
    texts: DataFrame,
    num_clusters: int = NUM_SUBJECTS,
    seed: int = 0,
    width: int = CLUSTER_NUM_FEATURES,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Assign each text a ``cluster`` by running cosine k-means on hashed words to convergence."""
    if texts.isEmpty():
        return texts.withColumn("cluster", lit(0))
    vectors = _build_hashing_tf(width).transform(texts)
    kmeans = KMeans(
        k=num_clusters,
        seed=seed,
        maxIter=_MAX_ITERATIONS,
        tol=tolerance,
        distanceMeasure="cosine",
        predictionCol="cluster",
    )
    return kmeans.fit(vectors).transform(vectors).drop("features")


def _downweight_common_terms(vectors: DataFrame) -> DataFrame:
    """Downweight hash buckets with a high document frequency.

    Weights are always positive, and the same rule applies at any corpus size.
    """
    idf_model = IDF(inputCol="features").fit(vectors)
    doc_fractions = np.array(idf_model.docFreq) / idf_model.numDocs
    weights = (
        _COMMON_TERM_DOC_FRACTION / np.maximum(doc_fractions, _COMMON_TERM_DOC_FRACTION)
    ) ** 2
    scaler = ElementwiseProduct(
        scalingVec=weights, inputCol="features", outputCol="weighted"
    )
    return scaler.transform(vectors).select(col("weighted").alias("features"))


def _compute_word_bucket_fractions(
    texts: DataFrame, hashing_tf: HashingTF
) -> DataFrame:
    """Return each ``word``, its hash bucket (``slot``) and its ``share`` of that bucket's count."""
    word_counts = texts.select(explode("words").alias("word")).groupBy("word").count()
    hashed_df = hashing_tf.transform(word_counts.withColumn("words", array("word")))
    word_buckets = hashed_df.withColumn("slot", unwrap_udt("features")["indices"][0])
    bucket_totals = word_buckets.groupBy("slot").agg(F.sum("count").alias("total"))
    share = (col("count") / col("total")).alias("share")
    return word_buckets.join(bucket_totals, "slot").select("word", "slot", share)


def describe_topics(
    texts: DataFrame,
    num_topics: int = NUM_SUBJECTS,
    size: int = 10,
    seed: int = 0,
    passes: int = 8,
    width: int = TOPIC_NUM_FEATURES,
) -> DataFrame:
    """Fit a latent Dirichlet allocation (LDA) model and return the top ``size`` words per topic.

    The model is trained on hash buckets, so no word is excluded. Each bucket's probability is then
    split among its words in proportion to their counts.
    """
    if texts.isEmpty():
        schema = "topic INT, rank INT, word STRING, weight DOUBLE"
        return texts.sparkSession.createDataFrame([], schema)
    hashing_tf = _build_hashing_tf(width)
    lda = LDA(
        k=num_topics,
        seed=seed,
        maxIter=passes,
        subsamplingRate=1.0,
        learningOffset=1.0,
        optimizeDocConcentration=False,
    )
    model = lda.fit(_downweight_common_terms(hashing_tf.transform(texts)))
    terms = inline(arrays_zip("termIndices", "termWeights")).alias(
        "slot", "probability"
    )
    topic_buckets = model.describeTopics(width).select("topic", terms)
    weight = col("probability") * col("share")
    weighted_df = topic_buckets.join(
        _compute_word_bucket_fractions(texts, hashing_tf), "slot"
    ).withColumn("weight", weight)
    top_words = top_n_per_group(weighted_df, ["topic"], [desc("weight"), "word"], size)
    return top_words.select("topic", "rank", "word", "weight")


def cluster_stories(
    spark: SparkSession,
    data_dir: str,
    seed: int = 0,
    width: int = CLUSTER_NUM_FEATURES,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Group stories into 12 clusters by text similarity, for browsing the feed by subject."""
    texts = get_distinct_story_texts(read_records(spark, data_dir))
    return cluster_texts(texts, seed=seed, width=width, tolerance=tolerance).drop(
        "words"
    )


def learn_content_topics(
    spark: SparkSession,
    data_dir: str,
    seed: int = 0,
    passes: int = 8,
    width: int = TOPIC_NUM_FEATURES,
) -> DataFrame:
    """Fit a 12-topic model on the stored texts and return the top ten words per topic."""
    texts = get_distinct_story_texts(read_records(spark, data_dir))
    return describe_topics(texts, seed=seed, passes=passes, width=width)
