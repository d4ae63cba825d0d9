"""Predict the source of untagged records with a text classifier trained on the API sources."""

import logging
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    floor,
    format_string,
    length,
    lit,
    log2,
    lower,
    regexp_count,
    regexp_extract_all,
    when,
)

from feedlens.operators.rows import cached
from feedlens.schemas import API_SOURCES
from feedlens.sources.folders import reliable_checkpoint
from feedlens.sources.tables import read_records

log = logging.getLogger(__name__)

# Records processed on or after 8 March 2025, 00:00 UTC, are held out from training.
HOLDOUT_START = 1_741_392_000

NUM_FEATURES = 1 << 18

# Most hash buckets are empty, so the default smoothing of 1 would dominate the observed counts.
_SMOOTHING = 0.1


def _build_features() -> Column:
    """Return a record's distinct tokens plus marker tokens for its title and content lengths."""
    title, content = (coalesce(name, lit("")) for name in ("title", "content"))
    text = lower(concat_ws(" ", title, content))
    tokens = array_distinct(regexp_extract_all(text, lit(r"[\p{L}\p{N}]+"), 0))
    marker_tokens = array(
        lit("<record>"),
        format_string("<title %d>", regexp_count(title, lit(r"\S+"))),
        format_string("<content %d>", floor(log2(length(content) + 1))),
    )
    return concat(tokens, marker_tokens)


@dataclass(frozen=True)
class SourceClassifier:
    """Naive Bayes classifier on title and content tokens hashed into a fixed-size vector."""

    labels: list[str]
    model: PipelineModel | None

    @classmethod
    def fit(
        cls, labelled_df: DataFrame, width: int = NUM_FEATURES
    ) -> "SourceClassifier":
        """Train on deduplicated texts, with class weights balanced across sources."""
        texts = labelled_df.select("source", "title", "content").distinct()
        with cached(
            texts.select("source", _build_features().alias("tokens"))
        ) as train_df:
            class_counts = dict(train_df.groupBy("source").count().collect())
            if not class_counts:
                return cls([], None)
            labels = sorted(class_counts)
            total = sum(class_counts.values())
            label = array_position(lit(labels), col("source")).cast("int") - 1
            weight = lit([total / len(labels) / class_counts[name] for name in labels])[
                label
            ]
            hashing_tf = HashingTF(
                inputCol="tokens", outputCol="features", numFeatures=width
            )
            naive_bayes = NaiveBayes(weightCol="weight", smoothing=_SMOOTHING)
            pipeline = Pipeline(stages=[hashing_tf, naive_bayes])
            return cls(
                labels,
                pipeline.fit(train_df.withColumns({"label": label, "weight": weight})),
            )

    def predict(self, records: DataFrame) -> DataFrame:
        """Add ``predicted_source`` and ``confidence``, without a shuffle. Null if untrained."""
        if self.model is None:
            scored_df = records
            source = lit(None)
            confidence = lit(None)
        else:
            scored_df = self.model.transform(
                records.withColumn("tokens", _build_features())
            )
            probabilities = vector_to_array(col("probability"))
            confidence = array_max(probabilities)
            source = lit(self.labels)[
                array_position(probabilities, confidence).cast("int") - 1
            ]
        return scored_df.select(
            *records.columns,
            source.cast("string").alias("predicted_source"),
            confidence.cast("double").alias("confidence"),
        )


def recall_by_source(predictions: DataFrame) -> DataFrame:
    """Compute recall per true source: the fraction of its records predicted correctly."""
    is_correct = col("predicted_source").eqNullSafe(col("source"))
    return predictions.groupBy("source").agg(
        avg(is_correct.cast("int")).alias("recall")
    )


def predict_sources(
    records: DataFrame, holdout_from: int = HOLDOUT_START, width: int = NUM_FEATURES
) -> DataFrame:
    """Train on API records processed before ``holdout_from``; score holdout and untagged records.

    Logs the holdout recall for each source.
    """
    is_labelled = col("source").isin(*API_SOURCES)
    is_holdout = col("processing_timestamp") >= holdout_from
    is_untagged = col("source").isNull() | (col("source") == "")
    classifier = SourceClassifier.fit(records.filter(is_labelled & ~is_holdout), width)

    role = when(is_untagged, "untagged").otherwise("holdout").alias("role")
    scored_df = classifier.predict(
        records.filter((is_labelled & is_holdout) | is_untagged)
    )
    predictions = reliable_checkpoint(
        scored_df.select("record_id", role, "predicted_source", "confidence", "source")
    )
    for source, recall in sorted(
        recall_by_source(predictions.filter(is_labelled)).collect()
    ):
        log.info("holdout recall of %s: %.3f", source, recall)
    return predictions.drop("source")


def classify_record_source(
    spark: SparkSession,
    data_dir: str,
    holdout_from: int = HOLDOUT_START,
    width: int = NUM_FEATURES,
) -> DataFrame:
    """Train a text classifier on the API sources and predict the source of untagged records."""
    return predict_sources(read_records(spark, data_dir), holdout_from, width)
