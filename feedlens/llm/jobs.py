"""Jobs that run the corpus operators on a directory of tables and return compact reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from feedlens.llm.decontamination import find_leaks
from feedlens.llm.language import fit_language_filters, identify_languages
from feedlens.llm.licenses import scan_licenses
from feedlens.llm.packing import pack_documents
from feedlens.llm.pii import HIGH_CONFIDENCE_RECOGNISERS, find_pii
from feedlens.llm.quality_classifier import fit_neighbour_model, score_quality
from feedlens.llm.quality_rules import apply_quality_rules
from feedlens.llm.simhash import find_near_duplicate_groups
from feedlens.llm.tables import read_corpus_table


def _in_fold(fold: int, num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def retrieval_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and report each chunk with its token IDs' CRC-32."""
    chunks = pack_documents(
        read_corpus_table(spark, data_dir, "documents"), window=1024
    )
    return chunks.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "seed_doc_id",
        "relevance",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHashes of 4-word shingles are within Hamming distance 4."""
    docs = read_corpus_table(spark, data_dir, "documents")
    groups = find_near_duplicate_groups(docs, shingle_words=4, max_distance=4)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List (document, benchmark item) pairs with at least 80% containment of 5-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_leaks(docs, read_corpus_table(spark, data_dir, "benchmark"))


def neighbour_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, with a quarter of the documents ``held_out`` as a test set."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = _in_fold(2, 4)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    model = fit_neighbour_model(docs, labels.withColumnRenamed("quality", "label"))
    prediction = (col("score") >= 0.7).cast("int").alias("predicted")
    scored_docs = score_quality(docs, model)
    return scored_docs.select(
        "doc_id", is_held_out.alias("held_out"), "score", prediction
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's best license match, its Dice coefficient and all matched licenses."""
    scanned_docs = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    all_licenses = array_join("matches.license", ",").alias("licenses")
    return scanned_docs.select("doc_id", "license", "dice", all_licenses)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest for the high-confidence kinds."""
    kinds = [recogniser.kind for recogniser in HIGH_CONFIDENCE_RECOGNISERS]

    def filter_spans(*selected_kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*selected_kinds))

    def format_span(span: Column) -> Column:
        return concat_ws(":", span["kind"], span["start"], span["end"])

    def format_spans(spans: Column) -> Column:
        return array_join(transform(spans, format_span), ",")

    return find_pii(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def rule_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply weighted quality rules, always rejecting texts under 50 words or over 50% repeated."""
    scored_docs = apply_quality_rules(read_corpus_table(spark, data_dir, "documents"))
    num_words = col("n_words")
    base_failed = (num_words < 50) | (100 * col("n_repeat_words") > 50 * num_words)
    return scored_docs.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & col("accepted")).alias("kept"),
        "p_good",
        array_join("objections", ",").alias("objections"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a third of them ``held_out`` as a test set."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = _in_fold(1, 3)
    predictions = identify_languages(
        docs, fit_language_filters(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )
