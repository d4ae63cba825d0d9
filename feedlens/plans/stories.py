"""Story catalog and revision history. A story is a (source, title) pair tracked across polls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, sha2, struct, unhex, when

from feedlens.operators import wire
from feedlens.operators.rows import deduplicate_by
from feedlens.operators.sequences import collapse_runs
from feedlens.sources import folders
from feedlens.sources.results import BatchTable
from feedlens.sources.tables import read_records, read_table

# Title comes first because sorting resolves most comparisons on the prefix of the first key.
_STORY_KEY = ["title", "source"]
_CATALOG_SCHEMA = (
    "source STRING, title STRING, first_seen TIMESTAMP, last_seen TIMESTAMP, sightings BIGINT, "
    "latest_content STRING, change STRING"
)


def summarize_stories(records: DataFrame) -> DataFrame:
    """Return each story's first and last event time, sighting count and latest content."""
    latest = F.max(struct("event_time", "content"))
    return (
        wire.filter_story_records(records)
        .groupBy(*_STORY_KEY)
        .agg(
            F.min("event_time").alias("first_seen"),
            latest["event_time"].alias("last_seen"),
            count("*").alias("sightings"),
            latest["content"].alias("latest_content"),
        )
    )


def _merge_stories(rows: DataFrame) -> DataFrame:
    """Merge per-batch rows into one row per story. Late data never overwrites newer content."""
    latest = F.max(struct("last_seen", "latest_content"))
    change_type = when(F.min("change") == F.max("change"), F.min("change")).otherwise(
        "updated"
    )
    return rows.groupBy(*_STORY_KEY).agg(
        F.min("first_seen").alias("first_seen"),
        latest["last_seen"].alias("last_seen"),
        F.sum("sightings").alias("sightings"),
        latest["latest_content"].alias("latest_content"),
        change_type.alias("change"),
    )


def catalog_table(spark: SparkSession, folder: str) -> BatchTable:
    """Return the catalog table: one current row per story, with its upsert status in ``change``."""
    return BatchTable(spark, folder, _CATALOG_SCHEMA, _merge_stories)


def initialize_catalog(catalog: BatchTable, records: DataFrame) -> None:
    """Seed the catalog with the stories in ``records`` unless it is already initialized."""
    catalog.seed(summarize_stories(records).withColumn("change", lit("unchanged")))


def upsert_sightings(catalog: BatchTable, batch_id: int, records: DataFrame) -> None:
    """Upsert a batch's stories into the catalog. Idempotent per ``batch_id``.

    Only the batch summary is written. The table merges it with the existing rows.
    """
    stories = summarize_stories(records).withColumn("change", lit("inserted"))
    catalog.commit(batch_id, stories)


def revisions(records: DataFrame) -> DataFrame:
    """Build each story's SCD Type 2 history: one row per run of fetches with identical content.

    Runs are detected on content hashes. Each distinct content is shuffled once and joined back.
    """
    content_hash = unhex(sha2("content", 256))
    sightings = wire.filter_story_records(records).withColumn("digest", content_hash)
    runs = collapse_runs(sightings, _STORY_KEY, ["event_time", "record_id"], "digest")
    # Include the story key to avoid join skew when many stories share the same content.
    join_keys = [*_STORY_KEY, "digest"]
    contents = deduplicate_by(sightings.select(*join_keys, "content"), *join_keys)
    return runs.join(contents.hint("merge"), join_keys, "left").select(
        "source",
        "title",
        col("run").alias("revision"),
        "content",
        col("first.event_time").alias("valid_from"),
        col("next.event_time").alias("valid_to"),
        col("length").alias("sightings"),
    )


def upsert_story_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the story catalog from the stored records and upsert the topic's sightings."""
    catalog = catalog_table(spark, folders.work_folder(spark, "catalog"))
    initialize_catalog(catalog, read_records(spark, data_dir))
    messages = read_table(spark, data_dir, "feed_messages")
    upsert_sightings(catalog, 0, wire.decode(messages))
    return catalog.read()


def story_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each story's content revision history from repeated fetches."""
    return revisions(read_records(spark, data_dir))
