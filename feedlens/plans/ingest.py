"""Batch ingestion of landed API responses, CSV files and raw messages into feed records."""

from pyspark.sql import DataFrame, SparkSession

from feedlens.operators import datasets, replies, wire
from feedlens.schemas import NEWS, REDDIT, WIKIPEDIA, WIRE_FIELDS
from feedlens.sources.tables import read_table


def _listing_records(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    responses = read_table(spark, data_dir, "api_responses")
    endpoints = read_table(spark, data_dir, "feed_endpoints")
    return replies.explode_records(
        replies.parse_listing_responses(responses, endpoints, [source])
    )


def ingest_news_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse news responses into one record per article, using its description as content."""
    return _listing_records(spark, data_dir, NEWS)


def ingest_reddit_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse Reddit listings into one record per post, using its body text as content."""
    return _listing_records(spark, data_dir, REDDIT)


def ingest_wikipedia_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse recent-changes responses into one record per change, using its comment as content."""
    return _listing_records(spark, data_dir, WIKIPEDIA)


def ingest_hackernews_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build records from the front page of each Hacker News story list and its item lookups."""
    front_pages = replies.parse_front_pages(
        read_table(spark, data_dir, "api_responses"),
        read_table(spark, data_dir, "feed_endpoints"),
    )
    story_items = read_table(spark, data_dir, "story_items")
    return replies.explode_records(
        replies.build_story_responses(front_pages, story_items)
    )


def ingest_dataset_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse downloaded CSV files into records whose content maps column names to values."""
    files = read_table(spark, data_dir, "dataset_files")
    return datasets.parse_dataset_records(files).drop("cycle_id")


def parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every recorded message into the six wire fields and an event time."""
    messages = read_table(spark, data_dir, "feed_messages")
    return wire.decode(messages).select("message_id", *WIRE_FIELDS, "event_time")
