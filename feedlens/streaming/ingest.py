"""Streaming ingestion and producer jobs that process the landing tables incrementally.

Each job streams one landing table and re-reads the others for every micro-batch, filtered to the
ids in that batch. A streamed row must therefore land after its related rows in the other tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from feedlens.operators.replies import parse_api_responses, explode_records
from feedlens.operators.rows import filter_to_key_range
from feedlens.plans import producer
from feedlens.sources import folders
from feedlens.sources.results import BatchTable, TimePartitionedTable
from feedlens.sources.tables import Landing, read_table, stream_table
from feedlens.sources.topics import FolderTopic, Topic
from feedlens.streaming import runner
from feedlens.streaming.runner import AVAILABLE_NOW, EVERY_MINUTE, Output


def records_table(spark: SparkSession, folder: str) -> TimePartitionedTable:
    """Return the table of feed records written by ``start_ingest``."""
    schema = (
        "fetch_id BIGINT, position INT, source STRING, title STRING, content STRING, "
        "timestamp DOUBLE, fetch_time DOUBLE"
    )
    return TimePartitionedTable(spark, folder, schema, "fetch_time")


def start_ingest(
    spark: SparkSession, data_dir: str, folder: str, trigger: str = EVERY_MINUTE
) -> Output:
    """Parse API responses as they land and append their records, skipping duplicate responses.

    Each batch is deduplicated only against the records stored for its own fetch times.
    """
    table = records_table(spark, folder)

    def ingest_batch(batch_id: int, batch: DataFrame) -> None:
        endpoints = read_table(batch.sparkSession, data_dir, "feed_endpoints")
        story_items = read_table(batch.sparkSession, data_dir, "story_items")
        parsed_responses = parse_api_responses(
            batch, endpoints, filter_to_key_range(story_items, batch, "fetch_id")
        )
        table.insert_new(
            batch_id, explode_records(parsed_responses, "fetch_time"), ["fetch_id"]
        )

    responses = stream_table(spark, data_dir, "api_responses")
    return runner.start_batches(responses, "ingest", table, trigger, ingest_batch)


def report_table(spark: SparkSession, folder: str) -> BatchTable:
    """Return the report table written by ``start_producer``, with one row per poll cycle."""
    return BatchTable(spark, folder, producer.REPORT_SCHEMA)


def start_producer(
    spark: SparkSession,
    data_dir: str,
    topic: Topic,
    folder: str,
    trigger: str = EVERY_MINUTE,
    rules: producer.BatchRules = producer.DEFAULT_BATCH_CONFIG,
) -> Output:
    """Publish each poll cycle's batch once the cycle lands, and write its report to ``folder``.

    Each micro-batch has a stable delivery id, which makes writes to a folder topic idempotent
    across restarts.
    """
    table = report_table(spark, folder)

    def publish_batch(batch_id: int, cycles: DataFrame) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        landing = Landing.read(cycles.sparkSession, data_dir).of_cycles(cycles)
        delivery_id = lit(f"{query_id}-{batch_id}")
        table.commit(batch_id, producer.produce(landing, topic, rules, delivery_id))

    poll_cycles = stream_table(spark, data_dir, "poll_cycles")
    return runner.start_batches(poll_cycles, "producer", table, trigger, publish_batch)


def stream_ingest_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse API responses of all four types into feed records as they land, without sampling."""
    output = start_ingest(
        spark, data_dir, folders.work_folder(spark, "ingest"), AVAILABLE_NOW
    )
    return output.finish().drop("fetch_time")


def stream_produce_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each poll cycle's batch as it lands and return the messages read from the topic."""
    folder = folders.work_folder(spark, "producer")
    topic = FolderTopic(f"{folder}/topic")
    runner.supervise(
        [start_producer(spark, data_dir, topic, f"{folder}/report", AVAILABLE_NOW)]
    )
    return producer.sent_messages(topic.read(spark))
