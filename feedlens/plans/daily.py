"""End-to-end daily run: validate, produce, process, archive, stop. Any scheduler can call it."""

import uuid
from collections.abc import Iterator
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count_distinct, count_if, lit
from pyspark.sql.types import StructType

from feedlens.functions.times import utc_date
from feedlens.plans import producer
from feedlens.schemas import TABLE_SCHEMAS
from feedlens.sources import folders
from feedlens.sources.archive import message_archive
from feedlens.sources.tables import LANDING_TABLES, Landing, table_path
from feedlens.sources.topics import FolderTopic, Topic, header
from feedlens.streaming.feed import process_feed
from feedlens.streaming.runner import AVAILABLE_NOW


class NotReadyError(RuntimeError):
    """An input is missing or an output cannot be written."""


def _input_problems(spark: SparkSession, data_dir: str) -> Iterator[str]:
    """Yield errors for missing tables and missing columns, which declared schemas read as null."""
    for table_name in LANDING_TABLES:
        path = table_path(data_dir, table_name)
        try:
            actual_columns = spark.read.parquet(path).columns
        except AnalysisException:
            yield f"there is no table at {path}"
            continue
        expected_columns = StructType.fromDDL(TABLE_SCHEMAS[table_name]).names
        if missing := [
            column for column in expected_columns if column not in actual_columns
        ]:
            yield f"{path} lacks {', '.join(missing)}"


def check_ready(spark: SparkSession, data_dir: str, output_dirs: list[str]) -> None:
    """Raise unless landing tables are readable and output directories exist or can be created."""
    errors = list(_input_problems(spark, data_dir))
    errors += [
        f"{path} is a file"
        for path in output_dirs
        if folders.file_size(spark, path) is not None
    ]
    if errors:
        raise NotReadyError("; ".join(errors))
    for path in output_dirs:
        folders.make_folder(spark, path)


def run_daily(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    run_date: date | None = None,
    batch_config: producer.BatchRules = producer.DEFAULT_BATCH_CONFIG,
    topic: Topic | None = None,
) -> DataFrame:
    """Produce and process the cycles that started on one UTC day, or on all days.

    Creates ``results`` and ``archive`` under ``output_dir``, plus ``topic`` unless one is given.
    A run sends only the messages missing from both topic and archive, and the streaming job resumes
    from its checkpoints. A day can thus be run while its data is landing, or rerun after a failure.

    Returns one row of totals per day, with the message counts on the topic and in the archive.
    Raises if those two counts differ.
    """
    if batch_config.wall_clock:
        raise ValueError(
            "the daily run finds its archived messages by their cycles' send times"
        )
    results_dir = f"{output_dir}/results"
    archive_dir = f"{output_dir}/archive"
    topic = (topic or FolderTopic(f"{output_dir}/topic")).from_start()
    topic_dirs = [topic.path] if isinstance(topic, FolderTopic) else []
    check_ready(spark, data_dir, [output_dir, *topic_dirs, results_dir, archive_dir])

    landing = Landing.read(spark, data_dir)
    if run_date is not None:
        landing = landing.of_cycles(
            landing.cycles.filter(utc_date("started_at") == lit(run_date))
        )
    # This range, like the delivery name pattern, lets Spark prune messages sent on other days.
    send_time_range = landing.cycles.agg(F.min("send_time"), F.max("send_time")).first()

    def read_sent_messages() -> DataFrame:
        archived = message_archive(spark, archive_dir).read()
        return _message_locations(
            topic.read(spark, "*" if run_date is None else f"{run_date}-*"),
            archived.filter(col("producer_timestamp").between(*send_time_range)),
        )

    delivery_name = concat_ws("-", "run_date", lit(uuid.uuid4().hex))
    report = producer.produce(
        landing, topic, batch_config, delivery_name, already_sent=read_sent_messages()
    )
    process_feed(
        topic.stream(spark),
        results_dir,
        archive_dir,
        triggers=AVAILABLE_NOW,
        shown_rows=0,
        parse_once=True,
    )
    totals = folders.reliable_checkpoint(_summarize_run(report, read_sent_messages()))
    if mismatches := totals.filter(col("sent_messages") != col("archived_rows")).take(
        5
    ):
        raise RuntimeError(
            f"{archive_dir} does not hold each sent message once: {mismatches}"
        )
    return totals


def _message_locations(topic_messages: DataFrame, archived: DataFrame) -> DataFrame:
    """Union the topic and archive messages, flagging the archived rows with ``is_archived``."""
    header_columns = (
        header("run_date", "DATE"),
        header("cycle_id", "BIGINT"),
        header("seq", "INT"),
    )
    return topic_messages.select(
        "message_id", *header_columns, lit(False).alias("is_archived")
    ).union(archived.select("message_id", *header_columns, lit(True)))


def _summarize_run(report: DataFrame, message_locations: DataFrame) -> DataFrame:
    """Compute daily totals. Archived messages count as sent even if expired from the topic."""
    message_counts = message_locations.groupBy("run_date").agg(
        count_distinct("message_id").alias("sent_messages"),
        count_if("is_archived").alias("archived_rows"),
    )
    cycle_totals = (
        report.groupBy("run_date").agg(*producer.report_totals()).drop("sent_messages")
    )
    return cycle_totals.join(message_counts, "run_date", "left").fillna(0)


def daily_feed_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Produce, process and archive every day of polling cycles; return the totals per day."""
    return run_daily(spark, data_dir, folders.work_folder(spark, "daily"))
