"""Poll every registered endpoint and write the responses to landing tables for the producer."""

import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    col,
    explode,
    format_string,
    lit,
    pmod,
    regexp_extract,
    timestamp_seconds,
    xxhash64,
)

from feedlens.operators import replies
from feedlens.operators.sequences import with_running_sum
from feedlens.plans.producer import FALLBACK_THRESHOLD
from feedlens.sources import web
from feedlens.sources.tables import append_to_table, read_table
from feedlens.streaming import runner
from feedlens.streaming.runner import EVERY_MINUTE, Output

# An id holds the poll's start epoch second in its high bits and a sequence number in its low bits.
# Ids therefore increase over time, which lets a job skip the files of polls that it does not need.
_IDS_PER_POLL = 1 << 30


@dataclass(frozen=True)
class Poller:
    """Polls the endpoints in ``feed_endpoints`` and appends to the other landing tables.

    Endpoints are hash-partitioned across ``producers``, each of which has one cycle per poll. A
    cycle with fewer than ``fallback_threshold`` API records also downloads the ``dataset_urls``.
    """

    data_dir: str
    dataset_urls: Sequence[str] = ()
    producers: int = 1
    fallback_threshold: int = FALLBACK_THRESHOLD
    get: web.HttpGet = web.http_get

    def start(self, spark: SparkSession, trigger: str = EVERY_MINUTE) -> Output:
        """Poll on every ``trigger``, which must not fire more than once per second."""
        ticks = (
            spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
        )
        writer = ticks.writeStream.foreachBatch(
            lambda *_: self.poll(spark, int(time.time()))
        )
        query = runner.start(
            spark, writer, "poller", f"{self.data_dir}/_poller", trigger
        )
        return Output(query, lambda: read_table(spark, self.data_dir, "poll_cycles"))

    def poll(self, spark: SparkSession, started_at: int) -> None:
        """Run one poll, identified by its start time in epoch seconds.

        ``poll_cycles`` is written last, so responses from an interrupted poll are never published.
        """
        base_id = started_at * _IDS_PER_POLL

        def fetch_with_ids(requests: DataFrame, id_col: str) -> DataFrame:
            numbered = with_running_sum(requests, [], requests.columns, lit(1), id_col)
            return web.fetch(
                numbered.withColumn(id_col, col(id_col) + base_id), self.get
            )

        endpoints = read_table(spark, self.data_dir, "feed_endpoints")
        cycle_id = (base_id + pmod(xxhash64("url"), self.producers)).alias("cycle_id")
        responses = fetch_with_ids(endpoints.select(cycle_id, "url"), "fetch_id")
        responses = responses.withColumnRenamed("body", "payload")
        story_items = fetch_with_ids(
            _item_requests(replies.parse_front_pages(responses, endpoints)), "lookup_id"
        )
        cycles = responses.select("cycle_id").distinct()
        parsed_responses = replies.parse_api_responses(
            responses, endpoints, story_items
        )
        dataset_files = fetch_with_ids(
            self._fallback_requests(cycles, parsed_responses), "download_id"
        )

        append_to_table(responses, self.data_dir, "api_responses")
        append_to_table(story_items, self.data_dir, "story_items")
        append_to_table(dataset_files, self.data_dir, "dataset_files")
        metadata_cols = {
            "producer_id": col("cycle_id") - base_id,
            "started_at": timestamp_seconds(lit(started_at)),
            "send_time": lit(time.time()),
        }
        append_to_table(cycles.withColumns(metadata_cols), self.data_dir, "poll_cycles")

    def _fallback_requests(
        self, cycles: DataFrame, parsed_responses: DataFrame
    ) -> DataFrame:
        record_counts = parsed_responses.groupBy("cycle_id").agg(
            F.sum(array_size("items")).alias("records")
        )
        cycles_meeting_threshold = record_counts.filter(
            col("records") >= self.fallback_threshold
        )
        urls = lit(sorted(set(self.dataset_urls))).cast("array<string>")
        return cycles.join(
            cycles_meeting_threshold, "cycle_id", "left_anti"
        ).withColumn("url", explode(urls))


def _item_requests(front_pages: DataFrame) -> DataFrame:
    """Build an ``item/<id>.json`` request per distinct id of a front page, relative to its URL."""
    item_ids = front_pages.withColumn("item_id", explode(array_distinct("ids")))
    base_url = regexp_extract("url", r"^([^?#]*)/", 1)
    url = format_string("%s/item/%d.json", base_url, "item_id")
    return item_ids.select("fetch_id", "item_id", url.alias("url"))
