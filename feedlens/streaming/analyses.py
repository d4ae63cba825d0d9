"""Windowed aggregations maintained incrementally over the message stream.

Each runs in update mode and upserts each batch's changed rows into a table. The table holds the
same result as complete mode, but the cost of a batch scales only with the rows it changes.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc, desc, lit
from pyspark.sql.streaming import StreamingQuery

from feedlens.functions.times import arrival_epoch_seconds
from feedlens.operators import analyses, wire
from feedlens.schemas import DATASET, HACKERNEWS, KNOWN_SOURCES, NEWS, REDDIT, WIKIPEDIA
from feedlens.sources import folders
from feedlens.sources.results import BATCH, BatchTable, latest_by
from feedlens.sources.topics import FolderTopic
from feedlens.streaming import runner
from feedlens.streaming.runner import (
    AVAILABLE_NOW,
    EVERY_HALF_MINUTE,
    EVERY_MINUTE,
    Output,
)

SHOWN_ROWS = 20

_WINDOW_SCHEMA = "window_start TIMESTAMP, window_end TIMESTAMP"


@dataclass(frozen=True)
class LiveAnalysis:
    """A streaming aggregation of enriched records, with its name, keys and display order.

    ``order`` lists the sort columns for display; a leading minus sorts descending. If ``source``
    is set, only messages from that source are needed.
    """

    name: str
    aggregate: Callable[[DataFrame], DataFrame]
    schema: str
    keys: tuple[str, ...]
    order: tuple[str, ...]
    trigger: str = EVERY_MINUTE
    source: str | None = None

    def table(self, spark: SparkSession, folder: str) -> BatchTable:
        """Return the table that stores the full result of this analysis."""
        return BatchTable(spark, folder, self.schema, latest_by(*self.keys))

    def latest_first(self) -> "LiveAnalysis":
        """Return a copy of this analysis that sorts ``window_start`` descending for display."""
        order = tuple(
            f"-{name}" if name == "window_start" else name for name in self.order
        )
        return replace(self, order=order)

    def records(self, messages: DataFrame, clock: Column | None = None) -> DataFrame:
        """Decode and enrich the messages this analysis needs."""
        if self.source is None:
            return wire.enrich(wire.decode(messages), clock)
        return wire.enrich(wire.decode_source(messages, self.source), clock)

    def start(
        self, messages: DataFrame, folder: str, clock: Column | None = None, **options
    ) -> Output:
        """Start the query on a message stream, forwarding ``options`` to ``start_on_records``."""
        return self.start_on_records(self.records(messages, clock), folder, **options)

    def start_on_records(
        self,
        records: DataFrame,
        folder: str,
        trigger: str | None = None,
        shown_rows: int = SHOWN_ROWS,
        late_limit: str | None = None,
    ) -> Output:
        """Upsert results into ``folder`` and print the top rows after each batch.

        By default there is no watermark, so all late records count and window state is never
        evicted. A ``late_limit`` such as "6 hours" bounds the state and drops later records.
        """
        result = self.aggregate(
            runner.with_optional_watermark(records, "event_time", late_limit)
        )
        table = self.table(records.sparkSession, folder)
        tracker = TopRowsTracker(self, table, shown_rows)

        def process_batch(batch_id: int, updates: DataFrame) -> None:
            table.commit(batch_id, updates)
            if shown_rows:
                top_rows = tracker.refresh()
                print(f"{self.name}, batch {batch_id}")
                top_rows.show(shown_rows, truncate=False)

        return runner.start_batches(
            result, self.name, table, trigger or self.trigger, process_batch
        )

    def start_on_console(
        self, messages: DataFrame, folder: str, trigger: str | None = None
    ) -> StreamingQuery:
        """Write only the top rows to the console in complete mode, to inspect a small feed."""
        top_rows = self.leading(self.aggregate(self.records(messages)), SHOWN_ROWS)
        writer = top_rows.writeStream.outputMode("complete").format("console")
        return runner.start(
            messages.sparkSession,
            writer.option("truncate", "false"),
            self.name,
            folder,
            trigger or self.trigger,
        )

    def leading(self, df: DataFrame, size: int) -> DataFrame:
        """Return the top ``size`` rows in display order."""
        order = (
            desc(name[1:]) if name.startswith("-") else asc(name) for name in self.order
        )
        return df.orderBy(*order).limit(size)


class TopRowsTracker:
    """Tracks the top N rows of a streaming result without a full table scan after each batch.

    Counts only increase, so a row can enter the top N only in a batch that updates it.
    """

    def __init__(self, analysis: LiveAnalysis, table: BatchTable, size: int):
        self._analysis = analysis
        self._table = table
        self._size = size
        self._rows: DataFrame | None = None

    def refresh(self) -> DataFrame:
        """Return the top rows as of the latest batch. Must be called after every batch."""
        if self._rows is None:
            candidates = self._table.read()
        else:
            updates = self._analysis.leading(self._table.read_newest(), self._size)
            combined = updates.withColumn(BATCH, lit(1)).union(
                self._rows.withColumn(BATCH, lit(0))
            )
            candidates = latest_by(*self._analysis.keys)(combined).drop(BATCH)
        top_rows = self._analysis.leading(candidates, self._size).toArrow()
        self._rows = self._table.spark.createDataFrame(top_rows)
        return self._rows


def analysis_for_source(source: str) -> LiveAnalysis:
    """Build the streaming analysis for a source."""
    if word_col := analyses.WORD_COLUMNS.get(source):
        columns = f"{word_col} STRING, {_WINDOW_SCHEMA}"
        keys = (word_col, "window_start")
        order = ("-count", *keys)
    elif source == DATASET:
        columns = f"dataset_url STRING, {_WINDOW_SCHEMA}"
        keys = order = ("window_start", "dataset_url")
    else:
        columns = _WINDOW_SCHEMA
        keys = order = ("window_start",)
    aggregate = partial(analyses.source_analysis, source=source)
    schema = f"{columns}, count BIGINT"
    return LiveAnalysis(
        f"{source}_analysis", aggregate, schema, keys, order, source=source
    )


CONTENT_WORDS = LiveAnalysis(
    "text_analysis",
    analyses.content_word_counts,
    schema=f"{_WINDOW_SCHEMA}, words STRING, count BIGINT",
    keys=("window_start", "words"),
    order=("window_start", "-count", "words"),
    trigger=EVERY_HALF_MINUTE,
)
SOURCE_STATS = LiveAnalysis(
    "stats_analysis",
    analyses.source_stats,
    schema=(
        f"{_WINDOW_SCHEMA}, source STRING, record_count BIGINT, avg_latency DOUBLE, "
        "avg_content_length DOUBLE, max_content_length INT, min_content_length INT"
    ),
    keys=("window_start", "source"),
    order=("window_start", "source"),
    trigger=EVERY_HALF_MINUTE,
)
OTHER_SOURCES = LiveAnalysis(
    "other_sources_analysis",
    analyses.other_source_counts,
    schema=f"source STRING, {_WINDOW_SCHEMA}, count BIGINT",
    keys=("window_start", "source"),
    order=("window_start", "source"),
)
BY_SOURCE = {source: analysis_for_source(source) for source in KNOWN_SOURCES}

# The seven analyses run by the main job.
FEED_ANALYSES = (CONTENT_WORDS, SOURCE_STATS, *BY_SOURCE.values())


def stream_content_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the content words of all sources in 10-minute windows on the stream."""
    return runner.run_on_recorded_topic(spark, data_dir, CONTENT_WORDS.start)


def stream_source_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track volume, latency and content length per source in 5-minute windows on the stream."""
    return runner.run_on_recorded_topic(
        spark, data_dir, SOURCE_STATS.start, clock=arrival_epoch_seconds()
    )


def stream_headline_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the title words of the two news sources in 15-minute windows on the stream."""
    messages = FolderTopic.of_table(data_dir).stream(spark)
    folder = folders.work_folder(spark, "headlines")
    outputs = {
        source: BY_SOURCE[source].start(
            messages, f"{folder}/{source}", trigger=AVAILABLE_NOW
        )
        for source in (NEWS, HACKERNEWS)
    }
    runner.supervise(outputs.values())
    results = (
        out.read().select(lit(name).alias("source"), "*")
        for name, out in outputs.items()
    )
    return reduce(DataFrame.unionByName, results)


def stream_reddit_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in Reddit post titles and bodies in 15-minute windows on the stream."""
    return runner.run_on_recorded_topic(spark, data_dir, BY_SOURCE[REDDIT].start)


def stream_wikipedia_title_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all title tokens of changed Wikipedia pages in 15-minute windows on the stream."""
    return runner.run_on_recorded_topic(spark, data_dir, BY_SOURCE[WIKIPEDIA].start)


def stream_dataset_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fallback records per dataset in 30-minute windows on the stream."""
    return runner.run_on_recorded_topic(spark, data_dir, BY_SOURCE[DATASET].start)


def stream_other_source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages from sources without a dedicated analysis in 15-minute windows."""
    return runner.run_on_recorded_topic(spark, data_dir, OTHER_SOURCES.start)
