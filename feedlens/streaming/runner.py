"""Helpers to start, monitor and await streaming queries.

Every query stores its checkpoint in a hidden folder inside its output, so the two stay in sync.
Restarting a query on the same output resumes it from that checkpoint.
"""

import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from feedlens.session import scheduler_pool, stream_defaults
from feedlens.sources import folders
from feedlens.sources.results import BatchTable
from feedlens.sources.topics import FolderTopic

log = logging.getLogger(__name__)

# A trigger is a processing-time interval or AVAILABLE_NOW: process the available input, then stop.
AVAILABLE_NOW = "available now"
EVERY_MINUTE = "1 minute"
EVERY_HALF_MINUTE = "30 seconds"

_SUPERVISE_INTERVAL_SECONDS = 1


@dataclass
class Output:
    """A handle to a running query, with a reader for its output and any companion queries."""

    query: StreamingQuery
    read: Callable[[], DataFrame]
    companions: tuple["Output", ...] = ()
    _logged_batch: int = field(default=-1, init=False)

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return its output."""
        supervise([self])
        return self.read()

    def log_progress(self) -> None:
        """Log input rows and watermark drops for each batch completed since the last call."""
        if not log.isEnabledFor(logging.INFO):
            return
        for progress in self.query.recentProgress:
            if (
                progress.batchId > self._logged_batch
                and "addBatch" in progress.durationMs
            ):
                self._logged_batch = progress.batchId
                log.info(
                    "%s batch %d: %d input rows, %d groups dropped as late",
                    progress.name,
                    progress.batchId,
                    progress.numInputRows,
                    sum(
                        state.numRowsDroppedByWatermark
                        for state in progress.stateOperators
                    ),
                )


def start(
    spark: SparkSession, writer: DataStreamWriter, name: str, folder: str, trigger: str
) -> StreamingQuery:
    """Start a named query that checkpoints inside ``folder``."""
    trigger_options = (
        {"availableNow": True}
        if trigger == AVAILABLE_NOW
        else {"processingTime": trigger}
    )
    writer = writer.queryName(name).option(
        "checkpointLocation", f"{folder}/{folders.CHECKPOINT}"
    )
    with stream_defaults(spark), scheduler_pool(spark, name):
        return writer.trigger(**trigger_options).start()


def with_optional_watermark(
    df: DataFrame, time_col: str, late_limit: str | None
) -> DataFrame:
    """Add a watermark on ``time_col`` if a ``late_limit`` such as "6 hours" is given.

    Windows close that long after their end: their state is evicted and late rows are dropped.
    Without a limit, state is retained indefinitely and no rows are dropped as late.
    """
    return df if late_limit is None else df.withWatermark(time_col, late_limit)


def start_appending(
    df: DataFrame,
    name: str,
    folder: str,
    trigger: str,
    partition_by: Iterable[str] = (),
) -> Output:
    """Append a stream to a Parquet folder with exactly-once semantics."""
    spark = df.sparkSession
    writer = (
        df.writeStream.format("parquet")
        .partitionBy(*partition_by)
        .option("path", folder)
    )
    query = start(spark, writer, name, folder, trigger)
    return Output(query, lambda: spark.read.schema(df.schema).parquet(folder))


def start_batches(
    df: DataFrame,
    name: str,
    table: BatchTable,
    trigger: str,
    process_batch: Callable[[int, DataFrame], None],
) -> Output:
    """Call ``process_batch`` on each micro-batch not committed to ``table`` before a restart."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            # A replayed batch must still be evaluated, or the state store would miss its updates.
            batch.write.format("noop").mode("append").save()
        else:
            process_batch(batch_id, batch)

    writer = df.writeStream.outputMode("update").foreachBatch(on_batch)
    return Output(start(df.sparkSession, writer, name, table.path, trigger), table.read)


def start_upserting(
    aggregate: DataFrame, name: str, table: BatchTable, trigger: str
) -> Output:
    """Upsert a streaming aggregate into a keyed table, writing only the rows that change."""
    return start_batches(aggregate, name, table, trigger, table.commit)


def supervise(outputs: Iterable[Output], until: Iterable[Output] | None = None) -> None:
    """Wait for all queries, or those in ``until``, to terminate. If any fails, stop all and raise."""
    outputs = [handle for output in outputs for handle in (output, *output.companions)]
    awaited_queries = [output.query for output in (outputs if until is None else until)]
    try:
        while True:
            active_queries = [query for query in awaited_queries if query.isActive]
            for output in outputs:
                if (error := output.query.exception()) is not None:
                    raise error
                output.log_progress()
            if not active_queries:
                return
            active_queries[0].awaitTermination(_SUPERVISE_INTERVAL_SECONDS)
    except BaseException as error:
        log.error("stopping all %d queries: %s", len(outputs), error)
        for output in outputs:
            output.query.stop()
        raise


def run_on_recorded_topic(
    spark: SparkSession, data_dir: str, start_job: Callable[..., Output], **options
) -> DataFrame:
    """Run a streaming job on the recorded topic in a new scratch folder and return its output."""
    messages = FolderTopic.of_table(data_dir).stream(spark)
    folder = folders.work_folder(spark, "stream")
    return start_job(messages, folder, trigger=AVAILABLE_NOW, **options).finish()
