"""The main streaming job: seven analyses and an archive sink, fed by one message stream."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, nullif, zeroifnull

from feedlens.functions.times import arrival_epoch_seconds
from feedlens.operators import wire
from feedlens.operators.rows import join_lookup
from feedlens.session import stream_defaults
from feedlens.sources import folders
from feedlens.sources.archive import message_archive
from feedlens.sources.tables import read_table
from feedlens.sources.topics import FolderTopic
from feedlens.streaming import runner
from feedlens.streaming.analyses import (
    CONTENT_WORDS,
    FEED_ANALYSES,
    SHOWN_ROWS,
    SOURCE_STATS,
    LiveAnalysis,
)
from feedlens.streaming.runner import AVAILABLE_NOW, EVERY_MINUTE, Output

ARCHIVE_QUERY = "parquet_sink"


def start_archive(
    messages: DataFrame,
    folder: str,
    trigger: str | None = None,
    clock: Column | None = None,
) -> Output:
    """Parse, enrich and archive every message. Malformed messages are stored with null fields."""
    archive = message_archive(messages.sparkSession, folder)
    records = wire.enrich(wire.decode(messages), clock).select(*archive.schema.names)
    return runner.start_batches(
        records, ARCHIVE_QUERY, archive, trigger or EVERY_MINUTE, archive.commit
    )


def _check_input_unchanged(
    spark: SparkSession, results_dir: str, parse_once: bool
) -> None:
    """Raise if ``parse_once`` changed, since resuming on another input double-counts messages."""
    stored = folders.read_or_init_marker(
        spark, f"{results_dir}/_parse_once", str(parse_once)
    )
    if stored != str(parse_once):
        raise ValueError(f"{results_dir} was started with parse_once={stored}")


def start_feed(
    messages: DataFrame,
    results_dir: str,
    archive_dir: str,
    triggers: Mapping[str, str] | str | None = None,
    clock: Column | None = None,
    shown_rows: int = SHOWN_ROWS,
    late_limit: str | None = None,
    latest_first: bool = False,
    parse_once: bool = False,
) -> dict[str, Output]:
    """Start all eight queries and return their outputs by name.

    ``triggers`` is a single trigger for all queries or a mapping by query name. By default, content
    word counts and source statistics run every 30 seconds and the others every minute. With
    ``AVAILABLE_NOW`` the job stops after processing all available input.

    The five per-source analyses stream from the archive, so each reads a few columns of its own
    partition and skips JSON parsing. The two low-latency analyses read the topic directly to avoid
    waiting for the archive. With ``parse_once`` they also read from the archive, which suits a
    backlog or a high-throughput topic.
    """
    spark = messages.sparkSession
    _check_input_unchanged(spark, results_dir, parse_once)
    topic_analyses = () if parse_once else (CONTENT_WORDS, SOURCE_STATS)

    def get_trigger(name: str) -> str | None:
        return triggers if isinstance(triggers, str) else (triggers or {}).get(name)

    def start_analysis(analysis: LiveAnalysis) -> None:
        folder = f"{results_dir}/{analysis.name}"
        if analysis in topic_analyses:
            records = analysis.records(messages, clock)
        else:
            records = message_archive(spark, archive_dir).stream(
                folder, analysis.source
            )
        ordered_analysis = analysis.latest_first() if latest_first else analysis
        outputs[analysis.name] = ordered_analysis.start_on_records(
            records, folder, get_trigger(analysis.name), shown_rows, late_limit
        )

    archive_output = start_archive(
        messages, archive_dir, get_trigger(ARCHIVE_QUERY), clock
    )
    outputs = {ARCHIVE_QUERY: archive_output}
    try:
        for analysis in topic_analyses:
            start_analysis(analysis)
        if get_trigger(ARCHIVE_QUERY) == AVAILABLE_NOW:
            runner.supervise(outputs.values(), until=[archive_output])
        for analysis in FEED_ANALYSES:
            if analysis not in topic_analyses:
                start_analysis(analysis)
    except BaseException:
        for output in outputs.values():
            output.query.stop()
        raise
    return outputs


def process_feed(
    messages: DataFrame, results_dir: str, archive_dir: str, **options
) -> dict[str, Output]:
    """Run ``start_feed`` until termination. If any query fails, stop all and raise its error."""
    with stream_defaults(messages.sparkSession):
        outputs = start_feed(messages, results_dir, archive_dir, **options)
        runner.supervise(outputs.values())
    return outputs


def summarize_outputs(outputs: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per output with its row count, sum of counts, and first and last window."""

    def summarize(name: str, df: DataFrame) -> DataFrame:
        count_col = next(
            (c for c in ("count", "record_count") if c in df.columns), lit(1)
        )
        is_windowed = "window_start" in df.columns
        window_start = (
            col("window_start") if is_windowed else lit(None).cast("timestamp")
        )
        return df.agg(
            lit(name).alias("query_name"),
            count("*").alias("row_count"),
            zeroifnull(F.sum(count_col)).alias("total"),
            F.min(window_start).alias("first_window"),
            F.max(window_start).alias("last_window"),
        )

    return reduce(
        DataFrame.union, (summarize(name, df) for name, df in outputs.items())
    )


def reconcile(archived: DataFrame, stats: DataFrame) -> DataFrame:
    """Compare per-source record counts between the archive and the statistics.

    A lost or duplicated batch shows up as a difference beyond that caused by messages without an
    event time. Null and empty sources are grouped together, as in the archive.
    """
    archive_counts = archived.groupBy("source").agg(
        count("*").alias("archived_rows"),
        count_distinct("message_id").alias("distinct_messages"),
    )
    stats_counts = stats.groupBy(nullif("source", lit("")).alias("source")).agg(
        F.sum("record_count").alias("counted_records"),
        count_distinct("window_start").alias("windows"),
    )
    return join_lookup(archive_counts, stats_counts, ["source"], "left").fillna(0)


def archive_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse, enrich and archive every message, then return the archived records."""
    df = runner.run_on_recorded_topic(
        spark, data_dir, start_archive, clock=arrival_epoch_seconds()
    )
    return df.drop("headers")


def process_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the seven analyses and the archive sink on the stream and summarize their outputs."""
    folder = folders.work_folder(spark, "feed")
    outputs = process_feed(
        FolderTopic.of_table(data_dir).stream(spark),
        f"{folder}/results",
        f"{folder}/archive",
        triggers=AVAILABLE_NOW,
        clock=arrival_epoch_seconds(),
        parse_once=True,
    )
    return summarize_outputs({name: output.read() for name, output in outputs.items()})


def resume_feed_stream(
    spark: SparkSession, data_dir: str, num_chunks: int = 3
) -> DataFrame:
    """Run the archive and statistics queries across several restarts, then reconcile them.

    Each chunk of messages arrives while the job is stopped; the job resumes from its checkpoints.
    """
    folder = folders.work_folder(spark, "resume")
    topic = FolderTopic(f"{folder}/topic")
    options = {"trigger": AVAILABLE_NOW, "clock": arrival_epoch_seconds()}
    for _ in topic.replay(read_table(spark, data_dir, "feed_messages"), num_chunks):
        messages = topic.stream(spark)
        archive = start_archive(messages, f"{folder}/archive", **options)
        stats = SOURCE_STATS.start(messages, f"{folder}/stats", shown_rows=0, **options)
        runner.supervise([archive, stats])
    return reconcile(archive.read(), stats.read())
