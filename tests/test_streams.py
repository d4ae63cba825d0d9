"""Test streaming jobs across multiple micro-batches, stops, restarts and failures."""

import json
import random
import time
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit, raise_error, when

from feedlens.catalog import TOPIC_JOBS
from feedlens.functions.times import arrival_epoch_seconds
from feedlens.schemas import TABLE_SCHEMAS
from feedlens.sources.tables import read_records
from feedlens.sources.topics import FolderTopic
from feedlens.streaming import feed, hygiene, ingest, runner, stories, words
from feedlens.streaming.analyses import BY_SOURCE, CONTENT_WORDS, SOURCE_STATS
from feedlens.streaming.runner import AVAILABLE_NOW
from tests.support import (
    arrow_table,
    assert_rows,
    time_at,
    data_dir,
    expected_job_result,
    write_parquet_atomically,
    message_rows,
    query_tables,
    read_rows,
    record,
    sorted_rows,
    run_concurrently,
)

# Maps each streaming job to the SQL query that defines its expected final result.
FINAL_RESULTS = {
    "text_analysis": "stream_content_words",
    "stats_analysis": "stream_source_stats",
    "reddit_analysis": "stream_reddit_words",
    "wikipedia_analysis": "stream_wikipedia_title_words",
    "public_dataset_analysis": "stream_dataset_counts",
    "other_sources_analysis": "stream_other_source_counts",
    "parquet_sink": "archive_feed_stream",
    "validation": "quarantine_bad_messages",
    "resend_filter": "stream_drop_resent_messages",
    "topic_health": "stream_topic_health",
    "story_catalog": "upsert_story_catalog",
    "story_sessions": "stream_story_sessions",
    "silences": "stream_source_silences",
    "story_pickups": "stream_story_pickups",
    "word_totals": "stream_upsert_word_totals",
    "leaderboard": "stream_sliding_top_words",
}


def publish_messages(topic_dir: Path, rows: list) -> None:
    write_parquet_atomically(
        topic_dir, arrow_table(TABLE_SCHEMAS["feed_messages"], rows)
    )


def run_until_caught_up(spark, start_job, folder: Path, **options):
    """Run a job on all available messages from the topic in ``folder`` and return its output."""
    messages_df = FolderTopic(f"{folder}/topic").stream(spark)
    output = start_job(
        messages_df, f"{folder}/output", trigger=AVAILABLE_NOW, **options
    )
    runner.supervise([output])
    return output


def run_in_steps(spark, start_job, folder: Path, *batches: list, **options):
    """Publish each batch of message values, run the job and yield its sorted output rows."""
    for batch_index, values in enumerate(batches):
        publish_messages(
            folder / "topic", message_rows(values, first_id=100 * batch_index)
        )
        yield sorted_rows(
            run_until_caught_up(spark, start_job, folder, **options).read()
        )


def delete_last_commit(output_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash just after the batch was written."""
    commits_dir = output_dir / "_checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        path.unlink(missing_ok=True)


@pytest.fixture(scope="module")
def interrupted(spark, awkward_dir, tmp_path_factory):
    """Run each job on three shuffled batches, replaying the second after compaction.

    Return a future for each job's output directory, keyed by job name.
    """
    rows = read_rows(awkward_dir, "feed_messages")
    random.Random(0).shuffle(rows)

    def run_job(name: str, folder: Path, session) -> str:
        options = {
            "parquet_sink": {"clock": arrival_epoch_seconds()},
            "stats_analysis": {"clock": arrival_epoch_seconds()},
            "word_totals": {"stored": read_records(session, awkward_dir)},
            "story_catalog": {"stored": read_records(session, awkward_dir)},
        }.get(name, {})
        for batch_index in range(3):
            publish_messages(folder / "topic", rows[batch_index::3])
            run_until_caught_up(session, TOPIC_JOBS[name].start, folder, **options)
            if batch_index == 1:
                delete_last_commit(folder / "output")
                for table in TOPIC_JOBS[name].tables(session, f"{folder}/output"):
                    table.compact()
        return f"{folder}/output"

    tasks = {
        name: partial(run_job, name, tmp_path_factory.mktemp(name))
        for name in FINAL_RESULTS
    }
    return run_concurrently(spark, tasks)


def test_validation_routes_each_message_to_exactly_one_output(
    spark, interrupted, awkward_dir
):
    validated_df = spark.read.parquet(interrupted["validation"].result())
    output_dfs = (
        hygiene.accepted(validated_df),
        hygiene.filter_quarantined(validated_df),
    )
    ids_df = (
        output_dfs[0].select("message_id").union(output_dfs[1].select("message_id"))
    )
    assert_rows(
        ids_df, query_tables(awkward_dir, "SELECT message_id FROM feed_messages")
    )
    assert (
        output_dfs[0]
        .filter("event_time IS NULL OR source IS NULL OR source = ''")
        .isEmpty()
    )


def test_ingest_deduplicates_responses_across_batches(spark, awkward_dir, tmp_path):
    responses = pq.read_table(f"{awkward_dir}/api_responses.parquet")
    story_items = pq.read_table(f"{awkward_dir}/story_items.parquet")
    endpoints = pq.read_table(f"{awkward_dir}/feed_endpoints.parquet")
    write_parquet_atomically(tmp_path / "feed_endpoints.parquet", endpoints)
    for batch in (responses.slice(0, 90), responses.slice(60)):
        in_batch_mask = [
            fetch_id in batch["fetch_id"] for fetch_id in story_items["fetch_id"]
        ]
        write_parquet_atomically(
            tmp_path / "story_items.parquet", story_items.filter(in_batch_mask)
        )
        write_parquet_atomically(tmp_path / "api_responses.parquet", batch)
        records_df = ingest.start_ingest(
            spark, tmp_path, f"{tmp_path}/out", AVAILABLE_NOW
        ).finish()
    assert_rows(
        records_df.drop("fetch_time"),
        expected_job_result("stream_ingest_responses", awkward_dir),
    )


def test_late_message_merges_two_sessions(spark, tmp_path):
    make_record = partial(record, source="a", title="T")
    first_batch = [make_record(0), make_record(3600)]
    late_batch = [make_record(1800)]
    assert list(
        run_in_steps(spark, stories.start_sessions, tmp_path, first_batch, late_batch)
    ) == [
        [
            ("a", "T", time_at(0), time_at(0), 1),
            ("a", "T", time_at(3600), time_at(3600), 1),
        ],
        [("a", "T", time_at(0), time_at(3600), 3)],
    ]


def test_silence_alert_is_raised_closed_and_retracted(spark, tmp_path):
    make_record = partial(record, source="a")
    batches = [make_record(0), record(901)], [make_record(1000)], [make_record(900)]
    assert list(
        run_in_steps(spark, stories.start_silence_alerts, tmp_path, *batches)
    ) == [
        [("a", time_at(0), None)],
        [("a", time_at(0), time_at(1000))],
        [],
    ]


def test_pickups_match_late_arriving_news(spark, tmp_path):
    forum_posts = [
        record(seconds, source="reddit", title=" Big NEWS") for seconds in (3600, 3601)
    ]
    earlier_news, later_news = (
        [record(seconds, source="news_api", title="big news")] for seconds in (0, 3600)
    )
    snapshots = run_in_steps(
        spark, stories.start_pickups, tmp_path, forum_posts, earlier_news, later_news
    )
    assert [[(row[0], row[-1]) for row in rows] for rows in snapshots] == [
        [],
        [(0, time_at(0))],
        [(0, time_at(3600)), (1, time_at(3600))],
    ]


def test_closed_window_is_emitted_once_and_evicted_from_state(spark, tmp_path):
    def make_storm_records(*times):
        return [record(seconds, content="storm") for seconds in times]

    stopword_records = [record(9000, content="a the this")]
    batches = (
        make_storm_records(0, 1199) + stopword_records,
        make_storm_records(599, 1200),
        make_storm_records(1, 1800),
    )
    first_window = (time_at(0), time_at(600), "storm", 2)
    second_window = (time_at(600), time_at(1200), "storm", 1)
    snapshots = run_in_steps(spark, words.start_closed_windows, tmp_path, *batches)
    assert list(snapshots) == [[], [first_window], [first_window, second_window]]
    assert words.count_dropped_late_words(spark, f"{tmp_path}/output") == 1

    publish_messages(tmp_path / "topic", message_rows(make_storm_records(2, 3, 4)))
    query = run_until_caught_up(spark, words.start_closed_windows, tmp_path).query
    assert words.count_dropped_late_words(spark, f"{tmp_path}/output") == 4
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2


def test_late_records_are_counted_unless_watermark_is_set(spark, tmp_path):
    batches = [[record(seconds, source="a")] for seconds in (0, 7200, 30)]
    for name, watermark_delay, expected in (
        ("all", None, [2, 1]),
        ("limited", "10 minutes", [1, 1]),
    ):
        start_job = partial(SOURCE_STATS.start, late_limit=watermark_delay)
        *_, rows = run_in_steps(spark, start_job, tmp_path / name, *batches)
        assert [row[3] for row in rows] == expected


@pytest.mark.parametrize(
    ("name", "open_rows"),
    [("leaderboard", 4), ("topic_health", 1), ("title_variety", 1)],
)
def test_watermark_bounds_state_size(spark, tmp_path, name, open_rows):
    values = {
        seconds: json.dumps(record(seconds, title="storm")) for seconds in (0, 36000)
    }
    publish_messages(
        tmp_path / "topic", [(n, 0, time_at(n), value) for n, value in values.items()]
    )
    output = run_until_caught_up(
        spark, TOPIC_JOBS[name].start, tmp_path, late_limit="10 minutes"
    )
    assert output.query.lastProgress.stateOperators[0].numRowsTotal == open_rows
    assert output.read().count() == 2 * open_rows


def parse_last_console_table(console_output: str) -> list[list[str]]:
    """Parse the last table printed to the console into rows of cell values."""
    lines = console_output.rsplit("window_end", 1)[1].splitlines()[2:]
    return [
        [cell.strip() for cell in line.split("|")[1:-1]]
        for line in lines
        if "|" in line
    ]


def test_top_rows_are_printed_after_each_batch(spark, tmp_path, capsys):
    publish_messages(
        tmp_path / "topic", message_rows([record(600, content="aaaa aaaa bbbb cccc")])
    )
    messages_df = FolderTopic(f"{tmp_path}/topic").stream(spark)
    output = CONTENT_WORDS.start(
        messages_df, f"{tmp_path}/out", trigger="0 seconds", shown_rows=3
    )
    output.query.processAllAvailable()
    second_batch = [record(600, content="cccc cccc"), record(0, content="zzzz")]
    publish_messages(tmp_path / "topic", message_rows(second_batch))
    output.query.processAllAvailable()
    printed_rows = [
        row[2:] for row in parse_last_console_table(capsys.readouterr().out)
    ]
    assert printed_rows == [["zzzz", "1"], ["cccc", "3"], ["aaaa", "2"]]
    latest_df = CONTENT_WORDS.latest_first().leading(output.read(), 1)
    assert_rows(latest_df, [(time_at(600), time_at(1200), "cccc", 3)])


def test_analysis_runs_with_console_sink_only(spark, tmp_path):
    publish_messages(
        tmp_path / "topic", message_rows([record(0, source="wikipedia", title="a b a")])
    )
    messages_df = FolderTopic(f"{tmp_path}/topic").stream(spark)
    query = BY_SOURCE["wikipedia"].start_on_console(
        messages_df, f"{tmp_path}/out", AVAILABLE_NOW
    )
    query.awaitTermination()
    assert query.lastProgress.sink.numOutputRows == 2


def test_feed_job_sets_trigger_interval_per_output(spark, tmp_path):
    publish_messages(tmp_path / "topic", [])
    messages_df = FolderTopic(f"{tmp_path}/topic").stream(spark)
    triggers = {"reddit_analysis": "5 seconds"}
    outputs = feed.start_feed(
        messages_df, f"{tmp_path}/r", f"{tmp_path}/a", triggers, shown_rows=0
    )
    interval_seconds = {
        name: output.query._jsq.streamingQuery().trigger().intervalMs() / 1000
        for name, output in outputs.items()
    }
    shorter_intervals = {
        "text_analysis": 30,
        "stats_analysis": 30,
        "reddit_analysis": 5,
    }
    assert interval_seconds == {**dict.fromkeys(outputs, 60), **shorter_intervals}


def test_resume_rejects_changed_parse_once_setting(spark, tmp_path):
    publish_messages(tmp_path / "topic", [])
    messages_df = FolderTopic(f"{tmp_path}/topic").stream(spark)
    output_dirs = (f"{tmp_path}/results", f"{tmp_path}/archive")
    feed.start_feed(messages_df, *output_dirs, shown_rows=0, parse_once=True)
    with pytest.raises(ValueError, match="was started with parse_once=True"):
        feed.start_feed(messages_df, *output_dirs)


def test_query_failure_stops_all_queries(spark, tmp_path):
    publish_messages(tmp_path / "topic", message_rows([record(0, source="reddit")]))
    messages_df = FolderTopic(f"{tmp_path}/topic").stream(spark)
    failing_clock = when(col("message_id") < 0, 0).otherwise(
        raise_error(lit("clock broke"))
    )
    with pytest.raises(StreamingQueryException, match="clock broke"):
        feed.process_feed(
            messages_df,
            f"{tmp_path}/r",
            f"{tmp_path}/a",
            clock=failing_clock.cast("long"),
        )
    assert spark.streams.active == []
