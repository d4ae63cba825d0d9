"""Test the CLI using the shared Spark session."""

from pathlib import Path

import pytest

from feedlens import catalog, cli
from feedlens.sources.topics import FolderTopic
from tests.support import assert_rows, expected_job_result, read_rows, write_tables


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Provide a function that runs a CLI command, checks its exit status and returns its output."""
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)

    def run_command(*args, status: int = 0) -> str:
        assert cli.main([str(arg) for arg in args]) == status
        captured = capsys.readouterr()
        return captured.out + captured.err

    return run_command


def test_list_shows_every_job_with_description(run):
    lines = [line.split(maxsplit=1) for line in run("list").splitlines()]
    assert [name for name, _ in lines] == list(catalog.discover_jobs())


def test_every_job_is_documented():
    guide = (Path(__file__).parents[1] / "JOBS.md").read_text(encoding="utf-8")
    assert [name for name in catalog.discover_jobs() if f"`{name}`" not in guide] == []


def test_produce_process_compact_and_show(spark, run, awkward_dir, tmp_path):
    topic_dir, results_dir, archive_dir = (
        tmp_path / name for name in ("topic", "results", "archive")
    )
    run(
        "produce",
        awkward_dir,
        topic_dir,
        tmp_path / "report",
        "--once",
        "--batch-size",
        5,
    )
    assert "reddit_analysis, batch 0" in run(
        "process", topic_dir, results_dir, archive_dir, "--once"
    )
    assert "files_after" in run("compact", archive_dir)
    assert "files_after" in run("compact", tmp_path / "report", "--job", "producer")
    superseded_paths = run("superseded", "parquet_sink", archive_dir).splitlines()
    assert all(str(archive_dir) in path for path in superseded_paths)
    assert "record_count" in run(
        "show", "stats_analysis", results_dir / "stats_analysis"
    )

    pool_sizes = expected_job_result("polling_cycle_report", awkward_dir)[
        "pool_size"
    ].to_pylist()
    archived_df = catalog.TOPIC_JOBS["parquet_sink"].read(spark, str(archive_dir))
    assert archived_df.count() == sum(min(5, size) for size in pool_sizes)


def test_poll_records_cycle_when_all_requests_fail(run, tmp_path):
    run("register", tmp_path, "not a url=reddit")
    run("poll", tmp_path, "--dataset", "no url either", "--once")
    for table in ("api_responses", "dataset_files"):
        assert [row["status"] for row in read_rows(tmp_path, table)] == [None]
    assert len(read_rows(tmp_path, "poll_cycles")) == 1


def test_register_upserts_endpoints_by_url(run, tmp_path):
    run("register", tmp_path, "a?page=2=reddit", "b=rss", "b=rss")
    run("register", tmp_path, "b=news_api", " B =wikipedia")
    with pytest.raises(ValueError, match="exactly one type"):
        run("register", tmp_path, "c=reddit", "c=rss")
    source_by_url = {
        row["url"]: row["source_type"] for row in read_rows(tmp_path, "feed_endpoints")
    }
    assert source_by_url == {"a?page=2": "reddit", "b": "news_api", " B ": "wikipedia"}


def test_search_ranks_stories_by_total_term_weight(run, tmp_path):
    titles = ("Storm warning", "Harbor storm", "Quiet river")
    records = [
        {"record_id": n, "source": "reddit", "title": title}
        for n, title in enumerate(titles)
    ]
    run(
        "index",
        write_tables(tmp_path / "tables", feed_records=records),
        tmp_path / "index",
    )
    lines = run("search", tmp_path / "index", "STORM", "harbor").splitlines()
    assert [line.split("|")[1].strip() for line in lines if "|" in line] == [
        "record_id",
        "1",
        "0",
    ]


def test_replay_and_follow(spark, run, awkward_dir, tmp_path):
    run("replay", awkward_dir, tmp_path / "topic", "--send-time", 5)
    run("follow", "topic_health", tmp_path / "topic", tmp_path / "health", "--once")
    health_df = catalog.TOPIC_JOBS["topic_health"].read(spark, f"{tmp_path}/health")
    sent_count = FolderTopic(f"{tmp_path}/topic").read(spark).count()
    assert sum(row.messages for row in health_df.collect()) == sent_count
    assert sent_count == len(read_rows(awkward_dir, "feed_records"))


def test_batch_commands(spark, run, awkward_dir, tmp_path):
    run("run", "trending_words", awkward_dir, "--output", tmp_path / "trends")
    trends_df = spark.read.parquet(f"{tmp_path}/trends")
    assert_rows(trends_df, expected_job_result("trending_words", awkward_dir))

    run("backfill", awkward_dir, tmp_path / "stats", "--day", "2025-03-11")
    partitions = [path.name for path in tmp_path.glob("stats/event_date=*")]
    assert partitions == ["event_date=2025-03-11"]

    (tmp_path / "lines.txt").write_text("hello hello")
    assert "|hello|2 " in run("word-count", tmp_path / "lines.txt", tmp_path / "counts")


def test_run_applies_job_parameters_and_rejects_unknown_ones(run, awkward_dir):
    forecast = run(
        "run", "forecast_source_volume", awkward_dir, "--set", "day=2025-03-12"
    )
    assert "2025-03-12" in forecast and "2025-03-09" not in forecast
    with pytest.raises(SystemExit, match=r"takes \['seed', 'size'\], not \['rows'\]"):
        run("run", "sample_records", awkward_dir, "--set", "rows=5")


def test_daily_run_reports_missing_input(run, tmp_path):
    assert "not ready: there is no table" in run(
        "daily", tmp_path, tmp_path / "out", status=1
    )
