"""Test the producer, record replay, sampling and the daily run."""

import json
import logging
import math
import time
from collections import Counter, defaultdict
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from feedlens.operators.rows import sample_per_group
from feedlens.plans import daily, producer, storage, stories
from feedlens.schemas import DATASET, TABLE_SCHEMAS, WIRE_FIELDS
from feedlens.sources.archive import message_archive
from feedlens.sources.tables import LANDING_TABLES, Landing, read_records
from feedlens.sources.topics import FolderTopic
from feedlens.streaming import ingest, runner
from feedlens.streaming.analyses import SOURCE_STATS
from tests.support import (
    START,
    arrow_table,
    assert_rows,
    time_at,
    data_dir,
    expected_job_result,
    write_parquet_atomically,
    query_tables,
    read_rows,
    sorted_rows,
    write_tables,
)

SENT_FIELDS = ("source", "title", "content", "timestamp", "dataset_url")


def finite_or_none(number):
    return number if number is not None and math.isfinite(number) else None


def assert_sampled_from_pools(sent_df, input_dir: str) -> None:
    """Assert small pools are sent in full and in order, and larger ones as 50 distinct records."""
    candidates = expected_job_result("ingest_with_fallback", input_dir).to_pylist()
    candidates.sort(
        key=lambda row: (row["source"] == DATASET, row["fetch_id"], row["position"])
    )
    pools = defaultdict(list)
    batches = defaultdict(list)
    for row in candidates:
        pools[row["cycle_id"]].append(repr([row[name] for name in SENT_FIELDS]))
    for row in sorted(sent_df.toArrow().to_pylist(), key=lambda row: row["seq"]):
        batches[row["cycle_id"]].append(row)
    send_times = {
        row["cycle_id"]: repr(row["send_time"])
        for row in read_rows(input_dir, "poll_cycles")
    }

    assert batches.keys() == pools.keys()
    assert min(map(len, pools.values())) <= 50 < max(map(len, pools.values()))
    for cycle, pool in pools.items():
        metadata = [
            (m["seq"], m["pool_size"], repr(m["producer_timestamp"]))
            for m in batches[cycle]
        ]
        assert metadata == [
            (n + 1, len(pool), send_times[cycle]) for n in range(min(50, len(pool)))
        ]
        sample = [
            repr([message[name] for name in SENT_FIELDS]) for message in batches[cycle]
        ]
        assert sample == pool if len(pool) <= 50 else Counter(sample) <= Counter(pool)


def test_produces_batches_from_shared_tables(spark):
    input_dir = data_dir("sf0.01")
    assert_sampled_from_pools(
        producer.produce_feed_batches(spark, input_dir), input_dir
    )


@pytest.mark.parametrize(
    "job", [producer.produce_feed_batches, ingest.stream_produce_batches]
)
def test_produces_batches_from_edge_case_tables(spark, awkward_dir, job):
    assert_sampled_from_pools(job(spark, awkward_dir), awkward_dir)


def test_producer_applies_batch_config_and_reports_totals(spark, tmp_path, caplog):
    article = {"title": None, "description": "D"}
    landing_dir = write_tables(
        tmp_path / "landing",
        poll_cycles=[(n, 0, 0, 9.5) for n in range(3)],
        feed_endpoints=[("news", "news_api")],
        api_responses=[
            (n, n, "news", 1.0, 200, json.dumps({"articles": [article] * size}))
            for n, size in enumerate((1, 3))
        ],
        dataset_files=[(n, n, "a.csv", 2.0, 200, "a\n1") for n in range(2)],
    )
    topic = FolderTopic(f"{tmp_path}/topic")
    config = producer.BatchRules(batch_size=2, fallback_threshold=3)
    with caplog.at_level(logging.INFO, "feedlens"):
        report_df = producer.produce(Landing.read(spark, landing_dir), topic, config)

    expected = [(0, 1, True, 2, 2), (1, 3, False, 3, 2), (2, 0, True, 0, 0)]
    assert_rows(report_df.drop("producer_id", "run_date"), expected)
    assert (
        "3 cycles, of which 2 fell back and 1 sent nothing; 4 messages sent"
        in caplog.text
    )
    values = [json.loads(row.value) for row in topic.read(spark).collect()]
    timestamps = {"timestamp": 2.0, "producer_timestamp": 9.5}
    assert {
        "source": DATASET,
        "dataset_url": "a.csv",
        "content": {"a": "1"},
        **timestamps,
    } in values


def write_news_landing(landing_dir: Path, times: list[float]) -> str:
    """Write one day of cycles with two articles each, using `times` as fetch and send times."""
    payload = json.dumps(
        {"articles": [{"title": title, "description": "D"} for title in "AB"]}
    )
    return write_tables(
        landing_dir,
        poll_cycles=[(n, 0, time_at(n), seconds) for n, seconds in enumerate(times)],
        feed_endpoints=[("news", "news_api")],
        api_responses=[
            (n, n, "news", seconds, 200, payload) for n, seconds in enumerate(times)
        ],
    )


@pytest.mark.usefixtures("as_on_large_input")
def test_adjacent_cycles_share_a_partition_and_output_is_zstd_compressed(
    spark, tmp_path
):
    landing_dir = write_news_landing(tmp_path / "landing", [START + 0.5] * 128)
    output_dir = tmp_path / "output"
    daily.run_daily(spark, landing_dir, str(output_dir))
    messages = FolderTopic(f"{output_dir}/topic").read(spark).collect()
    assert len(messages) == 256
    assert (
        len(
            {
                (int(row.headers["cycle_id"]) // 64, row.topic_partition)
                for row in messages
            }
        )
        == 2
    )
    files = [
        file
        for name in ("topic", "archive")
        for file in (output_dir / name).rglob("*.parquet")
    ]
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression for file in files
    } == {"ZSTD"}


def test_early_pruning_of_large_pools_yields_same_batches(
    spark, awkward_dir, monkeypatch
):
    expected_df = producer.produce_feed_batches(spark, awkward_dir)
    monkeypatch.setattr(producer, "_CROWDED_POOL", 5)
    assert_rows(producer.produce_feed_batches(spark, awkward_dir), expected_df)


@pytest.mark.parametrize(
    ("articles", "lines", "scans"),
    [(3, 9, [1, 1]), (3, 1200, [1, 2]), (1200, 9, [2, 1])],
)
def test_sampling_rescans_only_oversized_inputs(
    spark, tmp_path, articles, lines, scans
):
    payload = json.dumps({"articles": [{"title": None, "description": "D"}] * articles})
    response = ("news", 1.0, 200, payload)
    file = ("a.csv", 2.0, 200, "a" + "\n1" * lines)
    # Both tables include a duplicate row, a null cycle ID, an unknown cycle ID and a null body.
    keys = [(0, 0), (0, 0), (1, None), (2, 9)]
    landing_dir = write_tables(
        tmp_path / "landing",
        poll_cycles=[(n, 0, 0, 9.5) for n in range(2)],
        feed_endpoints=[("news", "news_api")],
        api_responses=[
            *((*key, *response) for key in keys),
            (3, 1, "news", 1.0, 200, None),
        ],
        dataset_files=[
            *((*key, *file) for key in keys),
            (3, 1, "a.csv", 2.0, 200, None),
        ],
    )
    pools = producer.Pools.gather(Landing.read(spark, landing_dir), f"{tmp_path}/pools")
    sampled_df = pools.draw()
    plan = sampled_df._jdf.queryExecution().optimizedPlan().toString()
    parquet_scans = [line for line in plan.splitlines() if line.endswith("parquet")]
    assert [
        sum(column in scan for scan in parquet_scans) for column in ("items", "body")
    ] == scans

    order_cols = ["is_fallback", "fetch_id", "position"]
    reference_df = sample_per_group(
        pools.records(), ["cycle_id"], order_cols, 50, seed=0
    ).sort(*order_cols)
    expected = [
        (0, seq, row.source) for seq, row in enumerate(reference_df.collect(), 1)
    ]
    assert len(expected) == min(50, articles + lines)
    assert_rows(
        producer.sent_messages(sampled_df).select("cycle_id", "seq", "source"), expected
    )


def test_non_finite_timestamps_are_sent_unchanged(spark, tmp_path):
    times = [math.nan, math.inf, -math.inf]
    sent_df = producer.produce_feed_batches(
        spark, write_news_landing(tmp_path, times)
    ).filter("seq = 1")
    timestamps_df = sent_df.select("cycle_id", "timestamp", "producer_timestamp")
    assert_rows(
        timestamps_df,
        [(cycle, seconds, seconds) for cycle, seconds in enumerate(times)],
    )


def test_producer_timestamp_can_use_wall_clock(spark, tmp_path):
    start_time = time.time()
    config = producer.BatchRules(wall_clock=True)
    message = producer.produce_feed_batches(
        spark, write_news_landing(tmp_path, [5.0]), config
    ).first()
    assert (
        message.timestamp == 5.0
        and start_time <= message.producer_timestamp <= time.time()
    )


def test_streaming_producer_sends_each_cycle_exactly_once(spark, awkward_dir, tmp_path):
    landing_dir = tmp_path / "landing"
    topic = FolderTopic(f"{tmp_path}/topic")
    for name in LANDING_TABLES[1:]:
        write_parquet_atomically(
            landing_dir / f"{name}.parquet",
            pq.read_table(f"{awkward_dir}/{name}.parquet"),
        )
    cycles = read_rows(awkward_dir, "poll_cycles")

    def run_until_caught_up():
        report_dir = f"{tmp_path}/report"
        return ingest.start_producer(
            spark, landing_dir, topic, report_dir, runner.AVAILABLE_NOW
        ).finish()

    write_parquet_atomically(
        landing_dir / "poll_cycles.parquet",
        arrow_table(TABLE_SCHEMAS["poll_cycles"], cycles[::2]),
    )
    run_until_caught_up()
    # Simulate a crash after the batch was sent but before it was committed.
    for commit_file in ("_checkpoint/commits/0", "_checkpoint/commits/.0.crc"):
        (tmp_path / "report" / commit_file).unlink(missing_ok=True)
    next((tmp_path / "report").glob("batches=*")).rename(
        tmp_path / "report" / "_unfinished"
    )
    write_parquet_atomically(
        landing_dir / "poll_cycles.parquet",
        arrow_table(TABLE_SCHEMAS["poll_cycles"], cycles[1::2]),
    )

    assert_rows(
        run_until_caught_up(), expected_job_result("polling_cycle_report", awkward_dir)
    )
    assert_sampled_from_pools(producer.sent_messages(topic.read(spark)), awkward_dir)


def test_replayed_records_round_trip(spark, awkward_dir):
    records = read_rows(awkward_dir, "feed_records")
    for row in records:
        row |= {
            "timestamp": finite_or_none(row["timestamp"]),
            "producer_timestamp": 1741910400.0,
        }
    expected = [
        (row["record_id"], *(row[name] for name in WIRE_FIELDS)) for row in records
    ]
    replayed_df = producer.replay_records_to_topic(spark, awkward_dir)
    assert_rows(replayed_df.drop("value"), expected)
    for row in replayed_df.collect():
        assert set(json.loads(row.value, parse_constant=pytest.fail)) <= set(
            WIRE_FIELDS
        )


def test_sample_per_group_is_uniform(spark):
    df = spark.range(20_000).select("id", floor(col("id") / 10).alias("group"))
    sampled_df = sample_per_group(df, ["group"], ["id"], size=3, seed=1)
    counts = dict(sampled_df.groupBy(col("id") % 10).count().collect())
    # Each position is sampled 600 times on average, with a standard deviation of 20.5.
    assert sum(counts.values()) == 6000
    assert all(abs(counts[position] - 600) < 80 for position in range(10))


def test_daily_samples_depend_on_seed_but_not_partitioning(spark, awkward_dir):
    records_df = read_records(spark, awkward_dir)
    sample = sorted_rows(storage.daily_samples(records_df, size=5, seed=1))
    assert sample == sorted_rows(
        storage.daily_samples(records_df.repartition(7), size=5, seed=1)
    )
    assert sample != sorted_rows(storage.daily_samples(records_df, size=5, seed=2))


def test_daily_samples_contain_entire_group_or_50_records(spark, awkward_dir):
    candidates_sql = """
        SELECT source, make_timestamp(("timestamp" * 1e6)::BIGINT)::DATE, record_id, title, content
        FROM feed_records WHERE "timestamp" >= -62135596800 AND "timestamp" < 253402300800"""
    for input_dir in (awkward_dir, data_dir("sf0.01")):
        candidates = set(sorted_rows(query_tables(input_dir, candidates_sql)))
        sizes = Counter(row[:2] for row in candidates)
        sample = sorted_rows(storage.sample_records(spark, input_dir))
        assert {row[:4] for row in sample} == {
            (*group, n + 1, size)
            for group, size in sizes.items()
            for n in range(min(50, size))
        }
        records = {row[:2] + row[4:] for row in sample}
        assert len(records) == len(sample) and records <= candidates


def test_daily_run_is_idempotent(spark, awkward_dir, tmp_path):
    expected = sorted_rows(expected_job_result("daily_feed_run", awkward_dir))
    assert [row[0] for row in expected] == [date(2025, 3, 10), date(2025, 3, 11)]

    assert_rows(
        daily.run_daily(spark, awkward_dir, str(tmp_path), expected[1][0]), expected[1:]
    )
    assert_rows(daily.run_daily(spark, awkward_dir, str(tmp_path)), expected)
    stats_df = SOURCE_STATS.table(spark, f"{tmp_path}/results/stats_analysis").read()
    assert stats_df.agg(F.sum("record_count")).first()[0] == sum(
        row[-1] for row in expected
    )


class StubBroker:
    """Kafka stub that does not track deliveries and can fail partway through a send."""

    def __init__(self, path: str):
        self.log, self.breaks = FolderTopic(path), False
        Path(path).mkdir()

    def from_start(self):
        return self

    def stream(self, spark):
        return self.log.stream(spark)

    def read(self, spark, deliveries="*"):
        return self.log.read(spark)

    def send(self, messages, delivery=None):
        self.log.send(messages.filter("seq = 1") if self.breaks else messages)
        if self.breaks:
            raise ConnectionError


def test_rerunning_partially_landed_day_sends_every_record_exactly_once(
    spark, tmp_path
):
    run_date = date(2025, 3, 10)
    output_dir = f"{tmp_path}/output"
    for run, num_cycles in enumerate((2, 5, 5)):
        landing_dir = write_news_landing(
            tmp_path / str(run), [START + n for n in range(num_cycles)]
        )
        totals_df = daily.run_daily(spark, landing_dir, output_dir, run_date)
        assert_rows(
            totals_df,
            [(run_date, num_cycles, num_cycles, 0, 2 * num_cycles, 2 * num_cycles)],
        )
    sent_df = producer.sent_messages(FolderTopic(f"{output_dir}/topic").read(spark))
    assert_rows(
        sent_df.select("cycle_id", "seq"),
        [(n, seq) for n in range(5) for seq in (1, 2)],
    )

    revisions_df = stories.story_revisions(spark, f"{output_dir}/archive")
    assert_rows(
        revisions_df,
        [("news_api", title, 1, "D", time_at(0), None, 5) for title in "AB"],
    )
    stats_df = storage.backfill_source_stats(spark, f"{output_dir}/archive")
    assert_rows(
        stats_df.select("grain_minutes", "record_count"),
        [(5, 10), (60, 10), (1440, 10)],
    )


def test_daily_run_resumes_partial_send_and_detects_archive_mismatch(spark, tmp_path):
    landing_dir = write_news_landing(tmp_path / "landing", [START, START + 1])
    output_dir = f"{tmp_path}/output"
    broker = StubBroker(f"{tmp_path}/broker")
    broker.breaks = True
    with pytest.raises(ConnectionError):
        daily.run_daily(spark, landing_dir, output_dir, topic=broker)
    broker.breaks = False
    totals_df = daily.run_daily(spark, landing_dir, output_dir, topic=broker)
    assert_rows(totals_df.select("sent_messages", "archived_rows"), [(4, 4)])

    archive = message_archive(spark, f"{output_dir}/archive")
    archive.replace(archive.next_batch(), archive.read().filter("title = 'A'"))
    with pytest.raises(RuntimeError, match="sent_messages=4, archived_rows=2"):
        daily.run_daily(spark, landing_dir, output_dir, topic=broker)


def test_daily_run_writes_nothing_when_readiness_check_fails(spark, tmp_path):
    landing_dir = Path(write_tables(tmp_path / "landing"))
    (landing_dir / "story_items.parquet").unlink()
    pq.write_table(
        arrow_table("url STRING", []), landing_dir / "feed_endpoints.parquet"
    )
    error_pattern = "lacks source_type; there is no table at .*story"
    with pytest.raises(daily.NotReadyError, match=error_pattern):
        daily.run_daily(spark, str(landing_dir), f"{tmp_path}/output")
    assert not (tmp_path / "output").exists()


def test_daily_run_rejects_output_path_that_is_a_file(spark, empty_dir, tmp_path):
    (tmp_path / "archive").write_text("")
    with pytest.raises(daily.NotReadyError, match="archive is a file"):
        daily.run_daily(spark, empty_dir, str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["archive"]
