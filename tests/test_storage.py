"""Test result tables, the archive and topics."""

import os
import time
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, concat, lit

from feedlens.operators import wire
from feedlens.plans import storage, stories
from feedlens.schemas import TABLE_SCHEMAS
from feedlens.sources import folders, topics
from feedlens.sources.archive import Archive, message_archive
from feedlens.sources.results import BatchTable, TimePartitionedTable, latest_by
from feedlens.sources.tables import read_records, read_table
from feedlens.sources.topics import FolderTopic, KafkaTopic, topic_at
from feedlens.streaming import feed, runner
from feedlens.streaming.runner import AVAILABLE_NOW
from tests.support import (
    arrow_table,
    assert_rows,
    time_at,
    expected_job_result,
    frame,
    write_parquet_atomically,
    message_rows,
    record,
    sorted_rows,
    stored_records,
)

KEY_VALUE_SCHEMA = "key STRING, value INT"
ID_SOURCE_SCHEMA = "id BIGINT, source STRING"


def corrupt_parquet_files(paths: list[str]) -> None:
    """Corrupt every Parquet file under the given directories so that reading it fails."""
    assert paths
    for path in paths:
        for file in Path(path).rglob("*.parquet"):
            file.write_text("not Parquet")


def test_batch_table_commits_idempotently_and_compacts_separately(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, latest_by("key"))
    assert_rows(table.read(), [])
    table.seed(frame(spark, KEY_VALUE_SCHEMA, [("seed", -1), (None, -1)]))
    for batch_id in range(5):
        table.commit(
            batch_id,
            frame(
                spark,
                KEY_VALUE_SCHEMA,
                [(None, batch_id), (f"own {batch_id}", batch_id)],
            ),
        )
    table.commit(4, frame(spark, KEY_VALUE_SCHEMA, [("again", 0)]))
    table.seed(frame(spark, KEY_VALUE_SCHEMA, [("again", 0)]))

    expected = [
        ("seed", -1),
        (None, 4),
        *((f"own {batch_id}", batch_id) for batch_id in range(5)),
    ]
    assert_rows(table.read(), expected)
    assert spark.read.parquet(table.path).count() == 12 and table.superseded() == []

    table.compact(keep_batches=2)
    corrupt_parquet_files(table.superseded())
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 3
    assert_rows(table.read(), expected)
    table.compact()
    reopened_table = BatchTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, latest_by("key")
    )
    assert reopened_table.next_batch() == 5
    assert_rows(spark.read.parquet(table.path).select("key", "value"), expected)


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    table.commit(0, frame(spark, KEY_VALUE_SCHEMA, [("a", 1)]))
    failing_df = spark.range(8).selectExpr(
        "'b' AS key", "CAST(7 / (id - 7) AS INT) AS value"
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.commit(1, failing_df)
    assert not table.has(1)
    assert_rows(table.read(), [("a", 1)])


def test_small_batch_writes_one_file_regardless_of_shuffle_partitions(
    spark, tmp_path, configure
):
    configure("spark.sql.shuffle.partitions", "100")
    table = TimePartitionedTable(spark, str(tmp_path), "time DOUBLE", "time")
    for batch_id, num_rows in enumerate((1, 500)):
        batch_df = spark.range(num_rows, numPartitions=1).select(
            col("id").cast("double").alias("time")
        )
        table.insert_new(batch_id, batch_df.distinct(), ["time"])
    assert table.read().count() == 500 and len(table.read_newest().inputFiles()) == 1


def test_time_lookup_prunes_day_partitions(spark, tmp_path):
    def make_time_df(*seconds):
        return frame(spark, "time DOUBLE", [(float(value),) for value in seconds])

    table = TimePartitionedTable(spark, str(tmp_path), "time DOUBLE", "time")
    edge_case_times = ("nan", "inf", "-inf", -5, 1e300)
    day_starts = [day * 86400 for day in range(1, 101)]
    table.commit(0, make_time_df(*day_starts, *edge_case_times))
    corrupt_parquet_files([path for path in tmp_path.glob("*/day=100")])
    assert_rows(
        table.read_near(make_time_df(*day_starts[:99])), make_time_df(*day_starts[:99])
    )
    assert_rows(table.read_near(make_time_df(86399), margin=1), make_time_df(86400))
    assert_rows(
        table.read_near(make_time_df(*edge_case_times)), make_time_df(*edge_case_times)
    )
    assert (
        table.read_near(make_time_df()).isEmpty()
        and table.read_near(make_time_df(1e9)).isEmpty()
    )


def test_record_store_merge_is_idempotent(spark, awkward_dir, tmp_path):
    messages_df = read_table(spark, awkward_dir, "feed_messages")
    store = storage.RecordStore(spark, str(tmp_path))
    for batch_df in (messages_df.filter("message_id < 200"), messages_df, messages_df):
        store.load(read_records(spark, awkward_dir))
        store.merge(batch_df)
    assert_rows(
        store.read(), expected_job_result("merge_messages_into_archive", awkward_dir)
    )


def test_catalog_upsert_is_idempotent_per_batch(spark, awkward_dir, tmp_path):
    sightings_df = wire.decode(read_table(spark, awkward_dir, "feed_messages"))
    catalog = stories.catalog_table(spark, str(tmp_path))
    stories.initialize_catalog(catalog, read_records(spark, awkward_dir))
    for batch_id in (0, 1, 1, 0):
        stories.upsert_sightings(
            catalog, batch_id, sightings_df.filter(col("message_id") % 2 == batch_id)
        )
    assert_rows(
        catalog.read(), expected_job_result("upsert_story_catalog", awkward_dir)
    )


def test_backfill_overwrites_only_target_date_partition(spark, tmp_path):
    def backfill_daily_counts(times, day=None):
        records_df = stored_records(spark, (record(seconds) for seconds in times))
        stats_df = storage.backfill_stats(records_df, str(tmp_path), day).read()
        assert_rows(spark.read.parquet(str(tmp_path)), stats_df)
        return sorted_rows(
            stats_df.filter("grain_minutes = 1440").select("event_date", "record_count")
        )

    first_day = date(2025, 3, 10)
    second_day = date(2025, 3, 11)
    assert backfill_daily_counts([0, 86399.5, 86400]) == [
        (first_day, 2),
        (second_day, 1),
    ]
    assert backfill_daily_counts([0, 86400, 86401, 172800], second_day) == [
        (first_day, 2),
        (second_day, 2),
    ]
    assert backfill_daily_counts([], first_day) == [(second_day, 2)]


def test_failed_replace_preserves_existing_directory(spark, tmp_path):
    (tmp_path / "day" / "old").mkdir(parents=True)
    with pytest.raises(Exception, match="missing"):
        folders.replace(spark, f"{tmp_path}/missing", str(tmp_path), "day")
    assert (tmp_path / "day" / "old").exists()


@pytest.fixture
def archive(spark, tmp_path) -> Archive:
    """Create an archive with four small files for each of five sources."""
    sample_archive = Archive(spark, str(tmp_path), ID_SOURCE_SCHEMA)
    sources = lit(["007", "a/b c%", None, "x" * 300, "reddit"])
    df = spark.range(200, numPartitions=4).withColumn("source", sources[col("id") % 5])
    sample_archive.append(df)
    return sample_archive


def test_read_by_source_prunes_other_partitions(archive, tmp_path):
    for reddit_file in tmp_path.glob("*/source=reddit/*.parquet"):
        reddit_file.write_text("not Parquet")
    assert_rows(archive.read("007"), [(n, "007") for n in range(0, 200, 5)])
    assert archive.read("x" * 300).count() == 40
    assert archive.read("7").isEmpty()


def test_compaction_preserves_rows_and_is_idempotent(spark, archive):
    original_rows = sorted_rows(archive.read())
    assert_rows(archive.compact().select("files_before", "files_after"), [(4, 1)] * 5)
    assert len(archive.read().inputFiles()) == 5
    assert len(list(Path(*archive.superseded()).rglob("*.parquet"))) == 20
    assert_rows(archive.compact().select("files_before", "files_after"), [(1, 1)] * 5)
    assert_rows(archive.read(), original_rows)

    archive.append(frame(spark, ID_SOURCE_SCHEMA, [(200, "007")]))
    assert ("007", 2, 1) in sorted_rows(archive.compact())
    assert len(archive.read().inputFiles()) == 5
    assert_rows(archive.read(), [*original_rows, (200, "007")])


def test_append_accounts_for_writes_from_another_instance(spark, archive):
    other_instance = Archive(spark, archive.path, ID_SOURCE_SCHEMA)
    other_instance.append(frame(spark, ID_SOURCE_SCHEMA, [(200, "007")]))
    other_instance.compact()
    archive.append(frame(spark, ID_SOURCE_SCHEMA, [(201, "007")]))
    assert other_instance.read().count() == 202


def follow(archive: Archive, output_dir: Path, source: str | None = None):
    """Stream the archive until caught up and return all rows received so far."""
    stream_df = archive.stream(str(output_dir), source)
    return runner.start_appending(
        stream_df, "follower", str(output_dir), AVAILABLE_NOW
    ).finish()


def test_batch_and_stream_readers_need_only_compacted_files(
    spark, archive, tmp_path_factory
):
    original_rows = sorted_rows(archive.read())
    archive.compact()
    corrupt_parquet_files(archive.superseded())
    parquet_df = spark.read.parquet(archive.path)
    assert len(parquet_df.inputFiles()) == 5
    assert_rows(parquet_df.select("id", "full_source"), original_rows)
    assert parquet_df.filter("source = 'a/b c%'").count() == 40
    assert_rows(archive.read(), original_rows)
    assert_rows(follow(archive, tmp_path_factory.mktemp("new")), original_rows)


def test_streams_read_each_row_exactly_once_across_compactions(
    spark, archive, tmp_path_factory
):
    early_stream_dir, late_stream_dir = (
        tmp_path_factory.mktemp(name) for name in ("early", "late")
    )
    follow(archive, early_stream_dir)
    for row_id in (200, 201):
        archive.append(
            frame(spark, ID_SOURCE_SCHEMA, [(row_id, "reddit"), (-row_id, "007")])
        )
        archive.compact()
        follow(archive, late_stream_dir, "reddit")
    archive.append(frame(spark, ID_SOURCE_SCHEMA, [(202, "reddit")]))
    assert_rows(follow(archive, early_stream_dir), archive.read())
    assert_rows(follow(archive, late_stream_dir, "reddit"), archive.read("reddit"))


def test_compaction_uses_target_file_size(archive, tmp_path):
    original_rows = sorted_rows(archive.read())
    file_sizes = [
        path.stat().st_size for path in tmp_path.glob("*/source=reddit/*.parquet")
    ]
    assert ("reddit", 4, 2) in sorted_rows(
        archive.compact(file_bytes=2 * min(file_sizes))
    )
    assert_rows(archive.read(), original_rows)


def test_compaction_skips_files_above_target_size(archive):
    assert_rows(
        archive.compact(file_bytes=1).select("files_before", "files_after"),
        [(4, 4)] * 5,
    )
    assert archive.superseded() == []


@pytest.mark.parametrize("renames", [0, 1, 2])
def test_interrupted_compaction_preserves_all_rows(
    spark, archive, monkeypatch, renames
):
    successful_publishes = iter([folders.publish] * renames)

    def simulate_crash(*_):
        raise InterruptedError

    archive.append(frame(spark, ID_SOURCE_SCHEMA, [(200, "007")]))
    original_rows = sorted_rows(archive.read())
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            folders,
            "publish",
            lambda *paths: next(successful_publishes, simulate_crash)(*paths),
        )
        archive.compact()
    assert_rows(archive.read(), original_rows)
    archive.compact()
    assert_rows(
        spark.read.parquet(archive.path).select("id", "full_source"), original_rows
    )


def test_compaction_aborts_on_row_count_mismatch(archive, monkeypatch):
    original_write = Archive._write
    monkeypatch.setattr(
        Archive,
        "_write",
        lambda self, df, folder: original_write(self, df.filter("id != 5"), folder),
    )
    with pytest.raises(RuntimeError, match="would change row counts"):
        archive.compact()
    assert archive.read().count() == 200


def test_stream_can_start_on_empty_archive(spark, tmp_path):
    archive = Archive(spark, f"{tmp_path}/archive", "source STRING, id BIGINT")
    stream_df = archive.stream(f"{tmp_path}/follower", "007")
    query = stream_df.writeStream.format("memory").queryName("followed").start()
    archive.append(frame(spark, ID_SOURCE_SCHEMA, [(1, "007"), (2, "8")]))
    query.processAllAvailable()
    assert_rows(spark.table("followed"), [("007", 1)])


def test_stream_appends_to_archive_after_compaction(spark, tmp_path):
    topic = FolderTopic(f"{tmp_path}/topic")
    archive_dir = f"{tmp_path}/archive"
    archive = message_archive(spark, archive_dir)
    messages_df = frame(spark, "value STRING, n INT", [('{"source":"a"}', 1)])
    for batch_index in range(3):
        topic.send(messages_df.select("value", topics.headers_from("n")))
        feed.start_archive(topic.stream(spark), archive_dir, AVAILABLE_NOW).finish()
        if batch_index == 1:
            assert_rows(archive.compact(), [("a", 2, 1)])
            corrupt_parquet_files(archive.superseded())
    assert (
        archive.read("a").select("message_id").distinct().count()
        == archive.read().count()
        == 3
    )
    with pytest.raises(ValueError, match="filled by a stream"):
        archive.append(archive.read())


def test_file_with_old_modification_time_is_still_archived(spark, tmp_path):
    topic = FolderTopic(f"{tmp_path}/topic")
    for file_index, age_seconds in enumerate((0, 30 * 86400)):
        rows = message_rows([record()] * 5, first_id=5 * file_index)
        write_parquet_atomically(
            tmp_path / "topic", arrow_table(TABLE_SCHEMAS["feed_messages"], rows)
        )
        os.utime(
            tmp_path / "topic" / f"{file_index}.parquet",
            (time.time() - age_seconds,) * 2,
        )
        output = feed.start_archive(
            topic.stream(spark), f"{tmp_path}/archive", AVAILABLE_NOW
        )
        archived_df = output.finish()
    assert_rows(
        archived_df.select("message_id"), [(message_id,) for message_id in range(10)]
    )


def test_replay_batches_by_message_id_when_arrival_times_tie(spark, tmp_path):
    topic = FolderTopic(str(tmp_path))
    messages_df = frame(
        spark, "feed_messages", [(n, 0, time_at(0), "{}") for n in reversed(range(90))]
    )
    snapshots = [
        sorted_rows(topic.read(spark).select("message_id"))
        for _ in topic.replay(messages_df, 3)
    ]
    assert snapshots == [[(n,) for n in range(size)] for size in (30, 60, 90)]


def test_send_is_idempotent_per_delivery_name(spark, tmp_path):
    topic = FolderTopic(str(tmp_path))
    for days in (["mon"], ["mon", "tue"]):
        rows = [(f"{day} of {len(days)}", day) for day in days]
        sent_df = frame(spark, "value STRING, day STRING", rows)
        topic.send(sent_df.select("*", topics.headers_from("day")), col("day"))
    received_df = topic.read(spark).select("value", topics.header("day", "STRING"))
    assert_rows(received_df, [("mon of 1", "mon"), ("tue of 2", "tue")])


def test_topic_at_parses_uris():
    assert topic_at("s3a://feeds/topic") == FolderTopic("s3a://feeds/topic")
    servers = "one:9092,two:9092"
    assert topic_at(f"kafka://{servers}") == KafkaTopic(servers, "web-data-stream")
    topic = topic_at("kafka://one:9092/feeds?startingOffsets=earliest")
    assert (
        topic.read_options()["subscribe"] == topic.write_options()["topic"] == "feeds"
    )
    assert topic.read_options()["startingOffsets"] == "earliest"


def test_kafka_defaults():
    topic = KafkaTopic("broker:9092")
    assert topic.read_options()["startingOffsets"] == "latest"
    assert topic.from_start().read_options()["startingOffsets"] == "earliest"
    assert topic.write_options() == {
        "kafka.bootstrap.servers": "broker:9092",
        "topic": "web-data-stream",
        "kafka.acks": "all",
        "kafka.retries": "3",
        "kafka.max.in.flight.requests.per.connection": "1",
    }


def test_messages_round_trip_through_kafka_connector_schema(spark):
    sent_df = frame(spark, "value STRING, seq INT", [('{"title":"é🙂"}', 4)])
    kafka_sink_df = topics.to_kafka(sent_df.select("value", topics.headers_from("seq")))
    headers_type = "array<struct<key:string,value:binary>>"
    assert kafka_sink_df.dtypes == [("value", "binary"), ("headers", headers_type)]
    kafka_source_df = kafka_sink_df.withColumns(
        {
            "partition": lit(2),
            "offset": lit(7),
            "timestamp": lit("2025-03-10 00:00:01Z").cast("timestamp"),
            "headers": concat("headers", "headers"),
        }
    )
    received_df = (
        topics.from_kafka(kafka_source_df)
        .select("*", topics.header("seq", "INT"))
        .drop("headers")
    )
    assert_rows(received_df, [((2 << 48) + 7, 2, time_at(1), '{"title":"é🙂"}', 4)])
