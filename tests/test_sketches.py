"""Test sketch estimates against exact results computed in plain Python."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from feedlens.plans import sketches
from feedlens.streaming import stories
from tests import awkward
from tests.support import (
    START,
    time_at,
    content_words,
    message_rows,
    read_rows,
    record,
    sorted_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def records() -> list[dict]:
    """Generate edge cases plus enough distinct words, titles and latencies to force estimation."""
    rng = random.Random(0)

    def make_random_word() -> str:
        return f"word{int(10 ** rng.uniform(0, 7))}"

    high_cardinality_records = [
        record(
            rng.choice((0, 60, 60, 86400)),
            source=rng.choice(("reddit", "reddit", "reddit", None)),
            title=f"Title {i // 2}",
            content=" ".join(make_random_word() for _ in range(8)),
            producer_timestamp=START - rng.lognormvariate(0, 2),
        )
        for i in range(40_000)
    ]
    return high_cardinality_records + awkward.make_wire_records(seed=0)


@pytest.fixture(scope="module")
def folder(records, tmp_path_factory) -> str:
    record_rows = (
        {"record_id": n, "processing_timestamp": START, **r}
        for n, r in enumerate(records)
    )
    path = tmp_path_factory.mktemp("sketches")
    return write_tables(
        path, feed_records=record_rows, feed_messages=message_rows(records)
    )


def get_records_with_event_time(folder: str) -> list[tuple]:
    """Return (event time, record) pairs for stored records with a valid event time."""
    rows = (
        row for row in read_rows(folder, "feed_records") if row["timestamp"] is not None
    )
    return [
        (time_at(r["timestamp"] - START), r)
        for r in rows
        if -6.2e10 < r["timestamp"] < 2.53e11
    ]


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def test_approx_distinct_words_at_each_rollup_level(spark, folder):
    groups = defaultdict(list)
    for event_time, row in get_records_with_event_time(folder):
        source = row["source"]
        for key in (
            ("day", source, event_time.date()),
            ("source", source, None),
            ("all", None, None),
        ):
            groups[key] += content_words(row["content"])
    expected = {
        key: (len(words), approx_count(len(set(words))))
        for key, words in groups.items()
        if words
    }
    rows = sorted_rows(sketches.approx_distinct_words(spark, folder))
    assert len(rows) == len(expected) and {row[:3]: row[3:] for row in rows} == expected


def test_latency_quantiles_are_within_rank_error(spark, folder):
    groups = defaultdict(list)
    for event_time, row in get_records_with_event_time(folder):
        if row["producer_timestamp"] is not None and math.isfinite(
            row["producer_timestamp"]
        ):
            groups[row["source"], event_time.date()].append(
                START - row["producer_timestamp"]
            )
    rows = sorted_rows(sketches.approx_latency_quantiles(spark, folder))
    assert len(rows) == len(groups)
    for source, day, count, *estimates, max_latency in rows:
        latencies = sorted(groups[source, day])
        assert (count, max_latency) == (len(latencies), latencies[-1])
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            min_rank = max(1, math.floor((quantile - 0.002) * count))
            max_rank = min(count, math.ceil((quantile + 0.002) * count) + 1)
            assert latencies[min_rank - 1] <= estimate <= latencies[max_rank - 1]


@pytest.mark.parametrize("tasks", [1, 16])
def test_heavy_hitters_include_frequent_and_exclude_rare_words(
    spark, folder, records, tasks
):
    counts = defaultdict(Counter)
    for row in records:
        counts[row["source"]].update(content_words(row.get("content")))
    records_df = spark.read.parquet(f"{folder}/feed_records.parquet")
    rows = sorted_rows(
        sketches.heavy_hitter_words(records_df.repartition(tasks, col("record_id")))
    )
    for source, word, estimate, total in rows:
        assert total == counts[source].total() and counts[source][word] >= 0.001 * total
        assert abs(estimate - counts[source][word]) <= 0.0005 * total
    for source, word_counts in counts.items():
        min_count = 0.002 * word_counts.total()
        assert {w for w in word_counts if word_counts[w] >= min_count} <= {
            r[1] for r in rows if r[0] == source
        }


def test_stream_approx_distinct_titles(spark, folder):
    groups = defaultdict(list)
    for event_time, row in get_records_with_event_time(folder):
        groups[
            event_time.replace(minute=0, second=0, microsecond=0), row["source"]
        ].append(row["title"])
    expected = {
        key: (len(titles), approx_count(len(set(titles) - {None, ""})))
        for key, titles in groups.items()
    }
    rows = sorted_rows(stories.stream_approx_distinct_titles(spark, folder))
    assert (
        len(rows) == len(expected)
        and {(row[0], row[2]): row[3:] for row in rows} == expected
    )
