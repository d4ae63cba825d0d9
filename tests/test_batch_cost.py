"""Test that micro-batch I/O depends only on the batch's rows, not on how long the stream has run."""

from functools import partial
from pathlib import Path

import pyarrow.dataset as ds
import pytest

from feedlens.catalog import TOPIC_JOBS
from feedlens.schemas import TABLE_SCHEMAS
from feedlens.sources.results import BatchTable
from feedlens.sources.topics import FolderTopic
from tests.support import (
    arrow_table,
    write_parquet_atomically,
    message_rows,
    record,
    run_concurrently,
)

NUM_BATCHES = 40
JOBS = ("resend_filter", "story_pickups", "word_totals", "story_catalog", "leaderboard")


def count_rows_in_files(files) -> int:
    return ds.dataset(
        [str(file).removeprefix("file://") for file in files]
    ).count_rows()


@pytest.fixture(scope="module")
def costs(spark, tmp_path_factory):
    """Count the rows in all stored files scanned and the rows written, per job and micro-batch."""
    scanned_files = {name: [] for name in JOBS}
    root = tmp_path_factory.mktemp("costs")
    original_scan = BatchTable._scan

    def scan_and_track_files(table, *patterns):
        df = original_scan(table, *patterns)
        scanned_files[Path(table.path).relative_to(root).parts[0]] += df.inputFiles()
        return df

    def measure_batch_costs(name: str, session) -> list[tuple[int, int]]:
        topic_dir = root / name / "topic"
        output_dir = root / name / "output"
        topic_dir.mkdir(parents=True)
        messages_df = FolderTopic(str(topic_dir)).stream(session)
        output = TOPIC_JOBS[name].start(
            messages_df, str(output_dir), trigger="0 seconds"
        )
        batch_costs, existing_files = [], set()
        for day in range(NUM_BATCHES):
            make_record = partial(
                record, day * 86400 + 43200, title="Storm", content="Harbor storm"
            )
            rows = message_rows(
                [make_record(source="news_api"), make_record(source="reddit")], 2 * day
            )
            write_parquet_atomically(
                topic_dir, arrow_table(TABLE_SCHEMAS["feed_messages"], rows)
            )
            output.query.processAllAvailable()
            new_files = set(output_dir.rglob("*.parquet")) - existing_files
            batch_costs.append(
                (
                    count_rows_in_files(scanned_files[name]),
                    count_rows_in_files(new_files),
                )
            )
            existing_files |= new_files
            scanned_files[name].clear()
        output.query.stop()
        return batch_costs

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(BatchTable, "_scan", scan_and_track_files)
        tasks = {name: partial(measure_batch_costs, name) for name in JOBS}
        return run_concurrently(spark, tasks, {"spark.sql.shuffle.partitions": "1"})


@pytest.mark.parametrize("name", JOBS)
def test_rows_read_and_written_are_constant_across_batches(costs, name):
    first_cost, *later_costs = costs[name].result()
    assert first_cost[1] > 0 and later_costs == [first_cost] * (NUM_BATCHES - 1)
