"""Test the sliced operators against plain Python, with a skewed key spanning many slices."""

import random
import statistics
from collections import Counter
from itertools import accumulate, groupby

import pytest
from pyspark.sql.functions import col

from feedlens.operators import sequences
from tests.support import assert_rows, frame

pytestmark = pytest.mark.usefixtures("as_on_large_input")

SCHEMA = "key STRING, time INT, id INT, value INT"
ORDER_COLUMNS = ["time", "id"]


@pytest.fixture(params=[(0, 8), (1, 37)], ids=["long slices", "short slices"])
def rows(request, configure) -> list[tuple]:
    """Generate skewed rows: about half share a hot key, and most of those share a time."""
    seed, num_slices = request.param
    configure("spark.sql.shuffle.partitions", str(num_slices))
    rng = random.Random(seed)
    keys = ["hot"] * 6 + [None, "", "a", "b", "c"]
    value, generated_rows = 0, []
    for row_id in range(200):
        value = value if rng.random() < 0.8 else rng.choice((None, -1, 0, 5))
        generated_rows.append(
            (rng.choice(keys), rng.choice((3, 3, 3, 1, 9)), row_id, value)
        )
    return [*generated_rows, ("alone", 0, 200, None)]


def group_and_sort_by_key(rows: list[tuple]) -> list[list[tuple]]:
    keys = {row[0] for row in rows}
    return [
        sorted((row for row in rows if row[0] == key), key=lambda r: r[1:3])
        for key in keys
    ]


def test_with_previous_adds_previous_row_per_key(spark, rows):
    lagged_df = sequences.with_previous(
        frame(spark, SCHEMA, rows), ["key"], ORDER_COLUMNS, ["id", "value"]
    )
    expected = [
        (row[2], *(previous_row[2:] if previous_row else (None, None)))
        for group in group_and_sort_by_key(rows)
        for previous_row, row in zip([None, *group], group)
    ]
    assert_rows(
        lagged_df.select("id", "previous.*").toDF("id", "before", "value"), expected
    )


def test_running_max_skips_nulls(spark, rows):
    def max_ignoring_nulls(acc, x):
        return max((value for value in (acc, x) if value is not None), default=None)

    df = frame(spark, SCHEMA, rows)
    result_df = sequences.with_running_max(
        df, ["key"], ORDER_COLUMNS, col("value"), "most"
    )
    expected = [
        (row[2], running_max)
        for group in group_and_sort_by_key(rows)
        for row, running_max in zip(
            group, accumulate((row[3] for row in group), max_ignoring_nulls)
        )
    ]
    assert_rows(result_df.select("id", "most"), expected)


def test_running_sum_without_partition_keys(spark, rows):
    result_df = sequences.with_running_sum(
        frame(spark, SCHEMA, rows), [], ORDER_COLUMNS, col("id"), "sum"
    )
    ids = [row[2] for row in sorted(rows, key=lambda row: row[1:3])]
    assert_rows(result_df.select("id", "sum"), zip(ids, accumulate(ids)))


def test_collapse_runs_groups_consecutive_equal_values(spark, rows):
    df = frame(spark, SCHEMA, rows).withColumn("weight", col("id") * 2)
    runs_df = sequences.collapse_runs(
        df, ["key"], ORDER_COLUMNS, "value", sums=["weight"]
    )
    expected = []
    for group in group_and_sort_by_key(rows):
        runs = [list(run) for _, run in groupby(group, key=lambda row: row[3])]
        for run_number, (run, next_run) in enumerate(zip(runs, [*runs[1:], None]), 1):
            ids = [row[2] for row in run]
            boundary_ids = (ids[0], ids[-1], next_run and next_run[0][2])
            expected.append(
                (
                    run[0][0],
                    run_number,
                    run[0][3],
                    *boundary_ids,
                    len(ids),
                    2 * sum(ids),
                )
            )
    boundary_ids = (col(name)["id"].alias(name) for name in ("first", "last", "next"))
    assert_rows(
        runs_df.select("key", "run", "value", *boundary_ids, "length", "weight"),
        expected,
    )


def test_exact_median(spark, rows):
    values = [(key, float(row_id % 13)) for key, _, row_id, _ in rows]
    counts = [(*pair, count) for pair, count in Counter(values).items()]
    counts_df = frame(spark, "key STRING, value DOUBLE, count BIGINT", counts)
    keys = {key for key, _ in values}
    expected = [
        (key, statistics.median(v for k, v in values if k == key)) for key in keys
    ]
    assert_rows(sequences.exact_median(counts_df, ["key"], "value"), expected)
