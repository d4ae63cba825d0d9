"""Helpers for building small test inputs and comparing results."""

import json
import math
import os
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedlens.catalog import load_equivalent_sql
from feedlens.schemas import TABLE_SCHEMAS

# 10 March 2025, 00:00 UTC. Test timestamps are offsets from this, in seconds.
START = 1_741_564_800

# Make Spark plan small inputs like large ones, with many partitions and shuffle joins.
LARGE_INPUT_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def run_concurrently(
    spark: SparkSession,
    tasks: Mapping[str, Callable[[SparkSession], object]],
    settings: Mapping[str, str] | None = None,
) -> dict[str, Future]:
    """Run tasks concurrently in separate Spark sessions and wait for them to finish.

    Running one task at a time would leave most cores idle.
    """

    def run_in_new_session(task: Callable[[SparkSession], object]) -> object:
        session = spark.newSession()
        for key, value in (settings or {}).items():
            session.conf.set(key, value)
        return task(session)

    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            name: pool.submit(run_in_new_session, task) for name, task in tasks.items()
        }


def simulate_executor_loss(spark: SparkSession) -> None:
    """Discard all shuffle output and cached blocks, as Spark does when their executor is lost."""
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def content_words(text: str | None) -> list[str]:
    """Lowercase and tokenize text in pure Python, dropping short tokens and stop words."""
    tokens = re.split(r"[ \t\n\v\f\r]+", (text or "").lower())
    stop_words = {"this", "that", "with", "from", "have", "your"}
    return [token for token in tokens if len(token) > 3 and token not in stop_words]


def data_dir(name: str) -> str:
    """Return the path to a shared test dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def time_at(seconds: float) -> datetime:
    """Return the UTC timestamp ``seconds`` after ``START``."""
    return datetime(1970, 1, 1) + timedelta(seconds=START + seconds)


def arrow_table(schema: str, rows: Iterable[Sequence | dict]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Dicts may omit null columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def frame(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | dict]
) -> DataFrame:
    """Build a DataFrame from rows. ``schema`` is a DDL string or an input table name."""
    return spark.createDataFrame(arrow_table(TABLE_SCHEMAS.get(schema, schema), rows))


def record(seconds: float | None = 0, **fields) -> dict:
    """Build a wire-format record fetched ``seconds`` after ``START`` (no timestamp if None)."""
    return fields if seconds is None else {"timestamp": START + seconds, **fields}


def stored_records(spark: SparkSession, records: Iterable[dict]) -> DataFrame:
    """Build a ``feed_records`` DataFrame with sequential record IDs starting at 0."""
    rows = (
        {"record_id": n, "processing_timestamp": START, **r}
        for n, r in enumerate(records)
    )
    return frame(spark, "feed_records", rows)


def message_rows(values: Iterable[dict | str | None], first_id: int = 0) -> list[tuple]:
    """Build topic message rows one second apart, serializing dict values as JSON."""
    return [
        (
            message_id,
            message_id % 2,
            time_at(message_id),
            json.dumps(value) if isinstance(value, dict) else value,
        )
        for message_id, value in enumerate(values, first_id)
    ]


def messages(spark: SparkSession, values: Iterable[dict | str | None]) -> DataFrame:
    """Build a ``feed_messages`` DataFrame from message values."""
    return frame(spark, "feed_messages", message_rows(values))


def read_rows(folder: str, table: str) -> list[dict]:
    """Read an input table as a list of dicts."""
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def write_tables(folder: Path, **tables: Iterable[Sequence | dict]) -> str:
    """Write all input tables to ``folder`` as Parquet. Unspecified tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_parquet_atomically(folder: Path, table: pa.Table) -> None:
    """Add a Parquet file atomically so that streaming readers never see a partial file."""
    folder.mkdir(parents=True, exist_ok=True)
    name = f"{len(list(folder.iterdir()))}.parquet"
    pq.write_table(table, folder / f"_{name}")
    (folder / f"_{name}").rename(folder / name)


def query_tables(folder: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over a folder of input tables."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def expected_job_result(job_name: str, folder: str) -> pa.Table:
    """Compute a job's expected result by running its equivalent SQL in DuckDB."""
    return query_tables(folder, load_equivalent_sql(job_name))


def _normalize_result(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    types = (
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in table.schema.types
    )
    return table.cast(pa.schema(zip(table.column_names, types)))


def _sort_key(row: Sequence) -> list:
    """Build a sort key that compares floats last, so rounding errors rarely affect row order."""
    values = [None if value != value else value for value in row]
    exact_keys = [
        (v is not None, v) if not isinstance(v, float) else (True, 0) for v in values
    ]
    return [
        exact_keys,
        [v for v in values if isinstance(v, float)],
        [v is None for v in row],
    ]


def sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as sorted tuples, with nulls first and timestamps in UTC."""
    columns = (column.to_pylist() for column in _normalize_result(result).columns)
    return sorted(zip(*columns), key=_sort_key)


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-9)
    return got == wanted


def assert_rows(
    result: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable
) -> None:
    """Assert that the rows match in any order.

    If ``expected`` is a DataFrame or an Arrow table, the schemas must also match.
    """
    actual = _normalize_result(result)
    if isinstance(expected, (DataFrame, pa.Table)):
        expected = _normalize_result(expected)
        assert actual.schema == expected.schema
    else:
        row_dicts = [
            dict(zip(actual.column_names, row, strict=True)) for row in expected
        ]
        expected = pa.Table.from_pylist(row_dicts, actual.schema)
    actual_rows = sorted_rows(actual)
    expected_rows = sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual_rows) == len(expected_rows), (
        actual_rows[len(expected_rows) :][:3],
        expected_rows[len(actual_rows) :][:3],
    )
