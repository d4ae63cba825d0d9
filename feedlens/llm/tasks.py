"""Helpers for running NumPy code on Arrow batches in Spark tasks, in bounded-size chunks."""

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

T = TypeVar("T")
Batches = Iterator[pa.RecordBatch]

# Small enough that the arrays built from one chunk fit in the CPU cache.
_CHUNK_CHARS = 1 << 17
_CONVERSION_BATCH_ROWS = 256
_COUNTERS_PER_BLOCK = 1024

# Each Arrow batch has several off-heap copies, so Spark's 64 MB default is too large.
_BATCH_BYTES = 1 << 22
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def chunk_by_size(
    items: Iterable[T], size_fn: Callable[[T], int], limit: int
) -> Iterator[list[T]]:
    """Group consecutive items into chunks, yielding each once its total size reaches ``limit``."""
    chunk, chunk_size = [], 0
    for item in items:
        chunk.append(item)
        chunk_size += size_fn(item)
        if chunk_size >= limit:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk


def chunk_texts(texts: Iterable[str | None]) -> Iterator[list[str]]:
    """Group whole texts into cache-sized chunks. Nulls become empty strings."""
    return chunk_by_size(
        (text or "" for text in texts), lambda text: len(text) + 64, _CHUNK_CHARS
    )


def values_of(column: pa.Array) -> Iterator:
    """Yield an Arrow column's values as Python objects, replacing invalid UTF-8 with U+FFFD."""
    is_string = pa.types.is_string(column.type) or pa.types.is_large_string(column.type)
    for start in range(0, len(column), _CONVERSION_BATCH_ROWS):
        chunk = column.slice(start, _CONVERSION_BATCH_ROWS)
        if is_string:
            for raw in chunk.cast(pa.large_binary()).to_pylist():
                yield None if raw is None else raw.decode(errors="replace")
        else:
            yield from chunk.to_pylist()


def iter_rows(batches: Batches) -> Iterator[tuple]:
    """Yield the rows of Arrow batches as tuples."""
    for batch in batches:
        yield from zip(*map(values_of, batch.columns))


def map_texts(func: Callable[[list[str]], Sequence], result_type: str) -> Column:
    """Apply ``func`` to chunks of the ``text`` column. It must return one value per text."""
    _prepare_workers(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def process_partition(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            for texts in chunk_texts(values_of(column)):
                yield pa.array(func(texts), arrow_type)

    return arrow_udf(process_partition, result_type)("text")


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable], schema: str
) -> DataFrame:
    """Run ``func`` per partition. It yields each batch as a sequence of columns in schema order."""
    _prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        return (
            pa.record_batch(list(columns), schema=arrow_schema)
            for columns in func(batches)
        )

    return df.mapInArrow(process_partition, schema)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Run ``func`` per partition on an iterator of tuples, for rows with long texts or files."""

    def process_partition(batches: Batches) -> Iterator:
        for chunk in chunk_by_size(
            func(iter_rows(batches)), _estimate_bytes, _BATCH_BYTES
        ):
            yield zip(*chunk)

    return map_batches(df, process_partition, schema)


def sum_counters(
    df: DataFrame, count_fn: Callable[[Batches], np.ndarray], size: int
) -> np.ndarray:
    """Sum, element-wise, the ``size`` integer counters that ``count_fn`` returns per partition.

    Only nonzero counters are shuffled, in blocks that are summed on the executors. The driver thus
    collects at most 8 bytes per counter, regardless of row or task count. Empty input gives zeros.
    """
    shape = -(-size // _COUNTERS_PER_BLOCK), _COUNTERS_PER_BLOCK

    def count_partition(batches: Batches) -> Iterator:
        counters = count_fn(batches)
        indices = np.flatnonzero(counters).astype(np.int32)
        blocks, starts = np.unique(indices // _COUNTERS_PER_BLOCK, return_index=True)
        offsets = np.append(starts, len(indices))
        yield blocks, *(
            pa.ListArray.from_arrays(offsets, x) for x in (indices, counters[indices])
        )

    def merge_counts(batches: Batches) -> Iterator:
        sums = np.zeros(shape, np.int64)
        for batch in batches:
            np.add.at(
                sums.ravel(),
                *(column.flatten().to_numpy() for column in batch.columns[1:]),
            )
        blocks = np.flatnonzero(sums.any(axis=1))
        yield blocks, [sums[block].tobytes() for block in blocks]

    sparse = map_batches(
        df, count_partition, "block INT, places ARRAY<INT>, amounts ARRAY<BIGINT>"
    )
    dense = map_batches(
        sparse.repartition("block"), merge_counts, "block BIGINT, sums BINARY"
    )
    totals = np.zeros(shape, np.int64)
    for block, sums in iter_rows(dense.toArrow().to_batches()):
        totals[block] = np.frombuffer(sums, np.int64)
    return totals.ravel()[:size]


def _estimate_bytes(value: object) -> int:
    """Estimate the size in bytes of a row or value, including strings nested in structs."""
    if isinstance(value, tuple):
        return sum(map(_estimate_bytes, value)) + 256
    return len(value) if hasattr(value, "__len__") else 8


def _prepare_workers(spark: SparkSession) -> None:
    """Cap the Arrow batch size if unset, and let workers import from an uninstalled checkout."""
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, _BATCH_BYTES)
    environment = spark.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    repo_root = str(Path(__file__).resolve().parents[2])
    if repo_root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, repo_root])
