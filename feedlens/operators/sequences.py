"""Order-dependent operators that stay parallel under heavy key skew.

A plain window sends all rows of a key to one task. Here the rows are first range-partitioned by
(keys, order_by) into *slices* of roughly equal size, so a hot key spans many slices even if all its
rows have the same timestamp. The window then runs within each slice. Only a slice's boundary rows
are shuffled by key, and a key has at most two of those per slice.

Every plan is linear after one range shuffle. Nothing reads the slices twice, so it does not matter
that Spark picks their bounds from a random sample. Later shuffles send each slice to its own task,
which keeps the tasks balanced and produces few, large shuffle blocks.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    first,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    pmod,
    spark_partition_id,
    struct,
    when,
)

from feedlens.operators.rows import join_lookup
from feedlens.session import shuffle_partitions

_SLICE, _ON_EDGE, _TASK = _ROUTING = ("_slice", "_on_edge", "_task")


def _split_into_slices(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    partitioned = rows.repartitionByRange(
        shuffle_partitions(rows.sparkSession), *keys, *order_by
    )
    return _repartition_by_slice(partitioned.withColumn(_SLICE, spark_partition_id()))


def _repartition_by_slice(rows: DataFrame) -> DataFrame:
    """Repartition to one slice per task, for ``_slice_window``."""
    return rows.repartitionById(shuffle_partitions(rows.sparkSession), _SLICE)


def _slice_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys, _SLICE)


def _repartition_boundary_rows(
    rows: DataFrame, keys: Sequence[str], is_boundary: Column
) -> DataFrame:
    """Co-locate each key's boundary rows for ``_boundary_window``; others stay in their slice."""
    num_partitions = shuffle_partitions(rows.sparkSession)
    partition_id = when(
        is_boundary, pmod(F.hash(lit(0), *keys), num_partitions)
    ).otherwise(col(_SLICE))
    return rows.withColumns(
        {_ON_EDGE: is_boundary, _TASK: partition_id}
    ).repartitionById(num_partitions, _TASK)


def _boundary_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys, _ON_EDGE, _TASK)


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Add the struct ``previous``: ``columns`` of the key's preceding row, null for its first row.

    ``order_by`` must be unique within a key.
    """
    value = struct(*columns)
    slice_window = _slice_window(keys).orderBy(*order_by)
    sliced = _split_into_slices(rows, keys, order_by).withColumns(
        {
            "previous": lag(value).over(slice_window),
            "_last": lead(_SLICE).over(slice_window).isNull(),
        }
    )
    repartitioned = _repartition_boundary_rows(
        sliced, keys, col("previous").isNull() | col("_last")
    )
    previous = coalesce(
        "previous", lag(value).over(_boundary_window(keys).orderBy(*order_by))
    )
    return repartitioned.withColumn("previous", previous).drop(*_ROUTING, "_last")


def with_running_max(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_column: str,
) -> DataFrame:
    """Add the running maximum of ``value`` per key, including the current row and its ties."""
    return _with_running_aggregate(
        rows, keys, order_by, value, output_column, F.max, greatest
    )


def with_running_sum(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_column: str,
) -> DataFrame:
    """Add the running sum of a non-null ``value`` per key, including the current row and ties."""

    def add(slice_sum: Column, offset: Column) -> Column:
        return slice_sum + coalesce(offset, lit(0))

    return _with_running_aggregate(
        rows, keys, order_by, value, output_column, F.sum, add
    )


def _with_running_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_column: str,
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Combine each slice's running aggregate with earlier slices' total, via its last row."""
    slice_window = _slice_window(keys).orderBy(*order_by)
    sliced = _split_into_slices(rows, keys, order_by).withColumns(
        {
            output_column: aggregate(value).over(slice_window),
            "_last": lead(_SLICE).over(slice_window).isNull(),
        }
    )
    is_last = col("_last")
    preceding_window = (
        _boundary_window(keys)
        .orderBy(_SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix = when(is_last, aggregate(col(output_column)).over(preceding_window))
    with_prefix = _repartition_by_slice(
        _repartition_boundary_rows(sliced, keys, is_last).withColumn("_carried", prefix)
    )
    total = combine(col(output_column), F.max("_carried").over(_slice_window(keys)))
    return with_prefix.withColumn(output_column, total).drop(
        *_ROUTING, "_last", "_carried"
    )


def collapse_runs(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_column: str,
    sums: Sequence[str] = (),
) -> DataFrame:
    """Return one row per maximal run of a key's consecutive rows with equal ``value_column``.

    Besides the keys and the value, a run has: ``run``, its 1-based number within the key;
    ``first``, ``last`` and ``next``, the ``order_by`` columns of its first row, its last row and
    the row after it; ``length``; and the sum of each column in ``sums``. ``order_by`` must be
    unique within a key. Values are compared with null-safe equality.
    """
    sort_key = struct(*order_by)
    segment_number = col("_piece")
    totals = [F.sum(name).alias(name) for name in ("length", *sums)]

    def is_run_start(window: WindowSpec) -> Column:
        return (
            ~lag(struct(value_column)).over(window).eqNullSafe(struct(value_column))
        ).cast("long")

    # A segment, numbered in ``_piece``, is the part of a run that lies in one slice.
    slice_window = _slice_window(keys).orderBy(*order_by)
    segments = (
        _split_into_slices(
            rows.select(*keys, *order_by, value_column, *sums), keys, order_by
        )
        .withColumns(
            {
                "_starts": is_run_start(slice_window),
                "next": lead(sort_key).over(slice_window),
            }
        )
        .withColumns({"_piece": F.sum("_starts").over(slice_window), "length": lit(1)})
        .groupBy(*keys, _SLICE, "_piece")
        .agg(
            first(value_column).alias(value_column),
            F.min(sort_key).alias("first"),
            F.max(sort_key).alias("last"),
            max_by("next", sort_key).alias("next"),
            *totals,
        )
    )

    # Use the first and last segments of the slices to count the runs preceding each slice.
    repartitioned = _repartition_boundary_rows(
        segments, keys, (segment_number == 1) | col("next").isNull()
    )
    boundary_window = _boundary_window(keys).orderBy(_SLICE, "_piece")
    with_offsets = repartitioned.withColumns(
        {
            "_starts": when(
                segment_number == 1, is_run_start(boundary_window)
            ).otherwise(segment_number - 1),
            "next": coalesce("next", lead("first").over(boundary_window)),
        }
    ).withColumn(
        "_before", when(segment_number == 1, F.sum("_starts").over(boundary_window) - 1)
    )

    run_number = F.max("_before").over(_slice_window(keys)) + segment_number
    numbered = _repartition_by_slice(with_offsets).withColumn("run", run_number)
    return numbered.groupBy(*keys, "run").agg(
        first(value_column).alias(value_column),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        max_by("next", _SLICE).alias("next"),
        *totals,
    )


def exact_median(
    counts: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Compute the ``median`` per key from one row per distinct value with its ``count``.

    Unlike Spark's ``median``, this never holds all values of a key in one task's memory.
    """
    group_sizes = counts.groupBy(*keys).agg(F.sum("count").alias("_size"))
    ranked = with_running_sum(counts, keys, [value_column], col("count"), "_through")
    running_count = col("_through")
    group_size = col("_size")
    spans_midpoint = (2 * running_count >= group_size) & (
        2 * (running_count - col("count")) <= group_size
    )
    median_rows = join_lookup(ranked, group_sizes, keys).filter(spans_midpoint)
    return median_rows.groupBy(*keys).agg(avg(value_column).alias("median"))
