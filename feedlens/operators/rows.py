"""General-purpose operators: deduplication, top-k and sampling per group, and lookup joins."""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    first,
    inline,
    lit,
    pmod,
    struct,
    xxhash64,
)

from feedlens.session import shuffle_partitions, unless_set

_BYTES_PER_FIELD = 8
_SAMPLE_ROWS_PER_BOUNDARY = 100

# Without this a small batch would be cached, and then written, as one part per shuffle partition.
_COALESCE_CACHED_PARTITIONS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


def deduplicate_by(rows: DataFrame, *keys: str) -> DataFrame:
    """Keep one row per ``keys``. Rows that share the keys must be exact duplicates.

    Partial aggregation removes duplicates before the shuffle, and only the keys are compared.
    """
    first_values = (
        first(name).alias(name) for name in rows.columns if name not in keys
    )
    return rows.groupBy(*keys).agg(*first_values)


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns behind a generator so that filter pushdown cannot re-evaluate them."""
    values = struct(*(value.alias(name) for name, value in columns.items()))
    # A projection is compiled, whereas a generator would interpret these expressions.
    computed = rows.withColumn("_computed", values)
    return computed.select("*", inline(array("_computed"))).drop("_computed")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions, and unpersist them on exit."""
    with unless_set(rows.sparkSession, _COALESCE_CACHED_PARTITIONS):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    size: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the first ``size`` rows of each group, numbered from 1 in the column ``rank``.

    Spark limits each task to ``size`` rows per group before the shuffle, so a skewed group never
    lands whole on one task. It does so only up to a configured ``size`` threshold; above that,
    groups are salted and each salt bucket is limited first.
    """
    spark = rows.sparkSession
    if size > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        row_hash = xxhash64(
            *(name for name, dtype in rows.dtypes if "map<" not in dtype)
        )
        salted_window = Window.partitionBy(
            *keys, pmod(row_hash, shuffle_partitions(spark))
        ).orderBy(*order_by)
        rows = rows.withColumn(rank, F.row_number().over(salted_window)).filter(
            col(rank) <= size
        )
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(rank, row_number).filter(col(rank) <= size)


def sample_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    id_columns: Sequence[str],
    size: int,
    seed: int,
) -> DataFrame:
    """Sample up to ``size`` rows per group uniformly without replacement, numbered in ``seq``.

    The sample depends only on the seed and ``id_columns``, so it is deterministic across
    partitionings and task retries.
    """
    sample_hash = xxhash64(lit(seed).cast("long"), *id_columns)
    sampled = top_n_per_group(
        rows.withColumn("_lot", sample_hash),
        keys,
        ["_lot", *id_columns],
        size,
        rank="seq",
    )
    return sampled.drop("_lot")


def range_bucket_id(
    rows: DataFrame, order_by: Sequence[Column], num_buckets: int
) -> Column:
    """Return a 0-based bucket id for roughly equal ranges of the integer ``order_by`` columns.

    Runs a job that samples rows to pick the boundaries. No bucket is empty unless there are too
    few rows.
    """
    sort_key = array(*(column.cast("long") for column in order_by))
    hash_ordered = rows.select(sort_key.alias("place")).orderBy(xxhash64("place"))
    samples = sorted(
        row.place for row in hash_ordered.take(_SAMPLE_ROWS_PER_BOUNDARY * num_buckets)
    )
    boundaries = [
        samples[len(samples) * i // num_buckets]
        for i in range(1, num_buckets)
        if samples
    ]
    return sum(
        ((sort_key >= lit(boundary)).cast("int") for boundary in boundaries), lit(0)
    )


def is_broadcastable(rows: DataFrame, row_count: int | None = None) -> bool:
    """Count narrow, fixed-width rows and check whether they fit within the broadcast threshold."""
    row_count = rows.count() if row_count is None else row_count
    estimated_bytes = row_count * _BYTES_PER_FIELD * (len(rows.columns) + 1)
    return estimated_bytes <= _broadcast_threshold(rows.sparkSession)


def broadcast_if_small(rows: DataFrame, row_count: int | None = None) -> DataFrame:
    """Count narrow, fixed-width rows and add a broadcast hint if they fit within the threshold.

    Intended for a checkpoint, whose size Spark does not know when it plans a join. Pass
    ``row_count`` if it is already known, to save a job.
    """
    return broadcast(rows) if is_broadcastable(rows, row_count) else rows


def _broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** " kmgtp".index(unit)


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Apply a null-safe inner or left-sided join to a lookup table with one row per key.

    ``rows`` may be heavily skewed. Adaptive execution splits a skewed key across tasks only if both
    sides come straight from a shuffle, which a ``lookup`` just grouped by the key would not. The
    null-safe comparison hashes differently from that grouping, which forces the shuffle.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return rows.join(lookup.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def filter_to_key_range(rows: DataFrame, reference: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose ``key`` lies between its minimum and maximum in ``reference``.

    Runs a job to find that range, which lets Parquet predicate pushdown skip most of a large table.
    """
    min_key, max_key = reference.agg(F.min(key), F.max(key)).first()
    return rows.filter(col(key).between(min_key, max_key))
