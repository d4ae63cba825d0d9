"""DataFrame helpers shared by the corpus operators, using only built-in Spark functions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    inline,
    struct,
    transform,
    xxhash64,
)

from feedlens.sources.folders import stored, work_folder

# Broadcast row limit: about 50 MB for rows with a few fixed-width columns.
_BROADCAST_ROWS = 500_000


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row however often it is referenced."""
    return transform(array(value), lambda x: func(x))[0]


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Expand an expensive struct into top-level columns, replacing any with the same names.

    A generator emits the fields so that predicate pushdown cannot make Spark compute them twice.
    """
    fields = inline(array(struct_col))
    return rows.drop(*rows.select(fields).columns).select("*", fields)


def row_key() -> Column:
    """Return a non-null key that distinguishes documents with a null or duplicate ``doc_id``."""
    return struct(col("doc_id"), xxhash64("text").alias("text_hash"))


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with an existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame as Parquet in the shared folder so that it survives executor loss."""
    return stored(rows, work_folder(rows.sparkSession, label))


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the row count is within the broadcast limit.

    Triggers a count, and assumes a materialized DataFrame with a few fixed-width columns.
    """
    return broadcast(rows) if rows.count() <= _BROADCAST_ROWS else rows
