"""Co-occurrence counts for members of sets, such as words in titles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from feedlens.operators.rows import join_lookup
from feedlens.session import shuffle_partitions

# Each row explodes into at most _BLOCK_SIZE ** 2 pairs.
_BLOCK_SIZE = 256


def frequent_pairs(
    memberships: DataFrame, min_support: int = 2, max_ratio: int | None = None
) -> DataFrame:
    """Return exact counts for the member pairs that co-occur in at least ``min_support`` sets.

    ``memberships`` has one row per ``set_id`` and ``member``. The result has ``member_a`` and
    ``member_b`` in sort order, and the number of sets containing each (``sets_a``, ``sets_b``) and
    both (``shared``). If set, ``max_ratio`` caps the ratio between the two members' frequencies.

    Infrequent members are pruned first. Large sets are then split into blocks, block pairs are
    distributed across tasks, and pair counts are partially aggregated before the shuffle.
    """
    frequencies = memberships.groupBy("member").agg(count("*").alias("sets"))
    eligible = join_lookup(
        memberships, frequencies.filter(col("sets") >= min_support), ["member"]
    )
    # Each group is one input set, so the collected list is bounded by that set's size.
    members = sort_array(collect_list(struct("member", "sets"))).alias("members")
    sets = eligible.groupBy("set_id").agg(members).filter(size("members") > 1)

    first, second = col("first"), col("second")
    is_candidate = first["member"] < second["member"]
    if max_ratio is not None:
        min_frequency = least(first["sets"], second["sets"])
        is_candidate &= (
            greatest(first["sets"], second["sets"]) <= max_ratio * min_frequency
        )
    pairs = (
        _block_pairs(sets)
        .select(explode("left").alias("first"), "right")
        .select("first", explode("right").alias("second"))
        .filter(is_candidate)
    )
    pair_counts = pairs.groupBy(
        first["member"].alias("member_a"),
        second["member"].alias("member_b"),
        first["sets"].alias("sets_a"),
        second["sets"].alias("sets_b"),
    ).agg(count("*").alias("shared"))
    return pair_counts.filter(col("shared") >= min_support)


def _block_pairs(sets: DataFrame) -> DataFrame:
    """Pair each block of a set with itself and every later block, then repartition evenly."""

    def slice_block(start_col: str) -> Column:
        return F.slice("members", col(start_col), _BLOCK_SIZE)

    def explode_starts(first_start: Column) -> Column:
        return explode(sequence(first_start, size("members"), lit(_BLOCK_SIZE)))

    tiles = sets.withColumn("row", explode_starts(lit(1))).withColumn(
        "column", explode_starts(col("row"))
    )
    block_pairs = tiles.select(
        xxhash64("set_id", "row", "column").alias("tile"),
        slice_block("row").alias("left"),
        slice_block("column").alias("right"),
    )
    # An explicit partition count stops AQE from coalescing small partitions before the explode.
    return block_pairs.repartition(shuffle_partitions(sets.sparkSession), "tile")
