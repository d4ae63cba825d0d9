"""SimHash near-duplicate detection, using an exact similarity join on covering-code anchor points.

Every 31-bit word is within one bit of exactly one Hamming codeword, its home anchor. Any word
within ``t`` bits of it is therefore within ``1 + t`` bits of that anchor, so anchors can serve as
join keys (Afrati et al., 2014). Two close words need not be replicated to each other's home anchors:
they also match at the home anchor of their midpoint, which requires far less replication.

Over all 64 bits, replication would still be too high. However, fingerprints within 4 bits differ in
at most 2 bits of the lower half or at most 1 bit of the upper half. Each half therefore has its own
2**26 anchors and its own threshold, giving a replication factor of about 24 with no missed pairs.
"""

import json
from collections.abc import Iterator
from functools import reduce
from itertools import combinations, repeat
from operator import xor

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    floor,
    from_json,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    struct,
    when,
    xxhash64,
)

from feedlens.llm.frames import (
    broadcast_if_small,
    materialize,
    row_key,
    unique_column_name,
)
from feedlens.llm.tasks import Batches, map_batches, map_texts
from feedlens.llm.words import concat_ranges
from feedlens.operators.graphs import connected_components
from feedlens.operators.rows import join_lookup
from feedlens.session import shuffle_partitions

_CODE_BITS = 31
_COVERING_RADIUS = 1

_SAMPLES_PER_TILE = 16
_PAIRS_PER_BATCH = 1 << 19
_LINKS_HELD = 1 << 19


def simhash(shingle_words: int = 4, seed: int = 42) -> Column:
    """Compute the 64-bit SimHash of ``text``: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, A-Z is lowercased, and duplicate shingles are counted. Text
    with fewer than ``shingle_words`` words is a single shingle. Null or blank text has fingerprint 0.
    """

    def compute_fingerprint(text: str) -> int:
        words = text.encode().lower().split()
        shifted = (words[offset:] for offset in range(min(shingle_words, len(words))))
        shingles = map(b" ".join, zip(*shifted))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), "<u8")
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        return int.from_bytes(
            np.packbits(bit_counts > len(hashes) // 2), "little", signed=True
        )

    return map_texts(
        lambda texts: [compute_fingerprint(text) for text in texts], "BIGINT"
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each (``doc_id``, ``text``) row.

    Documents are connected if the Hamming distance between their fingerprints is at most
    ``max_distance``. ``component_id`` is the minimum ``doc_id`` in the connected component.

    Texts are never truncated. Null, empty and blank texts share fingerprint 0 and are matched like
    any other. Duplicate rows are preserved. ``component_id`` is null only if every ``doc_id`` in the
    component is null. Other columns are ignored, and empty input yields empty output.
    """
    fingerprints, leaders = _compute_fingerprints_and_leaders(
        docs, shingle_words, max_distance
    )
    return join_lookup(fingerprints, leaders, ["fingerprint"]).select(
        "key.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicate_groups`` group, with all its columns.

    The row with the minimum ``doc_id`` is kept. Ties are broken by text hash, and arbitrarily if
    both the id and the hash are equal.
    """
    _, leaders = _compute_fingerprints_and_leaders(docs, shingle_words, max_distance)
    key = unique_column_name(docs, "key")
    leader_keys = leaders.select(col("leader").alias(key)).distinct()
    # Match the key types exactly so that the join reuses the deduplication shuffle.
    keyed = docs.withColumn(key, row_key().cast(leader_keys.schema[key].dataType))
    deduplicated = keyed.dropDuplicates([key])
    return deduplicated.join(leader_keys, key, "left_semi").drop(key)


def _compute_fingerprints_and_leaders(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return ``key`` and ``fingerprint`` per row, and the group's ``leader`` key per fingerprint."""
    hashed = docs.select(
        row_key().alias("key"), simhash(shingle_words).alias("fingerprint")
    )
    fingerprints = materialize(hashed, "fingerprints")
    sort_key = struct(col("key.doc_id").isNull().alias("unnamed"), "key")
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first")),
        "classes",
    )
    edges = materialize(
        find_spanning_edges(distinct.select("fingerprint"), max_distance), "links"
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    members = distinct.join(components, "fingerprint", "left").withColumn(
        "component", coalesce("component", "fingerprint")
    )
    leaders = members.groupBy("component").agg(F.min("first")["key"].alias("leader"))
    return fingerprints, join_lookup(members, leaders, ["component"]).select(
        "fingerprint", "leader"
    )


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int = 4, tile: int = 4096
) -> DataFrame:
    """Return edges (``a``, ``b``) that give distinct fingerprints the same components as all close pairs.

    Each task emits only a spanning forest of the pairs it finds. Skewed anchors are salted into a
    grid of tiles, each with about ``tile`` hosts and ``tile`` non-hosts. This spreads the work across
    tasks while still comparing each host with every other fingerprint at that anchor.
    """
    if not 0 <= max_distance <= 7:
        raise ValueError("max_distance must be between 0 and 7")
    # Repartition explicitly: rows are about to be exploded, so tasks must not be sized by input bytes.
    repartitioned = fingerprints.repartition(
        shuffle_partitions(fingerprints.sparkSession), "fingerprint"
    )
    grids = broadcast_if_small(
        materialize(_grids(fingerprints, max_distance, tile), "anchor-grids")
    )
    assignments = join_lookup(
        assign_midpoint_anchors(repartitioned, max_distance), grids, ["anchor"], "left"
    )

    rows = coalesce("rows", lit(1))
    columns = coalesce("columns", lit(1))
    salt = F.hash("fingerprint")
    is_host = col("is_host")
    # Hosts use the first buckets and non-hosts the last. One is shared; most anchors have only that one.
    num_buckets = rows + columns - 1
    bucket = when(is_host, pmod(salt, rows)).otherwise(rows - 1 + pmod(salt, columns))
    paired_buckets = sequence(lit(0), when(is_host, num_buckets).otherwise(rows) - 1)
    # A tile is a pair of buckets, and only the lower-numbered bucket supplies its hosts.
    tile_id = least(bucket, "other_lane") * num_buckets + greatest(bucket, "other_lane")
    is_tile_host = is_host & (bucket <= col("other_lane"))
    # The lowest bit sorts a tile's hosts after its non-hosts. The next 32 bits hold the anchor.
    sort_key = (
        shiftleft(tile_id, 33) + shiftleft("anchor", 1) + is_tile_host.cast("long")
    )
    tiles = (
        assignments.withColumn("other_lane", explode(paired_buckets))
        .select(sort_key.alias("place"), "fingerprint")
        .repartition(shiftright("place", 1))
        .sortWithinPartitions("place")
    )
    return map_batches(
        tiles,
        lambda batches: _reduce_to_spanning_forests(
            _find_close_pairs(batches, max_distance)
        ),
        "a BIGINT, b BIGINT",
    )


def assign_midpoint_anchors(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Assign fingerprints to midpoint anchors, returning ``fingerprint``, ``anchor`` and ``is_host``.

    Every close pair shares an anchor where at least one of the two is a host. The threshold of each
    fingerprint half is split in two, rounding down for hosts and up for non-hosts.
    """
    thresholds = _split_distance_threshold(max_distance)
    # The distance that splits into half of each of these thresholds, rounded up.
    midpoint_distance = (
        sum((threshold + 1) // 2 for threshold in thresholds) + len(thresholds) - 1
    )
    anchor, home = col("anchor"), col("home")
    threshold = lit(thresholds)[anchor % 2]
    # Words one bit apart would match at both home anchors, so only the greater one is needed.
    should_replicate = when(threshold == 1, anchor > home).otherwise(anchor != home)
    is_host = col("distance") <= _COVERING_RADIUS + floor(threshold / 2)
    return (
        assign_anchors(fingerprints, midpoint_distance)
        .filter(col("is_host") | should_replicate)
        .select("fingerprint", "anchor", is_host.alias("is_host"))
    )


def assign_anchors(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Assign each fingerprint to its home anchor as a host, and to all anchors in range as a non-host.

    Returns ``fingerprint``, ``anchor``, ``is_host``, the Hamming ``distance`` to the anchor, and
    ``home``, the fingerprint's nearest anchor in the same half.
    """
    masks_by_half = [
        _build_anchor_masks(_COVERING_RADIUS + threshold)
        for threshold in _split_distance_threshold(max_distance)
    ]
    # The nearest anchor is listed twice; the first entry produces the host row.
    masks_json = json.dumps(
        [[[masks[0], *masks] for masks in half] for half in masks_by_half]
    )
    mask_table = from_json(lit(masks_json), "ARRAY<ARRAY<ARRAY<BIGINT>>>")
    word = expr(f"shiftrightunsigned(fingerprint, 32 * half) & {(1 << _CODE_BITS) - 1}")
    halves = fingerprints.withColumn(
        "half", explode(lit(list(range(len(masks_by_half)))))
    )
    anchor_masks = mask_table[col("half")][_syndrome(col("word"))]

    def compute_anchor(mask: Column) -> Column:
        return col("word").bitwiseXOR(mask) * 2 + col("half")

    return (
        halves.withColumn("word", word)
        .withColumn("home", compute_anchor(anchor_masks[0]))
        .select("*", posexplode(anchor_masks).alias("number", "flip"))
        .select(
            "fingerprint",
            compute_anchor(col("flip")).alias("anchor"),
            (col("number") == 0).alias("is_host"),
            bit_count("flip").alias("distance"),
            "home",
        )
    )


def _split_distance_threshold(max_distance: int) -> list[int]:
    """Return the threshold for each required half. Every close pair satisfies at least one."""
    return [
        threshold
        for threshold in (max_distance // 2, (max_distance - 1) // 2)
        if threshold >= 0
    ]


def _syndrome(word: Column) -> Column:
    """Compute the XOR of the one-based positions of a word's set bits, which is 0 for codewords."""
    parity_checks = (
        (weight, sum(1 << bit for bit in range(_CODE_BITS) if (bit + 1) & weight))
        for weight in (1, 2, 4, 8, 16)
    )
    return sum(
        bit_count(word.bitwiseAND(mask)) % 2 * weight for weight, mask in parity_checks
    )


def _build_anchor_masks(radius: int) -> list[list[int]]:
    """For each syndrome, list the XOR masks of up to ``radius`` bits that yield a codeword, nearest first."""
    masks = [[] for _ in range(_CODE_BITS + 1)]
    for num_bits in range(radius + 1):
        for bits in combinations(range(_CODE_BITS), num_bits):
            masks[reduce(xor, (bit + 1 for bit in bits), 0)].append(
                sum(1 << bit for bit in bits)
            )
    return masks


def _grids(fingerprints: DataFrame, max_distance: int, tile: int) -> DataFrame:
    """Estimate the host (``rows``) and non-host (``columns``) bucket counts per skewed ``anchor``.

    The estimate only affects load balancing, not correctness.
    """
    sample_interval = max(tile // _SAMPLES_PER_TILE, 1)
    sampled = fingerprints.filter(
        pmod(xxhash64("fingerprint"), lit(sample_interval)) == 0
    )

    def estimate_buckets(condition: Column) -> Column:
        return greatest(ceil(count_if(condition) * sample_interval / tile), lit(1))

    return (
        assign_midpoint_anchors(sampled, max_distance)
        .groupBy("anchor")
        .agg(
            estimate_buckets(col("is_host")).alias("rows"),
            estimate_buckets(~col("is_host")).alias("columns"),
        )
        .filter(greatest("rows", "columns") > 1)
    )


def _rebatch_by_tile(batches: Batches) -> Iterator[np.ndarray]:
    """Rebatch the sorted keys and their fingerprints so that no tile spans two batches."""
    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        last_tile_start = np.searchsorted(buffer[0], buffer[0, -1] & ~1)
        yield buffer[:, :last_tile_start]
        buffer = buffer[:, last_tile_start:]
    yield buffer


def _find_close_pairs(batches: Batches, max_distance: int) -> Iterator[np.ndarray]:
    """Yield close pairs by comparing each host with all preceding rows in its tile, in bounded blocks."""
    for sort_keys, fingerprints in _rebatch_by_tile(batches):
        host_indices = np.flatnonzero(sort_keys & 1)
        tile_starts = np.searchsorted(sort_keys, sort_keys[host_indices] - 1)
        pair_counts = host_indices - tile_starts
        block_starts = (
            np.flatnonzero(np.diff(np.cumsum(pair_counts) // _PAIRS_PER_BATCH)) + 1
        )
        for block in np.split(np.arange(len(host_indices)), block_starts):
            a = np.repeat(fingerprints[host_indices[block]], pair_counts[block])
            b = fingerprints[concat_ranges(tile_starts[block], pair_counts[block])]
            distance = np.bitwise_count((a ^ b).view(np.uint64))
            is_close = (distance > 0) & (distance <= max_distance)
            yield np.stack([a[is_close], b[is_close]])


def _reduce_to_spanning_forests(pairs: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Reduce a stream of pairs to spanning forests, buffering a bounded number of edges."""
    buffer = [np.empty((2, 0), np.int64)]
    num_edges = 0
    for block in pairs:
        buffer.append(block)
        num_edges += block.shape[1]
        if num_edges > _LINKS_HELD:
            forest = _link_to_component_min(np.hstack(buffer))
            if forest.shape[1] > _LINKS_HELD // 2:
                yield forest
                forest = forest[:, :0]
            buffer, num_edges = [forest], forest.shape[1]
    yield _link_to_component_min(np.hstack(buffer))


def _link_to_component_min(pairs: np.ndarray) -> np.ndarray:
    """Return an edge from each node to the minimum node in its component, excluding self-loops."""
    nodes, node_indices = np.unique(pairs.ravel(), return_inverse=True)
    edges = node_indices.reshape(2, -1)
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    return np.stack([nodes, nodes[roots]])[:, nodes != nodes[roots]]
