"""Test SimHash near-duplicate grouping against a brute-force reference."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from feedlens.llm import jobs, simhash
from tests.llm.corpus import (
    ODD_ROWS,
    documents,
    executed_plan,
    random_prose,
    with_conflicting_columns,
)
from tests.support import assert_rows, data_dir, frame, read_rows


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    starts = range(max(len(words) - 3, 1) if words else 0)
    shingles = (" ".join(words[start : start + 4]).encode() for start in starts)
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, seed=42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parents[max_root] = min_root
    return {node: find_root(node) for node in nodes}


def close_pairs(fingerprints_by_id: dict, max_distance: int = 4):
    pairs = combinations(fingerprints_by_id, 2)
    return (
        (a, b)
        for a, b in pairs
        if ((fingerprints_by_id[a] ^ fingerprints_by_id[b]) % 2**64).bit_count()
        <= max_distance
    )


def fingerprints(spark, values):
    return frame(spark, "fingerprint BIGINT", [(value,) for value in values])


def flip_random_bits(rng: random.Random, bits: int, count: int) -> int:
    return bits ^ sum(1 << bit for bit in rng.sample(range(64), count))


def test_groups_match_brute_force_on_shared_documents(spark):
    folder = data_dir("sf0.01")
    fingerprints_by_id = {
        row["doc_id"]: fingerprint(row["text"])
        for row in read_rows(folder, "documents")
    }
    roots = components(fingerprints_by_id, close_pairs(fingerprints_by_id))
    assert (
        len(set(roots.values()))
        < len(set(fingerprints_by_id.values()))
        < len(fingerprints_by_id)
    )
    expected = [
        (doc_id, f"{bits:016x}", roots[doc_id])
        for doc_id, bits in fingerprints_by_id.items()
    ]
    assert_rows(jobs.simhash_groups(spark, folder), expected)


@pytest.mark.parametrize("distance", [0, 1, 3, 4, 5])
def test_components_match_brute_force_at_each_hamming_distance(spark, distance):
    rng = random.Random(distance)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(400))]
    neighbours = [
        flip_random_bits(rng, bits, distance + n % 2) for n, bits in enumerate(centres)
    ]
    values = {to_signed_int64(bits) for bits in (*centres, *neighbours, 2**63 + 2**31)}
    edges = simhash.find_spanning_edges(fingerprints(spark, values), distance).collect()
    expected = close_pairs({value: value for value in values}, distance)
    assert components(values, edges) == components(values, expected)


def test_assigned_anchors_are_exactly_the_codewords_within_radius(spark):
    bits = random.Random(0).getrandbits(64)
    assignments = simhash.assign_anchors(
        fingerprints(spark, [to_signed_int64(bits)]), 4
    ).collect()
    for half, radius in ((0, 3), (1, 2)):
        word = bits >> 32 * half & (2**31 - 1)
        flips = (
            indices
            for size in range(radius + 1)
            for indices in combinations(range(31), size)
        )
        hamming_ball = {word ^ sum(1 << bit for bit in indices) for indices in flips}
        positions = {
            neighbour: [bit + 1 for bit in range(31) if neighbour >> bit & 1]
            for neighbour in hamming_ball
        }
        codewords = {
            neighbour
            for neighbour in hamming_ball
            if np.bitwise_xor.reduce(positions[neighbour]) == 0
        }
        half_assignments = [row for row in assignments if row.anchor % 2 == half]
        assert sorted(
            row.anchor // 2 for row in half_assignments if not row.is_host
        ) == sorted(codewords)
        (nearest_codeword,) = (
            row.anchor // 2 for row in half_assignments if row.is_host
        )
        assert (nearest_codeword ^ word).bit_count() <= 1


def test_shuffle_fan_out_per_fingerprint_is_bounded(spark, monkeypatch):
    rng = random.Random(0)
    fingerprints_df = fingerprints(
        spark, {to_signed_int64(rng.getrandbits(64)) for _ in range(1000)}
    )
    monkeypatch.setattr(simhash, "map_batches", lambda tiles_df, *_: tiles_df)
    assert simhash.find_spanning_edges(fingerprints_df).count() < 25 * 1000


@pytest.mark.parametrize("distance", range(1, 8))
def test_finds_close_pairs_for_any_split_of_differing_bits_between_halves(
    spark, distance
):
    rng, pairs = random.Random(distance), []
    for lower_half_flips in range(distance + 1):
        for _ in range(300):
            bits = rng.getrandbits(64)
            positions = rng.sample(range(32), lower_half_flips) + rng.sample(
                range(32, 64), distance - lower_half_flips
            )
            pairs.append(
                (
                    to_signed_int64(bits),
                    to_signed_int64(
                        bits ^ sum(1 << position for position in positions)
                    ),
                )
            )
    values = {value for pair in pairs for value in pair}
    edges = simhash.find_spanning_edges(fingerprints(spark, values), distance).collect()
    assert components(values, edges) == components(values, pairs)


@pytest.mark.parametrize("grid", [(1, 3), (4, 1), (3, 2)])
def test_finds_close_pairs_for_any_tile_grid(spark, monkeypatch, grid):
    rng = random.Random(0)
    centres = [rng.getrandbits(64) for _ in range(1000)]
    pairs = [
        (to_signed_int64(bits), to_signed_int64(flip_random_bits(rng, bits, 4)))
        for bits in centres
    ]
    values = {value for pair in pairs for value in pair}
    fingerprints_df = fingerprints(spark, values)
    anchors_df = simhash.assign_anchors(fingerprints_df, 4).select("anchor").distinct()
    grids_df = anchors_df.select("anchor", *(lit(size).cast("long") for size in grid))
    monkeypatch.setattr(
        simhash, "_grids", lambda *_: grids_df.toDF("anchor", "rows", "columns")
    )
    edges = simhash.find_spanning_edges(fingerprints_df).collect()
    assert components(values, edges) == components(values, pairs)


def test_skewed_anchor_is_tiled_and_edge_count_is_bounded(spark):
    rng = random.Random(0)
    values = {
        to_signed_int64(flip_random_bits(rng, 12345, rng.randint(1, 7)))
        for _ in range(900)
    }
    fingerprints_df = fingerprints(spark, values)
    assert simhash._grids(fingerprints_df, 4, 16).agg(F.max("rows")).first()[0] > 4
    edges = simhash.find_spanning_edges(fingerprints_df, tile=16).collect()
    pairs = list(close_pairs({value: value for value in values}))
    assert components(values, edges) == components(values, pairs)
    assert len(edges) <= 8 * len(values) < len(pairs) / 4


def test_spanning_forests_preserve_components_when_edge_buffer_fills(monkeypatch):
    monkeypatch.setattr(simhash, "_LINKS_HELD", 16)
    pairs = np.random.default_rng(0).integers(0, 300, (40, 2, 5))
    edges = np.hstack(list(simhash._reduce_to_spanning_forests(iter(pairs)))).T.tolist()
    assert components(range(300), edges) == components(
        range(300), np.hstack(pairs).T.tolist()
    )


def test_groups_edge_case_rows(spark):
    docs_df = with_conflicting_columns(
        documents(spark, ODD_ROWS), "key fingerprint component_id leader"
    )
    roots = {doc_id: doc_id for doc_id, _ in ODD_ROWS} | {1: 0, 2: 0}
    expected = [
        (n, to_signed_int64(fingerprint(text)), roots[n] if text else 0)
        for n, text in ODD_ROWS
    ]
    assert_rows(simhash.find_near_duplicate_groups(docs_df), expected)


def test_grouping_preserves_duplicate_rows_and_rows_with_null_id_or_text(spark):
    text = random_prose(0)
    other_text = random_prose(1)
    rows = [
        (3, text),
        (3, text),
        (None, text),
        (None, other_text),
        (4, None),
        (4, None),
        (5, ""),
    ]
    groups_df = simhash.find_near_duplicate_groups(documents(spark, rows))
    expected = [(3, 3), (3, 3), (None, 3), (None, None), (4, 4), (4, 4), (5, 4)]
    assert_rows(groups_df.drop("fingerprint"), expected)


@pytest.mark.usefixtures("as_on_large_input")
def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    text = random_prose(0, 2000)
    expected_rows = [(2, text), (2, random_prose(1)), (None, random_prose(2)), (7, "")]
    duplicate_rows = [
        (None, text),
        (9, text.upper()),
        (5, f"{text} more"),
        (8, None),
        *expected_rows,
    ]
    extra_columns = "key Key_ fingerprint"
    deduplicated_df = simhash.drop_near_duplicates(
        with_conflicting_columns(
            documents(spark, duplicate_rows + expected_rows), extra_columns
        )
    )
    assert (
        executed_plan(deduplicated_df).split("partial_first(text")[0].count("Exchange")
        == 1
    )
    assert_rows(
        deduplicated_df,
        with_conflicting_columns(documents(spark, expected_rows), extra_columns),
    )


def test_empty_input_returns_no_groups(spark):
    assert simhash.find_near_duplicate_groups(documents(spark, [])).collect() == []
