"""Test frequent pairs, PageRank and connected components against brute-force results."""

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from feedlens.operators import graphs, pairs
from feedlens.plans.headlines import rank_keywords
from tests.support import (
    assert_rows,
    content_words,
    data_dir,
    frame,
    read_rows,
    sorted_rows,
)


def solve_exact_pagerank(weights: dict[tuple, int]) -> dict:
    """Return each node's weighted degree and exact PageRank by solving the linear system."""
    node_index = {
        node: i for i, node in enumerate({node for edge in weights for node in edge})
    }
    adjacency = np.zeros((len(node_index), len(node_index)))
    for (a, b), weight in weights.items():
        adjacency[node_index[a], node_index[b]] = adjacency[
            node_index[b], node_index[a]
        ] = weight
    degrees = adjacency.sum(axis=0)
    system = np.eye(len(node_index)) - 0.85 * adjacency / degrees
    scores = np.linalg.solve(system, np.full(len(node_index), 0.15))
    return {node: (degrees[i], scores[i]) for node, i in node_index.items()}


def assert_ranks(ranks_df, weights: dict[tuple, int]) -> None:
    expected = solve_exact_pagerank(weights)
    rows = sorted_rows(ranks_df)
    assert [node for node, _, _ in rows] == sorted(expected)
    for node, degree, score in rows:
        assert (degree, score) == (
            expected[node][0],
            pytest.approx(expected[node][1], rel=0.01),
        )


def test_pagerank_on_hub_chain_and_isolated_pair(spark, monkeypatch):
    monkeypatch.setattr(graphs, "_LINKS_PER_LANE", 50)
    weights = {(0, leaf): 1 + leaf % 5 for leaf in range(1, 400)}
    weights |= {edge: 1 for edge in pairwise(range(399, 440))} | {(500, 501): 9}
    edges_df = frame(
        spark, "a INT, b INT, weight BIGINT", [(*k, v) for k, v in weights.items()]
    )
    assert_ranks(graphs.weighted_pagerank(edges_df), weights)


@pytest.mark.parametrize("tables", ["awkward", "shared"])
def test_keyword_scores_are_within_one_percent_of_exact_pagerank(
    spark, awkward_dir, tables
):
    input_dir = awkward_dir if tables == "awkward" else data_dir("sf0.01")
    titles = {row["title"] for row in read_rows(input_dir, "feed_records")}
    bigrams = (bigram for title in titles for bigram in pairwise(content_words(title)))
    weights = Counter(
        (min(bigram), max(bigram)) for bigram in bigrams if bigram[0] != bigram[1]
    )
    assert_ranks(rank_keywords(spark, input_dir), weights)


def test_connected_components_on_long_chain_star_and_ring(spark):
    rng = random.Random(0)
    chain = rng.sample(range(100, 300), 200)
    ring = rng.sample(range(300, 310), 10)
    edges = [
        *pairwise(chain),
        *((leaf, 50) for leaf in range(50)),
        *pairwise([*ring, ring[0]]),
    ]
    expected = [
        (node, min(nodes)) for nodes in (chain, range(51), ring) for node in nodes
    ]
    assert_rows(
        graphs.connected_components(frame(spark, "a INT, b INT", edges)), expected
    )


@pytest.mark.parametrize("max_ratio", [None, 2])
def test_frequent_pairs_with_sets_larger_than_block_size(spark, monkeypatch, max_ratio):
    monkeypatch.setattr(pairs, "_BLOCK_SIZE", 7)
    rng = random.Random(0)
    sets = [rng.sample(range(60), size) for size in (1, 2, 6, 7, 8, 14, 15, 40, 40, 55)]
    frequency = Counter(member for members in sets for member in members)
    pair_counts = Counter(
        pair for members in sets for pair in combinations(sorted(members), 2)
    )
    rows = [
        (a, b, frequency[a], frequency[b], count)
        for (a, b), count in pair_counts.items()
    ]
    expected = [
        row
        for row in rows
        if row[4] >= 2 and max(row[2:4]) <= (max_ratio or 99) * min(row[2:4])
    ]
    memberships = [
        (set_id, member) for set_id, members in enumerate(sets) for member in members
    ]
    memberships_df = frame(spark, "set_id INT, member INT", memberships)
    assert_rows(pairs.frequent_pairs(memberships_df, 2, max_ratio), expected)
