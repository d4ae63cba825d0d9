"""Tests for the decontamination containment search against a brute-force reference."""

import random
import re
from functools import cache

import pytest

from feedlens.llm import decontamination, frames, jobs
from feedlens.llm.decontamination import drop_leaks, find_leaks
from feedlens.llm.tables import CORPUS_SCHEMAS
from tests.llm.corpus import (
    LONG_TEXT,
    ODD_ROWS,
    documents,
    executed_plan,
    random_prose,
    with_conflicting_columns,
)
from tests.support import assert_rows, data_dir, frame, read_rows


def benchmark(spark, rows):
    return frame(spark, CORPUS_SCHEMAS["benchmark"], rows)


def brute_force_overlaps(docs, items) -> list[tuple]:
    def tokenize(text):
        return re.findall(r"[^\W_]+", (text or "").lower())

    @cache
    def get_shingles(text, width):
        words = tokenize(text)
        return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} - {
            ()
        }

    items_with_width = [
        (item_id, text, min(len(tokenize(text)), 5)) for item_id, text in items
    ]
    return [
        (doc_id, item_id, overlap, len(item_shingles), overlap / len(item_shingles))
        for doc_id, text in docs
        for item_id, item, width in items_with_width
        if (item_shingles := get_shingles(item, width))
        and (overlap := len(item_shingles & get_shingles(text, width)))
        / len(item_shingles)
        >= 0.8
    ]


def test_finds_leaks_in_sample_documents(spark):
    input_dir = data_dir("sf0.01")
    docs = [(row["doc_id"], row["text"]) for row in read_rows(input_dir, "documents")]
    expected = brute_force_overlaps(
        docs, [tuple(row.values()) for row in read_rows(input_dir, "benchmark")]
    )
    assert expected
    assert_rows(jobs.benchmark_leaks(spark, input_dir), expected)


@pytest.mark.parametrize("block_bytes", [1 << 26, 15_000])
def test_finds_complete_truncated_and_fragmented_items_of_all_sizes(spark, block_bytes):
    rng = random.Random(0)
    sizes = [*range(5, 25), 36, 37, 68, 69, 300, 1500]
    items = [(size, random_prose(size, size)) for size in sizes]
    texts = []
    for size, item in items:
        words = item.split()
        fragments = (
            f"{' '.join(words[i : i + 5])} {random_prose(9000 + i, 9)}"
            for i in range(size - 4)
        )
        prefixes = (
            " ".join(words[: 4 + int((size - 4) * fraction)])
            for fraction in (0.7, 0.8, 0.85)
        )
        for passage in (", ".join(words).upper(), " ".join(fragments), *prefixes):
            texts.append(
                f"{random_prose(rng.random(), 400)} {passage} {random_prose(rng.random(), 30)}"
            )
    docs = list(enumerate([*texts, f"{LONG_TEXT} {items[0][1]}"]))
    expected = brute_force_overlaps(docs, items)
    assert 0.8 in {row[-1] for row in expected} and len(expected) < len(docs)
    leaks_df = find_leaks(
        documents(spark, docs), benchmark(spark, items), block_bytes=block_bytes
    )
    assert_rows(leaks_df, expected)


def test_shared_instructions_do_not_cause_spurious_matches(spark):
    instructions = random_prose(-1, 30)
    items = [
        (n, f"{instructions} {random_prose(5000 + n, 5 + n % 20)}") for n in range(2000)
    ]
    docs = [(n, f"{random_prose(100 + n, 50)} {instructions}") for n in range(100)]
    docs += [(100, f"{random_prose(99)} {items[19][1]}")]
    expected = brute_force_overlaps(docs, items)
    assert {doc_id for doc_id, item_id, *_ in expected if item_id == 19} == {100}
    assert_rows(find_leaks(documents(spark, docs), benchmark(spark, items)), expected)


def test_finds_items_shorter_than_shingle_width_in_longer_documents(spark):
    # All items are synthetic, including the Chinese question, which has no spaces between words.
    items = [(size, random_prose(size, size, "qrstuvwxyz")) for size in range(1, 7)]
    items += [(7, "天空是什么颜色？请回答。")]
    docs = [
        (n, f"{random_prose(n)} {item.upper()} {random_prose(50 + n)}")
        for n, item in items
    ]
    docs += [
        (10 + n, f"{random_prose(n)} {' '.join(item.split()[::-1])}")
        for n, item in items[1:4]
    ]
    expected = brute_force_overlaps(docs, items)
    assert [row[:2] for row in expected] == [(n, n) for n, _ in items]
    assert_rows(find_leaks(documents(spark, docs), benchmark(spark, items)), expected)


def test_hashes_items_only_on_executors(spark, monkeypatch):
    # Python workers import the module separately, so this patch only affects the driver.
    monkeypatch.setattr(decontamination, "word_hashes", None)
    rows = [(n, random_prose(n, 20)) for n in range(3)]
    leaks_df = find_leaks(documents(spark, rows), benchmark(spark, rows))
    assert_rows(leaks_df, brute_force_overlaps(rows, rows))


ODD_ITEMS = [(0, None), (1, ""), (2, "?!"), (3, "ONE"), (3, "ONE"), (4, "two")]
ODD_ITEMS += [(None, random_prose(1003, 9))]


def test_handles_edge_case_documents_and_items(spark):
    docs_df = with_conflicting_columns(
        documents(spark, ODD_ROWS), "key item item_id containment"
    )
    items_df = with_conflicting_columns(benchmark(spark, ODD_ITEMS), "doc_id item key")
    expected = [(3, 3, 1, 1, 1.0)] * 4 + [(None, None, 5, 5, 1.0)]
    # "two" occurs in a short text, and "one" is among the random words in LONG_TEXT.
    expected += [(4, 4, 1, 1, 1.0)] + [(10, 3, 1, 1, 1.0)] * 2
    assert_rows(find_leaks(docs_df, items_df), expected)


@pytest.mark.usefixtures("as_on_large_input")
@pytest.mark.parametrize("broadcast_rows", [0, 100])
@pytest.mark.parametrize("block_bytes", [1 << 26, 700])
def test_drops_only_contaminated_rows(spark, monkeypatch, broadcast_rows, block_bytes):
    monkeypatch.setattr(frames, "_BROADCAST_ROWS", broadcast_rows)
    clean_rows = [
        row
        for row in ODD_ROWS
        if row[1] not in ("one", "Two  Words", LONG_TEXT, random_prose(1003))
    ]
    docs_df = with_conflicting_columns(documents(spark, ODD_ROWS), "key")
    decontaminated_df = drop_leaks(
        docs_df, benchmark(spark, ODD_ITEMS), block_bytes=block_bytes
    )
    assert_rows(
        decontaminated_df, with_conflicting_columns(documents(spark, clean_rows), "key")
    )


def test_single_benchmark_block_filters_in_one_pass(spark):
    plan = executed_plan(
        drop_leaks(documents(spark, ODD_ROWS), benchmark(spark, ODD_ITEMS))
    )
    assert plan.count("ArrowEvalPython") == 1 and not re.search("Exchange|Join", plan)


def test_empty_input_has_no_leaks(spark):
    assert find_leaks(documents(spark, []), benchmark(spark, ODD_ITEMS)).collect() == []
    assert find_leaks(documents(spark, ODD_ROWS), benchmark(spark, [])).collect() == []
