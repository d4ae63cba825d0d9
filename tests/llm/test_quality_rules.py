"""Test text statistics against a reference implementation and the vote model against known accuracies."""

import random
import re
from collections import Counter
from statistics import mean

import numpy as np
import pytest

from feedlens.llm import jobs
from feedlens.llm.quality_rules import (
    Rule,
    fit_vote_model,
    apply_quality_rules,
    text_statistics,
)
from tests.llm.corpus import (
    ODD_ROWS,
    documents,
    executed_plan,
    random_prose,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_rows, data_dir, frame, read_rows


def reference_counts(text: str | None) -> tuple:
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(word_pattern, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    counts = (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return *counts, len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)


def test_counts_match_reference_on_edge_case_and_random_texts(spark, tmp_path):
    rng = random.Random(0)
    fragments = ["a ", "b ", "A\t", "\n", "a\n", "\r\n", "#", "<🙂>", " ", "\v", "é "]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 120))) for _ in range(500)]
    half_repeated = f"{random_prose(0, 15)} {random_prose(1, 30)} {random_prose(0, 15)}"
    rows = [*ODD_ROWS, *enumerate([*texts, "a a a a", half_repeated], 100)]
    scored_df = jobs.rule_quality(spark, write_corpus(tmp_path, documents=rows))
    assert_rows(
        scored_df.select(scored_df.columns[:7]),
        [(n, *reference_counts(text)) for n, text in rows],
    )
    assert scored_df.where("kept AND base_failed").isEmpty()


def test_predictions_match_held_out_labels(spark):
    folder = data_dir("sf0.01")
    labels = {row["doc_id"]: row["quality"] for row in read_rows(folder, "labels")}
    rows = jobs.rule_quality(spark, folder).where("NOT base_failed").collect()
    for label in (0, 1):
        assert (
            mean(row.kept == label for row in rows if labels.get(row.doc_id) == label)
            > 0.95
        )
    assert any(row.kept and row.objections for row in rows)


def test_vote_model_recovers_accuracies_and_reliable_rules_outweigh_majority(spark):
    rng = np.random.default_rng(0)
    accuracies = np.array([0.97, 0.9, 0.85, 0.6, 0.55, 0.55])
    is_good = rng.random((20_000, 1)) < 0.7
    votes = np.where((rng.random((20_000, 6)) < accuracies) == is_good, 1, -1)
    votes[rng.random(votes.shape) < 0.1] = 0
    rules = [Rule(str(n), f"votes[{n}] < 0", f"votes[{n}] > 0") for n in range(6)]
    model = fit_vote_model(frame(spark, "votes ARRAY<INT>", zip(votes.tolist())), rules)
    assert list(model.accuracies().values()) == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    conflicting_votes_df = frame(
        spark, "votes ARRAY<INT>", [([1, 0, 0, -1, -1, -1],), ([-1, 0, 0, 1, 1, 1],)]
    )
    assert [
        round(row[0])
        for row in conflicting_votes_df.select(model.posterior()).collect()
    ] == [1, 0]


@pytest.mark.parametrize("spoiled", [0, 30, 100])
def test_accepts_good_documents_regardless_of_class_balance(spark, spoiled):
    texts = [
        random_prose(n).upper().replace(" ", "!!$ ") if n < spoiled else random_prose(n)
        for n in range(100)
    ]
    scored_df = apply_quality_rules(documents(spark, enumerate(texts))).select(
        "doc_id", "accepted"
    )
    assert_rows(scored_df, [(n, n >= spoiled) for n in range(100)])


def test_ignores_extra_columns_and_rejects_texts_without_words(spark):
    docs_df = documents(spark, ODD_ROWS[:6])
    scored_df = apply_quality_rules(
        with_conflicting_columns(docs_df, "words lines rest n_words p_good accepted")
    )
    assert_rows(scored_df, apply_quality_rules(docs_df))
    assert scored_df.where("n_words = 0 AND NOT accepted").count() == 3
    assert apply_quality_rules(documents(spark, [])).collect() == []


def test_text_statistics_uses_no_shuffle_or_python_udf(spark):
    docs_df = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    assert not re.search(
        "Exchange|Python|Arrow|Pandas", executed_plan(text_statistics(docs_df))
    )
