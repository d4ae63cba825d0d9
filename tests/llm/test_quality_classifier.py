"""Tests for the k-NN quality classifier: held-out accuracy and weighted voting vs. brute force."""

import zlib
from statistics import mean

import numpy as np
import pytest

from feedlens.llm import jobs
from feedlens.llm.quality_classifier import (
    fit_neighbour_model,
    score_quality,
    count_terms,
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

# Even IDs are clean prose; odd IDs are deliberately corrupted.
ROWS = [
    (n, random_prose(n).replace(" ", "$$$ ") if n % 2 else random_prose(n))
    for n in range(100, 160)
]
LABELS = [(doc_id, 1 - doc_id % 2) for doc_id, _ in ROWS]


def labels(spark, rows):
    return frame(spark, "doc_id BIGINT, label INT", rows)


def test_held_out_accuracy_per_class(spark):
    input_dir = data_dir("sf0.1")
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_rows(input_dir, "labels")
    }
    rows = jobs.neighbour_quality(spark, input_dir).collect()
    assert len(rows) == len(read_rows(input_dir, "documents"))
    for row in rows:
        assert row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
    for label in (0, 1):
        held_out_rows = [
            row for row in rows if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert mean(row.predicted == label for row in held_out_rows) > 0.95


def test_excludes_held_out_labels_from_training(spark, tmp_path):
    labels_by_split = [(n, int(zlib.crc32(b"%d" % n) % 4 == 2)) for n, _ in ROWS]
    input_dir = write_corpus(tmp_path, documents=ROWS, labels=labels_by_split)
    assert {
        row.score for row in jobs.neighbour_quality(spark, input_dir).collect()
    } == {0.0}


def test_score_is_similarity_weighted_vote_of_nearest_neighbours(spark):
    noisy_labels_df = labels(spark, [(doc_id, doc_id % 3 % 2) for doc_id, _ in ROWS])
    model = fit_neighbour_model(
        documents(spark, ROWS), noisy_labels_df, max_examples=40, dimensions=8
    )
    assert model.vectors.shape == (40, 8)
    scored_df = score_quality(documents(spark, ROWS), model, neighbours=5)
    assert "Exchange" not in executed_plan(scored_df)
    for row in scored_df.collect():
        similarities = model.vectors @ model.space.vector(
            *count_terms([row.text], model.word_slots)[0]
        )
        nearest = np.argsort(-similarities)[:5]
        expected_score = np.average(
            model.labels[nearest], weights=similarities[nearest]
        )
        assert row.score == pytest.approx(expected_score)


def test_vote_includes_all_tied_neighbours(spark):
    docs_df = documents(spark, [(n, "The same text.") for n in range(4)])
    model = fit_neighbour_model(
        docs_df, labels(spark, [(0, 1), (1, 0), (2, 0), (3, 0)])
    )
    assert_rows(
        score_quality(docs_df, model, neighbours=1).select("score"), [(0.25,)] * 4
    )


def test_edge_case_scores_depend_only_on_text(spark):
    docs_df = with_conflicting_columns(
        documents(spark, ROWS + ODD_ROWS), "label terms counts Score"
    )
    edge_case_labels = [
        (0, 1),
        (1, None),
        (3, 0),
        (3, 1),
        (4, 1),
        (10, 1),
        (None, 0),
        (999, 0),
    ]
    model = fit_neighbour_model(
        docs_df,
        with_conflicting_columns(labels(spark, LABELS + edge_case_labels), "text"),
    )
    assert len(model.labels) == len(ROWS) + 4 and 0.5 in model.labels

    scored_df = score_quality(docs_df, model)
    assert scored_df.columns == [
        *(name for name in docs_df.columns if name != "Score"),
        "score",
    ]
    assert_rows(score_quality(docs_df.repartition(3), model), scored_df)
    scores = {row.text: row.score for row in scored_df.collect()}
    assert [scores[text] for _, text in ODD_ROWS[:3]] == [0, 0, 0]
    assert [(n, round(scores[text])) for n, text in ROWS] == LABELS
    assert score_quality(documents(spark, []), model).collect() == []


def test_score_defaults_to_half_without_training_data(spark):
    model = fit_neighbour_model(documents(spark, []), labels(spark, []))
    assert score_quality(documents(spark, ROWS[:1]), model).first().score == 0.5
