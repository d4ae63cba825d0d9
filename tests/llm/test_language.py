"""Tests for language identification: held-out accuracy and filter scores vs. exact n-gram sets."""

import re
import zlib
from statistics import mean

import pytest

from feedlens.llm import jobs
from feedlens.llm.language import (
    fit_language_filters,
    identify_languages,
    filter_by_language,
)
from tests.llm.corpus import (
    ODD_ROWS,
    documents,
    executed_plan,
    random_prose,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_rows, data_dir, read_rows

# Eleven synthetic languages with disjoint four-letter alphabets.
ALPHABETS = {
    f"l{n:02d}": "".join(chr(0x4E00 + 4 * n + k) for k in range(4)) for n in range(11)
}


def make_samples(seeds: range) -> list[tuple]:
    return [
        (n, random_prose(n, 100, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for n in seeds
    ]


def ngrams(text: str) -> list[str]:
    padded = re.sub(r"[\W\d]+", " ", f" {text} ")
    return [padded[i : i + n] for n in (3, 5) for i in range(len(padded) - n + 1)]


@pytest.fixture(scope="module")
def filters(spark):
    return fit_language_filters(documents(spark, make_samples(range(3))))


def test_held_out_accuracy(spark):
    input_dir = data_dir("sf0.01")
    true_langs = {
        row["doc_id"]: row["lang"] for row in read_rows(input_dir, "documents")
    }
    rows = jobs.language_id(spark, input_dir).collect()
    assert sorted(row[:2] for row in rows) == [
        (n, zlib.crc32(b"%d" % n) % 3 == 1) for n in true_langs
    ]
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        mean(row.lang_pred == true_langs[row.doc_id] for row in rows if row.held_out)
        > 0.98
    )


def test_excludes_held_out_documents_from_training(spark, tmp_path):
    rows = [
        (n, random_prose(n), "held" if zlib.crc32(b"%d" % n) % 3 == 1 else "seen")
        for n in range(20)
    ]
    predictions_df = jobs.language_id(spark, write_corpus(tmp_path, documents=rows))
    assert {row.lang_pred for row in predictions_df.collect()} == {"seen"}


def test_score_is_known_ngram_fraction_with_more_than_eight_languages(spark, filters):
    known_ngrams = {
        gram for _, text, _ in make_samples(range(3)) for gram in ngrams(text)
    }
    predictions_df = identify_languages(
        documents(spark, make_samples(range(3, 5))), filters
    )
    assert "Exchange" not in executed_plan(predictions_df)
    for row in predictions_df.collect():
        assert row.lang_pred == row.lang
        assert row.score == pytest.approx(
            mean(gram in known_ngrams for gram in ngrams(row.text)), abs=0.01
        )


def test_prediction_accounts_for_saturated_filter_false_positives(spark):
    small_alphabet = ALPHABETS["l00"]
    rows = [
        (0, random_prose(0, 12_000), "large"),
        (1, random_prose(1, 60, small_alphabet), "small"),
    ]
    filters = fit_language_filters(documents(spark, rows), max_table_bytes=1 << 16)
    ((language, score),) = filters.identify([random_prose(2, 2000, small_alphabet)])
    assert language == "small" and score < filters.false_positive_rates[0]


def test_foreign_quotation_does_not_contaminate_language_filter(spark):
    quotation = random_prose(0, 20, ALPHABETS["l00"])
    rows = [(0, f"{random_prose(0, 500)} {quotation}", "a"), (1, quotation, "b")]
    assert (
        fit_language_filters(documents(spark, rows)).identify([quotation])[0][0] == "b"
    )


def test_handles_edge_case_rows_and_ties(spark):
    rows = [(*row, (None, "few")[n % 2]) for n, row in enumerate(ODD_ROWS)]
    rows += [(None, None, "many")] * 20
    docs_df = with_conflicting_columns(
        documents(spark, rows), "language count gram Score lang_pred"
    )
    filters = fit_language_filters(docs_df)
    predictions_df = identify_languages(docs_df, filters)
    assert predictions_df.columns[-3:] == ["a.b c", "lang_pred", "score"]
    assert_rows(identify_languages(docs_df.repartition(3), filters), predictions_df)
    for row in predictions_df.collect():
        assert (row.lang_pred == "und") == (not any(map(str.isalpha, row.text or "")))
    assert filters.identify(["ω"]) == [("many", 0.0)]


def test_keeps_only_requested_and_recognised_languages(spark, filters):
    rows = make_samples(range(3, 4))
    docs_df = with_conflicting_columns(documents(spark, rows + ODD_ROWS), "score")
    assert_rows(
        filter_by_language(docs_df, filters),
        with_conflicting_columns(documents(spark, rows), "score"),
    )
    assert_rows(
        filter_by_language(docs_df, filters, wanted=("l09",)).select("lang"), [("l09",)]
    )


def test_language_is_undetermined_without_training_data(spark, filters):
    untrained = fit_language_filters(documents(spark, []))
    assert (
        identify_languages(documents(spark, [(1, "text")]), untrained).first().lang_pred
        == "und"
    )
    assert identify_languages(documents(spark, []), filters).collect() == []
