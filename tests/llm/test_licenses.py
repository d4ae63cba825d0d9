"""Tests for license detection: known license texts and candidate pruning vs. brute force."""

import random
import re
import textwrap
from itertools import pairwise

import pytest

from feedlens.llm import jobs
from feedlens.llm.license_templates import TEMPLATES, Template
from feedlens.llm.licenses import scan_licenses
from tests.llm.corpus import (
    LONG_TEXT,
    ODD_ROWS,
    documents,
    executed_plan,
    random_prose,
    with_conflicting_columns,
)
from tests.support import assert_rows, data_dir, read_rows


def longest(license_id: str) -> str:
    return max(
        (template.text for template in TEMPLATES if template.license == license_id),
        key=len,
    )


def test_detections_match_license_notices_in_sample_documents(spark):
    input_dir = data_dir("sf0.01")
    notice_pattern = re.compile("(?i)(licensed|released) under|rights reserved")
    rows = read_rows(input_dir, "documents")
    scanned_df = jobs.license_scan(spark, input_dir)
    expected = [
        (row["doc_id"], bool(notice_pattern.search(row["text"]))) for row in rows
    ]
    assert_rows(scanned_df.select("doc_id", scanned_df.license.isNotNull()), expected)
    assert not re.search("Exchange|Join|Python|Arrow|Pandas", executed_plan(scanned_df))


def test_detects_licenses_in_sentences_lines_comments_and_whole_files(spark):
    commented = "".join(f" * {line}\n" for line in longest("LGPL-2.1").splitlines())
    cases = {
        f"Copyright (c) 2020 Made-Up Name\n\n{longest('MIT')}": ["MIT"],
        longest("BSD-2-Clause").replace("1.", "*").replace("2.", "*"): ["BSD-2-Clause"],
        longest("BSD-3-Clause").replace("the copyright holder", "Made-Up Inc"): [
            "BSD-3-Clause"
        ],
        f"/* {random_prose(0)}\n *\n{commented} */\n\n{random_prose(1)}": ["LGPL-2.1"],
        f"{LONG_TEXT}. RELEASED UNDER THE MIT LICENCE! {random_prose(2)}": ["MIT"],
        "Licensed under CC BY-NC-SA 4.0\nSPDX-License-Identifier: ISC": [
            "CC-BY-NC-SA-4.0",
            "ISC",
        ],
        "Copyright 2020 Made-Up Name. All rights reserved.": [
            "LicenseRef-All-Rights-Reserved"
        ],
        "A pilot lost a license, and the MIT campus is under the snow.": [],
    }
    rows = scan_licenses(documents(spark, enumerate(cases))).orderBy("doc_id").collect()
    assert [[match.license for match in row.matches] for row in rows] == list(
        cases.values()
    )
    assert rows[0].dice == 1 and 0.9 < rows[2].dice < 1


def test_detects_multi_paragraph_licenses_embedded_in_text(spark):
    def format_as_paragraphs(license_id: str) -> str:
        return re.sub(r"\n(?=\d\.|THIS SOFTWARE IS)", "\n\n", longest(license_id))

    bsd2_text, bsd3_text = map(format_as_paragraphs, ("BSD-2-Clause", "BSD-3-Clause"))
    commented = "".join(f"# {line}\n" for line in bsd2_text.splitlines())
    cases = {
        f"{random_prose(0)}\n\n{bsd2_text}\n\n{random_prose(1)}": ["BSD-2-Clause"],
        f"# Copyright 2020 Made-Up Name\n#\n{commented}\n{random_prose(2, 5000)}": [
            "BSD-2-Clause"
        ],
        f"{bsd2_text}\n\n{random_prose(3)}\n\n{bsd3_text}": [
            "BSD-3-Clause",
            "BSD-2-Clause",
        ],
    }
    rows = scan_licenses(documents(spark, enumerate(cases))).orderBy("doc_id").collect()
    assert [[match.license for match in row.matches] for row in rows] == list(
        cases.values()
    )
    assert all(match.dice == 1 for row in rows for match in row.matches)


def test_detects_line_wrapped_licenses_without_blank_lines(spark):
    cases = {}
    for license_id in ("MIT", "GPL-3.0", "ISC", "MPL-2.0"):
        wrapped = textwrap.fill(" ".join(longest(license_id).split()), 60)
        cases[f"{random_prose(0)}\n{wrapped}\n{random_prose(1)}"] = license_id
        cases[textwrap.fill(f"{random_prose(2)}. {wrapped}. {random_prose(3)}", 72)] = (
            license_id
        )
    scanned_df = scan_licenses(documents(spark, enumerate(cases)))
    expected = [
        (doc_id, license_id, 1.0) for doc_id, license_id in enumerate(cases.values())
    ]
    assert_rows(scanned_df.select("doc_id", "license", "dice"), expected)


@pytest.mark.parametrize("min_dice", [0.5, 0.8, 1.0])
def test_candidate_pruning_preserves_all_matches(spark, min_dice):
    rng = random.Random(0)
    vocabulary = re.findall(r"\w+", random_prose(0, 30))
    template_words = {
        f"L{size:02d}": rng.choices(vocabulary, k=size) for size in range(2, 30)
    }
    tokenized_docs = [
        words[rng.randint(0, len(words) // 2) :]
        + rng.choices(vocabulary, k=rng.randint(0, 3))
        for words in template_words.values()
        for _ in range(12)
    ]

    def find_best_match(doc_words: list[str]) -> tuple:
        doc_bigrams = set(pairwise(doc_words))
        template_bigrams = {
            key: set(pairwise(words)) for key, words in template_words.items()
        }
        dice = {
            key: 2 * len(doc_bigrams & bigrams) / (len(doc_bigrams) + len(bigrams))
            for key, bigrams in template_bigrams.items()
        }
        best_key = max(dice, key=lambda key: (dice[key], len(template_bigrams[key])))
        return (
            (best_key, dice[best_key]) if dice[best_key] >= min_dice else (None, None)
        )

    templates = [
        Template(key, " ".join(words)) for key, words in template_words.items()
    ]
    scanned_df = scan_licenses(
        documents(spark, enumerate(map(" ".join, tokenized_docs))), templates, min_dice
    )
    expected = [
        (doc_id, *find_best_match(words)) for doc_id, words in enumerate(tokenized_docs)
    ]
    assert min_dice in {row[-1] for row in expected}
    assert_rows(scanned_df.select("doc_id", "license", "dice"), expected)


def test_handles_edge_case_rows_and_templates(spark):
    docs_df = with_conflicting_columns(
        documents(spark, ODD_ROWS), "License dice matches bigrams"
    )
    templates = [
        Template("B", "two words"),
        Template("A", "Two, words"),
        Template("C", "one"),
    ]
    scanned_df = scan_licenses(docs_df, [*templates, Template("D", None)])
    assert scanned_df.columns[-5:] == ["bigrams", "a.b c", "license", "dice", "matches"]
    expected = [
        (n, *(("A", 1) if text == "Two  Words" else (None, 0))) for n, text in ODD_ROWS
    ]
    assert_rows(scanned_df.selectExpr("doc_id", "license", "size(matches)"), expected)


def test_handles_no_documents_or_no_templates(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
    assert (
        scan_licenses(documents(spark, [(1, longest("MIT"))]), []).first().matches == []
    )
