"""Tests for PII detection against reference regexes. All addresses, numbers and keys are synthetic."""

import hashlib
import random
import re
import time

from feedlens.llm import jobs
from feedlens.llm.pii import RECOGNISERS, find_pii, redact_pii
from tests.llm.corpus import (
    LONG_TEXT,
    ODD_ROWS,
    documents,
    executed_plan,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_rows, data_dir, read_rows


def digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    luhn_terms = (
        digit * (1 + i % 2) for i, digit in enumerate(reversed(digits(value)))
    )
    return (
        16 <= len(digits(value)) <= 19
        and sum(n // 10 + n % 10 for n in luhn_terms) % 10 == 0
    )


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(digits(value)) <= 15,
    ),
}


def reference_report(doc_id: int, text: str | None) -> tuple:
    spans_by_kind = [
        [
            f"{kind}:{m.start()}:{m.end()}"
            for m in re.finditer(pattern, text or "")
            if is_valid(m[0])
        ]
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
    ]
    spans_text = ",".join(span for spans in spans_by_kind for span in spans)
    return (
        doc_id,
        *map(len, spans_by_kind),
        hashlib.sha256(spans_text.encode()).hexdigest(),
        spans_text,
    )


def test_core_pii_types_match_reference_patterns(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        *"@.-+ (1a0_é🙂\n٣",
        "255",
        "256",
        "1.2",
        ".00",
        "x@y.z",
        "4111 ",
        "1111",
        " version ",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(20_000)
    ]
    texts += [
        None,
        *(row["text"] for row in read_rows(data_dir("sf0.01"), "documents")),
    ]
    input_dir = write_corpus(tmp_path, documents=enumerate(texts))
    rows = sorted(jobs.personal_data(spark, input_dir).collect())
    expected = [reference_report(*row) for row in enumerate(texts)]
    assert [row[:-1] for row in rows] == [row[:-1] for row in expected]
    assert all(
        row.spans.startswith(expected_row[-1])
        for row, expected_row in zip(rows, expected)
    )
    assert all(any(row[col_idx] for row in expected) for col_idx in range(1, 5))


def test_extended_pii_types_use_checksums_and_context(spark):
    cases = {
        "Pay GB82 WEST 1234 5698 7654 32 now": "Pay [IBAN] now",
        "To BE68 5390 0754 7034 EUR": "To [IBAN] EUR",
        "My Amex is 3782 822463 10005.": "My Amex is [SHORT_CARD].",
        "SSN: 123-45-6789": "SSN: [SSN]",
        "routing 123456780": "routing [ROUTING_NUMBER]",
        "Call (555) 010-0199 today": "Call [LOCAL_PHONE] today",
        "from 2001:db8::ff00:42:8329.": "from [IPV6].",
        'api_key = "a1b2c3d4e5f6a7b8c9d0"': 'api_key = "[SECRET]"',
        "🙂 a.b@example.org, +1.202.55.101.55": "🙂 [EMAIL], [PHONE]",
    }
    non_pii_texts = [
        "Pay GB83 WEST 1234 5698 7654 32 now",
        "My Amex is 3782 822463 10006.",
        "Shelf 3782 822463 10005, part 123-45-6789, lot 123456780, row 555 010 0199",
        "SSN: 000-45-6789",
        "bank invoice 123456780",
        'commit = "a1b2c3d4e5f6a7b8c9d0" at 12:30:45',
    ]
    cases |= {text: text for text in non_pii_texts}
    redacted_df = redact_pii(documents(spark, enumerate(cases)))
    assert_rows(redacted_df.select("doc_id", "text"), enumerate(cases.values()))


def test_context_words_raise_or_lower_score(spark):
    texts = ("version 10.1.2.3", "see 10.1.2.3", "10.1.2.3 is the client")
    scores_df = find_pii(documents(spark, enumerate(texts))).selectExpr(
        "doc_id", "spans[0].score"
    )
    assert_rows(scores_df, [(0, 0.5), (1, 0.7), (2, 1.0)])


def test_scans_adversarial_input_in_linear_time():
    start_time = time.process_time()
    for fragment in (
        "a",
        "1",
        "1.",
        "1 ",
        "+1",
        "(",
        "@a",
        "a.",
        "abcd:",
        "=a",
        "AB12 ",
    ):
        for recogniser in RECOGNISERS:
            list(recogniser.spans(f"{fragment * 50_000}@"))
    assert time.process_time() - start_time < 30


def test_leaves_edge_case_rows_unchanged(spark):
    docs_df = with_conflicting_columns(documents(spark, ODD_ROWS), "Spans kind")
    assert_rows(redact_pii(docs_df), docs_df)
    pii_df = find_pii(docs_df)
    assert pii_df.columns[-3:] == [
        "kind",
        "a.b c",
        "spans",
    ] and "Exchange" not in executed_plan(pii_df)
    assert [row.spans for row in pii_df.collect()] == [[]] * len(ODD_ROWS)
    assert find_pii(documents(spark, [])).collect() == []


def test_detects_pii_at_end_of_long_text(spark):
    (span,) = (
        find_pii(documents(spark, [(1, f"{LONG_TEXT} a@example.org")])).first().spans
    )
    assert (span.kind, span.start) == ("email", len(LONG_TEXT) + 1)
