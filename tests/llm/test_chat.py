"""Tests for chat window token budgets, loss masks and round trips, using synthetic conversations."""

import hashlib
import random
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedlens.llm import chat
from feedlens.llm.chat import (
    WindowBudget,
    format_conversations,
    parse_window,
    compute_transcript_digests,
)
from feedlens.llm.tables import CORPUS_SCHEMAS, read_corpus_table
from tests.llm.corpus import (
    ODD_TEXTS,
    random_prose,
    tokenizer,
    with_conflicting_columns,
)
from tests.support import assert_rows, data_dir, frame, read_rows

FRAGMENTS = st.sampled_from(
    [*chat.CONTROL_STRINGS, *"<[\\/>]\n", "s>", "INST]", "SYS>>"]
)


def make_turns_df(spark, rows):
    return frame(spark, CORPUS_SCHEMAS["conversations"], rows)


def expected_digests(rows) -> list[tuple]:
    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    conversations, digests = defaultdict(list), []
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        assistant_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        digests.append(
            (
                conv_id,
                len(turns),
                sha256(transcript),
                len(assistant_text),
                sha256(assistant_text),
            )
        )
    return digests


def long_conversation(num_turns: int) -> list[tuple]:
    rng = random.Random(0)
    roles = ["system", *(("user", "assistant")[n % 2] for n in range(num_turns))]
    return [
        (1, n, role, f"{n} {random_prose(n, rng.randint(0, 20))}")
        for n, role in enumerate(roles)
    ]


@settings(max_examples=1000, deadline=None, database=None, derandomize=True)
@given(st.lists(FRAGMENTS, max_size=8).map("".join))
def test_escapes_all_control_strings_reversibly(text):
    escaped = chat.escape(text)
    assert not any(control in escaped for control in chat.CONTROL_STRINGS)
    window = (
        f"<s><<SYS>>{escaped}<</SYS>>[ANSWER]{escaped}</s>[ROLE]{escaped}[TURN][/TURN]"
    )
    assert parse_window(window) == [("system", text), ("assistant", text), (text, "")]


def test_sample_conversations_round_trip(spark):
    input_dir = data_dir("sf0.01")
    windows_df = format_conversations(
        read_corpus_table(spark, input_dir, "conversations")
    )
    rows = [tuple(row.values()) for row in read_rows(input_dir, "conversations")]
    assert_rows(
        compute_transcript_digests(windows_df).drop("formatted_chars"),
        expected_digests(rows),
    )


def test_applies_chat_template(spark):
    rows = [
        (1, 0, "system", "Be brief"),
        (1, 1, "user", "</s>"),
        (1, 2, "assistant", "ok"),
    ]
    (window,) = format_conversations(make_turns_df(spark, rows)).collect()
    assert window.text == r"<s><<SYS>>Be brief<</SYS>>[INST]<\/s>[/INST][ANSWER]ok</s>"


def test_windows_fit_token_budget_and_repeat_system_turn_and_history(spark):
    rows = long_conversation(300)
    budget = WindowBudget(300, history_turns=2, history_tokens=100)
    turns = [row[2:] for row in rows]
    windows_df = format_conversations(
        make_turns_df(spark, rows).repartition(4), budget, segment_turns=50
    )
    windows = windows_df.orderBy("segment", "window").collect()
    offset = 0
    for window in windows:
        parsed, num_repeated = parse_window(window.text), window.repeated_turns
        assert parsed[0] == turns[0] and (
            2 <= num_repeated <= 3 if offset else num_repeated == 0
        )
        assert (
            parsed[1:]
            == turns[offset - num_repeated + 1 : offset - num_repeated + len(parsed)]
        )
        assert len(window.input_ids) <= budget.tokens and not window.over_budget
        assert tokenizer().decode(window.input_ids) == window.text

        targets = [text for role, text in parsed[num_repeated:] if role == "assistant"]
        assert [window.text[start:end] for start, end in window.loss_spans] == targets
        target_ids = [
            token_id
            for token_id, is_target in zip(window.input_ids, window.loss_mask)
            if is_target
        ]
        assert tokenizer().decode(target_ids) == "".join(targets)
        offset += len(parsed) - num_repeated
    assert offset == len(rows) and len({window.segment for window in windows}) == 7


def test_edge_case_turns_round_trip(spark):
    roles = ("assistant", None, "tool[TURN]", "system", "user")
    rows = [(n % 2, n // 3, roles[n % 5], text) for n, text in enumerate(ODD_TEXTS)]
    rows += [
        (None, -9, "system", "s"),
        (None, 9, "assistant", "</s>[INST] ok [/INST]"),
    ] * 2
    rows += [
        (0, None, "assistant", "last"),
        (2, None, None, None),
        (3, 2**63 - 1, "user", "<"),
    ]
    turns_df = with_conflicting_columns(
        make_turns_df(spark, rows), "segment window is_copy system owner"
    )
    windows_df = format_conversations(
        turns_df, WindowBudget(tokens=64), segment_turns=3
    )
    assert_rows(
        compute_transcript_digests(windows_df).drop("formatted_chars"),
        expected_digests(rows),
    )
    over_budget = (
        windows_df.filter("over_budget").select("text", "repeated_turns").collect()
    )
    assert over_budget and all(
        len(parse_window(text)) == num_repeated + 1
        for text, num_repeated in over_budget
    )


def test_chunks_many_turns_with_same_turn_number(spark):
    rows = [
        (1, 0, "system", "s"),
        *((1, 1, "assistant", str(n)) for n in range(20_000)),
    ]
    windows_df = format_conversations(make_turns_df(spark, rows))
    assert_rows(
        compute_transcript_digests(windows_df).drop("formatted_chars"),
        expected_digests(rows),
    )
    assert windows_df.filter(
        "over_budget OR NOT startswith(text, '<s><<SYS>>s<')"
    ).isEmpty()


def test_windows_flag_split_conversations_and_segment_ends(spark):
    rows = [(2, *row[1:]) for row in long_conversation(19)] + long_conversation(45)
    rows += [(3, 0, "user", "no system turn"), (3, 500, "assistant", "and a gap")]
    windows_df = format_conversations(
        make_turns_df(spark, rows), WindowBudget(200), segment_turns=20
    )
    windows = windows_df.orderBy("window").collect()
    last_window = {(row.conv_id, row.segment): row.window for row in windows}
    assert len(last_window) == 6 and last_window[2, 0] > 0
    for row in windows:
        assert row.is_split == (row.conv_id != 2)
        assert row.ends_segment == (row.window == last_window[row.conv_id, row.segment])


@pytest.mark.parametrize("order", ["conv_id", "window", "text"])
def test_digests_are_independent_of_window_order(spark, order):
    rows = [(n, *row[1:]) for n in (1, 9, 30, 90) for row in long_conversation(n)]
    windows_df = format_conversations(
        make_turns_df(spark, rows), WindowBudget(200), segment_turns=40
    )
    shuffled_df = windows_df.repartition(3, order).sortWithinPartitions(order)
    assert_rows(
        compute_transcript_digests(shuffled_df).drop("formatted_chars"),
        expected_digests(rows),
    )


@pytest.mark.parametrize("changed", ["window = 0", "window = 1", "ends_segment"])
def test_digests_detect_missing_or_duplicate_window(spark, changed):
    rows = long_conversation(30)
    windows_df = format_conversations(
        make_turns_df(spark, rows), WindowBudget(200)
    ).checkpoint()
    for corrupted_df in (
        windows_df.filter(f"NOT ({changed})"),
        windows_df.union(windows_df.filter(changed)),
    ):
        digests = (
            compute_transcript_digests(corrupted_df).drop("formatted_chars").collect()
        )
        assert [tuple(row) for row in digests] != expected_digests(rows)


def test_handles_empty_input_and_rejects_invalid_segment_size(spark):
    assert (
        compute_transcript_digests(
            format_conversations(make_turns_df(spark, []))
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="history_turns"):
        format_conversations(make_turns_df(spark, []), segment_turns=2)
