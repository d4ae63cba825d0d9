"""Formats conversations as training windows within a token budget.

Windows contain whole turns, selected using prefix sums of token counts. Each window after the first
starts with the conversation's system turn and repeats a few turns of history. The loss mask covers
only the assistant messages that are new in a window, so each is trained on exactly once.

The window format is ``<s><<SYS>>rules<</SYS>>[INST]question[/INST][ANSWER]reply</s>``. Any other
role is written as ``[ROLE]name[TURN]text[/TURN]``.
"""

import hashlib
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, chain, groupby, pairwise, starmap
from operator import attrgetter
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    lit,
    lower,
    pmod,
    struct,
    when,
)

from feedlens.llm.tasks import map_rows, chunk_by_size
from feedlens.llm.tokens import Encoder, broadcast_encoder
from feedlens.operators.rows import join_lookup

WINDOW_SCHEMA = (
    "conv_id BIGINT, segment BIGINT, window INT, text STRING, repeated_turns INT, "
    "loss_spans ARRAY<STRUCT<start: INT, end: INT>>, input_ids ARRAY<INT>, "
    "loss_mask ARRAY<BOOLEAN>, over_budget BOOLEAN, is_split BOOLEAN, ends_segment BOOLEAN"
)

_DIGEST_SCHEMA = (
    "STRUCT<n_turns: BIGINT, turns_sha256: BINARY, loss_chars: BIGINT, loss_sha256: BINARY, "
    "formatted_chars: BIGINT>"
)

SYSTEM = "system"
USER = "user"
ASSISTANT = "assistant"

_BOS_TOKEN = "<s>"
_ROLE_MARKERS = {
    SYSTEM: ("<<SYS>>", "<</SYS>>"),
    USER: ("[INST]", "[/INST]"),
    ASSISTANT: ("[ANSWER]", "</s>"),
}
_ROLE = "[ROLE]"
_TURN = "[TURN]"
_TURN_END = "[/TURN]"

# Chat template markers, plus the string that byte-level tokenizers map to their end-of-text ID.
CONTROL_STRINGS = (
    _BOS_TOKEN,
    *chain(*_ROLE_MARKERS.values()),
    _ROLE,
    _TURN,
    _TURN_END,
    "<|endoftext|>",
)

_CONTROL_PATTERN = re.compile(f"({'|'.join(map(re.escape, CONTROL_STRINGS))})")
_CONTROL_SUFFIXES = "|".join(re.escape(control[1:]) for control in CONTROL_STRINGS)
_UNESCAPED_PATTERN = re.compile(rf"[<\[](?=\\*+(?:{_CONTROL_SUFFIXES}))")
_ESCAPED_PATTERN = re.compile(rf"([<\[])\\(?=\\*+(?:{_CONTROL_SUFFIXES}))")

# Approximate number of characters of turns that a task buffers at a time.
_MAX_BUFFERED_CHARS = 1 << 22
_UNNUMBERED_SEGMENT = (1 << 63) - 1


def escape(text: str) -> str:
    r"""Escape each control string with a backslash after its first character, as in ``[\INST]``.

    An already escaped control string gets one more backslash, so escaping is reversible.
    """
    return _UNESCAPED_PATTERN.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    """Reverse ``escape`` and return the original text."""
    return _ESCAPED_PATTERN.sub(r"\1", text)


def parse_window(text: str) -> list[tuple[str, str]]:
    """Parse a formatted window into one (role, text) pair per turn."""
    roles = {open_marker: role for role, (open_marker, _) in _ROLE_MARKERS.items()}
    parts, turns = _CONTROL_PATTERN.split(text), []
    for before, marker, after in zip(parts[::2], parts[1::2], parts[2::2]):
        if marker in roles or marker == _TURN:
            turns.append((roles.get(marker) or unescape(before), unescape(after)))
    return turns


@dataclass(frozen=True)
class WindowBudget:
    """Limits on a window's total tokens and on the turns and tokens of history it may repeat."""

    tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 512


def format_conversations(
    turns: DataFrame,
    budget: WindowBudget = WindowBudget(),
    tokenizer_file: str | None = None,
    segment_turns: int = 1024,
) -> DataFrame:
    """Convert (``conv_id``, ``turn``, ``role``, ``text``) rows to windows with ``WINDOW_SCHEMA``.

    A conversation's windows are ordered by ``segment`` and ``window``. The first ``repeated_turns``
    turns of each window are context. ``loss_spans`` are end-exclusive code point offsets into
    ``text``, and ``loss_mask`` marks the same messages in ``input_ids``. Markers and message text
    are tokenised separately.

    Long conversations are split into segments of ``segment_turns`` turn numbers, formatted by
    separate tasks. Each segment gets copies of the first system turn and of the turns numbered just
    before it. ``is_split`` flags the windows of such conversations, and ``ends_segment`` flags the
    last window of every segment. Text is never truncated: a turn that does not fit alongside the
    system turn gets a window flagged ``over_budget``.

    Null texts and roles become empty strings. Null turn numbers sort last, and ties are broken by
    role and text. Rows are not deduplicated, and rows with a null ``conv_id`` form a single
    conversation. Extra columns are ignored, and empty input produces empty output.
    """
    if not 0 <= budget.history_turns < segment_turns:
        raise ValueError("history_turns must be at least 0 and less than segment_turns")
    encoder_bc = broadcast_encoder(turns.sparkSession, tokenizer_file)

    def build_windows(rows: Iterator[tuple]) -> Iterator[tuple]:
        bos_ids = encoder_bc.value.encode([_BOS_TOKEN]).values
        for segment_key, group in groupby(
            _render_turns(rows, encoder_bc.value), attrgetter("segment")
        ):
            first = next(group)
            is_split = first.is_copy is None
            spans = _spans(
                group if is_split else chain([first], group), budget, len(bos_ids)
            )
            for i, ((repeated, new), next_span) in enumerate(
                pairwise(chain(spans, [None]))
            ):
                text, loss_spans, ids, mask = _assemble_window(bos_ids, repeated, new)
                flags = len(ids) > budget.tokens, is_split, next_span is None
                yield *segment_key, i, text, len(
                    repeated
                ), loss_spans, ids, mask, *flags

    sort_keys = col("is_copy").isNotNull(), asc_nulls_last("turn"), "role", "text"
    sorted_turns = (
        _assign_segments(turns, segment_turns, budget.history_turns)
        .repartition("conv_id", "segment")
        .sortWithinPartitions("conv_id", "segment", *sort_keys)
        .select("conv_id", "segment", "is_copy", "role", "text")
    )
    return map_rows(sorted_turns, build_windows, WINDOW_SCHEMA)


def compute_transcript_digests(windows: DataFrame) -> DataFrame:
    """Compute per-conversation digests to verify no turn was lost, changed or trained on twice.

    ``turns_sha256`` hashes the role and text, each followed by a newline, of all ``n_turns`` turns.
    ``loss_sha256`` hashes the ``loss_chars`` unescaped code points covered by the loss masks.

    Windows may arrive in any order. A conversation whose windows are contiguous, as produced by
    ``format_conversations``, is hashed map-side. Only the text of the remaining conversations is
    shuffled, and it is hashed incrementally, so a long conversation is never fully held in memory.
    A duplicate window results in a wrong digest or a second row for its conversation. Empty input
    produces empty output.
    """

    def digest_complete(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, group in groupby(starmap(_Window, rows), attrgetter("conv_id")):
            for chunk in chunk_by_size(
                group, lambda window: len(window.text) + 256, _MAX_BUFFERED_CHARS
            ):
                is_contiguous = all(
                    window.window == i for i, window in enumerate(chunk)
                )
                if is_contiguous and chunk[-1].ends_segment and not chunk[-1].is_split:
                    yield conv_id, _compute_digest(chunk), None
                else:
                    yield from ((conv_id, None, window) for window in chunk)

    def digest_remaining(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (conv_id, has_digest), group in groupby(
            rows, lambda row: (row[0], row[2] is None)
        ):
            if has_digest:
                yield from ((conv_id, tuple(digest.values())) for _, digest, _ in group)
            else:
                yield conv_id, _compute_digest(
                    _Window(**fields) for *_, fields in group
                )

    projected = windows.select(*_Window._fields)
    schema = f"conv_id BIGINT, digest {_DIGEST_SCHEMA}"
    sorted_rows = (
        map_rows(
            projected,
            digest_complete,
            f"{schema}, unread {projected.schema.simpleString()}",
        )
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "unread.segment", "unread.window")
    )
    hex_cols = {name: lower(F.hex(name)) for name in ("turns_sha256", "loss_sha256")}
    return (
        map_rows(sorted_rows, digest_remaining, schema)
        .select("conv_id", "digest.*")
        .withColumns(hex_cols)
    )


class _Window(NamedTuple):
    """The window columns needed to compute a digest."""

    conv_id: int | None
    segment: int
    window: int
    text: str
    repeated_turns: int
    loss_spans: list[dict]
    is_split: bool
    ends_segment: bool


def _compute_digest(windows: Iterable[_Window]) -> tuple:
    """Compute the ``_DIGEST_SCHEMA`` fields from all windows of a conversation, given in order."""
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    num_turns = loss_chars = formatted_chars = 0
    for window in windows:
        new_turns = parse_window(window.text)[window.repeated_turns :]
        loss_texts = (
            window.text[span["start"] : span["end"]] for span in window.loss_spans
        )
        targets = "".join(map(unescape, loss_texts))
        turns_hash.update(
            "".join(f"{role}\n{text}\n" for role, text in new_turns).encode()
        )
        loss_hash.update(targets.encode())
        num_turns += len(new_turns)
        loss_chars += len(targets)
        formatted_chars += len(window.text)
    return (
        num_turns,
        turns_hash.digest(),
        loss_chars,
        loss_hash.digest(),
        formatted_chars,
    )


def _assign_segments(
    turns: DataFrame, segment_turns: int, history_turns: int
) -> DataFrame:
    """Assign each turn a ``segment`` and add ``is_copy`` rows to segments that need it as context.

    Each segment of a multi-segment conversation also gets a sentinel row with a null ``is_copy``.
    """
    segment = coalesce(floor(col("turn") / segment_turns), lit(_UNNUMBERED_SEGMENT))
    segmented = turns.select(
        col("conv_id").cast("long"),
        segment.alias("segment"),
        "turn",
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    )
    is_system = col("role") == SYSTEM
    is_history = ~is_system & (
        pmod("turn", segment_turns) >= segment_turns - history_turns
    )
    copy_flags = when(is_history, lit([False, True])).otherwise(lit([False]))
    with_history = segmented.withColumn("is_copy", explode(copy_flags)).withColumn(
        "segment", col("segment") + col("is_copy").cast("long")
    )

    first_system = F.min(
        when(is_system, struct("segment", "turn", "role", "text"))
    ).alias("system")
    is_split = (F.min("segment") < F.max("segment")).alias("is_split")
    split_convs = (
        segmented.groupBy("conv_id").agg(first_system, is_split).filter("is_split")
    )
    split_segments = join_lookup(
        segmented.select("conv_id", "segment").distinct(), split_convs, ["conv_id"]
    )
    needs_system = col("segment") > col("system.segment")
    is_copy = explode(when(needs_system, lit([None, True])).otherwise(lit([None])))
    extra_rows = split_segments.select(
        "conv_id",
        "segment",
        "system.turn",
        *(coalesce(f"system.{name}", lit("")).alias(name) for name in ("role", "text")),
        is_copy.alias("is_copy"),
    )
    return with_history.unionByName(extra_rows)


class _Turn(NamedTuple):
    """A rendered turn: its ``parts`` (open marker, escaped text, close marker) and token IDs."""

    segment: tuple
    is_copy: bool
    role: str
    parts: tuple[str, str, str]
    ids: list[np.ndarray]


def _render_turns(rows: Iterator[tuple], encoder: Encoder) -> Iterator[_Turn]:
    def render_parts(role: str, text: str) -> tuple[str, str, str]:
        open_marker, close_marker = _ROLE_MARKERS.get(role) or (
            _ROLE + escape(role) + _TURN,
            _TURN_END,
        )
        return open_marker, escape(text), close_marker

    for chunk in chunk_by_size(
        rows, lambda row: len(row[3]) + len(row[4]) + 256, _MAX_BUFFERED_CHARS
    ):
        parts = [render_parts(*row[3:]) for row in chunk]
        ids = encoder.encode(list(chain(*parts))).split()
        for i, row in enumerate(chunk):
            yield _Turn(row[:2], *row[2:4], parts[i], ids[3 * i : 3 * i + 3])


def _spans(
    segment: Iterator[_Turn], budget: WindowBudget, num_bos_tokens: int
) -> Iterator[tuple[list[_Turn], list[_Turn]]]:
    """Yield (repeated turns, new turns) for each window of a segment."""
    context = []
    for chunk in chunk_by_size(
        segment, lambda turn: sum(map(len, turn.parts)) + 256, _MAX_BUFFERED_CHARS
    ):
        turns = context + chunk
        offsets = list(
            accumulate((sum(map(len, turn.ids)) for turn in turns), initial=0)
        )
        system_idx = next(
            (i for i, turn in enumerate(turns) if turn.role == SYSTEM), len(turns)
        )
        start = len(context) + sum(turn.is_copy for turn in chunk)
        while True:
            prefix, min_start = (
                ([turns[system_idx]], system_idx + 1) if system_idx < start else ([], 0)
            )
            min_start = max(min_start, start - budget.history_turns)
            if start == len(turns):
                context = prefix + turns[min_start:]
                break
            capacity = (
                budget.tokens
                - num_bos_tokens
                - (offsets[system_idx + 1] - offsets[system_idx] if prefix else 0)
            )
            history_budget = min(
                budget.history_tokens, capacity - (offsets[start + 1] - offsets[start])
            )
            history_start = bisect_left(
                offsets, offsets[start] - history_budget, min_start, start
            )
            stop = max(
                bisect_right(offsets, offsets[history_start] + capacity) - 1, start + 1
            )
            yield prefix + turns[history_start:start], turns[start:stop]
            start = stop


def _assemble_window(
    bos_ids: np.ndarray, repeated: list[_Turn], new: list[_Turn]
) -> tuple:
    """Build a window's text, loss spans, token IDs and loss mask."""
    parts, ids, is_target = [_BOS_TOKEN], [bos_ids], [False]
    for i, turn in enumerate(repeated + new):
        parts += turn.parts
        ids += turn.ids
        is_target += [False, turn.role == ASSISTANT and i >= len(repeated), False]
    offsets = list(accumulate(map(len, parts), initial=0))
    spans = [
        (offsets[part_idx], offsets[part_idx + 1])
        for part_idx in np.flatnonzero(is_target)
    ]
    mask = np.repeat(is_target, [len(part) for part in ids])
    return "".join(parts), spans, np.concatenate(ids).astype(np.int32), mask
