"""Detect and redact PII using pattern matching, validation and context scoring.

Each task processes its own texts in time linear in their length. No shuffle is required.
"""

import ipaddress
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from feedlens.llm.frames import with_struct_fields
from feedlens.llm.tasks import map_texts

_SPANS_SCHEMA = (
    "STRUCT<spans: ARRAY<STRUCT<kind: STRING, start: INT, end: INT, score: DOUBLE>>>"
)

# Context window size in characters, and the score adjustments for positive and negative context.
_BEFORE, _AFTER = 48, 24
_SUPPORT, _DOUBT = 0.35, 0.2

# Words that suggest a number is a non-personal identifier.
_NEGATIVE_CONTEXT_WORDS = frozenset(
    "build invoice isbn order release serial sku tracking version".split()
)

_CONTEXT_WORD_PATTERN = re.compile(r"[^\W\d_]+")
_REVERSED_LOCAL_PART_PATTERN = re.compile(r"[A-Za-z0-9._%+-]+")
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")

CandidateFinder = Callable[[str], Iterable[tuple[int, int]]]


class Span(NamedTuple):
    """A PII match. Offsets are zero-based code point positions, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    score: float


@dataclass(frozen=True)
class Recogniser:
    """The candidate finder, validator, base score and context words for one kind of PII.

    Texts with none of the characters in ``needs`` cannot match and are skipped.
    """

    kind: str
    needs: str
    propose: CandidateFinder
    confirm: Callable[[str], bool]
    score: float
    context: str

    def spans(self, text: str) -> Iterator[Span]:
        """Yield the candidates that pass validation, scored by their context words."""
        for start, end in self.propose(text):
            if self.confirm(text[start:end]):
                context_text = f"{text[max(start - _BEFORE, 0) : start]} {text[end : end + _AFTER]}"
                words = set(_CONTEXT_WORD_PATTERN.findall(context_text.lower()))
                boost = _SUPPORT * bool(words.intersection(self.context.split()))
                score = (
                    self.score + boost - _DOUBT * bool(words & _NEGATIVE_CONTEXT_WORDS)
                )
                yield Span(self.kind, start, end, round(min(max(score, 0), 1), 6))


def make_regex_finder(pattern: str, group: int = 0) -> CandidateFinder:
    """Build a finder that yields the span of ``group`` for each leftmost non-overlapping match."""
    compiled = re.compile(pattern)
    return lambda text: (match.span(group) for match in compiled.finditer(text))


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield leftmost email spans, matching outwards from each @ to avoid rescanning long words."""
    reversed_text, last_end = text[::-1], 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        local_part = _REVERSED_LOCAL_PART_PATTERN.match(
            reversed_text, len(text) - domain.start(), len(text) - last_end
        )
        if local_part:
            last_end = domain.end()
            yield len(text) - local_part.end(), last_end


_find_iban_matches = make_regex_finder(
    r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b"
)


def _find_ibans(text: str) -> Iterator[tuple[int, int]]:
    """Yield IBAN candidates and their prefixes, as trailing groups may be unrelated uppercase text."""
    for start, end in _find_iban_matches(text):
        while end > start:
            yield start, end
            end = text.rfind(" ", start, end)


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]+", "", value)


def passes_luhn(digits: str) -> bool:
    """Validate the Luhn checksum of a payment card number."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def passes_mod97(iban: str) -> bool:
    """Validate the length and mod-97 checksum of an IBAN."""
    normalized = iban.replace(" ", "")
    number = "".join(
        str(int(character, 36)) for character in normalized[4:] + normalized[:4]
    )
    return 15 <= len(normalized) <= 34 and int(number) % 97 == 1


def _make_card_validator(min_digits: int, max_digits: int) -> Callable[[str], bool]:
    def is_valid_card(value: str) -> bool:
        digits = _extract_digits(value)
        return min_digits <= len(digits) <= max_digits and passes_luhn(digits)

    return is_valid_card


def _is_ipv4(value: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_ipv6(value: str) -> bool:
    try:
        return not ipaddress.IPv6Address(value).is_reserved
    except ValueError:
        return False


def _is_ssn(value: str) -> bool:
    area, group, serial = map(int, value.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _is_routing_number(value: str) -> bool:
    return (
        sum(int(digit) * weight for digit, weight in zip(value, (3, 7, 1) * 3)) % 10
        == 0
    )


def _looks_random(value: str) -> bool:
    return (
        len(set(value)) >= 8
        and any(map(str.isdigit, value))
        and any(map(str.isalpha, value))
    )


_DIGITS = "0123456789"
_CARD_CONTEXT_WORDS = (
    "card credit debit visa mastercard amex carte karte kreditkarte tarjeta"
)
_PHONE_CONTEXT_WORDS = (
    "phone tel telephone mobile call fax téléphone telefon handy teléfono móvil"
)
_NETWORK_CONTEXT_WORDS = "ip address host client server login adresse dirección"

# These base scores are high enough to meet the default threshold even with negative context.
HIGH_CONFIDENCE_RECOGNISERS = (
    Recogniser(
        "email", "@", _find_emails, bool, 0.85, "email mail contact courriel correo"
    ),
    Recogniser(
        "ip",
        _DIGITS,
        make_regex_finder(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
        _is_ipv4,
        0.7,
        _NETWORK_CONTEXT_WORDS,
    ),
    Recogniser(
        "card",
        _DIGITS,
        make_regex_finder(r"[0-9](?:[\x20-]?[0-9])++"),
        _make_card_validator(16, 19),
        0.8,
        _CARD_CONTEXT_WORDS,
    ),
    Recogniser(
        "phone",
        "+",
        make_regex_finder(r"\+[0-9][\x20().0-9-]+[0-9]"),
        lambda value: 8 <= len(_extract_digits(value)) <= 15,
        0.7,
        _PHONE_CONTEXT_WORDS,
    ),
)

# Recognisers with a base score below 0.5 need a positive context word to meet the default threshold.
RECOGNISERS = (
    *HIGH_CONFIDENCE_RECOGNISERS,
    Recogniser(
        "iban",
        _DIGITS,
        _find_ibans,
        passes_mod97,
        0.8,
        "iban bank account konto compte cuenta",
    ),
    Recogniser(
        "short_card",
        _DIGITS,
        make_regex_finder(r"[34](?<![\w+].)(?<![0-9][\x20.-].)(?:[\x20-]?[0-9])++\b"),
        _make_card_validator(13, 15),
        0.4,
        _CARD_CONTEXT_WORDS,
    ),
    Recogniser(
        "ssn",
        _DIGITS,
        make_regex_finder(r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])"),
        _is_ssn,
        0.4,
        "ssn social security taxpayer",
    ),
    Recogniser(
        "routing_number",
        _DIGITS,
        make_regex_finder(r"[0-9](?<!\w.)[0-9]{8}\b"),
        _is_routing_number,
        0.25,
        "routing aba bank",
    ),
    Recogniser(
        "local_phone",
        _DIGITS,
        make_regex_finder(r"[(0-9](?<![\w+].)(?:[\x20()./-]{0,2}[0-9])++\b"),
        lambda value: 7 <= len(_extract_digits(value)) <= 12,
        0.25,
        _PHONE_CONTEXT_WORDS,
    ),
    Recogniser(
        "ipv6",
        ":",
        make_regex_finder(r"(?<![\w:])[0-9A-Fa-f]{4}(?::{1,2}[0-9A-Fa-f]{1,4}){2,7}\b"),
        _is_ipv6,
        0.6,
        _NETWORK_CONTEXT_WORDS,
    ),
    Recogniser(
        "secret",
        ":=",
        make_regex_finder(r"""[:=]\x20?["']?([A-Za-z0-9_+/-]{16,}+={0,2})""", group=1),
        _looks_random,
        0.3,
        "token key apikey secret password passwd pwd auth credential",
    ),
)


def find_pii(
    docs: DataFrame,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add a ``spans`` column with the PII matches in the full ``text`` scoring at least ``min_score``.

    Spans are ordered by recogniser, then by start offset, and different kinds may overlap.
    Substrings of a candidate that fails validation are not retried. Null or empty text yields an
    empty list. Rows are processed independently, so duplicates are preserved and empty input yields
    empty output. An existing ``spans`` column is overwritten; other columns are unchanged.
    """

    def detect_batch(texts: list[str]) -> list[tuple[list[Span]]]:
        return [(_find_spans(text, recognisers, min_score),) for text in texts]

    return with_struct_fields(docs, map_texts(detect_batch, _SPANS_SCHEMA))


def redact_pii(
    docs: DataFrame,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Replace each ``find_pii`` span in ``text`` with a placeholder for its kind, e.g. ``[EMAIL]``.

    Overlapping spans are merged and take the kind of the earliest span (the longest on ties). Null
    text and text without matches are unchanged. All rows and all other columns are preserved.
    """

    def redact_batch(texts: list[str]) -> list[str | None]:
        spans_per_text = (_find_spans(text, recognisers, min_score) for text in texts)
        return [
            _redact_spans(text, spans) if spans else None
            for text, spans in zip(texts, spans_per_text)
        ]

    return docs.withColumn("text", coalesce(map_texts(redact_batch, "STRING"), "text"))


def _find_spans(
    text: str, recognisers: Sequence[Recogniser], min_score: float
) -> list[Span]:
    required_charsets = {recogniser.needs for recogniser in recognisers}
    matched_charsets = {
        charset
        for charset in required_charsets
        if any(character in text for character in charset)
    }
    applicable = (
        recogniser for recogniser in recognisers if recogniser.needs in matched_charsets
    )
    return [
        span
        for recogniser in applicable
        for span in recogniser.spans(text)
        if span.score >= min_score
    ]


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, last_end = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= last_end:
            parts += [text[last_end : span.start], f"[{span.kind.upper()}]"]
        last_end = max(last_end, span.end)
    return "".join(parts) + text[last_end:]
