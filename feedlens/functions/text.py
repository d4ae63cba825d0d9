"""Tokenisers. The analyses split text by different rules, so each rule has its own function."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    length,
    lit,
    lower,
    nullif,
    regexp_replace,
    rtrim,
    split,
    transform,
    trim,
    when,
)

# Common English words excluded from the content analyses.
STOP_WORDS = ("this", "that", "with", "from", "have", "your", "the", "and", "for")

# Minimum length, in code points, for a token to count as a word.
MIN_WORD_LENGTH = 4

ASCII_WHITE_SPACE = " \t\n\v\f\r"

# Characters removed by Unicode-aware stripping. U+3000 is the highest such code point.
UNICODE_WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3000 + 1))))


def pieces(text: Column | str) -> Column:
    """Split ``text`` on spaces, preserving case and empty tokens."""
    return split(text, " ")


def tokens(text: Column | str) -> Column:
    """Lowercase ``text`` and split it on ASCII whitespace, keeping empty tokens.

    Whitespace is normalised to spaces first, since a single-character split avoids regex matching.
    """
    return pieces(regexp_replace(lower(text), r"[\t-\r]", " "))


def is_word(token: Column, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Check whether a token meets the minimum word length and is not a stop word."""
    return (length(token) >= MIN_WORD_LENGTH) & ~token.isin(*stop_words)


def words(text: Column | str) -> Column:
    """Return the words in ``text`` in order, excluding short tokens and stop words."""
    return F.filter(tokens(text), lambda token: is_word(token))


def distinct_words(text: Column | str) -> Column:
    """Return the distinct words in ``text``."""
    return array_distinct(words(text))


def word_slots(text: Column | str) -> Column:
    """Return the non-empty tokens, replacing non-words with null to preserve positions."""
    return transform(
        array_remove(tokens(text), ""), lambda token: when(is_word(token), token)
    )


def split_line(line: Column) -> Column:
    """Split a line on spaces, dropping trailing empty tokens.

    An empty line yields one empty token, but a line containing only spaces yields null.
    """
    trimmed = rtrim(line)
    return when((trimmed != "") | (line == ""), pieces(trimmed))


def headline(title: Column | str) -> Column:
    """Normalise a title for comparison across sources; null if the result is empty."""
    return nullif(trim(lower(title)), lit(""))
