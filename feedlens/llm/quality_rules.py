"""Quality filtering by weak supervision, using weighted votes from noisy heuristic rules.

Each rule votes against a document, for it, or abstains. Rule reliability is estimated without
labels, by expectation-maximisation on the agreement between rules (Dawid and Skene, 1979). A
document is accepted if it is probably good, even if some rules vote against it.

All per-document logic uses built-in Spark functions, and no text is shuffled.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    exp,
    expr,
    flatten,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from feedlens.llm.frames import let, materialize

AGAINST, ABSTAIN, FOR = 0, 1, 2

# Fitting collects one row per vote pattern, so at most 3**_MAX_RULES rows.
_MAX_RULES = 12

# Pseudocounts (against, abstain, for) for bad and good documents, to smooth estimates on small corpora.
_PRIOR_VOTES = np.array([[3.0, 5.0, 2.0], [0.1, 4.9, 5.0]])

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Rule:
    """SQL conditions on the columns of ``text_statistics``. If neither holds, the rule abstains."""

    name: str
    against: str
    in_favour: str = "false"

    def vote(self) -> Column:
        """Return a column that evaluates to ``AGAINST``, ``FOR`` or ``ABSTAIN``."""
        against_vote = when(expr(self.against), AGAINST)
        return against_vote.when(expr(self.in_favour), FOR).otherwise(ABSTAIN)


RULES = (
    Rule("length", "n_words < 50"),
    Rule("word_length", "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"),
    Rule("symbols", "n_symbols > 0.1 * n_words", "n_symbols < 0.01 * n_words"),
    Rule("letters", "n_letters < 0.75 * word_chars", "n_letters > 0.92 * word_chars"),
    Rule("letterless_words", "n_letterless_words > 0.2 * n_words"),
    Rule("capitals", "n_capitals > 0.3 * n_letters", "n_capitals < 0.1 * n_letters"),
    Rule("digits", "n_digits > 0.3 * word_chars"),
    Rule(
        "sentences",
        "n_sentence_marks > 0.5 * n_words OR n_sentence_marks < floor(n_words / 200)",
        "n_sentence_marks > 0.02 * n_words AND n_sentence_marks < 0.25 * n_words",
    ),
    Rule("repeated_lines", "n_dup_lines > 0.3 * n_lines"),
    Rule(
        "repeated_phrases",
        "n_repeat_words > 0.4 * n_words",
        "n_repeat_words < 0.2 * n_words",
    ),
    Rule("vocabulary", "n_distinct_words < least(3 * sqrt(n_words), 0.5 * n_words)"),
)


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and counts over each row's full ``text``. All counts are 0 for null text.

    Words are split on ASCII whitespace, and lengths are in code points. Blank lines are ignored, and
    ``n_dup_lines`` counts lines that duplicate an earlier one. ``n_repeat_words`` counts words
    covered by a word trigram that occurs more than once.
    """
    text, words, lines, remaining_chars = map(col, ("text", "words", "lines", "rest"))

    def count_matches(source: Column, pattern: str) -> Column:
        return regexp_count(source, lit(pattern))

    def count_chars(char_class: str) -> Column:
        return length(regexp_replace(remaining_chars, f"[^{char_class}]+", ""))

    tokenized = docs.select(
        "doc_id", coalesce(text, lit("")).alias("text")
    ).withColumns(
        {
            "words": regexp_extract_all(text, lit(_WORD_PATTERN), 0),
            "lines": F.filter(
                split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)
            ),
            # Strip the characters that make up most prose, leaving few to classify.
            "rest": regexp_replace(
                text, r"[\x20\x09-\x0D\p{Ll}\p{Lo}\p{Lm}\p{M}]+", ""
            ),
        }
    )
    word_chars = length(array_join(words, ""))
    counts = {
        "n_words": size(words),
        "word_chars": word_chars,
        "n_symbols": count_chars("#*$%&|<>"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": let(words, _words_in_repeated_windows),
        "n_lines": size(lines),
        "n_distinct_words": size(array_distinct(words)),
        "n_letterless_words": count_matches(
            concat(lit(" "), text), r"\s[^\s\p{L}]++(?!\S)"
        ),
        "n_letters": word_chars - count_chars(r"\P{L}"),
        "n_capitals": count_chars(r"\p{L}"),
        "n_digits": count_chars(r"\p{Nd}"),
        "n_sentence_marks": count_chars(".!?。！？।؟"),
    }
    return tokenized.select(
        "doc_id", *(count.cast("long").alias(name) for name, count in counts.items())
    )


def _words_in_repeated_windows(words: Column) -> Column:
    """Count words in repeated trigrams. Sort by hash to find candidates, then by text to verify them."""

    def get_trigram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(3)]

    def unpack_start(packed: Column) -> Column:
        return packed.bitwiseAND(0xFFFFFFFF).cast("int")

    def build_trigram_struct(start: Column) -> Column:
        return struct(
            concat_ws(" ", *get_trigram(start)).alias("window"), start.alias("start")
        )

    def pack_hash_and_start(start: Column) -> Column:
        return shiftleft(xxhash64(*get_trigram(start)), 32).bitwiseOR(start)

    packed_hashes = transform(sequence(lit(0), size(words) - 3), pack_hash_and_start)
    candidates = _find_duplicates(packed_hashes, lambda packed: shiftright(packed, 32))
    trigrams = transform(
        candidates, lambda packed: build_trigram_struct(unpack_start(packed))
    )
    starts = _find_duplicates(trigrams, lambda trigram: trigram["window"])["start"]
    word_indices = flatten(transform(starts, lambda start: sequence(start, start + 2)))
    return when(size(words) < 4, 0).otherwise(size(array_distinct(word_indices)))


def _find_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return all items with a duplicate ``key``. Items must sort by that key first."""

    def find_adjacent_duplicates(sorted_items: Column) -> Column:
        indices = when(size(sorted_items) > 1, sequence(lit(1), size(sorted_items) - 1))
        match_indices = F.filter(
            indices, lambda i: key(sorted_items[i]) == key(sorted_items[i - 1])
        )
        duplicate_indices = array_distinct(
            flatten(transform(match_indices, lambda i: array(i - 1, i)))
        )
        return transform(
            coalesce(duplicate_indices, array()), lambda i: sorted_items[i]
        )

    return let(sort_array(items), find_adjacent_duplicates)


@dataclass(frozen=True)
class VoteModel:
    """Conditional vote probabilities ``chances[rule, is_good, vote]`` and the prior ``good_share``."""

    rules: Sequence[Rule]
    good_share: float
    chances: np.ndarray

    @property
    def evidence(self) -> np.ndarray:
        """The log-likelihood ratio of good to bad for each rule and vote."""
        return np.log(self.chances[:, 1] / self.chances[:, 0])

    @property
    def prior_log_odds(self) -> float:
        """The prior log odds that a document is good."""
        return float(np.log(self.good_share / (1 - self.good_share)))

    def accuracies(self) -> dict[str, float]:
        """Return the estimated accuracy of each rule, excluding abstentions."""
        joint = self.chances * np.array([[1 - self.good_share], [self.good_share]])
        correct = joint[:, 0, AGAINST] + joint[:, 1, FOR]
        incorrect = joint[:, 1, AGAINST] + joint[:, 0, FOR]
        return {
            rule.name: accuracy
            for rule, accuracy in zip(self.rules, correct / (correct + incorrect))
        }

    def posterior(self) -> Column:
        """Return the posterior probability that a document is good, given its ``text_statistics``."""
        rule_weights = zip(self.rules, self.evidence.tolist())
        log_odds = sum(lit(weights)[rule.vote()] for rule, weights in rule_weights)
        return 1 / (1 + exp(-(log_odds + self.prior_log_odds)))


def fit_vote_model(statistics: DataFrame, rules: Sequence[Rule] = RULES) -> VoteModel:
    """Estimate rule reliability from all ``text_statistics`` rows, running EM until convergence.

    Spark counts the documents per vote pattern, which is a sufficient statistic. During fitting,
    documents with no ``AGAINST`` votes are treated as good. This prevents label switching and keeps
    a clean corpus from being split on an irrelevant feature.
    """
    if not 0 < len(rules) <= _MAX_RULES:
        raise ValueError(f"between 1 and {_MAX_RULES} rules are needed")
    pattern = sum(rule.vote() * 3**i for i, rule in enumerate(rules))
    pattern_counts = sorted(statistics.groupBy(pattern).count().collect())
    patterns, doc_counts = np.array(pattern_counts, dtype=np.int64).reshape(-1, 2).T
    votes = patterns // 3 ** np.arange(len(rules))[:, None] % 3

    against_counts = (votes == AGAINST).sum(axis=0)
    p_good = 0.5**against_counts
    previous_probs = np.inf
    while True:
        model = _estimate_model_parameters(
            rules, votes, doc_counts * np.array([1 - p_good, p_good])
        )
        if np.abs(model.chances - previous_probs).max() < 1e-7:
            return model
        evidence = np.take_along_axis(model.evidence, votes, axis=1).sum(axis=0)
        posterior = 1 / (1 + np.exp(-model.prior_log_odds - evidence))
        p_good = np.where(against_counts == 0, 1, posterior)
        previous_probs = model.chances


def _estimate_model_parameters(
    rules: Sequence[Rule], votes: np.ndarray, expected_counts: np.ndarray
) -> VoteModel:
    """Run the M-step, given the expected counts of bad and good documents per vote pattern."""
    counts = [
        [np.bincount(rule_votes, class_counts, 3) for class_counts in expected_counts]
        for rule_votes in votes
    ]
    counts = np.array(counts) + _PRIOR_VOTES
    good_share = (expected_counts[1].sum() + 1) / (expected_counts.sum() + 2)
    return VoteModel(rules, good_share, counts / counts.sum(axis=2, keepdims=True))


def apply_quality_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return each row's ``text_statistics`` with ``objections``, ``p_good`` and ``accepted``.

    ``objections`` lists the rules that voted against the row, and ``p_good`` is its posterior
    probability. A row is ``accepted`` if ``p_good >= min_probability``, unless its text is null or
    has no words. Duplicate rows and null ids are scored and counted like any other row. Other
    columns are ignored, and empty input yields empty output.
    """
    statistics = materialize(text_statistics(docs), "text-statistics")
    model = fit_vote_model(statistics, rules)
    failed_rules = array(*(when(rule.vote() == AGAINST, rule.name) for rule in rules))
    scored = statistics.withColumns(
        {"objections": array_compact(failed_rules), "p_good": model.posterior()}
    )
    accepted = (col("p_good") >= min_probability) & (col("n_words") > 0)
    return scored.withColumn("accepted", accepted)
