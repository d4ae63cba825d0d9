"""License detection using the Dice coefficient between passage and template word bigrams.

Sets of sizes ``a`` and ``b`` have a Dice coefficient of at most ``2 * min(a, b) / (a + b)``, so a
passage is compared only with templates of similar size. Before that, texts and passages are
skipped if they contain no prefilter bigram, since any match must contain at least one.

The scan is a single expression of built-in Spark functions, with no join or shuffle.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    array_position,
    arrays_overlap,
    col,
    concat,
    concat_ws,
    from_json,
    get,
    inline,
    least,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from feedlens.llm.frames import let, with_struct_fields
from feedlens.llm.license_templates import TEMPLATES, Template

# Delimiters for paragraphs (a line without words), lines and sentences.
_PARAGRAPH_END = r"\n[^\p{L}\p{N}\n]*+\n"
_WRAPPED_SENTENCE_END = rf"{_PARAGRAPH_END}|(?<=[.!?;|])\s"
_RUN_DELIMITERS = (_PARAGRAPH_END, r"\n", _WRAPPED_SENTENCE_END)
_PASSAGE_DELIMITERS = (*_RUN_DELIMITERS, r"[.!?;|]\s|\n")

# Matches a copyright statement up to the end of its line or sentence, or a list item number.
_VARIABLE_PARTS = r"(?md)^[^\p{L}\p{N}\n]*+(?:copyright ++(?:\(c\)|©|\d{4})[^\n.!?;|]*+|\d{1,2}[.)](?!\S))"

_MATCHES_SCHEMA = "ARRAY<STRUCT<license: STRING, dice: DOUBLE>>"


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, min_dice: float = 0.8
) -> DataFrame:
    """Detect licenses in each row's full ``text`` and add ``license``, ``dice`` and ``matches``.

    Candidate passages are the full text, its paragraphs, lines and sentences, and consecutive runs
    of those that each have at least half of their bigrams in the template vocabulary. A sentence
    wrapped over several lines is checked both whole and line by line.
    Matching ignores case, punctuation, comment markers, list numbers, copyright statements and the
    licence/license spelling difference. A passage matches its most similar template if the score
    is at least ``min_dice``. ``matches`` lists each license once, best first, and ``license`` and
    ``dice`` hold the top match. Ties go to the longer template, then to the lowest identifier.

    Unmatched texts, including null and empty ones, get two nulls and an empty array. Templates
    with fewer than two words never match. Rows are scanned independently, so duplicates are
    preserved and empty input gives empty output. Existing columns with any of the three names are
    replaced; other columns are preserved.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    prepared_templates = _prepare_templates(docs.sparkSession, templates)
    templates_col = _typed_literal(
        prepared_templates, "ARRAY<STRUCT<license: STRING, bigrams: ARRAY<STRING>>>"
    )
    prefilter_bigrams = {
        bigram
        for template in prepared_templates
        for bigram in _select_prefilter_bigrams(template["bigrams"], min_dice)
    }
    prefilter_col = _typed_literal(sorted(prefilter_bigrams), "ARRAY<STRING>")
    all_bigrams = {
        bigram for template in prepared_templates for bigram in template["bigrams"]
    }
    vocabulary = _typed_literal(sorted(all_bigrams), "ARRAY<STRING>")

    def find_matches(text: Column) -> Column:
        parts = (split(text, delimiter) for delimiter in _PASSAGE_DELIMITERS)
        runs = (
            _find_matching_runs(split(text, delimiter), vocabulary)
            for delimiter in _RUN_DELIMITERS
        )
        passages = concat(array(text), *runs, *parts)
        passage_bigrams = transform(array_distinct(passages), _extract_bigrams)
        candidates = F.filter(
            passage_bigrams, lambda bigrams: arrays_overlap(bigrams, prefilter_col)
        )
        bigram_sets = transform(candidates, array_distinct)
        best_matches = transform(
            bigram_sets,
            lambda bigrams: _find_best_template(bigrams, templates_col, min_dice),
        )
        return let(
            sort_array(F.filter(best_matches, lambda match: match["dice"] >= min_dice)),
            _deduplicate_matches,
        )

    def scan_text(text: Column) -> Column:
        passes_prefilter = arrays_overlap(_extract_bigrams(text), prefilter_col)
        return when(passes_prefilter, find_matches(text)).otherwise(
            array().cast(_MATCHES_SCHEMA)
        )

    def summarize_matches(matches: Column) -> Column:
        best_match = get(matches, 0)
        fields = {
            "license": best_match["license"],
            "dice": best_match["dice"],
            "matches": matches,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    return with_struct_fields(
        docs, let(let(_normalize_text(col("text")), scan_text), summarize_matches)
    )


def _typed_literal(value: list, data_type: str) -> Column:
    return from_json(lit(json.dumps(value)), data_type)


def _normalize_text(text: Column) -> Column:
    return replace(lower(text), lit("licenc"), lit("licens"))


def _extract_bigrams(passage: Column) -> Column:
    """Return word bigrams, with duplicates, ignoring copyright statements and list numbers."""

    def to_bigrams(words: Column) -> Column:
        next_words = F.slice(words, 2, size(words))
        return transform(
            next_words, lambda word, prev_idx: concat_ws(" ", words[prev_idx], word)
        )

    cleaned_text = regexp_replace(passage, _VARIABLE_PARTS, "")
    return let(regexp_extract_all(cleaned_text, lit(r"[\p{L}\p{N}]+"), 0), to_bigrams)


def _find_matching_runs(parts: Column, vocabulary: Column) -> Column:
    """Merge consecutive parts that each have at least half of their bigrams in ``vocabulary``."""

    def has_enough_overlap(bigrams: Column) -> Column:
        return 2 * size(array_intersect(vocabulary, bigrams)) >= size(bigrams)

    def mask_unmatched(part: Column) -> Column:
        is_match = let(array_distinct(_extract_bigrams(part)), has_enough_overlap)
        return when(is_match, part).otherwise("\0")

    return split(array_join(transform(parts, mask_unmatched), "\n"), r"\x00")


def _prepare_templates(
    spark: SparkSession, templates: Sequence[Template]
) -> list[dict]:
    """Return each template's ``license`` and ``bigrams``, normalized exactly like the documents."""
    records = [{"license": license, "text": text} for license, text in templates]
    template_fields = inline(
        _typed_literal(records, "ARRAY<STRUCT<license: STRING, text: STRING>>")
    )
    bigrams = array_distinct(_extract_bigrams(_normalize_text(col("text")))).alias(
        "bigrams"
    )
    rows = (
        spark.range(0, 1, 1, 1)
        .select(template_fields)
        .select("license", bigrams)
        .collect()
    )
    return [row.asDict() for row in rows if row.bigrams]


def _select_prefilter_bigrams(bigrams: list[str], min_dice: float) -> list[str]:
    """Select a template's longest bigrams until the remaining ones cannot reach ``min_dice``."""
    selected, remaining = [], sorted(bigrams, key=len)
    while 2 * len(remaining) / (len(remaining) + len(bigrams)) >= min_dice:
        selected.append(remaining.pop())
    return selected


def _find_best_template(bigrams: Column, templates: Column, min_dice: float) -> Column:
    """Return the most similar template within the size bounds as a struct that sorts best first."""

    def compute_dice(template: Column, num_shared: Column) -> Column:
        return 2 * num_shared / (size(bigrams) + size(template["bigrams"]))

    def is_within_size_bounds(template: Column) -> Column:
        return (
            compute_dice(template, least(size(bigrams), size(template["bigrams"])))
            >= min_dice
        )

    def score_template(template: Column) -> Column:
        return let(
            compute_dice(template, size(array_intersect(template["bigrams"], bigrams))),
            lambda similarity: struct(
                (-similarity).alias("distance"),
                (-size(template["bigrams"])).alias("shortness"),
                template["license"].alias("license"),
                similarity.alias("dice"),
            ),
        )

    return array_min(
        transform(F.filter(templates, is_within_size_bounds), score_template)
    )


def _deduplicate_matches(ranked: Column) -> Column:
    """Return the ``license`` and ``dice`` of the top-ranked match for each license."""

    def get_first_match(license: Column) -> Column:
        match_idx = array_position(ranked["license"], license).cast("int") - 1
        return struct(license.alias("license"), ranked[match_idx]["dice"].alias("dice"))

    return transform(array_distinct(ranked["license"]), get_first_match)
