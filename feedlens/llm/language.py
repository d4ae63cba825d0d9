"""Language identification using bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its typical n-grams. The filters share their hash functions and
are interleaved with one bit per language in each slot, so a bitwise AND of a few slots tests an
n-gram against every language. Hits are counted per language and corrected for each filter's false
positive rate, which would otherwise bias predictions towards the most saturated filters.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    bit_or,
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    expr,
    floor,
    inline,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from feedlens.llm.frames import materialize, with_struct_fields
from feedlens.llm.tasks import (
    Batches,
    map_batches,
    map_texts,
    chunk_by_size,
    iter_rows,
    chunk_texts,
)
from feedlens.llm.words import Runs, folding, ngram_hashes, translate_code_points

UNDETERMINED_LANGUAGE = "und"

# Bit offset into the n-gram hash for each Bloom filter probe.
_PROBE_SHIFTS = (0, 18, 36)
_MAX_SLOTS = 1 << 28
_SLOTS_PER_NGRAM = 16
_BLOCK_BYTES = 1 << 16
_TRAINING_CHUNK_CHARS = 1 << 21

_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters: language ``i`` uses bit ``i % 8`` of ``table`` row ``i // 8``.

    ``languages`` is sorted by descending training document count, then by name.
    """

    languages: tuple[str, ...]
    widths: tuple[int, ...]
    table: np.ndarray
    false_positive_rates: np.ndarray

    def identify(self, texts: list[str]) -> list[tuple[str, float]]:
        """Return each text's language and the estimated fraction of its n-grams that match it."""
        if not self.languages:
            return [(UNDETERMINED_LANGUAGE, 0.0)] * len(texts)
        hits, ngram_counts = self._hits(_normalize_letters(texts))
        fp_rates = self.false_positive_rates
        scores = (hits / np.maximum(ngram_counts, 1) - fp_rates) / np.maximum(
            1 - fp_rates, 1e-9
        )
        scores = scores.clip(0, 1)
        return [
            (
                (self.languages[best_idx], score)
                if any(map(str.isalpha, text))
                else (UNDETERMINED_LANGUAGE, 0.0)
            )
            for text, best_idx, score in zip(
                texts, scores.argmax(axis=1), scores.max(axis=1)
            )
        ]

    def _hits(self, letters: Runs) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's Bloom filter hit count per language and its total n-gram count."""
        mask_counts = np.zeros((len(letters.sizes), len(self.table), 256))
        for width in self.widths:
            ngrams = _hash_char_ngrams(letters, width)
            probes = [
                ngrams >> shift & (self.table.shape[1] - 1) for shift in _PROBE_SHIFTS
            ]
            for row_idx, slots in enumerate(self.table):
                masks = np.bitwise_and.reduce([slots.take(probe) for probe in probes])
                for text_idx, span in enumerate(_spans(letters, width)):
                    mask_counts[text_idx, row_idx] += np.bincount(
                        masks[span], minlength=256
                    )
        popcounts = (mask_counts @ _BITS_OF_BYTE).reshape(len(mask_counts), -1)
        return popcounts[:, : len(self.languages)], mask_counts[:, :1].sum(axis=2)


def fit_language_filters(
    examples: DataFrame,
    widths: tuple[int, ...] = (3, 5),
    examples_per_language: int = 5000,
    min_frequency_ratio: float = 0.25,
    max_table_bytes: int = 64 << 20,
    min_doc_freq: int = 1,
) -> LanguageFilters:
    """Fit Bloom filters on full texts and their ``lang`` labels, skipping rows that lack either.

    Languages with more than ``examples_per_language`` rows are downsampled by hash to roughly that
    many. An n-gram is added to a language's filter if its relative frequency there is at least
    ``min_frequency_ratio`` times the maximum across languages, which excludes quoted and
    mislabelled text. The table grows with the n-gram count up to ``max_table_bytes``, after which
    only the false positive rate increases.

    An n-gram must also occur in at least ``min_doc_freq`` distinct texts of the language. Use 2 or
    more when scoring the training data, otherwise each sampled text matches its own n-grams.
    """
    labelled_docs = examples.filter(col("lang").isNotNull())
    language_counts = (
        labelled_docs.groupBy("lang").count().orderBy(desc("count"), "lang")
    )
    max_languages = max_table_bytes // _BLOCK_BYTES * 8
    count_rows = language_counts.take(max_languages + 1)
    if len(count_rows) > max_languages:
        raise ValueError(
            f"max_table_bytes leaves room for only {max_languages} languages"
        )
    if not count_rows:
        return LanguageFilters((), widths, np.zeros((0, 1), np.uint8), np.zeros(0))
    languages, doc_counts = zip(*count_rows)

    language_idx = (array_position(lit(list(languages)), col("lang")) - 1).cast("int")
    hash_bucket = pmod(xxhash64("doc_id", "text"), lit(list(doc_counts))[language_idx])
    sampled_docs = labelled_docs.filter(hash_bucket < examples_per_language).select(
        language_idx.alias("language"), "text"
    )
    if min_doc_freq > 1:
        sampled_docs = sampled_docs.distinct()
    typical_ngrams = materialize(
        _select_typical_ngrams(sampled_docs, widths, min_frequency_ratio, min_doc_freq),
        "language-ngrams",
    )
    table = _build_bit_sliced_table(typical_ngrams, len(languages), max_table_bytes)
    set_bit_counts = [
        np.count_nonzero(table[i // 8] & (1 << i % 8)) for i in range(len(languages))
    ]
    fp_rates = (np.array(set_bit_counts) / table.shape[1]) ** len(_PROBE_SHIFTS)
    return LanguageFilters(languages, widths, table, fp_rates)


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) columns based only on each row's full ``text``.

    Null texts and texts without letters get ``und`` and 0, as do all texts if no language was
    fitted. Ties go to the language with more training documents. Rows are scored independently, so
    duplicates are preserved and empty input gives empty output. Existing columns with either name
    are replaced; other columns are preserved.
    """
    broadcast_filters = docs.sparkSession.sparkContext.broadcast(filters)
    result_schema = "STRUCT<lang_pred: STRING, score: DOUBLE>"
    return with_struct_fields(
        docs,
        map_texts(lambda texts: broadcast_filters.value.identify(texts), result_schema),
    )


def filter_by_language(
    docs: DataFrame,
    filters: LanguageFilters,
    wanted: tuple[str, ...] | None = None,
    min_score: float = 0.2,
) -> DataFrame:
    """Keep rows predicted as a ``wanted`` language (default: any) with at least ``min_score``."""
    broadcast_filters = docs.sparkSession.sparkContext.broadcast(filters)
    allowed_languages = set(filters.languages if wanted is None else wanted) - {
        UNDETERMINED_LANGUAGE
    }

    def is_allowed_language(texts: list[str]) -> list[bool]:
        predictions = broadcast_filters.value.identify(texts)
        return [
            language in allowed_languages and score >= min_score
            for language, score in predictions
        ]

    return docs.filter(map_texts(is_allowed_language, "BOOLEAN"))


def _normalize_letters(texts: list[str]) -> Runs:
    """Lowercase letters, collapse each run of non-letters to 0, and surround each text with 0."""
    characters, bounds = translate_code_points(texts, folding(digits=False))
    keep_mask = characters != 0
    keep_mask[1:] |= characters[:-1] != 0
    keep_mask[bounds] = True
    indices = np.flatnonzero(keep_mask)
    return Runs(
        characters.take(indices).astype(np.uint64), np.searchsorted(indices, bounds)
    )


def _hash_char_ngrams(letters: Runs, width: int) -> np.ndarray:
    hashes = ngram_hashes(letters.values, width)
    return (hashes ^ hashes >> 29).view(np.int64)


def _spans(letters: Runs, width: int) -> list[slice]:
    """Return each text's slice of n-gram offsets. N-grams extend no further than its trailing 0."""
    starts = letters.bounds.tolist()
    counts = np.maximum(letters.sizes - width + 2, 0).tolist()
    return [slice(start, start + count) for start, count in zip(starts, counts)]


def _select_typical_ngrams(
    examples: DataFrame,
    widths: tuple[int, ...],
    min_frequency_ratio: float,
    min_doc_freq: int,
) -> DataFrame:
    """Return the (``gram``, ``language``) pairs to insert into the Bloom filters."""

    def count_ngrams(batches: Batches) -> Iterator:
        rows = iter_rows(batches)
        for chunk in chunk_by_size(
            rows, lambda row: len(row[1] or "") + 64, _TRAINING_CHUNK_CHARS
        ):
            texts_by_language = defaultdict(list)
            for language, text in chunk:
                texts_by_language[language].append(text)
            for language, texts in texts_by_language.items():
                ngram_arrays = []
                for letters in map(_normalize_letters, chunk_texts(texts)):
                    for width in widths:
                        ngrams = _hash_char_ngrams(letters, width)
                        ngram_arrays += [
                            ngrams[span] for span in _spans(letters, width)
                        ]
                ngrams, counts = np.unique(
                    np.concatenate(ngram_arrays), return_counts=True
                )
                distinct_per_text = np.concatenate(
                    [np.unique_counts(hashes).values for hashes in ngram_arrays]
                )
                _, doc_freqs = np.unique(distinct_per_text, return_counts=True)
                yield ngrams, np.full(
                    len(ngrams), language, np.int32
                ), counts, doc_freqs

    partial_counts = map_batches(
        examples, count_ngrams, "gram BIGINT, language INT, count BIGINT, texts BIGINT"
    )
    sum_exprs = (F.sum(name).alias(name) for name in ("count", "texts"))
    aggregated_counts = partial_counts.groupBy("gram", "language").agg(*sum_exprs)
    counts = materialize(aggregated_counts, "language-counts")
    totals = counts.groupBy("language").agg(F.sum("count").alias("total"))
    language_freq = struct((col("count") / col("total")).alias("share"), "language")
    frequent_ngrams = counts.filter(col("texts") >= min_doc_freq)
    # Safe to broadcast and collect_list: both hold one entry per language, and those are capped.
    grouped_by_ngram = frequent_ngrams.join(broadcast(totals), "language").groupBy(
        "gram"
    )
    ngram_freqs = grouped_by_ngram.agg(collect_list(language_freq).alias("uses"))
    freqs_with_max = ngram_freqs.select(
        "gram", array_max("uses.share").alias("highest"), inline("uses")
    )
    is_typical = col("share") >= min_frequency_ratio * col("highest")
    return freqs_with_max.filter(is_typical).select("gram", "language")


def _build_bit_sliced_table(
    typical_ngrams: DataFrame, num_languages: int, max_bytes: int
) -> np.ndarray:
    """Build the Bloom filter table in blocks on the executors and assemble it on the driver."""
    num_rows = -(-num_languages // 8)
    max_ngrams = (
        typical_ngrams.groupBy("language").count().agg(F.max("count")).first()[0] or 0
    )
    target_slots = min(
        2 * _SLOTS_PER_NGRAM * max_ngrams, max_bytes // num_rows, _MAX_SLOTS
    )
    num_slots = 1 << max(target_slots, _BLOCK_BYTES).bit_length() - 1

    probes = array(
        *(
            shiftright("gram", shift).bitwiseAND(num_slots - 1)
            for shift in _PROBE_SHIFTS
        )
    )
    byte_offset = (floor(col("language") / 8) * num_slots + col("slot")).alias("place")
    mask = bit_or(expr("shiftleft(1, language % 8)")).alias("mask")
    masks = (
        typical_ngrams.withColumn("slot", explode(probes))
        .groupBy(byte_offset)
        .agg(mask)
    )

    def build_block(group: pa.Table) -> pa.Table:
        block = np.zeros(_BLOCK_BYTES, np.uint8)
        block[group["place"].to_numpy() % _BLOCK_BYTES] = group["mask"].to_numpy()
        return pa.table({"block": group["block"][:1], "masks": [block.tobytes()]})

    grouped_by_block = masks.withColumn(
        "block", floor(col("place") / _BLOCK_BYTES)
    ).groupBy("block")
    table = np.zeros((num_rows * num_slots // _BLOCK_BYTES, _BLOCK_BYTES), np.uint8)
    for block_idx, content in grouped_by_block.applyInArrow(
        build_block, "block BIGINT, masks BINARY"
    ).collect():
        table[block_idx] = np.frombuffer(content, np.uint8)
    return table.reshape(num_rows, num_slots)
