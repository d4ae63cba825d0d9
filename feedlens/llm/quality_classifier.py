"""Score document quality with k-nearest neighbours in a latent semantic space.

A document's terms are its words, its character-class bigrams and features for repeated word
n-grams. Its TF-IDF vector is projected onto the leading singular vectors of the labelled examples.
The examples' latent vectors are broadcast, and each task multiplies them with batches of its own
documents, so scoring is exact and needs no shuffle.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, explode, pmod, xxhash64

from feedlens.llm.frames import materialize, with_struct_fields
from feedlens.llm.tasks import Batches, map_batches, map_rows, map_texts
from feedlens.llm.words import (
    all_characters,
    ngram_hashes,
    translate_code_points,
    word_hashes,
)
from feedlens.sources.folders import reliable_checkpoint

# Each of these characters has its own class. The rest are classed as letter, uppercase, digit or other.
_SEPARATOR_CHARS = " \n" + string.punctuation
_NUM_CHAR_CLASSES = 4 + len(_SEPARATOR_CHARS)
_REPEAT_WIDTHS = (1, 3, 8)

# The number of examples is capped, so a fixed partition count is sufficient.
_NUM_EXAMPLE_PARTITIONS = 8
_POWER_ITERATIONS = 3
_PRODUCTS_PER_BATCH = 1 << 21

_TERMS_SCHEMA = "STRUCT<terms: ARRAY<INT>, counts: ARRAY<INT>>"

TermCounts = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LatentSpace:
    """The inverse document frequency of every term, and its coordinates along the latent axes."""

    idf: np.ndarray
    axes: np.ndarray

    def weights(self, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return a document's L2-normalized TF-IDF weights."""
        return _l2_normalize(np.sqrt(counts) * self.idf[terms])

    def vector(self, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return a document's latent vector, which has unit length or is all zeros.

        Values are rounded to 24 fractional bits so that dot products have no rounding error. Cosine
        similarities are therefore independent of batching, and ties are exact.
        """
        return (
            np.round(
                _l2_normalize(self.weights(terms, counts) @ self.axes[terms]) * 2**24
            )
            / 2**24
        )


@dataclass(frozen=True)
class NeighbourModel:
    """A k-NN model: labelled examples as rows of ``vectors``, and the space used to embed texts."""

    word_slots: int
    space: LatentSpace
    vectors: np.ndarray
    labels: np.ndarray

    def scores(self, texts: list[str], neighbours: int) -> Iterator[float]:
        """Yield each text's mean neighbour label, weighted by cosine similarity."""
        term_counts = count_terms(texts, self.word_slots)
        prior = self.labels.mean() if len(self.labels) else 0.5
        batch_size = max(_PRODUCTS_PER_BATCH // max(len(self.labels), 1), 1)
        for start in range(0, len(texts), batch_size):
            batch = np.array(
                [
                    self.space.vector(*doc_terms)
                    for doc_terms in term_counts[start : start + batch_size]
                ]
            )
            for text, similarities in zip(texts[start:], batch @ self.vectors.T):
                yield (
                    self._vote(similarities, neighbours, prior) if text.strip() else 0.0
                )

    def _vote(self, similarities: np.ndarray, neighbours: int, prior: float) -> float:
        threshold = (
            np.partition(similarities, -neighbours)[-neighbours]
            if len(similarities) > neighbours
            else 0
        )
        nearest = np.flatnonzero(similarities >= max(threshold, np.finfo(float).tiny))
        return (
            np.average(self.labels[nearest], weights=similarities[nearest])
            if len(nearest)
            else prior
        )


def fit_neighbour_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 16_384,
    dimensions: int = 48,
    word_slots: int = 1 << 14,
) -> NeighbourModel:
    """Fit a model on the documents (``doc_id``, ``text``) that have a label (``doc_id``, ``label``).

    Labels range from 0 to 1. Null ids and labels are dropped. For duplicate ids, labels are averaged
    and the minimum text is used. If more than ``max_examples`` documents are labelled, that many are
    sampled by id hash. This caps the size of the broadcast model at about
    ``dimensions * (8 * max_examples + 4 * word_slots)`` bytes. Words are hashed into ``word_slots``
    buckets, so there are no out-of-vocabulary words.
    """
    sampled_labels = _sample_labels(docs, labels, max_examples)
    labelled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    deduplicated = labelled_docs.groupBy("doc_id", "label").agg(
        F.min("text").alias("text")
    )
    sorted_docs = deduplicated.repartition(
        _NUM_EXAMPLE_PARTITIONS, "doc_id"
    ).sortWithinPartitions("doc_id")
    features = with_struct_fields(
        sorted_docs,
        map_texts(lambda texts: count_terms(texts, word_slots), _TERMS_SCHEMA),
    )
    examples = reliable_checkpoint(
        features.select("label", "terms", "counts")
    ).coalesce(_NUM_EXAMPLE_PARTITIONS)

    space = _fit_latent_space(
        examples, word_slots + _NUM_CHAR_CLASSES**2 + len(_REPEAT_WIDTHS), dimensions
    )

    def embed(batches: Batches) -> Iterator:
        for batch in batches:
            yield batch["label"], [
                space.vector(*doc_terms) for doc_terms in _iter_term_counts([batch])
            ]

    embedded = map_batches(
        examples, embed, "label DOUBLE, vector ARRAY<DOUBLE>"
    ).toArrow()
    vectors = embedded["vector"].combine_chunks().flatten().to_numpy()
    vectors = vectors.reshape(-1, space.axes.shape[1])
    return NeighbourModel(word_slots, space, vectors, embedded["label"].to_numpy())


def score_quality(
    docs: DataFrame, model: NeighbourModel, neighbours: int = 15
) -> DataFrame:
    """Add a ``score`` column between 0 and 1, based only on each row's full ``text``.

    The score uses the ``neighbours`` most similar examples, plus any tied at the cutoff. Null or
    blank text scores 0. Text with no similar example gets the mean label, or 0.5 if the model has
    no examples. Rows are scored independently, so duplicates are preserved and empty input yields
    empty output. An existing ``score`` column is overwritten; other columns are unchanged.
    """
    if neighbours < 1:
        raise ValueError("neighbours must be positive")
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: list[str]) -> list[tuple[float]]:
        return [
            (round(score, 12),)
            for score in broadcast_model.value.scores(texts, neighbours)
        ]

    return with_struct_fields(docs, map_texts(score_batch, "STRUCT<score: DOUBLE>"))


def count_terms(texts: list[str], word_slots: int) -> list[TermCounts]:
    """Return the term indices and their counts for each text."""
    term_counts = []
    for words, classes in zip(
        word_hashes(texts).split(), translate_code_points(texts, _classes()).split()
    ):
        slots, slot_counts = np.unique(
            (words % word_slots).astype(np.int32), return_counts=True
        )
        bigram_counts = np.bincount(
            classes[:-1] * _NUM_CHAR_CLASSES + classes[1:],
            minlength=_NUM_CHAR_CLASSES**2,
        )
        ngrams = (np.sort(ngram_hashes(words, width)) for width in _REPEAT_WIDTHS)
        features = np.append(
            bigram_counts,
            [np.count_nonzero(hashes[1:] == hashes[:-1]) for hashes in ngrams],
        )
        nonzero_indices = np.flatnonzero(features)
        terms = np.concatenate([slots, word_slots + nonzero_indices], dtype=np.int32)
        term_counts.append(
            (
                terms,
                np.concatenate(
                    [slot_counts, features[nonzero_indices]], dtype=np.int32
                ),
            )
        )
    return term_counts


def _sample_labels(docs: DataFrame, labels: DataFrame, max_examples: int) -> DataFrame:
    """Return ``doc_id`` and ``label`` for a sample of at most ``max_examples`` documents."""
    labels_by_doc = labels.dropna(subset=["doc_id", "label"]).groupBy("doc_id")
    mean_labels = labels_by_doc.agg(avg("label").alias("label"))
    matched_labels = materialize(
        mean_labels.join(docs.select("doc_id").distinct(), "doc_id"), "labels"
    )
    # Pre-filter by hash so that each task does not emit its own top ``max_examples`` rows.
    sample_key = pmod(xxhash64("doc_id"), max(matched_labels.count(), 1))
    return (
        matched_labels.filter(sample_key < 2 * max_examples)
        .orderBy(sample_key, "doc_id")
        .limit(max_examples)
    )


@cache
def _classes() -> np.ndarray:
    """Build the lookup table from code point to character class."""
    characters = all_characters()
    table = np.strings.isalpha(characters).astype(np.uint16)
    table[np.strings.isupper(characters)] = 2
    table[np.strings.isdigit(characters)] = 3
    table[[ord(separator) for separator in _SEPARATOR_CHARS]] = np.arange(
        4, _NUM_CHAR_CLASSES
    )
    return table


def _l2_normalize(vector: np.ndarray) -> np.ndarray:
    return vector / (np.sqrt(vector @ vector) or 1)


def _iter_term_counts(batches: Batches) -> Iterator[TermCounts]:
    for batch in batches:
        for terms, counts in zip(batch["terms"], batch["counts"]):
            yield terms.values.to_numpy(), counts.values.to_numpy()


def _fit_latent_space(
    examples: DataFrame, num_terms: int, dimensions: int
) -> LatentSpace:
    """Estimate the span of the examples' leading right singular vectors by subspace iteration.

    Cosine similarities depend only on that span, not on the choice of basis.
    """
    doc_frequencies = np.zeros(num_terms)
    for term, count in (
        examples.select(explode("terms")).groupBy("col").count().collect()
    ):
        doc_frequencies[term] = count
    idf = 1 + np.log((1 + examples.count()) / (1 + doc_frequencies))
    initial_axes = np.random.default_rng(0).standard_normal(
        (num_terms, dimensions), np.float32
    )
    space = LatentSpace(idf, initial_axes)
    for _ in range(_POWER_ITERATIONS):
        space = LatentSpace(
            idf, np.linalg.qr(_compute_gram_product(examples, space))[0]
        )
    return space


def _compute_gram_product(examples: DataFrame, space: LatentSpace) -> np.ndarray:
    """Compute ``X.T @ X @ axes`` for the TF-IDF matrix ``X``. A final task sums the partial products."""
    broadcast_space = examples.sparkSession.sparkContext.broadcast(space)
    shape = space.axes.shape

    def compute_partial_product(batches: Batches) -> Iterator:
        product = np.zeros(shape, np.float32)
        for terms, counts in _iter_term_counts(batches):
            weights = broadcast_space.value.weights(terms, counts)
            product[terms] += np.outer(
                weights, weights @ broadcast_space.value.axes[terms]
            )
        yield ([product.tobytes()],)

    def sum_partial_products(rows: Iterator[tuple]) -> Iterator[tuple]:
        yield (
            sum(np.frombuffer(product, np.float32) for (product,) in rows).tobytes(),
        )

    partials = map_batches(
        examples, compute_partial_product, "product BINARY"
    ).repartition(1)
    summed = map_rows(
        partials.sortWithinPartitions("product"), sum_partial_products, "product BINARY"
    ).collect()
    broadcast_space.destroy()
    return (
        np.frombuffer(summed[0].product, np.float32).reshape(shape)
        if summed
        else space.axes
    )
