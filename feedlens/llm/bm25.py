"""Exact BM25 nearest-neighbour search over an inverted index partitioned into document blocks.

A search reads the terms of the seed documents from their blocks, and each task scores them against
all documents in one block. Every block is searched, so no neighbour is missed, and the cost is
proportional to the number of seeds times the corpus size.
"""

import pickle
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from copy import copy
from dataclasses import dataclass
from itertools import groupby, pairwise, starmap
from operator import itemgetter
from typing import NamedTuple

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode, when

from feedlens.llm.tasks import (
    Batches,
    map_batches,
    chunk_by_size,
    iter_rows,
    sum_counters,
    chunk_texts,
)
from feedlens.llm.words import Runs, concat_ranges, sizes_to_offsets, word_hashes
from feedlens.session import unless_set
from feedlens.sources.folders import stored

# Number of hash buckets used to count document frequencies.
_BUCKET_BITS = 20
_NUM_BUCKETS = 1 << _BUCKET_BITS

# A posting packs the high bits of a term hash and a document ID into one integer. In an index, the
# high bits hold a weight instead: widening float32 to float64 leaves the lowest 29 bits free.
_TEXT_BITS = 24
_TEXT_MASK = (1 << _TEXT_BITS) - 1

# Fixed size added to each document's character count. Caps the documents per block or shard.
_DOCUMENT_OVERHEAD = 256

# Standard BM25 parameters: term frequency saturation and length normalisation strength.
_K1, _B = 1.2, 0.75

# Common terms are defined corpus-wide, so identical documents score the same in any block.
_COMMON_IDF_THRESHOLD = np.log(16)

# Number of vocabularies used to group a block's documents. Unmatched documents form an extra group.
_NUM_VOCABULARIES = 4

# Number of values that fit in the CPU cache, and approximate number of scores per matrix product.
_CACHED_NUMBERS = 1 << 17
_SCORES_PER_BATCH = 1 << 22

# Posting lists are padded into chunks of this size, which NumPy copies in one step.
_POSTING_CHUNK_SIZE = 4

# Cost of accumulating one posting, measured in matrix product operations.
_POSTING_COST = 300

# Cost of moving a hot term's posting list into the dense matrix, measured in accumulated postings.
_MOVE_COST = 1 << 11

# Maximum number of hot-term weights in the dense matrix. The rest stay in their posting lists.
_BUSY_WEIGHTS = 6 << 20

# Maximum documents per merged block, since each document stores a weight for every common term.
_MERGED_TEXTS = 24 << 10

# A query's scores are reduced to this many maxima per requested hit, and only those are sorted.
_PEAKS_PER_HIT = 8

# Maximum bytes of serialised postings per row, since each row is copied several times off-heap.
_PART_BYTES = 1 << 18

# Read each block file in its own task to avoid empty tasks and stragglers.
_TASK_PER_FILE_CONF = {"spark.sql.files.openCostInBytes": "128m"}

# A hit packs the score (high bits) and the inverted document ID (low bits), so larger is better.
_DOCUMENT_MASK = (1 << 32) - 1


@dataclass(frozen=True)
class CorpusStatistics:
    """Corpus-wide statistics needed by every block. Uses 4 MB regardless of corpus size."""

    idf: np.ndarray
    mean_words: float
    size: int

    @classmethod
    def of(cls, docs: DataFrame) -> "CorpusStatistics":
        """Compute statistics over all documents, pre-aggregating per task before the shuffle."""
        totals = sum_counters(
            docs.select("text"), _count_corpus_stats, _NUM_BUCKETS + 3
        )
        doc_freqs, (num_docs, num_words, size) = np.split(totals, [_NUM_BUCKETS])
        idf = np.log((num_docs + 1) / (doc_freqs + 0.5)).astype(np.float32)
        return cls(idf, max(num_words, 1) / max(num_docs, 1), int(size))


def size_of(text: str) -> int:
    """Return a document's size in a block or shard, in characters, including overhead."""
    return len(text) + _DOCUMENT_OVERHEAD


def _count_corpus_stats(batches: Batches) -> np.ndarray:
    """Return per-bucket document frequencies, followed by total documents, words and size."""
    counters = np.zeros(_NUM_BUCKETS + 3, np.int64)
    doc_freqs, totals = np.split(counters, [_NUM_BUCKETS])
    for texts in chunk_texts(text for (text,) in iter_rows(batches)):
        hashes = word_hashes(texts)
        buckets = (hashes.values >> (64 - _BUCKET_BITS)).astype(np.int64)
        doc_buckets, _ = np.unique(
            hashes.owners << _BUCKET_BITS | buckets, return_counts=True
        )
        np.add.at(doc_freqs, doc_buckets & (_NUM_BUCKETS - 1), 1)
        totals += len(texts), len(hashes.values), sum(map(size_of, texts))
    return counters


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def _iter_runs(runs: Runs) -> Iterator[np.ndarray]:
    return (runs.values[start:end] for start, end in pairwise(runs.bounds.tolist()))


def _concat_runs(each: Sequence[np.ndarray]) -> Runs:
    return Runs(np.concatenate(each), sizes_to_offsets(list(map(len, each))))


def _filter_runs(runs: Runs, mask: np.ndarray) -> Runs:
    indices = np.flatnonzero(mask)
    return Runs(runs.values.take(indices), np.searchsorted(indices, runs.bounds))


class Queries(NamedTuple):
    """A batch of queries: sorted term hashes (``words``) and per-query indices (``terms``)."""

    words: np.ndarray
    terms: Runs


class Postings:
    """A block's sorted terms (``words``) with their document IDs (``holders``) and ``counts``."""

    def __init__(self, texts: Sequence[str]):
        chunks, counts, lengths = [], [], []
        for hashes in map(word_hashes, chunk_texts(texts)):
            doc_ids = (hashes.owners + len(lengths)).astype(np.uint64)
            distinct = np.unique_counts(
                hashes.values >> _TEXT_BITS << _TEXT_BITS | doc_ids
            )
            chunks.append(distinct.values)
            counts.append(_downcast(distinct.counts))
            lengths.extend(hashes.sizes)
        postings = np.concatenate(chunks)
        chunks.clear()
        self.lengths = np.array(lengths)
        self.counts = np.concatenate(counts)[np.argsort(postings)]
        postings.sort()
        self.holders = _downcast(postings & _TEXT_MASK)
        postings >>= _TEXT_BITS
        is_boundary = np.ones(len(postings) + 1, bool)
        is_boundary[1:-1] = postings[1:] != postings[:-1]
        self.words = postings[is_boundary[:-1]]
        self.list_sizes = _downcast(np.diff(np.flatnonzero(is_boundary)))

    def parts(self) -> list[bytes]:
        """Serialise the postings into parts of at most ``_PART_BYTES`` bytes."""
        data = pickle.dumps(self)
        return [
            data[start : start + _PART_BYTES]
            for start in range(0, len(data), _PART_BYTES)
        ]

    @staticmethod
    def joined(parts: Iterable[bytes]) -> "Postings":
        """Deserialise postings from the output of ``parts``."""
        return pickle.loads(b"".join(parts))

    @staticmethod
    def merged(blocks: Sequence["Postings"]) -> "Postings":
        """Merge the postings of several blocks, renumbering documents in block order."""
        offsets = sizes_to_offsets([len(block.lengths) for block in blocks])
        doc_ids = [
            _downcast(block.holders + offset) for block, offset in zip(blocks, offsets)
        ]
        sizes = np.concatenate([block.list_sizes for block in blocks], dtype=np.int64)
        terms = np.concatenate([block.words for block in blocks])
        terms, term_ids = np.unique(terms, return_inverse=True)
        by_term = np.argsort(term_ids, kind="stable")
        order = concat_ranges(sizes_to_offsets(sizes)[by_term], sizes[by_term])
        result = copy(blocks[0])
        result.lengths = np.concatenate([block.lengths for block in blocks])
        result.counts = np.concatenate([block.counts for block in blocks]).take(order)
        result.holders = np.concatenate(doc_ids).take(order)
        result.words, result.list_sizes = terms, _downcast(
            np.bincount(term_ids, sizes).astype(np.int64)
        )
        return result

    def of(self, doc_mask: np.ndarray) -> "Postings":
        """Filter the postings to the documents in ``doc_mask`` and renumber those documents."""
        if doc_mask.all():
            return self
        indices = np.flatnonzero(doc_mask.take(self.holders))
        sizes = np.diff(np.searchsorted(indices, sizes_to_offsets(self.list_sizes)))
        nonempty = np.flatnonzero(sizes > 0)
        result = copy(self)
        result.lengths, result.counts = self.lengths[doc_mask], self.counts.take(
            indices
        )
        result.holders = _downcast(np.cumsum(doc_mask) - doc_mask).take(
            self.holders.take(indices)
        )
        result.words, result.list_sizes = self.words.take(nonempty), _downcast(
            sizes.take(nonempty)
        )
        return result

    def queries(self, seed_mask: np.ndarray) -> Queries:
        """Build queries from the terms of the documents in ``seed_mask``."""
        seeds = self.of(seed_mask)
        term_ids = np.repeat(_downcast(np.arange(len(seeds.words))), seeds.list_sizes)
        offsets = sizes_to_offsets(
            np.bincount(seeds.holders, minlength=len(seeds.lengths))
        )
        return Queries(
            seeds.words,
            Runs(term_ids[np.argsort(seeds.holders, kind="stable")], offsets),
        )


class _SeedQuery(NamedTuple):
    """A query resolved against one index: ``common`` term IDs and posting list IDs (``terms``)."""

    group: int
    common: np.ndarray
    terms: np.ndarray


class _CommonWordWeights:
    """Dense ``weights`` matrix of common terms, with one row per term and one column per document.

    A few vocabularies, such as languages, are inferred from co-occurrence with a frequent term.
    Each document is grouped under the first vocabulary that contains all its terms, and ``spans``
    gives each group's slice of the document ``order``. Groups are sorted by length to keep the
    longest, most frequently hit documents together. The grouping does not affect scores.
    """

    def __init__(self, doc_ids: Runs, weights: np.ndarray, doc_lengths: np.ndarray):
        term_ids = doc_ids.owners
        num_docs = len(doc_lengths)
        has_term = np.zeros((num_docs, len(doc_ids.sizes)), bool)
        groups = np.full(num_docs, _NUM_VOCABULARIES)
        has_term[doc_ids.values, term_ids] = True
        self._foreign_to = np.zeros(has_term.shape[1], np.int64)
        for group in range(_NUM_VOCABULARIES):
            unassigned = np.flatnonzero(groups == _NUM_VOCABULARIES)
            if (doc_terms := has_term[unassigned]).any():
                cluster = doc_terms[
                    doc_terms[:, doc_terms.sum(axis=0, dtype=np.int32).argmax()]
                ]
                out_of_vocab = (
                    2 * cluster.mean(axis=0, dtype=np.float32)
                    < doc_ids.sizes / num_docs
                )
                groups[unassigned[~(doc_terms & out_of_vocab).any(axis=1)]] = group
                self._foreign_to[out_of_vocab] |= 1 << group
        self.order = np.lexsort((-doc_lengths, groups))
        self.spans = list(
            starmap(slice, pairwise(sizes_to_offsets(np.bincount(groups))))
        )
        self.weights = np.zeros(has_term.T.shape, np.float32)
        self.weights[term_ids, np.argsort(self.order).take(doc_ids.values)] = weights

    def groups(self, terms: Runs) -> np.ndarray:
        """Return, per query, the bit flag of the first vocabulary containing all its terms."""
        bits = np.append(self._foreign_to.take(terms.values), 0)
        excluded_vocabs = np.bitwise_or.reduceat(bits, terms.bounds[:-1]) * (
            terms.sizes > 0
        )
        return ~excluded_vocabs & (excluded_vocabs + 1)


class _PostingLists:
    """Posting lists stored in fixed-size chunks, so one lookup can fetch any set of lists."""

    def __init__(self, sizes: np.ndarray, postings: np.ndarray, texts: int):
        self._sizes, self._texts = sizes, texts
        self._starts = sizes_to_offsets(-(-sizes // _POSTING_CHUNK_SIZE))
        last_indices = np.full(self._starts[-1], _POSTING_CHUNK_SIZE - 1, np.uint8)
        last_indices[self._starts[1:] - 1] = (sizes - 1) % _POSTING_CHUNK_SIZE
        self._strips = np.zeros((len(last_indices), _POSTING_CHUNK_SIZE), np.int64)
        self._strips[
            np.tri(_POSTING_CHUNK_SIZE, dtype=bool).take(last_indices, axis=0)
        ] = postings

    def busy(self, queries: list[_SeedQuery]) -> np.ndarray:
        """Return hot terms, queried so often that a matrix product is faster than posting lists."""
        terms = np.concatenate([query.terms for query in queries])
        costs = np.bincount(terms, minlength=len(self._sizes)) * self._sizes
        hot_terms = np.flatnonzero(
            costs > len(queries) * self._texts // _POSTING_COST + _MOVE_COST
        )
        return hot_terms[np.argsort(-costs[hot_terms])[: _BUSY_WEIGHTS // self._texts]]

    def write(self, terms: np.ndarray, weights: np.ndarray) -> None:
        """Write each term's weights into its row of the ``weights`` matrix."""
        for row, start, size in zip(
            weights, _POSTING_CHUNK_SIZE * self._starts[terms], self._sizes[terms]
        ):
            row.put(
                *_unpack_postings(self._strips.ravel()[start : start + size].copy())
            )

    def sums(self, terms: Runs) -> Iterator[np.ndarray]:
        """Yield, per query, the sum of its term weights for every document."""
        starts = self._starts.take(terms.values)
        sizes = self._starts[1:].take(terms.values) - starts
        offsets = sizes_to_offsets(sizes)
        starts -= offsets[:-1]
        for start, end in pairwise(terms.bounds.tolist()):
            chunk_ids = starts[start:end].repeat(sizes[start:end])
            chunk_ids += np.arange(offsets[start], offsets[end])
            yield np.bincount(
                *_unpack_postings(self._strips.take(chunk_ids, axis=0).ravel()),
                self._texts,
            )


def _unpack_postings(postings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return document positions and weights. The weights overwrite ``postings`` in place."""
    positions = postings & _TEXT_MASK
    postings ^= positions
    return positions, postings.view(float)


class _BatchScorer:
    """Sums term weights for a batch of queries. Each span skips terms absent from its documents."""

    def __init__(self, weights: np.ndarray, spans: list[slice], batch_size: int):
        self._weights, self._spans = weights, spans
        self._held = [
            np.flatnonzero(weights[:, span].max(axis=1, initial=0)) for span in spans
        ]
        # Copying nearly all rows is not worth the extra memory.
        self._held = [
            rows if len(rows) < 0.9 * len(weights) else slice(None)
            for rows in self._held
        ]
        self._tiles = [weights[rows, span] for rows, span in zip(self._held, spans)]
        self._sums = np.empty((batch_size, weights.shape[1]), np.float32)

    def estimates(self, *query_terms: Runs) -> np.ndarray:
        """Return a row of scores per query, summed in any order. The next call overwrites them."""
        query_matrix = np.zeros(
            (len(query_terms[0].sizes), len(self._weights)), np.float32
        )
        for terms in query_terms:
            query_matrix[terms.owners, terms.values] = 1
        for rows, span, tile in zip(self._held, self._spans, self._tiles):
            np.matmul(
                query_matrix[:, rows], tile, out=self._sums[: len(query_matrix), span]
            )
        return self._sums[: len(query_matrix)]

    def sums(self, terms: Runs, positions: Runs, dtype: type) -> np.ndarray:
        """Sum each query's term weights for its candidate documents, in a fixed term order.

        Each term is applied to all queries at once, while its weights are in the CPU cache. To
        allow this, the candidates are laid out in fixed-width rows.
        """
        width = int(np.quantile(positions.sizes, 0.9))
        row_counts = -(-positions.sizes // width)
        query_ids = np.repeat(np.arange(len(row_counts)), row_counts)
        cells = concat_ranges(
            width * sizes_to_offsets(row_counts)[:-1], positions.sizes
        )
        grid = np.zeros((len(query_ids), width), np.int64)
        grid.put(cells, positions.values)
        in_query = np.zeros((len(self._weights), len(row_counts)), bool)
        in_query[terms.values, terms.owners] = True
        sums = np.zeros(grid.shape, dtype)
        for term in np.flatnonzero(in_query.any(axis=1)).tolist():
            (rows,) = in_query[term].take(query_ids).nonzero()
            sums[rows] += self._weights[term].take(grid.take(rows, axis=0), mode="wrap")
        return sums.take(cells)


class _Candidates(NamedTuple):
    """A query's dense matrix rows, candidate document positions and their posting list scores."""

    common: np.ndarray
    busy: np.ndarray
    places: np.ndarray
    listed: np.ndarray


class Bm25Index:
    """Inverted index over a block's searchable documents, weighted by corpus-wide statistics.

    A matrix product sums the common and hot terms for many queries at once. Its rounding depends
    on the matrix shapes, so it is only used to prune documents that cannot make the top k. The
    remaining candidates are rescored exactly.
    """

    def __init__(
        self, block: Postings, search_mask: np.ndarray, stats: CorpusStatistics
    ):
        block = block.of(search_mask)
        length_norm = _K1 * (1 - _B + _B * block.lengths / stats.mean_words)
        idf = stats.idf[block.words >> (64 - _TEXT_BITS - _BUCKET_BITS)]
        sizes = block.list_sizes.astype(np.int64)
        weights = np.repeat(idf, sizes)
        chunks = [
            slice(i, i + _CACHED_NUMBERS)
            for i in range(0, len(weights), _CACHED_NUMBERS)
        ]
        for chunk in chunks:
            counts = block.counts[chunk]
            weights[chunk] *= (
                counts * (_K1 + 1) / (counts + length_norm.take(block.holders[chunk]))
            )

        common = np.flatnonzero(idf < _COMMON_IDF_THRESHOLD)
        indices = concat_ranges(sizes_to_offsets(sizes)[common], sizes[common])
        doc_ids = Runs(block.holders[indices], sizes_to_offsets(sizes[common]))
        self._common = _CommonWordWeights(doc_ids, weights[indices], block.lengths)
        # A term's code is its posting list ID. Common terms count down from -2; -1 means not found.
        self._codes = np.arange(len(sizes), dtype=np.int32)
        self._codes[common] = -2 - np.arange(len(common))

        postings = weights.astype(float).view(np.int64)
        positions = np.argsort(self._common.order)
        for chunk in chunks:
            postings[chunk] |= positions.take(block.holders[chunk])
        self._lists = _PostingLists(sizes, postings, len(positions))
        self._words = block.words

    def best(
        self, query_batches: Iterable[Queries], doc_ids: np.ndarray, top_k: int
    ) -> np.ndarray:
        """Return a row of ``top_k`` hits per query from any block, labelled with ``doc_ids``."""
        queries = [query for batch in query_batches for query in self._seeds(batch)]
        inverted_ids = ~doc_ids[self._common.order] & _DOCUMENT_MASK
        hits = np.empty((len(queries), min(top_k, len(doc_ids))), np.int64)
        groups = np.array([query.group for query in queries])
        for group in np.unique(groups):
            indices = np.flatnonzero(groups == group)
            group_hits = self._hits(
                [queries[i] for i in indices], inverted_ids, hits.shape[1]
            )
            hits[indices] = np.concatenate(list(group_hits))
        return hits

    def _seeds(self, queries: Queries) -> Iterator[_SeedQuery]:
        codes = np.full(len(queries.words), -1, np.int32)
        if len(self._words):
            indices = np.searchsorted(self._words[:-1], queries.words)
            codes += (self._codes.take(indices) + 1) * (
                self._words.take(indices) == queries.words
            )
        terms = Runs(codes.take(queries.terms.values), queries.terms.bounds)
        rare, (common_codes, offsets) = _filter_runs(
            terms, terms.values >= 0
        ), _filter_runs(terms, terms.values < -1)
        common = Runs(-2 - common_codes, offsets)
        return map(
            _SeedQuery,
            self._common.groups(common).tolist(),
            _iter_runs(common),
            _iter_runs(rare),
        )

    def _hits(
        self, queries: list[_SeedQuery], inverted_ids: np.ndarray, top_k: int
    ) -> Iterator[np.ndarray]:
        """Yield batches of top-k hits for one vocabulary group, with one row per query."""
        common_terms = np.flatnonzero(
            np.bincount(np.concatenate([query.common for query in queries]))
        )
        hot_terms = self._lists.busy(queries)
        weights = np.zeros(
            (len(common_terms) + len(hot_terms), len(inverted_ids)), np.float32
        )
        self._common.weights.take(
            common_terms, axis=0, out=weights[: len(common_terms)], mode="wrap"
        )
        self._lists.write(hot_terms, weights[len(common_terms) :])
        common_rows = _build_index_map(common_terms, len(self._common.weights), 0)
        hot_rows = _build_index_map(hot_terms, len(self._words), len(common_terms))
        # Each addition of positive values has a rounding error of at most eps / 2 times the total.
        tolerance = 4 * (len(weights) + 2) * float(np.finfo(np.float32).eps)
        batches = list(
            chunk_by_size(queries, lambda _: sum(weights.shape), _SCORES_PER_BATCH)
        )
        scorer = _BatchScorer(weights, self._common.spans, len(batches[0]))

        def iter_candidates() -> Iterator[_Candidates]:
            for _, *batch_terms in starmap(zip, batches):
                common, terms = map(_concat_runs, batch_terms)
                common = Runs(common_rows.take(common.values), common.bounds)
                rows = Runs(hot_rows.take(terms.values), terms.bounds)
                hot = _filter_runs(rows, rows.values >= 0)
                sparse = _filter_runs(terms, rows.values < 0)
                partial_scores = scorer.estimates(common, hot), self._lists.sums(sparse)
                for estimates, sums, *term_rows in zip(
                    *partial_scores, _iter_runs(common), _iter_runs(hot)
                ):
                    estimates += sums.astype(np.float32)
                    positions = _select_top_candidates(estimates, top_k, tolerance)
                    yield _Candidates(*term_rows, positions, sums.take(positions))

        # In addition to its candidates, each query needs one flag per term in the dense matrix.
        overhead = len(weights) * _CACHED_NUMBERS // _SCORES_PER_BATCH
        for chunk in chunk_by_size(
            iter_candidates(), lambda c: len(c.places) + overhead, _CACHED_NUMBERS
        ):
            common, hot, positions, sparse_scores = map(_concat_runs, zip(*chunk))
            scores = scorer.sums(hot, positions, float) + sparse_scores.values
            scores += scorer.sums(common, positions, np.float32)
            score_bits = scores.astype(np.float32).view(np.int32).astype(np.int64)
            hits = score_bits << 32 | inverted_ids.take(positions.values)
            for query_hits in _iter_runs(Runs(hits, positions.bounds)):
                query_hits.sort()
            yield hits.take(positions.bounds[1:, None] - np.arange(1, top_k + 1))


def _build_index_map(selected: np.ndarray, size: int, start: int) -> np.ndarray:
    """Map the ``selected`` indices to consecutive values from ``start``, and all others to -1."""
    index_map = np.full(size, -1, np.int32)
    index_map[selected] = start + np.arange(len(selected))
    return index_map


def _select_top_candidates(
    scores: np.ndarray, top_k: int, tolerance: float
) -> np.ndarray:
    """Return a small set of positions that covers all scores within ``tolerance`` of the top k."""
    num_rows = max(len(scores) // (_PEAKS_PER_HIT * top_k), 1)
    width = len(scores) // num_rows
    maxima = np.maximum.reduce(scores[: num_rows * width].reshape(num_rows, width))
    threshold = np.sort(maxima)[-top_k] * (1 - tolerance)
    positions = (
        np.arange(0, num_rows * width, width)[:, None]
        + (maxima >= threshold).nonzero()[0]
    )
    positions = np.concatenate(
        [positions.ravel(), np.arange(num_rows * width, len(scores))]
    )
    return positions.compress(scores.take(positions) >= threshold)


def get_hit_documents(hits: np.ndarray) -> np.ndarray:
    """Extract the document IDs from packed hits."""
    return ~hits & _DOCUMENT_MASK


def get_hit_scores(hits: np.ndarray) -> np.ndarray:
    """Extract the BM25 scores from packed hits."""
    return (hits >> 32).astype(np.int32).view(np.float32).astype(float)


@dataclass(frozen=True)
class CorpusIndex:
    """A table of ``block`` IDs and serialised ``postings`` parts, plus each block's document IDs.

    ``homes`` maps each document to its source block before any merging, numbered from 0.
    """

    blocks: DataFrame
    numbers: dict[int, np.ndarray]
    homes: np.ndarray
    statistics: Broadcast

    def of(
        self, doc_mask: np.ndarray, doc_loads: np.ndarray, output_dir: str
    ) -> "CorpusIndex":
        """Write an index of the documents in ``doc_mask`` to a new directory, keeping their IDs.

        Each block adds a task and a lookup of all query terms to every search, so blocks are merged
        up to the capacity of one block. ``doc_loads`` is each document's fraction of that capacity.
        """
        spark = self.blocks.sparkSession
        masks = {
            block: doc_mask[ids]
            for block, ids in self.numbers.items()
            if doc_mask[ids].any()
        }
        selected_ids = {
            block: self.numbers[block][mask] for block, mask in masks.items()
        }
        loads = {
            block: max(doc_loads[ids].sum(), len(ids) / _MERGED_TEXTS)
            for block, ids in selected_ids.items()
        }
        masks_bc = spark.sparkContext.broadcast(masks)

        def filter_and_merge(batches: Batches) -> Iterator:
            filtered = (
                (block, postings.of(masks_bc.value[block]))
                for block, postings in _reassemble_blocks(batches)
            )
            for members, postings in starmap(
                zip, _group_blocks_by_load(filtered, loads)
            ):
                yield members[:1], [members], [Postings.merged(postings).parts()]

        blocks_per_task = max(int(len(loads) / sum(loads.values())), 1)
        parts = self._parts(doc_mask).coalesce(-(-len(loads) // blocks_per_task))
        schema = "block BIGINT, members ARRAY<BIGINT>, postings ARRAY<BINARY>"
        with unless_set(spark, _TASK_PER_FILE_CONF):
            blocks = stored(map_batches(parts, filter_and_merge, schema), output_dir)
        masks_bc.destroy()
        doc_ids = {
            block: np.concatenate([selected_ids[member] for member in members])
            for block, members in blocks.select("block", "members").collect()
        }
        return CorpusIndex(blocks, doc_ids, self.homes, self.statistics)

    def rankings(
        self,
        seed_mask: np.ndarray,
        search_mask: np.ndarray,
        top_k: int,
        num_partitions: int = 1,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each seed's ID and its top-ranked hits among the documents in ``search_mask``.

        A ranking is truncated once it has ``top_k`` hits from a source block with more searchable
        documents, regardless of how blocks are merged. Every block returns ``top_k`` hits for each
        of its source blocks, so rankings have no gaps. Seeds are assigned round-robin to at least
        ``num_partitions`` query partitions (the ``lane`` column), and each task loads one of them.
        """
        spark = self.blocks.sparkSession
        num_partitions = max(
            num_partitions, spark.sparkContext.defaultParallelism // len(self.numbers)
        )
        partition_ids = np.where(
            seed_mask, np.cumsum(seed_mask, dtype=np.int32) % num_partitions, -1
        )
        source_blocks = _downcast(self.homes)
        metadata = {
            block: (
                ids,
                partition_ids[ids],
                search_mask[ids],
                top_k * len(np.unique(source_blocks[ids])),
            )
            for block, ids in self.numbers.items()
        }
        metadata_bc = spark.sparkContext.broadcast(metadata)
        with unless_set(spark, _TASK_PER_FILE_CONF):
            results = self._reports(
                seed_mask, search_mask, metadata_bc, num_partitions
            ).toArrow()
        metadata_bc.destroy()

        hit_buffers = defaultdict(list)
        for partition, block, hits in zip(*results.columns):
            hit_buffers[partition.as_py(), block.as_py()].append(hits.as_buffer())
        has_more = np.bincount(source_blocks[search_mask]) > top_k
        for (partition, block), buffers in hit_buffers.items():
            seed_ids = self.numbers[block][
                partition_ids[self.numbers[block]] == partition
            ]
            block_hits = [
                np.frombuffer(hits, np.int64).reshape(len(seed_ids), -1)
                for hits in buffers
            ]
            for seed_id, hits in zip(seed_ids.tolist(), np.hstack(block_hits)):
                yield seed_id, _rank_hits(hits, source_blocks, has_more, top_k)

    def _reports(
        self,
        seed_mask: np.ndarray,
        search_mask: np.ndarray,
        metadata_bc: Broadcast,
        num_partitions: int,
    ) -> DataFrame:
        """Return every block's hits, keyed by query partition and the block containing the seeds.

        Each task receives its block's postings parts and its partition's query rows exactly once:
        the first part is joined to all query rows, and the other parts only to the leader row.
        """
        stats_bc = self.statistics
        block_partitions = {
            block: set(ids.tolist())
            for block, (_, ids, *_) in metadata_bc.value.items()
        }
        leaders = {
            partition: block
            for block, ids in block_partitions.items()
            for partition in ids
        }

        def build_queries(batches: Batches) -> Iterator:
            for block, postings in _reassemble_blocks(batches):
                _, partition_ids, *_ = metadata_bc.value[block]
                postings = postings.of(partition_ids >= 0)
                partition_ids = partition_ids[partition_ids >= 0]
                for partition in np.unique(partition_ids).tolist():
                    queries = pickle.dumps(
                        (block, postings.queries(partition_ids == partition))
                    )
                    yield [partition], [leaders[partition] == block], [queries]

        def search(batches: Batches) -> Iterator:
            for (index_block, partition), rows in groupby(
                iter_rows(batches), itemgetter(0, 1)
            ):
                doc_ids, _, is_searchable, top_k = metadata_bc.value[index_block]
                postings, block_queries = _read_postings_and_queries(rows)
                index = Bm25Index(postings, is_searchable, stats_bc.value)
                hits = index.best(block_queries.values(), doc_ids[is_searchable], top_k)
                offsets = sizes_to_offsets(
                    [len(queries.terms.sizes) for queries in block_queries.values()]
                )
                for query_block, block_hits in zip(
                    block_queries, _iter_runs(Runs(hits, offsets))
                ):
                    yield [partition], [query_block], [block_hits.tobytes()]

        queries = map_batches(
            self._parts(seed_mask),
            build_queries,
            "lane INT, leads BOOLEAN, queries BINARY",
        )
        partitioned = queries.repartitionById(num_partitions, "lane").hint(
            "shuffle_replicate_nl"
        )
        is_first = col("place") == 0
        is_leader = col("leads")
        payload_cols = when(is_leader, col("part")), when(is_first, col("queries"))
        joined = (
            self._parts(search_mask)
            .join(partitioned, is_first | is_leader)
            .select("block", "lane", *payload_cols)
        )
        return map_batches(joined, search, "lane INT, block BIGINT, hits BINARY")

    def _parts(self, doc_mask: np.ndarray) -> DataFrame:
        """Return one row per postings part for the blocks with a document in ``doc_mask``."""
        block_ids = [
            block for block, ids in self.numbers.items() if doc_mask[ids].any()
        ]
        matching_blocks = self.blocks.filter(col("block").isin(block_ids))
        return matching_blocks.select(
            "block", posexplode("postings").alias("place", "part")
        )


def _rank_hits(
    hits: np.ndarray, source_blocks: np.ndarray, has_more: np.ndarray, top_k: int
) -> np.ndarray:
    """Sort hits best first, truncating after ``top_k`` hits from a source block that has more."""
    hits = np.sort(hits)[::-1]
    hit_blocks = source_blocks.take(get_hit_documents(hits))
    counts = np.bincount(hit_blocks, minlength=len(has_more))
    cutoffs = (counts.cumsum() - counts + top_k - 1)[has_more & (counts >= top_k)]
    return hits[
        : hit_blocks.argsort(kind="stable").take(cutoffs).min(initial=len(hits)) + 1
    ].copy()


def _group_blocks_by_load(
    blocks: Iterable[tuple[int, Postings]], loads: dict[int, float]
) -> Iterator[list[tuple[int, Postings]]]:
    """Group consecutive blocks up to a total load of 1. An oversized block gets its own group."""
    group, total_load = [], 0
    for block, postings in blocks:
        if group and total_load + loads[block] > 1:
            yield group
            group, total_load = [], 0
        group.append((block, postings))
        total_load += loads[block]
    if group:
        yield group


def _reassemble_blocks(batches: Batches) -> Iterator[tuple[int, Postings]]:
    for block, rows in groupby(iter_rows(batches), itemgetter(0)):
        yield block, Postings.joined(part for _, _, part in rows)


def _read_postings_and_queries(
    rows: Iterator[tuple],
) -> tuple[Postings, dict[int, Queries]]:
    """Deserialise one block's postings and one partition's queries, keyed by query block."""
    _, _, parts, queries = zip(*rows)
    return Postings.joined(filter(None, parts)), dict(
        map(pickle.loads, filter(None, queries))
    )
