"""Finds benchmark items inside documents, by MinHash containment search in size partitions.

MinHash measures Jaccard similarity, which says little about a short item in a long document. So, as
in LSH Ensemble (Zhu et al., 2016), the items are partitioned by their number of shingles, and each
partition turns the containment threshold into a Jaccard bound of its own. A document is sketched in
segments as long as the partition's largest items, which keeps that bound high at any document
length. Items that share a MinHash with a segment are then verified on their actual words.

Tasks sketch the items, which are then broadcast in blocks of a measured size. The documents are
never shuffled for this.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline_outer, octet_length, pmod, sha2, xxhash64

from feedlens.llm.frames import (
    broadcast_if_small,
    row_key,
    materialize,
    unique_column_name,
)
from feedlens.llm.tasks import map_rows, map_texts, values_of
from feedlens.llm.words import (
    Runs,
    ngram_hashes,
    concat_ranges,
    split_words,
    sizes_to_offsets,
    word_hashes,
)
from feedlens.sources.folders import work_folder

_LEAKS_SCHEMA = (
    "ARRAY<STRUCT<item: STRING, shared_shingles: BIGINT, item_shingles: BIGINT>>"
)

_SKETCH_SCHEMA = (
    "item STRING, text STRING, width INT, largest BIGINT, shingles BIGINT, hashes BINARY, "
    "least BINARY"
)

# About what an item takes in the index besides its text and hashes, in bytes.
_ITEM_BYTES = 256

# Most lookups end at a table of flags for so many low bits of a MinHash.
_FLAG_BITS = 20


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    min_containment: float = 0.8,
    miss_rate: float = 1e-6,
    block_bytes: int = 64 << 20,
) -> DataFrame:
    """A row per document (``doc_id``, ``text``) and item (``item_id``, ``text``) that it contains.

    Containment is the share of the item's distinct word shingles that occur anywhere in the whole
    document, ignoring case and punctuation. The columns are ``doc_id``, ``item_id``,
    ``shared_shingles``, ``item_shingles`` and ``containment``. No pair under ``min_containment`` is
    reported, and the sketches are sized to miss any other with a chance of at most ``miss_rate``.
    The documents are read once per ``block_bytes`` of distinct items and their sketches.

    An item shorter than a shingle is its own only shingle, and matches wherever its words stand in
    a row. Null texts and texts without words match nothing. Repeated documents or items give
    repeated rows, and ids may be null. Other columns are ignored. If either table is empty, so is
    the result.
    """
    indexed = partial(_broadcast_index, threshold=min_containment)
    sketches = _build_sketches(benchmark, shingle_words, min_containment, miss_rate)
    leaks = _materialize_leaks(
        docs, map(indexed, _split_item_blocks(sketches, block_bytes))
    )
    items = benchmark.select(sha2("text", 256).alias("item"), "item_id")
    containment = (col("shared_shingles") / col("item_shingles")).alias("containment")
    return leaks.join(items, "item").select(
        "key.doc_id", "item_id", "shared_shingles", "item_shingles", containment
    )


def drop_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    min_containment: float = 0.8,
    miss_rate: float = 1e-6,
    block_bytes: int = 64 << 20,
) -> DataFrame:
    """The rows, with all their columns, in whose own text ``find_leaks`` finds no item.

    Null and empty texts stay, as do repeated rows without a leak. The first block of items filters
    the rows where they are read. Only the leaks of any further blocks are removed by a join.
    """
    indexed = partial(_broadcast_index, threshold=min_containment)
    sketches = _build_sketches(benchmark, shingle_words, min_containment, miss_rate)
    first, *further = _split_item_blocks(sketches, block_bytes)
    if further:
        key = unique_column_name(docs, "key")
        leaking = _materialize_leaks(docs, map(indexed, further)).select(
            col("key").alias(key)
        )
        docs = docs.join(
            broadcast_if_small(leaking), row_key() == col(key), "left_anti"
        )
    return docs.filter(F.size(_match_items(indexed(first))) == 0)


def _build_sketches(
    benchmark: DataFrame, width: int, threshold: float, miss_rate: float
) -> DataFrame:
    """A saved row for each distinct text with words: its digest, partition and (Min)hashes."""
    if width < 1 or not 0 < threshold <= 1 or not 0 < miss_rate < 1:
        raise ValueError(
            "shingle_words must be positive, and the two shares between 0 and 1"
        )

    def sketch(items: Iterator[tuple]) -> Iterator[tuple]:
        for item, text in items:
            if own_width := min(width, len(split_words(text))):
                hashes, _, (count,) = _hash_shingles([text], own_width)
                distinct = np.unique(hashes[:count])
                largest = 1 << (len(distinct) - 1).bit_length()
                multipliers = _multipliers(
                    _required_num_hashes(largest, threshold, miss_rate)
                )
                least = np.outer(multipliers, distinct).min(axis=1)
                yield item, text, own_width, largest, count, distinct.tobytes(), least.tobytes()

    texts = benchmark.filter(col("text").isNotNull()).select("text").distinct()
    items = texts.select(sha2("text", 256).alias("item"), "text")
    return materialize(map_rows(items, sketch, _SKETCH_SCHEMA), "benchmark-items")


def _required_num_hashes(largest: int, threshold: float, miss_rate: float) -> int:
    """How many MinHashes the partition of up to ``largest`` shingles needs."""
    smallest = largest // 2 + 1
    # The chance that an item's least shingle is in the document and the least of its segment.
    jaccard = threshold * smallest / (smallest + largest - 1)
    return 1 if largest == 1 else math.ceil(math.log(miss_rate) / math.log(1 - jaccard))


@cache
def _multipliers(functions: int) -> np.ndarray:
    return np.random.default_rng(0).integers(0, 1 << 32, functions, np.uint32) | 1


def _split_item_blocks(items: DataFrame, block_bytes: int) -> list[DataFrame]:
    """The sketched items in one or more blocks of about ``block_bytes``."""
    # In the index a MinHash also names its function and its item.
    own = octet_length("text") + octet_length("hashes") + 3 * octet_length("least")
    size = items.agg(F.sum(own + _ITEM_BYTES)).first()[0] or 1
    blocks = math.ceil(size / block_bytes)
    return [
        items.filter(pmod(xxhash64("item"), blocks) == block) for block in range(blocks)
    ]


def _broadcast_index(block: DataFrame, threshold: float) -> Broadcast:
    return block.sparkSession.sparkContext.broadcast(
        _ItemIndex(block.toArrow(), threshold)
    )


def _unpack_hashes(column: pa.ChunkedArray) -> Runs:
    packed = column.to_pylist()
    sizes = [len(hashes) // 4 for hashes in packed]
    return Runs(np.frombuffer(b"".join(packed), np.uint32), sizes_to_offsets(sizes))


def _match_items(index: Broadcast) -> Column:
    return map_texts(lambda texts: index.value.search(texts), _LEAKS_SCHEMA)


def _materialize_leaks(docs: DataFrame, indexes: Iterator[Broadcast]) -> DataFrame:
    """The saved matches: a document's ``key``, the digest of an ``item``, and the two counts."""
    folder = work_folder(docs.sparkSession, "leaks")
    for index in indexes:
        # An inner generator would get a filter of its own, which searches a second time.
        matches = inline_outer(_match_items(index))
        found = docs.select(row_key().alias("key"), matches).dropna(subset="item")
        found.write.mode("append").parquet(folder)
        index.destroy()
    return docs.sparkSession.read.schema(found.schema).parquet(folder)


def _extract_shingles(text: str, width: int) -> set[tuple[str, ...]]:
    words = split_words(text)
    return set(zip(*(words[step:] for step in range(min(width, len(words))))))


def _hash_shingles(
    texts: list[str], width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """32-bit hashes, and for each text where its shingles start in them and how many they are."""
    words = word_hashes(texts)
    # Blanks after each text complete the one shingle of a short text.
    padded = np.insert(words.values, np.repeat(words.bounds[1:], width - 1), 0)
    starts = words.bounds[:-1] + np.arange(len(texts)) * (width - 1)
    counts = np.maximum(words.sizes - width + 1, words.sizes > 0)
    return (ngram_hashes(padded, width) >> 32).astype(np.uint32), starts, counts


class _SizePartition:
    """The MinHashes of the items that have over half of ``largest`` shingles, and no more."""

    def __init__(
        self, largest: int, items: np.ndarray, least: np.ndarray, threshold: float
    ):
        smallest = largest // 2 + 1
        functions = least.shape[1]
        self._segment = largest
        self._fewest_shared = max(threshold * smallest, 1)
        self._multipliers = _multipliers(functions)

        keys = (np.arange(functions) << 32 | least).ravel()
        order = np.argsort(keys)
        self._keys = keys[order]
        self._holders = items.astype(np.int32)[order // functions]
        self._flags = np.zeros(1 << _FLAG_BITS, bool)
        self._flags[least % (1 << _FLAG_BITS)] = True

    def candidates(
        self, hashes: np.ndarray, starts: np.ndarray, counts: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """(text, items) per MinHash that a segment of a long enough text shares with items."""
        segments = -(-counts // self._segment) * (counts >= int(self._fewest_shared))
        owners = np.repeat(np.arange(len(counts)), segments)
        first = (
            starts[owners]
            + concat_ranges(np.zeros_like(segments), segments) * self._segment
        )
        last = (starts + counts - 1)[owners]
        shingles = hashes[np.minimum(first + np.arange(self._segment)[:, None], last)]
        least = np.array(
            [(shingles * factor).min(axis=0) for factor in self._multipliers]
        )

        function, segment = np.nonzero(
            self._flags.take(least & ((1 << _FLAG_BITS) - 1))
        )
        keys = function << 32 | least[function, segment]
        low, high = (
            np.searchsorted(self._keys, keys, side) for side in ("left", "right")
        )
        hit = high > low
        for text, start, end in set(zip(owners[segment[hit]], low[hit], high[hit])):
            yield text, self._holders[start:end]


class _ItemIndex:
    """One block of items, by digest, by shingle width and in partitions whose sizes double."""

    def __init__(self, sketches: pa.Table, threshold: float):
        self._items = list(
            zip(values_of(sketches["item"]), values_of(sketches["text"]))
        )
        self._threshold = threshold
        self._partitions = defaultdict(list)
        self._hashes = _unpack_hashes(sketches["hashes"])
        self._counts = sketches["shingles"].to_numpy()
        widths = sketches["width"].to_numpy()
        sizes = sketches["largest"].to_numpy()
        for width, largest in set(zip(widths.tolist(), sizes.tolist())):
            items = np.flatnonzero((widths == width) & (sizes == largest))
            least = _unpack_hashes(sketches["least"].take(items)).values.reshape(
                len(items), -1
            )
            self._partitions[width].append(
                _SizePartition(largest, items, least, threshold)
            )

    def search(self, texts: list[str]) -> list[list[tuple[str, int, int]]]:
        """For each text the items in it, with their shared and total numbers of shingles."""
        found = [[] for _ in texts]
        for width in self._partitions:
            for text, items in self._candidates(texts, width):
                found[text] += self._verified(texts[text], items, width)
        return found

    def _candidates(
        self, texts: list[str], width: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """(text, plausible items) among the items whose shingles have ``width`` words."""
        hashes, starts, counts = _hash_shingles(texts, width)
        candidates = defaultdict(list)
        for partition in self._partitions[width]:
            for text, items in partition.candidates(hashes, starts, counts):
                candidates[text].append(items)
        for text, items in candidates.items():
            own = hashes[starts[text] : starts[text] + counts[text]]
            yield text, self._plausible(own, np.unique(np.concatenate(items)))

    def _plausible(self, present: np.ndarray, items: np.ndarray) -> np.ndarray:
        """The items that lack few enough of their hashes, which thins out those of a shared frame.

        An absent hash is an absent shingle, and repeats count in the whole, so no match is lost.
        """
        starts = self._hashes.bounds[items]
        sizes = self._hashes.bounds[items + 1] - starts
        wanted = self._hashes.values[concat_ranges(starts, sizes)]
        present = np.sort(present)
        is_absent = (
            present.take(np.searchsorted(present, wanted), mode="clip") != wanted
        )
        absent = np.add.reduceat(is_absent, sizes_to_offsets(sizes)[:-1])
        counts = self._counts[items]
        return items[(counts - absent) / counts >= self._threshold]

    def _verified(
        self, text: str, items: np.ndarray, width: int
    ) -> Iterator[tuple[str, int, int]]:
        present = _extract_shingles(text, width) if len(items) else set()
        for number in items:
            digest, item = self._items[number]
            wanted = _extract_shingles(item, width)
            shared = len(wanted & present)
            if shared / len(wanted) >= self._threshold:
                yield digest, shared, len(wanted)
