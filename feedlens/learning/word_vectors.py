"""Train word vectors from co-occurrence counts and find each frequent word's nearest neighbours.

The vectors are a truncated SVD of the positive pointwise mutual information (PPMI) matrix, which
word2vec approximates (Levy and Goldberg, 2014). The matrix and the vectors are DataFrames. The
matrix is symmetric, so only half is stored, partitioned into blocks. Multiplication cogroups each
block with the vectors of its words and sums the partial products by word. This scales to any
vocabulary size, and only small aggregates are collected to the driver.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrow_udf,
    collect_list,
    desc,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from feedlens.functions import text
from feedlens.operators.rows import top_n_per_group
from feedlens.sources.folders import reliable_checkpoint, scratch_folder, stored
from feedlens.sources.tables import read_records

MIN_COUNT = 5

_POWER_ITERATIONS = 2

# Approximate number of words per tile. A task compares one pair of tiles at a time.
_TILE = 2048

# Maximum number of tasks that search for a word's neighbours. Each shuffles its top candidates.
_SEARCHES_PER_WORD = 3

# Approximate maximum number of cells per matrix block. A task holds one block in memory.
_BLOCK_CELLS = 3 << 20

# One row per word in a block. ``contexts`` holds row indices (``place``) within the same block.
_BLOCK_SCHEMA = (
    "block INT, place INT, word STRING, contexts ARRAY<INT>, values ARRAY<DOUBLE>"
)
_NEIGHBOUR_SCHEMA = (
    "word STRING, occurrences BIGINT, related_word STRING, similarity DOUBLE"
)


def extract_word_sequences(records: DataFrame) -> DataFrame:
    """Tokenize each distinct title and content text into a ``words`` array."""
    texts = records.select(explode(array("title", "content")).alias("text")).distinct()
    return texts.select(text.words("text").alias("words"))


def count_cooccurrences(sequences: DataFrame, reach: int) -> DataFrame:
    """Count the ``word`` and ``context`` pairs that occur at most ``reach`` positions apart.

    Counts are symmetric, so each pair is returned once, with ``word <= context``.
    """
    tokens = sequences.select("words", posexplode("words").alias("index", "word"))
    next_words = array(
        *(get("words", F.col("index") + step + 1) for step in range(reach))
    )
    pairs = tokens.select("word", explode(next_words).alias("context")).dropna()
    ordered = pairs.select(least(*pairs.columns), greatest(*pairs.columns)).toDF(
        *pairs.columns
    )
    weight = when(F.col("word") == F.col("context"), 2).otherwise(1)
    return ordered.groupBy("word", "context").agg(
        (F.count("*") * weight).alias("count")
    )


def _lookup_word_indices(words: pa.ChunkedArray, vocab: pa.ChunkedArray) -> np.ndarray:
    return pc.index_in(words, vocab).to_numpy()


def _cogroup_by_block(left: DataFrame, right: DataFrame, num_blocks: int):
    """Cogroup two DataFrames by ``block``, with one partition per block."""
    left, right = (
        df.repartitionById(num_blocks, "block").groupBy("block") for df in (left, right)
    )
    return left.cogroup(right)


def build_ppmi_matrix(counts: DataFrame, reach: int) -> DataFrame:
    """Build half of the symmetric PPMI matrix from the output of ``count_cooccurrences``.

    Rows follow ``_BLOCK_SCHEMA`` and store only positive PMI values. Infrequent pairs are
    discounted (Pantel and Lin, 2002) to correct PMI's bias towards rare words. Words are hashed
    into buckets, and each block holds the cells for one pair of buckets.
    """
    word_col = explode(array_distinct(array("word", "context"))).alias("word")
    totals = (
        counts.select(word_col, "count")
        .groupBy("word")
        .agg(F.sum("count").alias("total"))
    )
    totals = reliable_checkpoint(totals)
    grand_total = float(totals.agg(zeroifnull(F.sum("total"))).first()[0])
    num_buckets = math.isqrt(2 * counts.count() // _BLOCK_CELLS) + 1

    def bucket_id(col_name: str) -> Column:
        return pmod(xxhash64(col_name), lit(num_buckets))

    def block_id(*bucket_pair: Column) -> Column:
        max_bucket = greatest(*bucket_pair)
        return (max_bucket * (max_bucket + 1) / 2 + least(*bucket_pair)).cast("int")

    def compute_ppmi(key: tuple, pairs: pa.Table, totals: pa.Table) -> pa.Table:
        pair_cols = pairs["word"], pairs["context"]
        vocab = totals.filter(
            pc.or_(*(pc.is_in(totals["word"], col) for col in pair_cols))
        )
        vocab = vocab.sort_by("word")
        rows, columns = (_lookup_word_indices(col, vocab["word"]) for col in pair_cols)
        count = pairs["count"].to_numpy()
        total = vocab["total"].to_numpy()
        min_total = np.minimum(total[rows], total[columns])
        pmi = np.log(count * grand_total / total[rows] / total[columns])
        values = pmi * count / (count + 1) * min_total / (min_total + 2 * reach)
        order = np.argsort(rows.astype(np.int64) * len(vocab) + columns)
        positive_idx = order[values[order] > 0]
        row_offsets = np.searchsorted(rows[positive_idx], np.arange(len(vocab) + 1))
        return pa.table(
            {
                "block": pa.repeat(key[0], len(vocab)),
                "place": np.arange(len(vocab), dtype=np.int32),
                "word": vocab["word"],
                "contexts": pa.ListArray.from_arrays(
                    row_offsets, columns[positive_idx]
                ),
                "values": pa.ListArray.from_arrays(row_offsets, values[positive_idx]),
            }
        )

    pairs = counts.withColumn(
        "block", block_id(bucket_id("word"), bucket_id("context"))
    )
    blocks = transform(
        lit(list(range(num_buckets))), lambda b: block_id(bucket_id("word"), b)
    )
    block_totals = totals.withColumn("block", explode(blocks))
    return _cogroup_by_block(
        pairs, block_totals, math.comb(num_buckets + 1, 2)
    ).applyInArrow(compute_ppmi, _BLOCK_SCHEMA)


def _multiply_matrix(
    matrix: DataFrame,
    vectors: DataFrame,
    num_blocks: int,
    dimensions: int,
    min_count: int,
) -> DataFrame:
    """Multiply ``matrix`` by ``vectors``, keeping words with ``occurrences >= min_count``.

    Each ``vector`` is replicated only to the ``blocks`` in its row. Other columns are preserved.
    """

    def multiply_block(block: pa.Table, block_vectors: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        aligned = block_vectors.take(
            _lookup_word_indices(block["word"], block_vectors["word"])
        )
        factors = pc.list_flatten(aligned["vector"]).to_numpy().reshape(-1, dimensions)
        rows = np.repeat(np.arange(len(block)), pc.list_value_length(block["contexts"]))
        columns = pc.list_flatten(block["contexts"]).to_numpy().astype(np.intp)
        # Each cell is also applied transposed, so halve the diagonal to avoid double counting.
        values = pc.list_flatten(block["values"]).to_numpy() / (1 + (rows == columns))
        sums = np.zeros(factors.shape)
        for dim, factor in enumerate(map(np.ascontiguousarray, factors.T)):
            for word_idx, context_idx in ((rows, columns), (columns, rows)):
                sums[:, dim] += np.bincount(
                    word_idx, values * factor.take(context_idx), len(block)
                )
        partials = pa.ListArray.from_arrays(
            np.arange(len(block) + 1) * dimensions, sums.ravel()
        )
        return pa.table({"word": block["word"], "vector": partials}).filter(
            aligned["is_wanted"]
        )

    is_frequent = (F.col("occurrences") >= min_count).alias("is_wanted")
    replicated = vectors.select(
        explode("blocks").alias("block"), "word", "vector", is_frequent
    )
    schema = "word STRING, vector ARRAY<DOUBLE>"
    partials = _cogroup_by_block(matrix, replicated, num_blocks).applyInArrow(
        multiply_block, schema
    )
    sum_exprs = ", ".join(f"sum(vector[{n}])" for n in range(dimensions))
    product = partials.groupBy("word").agg(expr(f"array({sum_exprs})").alias("vector"))
    return reliable_checkpoint(
        product.join(vectors.drop("vector").hint("shuffle_hash"), "word")
    )


def _orthonormalize(vectors: DataFrame, dimensions: int) -> DataFrame:
    """Return an orthonormal basis for the same span, using a Gram matrix aggregated in Spark."""

    def compute_partial_gram(batches):
        for batch in batches:
            matrix = batch["vector"].flatten().to_numpy().reshape(-1, dimensions)
            sums = (matrix.T @ matrix).ravel()
            yield pa.record_batch({"cell": range(len(sums)), "sum": sums})

    partials = vectors.select("vector").mapInArrow(
        compute_partial_gram, "cell BIGINT, sum DOUBLE"
    )
    gram = np.zeros(dimensions**2)
    for cell, total in partials.groupBy("cell").sum("sum").collect():
        gram[cell] = total
    eigvals, eigvecs = np.linalg.eigh(gram.reshape(dimensions, dimensions))
    whitening = eigvecs / np.sqrt(
        np.where(eigvals > 1e-12 * eigvals.max(), eigvals, np.inf)
    )

    @arrow_udf("ARRAY<DOUBLE>")
    def whiten(vector: pa.Array) -> pa.Array:
        return pa.array(
            list(vector.flatten().to_numpy().reshape(-1, dimensions) @ whitening)
        )

    return vectors.withColumn("vector", whiten("vector"))


def train_word_vectors(
    records: DataFrame, dimensions: int = 48, reach: int = 5, min_count: int = MIN_COUNT
) -> DataFrame:
    """Train word vectors with a context window of ``reach`` words on each side.

    Return ``word``, ``occurrences`` and a unit ``vector`` for each word with at least ``min_count``
    occurrences in distinct texts and at least one positive PMI value. All words serve as context.
    """
    sequences = reliable_checkpoint(extract_word_sequences(records))
    tokens = sequences.select(explode("words").alias("word"))
    counts = tokens.groupBy("word").agg(F.count("*").alias("occurrences"))
    # Initialize subspace iteration with pseudorandom signs derived from each word's hash.
    signs = (
        f"getbit(xxhash64(word, {n // 64}), {n % 64}) * 2Y - 1Y"
        for n in range(dimensions)
    )
    initial = expr(f"array({', '.join(signs)})")
    with scratch_folder(records.sparkSession, "word-pairs") as scratch_dir:
        pairs = stored(count_cooccurrences(sequences, reach), f"{scratch_dir}/pairs")
        matrix = stored(build_ppmi_matrix(pairs, reach), f"{scratch_dir}/cells")
        num_blocks = matrix.agg(zeroifnull(F.max("block"))).first()[0] + 1
        word_blocks = matrix.groupBy("word").agg(collect_list("block").alias("blocks"))
        basis = reliable_checkpoint(word_blocks.join(counts, "word")).withColumn(
            "vector", initial
        )
        for _ in range(_POWER_ITERATIONS):
            basis = _orthonormalize(
                _multiply_matrix(matrix, basis, num_blocks, dimensions, 0), dimensions
            )
        vectors = _multiply_matrix(matrix, basis, num_blocks, dimensions, min_count)

    l2_norm = sqrt(aggregate("vector", lit(0.0), lambda acc, x: acc + x * x))
    nonzero_vectors = vectors.withColumn("length", l2_norm).filter(F.col("length") > 0)
    unit_vector = transform("vector", lambda x: x / F.col("length")).alias("vector")
    return reliable_checkpoint(
        nonzero_vectors.select("word", "occurrences", unit_vector)
    )


def find_nearest_words(vectors: DataFrame, size: int = 10) -> DataFrame:
    """Find the exact ``size`` nearest neighbours of each word, excluding the word itself.

    Ties are broken lexicographically. Words are hash-partitioned into tiles and all pairs of tiles
    are multiplied, so memory per task is bounded and total work is quadratic in vocabulary size.
    """

    def find_top_k(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        left, right = (
            np.stack(table["vector"].to_numpy()) for table in (queries, candidates)
        )
        scores = (left @ right.T).round(9)
        k = min(size + 1, len(candidates))
        rows, cols = np.nonzero(scores >= np.partition(scores, -k, axis=1)[:, [-k]])
        order = np.lexsort((cols, -scores[rows, cols], rows))
        top_k_idx = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
        rows, cols = rows[top_k_idx], cols[top_k_idx]
        hits = {
            "related_word": candidates["word"].take(cols),
            "similarity": scores[rows, cols],
        }
        return pa.table(
            {name: queries[name].take(rows) for name in ("word", "occurrences")} | hits
        )

    def search_tiles(batches):
        for batch in batches:
            for tile_pair in zip(*batch.columns):
                tables = (pa.Table.from_struct_array(tile.values) for tile in tile_pair)
                yield from find_top_k(*tables).to_batches()

    num_tiles = max(math.ceil(vectors.count() / _TILE), 1)
    tiled = vectors.withColumn(
        "tile", pmod(xxhash64("word"), lit(num_tiles)).cast("int")
    )
    words = sort_array(collect_list(struct("word", "occurrences", "vector")))
    grouped = tiled.repartitionById(num_tiles, "tile").groupBy("tile")
    tiles = reliable_checkpoint(grouped.agg(words.alias("asking")).drop("tile"))
    # Spark buffers the right side of this join (one tile per task) and streams the left.
    candidates = tiles.toDF("offered").coalesce(_SEARCHES_PER_WORD)
    pairs = candidates.crossJoin(tiles.hint("shuffle_replicate_nl")).select(
        "asking", "offered"
    )
    neighbours = pairs.mapInArrow(search_tiles, _NEIGHBOUR_SCHEMA).filter(
        "word != related_word"
    )
    ranked = top_n_per_group(
        neighbours, ["word"], [desc("similarity"), "related_word"], size
    )
    return ranked.select("word", "occurrences", "rank", "related_word", "similarity")


def learn_related_words(
    spark: SparkSession, data_dir: str, min_count: int = MIN_COUNT
) -> DataFrame:
    """Train vectors and find each frequent word's ten nearest neighbours for keyword expansion."""
    return find_nearest_words(
        train_word_vectors(read_records(spark, data_dir), min_count=min_count)
    )
