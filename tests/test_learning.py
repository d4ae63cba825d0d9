"""Test the models on holdout data from the shared tables, synthetic data and edge cases."""

import logging
import random
import statistics
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations

import numpy as np
import pytest
from pyspark.ml.feature import HashingTF

from feedlens.learning import sources, subjects, volume, word_vectors
from feedlens.schemas import API_SOURCES, KNOWN_SOURCES
from feedlens.sources.tables import read_records
from tests.support import (
    START,
    assert_rows,
    content_words,
    data_dir,
    read_rows,
    record,
    sorted_rows,
    stored_records,
)


def get_api_documents(input_dir: str) -> dict[int, tuple[int, set[str]]]:
    """Return {min record ID: (record count, word set)} for each distinct API content with words."""
    ids_by_content = defaultdict(list)
    for row in read_rows(input_dir, "feed_records"):
        if row["source"] in API_SOURCES and content_words(row["content"]):
            ids_by_content[row["content"]].append(row["record_id"])
    return {
        min(ids): (len(ids), set(content_words(text)))
        for text, ids in ids_by_content.items()
    }


@pytest.mark.parametrize(("tables", "least"), [("sf0.01", 0.5), ("sf0.1", 0.62)])
def test_source_classifier_meets_minimum_macro_recall_on_holdout(
    spark, caplog, tables, least
):
    records_by_id = {
        row["record_id"]: row for row in read_rows(data_dir(tables), "feed_records")
    }
    with caplog.at_level(logging.INFO, "feedlens"):
        rows = sorted_rows(sources.classify_record_source(spark, data_dir(tables)))

    roles = {n: "untagged" for n, row in records_by_id.items() if not row["source"]} | {
        n: "holdout"
        for n, row in records_by_id.items()
        if row["source"] in API_SOURCES
        and row["processing_timestamp"] >= sources.HOLDOUT_START
    }
    assert [row[:2] for row in rows] == sorted(roles.items())
    assert all(
        predicted in API_SOURCES and 0 <= prob <= 1 for _, _, predicted, prob in rows
    )
    hits = defaultdict(list)
    for record_id, role, predicted, _ in rows:
        if role == "holdout":
            hits[records_by_id[record_id]["source"]].append(
                predicted == records_by_id[record_id]["source"]
            )
    assert statistics.mean(map(statistics.mean, hits.values())) >= least
    assert (
        f"holdout recall of reddit: {statistics.mean(hits['reddit']):.3f}"
        in caplog.text
    )


def test_holdout_labels_do_not_leak_into_training(spark):
    holdout = {"processing_timestamp": START + 1}
    rows = [record(source="reddit", title=f"harbor {n}") for n in range(5)]
    rows += [record(source="wikipedia", title=f"storm {n}") for n in range(5)]
    rows += [record(source="news_api", title="storm", **holdout)] * 20 + [
        record(source="")
    ]
    predictions = sorted_rows(
        sources.predict_sources(stored_records(spark, rows), START + 1)
    )
    assert {row[1:3] for row in predictions[:-1]} == {("holdout", "wikipedia")}
    assert predictions[-1][2] in ("reddit", "wikipedia")


def test_classifier_uses_tokens_that_occur_in_only_one_document(spark):
    titles = {
        source: [f"{source[0]}{n}" for n in range(20)]
        for source in ("reddit", "wikipedia")
    }
    rows = [
        record(source=source, title=title)
        for source in titles
        for title in titles[source]
    ]
    records_df = stored_records(spark, rows)
    predictions_df = sources.SourceClassifier.fit(records_df).predict(records_df)
    assert predictions_df.filter("predicted_source = source").count() == 40


@pytest.mark.parametrize(
    "training", [[], [record(source="reddit")]], ids=["none", "one"]
)
def test_predict_sources_with_zero_or_one_training_rows(spark, training):
    records_df = stored_records(spark, [record(title="Untagged"), *training])
    expected = (
        (0, "untagged", "reddit", 1.0) if training else (0, "untagged", None, None)
    )
    assert_rows(sources.predict_sources(records_df, START + 1), [expected])


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_mae_is_within_tolerance_of_baseline(spark, tables):
    start = START - 86400
    counts = Counter(
        (row["source"], int((row["timestamp"] - start) // 3600))
        for row in read_rows(data_dir(tables), "feed_records")
        if row["timestamp"] is not None and abs(row["timestamp"] - start) < 1e6
    )
    rows = sorted_rows(volume.forecast_source_volume(spark, data_dir(tables)))
    assert [(row[0], row[1].hour, *row[2:4]) for row in rows] == [
        (
            s,
            h,
            counts[s, h],
            pytest.approx(sum(counts[s, h - 24 * d] for d in range(1, 7)) / 6),
        )
        for s in sorted(KNOWN_SOURCES)
        for h in range(24)
    ]
    actual, baseline, forecast = np.array([row[2:] for row in rows]).T
    assert (forecast >= 0).all()
    assert (
        np.abs(forecast - actual).mean() <= 1.2 * np.abs(baseline - actual).mean() + 0.1
    )


def test_forecast_day_data_does_not_leak_into_forecast(spark):
    history = [
        record(-hours * 3600, source="reddit") for hours in (1, 1, 5, 25, 49, 144, 145)
    ]
    future = [record(hours * 3600, source="reddit") for hours in (0, 23, 23, 24)]
    history_only_df, with_future_df = (
        volume.forecast_volume(stored_records(spark, rows), date(2025, 3, 10)).drop(
            "actual"
        )
        for rows in (history, history + future)
    )
    assert_rows(history_only_df, with_future_df)


@pytest.mark.parametrize("tables", ["sf0.01", "sf0.1"])
def test_intra_cluster_similarity_is_at_least_twice_inter_cluster(spark, tables):
    documents = get_api_documents(data_dir(tables))
    rows = sorted_rows(subjects.cluster_stories(spark, data_dir(tables)))
    assert [row[:2] for row in rows] == sorted(
        (n, doc[0]) for n, doc in documents.items()
    )
    members = defaultdict(list)
    for record_id, _, cluster in rows:
        members[cluster].append(documents[record_id][1])
    assert (
        members.keys() <= set(range(12))
        and max(map(len, members.values())) <= len(rows) / 2
    )

    def sum_pairwise_similarity(word_sets: list[set[str]]) -> np.ndarray:
        """Return pair count and total cosine similarity via the unit vector sum's squared norm."""
        total = Counter()
        for words in word_sets:
            total.update(dict.fromkeys(words, len(words) ** -0.5))
        size = len(word_sets)
        return np.array(
            [size * (size - 1), sum(weight**2 for weight in total.values()) - size]
        )

    intra_cluster = sum(map(sum_pairwise_similarity, members.values()))
    inter_cluster = (
        sum_pairwise_similarity([words for _, words in documents.values()])
        - intra_cluster
    )
    assert (
        intra_cluster[1] / intra_cluster[0] >= 2 * inter_cluster[1] / inter_cluster[0]
    )


def test_seeded_clustering_is_independent_of_partitioning(spark):
    records_df = read_records(spark, data_dir("sf0.001"))
    original_df, repartitioned_df = (
        subjects.cluster_texts(subjects.get_distinct_story_texts(df), seed=3).drop(
            "words"
        )
        for df in (records_df, records_df.repartition(5))
    )
    assert_rows(original_df, repartitioned_df)


def test_every_text_is_assigned_to_nearest_centroid(spark):
    texts_df = subjects.get_distinct_story_texts(read_records(spark, data_dir("sf0.1")))
    hashing_tf = HashingTF(
        inputCol="words", numFeatures=subjects.CLUSTER_NUM_FEATURES, binary=True
    )
    rows = hashing_tf.transform(subjects.cluster_texts(texts_df)).collect()
    centroids = np.zeros((12, subjects.CLUSTER_NUM_FEATURES))
    for *_, cluster, features in rows:
        centroids[cluster, features.indices] += len(features.indices) ** -0.5
    centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    nearest = [centroids[:, row[-1].indices].sum(axis=1).argmax() for row in rows]
    assert nearest == [row.cluster for row in rows]


def assert_topics(rows: list[tuple], size: int) -> None:
    assert [row[:2] for row in rows] == [
        (t, rank + 1) for t in range(12) for rank in range(size)
    ]
    for topic in range(12):
        _, _, words, weights = zip(*rows[topic * size : (topic + 1) * size])
        assert len(set(words)) == size and list(weights) == sorted(
            weights, reverse=True
        )
        assert weights[-1] > 0 and sum(weights) <= 1 + 1e-9


def test_topic_words_cooccur_more_often_than_chance(spark):
    documents = get_api_documents(data_dir("sf0.1"))
    ids_by_word = defaultdict(set)
    for record_id, (_, words) in documents.items():
        for word in words:
            ids_by_word[word].add(record_id)
    rows = sorted_rows(subjects.learn_content_topics(spark, data_dir("sf0.1")))
    assert_topics(rows, 10)
    lifts = [
        len(documents)
        * len(ids_by_word[a] & ids_by_word[b])
        / len(ids_by_word[a])
        / len(ids_by_word[b])
        for (topic_a, _, a, _), (topic_b, _, b, _) in combinations(rows, 2)
        if topic_a == topic_b
    ]
    assert len({row[2] for row in rows}) >= 60 and statistics.median(lifts) >= 2


def test_every_topic_covers_full_vocabulary_with_small_feature_space(spark):
    contents = [f"storm rare{n} word{n % 7}" for n in range(200)]
    records_df = stored_records(
        spark, [record(source="reddit", content=text) for text in contents]
    )
    topics_df = subjects.describe_topics(
        subjects.get_distinct_story_texts(records_df), size=500, width=32
    )
    rows = sorted_rows(topics_df)
    assert_topics(rows, 208)
    assert sum(row[3] for row in rows) == pytest.approx(12)


def test_clusters_and_topics_with_tiny_vocabulary(spark):
    contents = ("storm", "Storm", "storm harbor river", "a the", "", None)
    texts_df = subjects.get_distinct_story_texts(
        stored_records(
            spark, [record(source="reddit", content=text) for text in contents]
        )
    )
    clusters = [
        row[-1] for row in sorted_rows(subjects.cluster_texts(texts_df).drop("words"))
    ]
    assert len(clusters) == 3 and clusters[0] == clusters[1]
    assert_topics(sorted_rows(subjects.describe_topics(texts_df)), 3)


def test_related_words_come_from_same_synthetic_topic(spark):
    rng = random.Random(0)
    topics = [[f"{letter}word{n}" for n in range(15)] for letter in "abcdef"]
    filler = [f"filler{n}" for n in range(10)]
    texts = [
        " ".join(rng.choices(rng.choice(topics) + filler, k=12)) for _ in range(1500)
    ]
    records = [record(title=text) for text in texts[:500]]
    records += [record(content=text) for text in texts[500:]]
    edge_cases = [record(), record(title="", content="a"), record(title="once only")]
    vectors_df = word_vectors.train_word_vectors(
        stored_records(spark, records + edge_cases)
    )
    rows = sorted_rows(word_vectors.find_nearest_words(vectors_df))

    topic_rows = [row for row in rows if not row[0].startswith("filler")]
    assert len(topic_rows) == 900 and all(
        row[0][0] == row[3][0] and row[0] != row[3] for row in topic_rows
    )
    by_word = {row.word: np.array(row.vector) for row in vectors_df.collect()}
    for word, vector in by_word.items():
        similarities = sorted(
            (vector @ by_word[w] for w in by_word if w != word), reverse=True
        )
        assert [row[4] for row in rows if row[0] == word] == pytest.approx(
            similarities[:10]
        )


def test_unrelated_text_does_not_remove_words_from_vocabulary(spark):
    rows = [record(title=f"storm harbor news{n}") for n in range(5)]
    base_df = stored_records(spark, rows).select("title", "content")
    noise_expr = "concat(repeat('aaaa bbbb ', 100), repeat('cccc dddd ', 100), id % 1000) AS title"
    unrelated_df = spark.range(1000).selectExpr(noise_expr, "NULL AS content")
    for df in (base_df, base_df.union(unrelated_df)):
        vectors_df = word_vectors.train_word_vectors(df, dimensions=4).filter(
            "occurrences = 5"
        )
        assert_rows(vectors_df.select("word"), [("harbor",), ("storm",)])


def test_cooccurrence_counts_have_one_row_per_unordered_pair(spark):
    sequences_df = spark.createDataFrame(
        [(["b", "a", "b", "c"],), (["a", "b"],)], ["words"]
    )
    expected = [("a", "b", 3), ("a", "c", 1), ("b", "b", 2), ("b", "c", 1)]
    assert_rows(word_vectors.count_cooccurrences(sequences_df, reach=2), expected)


def test_blocked_triangular_matrix_gives_same_vectors_as_full_matrix(
    spark, monkeypatch
):
    monkeypatch.setattr(word_vectors, "_BLOCK_CELLS", 20)
    texts = np.unique(np.random.default_rng(0).integers(12, size=(60, 5)), axis=0)
    counts = np.zeros((12, 12))
    for text in texts:
        np.add.at(counts, tuple(zip(*combinations(text, 2))), 1)
    counts = counts + counts.T
    totals = counts.sum(axis=1)
    min_totals = np.minimum.outer(totals, totals)
    ppmi = np.log(np.maximum(counts * totals.sum() / np.outer(totals, totals), 1))
    matrix = ppmi * counts / (counts + 1) * min_totals / (min_totals + 10)
    # With more dimensions than words, the vectors equal the matrix rows up to a rotation.
    expected = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)

    records = [record(title=" ".join(f"word{n:02d}" for n in text)) for text in texts]
    vector_rows = sorted_rows(
        word_vectors.train_word_vectors(stored_records(spark, records))
    )
    _, occurrences, vectors = map(np.array, zip(*vector_rows))
    assert np.array_equal(occurrences, np.bincount(texts.ravel()))
    assert vectors @ vectors.T == pytest.approx(expected @ expected.T, abs=1e-7)


def test_nearest_neighbour_search_is_exact_on_unclustered_vectors(spark):
    matrix = np.random.default_rng(0).normal(size=(2500, 48))
    matrix[:30] = matrix[0]
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    rows = [(f"w{n:04d}", 5, vector.tolist()) for n, vector in enumerate(matrix)]
    vectors_df = spark.createDataFrame(
        rows, "word STRING, occurrences BIGINT, vector ARRAY<DOUBLE>"
    )
    similarities = (matrix @ matrix.T).round(9)
    np.fill_diagonal(similarities, -2)
    top_indices = np.argsort(-similarities, axis=1, kind="stable")[:, :10]
    expected = [
        (rows[i][0], rank + 1, rows[j][0])
        for (i, rank), j in np.ndenumerate(top_indices)
    ]
    neighbours_df = word_vectors.find_nearest_words(vectors_df)
    assert_rows(neighbours_df.select("word", "rank", "related_word"), expected)


def test_tiled_search_finds_all_nearest_neighbours(spark, monkeypatch):
    monkeypatch.setattr(word_vectors, "_TILE", 256)
    vectors_df = word_vectors.train_word_vectors(read_records(spark, data_dir("sf0.1")))
    words, matrix = map(np.array, zip(*vectors_df.select("word", "vector").collect()))
    cutoffs = {
        word: np.partition(matrix @ vector, -11)[-11]
        for word, vector in zip(words, matrix)
    }
    rows = sorted_rows(word_vectors.find_nearest_words(vectors_df))
    assert (
        len({(row[0], row[3]) for row in rows}) == len(rows) == 10 * len(words) > 70_000
    )
    assert all(row[4] >= float(cutoffs[row[0]]) - 1e-8 for row in rows)


@pytest.mark.parametrize(
    "job",
    [
        sources.classify_record_source,
        volume.forecast_source_volume,
        subjects.cluster_stories,
        subjects.learn_content_topics,
        word_vectors.learn_related_words,
    ],
)
def test_models_handle_edge_case_rows(spark, awkward_dir, job):
    assert sorted_rows(job(spark, awkward_dir))
