"""Test the windowed analyses and word count against hand-computed results."""

from pyspark.sql.functions import col

from feedlens.operators import analyses, wire
from feedlens.plans.word_count import count_words, run_word_count
from tests.support import START, assert_rows, time_at, frame, record, stored_records


def build_enriched_df(spark, *records):
    return wire.enrich(stored_records(spark, records), col("processing_timestamp"))


def test_content_words_are_lowercased_and_split_on_ascii_whitespace(spark):
    records_df = build_enriched_df(
        spark,
        record(0, content="Storm STORM\tstorm, This the\vΟΔΟΣ a b c 🙂🙂🙂"),
        record(599.5, content=" storm\r\n"),
        record(600, content="storm"),
        record(None, content="undated"),
        record(0, content=None),
    )
    first_window_counts = [("storm", 3), ("storm,", 1), ("οδος", 1), ("a b c", 1)]
    expected = [
        *((time_at(0), time_at(600), *row) for row in first_window_counts),
        (time_at(600), time_at(1200), "storm", 1),
    ]
    assert_rows(analyses.content_word_counts(records_df), expected)


def test_stop_words_and_window_are_configurable(spark):
    records_df = build_enriched_df(
        spark, record(0, content="this storm"), record(900, content="this")
    )
    counts_df = analyses.content_word_counts(records_df, "1 hour", stop_words=["storm"])
    assert_rows(counts_df, [(time_at(0), time_at(3600), "this", 2)])


def test_source_stats_treat_null_content_as_empty_and_ignore_null_latency(spark):
    records_df = build_enriched_df(
        spark,
        record(0, source="a", content="é🙂x", producer_timestamp=START - 3.0),
        record(299, source="a", producer_timestamp=START + 1.0),
        record(1, source="a", content="abcdef"),
        record(0, source=None),
        record(0, source=""),
    )
    expected = [
        ("a", 3, 1.0, 3.0, 6, 0),
        (None, 1, None, 0.0, 0, 0),
        ("", 1, None, 0.0, 0, 0),
    ]
    assert_rows(
        analyses.source_stats(records_df),
        [(time_at(0), time_at(300), *row) for row in expected],
    )


def test_applies_source_specific_analysis(spark):
    sources = (
        "news_api",
        "hackernews",
        "reddit",
        "wikipedia",
        "public_dataset",
        "rss",
        "Reddit",
    )
    texts = (("This  big\tone", "Body of it"), ("", ""), (None, "Lost"), ("Only", None))
    records_df = build_enriched_df(
        spark,
        *(record(source=s, title=t, content=c) for s in sources for t, c in texts),
    )

    def assert_word_counts(source, counts):
        expected = [
            (word, time_at(0), time_at(900), count) for word, count in counts.items()
        ]
        assert_rows(analyses.source_analysis(records_df, source), expected)

    assert_word_counts("news_api", {"This": 1, "big\tone": 1, "Only": 1})
    assert_word_counts("hackernews", {"This": 1, "big\tone": 1, "Only": 1})
    assert_word_counts("reddit", {"This": 1, "big\tone": 1, "Body": 1})
    assert_word_counts("wikipedia", {"This": 1, "": 2, "big\tone": 1, "Only": 1})
    assert_rows(
        analyses.source_analysis(records_df, "public_dataset"),
        [(None, time_at(0), time_at(1800), 4)],
    )
    assert_rows(
        analyses.source_analysis(records_df, "rss"), [(time_at(0), time_at(900), 4)]
    )
    expected_other_counts = [
        (source, time_at(0), time_at(900), 4) for source in ("rss", "Reddit")
    ]
    assert_rows(analyses.other_source_counts(records_df), expected_other_counts)


def test_word_count_drops_only_trailing_empty_tokens(spark):
    lines = [("a  b ",), ("",), (" ",), ("  ",), (" a",), (None,), ("A\tb\r",)]
    expected = [("a", 2), ("b", 1), ("", 3), ("A\tb\r", 1)]
    assert_rows(count_words(frame(spark, "line STRING", lines)), expected)


def test_word_count_reads_text_files_and_writes_parquet(spark, tmp_path):
    (tmp_path / "one.txt").write_text("Hello harbor\nHello river\n")
    (tmp_path / "two.txt").write_text("hello river")
    run_word_count(spark, f"{tmp_path}/*.txt", f"{tmp_path}/counts")
    expected = [("Hello", 2), ("hello", 1), ("harbor", 1), ("river", 2)]
    assert_rows(spark.read.parquet(f"{tmp_path}/counts"), expected)
