"""Test parsing landed API responses and files into records. Malformed payloads are synthetic."""

import json

import pytest

from feedlens.functions import json_text
from feedlens.operators import datasets, replies
from feedlens.plans import audits
from feedlens.schemas import API_SOURCES
from tests.support import assert_rows, frame


@pytest.fixture
def endpoints(spark):
    return frame(
        spark, "feed_endpoints", [(source, source) for source in (*API_SOURCES, "rss")]
    )


def responses(spark, source, *payloads):
    """Build one successful response per payload, with IDs from 0 and every row duplicated."""
    bodies = (
        payload if isinstance(payload, str) else json.dumps(payload)
        for payload in payloads
    )
    rows = [
        (fetch_id, 0, source, 5.0, 200, body) for fetch_id, body in enumerate(bodies)
    ]
    return frame(spark, "api_responses", rows * 2)


def records(responses_df, endpoints, lookups=()):
    lookups_df = frame(responses_df.sparkSession, "story_items", lookups)
    records_df = replies.explode_records(
        replies.parse_api_responses(responses_df, endpoints, lookups_df)
    )
    return records_df.drop("source")


def test_missing_key_invalidates_news_response_but_null_value_does_not(
    spark, endpoints
):
    valid_article = {"title": "T", "description": "D"}
    responses_df = responses(
        spark,
        "news_api",
        {
            "articles": [
                valid_article,
                {"title": None, "description": {"b": 1, "a": "🙂"}},
            ]
        },
        {"articles": [valid_article, {"title": "T", "Description": "D"}]},
        {"articles": [valid_article, None]},
        json.dumps({"articles": [valid_article]}) + " and more",
    )
    expected = [(0, 1, "T", "D", 5.0), (0, 2, None, '{"b":1,"a":"🙂"}', 5.0)]
    assert_rows(records(responses_df, endpoints), expected)


def test_rejects_payload_that_is_only_valid_json_when_wrapped(spark, endpoints):
    valid_json = json.dumps({"articles": [{"title": "T", "description": "D"}]})
    suffixes = (
        '],"x":[',
        '],"closed":true}',
        '],"x":[]}}',
        f']}},"frame":{{"x":[{valid_json}',
    )
    suffixes += (']},"y":{"x":[',)
    responses_df = responses(
        spark, "news_api", *(valid_json + suffix for suffix in suffixes)
    )
    assert_rows(records(responses_df, endpoints), [])
    assert responses_df.filter(json_text.is_valid_json(responses_df.payload)).isEmpty()


def test_array_key_may_contain_unicode_escapes(spark, endpoints):
    items = '[{"title":"T","description":"D"}]'
    keys = (r"\u0061rticles", r"artic\u006Ces", r"article\u0073")
    responses_df = responses(
        spark, "news_api", *(f'{{"{key}":{items}}}' for key in keys)
    )
    assert_rows(
        records(responses_df, endpoints), [(n, 1, "T", "D", 5.0) for n in range(3)]
    )


def test_reddit_posts_are_read_from_nested_data_field(spark, endpoints):
    post = {"title": 7, "selftext": ""}
    payloads = (
        {"data": {"children": children}} for children in ([{"data": post}], [post])
    )
    assert_rows(
        records(responses(spark, "reddit", *payloads), endpoints),
        [(0, 1, "7", "", 5.0)],
    )


def test_wikipedia_comment_defaults_to_empty_only_when_missing(spark, endpoints):
    changes = [{"title": "A"}, {"title": "B", "comment": None}]
    responses_df = responses(spark, "wikipedia", {"query": {"recentchanges": changes}})
    assert_rows(
        records(responses_df, endpoints), [(0, 1, "A", "", 5.0), (0, 2, "B", None, 5.0)]
    )


def test_unsupported_endpoint_types_yield_no_records(spark, endpoints):
    responses_df = responses(
        spark, "rss", {"articles": [{"title": "T", "description": "D"}]}
    )
    assert_rows(records(responses_df, endpoints), [])


def test_story_list_uses_latest_lookup_for_first_20_ids(spark, endpoints):
    responses_df = responses(
        spark, "hackernews", [1, 2, 1, *range(100, 117), 3], [1, 2]
    )
    lookups = [
        (1, 0, 1, 6.0, None, None),
        (2, 0, 1, 7.0, 200, '{"title":"T"}'),
        (3, 0, 2, 8.0, 404, '{"title":"Gone"}'),
        (4, 0, 3, 9.0, None, None),
        (5, 1, 1, 6.0, 200, '{"title":"T"}'),
        (6, 1, 2, 7.0, 200, "null"),
    ]
    assert_rows(
        records(responses_df, endpoints, lookups),
        [(0, 1, "T", "", 7.0), (0, 3, "T", "", 7.0)],
    )


def build_dataset_files_df(spark, *bodies):
    rows = [
        (download_id, 0, "a.csv", 5.0, 200, body)
        for download_id, body in enumerate(bodies)
    ]
    return frame(spark, "dataset_files", rows * 2)


@pytest.mark.parametrize("lines_per_block", [1, 2, 5000])
def test_csv_files_are_split_naively(spark, monkeypatch, lines_per_block):
    monkeypatch.setattr(datasets, "_LINES_PER_BLOCK", lines_per_block)
    files_df = build_dataset_files_df(
        spark,
        'a,b,c\n4,5\n"x,y",6\n7,,\n\n',
        "a,b\r\n1,2\r\n",
        "b,a,b\n1,2,3",
        "a\n\n2",
        "",
        None,
    )
    expected = [
        (0, 2, r'{"a":"\"x","b":"y\"","c":"6"}'),
        (0, 3, '{"a":"7","b":"","c":""}'),
        (1, 1, r'{"a":"1","b\r":"2"}'),
        (2, 1, '{"b":"3","a":"2"}'),
        (3, 1, '{"a":""}'),
        (3, 2, '{"a":"2"}'),
    ]
    records_df = datasets.parse_dataset_records(files_df)
    assert_rows(records_df.select("download_id", "position", "content"), expected)
    counts_df = datasets.count_records(files_df).drop("cycle_id")
    assert_rows(counts_df, enumerate([2, 1, 1, 2, 0]))


def test_dropped_csv_lines_are_quarantined(spark, tmp_path):
    audit_df = audits.audit_files(
        build_dataset_files_df(spark, "a,a\n1,2\n3\n4,5,6\n3", ""), f"{tmp_path}/q"
    )
    assert_rows(
        audit_df, [(0, "a.csv", 2, True, 1, 2, 1), (1, "a.csv", 1, False, 0, 0, 0)]
    )
    dropped_lines = [(0, 2, -1, "3"), (0, 3, 1, "4,5,6"), (0, 4, -1, "3")]
    assert_rows(spark.read.parquet(f"{tmp_path}/q"), dropped_lines)


def test_recovers_valid_items_and_quarantines_invalid_items(spark, endpoints, tmp_path):
    valid_article = {"title": "T", "description": "D"}
    article_lists = ([valid_article], [None, valid_article, {"title": "T"}])
    responses_df = responses(
        spark, "news_api", *({"articles": items} for items in article_lists)
    )
    recovered_df = audits.recover_valid_items(responses_df, endpoints, f"{tmp_path}/q")
    assert_rows(recovered_df, [(1, 2, "news_api", "T", "D", 5.0, 2)])
    invalid_items = [(1, 1, "news_api", "null"), (1, 3, "news_api", '{"title":"T"}')]
    assert_rows(spark.read.parquet(f"{tmp_path}/q"), invalid_items)
