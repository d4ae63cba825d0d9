"""Test polling against stubbed HTTP endpoints. No network requests are made."""

import io
import json
from email.message import Message
from urllib.error import HTTPError, URLError
from urllib.response import addinfourl

import pytest

from feedlens.plans import producer
from feedlens.schemas import TABLE_SCHEMAS
from feedlens.sources import web
from feedlens.sources.tables import read_table
from feedlens.streaming.poller import Poller
from feedlens.streaming.runner import AVAILABLE_NOW
from tests.support import (
    START,
    arrow_table,
    assert_rows,
    time_at,
    write_parquet_atomically,
)

ENDPOINTS = {
    "https://news.example/top": "news_api",
    "https://forum.example/hot": "reddit",
    "https://wiki.example/changes": "wikipedia",
    "https://stories.example/v0/top.json?from=a/b": "hackernews",
}
DATASET = "https://files.example/a.csv"


def make_stub_http_get(articles: int) -> web.HttpGet:
    """Stub HTTP GET: the forum returns 503, the wiki does not respond and story 2 returns 404."""
    news = {"articles": [{"title": "News", "description": "é"}] * articles}
    responses = {
        "https://news.example/top": (200, json.dumps(news)),
        "https://forum.example/hot": (503, None),
        "https://stories.example/v0/top.json?from=a/b": (
            200,
            json.dumps([1] + [2] * 19 + [3]),
        ),
        "https://stories.example/v0/item/1.json": (200, '{"title": "Story"}'),
        "https://stories.example/v0/item/2.json": (404, None),
        DATASET: (200, "a\n1"),
    }
    return lambda url: responses.get(url, (None, None))


@pytest.fixture
def landing(tmp_path) -> str:
    endpoints_table = arrow_table(TABLE_SCHEMAS["feed_endpoints"], ENDPOINTS.items())
    write_parquet_atomically(tmp_path / "feed_endpoints.parquet", endpoints_table)
    return str(tmp_path)


def test_poller_lands_only_the_data_the_producer_needs(spark, landing):
    Poller(landing, [DATASET], get=make_stub_http_get(articles=1)).poll(spark, START)
    Poller(landing, [DATASET], get=make_stub_http_get(articles=9)).poll(
        spark, START + 60
    )

    cycles_df = read_table(spark, landing, "poll_cycles")
    ingested_df = producer.ingest_with_fallback(spark, landing).join(
        cycles_df, "cycle_id"
    )
    news, story = ("News", "é"), ("Story", "")
    expected = [(time_at(0), *texts) for texts in (news, story, (None, '{"a":"1"}'))]
    expected += [(time_at(60), *texts) for texts in (*[news] * 9, story)]
    assert_rows(ingested_df.select("started_at", "title", "content"), expected)

    responses_df = read_table(spark, landing, "api_responses").dropDuplicates(
        ["fetch_id"]
    )
    assert_rows(responses_df.groupBy("status").count(), [(200, 4), (503, 2), (None, 2)])
    lookups_df = read_table(spark, landing, "story_items").dropDuplicates(["lookup_id"])
    assert_rows(lookups_df.select("item_id", "status"), [(1, 200), (2, 404)] * 2)
    assert read_table(spark, landing, "dataset_files").count() == 1


def test_each_producer_gets_its_own_cycle(spark, landing):
    poller = Poller(landing, producers=1000, get=make_stub_http_get(articles=1))
    cycles = poller.start(spark, AVAILABLE_NOW).finish().collect()
    assert len({cycle.producer_id for cycle in cycles}) == len(cycles) == len(ENDPOINTS)


def test_response_is_decoded_using_declared_charset(monkeypatch):
    headers = Message()
    headers["Content-Type"] = "text/csv; charset=latin-1"
    response = addinfourl(io.BytesIO("é".encode("latin-1")), headers, DATASET, 200)
    monkeypatch.setattr(web.request, "urlopen", lambda *_, **__: response)
    assert web.http_get(DATASET) == (200, "é")


@pytest.mark.parametrize(
    ("error", "status"),
    [
        (HTTPError(DATASET, 429, "busy", Message(), None), 429),
        (URLError("no such host"), None),
        (TimeoutError(), None),
    ],
)
def test_failed_request_returns_result_instead_of_raising(monkeypatch, error, status):
    def raise_error(*_, **__):
        raise error

    monkeypatch.setattr(web.request, "urlopen", raise_error)
    assert web.http_get(DATASET) == (status, None)


def test_endpoint_url_cannot_read_local_files(tmp_path):
    (tmp_path / "private").write_text("private")
    assert web.http_get((tmp_path / "private").as_uri()) == (None, None)
