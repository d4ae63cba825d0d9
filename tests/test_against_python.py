"""Test decoding and ingestion against Python's JSON parser, on real and corrupted input.

The corrupted payloads are synthetic, generated by randomly mutating those in the shared tables.
"""

import json
import random
import re
from collections import Counter

import pytest

from feedlens.plans import audits, ingest
from feedlens.schemas import WIRE_TYPES
from feedlens.streaming.ingest import stream_ingest_responses
from tests.support import assert_rows, data_dir, read_rows, write_tables

LAYOUTS = {
    "news_api": (("articles",), (), "description"),
    "reddit": (("data", "children"), ("data",), "selftext"),
    "wikipedia": (("query", "recentchanges"), (), "comment"),
}
JSON_FRAGMENTS = (
    *'{}[]",:\\ \n\t\0',
    "null",
    "true",
    "7",
    "[]",
    "{}",
    '""',
    "'",
    "//",
    "é",
    "",
)
REPLACEMENTS = (
    None,
    True,
    7,
    "",
    [],
    {},
    [None],
    {"b": "🙂", "a": [1, "\n"]},
    "NaN",
    '{"a":1}',
)


def with_one_value_replaced(value, rng: random.Random):
    keys = list(value) if isinstance(value, dict) else []
    keys = range(len(value)) if isinstance(value, list) else keys
    if not keys or rng.random() < 0.1:
        return rng.choice(REPLACEMENTS)
    key = rng.choice(keys)
    value[key] = with_one_value_replaced(value[key], rng)
    return value


def damaged(text: str | None, rng: random.Random, mutation_rate: float) -> str | None:
    """Mutate JSON text with probability ``mutation_rate``.

    A mutation either replaces one value or splices in a fragment at a structural character.
    """
    offsets = [match.start() for match in re.finditer(r'[{}\[\]":]', text or "")]
    if not offsets or rng.random() > mutation_rate:
        return text
    if rng.random() < 0.5 and try_parse_json(text) is not None:
        return json.dumps(with_one_value_replaced(try_parse_json(text), rng))
    offset = rng.choice((offsets[0], offsets[-1], *rng.choices(offsets, k=4)))
    return (
        text[:offset] + rng.choice(JSON_FRAGMENTS) + text[offset + rng.randrange(2) :]
    )


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    rng = random.Random(0)
    tables = {"feed_endpoints": read_rows(data_dir("sf0.01"), "feed_endpoints")}
    for name, column, mutation_rate in (
        ("feed_messages", "value", 0.6),
        ("api_responses", "payload", 0.6),
        ("story_items", "body", 0.05),
    ):
        rows = read_rows(data_dir("sf0.01"), name)
        distinct_texts = dict.fromkeys(row[column] for row in rows)
        mutations = {text: damaged(text, rng, mutation_rate) for text in distinct_texts}
        tables[name] = [row | {column: mutations[row[column]]} for row in rows]
    return write_tables(tmp_path_factory.mktemp("damaged"), **tables)


def try_parse_json(text: str | None):
    try:
        return json.loads(text or "")
    except ValueError:
        return None


def as_text(value) -> str | None:
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"))


def as_number(value) -> float | None:
    return float(value) if type(value) in (int, float) else None


def parse_leading_object(text: str | None) -> dict:
    try:
        value, _ = json.JSONDecoder().raw_decode((text or "").lstrip(" \t\n\v\f\r"))
    except ValueError:
        return {}
    return value if isinstance(value, dict) else {}


def get_nested(value, path: tuple[str, ...]):
    for key in path:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def listing_records(response: dict, source: str) -> list[tuple]:
    list_path, fields_path, content_key = LAYOUTS[source]
    raw_items = get_nested(try_parse_json(response["payload"]), list_path)
    items = (
        [get_nested(item, fields_path) for item in raw_items]
        if isinstance(raw_items, list)
        else []
    )
    required_keys = {"title"} if source == "wikipedia" else {"title", content_key}
    if not all(
        isinstance(item, dict) and required_keys <= item.keys() for item in items
    ):
        return []
    return [
        (position, item["title"], item.get(content_key, ""), response["fetch_time"])
        for position, item in enumerate(items, 1)
    ]


def build_expected_story_records(response: dict, latest_lookups: dict) -> list[tuple]:
    ids = try_parse_json(response["payload"])
    records = []
    if not isinstance(ids, list) or any(type(item_id) is not int for item_id in ids):
        return []
    for position, item_id in enumerate(ids[:20], 1):
        lookup = latest_lookups.get(
            (response["fetch_id"], item_id), {"status": 404, "body": None}
        )
        story = try_parse_json(lookup["body"])
        if lookup["status"] is None or (
            lookup["status"] == 200 and not isinstance(story, dict)
        ):
            return []
        if lookup["status"] == 200:
            texts = (story.get(key, "") for key in ("title", "text"))
            records.append((position, *texts, lookup["fetch_time"]))
    return records


@pytest.fixture(scope="module")
def api_records(folder) -> list[tuple]:
    source_by_url = {
        row["url"]: row["source_type"] for row in read_rows(folder, "feed_endpoints")
    }
    lookups = sorted(read_rows(folder, "story_items"), key=lambda row: row["lookup_id"])
    latest_lookups = {(row["fetch_id"], row["item_id"]): row for row in lookups}
    responses = {row["fetch_id"]: row for row in read_rows(folder, "api_responses")}
    records = []
    for fetch_id, response in responses.items():
        source, status, parsed_records = (
            source_by_url.get(response["url"]),
            response["status"],
            [],
        )
        if status is None or 400 <= status < 600:
            continue
        if source in LAYOUTS:
            parsed_records = listing_records(response, source)
        elif source == "hackernews":
            parsed_records = build_expected_story_records(response, latest_lookups)
        records += [
            (fetch_id, position, source, as_text(title), as_text(content), fetch_time)
            for position, title, content, fetch_time in parsed_records
        ]
    return records


def test_parsed_messages_match_python_reference(spark, folder):
    converters = {"STRING": as_text, "DOUBLE": as_number}
    expected = []
    for row in read_rows(folder, "feed_messages"):
        fields = parse_leading_object(row["value"])
        values = (
            converters[data_type](fields.get(name))
            for name, data_type in WIRE_TYPES.items()
        )
        expected.append((row["message_id"], *values))
    assert_rows(ingest.parse_messages(spark, folder).drop("event_time"), expected)


def test_schema_drift_fields_and_types_match_python_reference(spark, folder):
    json_types = {
        str: "string",
        bool: "boolean",
        type(None): "null",
        list: "array",
        dict: "object",
    }
    counts = Counter()
    for row in read_rows(folder, "feed_messages"):
        fields = parse_leading_object(row["value"])
        source = as_text(fields.get("source"))
        counts.update(
            (source, key, json_types.get(type(fields[key]), "number")) for key in fields
        )
    drift_df = audits.message_schema_drift(spark, folder)
    expected = [(*group, count) for group, count in counts.items()]
    assert_rows(drift_df.select("source", "field", "json_type", "messages"), expected)


def test_ingested_responses_match_python_reference(spark, folder, api_records):
    assert len({record[2] for record in api_records}) == 4
    assert_rows(stream_ingest_responses(spark, folder), api_records)


def test_audit_record_counts_and_json_errors_match_python_reference(
    spark, folder, api_records
):
    audit_by_fetch_id = {
        row.fetch_id: row for row in audits.audit_api_responses(spark, folder).collect()
    }
    counts = Counter(record[0] for record in api_records)
    for response in read_rows(folder, "api_responses"):
        row, payload = audit_by_fetch_id[response["fetch_id"]], response["payload"]
        assert row.records == counts[row.fetch_id]
        if row.outcome in ("ok", "empty", "voided", "bad_json"):
            assert (row.outcome == "bad_json") == (
                try_parse_json(payload) is None and payload != "null"
            )
