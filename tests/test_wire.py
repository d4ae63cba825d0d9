"""Test message decoding, enrichment and encoding. The malformed values are synthetic."""

import json
import random
import time
from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit

from feedlens.operators import wire
from feedlens.schemas import WIRE_FIELDS, WIRE_SCHEMA
from tests import awkward
from tests.support import START, assert_rows, frame, messages, record

NAN, INF = float("nan"), float("inf")

DECODE_CASES = {
    **dict.fromkeys(
        [None, "", " ", "not json", "null", "5", "{}", '{"Source":"caps"}'], {}
    ),
    **dict.fromkeys(
        ['[{"source":"x"}]', '{"source":"x","title":"cu', '{"source":"x",'], {}
    ),
    **dict.fromkeys(["{'source':'x'}", '{"source":"x","timestamp":"5","title":}'], {}),
    '\v {"source":"a","extra":{"title":"no"}} trailing': {"source": "a"},
    '{"source":"a","title":null,"timestamp":"17","producer_timestamp":2}': {
        "source": "a",
        "producer_timestamp": 2.0,
    },
    '{"title":5,"content":true,"timestamp":1e3}': {
        "title": "5",
        "content": "true",
        "timestamp": 1e3,
    },
    '{"content":{"z": "\\u00e9\\n", "a": [1, null]}}': {
        "content": '{"z":"é\\n","a":[1,null]}'
    },
    '{"content":["\\ud83d\\ude42", "\\\\uD83D"]}': {"content": '["🙂","\\\\uD83D"]'},
    '{"content":"[\\"\\\\uD83D\\\\uDE42\\"]"}': {"content": '["\\uD83D\\uDE42"]'},
    '{"timestamp":NaN,"producer_timestamp":-Infinity}': {
        "timestamp": NAN,
        "producer_timestamp": -INF,
    },
    '{"source":"a","timestamp":"NaN","producer_timestamp":"Infinity"}': {"source": "a"},
}


@pytest.mark.parametrize("value_type", ["string", "binary"])
def test_decode_keeps_every_message(spark, value_type):
    raw_df = messages(spark, DECODE_CASES).withColumn(
        "value", col("value").cast(value_type)
    )
    expected = [
        (n, *map(fields.get, WIRE_FIELDS))
        for n, fields in enumerate(DECODE_CASES.values())
    ]
    assert_rows(wire.decode(raw_df).select("message_id", *WIRE_FIELDS), expected)


def test_decode_tolerates_invalid_utf8(spark):
    raw_df = frame(
        spark, "value BINARY", [(b'{"source":"a\xff","timestamp":1}',), (b"\xfe\x00",)]
    )
    assert_rows(
        wire.decode(raw_df).select("source", "timestamp"), [("a�", 1.0), (None, None)]
    )


def test_payload_timestamp_replaces_broker_timestamp(spark):
    raw_df = frame(spark, "value STRING, timestamp BIGINT", [('{"timestamp":1}', 2)])
    assert_rows(wire.enrich(wire.decode(raw_df)).select("timestamp"), [(1.0,)])


def test_truncated_message_decodes_to_nulls(spark):
    payload = '{"source":"a","timestamp":12,"content":{"k":["v"]},"title":"t"}'
    decoded_df = wire.decode(
        messages(spark, [payload[:end] for end in range(len(payload))])
    )
    assert_rows(decoded_df.select(*WIRE_FIELDS).distinct(), [(None,) * 6])


def test_nested_values_decode_to_compact_json(spark):
    rng = random.Random(0)

    def make_text() -> str:
        parts = ("a", "é", "🙂", '"', "\\", "\\uD83D", "/", "\n", "\r", "\t", " ", " ")
        return "".join(rng.choices(parts, k=rng.randrange(5)))

    def make_value(depth: int):
        scalars = (make_text(), make_text(), rng.randrange(-9, 10**20), True, None)
        if depth == 0:
            return rng.choice(scalars)
        return rng.choice(
            (
                [make_value(depth - 1), *scalars],
                {make_text(): make_value(depth - 1), "k": make_text()},
            )
        )

    def serialize_content(content):
        compact_json = json.dumps(content, ensure_ascii=False, separators=(",", ":"))
        return content if content is None or isinstance(content, str) else compact_json

    contents = [make_value(depth) for depth in range(4) for _ in range(100)]
    decoded_df = wire.decode(
        messages(spark, [{"content": content} for content in contents])
    )
    assert_rows(
        decoded_df.select("message_id", "content"),
        enumerate(map(serialize_content, contents)),
    )


def test_event_time_is_null_outside_years_1_to_9999(spark):
    expected_times = {
        1.2345678: datetime(1970, 1, 1, 0, 0, 1, 234567),
        -1.5: datetime(1969, 12, 31, 23, 59, 58, 500000),
        -62135596800.0: datetime(1, 1, 1),
        253402300799.0: datetime(9999, 12, 31, 23, 59, 59),
        **dict.fromkeys(
            [-62135596801.0, 253402300800.0, START * 1000.0, 1e300, NAN, INF, None]
        ),
    }
    decoded_df = wire.decode(
        messages(spark, [{"timestamp": seconds} for seconds in expected_times])
    )
    assert_rows(
        decoded_df.select("message_id", "event_time"),
        enumerate(expected_times.values()),
    )


def test_decode_source_matches_unicode_escaped_names(spark):
    matching = [
        '{"source":"news_api"}',
        '{"source":"news\\u005Fapi"}',
        '{"source":"\\u006eews_api"}',
    ]
    non_matching = [
        '{"source":"reddit","title":"news_api"}',
        '{"source":"news_api "}',
        None,
    ]
    decoded_df = wire.decode_source(
        messages(spark, matching + non_matching), "news_api"
    )
    assert_rows(decoded_df.select("message_id"), [(0,), (1,), (2,)])


def test_latency_can_be_negative_or_null(spark):
    records = [{"producer_timestamp": seconds} for seconds in (90.5, 100.25, None)]
    enriched_df = wire.enrich(frame(spark, WIRE_SCHEMA, records), lit(100))
    assert_rows(enriched_df.select("latency_seconds"), [(9.5,), (-0.25,), (None,)])


def test_processing_and_producer_timestamps_default_to_current_time(spark):
    start_time = int(time.time())
    row = wire.enrich(wire.encode(frame(spark, WIRE_SCHEMA, [record()]))).first()
    assert start_time <= row.processing_timestamp <= time.time()
    assert start_time <= row.producer_timestamp <= time.time()


def test_encode_decode_round_trip(spark):
    records = awkward.make_wire_records(seed=5)
    encoded_df = wire.encode(frame(spark, WIRE_SCHEMA, records), lit(7))
    for row in encoded_df.collect():
        assert set(json.loads(row.value)) <= set(WIRE_FIELDS)
    for row in records:
        row["producer_timestamp"] = 7.0
    decoded_df = wire.decode(encoded_df.select("value")).select(*WIRE_FIELDS)
    assert_rows(decoded_df, frame(spark, WIRE_SCHEMA, records))


def test_only_dataset_content_is_encoded_as_json_object(spark):
    content = '{"b":"1","a":"\\"🙂\\r"}'
    records = [
        record(source=source, content=content)
        for source in ("public_dataset", "reddit")
    ]
    encoded_df = wire.encode(frame(spark, WIRE_SCHEMA, records), nest_datasets=True)
    assert [json.loads(row.value)["content"] for row in encoded_df.collect()] == [
        {"b": "1", "a": '"🙂\r'},
        content,
    ]
    assert_rows(
        wire.decode(encoded_df.select("value")).select("content"), [(content,)] * 2
    )


def test_nested_dataset_fields_are_not_treated_as_timestamps(spark):
    dataset_fields = {"timestamp": "NaN", "producer_timestamp": "Infinity"}
    row = record(
        None,
        source="public_dataset",
        content=json.dumps(dataset_fields),
        timestamp=-INF,
    )
    encoded_df = wire.encode(
        frame(spark, WIRE_SCHEMA, [row]), lit(None), nest_datasets=True
    )
    assert json.loads(encoded_df.first().value) == row | {"content": dataset_fields}
