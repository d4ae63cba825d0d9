"""Column expressions against plain Python, and the work that they must avoid."""

import random
import re

from pyspark.sql.functions import col, concat, desc, lit, parse_json, rand

from feedlens.functions import json_text, text, times
from tests.support import assert_rows, time_at, content_words, frame


def test_tokenisers_agree_with_python_on_random_texts(spark):
    draw = random.Random(0)
    parts = (
        *" \t\n\v\f\r\x1c\xa0\u3000",
        " ",
        " ",
        "a",
        "bC",
        "É",
        "İ",
        "🙂",
        ",",
        "This",
        "storm",
    )
    texts = [
        None,
        *("".join(draw.choices(parts, k=draw.randrange(14))) for _ in range(3000)),
    ]

    def slots(line: str) -> list[str | None]:
        found = re.findall(r"[^ \t-\r]+", line.lower())
        return [token if content_words(token) else None for token in found]

    expected = [(0, None, None, None, None)]
    for number, line in enumerate(texts[1:], 1):
        words = content_words(line)
        expected.append(
            (number, line.split(" "), words, list(dict.fromkeys(words)), slots(line))
        )
    splitters = (text.pieces, text.words, text.distinct_words, text.word_slots)
    lines = frame(spark, "id INT, line STRING", enumerate(texts))
    columns = (split("line").alias(split.__name__) for split in splitters)
    assert_rows(lines.select("id", *columns), expected)


def test_ordinary_and_null_values_need_no_second_parse(spark):
    rows = [("plain", 1.5), (None, None), ('{"a":"é"}', -0.5)]
    second_parse = parse_json(concat(lit("not JSON "), rand().cast("string")))
    checked = frame(spark, "text STRING, number DOUBLE", rows).select(
        json_text.compact_text(col("text"), second_parse).alias("text"),
        json_text.unquoted_number(col("number"), second_parse).alias("number"),
    )
    assert_rows(checked, rows)


def test_a_bound_value_is_evaluated_once(spark):
    difference = json_text.bind(rand(), lambda drawn: drawn - drawn)
    assert_rows(
        spark.range(100).select(difference.alias("difference")).distinct(), [(0.0,)]
    )


def test_arrival_order_is_time_and_then_id(spark):
    seconds = (-6e10, -1e-6, 0, 1e-6, 2.5e11)
    ids = (-(2**63), -1, 0, 2**63 - 1)
    rows = [(time_at(time), message_id) for time in seconds for message_id in ids]
    schema = "place INT, arrived_at TIMESTAMP, message_id BIGINT"
    messages = frame(spark, schema, [(place, *row) for place, row in enumerate(rows)])
    ordered = messages.orderBy(times.arrival_sort_key(), desc("place")).select("place")
    assert [row.place for row in ordered.collect()] == list(range(len(rows)))
