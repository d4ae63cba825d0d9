"""Wire format: serialize records to JSON messages and back, in batch or streaming."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    current_timestamp,
    from_json,
    greatest,
    length,
    lit,
    ltrim,
    regexp_replace,
    rtrim,
    struct,
    substr,
    to_json,
    unix_timestamp,
    when,
)

from feedlens.functions import json_text
from feedlens.functions.reuse import built_once
from feedlens.functions.text import ASCII_WHITE_SPACE
from feedlens.functions.times import event_time, is_valid_event_time
from feedlens.operators.rows import with_columns_evaluated_once
from feedlens.schemas import (
    DATASET,
    KNOWN_SOURCES,
    WIRE_FIELDS,
    WIRE_SCHEMA,
    WIRE_TYPES,
)

_PARSED = "_parsed"


def message_text() -> Column:
    """Return a message's binary or string ``value`` as a string without leading whitespace."""
    return ltrim(col("value").cast("string"), lit(ASCII_WHITE_SPACE))


def decode(messages: DataFrame) -> DataFrame:
    """Add the six wire fields and ``event_time`` to messages, replacing columns of those names.

    No message is dropped and none fails the job. One that does not begin with a complete JSON
    object gets nulls in every field; a timestamp that is not a JSON number nulls only that field.
    """
    parsed = messages.withColumn(_PARSED, json_text.parse(message_text(), WIRE_SCHEMA))
    event_time_column = event_time(col("_record.timestamp")).alias("event_time")
    passthrough_columns = [
        name for name in messages.columns if name not in (*WIRE_FIELDS, "event_time")
    ]
    return with_columns_evaluated_once(parsed, _record=_record()).select(
        *passthrough_columns, "_record.*", event_time_column
    )


@built_once
def _record() -> Column:
    """Return the parsed fields, re-parsing a message only if ``from_json`` may have misread it."""
    parsed, text = col(_PARSED), message_text()
    fields = []
    for name, data_type in WIRE_TYPES.items():
        value = parsed[name]
        variant = json_text.parse(text, f"{name} VARIANT")[name]
        normalize = (
            json_text.compact_text
            if data_type == "STRING"
            else json_text.unquoted_number
        )
        fields.append(normalize(value, variant).alias(name))
    is_parseable = parsed[
        json_text.CORRUPT_RECORD_COLUMN
    ].isNull() | json_text.begins_with_object(text)
    return when(is_parseable, struct(*fields))


def decode_source(messages: DataFrame, source: str) -> DataFrame:
    """Decode the messages of one source, prefiltering to avoid parsing those that cannot match."""
    if source in KNOWN_SOURCES:
        # These source names consist of characters whose escapes begin with \u005, \u006 or \u007.
        substrings = (source, r"\u005", r"\u006", r"\u007")
        text = col("value").cast("string")
        messages = messages.filter(
            greatest(*(text.contains(substring) for substring in substrings))
        )
    return decode(messages).filter(col("source") == source)


def with_valid_event_time(records: DataFrame) -> DataFrame:
    """Keep the records with a valid event time, and add it as ``event_time``."""
    epoch_seconds = col("timestamp")
    return records.filter(is_valid_event_time(epoch_seconds)).withColumn(
        "event_time", epoch_seconds.try_cast("timestamp")
    )


def filter_story_records(records: DataFrame) -> DataFrame:
    """Keep the records with a valid event time and a story key: a non-empty source and title."""
    return with_valid_event_time(records).filter(
        (col("source") != "") & (col("title") != "")
    )


def latency(processing_time: Column) -> Column:
    """Return seconds from sending to processing. Negative if the producer's clock runs ahead."""
    return processing_time - col("producer_timestamp")


def enrich(records: DataFrame, processing_time: Column | None = None) -> DataFrame:
    """Add processing time, latency and event time.

    ``processing_time`` is in whole epoch seconds and defaults to the wall clock.
    """
    processing_time = unix_timestamp() if processing_time is None else processing_time
    return records.withColumns(
        {
            "processing_timestamp": processing_time,
            "latency_seconds": latency(processing_time),
            "event_time": event_time(col("timestamp")),
        }
    )


def encode(
    records: DataFrame, send_time: Column | None = None, nest_datasets: bool = False
) -> DataFrame:
    """Timestamp records with ``send_time`` (default: wall clock) and add their JSON ``value``.

    Null fields are omitted. A non-finite timestamp is written as an unquoted NaN or Infinity, which
    ``decode`` accepts although standard JSON does not. With ``nest_datasets``, the content of
    dataset records is written as a nested object rather than a string.
    """
    send_time = current_timestamp() if send_time is None else send_time
    timestamped = records.withColumn("producer_timestamp", send_time.cast("double"))
    time_fields = [name for name in WIRE_FIELDS if WIRE_TYPES[name] == "DOUBLE"]
    record = struct(
        *time_fields, *(name for name in WIRE_FIELDS if name not in time_fields)
    )
    value = to_json(record)
    if nest_datasets:
        nested = record.withField(
            "content", from_json("content", json_text.STRING_MAP_TYPE)
        )
        value = when(col("source") == DATASET, to_json(nested)).otherwise(value)

    # Spark quotes non-finite values. Timestamps come first, so no nested key is mistaken for one.
    prefix = rtrim(to_json(struct(*time_fields)), lit("}"))
    unquoted_prefix = regexp_replace(prefix, '"(NaN|-?Infinity)"', "$1")
    has_non_finite = greatest(*map(F.abs, time_fields)) >= float("inf")
    unquoted_value = concat(unquoted_prefix, substr(value, length(prefix) + 1))
    return timestamped.withColumn(
        "value", when(has_non_finite, unquoted_value).otherwise(value)
    )
