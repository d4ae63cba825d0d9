"""Strict JSON parsing on top of ``from_json``.

By default, ``from_json`` ignores text after the first value, returns partial results for some
malformed documents, and escapes emoji when it serialises a nested value to a string. These helpers
work around that behaviour. Any second parse is in a conditional branch that typical rows skip.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    btrim,
    coalesce,
    concat,
    create_map,
    exists,
    from_json,
    lit,
    map_keys,
    map_values,
    regexp_replace,
    replace,
    schema_of_variant,
    size,
    substring,
    transform_values,
    when,
)

# The field in which ``parse`` reports a syntax error or a type mismatch.
CORRUPT_RECORD_COLUMN = "_fault"

STRING_MAP_TYPE = "MAP<STRING, STRING>"
VARIANT_MAP_TYPE = "MAP<STRING, VARIANT>"

_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
}

# Sentinel keys for the envelope around a document. They are random so input cannot spoof them.
_OPENING_KEY = uuid.uuid4().hex
_CLOSING_KEY = uuid.uuid4().hex


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it.

    Aggregating an empty array passes the initial value to ``func`` without copying it.
    """
    return aggregate(array(), value, lambda acc, _: acc, func)


def parse(text: Column, *fields: str) -> Column:
    """Parse the leading object in ``text`` into ``fields`` plus ``CORRUPT_RECORD_COLUMN``."""
    return from_json(
        text, ", ".join([*fields, f"{CORRUPT_RECORD_COLUMN} STRING"]), _OPTIONS
    )


def begins_with_object(text: Column) -> Column:
    """Check whether ``text`` begins with a complete JSON object. Never null."""
    return bind(
        parse(text),
        lambda parsed: parsed.isNotNull() & parsed[CORRUPT_RECORD_COLUMN].isNull(),
    )


def parse_leading_object(text: Column, data_type: str) -> Column:
    """Parse the leading object in ``text`` as a ``data_type`` map; null if missing or malformed."""
    envelope = parse(concat(lit('{"value":'), text, lit("}")), f"value {data_type}")
    return bind(
        envelope,
        lambda parsed: when(
            parsed[CORRUPT_RECORD_COLUMN].isNull(), parsed["value"]
        ).when(begins_with_object(text), from_json(text, data_type, _OPTIONS)),
    )


def parse_document(text: Column, data_type: str) -> Column:
    """Parse ``text`` as ``data_type``; null unless it is exactly one JSON value of that type.

    The text is wrapped in an envelope to detect trailing text or a second value. Input that closes
    the envelope early is also rejected, since the parsed keys no longer match the two sentinels.
    """
    prefix = f'{{"frame":{{"{_OPENING_KEY}":['
    suffix = f'],"{_CLOSING_KEY}":[]}}}}'
    wrapped = concat(lit(prefix), text, lit(suffix))

    def unwrap_value(parsed: Column) -> Column:
        keys_match = map_keys(parsed["frame"]) == lit([_OPENING_KEY, _CLOSING_KEY])
        values = parsed["frame"][_OPENING_KEY]
        return when(
            parsed[CORRUPT_RECORD_COLUMN].isNull() & keys_match & (size(values) == 1),
            values[0],
        )

    return bind(parse(wrapped, f"frame MAP<STRING, ARRAY<{data_type}>>"), unwrap_value)


def is_valid_json(text: Column) -> Column:
    """Check whether ``text`` is exactly one JSON value of any type. Never null."""
    is_json_null = btrim(text, lit(" \t\n\r")).eqNullSafe("null")
    return parse_document(text, "STRING").isNotNull() | is_json_null


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: string, number, boolean, null, array or object."""
    type_by_prefix = {
        "STRI": "string",
        "BOOL": "boolean",
        "VOID": "null",
        "ARRA": "array",
        "OBJE": "object",
    }
    type_map = create_map(
        *(lit(item) for pair in type_by_prefix.items() for item in pair)
    )
    prefix = substring(coalesce(schema_of_variant(value), lit("VOID")), 1, 4)
    return coalesce(type_map[prefix], lit("number"))


def is_string(value: Column) -> Column:
    """Check whether a variant is a JSON string. Never null."""
    return schema_of_variant(value).eqNullSafe("STRING")


def unquoted_number(number: Column, typed: Column) -> Column:
    """Return ``number``, or null if the variant ``typed`` shows it was a string such as "NaN"."""
    is_non_finite = number.isNotNull() & (F.abs(number) >= float("inf"))
    return when(is_non_finite & is_string(typed), None).otherwise(number)


def has_escaped_emoji(text: Column) -> Column:
    """Check ``text`` for a surrogate escape, as found in nested values with emoji. Never null."""
    return text.isNotNull() & text.contains(r"\uD")


def compact_text(text: Column, typed: Column) -> Column:
    """Unescape emoji in ``text`` if the variant ``typed`` shows that it was a nested value.

    Every backslash outside a surrogate escape is escaped, and the result is parsed as a JSON
    string, so only the surrogates are decoded.
    """
    escaped = regexp_replace(text, r"\\\\|\\(?!uD[89A-F])", "$0$0")
    quoted = concat(lit('["'), replace(escaped, lit('"'), lit(r"\"")), lit('"]'))
    unescaped = from_json(quoted, "ARRAY<STRING>")[0]
    return when(has_escaped_emoji(text) & ~is_string(typed), unescaped).otherwise(text)


def any_escaped_emoji(fields: Column) -> Column:
    """Check whether any value in a ``STRING_MAP_TYPE`` map may need ``compact_text``."""
    return exists(map_values(fields), has_escaped_emoji)


def compact_fields(fields: Column, typed: Column) -> Column:
    """Apply ``compact_text`` to each value. ``typed`` is the same map as ``VARIANT_MAP_TYPE``."""
    return transform_values(fields, lambda key, text: compact_text(text, typed[key]))


def extract_value(text: Column, path: tuple[str, ...], data_type: str) -> Column:
    """Extract the value at a key path in a JSON document, or null on a schema mismatch."""
    for key in reversed(path):
        data_type = f"STRUCT<`{key}`: {data_type}>"
    value = parse_document(text, data_type)
    for key in path:
        value = value[key]
    return value


def extract_object_fields(text: Column, path: tuple[str, ...] = ()) -> Column:
    """Extract the object at ``path`` as a string map, distinguishing missing keys from nulls."""
    variant_map = extract_value(text, path, VARIANT_MAP_TYPE)

    def unescape_emoji(fields: Column) -> Column:
        return when(
            any_escaped_emoji(fields), compact_fields(fields, variant_map)
        ).otherwise(fields)

    return bind(extract_value(text, path, STRING_MAP_TYPE), unescape_emoji)
