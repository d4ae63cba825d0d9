"""Parses downloaded CSV files into feed records.

Files are split naively on every line feed and comma. Quotes have no special meaning, which is why
Spark's CSV reader is not used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_position,
    btrim,
    coalesce,
    col,
    element_at,
    lit,
    map_from_arrays,
    octet_length,
    posexplode,
    replace,
    reverse,
    sequence,
    size,
    split,
    struct,
    substring_index,
    to_json,
    transform,
    when,
)

from feedlens.functions.json_text import bind
from feedlens.functions.text import UNICODE_WHITE_SPACE
from feedlens.operators.replies import request_failed
from feedlens.operators.rows import deduplicate_by
from feedlens.schemas import DATASET

_LINES_PER_BLOCK = 5000


def successful_downloads(files: DataFrame) -> DataFrame:
    """Return successful downloads with the trimmed body as ``text``. Does not deduplicate."""
    successful = files.filter(~request_failed() & col("body").isNotNull())
    text = btrim("body", lit(UNICODE_WHITE_SPACE)).alias("text")
    return successful.select("download_id", "cycle_id", "url", "fetch_time", text)


def header_line(text: Column | str) -> Column:
    """Return the first line of a file."""
    return substring_index(text, "\n", 1)


def explode_lines(files: DataFrame, *keep_cols: Column | str) -> DataFrame:
    """Explode each file's ``text`` into one row per ``line``. The header has ``position`` 0."""
    return files.select(
        *keep_cols, posexplode(split("text", "\n")).alias("position", "line")
    )


def count_separators(text: Column | str, separator: str) -> Column:
    """Count occurrences of a single-byte separator without splitting the text."""
    return octet_length(text) - octet_length(replace(text, lit(separator)))


def field_count(line: Column | str) -> Column:
    """Count the fields in a line. An empty line has one field."""
    return count_separators(line, ",") + 1


def count_records(files: DataFrame) -> DataFrame:
    """Count the ``records`` in each download without building them or shuffling any text."""

    def count_valid_lines(field_counts: Column) -> Column:
        return size(F.filter(field_counts, lambda n: n == field_counts[0])) - 1

    count = bind(transform(split("text", "\n"), field_count), count_valid_lines).alias(
        "records"
    )
    return (
        successful_downloads(files).select("download_id", "cycle_id", count).distinct()
    )


def parse_dataset_records(files: DataFrame) -> DataFrame:
    """Parse downloads into one record per line whose field count matches the header.

    The content is a JSON object mapping header names to cell values. A duplicate name keeps its
    first position and its last value.
    """
    layout = col("layout")
    blocks = _split_into_line_blocks(files).withColumn(
        "layout", bind(split("header", ","), _header_layout)
    )

    def line_to_json(line: Column) -> Column:
        cells = bind(split(line, ","), lambda row: _select_cells(row, layout["places"]))
        matches_header = field_count(line) == layout["fields"]
        return when(matches_header, to_json(map_from_arrays(layout["names"], cells)))

    json_lines = posexplode(transform(split("lines", "\n"), line_to_json))
    records = blocks.select("*", json_lines.alias("index", "content")).select(
        "cycle_id",
        "download_id",
        (col("first_line") + col("index")).alias("position"),
        lit(DATASET).alias("source"),
        col("url").alias("dataset_url"),
        "content",
        col("fetch_time").alias("timestamp"),
    )
    return records.filter((col("position") > 0) & col("content").isNotNull())


def _split_into_line_blocks(files: DataFrame) -> DataFrame:
    """Split downloads into deduplicated blocks of ``lines`` with ``first_line`` and ``header``.

    The deduplication shuffle also distributes the blocks of a large file across tasks.
    """

    def chunk_lines(lines: Column) -> Column:
        starts = sequence(lit(1), size(lines), lit(_LINES_PER_BLOCK))
        chunks = transform(
            starts, lambda start: F.slice(lines, start, _LINES_PER_BLOCK)
        )
        return transform(chunks, lambda chunk: array_join(chunk, "\n"))

    is_large = count_separators("text", "\n") >= _LINES_PER_BLOCK
    texts = when(is_large, bind(split("text", "\n"), chunk_lines)).otherwise(
        array("text")
    )
    with_header = successful_downloads(files).withColumn("header", header_line("text"))
    blocks = with_header.select("*", posexplode(texts).alias("block", "lines")).drop(
        "text"
    )
    deduplicated = deduplicate_by(blocks, "download_id", "block")
    return deduplicated.withColumn("first_line", col("block") * _LINES_PER_BLOCK)


def _header_layout(header: Column) -> Column:
    """Return a struct with the header's field count, distinct names and cell positions.

    ``places`` holds each name's last occurrence as a negative index, or null if no name repeats.
    """
    names = array_distinct(header)
    last_indices = bind(
        reverse(header),
        lambda reversed_header: transform(
            names, lambda name: -array_position(reversed_header, name).cast("int")
        ),
    )
    indices = when(size(names) < size(header), last_indices)
    return struct(
        size(header).alias("fields"), names.alias("names"), indices.alias("places")
    )


def _select_cells(row: Column, indices: Column) -> Column:
    """Select the cells at ``indices``, or all cells if ``indices`` is null."""
    return coalesce(transform(indices, lambda index: element_at(row, index)), row)
