"""Converts legacy ARC archives to deduplicated WARC 1.1 files, and reads WARC files."""

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    lit,
    md5,
    nullif,
    octet_length,
    regexp_replace,
    rpad,
    sha2,
    struct,
    when,
)

from feedlens.llm.arc import read_arc
from feedlens.llm.archive_files import (
    DEFAULT_FILE_BYTES,
    parse_files,
    read_block,
    split_http_response,
    write_files,
)
from feedlens.llm.frames import broadcast_if_small, materialize
from feedlens.operators.rows import join_lookup

# The WARC standard's profile for revisit records with an identical payload.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_UNKNOWN_DATE = "1970-01-01T00:00:00Z"

# Maps record columns to WARC header fields.
_HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "ip": "WARC-IP-Address",
    "block_digest": "WARC-Block-Digest",
    "payload_digest": "WARC-Payload-Digest",
    "truncated": "WARC-Truncated",
    "profile": "WARC-Profile",
    "refers_to": "WARC-Refers-To",
    "refers_to_url": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
    "content_type": "Content-Type",
    "arc_source": "ARC-Source",
    "arc_problem": "ARC-Problem",
}


def convert_arc(
    spark: SparkSession,
    arc_path: str,
    warc_path: str,
    min_revisit_bytes: int = 100,
    precedence: Column | None = None,
    gzip_level: int = 1,
    file_bytes: int = DEFAULT_FILE_BYTES,
) -> None:
    """Write one WARC record per ``read_arc`` row to the new directory ``warc_path``.

    HTTP responses become ``response`` records and other captures ``resource`` records. The ARC file
    header and corrupt byte ranges are kept as ``metadata``. Record ids are derived from file and
    offset, so they are stable across runs. Invalid dates fall back to the Unix epoch.

    Complete responses with payloads of at least ``min_revisit_bytes`` are deduplicated by payload:
    the first keeps it, and the rest become ``revisit`` records with only their HTTP headers.
    Duplicates are ordered by ``precedence`` (ascending, nulls last), then by file and offset.
    ``precedence`` is an expression over the ``read_warc`` columns and defaults to the date.
    Repeated captures thus become revisits, but empty payloads never do. An empty archive produces
    a directory with no records.

    The ARC files are read twice, the first time only for digests. Payloads are shuffled only if
    there are too many revisit ids to broadcast. Each task rolls over to a new file, with its own
    ``warcinfo`` record, after writing between one and two times ``file_bytes``.
    """
    records = _as_warc_columns(read_arc(spark, arc_path))
    sort_key = col("date") if precedence is None else precedence
    revisits = materialize(
        _build_revisits(records, min_revisit_bytes, sort_key), "revisits"
    )
    originals = records.join(
        broadcast_if_small(revisits.select("record_id")), "record_id", "left_anti"
    )
    converted = originals.unionByName(revisits, allowMissingColumns=True)
    now = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def build_warcinfo(task_id: int, file_index: int) -> bytes:
        block = "software: feedlens\r\nformat: WARC File Format 1.1\r\n"
        record_id = uuid.uuid5(
            uuid.NAMESPACE_URL, f"{warc_path}#{task_id}-{file_index}"
        )
        return (
            f"WARC/1.1\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <{record_id.urn}>\r\n"
            f"WARC-Date: {now}\r\nContent-Type: application/warc-fields\r\n"
            f"Content-Length: {len(block)}\r\n\r\n{block}\r\n\r\n"
        ).encode()

    write_files(
        _serialize_records(converted),
        warc_path,
        ".warc.gz",
        build_warcinfo,
        gzip_level,
        file_bytes,
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped WARC files under ``path``, one row per record.

    Each row has ``file``, header fields such as ``record_type``, ``record_id``, ``date``, ``url``,
    ``payload_digest`` and ``refers_to`` (null if absent), and the content block as ``http_head``
    and ``payload``. A truncated or malformed file fails the job.
    """
    schema = ", ".join(f"{name} STRING" for name in _HEADER_FIELDS)
    return parse_files(
        spark, path, _parse_records, f"{schema}, http_head BINARY, payload BINARY"
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return ``read_warc`` responses and revisits, replacing each payload with its size and hash.

    ``payload_bytes`` and ``payload_sha256`` are computed from the response that stores the payload,
    and revisits get that response's HTTP headers in ``original_http_head``. All three are null for
    a revisit whose response is missing.
    """
    captures = records.filter(
        col("record_type").isin("response", "revisit")
    ).withColumns(
        {
            "payload_bytes": octet_length("payload").cast("long"),
            "payload_sha256": sha2("payload", 256),
        }
    )
    index = materialize(captures.drop("payload"), "warc-index")
    responses = index.filter(col("record_type") == "response")
    payload_cols = ("payload_bytes", "payload_sha256")
    originals = responses.select(
        col("record_id").alias("refers_to"),
        col("http_head").alias("original_http_head"),
        *payload_cols,
    )
    revisits = index.filter(col("record_type") == "revisit").drop(*payload_cols)
    resolved = revisits.join(originals, "refers_to", "left")
    return responses.unionByName(resolved, allowMissingColumns=True)


def _compute_digest(content: Column) -> Column:
    return concat(lit("sha256:"), sha2(content, 256))


def _as_warc_columns(arc_records: DataFrame) -> DataFrame:
    source = concat_ws("#", "file", "offset")
    # Build a name-based UUID: an MD5 hash with the version (3) and variant digits set.
    record_id = regexp_replace(
        md5(source), "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    is_capture = col("url").isNotNull() & ~col("url").startswith("filedesc:")
    is_http = is_capture & (octet_length("http_head") > 0)
    record_type = (
        when(is_http, "response").when(is_capture, "resource").otherwise("metadata")
    )
    date = regexp_replace(
        rpad("date", 14, "0"), "(....)(..)(..)(..)(..)(..)", "$1-$2-$3T$4:$5:$6Z"
    )
    declared_type = coalesce("content_type", lit("application/octet-stream"))
    content_type = when(is_http, "application/http; msgtype=response").otherwise(
        declared_type
    )
    return arc_records.select(
        "file",
        "offset",
        record_type.alias("record_type"),
        record_id.alias("record_id"),
        when(date.try_cast("timestamp").isNull(), _UNKNOWN_DATE)
        .otherwise(date)
        .alias("date"),
        regexp_replace("url", " ", "%20").alias("url"),
        nullif("ip", lit("0.0.0.0")).alias("ip"),
        when(is_capture, _compute_digest(col("payload"))).alias("payload_digest"),
        when(col("problem") == "truncated", "unspecified").alias("truncated"),
        content_type.alias("content_type"),
        source.alias("arc_source"),
        col("problem").alias("arc_problem"),
        "http_head",
        "payload",
    )


def _build_revisits(records: DataFrame, min_bytes: int, sort_key: Column) -> DataFrame:
    """Build revisit records for all but the first response with each payload digest."""
    is_eligible = (
        (col("record_type") == "response")
        & col("truncated").isNull()
        & (octet_length("payload") >= max(min_bytes, 1))
    )
    rank = struct(
        sort_key.isNull().alias("unranked"), sort_key.alias("order"), "file", "offset"
    )
    index = materialize(
        records.filter(is_eligible).withColumn("rank", rank).drop("payload"),
        "arc-index",
    )
    first_response = F.min(struct("rank", "record_id", "url", "date")).alias("first")
    digest_stats = index.groupBy("payload_digest").agg(
        first_response, count("*").alias("copies")
    )
    return (
        join_lookup(index, digest_stats.filter(col("copies") > 1), ["payload_digest"])
        .filter(col("record_id") != col("first.record_id"))
        .withColumns(
            {
                "record_type": lit("revisit"),
                "profile": lit(_IDENTICAL_PAYLOAD_PROFILE),
                "refers_to": col("first.record_id"),
                "refers_to_url": col("first.url"),
                "refers_to_date": col("first.date"),
                "payload": lit(b""),
            }
        )
        .drop("rank", "first", "copies")
    )


def _serialize_records(records: DataFrame) -> DataFrame:
    blocks = records.withColumn("block", concat("http_head", "payload"))
    header_lines = (
        concat(lit(f"{field}: "), regexp_replace(column, r"[\r\n]", " "))
        for column, field in _HEADER_FIELDS.items()
    )
    length_line = concat(
        lit("Content-Length: "), octet_length("block"), lit("\r\n\r\n")
    )
    header = concat_ws("\r\n", lit("WARC/1.1"), *header_lines, length_line).cast(
        "binary"
    )
    record = concat(header, "block", lit(b"\r\n\r\n")).alias("record")
    return blocks.withColumn("block_digest", _compute_digest(col("block"))).select(
        record
    )


def _parse_records(stream: BinaryIO) -> Iterator[tuple]:
    names = [field.lower() for field in _HEADER_FIELDS.values()]
    for first_line in stream:
        if not first_line.startswith(b"WARC/"):
            raise ValueError(f"a WARC record cannot start with {first_line[:40]!r}")
        header = _parse_header(stream)
        length = int(header["content-length"])
        block = read_block(stream, length)
        if len(block) < length or stream.read(4) != b"\r\n\r\n":
            raise ValueError(
                f"record {header.get('warc-record-id')} lacks its declared length"
            )
        is_http = header.get("content-type", "").startswith("application/http")
        yield *map(header.get, names), *(
            split_http_response(block) if is_http else (b"", block)
        )


def _parse_header(stream: BinaryIO) -> dict[str, str]:
    """Parse fields up to the next blank line, lowercasing names and joining continuation lines."""
    fields, name = {}, None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if name and line[0] in " \t":
            fields[name.lower()] += f" {line.strip()}"
        else:
            name, _, value = line.partition(":")
            fields[name.lower()] = value.strip()
    return fields
