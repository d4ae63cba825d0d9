"""Reader for versions 1 and 2 of ARC, the web archive format that preceded WARC.

A record is a header line of space-separated fields followed by a body, whose length in bytes is
given by the last field. A file starts with a ``filedesc:`` record, whose body begins with the
format version of all subsequent records.
"""

import re
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from feedlens.llm.archive_files import (
    GZIP_ERRORS,
    parse_files,
    read_block,
    split_http_response,
)

_SCHEMA = (
    "offset BIGINT, version INT, url STRING, ip STRING, date STRING, content_type STRING, "
    "status STRING, checksum STRING, location STRING, http_head BINARY, payload BINARY, "
    "problem STRING"
)

# Old crawlers left spaces in URLs and content types, so anchor the match on the IP and date.
_COMMON_FIELDS = (
    r"(?P<url>[A-Za-z][A-Za-z0-9+.-]*+:.*?) (?P<ip>[0-9A-Fa-f.:-]++) (?P<date>[0-9]{12,17}) "
    r"(?P<content_type>.{0,255}?)"
)
_VERSION_2_FIELDS = (
    r"(?P<status>[0-9]++|-) (?P<checksum>\S++) (?P<location>\S++) [0-9]++ \S++"
)
_LENGTH = r"(?P<length>[0-9]{1,18})\r?\n"
_HEADER_PATTERNS = {
    2: re.compile(f"{_COMMON_FIELDS} {_VERSION_2_FIELDS} {_LENGTH}"),
    1: re.compile(f"{_COMMON_FIELDS} {_LENGTH}"),
}

_MAX_UNPARSED_BYTES_PER_RECORD = 1 << 20


class _Record(NamedTuple):
    offset: int
    version: int | None
    url: str | None = None
    ip: str | None = None
    date: str | None = None
    content_type: str | None = None
    status: str | None = None
    checksum: str | None = None
    location: str | None = None
    http_head: bytes = b""
    payload: bytes = b""
    problem: str | None = None


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped ARC files under ``path``, returning one row per record.

    Each row has ``file``, ``offset`` in the decompressed file, ``version``, the header fields (null
    if missing or ``-``), and the record body split into ``http_head`` and ``payload``.

    Corrupt input never fails the job and is reported in ``problem``: ``truncated`` marks an
    incomplete record, ``bad_header`` a row holding the unparsed lines before the next valid header,
    and ``bad_gzip`` a final row for a file that cannot be decompressed further. Empty files produce
    no rows.
    """
    return parse_files(spark, path, _parse_records, _SCHEMA)


def _parse_records(stream: BinaryIO) -> Iterator[_Record]:
    version, offset, unparsed = None, 0, bytearray()

    def flush_unparsed() -> Iterator[_Record]:
        if unparsed.strip():
            yield _Record(
                offset - len(unparsed),
                version,
                payload=bytes(unparsed),
                problem="bad_header",
            )
        unparsed.clear()

    try:
        for line in stream:
            header = _parse_header(line, version)
            if header is None:
                unparsed += line
                offset += len(line)
                if len(unparsed) >= _MAX_UNPARSED_BYTES_PER_RECORD:
                    yield from flush_unparsed()
                continue
            yield from flush_unparsed()
            version, fields = header
            length = int(fields.pop("length"))
            block = read_block(stream, length)
            if line.startswith(b"filedesc:") and block[:2] in (b"1 ", b"2 "):
                version = int(block[:1])
            http_head, payload = split_http_response(block)
            fields |= {"http_head": http_head, "payload": payload}
            problem = "truncated" if len(block) < length else None
            yield _Record(offset, version, **fields, problem=problem)
            offset += len(line) + len(block)
        yield from flush_unparsed()
    except GZIP_ERRORS:
        yield from flush_unparsed()
        yield _Record(offset, version, problem="bad_gzip")


def _parse_header(line: bytes, version: int | None) -> tuple[int, dict] | None:
    """Parse a header's version and fields. Only a file's first header may match any version."""
    text = line.decode(errors="replace")
    is_first_header = version is None or text.startswith("filedesc:")
    for candidate in _HEADER_PATTERNS if is_first_header else [version]:
        if match := _HEADER_PATTERNS[candidate].fullmatch(text):
            fields = match.groupdict().items()
            return candidate, {
                name: value for name, value in fields if value not in ("", "-")
            }
    return None
