"""Test lossless ARC-to-WARC conversion on synthetic archives, some deliberately corrupted."""

import gzip
import hashlib
import random
import uuid
import zlib
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from feedlens.llm import frames
from feedlens.llm.arc import read_arc
from feedlens.llm.warc import convert_arc, read_warc, resolve_revisits
from tests.support import assert_rows

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"


def arc_record(
    url: str, block: bytes, date: str = "19990102030405", version: int = 1
) -> bytes:
    v2_fields = "200 abc123 - 0 test.arc " if version == 2 else ""
    return (
        f"{url} 192.0.2.1 {date} text/html {v2_fields}{len(block)}\n".encode()
        + block
        + b"\n"
    )


def arc_file(*records: bytes, version: int = 1) -> list[bytes]:
    description = f"{version} 0 test\nURL IP-address Archive-date\n".encode()
    return [arc_record("filedesc://test.arc", description, version=version), *records]


def convert_and_read(spark, folder: Path, files: dict[str, bytes], **options):
    (folder / "arc").mkdir()
    for name, content in files.items():
        (folder / "arc" / name).write_bytes(content)
    convert_arc(spark, f"{folder}/arc", f"{folder}/warc", **options)
    return read_warc(spark, f"{folder}/warc").filter("record_type != 'warcinfo'")


def sha256(content: bytes) -> str:
    return f"sha256:{hashlib.sha256(content).hexdigest()}"


def test_converts_arc_v1_and_v2_losslessly_and_populates_warc_fields(spark, tmp_path):
    payloads = [
        b"",
        bytes(range(256)),
        "é🙂".encode(),
        b"\r\n\r\nWARC/1.1\r\n",
        b"\0" * 17_000_000,
    ]
    payloads.append(b"\n" + arc_record("http://inner.example/", b"no record"))
    v1_records = (
        arc_record(f"http://a.example/{n}", HTTP_HEADER + payload)
        for n, payload in enumerate(payloads)
    )
    v2_records = (
        arc_record(
            "http://b.example/two words", b"HTTP/1.0 200 OK\n\nold", "199912312359", 2
        ),
        arc_record("dns:b.example", b"192.0.2.1", "19991399000000", 2),
    )
    files = {
        "1.arc": b"".join(arc_file(*v1_records)),
        "2.arc.gz": b"".join(map(gzip.compress, arc_file(*v2_records, version=2))),
        "empty.arc": b"",
    }
    rows = convert_and_read(spark, tmp_path, files).collect()
    captures = {row.url: (row.record_type, row.date, row.payload) for row in rows}
    assert captures.pop("filedesc://test.arc")[0] == "metadata"
    assert captures == {
        "http://b.example/two%20words": ("response", "1999-12-31T23:59:00Z", b"old"),
        "dns:b.example": ("resource", "1970-01-01T00:00:00Z", b"192.0.2.1"),
    } | {
        f"http://a.example/{n}": ("response", "1999-01-02T03:04:05Z", payload)
        for n, payload in enumerate(payloads)
    }
    for row in rows:
        assert (
            row.block_digest == sha256(row.http_head + row.payload)
            and row.ip == "192.0.2.1"
        )
        assert row.record_type == "metadata" or row.payload_digest == sha256(
            row.payload
        )
        assert (
            uuid.UUID(row.record_id.strip("<>")).version == 3
            and row.arc_problem is None
        )
    assert len({row.record_id for row in rows}) == len(rows) == 10

    v2_df = read_arc(spark, f"{tmp_path}/arc/2.arc.gz").select(
        "version", "checksum", "location"
    )
    assert_rows(v2_df, [(2, "abc123", None)] * 3)


def test_each_record_is_a_gzip_member_with_deterministic_id(spark, tmp_path):
    content = b"".join(
        arc_file(arc_record("http://a.example/", HTTP_HEADER + b"hello"))
    )
    records_df = convert_and_read(spark, tmp_path, {"1.arc": content})
    (file,) = (tmp_path / "warc").glob("*.warc.gz")
    remaining, members = file.read_bytes(), []
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        members.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    record_types = ("warcinfo", "metadata", "response")
    assert [member.split(b"\r\n")[:2] for member in members] == [
        [b"WARC/1.1", f"WARC-Type: {name}".encode()] for name in record_types
    ]
    assert members[-1].endswith(
        b"Length: %d\r\n\r\n%bhello\r\n\r\n" % (len(HTTP_HEADER) + 5, HTTP_HEADER)
    )

    convert_arc(spark, f"{tmp_path}/arc", f"{tmp_path}/again")
    rerun_df = read_warc(spark, f"{tmp_path}/again").filter("record_type != 'warcinfo'")
    assert_rows(rerun_df.drop("file"), records_df.drop("file"))
    with pytest.raises(FileExistsError):
        convert_arc(spark, f"{tmp_path}/arc", f"{tmp_path}/warc")


@pytest.mark.parametrize(("count", "size"), [(1000, 100), (40, 20_000), (4, 300_000)])
def test_task_rolls_over_output_files_at_size_limit(spark, tmp_path, count, size):
    payloads = {f"urn:{n}": random.Random(n).randbytes(size) for n in range(count)}
    content = b"".join(
        arc_record(url, HTTP_HEADER + payload) for url, payload in payloads.items()
    )
    records_df = convert_and_read(
        spark, tmp_path, {"1.arc": content}, file_bytes=100_000
    )
    assert_rows(records_df.select("url", "payload"), payloads.items())

    files = [file.read_bytes() for file in (tmp_path / "warc").glob("*.warc.gz")]
    assert len(files) >= 3 and max(map(len, files)) < 200_000 + size
    first_headers = [gzip.decompress(file).split(b"\r\n", 3)[1:3] for file in files]
    assert {record_type for record_type, _ in first_headers} == {b"WARC-Type: warcinfo"}
    assert len({record_id for _, record_id in first_headers}) == len(files)


@pytest.mark.usefixtures("as_on_large_input")
@pytest.mark.parametrize(("by_url", "broadcast_rows"), [(False, 1000), (True, 0)])
def test_duplicate_payloads_become_revisits_of_first_record(
    spark, tmp_path, monkeypatch, by_url, broadcast_rows
):
    monkeypatch.setattr(frames, "_BROADCAST_ROWS", broadcast_rows)
    large, small = b"x" * 100, b"y" * 99
    dates = {
        "urn:a": "20010101000000",
        "urn:b": "20000101000000",
        "urn:c": "20000101000000",
    }
    files = {
        url[-1]: b"".join(
            arc_record(url, HTTP_HEADER + payload, date)
            for payload in (large, large, small)
        )
        for url, date in dates.items()
    }
    records_df = convert_and_read(
        spark, tmp_path, files, precedence=col("url") if by_url else None
    )
    (original,) = records_df.filter(col("payload") == large).collect()
    assert (original.url, original.arc_source[-2:]) == (
        "urn:a" if by_url else "urn:b",
        "#0",
    )
    revisits_df = records_df.filter("record_type = 'revisit'")
    expected = [(original.record_id, original.url, sha256(large), HTTP_HEADER, b"")] * 5
    columns = ("refers_to", "refers_to_url", "payload_digest", "http_head", "payload")
    assert_rows(revisits_df.select(*columns), expected)
    assert_rows(
        resolve_revisits(records_df).select("record_type", "payload_bytes"),
        [("response", 100)] + [("revisit", 100)] * 5 + [("response", 99)] * 3,
    )


def test_preserves_and_flags_corrupt_records_and_continues_reading(spark, tmp_path):
    valid_record = arc_record("http://a.example/", HTTP_HEADER + b"whole")
    files = {
        "1.arc": b"".join(
            arc_file(b"not a header\n\xff\n", valid_record, valid_record[:-3])
        ),
        "2.arc.gz": gzip.compress(valid_record) + gzip.compress(valid_record)[:20],
    }
    records_df = convert_and_read(spark, tmp_path, files).filter(
        "url IS NULL OR url LIKE 'http%'"
    )
    assert_rows(
        records_df.select("record_type", "arc_problem", "truncated", "payload"),
        [
            ("metadata", "bad_header", None, b"\nnot a header\n\xff\n"),
            ("response", None, None, b"whole"),
            ("response", "truncated", "unspecified", b"who"),
            ("response", None, None, b"whole"),
            ("metadata", "bad_gzip", None, b""),
        ],
    )


def test_empty_archive_returns_no_records(spark, tmp_path):
    assert resolve_revisits(convert_and_read(spark, tmp_path, {})).collect() == []


def test_reads_external_warc_files_and_rejects_truncated_files(spark, tmp_path):
    content = b"WARC/1.0\r\nwarc-type: resource\r\nContent-Type: a;\r\n b\r\nContent-Length: 2\r\n"
    (tmp_path / "whole.warc").write_bytes(content + b"\r\nok\r\n\r\n")
    (tmp_path / "cut.warc").write_bytes(content + b"\r\no")
    row = read_warc(spark, f"{tmp_path}/whole.warc").first()
    assert (row.record_type, row.content_type, row.payload) == (
        "resource",
        "a; b",
        b"ok",
    )
    with pytest.raises(Exception, match="lacks its declared length"):
        read_warc(spark, f"{tmp_path}/cut.warc").collect()
