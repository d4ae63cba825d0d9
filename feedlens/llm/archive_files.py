"""Read and write web archive files with Spark on any Hadoop file system."""

import gzip
import io
import zlib
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import BinaryIO

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedlens.llm.tasks import map_rows, chunk_by_size
from feedlens.sources import folders

# Exceptions raised when reading a truncated or corrupt gzip stream.
GZIP_ERRORS = (EOFError, gzip.BadGzipFile, zlib.error)

# Readers load each file fully into memory, so keep files within one Spark input split.
DEFAULT_FILE_BYTES = 64 << 20
_LINES_PER_FILE = 128

_GZIP_MAGIC = b"\x1f\x8b"
_READ_CHUNK_BYTES = 1 << 24

# Rename concurrently: a large crawl has a million files, and each rename blocks on I/O.
_MAX_CONCURRENT_RENAMES = 16


def parse_files(
    spark: SparkSession,
    path: str,
    parse: Callable[[BinaryIO], Iterator[tuple]],
    schema: str,
) -> DataFrame:
    """Apply ``parse`` to each plain or gzipped file under ``path``, adding a ``file`` column.

    A task loads the raw file into memory (Spark's limit is 2 GB) and decompresses it incrementally.
    """

    def parse_partition(files: Iterator[tuple]) -> Iterator[tuple]:
        for file_path, content in files:
            buffer = io.BytesIO(content)
            stream = (
                gzip.GzipFile(fileobj=buffer)
                if content.startswith(_GZIP_MAGIC)
                else buffer
            )
            yield from ((file_path, *record) for record in parse(stream))

    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return map_rows(
        files.select("path", "content"), parse_partition, f"file STRING, {schema}"
    )


def read_block(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes. Memory use depends on the actual size, not the declared one."""
    chunks = []
    while length > 0 and (chunk := stream.read(min(length, _READ_CHUNK_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def split_http_response(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into its head (including the blank line) and its payload.

    A non-HTTP block is returned entirely as payload.
    """
    if not block.startswith(b"HTTP/"):
        return b"", block
    stream = io.BytesIO(block)
    while stream.readline() not in (b"\r\n", b"\n", b""):
        pass
    return block[: stream.tell()], block[stream.tell() :]


def write_files(
    records: DataFrame,
    path: str,
    suffix: str,
    build_header: Callable[[int, int], bytes],
    compression_level: int,
    target_file_bytes: int = DEFAULT_FILE_BYTES,
) -> None:
    """Write one binary column to a new directory, one gzip member per record, without a shuffle.

    A task rolls over to a new file at one to two times ``target_file_bytes``, never mid-record.
    ``build_header`` returns a file's first record, given the partition ID and file index. Output
    goes through Spark's text writer, so failed and retried tasks leave no partial files. The writer
    appends a separator to every line, so the trailing NUL byte of a gzip member is used as that
    separator.
    """
    line_bytes = max(target_file_bytes // _LINES_PER_FILE, 1)

    def compress(record: bytes) -> bytes:
        member = gzip.compress(record, compression_level, mtime=0)
        # The last byte is the most significant byte of the uncompressed size. For records of 16 MB
        # or more it is nonzero, so append an empty member to end on a NUL byte.
        return member + gzip.compress(b"", mtime=0) if member[-1] else member

    def encode_lines(rows: Iterator[tuple]) -> Iterator[tuple]:
        partition_id = TaskContext.get().partitionId()
        lines_written = 0
        for members in chunk_by_size(
            (compress(record) for (record,) in rows), len, line_bytes
        ):
            file_idx, line_idx = divmod(lines_written, _LINES_PER_FILE)
            content = b"".join(
                members
                if line_idx
                else [compress(build_header(partition_id, file_idx)), *members]
            )
            # Spark limits files by line count, not size, so split long records at NUL bytes.
            max_splits = min(len(content) // line_bytes, _LINES_PER_FILE - line_idx) - 1
            lines = content[:-1].split(b"\0", max(max_splits, 0))
            lines_written += len(lines)
            yield from zip(lines)

    spark = records.sparkSession
    if folders.exists(spark, path):
        raise FileExistsError(path)
    staging = folders.staging_folder(f"{path}/..")
    writer = (
        map_rows(records, encode_lines, "line BINARY")
        .select(col("line").cast("string"))
        .write
    )
    writer.options(
        maxRecordsPerFile=_LINES_PER_FILE, compression="none", lineSep="\0"
    ).text(staging)

    def rename_part_file(name: str) -> None:
        _, part_id, *_, file_id = name.removesuffix(".txt").split("-")
        folders.publish(
            spark, f"{staging}/{name}", f"{staging}/part-{part_id}-{file_id}{suffix}"
        )

    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        list(pool.map(rename_part_file, folders.child_names(spark, staging)))
    folders.publish(spark, staging, path)
