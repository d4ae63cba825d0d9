"""Parquet record archive, partitioned by source within each batch or compacted period.

Any Parquet reader can read the archive folder, both before and after compaction.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif, octet_length, sha2, when

from feedlens.schemas import ENRICHED_SCHEMA
from feedlens.sources import folders
from feedlens.sources.results import BatchTable

MESSAGE_ARCHIVE_SCHEMA = (
    f"message_id BIGINT, {ENRICHED_SCHEMA}, headers MAP<STRING, STRING>"
)

# Escaping can triple a name's length, and file systems limit names to 255 bytes.
_MAX_FOLDER_NAME_BYTES = 80
_NULL_FOLDER_NAME = "__HIVE_DEFAULT_PARTITION__"
_UNESCAPED_NAME = re.compile(f"[a-z][a-z_]{{0,{_MAX_FOLDER_NAME_BYTES - 1}}}")


def _source_partition_value(source: Column) -> Column:
    """Return the source as a partition value: hashed if unsafe as a folder name, null if empty."""
    is_invalid = (octet_length(source) > _MAX_FOLDER_NAME_BYTES) | (
        source == _NULL_FOLDER_NAME
    )
    return when(is_invalid | source.contains("\0"), sha2(source, 256)).when(
        source != "", source
    )


class Archive(BatchTable):
    """Record table with a fixed schema, partitioned by ``source``.

    It is written either by a single stream or by batch appends. An empty source is read back as
    null; all other source values round-trip unchanged.
    """

    _partition_by = ("source",)

    def append(self, records: DataFrame) -> None:
        """Append records without a shuffle, so writes for a skewed source span all tasks."""
        if has_stream_checkpoint(self.spark, self.path):
            raise ValueError(
                f"{self.path} is filled by a stream, which numbers its batches itself"
            )
        self.commit(self.next_batch(), records)

    def read(self, source: str | None = None) -> DataFrame:
        """Read all records, or only those of ``source`` using partition pruning."""
        stored_rows = self._scan(*(part.name for part in self._live_parts()))
        if source is not None:
            partition_filter = col("source") == _source_partition_value(lit(source))
            stored_rows = stored_rows.filter(
                partition_filter & (col("full_source") == source)
            )
        return self._unfiled(stored_rows).withColumn(
            "source", nullif("source", lit(""))
        )

    def stream(self, output_folder: str, source: str | None = None) -> DataFrame:
        """Stream each record exactly once across compactions, optionally filtered by source.

        A marker in the stream's ``output_folder`` records the latest compaction at its first start.
        The stream reads the files as of that compaction, then only the originally appended batches,
        from ``_superseded`` if necessary. Empty sources are not converted to null.
        """
        latest_compaction = max((part.compaction for part in self._parts()), default=0)
        start_compaction = folders.read_or_init_marker(
            self.spark,
            f"{output_folder}/_follows_compaction",
            f"{latest_compaction:06d}",
        )
        source_glob = source if source and _UNESCAPED_NAME.fullmatch(source) else "*"
        batch_glob = f"batches=*_{folders.glob_union([start_compaction, *_numeric_range_globs(start_compaction, -1)])}/source={source_glob}"
        superseded_glob = f"{folders.SUPERSEDED}/{folders.glob_union(_numeric_range_globs(start_compaction, 1))}/{batch_glob}"
        reader = self.spark.readStream.schema(self._file_schema()).options(
            recursiveFileLookup=True,
            fileNameOnly=True,
            maxFileAge=folders.UNLIMITED_FILE_AGE,
        )
        pattern = f"{folders.escape_glob(self.path)}/{folders.glob_union([batch_glob, superseded_glob])}"
        records = self._unfiled(reader.parquet(pattern))
        return records if source is None else records.filter(col("source") == source)

    def _filing_columns(self) -> dict[str, tuple[str, Column]]:
        source = col("source")
        return {
            "full_source": ("STRING", source),
            "source": ("STRING", _source_partition_value(source)),
        }

    def _unfiled(self, stored_rows: DataFrame) -> DataFrame:
        return super()._unfiled(stored_rows.withColumn("source", col("full_source")))


def _numeric_range_globs(bound: str, direction: int) -> list[str]:
    """Return glob patterns for all same-width numbers below (-1) or above (1) ``bound``."""
    patterns = []
    for index, digit in enumerate(map(int, bound)):
        if matching_digits := "".join(
            str(d) for d in range(10) if (d - digit) * direction > 0
        ):
            patterns.append(
                f"{bound[:index]}[{matching_digits}]{'?' * len(bound[index + 1 :])}"
            )
    return patterns


def message_archive(spark: SparkSession, folder: str) -> Archive:
    """Return the archive that the streaming job writes every message to."""
    return Archive(spark, folder, MESSAGE_ARCHIVE_SCHEMA)


def has_stream_checkpoint(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains a streaming checkpoint."""
    return folders.exists(spark, f"{folder}/{folders.CHECKPOINT}")
