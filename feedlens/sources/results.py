"""Mutable result tables stored as plain partitioned Parquet directories.

Each write is staged in a new directory and committed by rename, so an interrupted write leaves the
table unchanged. Replaced directories are moved to ``_superseded``, which readers ignore.
"""

from collections.abc import Callable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    rank,
    sequence,
    xxhash64,
)
from pyspark.sql.types import StructType

from feedlens.functions.times import DAY
from feedlens.operators.rows import broadcast_if_small, cached, join_lookup
from feedlens.session import text_codec
from feedlens.sources import folders

# Column holding each row's batch ID, for use by merge functions.
BATCH = "_batch"

DEFAULT_FILE_BYTES = 128 * 1024 * 1024

# Seed rows are ordered before a stream's batch 0.
_SEED_BATCH_ID = -1

Merge = Callable[[DataFrame], DataFrame]


def latest_by(*keys: str) -> Merge:
    """Return an upsert merge function that keeps the rows from the latest batch for each key."""

    def merge(df: DataFrame) -> DataFrame:
        batch_rank = rank().over(Window.partitionBy(*keys).orderBy(desc(BATCH)))
        return df.withColumn("_age", batch_rank).filter(col("_age") == 1).drop("_age")

    return merge


class _Segment(NamedTuple):
    """A directory of batches ``first`` to ``last``, with its compaction ID (0 if uncompacted)."""

    first: int
    last: int
    compaction: int = 0

    @property
    def name(self) -> str:
        return f"batches={self.first:010d}_{self.last:010d}_{self.compaction:06d}"


def _active_segments(segments: Sequence[_Segment]) -> list[_Segment]:
    """Return the segments not superseded by a wider or newer segment, oldest first."""
    active: list[_Segment] = []
    for segment in sorted(
        segments, key=lambda seg: (seg.first, -seg.last, -seg.compaction)
    ):
        if not active or segment.first > active[-1].last:
            active.append(segment)
    return active


class BatchTable:
    """A table with idempotent commits keyed by batch ID, as required by ``foreachBatch``.

    Each batch writes only its own rows to a separate directory. ``merge`` combines batches on read
    and during compaction, and must be associative. Without it, batches are appended. At most one
    writer and one compaction may run on a table at a time.
    """

    # Partition columns within each batch directory, optionally set by subclasses.
    _partition_by: tuple[str, ...] = ()

    def __init__(
        self, spark: SparkSession, path: str, schema: str, merge: Merge | None = None
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self._merge = merge
        self._next = self._first_unused()

    def is_new(self) -> bool:
        """Return whether the table has never been written to."""
        return not self.has(_SEED_BATCH_ID)

    def next_batch(self) -> int:
        """Return the next unused batch ID, accounting for commits by other instances."""
        self._next = self._first_unused()
        return max(self._next, 0)

    def has(self, batch_id: int) -> bool:
        """Return whether this batch or a later one has been committed."""
        return batch_id < self._next

    def read(self) -> DataFrame:
        """Read the current contents of the table."""
        return self._rows_of(self._live_parts())

    def read_newest(self) -> DataFrame:
        """Read the batch that was just committed."""
        return self._rows_of([_Segment(self._next - 1, self._next - 1)])

    def seed(self, df: DataFrame) -> None:
        """Write the initial rows if the table is new."""
        self.commit(_SEED_BATCH_ID, df)

    def commit(self, batch_id: int, df: DataFrame) -> None:
        """Commit a batch unless already committed. Rows within the batch must not need merging."""
        if not self.has(batch_id):
            self._add(_Segment(batch_id, batch_id), df)

    def replace(self, batch_id: int, df: DataFrame) -> None:
        """Overwrite the table with ``df`` unless this batch is already committed."""
        if not self.has(batch_id):
            self._add(_Segment(_SEED_BATCH_ID, batch_id), df)
            self._retire_covered()

    def compact(
        self, file_bytes: int = DEFAULT_FILE_BYTES, keep_batches: int = 0
    ) -> DataFrame:
        """Compact the batches since the last compaction into files of about ``file_bytes``.

        Previously compacted segments are included while smaller than ``file_bytes``. The latest
        ``keep_batches`` batches are skipped because streams may be reading them. The new files are
        published only if row counts match in every partition. Returns ``files_before`` and
        ``files_after`` for each partition of the selected segments.
        """
        self._retire_covered()
        segments = self._parts()
        candidates = self._open_period(segments, file_bytes, keep_batches)
        plan = folders.reliable_checkpoint(self._plan(candidates, file_bytes))
        files_before, files_after = plan.agg(
            F.sum("files_before"), F.sum("files_after")
        ).first()
        if files_after != files_before:
            compaction_id = max(seg.compaction for seg in segments) + 1
            staging_dir = folders.staging_folder(self.path)
            df = self._filed(self._rows_of(candidates), candidates[-1].last)
            self._write(self._packed(df, plan, files_after), staging_dir)
            self._check_counts(
                df, self.spark.read.schema(self._file_schema()).parquet(staging_dir)
            )
            compacted = _Segment(
                candidates[0].first, candidates[-1].last, compaction_id
            )
            folders.publish(self.spark, staging_dir, f"{self.path}/{compacted.name}")
            self._retire_covered()
        return plan

    def superseded(self) -> list[str]:
        """List the superseded directories that a retention job can delete."""
        return folders.superseded(self.spark, self.path)

    def _filing_columns(self) -> dict[str, tuple[str, Column]]:
        """Return the type and expression of each column a subclass adds or overrides on write."""
        return {}

    def _unfiled(self, storage_df: DataFrame) -> DataFrame:
        return storage_df.select(*self.schema.names)

    def _filed(self, df: DataFrame, batch_id: int) -> DataFrame:
        added = {
            name: expr.cast(dtype)
            for name, (dtype, expr) in self._filing_columns().items()
        }
        batch_column = {BATCH: lit(batch_id).cast("long")} if self._merge else {}
        return df.select(*self.schema.names).withColumns(batch_column | added)

    def _file_schema(self) -> str:
        types = {field.name: field.dataType.simpleString() for field in self.schema}
        types |= {name: dtype for name, (dtype, _) in self._filing_columns().items()}
        return ", ".join(
            f"`{name}` {dtype}" for name, dtype in {**types, BATCH: "BIGINT"}.items()
        )

    def _parts(self) -> list[_Segment]:
        names = folders.child_names(self.spark, self.path)
        return sorted(
            _Segment(*map(int, name.removeprefix("batches=").split("_")))
            for name in names
        )

    def _first_unused(self) -> int:
        return max((seg.last + 1 for seg in self._parts()), default=_SEED_BATCH_ID)

    def _live_parts(self) -> list[_Segment]:
        return _active_segments(self._parts())

    def _scan(self, *patterns: str) -> DataFrame:
        reader = self.spark.read.schema(self._file_schema())
        if patterns:
            reader = reader.option("basePath", self.path)
        return reader.parquet(
            *(f"{folders.escape_glob(self.path)}/{glob}" for glob in patterns)
        )

    def _rows_of(self, segments: Sequence[_Segment]) -> DataFrame:
        df = self._scan(*(seg.name for seg in segments))
        return self._unfiled(
            self._merge(df) if self._merge and len(segments) > 1 else df
        )

    def _write(self, storage_df: DataFrame, path: str) -> None:
        codec = text_codec(self.spark)
        storage_df.write.partitionBy(*self._partition_by).parquet(
            path, compression=codec
        )

    def _add(self, segment: _Segment, df: DataFrame) -> None:
        staging_dir = folders.staging_folder(self.path)
        self._write(self._filed(df, segment.last), staging_dir)
        folders.publish(self.spark, staging_dir, f"{self.path}/{segment.name}")
        self._next = segment.last + 1

    def _retire_covered(self) -> None:
        segments = self._parts()
        superseded_dir = f"{self.path}/{folders.SUPERSEDED}"
        compaction_id = max((seg.compaction for seg in segments), default=0)
        for segment in set(segments) - set(_active_segments(segments)):
            target = f"{superseded_dir}/{compaction_id:06d}/{segment.name}"
            folders.publish(self.spark, f"{self.path}/{segment.name}", target)

    def _open_period(
        self, segments: list[_Segment], file_bytes: int, keep_batches: int
    ) -> list[_Segment]:
        candidates = [
            seg for seg in segments if seg.last <= segments[-1].last - keep_batches
        ]
        for index, segment in reversed(list(enumerate(candidates))):
            segment_dir = f"{self.path}/{segment.name}"
            if (
                segment.compaction
                and folders.total_size(self.spark, segment_dir) >= file_bytes
            ):
                return candidates[index + 1 :]
        return candidates

    def _plan(self, segments: list[_Segment], file_bytes: int) -> DataFrame:
        df = self._scan(*(seg.name for seg in segments))
        files = df.filter(col("_metadata.row_index") == 0)
        target_files = greatest(
            F.round(F.sum("_metadata.file_size") / file_bytes), lit(1)
        )
        return files.groupBy(*self._partition_by).agg(
            count("*").alias("files_before"),
            least(count("*"), target_files.cast("long")).alias("files_after"),
        )

    def _packed(self, df: DataFrame, plan: DataFrame, num_tasks: int) -> DataFrame:
        """Repartition each table partition evenly, with one task per planned output file."""
        if not self._partition_by:
            return df.repartition(num_tasks)
        row_hash = xxhash64(
            *(name for name, dtype in df.dtypes if not dtype.startswith("map"))
        )
        task_id = pmod(
            F.hash(*self._partition_by) + pmod(row_hash, "files_after"), num_tasks
        )
        with_plan = join_lookup(df, broadcast_if_small(plan), self._partition_by)
        return with_plan.repartitionById(num_tasks, task_id.cast("int")).select(
            *df.columns
        )

    def _check_counts(self, expected: DataFrame, actual: DataFrame) -> None:
        keys = self._partition_by
        deltas = expected.select(*keys, lit(1).alias("lost")).union(
            actual.select(*keys, lit(-1))
        )
        if (
            diffs := deltas.groupBy(*keys)
            .agg(F.sum("lost").alias("lost"))
            .filter("lost != 0")
            .take(5)
        ):
            raise RuntimeError(
                f"compacting {self.path} would change row counts: {diffs}"
            )


class TimePartitionedTable(BatchTable):
    """A table partitioned by the ``day`` of its ``time`` column (a timestamp or epoch seconds).

    This lets a batch look up existing rows in its time range without scanning other days.
    """

    _partition_by = ("day",)

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        time: str,
        merge: Merge | None = None,
    ):
        super().__init__(spark, path, schema, merge)
        self._seconds = col(time).cast("double")

    def read_near(self, df: DataFrame, margin: float = 0.0) -> DataFrame:
        """Read an unmerged superset of the rows within ``margin`` seconds of any row in ``df``.

        Runs a Spark job to collect one time range per day for Parquet predicate pushdown.
        May return duplicates while a compaction is in progress.
        """
        earliest = self._seconds - margin
        latest = self._seconds + margin
        days = df.select(
            explode(sequence(_day(earliest), _day(latest))).alias("day"),
            earliest.alias("earliest"),
            latest.alias("latest"),
        )
        bounds = (F.min("earliest").cast("string"), F.max("latest").cast("string"))
        ranges = days.groupBy("day").agg(*bounds).collect()
        pattern = (
            f"batches=*/day={folders.glob_union(str(day) for day, _, _ in ranges)}"
        )
        if not folders.matches(
            self.spark, f"{folders.escape_glob(self.path)}/{pattern}"
        ):
            return self._rows_of([])
        filters = (
            f"_seconds BETWEEN double('{row[1]}') AND double('{row[2]}')"
            for row in ranges
        )
        return self._unfiled(self._scan(pattern).filter(" OR ".join(filters)))

    def insert_new(self, batch_id: int, df: DataFrame, keys: Sequence[str]) -> None:
        """Insert rows whose ``keys`` are not yet in the table. Equal keys must have equal times."""
        if self.is_new() or self.has(batch_id):
            self.commit(batch_id, df)
            return
        with cached(df):
            existing_keys = self.read_near(df).select(*keys).distinct()
            self.commit(batch_id, join_lookup(df, existing_keys, keys, "left_anti"))

    def _filing_columns(self) -> dict[str, tuple[str, Column]]:
        return {
            "_seconds": ("DOUBLE", self._seconds),
            "day": ("INT", _day(self._seconds)),
        }


def _day(seconds: Column) -> Column:
    """Convert epoch seconds to epoch days, clamping outliers to the range 0 to 99,999."""
    return floor(least(greatest(seconds / DAY, lit(0)), lit(99_999)))


class DailyTable:
    """A table partitioned by ``event_date``, where each run overwrites the partitions it writes."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema

    def replace_days(self, df: DataFrame, day: date | None = None) -> None:
        """Overwrite each date partition in ``df``, plus ``day`` even if it has no rows."""
        staging_dir = folders.staging_folder(self.path)
        df.hint("rebalance", "event_date").write.partitionBy("event_date").parquet(
            staging_dir
        )
        if day is not None:
            folders.make_folder(self.spark, f"{staging_dir}/event_date={day}")
        for name in folders.child_names(self.spark, staging_dir):
            folders.replace(self.spark, f"{staging_dir}/{name}", self.path, name)

    def read(self) -> DataFrame:
        """Read the latest version of every partition, as any Parquet reader would see it."""
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(*self.schema.names)
        )
