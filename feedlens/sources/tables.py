"""Input tables with declared schemas, at ``<data_dir>/<name>.parquet`` (a file or directory)."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedlens.operators.rows import filter_to_key_range
from feedlens.schemas import TABLE_SCHEMAS
from feedlens.sources import folders
from feedlens.sources.archive import has_stream_checkpoint, message_archive

LANDING_TABLES = (
    "poll_cycles",
    "feed_endpoints",
    "api_responses",
    "story_items",
    "dataset_files",
)

# Cap the micro-batch size when processing a backlog, to limit reprocessing after a failure.
DEFAULT_BATCH_BYTES = 256 * 1024**3


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read records from the ``feed_records`` table or the streaming job's archive.

    To read the archive, pass its directory. Its ``message_id`` is renamed to ``record_id``.
    """
    if not has_stream_checkpoint(spark, data_dir):
        return read_table(spark, data_dir, "feed_records")
    archived = message_archive(spark, str(data_dir)).read()
    columns = StructType.fromDDL(TABLE_SCHEMAS["feed_records"]).names
    return archived.withColumnRenamed("message_id", "record_id").select(*columns)


def append_to_table(df: DataFrame, data_dir: str, name: str) -> None:
    """Conform rows to the declared schema and append them to a directory-backed input table."""
    conformed = df.to(StructType.fromDDL(TABLE_SCHEMAS[name]))
    conformed.hint("rebalance").write.mode("append").parquet(table_path(data_dir, name))


def stream_files(
    spark: SparkSession, path: str, schema: str, batch_bytes: int = DEFAULT_BATCH_BYTES
) -> DataFrame:
    """Stream a single Parquet file, or all Parquet files under a directory, recursively."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True,
        maxBytesPerTrigger=batch_bytes,
        maxFileAge=folders.UNLIMITED_FILE_AGE,
    )
    # The file stream source accepts a directory or a glob, but not a plain file path.
    is_file = folders.file_size(spark, path) is not None
    return reader.parquet(folders.literal_glob(path) if is_file else path)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream."""
    return stream_files(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


@dataclass(frozen=True)
class Landing:
    """The pollers' landing tables: poll cycles, the endpoint registry and all responses."""

    cycles: DataFrame
    endpoints: DataFrame
    responses: DataFrame
    lookups: DataFrame
    files: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Landing":
        """Read the five landing tables."""
        return cls(*(read_table(spark, data_dir, name) for name in LANDING_TABLES))

    def of_cycles(self, cycles: DataFrame) -> "Landing":
        """Filter to the given poll cycles to avoid parsing unrelated responses."""
        responses, files = (
            filter_to_key_range(table, cycles, "cycle_id").join(
                cycles, "cycle_id", "left_semi"
            )
            for table in (self.responses, self.files)
        )
        lookups = filter_to_key_range(self.lookups, responses, "fetch_id")
        return Landing(cycles, self.endpoints, responses, lookups, files)
