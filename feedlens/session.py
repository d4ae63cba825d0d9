"""Default Spark session settings for the jobs, applied unless overridden by the user."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_SCHEDULER_POOL_KEY = "spark.scheduler.pool"

# With artifact isolation, each stream gets its own class loader and recompiles all generated code.
_SHARED_CODEGEN_SETTINGS = {"spark.sql.artifact.isolation.enabled": "false"}

_SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Share executors evenly across streams so that a large batch does not block smaller ones.
    "spark.scheduler.mode": "FAIR",
    # Optimize skewed joins even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Clean up checkpoints of intermediate results once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One micro-batch across all eight streams exceeds the default codegen cache size.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    **_SHARED_CODEGEN_SETTINGS,
}

# Use RocksDB because the state holds every word of every window and outgrows the executor heap.
_CLUSTER_STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# The local file system has atomic renames and its own checksums, and listing it is faster than
# launching a job. Opening files is also cheap, so pack tasks by size rather than by file count.
_LOCAL_STREAM_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
    "spark.sql.files.openCostInBytes": "32k",
    **_SHARED_CODEGEN_SETTINGS,
}


def build_session(
    name: str = "feedlens",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a UTC session. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName(name)
    if master is not None:
        builder = builder.master(master)
    return builder.config(map={**_SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for shuffles that Spark will not coalesce.

    Uses the session setting, or one partition per core if it is unset in local mode.
    """
    if is_local(spark) and spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) is None:
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))


def text_codec(spark: SparkSession) -> str:
    """Return the configured Parquet codec for text-heavy tables, defaulting to Zstandard."""
    return spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"


@contextmanager
def unless_set(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply any ``settings`` that are not already configured, and unset them on exit."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def stream_defaults(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily apply streaming defaults. A query copies the session config when it starts."""
    if not is_local(spark):
        return unless_set(spark, _CLUSTER_STREAM_SETTINGS)
    return unless_set(
        spark,
        _LOCAL_STREAM_SETTINGS
        | {_SHUFFLE_PARTITIONS_KEY: str(shuffle_partitions(spark))},
    )


@contextmanager
def scheduler_pool(spark: SparkSession, name: str) -> Iterator[None]:
    """Use scheduler pool ``name`` for queries started in this context, unless a pool is set."""
    context = spark.sparkContext
    previous_pool = context.getLocalProperty(_SCHEDULER_POOL_KEY)
    context.setLocalProperty(_SCHEDULER_POOL_KEY, previous_pool or name)
    try:
        yield
    finally:
        context.setLocalProperty(_SCHEDULER_POOL_KEY, previous_pool)
