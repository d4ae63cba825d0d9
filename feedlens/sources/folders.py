"""Helpers for Hadoop-compatible file systems and the shared scratch space.

Results are written to a hidden staging folder and then renamed into place, so writes are atomic
for readers. Nothing is overwritten, and only ``scratch_folder`` deletes the folder it creates.
"""

import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from feedlens.session import is_local

# Hidden subfolders of an output, holding its streaming checkpoint and its replaced data.
CHECKPOINT = "_checkpoint"
SUPERSEDED = "_superseded"

# By default, a file stream skips files more than a week older than the newest one it has seen.
UNLIMITED_FILE_AGE = "3650000d"


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def file_size(spark: SparkSession, path: str) -> int | None:
    """Return the file size in bytes, or ``None`` if ``path`` is a folder or does not exist."""
    file_system, hadoop_path = _resolve(spark, path)
    return (
        file_system.getFileStatus(hadoop_path).getLen()
        if file_system.isFile(hadoop_path)
        else None
    )


def total_size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def matches(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or folder matches a glob pattern."""
    file_system, hadoop_path = _resolve(spark, pattern)
    return bool(file_system.globStatus(hadoop_path))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a folder, excluding those Spark treats as hidden."""
    file_system, hadoop_path = _resolve(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = _resolve(spark, path)
    if file_system.isFile(hadoop_path) or not file_system.mkdirs(hadoop_path):
        raise OSError(f"cannot create the folder {path}")


def staging_folder(parent: str) -> str:
    """Return a unique staging path under ``parent`` that is hidden from its readers."""
    return f"{parent}/_staging/{uuid.uuid4().hex}"


def publish(spark: SparkSession, staged: str, target: str) -> None:
    """Rename a staged folder to ``target``, which must not exist."""
    file_system, hadoop_path = _resolve(spark, target)
    if file_system.exists(hadoop_path):
        raise FileExistsError(target)
    file_system.mkdirs(hadoop_path.getParent())
    if not file_system.rename(_resolve(spark, staged)[1], hadoop_path):
        raise OSError(f"cannot rename {staged} to {target}")


def replace(spark: SparkSession, staged: str, parent: str, name: str) -> None:
    """Publish a staged folder as ``parent/name``, moving any existing version to ``_superseded``.

    The swap is not atomic: readers never see both versions, but see neither between the renames.
    """
    target = f"{parent}/{name}"
    backup_path = f"{parent}/{SUPERSEDED}/{uuid.uuid4().hex}/{name}"
    if exists(spark, target):
        publish(spark, target, backup_path)
    try:
        publish(spark, staged, target)
    except BaseException:
        if exists(spark, backup_path) and not exists(spark, target):
            publish(spark, backup_path, target)
        raise


def superseded(spark: SparkSession, path: str) -> list[str]:
    """List the folders that hold superseded data under ``path``."""
    return [
        f"{path}/{SUPERSEDED}/{name}"
        for name in child_names(spark, f"{path}/{SUPERSEDED}")
    ]


def read_or_init_marker(spark: SparkSession, path: str, value: str) -> str:
    """Return the marker value stored at ``path``, initializing it to ``value`` if absent."""
    if markers := child_names(spark, path):
        return markers[0]
    make_folder(spark, f"{path}/{value}")
    return value


def escape_glob(path: str) -> str:
    """Escape the glob metacharacters in ``path``."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def glob_union(patterns: Iterable[str]) -> str:
    """Return a glob pattern that matches any of ``patterns``."""
    return "{" + ",".join(patterns) + "}"


def literal_glob(path: str) -> str:
    """Return a glob pattern that matches only ``path``."""
    return f"{escape_glob(path[:-1])}[{path[-1]}]"


def scratch_root(spark: SparkSession) -> str:
    """The shared folder named in ``spark.checkpoint.dir``.

    A local session without the setting gets a temporary folder. On a cluster that would be a
    different folder on every machine, so there the setting is required.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root is None:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="feedlens-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def work_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared scratch space."""
    return f"{scratch_root(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a temporary folder in the shared scratch space and delete it on exit."""
    path = work_folder(spark, label)
    make_folder(spark, path)
    try:
        yield path
    finally:
        file_system, hadoop_path = _resolve(spark, path)
        file_system.delete(hadoop_path, True)


def reliable_checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared scratch space so they survive executor loss."""
    scratch_root(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame, path: str, codec: str | None = None) -> DataFrame:
    """Write ``rows`` to a new Parquet folder and read them back."""
    rows.write.parquet(path, compression=codec)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
