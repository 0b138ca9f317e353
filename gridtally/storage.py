"""File system helpers for shared storage, and scratch space for a run's intermediate tables."""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession

from gridtally.runtime import JOB_SETTINGS, default_settings

# Stack of scratch directory names: one for the process, then one per active `scratch_space` block.
_scratch_names = [f"gridtally-{uuid.uuid4().hex}"]

SUCCESS_MARKER = "_SUCCESS"

_FOLDERS_PER_LISTING = 1_000

# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches the path or glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return bool(file_system.globStatus(hadoop_path))


def literal(path: str) -> str:
    """Escape glob metacharacters so the path matches only itself."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def list_file_names(
    spark: SparkSession, parent: str, folders: Iterable[str]
) -> dict[str, set[str]]:
    """List the entry names in each of `folders` under `parent`, omitting missing directories."""
    file_system, root = _resolve_hadoop_path(spark, parent)
    folder_paths = ((folder, root.suffix(f"/{folder}")) for folder in folders)
    return {
        folder: {
            status.getPath().getName() for status in file_system.listStatus(hadoop_path)
        }
        for folder, hadoop_path in folder_paths
        if file_system.exists(hadoop_path)
    }


def list_partition_files(
    spark: SparkSession, table_path: str, folders: list[str]
) -> dict[str, set[str]]:
    """Batched `list_file_names` for directories of equal depth, avoiding a JVM call per directory.

    Empty directories are also omitted.
    """
    jvm = spark._jvm
    names_by_folder = {folder: set() for folder in folders}
    file_util = jvm.org.apache.hadoop.fs.FileUtil
    for start in range(0, len(folders), _FOLDERS_PER_LISTING):
        batch = folders[start : start + _FOLDERS_PER_LISTING]
        # Hadoop drops escapes inside braces, so match special characters with a wildcard instead.
        alternatives = ",".join(
            re.sub(r"[\\*\[\]{},]", "?", folder) + "/*" for folder in batch
        )
        file_system, pattern = _resolve_hadoop_path(
            spark, f"{literal(table_path)}/{{{alternatives}}}"
        )
        statuses = file_system.globStatus(pattern)
        if not statuses:
            continue
        paths = jvm.scala.Predef.genericWrapArray(
            file_util.stat2Paths(statuses)
        ).mkString("\0")
        for path in paths.split("\0"):
            _, *segments, name = path.rsplit("/", batch[0].count("/") + 2)
            if (folder := "/".join(segments)) in names_by_folder:
                names_by_folder[folder].add(name)
    return {folder: names for folder, names in names_by_folder.items() if names}


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the directory if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a directory. `new_path` must not already exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.rename(hadoop_path, _resolve_hadoop_path(spark, new_path)[1]):
        raise OSError(f"Could not rename {path} to {new_path}")


def write_folder(rows: DataFrame, folder: str) -> None:
    """Overwrite a Parquet directory with `rows` and write a `_SUCCESS` marker."""
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
    writer.parquet(folder, mode="overwrite")


def list_committed_folders(spark: SparkSession, parent: str) -> list[str]:
    """List the names of the directories in `parent` that `write_folder` has committed."""
    file_system, marker_pattern = _resolve_hadoop_path(
        spark, f"{parent}/*/{SUCCESS_MARKER}"
    )
    return [
        status.getPath().getParent().getName()
        for status in file_system.globStatus(marker_pattern)
    ]


def iter_committed_folders_desc(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield committed directory names in descending order, checking each success marker lazily."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, parent)
    statuses = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    for name in sorted(
        (status.getPath().getName() for status in statuses), reverse=True
    ):
        if file_system.exists(hadoop_path.suffix(f"/{name}/{SUCCESS_MARKER}")):
            yield name


def resolve_arrow_filesystem(
    spark: SparkSession, path: str
) -> tuple[arrow_fs.FileSystem, str]:
    """Return an Arrow file system that executors can use, and the path within it.

    As in Spark, a path without a scheme resolves against the default file system.
    """
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    uri = file_system.makeQualified(hadoop_path).toUri()
    scheme, remainder = uri.toASCIIString().split(":", 1)
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), uri.getPath()
    return arrow_fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{remainder}"
    )


def _scratch_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        # Local mode needs no shared storage, so use a temp directory that is removed on exit.
        temp_dir = tempfile.mkdtemp(prefix="gridtally-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        context.setCheckpointDir(temp_dir)
        checkpoint_dir = context.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/{_scratch_names[-1]}"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the session's ``spark.checkpoint.dir``."""
    return f"{_scratch_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to a scratch table and read them back.

    This truncates the lineage in a way that survives executor loss. It also gives the planner
    accurate size statistics, so a join broadcasts the table only if it is below the threshold.
    """
    scratch_path = new_scratch_path(rows.sparkSession, label)
    rows.write.parquet(scratch_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(scratch_path)


@contextmanager
def staged(rows: DataFrame, part: Column) -> Iterator[DataFrame]:
    """Stage a DataFrame that is too large to cache in a scratch table, deleted on exit.

    The table is partitioned by an added `part` column, so filters on it get partition pruning.
    """
    spark = rows.sparkSession
    rows = rows.withColumn("part", part)
    staging_path = new_scratch_path(spark, "staged")
    try:
        with default_settings(spark, JOB_SETTINGS):
            rows.write.parquet(staging_path, partitionBy="part")
        yield spark.read.schema(rows.schema).parquet(staging_path)
    finally:
        file_system, hadoop_path = _resolve_hadoop_path(spark, staging_path)
        file_system.delete(hadoop_path, True)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Create a directory for the scratch tables written in this context, and delete it on exit.

    DataFrames that read from these tables cannot be used afterwards.
    """
    _scratch_names.append(f"gridtally-{uuid.uuid4().hex}")
    file_system, scratch_dir = _resolve_hadoop_path(spark, _scratch_root(spark))
    file_system.mkdirs(scratch_dir)
    try:
        yield
    finally:
        _scratch_names.pop()
        file_system.delete(scratch_dir, True)
