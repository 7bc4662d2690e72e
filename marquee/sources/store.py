"""Stored tables: plain save modes, and versioned tables replaced in one commit.

A plain table is a Parquet folder written with Spark's save modes: ``create``
fails if the folder exists, ``replace`` overwrites it and ``append`` adds files.

A versioned table is a folder of numbered versions ``v0000000001``, ...  A new
version is written by one Spark job into a folder of its own and becomes
visible only when that job commits, which writes the ``_SUCCESS`` marker.
Readers take the highest committed version, so a replacement is seen whole or
not at all, and a half-written version left by a stopped job is never read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SAVE_MODES = {"create": "errorifexists", "replace": "overwrite", "append": "append"}
SUCCESS = "_SUCCESS"


def save_mode(mode: str) -> str:
    """Spark save mode for ``create``, ``replace`` or ``append``."""
    if mode not in SAVE_MODES:
        raise ValueError(f"mode must be one of {sorted(SAVE_MODES)}, not {mode!r}")
    return SAVE_MODES[mode]


def write_table(df: DataFrame, path: str, mode: str = "create",
                partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a Parquet table at ``path`` in the given mode."""
    writer = df.write.mode(save_mode(mode))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a stored table back with its stored schema (works for empty tables)."""
    return spark.read.schema(schema).parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is an existing file (not a folder)."""
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isFile())


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    fs, hpath, _ = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath))


def committed(spark: SparkSession, folder: str) -> bool:
    """Whether the Spark job that wrote ``folder`` committed."""
    return exists(spark, f"{folder}/{SUCCESS}")


def write_committed(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a new folder that readers take up once it is marked as committed.

    Raises if the write left no marker, because its rows would never be read.
    """
    write_table(df, path, "create", partition_by)
    if not committed(df.sparkSession, path):
        raise RuntimeError(f"{path} has no {SUCCESS} marker; set "
                           "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs to true")


def versions(spark: SparkSession, root: str) -> list[str]:
    """Committed version folder names of a versioned table, oldest first."""
    return [name for name in list_children(spark, root)
            if name.startswith("v") and name[1:].isdigit() and committed(spark, f"{root}/{name}")]


def current_version(spark: SparkSession, root: str) -> str | None:
    """Path of the newest committed version, or None for a table never written."""
    done = versions(spark, root)
    return f"{root}/{done[-1]}" if done else None


def commit_version(df: DataFrame, root: str, create: bool = False) -> str:
    """Write ``df`` as the next version of the table at ``root``; return its path.

    With ``create`` the table must not have a committed version yet.  Two
    writers that race for one version number collide on the folder and the
    later one fails instead of mixing files.
    """
    spark = df.sparkSession
    names = [n for n in list_children(spark, root) if n.startswith("v") and n[1:].isdigit()]
    if create and versions(spark, root):
        raise FileExistsError(f"table already exists: {root}")
    number = max((int(n[1:]) for n in names), default=0) + 1
    path = f"{root}/v{number:010d}"
    write_committed(df, path)
    return path


def read_current(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The newest committed version of a versioned table (empty if none)."""
    path = current_version(spark, root)
    if path is None:
        return spark.createDataFrame([], schema)
    return read_stored(spark, path, schema)
