"""Writing tables so that a reader never sees a partial one.

Spark writes a table's files into a staging folder first; the folder is
renamed into place only after the write job commits, and a table counts as
complete only when its ``_SUCCESS`` marker exists. A job that stops half way
therefore leaves no visible partial table (only an unused staging folder),
and a rerun writes it again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a committed table (its ``_SUCCESS`` marker exists)."""
    fs, hpath, jvm = _fs(spark, path)
    return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(hpath, "_SUCCESS")))


def exists(spark: SparkSession, path: str) -> bool:
    """True when anything exists at ``path``."""
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def staging_path(path: str) -> str:
    """A new folder beside ``path`` to write its files to first."""
    parent = path.rstrip("/").rpartition("/")[0] or "."
    # Readers skip names with a leading dot, also where they look for partition folders.
    return f"{parent}/.staging-{uuid.uuid4().hex}"


def move_into_place(spark: SparkSession, stage: str, path: str) -> None:
    """Rename the written folder ``stage`` to ``path``."""
    fs, target, jvm = _fs(spark, path)
    if not fs.rename(jvm.org.apache.hadoop.fs.Path(stage), target):
        raise OSError(f"could not move {stage} to {path}")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet to a new table at ``path``: staged first, then renamed into place.

    ``path`` must not exist yet; existing tables are never replaced here.
    """
    spark = df.sparkSession
    if exists(spark, path):
        raise FileExistsError(path)
    stage = staging_path(path)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(stage)
    move_into_place(spark, stage, path)
    return path
