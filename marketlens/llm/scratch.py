"""Tables that a job writes for itself in the cluster's shared folder.

Reading a written table back cuts the lineage: when an executor is lost, Spark
repeats only the work since that table. Each job takes a new folder and deletes
nothing but tables that it wrote there.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from marketlens.session import work_root


class Scratch:
    """A new folder under the session's shared work folder, for the tables of one job."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = f"{work_root(spark)}/marketlens/llm/{job}-{uuid.uuid4().hex}"
        self.paths: dict[int, str] = {}

    def save(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet and return the written table."""
        path = f"{self.root}/{uuid.uuid4().hex}"
        df.write.option("compression", "zstd").parquet(path)
        out = self.spark.read.schema(df.schema).parquet(path)
        self.paths[id(out)] = path
        return out

    def drop(self, table: DataFrame) -> None:
        """Delete a table that :meth:`save` returned and that nothing reads any more."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.paths.pop(id(table)))
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
