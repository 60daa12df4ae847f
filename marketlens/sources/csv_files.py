"""Loading the four marketplace tables from CSV export files.

Columns are assigned by position and get their declared types; header lines are
skipped and nothing is inferred. Fields may stand in double quotes and then hold
commas, doubled quotes and line breaks. An empty field without quotes is NULL, a
quoted one is empty text.

A record with a missing or an extra field, or with a value that its column can't
hold, fails the load of its table. Tables are staged and renamed into place, so a
failed one stays unwritten. Files are the unit of work: a quoted line break can
stand anywhere, so one file is read by one task.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from marketlens.sources.schema import SCHEMAS, Marketplace
from marketlens.sources.storage import is_complete, write_table

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
#: What the parser takes unquoted empty fields for, to tell them from quoted ones. No text column can hold it.
MISSING = "\x00"


def read_csv_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """The records of one table's CSV files with its declared columns and types.

    Every record is parsed whole, also when only some columns are asked for, so that its width is always checked.
    """
    reader = spark.read.schema(SCHEMAS[table]).option("header", True).option("mode", "FAILFAST")
    reader = reader.option("multiLine", True).option("escape", '"').option("timestampNTZFormat", TIME_FORMAT)
    return reader.option("nullValue", MISSING).option("emptyValue", "").option("columnPruning", False).csv(path)


def load_csv(spark: SparkSession, paths: dict[str, str], out_dir: str) -> Marketplace:
    """Load the CSV files in ``paths`` (by table name) into four typed tables under ``out_dir``.

    Tables that an earlier run completed there are kept, so a load that failed can go on once its file is mended.
    """
    for table in SCHEMAS:
        target = os.path.join(out_dir, table)
        if not is_complete(spark, target):
            write_table(read_csv_table(spark, paths[table], table), target)
    return Marketplace(*(spark.read.schema(SCHEMAS[t]).parquet(os.path.join(out_dir, t)) for t in SCHEMAS))
