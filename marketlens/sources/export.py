"""Run a set of reports as one batch job, writing each to its own table.

Each report is written through :func:`marketlens.sources.storage.write_table`,
so a stop leaves only complete tables behind; a rerun skips the reports whose
tables are complete and writes the rest, without duplicating any rows.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, Row
from pyspark.sql import types as T

from marketlens.sources.storage import is_complete, write_table

RESULT_SCHEMA = T.StructType(
    [T.StructField("report_name", T.StringType()), T.StructField("row_count", T.LongType())]
)


def run_reports(reports: dict[str, Callable[[], DataFrame]], out_dir: str) -> DataFrame:
    """Write every report that is not yet complete under ``out_dir/<name>``.

    Returns one row per report with the number of rows its table holds, read
    back from the written files.
    """
    spark = None
    rows = []
    for name, build in reports.items():
        path = os.path.join(out_dir, name)
        df = None
        if spark is None:
            df = build()
            spark = df.sparkSession
        if not is_complete(spark, path):
            write_table(df if df is not None else build(), path)
        rows.append(Row(report_name=name, row_count=spark.read.parquet(path).count()))
    if spark is None:
        raise ValueError("no reports to run")
    return spark.createDataFrame(rows, RESULT_SCHEMA)
