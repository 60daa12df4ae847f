"""Enforcing keys and references: clean tables, and a quarantine of all other rows.

A row that is set aside takes its dependants along: orders need a kept account, items and payments a kept order.
Every row of a table gets the first outcome that fits:

* ``repeat``: a further copy of an equal row;
* ``key_conflict``: different rows share a key, so none of them can be trusted;
* ``missing_reference``: the row that it refers to is missing or was set aside;
* ``kept``: everything else. Cleaning these rows again keeps them all.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from marketlens.sources.storage import is_complete, write_table

#: Each table's own key, the column that refers to another table, and that table.
RULES: dict[str, tuple[str | None, str | None, str | None]] = {
    "customers": ("customer_id", None, None),
    "market_orders": ("order_id", "customer_id", "customers"),
    "order_items": (None, "order_id", "market_orders"),
    "order_payments": (None, "order_id", "market_orders"),
}
#: Copies of a row that are written out at a time.
_COPIES = 10_000


def judged_rows(table: DataFrame, key: str | None, reference: str | None, targets: DataFrame | None) -> DataFrame:
    """Every row of ``table`` with its ``outcome``. ``targets`` has the kept keys, unique, in a column ``_target``.

    Equal rows are counted before anything is shuffled, so a row with very many copies, or a key that most
    dependants share, is a few rows per task.
    """
    rows = table.groupBy(*table.columns).agg(F.count(F.lit(1)).alias("_copies"))
    outcome = F.lit("kept")
    if targets is not None:
        rows = rows.join(targets, rows[reference] == targets["_target"], "left")
        outcome = F.when(F.col("_target").isNull(), "missing_reference").otherwise(outcome)
    if key is not None:
        clashes = table.distinct().groupBy(F.col(key).alias("_clash")).count().where("count > 1").select("_clash")
        rows = rows.join(clashes, rows[key].eqNullSafe(clashes["_clash"]), "left_semi").withColumn("_clashes", F.lit(True)).unionByName(
            rows.join(clashes, rows[key].eqNullSafe(clashes["_clash"]), "left_anti").withColumn("_clashes", F.lit(False))
        )
        outcome = F.when(F.col("_clashes"), "key_conflict").otherwise(outcome)
    first = rows.select(*table.columns, outcome.alias("outcome"))
    # In two steps, so that no array holds all copies of a row.
    more = rows.where("_copies > 1").withColumn("_from", F.explode(F.expr(f"sequence(1L, _copies - 1, {_COPIES}L)")))
    more = more.withColumn("_copy", F.explode(F.expr(f"sequence(_from, least(_from + {_COPIES - 1}, _copies - 1))")))
    return first.unionByName(more.select(*table.columns, F.lit("repeat").alias("outcome")))


def _stored(spark: SparkSession, table: DataFrame, path: str) -> DataFrame:
    return spark.read.schema(StructType([*table.schema.fields, StructField("outcome", StringType())])).parquet(path)


def clean_tables(tables: dict[str, DataFrame], out_dir: str) -> dict[str, DataFrame]:
    """Write all rows of the four raw tables under ``out_dir``, each table parted by ``outcome``; return them.

    ``<table>/outcome=kept`` is the clean table, with all values unchanged, and the other parts are its quarantine.
    A table that an earlier run completed is kept as it is.
    """
    done: dict[str, DataFrame] = {}
    for name, (key, reference, target) in RULES.items():
        table, path = tables[name], os.path.join(out_dir, name)
        if not is_complete(table.sparkSession, path):
            targets = None
            if target is not None:
                targets = done[target].where("outcome = 'kept'").select(F.col(RULES[target][0]).alias("_target"))
            write_table(judged_rows(table, key, reference, targets), path, partition_by=["outcome"])
        done[name] = _stored(table.sparkSession, table, path)
    return done


def outcome_counts(judged: dict[str, DataFrame]) -> DataFrame:
    """Rows per table and outcome; only the stored tables' partitions and row counts are read."""
    counts = [
        df.groupBy("outcome").agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "outcome", "row_count")
        for name, df in judged.items()
    ]
    return reduce(DataFrame.unionByName, counts)
