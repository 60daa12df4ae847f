"""Parsing raw lines of order export files into typed orders and rejects.

The exports are CSV text with a header line, comma separated, ``"`` quoting,
and an empty field meaning NULL. Every line is classified as ``header``,
``blank``, ``valid`` or ``reject`` with the first failing rule, entirely with
built-in column expressions, so parsing runs in the JVM with whole-stage code
generation and scales with the number of lines.

Line rules, in order:

* one leading byte-order mark and one trailing carriage return are dropped;
* line 1 of each file is its header; empty or space-only lines are blank;
* fields are split on commas outside double quotes, read from the left; a field
  wholly in double quotes loses them, a doubled quote inside becoming one, and
  a field that is then empty is NULL;
* a data line is valid with exactly 8 fields, a non-empty first field, and
  every non-empty time field (fields 4 to 8) a real calendar time written
  ``yyyy-MM-dd HH:mm:ss``. Otherwise the reason is ``field_count``,
  ``missing_order_id`` or ``bad_timestamp``, the first that applies.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.sources.schema import ORDERS
from marketlens.sources.storage import write_table

ORDER_COLUMNS = [f.name for f in ORDERS.fields]
TIME_COLUMNS = ORDER_COLUMNS[3:]
FIELD_COUNT = len(ORDER_COLUMNS)

_TIME = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):([0-5]\d)\z"


def _fields(text: Column) -> Column:
    """The fields between the commas that stand outside quotes.

    Every second part between double quotes is quoted. The commas of the others become line breaks, which
    no line holds.
    """
    parts = F.transform(F.split(text, '"', -1), lambda p, i: F.when(i % 2 == 0, F.translate(p, ",", "\n")).otherwise(p))
    return F.split(F.array_join(parts, '"'), "\n", -1)


def _unquote(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    body = F.replace(field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.nullif(F.when(quoted, body).otherwise(field), F.lit(""))


def parse_time(text: Column) -> Column:
    """A ``yyyy-MM-dd HH:mm:ss`` text as ``timestamp_ntz``; NULL if malformed or not a real time."""
    part = [F.regexp_extract(text, _TIME, i).cast("int") for i in range(1, 7)]
    real = F.try_make_timestamp_ntz(*part[:5], part[5].cast("decimal(16,6)"))
    return F.when(text.rlike(_TIME), real)


def _once(df: DataFrame, expr: Column, name: str) -> DataFrame:
    """Add ``expr`` as a column computed once per row.

    The optimizer inlines a projected expression into every later use; a
    one-element ``explode`` is a barrier it does not cross, so the costly
    split and time parsing run once per line instead of once per use.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line with ``kind``, ``reason`` (for rejects) and the eight typed order columns."""
    text = F.regexp_replace(F.regexp_replace(F.col("line"), r"^\x{FEFF}", ""), r"\r\z", "")
    staged = lines.select("file_name", "line_no", "line", text.alias("_text"))
    staged = _once(staged, F.transform(_fields(F.col("_text")), _unquote), "_fields")
    cols = {name: F.get(F.col("_fields"), i) for i, name in enumerate(ORDER_COLUMNS)}
    staged = _once(staged, F.struct(*[parse_time(cols[c]).alias(c) for c in TIME_COLUMNS]), "_times")
    times = {c: F.col(f"_times.{c}") for c in TIME_COLUMNS}
    n = F.size("_fields")
    bad_time = F.lit(False)
    for name in TIME_COLUMNS:
        bad_time = bad_time | (cols[name].isNotNull() & (cols[name] != "") & times[name].isNull())
    header = F.col("line_no") == 1
    blank = F.col("_text").rlike(r"^ *\z")
    reason = (
        F.when(n != FIELD_COUNT, "field_count")
        .when(cols["order_id"].isNull() | (cols["order_id"] == ""), "missing_order_id")
        .when(bad_time, "bad_timestamp")
    )
    kind = F.when(header, "header").when(blank, "blank").when(reason.isNull(), "valid").otherwise("reject")
    typed = [times.get(c, cols[c]) for c in ORDER_COLUMNS]
    return staged.select(
        "file_name",
        "line_no",
        "line",
        kind.alias("kind"),
        F.when(~header & ~blank, reason).alias("reason"),
        *[F.when(n == FIELD_COUNT, t).alias(c) for t, c in zip(typed, ORDER_COLUMNS)],
    )


def valid_orders(classified: DataFrame) -> DataFrame:
    """The valid data lines as typed orders, keyed by file name and line number."""
    return classified.where(F.col("kind") == "valid").select("file_name", "line_no", *ORDER_COLUMNS)


def rejected_lines(classified: DataFrame) -> DataFrame:
    """The rejected data lines with their original text and first failing rule."""
    return classified.where(F.col("kind") == "reject").select("file_name", "line_no", "line", "reason")


def read_classified(spark: SparkSession, path: str) -> DataFrame:
    """Classified lines that were stored by kind; the schema is given, as a kind may have no lines."""
    orders = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ORDERS.fields)
    return spark.read.schema(f"file_name string, line_no bigint, line string, reason string, {orders}, kind string").parquet(path)


def ingest(lines: DataFrame, out_dir: str, strict: bool = False) -> DataFrame:
    """Write the typed orders and the quarantine of rejected lines under ``out_dir``.

    The classified lines are written once, partitioned by kind, so the input is
    parsed a single time; the orders and rejects tables are then cut from it.
    In strict mode the run fails, before anything is published, if any line
    is rejected. Returns the typed orders table as written.
    """
    spark = lines.sparkSession
    staged = os.path.join(out_dir, "_classified")
    write_table(classify_lines(lines).where(F.col("kind").isin("valid", "reject")), staged, partition_by=["kind"])
    classified = read_classified(spark, staged)
    if strict:
        bad = classified.where(F.col("kind") == "reject").limit(1).count()
        if bad:
            raise ValueError(f"rejected lines in strict mode; see {staged}")
    write_table(valid_orders(classified), os.path.join(out_dir, "orders"))
    write_table(rejected_lines(classified), os.path.join(out_dir, "rejects"))
    return spark.read.parquet(os.path.join(out_dir, "orders"))
