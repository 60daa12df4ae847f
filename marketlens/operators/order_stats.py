"""Exact order statistics and global positions without a single-task sort.

A global ``row_number`` or ``ntile`` sends every row to one task, and Spark's
exact ``percentile`` keeps every distinct value of a group in one buffer.
Both break once a table no longer fits one machine. The operators here split
the value range into ordered buckets instead:

1. An approximate quantile sketch (distributed, mergeable) proposes up to
   ``buckets`` split points; the values are binned with a binary search
   (``Bucketizer``), which is a monotone function of the value.
2. Values are stored once with their counts; ranks and results are read from there.
3. Per-bucket counts form a table of at most ``buckets + 1`` rows; a running
   sum over it gives each bucket's first global position.
4. Positions inside a bucket come from a window partitioned by bucket, so the
   sort work is spread over the buckets; for single order statistics only the
   buckets holding a requested rank are sorted.

The split points only decide how work is divided; results are exact for any
split points. Values are first combined with their multiplicities, so a value
held by a third of all rows is still a single row in its bucket.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import work_root

DEFAULT_BUCKETS = 1024
#: Few values need few buckets: about so many rows are worth one more.
BUCKET_ROWS = 10_000


def _splits(df: DataFrame, value: str, buckets: int) -> list[float]:
    probs = [i / buckets for i in range(1, buckets)]
    rel_err = 1.0 / (4 * buckets)
    approx = df.select(F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    points = approx.approxQuantile("_v", probs, rel_err) if buckets > 1 else []
    inner = sorted({float(p) for p in points if p == p and p not in (float("inf"), float("-inf"))})
    if not inner:
        inner = [0.0]
    return [float("-inf"), *inner, float("inf")]


def assign_buckets(df: DataFrame, value: str, buckets: int = DEFAULT_BUCKETS, out: str = "_bucket") -> DataFrame:
    """Add an int bucket column that is non-decreasing in ``value``; NULL values get bucket -1."""
    splits = _splits(df, value, buckets)
    probe = "_bucket_probe"
    binned = Bucketizer(splits=splits, inputCol=probe, outputCol=out + "_raw", handleInvalid="keep").transform(
        df.withColumn(probe, F.coalesce(F.col(value).cast("double"), F.lit(0.0)))
    )
    return binned.withColumn(
        out, F.when(F.col(value).isNull(), F.lit(-1)).otherwise(F.col(out + "_raw").cast("int"))
    ).drop(probe, out + "_raw")


def _bucket_offsets(binned: DataFrame, weight: Column, bucket: str = "_bucket") -> DataFrame:
    counts = binned.groupBy(bucket).agg(F.sum(weight).cast("bigint").alias("_bucket_rows"))
    before = F.sum("_bucket_rows").over(
        Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return counts.withColumn("_bucket_offset", (before - F.col("_bucket_rows")).cast("bigint"))


def global_positions(
    df: DataFrame,
    value: str,
    tie_breakers: list[str],
    buckets: int = DEFAULT_BUCKETS,
    out: str = "position",
) -> DataFrame:
    """Add the zero-based position of each row in ascending ``value`` order (NULL first).

    Rows with equal values are ordered by ``tie_breakers``. The per-bucket
    offset table has at most ``buckets + 1`` rows, so broadcasting it is safe.
    Also adds ``_n``, the total row count, for tiling.
    """
    binned = assign_buckets(df, value, buckets)
    offsets = _bucket_offsets(binned, F.lit(1))
    total = offsets.agg(F.sum("_bucket_rows").cast("bigint")).scalar()
    order = [F.asc_nulls_first(value)] + [F.asc_nulls_first(c) for c in tie_breakers]
    within = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order)) - 1
    return (
        binned.join(F.broadcast(offsets), "_bucket")
        .withColumn(out, (F.col("_bucket_offset") + within).cast("bigint"))
        .withColumn("_n", total)
        .drop("_bucket", "_bucket_rows", "_bucket_offset")
    )


def ntile_of(position: Column, n: Column, tiles: int) -> Column:
    """The ``ntile(tiles)`` number (1-based) of a zero-based position among ``n`` rows.

    With ``q = n div tiles`` and ``r = n mod tiles``, the first ``r`` tiles
    hold ``q + 1`` rows and the rest ``q``.
    """
    q = F.floor(n / F.lit(tiles)).cast("bigint")
    r = n - q * tiles
    big = r * (q + 1)
    head = F.floor(position / (q + 1)).cast("bigint") + 1
    tail = r + F.floor((position - big) / F.when(q > 0, q)).cast("bigint") + 1
    return F.when(position < big, head).otherwise(tail).cast("bigint")


def _stored_counts(df: DataFrame, value: str, groups: list[str], buckets: int) -> DataFrame:
    """Each group's distinct non-null values ``_v`` with their counts ``_c`` and buckets.

    They are written once to the checkpoint folder, so that everything after reads them instead of the source.
    ``_g`` holds the groups as one struct, in which NULLs are equal to each other.
    """
    work_root(df.sparkSession)
    group = F.struct(*groups) if groups else F.lit(0)
    values = df.select(group.alias("_g"), F.col(value).alias("_v")).where(F.col("_v").isNotNull())
    counts = values.groupBy("_g", "_v").agg(F.count(F.lit(1)).alias("_c")).checkpoint()
    return assign_buckets(counts, "_v", min(buckets, 2 + counts.count() // BUCKET_ROWS))


def _at_ranks(counts: DataFrame, ranks: list[Column]) -> DataFrame:
    """``_g``, ``slot``, ``rank`` and ``value`` for each of ``ranks`` (over a group's ``n``) that lies in ``[0, n)``.

    A group's values are spread over the shared buckets, and only buckets that hold a wanted rank are sorted.
    """
    rows = counts.groupBy("_g", "_bucket").agg(F.sum("_c").alias("_rows"))
    # At most one row for each bucket of a group.
    whole = Window.partitionBy("_g").orderBy("_bucket")
    upto = F.sum("_rows").over(whole.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    n = F.sum("_rows").over(whole.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    placed = rows.select("_g", "_bucket", "_rows", (upto - F.col("_rows")).alias("_before"), n.alias("n"))
    slots = F.array(*[F.struct(F.lit(k).alias("slot"), r.cast("bigint").alias("rank")) for k, r in enumerate(ranks)])
    here = F.filter("_slots", lambda s: (s["rank"] >= F.col("_before")) & (s["rank"] < F.col("_before") + F.col("_rows")))
    wanted = placed.withColumn("_slots", slots).select("_g", "_bucket", "_before", F.explode(here).alias("_want"))
    wanted = wanted.select("_g", "_bucket", "_before", "_want.slot", "_want.rank")
    order = Window.partitionBy("_g", "_bucket", "slot").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = counts.join(wanted, ["_g", "_bucket"]).withColumn("_upto", F.sum("_c").over(order) + F.col("_before"))
    held = (F.col("rank") < F.col("_upto")) & (F.col("rank") >= F.col("_upto") - F.col("_c"))
    return found.where(held).select("_g", "slot", "rank", F.col("_v").alias("value"))


def values_at_ranks(df: DataFrame, value: str, ranks: list[Column], buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """The values at given zero-based ranks of ``value`` in ascending order, NULLs excluded.

    ``ranks`` are expressions over ``n``, the number of non-null values, for
    example ``F.floor(F.col("n") * 9 / 10)``. The result has one row per
    requested rank inside ``[0, n)``: ``slot`` (index into ``ranks``),
    ``rank`` and ``value``.
    """
    return _at_ranks(_stored_counts(df, value, [], buckets), ranks).drop("_g")


def grouped_percentiles(
    df: DataFrame, value: str, probs: list[float], groups: list[str], buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Exact interpolated percentiles of ``value`` in each group, as in SQL ``percentile_cont``.

    One row per group (NULL is one) that has a non-null value: the group columns, ``n`` such values, their ``total``,
    ``least`` and ``greatest``, and per probability ``p`` at index ``i`` the columns ``lo_<i>`` and ``hi_<i>`` (values
    at ranks ``floor`` and ``ceil`` of ``p · (n - 1)``) and ``frac_<i>`` (the exact decimal fraction between them). The
    interpolated value is ``lo + frac · (hi - lo)``; keeping the parts lets callers finish the arithmetic exactly in
    their own units. The source is read once.
    """
    counts = _stored_counts(df, value, groups, buckets)
    pos = [F.lit(str(p)).cast("decimal(20,10)") * (F.col("n") - 1) for p in probs]
    at = _at_ranks(counts, [x for p in pos for x in (F.floor(p), F.ceil(p))])
    picked = at.groupBy("_g").agg(
        *[F.max(F.when(F.col("slot") == 2 * i + k, F.col("value"))).alias(f"{end}_{i}") for i in range(len(probs)) for k, end in enumerate(("lo", "hi"))]
    )
    whole = counts.groupBy("_g").agg(
        F.sum("_c").alias("n"),
        F.sum((F.col("_v").cast("decimal(38,0)") * F.col("_c")).cast("decimal(38,0)")).alias("total"),
        F.min("_v").alias("least"),
        F.max("_v").alias("greatest"),
    )
    parts = [c for i, p in enumerate(pos) for c in (F.col(f"lo_{i}"), F.col(f"hi_{i}"), (p - F.floor(p)).alias(f"frac_{i}"))]
    keys = [F.col(f"_g.{g}").alias(g) for g in groups]
    return whole.join(picked, "_g").select(*keys, "n", "total", "least", "greatest", *parts)


def continuous_percentiles(
    df: DataFrame, value: str, probs: list[float], buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """:func:`grouped_percentiles` over all rows: always one row, with ``n`` 0 and NULLs where no value is."""
    found = grouped_percentiles(df, value, probs, [], buckets)
    names = [f"{part}_{i}" for i in range(len(probs)) for part in ("lo", "hi", "frac")]
    # One row at most.
    return found.agg(F.coalesce(F.max("n"), F.lit(0)).cast("bigint").alias("n"), *[F.max(c).alias(c) for c in names])
