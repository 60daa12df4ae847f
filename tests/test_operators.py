"""The bucketed order-statistic and position operators against plain sorting."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marketlens.operators.order_stats import continuous_percentiles, global_positions, grouped_percentiles, ntile_of, values_at_ranks


@pytest.mark.parametrize("n,buckets", [(1, 4), (2, 4), (10, 3), (257, 16), (1000, 64)])
def test_values_at_ranks_equal_sorted_positions(spark, n, buckets):
    rng = random.Random(n)
    # Repeated values and NULLs on purpose: a third of the rows share one value.
    values = [rng.choice([7, rng.randint(-50, 50)]) for _ in range(n)] + [None, None]
    df = spark.createDataFrame([(v,) for v in values], "v bigint")
    ranks = [F.lit(0), F.floor(F.col("n") * 9 / 10), F.col("n") - 1, F.col("n") + 3]
    got = {r["slot"]: r["value"] for r in values_at_ranks(df, "v", ranks, buckets).collect()}
    s = sorted(v for v in values if v is not None)
    want = {0: s[0], 1: s[(len(s) * 9) // 10] if (len(s) * 9) // 10 < len(s) else None, 2: s[-1]}
    assert got.get(0) == want[0] and got.get(2) == want[2]
    assert got.get(1) == want[1]
    assert 3 not in got


def test_continuous_percentiles_parts(spark):
    df = spark.createDataFrame([(v,) for v in range(1, 11)], "v bigint")
    r = continuous_percentiles(df, "v", [0.5, 0.9], buckets=4).collect()[0]
    assert r["n"] == 10
    assert (r["lo_0"], r["hi_0"], float(r["frac_0"])) == (5, 6, 0.5)
    assert (r["lo_1"], r["hi_1"], round(float(r["frac_1"]), 6)) == (9, 10, 0.1)


def test_empty_input_gives_null_percentiles(spark):
    df = spark.createDataFrame([], "v bigint")
    r = continuous_percentiles(df, "v", [0.5]).collect()[0]
    assert r["n"] == 0 and r["lo_0"] is None


@pytest.mark.parametrize("n", [1, 3, 4, 5, 7, 50, 101])
def test_positions_and_tiles_equal_plain_ntile(spark, n):
    rng = random.Random(n)
    rows = [(f"p{i:03d}", rng.choice([None, 1.5, rng.random()])) for i in range(n)]
    df = spark.createDataFrame(rows, "k string, v double")
    pos = global_positions(df, "v", ["k"], buckets=5)
    got = {r["k"]: r["t"] for r in pos.select("k", ntile_of(F.col("position"), F.col("_n"), 4).alias("t")).collect()}
    plain = df.select("k", F.ntile(4).over(Window.orderBy(F.asc_nulls_first("v"), "k")).alias("t"))
    want = {r["k"]: r["t"] for r in plain.collect()}
    assert got == want
    positions = sorted(r["position"] for r in pos.collect())
    assert positions == list(range(n))


def test_percentiles_of_groups_with_one_that_holds_most_rows(spark):
    rows = [(None if k % 50 == 1 else "big" if k % 50 else "small", (k * 7919) % 3001 - 900, k) for k in range(5000)] + [("none", None, 0)]
    df = spark.createDataFrame(rows, "g string, v int, k int")
    probs = [0.0, 0.1, 0.5, 0.99, 1.0]
    got = {r["g"]: r for r in grouped_percentiles(df, "v", probs, ["g"], buckets=16).collect()}
    assert set(got) == {None, "big", "small"}
    for g, r in got.items():
        values = sorted(v for own, v, _ in rows if own == g)
        assert (r["n"], r["total"], r["least"], r["greatest"]) == (len(values), sum(values), values[0], values[-1])
        for i, p in enumerate(probs):
            value = r[f"lo_{i}"] + float(r[f"frac_{i}"]) * (r[f"hi_{i}"] - r[f"lo_{i}"])
            assert abs(value - np.quantile(values, p)) < 1e-6
