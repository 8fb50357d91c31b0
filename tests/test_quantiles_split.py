"""Order statistics, fills and repeatable splits."""

from __future__ import annotations

import hashlib
import math
import random


from propensity.operators import quantiles, split, transforms
from propensity.operators.transforms import EqualWidthBins, Fill, OneHot, Recode


def test_select_ranks_narrows_exactly(spark):
    rng = random.Random(11)
    values = [rng.choice([rng.gauss(0, 1), 0.5, None]) for _ in range(5000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    clean = sorted(v for v in values if v is not None)
    ranks = [1, len(clean) // 2, len(clean) // 2 + 1, len(clean)]
    # a tiny band limit forces the approximate narrowing rounds
    got = quantiles.select_ranks(df, "x", ranks, max_band=64, accuracy=100)
    assert got == [clean[r - 1] for r in ranks]


def test_ranks_of_many_texts(spark):
    rng = random.Random(3)
    # one text that begins others, an empty one, repeats and letters of several bytes
    texts = ["", "a", "a", *("".join(rng.choices("aB\u00e9\U0001f600", k=rng.randint(0, 6))) for _ in range(2000))]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    ranks = [1, 700, 1001, len(texts)]
    assert quantiles.select_ranks(df, "s", ranks, max_band=20) == [sorted(texts)[r - 1] for r in ranks]


def test_medians_and_lower_medians(spark):
    df = spark.createDataFrame([(1, "b"), (2, "a"), (5, "B"), (6, None), (None, " a")],
                               "n int, s string")
    assert quantiles.exact_median(df, "n") == 3.5
    assert quantiles.lower_median(df, "n") == 2
    # byte order: ' a' < 'B' < 'a' < 'b'; 4 values, lower median is the 2nd
    assert quantiles.lower_median(df, "s") == "B"
    fills = quantiles.fit_fill_values(df, {"n": "median", "s": "lower_median"})
    assert fills == {"n": 3.5, "s": "B"}
    empty = spark.createDataFrame([(None,)], "n int")
    assert quantiles.exact_median(empty, "n") is None


def test_transforms_keep_rows_and_read_original_columns(spark):
    df = spark.createDataFrame([(1, 10.0, "CA"), (2, None, None), (3, 30.0, "ca"), (4, 20.0, "NY")],
                               "id int, x double, s string")
    specs = [Fill("x", "x_filled"), Fill("x", "x_int", dtype="int"), EqualWidthBins("x", "x_bin", 4),
             OneHot("s", {"CA": "ca", "NY": "ny"}), Recode("s", "s", ["CA", "NY"], "OTHER")]
    out = {r["id"]: r for r in transforms.fit_apply(df, specs, keep=["id"]).collect()}
    assert len(out) == 4
    assert out[2]["x_filled"] == 20.0 and out[2]["x_int"] == 20
    assert [out[i]["x_bin"] for i in (1, 2, 3, 4)] == [1, 3, 4, 3]
    # the null state is filled (lower median of CA, NY, ca is NY) for the flags, not the recode
    assert (out[2]["ca"], out[2]["ny"], out[2]["s"]) == (0, 1, "OTHER")
    assert (out[3]["ca"], out[3]["s"]) == (0, "OTHER")


def test_bins_clamp_and_constant(spark):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([(-5.0,), (0.0,), (10.0,), (15.0,), (None,)], "x double")
    got = [r[0] for r in df.select(transforms.bin_expr(F.col("x"), 0.0, 10.0, 10)).collect()]
    assert got == [1, 1, 10, 10, None]
    const = [r[0] for r in df.select(transforms.bin_expr(F.col("x"), 3.0, 3.0, 10)).collect()]
    assert const == [1, 1, 1, 1, None]


def _u(seed, key):
    return int(hashlib.md5(f"{seed}:{key}".encode()).hexdigest()[:8], 16) / 2 ** 32


def test_hash_split_is_repeatable_and_partition_independent(spark):
    keys = spark.range(0, 2000).withColumnRenamed("id", "k")
    a = {r["k"]: r["split_id"] for r in split.assign(keys, "k", 42).collect()}
    b = {r["k"]: r["split_id"] for r in split.assign(keys.repartition(7), "k", 42).collect()}
    assert a == b
    assert all(a[k] == (1 if _u(42, k) < 0.8 else 2) for k in a)
    more = spark.range(0, 3000).withColumnRenamed("id", "k")
    c = {r["k"]: r["split_id"] for r in split.assign(more, "k", 42).collect()}
    assert all(c[k] == a[k] for k in a)


def test_exact_split_sizes(spark):
    keys = spark.range(0, 1001).withColumnRenamed("id", "k")
    rows = split.assign_exact(keys.repartition(5), "k", 42).collect()
    ones = sorted(r["k"] for r in rows if r["split_id"] == 1)
    assert len(ones) == math.floor(0.8 * 1001 + 0.5)
    expected = sorted(range(1001), key=lambda k: (int(hashlib.md5(f"42:{k}".encode()).hexdigest()[:8], 16), k))
    assert ones == sorted(expected[:len(ones)])


def test_split_counts_zero_filled(spark):
    splits = spark.createDataFrame([(1, 1), (2, 1)], "cust_id long, split_id int")
    assert sorted(tuple(r) for r in split.counts(splits).collect()) == [(1, 2), (2, 0)]


def test_exact_median_with_a_hot_value(spark):
    from pyspark.sql import functions as F
    import numpy as np
    # a third of all rows share one value, the rest are spread out
    df = (spark.range(0, 200_000, numPartitions=8)
               .select(F.when(F.col("id") % 3 == 0, F.lit(0.25))
                        .otherwise(F.sin(F.col("id").cast("double"))).alias("x"))).cache()
    values = np.array([r[0] for r in df.collect()])
    n = len(values)
    s = np.sort(values)
    expected = (s[n // 2 - 1] + s[n // 2]) / 2
    got = quantiles.select_ranks(df, "x", [n // 2, n // 2 + 1], max_band=1000, accuracy=1000)
    assert (got[0] + got[1]) / 2 == expected
    low = quantiles.select_ranks(df, "x", [7], max_band=1000, accuracy=1000)
    assert low == [s[6]]
    df.unpersist()
