"""Binning, WOE and IV: definitions checked on small frames."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from riskloom.operators import binning as bn
from riskloom.operators import encoding as enc
from riskloom.operators import selection as sel


def _brute_cuts(values, n):
    xs = sorted(values)
    cuts = []
    for i in range(1, n):
        k = next(j for j, _ in enumerate(xs) if (j + 1) / len(xs) >= i / n)
        cuts.append(xs[k])
    return sorted({c for c in cuts if c > xs[0]})


def test_exact_quantile_cuts(spark):
    rnd = random.Random(3)
    vals = [float(rnd.choice([1, 2, 2, 3, 5, 8, 13, 21])) for _ in range(300)] + [None, float("nan"), -1.0]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    bins = bn.bin_quantile(df, ["x"], 10, {"x": [-1.0]})
    regular = [v for v in vals if v is not None and not math.isnan(v) and v != -1.0]
    assert bins["x"].cuts == _brute_cuts(regular, 10)
    assert bins["x"].has_missing and bins["x"].present_specials == [-1.0]


def test_every_value_gets_one_bin(spark):
    df = spark.createDataFrame([(float(i % 17) if i % 11 else None,) for i in range(200)], "x double")
    bins = bn.bin_quantile(df, ["x"], 5, {})
    ids = [r["bin_id"] for r in bn.apply_bins(df, bins, keep=[]).collect()]
    assert len(ids) == 200 and None not in ids
    assert set(ids) <= set(bins["x"].bin_ids())


def test_woe_and_iv_with_empty_class_adjustment(spark):
    # bin 0: 30 goods 10 bads; bin 1: 20 goods 0 bads (adjusted by 0.5)
    rows = [(0.0, 0)] * 30 + [(0.0, 1)] * 10 + [(5.0, 0)] * 20
    df = spark.createDataFrame(rows, "x double, bad int")
    bins = {"x": bn.manual_bins("x", [1.0])}
    stats = {r["bin_id"]: r for r in enc.bin_stats(df, bins, "bad").collect()}
    tg, tb = 50, 10
    w0 = math.log((10 / tb) / (30 / tg))
    w1 = math.log((0.5 / tb) / (20.5 / tg))
    assert abs(stats[0]["woe"] - w0) < 1e-12 and abs(stats[1]["woe"] - w1) < 1e-12
    iv = sel.information_value(enc.bin_stats(df, bins, "bad")).first()["iv"]
    assert abs(iv - ((10 / tb - 30 / tg) * w0 + (0.5 / tb - 20.5 / tg) * w1)) < 1e-12
    assert iv >= 0


def test_chimerge_respects_limits(spark):
    rnd = random.Random(5)
    rows = [(float(x), 1 if rnd.random() < x / 150 else 0) for x in range(100) for _ in range(5)]
    df = spark.createDataFrame(rows, "x double, bad int")
    bins, _ = bn.supervised_bins(df, ["x"], "bad", "chimerge")
    assert 1 <= len(bins["x"].cuts) + 1 <= 6
    counts = bn.apply_bins(df, bins, keep=[]).groupBy("bin_id").count().collect()
    assert min(r["count"] for r in counts) >= 0.05 * len(rows)
    assert sum(r["count"] for r in counts) == len(rows)


def test_monotonic_bins_are_monotone(spark):
    rnd = random.Random(9)
    rows = [(float(x), 1 if rnd.random() < 0.05 + x / 300 else 0) for x in range(200) for _ in range(4)]
    df = spark.createDataFrame(rows, "x double, bad int")
    bins, extra = bn.supervised_bins(df, ["x"], "bad", "monotonic")
    stats = sorted(enc.bin_stats(df, bins, "bad").filter(F.col("bin_id") >= 0).collect(), key=lambda r: r["bin_id"])
    rates = [r["bad_rate"] for r in stats]
    up = all(a <= b for a, b in zip(rates, rates[1:]))
    down = all(a >= b for a, b in zip(rates, rates[1:]))
    assert (up and extra["x"] == "up") or (down and extra["x"] == "down")


def test_counted_values_give_the_bins_of_the_rows(spark):
    values = [None, float("nan"), -1.0, *[float(i * i % 37) for i in range(500)]]
    df = spark.createDataFrame([(v, "xyz"[i % 3] if i % 7 else None) for i, v in enumerate(values)], "v double, level string")
    counts = bn.value_counts(df, ["v", "level"], {"v": [-1.0]}, ["level"])
    assert counts.filter("feature = 'v'").count() < 40
    empty = df.limit(0)
    assert bn.bin_quantile(empty, ["v"], 7, {"v": [-1.0]}, counts=counts) == bn.bin_quantile(df, ["v"], 7, {"v": [-1.0]})
    assert bn.level_bins(empty, ["level"], counts) == bn.level_bins(df, ["level"])
