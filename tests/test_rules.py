"""Rules that results must keep when rows are added, delivered again or come with null groups."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from riskloom.operators import binning, metrics, prepare
from riskloom.operators.challenger import lowest_share_flag
from riskloom.operators.logit import fit_logit
from riskloom.plans.cards import expected_permuted_auc
from riskloom.sources import ingest, sinks


def auc(rows):
    bads, goods = [s for s, y in rows if y], [s for s, y in rows if not y]
    return sum((b < g) + (b == g) / 2 for b in bads for g in goods) / len(bads) / len(goods)


def test_expected_auc_is_the_mean_over_random_permutations(spark):
    rnd = random.Random(7)
    rows = [(rnd.randrange(40), rnd.choice([0, 10, 25]), int(rnd.random() < 0.4)) for _ in range(60)]
    rows = [(rest + pts, pts, y) for rest, pts, y in rows]
    got = expected_permuted_auc(spark.createDataFrame(rows, "score int, pts int, bad int"), "score", {"f": "pts"}).first()
    total, points = 0.0, [p for _, p, _ in rows]
    for _ in range(3000):
        rnd.shuffle(points)
        total += auc([(s - own + new, y) for (s, own, y), new in zip(rows, points)])
    assert got["feature"] == "f" and got["auc"] == pytest.approx(total / 3000, abs=0.01)


def test_a_fit_that_does_not_converge_is_an_error(spark):
    separated = spark.createDataFrame([(float(i), int(i > 20)) for i in range(40)], "x double, bad int")
    with pytest.raises(ArithmeticError):
        fit_logit(separated, ["x"], max_iter=3)


def test_added_applications_move_no_customer(spark):
    ids = spark.range(1, 5001).select(F.col("id").alias("customer_id"), F.lit("2023-05-01").cast("timestamp_ntz").alias("submitted_at"))
    few, many = ({r[0]: r[1] for r in prepare.assign_parts(d).select("customer_id", "part").collect()} for d in (ids.where("customer_id % 3 = 0"), ids))
    assert all(many[c] == part for c, part in few.items())
    assert abs(sum(p == "test" for p in many.values()) / len(many) - 0.3) < 0.01


def test_null_is_a_group_of_its_own(spark):
    rows = [(g, s, y) for g in (None, "a") for s, y in ((1, 1), (2, 0), (3, 1), (4, 0))]
    got = {r["g"]: r["auc"] for r in metrics.ks_auc(spark.createDataFrame(rows, "g string, s int, bad int"), "s", "bad", ["g"]).collect()}
    assert got == {None: 0.75, "a": 0.75}


def test_rare_levels_are_only_in_the_pooled_bin(spark):
    rows = [("a", 0)] * 60 + [("b", 1)] * 37 + [("c", 1), ("d", 0), ("e", 0)]
    bins = binning.bin_categories(spark.createDataFrame(rows, "city string, bad int"), ["city"])
    assert set(bins["city"].levels) == {"a", "b", "other"}


def test_share_of_rows_is_exact(spark):
    df = spark.createDataFrame([("p", i, float(i)) for i in range(90)], "part string, id int, pd double")
    assert lowest_share_flag(df, ["part"], "pd", "id", 0.7, "approved").where("approved").count() == 63


def test_csv_values_may_hold_line_breaks(spark, tmp_path):
    (tmp_path / "s.csv").write_text('a,b\n1,"two\nlines, ""quoted"""\n2,x\n')
    got = ingest.load_sample(spark, str(tmp_path / "s.csv"), "csv", spark.createDataFrame([], "a int, b string").schema)
    assert sorted(map(tuple, got.collect())) == [(1, 'two\nlines, "quoted"'), (2, "x")]


def test_a_large_month_is_written_by_several_tasks(spark, tmp_path):
    df = spark.range(200_000).select("id", F.sha2(F.col("id").cast("string"), 256).alias("x"), F.lit("2024-01").alias("m"))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    try:
        sinks.write_partitions(df, str(tmp_path / "t"), ["m"])
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert len([f for f in os.listdir(tmp_path / "t" / "m=2024-01") if f.endswith(".parquet")]) > 1


def test_a_corrected_delivery_leaves_each_application_in_one_place(spark, tiny, tmp_path):
    apps = spark.read.parquet(f"{tiny}/applications.parquet")
    spark.read.parquet(f"{tiny}/products.parquet").write.parquet(str(tmp_path / "in" / "products.parquet"))
    target = str(tmp_path / "in" / "applications.parquet")
    apps.withColumn("amount", F.lit(-1.0)).write.parquet(target)
    assert ingest.ingest_applications(spark, str(tmp_path / "in"), str(tmp_path / "out")).count() == 0
    apps.withColumn("amount", F.lit(5.0)).write.mode("overwrite").parquet(target)
    spark.catalog.refreshByPath(target)
    valid = ingest.ingest_applications(spark, str(tmp_path / "in"), str(tmp_path / "out")).count()
    table = spark.read.parquet(ingest.default_path(spark, "applications", str(tmp_path / "out"), str(tmp_path / "in")) + "/applications")
    assert valid > 0 and table.count() == table.select("app_id").distinct().count() == apps.select("app_id").distinct().count()
