"""Validation and monitoring metrics.

KS and AUC first aggregate rows to one row per group and distinct score, then
take running sums over those (see :func:`riskloom.functions.quantiles.running_sums`),
so no window ever spans raw rows. Bad is the positive class and a higher
score is safer; pass ``higher_is_riskier=True`` for PD inputs.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.quantiles import join_groups, quantile_cuts, running_sums


def score_distribution(df: DataFrame, score: str, y: str, by: list[str]) -> DataFrame:
    """Goods and bads per group and distinct score, with running and total counts."""
    dist = (df.filter(F.col(y).isNotNull() & F.col(score).isNotNull())
            .groupBy(*by, score).agg(F.sum(F.when(F.col(y) == 1, 1).otherwise(0)).cast("long").alias("bads"),
                                     F.sum(F.when(F.col(y) == 0, 1).otherwise(0)).cast("long").alias("goods")))
    return running_sums(dist, by, score, ["bads", "goods"])


def ks_auc(df: DataFrame, score: str, y: str = "bad", by: list[str] | None = None,
           higher_is_riskier: bool = False) -> DataFrame:
    """Per group: ``n, bads, ks, at_score, auc, gini``.

    KS is the largest gap between the cumulative bad and good shares walking
    scores upwards; ``at_score`` is the lowest score reaching it. AUC is the
    chance that a random bad looks riskier than a random good, ties counting
    one half. Groups with one class get nulls.
    """
    by = list(by or [])
    groups = by or ["_all"]
    src = df if by else df.withColumn("_all", F.lit(0))
    src = src.withColumn("_s", -F.col(score) if higher_is_riskier else F.col(score))
    sd = score_distribution(src, "_s", y, groups)
    gap = F.abs(F.try_divide(F.col("cum_bads"), F.col("total_bads"))
                - F.try_divide(F.col("cum_goods"), F.col("total_goods")))
    # pairs where the bad has the lower (riskier) score, plus half of ties
    auc_term = F.col("bads") * ((F.col("total_goods") - F.col("cum_goods")) + 0.5 * F.col("goods"))
    rows = sd.select(*groups, "_s", "total_bads", "total_goods", gap.alias("_gap"), auc_term.alias("_auc"))
    per = rows.groupBy(*groups).agg(
        F.first("total_bads").alias("bads"), F.first("total_goods").alias("_goods"),
        F.sum("_auc").alias("_auc_sum"), F.max("_gap").alias("_ks"))
    at = (join_groups(rows, per.select(*groups, "_ks"), groups)
          .filter(F.col("_gap") >= F.col("_ks") - 1e-12)
          .groupBy(*groups).agg(F.min("_s").alias("_at")))
    agg = join_groups(per, at, groups, "left")
    one_class = (F.col("bads") == 0) | (F.col("_goods") == 0)
    auc = F.when(~one_class, F.try_divide(F.col("_auc_sum"), F.col("bads") * F.col("_goods")))
    at_score = -F.col("_at") if higher_is_riskier else F.col("_at")
    return agg.select(*by, (F.col("bads") + F.col("_goods")).cast("long").alias("n"),
                      F.col("bads").cast("long").alias("bads"),
                      F.when(~one_class, F.col("_ks")).alias("ks"), F.when(~one_class, at_score).alias("at_score"),
                      auc.alias("auc"), (2 * auc - 1).alias("gini"))


def band_expr(cuts: list, col: Column, first: int = 1) -> Column:
    """Band number of a value for sorted ``cuts`` (ranges ``[lo, hi)``), numbered from ``first``."""
    e = None
    for i, c in enumerate(cuts):
        cond = col < F.lit(float(c))
        e = F.when(cond, F.lit(first + i)) if e is None else e.when(cond, F.lit(first + i))
    last = F.lit(first + len(cuts))
    return last if e is None else e.otherwise(last)


def gains_table(df: DataFrame, score: str, y: str = "bad", n: int = 10) -> DataFrame:
    """Counts, bad rate, odds, lift and cumulative bad capture per score band, plus a total row (band 0)."""
    rows = df.filter(F.col(y).isNotNull() & F.col(score).isNotNull())
    cuts = quantile_cuts(rows, [], score, n).get((), [])
    banded = rows.withColumn("band", band_expr(cuts, F.col(score)))
    per = banded.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(y)).cast("long").alias("bads"))
    tot = per.agg(F.sum("n").alias("n"), F.sum("bads").alias("bads")).withColumn("band", F.lit(0))
    both = per.unionByName(tot.select("band", "n", "bads"))
    edges = [None] + cuts + [None]
    bounds = df.sparkSession.createDataFrame([(i + 1, edges[i], edges[i + 1]) for i in range(len(cuts) + 1)],
                                             "band int, lo double, hi double")
    both = both.join(F.broadcast(bounds), "band", "left")
    allw = Window.partitionBy()
    overall = F.max(F.when(F.col("band") == 0, F.col("bads") / F.col("n"))).over(allw)
    total_bads = F.max(F.when(F.col("band") == 0, F.col("bads"))).over(allw)
    upto = Window.orderBy("band").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = F.sum(F.when(F.col("band") > 0, F.col("bads")).otherwise(0)).over(upto)
    bad_rate = F.col("bads") / F.col("n")
    return both.select(
        F.col("band").cast("int").alias("band"), "lo", "hi", F.col("n").cast("long").alias("n"), "bads",
        (F.col("n") - F.col("bads")).cast("long").alias("goods"), bad_rate.alias("bad_rate"),
        F.when(F.col("bads") > 0, (F.col("n") - F.col("bads")) / F.col("bads")).alias("odds"),
        F.try_divide(bad_rate, overall).alias("lift"),
        F.when(F.col("band") == 0, F.lit(1.0)).otherwise(F.try_divide(cum, total_bads)).alias("cum_bad_capture"))


def cutoff_table(df: DataFrame, score: str, cutoffs: list, y: str = "bad", gain: float = 1.0,
                 loss: float = 5.0) -> DataFrame:
    """Per cutoff (approve when score >= cutoff): approval, confusion counts, precision, recall, profit.

    One aggregate over the score histogram computes the counts of every
    cutoff at once; the rows are then turned into one row per cutoff.
    """
    rows = df.filter(F.col(y).isNotNull() & F.col(score).isNotNull())
    hist = rows.groupBy(score).agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(y)).alias("b"))
    aggs = [F.sum("n").alias("total")]
    for i, c in enumerate(cutoffs):
        app = F.col(score) >= F.lit(c)
        aggs += [F.sum(F.when(app, F.col("n")).otherwise(0)).alias(f"a{i}"),
                 F.sum(F.when(app, F.col("b")).otherwise(0)).alias(f"fn{i}"),
                 F.sum(F.when(~app, F.col("b")).otherwise(0)).alias(f"tp{i}"),
                 F.sum(F.when(~app, F.col("n") - F.col("b")).otherwise(0)).alias(f"fp{i}")]
    per = hist.agg(*aggs)
    items = [F.struct(F.lit(int(c)).alias("cutoff"), F.col(f"a{i}").alias("approved"), F.col(f"fn{i}").alias("fn"),
                      F.col(f"tp{i}").alias("tp"), F.col(f"fp{i}").alias("fp")) for i, c in enumerate(cutoffs)]
    per = per.select("total", F.explode(F.array(*items)).alias("_c")).select("total", "_c.*")
    tn = F.col("approved") - F.col("fn")
    return per.select(
        F.col("cutoff").cast("int").alias("cutoff"), F.col("approved").cast("long").alias("approved"),
        (F.col("approved") / F.col("total")).alias("approval_rate"),
        F.when(F.col("approved") > 0, F.col("fn") / F.col("approved")).alias("approved_bad_rate"),
        F.col("tp").cast("long").alias("tp"), F.col("fp").cast("long").alias("fp"),
        F.col("fn").cast("long").alias("fn"), tn.cast("long").alias("tn"),
        F.try_divide(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        F.try_divide(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall"),
        (gain * tn - loss * F.col("fn")).cast("double").alias("profit"))


def calibration_table(df: DataFrame, pd_col: str, y: str = "bad", n: int = 10) -> DataFrame:
    """Expected against observed bads per PD band; the total row holds Brier and Hosmer-Lemeshow."""
    rows = df.filter(F.col(y).isNotNull() & F.col(pd_col).isNotNull())
    cuts = quantile_cuts(rows, [], pd_col, n).get((), [])
    banded = rows.withColumn("band", band_expr(cuts, F.col(pd_col)))
    per = banded.groupBy("band").agg(
        F.count(F.lit(1)).alias("n"), F.sum(pd_col).alias("expected"), F.sum(F.col(y)).cast("long").alias("observed"),
        F.sum((F.col(pd_col) - F.col(y)) ** 2).alias("_sq"))
    per = per.withColumn("mean_pd", F.col("expected") / F.col("n"))
    hl_term = F.try_divide((F.col("observed") - F.col("expected")) ** 2, F.col("expected") * (1 - F.col("mean_pd")))
    tot = per.agg(F.sum("n").alias("n"), F.sum("expected").alias("expected"), F.sum("observed").alias("observed"),
                  F.sum("_sq").alias("_sq"), F.sum(hl_term).alias("hl"))
    bands = per.select(F.col("band").cast("int").alias("band"), F.col("n").cast("long").alias("n"), "expected",
                       F.col("observed").cast("long").alias("observed"), "mean_pd",
                       (F.col("observed") / F.col("n")).alias("bad_rate"),
                       F.lit(None).cast("double").alias("brier"), F.lit(None).cast("double").alias("hl"))
    total = tot.select(F.lit(0).alias("band"), F.col("n").cast("long").alias("n"), "expected",
                       F.col("observed").cast("long").alias("observed"), (F.col("expected") / F.col("n")).alias("mean_pd"),
                       (F.col("observed") / F.col("n")).alias("bad_rate"), (F.col("_sq") / F.col("n")).alias("brier"), "hl")
    return bands.unionByName(total)


def psi_terms(base_shares: dict, current_shares: DataFrame, keys: list[str], by: list[str],
              floor: float = 0.0001) -> DataFrame:
    """PSI term per bin: ``(a - e) * ln(a / e)`` with shares floored at ``floor``.

    ``base_shares`` maps a tuple of ``keys`` values to the base share (it is
    small: bins of the base sample). ``current_shares`` has ``by..., keys...,
    share``. Every base bin appears in every ``by`` group (share 0 when
    absent) and bins seen only in a group get a base share of 0.
    """
    schema = current_shares.schema
    items = [F.struct(*[F.lit(v).cast(schema[k].dataType).alias(k) for k, v in zip(keys, key)],
                      F.lit(float(e)).alias("base_share")) for key, e in sorted(base_shares.items(), key=str)]
    groups = current_shares.select(*by).distinct()
    base = (groups.select(*by, F.explode(F.array(*items)).alias("_b")).select(*by, "_b.*")
            if items else current_shares.select(*by, *keys).limit(0).withColumn("base_share", F.lit(0.0)))
    full = base.join(current_shares, by + keys, "full_outer")
    e = F.greatest(F.coalesce(F.col("base_share"), F.lit(0.0)), F.lit(floor))
    a = F.greatest(F.coalesce(F.col("share"), F.lit(0.0)), F.lit(floor))
    return full.select(*by, *keys, F.coalesce(F.col("base_share"), F.lit(0.0)).alias("base_share"),
                       F.coalesce(F.col("share"), F.lit(0.0)).alias("share"), ((a - e) * F.log(a / e)).alias("psi"))


def shares(df: DataFrame, keys: list[str], by: list[str], out: str = "share") -> DataFrame:
    """Row share of each ``keys`` cell within its ``by`` group."""
    c = df.groupBy(*by, *keys).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*by) if by else Window.partitionBy()
    return c.select(*by, *keys, (F.col("_n") / F.sum("_n").over(w)).alias(out))


def swap_set(df: DataFrame, old_approve: Column, new_approve: Column, y: str = "bad") -> DataFrame:
    """Volumes and bad rates in the approve/decline cells of two decisions, with 'all' subtotals (a cube)."""
    cells = df.select(F.when(old_approve, "approve").otherwise("decline").alias("old"),
                      F.when(new_approve, "approve").otherwise("decline").alias("new"), F.col(y))
    cube = cells.cube("old", "new").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(y)).cast("long").alias("bads"))
    return cube.select(F.coalesce("old", F.lit("all")).alias("old"), F.coalesce("new", F.lit("all")).alias("new"),
                       "n", "bads", (F.col("bads") / F.col("n")).alias("bad_rate"))


def brier(df: DataFrame, pd_col: str, y: str = "bad") -> float:
    r = df.filter(F.col(y).isNotNull()).agg(F.avg((F.col(pd_col) - F.col(y)) ** 2)).first()[0]
    return float(r) if r is not None else math.nan
