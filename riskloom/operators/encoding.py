"""Bin statistics, weight of evidence and target encoding.

With ``b`` and ``g`` a bin's shares of all bads and all goods of its group,
``woe = ln(b / g)`` (positive is riskier) and the bin's information value
term is ``(b - g) * woe``. A bin lacking goods or bads gets 0.5 added to both
of its counts; the totals stay unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators.binning import Bins, apply_bins

STATS_COLUMNS = ["feature", "bin_id", "n", "good", "bad", "bad_rate", "woe", "iv"]


def woe_columns(good: Column, bad: Column, total_good: Column, total_bad: Column) -> tuple[Column, Column]:
    """``(woe, iv term)`` of a bin from its counts and the group totals."""
    lacking = (good == 0) | (bad == 0)
    g = F.when(lacking, good + 0.5).otherwise(good.cast("double"))
    b = F.when(lacking, bad + 0.5).otherwise(bad.cast("double"))
    bs, gs = F.try_divide(b, total_bad.cast("double")), F.try_divide(g, total_good.cast("double"))
    woe = F.when((good + bad) == 0, F.lit(0.0)).otherwise(F.log(bs / gs))
    return woe, (bs - gs) * woe


def bin_stats(df: DataFrame, bins: Bins, y: str = "bad", by: list[str] | None = None,
              weight: str | None = None) -> DataFrame:
    """Goods, bads, bad rate, WOE and IV term per feature bin (and ``by`` group).

    Rows with a null target are ignored. With ``weight`` the counts are
    weighted sums (``n``, ``good``, ``bad`` become doubles). Bins without
    rows in a group are omitted.
    """
    by = by or []
    keep = by + [y] + ([weight] if weight else [])
    binned = apply_bins(df.filter(F.col(y).isNotNull()), bins, keep=keep)
    w = F.col(weight) if weight else F.lit(1)
    counts = binned.groupBy(*by, "feature", "bin_id").agg(
        F.sum(w).alias("n"),
        F.sum(F.when(F.col(y) == 0, w).otherwise(0)).alias("good"),
        F.sum(F.when(F.col(y) == 1, w).otherwise(0)).alias("bad"))
    if not weight:
        counts = counts.select(*by, "feature", "bin_id", *[F.col(c).cast("long").alias(c) for c in ("n", "good", "bad")])
    grp = Window.partitionBy(*by, "feature")
    woe, iv = woe_columns(F.col("good"), F.col("bad"), F.sum("good").over(grp), F.sum("bad").over(grp))
    return counts.select(*by, "feature", F.col("bin_id").cast("int").alias("bin_id"), "n", "good", "bad",
                         (F.col("bad") / F.col("n")).alias("bad_rate"), woe.alias("woe"), iv.alias("iv"))


def woe_map(stats: DataFrame) -> dict:
    """``{feature: {bin_id: woe}}`` collected from a (small) statistics frame."""
    out: dict = {}
    for r in stats.select("feature", "bin_id", "woe").collect():
        out.setdefault(r["feature"], {})[r["bin_id"]] = float(r["woe"]) if r["woe"] is not None else 0.0
    return out


def woe_expr(bins: Bins, woe: dict, feature: str) -> Column:
    """WOE of a feature's value: its bin's training WOE, 0 for bins without training rows."""
    return bins[feature].value_expr(woe.get(feature, {}))


def encode_woe(df: DataFrame, bins: Bins, woe: dict, keep: list[str], prefix: str = "woe_") -> DataFrame:
    """Replace each feature with its bin's training WOE (a map-only projection)."""
    return df.select(*keep, *[woe_expr(bins, woe, f).alias(f"{prefix}{f}") for f in bins])


def encode_target(df: DataFrame, cols: list[str], y: str = "bad", fold_col: str = "fold",
                  smoothing: float = 20.0, id_col: str = "app_id", prefix: str = "te_") -> DataFrame:
    """Out-of-fold bad rate per level, shrunk toward the out-of-fold overall rate.

    For a row in fold f, with ``n`` and ``s`` the count and bads of its level
    outside f and ``p`` the bad rate of all rows outside f, the encoding is
    ``(s + smoothing * p) / (n + smoothing)``. A null level is its own level.
    The row's own label never enters its encoding.
    """
    rows = df.filter(F.col(y).isNotNull())
    fold_tot = rows.groupBy(fold_col).agg(F.count(F.lit(1)).alias("_fn"), F.sum(y).alias("_fs"))
    all_w = Window.partitionBy()
    fold_out = fold_tot.select(fold_col, (F.sum("_fn").over(all_w) - F.col("_fn")).alias("_on"),
                               (F.sum("_fs").over(all_w) - F.col("_fs")).alias("_os"))
    out = rows.select(id_col, fold_col, *cols, y).join(F.broadcast(fold_out), fold_col)
    for c in cols:
        lvl = F.coalesce(F.col(c).cast("string"), F.lit("\u0000null"))
        per = (rows.select(fold_col, lvl.alias("_lvl"), y)
               .groupBy("_lvl", fold_col).agg(F.count(F.lit(1)).alias("_ln"), F.sum(y).alias("_ls")))
        lw = Window.partitionBy("_lvl")
        per = per.select("_lvl", fold_col, (F.sum("_ln").over(lw) - F.col("_ln")).alias(f"_n_{c}"),
                         (F.sum("_ls").over(lw) - F.col("_ls")).alias(f"_s_{c}"))
        out = out.withColumn("_lvl", lvl).join(per, ["_lvl", fold_col], "left").drop("_lvl")
    p = F.col("_os") / F.col("_on")
    return out.select(
        id_col, F.col(fold_col).cast("int").alias(fold_col),
        *[((F.coalesce(F.col(f"_s_{c}"), F.lit(0)) + smoothing * p)
           / (F.coalesce(F.col(f"_n_{c}"), F.lit(0)) + smoothing)).alias(f"{prefix}{c}") for c in cols])
