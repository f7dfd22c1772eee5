"""Points cards: scaling, scoring, reasons, storage, reject inference.

Scaling: ``factor = pdo / ln 2`` and ``offset = base - factor * ln(odds)``
with odds as good to bad. Base points are ``offset - factor * intercept`` and
a bin's points ``-factor * coef * woe``. ``PD = 1 / (1 + exp((score -
offset) / factor))``. A higher score is safer.

A card is a small table, so scoring is one projection of literal ``CASE``
expressions over the input rows: no join, no shuffle and no Python per row,
and it accepts a streaming DataFrame unchanged.
"""

from __future__ import annotations

import json
import math
import os
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.operators.binning import Bins, FeatureBins

GRADES = (("A", 660), ("B", 620), ("C", 580), ("D", 540))  # grade and its lowest score; below is 'E'
BASE_FEATURE = "_base"

CARD_SCHEMA = T.StructType([
    T.StructField("feature", T.StringType()), T.StructField("bin_id", T.IntegerType()),
    T.StructField("kind", T.StringType()), T.StructField("lo", T.DoubleType()), T.StructField("hi", T.DoubleType()),
    T.StructField("levels", T.ArrayType(T.StringType())), T.StructField("woe", T.DoubleType()),
    T.StructField("coef", T.DoubleType()), T.StructField("points", T.DoubleType()),
    T.StructField("meta", T.StringType()),
])


@dataclass
class Scaling:
    base: float = 600.0
    odds: float = 50.0
    pdo: float = 20.0

    @property
    def factor(self) -> float:
        return self.pdo / math.log(2)

    @property
    def offset(self) -> float:
        return self.base - self.factor * math.log(self.odds)


@dataclass
class PointsCard:
    bins: Bins
    woe: dict                      # feature -> {bin_id: woe}
    coefs: dict                    # feature -> coefficient
    intercept: float
    scaling: Scaling = field(default_factory=Scaling)

    @property
    def features(self) -> list[str]:
        return [f for f in self.coefs]

    @property
    def base_points(self) -> float:
        return self.scaling.offset - self.scaling.factor * self.intercept

    def bin_points(self, feature: str) -> dict:
        """``{bin_id: points}`` over every fitted bin of the feature."""
        c = self.coefs[feature]
        w = self.woe.get(feature, {})
        return {b: -self.scaling.factor * c * w.get(b, 0.0) for b in self.bins[feature].bin_ids()}

    def rows(self) -> list[dict]:
        out = []
        for f in self.features:
            pts = self.bin_points(f)
            for r in self.bins[f].rows():
                b = r["bin_id"]
                out.append(dict(r, woe=self.woe.get(f, {}).get(b, 0.0), coef=self.coefs[f], points=pts[b]))
        out.append(dict(feature=BASE_FEATURE, bin_id=None, kind="base", lo=None, hi=None, levels=None,
                        woe=None, coef=self.intercept, points=self.base_points))
        return out

    def frame(self, spark: SparkSession) -> DataFrame:
        rows = [dict(r, meta=None) for r in self.rows()]
        return spark.createDataFrame(rows, CARD_SCHEMA)

    # -- scoring -----------------------------------------------------------
    def points_expr(self, feature: str, col: Column | None = None) -> Column:
        """Points of a feature value; a value without a fitted bin gets 0."""
        return self.bins[feature].value_expr(self.bin_points(feature), 0.0, col)

    def score_expr(self) -> Column:
        total = F.lit(float(self.base_points))
        for f in self.features:
            total = total + self.points_expr(f)
        return total

    def pd_expr(self, score: Column) -> Column:
        s = self.scaling
        return F.lit(1.0) / (F.lit(1.0) + F.exp((score - F.lit(s.offset)) / F.lit(s.factor)))

    def score(self, df: DataFrame, keep: list[str], points: bool = False) -> DataFrame:
        """Add ``score``, ``pd`` and ``grade`` (and per-feature points) to the rows."""
        score = self.score_expr()
        cols = [*keep, score.alias("score")]
        if points:
            cols += [self.points_expr(f).alias(f"points_{f}") for f in self.features]
        scored = df.select(*cols)
        return scored.withColumn("pd", self.pd_expr(F.col("score"))).withColumn("grade", grade_expr(F.col("score")))

    def reasons_expr(self, k: int = 3) -> Column:
        """Top ``k`` features by points lost against their best bin, as an array of ``(loss, feature)``.

        Largest loss first, feature name first on ties; only positive losses count.
        """
        items = []
        for f in self.features:
            pts = self.bin_points(f)
            best = max(pts.values()) if pts else 0.0
            loss = F.lit(float(best)) - self.points_expr(f)
            items.append(F.struct((-loss).alias("neg_loss"), F.lit(f).alias("feature")))
        if not items:
            return F.array().cast("array<struct<loss:double,feature:string>>")
        arr = F.sort_array(F.filter(F.array(*items), lambda s: s["neg_loss"] < 0))
        return F.transform(F.slice(arr, 1, k), lambda s: F.struct((-s["neg_loss"]).alias("loss"),
                                                                   s["feature"].alias("feature")))

    def reasons(self, df: DataFrame, keep: list[str], k: int = 3) -> DataFrame:
        """``keep..., reasons`` with the array of :meth:`reasons_expr`."""
        return df.select(*keep, self.reasons_expr(k).alias("reasons"))


def grade_expr(score: Column) -> Column:
    e = None
    for g, lo in GRADES:
        e = F.when(score >= lo, F.lit(g)) if e is None else e.when(score >= lo, F.lit(g))
    return e.otherwise(F.lit("E"))


# -- storage ----------------------------------------------------------------

def store_card(card: PointsCard, spark: SparkSession, path: str) -> None:
    """Write the card (every bin's bounds, levels, specials, WOE, coefficient, points and the scaling)."""
    meta = {
        "scaling": {"base": card.scaling.base, "odds": card.scaling.odds, "pdo": card.scaling.pdo},
        "features": {f: {"kind": b.kind, "cuts": b.cuts, "specials": b.specials, "has_missing": b.has_missing,
                         "present_specials": b.present_specials, "levels": b.levels, "has_range": b.has_range}
                     for f, b in card.bins.items() if f in card.coefs},
        "order": card.features,
        "intercept": card.intercept,
    }
    rows = [dict(r, meta=None) for r in card.rows()]
    rows.append(dict(feature="_meta", bin_id=None, kind="meta", lo=None, hi=None, levels=None, woe=None,
                     coef=None, points=None, meta=json.dumps(meta)))
    spark.createDataFrame(rows, CARD_SCHEMA).coalesce(1).write.mode("overwrite").parquet(path)


def read_card(spark: SparkSession, path: str) -> PointsCard:
    """Inverse of :func:`store_card`."""
    rows = spark.read.parquet(path).collect()
    meta = json.loads(next(r["meta"] for r in rows if r["feature"] == "_meta"))
    bins: Bins = {}
    for f, d in meta["features"].items():
        bins[f] = FeatureBins(feature=f, kind=d["kind"], cuts=[float(c) for c in d["cuts"]], specials=d["specials"],
                              has_missing=d["has_missing"], present_specials=d["present_specials"],
                              levels={k: int(v) for k, v in d["levels"].items()}, has_range=d["has_range"])
    woe: dict = {}
    coefs: dict = {}
    for r in rows:
        if r["feature"] in bins:
            woe.setdefault(r["feature"], {})[r["bin_id"]] = r["woe"]
            coefs[r["feature"]] = r["coef"]
    coefs = {f: coefs[f] for f in meta["order"]}
    sc = meta["scaling"]
    return PointsCard(bins, woe, coefs, float(meta["intercept"]), Scaling(sc["base"], sc["odds"], sc["pdo"]))


def infer_rejects(accepted: DataFrame, rejected_scored: DataFrame, odds_factor: float = 2.0,
                  id_col: str = "app_id", y: str = "bad") -> DataFrame:
    """Augment accepted rows with each reject as a weighted bad and a weighted good.

    ``rejected_scored`` carries the card's ``pd``; its odds of bad are
    multiplied by ``odds_factor``: ``p' = f p / (1 - p + f p)``.
    """
    acc = accepted.select(id_col, F.col(y).cast("int").alias(y), F.lit(1.0).alias("weight"),
                          F.lit("accepted").alias("source"))
    p = F.col("pd")
    pp = (F.lit(odds_factor) * p) / (F.lit(1.0) - p + F.lit(odds_factor) * p)
    rej = (rejected_scored.select(id_col, pp.alias("_p"))
           .select(id_col, F.explode(F.array(F.struct(F.lit(1).alias(y), F.col("_p").alias("weight")),
                                             F.struct(F.lit(0).alias(y), (1 - F.col("_p")).alias("weight")))).alias("_r"))
           .select(id_col, F.col(f"_r.{y}").alias(y), F.col("_r.weight").alias("weight"), F.lit("rejected").alias("source")))
    return acc.unionByName(rej)


def card_path(root: str, name: str) -> str:
    return os.path.join(root, name)
