"""Exact quantiles and cumulative counts without one task per group.

A window ordered by value over a whole feature would put every distinct value
of that feature into a single task. Instead, distinct values are counted,
split into value ranges by an approximate quantile pass, and the exact running
count is the running count within a range plus the broadcast total of the
ranges below it. Only per-range totals (groups x ranges rows) and the final
cut values (groups x quantiles) ever reach the driver.

Quantile definition used throughout: the p-quantile is the smallest value
whose cumulative share of the values reaches p, without interpolation, so
equal values always fall on the same side of a cut.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Number of value ranges per group used to spread the running-count work.
RANGES = 256


def join_groups(df: DataFrame, groups: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join one row per group to ``df``; null is a group like any other."""
    renamed = groups.withColumnsRenamed({k: f"_group_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"_group_{k}")) for k in keys]
    return df.join(F.broadcast(renamed), same, how).drop(*[f"_group_{k}" for k in keys])


def running_sums(df: DataFrame, group_cols: list[str], order_col: str, measures: list[str],
                 ranges: int = RANGES) -> DataFrame:
    """Inclusive running sums of ``measures`` per group in ``order_col`` order.

    ``df`` must hold one row per group and distinct ``order_col`` value (an
    aggregate). Returns those rows with ``cum_<m>`` and ``total_<m>`` per
    measure. The work is spread over ``ranges`` value ranges per group: the
    running sum inside a range plus the broadcast totals of earlier ranges.
    """
    if not group_cols:
        out = running_sums(df.withColumn("_all", F.lit(0)), ["_all"], order_col, measures, ranges)
        return out.drop("_all")
    probs = [i / ranges for i in range(1, ranges)]
    bounds = df.groupBy(*group_cols).agg(
        F.percentile_approx(order_col, probs, 10 * ranges).alias("_bounds"),
        *[F.sum(m).alias(f"total_{m}") for m in measures])
    tagged = join_groups(df, bounds, group_cols).withColumn(
        "_range", F.size(F.array_distinct(F.filter("_bounds", lambda b: b < F.col(order_col))))).drop("_bounds")
    range_totals = tagged.groupBy(*group_cols, "_range").agg(*[F.sum(m).alias(f"_rt_{m}") for m in measures])
    below = Window.partitionBy(*group_cols).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = range_totals.select(
        *group_cols, "_range",
        *[F.coalesce(F.sum(f"_rt_{m}").over(below), F.lit(0)).alias(f"_off_{m}") for m in measures])
    within = Window.partitionBy(*group_cols, "_range").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    joined = join_groups(tagged, offsets, group_cols + ["_range"])
    keep = [c for c in df.columns]
    return joined.select(
        *keep, *[F.col(f"total_{m}") for m in measures],
        *[(F.col(f"_off_{m}") + F.sum(m).over(within)).alias(f"cum_{m}") for m in measures])


def cumulative_counts(df: DataFrame, group_cols: list[str], value_col: str,
                      weight_col: str | None = None, ranges: int = RANGES) -> DataFrame:
    """Per group and distinct value: ``n`` (count or weight), ``cum`` and ``total``.

    ``cum`` counts the rows with a value less than or equal to this one in
    the same group. Null values are ignored.
    """
    w = F.col(weight_col) if weight_col else F.lit(1)
    counts = (df.filter(F.col(value_col).isNotNull())
              .groupBy(*group_cols, value_col).agg(F.sum(w).alias("n")))
    rs = running_sums(counts, group_cols, value_col, ["n"], ranges)
    return rs.select(*group_cols, value_col, "n", F.col("total_n").alias("total"), F.col("cum_n").alias("cum"))


def quantile_cuts_frame(df: DataFrame, group_cols: list[str], value_col: str, q: int,
                        weight_col: str | None = None) -> DataFrame:
    """Distinct cut values for ``q`` equal shares, as a DataFrame ``group, cut``.

    Cut i (1..q-1) is the smallest value whose cumulative share reaches i/q;
    repeated cuts collapse and a cut equal to the minimum is dropped.
    Integer arithmetic keeps the comparison exact.
    """
    cc = cumulative_counts(df, group_cols, value_col, weight_col)
    prev = F.col("cum") - F.col("n")
    first_i = F.floor(prev * q / F.col("total")) + 1
    last_i = F.least(F.lit(q - 1), F.floor(F.col("cum") * q / F.col("total")))
    if cc.schema["n"].dataType == T.LongType():  # counts, not weights
        first_i = F.expr(f"(cum - n) * {q} div total") + 1
        last_i = F.least(F.lit(q - 1), F.expr(f"cum * {q} div total"))
    return cc.filter((first_i <= last_i) & (prev > 0)).select(*group_cols, F.col(value_col).alias("cut"))


def quantile_cuts(df: DataFrame, group_cols: list[str], value_col: str, q: int,
                  weight_col: str | None = None) -> dict[tuple, list[float]]:
    """Cut values per group (see :func:`quantile_cuts_frame`), collected."""
    rows = quantile_cuts_frame(df, group_cols, value_col, q, weight_col).collect()
    out: dict[tuple, list[float]] = {}
    for r in rows:
        out.setdefault(tuple(r[c] for c in group_cols), []).append(float(r["cut"]))
    return {k: sorted(v) for k, v in out.items()}


def exact_quantiles_frame(df: DataFrame, group_cols: list[str], value_col: str,
                          probs: list[float]) -> DataFrame:
    """``group, p_index, value``: the smallest value whose cumulative share reaches each p."""
    cc = cumulative_counts(df, group_cols, value_col)
    hits = []
    for i, p in enumerate(probs):
        fr = Fraction(p).limit_denominator(100000)
        num, den = fr.numerator, fr.denominator
        hit = F.expr(f"cum * {den} >= {num} * total AND (cum - n) * {den} < {num} * total")
        hits.append(F.when(hit, F.lit(i)))
    return cc.select(*group_cols, F.col(value_col).alias("value"),
                     F.explode(F.filter(F.array(*hits), lambda v: v.isNotNull())).alias("p_index"))


def exact_quantiles(df: DataFrame, group_cols: list[str], value_col: str,
                    probs: list[float]) -> dict[tuple, list]:
    """Per group, the list of exact quantiles for ``probs`` (None when a group has no values)."""
    rows = exact_quantiles_frame(df, group_cols, value_col, probs).collect()
    out: dict[tuple, list] = {}
    for r in rows:
        key = tuple(r[c] for c in group_cols)
        out.setdefault(key, [None] * len(probs))[r["p_index"]] = r["value"]
    return out
