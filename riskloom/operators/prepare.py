"""Sample preparation: normalising, de-duplicating, splitting, filling.

Statistics used to fill or clip (medians, modes, percentiles) are always
computed on training rows only and then applied to every row as literals,
so scoring rows never leak into the fitted values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.clean import code, finite, is_missing, level, whole_years
from riskloom.functions.quantiles import exact_quantiles
from riskloom.operators.ledger import as_date

NUMERIC_FEATURES = ["amount", "income", "debt_to_income", "employment_years", "inquiries_6m", "bureau_score"]
# Codes that mean "unknown" or "no record" rather than a measurement.
SPECIAL_VALUES = {"employment_years": [-1], "inquiries_6m": [-1], "bureau_score": [0]}
CATEGORICAL_FEATURES = ["housing", "channel", "product_code"]
PLACEHOLDER_BIRTH_DATE = "1900-01-01"


def distinct_applications(apps: DataFrame) -> DataFrame:
    """One row per ``app_id``: repeated deliveries are exact copies."""
    return apps.dropDuplicates(["app_id"])


def normalised_codes(df: DataFrame) -> DataFrame:
    """Product code upper case, channel and housing lower case, all trimmed; blanks null."""
    out = df
    if "product_code" in df.columns:
        out = out.withColumn("product_code", code("product_code"))
    for c in ("channel", "housing"):
        if c in df.columns:
            out = out.withColumn(c, level(c))
    return out


def application_features(apps: DataFrame, borrowers: DataFrame) -> DataFrame:
    """Model features of each distinct application, as known at submission.

    Adds ``age`` from the borrower's birth date (null when unknown or the
    placeholder date) and turns non-finite ratios into null. Special codes
    (-1, 0) are kept as they are.
    """
    base = normalised_codes(distinct_applications(apps))
    people = borrowers.select(
        "customer_id",
        F.when(F.col("birth_date") != as_date(PLACEHOLDER_BIRTH_DATE), F.col("birth_date")).alias("_birth"))
    joined = base.join(people, "customer_id", "left")
    return joined.select(
        "app_id", "customer_id", "submitted_at", "amount", "term_months",
        finite("income").alias("income"), "employment_years", "housing", "channel", "product_code",
        "inquiries_6m", "bureau_score", finite("debt_to_income").alias("debt_to_income"),
        whole_years("_birth", "submitted_at").alias("age"), "decision")


def in_test_part(customer: Column, test_share: float = 0.3) -> Column:
    """True for about ``test_share`` of the customers, by a fixed function of the id alone.

    Multiples of the golden ratio spread evenly over [0, 1), so any run of
    consecutive ids is split close to the asked share.
    """
    return F.pmod(F.pmod(customer, F.lit(1_000_000)) * 618_034, F.lit(1_000_000)) < round(test_share * 1_000_000)


def assign_parts(df: DataFrame, oot_from="2024-01-01", test_share: float = 0.3,
                 customer_col: str = "customer_id", time_col: str = "submitted_at") -> DataFrame:
    """Add ``oot`` and ``part``: 'oot' by date, else 'test' or 'train' by customer.

    All applications of a customer share a part, also when others are added.
    """
    oot = F.col(time_col) >= F.lit(as_date(oot_from)).cast("timestamp_ntz")
    part = F.when(oot, "oot").when(in_test_part(F.col(customer_col), test_share), "test").otherwise("train")
    return df.withColumn("oot", oot).withColumn("part", part)


def split_sample(apps: DataFrame, oot_from="2024-01-01", test_share: float = 0.3) -> DataFrame:
    """``app_id, customer_id, part`` for every distinct application."""
    rows = distinct_applications(apps).select("app_id", "customer_id", "submitted_at")
    return assign_parts(rows, oot_from, test_share).select("app_id", "customer_id", "part")


def dedupe_applications(apps: DataFrame, window_days: int = 30) -> DataFrame:
    """Drop an application when the same customer and product filed again soon after.

    Within a key (customer, canonical product code), an application is
    dropped if the next later one (greater ``submitted_at``, then ``app_id``)
    came at most ``window_days`` days after it. Applications are ordered within
    their day, and days through their first application, so one key with very
    many applications is spread over its days.
    """
    key = ["customer_id", "_product", "_day"]
    base = distinct_applications(apps).withColumn("_product", code("product_code")).withColumn("_day", F.to_date("submitted_at"))
    nxt = F.lead("submitted_at").over(Window.partitionBy(*key).orderBy("submitted_at", "app_id"))
    following = F.lead("_first").over(Window.partitionBy("customer_id", "_product").orderBy("_day"))
    days = base.groupBy(*key).agg(F.min("submitted_at").alias("_first")).select(
        *[F.col(k).alias(f"_of{k}") for k in key], following.alias("_following"))
    rows = base.withColumn("_next", nxt).join(days, [F.col(k).eqNullSafe(F.col(f"_of{k}")) for k in key])
    nxt = F.coalesce("_next", "_following")
    gap_ok = nxt.isNull() | (nxt > F.col("submitted_at") + F.expr(f"INTERVAL {int(window_days)} DAYS"))
    return rows.filter(gap_ok).select("app_id", "customer_id", "product_code", "submitted_at", "decision", "amount")


def apply_exclusions(df: DataFrame, rules: list[tuple[str, Column]], id_col: str = "app_id") -> tuple[DataFrame, DataFrame]:
    """Tag rows with the first rule they meet; return (tagged rows, waterfall).

    A rule whose condition is null does not exclude. The waterfall has one
    row per rule in order plus a final 'kept' row, with the distinct ids
    first excluded by the rule and those remaining after it.
    """
    tag = F.lit(None).cast("string")
    for name, cond in reversed(rules):
        tag = F.when(F.coalesce(cond, F.lit(False)), F.lit(name)).otherwise(tag)
    tagged = df.withColumn("excluded_by", tag)
    counts = tagged.groupBy("excluded_by").agg(F.countDistinct(id_col).alias("n"))
    order = {name: i + 1 for i, (name, _) in enumerate(rules)}
    spark = df.sparkSession
    steps = spark.createDataFrame([(i, name) for name, i in order.items()] + [(len(rules) + 1, "kept")],
                                  "step INT, rule STRING")
    keyed = counts.select(F.coalesce("excluded_by", F.lit("kept")).alias("rule"), "n")
    joined = steps.join(F.broadcast(keyed), "rule", "left").fillna(0, ["n"])
    total = F.sum("n").over(Window.partitionBy())
    running = F.sum("n").over(Window.orderBy("step").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    waterfall = joined.select(
        "step", "rule",
        F.when(F.col("rule") == "kept", F.lit(0)).otherwise(F.col("n")).cast("long").alias("excluded"),
        F.when(F.col("rule") == "kept", F.col("n")).otherwise(total - running).cast("long").alias("remaining"))
    return tagged, waterfall


def impute(train: DataFrame, df: DataFrame, numeric: list[str], categorical: list[str],
           id_col: str = "app_id", numeric_fill: str | float = "median") -> DataFrame:
    """Fill numeric features with their training median and categorical ones with the mode.

    ``numeric_fill`` may be ``"mean"`` or a number to fill in instead of the median.

    The median is the smallest value whose cumulative share of non-missing
    training values reaches one half; mode ties go to the first level
    alphabetically. NaN and infinities count as missing. Adds
    ``<feature>_missing`` flags (1 when the original value was missing).
    """
    fills: dict[str, object] = dict.fromkeys(numeric, numeric_fill)
    if numeric and numeric_fill == "mean":
        fills = train.agg(*[F.avg(finite(c)).alias(c) for c in numeric]).first().asDict()
    elif numeric and numeric_fill == "median":
        long = (train.select(F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), finite(c).alias("x"))
                                                for c in numeric])).alias("v"))
                .select("v.feature", "v.x").filter(F.col("x").isNotNull()))
        medians = exact_quantiles(long, ["feature"], "x", probs=[0.5])
        fills = {f: (medians.get((f,), [None]) or [None])[0] for f in numeric}
    elif numeric and isinstance(numeric_fill, str):
        raise ValueError(f"unknown fill {numeric_fill!r}")
    for c in categorical:
        top = (train.filter(F.col(c).isNotNull()).groupBy(c).count()
               .orderBy(F.desc("count"), F.asc(c)).limit(1).collect())
        fills[c] = top[0][0] if top else None
    out = [F.col(id_col)]
    for c in numeric:
        miss = is_missing(c)
        out.append(F.when(miss, F.lit(fills[c])).otherwise(F.col(c)).cast(df.schema[c].dataType).alias(c))
    for c in categorical:
        out.append(F.coalesce(F.col(c), F.lit(fills[c])).alias(c))
    for c in numeric:
        out.append(is_missing(c).cast("int").alias(f"{c}_missing"))
    for c in categorical:
        out.append(F.col(c).isNull().cast("int").alias(f"{c}_missing"))
    return df.select(*out)


def cap_outliers(train: DataFrame, df: DataFrame, cols: list[str], lo: float = 0.01, hi: float = 0.99,
                 special: dict | None = None, id_col: str = "app_id") -> DataFrame:
    """Clip features to their training ``lo`` and ``hi`` percentiles.

    Percentiles skip missing and special values, and those values are
    returned unchanged (non-finite as null); ``F.least``/``F.greatest`` are
    guarded so they never fill a null.
    """
    special = special or {}

    def regular(c):
        x = finite(c)
        sp = special.get(c, [])
        return F.when(x.isin(sp), F.lit(None)).otherwise(x) if sp else x

    long = (train.select(F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), regular(c).alias("x"))
                                            for c in cols])).alias("v"))
            .select("v.feature", "v.x").filter(F.col("x").isNotNull()))
    bounds = exact_quantiles(long, ["feature"], "x", probs=[lo, hi])
    out = [F.col(id_col)]
    for c in cols:
        b = bounds.get((c,))
        x = finite(c)
        sp = special.get(c, [])
        if b is None or b[0] is None:
            clipped = x
        else:
            clipped = F.least(F.greatest(x, F.lit(b[0])), F.lit(b[1]))
        keep = x.isNull() | (x.isin(sp) if sp else F.lit(False))
        out.append(F.when(keep, x).otherwise(clipped).cast(df.schema[c].dataType).alias(c))
    return df.select(*out)


def rebalance(df: DataFrame, y: str = "bad", good_per_bad: float = 5.0, id_col: str = "app_id",
              salt: str = "rebalance") -> DataFrame:
    """Keep every bad and a hashed share of goods, weighted back to the population.

    ``rate = min(1, good_per_bad * bads / goods)``. Goods are ranked by a hash
    of their id and the first ``rate`` share is kept (the cut is an exact
    quantile of the hash), so the same input always gives the same rows and
    the kept count matches ``rate * goods``. Kept goods weigh ``1 / rate``.
    """
    counts = df.groupBy().agg(F.sum(F.when(F.col(y) == 1, 1).otherwise(0)).alias("bads"),
                              F.sum(F.when(F.col(y) == 0, 1).otherwise(0)).alias("goods")).first()
    bads, goods = int(counts["bads"] or 0), int(counts["goods"] or 0)
    rate = 1.0 if goods == 0 else min(1.0, good_per_bad * bads / goods)
    h = F.xxhash64(F.lit(salt), F.col(id_col))
    hashed = df.withColumn("_h", h)
    if rate < 1.0:
        cut = exact_quantiles(hashed.filter(F.col(y) == 0).select("_h"), [], "_h", [rate]).get((), [None])[0]
        keep_good = F.col("_h") <= F.lit(cut)
    else:
        keep_good = F.lit(True)
    kept = hashed.filter((F.col(y) == 1) | ((F.col(y) == 0) & keep_good))
    return kept.select(id_col, F.col(y).cast("int").alias(y),
                       F.when(F.col(y) == 1, 1.0).otherwise(1.0 / rate).alias("weight"))
