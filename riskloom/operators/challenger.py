"""Machine-learning challengers to the points card, as ``pyspark.ml`` pipelines.

A challenger takes raw application features, missing-value flags and
point-in-time bureau features. Numeric gaps are filled with training
medians (``Imputer``), categorical levels are indexed with room for unseen
levels, and the classifier is boosted trees, a random forest or an
elastic-net logistic regression. Everything is fitted by MLlib on the
executors; only the fitted trees or coefficients live on the driver.

Approval comparisons rank rows by PD without a global sort: the cutoff is
found from distributed cumulative counts per distinct PD, and only the rows
tied at the cutoff are ordered (by id) to fill the approval quota exactly.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.quantiles import cumulative_counts

KINDS = ("gbt", "rf", "logit")


def challenger_pipeline(numeric: list[str], categorical: list[str], label: str = "bad", kind: str = "gbt",
                        seed: int = 42, params: dict | None = None) -> Pipeline:
    """Imputation, level indexing, assembly and a classifier of the given kind."""
    params = dict(params or {})
    filled = [f"{c}__f" for c in numeric]
    stages = [Imputer(inputCols=numeric, outputCols=filled, strategy="median")] if numeric else []
    idx = [f"{c}__i" for c in categorical]
    stages += [StringIndexer(inputCols=categorical, outputCols=idx, handleInvalid="keep",
                             stringOrderType="alphabetAsc")] if categorical else []
    flags = [f"{c}__m" for c in numeric]
    if kind == "logit":
        onehot = [f"{c}__o" for c in categorical]
        if categorical:
            stages.append(OneHotEncoder(inputCols=idx, outputCols=onehot, handleInvalid="keep"))
        inputs = filled + flags + onehot
        clf = LogisticRegression(labelCol=label, featuresCol="features", standardization=True,
                                 regParam=params.pop("regParam", 0.01),
                                 elasticNetParam=params.pop("elasticNetParam", 0.5), **params)
    elif kind == "rf":
        inputs = filled + flags + idx
        clf = RandomForestClassifier(labelCol=label, featuresCol="features", seed=seed,
                                     numTrees=params.pop("numTrees", 200), maxDepth=params.pop("maxDepth", 5),
                                     minInstancesPerNode=params.pop("minInstancesPerNode", 20), **params)
    elif kind == "gbt":
        inputs = filled + flags + idx
        clf = GBTClassifier(labelCol=label, featuresCol="features", seed=seed,
                            maxIter=params.pop("maxIter", 60), maxDepth=params.pop("maxDepth", 3),
                            stepSize=params.pop("stepSize", 0.05), subsamplingRate=params.pop("subsamplingRate", 0.8),
                            minInstancesPerNode=params.pop("minInstancesPerNode", 20), **params)
    else:
        raise ValueError(f"unknown challenger kind {kind!r}; use one of {KINDS}")
    stages += [VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="keep"), clf]
    return Pipeline(stages=stages)


def with_missing_flags(df: DataFrame, numeric: list[str]) -> DataFrame:
    """Add ``<col>__m`` (1.0 when null, NaN or infinite) and turn non-finite values into null."""
    cols = []
    for c in numeric:
        x = F.col(c).cast("double")
        bad = x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
        cols += [F.when(bad, F.lit(None).cast("double")).otherwise(x).alias(c), bad.cast("double").alias(f"{c}__m")]
    others = [c for c in df.columns if c not in numeric]
    return df.select(*others, *cols)


def predict_pd(model: PipelineModel, df: DataFrame) -> Column:
    """The positive-class probability column of a fitted pipeline's output."""
    return vector_to_array(F.col("probability"))[1]


def lowest_share_flag(df: DataFrame, group_cols: list[str], value: str, id_col: str, share: float,
                      flag: str) -> DataFrame:
    """Flag the ``floor(share * n)`` rows with the lowest ``value`` per group, ``id_col`` ascending on ties.

    Uses cumulative counts per distinct value (a distributed running sum);
    only the rows tied at each group's cutoff value are ordered by id.
    """
    cc = cumulative_counts(df, group_cols, value)
    quota = F.floor(F.col("total") * round(share * 1_000_000) / 1_000_000)  # 0.7 of 90 rows are 63, which 90 * 0.7 falls short of
    marks = cc.select(*group_cols, value, (F.col("cum") - F.col("n")).alias("_before"), quota.alias("_k"))
    j = df.join(marks, group_cols + [value], "left")
    tie = Window.partitionBy(*group_cols, value).orderBy(id_col)
    need = F.col("_k") - F.col("_before")
    pick = F.when(F.col("_before") >= F.col("_k"), F.lit(False)) \
        .when(F.col("_before") + F.count(F.lit(1)).over(Window.partitionBy(*group_cols, value)) <= F.col("_k"),
              F.lit(True)) \
        .otherwise(F.row_number().over(tie) <= need)
    return j.withColumn(flag, F.coalesce(pick, F.lit(False))).drop("_before", "_k")
