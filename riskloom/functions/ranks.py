"""Exact ranks of all rows of a group, however large it is."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.quantiles import join_groups
from riskloom.session import checkpoint_root


def rank_all(df: DataFrame, group_cols: list[str], order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Number the rows of each group from 1 under ``order``, which must be a total order.

    A window over a whole group would sort it in one task. Here the rows are dealt into
    partitions by sampled ranges of group and order, so that a large group spans many of
    them. A row's rank is its number within its partition plus the group's rows in earlier
    ones.
    """
    checkpoint_root(df.sparkSession)
    dealt = df.repartitionByRange(*group_cols, *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    earlier = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy(*group_cols, "_part").agg(F.count(F.lit(1)).alias("_n"))
    before = sizes.select(*group_cols, "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    own = F.row_number().over(Window.partitionBy(*group_cols, "_part").orderBy(*order))
    numbered = dealt.withColumn("_own", own)
    ranked = join_groups(numbered, before, [*group_cols, "_part"])
    return ranked.withColumn(rank_col, (F.col("_before") + F.col("_own")).cast("int")).drop("_part", "_before", "_own")
