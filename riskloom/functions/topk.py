"""Top-k per group without sending a whole group to one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_cols: list[str], order: list[Column], k: int,
                    rank_col: str = "rank", salt_col: str = "loan_id", salts: int = 64) -> DataFrame:
    """Keep the first ``k`` rows of each group under ``order``, with their rank.

    A group may hold most of the rows (one delinquency bucket, one hot key),
    so ranking is done in two rounds: first within ``salts`` hash slices of
    each group, keeping at most ``k`` rows per slice, then over the survivors,
    which number at most ``salts * k`` per group. ``order`` must be a total
    order (end it with a unique column) so the result is deterministic.
    """
    salt = F.pmod(F.xxhash64(F.col(salt_col)), F.lit(salts))
    first = (df.withColumn("_slice", salt)
             .withColumn("_r", F.row_number().over(Window.partitionBy(*group_cols, "_slice").orderBy(*order)))
             .filter(F.col("_r") <= k)
             .drop("_slice", "_r"))
    return (first.withColumn(rank_col, F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order)))
            .filter(F.col(rank_col) <= k)
            .withColumn(rank_col, F.col(rank_col).cast("int")))
