"""Exact top-k per group without gathering a whole group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_cols: list[str], order: list[Column],
                    k: int, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (ties must be broken
    by ``order`` itself so the ranking is total).

    A group such as 'all county-days of one year' can hold a large share of
    the data. Filtering a row_number window to rank <= k lets Spark plan a
    partial window group limit before the shuffle: each map task forwards at
    most k rows per group, so the task that ranks a group sees at most
    k x (map tasks) rows. The limit is on by default
    (spark.sql.optimizer.windowGroupLimitThreshold, k up to 1000).
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("int"))
            .where(F.col(rank_col) <= k))


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Global top k: a bounded take-ordered plan, then ranks over k rows."""
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
