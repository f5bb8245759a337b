"""Top rows per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def top_per_group(df: DataFrame, keys: list[str], order_by: list[Column], n: int = 1,
                  rank_col: str | None = None) -> DataFrame:
    """Keep the rows ranked ``<= n`` within each group, ties included (dense rank).

    Spark plans a filter on a rank as a WindowGroupLimit below the shuffle, so each task
    keeps only its local leaders before rows move.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    name = rank_col or "__rank"
    out = df.withColumn(name, F.dense_rank().over(w)).where(F.col(name) <= n)
    return out if rank_col else out.drop(name)


def first_k(df: DataFrame, order_by: list[Column], k: int, place_col: str = "place") -> DataFrame:
    """The first ``k`` rows in a total order, numbered 1..k in ``place_col``.

    The limit is applied first (a distributed top-k: each task keeps its best k), so the
    numbering window only ever sees k rows.
    """
    top = df.orderBy(*order_by).limit(k)
    return top.withColumn(place_col, F.row_number().over(Window.orderBy(*order_by)))
