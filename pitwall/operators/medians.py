"""Exact medians of groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def weighted_medians(rows: DataFrame, keys: list[str], value: str, weight: str, name: str) -> DataFrame:
    """The median of ``value`` in each group, where each row stands for ``weight`` equal values.

    Of an even number of values it is the mean of the middle two. Equal values are counted before
    they are put in order, so a task passes over a group's different values only, and holds none.
    """
    counted = rows.groupBy(*keys, value).agg(F.sum(weight).alias("_n"))
    group = Window.partitionBy(*keys)
    placed = counted.select(*keys, value, F.sum("_n").over(group.orderBy(value)).alias("_upto"),
                            F.sum("_n").over(group).alias("_all"))
    first_with = lambda place: F.min(F.when(F.col("_upto") >= place, F.col(value)))
    low, high = F.floor((F.col("_all") + 1) / 2), F.floor(F.col("_all") / 2) + 1
    return placed.groupBy(*keys).agg(((first_with(low) + first_with(high)) / 2).alias(name))
