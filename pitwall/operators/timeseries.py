"""Aligning several sensor series on (minute, key)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F


def align_series(tagged: DataFrame, keys: list[str], tag: str, value: str,
                 tags: list[str], out_names: dict[str, str] | None = None,
                 scale: int = 1, more: tuple[Column, ...] = ()) -> DataFrame:
    """One row per key combination present in every series, with each series' mean.

    ``tagged`` holds all series in one frame, told apart by ``tag``. Instead of joining the
    unaggregated series (which multiplies rows per bucket), this groups once and keeps the
    buckets where each series has at least one row; a row with a NULL value still counts as
    present. Means ignore NULLs and are rounded half up to ``scale`` places. ``more`` are further
    aggregates over all series.
    """
    out_names = out_names or {t: t for t in tags}
    aggs = []
    for t in tags:
        is_t = F.col(tag) == F.lit(t)
        aggs.append(F.count_if(is_t).alias(f"__n_{t}"))
        aggs.append(F.round(F.avg(F.when(is_t, F.col(value))), scale).alias(out_names[t]))
    grouped = tagged.groupBy(*keys).agg(*aggs, *more)
    complete = reduce(lambda a, b: a & b, [F.col(f"__n_{t}") > 0 for t in tags])
    return grouped.where(complete).drop(*[f"__n_{t}" for t in tags])


def missing_series(tagged: DataFrame, keys: list[str], tag: str, tags: list[str]) -> DataFrame:
    """Buckets with rows from some but not all series, and the sorted list of missing tags."""
    ordered = sorted(tags)
    grouped = tagged.groupBy(*keys).agg(
        *[F.count_if(F.col(tag) == F.lit(t)).alias(f"__n_{t}") for t in ordered])
    missing = F.array_compact(F.array(*[F.when(F.col(f"__n_{t}") == 0, F.lit(t))
                                        for t in ordered]))
    return (grouped.select(*keys, missing.alias("missing"))
            .where((F.size("missing") > 0) & (F.size("missing") < len(ordered))))


def latest_per_key(df: DataFrame, key: str, order: str, cols: list[str]) -> DataFrame:
    """For each non-null key, the row with the greatest ``order`` (partial max_by per task)."""
    packed = F.struct(*[F.col(c) for c in [order] + cols])
    return (df.where(F.col(key).isNotNull() & F.col(order).isNotNull())
            .groupBy(key).agg(F.max_by(packed, F.col(order)).alias("__latest"))
            .select(key, *[F.col(f"__latest.{c}").alias(c) for c in [order] + cols]))
