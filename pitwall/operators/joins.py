"""Joins the warehouse needs beyond a plain equi-join."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def join_valid_at(fact: DataFrame, dim: DataFrame, keys: list[str], at: str,
                  valid_from: str = "valid_from", valid_to: str = "valid_to",
                  closed: str = "both", how: str = "inner") -> DataFrame:
    """Point-in-time join: equal keys and ``fact[at]`` inside the dimension row's validity.

    ``closed="both"`` is ``BETWEEN valid_from AND valid_to`` (a NULL end never matches);
    ``closed="left"`` is ``[valid_from, valid_to)`` with a NULL end meaning open, so adjacent
    versions of a type-2 history never both match. Keys are required, so Spark plans an
    equi-join (hash or sort-merge) with a residual range filter, never a nested loop.
    """
    if not keys:
        raise ValueError("join_valid_at needs at least one equality key")
    if closed not in ("both", "left"):
        raise ValueError("closed must be 'both' or 'left'")
    d = dim.select(*[F.col(c).alias(f"__d_{c}") for c in dim.columns])
    at_ts = F.col(at).cast("timestamp")
    lo, hi = F.col(f"__d_{valid_from}"), F.col(f"__d_{valid_to}")
    if closed == "both":
        in_range = at_ts.between(lo, hi)
    else:
        in_range = (at_ts >= lo) & (hi.isNull() | (at_ts < hi))
    cond = [F.col(k) == F.col(f"__d_{k}") for k in keys] + [in_range]
    joined = fact.join(d, on=cond, how=how)
    keep = [F.col(c) for c in fact.columns] + [
        F.col(f"__d_{c}").alias(c) for c in dim.columns if c not in keys and c not in fact.columns
    ]
    return joined.select(*keep)
