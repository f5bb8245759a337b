"""Type-2 history (slowly changing dimension) of checked columns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F


def _changed(a: list[Column], b: list[Column]) -> Column:
    """True when any pair differs, NULLs compared as values."""
    return reduce(lambda x, y: x | y, [~x.eqNullSafe(y) for x, y in zip(a, b)])


def scd2_merge(history: DataFrame | None, source: DataFrame, keys: list[str],
               check_cols: list[str], run_at: Column) -> DataFrame:
    """Apply one snapshot run to a history with columns keys + check_cols + valid_from, valid_to.

    A new key opens a version at ``run_at``; a key whose open version differs in a checked
    column (NULL-safe) has it closed at ``run_at`` and a new one opened; a key missing from the
    source keeps its open version. Closed versions are never touched, so replaying a run with
    the same clock and rows leaves the history unchanged.
    """
    cols = keys + check_cols
    src = source.select(*cols).dropDuplicates(cols)
    if history is None:
        return src.select(*cols, run_at.alias("valid_from"),
                          F.lit(None).cast("timestamp").alias("valid_to"))
    closed = history.where(F.col("valid_to").isNotNull())
    open_ = history.where(F.col("valid_to").isNull())
    o = open_.select(*[F.col(c).alias(f"o_{c}") for c in open_.columns])
    s = src.select(*[F.col(c).alias(f"s_{c}") for c in cols], F.lit(True).alias("s_present"))
    j = o.join(s, [F.col(f"o_{k}") == F.col(f"s_{k}") for k in keys], "full_outer")
    in_o = F.col("o_valid_from").isNotNull()
    in_s = F.col("s_present").isNotNull()
    diff = _changed([F.col(f"o_{c}") for c in check_cols], [F.col(f"s_{c}") for c in check_cols])
    old_rows = j.where(in_o).select(
        *[F.col(f"o_{c}").alias(c) for c in cols], F.col("o_valid_from").alias("valid_from"),
        F.when(in_s & diff, run_at).otherwise(F.lit(None).cast("timestamp")).alias("valid_to"))
    new_rows = j.where(in_s & (~in_o | diff)).select(
        *[F.col(f"s_{c}").alias(c) for c in cols], run_at.alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"))
    return closed.select(*cols, "valid_from", "valid_to").unionByName(old_rows).unionByName(new_rows)


def scd2_versions(snapshots: DataFrame, keys: list[str], check_cols: list[str],
                  run_col: str) -> DataFrame:
    """All versions from a series of snapshot runs at once, without replaying run by run.

    Equivalent to applying ``scd2_merge`` for each distinct ``run_col`` value in order. A
    version starts at a key's first run and wherever its checked values differ from the
    previous run holding the key; it ends where the next version of the key starts. The
    window partitions by key, and a key holds at most one row per run.
    """
    cols = keys + check_cols
    snap = snapshots.select(*cols, run_col).dropDuplicates(keys + [run_col])
    w = Window.partitionBy(*keys).orderBy(run_col)
    prev = [F.lag(c).over(w) for c in check_cols]
    first = F.lag(run_col).over(w).isNull()
    starts = (snap.withColumn("__start", first | _changed([F.col(c) for c in check_cols], prev))
              .where("__start"))
    return starts.select(*cols, F.col(run_col).alias("valid_from"),
                         F.lead(run_col).over(w).alias("valid_to"))


def as_of(history: DataFrame, at: Column) -> DataFrame:
    """Versions valid at ``at`` with half-open intervals [valid_from, valid_to), NULL end open."""
    return history.where((F.col("valid_from") <= at) &
                         (F.col("valid_to").isNull() | (at < F.col("valid_to"))))
