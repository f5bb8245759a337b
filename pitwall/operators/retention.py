"""Age-based retention tiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

DAY_MICROS = 86_400_000_000
TIERS = ("hot", "cold")


def age_days(ts: Column | str, as_of: Column) -> Column:
    """Whole days from ``ts`` to ``as_of``, rounded down (negative when after ``as_of``)."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.floor((F.unix_micros(as_of) - F.unix_micros(t)) / F.lit(DAY_MICROS))


def apply_retention(df: DataFrame, ts: str, as_of: Column, archive_days: int = 30,
                    expire_days: int = 365) -> DataFrame:
    """Rows younger than ``expire_days`` with tier 'hot' (< archive_days) or 'cold'."""
    age = age_days(ts, as_of)
    return (df.withColumn("__age", age).where(F.col("__age") < expire_days)
            .withColumn("tier", F.when(F.col("__age") < archive_days, "hot").otherwise("cold"))
            .drop("__age"))
