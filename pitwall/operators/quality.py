"""Data-quality checks: each one counts the offending rows and passes when there are none.

All row-level checks on a table are evaluated in one aggregate over one scan; uniqueness
checks each need a grouping on their column. Type and presence checks read only the schema.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

RESULT_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("check", T.StringType()),
    T.StructField("failures", T.LongType()),
    T.StructField("status", T.StringType()),
])


@dataclass(frozen=True)
class Check:
    """One declared check on ``column`` of a table.

    kind: 'not_null', 'unique', 'min_length' (fails when length <= arg; NULL passes),
    'between' (arg = (lo, hi), inclusive; NULL passes), 'type' (arg = Spark type name),
    'exists'.
    """

    column: str
    kind: str
    arg: object = None


def not_null(col: str) -> Check:
    return Check(col, "not_null")


def unique(col: str) -> Check:
    return Check(col, "unique")


def longer_than(col: str, n: int) -> Check:
    return Check(col, "min_length", n)


def between(col: str, lo: float, hi: float) -> Check:
    return Check(col, "between", (lo, hi))


def has_type(col: str, type_name: str) -> Check:
    return Check(col, "type", type_name)


def exists(col: str) -> Check:
    return Check(col, "exists")


def failing_rows_predicate(check: Check) -> Column:
    """Predicate that is true on a failing row (for row-level checks)."""
    c = F.col(check.column)
    if check.kind == "not_null":
        return c.isNull()
    if check.kind == "min_length":
        return F.coalesce(F.length(c) <= F.lit(check.arg), F.lit(False))
    if check.kind == "between":
        lo, hi = check.arg
        return F.coalesce((c < F.lit(lo)) | (c > F.lit(hi)), F.lit(False))
    raise ValueError(f"{check.kind} is not a row-level check")


def duplicate_values(df: DataFrame, col: str) -> DataFrame:
    """Non-null values of ``col`` that occur in two or more rows, with their counts.

    The count is partially aggregated on each task before the shuffle, so a value that fills
    a third of the table costs one row per task, not one per occurrence.
    """
    return (df.where(F.col(col).isNotNull()).groupBy(col).count()
            .where(F.col("count") > 1))


def _status(failures: Column) -> Column:
    return F.when(failures == 0, F.lit("pass")).otherwise(F.lit("fail"))


def _schema_failures(df: DataFrame, check: Check) -> int:
    fields = {f.name: f for f in df.schema.fields}
    if check.kind == "exists":
        return 0 if check.column in fields else 1
    if check.kind == "type":
        f = fields.get(check.column)
        return 0 if f is not None and f.dataType.typeName() == check.arg else 1
    raise ValueError(check.kind)


def run_checks(spark: SparkSession, model: str, df: DataFrame | None,
               checks: list[Check]) -> DataFrame:
    """Run ``checks`` on ``df`` and return one (model, column_name, check, failures, status)
    row per check, zero failures included. A missing table fails every check on it."""
    row_level = [c for c in checks if c.kind in ("not_null", "min_length", "between")]
    uniques = [c for c in checks if c.kind == "unique"]
    schema_level = [c for c in checks if c.kind in ("type", "exists")]
    parts: list[DataFrame] = []

    if df is not None and row_level:
        agg = df.agg(*[F.count_if(failing_rows_predicate(c)).alias(f"f{i}")
                       for i, c in enumerate(row_level)])
        rows = F.array(*[F.struct(F.lit(model).alias("model"),
                                  F.lit(c.column).alias("column_name"),
                                  F.lit(c.kind).alias("check"),
                                  F.col(f"f{i}").cast("long").alias("failures"))
                         for i, c in enumerate(row_level)])
        parts.append(agg.select(F.inline(rows)))

    for c in uniques if df is not None else []:
        parts.append(duplicate_values(df, c.column).agg(F.count(F.lit(1)).alias("failures"))
                     .select(F.lit(model).alias("model"), F.lit(c.column).alias("column_name"),
                             F.lit("unique").alias("check"), F.col("failures").cast("long")))

    literal = [(model, c.column, c.kind, _schema_failures(df, c) if df is not None else 1)
               for c in schema_level]
    if df is None:
        literal += [(model, c.column, c.kind, 1) for c in row_level + uniques]
    if literal:
        parts.append(spark.createDataFrame(literal, "model string, column_name string, "
                                                    "check string, failures long"))
    if not parts:
        return spark.createDataFrame([], RESULT_SCHEMA)
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("status", _status(F.col("failures")))


def failing_rows(df: DataFrame, check: Check) -> DataFrame:
    """The rows of ``df`` that fail a row-level check."""
    return df.where(failing_rows_predicate(check))
