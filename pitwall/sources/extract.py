"""Copying a relational table in parallel slices, in full or past a saved cursor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_sliced(spark: SparkSession, url: str, table: str, column: str, n: int,
                     properties: dict[str, str] | None = None,
                     after: int | None = None) -> DataFrame:
    """Partitioned JDBC read of ``table`` split into ``n`` ranges of ``column``.

    With ``after``, only rows past that cursor are read; the predicate is pushed to the
    database. Bounds come from one ``min/max`` query on the source.
    """
    props = dict(properties or {})
    where = f" WHERE {column} > {int(after)}" if after is not None else ""
    bounds = spark.read.jdbc(url, f"(SELECT MIN({column}) lo, MAX({column}) hi FROM {table}{where}) b",
                             properties=props).first()
    src = f"(SELECT * FROM {table}{where}) s" if where else table
    if bounds is None or bounds[0] is None:
        return spark.read.jdbc(url, src, properties=props)
    return spark.read.jdbc(url, src, column=column, lowerBound=int(bounds[0]),
                           upperBound=int(bounds[1]) + 1, numPartitions=n, properties=props)
