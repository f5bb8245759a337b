"""Running aggregates over an arrival order, computed without one task per partition key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def running_max_before(df: DataFrame, group: list[str], order: list[str], value: str,
                       bucket: Column, out: str = "max_before") -> DataFrame:
    """Largest ``value`` among rows of the same group strictly earlier in ``order``.

    A window over a whole group would put the group in one task. Instead rows are cut into
    ordered buckets (``bucket`` must rise with ``order``): each bucket's maximum is taken in
    parallel, a small prefix-maximum runs over the bucket maxima, and each row combines the
    maximum of all earlier buckets with a running maximum inside its own bucket.
    """
    b = df.withColumn("__bucket", bucket)
    per_bucket = b.groupBy(*group, "__bucket").agg(F.max(value).alias("__bmax"))
    wb = Window.partitionBy(*group).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_bucket.select(*group, "__bucket", F.max("__bmax").over(wb).alias("__prev"))
    wi = (Window.partitionBy(*group, "__bucket").orderBy(*order)
          .rowsBetween(Window.unboundedPreceding, -1))
    inside = b.withColumn("__in", F.max(value).over(wi))
    j = inside.join(prefix, group + ["__bucket"], "left")
    return j.withColumn(out, F.greatest("__prev", "__in")).drop("__bucket", "__prev", "__in")
