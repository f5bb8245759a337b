"""The per-minute weather table, kept current from the sensor stream.

Each reading is judged late or not by its own arrival time, so the result depends on the log
alone and not on how the stream is cut into batches. No state is held between batches: the table
stores sums and counts, to which every batch adds.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from pitwall.functions import surrogate_key
from pitwall.functions.readings import TOPICS
from pitwall.operators.partitions import PartitionedTable
from pitwall.operators.store import Warehouse
from pitwall.plans import weather
from pitwall.session import configure
from pitwall.sources.schemas import SENSOR_RECORDS
from pitwall.streaming.sources import drain, read_table_stream

KEYS = ["day", "datetime_minute", "track"]


def _sums() -> list[Column]:
    """For each topic: readings, sum of the measures, and how many measures aren't null."""
    out = []
    for t in TOPICS:
        measure = F.when(F.col("topic") == t, F.col("measure"))
        out += [F.count_if(F.col("topic") == t).alias(f"n_{t}"), F.sum(measure).alias(f"s_{t}"),
                F.count(measure).alias(f"c_{t}")]
    return out


def add_batch(wh: Warehouse, records: DataFrame, batch: int, lateness: dt.timedelta) -> None:
    """Add one batch of the log to the rollup, and its late readings to a table of their own.

    Only the days that the batch has readings for are rewritten. The batch's number takes effect
    together with its sums, so that a batch which comes again after a stop isn't added twice.
    """
    rollup = PartitionedTable(wh, "marts", "weather_rollup", "day")
    if rollup.last_load is not None and int(rollup.last_load) >= batch:
        return
    limit = F.col("datetime_minute") + F.lit(dt.timedelta(minutes=1) + lateness)
    rows = (weather.readings(records).withColumn("late", F.coalesce(F.col("timestamp") > limit, F.lit(True)))
            .persist())
    try:
        wh.add_load(rows.where("late").drop("late"), "raw", "late_readings", f"batch-{batch}")
        new = (rows.where("not late").withColumn("day", F.to_date("datetime_minute"))
               .groupBy(*KEYS).agg(*_sums()).persist())
        days = rollup.values_of(new)
        stored = rollup.read(days)
        if stored is not None:
            both = stored.unionByName(new)
            new_sums = both.groupBy(*KEYS).agg(*[F.sum(c).alias(c) for c in both.columns if c not in KEYS])
        else:
            new_sums = new
        rollup.replace(new_sums, days, str(batch))
        new.unpersist()
    finally:
        rows.unpersist()


def rollup_view(rollup: DataFrame) -> DataFrame:
    """The weather table of the stored sums: minutes that all topics reported, with rounded means."""
    complete = reduce(lambda a, b: a & b, [F.col(f"n_{t}") > 0 for t in TOPICS])
    means = [F.round(F.try_divide(f"s_{t}", f"c_{t}"), 1).alias(t) for t in TOPICS]
    return rollup.where(complete).select(
        surrogate_key("datetime_minute", "track").alias("measurement_key"), "datetime_minute", "track", *means)


def run_stream_minute_rollup(spark, source_dir, warehouse=None, lateness: dt.timedelta = dt.timedelta(hours=1),
                             source_glob: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the per-minute, per-track weather table current from the sensor stream.

    A reading that was appended to the log more than ``lateness`` after its minute ended is stored
    apart, as is one without a valid time. Run again with the same warehouse after more files
    landed, this goes on from its checkpoint."""
    configure(spark)
    wh = warehouse or Warehouse.fresh(spark, "stream_minute_rollup")
    stream = read_table_stream(spark, SENSOR_RECORDS, source_dir, "sensor_records", source_glob, max_files_per_trigger)
    drain(stream.writeStream.option("checkpointLocation", wh.path("state", "rollup_checkpoint"))
          .foreachBatch(lambda rows, batch: add_batch(wh, rows, batch, lateness))
          .trigger(availableNow=True).start())
    return rollup_view(PartitionedTable(wh, "marts", "weather_rollup", "day").read())
