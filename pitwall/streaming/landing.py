"""Loading sensor readings from JSON files that land in object storage."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from pitwall.functions.readings import TOPICS, measure_for_topic, with_reading
from pitwall.operators.store import Warehouse
from pitwall.session import configure
from pitwall.streaming.sources import drain

#: Lines of text, and the names of the folders that the files lie in.
LANDED = T.StructType([T.StructField("value", T.StringType()), T.StructField("topic", T.StringType()),
                       T.StructField("landed_on", T.DateType())])
COLUMNS = ["run", "topic", "landed_on", "datetime", "track", "measure"]


def store_landed(wh: Warehouse, lines: DataFrame, run: int, batch: int) -> None:
    """Add the readings among ``lines`` to one raw table per topic, and other lines to a
    quarantine table. A batch that comes again takes the place of its own rows."""
    rows = with_reading(lines).withColumn("run", F.lit(run)).persist()
    try:
        good = rows.where("r is not null").select(
            "run", "topic", "landed_on", F.col("r.datetime").alias("datetime"), F.col("r.track").alias("track"),
            measure_for_topic(F.col("r"), "topic").alias("measure"), "file")
        for topic in TOPICS:
            wh.add_load(good.where(F.col("topic") == topic), "raw", f"landed_{topic}", f"batch-{batch}")
        wh.add_load(rows.where("r is null").select("run", "topic", "landed_on", "value", "file"),
                    "raw", "landed_quarantine", f"batch-{batch}")
    finally:
        rows.unpersist()


def load_landed_readings(spark: SparkSession, landing_dir: str, warehouse: Warehouse, run: int = 1,
                         keep_days: int = 400, max_files_per_trigger: int | None = None) -> DataFrame:
    """Load the files under ``landing_dir`` that no earlier run loaded; return all rows loaded so far.

    Files lie in ``topic=<topic>/landed_on=<day>/`` and hold one reading a line. Lines that aren't
    exactly one JSON object go to a quarantine table. Spark's file stream remembers in its checkpoint
    which files are loaded, those of the last ``keep_days`` days; the storage must have deleted
    older ones. If a run breaks off, the next one finishes its batch.
    """
    configure(spark)
    source = (spark.readStream.schema(LANDED).option("lineSep", "\n")
              .option("maxFileAge", f"{keep_days}d"))
    if max_files_per_trigger:
        source = source.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = source.text(landing_dir).select("value", "topic", "landed_on", F.col("_metadata.file_path").alias("file"))
    drain(lines.writeStream.option("checkpointLocation", warehouse.path("state", "landing_checkpoint"))
          .foreachBatch(lambda rows, batch: store_landed(warehouse, rows, run, batch))
          .trigger(availableNow=True).start())
    return reduce(DataFrame.unionByName, [warehouse.read("raw", f"landed_{t}") for t in TOPICS]).select(*COLUMNS)
