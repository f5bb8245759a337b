"""Streaming jobs: sensor ingest, notification archive and outbox, fan-out and incremental
staging loads."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from pitwall.functions.readings import MEASURE_BY_TOPIC, TOPICS, measure_for_topic, with_reading
from pitwall.operators.incremental import load_newer
from pitwall.operators.store import Warehouse
from pitwall.plans import weather
from pitwall.plans.messages import last_delivery
from pitwall.session import configure
from pitwall.sources.schemas import QUEUE_MESSAGES, SENSOR_RECORDS
from pitwall.sources.tables import RawSource
from pitwall.streaming.sources import drain, read_table_stream

IDENTITY = ["topic", "partition", "offset"]


def _setup(spark: SparkSession, warehouse: Warehouse | None, name: str) -> Warehouse:
    configure(spark)
    return warehouse or Warehouse.fresh(spark, name)


def append_new(wh: Warehouse, rows: DataFrame, layer: str, name: str, keys: list[str],
               partition_by: list[str] | None = None) -> None:
    """Append the rows whose key is not stored yet (the replay guard of a batch).

    The stored keys are first narrowed to those of the batch. There the small batch can be
    broadcast, so the stored table is read where it lies and not shuffled.
    """
    fresh = rows.dropDuplicates(keys)
    if wh.exists(layer, name):
        stored = wh.read(layer, name).select(*keys).join(rows.select(*keys).distinct(), keys, "left_semi")
        fresh = fresh.join(stored.distinct(), keys, "left_anti")
    wh.append(fresh, layer, name, partition_by)


# --------------------------------------------------------------------- sensor ingest

def ingest_batch(wh: Warehouse, batch: DataFrame) -> None:
    """One micro-batch of the sensor log: decoded readings into one raw table per topic,
    undecodable rows into a quarantine table; each row once per (topic, partition, offset)."""
    parsed = with_reading(batch.select(*IDENTITY, "timestamp", "value")).persist()
    try:
        good = parsed.where("r is not null")
        rows = good.select(
            *IDENTITY, F.to_date("timestamp").alias("load_date"),
            F.col("r.datetime").alias("datetime"), F.col("r.track").alias("track"),
            measure_for_topic(F.col("r"), F.col("topic")).alias("measure"),
            F.current_timestamp().alias("loaded_at"))
        for topic in TOPICS:
            append_new(wh, rows.where(F.col("topic") == topic), "raw", f"iot_{topic}",
                       ["load_date", "partition", "offset"], ["load_date"])
        bad = parsed.where("r is null").select(
            *IDENTITY, F.to_date("timestamp").alias("load_date"), "timestamp", "value")
        append_new(wh, bad, "raw", "sensor_quarantine", ["load_date"] + IDENTITY, ["load_date"])
    finally:
        parsed.unpersist()


def ingested_readings(wh: Warehouse) -> DataFrame:
    parts = [wh.read("raw", f"iot_{t}") for t in TOPICS if wh.exists("raw", f"iot_{t}")]
    if not parts:
        return wh.spark.createDataFrame([], "topic string, partition int, offset bigint, "
                                            "datetime string, track string, measure double, "
                                            "loaded_at timestamp")
    return reduce(DataFrame.unionByName, parts).select(
        "topic", "partition", "offset", "datetime", "track", "measure", "loaded_at")


def run_ingest_sensor_stream(spark, source_dir, warehouse=None, source_glob: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain the sensor log into four raw reading tables, resuming from the checkpoint."""
    wh = _setup(spark, warehouse, "ingest_sensor_stream")
    stream = read_table_stream(spark, SENSOR_RECORDS, source_dir, "sensor_records", source_glob, max_files_per_trigger)
    q = (stream.writeStream
         .option("checkpointLocation", wh.path("state", "ingest_checkpoint"))
         .foreachBatch(lambda df, _id: ingest_batch(wh, df))
         .trigger(availableNow=True).start())
    drain(q)
    return ingested_readings(wh)


# ------------------------------------------------------------------ notifications

def archive_batch(wh: Warehouse, batch: DataFrame, batch_id: int, queue: str = "archive") -> None:
    """Add the last delivery of each message in the batch. Nothing stored is read or rewritten."""
    wh.add_load(last_delivery(batch.where(F.col("queue") == queue), ["messageId"]),
                "archive", "deliveries", f"batch-{batch_id}")


def archived_notifications(wh: Warehouse) -> DataFrame:
    """The archive: one object per message id, with the body of its last delivery, in whatever
    order the deliveries arrived."""
    return last_delivery(wh.read("archive", "deliveries"), ["messageId"]).select(
        "messageId", F.concat("messageId", F.lit(".json")).alias("object_key"), "body")


def run_archive_notifications(spark, source_dir, warehouse=None, source_glob: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Archive every body of the archive queue verbatim; redeliveries leave one copy, the last."""
    wh = _setup(spark, warehouse, "archive_notifications")
    stream = read_table_stream(spark, QUEUE_MESSAGES, source_dir, "queue_messages", source_glob, max_files_per_trigger)
    q = (stream.writeStream.option("checkpointLocation", wh.path("state", "archive_checkpoint"))
         .foreachBatch(lambda df, bid: archive_batch(wh, df, bid))
         .trigger(availableNow=True).start())
    drain(q)
    return wh.overwrite(archived_notifications(wh), "archive", "notifications")


def run_outbox_notifications(spark, source_dir, warehouse=None, source_glob: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Wrap every notify-queue delivery as the chat payload {"text": body} in an outbox.

    The file sink commits each batch in its own log, so a restart neither loses nor repeats a
    delivery; redeliveries are separate deliveries and are posted again."""
    wh = _setup(spark, warehouse, "outbox_notifications")
    stream = read_table_stream(spark, QUEUE_MESSAGES, source_dir, "queue_messages", source_glob, max_files_per_trigger)
    out = stream.where(F.col("queue") == "notify").select(
        "messageId", "receive_count", F.to_json(F.struct(F.col("body").alias("text"))).alias("payload"))
    q = (out.writeStream.format("parquet").option("path", wh.path("outbox", "chat"))
         .option("checkpointLocation", wh.path("state", "outbox_checkpoint"))
         .trigger(availableNow=True).start())
    drain(q)
    posted = wh.read("outbox", "chat")
    return posted.select("messageId", "receive_count",
                         F.from_json("payload", "text string")["text"].alias("text"))


def run_fan_out_notifications(spark, source_dir, warehouse=None, source_glob: str | None = None,
                              max_files_per_trigger: int | None = None,
                              sinks: tuple[str, ...] = ("archive", "notify")) -> DataFrame:
    """Deliver every sensor log message to each subscriber through its own query and
    checkpoint, so one subscriber failing or lagging does not hold back the other."""
    wh = _setup(spark, warehouse, "fan_out_notifications")
    queries, errors = [], {}
    for sink in sinks:
        stream = read_table_stream(spark, SENSOR_RECORDS, source_dir, "sensor_records", source_glob, max_files_per_trigger)
        rows = stream.select(F.lit(sink).alias("sink"), *IDENTITY, "value")

        def deliver(df, _id, sink=sink):
            append_new(wh, df, "outbox", f"fanout_{sink}", IDENTITY)

        queries.append((sink, rows.writeStream
                        .option("checkpointLocation", wh.path("state", f"fanout_{sink}_checkpoint"))
                        .foreachBatch(deliver).trigger(availableNow=True).start()))
    for sink, q in queries:
        try:
            drain(q)
        except Exception as e:  # one subscriber's failure must not stop the others
            errors[sink] = e
    if errors:
        raise RuntimeError(f"delivery failed for {', '.join(errors)}; run again to resume") from next(iter(errors.values()))
    parts = [wh.read("outbox", f"fanout_{s}") for s in sinks]
    return reduce(DataFrame.unionByName, parts).select("sink", *IDENTITY, "value")


# ---------------------------------------------------------- incremental sensor loads

def load_arrival(wh: Warehouse, records: DataFrame, load: str) -> None:
    """Advance the four staging tables by one arrival of the log, then the four minute tables by
    what was staged, each past its own strict cursor.

    An arrival that comes again under its ``load`` changes nothing. If it had broken off, the
    tables that it had reached stay, and the others follow from the same cursors."""
    def advance(topic: str) -> None:
        staged = load_newer(wh, "staging", f"iot_{topic}", weather.stage_sensor(records, topic), "datetime", load)
        load_newer(wh, "marts", f"iot_{topic}_1min", weather.minute_table(staged, topic), "datetime_minute", load)

    with ThreadPoolExecutor(len(TOPICS)) as pool:  # small arrivals leave most of a cluster idle
        list(pool.map(advance, TOPICS))


def run_sensor_incremental_load(spark, source_dir, warehouse=None,
                                source_glob: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """On each arrival of sensor records, advance staging and minute tables with strict
    cursors (rows at or below a cursor are dropped). Returns the four minute tables."""
    wh = _setup(spark, warehouse, "sensor_incremental_load")
    stream = read_table_stream(spark, SENSOR_RECORDS, source_dir, "sensor_records", source_glob, max_files_per_trigger)
    q = (stream.writeStream.option("checkpointLocation", wh.path("state", "incremental_checkpoint"))
         .foreachBatch(lambda df, bid: load_arrival(wh, df, f"stream-{bid}"))
         .trigger(availableNow=True).start())
    drain(q)
    parts = [wh.read("marts", f"iot_{t}_1min").select(
        F.lit(t).alias("topic"), "measurement_key", "datetime_minute", "track",
        F.col(MEASURE_BY_TOPIC[t]).alias("measure")) for t in TOPICS
        if wh.exists("marts", f"iot_{t}_1min")]
    return reduce(DataFrame.unionByName, parts)


def run_sensor_daily_loads(spark, source_dir, warehouse=None) -> DataFrame:
    """Load the sensor log day by day, as a daily schedule would have: staging and minute tables
    of all four sensors. Days loaded before are passed over.

    Returns the rows of the eight tables, told apart by ``layer`` and ``topic``."""
    wh = _setup(spark, warehouse, "sensor_daily_loads")
    log = RawSource(spark, source_dir).sensor_records
    day = F.to_date("timestamp")
    for (arrival,) in log.select(day.alias("day")).distinct().orderBy("day").collect():  # one row a day
        load_arrival(wh, log.where(day == F.lit(arrival)), f"{arrival}")
    parts = []
    for t in TOPICS:
        measure = F.col(MEASURE_BY_TOPIC[t]).alias("measure")
        parts.append(wh.read("staging", f"iot_{t}").select(
            F.lit("staging").alias("layer"), F.lit(t).alias("topic"), "datetime", "datetime_minute", "track", measure))
        parts.append(wh.read("marts", f"iot_{t}_1min").select(
            F.lit("minute").alias("layer"), F.lit(t).alias("topic"), F.lit(None).cast("string").alias("datetime"),
            "datetime_minute", "track", measure))
    return reduce(DataFrame.unionByName, parts)
