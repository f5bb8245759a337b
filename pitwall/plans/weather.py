"""Track-weather models: decoded sensor readings, staging and minute tables, aligned weather.

Every model reads the keyed sensor log once: values are parsed with ``from_json`` (no Python),
and all four topics go through a single grouping when they are aligned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from pitwall.functions import minute_of, surrogate_key, utc_timestamp
from pitwall.functions.readings import MEASURE_BY_TOPIC, TOPICS, measure_for_topic, with_reading
from pitwall.operators.medians import weighted_medians
from pitwall.operators.timeseries import align_series, latest_per_key, missing_series

# Names of the aligned weather columns, per topic.
WEATHER_COLUMNS = {"air_temp": "air_temp", "track_temp": "track_temp", "humidity": "humidity",
                   "air_pressure": "air_pressure"}


def readings(records: DataFrame, topics: tuple[str, ...] = TOPICS) -> DataFrame:
    """Decoded readings of the given topics: one row per log row whose value is a JSON object.

    Columns: topic, partition, offset, timestamp, datetime, track, measure, datetime_minute.
    The topic filter is applied before decoding and reaches the Parquet scan.
    """
    rows = records.where(F.col("topic").isin(*topics)).select("topic", "partition", "offset", "timestamp", "value")
    return with_reading(rows).where("r is not null").select(
        "topic", "partition", "offset", "timestamp",
        F.col("r.datetime").alias("datetime"), F.col("r.track").alias("track"),
        measure_for_topic(F.col("r"), F.col("topic")).alias("measure"),
        minute_of(utc_timestamp(F.col("r.datetime"))).alias("datetime_minute"))


def stage_sensor(records: DataFrame, topic: str) -> DataFrame:
    """Staging table of one topic: datetime, datetime_minute, track, <measure> (double)."""
    return readings(records, (topic,)).select(
        "datetime", "datetime_minute", "track", F.col("measure").alias(MEASURE_BY_TOPIC[topic]))


def minute_table(staged: DataFrame, topic: str) -> DataFrame:
    """Per-minute table of one topic: every staged reading with its hashed (minute, track) key.
    Not aggregated."""
    field = MEASURE_BY_TOPIC[topic]
    return staged.select(surrogate_key("datetime_minute", "track").alias("measurement_key"),
                         "datetime_minute", "track", field)


def _tagged(records: DataFrame) -> DataFrame:
    return readings(records).select("topic", "datetime_minute", "track", "measure")


def obt_iot(records: DataFrame) -> DataFrame:
    """Wide weather table: each (minute, track) with readings of all four topics, and the
    mean of each topic's measures rounded to one decimal."""
    aligned = align_series(_tagged(records), ["datetime_minute", "track"], "topic", "measure",
                           list(TOPICS), WEATHER_COLUMNS)
    return aligned.select(surrogate_key("datetime_minute", "track").alias("measurement_key"),
                          "datetime_minute", "track", *WEATHER_COLUMNS.values())


def obt_iot_from_minutes(minutes: dict[str, DataFrame]) -> DataFrame:
    """The wide weather table from the four stored per-minute tables."""
    parts = None
    for topic, df in minutes.items():
        t = df.select(F.lit(topic).alias("topic"), "datetime_minute", "track",
                      F.col(MEASURE_BY_TOPIC[topic]).alias("measure"))
        parts = t if parts is None else parts.unionByName(t)
    aligned = align_series(parts, ["datetime_minute", "track"], "topic", "measure",
                           list(TOPICS), WEATHER_COLUMNS)
    return aligned.select(surrogate_key("datetime_minute", "track").alias("measurement_key"),
                          "datetime_minute", "track", *WEATHER_COLUMNS.values())


def weather_with_recovered(rows: DataFrame) -> DataFrame:
    """Weather from readings of all topics, and how many of each row's were recovered."""
    minutes = rows.withColumn("datetime_minute", minute_of(utc_timestamp("datetime")))
    return align_series(minutes, ["datetime_minute", "track"], "topic", "measure", list(TOPICS), WEATHER_COLUMNS,
                        more=(F.count_if("recovered").alias("recovered"),))


def live_track_weather(weather: DataFrame) -> DataFrame:
    """Latest complete weather row for each track."""
    return latest_per_key(weather, "track", "datetime_minute", list(WEATHER_COLUMNS.values())) \
        .select("track", "datetime_minute", *WEATHER_COLUMNS.values())


def incomplete_weather_minutes(records: DataFrame) -> DataFrame:
    """(minute, track) pairs that some but not all topics reported, with the missing topics."""
    return missing_series(_tagged(records), ["datetime_minute", "track"], "topic", list(TOPICS))


def air_temp_range_failures(records: DataFrame, lo: float = -100.0, hi: float = 100.0) -> DataFrame:
    staged = stage_sensor(records, "air_temp")
    t = F.col("air_temperature")
    return staged.where((t < lo) | (t > hi)).select("datetime", "track", "air_temperature")


def sensor_glitches(records: DataFrame, k: float = 5) -> DataFrame:
    """Readings further from what is usual than ``k`` times the usual distance.

    What is usual is the median of a topic's readings in the same hour of the day; so is the
    distance from it. The log is counted by measure first, and both medians come from the counts.
    """
    hour = F.coalesce(F.hour(utc_timestamp("datetime")), F.lit(-1))  # -1: times that can't be read
    rows = readings(records).where("datetime is not null and measure is not null").withColumn("hour", hour)
    keys = ["topic", "hour"]
    counts = rows.groupBy(*keys, "measure").agg(F.count(F.lit(1)).alias("n"))
    usual = weighted_medians(counts, keys, "measure", "n", "usual")
    far = counts.join(usual, keys).select(*keys, "usual", F.abs(F.col("measure") - F.col("usual")).alias("distance"), "n")
    limits = weighted_medians(far, [*keys, "usual"], "distance", "n", "spread")
    return (rows.join(limits, keys)
            .where(F.abs(F.col("measure") - F.col("usual")) > k * F.col("spread") + 1e-6)
            .select("topic", "partition", "offset", "datetime", "track", "measure", "usual", "spread"))


def weather_changes(records: DataFrame) -> DataFrame:
    """What each hourly build of the weather table added or revised.

    A build at the end of an hour covers all readings appended before. Readings are summed by
    track, minute and build, and the builds' sums are added up in order, so that no build reads
    the log again.
    """
    rows = readings(records).withColumn("built_at", F.date_trunc("hour", "timestamp") + F.expr("interval 1 hour"))
    sums = []
    for t in TOPICS:
        measure = F.when(F.col("topic") == t, F.col("measure"))
        sums += [F.count_if(F.col("topic") == t).alias(f"n_{t}"), F.sum(measure).alias(f"s_{t}"),
                 F.count(measure).alias(f"c_{t}")]
    keys = ["datetime_minute", "track"]
    new = rows.groupBy(*keys, "built_at").agg(*sums)
    so_far = Window.partitionBy(*keys).orderBy("built_at")
    upto = new.select(*keys, "built_at", *[F.sum(c).over(so_far).alias(c) for c in new.columns if c[1] == "_"])
    complete = upto.where(" and ".join(f"n_{t} > 0" for t in TOPICS))
    first = F.row_number().over(so_far) == 1
    return complete.select("built_at", *keys, F.when(first, "new").otherwise("revised").alias("change"),
                           *[F.round(F.try_divide(f"s_{t}", f"c_{t}"), 1).alias(t) for t in TOPICS])


SESSIONS = {"race": ("date", "time"), "quali": ("quali_date", "quali_time"), "fp1": ("fp1_date", "fp1_time"),
            "fp2": ("fp2_date", "fp2_time"), "fp3": ("fp3_date", "fp3_time")}


def session_weather(races: DataFrame, circuits: DataFrame, records: DataFrame, hours: int = 2) -> DataFrame:
    """Mean weather of every session of the calendar with a valid start, over ``hours`` from it.

    Sessions meet readings by track and hour, so that only readings of a session's own hours are
    compared with its start and end. Sessions without readings are kept.
    """
    starts = [F.struct(F.lit(name).alias("session"), F.when(
        F.col(day).rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & F.col(time).rlike(r"^[0-9]{2}:[0-9]{2}:[0-9]{2}\z"),
        F.try_to_timestamp(F.concat_ws(" ", day, time), F.lit("yyyy-MM-dd HH:mm:ss"))).alias("starts_at"))
        for name, (day, time) in SESSIONS.items()]
    sessions = (races.select("raceid", "circuitid", F.inline(F.array(*starts))).where("starts_at is not null")
                .join(circuits.select("circuitid", F.col("circuitref").alias("track")), "circuitid", "left"))
    length = F.expr(f"interval {hours} hours")
    within = sessions.withColumn("ends_at", F.col("starts_at") + length).withColumn("hour", F.explode(F.sequence(
        F.date_trunc("hour", "starts_at"), F.date_trunc("hour", F.col("starts_at") + length), F.expr("interval 1 hour"))))
    taken = (readings(records).select("topic", "track", "measure", utc_timestamp("datetime").alias("at"))
             .withColumn("hour", F.date_trunc("hour", "at")))
    means = (taken.join(within, ["track", "hour"]).where("at >= starts_at and at < ends_at")
             .groupBy("raceid", "session").agg(F.count(F.lit(1)).alias("readings"), *[
                 F.avg(F.when(F.col("topic") == t, F.col("measure"))).alias(t) for t in TOPICS]))
    return sessions.join(means, ["raceid", "session"], "left").select(
        "raceid", "session", "starts_at", F.coalesce("readings", F.lit(0)).alias("readings"), *TOPICS)
