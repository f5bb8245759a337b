"""Track-weather jobs: staging and minute tables, the aligned weather table and its views."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from pitwall.functions.readings import TOPICS
from pitwall.operators.incremental import load_newer
from pitwall.operators.store import Warehouse
from pitwall.plans import weather
from pitwall.plans.race_jobs import store_and_check
from pitwall.session import configure
from pitwall.sources.tables import RawSource


def _setup(spark, source_dir, warehouse, name):
    configure(spark)
    return RawSource(spark, source_dir), warehouse or Warehouse.fresh(spark, name)


def build_staging(spark: SparkSession, raw: RawSource, wh: Warehouse, topic: str) -> DataFrame:
    """First build of one sensor staging table: store it, save its cursor, run its checks."""
    name = f"iot_{topic}"
    stored = store_and_check(spark, wh, "staging", name,
                             weather.stage_sensor(raw.sensor_records, topic))
    wh.reached("staging", name, "datetime")
    return stored


def build_minute(spark: SparkSession, wh: Warehouse, staged: DataFrame, topic: str) -> DataFrame:
    """First build of one per-minute table from its stored staging table."""
    name = f"iot_{topic}_1min"
    stored = store_and_check(spark, wh, "marts", name, weather.minute_table(staged, topic))
    wh.reached("marts", name, "datetime_minute")
    return stored


def _stage_job(topic: str):
    def job(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
        raw, wh = _setup(spark, source_dir, warehouse, f"iot_{topic}")
        return build_staging(spark, raw, wh, topic)
    job.__name__ = f"run_stage_{topic}"
    job.__doc__ = (f"First build of staging.iot_{topic}: decode the {topic} readings, cast the "
                   f"measure to double, add the minute, save the cursor and run the checks.")
    return job


run_stage_air_temp = _stage_job("air_temp")
run_stage_track_temp = _stage_job("track_temp")
run_stage_humidity = _stage_job("humidity")
run_stage_air_pressure = _stage_job("air_pressure")


def _minute_job(topic: str):
    def job(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
        raw, wh = _setup(spark, source_dir, warehouse, f"iot_{topic}_1min")
        staged = weather.stage_sensor(raw.sensor_records, topic)
        return build_minute(spark, wh, staged, topic)
    job.__name__ = f"run_{topic}_1min"
    job.__doc__ = (f"First build of marts.iot_{topic}_1min: every {topic} reading with its minute "
                   f"and hashed (minute, track) key; saves the minute cursor and runs the checks.")
    return job


run_air_temp_1min = _minute_job("air_temp")
run_track_temp_1min = _minute_job("track_temp")
run_humidity_1min = _minute_job("humidity")
run_air_pressure_1min = _minute_job("air_pressure")


def run_obt_iot(spark, source_dir, warehouse=None) -> DataFrame:
    """Overwrite the wide weather table: complete (minute, track) pairs with rounded means."""
    raw, wh = _setup(spark, source_dir, warehouse, "obt_iot")
    return wh.overwrite(weather.obt_iot(raw.sensor_records), "marts", "obt_iot")


def run_live_track_weather(spark, source_dir, warehouse=None) -> DataFrame:
    """Latest complete weather reading per track."""
    raw, _ = _setup(spark, source_dir, warehouse, "live_track_weather")
    return weather.live_track_weather(weather.obt_iot(raw.sensor_records))


def run_incomplete_weather_minutes(spark, source_dir, warehouse=None) -> DataFrame:
    """Track minutes dropped from the weather table, with the topics that did not report."""
    raw, _ = _setup(spark, source_dir, warehouse, "incomplete_weather_minutes")
    return weather.incomplete_weather_minutes(raw.sensor_records)


def run_air_temp_range_failures(spark, source_dir, warehouse=None) -> DataFrame:
    """Staged air temperatures outside -100..100 degrees (NULL passes)."""
    raw, _ = _setup(spark, source_dir, warehouse, "air_temp_range_failures")
    return weather.air_temp_range_failures(raw.sensor_records)


def run_sensor_glitches(spark, source_dir, warehouse=None, k: float = 5) -> DataFrame:
    """Absurd readings of all four sensors."""
    raw, _ = _setup(spark, source_dir, warehouse, "sensor_glitches")
    return weather.sensor_glitches(raw.sensor_records, k)


def run_session_weather(spark, source_dir, warehouse=None, hours: int = 2) -> DataFrame:
    """Weather during every practice, qualifying and race session."""
    raw, _ = _setup(spark, source_dir, warehouse, "session_weather")
    return weather.session_weather(raw.f1_races, raw.f1_circuits, raw.sensor_records, hours)


def run_publish_weather_changes(spark, source_dir, warehouse=None) -> DataFrame:
    """Append to the feed what the hourly builds since the last one published have changed.

    Consumers read the feed past the newest ``built_at`` that they know."""
    raw, wh = _setup(spark, source_dir, warehouse, "weather_changes")
    load_newer(wh, "outbox", "weather_changes", weather.weather_changes(raw.sensor_records), "built_at", uuid.uuid4().hex)
    return wh.read("outbox", "weather_changes")


def run_build_weather_warehouse(spark, source_dir, warehouse=None) -> DataFrame:
    """First full build of the weather path: four staging tables, four minute tables (each
    from its stored staging table), then the aligned weather table from the stored minute
    tables. Cursors are saved for later increments and the declared checks are recorded."""
    raw, wh = _setup(spark, source_dir, warehouse, "weather_warehouse")
    minutes = {}
    for topic in TOPICS:
        staged = build_staging(spark, raw, wh, topic)
        minutes[topic] = build_minute(spark, wh, staged, topic)
    return wh.overwrite(weather.obt_iot_from_minutes(minutes), "marts", "obt_iot")
