"""Data-quality jobs over the staging and mart layers."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from pitwall.functions import utc_instant
from pitwall.functions.readings import MEASURE_BY_TOPIC, TOPICS
from pitwall.operators.quality import (Check, duplicate_values, failing_rows, run_checks)
from pitwall.operators.store import Warehouse
from pitwall.plans import racing, weather
from pitwall.plans.declared_checks import ALL_CHECKS, STAGING_CHECKS, SENSOR_STAGING
from pitwall.session import configure
from pitwall.sources.tables import RawSource

RACE_STAGING = {
    "f1_circuits": ("f1_circuits", racing.stage_circuits),
    "f1_constructors": ("f1_constructors", racing.stage_constructors),
    "f1_drivers": ("f1_drivers", racing.stage_drivers),
    "f1_races": ("f1_races", racing.stage_races),
    "f1_results": ("f1_results", racing.stage_results),
    "f1_status": ("f1_status", racing.stage_status),
}


def _raw(spark, source_dir) -> RawSource:
    configure(spark)
    return RawSource(spark, source_dir)


def _kind(checks: list[Check], kind: str) -> list[Check]:
    return [c for c in checks if c.kind == kind]


def _sensor_not_null(records: DataFrame) -> DataFrame:
    """Not-null failures of the four sensor staging tables, from one decode of the log."""
    r = weather.readings(records)
    cols = []
    for topic in TOPICS:
        model = f"iot_{topic}"
        in_topic = F.col("topic") == topic
        for column in ("datetime_minute", "track", MEASURE_BY_TOPIC[topic]):
            src = "measure" if column == MEASURE_BY_TOPIC[topic] else column
            cols.append(F.struct(F.lit(model).alias("model"), F.lit(column).alias("column_name"),
                                 F.count_if(in_topic & F.col(src).isNull()).cast("long")
                                 .alias("failures")))
    return r.agg(F.array(*cols).alias("a")).select(F.inline("a"))


def staging_not_null_failures(raw: RawSource) -> DataFrame:
    parts = []
    for model, (raw_name, stage) in RACE_STAGING.items():
        checks = _kind(STAGING_CHECKS[model], "not_null")
        df = stage(raw.table(raw_name))
        parts.append(run_checks(raw.spark, model, df, checks)
                     .select("model", "column_name", "failures"))
    parts.append(_sensor_not_null(raw.sensor_records))
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))


def run_staging_not_null_failures(spark, source_dir, warehouse=None) -> DataFrame:
    """The 23 declared not-null checks of the staging layer, one row each, zero included."""
    return staging_not_null_failures(_raw(spark, source_dir))


def run_staging_unique_failures(spark, source_dir, warehouse=None) -> DataFrame:
    """The declared uniqueness checks of the staging layer: values occurring twice or more."""
    raw = _raw(spark, source_dir)
    parts = []
    for model, (raw_name, stage) in RACE_STAGING.items():
        for c in _kind(STAGING_CHECKS[model], "unique"):
            dup = duplicate_values(stage(raw.table(raw_name)), c.column)
            parts.append(dup.agg(F.count(F.lit(1)).cast("long").alias("failures"))
                         .select(F.lit(model).alias("model"),
                                 F.lit(c.column).alias("column_name"), "failures"))
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))


def run_name_length_failures(spark, source_dir, warehouse=None) -> DataFrame:
    """Every row failing a minimum-length check on team references and driver names."""
    raw = _raw(spark, source_dir)
    parts = []
    for model, id_col in (("f1_constructors", "constructorid"), ("f1_drivers", "driverid")):
        raw_name, stage = RACE_STAGING[model]
        df = stage(raw.table(raw_name))
        for c in _kind(STAGING_CHECKS[model], "min_length"):
            parts.append(failing_rows(df, c).select(
                F.lit(model).alias("model"), F.lit(c.column).alias("column_name"),
                F.col(id_col).alias("id"), F.col(c.column).alias("value")))
    return reduce(DataFrame.unionByName, parts)


def schema_assertions(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Compare the columns of stored tables with the declared types and required columns."""
    rows = []
    for model, table in tables.items():
        types = {f.name: f.dataType.typeName() for f in table.schema.fields}
        checks = ALL_CHECKS[model]
        rows += [(model, c.column, "type", c.arg, "pass" if types.get(c.column) == c.arg else "fail")
                 for c in _kind(checks, "type")]
        rows += [(model, c.column, "exists", None, "pass" if c.column in types else "fail")
                 for c in _kind(checks, "exists")]
    return spark.createDataFrame(rows, "model string, column_name string, check string, "
                                       "expected string, status string")


def run_schema_assertions(spark, source_dir, warehouse=None) -> DataFrame:
    """Build the sensor staging tables and the qualifying fact, then check them as stored."""
    raw = _raw(spark, source_dir)
    wh = warehouse or Warehouse.fresh(spark, "schema_assertions")
    tables = {model: wh.overwrite(weather.stage_sensor(raw.sensor_records, model[len("iot_"):]), "staging", model)
              for model in SENSOR_STAGING}
    tables["fact_qualifying_result"] = wh.overwrite(
        racing.fact_qualifying_result(raw.f1_qualifying, raw.f1_races), "marts", "fact_qualifying_result")
    return schema_assertions(spark, tables)


def sensor_freshness(records: DataFrame, as_of, warn_after_seconds: int = 3600) -> DataFrame:
    """Newest load time per sensor source, its age at ``as_of``, and 'pass' or 'warn'."""
    spark = records.sparkSession
    sources = spark.createDataFrame([(f"iot_{t}", t) for t in TOPICS], "source string, topic string")
    newest = (records.where(F.col("topic").isin(*TOPICS)).groupBy("topic")
              .agg(F.max("timestamp").alias("max_loaded_at")))
    j = sources.join(newest, "topic", "left")
    age = F.floor((F.unix_micros(as_of) - F.unix_micros("max_loaded_at")) / F.lit(1_000_000))
    return j.select("source", "max_loaded_at", age.cast("long").alias("age_seconds")) \
        .withColumn("status", F.when(F.col("age_seconds") <= warn_after_seconds, "pass")
                    .otherwise("warn"))


def run_sensor_freshness(spark, source_dir, warehouse=None, as_of=None,
                         warn_after_seconds: int = 3600) -> DataFrame:
    """Warn when a sensor source has not received data for more than ``warn_after_seconds``."""
    raw = _raw(spark, source_dir)
    at = as_of if as_of is not None else utc_instant(2026, 3, 29, 2, 0, 0)
    return sensor_freshness(raw.sensor_records, at, warn_after_seconds)


def built_models(raw: RawSource, store: Callable[[str, DataFrame], DataFrame]) -> dict[str, DataFrame]:
    """Every checked model, stored by ``store`` (name, rows). Minute tables are built from the stored
    readings, so that the sensor log is decoded once."""
    rows = racing.race_result_rows(raw.f1_results, raw.f1_races, raw.f1_status)
    models = {model: stage(raw.table(raw_name)) for model, (raw_name, stage) in RACE_STAGING.items()}
    for topic in TOPICS:
        staged = models[f"iot_{topic}"] = store(f"iot_{topic}", weather.stage_sensor(raw.sensor_records, topic))
        models[f"iot_{topic}_1min"] = weather.minute_table(staged, topic)
    models.update({
        "dim_circuit": racing.dim_circuit(raw.f1_circuits),
        "dim_constructor": racing.dim_constructor(raw.f1_constructors),
        "dim_driver": racing.dim_driver(raw.f1_drivers),
        "dim_race": racing.dim_race(raw.f1_races),
        "dim_status": racing.dim_status(raw.f1_status),
        "fact_race_result": racing.fact_race_result(rows),
        "fact_sprint_result": racing.fact_sprint_result(raw.f1_sprint_results, raw.f1_races),
        "fact_qualifying_result": racing.fact_qualifying_result(raw.f1_qualifying, raw.f1_races),
    })
    done = {f"iot_{topic}" for topic in TOPICS}
    return {name: df if name in done else store(name, df) for name, df in models.items()}


def check_suite(spark: SparkSession, models: dict[str, DataFrame],
                checks_by_model: dict | None = None) -> DataFrame:
    """Declared checks (all by default) over the given models: one status row per check."""
    parts = [run_checks(spark, name, models.get(name), checks)
             for name, checks in (checks_by_model or ALL_CHECKS).items()]
    return reduce(DataFrame.unionByName, parts)


def run_warehouse_check_suite(spark, source_dir, warehouse=None) -> DataFrame:
    """Build and store every checked model, then run all 82 declared checks on what was stored."""
    wh = warehouse or Warehouse.fresh(spark, "warehouse_check_suite")
    return check_suite(spark, built_models(_raw(spark, source_dir), lambda name, df: wh.overwrite(df, "checked", name)))
