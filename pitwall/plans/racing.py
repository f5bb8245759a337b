"""Race-history models: staging, dimensions, facts and the wide race table.

Models are pure functions of raw DataFrames. Facts carry the natural ids alongside the hashed
keys internally, so reports join dimensions on 8-byte integers instead of 32-character hashes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from pitwall.functions import iso_date, surrogate_key, to_int, utc_instant
from pitwall.operators.joins import join_valid_at

# Constant validity interval given to every status row.
VALID_FROM = (1900, 1, 1)
VALID_TO = (9999, 12, 31)


# ----------------------------------------------------------------------------- staging

def stage_circuits(circuits: DataFrame) -> DataFrame:
    return circuits.select(
        "circuitid", F.col("name").alias("circuit_name"), "country", "location", "alt",
        "lat", "lng", "circuitref", "url")


def stage_constructors(constructors: DataFrame) -> DataFrame:
    return constructors.select(
        "constructorid", "constructorref", F.col("name").alias("constructor_name"),
        F.col("nationality").alias("constructor_nationality"), "url")


def stage_drivers(drivers: DataFrame) -> DataFrame:
    return drivers.select(
        "dob", "url", "code", "number", "surname", "driverid", "forename", "driverref",
        F.col("nationality").alias("driver_nationality"))


def stage_races(races: DataFrame) -> DataFrame:
    return races.select(
        "url", iso_date("date").alias("race_date"), F.col("name").alias("race_name"), "time",
        to_int("year").alias("race_year"), "round", "raceid", "fp1_date", "fp1_time",
        "fp2_date", "fp2_time", "fp3_date", "fp3_time", "circuitid", "quali_date",
        "quali_time")


RESULT_COLUMNS = ["grid", "laps", "rank", "time", "number", "points", "raceid", "driverid",
                  "position", "resultid", "statusid", "fastestlap", "milliseconds",
                  "positiontext", "constructorid", "positionorder"]

SPRINT_COLUMNS = [c for c in RESULT_COLUMNS if c != "rank"] + ["fastestlaptime"]


def stage_results(results: DataFrame) -> DataFrame:
    return results.select(*RESULT_COLUMNS)


def stage_sprint_results(sprints: DataFrame) -> DataFrame:
    return sprints.select(*SPRINT_COLUMNS)


def stage_qualifying(qualifying: DataFrame) -> DataFrame:
    return qualifying.select("qualifyid", "raceid", "driverid", "constructorid", "position",
                             "q1", "q2", "q3")


def stage_status(status: DataFrame) -> DataFrame:
    return status.select("statusid", "status",
                         utc_instant(*VALID_FROM).alias("valid_from"),
                         utc_instant(*VALID_TO).alias("valid_to"))


# -------------------------------------------------------------------------- dimensions

def dim_circuit(circuits: DataFrame) -> DataFrame:
    return circuits.select(
        surrogate_key("circuitid").alias("circuit_key"), F.col("name").alias("circuit_name"),
        "circuitref", "location", "country", "alt", "lat", "lng")


def dim_constructor(constructors: DataFrame) -> DataFrame:
    return constructors.select(
        surrogate_key("constructorid").alias("constructor_key"),
        F.col("name").alias("constructor_name"),
        F.col("nationality").alias("constructor_nationality"))


def dim_driver(drivers: DataFrame) -> DataFrame:
    return drivers.select(
        surrogate_key("driverid").alias("driver_key"), "forename", "surname", "dob",
        F.col("nationality").alias("driver_nationality"))


def dim_race(races: DataFrame) -> DataFrame:
    return races.select(
        surrogate_key("raceid").alias("race_key"), F.col("name").alias("race_name"),
        iso_date("date").alias("race_date"), "time", to_int("year").alias("race_year"), "round")


def dim_status(status: DataFrame) -> DataFrame:
    s = stage_status(status)
    return s.select(surrogate_key("statusid").alias("status_key"), "statusid", "status",
                    "valid_from", "valid_to")


# ------------------------------------------------------------------------------- facts

def race_result_rows(results: DataFrame, races: DataFrame, status: DataFrame) -> DataFrame:
    """Counted race results with natural ids: each result paired with its race when the race
    date parses, and with its status when the status is valid on that date.

    Columns: resultid, raceid, driverid, constructorid, statusid, circuitid, grid, position,
    laps, points, season, race_date, race_name, time, round, status.
    """
    race = (stage_races(races).where(F.col("race_date").isNotNull())
            .select("raceid", "circuitid", F.col("race_year").alias("season"), "race_date",
                    "race_name", "time", "round"))
    res = results.select("resultid", "raceid", "driverid", "constructorid", "statusid",
                         "grid", "position", "laps", "points")
    with_race = res.join(race, "raceid", "inner")
    return join_valid_at(with_race, stage_status(status), ["statusid"], "race_date")


def fact_race_result(rows: DataFrame) -> DataFrame:
    return rows.select(
        surrogate_key("resultid").alias("race_result_key"),
        surrogate_key("raceid").alias("race_key"),
        surrogate_key("driverid").alias("driver_key"),
        surrogate_key("constructorid").alias("constructor_key"),
        surrogate_key("circuitid").alias("circuit_key"),
        surrogate_key("statusid").alias("status_key"),
        F.col("grid").alias("starting_grid_position"),
        F.col("position").alias("finishing_position"),
        F.col("laps").alias("laps_completed"), "points", "season", "race_date")


def _race_lookup(races: DataFrame) -> DataFrame:
    return races.select("raceid", "circuitid", iso_date("date").alias("race_date"))


def fact_qualifying_result(qualifying: DataFrame, races: DataFrame) -> DataFrame:
    j = qualifying.join(_race_lookup(races), "raceid", "inner")
    return j.select(
        surrogate_key("qualifyid").alias("qualifying_key"),
        surrogate_key("raceid").alias("race_key"),
        surrogate_key("driverid").alias("driver_key"),
        surrogate_key("constructorid").alias("constructor_key"),
        surrogate_key("circuitid").alias("circuit_key"),
        "q1", "q2", "q3", "position", "race_date")


def fact_sprint_result(sprints: DataFrame, races: DataFrame) -> DataFrame:
    j = sprints.join(races.select("raceid", "circuitid"), "raceid", "inner")
    return j.select(
        surrogate_key("resultid").alias("sprint_result_key"),
        surrogate_key("raceid").alias("race_key"),
        surrogate_key("driverid").alias("driver_key"),
        surrogate_key("constructorid").alias("constructor_key"),
        surrogate_key("circuitid").alias("circuit_key"),
        surrogate_key("statusid").alias("status_key"),
        "fastestlap", "fastestlaptime", "positionorder")


OBT_COLUMNS = ["race_result_key", "starting_grid_position", "finishing_position",
               "laps_completed", "points", "season", "race_date", "race_name", "time", "round",
               "circuit_name", "circuitref", "location", "country", "alt", "lat", "lng",
               "forename", "surname", "dob", "driver_nationality", "constructor_name",
               "constructor_nationality", "statusid", "status"]


def obt_race_result(rows: DataFrame, circuits: DataFrame, drivers: DataFrame,
                    constructors: DataFrame) -> DataFrame:
    """The wide race table: counted results with race, circuit, driver, team and status."""
    circ = circuits.select("circuitid", F.col("name").alias("circuit_name"), "circuitref",
                           "location", "country", "alt", "lat", "lng")
    drv = drivers.select("driverid", "forename", "surname", "dob",
                         F.col("nationality").alias("driver_nationality"))
    con = constructors.select("constructorid", F.col("name").alias("constructor_name"),
                              F.col("nationality").alias("constructor_nationality"))
    j = (rows.join(circ, "circuitid").join(drv, "driverid").join(con, "constructorid"))
    return j.select(
        surrogate_key("resultid").alias("race_result_key"),
        F.col("grid").alias("starting_grid_position"),
        F.col("position").alias("finishing_position"),
        F.col("laps").alias("laps_completed"),
        *[c for c in OBT_COLUMNS[4:]])


def race_result_rejects(results: DataFrame, races: DataFrame, status: DataFrame) -> DataFrame:
    """Results the fact drops, with the first reason that applies."""
    race_state = (races.groupBy("raceid")
                  .agg(F.max(iso_date("date").isNotNull()).alias("has_valid_date")))
    known_status = status.where(F.col("statusid").isNotNull()).select("statusid").distinct() \
        .withColumn("status_known", F.lit(True))
    j = (results.select("resultid", "raceid", "statusid")
         .join(race_state, "raceid", "left")
         .join(known_status, "statusid", "left"))
    reason = (F.when(F.col("has_valid_date").isNull(), F.lit("unknown_race"))
              .when(~F.col("has_valid_date"), F.lit("bad_race_date"))
              .when(F.col("status_known").isNull(), F.lit("unknown_status")))
    return (j.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("resultid", "raceid", "statusid", "reason"))
