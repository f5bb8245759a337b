"""The warehouse's declared data checks, per model (82 in all)."""

from __future__ import annotations

from pitwall.operators.quality import (Check, between, exists, has_type, longer_than, not_null,
                                       unique)
from pitwall.functions.readings import MEASURE_BY_TOPIC

SENSOR_STAGING = {f"iot_{t}": m for t, m in MEASURE_BY_TOPIC.items()}
SENSOR_MINUTE = {f"iot_{t}_1min": m for t, m in MEASURE_BY_TOPIC.items()}


def _sensor_staging_checks(model: str, measure: str) -> list[Check]:
    checks = [not_null("datetime_minute"), not_null("track"), not_null(measure),
              has_type("datetime_minute", "timestamp"), has_type("track", "string")]
    if measure == "air_temperature":
        checks.append(between("air_temperature", -100, 100))
    return checks


STAGING_CHECKS: dict[str, list[Check]] = {
    "f1_circuits": [not_null("circuitid"), not_null("circuit_name"), not_null("location"),
                    not_null("country"), unique("circuitid")],
    "f1_constructors": [not_null("constructorid"), unique("constructorid"),
                        longer_than("constructorref", 0)],
    "f1_drivers": [not_null("driverid"), unique("driverid"), longer_than("forename", 0),
                   longer_than("surname", 0)],
    "f1_races": [not_null("raceid")],
    "f1_results": [not_null("resultid"), not_null("raceid"), unique("resultid")],
    "f1_status": [not_null("statusid"), not_null("status"), unique("statusid")],
    **{m: _sensor_staging_checks(m, meas) for m, meas in SENSOR_STAGING.items()},
}

MART_CHECKS: dict[str, list[Check]] = {
    "dim_circuit": [not_null("circuit_key"), not_null("circuit_name"), not_null("circuitref"),
                    not_null("location"), not_null("country"), unique("circuit_key")],
    "dim_constructor": [not_null("constructor_key"), not_null("constructor_name"),
                        unique("constructor_key")],
    "dim_driver": [not_null("driver_key"), not_null("forename"), not_null("surname"),
                   not_null("dob"), unique("driver_key")],
    "dim_race": [not_null("race_key"), unique("race_key")],
    "dim_status": [not_null("status_key"), not_null("status"), unique("status_key")],
    "fact_race_result": [not_null("race_result_key"), unique("race_result_key")],
    "fact_sprint_result": [not_null("sprint_result_key"), unique("sprint_result_key")],
    "fact_qualifying_result": [not_null("qualifying_key"), unique("qualifying_key"),
                               exists("qualifying_key")],
    **{m: [not_null("measurement_key"), not_null("datetime_minute"), not_null("track"),
           not_null(meas)] for m, meas in SENSOR_MINUTE.items()},
}

ALL_CHECKS: dict[str, list[Check]] = {**STAGING_CHECKS, **MART_CHECKS}
