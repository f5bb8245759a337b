"""Declared schemas of the raw tables.

Every column is nullable; constraints are checked after loading. Reading with a declared
schema keeps the staging layer stable when the source adds columns, and lets Spark prune
the Parquet scan to the columns a model uses.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D, TS, B = (T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(),
                     T.TimestampType(), T.BinaryType())


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CIRCUITS = _struct(("circuitid", L), ("circuitref", S), ("name", S), ("location", S),
                   ("country", S), ("lat", D), ("lng", D), ("alt", I), ("url", S))

CONSTRUCTORS = _struct(("constructorid", L), ("constructorref", S), ("name", S),
                       ("nationality", S), ("url", S))

STATUS = _struct(("statusid", L), ("status", S))

STATUS_SYNCS = _struct(("statusid", L), ("status", S), ("synced_at", TS))

DRIVERS = _struct(("driverid", L), ("driverref", S), ("number", S), ("code", S), ("forename", S),
                  ("surname", S), ("dob", S), ("nationality", S), ("url", S))

RACES = _struct(("raceid", L), ("year", S), ("round", I), ("circuitid", L), ("name", S),
                ("date", S), ("time", S), ("url", S), ("fp1_date", S), ("fp1_time", S),
                ("fp2_date", S), ("fp2_time", S), ("fp3_date", S), ("fp3_time", S),
                ("quali_date", S), ("quali_time", S))

_RESULT_COMMON = (("resultid", L), ("raceid", L), ("driverid", L), ("constructorid", L),
                  ("statusid", L), ("number", S), ("grid", I), ("position", S),
                  ("positiontext", S), ("positionorder", I), ("points", D), ("laps", I),
                  ("time", S), ("milliseconds", S), ("fastestlap", S))

RESULTS = _struct(*_RESULT_COMMON, ("rank", S))

SPRINT_RESULTS = _struct(*_RESULT_COMMON, ("fastestlaptime", S))

QUALIFYING = _struct(("qualifyid", L), ("raceid", L), ("driverid", L), ("constructorid", L),
                     ("position", I), ("q1", S), ("q2", S), ("q3", S))

SENSOR_RECORDS = _struct(("key", B), ("value", B), ("topic", S), ("partition", I),
                         ("offset", L), ("timestamp", TS), ("timestampType", I))

QUEUE_MESSAGES = _struct(("messageId", S), ("queue", S), ("body", S), ("sent_at", TS),
                         ("receive_count", I))

RAW_SCHEMAS: dict[str, T.StructType] = {
    "f1_circuits": CIRCUITS,
    "f1_constructors": CONSTRUCTORS,
    "f1_status": STATUS,
    "f1_status_syncs": STATUS_SYNCS,
    "f1_drivers": DRIVERS,
    "f1_races": RACES,
    "f1_results": RESULTS,
    "f1_sprint_results": SPRINT_RESULTS,
    "f1_qualifying": QUALIFYING,
    "sensor_records": SENSOR_RECORDS,
    "queue_messages": QUEUE_MESSAGES,
}
