"""Small hand-built inputs whose answers are worked out by hand, including odd rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pitwall.functions import surrogate_key
from pitwall.operators.history import as_of, scd2_merge, scd2_versions
from pitwall.operators.incremental import delete_insert, newer_than, upsert_latest
from pitwall.operators.joins import join_valid_at
from pitwall.operators.quality import between, longer_than, not_null, run_checks, unique
from pitwall.operators.timeseries import align_series
from pitwall.plans import racing, reports
from pitwall.sources.schemas import (CONSTRUCTORS, DRIVERS, RACES, RESULTS, STATUS)

NA = "\\N"


def _races(spark):
    rows = [(1, "2004", 1, 1, "A", "2004-05-01"), (2, "2005", 1, 1, "B", "2005-05-01"),
            (3, "2005", 2, 1, "C", "2005-06-01"), (4, "2025", 1, 1, "D", "2025-05-01"),
            (5, "2025", 2, 1, "E", NA)]
    full = [r + (NA,) * 10 for r in rows]
    cols = ["raceid", "year", "round", "circuitid", "name", "date", "time", "url", "fp1_date",
            "fp1_time", "fp2_date", "fp2_time", "fp3_date", "fp3_time", "quali_date", "quali_time"]
    return spark.createDataFrame(full, cols).select(*[F.col(f.name).cast(f.dataType) for f in RACES])


def _results(spark):
    rows = [(1, 1, 1, 1, 1, "1", 10.0), (2, 1, 2, 2, 1, "2", 10.0), (3, 2, 1, 1, 1, "1", 10.0),
            (4, 3, 1, 2, 1, "1", 10.0), (5, 2, 2, 2, 1, "2", 8.0), (6, 3, 2, 2, 1, "2", 4.5),
            (7, 4, 3, 1, 1, "1", 25.0), (8, 4, 2, 2, 2, NA, 0.0), (9, 5, 2, 2, 1, "1", 25.0),
            (10, 4, 1, 1, 99, "2", 18.0), (11, 77, 1, 1, 1, "1", 25.0)]
    df = spark.createDataFrame(rows, "resultid long, raceid long, driverid long, "
                                     "constructorid long, statusid long, position string, "
                                     "points double")
    return df.select(*[(F.col(f.name) if f.name in df.columns else F.lit(None))
                       .cast(f.dataType).alias(f.name) for f in RESULTS])


def _dims(spark):
    drivers = spark.createDataFrame(
        [(1, "Ann", "Lee", "British"), (2, "Bo", "Kim", "German"), (3, "Ann", "Lee", "French"),
         (4, "Cy", "Day", "British")], "driverid long, forename string, surname string, nationality string")
    drivers = drivers.select(*[(F.col(f.name) if f.name in drivers.columns else F.lit(None))
                               .cast(f.dataType).alias(f.name) for f in DRIVERS])
    teams = spark.createDataFrame([(1, "Red"), (2, "Blue")], "constructorid long, name string")
    teams = teams.select(*[(F.col(f.name) if f.name in teams.columns else F.lit(None))
                           .cast(f.dataType).alias(f.name) for f in CONSTRUCTORS])
    status = spark.createDataFrame([(1, "Finished"), (2, "Engine")], STATUS)
    return drivers, teams, status


def test_race_history_example(spark):
    drivers, teams, status = _dims(spark)
    rows = racing.race_result_rows(_results(spark), _races(spark), status)
    assert sorted(r.resultid for r in rows.collect()) == [1, 2, 3, 4, 5, 6, 7, 8]
    cpbs = {(r.season, r.constructor_name): r.total_points for r in
            reports.constructors_points_by_season(rows, teams).collect()}
    assert cpbs == {(2005, "Blue"): 22.5, (2005, "Red"): 10.0, (2025, "Red"): 25.0,
                    (2025, "Blue"): 0.0}
    counts = {r.nationality: r.driver_count for r in
              reports.countries_driver_count(rows, drivers).collect()}
    assert counts == {"British": 1, "French": 1, "German": 1}
    wins = {r.driver: r.race_wins for r in reports.drivers_most_race_wins(rows, drivers).collect()}
    assert wins == {"Ann Lee": 4}
    champs = {tuple(r) for r in reports.drivers_season_winning(rows, drivers, teams).collect()}
    assert champs == {(2004, "Ann Lee", "Red", 10.0), (2004, "Bo Kim", "Blue", 10.0),
                      (2005, "Bo Kim", "Blue", 13.0), (2025, "Ann Lee", "Red", 25.0)}
    rejects = {(r.resultid, r.reason) for r in
               racing.race_result_rejects(_results(spark), _races(spark), status).collect()}
    assert rejects == {(9, "bad_race_date"), (10, "unknown_status"), (11, "unknown_race")}


def test_surrogate_keys(spark):
    df = spark.createDataFrame([(1, None)], "a long, b string")
    r = df.select(surrogate_key("a").alias("k1"), surrogate_key("b").alias("k2"),
                  surrogate_key(F.lit("2024-01-01 00:01:00").cast("timestamp"),
                                F.lit("monaco")).alias("k3")).first()
    assert r.k1 == "c4ca4238a0b923820dcc509a6f75849b"
    assert r.k2 == "f14cc5cdce0420f4a5a6b6d9d7b85f39"
    assert r.k3 == "a3ab05ae8079d4ee154130fd313bb544"


def test_race_date_parsing(spark):
    df = spark.createDataFrame([(x,) for x in ["2021-03-04", " 2021-03-04 ", "2021-3-4",
                                               "1987-04-31", "04/03/2021", NA, "2021", None]],
                               "date string")
    got = [r[0] for r in df.select(racing.iso_date("date")).collect()]
    assert got == [dt.date(2021, 3, 4), dt.date(2021, 3, 4)] + [None] * 6


def test_sensor_alignment_example(spark):
    rows = [("air", "monaco", 20.1), ("air", "monaco", 20.2), ("track", "monaco", 30.0),
            ("hum", "monaco", 50.0), ("hum", "monaco", 52.0), ("pres", "monaco", 1013.0),
            ("air", "spa", 21.0), ("track", "spa", 31.0), ("hum", "spa", 60.0),
            ("air", "monza", 22.0), ("track", "monza", 32.0), ("hum", "monza", None),
            ("pres", "monza", 1010.0)]
    df = spark.createDataFrame(rows, "tag string, track string, v double")
    out = {r.track: (r.air, r.track_t, r.hum, r.pres) for r in align_series(
        df, ["track"], "tag", "v", ["air", "track", "hum", "pres"],
        {"air": "air", "track": "track_t", "hum": "hum", "pres": "pres"}).collect()}
    assert out == {"monaco": (20.2, 30.0, 51.0, 1013.0), "monza": (22.0, 32.0, None, 1010.0)}


def test_delete_insert_and_upsert(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    batch = spark.createDataFrame([("b", 3), ("b", 4), ("c", 5)], "k string, v int")
    assert sorted(map(tuple, delete_insert(target, batch, ["k"]).collect())) == \
        [("a", 1), ("b", 3), ("b", 4), ("c", 5)]
    assert sorted(map(tuple, upsert_latest(target, batch, ["k"], "v").collect())) == \
        [("a", 1), ("b", 4), ("c", 5)]
    # Loading the same batch again changes nothing.
    once = delete_insert(target, batch, ["k"])
    assert sorted(map(tuple, delete_insert(once, batch, ["k"]).collect())) == \
        sorted(map(tuple, once.collect()))


def test_strict_cursor(spark):
    batch = spark.createDataFrame([("00:00:50",), ("00:01:10",), ("00:01:40",), (None,)], "t string")
    mark = spark.createDataFrame([("00:01:10",)], "t string").select(F.max("t")).scalar()
    assert [r.t for r in newer_than(batch, "t", mark).collect()] == ["00:01:40"]
    assert newer_than(batch, "t", None).count() == 4


def test_scd2_history_example(spark):
    t1, t2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 8)
    s1 = spark.createDataFrame([(1, "Finished"), (2, "Engine"), (3, None), (4, "Spun")],
                               "statusid long, status string")
    s2 = spark.createDataFrame([(1, "Finished"), (2, "Power unit"), (3, "Gearbox"), (5, "Retired")],
                               "statusid long, status string")
    h1 = scd2_merge(None, s1, ["statusid"], ["status"], F.lit(t1))
    h2 = scd2_merge(h1, s2, ["statusid"], ["status"], F.lit(t2))
    got = sorted(map(tuple, h2.collect()), key=lambda r: (r[0], r[2]))
    assert got == [(1, "Finished", t1, None), (2, "Engine", t1, t2), (2, "Power unit", t2, None),
                   (3, None, t1, t2), (3, "Gearbox", t2, None), (4, "Spun", t1, None),
                   (5, "Retired", t2, None)]
    # Replaying the second run with the same clock and rows changes nothing.
    again = scd2_merge(h2, s2, ["statusid"], ["status"], F.lit(t2))
    assert sorted(map(tuple, again.collect()), key=lambda r: (r[0], r[2])) == got
    # The one-pass derivation gives the same versions.
    snaps = s1.withColumn("run", F.lit(t1)).unionByName(s2.withColumn("run", F.lit(t2)))
    versions = scd2_versions(snaps, ["statusid"], ["status"], "run")
    assert sorted(map(tuple, versions.collect()), key=lambda r: (r[0], r[2])) == got
    # Half-open intervals: a lookup at exactly t2 sees only the new version of key 2.
    at_t2 = {r.statusid: r.status for r in as_of(h2, F.lit(t2)).collect()}
    assert at_t2[2] == "Power unit" and at_t2[3] == "Gearbox"
    fact = spark.createDataFrame([(2, t2)], "statusid long, at timestamp")
    hits = join_valid_at(fact, h2, ["statusid"], "at", closed="left").collect()
    assert [r.status for r in hits] == ["Power unit"]


def test_checks_fail_on_dirty_rows(spark):
    df = spark.createDataFrame([(1, "", -100.0), (1, " ", 100.0), (1, "a", 100.1), (2, None, None),
                                (None, None, None), (None, None, None)],
                               "id long, name string, t double")
    res = {(r.column_name, r.check): r.failures for r in run_checks(
        spark, "m", df, [not_null("id"), unique("id"), longer_than("name", 0),
                         between("t", -100, 100)]).collect()}
    assert res == {("id", "not_null"): 2, ("id", "unique"): 1, ("name", "min_length"): 1,
                   ("t", "between"): 1}
