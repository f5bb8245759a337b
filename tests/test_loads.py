"""Loads past a cursor, tables rewritten by partition, and histories that go on from what is stored."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from pitwall.operators import store
from pitwall.operators.incremental import load_newer
from pitwall.operators.partitions import PartitionedTable
from pitwall.operators.store import Warehouse
from pitwall.plans import load_jobs, race_jobs
from pitwall.plans.database_sync import GROWING, REPLACED, sync_race_database
from pitwall.plans.race_refresh import refresh_race_table
from tests.helpers import rows_of


def _ids(spark, *ids):
    return spark.createDataFrame([(i,) for i in ids], "id long")


def test_cursor_loads_go_on_from_stored_rows(spark, warehouse):
    load = lambda ids, name: sorted(r.id or 0 for r in load_newer(warehouse, "raw", "t", _ids(spark, *ids), "id", name).collect())
    assert load([], "a") == []
    assert load([2, 1, None, 2], "b") == [0, 1, 2, 2]
    assert load([9, 2, 3, None], "c") == [3, 9]
    assert load([9, 10], "c") == [3, 9]
    assert warehouse.reached("raw", "t", "id") == (6, 9)


def test_a_stop_between_rows_and_cursor_copies_nothing_twice(spark, warehouse, monkeypatch):
    load_newer(warehouse, "raw", "t", _ids(spark, 1, 2), "id", "a")
    with monkeypatch.context() as m:
        m.setattr(Warehouse, "write_note", lambda *a: (_ for _ in ()).throw(OSError("driver lost")))
        with pytest.raises(OSError):
            load_newer(warehouse, "raw", "t", _ids(spark, 1, 2, 3), "id", "b")
    load_newer(warehouse, "raw", "t", _ids(spark, 1, 2, 3), "id", "another name")
    assert sorted(r.id for r in warehouse.read("raw", "t").collect()) == [1, 2, 3]


def test_a_failed_first_build_leaves_a_first_build(spark, warehouse):
    broken = _ids(spark, 1).withColumn("x", F.raise_error(F.lit("disk lost")).cast("int"))
    with pytest.raises(Exception):
        load_newer(warehouse, "raw", "t", broken, "id", "a")
    assert load_newer(warehouse, "raw", "t", _ids(spark, 1, None), "id", "b").count() == 2


def test_many_small_loads_stay_few_folders(spark, warehouse, monkeypatch):
    monkeypatch.setattr(store, "LOOSE_LOADS", 4)
    most = 0
    for i in range(40):
        load_newer(warehouse, "raw", "t", _ids(spark, i, i + 1), "id", str(i))
        most = max(most, len(warehouse.parts("raw", "t")))
    assert most <= 10
    assert sorted(r.id for r in warehouse.read("raw", "t").collect()) == list(range(41))
    assert warehouse.reached("raw", "t", "id") == (41, 40)


def _files(table: PartitionedTable, value: str) -> set:
    return {(d, f) for d, _, names in os.walk(f"{table.path}/day={value}") for f in names}


def test_delete_insert_rewrites_touched_days_only(spark, warehouse):
    table = PartitionedTable(warehouse, "marts", "t", "day")
    rows = lambda *r: spark.createDataFrame(r, "k int, v string, day string").withColumn("day", F.to_date("day"))
    table.delete_insert(rows((1, "a", "2026-03-01"), (1, "b", "2026-03-01"), (2, "c", "2026-03-02"), (None, "n", None)), ["k"])
    before = {day: _files(table, day) for day in ("2026-03-01", "2026-03-02")}
    new = rows((2, "d", "2026-03-02"), (2, "d", "2026-03-02"), (3, "e", "2026-03-03"), (None, "o", None))
    for _ in range(2):
        table.delete_insert(new, ["k"])
        assert sorted((r.v, str(r.day)) for r in table.read().collect()) == [
            ("a", "2026-03-01"), ("b", "2026-03-01"), ("d", "2026-03-02"), ("d", "2026-03-02"), ("e", "2026-03-03"), ("o", "None")]
    assert _files(table, "2026-03-01") == before["2026-03-01"]
    assert _files(table, "2026-03-02") > before["2026-03-02"]


def test_a_failed_rewrite_leaves_every_day(spark, warehouse):
    table = PartitionedTable(warehouse, "marts", "t", "day")
    rows = spark.sql("select id, date_add(date'2026-03-01', cast(id as int)) day from range(4)")
    table.replace(rows, table.values_of(rows), "1")
    with pytest.raises(Exception):
        table.replace(rows.withColumn("id", F.when(F.col("id") < 3, 7).otherwise(F.raise_error(F.lit("disk lost")).cast("int"))),
                      table.values_of(rows), "2")
    assert rows_of(table.read()) == rows_of(rows) and table.last_load == "1"


def _database(spark, upto: int):
    """A race database made up for the test, whose growing tables hold ids up to ``upto``."""
    def table(name):
        ids = _ids(spark, *range(1, upto + 1))
        return ids.withColumnRenamed("id", GROWING[name]) if name in GROWING else spark.range(upto)
    return table


def test_database_sync_copies_each_row_once(spark, warehouse, monkeypatch):
    report = lambda df, run: {r.table_name: (r.rows_copied, r.rows_stored, r.cursor) for r in df.where(F.col("run") == run).collect()}
    first = report(sync_race_database(_database(spark, 3), warehouse, 1), 1)
    assert first == dict.fromkeys(GROWING, (3, 3, 3)) | dict.fromkeys(REPLACED, (3, 3, None))
    same = report(sync_race_database(_database(spark, 3), warehouse, 2), 2)
    assert same == dict.fromkeys(GROWING, (0, 3, 3)) | dict.fromkeys(REPLACED, (3, 3, None))
    write = Warehouse._write
    with monkeypatch.context() as m:
        def broken(self, df, layer, name, *more):
            if name == "f1_results":
                raise OSError("disk lost")
            return write(self, df, layer, name, *more)
        m.setattr(Warehouse, "_write", broken)
        with pytest.raises(OSError):
            sync_race_database(_database(spark, 5), warehouse, 3)
    again = report(sync_race_database(_database(spark, 5), warehouse, 3), 3)
    assert again == dict.fromkeys(GROWING, (2, 5, 5)) | dict.fromkeys(REPLACED, (5, 5, None))


def _source(spark, folder, syncs, current=()):
    """Status tables made up for the test."""
    spark.createDataFrame(syncs, "statusid long, status string, t string").selectExpr(
        "statusid", "status", "cast(t as timestamp) synced_at").write.mode("overwrite").parquet(f"{folder}/f1_status_syncs.parquet")
    spark.createDataFrame(list(current), "statusid long, status string").write.mode("overwrite").parquet(f"{folder}/f1_status.parquet")
    return str(folder)


@pytest.mark.parametrize("zone", ["Asia/Tokyo", "America/Lima"])
def test_syncs_are_told_apart_whatever_the_zone(spark, warehouse, tmp_path, monkeypatch, zone):
    monkeypatch.setenv("TZ", zone)
    time.tzset()
    try:
        syncs = [(1, f"text {h}", f"2026-01-01 0{h}:00:00") for h in range(3)]
        for n in range(1, 4):
            source = _source(spark, tmp_path / str(n), syncs[:n])
            assert load_jobs.run_status_history_scd2(spark, source, warehouse).count() == n
            assert load_jobs.run_status_upsert_latest(spark, source, warehouse).first().status == f"text {n - 1}"
    finally:
        monkeypatch.undo()
        time.tzset()


def test_snapshot_passes_over_older_clocks(spark, warehouse, tmp_path):
    at = lambda day: dt.datetime(2026, 4, day)
    run = lambda text, day: {(r.status, r.valid_to is None) for r in load_jobs.run_status_snapshot(
        spark, _source(spark, tmp_path / f"{text}{day}", [(1, "old", "2026-01-01 00:00:00")], [(1, text)]), warehouse,
        as_of_time=at(day)).collect()}
    assert run("old", 5) == {("old", True)}
    # The run of the 5th found no change, and still counts.
    assert run("new", 5) == run("new", 3) == {("old", True)}
    assert run("new", 6) == {("old", False), ("new", True)}


def test_race_table_holds_back_incomplete_results(spark, data_dir, warehouse, monkeypatch):
    raw = lambda name: spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet")
    last = raw("f1_races").agg(F.max("raceid")).first()[0]
    early = lambda name: raw(name).where(F.col("raceid") < last) if name == "f1_races" else raw(name)
    sync_race_database(early, warehouse, 1)
    first = refresh_race_table(warehouse, 1).count()
    waiting = warehouse.read("staging", "waiting_results")
    assert 0 < waiting.count() and {last} <= {r.raceid for r in waiting.select("raceid").distinct().collect()}
    sync_race_database(raw, warehouse, 2)
    with monkeypatch.context() as m:
        m.setattr(Warehouse, "overwrite", lambda *a, **k: (_ for _ in ()).throw(OSError("driver lost")))
        with pytest.raises(OSError):
            refresh_race_table(warehouse, 2)
    table = refresh_race_table(warehouse, 2)
    whole = race_jobs.run_obt_race_result(spark, f"{data_dir}/sf0.001")
    assert rows_of(table.select(*whole.columns)) == rows_of(whole)
    assert table.where("entered_in = 1").count() == first


def test_many_small_partitions_are_written_by_several_tasks(spark, warehouse):
    table = PartitionedTable(warehouse, "marts", "t", "day")
    rows = spark.sql("select id, date_add(date'2026-03-01', cast(id as int)) day from range(0, 200, 1, 1)")
    table.replace(rows, table.values_of(rows), "1")
    tasks = {f.split("-")[1] for _, _, files in os.walk(table.path) for f in files if f.startswith("part-")}
    assert len(tasks) > 1 and rows_of(table.read()) == rows_of(rows)


def test_retention_can_leave_a_tier_empty(spark, tmp_path):
    rows = spark.sql("""select cast('x' as binary) value, 't' topic, 0 partition, id offset,
        timestamp'2026-04-10' - make_dt_interval(cast(id as int)) timestamp from values (40L), (400L) t(id)""")
    rows.write.parquet(f"{tmp_path}/cold/sensor_records.parquet")
    rows.where("offset = 400").write.parquet(f"{tmp_path}/expired/sensor_records.parquet")
    kept = {d: [tuple(r) for r in load_jobs.run_retention_tiers(spark, f"{tmp_path}/{d}").collect()] for d in ("cold", "expired")}
    assert kept == {"cold": [("t", 0, 40, "cold")], "expired": []}
