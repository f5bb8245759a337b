"""Streams stopped and restarted give the same tables as one uninterrupted run."""

from __future__ import annotations

import datetime as dt
import shutil
import tempfile
from functools import partial

import duckdb
import pytest
from pyspark.sql import functions as F

from pitwall.functions.readings import MEASURE_BY_TOPIC
from pitwall.operators.partitions import PartitionedTable
from pitwall.operators.store import Warehouse
from pitwall.streaming import jobs as stream_jobs, landing, rollup
from tests.helpers import rows_of, same_rows


def _land(data_dir: str, table: str, n: int = 3) -> tuple[str, list[str]]:
    """Split a table into ``n`` files by arrival-time ranges; return the folder and file names."""
    landing = tempfile.mkdtemp(prefix="run-landing-")
    src = f"{data_dir}/odd/{table}.parquet"
    ts = "timestamp" if table == "sensor_records" else "sent_at"
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    edges = con.execute(f"select quantile_disc({ts}, [0.33, 0.66]) from '{src}'").fetchall()[0][0]
    bounds = [f"{ts} <= '{edges[0]}'", f"{ts} > '{edges[0]}' and {ts} <= '{edges[1]}'",
              f"{ts} > '{edges[1]}'"]
    pending = tempfile.mkdtemp(prefix="run-pending-")
    files = []
    for i, cond in enumerate(bounds[:n]):
        path = f"{pending}/part{i}.parquet"
        con.execute(f"copy (select * from '{src}' where {cond}) to '{path}' (format parquet)")
        files.append(path)
    return landing, files


def _move_in(landing: str, path: str) -> None:
    # Land a file the way a producer would: write it, then it appears complete.
    import shutil
    shutil.copy(path, landing)


@pytest.mark.parametrize("job,key", [
    (stream_jobs.run_ingest_sensor_stream, ["topic", "partition", "offset"]),
    (stream_jobs.run_fan_out_notifications, ["sink", "topic", "partition", "offset"]),
])
def test_sensor_stream_restart_matches_single_run(spark, data_dir, job, key):
    table = "sensor_records"
    folder, files = _land(data_dir, table)
    wh = Warehouse.fresh(spark, "restart")
    _move_in(folder, files[0])
    job(spark, folder, wh, source_glob="")
    for f in files[1:]:
        _move_in(folder, f)
    restarted = job(spark, folder, wh, source_glob="")
    single = job(spark, folder, Warehouse.fresh(spark, "single"), source_glob="")
    cols = [c for c in single.columns if c != "loaded_at"]
    assert rows_of(restarted.select(*cols)) == rows_of(single.select(*cols))
    # Each message identity appears once.
    assert restarted.groupBy(*key).count().where("count > 1").count() == 0
    # Nothing is lost: every distinct identity of the batch table is there.
    expect = spark.read.parquet(f"{data_dir}/odd/{table}.parquet").select(*key[-3:]).distinct()
    if job is stream_jobs.run_fan_out_notifications:
        assert restarted.count() == 2 * expect.count()


@pytest.mark.parametrize("order", [1, -1])
def test_archive_keeps_the_last_delivery_in_any_order(spark, data_dir, order):
    folder, files = _land(data_dir, "queue_messages")
    wh = Warehouse.fresh(spark, "archive")
    for f in files[::order]:
        _move_in(folder, f)
        out = stream_jobs.run_archive_notifications(spark, folder, wh, source_glob="")
    again = stream_jobs.run_archive_notifications(spark, folder, wh, source_glob="")
    last = spark.sql(f"""select messageId, messageId || '.json', max_by(body, receive_count)
        from parquet.`{data_dir}/odd/queue_messages.parquet` where queue = 'archive' group by messageId""")
    assert rows_of(out) == rows_of(again) == rows_of(last)


def test_a_redelivery_with_another_body_wins(spark, warehouse):
    # Bodies made up for the test.
    def batch(body, count):
        return spark.sql(f"select 'm' messageId, 'archive' queue, '{body}' body, "
                         f"timestamp'2026-03-01' sent_at, {count} receive_count")
    stream_jobs.archive_batch(warehouse, batch("second", 2), 0)
    stream_jobs.archive_batch(warehouse, batch("first", 1), 1)
    assert [r.body for r in stream_jobs.archived_notifications(warehouse).collect()] == ["second"]


def test_outbox_posts_every_delivery(spark, data_dir):
    folder, files = _land(data_dir, "queue_messages")
    wh = Warehouse.fresh(spark, "outbox")
    _move_in(folder, files[0])
    stream_jobs.run_outbox_notifications(spark, folder, wh, source_glob="")
    for f in files[1:]:
        _move_in(folder, f)
    out = stream_jobs.run_outbox_notifications(spark, folder, wh, source_glob="")
    msgs = spark.read.parquet(f"{data_dir}/odd/queue_messages.parquet").where("queue = 'notify'")
    assert rows_of(out) == rows_of(msgs.select("messageId", "receive_count", F.col("body").alias("text")))


def test_minute_rollup_does_not_depend_on_batches(spark, data_dir):
    folder, files = _land(data_dir, "sensor_records")
    wh = Warehouse.fresh(spark, "rollup")
    for f in files[::-1]:
        _move_in(folder, f)
        out = rollup.run_stream_minute_rollup(spark, folder, wh, source_glob="", max_files_per_trigger=1)
    single = rollup.run_stream_minute_rollup(spark, f"{data_dir}/odd", Warehouse.fresh(spark, "single"))
    assert same_rows(rows_of(out), rows_of(single), 0.1 + 1e-6)
    late = wh.read("raw", "late_readings")
    assert late.where("timestamp <= datetime_minute + interval 61 minutes").count() == 0 < late.count()


def test_minute_rollup_adds_a_batch_once(spark, warehouse):
    # Readings made up for the test.
    def batch(measure, minute=0, appended="00:01:00"):
        rows = [(t, 0, 0, f"2026-03-01 {appended}", f'{{"datetime": "2026-03-01T00:{minute:02}:10", "track": "x", "{f}": {measure}}}')
                for t, f in MEASURE_BY_TOPIC.items()]
        return spark.createDataFrame(rows, "topic string, partition int, offset long, t string, value string") \
            .withColumn("timestamp", F.to_timestamp("t"))
    hour = dt.timedelta(hours=1)
    for number, rows in [(0, batch(10)), (1, batch(20)), (1, batch(20)), (2, batch(99, appended="01:01:01"))]:
        rollup.add_batch(warehouse, rows, number, hour)
    stored = rollup.rollup_view(PartitionedTable(warehouse, "marts", "weather_rollup", "day").read()).collect()
    assert [(r.air_temp, r.humidity) for r in stored] == [(15.0, 15.0)]
    assert warehouse.read("raw", "late_readings").count() == 4


def test_landed_files_are_loaded_once(spark, warehouse, tmp_path):
    # Lines made up for the test; those of the second list are no readings.
    good = ['{"datetime": "2026-03-01T00:00:10", "track": "é", "humidity": 5}', '{"track": null}']
    bad = ['{"track": "x"', '{"track": "x"} {}', "[]", ""]

    def land(day, lines):
        folder = tmp_path / "topic=humidity" / f"landed_on={day}"
        folder.mkdir(parents=True)
        (folder / "a.json").write_text("\n".join(lines) + "\n")
    land("2026-03-01", good + bad)
    first = landing.load_landed_readings(spark, str(tmp_path), warehouse, run=1)
    assert [tuple(r)[3:] for r in first.orderBy("datetime").collect()] == [(None, None, None), ("2026-03-01T00:00:10", "é", 5.0)]
    assert landing.load_landed_readings(spark, str(tmp_path), warehouse, run=2).count() == 2
    land("2026-03-02", good[:1])
    third = landing.load_landed_readings(spark, str(tmp_path), warehouse, run=3)
    assert {(r.run, str(r.landed_on), r["count"]) for r in third.groupBy("run", "landed_on").count().collect()} == {
        (1, "2026-03-01", 2), (3, "2026-03-02", 1)}
    assert warehouse.read("raw", "landed_quarantine").count() == len(bad)


def test_a_landing_that_breaks_off_is_finished_by_the_next_run(spark, warehouse, tmp_path, monkeypatch):
    folder = tmp_path / "topic=air_temp" / "landed_on=2026-03-01"
    folder.mkdir(parents=True)
    (folder / "a.json").write_text('{"air_temperature": 5}\n{\n')  # made up for the test
    add = Warehouse.add_load
    with monkeypatch.context() as m:
        def broken(self, df, layer, name, load):
            if name == "landed_quarantine":
                raise OSError("disk lost")
            return add(self, df, layer, name, load)
        m.setattr(Warehouse, "add_load", broken)
        with pytest.raises(Exception):
            landing.load_landed_readings(spark, str(tmp_path), warehouse)
    assert landing.load_landed_readings(spark, str(tmp_path), warehouse, run=2).count() == 1
    assert warehouse.read("raw", "landed_quarantine").count() == 1


def _write_tables(spark, folder, whole: bool) -> None:
    """Made-up readings of all sensors and two messages, each table one file or a folder of several."""
    records = spark.createDataFrame(
        [(i, t, f'{{"datetime": "2026-03-01T00:00:10", "track": "x", "{f}": {i}}}')
         for i, (t, f) in enumerate(MEASURE_BY_TOPIC.items())], "offset long, topic string, value string").selectExpr(
        "0 partition", "offset", "topic", "timestamp'2026-03-01 00:00:20' timestamp", "cast(value as binary) value")
    messages = spark.sql("""select * from values ('a', 'archive', 'one', 1), ('b', 'notify', 'two', 1)
        t(messageId, queue, body, receive_count)""").withColumn("sent_at", F.lit("2026-03-01").cast("timestamp"))
    for name, rows in ("sensor_records", records), ("queue_messages", messages):
        if whole:
            rows.coalesce(1).write.parquet(f"{folder}/parts/{name}")
            (part,) = (folder / "parts" / name).glob("part-*")
            shutil.copy(part, folder / f"{name}.parquet")
        else:
            rows.repartition(2, rows.columns[1]).write.parquet(f"{folder}/{name}.parquet")


STORED_TABLE_JOBS = [
    (stream_jobs.run_archive_notifications, ["messageId", "object_key", "body"], [("a", "a.json", "one")]),
    (stream_jobs.run_fan_out_notifications, ["sink", "offset"],
     [(sink, i) for sink in ("archive", "notify") for i in range(4)]),
    (stream_jobs.run_outbox_notifications, ["messageId", "receive_count", "text"], [("b", 1, "two")]),
    (stream_jobs.run_sensor_incremental_load, ["measure", "topic"],
     [(float(i), t) for i, t in enumerate(MEASURE_BY_TOPIC)]),
    (rollup.run_stream_minute_rollup, ["track", *MEASURE_BY_TOPIC], [("x", 0.0, 1.0, 2.0, 3.0)]),
    (partial(rollup.run_stream_minute_rollup, max_files_per_trigger=1), ["track", *MEASURE_BY_TOPIC],
     [("x", 0.0, 1.0, 2.0, 3.0)]),
]


@pytest.mark.parametrize("whole", [True, False])
@pytest.mark.parametrize("job,columns,expected", STORED_TABLE_JOBS)
def test_a_streamed_table_is_one_file_or_a_folder(spark, warehouse, tmp_path, job, columns, expected, whole):
    _write_tables(spark, tmp_path, whole)
    assert rows_of(job(spark, str(tmp_path), warehouse).select(*columns)) == expected
