"""Loads that fail, run again or meet odd input keep their tables right."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from pitwall.functions.readings import parse_envelope
from pitwall.operators.store import Warehouse
from pitwall.plans import check_jobs, load_jobs
from pitwall.streaming import jobs as stream_jobs
from tests.helpers import rows_of
from tests.test_streaming import _land, _move_in


def _breaking(monkeypatch, table: str):
    """Let writes to ``table`` fail once their files are on the way."""
    write = Warehouse._write

    def broken(self, df, layer, name, load, *more):
        if name == table:
            df = df.withColumn("x", F.raise_error(F.lit("disk lost")).cast("int"))
        return write(self, df, layer, name, load, *more)
    monkeypatch.setattr(Warehouse, "_write", broken)


def test_a_failed_rebuild_leaves_the_old_table(spark, warehouse, monkeypatch):
    warehouse.overwrite(spark.range(5), "marts", "t")
    with monkeypatch.context() as m:
        _breaking(m, "t")
        with pytest.raises(Exception):
            warehouse.overwrite(spark.range(9), "marts", "t")
    assert warehouse.read("marts", "t").count() == 5
    assert warehouse.overwrite(warehouse.read("marts", "t").where("id > 1"), "marts", "t").count() == 3


def test_incremental_sensor_load_after_a_failed_write(spark, data_dir, monkeypatch):
    run = stream_jobs.run_sensor_incremental_load
    landing, files = _land(data_dir, "sensor_records")
    broken, whole = Warehouse.fresh(spark, "broken"), Warehouse.fresh(spark, "whole")
    for k, file in enumerate(files):
        _move_in(landing, file)
        if k == 1:
            with monkeypatch.context() as m:
                _breaking(m, "iot_humidity")
                with pytest.raises(Exception):
                    run(spark, landing, broken, source_glob="")
        result = run(spark, landing, broken, source_glob=""), run(spark, landing, whole, source_glob="")
    assert rows_of(result[0]) == rows_of(result[1])
    for topic in ("air_temp", "humidity"):
        tables = [wh.read("staging", f"iot_{topic}") for wh in (broken, whole)]
        assert rows_of(tables[0]) == rows_of(tables[1])


def test_incremental_extract_goes_on_by_itself(spark, data_dir, warehouse):
    run = lambda **more: load_jobs.run_extract_results_incremental(spark, f"{data_dir}/odd", warehouse, **more)
    all_rows = spark.read.parquet(f"{data_dir}/odd/f1_results.parquet").where("resultid is not null")
    middle = all_rows.agg(F.percentile_approx("resultid", 0.5)).first()[0]
    old = all_rows.where(F.col("resultid") <= middle)
    assert run(source=old, run_id="a").count() == old.count()
    assert run(source=old).count() == 0
    assert run(source=old, run_id="a").count() == old.count()
    assert run().count() == all_rows.count() - old.count()
    assert rows_of(warehouse.read("raw", "f1_results_extracted")) == rows_of(all_rows)


def test_status_history_passes_over_syncs_already_applied(spark, data_dir, warehouse):
    source = f"{data_dir}/odd"
    first = rows_of(load_jobs.run_status_history_scd2(spark, source, warehouse))
    assert rows_of(load_jobs.run_status_history_scd2(spark, source, warehouse)) == first
    assert rows_of(load_jobs.run_status_history_scd2(spark, source)) == first


def test_a_failing_subscriber_is_named_and_resumes(spark, data_dir, warehouse, monkeypatch):
    run = lambda: stream_jobs.run_fan_out_notifications(spark, f"{data_dir}/odd", warehouse)
    with monkeypatch.context() as m:
        _breaking(m, "fanout_notify")
        with pytest.raises(RuntimeError, match="notify"):
            run()
    done = warehouse.read("outbox", "fanout_archive").count()
    assert {r["sink"]: r["count"] for r in run().groupBy("sink").count().collect()} == {"archive": done, "notify": done}


def test_messages_that_are_not_text_are_passed_over(spark):
    rows = spark.createDataFrame([('{"Message": "[{}]"}',), ('{"Message": [{}]}',), ("{",)], "body string")
    assert [r.m for r in rows.select(parse_envelope("body")["Message"].alias("m")).collect()] == ["[{}]", None, None]


def test_schema_checks_fail_on_a_wrong_table(spark, warehouse):
    wrong = warehouse.overwrite(spark.sql("select 1 datetime_minute"), "staging", "iot_humidity")
    found = check_jobs.schema_assertions(spark, {"iot_humidity": wrong, "fact_qualifying_result": wrong})
    assert {r.status for r in found.collect()} == {"fail"}
