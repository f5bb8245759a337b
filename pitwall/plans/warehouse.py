"""Scheduled batch build of the race warehouse: staging, dimensions, facts, the wide table,
reports, then every declared check over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.operators.store import Warehouse
from pitwall.plans import racing, reports
from pitwall.plans.check_jobs import check_suite
from pitwall.plans.declared_checks import ALL_CHECKS
from pitwall.session import configure
from pitwall.sources.tables import RawSource

STAGING = {
    "f1_circuits": racing.stage_circuits,
    "f1_constructors": racing.stage_constructors,
    "f1_drivers": racing.stage_drivers,
    "f1_races": racing.stage_races,
    "f1_results": racing.stage_results,
    "f1_sprint_results": racing.stage_sprint_results,
    "f1_qualifying": racing.stage_qualifying,
    "f1_status": racing.stage_status,
}


def build_race_warehouse(spark: SparkSession, raw: RawSource, wh: Warehouse,
                         obt_partition_by: str = "race_date") -> DataFrame:
    """Build and store every race layer in dependency order; return one row per declared
    check on the stored tables (failures are reported, never fatal)."""
    stored = {name: wh.overwrite(model(raw.table(name)), "staging", name)
              for name, model in STAGING.items()}
    dims = {
        "dim_circuit": racing.dim_circuit(raw.f1_circuits),
        "dim_constructor": racing.dim_constructor(raw.f1_constructors),
        "dim_driver": racing.dim_driver(raw.f1_drivers),
        "dim_race": racing.dim_race(raw.f1_races),
        "dim_status": racing.dim_status(raw.f1_status),
    }
    for name, df in dims.items():
        stored[name] = wh.overwrite(df, "marts", name)

    # Counted results are materialised once and reused by the fact, the wide table and reports.
    rows = wh.overwrite(racing.race_result_rows(raw.f1_results, raw.f1_races, raw.f1_status),
                        "work", "race_result_rows")
    stored["fact_race_result"] = wh.overwrite(racing.fact_race_result(rows), "marts",
                                              "fact_race_result")
    stored["fact_qualifying_result"] = wh.overwrite(
        racing.fact_qualifying_result(raw.f1_qualifying, raw.f1_races), "marts",
        "fact_qualifying_result")
    stored["fact_sprint_result"] = wh.overwrite(
        racing.fact_sprint_result(raw.f1_sprint_results, raw.f1_races), "marts",
        "fact_sprint_result")
    wh.overwrite(racing.obt_race_result(rows, raw.f1_circuits, raw.f1_drivers,
                                        raw.f1_constructors),
                 "marts", "obt_race_result", [obt_partition_by])
    wh.overwrite(reports.constructors_points_by_season(rows, raw.f1_constructors), "marts",
                 "constructors_points_by_season")
    wh.overwrite(reports.countries_driver_count(rows, raw.f1_drivers), "marts",
                 "countries_driver_count")
    wh.overwrite(reports.drivers_most_race_wins(rows, raw.f1_drivers), "marts",
                 "drivers_most_race_wins")
    wh.overwrite(reports.drivers_season_winning(rows, raw.f1_drivers, raw.f1_constructors),
                 "marts", "drivers_season_winning")
    race_models = {k: v for k, v in stored.items() if k in ALL_CHECKS}
    race_checks = {k: v for k, v in ALL_CHECKS.items() if not k.startswith("iot_")}
    results = check_suite(spark, race_models, race_checks)
    return wh.overwrite(results, "audit", "check_results")


def run_build_race_warehouse(spark, source_dir, warehouse=None,
                             obt_partition_by: str = "race_date") -> DataFrame:
    """Scheduled batch build of the race warehouse; returns the check results."""
    configure(spark)
    wh = warehouse or Warehouse.fresh(spark, "race_warehouse")
    return build_race_warehouse(spark, RawSource(spark, source_dir), wh, obt_partition_by)
