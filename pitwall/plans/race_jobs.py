"""Race-history jobs: read the raw tables, build a model, store it, run its declared checks.

Each ``run_*`` function takes a session and the folder of raw tables, and optionally the
``Warehouse`` to write into (a fresh one under the session's shared folder otherwise). It
returns the stored table as a DataFrame; check results go to the warehouse's audit layer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from pitwall.operators.quality import run_checks
from pitwall.operators.store import Warehouse
from pitwall.plans import racing, reports
from pitwall.plans.declared_checks import ALL_CHECKS
from pitwall.session import configure
from pitwall.sources.tables import RawSource


def _setup(spark: SparkSession, source_dir: str, warehouse: Warehouse | None, name: str):
    configure(spark)
    return RawSource(spark, source_dir), warehouse or Warehouse.fresh(spark, name)


def store_and_check(spark: SparkSession, wh: Warehouse, layer: str, name: str, df: DataFrame,
                    partition_by: list[str] | None = None) -> DataFrame:
    """Overwrite a model's table and record its declared checks (failures do not stop it)."""
    stored = wh.overwrite(df, layer, name, partition_by)
    checks = ALL_CHECKS.get(name)
    if checks:
        wh.append(run_checks(spark, name, stored, checks), "audit", "check_results")
    return stored


# ------------------------------------------------------------------------------ staging

def _staging_job(name: str, raw_name: str, model):
    def job(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
        raw, wh = _setup(spark, source_dir, warehouse, name)
        return store_and_check(spark, wh, "staging", name, model(raw.table(raw_name)))
    job.__name__ = f"run_stage_{raw_name}"
    job.__doc__ = f"Stage raw {raw_name} into staging.{name}: {model.__doc__ or 'conform columns.'}"
    return job


run_stage_circuits = _staging_job("f1_circuits", "f1_circuits", racing.stage_circuits)
run_stage_constructors = _staging_job("f1_constructors", "f1_constructors",
                                      racing.stage_constructors)
run_stage_drivers = _staging_job("f1_drivers", "f1_drivers", racing.stage_drivers)
run_stage_races = _staging_job("f1_races", "f1_races", racing.stage_races)
run_stage_results = _staging_job("f1_results", "f1_results", racing.stage_results)
run_stage_sprint_results = _staging_job("f1_sprint_results", "f1_sprint_results",
                                        racing.stage_sprint_results)
run_stage_qualifying = _staging_job("f1_qualifying", "f1_qualifying", racing.stage_qualifying)
run_stage_status = _staging_job("f1_status", "f1_status", racing.stage_status)


# --------------------------------------------------------------------------- dimensions

def _dim_job(name: str, raw_name: str, model):
    def job(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
        raw, wh = _setup(spark, source_dir, warehouse, name)
        return store_and_check(spark, wh, "marts", name, model(raw.table(raw_name)))
    job.__name__ = f"run_{name}"
    job.__doc__ = f"Build marts.{name} from raw {raw_name} and run its declared checks."
    return job


run_dim_circuit = _dim_job("dim_circuit", "f1_circuits", racing.dim_circuit)
run_dim_constructor = _dim_job("dim_constructor", "f1_constructors", racing.dim_constructor)
run_dim_driver = _dim_job("dim_driver", "f1_drivers", racing.dim_driver)
run_dim_race = _dim_job("dim_race", "f1_races", racing.dim_race)
run_dim_status = _dim_job("dim_status", "f1_status", racing.dim_status)


# -------------------------------------------------------------------------------- facts

def counted_results(raw: RawSource) -> DataFrame:
    return racing.race_result_rows(raw.f1_results, raw.f1_races, raw.f1_status)


def run_fact_race_result(spark, source_dir, warehouse=None) -> DataFrame:
    """Result fact: results with a parsable race date and a status valid on it, hashed keys."""
    raw, wh = _setup(spark, source_dir, warehouse, "fact_race_result")
    return store_and_check(spark, wh, "marts", "fact_race_result",
                           racing.fact_race_result(counted_results(raw)))


def run_fact_qualifying_result(spark, source_dir, warehouse=None) -> DataFrame:
    """Qualifying fact: entries whose race is known, hashed keys, parsed race date."""
    raw, wh = _setup(spark, source_dir, warehouse, "fact_qualifying_result")
    return store_and_check(spark, wh, "marts", "fact_qualifying_result",
                           racing.fact_qualifying_result(raw.f1_qualifying, raw.f1_races))


def run_fact_sprint_result(spark, source_dir, warehouse=None) -> DataFrame:
    """Sprint fact: sprint results whose race is known, hashed keys, fastest-lap details."""
    raw, wh = _setup(spark, source_dir, warehouse, "fact_sprint_result")
    return store_and_check(spark, wh, "marts", "fact_sprint_result",
                           racing.fact_sprint_result(raw.f1_sprint_results, raw.f1_races))


def run_obt_race_result(spark, source_dir, warehouse=None,
                        partition_by: str = "race_date") -> DataFrame:
    """Wide race table, stored partitioned by ``partition_by`` (race_date by default)."""
    raw, wh = _setup(spark, source_dir, warehouse, "obt_race_result")
    obt = racing.obt_race_result(counted_results(raw), raw.f1_circuits, raw.f1_drivers,
                                 raw.f1_constructors)
    stored = wh.overwrite(obt, "marts", "obt_race_result", [partition_by])
    return stored.select(*racing.OBT_COLUMNS)


def run_fact_race_result_rejects(spark, source_dir, warehouse=None) -> DataFrame:
    """Results the fact drops, with the reason (unknown race, bad date, unknown status)."""
    raw, _ = _setup(spark, source_dir, warehouse, "fact_race_result_rejects")
    return racing.race_result_rejects(raw.f1_results, raw.f1_races, raw.f1_status)


# ------------------------------------------------------------------------------ reports

def _report(spark, source_dir, warehouse, name, build, order=None) -> DataFrame:
    raw, wh = _setup(spark, source_dir, warehouse, name)
    stored = wh.overwrite(build(raw), "marts", name)
    return stored.orderBy(*order) if order else stored


def run_constructors_points_by_season(spark, source_dir, warehouse=None) -> DataFrame:
    """Unrounded points per team name and season, 2005 to 2025."""
    return _report(spark, source_dir, warehouse, "constructors_points_by_season",
                   lambda raw: reports.constructors_points_by_season(counted_results(raw),
                                                                     raw.f1_constructors),
                   [F.col("season").asc(), F.col("total_points").desc()])


def run_countries_driver_count(spark, source_dir, warehouse=None) -> DataFrame:
    """Distinct drivers with counted results per nationality."""
    return _report(spark, source_dir, warehouse, "countries_driver_count",
                   lambda raw: reports.countries_driver_count(counted_results(raw),
                                                              raw.f1_drivers),
                   [F.col("driver_count").desc()])


def run_drivers_most_race_wins(spark, source_dir, warehouse=None) -> DataFrame:
    """Race wins per driver full name."""
    return _report(spark, source_dir, warehouse, "drivers_most_race_wins",
                   lambda raw: reports.drivers_most_race_wins(counted_results(raw),
                                                              raw.f1_drivers),
                   [F.col("race_wins").desc()])


def run_drivers_season_winning(spark, source_dir, warehouse=None) -> DataFrame:
    """Season champions: top (driver, team) pairs per season, ties kept."""
    return _report(spark, source_dir, warehouse, "drivers_season_winning",
                   lambda raw: reports.drivers_season_winning(counted_results(raw),
                                                              raw.f1_drivers,
                                                              raw.f1_constructors))


def run_top_teams_trend(spark, source_dir, warehouse=None, k: int = 5, years: int = 50):
    """Points per season of the k teams with most points over the last ``years`` seasons."""
    raw, _ = _setup(spark, source_dir, warehouse, "top_teams_trend")
    return reports.top_teams_trend(counted_results(raw), raw.f1_constructors, k, years)


def run_best_drivers(spark, source_dir, warehouse=None, k: int = 10):
    """The k drivers with most race wins."""
    raw, _ = _setup(spark, source_dir, warehouse, "best_drivers")
    wins = reports.drivers_most_race_wins(counted_results(raw), raw.f1_drivers)
    return reports.best_drivers(wins, k)


def run_recent_champions(spark, source_dir, warehouse=None, n: int = 10):
    """Champions of the n latest seasons."""
    raw, _ = _setup(spark, source_dir, warehouse, "recent_champions")
    champs = reports.drivers_season_winning(counted_results(raw), raw.f1_drivers,
                                            raw.f1_constructors)
    return reports.recent_champions(champs, n)


def run_top_driver_countries(spark, source_dir, warehouse=None, k: int = 10):
    """The k nationalities with most racing drivers."""
    raw, _ = _setup(spark, source_dir, warehouse, "top_driver_countries")
    counts = reports.countries_driver_count(counted_results(raw), raw.f1_drivers)
    return reports.top_driver_countries(counts, k)


def run_season_standings(spark, source_dir, warehouse=None) -> DataFrame:
    """Full driver standings of every season, with sprint points."""
    return _report(spark, source_dir, warehouse, "season_standings", lambda raw: reports.season_standings(
        raw.f1_results, raw.f1_sprint_results, raw.f1_races, raw.f1_drivers))


def run_team_season_scorecard(spark, source_dir, warehouse=None) -> DataFrame:
    """Entries, wins, podiums, retirements, poles and points of every team and season."""
    return _report(spark, source_dir, warehouse, "team_season_scorecard", lambda raw: reports.team_season_scorecard(
        raw.f1_results, raw.f1_sprint_results, raw.f1_qualifying, raw.f1_races, raw.f1_constructors))


def run_standings_by_round(spark, source_dir, warehouse=None) -> DataFrame:
    """Standings of every title race after each of its rounds."""
    return _report(spark, source_dir, warehouse, "standings_by_round", lambda raw: reports.standings_by_round(
        raw.f1_results, raw.f1_sprint_results, raw.f1_races, raw.f1_drivers))
