"""Season, team and driver reports, and the five business questions they answer.

Every report starts from counted race results (``racing.race_result_rows``) and aggregates
before joining dimensions where the grouping allows it, so the joins see one row per driver
or (season, driver, team) instead of one per result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from pitwall.functions import full_name, to_int
from pitwall.operators.ranking import first_k, top_per_group

FIRST_SEASON, LAST_SEASON = 2005, 2025


def constructors_points_by_season(rows: DataFrame, constructors: DataFrame,
                                  first: int = FIRST_SEASON, last: int = LAST_SEASON) -> DataFrame:
    """Unrounded points per (season, team name) for seasons first..last."""
    per_team = (rows.where(F.col("season").between(first, last))
                .groupBy("season", "constructorid").agg(F.sum("points").alias("points")))
    teams = constructors.select("constructorid", F.col("name").alias("constructor_name"))
    return (per_team.join(teams, "constructorid")
            .groupBy("season", "constructor_name").agg(F.sum("points").alias("total_points"))
            .orderBy(F.col("season").asc(), F.col("total_points").desc()))


def countries_driver_count(rows: DataFrame, drivers: DataFrame) -> DataFrame:
    """Distinct drivers with counted results, per nationality (NULL is its own group)."""
    racing_drivers = rows.select("driverid").distinct()
    return (racing_drivers.join(drivers.select("driverid", "nationality"), "driverid")
            .groupBy("nationality").agg(F.count_distinct("driverid").alias("driver_count"))
            .orderBy(F.col("driver_count").desc()))


def drivers_most_race_wins(rows: DataFrame, drivers: DataFrame) -> DataFrame:
    """Wins per full name: results whose position is the text '1'. Namesakes merge."""
    wins = rows.where(F.col("position") == "1").groupBy("driverid").agg(F.count(F.lit(1)).alias("n"))
    named = wins.join(drivers.select("driverid", full_name("forename", "surname").alias("driver")),
                      "driverid")
    return (named.groupBy("driver").agg(F.sum("n").cast("long").alias("race_wins"))
            .orderBy(F.col("race_wins").desc()))


def season_points(rows: DataFrame, drivers: DataFrame, constructors: DataFrame) -> DataFrame:
    """Unrounded points per (season, driver full name, team name)."""
    per_id = rows.groupBy("season", "driverid", "constructorid").agg(F.sum("points").alias("p"))
    names = drivers.select("driverid", full_name("forename", "surname").alias("driver"))
    teams = constructors.select("constructorid", F.col("name").alias("team"))
    return (per_id.join(names, "driverid").join(teams, "constructorid")
            .groupBy("season", "driver", "team").agg(F.sum("p").alias("points")))


def drivers_season_winning(rows: DataFrame, drivers: DataFrame,
                           constructors: DataFrame) -> DataFrame:
    """The (driver, team) pairs with the season's largest points sum, ties all kept."""
    pts = season_points(rows, drivers, constructors)
    best = top_per_group(pts, ["season"], [F.col("points").desc()], n=1)
    return best.select("season", "driver", "team", F.round("points", 0).alias("total_points"))


def top_teams_trend(rows: DataFrame, constructors: DataFrame, k: int = 5,
                    years: int = 50) -> DataFrame:
    """Points per season for the k teams with most points over the last ``years`` seasons.

    The results are grouped once, by season and team name. The latest season and the teams'
    totals come from windows over those few rows."""
    teams = constructors.select("constructorid", F.col("name").alias("team"))
    seasons = (rows.groupBy("season", "constructorid").agg(F.sum("points").alias("p"))
               .withColumn("latest", F.max("season").over(Window.partitionBy()))
               .where(F.col("season") > F.col("latest") - years).join(teams, "constructorid")
               .groupBy("season", "team").agg(F.sum("p").alias("total_points")))
    total = seasons.withColumn("window_points", F.sum("total_points").over(Window.partitionBy("team")))
    order = [F.col("window_points").desc(), F.col("team").asc_nulls_last()]
    place = F.dense_rank().over(Window.partitionBy().orderBy(*order))
    return total.withColumn("place", place).where(F.col("place") <= k).select("season", "team", "total_points")


def best_drivers(wins: DataFrame, k: int = 10) -> DataFrame:
    """The k drivers with most wins, ties broken by name (byte order, NULL last)."""
    order = [F.col("race_wins").desc(), F.col("driver").asc_nulls_last()]
    return first_k(wins, order, k).select("place", "driver", "race_wins")


def recent_champions(champions: DataFrame, n: int = 10) -> DataFrame:
    """Champions of the n latest seasons that have results."""
    seasons = (champions.where(F.col("season").isNotNull()).select("season").distinct()
               .orderBy(F.col("season").desc()).limit(n))
    return champions.join(seasons, "season", "left_semi").select(
        "season", "driver", "team", "total_points")


def top_driver_countries(counts: DataFrame, k: int = 10) -> DataFrame:
    """The k nationalities with most racing drivers, ties broken by name (NULL last)."""
    order = [F.col("driver_count").desc(), F.col("nationality").asc_nulls_last()]
    return first_k(counts, order, k).select("place", "nationality", "driver_count")


def _of_season(results: DataFrame, races: DataFrame, key: str = "resultid") -> DataFrame:
    """Each result once, with the season of its race; results of unknown races are left out."""
    seasons = races.select("raceid", to_int("year").alias("season"), "round")
    return results.dropDuplicates([key]).join(seasons, "raceid")


def _driver_results(results: DataFrame, sprints: DataFrame, races: DataFrame) -> DataFrame:
    """Race and sprint results together: season, round, driverid, points of either kind, wins."""
    race = _of_season(results, races).select(
        "season", "round", "driverid", F.col("points").alias("race_points"), F.lit(0.0).alias("sprint_points"),
        (F.col("position") == "1").cast("int").alias("wins"))
    return race.unionByName(_of_season(sprints, races).select(
        "season", "round", "driverid", F.lit(0.0).alias("race_points"), F.col("points").alias("sprint_points"),
        F.lit(0).alias("wins")))


def season_standings(results: DataFrame, sprints: DataFrame, races: DataFrame, drivers: DataFrame) -> DataFrame:
    """Every driver's points, wins and place in each season, sprints included.

    Equal totals share a place. Both kinds of result are united before they are grouped, so that
    the ranking sees one row for each season and driver."""
    totals = (_driver_results(results, sprints, races).groupBy("season", "driverid")
              .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("race_points", "sprint_points", "wins")])
              .withColumn("total_points", F.col("race_points") + F.col("sprint_points")))
    place = F.rank().over(Window.partitionBy("season").orderBy(F.col("total_points").desc()))
    names = drivers.select("driverid", full_name("forename", "surname").alias("driver"))
    return totals.withColumn("place", place).join(names, "driverid", "left").select(
        "season", "driverid", "driver", "race_points", "sprint_points", "total_points", "wins", "place")


def team_season_scorecard(results: DataFrame, sprints: DataFrame, qualifying: DataFrame, races: DataFrame,
                          constructors: DataFrame) -> DataFrame:
    """Every team's season across races, sprints and qualifying, one row per season and team.

    ``poles_won`` counts the wins from a pole of the same driver and team in the same race."""
    entries = _of_season(results, races)
    sprint = _of_season(sprints, races)
    quali = _of_season(qualifying, races, "qualifyid")
    poles = quali.where("position = 1")
    one = F.lit(1)
    at = F.col("position")
    start = ["raceid", "driverid", "constructorid"]
    won = entries.where(at == "1").join(poles.select(*start).distinct(), start, "left_semi")
    columns = {"entries": 0, "wins": 0, "podiums": 0, "unclassified": 0, "race_points": 0.0, "sprint_points": 0.0,
               "poles": 0, "poles_won": 0}

    def part(rows: DataFrame, **values: Column) -> DataFrame:
        return rows.select("season", "constructorid", *[values.get(c, F.lit(d)).alias(c) for c, d in columns.items()])
    united = (part(entries, entries=one, wins=(at == "1").cast("int"), podiums=at.isin("1", "2", "3").cast("int"),
                   unclassified=(at == r"\N").cast("int"), race_points=F.col("points"))
              .unionByName(part(sprint, sprint_points=F.col("points")))
              .unionByName(part(quali, poles=F.coalesce((at == 1).cast("int"), F.lit(0))))
              .unionByName(part(won, poles_won=one)))
    totals = united.groupBy("season", "constructorid").agg(
        *[F.coalesce(F.sum(c), F.lit(d)).alias(c) for c, d in columns.items()])
    teams = constructors.select("constructorid", F.col("name").alias("team"))
    return totals.join(teams, "constructorid", "left").select("season", "constructorid", "team", *columns)


def standings_by_round(results: DataFrame, sprints: DataFrame, races: DataFrame, drivers: DataFrame) -> DataFrame:
    """Each driver's points, wins, place and gap to the leader after every round with a result.

    A driver's total holds until the next round with a result, so that those who are absent are
    compared too. Rankings are split by season and round."""
    per_round = (_driver_results(results, sprints, races).groupBy("season", "round", "driverid")
                 .agg(F.sum(F.col("race_points") + F.col("sprint_points")).alias("points"), F.sum("wins").alias("wins")))
    career = Window.partitionBy("season", "driverid").orderBy("round")
    totals = per_round.select("season", "driverid", F.col("round").alias("since"), F.lead("round").over(career).alias("next"),
                              F.sum("points").over(career).alias("points_so_far"), F.sum("wins").over(career).alias("wins_so_far"))
    rounds = per_round.groupBy("season").agg(F.collect_set("round").alias("rounds"))  # of one calendar
    holds = F.expr("filter(rounds, r -> r >= since and (next is null or r < next))")
    grid = totals.join(rounds, totals["season"].eqNullSafe(rounds["season"])).select(
        totals["season"], "driverid", "since", "points_so_far", "wins_so_far", F.explode(holds).alias("round"))
    field = Window.partitionBy("season", "round")
    ranked = grid.withColumns({"place": F.rank().over(field.orderBy(F.col("points_so_far").desc())),
                               "gap": F.max("points_so_far").over(field) - F.col("points_so_far")})
    names = drivers.select("driverid", full_name("forename", "surname").alias("driver"))
    return ranked.where("round = since").join(names, "driverid", "left").select(
        "season", "round", "driverid", "driver", "points_so_far", "wins_so_far", "place", "gap")
