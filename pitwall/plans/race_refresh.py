"""Keeping the wide race table current after each sync of the race database."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from pitwall.operators.partitions import PartitionedTable
from pitwall.operators.store import Warehouse
from pitwall.plans import racing

WAITING = "waiting_results"


def refresh_race_table(wh: Warehouse, run: int) -> DataFrame:
    """Add to the wide race table what sync ``run`` of the database has completed; return the table.

    A result enters once its race and its driver have arrived too, and is kept waiting until then.
    Only the race dates that gain rows are rewritten. ``entered_in`` is the run in which a row
    entered. A run that comes again, also after it broke off, adds nothing twice: the table takes
    its rows before they leave the waiting ones.
    """
    table = PartitionedTable(wh, "marts", "race_results_current", "race_date")
    before = wh.note("staging", WAITING)
    if before is not None and before["run"] >= run:
        return table.read()
    results = wh.loaded("raw", "f1_results", str(run))
    if results is None:
        raise ValueError(f"run {run} of the database sync isn't complete")
    if before is not None:
        results = results.unionByName(wh.read("staging", WAITING))
    races, drivers = wh.read("raw", "f1_races"), wh.read("raw", "f1_drivers")
    marked = (results.join(races.select("raceid", F.lit(True).alias("_race")).distinct(), "raceid", "left")
              .join(drivers.select("driverid", F.lit(True).alias("_driver")).distinct(), "driverid", "left"))
    complete = F.col("_race").isNotNull() & F.col("_driver").isNotNull()

    if int(table.last_load or 0) < run:
        counted = racing.race_result_rows(marked.where(complete), races, wh.read("raw", "f1_status"))
        rows = racing.obt_race_result(counted, wh.read("raw", "f1_circuits"), drivers, wh.read("raw", "f1_constructors"))
        rows = rows.withColumn("entered_in", F.lit(run)).persist()
        dates = table.values_of(rows)
        stored = table.read(dates)
        table.replace(rows if stored is None else stored.unionByName(rows), dates, str(run))
        rows.unpersist()
    wh.overwrite(marked.where(~complete).select(*results.columns), "staging", WAITING, note={"run": run})
    return table.read()
