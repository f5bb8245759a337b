"""Scheduled sync of the whole race database into the raw layer."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from pitwall.operators.incremental import load_newer
from pitwall.operators.store import Warehouse

# Tables that only gain rows, with the id that rises with them.
GROWING = {
    "f1_drivers": "driverid",
    "f1_races": "raceid",
    "f1_results": "resultid",
    "f1_sprint_results": "resultid",
    "f1_qualifying": "qualifyid",
}
# Small tables whose rows may change, copied whole by every run.
REPLACED = ("f1_circuits", "f1_constructors", "f1_status")

REPORT = "run int, table_name string, rows_copied bigint, rows_stored bigint, cursor bigint"


def sync_race_database(source: Callable[[str], DataFrame], wh: Warehouse, run: int) -> DataFrame:
    """One run of the sync: copy eight tables and report on each.

    ``source`` gives a table of the database by its name, such as a JDBC read. Of a growing table
    only rows past the largest stored id are read; the filter reaches the database. The cursor is
    taken from the stored rows themselves, so a run that broke off is simply repeated under its
    number: what it had copied stays, and the rest follows. A growing table's rows without an id
    are copied by its first run only.

    Returns the reports of all runs so far: rows copied, rows stored and the cursor after it.
    """
    report = []
    for name, key in GROWING.items():
        copied = load_newer(wh, "raw", name, source(name), key, str(run))
        stored, cursor = wh.reached("raw", name, key)
        report.append((run, name, copied.count(), stored, cursor))
    for name in REPLACED:
        stored = wh.overwrite(source(name), "raw", name).count()
        report.append((run, name, stored, stored, None))
    wh.add_load(wh.spark.createDataFrame(report, REPORT).coalesce(1), "audit", "database_syncs", str(run))
    return wh.read("audit", "database_syncs")
