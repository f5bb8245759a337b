"""Loading jobs: appends, sliced and incremental extracts, cursor-driven sensor increments,
upserts, type-2 history and retention."""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from pitwall.functions import surrogate_key
from pitwall.operators.history import as_of, scd2_merge, scd2_versions
from pitwall.operators.incremental import load_newer, newer_than, upsert_latest, with_load_time
from pitwall.operators.ordered import running_max_before
from pitwall.operators.partitions import PartitionedTable
from pitwall.operators.retention import TIERS, apply_retention
from pitwall.operators.store import Warehouse
from pitwall.plans import weather
from pitwall.session import configure
from pitwall.sources.schemas import RESULTS
from pitwall.sources.tables import RawSource

RESULT_COLUMNS = [f.name for f in RESULTS.fields]
DEFAULT_CUT = (2026, 3, 15, 0, 0, 0)


def _setup(spark, source_dir, warehouse, name):
    configure(spark)
    return RawSource(spark, source_dir), warehouse or Warehouse.fresh(spark, name)


def _instant(value, default: tuple) -> Column:
    return value if isinstance(value, Column) else F.timestamp_micros(F.lit(_micros(value, default)))


def _micros(value: _dt.datetime | None, default: tuple) -> int:
    """Microseconds since 1970 of a time, which is UTC unless it says otherwise."""
    value = _dt.datetime(*default) if value is None else value
    if not isinstance(value, _dt.datetime):
        raise TypeError("expected a datetime")
    value = value if value.tzinfo else value.replace(tzinfo=_dt.timezone.utc)
    return (value - _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)) // _dt.timedelta(microseconds=1)


# ------------------------------------------------------------------- race result loads

def run_append_race_results(spark, source_dir, warehouse=None, loaded_at=None) -> DataFrame:
    """Append all race results to raw.f1_results_loaded, stamped with ``loaded_at``.

    Existing files are never rewritten, so appending the same batch twice keeps both copies
    with their two load times."""
    raw, wh = _setup(spark, source_dir, warehouse, "append_race_results")
    batch = with_load_time(raw.f1_results.select(*RESULT_COLUMNS),
                           _instant(loaded_at, (2026, 3, 1, 6, 0, 0)))
    return wh.append(batch, "raw", "f1_results_loaded")


def run_extract_results_full(spark, source_dir, warehouse=None, source: DataFrame | None = None) -> DataFrame:
    """Copy the whole result table into the raw layer, scanned once and without a shuffle.

    ``source`` is the table to copy instead of the Parquet table: ``read_jdbc_sliced`` reads a
    database in ranges of resultid. Parquet is read in slices of its own, by size."""
    raw, wh = _setup(spark, source_dir, warehouse, "extract_results_full")
    rows = (source if source is not None else raw.f1_results).select(*RESULT_COLUMNS)
    return wh.overwrite(rows, "raw", "f1_results")


def run_extract_results_incremental(spark, source_dir, warehouse=None, after: int | None = None,
                                    run_id: str | None = None, source: DataFrame | None = None) -> DataFrame:
    """Copy results with resultid past a cursor to raw.f1_results_extracted; return those copied.

    The cursor is ``after``, or else the largest resultid that is stored. A run repeated under
    its ``run_id`` copies nothing again and returns what it copied."""
    raw, wh = _setup(spark, source_dir, warehouse, "extract_results_incremental")
    rows = (source if source is not None else raw.f1_results).where("resultid is not null").select(*RESULT_COLUMNS)
    table, run_id = "f1_results_extracted", run_id or uuid.uuid4().hex
    if after is None:
        return load_newer(wh, "raw", table, rows, "resultid", run_id)
    done = wh.loaded("raw", table, run_id)
    return done if done is not None else wh.add_load(newer_than(rows, "resultid", F.lit(after)), "raw", table, run_id)


# ---------------------------------------------------------------- sensor increments

def _air_readings(raw: RawSource) -> DataFrame:
    r = weather.readings(raw.sensor_records, ("air_temp",))
    return r.select("timestamp", "datetime", "datetime_minute", "track",
                    F.col("measure").alias("air_temperature"))


def run_sensor_high_water_mark(spark, source_dir, warehouse=None, cut=None,
                               run_id: str = "1") -> DataFrame:
    """One incremental run of the air-temperature staging table with a strict datetime cursor.

    Readings appended up to ``cut`` form the stored table; later ones are the arriving batch.
    Only readings newer than the stored table's largest datetime load."""
    raw, wh = _setup(spark, source_dir, warehouse, "sensor_high_water_mark")
    at = _instant(cut, DEFAULT_CUT)
    r = _air_readings(raw)
    cols = ["datetime", "datetime_minute", "track", "air_temperature"]
    wh.overwrite(r.where(F.col("timestamp") <= at).select(*cols), "staging", "iot_air_temp")
    batch = r.where((F.col("timestamp") > at) & F.col("datetime").isNotNull()).select(*cols)
    load_newer(wh, "staging", "iot_air_temp", batch, "datetime", run_id)
    return wh.read("staging", "iot_air_temp")


def _minute_rows(r: DataFrame) -> DataFrame:
    return r.select(surrogate_key("datetime_minute", "track").alias("measurement_key"),
                    "datetime_minute", "track", "air_temperature")


def run_delete_insert_minute_readings(spark, source_dir, warehouse=None, cut=None) -> DataFrame:
    """Delete-and-insert load of the per-minute air-temperature table: rows appended after
    ``cut`` replace every stored row sharing their (minute, track).

    The table is cut by day, and only the days that the batch has rows for are rewritten."""
    raw, wh = _setup(spark, source_dir, warehouse, "delete_insert_minute_readings")
    at = _instant(cut, DEFAULT_CUT)
    day = F.to_date("datetime_minute")
    rows = _air_readings(raw)
    table = PartitionedTable(wh, "marts", "iot_air_temp_by_day", "day")
    stored = _minute_rows(rows.where(F.col("timestamp") <= at)).withColumn("day", day)
    table.replace(stored, table.values_of(stored) + list(table.versions()))
    batch = _minute_rows(rows.where(F.col("timestamp") > at)).withColumn("day", day)
    table.delete_insert(batch, ["datetime_minute", "track"])
    return table.read().drop("day")


def run_minute_high_water_mark(spark, source_dir, warehouse=None, cut=None,
                               run_id: str = "1") -> DataFrame:
    """One incremental run of the per-minute air-temperature table with its own strict
    minute cursor: later readings for the newest stored minute are lost."""
    raw, wh = _setup(spark, source_dir, warehouse, "minute_high_water_mark")
    at = _instant(cut, DEFAULT_CUT)
    r = _air_readings(raw)
    wh.overwrite(_minute_rows(r.where(F.col("timestamp") <= at)), "marts", "iot_air_temp_1min")
    batch = _minute_rows(r.where((F.col("timestamp") > at) & F.col("datetime_minute").isNotNull()))
    load_newer(wh, "marts", "iot_air_temp_1min", batch, "datetime_minute", run_id)
    return wh.read("marts", "iot_air_temp_1min")


def run_late_sensor_readings(spark, source_dir, warehouse=None,
                             bucket_unit: str = "hour") -> DataFrame:
    """Readings a strict arrival-order cursor drops: datetime not above the largest datetime
    of readings of the same topic that arrived earlier (by timestamp, partition, offset)."""
    raw, _ = _setup(spark, source_dir, warehouse, "late_sensor_readings")
    r = (weather.readings(raw.sensor_records).dropDuplicates(["topic", "partition", "offset"])
         .where(F.col("datetime").isNotNull())
         .select("topic", "partition", "offset", "timestamp", "datetime", "track"))
    seen = running_max_before(r, ["topic"], ["timestamp", "partition", "offset"], "datetime",
                              F.date_trunc(bucket_unit, "timestamp"), out="max_seen")
    return (seen.where(F.col("max_seen").isNotNull() & (F.col("datetime") <= F.col("max_seen")))
            .select("topic", "partition", "offset", "datetime", "track", "max_seen"))


# ----------------------------------------------------------------- status history

def _sync_runs(syncs: DataFrame) -> list[int]:
    """The distinct sync times in microseconds, ascending: a short list of run clocks."""
    clock = F.unix_micros("synced_at").alias("clock")
    return [r[0] for r in syncs.where("synced_at is not null").select(clock).distinct().orderBy("clock").collect()]


def advance(wh: Warehouse, table: str, clock: int, step: Callable[[DataFrame | None, Column], DataFrame]) -> None:
    """Bring a stored staging table to ``clock``, in microseconds, by ``step`` (table, clock).

    The newest clock applied is stored together with the rows. A run whose clock isn't later
    changes nothing, also if that newest run had found no changes."""
    note = wh.note("staging", table)
    if note is None or clock > note["applied"]:
        now = wh.read("staging", table) if note is not None else None
        wh.overwrite(step(now, F.timestamp_micros(F.lit(clock))), "staging", table, note={"applied": clock})


def _snapshot(source: DataFrame) -> Callable[[DataFrame | None, Column], DataFrame]:
    return lambda history, clock: scd2_merge(history, source, ["statusid"], ["status"], clock)


def _apply_syncs(wh: Warehouse, syncs: DataFrame) -> None:
    for clock in _sync_runs(syncs):
        source = syncs.where(F.col("synced_at") == F.timestamp_micros(F.lit(clock)))
        advance(wh, "f1_status_history", clock, _snapshot(source))


def run_status_upsert_latest(spark, source_dir, warehouse=None) -> DataFrame:
    """Apply each status sync in order to a current table keyed by statusid (newest wins)."""
    raw, wh = _setup(spark, source_dir, warehouse, "status_upsert_latest")
    syncs = raw.f1_status_syncs.select("statusid", "status", "synced_at")

    def step(current: DataFrame | None, clock: Column) -> DataFrame:
        batch = syncs.where(F.col("synced_at") == clock).dropDuplicates()
        return upsert_latest(current, batch, ["statusid"], "synced_at")
    for clock in _sync_runs(syncs):
        advance(wh, "f1_status_current", clock, step)
    return wh.read("staging", "f1_status_current") if wh.exists("staging", "f1_status_current") else syncs.limit(0)


def run_status_history_scd2(spark, source_dir, warehouse=None) -> DataFrame:
    """Type-2 history of status texts: each sync is one snapshot run at its sync time, and
    the history table is written after every run."""
    raw, wh = _setup(spark, source_dir, warehouse, "status_history_scd2")
    syncs = raw.f1_status_syncs.select("statusid", "status", "synced_at")
    _apply_syncs(wh, syncs)
    if wh.exists("staging", "f1_status_history"):
        return wh.read("staging", "f1_status_history")
    return scd2_versions(syncs, ["statusid"], ["status"], "synced_at")


def run_status_snapshot(spark, source_dir, warehouse=None, stored_until: _dt.datetime | None = None,
                        as_of_time: _dt.datetime | None = None) -> DataFrame:
    """Snapshot step of a build: bring the stored type-2 history of status texts up to date with
    the current status table, taken at ``as_of_time`` (default 2026-04-01 UTC).

    The history continues from what is stored. Syncs up to ``stored_until`` (default 2026-02-01
    UTC) that it hasn't seen are applied before."""
    raw, wh = _setup(spark, source_dir, warehouse, "status_snapshot")
    _apply_syncs(wh, raw.f1_status_syncs.where(F.col("synced_at") <= _instant(stored_until, (2026, 2, 1))))
    advance(wh, "f1_status_history", _micros(as_of_time, (2026, 4, 1)), _snapshot(raw.f1_status))
    return wh.read("staging", "f1_status_history")


def run_status_as_of(spark, source_dir, warehouse=None, at=None) -> DataFrame:
    """Each status as it was at ``at`` (default 2026-02-01 UTC), from the type-2 history
    derived in one pass over all syncs."""
    raw, _ = _setup(spark, source_dir, warehouse, "status_as_of")
    history = scd2_versions(raw.f1_status_syncs, ["statusid"], ["status"], "synced_at")
    return as_of(history, _instant(at, (2026, 2, 1))).select("statusid", "status")


# --------------------------------------------------------------------- retention

def run_retention_tiers(spark, source_dir, warehouse=None, as_of_time=None,
                        archive_days: int = 30, expire_days: int = 365) -> DataFrame:
    """Raw sensor retention as a table job: rows are stored under tier 'hot' or 'cold' by age,
    and rows at or past ``expire_days`` are left out of the rewritten table."""
    raw, wh = _setup(spark, source_dir, warehouse, "retention_tiers")
    at = _instant(as_of_time, (2026, 4, 10))
    kept = apply_retention(raw.sensor_records, "timestamp", at, archive_days, expire_days)
    stored = wh.overwrite_by_value(kept, "raw", "sensor_records", "tier", TIERS)
    return stored.select("topic", "partition", "offset", "tier")
