"""Tables of which a load rewrites only the partitions that it touches."""

from __future__ import annotations

import json
import time

from pyspark.sql import DataFrame, functions as F, types as T

from pitwall.operators.incremental import delete_insert
from pitwall.operators.store import Warehouse

#: From twice as many partitions on, a load is written by one task for so many.
FILES_A_TASK = 64
NULL_VALUE = "__HIVE_DEFAULT_PARTITION__"


class PartitionedTable:
    """A table cut by the values of one column, such as its day.

    Rows lie under ``<column>=<value>/version=<time>``. A small file names the version that holds
    each value's rows, and a load takes effect by writing the next one. So all partitions of a
    load change together, readers see the table before or after it, other partitions keep their
    files, and a load that is run again after it took effect changes nothing. The file grows with
    the number of partitions, not of rows. A single writer is assumed.
    """

    def __init__(self, warehouse: Warehouse, layer: str, name: str, column: str):
        self.wh, self.column = warehouse, column
        self.path = warehouse.path(layer, name)

    def _state(self) -> dict:
        versions = [v for v in self.wh.folders(f"{self.path}/_versions") if v.endswith(".json")]
        return self.wh.read_note(f"{self.path}/_versions/{versions[-1]}") if versions else {"at": {}, "load": None}

    @property
    def last_load(self) -> str | None:
        """Id of the newest load that took effect."""
        return self._state()["load"]

    def versions(self) -> dict[str, int]:
        """Which version holds the rows of each value."""
        return self._state()["at"]

    def read(self, values: list[str] | None = None) -> DataFrame | None:
        """The whole table or the rows of some values, None before the first load."""
        state = self._state()
        if "schema" not in state:
            return None
        schema = T.StructType.fromJson(json.loads(state["schema"]))
        chosen = state["at"] if values is None else {v: state["at"][v] for v in values if v in state["at"]}
        if not chosen:
            return self.wh.spark.createDataFrame([], schema)
        whole = T.StructType(schema.fields + [T.StructField("version", T.LongType())])
        paths = [f"{self.path}/{self.column}={v}/version={at}" for v, at in chosen.items()]
        rows = self.wh.spark.read.schema(whole).option("basePath", self.path).parquet(*paths)
        return rows.select(*schema.names)

    def values_of(self, rows: DataFrame) -> list[str]:
        """The column's distinct values in ``rows``, as in folder names."""
        named = F.coalesce(F.col(self.column).cast("string"), F.lit(NULL_VALUE))
        return [r[0] for r in rows.select(named.alias("v")).distinct().collect()]

    def replace(self, rows: DataFrame, values: list[str], load: str | None = None) -> None:
        """Let ``rows``, which may be computed from the table, take the place of all rows of
        ``values``. They hold no other values."""
        state, version = self._state(), time.time_ns()
        # Many small partitions take their time by files, not by bytes, so more tasks share them.
        dealt = (rows.repartition(min(len(values) // FILES_A_TASK, 256), self.column)
                 if len(values) >= 2 * FILES_A_TASK else rows.hint("rebalance", self.column))
        (dealt.withColumn("version", F.lit(version))
         .write.mode("append").partitionBy(self.column, "version")
         # Tasks put their files in place themselves: nothing reads them before the note below.
         .option("mapreduce.fileoutputcommitter.algorithm.version", "2").parquet(self.path))
        written = {p.rsplit("/", 2)[1] for p in self.wh.matching(f"{self.path}/{self.column}=*/version={version}")}
        at = {v: old for v, old in state["at"].items() if v not in values}
        at |= {v: version for v in values if f"{self.column}={v}" in written}
        self.wh.write_note(f"{self.path}/_versions/{version:020d}.json",
                           {"at": at, "load": load, "schema": rows.schema.json()})

    def delete_insert(self, batch: DataFrame, keys: list[str], load: str | None = None) -> None:
        """Add the rows of ``batch`` in place of stored ones with their keys (NULLs equal). The
        column must be a function of the keys."""
        values = self.values_of(batch)
        stored = self.read(values)
        self.replace(batch if stored is None else delete_insert(stored, batch, keys), values, load)
