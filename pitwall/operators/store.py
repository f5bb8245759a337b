"""Where the warehouse keeps its tables: one folder per (layer, table) under a root."""

from __future__ import annotations

import json
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from pitwall.session import run_dir

#: Single loads that a table holds before the older half of them is merged into one folder.
LOOSE_LOADS = 64


class Warehouse:
    """Layered table locations under one shared root folder.

    Every build of a table and every load added to it is a Parquet folder of its own, named by
    time. A table is its newest complete build and the complete loads since. So a failed write
    changes nothing, a job may read the table that it replaces, and no file is ever deleted.
    Facts about a folder, such as how far a load reached, lie in small files beside its rows.
    Tables appended to by partition, and those that a stream writes itself, are plain folders. A
    single writer per table is assumed.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(self.root).getFileSystem(spark._jsc.hadoopConfiguration())

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> "Warehouse":
        """A new, empty warehouse for one run, under the session's shared folder."""
        return cls(spark, run_dir(spark, name))

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    # ------------------------------------------------------------------ small files

    def folders(self, path: str) -> list[str]:
        """Names in a folder, ascending; none if it doesn't exist."""
        at = self._path(path)
        return sorted(f.getPath().getName() for f in self._files.listStatus(at)) if self._files.exists(at) else []

    def matching(self, pattern: str) -> list[str]:
        """Paths that match a pattern with ``*``, found by one listing."""
        return [f.getPath().toString() for f in self._files.globStatus(self._path(pattern)) or []]

    def write_note(self, path: str, note: dict) -> None:
        """Write a new small JSON file, which appears whole or not at all."""
        draft = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        out = self._files.create(draft)
        out.write(json.dumps(note).encode())
        out.close()
        if not self._files.rename(draft, self._path(path)):
            raise OSError(f"could not write {path}")

    def read_note(self, path: str) -> dict | None:
        """What :meth:`write_note` wrote, or None."""
        if not self._files.exists(self._path(path)):
            return None
        opened = self._files.open(self._path(path))
        try:
            return json.loads(bytes(self.spark._jvm.org.apache.commons.io.IOUtils.toByteArray(opened)))
        finally:
            opened.close()

    # ------------------------------------------------------------------ whole tables

    def parts(self, layer: str, name: str) -> list[str]:
        """Complete folders that make up the table, oldest first.

        A merged folder is named by the first and last load that it stands for.
        """
        base = self.path(layer, name)
        live, merged_from = [], None
        for part in reversed(self.folders(base)):
            stamp, _, what = part.partition("-")
            if not (stamp.startswith("at") and what) or (merged_from and stamp >= merged_from):
                continue
            if not self._files.exists(self._path(f"{base}/{part}/_SUCCESS")):
                continue
            live.append(f"{base}/{part}")
            if what == "build":
                break
            if what.startswith("merged-"):
                merged_from = what.split("-")[1]
        return live[::-1]

    def read(self, layer: str, name: str) -> DataFrame:
        return self.spark.read.parquet(*(self.parts(layer, name) or [self.path(layer, name)]))

    def exists(self, layer: str, name: str) -> bool:
        try:
            self.read(layer, name).schema
            return True
        except AnalysisException:
            return False

    def _write(self, df: DataFrame, layer: str, name: str, load: str,
               partition_by: list[str] | None = None, note: dict | None = None) -> DataFrame:
        path = f"{self.path(layer, name)}/at{time.time_ns():020d}-{load}"
        if note is not None:
            self.write_note(f"{path}/_note", note)
        df.write.mode("append").partitionBy(*(partition_by or [])).parquet(path)
        reader = self.spark.read if partition_by else self.spark.read.schema(df.schema)
        return reader.parquet(path)

    def overwrite(self, df: DataFrame, layer: str, name: str, partition_by: list[str] | None = None,
                  rebalance: bool = True, note: dict | None = None) -> DataFrame:
        """Replace a table with ``df``, which may be computed from it, and return it as stored.

        Rebalancing splits hot partition values across tasks and merges small ones, so that
        each folder gets few, well-sized files. Without it nothing is shuffled, which suits a
        handful of partition values. ``note`` takes effect together with the rows.
        """
        if partition_by and rebalance:
            df = df.hint("rebalance", *partition_by)
        return self._write(df, layer, name, "build", partition_by, note)

    def overwrite_by_value(self, df: DataFrame, layer: str, name: str, column: str,
                           values: tuple[str, ...]) -> DataFrame:
        """Replace a table with ``df``, partitioned by a ``column`` that holds only these few ``values``.

        Each value's rows are written by a job of their own. So ``df`` is computed once for each, but
        nothing is shuffled and no task sorts its rows, whose memory would grow with them.
        """
        path = f"{self.path(layer, name)}/at{time.time_ns():020d}-build"
        for value in values:
            df.where(F.col(column) == value).drop(column).write.parquet(f"{path}/{column}={value}")
        self._files.create(self._path(f"{path}/_SUCCESS")).close()  # from now on it is complete
        return self.spark.read.schema(df.schema).parquet(path)

    def note(self, layer: str, name: str) -> dict | None:
        """The note of the table's newest build or load."""
        live = self.parts(layer, name)
        return self.read_note(f"{live[-1]}/_note") if live else None

    def loaded(self, layer: str, name: str, load: str) -> DataFrame | None:
        """Rows that a complete load brought, or None. Merged loads aren't told apart any more."""
        for part in self.parts(layer, name):
            if part.rsplit("/", 1)[1].partition("-")[2] == f"load-{load}":
                return self.spark.read.parquet(part)
        return None

    def add_load(self, df: DataFrame, layer: str, name: str, load: str) -> DataFrame:
        """Add the rows of one load and return them as stored. A load that is complete isn't
        written again."""
        done = self.loaded(layer, name, load)
        if done is None:
            done = self._write(df, layer, name, f"load-{load}")
            self._merge_loads(layer, name)
        return done

    def _merge_loads(self, layer: str, name: str) -> None:
        """Keep the number of folders low however many small loads arrive.

        The older half of the single loads becomes one folder. A merged folder before them joins
        in unless it is much larger, so that rows are copied a few times only.
        """
        live = [p for p in self.parts(layer, name) if not p.endswith("-build")]
        loose = [p for p in live if p.rsplit("/", 1)[1].split("-")[1] == "load"]
        if len(loose) < LOOSE_LOADS:
            return
        taken = loose[:LOOSE_LOADS // 2]
        size = lambda part: self._files.getContentSummary(self._path(part)).getLength()
        total = sum(map(size, taken))
        for part in reversed(live[:live.index(taken[0])]):
            if size(part) > 4 * total:
                break
            taken.insert(0, part)
            total += size(part)
        first, last = taken[0].rsplit("/", 1)[1], taken[-1].rsplit("/", 1)[1]
        start = first.split("-")[2] if "-merged-" in first else first.split("-")[0]
        path = f"{self.path(layer, name)}/{last.split('-')[0]}-merged-{start}-{time.time_ns()}"
        # One task per 128 MB of Parquet, without a shuffle.
        self.spark.read.parquet(*taken).coalesce(max(1, total >> 27)).write.parquet(path)

    def reached(self, layer: str, name: str, cursor: str) -> tuple[int, int | float | str | None]:
        """How many rows a table holds, and its largest ``cursor`` value (times as text).

        The figures are kept beside the newest load, so that a run reads only what was added
        since. They always describe rows that are stored.
        """
        rows, largest, uncounted = 0, None, []
        for part in reversed(self.parts(layer, name)):
            known = self.read_note(f"{part}/_reached-{cursor}")
            if known is not None:
                rows, largest = known["rows"], known["largest"]
                break
            uncounted.append(part)
        for part in reversed(uncounted):
            held = self.spark.read.parquet(part)
            top = F.max(cursor)
            if dict(held.dtypes)[cursor] in ("timestamp", "date"):
                top = top.cast("string")
            more, last = held.agg(F.count(F.lit(1)), top).first()
            rows, largest = rows + more, max((v for v in (largest, last) if v is not None), default=None)
            self.write_note(f"{part}/_reached-{cursor}", {"rows": rows, "largest": largest})
        return rows, largest

    def append(self, df: DataFrame, layer: str, name: str,
               partition_by: list[str] | None = None) -> DataFrame:
        """Add rows to a table without rewriting its existing files."""
        if partition_by:
            df.write.mode("append").partitionBy(*partition_by).parquet(self.path(layer, name))
        else:
            self.add_load(df, layer, name, uuid.uuid4().hex)
        return self.read(layer, name)
