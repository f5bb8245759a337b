"""Incremental loads: strict high-water-mark cursors, delete-and-insert, upsert and append."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from pitwall.operators.store import Warehouse


def newer_than(batch: DataFrame, cursor: str, mark: Column | None) -> DataFrame:
    """Rows strictly above the mark.

    ``mark=None`` is a first build: every row loads. Otherwise rows with a NULL cursor value
    never load, an empty target (NULL mark) loads all the others, and a late row at or below
    the mark is dropped: the strict cursor is shared by all keys.
    """
    if mark is None:
        return batch
    c = F.col(cursor)
    return batch.where(c.isNotNull() & (mark.isNull() | (c > mark)))


def _null_safe_keys(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def delete_insert(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Drop target rows whose key (NULLs equal) occurs in the batch, then add all batch rows.

    Batch duplicates are kept. Only the batch's distinct keys meet the target, so a small
    batch is broadcast and the large target is filtered where it lies, without a shuffle.
    """
    batch_keys = batch.select(*keys).distinct()
    kept = target.join(batch_keys, _null_safe_keys(target, batch_keys, keys), "left_anti")
    return kept.unionByName(batch.select(*target.columns))


def upsert_latest(target: DataFrame | None, batch: DataFrame, keys: list[str],
                  order_by: str) -> DataFrame:
    """Keep one row per key: the one with the greatest ``order_by``; the batch wins ties."""
    src = batch.withColumn("__batch", F.lit(1))
    if target is not None:
        src = target.withColumn("__batch", F.lit(0)).unionByName(src)
    w = Window.partitionBy(*keys).orderBy(F.col(order_by).desc_nulls_last(),
                                          F.col("__batch").desc())
    return (src.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1)
            .drop("__rn", "__batch"))


def with_load_time(batch: DataFrame, loaded_at: Column) -> DataFrame:
    """Stamp every row of a batch with its load time."""
    return batch.withColumn("loaded_at", loaded_at)


def load_newer(wh: Warehouse, layer: str, table: str, batch: DataFrame, cursor: str, load: str) -> DataFrame:
    """One strict-cursor run: add the rows of ``batch`` past the table's largest ``cursor`` value,
    and return them.

    All of them lie above every stored row, so nothing stored has to be replaced. A table without
    rows takes every row. A load that is complete isn't run again: its stored rows are returned.
    One that broke off left nothing, so its repeat starts from the same cursor.
    """
    done = wh.loaded(layer, table, load)
    if done is not None:
        return done
    rows, mark = wh.reached(layer, table, cursor)
    new = newer_than(batch, cursor, F.lit(mark).cast(dict(batch.dtypes)[cursor]) if rows else None)
    added = wh.add_load(new, layer, table, load)
    wh.reached(layer, table, cursor)
    return added
