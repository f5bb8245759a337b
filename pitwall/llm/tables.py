"""Distributed helpers for matching jobs: stored steps, filters, blocks of pairs, components."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.session import run_dir

FILTER_BITS = 1 << 23
#: A little less than the slices that texts are worked on in, so that a batch is one slice.
BATCH_BYTES = 4_000_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a step to the shared folder and read it back, so later jobs never repeat it."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_batches(texts: DataFrame) -> DataFrame:
    """``texts``, with the session set to hand rows to Python in batches of about BATCH_BYTES.

    By Spark's own limits a batch takes up to 64 MB. Each task holds several times that outside
    of the heap, for what it sends and what comes back.
    """
    texts.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return texts


def without_rows(docs: DataFrame, found: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``docs`` without the rows whose numbers ``found`` returns as ``doc_id``.

    ``found`` gets the texts with a number for each row in place of its id, so that rows which
    share an id, or have none, are told apart. All columns are kept, whatever their names.
    """
    names = [f"_{i}" for i in range(len(docs.columns))]
    rows = stored(docs.toDF(*names).withColumn("doc_id", F.monotonically_increasing_id()), "numbered")
    gone = found(rows.select("doc_id", F.col(names[docs.columns.index("text")]).alias("text"))).select("doc_id").distinct()
    return rows.join(gone, "doc_id", "left_anti").select(*names).toDF(*docs.columns)


def keep_members(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """Rows whose ``key`` is in the column of the same name of ``wanted``.

    A bit set of fixed size (1 MB) is broadcast first, whatever the size of ``wanted``, so
    that only the rows which pass it are shuffled for the exact join.
    """
    slot = f"pmod(xxhash64(`{key}`), {FILTER_BITS})"
    bits = (wanted.select(F.expr(slot).alias("_slot"))
            .groupBy(F.expr("_slot div 64").alias("_word"))
            .agg(F.expr("bit_or(shiftleft(1L, cast(_slot % 64 as int)))").alias("_bits")))
    likely = (rows.withColumn("_slot", F.expr(slot))
              .join(F.broadcast(bits), F.expr("_slot div 64") == F.col("_word"))
              .where("getbit(_bits, cast(_slot % 64 as int)) = 1").select(*_quoted(rows)))
    # An inner join stays above the filter; Spark would push a semi-join below it.
    return likely.join(wanted.select(key).distinct(), key).select(*_quoted(rows))


def _quoted(df: DataFrame) -> list[Column]:
    return [F.col(f"`{c}`") for c in df.columns]


def pair_blocks(members: DataFrame, size: Column, member: str, block: int) -> DataFrame:
    """Deal the members of each group out to cells in which every pair of the group meets once.

    ``size`` is the group's number of members. Groups of up to ``block`` members are one cell
    (0, 0). Larger ones are cut into blocks and each pair of blocks is a cell, so that no task
    holds more than about two blocks. Adds ``cell_a``, ``cell_b`` and ``own_block``.
    """
    blocks = F.ceil(size / F.lit(block)).cast("int")
    return (members.withColumn("_n", blocks)
            .withColumn("own_block", F.expr(f"cast(pmod(xxhash64(`{member}`, 7), _n) as int)"))
            .withColumn("_other", F.explode(F.expr("sequence(0, _n - 1)")))
            .withColumn("cell_a", F.least("own_block", "_other"))
            .withColumn("cell_b", F.greatest("own_block", "_other")).drop("_n", "_other"))


def meeting(own_block: np.ndarray, cell_a: int, cell_b: int) -> np.ndarray:
    """Which pairs of a cell's members are to be compared there (both orders are True)."""
    if cell_a == cell_b:
        out = np.ones((len(own_block), len(own_block)), bool)
        np.fill_diagonal(out, False)
        return out
    return own_block[:, None] != own_block[None, :]


def local_roots(linked: np.ndarray) -> np.ndarray:
    """For a symmetric matrix of links, the smallest index that each row can reach."""
    n = len(linked)
    roots = np.arange(n)
    while True:
        near = np.where(linked, roots[None, :], n).min(axis=1, initial=n)
        new = np.minimum(roots, near)
        new = np.minimum(new, new[new])
        if (new == roots).all():
            return roots
        roots = new


def components(edges: DataFrame) -> DataFrame:
    """Connected components of ``edges`` (a, b): one row (node, component) for each node.

    ``component`` is the smallest node reachable. Every round links each node's larger
    neighbours, then its smaller ones, to the smallest node around it, which leaves stars
    after a number of rounds that grows with the logarithm of the longest path.
    """
    def mark(e: DataFrame) -> tuple:
        return tuple(e.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    now = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                              F.least("a", "b").alias("b")).distinct(), "links")
    state = mark(now)
    while state[0]:
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        outer = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        lowest = outer.groupBy("a").agg(F.min("b").alias("m"))
        inner = outer.join(lowest, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        now = stored(inner.union(lowest.select("a", F.col("m").alias("b"))).distinct(), "links")
        before, state = state, mark(now)
        if state == before:
            break
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        now.select("b", "b").distinct())
