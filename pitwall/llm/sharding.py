"""Dealing a table into shards of exact size, in a uniformly random order.

Each stored partition is put in random order. How many of its rows go to each shard is drawn so
that every order of the whole table is equally likely: the rows of all partitions together form an
urn, from which each shard takes its size. After one exchange the rows of a shard are put in
random order again. Rows are handled by DataFrame functions only; the driver draws the counts.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.tables import stored

#: Rows that one task puts in order, and how many such blocks there are at most.
BLOCK_ROWS = 8192
MOST_BLOCKS = 1_000_000


def draw_hypergeometric(wanted: int, others: int, draws: int, rng: np.random.Generator) -> int:
    """How many of ``draws`` items, taken at random without putting back, are among the ``wanted``.

    The chances around the most likely count follow from those of their neighbours. Counts further
    off than 12 standard deviations, of a chance under 1e-30, aren't considered.
    """
    low, high = max(0, draws - others), min(wanted, draws)
    if low == high:
        return low
    total = wanted + others
    mode = min(max((draws + 1) * (wanted + 1) // (total + 2), low), high)
    spread = (draws * (wanted / total) * (others / total) * ((total - draws) / max(total - 1, 1))) ** 0.5
    reach = int(12 * spread) + 12
    up = np.arange(mode, min(high, mode + reach), dtype=float)
    down = np.arange(mode, max(low, mode - reach), -1, dtype=float)
    more = np.cumprod((wanted - up) / (up + 1) * ((draws - up) / (others - draws + up + 1)))
    fewer = np.cumprod(down / (wanted - down + 1) * ((others - draws + down) / (draws - down + 1)))
    chances = np.concatenate([fewer[::-1], [1.0], more])
    place = np.searchsorted(np.cumsum(chances), rng.random() * chances.sum(), side="right")
    return mode - len(fewer) + min(int(place), len(chances) - 1)


def draw_counts(partitions: list[int], shards: list[int], seed: int) -> list[list[int]]:
    """How many rows each partition sends to each shard in a uniformly random order of all rows.

    ``partitions`` and ``shards`` are their sizes, with equal sums.
    """
    rng, free, counts = np.random.default_rng(seed), list(shards), []
    for rows in partitions:
        left, row = sum(free), []
        for shard, room in enumerate(free):
            left -= room
            taken = draw_hypergeometric(room, left, rows, rng)
            free[shard] -= taken
            rows -= taken
            row.append(taken)
        counts.append(row)
    return counts


def _random(seed: int, *columns: str) -> Column:
    """A hash in place of random numbers, so that a task run again repeats its result."""
    return F.xxhash64(F.lit(seed), *columns)


def shuffle_into_shards(rows: DataFrame, shards: int = 8, seed: int = 0) -> DataFrame:
    """Deal all rows, whatever they hold, into ``shards`` shards in a uniformly random order.

    Adds ``shard`` (from 0) and ``slot``, the row's place in its shard (from 0, without gaps).
    The sizes of the shards differ by one at most. Repeated rows are dealt one by one. The same
    ``seed`` gives another order if the table is partitioned otherwise. The input is stored once,
    in the order of its partitions, and exchanged once.
    """
    if {"shard", "slot"} & {c.lower() for c in rows.columns}:
        raise ValueError("the table already has a column named shard or slot")
    names = [f"_{i}" for i in range(len(rows.columns))]  # any name, also one with a dot or held twice
    mixed = stored(rows.toDF(*names).withColumn("order", F.rand(seed)).sortWithinPartitions("order").drop("order")
                   .withColumn("id", F.monotonically_increasing_id()), "shuffled")
    # The upper bits of these ids number the partition, the lower 33 the row in it.
    mixed = mixed.withColumns({"part": F.expr("shiftright(id, 33)"), "nth": F.expr("id & 8589934591")})
    sizes = mixed.groupBy("part").count().orderBy("part").collect()  # one row a partition
    total = sum(r["count"] for r in sizes)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    counts = draw_counts([r["count"] for r in sizes], room, seed)
    ends = rows.sparkSession.createDataFrame(
        [(r.part, np.cumsum(c).tolist()) for r, c in zip(sizes, counts)], "part long, ends array<long>")

    blocks = max(1, min(-(-total // (shards * BLOCK_ROWS)), MOST_BLOCKS // shards))
    dealt = (mixed.join(F.broadcast(ends), "part")
             .withColumn("shard", F.expr("size(filter(ends, e -> e <= nth))"))
             .withColumn("block", F.pmod(_random(seed + 1, "id"), F.lit(blocks))))
    # The sizes of the blocks, at most MOST_BLOCKS rows, say where each one starts in its shard.
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy("shard", "block").count()
              .select("shard", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start")))
    within = Window.partitionBy("shard", "block").orderBy(_random(seed + 2, "id"), "id")
    placed = dealt.withColumn("place", F.row_number().over(within)).join(F.broadcast(starts), ["shard", "block"])
    return placed.select(*names, "shard", (F.col("start") + F.col("place") - 1).alias("slot")).toDF(
        *rows.columns, "shard", "slot")
