"""Shards hold every row once, have exact sizes, and come in a uniformly random order."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from pitwall.llm.sharding import draw_counts, draw_hypergeometric, shuffle_into_shards


@pytest.mark.parametrize("wanted,others,draws", [(30, 70, 20), (3, 2, 4), (500, 1, 499), (0, 5, 3), (5, 0, 3), (40, 900, 700)])
def test_draws_follow_the_hypergeometric_law(wanted, others, draws):
    rng = np.random.default_rng(2)
    n = 20_000
    got = Counter(draw_hypergeometric(wanted, others, draws, rng) for _ in range(n))
    want = Counter(np.random.default_rng(3).hypergeometric(wanted, others, draws, n).tolist())
    assert max(abs(got[k] - want[k]) for k in got | want) < 5 * (2 * n / 4) ** 0.5
    assert max(draws - others, 0) <= min(got) and max(got) <= min(wanted, draws)


def test_counts_add_up():
    counts = np.array(draw_counts([5, 0, 7, 10**9], [250000003] * 4, 3))
    assert counts.sum(axis=1).tolist() == [5, 0, 7, 10**9] and set(counts.sum(axis=0)) == {250000003}


def test_shards_hold_every_row_once(spark):
    rows = spark.range(0, 20_003, 1, 7).selectExpr("id % 9001 id", "if(id % 5 = 0, null, 'x') `a.b`", "'t' text")
    found = shuffle_into_shards(rows, 3)
    assert Counter(map(tuple, found.select("id", "`a.b`").collect())) == Counter(map(tuple, rows.select("id", "`a.b`").collect()))
    slots = {}
    for r in found.select("shard", "slot").collect():
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(map(len, slots.values())) == [6667, 6668, 6668]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_every_place_is_equally_likely(spark):
    seen = Counter()
    for seed in range(60):
        for r in shuffle_into_shards(spark.range(0, 12, 1, 3), 3, seed).collect():
            seen[r.id, r.shard] += 1
    # 60 draws with a chance of one third
    assert all(5 <= seen[i, s] <= 37 for i in range(12) for s in range(3))


def test_few_and_no_rows(spark):
    assert shuffle_into_shards(spark.range(0)).count() == 0
    assert sorted(r.slot for r in shuffle_into_shards(spark.range(2), 8).collect()) == [0, 0]
    with pytest.raises(ValueError):
        shuffle_into_shards(spark.range(2).withColumnRenamed("id", "Slot"))
