"""Spelling variants against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from pitwall.llm.spelling import choose_pivots, spelling_variants, words_of


def _one_edit(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    long, short = sorted((a, b), key=len, reverse=True)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def _brute(counts: dict[str, int], ratio: int) -> dict[str, tuple]:
    near = {a: [b for b in counts if _one_edit(a, b)] for a in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        form[word] = best if best and counts[best] >= ratio * counts[word] else None

    def root(word):
        while form[word]:
            word = form[word]
        return word
    return {w: (form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


@pytest.mark.parametrize("letters,seed", [("ab", 1), ("abcdé", 2), ("abcdefghijkß\U0001F600", 3)])
def test_variants_equal_those_of_all_pairs(spark, letters, seed):
    # Words made up for the test: few letters give many repeated bigrams, edits give near words.
    rng = random.Random(seed)
    words = {"".join(rng.choices(letters, k=rng.randint(4, 9))) for _ in range(60)}
    for word in sorted(words)[:40]:
        for _ in range(3):
            at = rng.randrange(len(word))
            words.add(rng.choice([word[:at] + word[at + 1:], word[:at] + rng.choice(letters) + word[at:],
                                  word[:at] + rng.choice(letters) + word[at + 1:]]))
    counts = {w: rng.choice([1, 2, 3, 25, 250]) for w in sorted(words)}
    rows = spark.createDataFrame([(w, n, "x") for w, n in counts.items()] + [(None, 3, "x")], "word string, k int, `a.b` string")
    found = spelling_variants(rows.withColumn("copy", F.explode(F.expr("sequence(1, k)"))), min_length=4)
    got = {r.word: tuple(r)[1:] for r in found.collect()}
    want = _brute({w: n for w, n in counts.items() if n > 1 and len(w) >= 4}, 10)
    assert {w: (f, root, n, k, m) for w, (f, root, n, k, m) in got.items()} == want
    assert any(f for f, *_ in want.values())


def test_pivots_are_the_cheapest_disjoint_pair():
    import numpy as np
    cost = np.random.default_rng(0).integers(1, 50, (200, 7)).astype(float)
    cost[np.random.default_rng(1).random(cost.shape) < 0.3] = np.inf
    cost[:, [0, 3]] = 60
    first, second = choose_pivots(cost)
    best = [min(row[i] + row[j] for i in range(7) for j in range(i + 2, 7)) for row in cost]
    assert (second - first >= 2).all() and [r[i] + r[j] for r, i, j in zip(cost, first, second)] == best


def test_words_are_whole_runs_of_latin_letters(spark):
    docs = spark.createDataFrame([(1, "Straßen-Überführung naïvely7 shorts"), (2, None), (3, "")], "doc_id long, text string")
    assert [r.word for r in words_of(docs).orderBy("word").collect()] == ["naïvely", "straßen", "Überführung"]


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0
    assert spelling_variants(spark.createDataFrame([(None,), ("single",)], "word string")).count() == 0
