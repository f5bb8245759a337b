"""Groups of spelling variants: words one edit apart, with the common form of each.

Pairs are found by pivotal grams. Bigrams are ordered from rare to common. Each word has a prefix,
its three rarest bigrams, and two pivots among them that don't overlap, chosen so that they are as
rare as possible. One edit can spoil only one of them, and the other then stands in the prefix of
the near word, or the other way round. Pivots are matched with prefixes at equal places. Since the
edit lies on one side of a surviving pivot, that side must agree but for one letter, which keeps
the number of candidates in proportion to the words. These are then compared in full.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.tables import stored

#: Bigrams are told apart by a number below this, which bounds the table of their counts.
GRAMS = 1 << 16
#: An odd number and its inverse modulo 2^64, for hashes of words without one of their letters.
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
MIX = np.uint64(0xD6E8FEB86659FD93)

LETTERS = r"[A-Za-z\\u00C0-\\u00FF]"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words_of(docs: DataFrame, min_length: int = 7) -> DataFrame:
    """The words of whole texts, with A to Z in lower case: one row (doc_id, word) for each unbroken
    run of at least ``min_length`` Latin letters. Null texts have none."""
    runs = F.explode(F.expr(f"regexp_extract_all(text, '{LETTERS}{{{min_length},}}', 0)"))
    return docs.select("doc_id", runs.alias("word")).withColumn(
        "word", F.translate("word", CAPITALS, CAPITALS.lower()))


def _by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row numbers, letters as a matrix of numbers) of the words of each length."""
    lengths = pc.utf8_length(words).to_numpy()
    letters = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32).astype(np.uint64)
    starts = np.cumsum(lengths) - lengths
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield rows, letters[starts[rows][:, None] + np.arange(length)]


def _grams(letters: np.ndarray) -> np.ndarray:
    return ((letters[:, :-1] * np.uint64(257) + letters[:, 1:]) % np.uint64(GRAMS)).astype(np.int64)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(GRAMS, np.int64)
    for batch in batches:
        for _, letters in _by_length(batch.column(0)):
            counts += np.bincount(_grams(letters).ravel(), minlength=GRAMS)
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["gram", "n"])


def choose_pivots(cost: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row, the places of two bigrams that don't overlap and together cost least.

    The second is tried at each place, with the cheapest first one that ends before it.
    """
    cheapest = np.minimum.accumulate(cost, axis=1)
    second = 2 + np.argmin(cost[:, 2:] + cheapest[:, :-2], axis=1)
    before = np.where(np.arange(cost.shape[1]) <= second[:, None] - 2, cost, np.inf)
    return np.argmin(before, axis=1), second


def _match_keys(pivots: bool, counts: np.ndarray):
    """Keys on which the pivots of a word meet the prefixes of words one edit away.

    A key tells the place of the bigram from the start or the end of the word, and a hash of the
    word: as it is, or without one letter on the side where the edit may lie.
    """
    rank = np.empty(GRAMS, np.int64)
    rank[np.lexsort((np.arange(GRAMS), counts))] = np.arange(GRAMS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, letters in _by_length(batch.column(0)):
                length = letters.shape[1]
                grams = _grams(letters)
                ranks = rank[grams]
                prefix = ranks <= np.partition(ranks, 2, axis=1)[:, 2:3]
                powers = np.cumprod(np.append(np.uint64(1), np.full(length - 1, BASE)))
                sums = np.zeros((len(letters), length + 1), np.uint64)
                np.cumsum(letters * powers, axis=1, out=sums[:, 1:])
                without = sums[:, :-1] + (sums[:, -1:] - sums[:, 1:]) * INVERSE
                texts = np.concatenate([without, sums[:, -1:]], axis=1)
                changed = np.append(np.arange(length), -1)  # -1: the word as it is
                places = np.arange(length - 1)[:, None]
                after = (changed >= places + 2) | (changed < 0)
                ahead = changed < places
                if pivots:
                    first, second = choose_pivots(np.where(prefix, counts[grams].astype(float), np.inf))
                    chosen = [(0, np.arange(len(rows)), first, after), (1, np.arange(len(rows)), second, ahead)]
                else:
                    chosen = [(side, *np.nonzero(prefix), mask) for side, mask in ((0, after), (1, ahead))]
                for side, word, place, mask in chosen:
                    at, text = np.nonzero(mask[place])
                    word, place = word[at], place[at]
                    where = (place if side == 0 else length - place) * 2 + side
                    keys = (texts[word, text] ^ (where.astype(np.uint64) * MIX)) * BASE
                    taken = batch.take(pa.array(rows[word]))
                    yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), *taken.columns], ["key", "word", "n"])
    return run


def near_words(vocabulary: DataFrame) -> DataFrame:
    """All pairs of words that differ by one inserted, deleted or replaced letter.

    Takes distinct words of four letters or more, with their counts ``n``. Returns (word, near,
    near_n), each pair in both directions.
    """
    grams = vocabulary.select("word").mapInArrow(_count_grams, "gram long, n long").groupBy("gram").agg(F.sum("n"))
    counts = np.zeros(GRAMS, np.int64)
    for gram, n in grams.collect():  # at most GRAMS rows
        counts[gram] = n
    kind = "key long, word string, n long"
    pivots, prefixes = (vocabulary.select("word", "n").mapInArrow(_match_keys(p, counts), kind) for p in (True, False))
    pairs = (pivots.alias("p").join(prefixes.alias("q"), "key")
             .where("p.word <> q.word and levenshtein(p.word, q.word, 1) = 1")
             .select(F.explode(F.expr("""array(struct(p.word as word, q.word as near, q.n as near_n),
                                              struct(q.word as word, p.word as near, p.n as near_n))""")).alias("pair")))
    return pairs.select("pair.*").distinct()


def spelling_variants(words: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """Group words by their common spelling.

    Takes a column ``word`` with one row for each occurrence and ignores other columns and nulls.
    Words of fewer than ``min_length`` letters (4 at least) or ``min_count`` occurrences are left out.
    Returns one row per word: ``form``, its most frequent near word (of equal ones the first in the
    order of code points), if that is at least ``ratio`` times as frequent, else null; ``root``, the
    word reached by following forms to the last; ``n`` occurrences; ``n_near`` near words; ``form_n``.
    """
    if min_length < 4 or ratio < 2:
        raise ValueError("words need four letters, and common forms twice the count")
    vocabulary = stored(words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
                        .where(F.col("n") >= min_count), "vocabulary")
    best = near_words(vocabulary).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    common = -F.col("best.less") >= ratio * F.col("n")
    found = stored(vocabulary.join(best, "word", "left").select(
        "word", F.when(common, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, -F.col("best.less")).alias("form_n")), "forms")

    # Each form is ``ratio`` times as frequent as the one before, so chains are short. Each round
    # doubles the number of steps taken.
    longest = math.log(max(found.agg(F.max("n")).first()[0] or 1, ratio), ratio) + 1
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(longest))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
