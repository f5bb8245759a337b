"""Toxic spans tagged by a linear-chain conditional random field, and document scores from them.

Labels say only whether a document is toxic. Words and word beginnings that occur in toxic
documents and hardly ever in others label the tokens; the field learns to tag them from their
features and neighbours. Marginals of the tags give each document's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.tables import in_batches
from pitwall.llm.words import LOWER, Words, hash_words, row_slices

#: Bytes of text scored at once. The tables for each word take many times that.
SLICE = 1 << 20
FEATURES = 1 << 22
PREFIXES = (4, 5)
RUN = 64
UNSEEN = -2.0


class ToxicityModel(NamedTuple):
    """Weights of token features; transitions clean-toxic, toxic-clean and toxic-toxic; and
    the weights of a document's summary.

    A feature's weight stands at its hash modulo the table's length, and counts only if the
    top bits of the hash are those in ``checks``."""

    features: np.ndarray
    checks: np.ndarray
    transitions: np.ndarray
    document: np.ndarray


def _features(words: Words) -> np.ndarray:
    """Feature hashes, one row per kind: the word itself and its first letters."""
    return np.stack([words.hashes, *words.prefixes.values()])


def _emissions(model: ToxicityModel, features: np.ndarray) -> np.ndarray:
    place = (features % np.uint64(FEATURES)).astype(np.int64)
    known = model.checks[place] == (features >> np.uint64(48))
    return np.where(known, model.features[place], np.float32(UNSEEN)).sum(axis=0)


def _runs(words: Words) -> tuple[np.ndarray, int]:
    """Where each word goes in a table of runs of RUN words, and how many runs there are.

    A run holds words of one document. Its neighbours on both sides count as clean.
    """
    counts = np.diff(words.first)
    runs = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(-(-counts // RUN), out=runs[1:])
    nth = np.arange(len(words.hashes)) - np.repeat(words.first[:-1], counts)
    return np.repeat(runs[:-1] * RUN, counts) + nth, int(runs[-1])


def _messages(odds: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward odds of "toxic" at each place of a (place, run) table."""
    enter, leave, stay = np.exp(transitions)
    forward, backward = np.empty_like(odds), np.empty_like(odds)
    before = np.zeros(odds.shape[1])
    after = np.full(odds.shape[1], leave)
    for t in range(len(odds)):
        forward[t] = before = odds[t] * (enter + before * stay) / (1 + before * leave)
    for t in range(len(odds) - 1, -1, -1):
        backward[t] = after
        ahead = odds[t] * after
        after = (leave + ahead * stay) / (1 + ahead * enter)
    return forward, backward


def _odds(emissions: np.ndarray, places: np.ndarray, runs: int) -> np.ndarray:
    out = np.full(runs * RUN, np.exp(-20.0))
    out[places] = np.exp(np.clip(emissions, -20, 20))
    return np.ascontiguousarray(out.reshape(runs, RUN).T)


def marginals(model: ToxicityModel, words: Words) -> np.ndarray:
    """The probability that each word is toxic."""
    places, runs = _runs(words)
    forward, backward = _messages(_odds(_emissions(model, _features(words)), places, runs), model.transitions)
    both = (forward * backward).T.ravel()[places]
    return both / (1 + both)


def _summary(chances: np.ndarray, first: np.ndarray) -> np.ndarray:
    """What a document's score is made of: a constant, its highest marginal, and the sum of
    those that tag a word, so that a long text gathers nothing from its many small ones."""
    out = np.zeros((len(first) - 1, 3))
    out[:, 0] = 1
    filled = np.flatnonzero(np.diff(first))
    if len(filled):
        out[filled, 1] = np.maximum.reduceat(chances, first[:-1][filled])
        out[filled, 2] = np.log1p(np.add.reduceat(np.where(chances >= 0.5, chances, 0), first[:-1][filled]))
    return out


def _token_labels(features: np.ndarray, doc: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Mark words with a feature that is at least 20 times as frequent in toxic documents.

    A feature counts once after each different word, so that copies of a passage add nothing.
    """
    marked = np.zeros(features.shape[1], bool)
    count = int(features.max(initial=0)) + 1
    before = np.roll(features[0], 1).astype(np.int64)
    for kind in features:
        pairs = np.unique((before * count + kind) * 2 + toxic[doc])
        bad, good = (np.bincount(pairs[pairs % 2 == t] // 2 % count, minlength=count) for t in (1, 0))
        rate = (bad + 0.1) / (toxic[doc].sum() + 1) / ((good + 0.1) / ((~toxic[doc]).sum() + 1))
        marked |= ((rate > 20) & (bad >= 5))[kind]
    return marked & toxic[doc]


def fit_toxicity(sample: pd.DataFrame, steps: int = 60, rate: float = 0.3) -> ToxicityModel:
    """Fit the field and the document weights on ``text`` and ``label`` (1: toxic)."""
    words = hash_words(pa.array(sample["text"], pa.string()), fold=LOWER, prefixes=PREFIXES)
    toxic = sample["label"].to_numpy() == 1
    hashes, features = np.unique(_features(words), return_inverse=True)
    features = features.astype(np.int32)
    labels = _token_labels(features, np.repeat(np.arange(len(toxic)), np.diff(words.first)), toxic)
    places, runs = _runs(words)
    truth = np.zeros(runs * RUN, bool)
    truth[places] = labels
    truth = truth.reshape(runs, RUN).T
    around = np.pad(truth, ((1, 1), (0, 0)))
    seen = np.array([(~around[:-1] & around[1:]).sum(), (around[:-1] & ~around[1:]).sum(),
                     (around[:-1] & around[1:]).sum()], float)
    model = ToxicityModel(np.full(len(hashes), UNSEEN), np.zeros(0), np.zeros(3), np.zeros(3))
    past = [np.full(len(hashes), 1e-8), np.full(3, 1e-8)]
    for _ in range(steps):  # gradient of the likelihood: counts seen less counts expected
        odds = _odds(model.features[features].sum(axis=0), places, runs)
        forward, backward = _messages(odds, model.transitions)
        both = forward * backward
        error = labels - (both / (1 + both)).T.ravel()[places]
        slope = sum(np.bincount(kind, error, len(hashes)) for kind in features) - 1e-3 * model.features
        enter, leave, stay = np.exp(model.transitions)
        expected, clean = np.zeros(3), np.zeros(runs)
        for before, ahead in zip([clean, *forward], [*(odds * backward), clean]):
            parts = np.stack([enter * ahead, leave * before, stay * before * ahead])
            expected += (parts / (1 + parts.sum(axis=0))).sum(axis=1)
        for value, total, change in ((model.features, past[0], slope),
                                     (model.transitions, past[1], seen - expected - 1e-3 * model.transitions)):
            total += change ** 2
            value += rate * change / np.sqrt(total)
        np.clip(model.transitions, -8, 8, out=model.transitions)
    order = np.argsort(model.features)  # of two features in one place the heavier stays
    place = (hashes[order] % np.uint64(FEATURES)).astype(np.int64)
    table, checks = np.full(FEATURES, UNSEEN, np.float32), np.zeros(FEATURES, np.uint16)
    table[place], checks[place] = model.features[order], hashes[order] >> np.uint64(48)
    model = model._replace(features=table, checks=checks)
    facts, weights = _summary(marginals(model, words), words.first), model.document
    for _ in range(25):  # Newton steps of a logistic regression
        chance = 1 / (1 + np.exp(-facts @ weights))
        curve = (facts * (chance * (1 - chance))[:, None]).T @ facts + 0.1 * np.eye(3)
        weights += np.linalg.solve(curve, facts.T @ (toxic - chance) - 0.1 * weights)
    return model


def _spans(words: Words, toxic: np.ndarray) -> list[list[dict[str, int]]]:
    """Runs of toxic words in each text, in code points."""
    out: list[list[dict[str, int]]] = [[] for _ in words.first[1:]]
    hits = np.flatnonzero(toxic)
    docs = np.searchsorted(words.first, hits, "right") - 1
    opens = np.flatnonzero(np.diff(hits, prepend=-2) + (np.diff(docs, prepend=-1) > 0) > 1)
    for a, b in zip(opens, [*opens[1:], len(hits)]):
        base = words.texts[docs[a]]
        length = lambda end: int(np.count_nonzero((words.data[base:end] & 0xC0) != 0x80))
        out[docs[a]].append({"start": length(words.start[hits[a]]), "end": length(words.end[hits[b - 1]])})
    return out


def _scored(rows: DataFrame, model: ToxicityModel) -> DataFrame:
    """(row, score, spans) from (row, text)."""
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for low, high in row_slices(batch.column(1), SLICE):
                row, texts = (c.slice(low, high - low) for c in batch.columns)
                words = hash_words(texts, fold=LOWER, prefixes=PREFIXES)
                chances = marginals(model, words)
                score = 1 / (1 + np.exp(-_summary(chances, words.first) @ model.document))
                yield pa.RecordBatch.from_arrays([row, pa.array(score), pa.array(
                    _spans(words, chances >= 0.5),
                    pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
                    ["row", "score", "spans"])
    return in_batches(rows).mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, score double, "
                                            "spans array<struct<start:int,end:int>>")


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every whole text: (doc_id, score, spans), one row per input row.

    Takes ``doc_id`` and ``text`` and ignores other columns. ``score`` is from 0 to 1; 0.5 and
    more means toxic. ``spans`` are the offending places (start, end) in code points, the end
    exclusive. Null, empty and wordless texts get the score of a text without toxic words.
    """
    return _scored(docs.select(F.col("doc_id").cast("long").alias("row"), "text"), model) \
        .withColumnRenamed("row", "doc_id")


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` without the texts that score 0.5 or more. Keeps all columns; nothing is shuffled."""
    return _scored(docs.select(F.struct("*").alias("row"), "text"), model).where("score < 0.5").select("row.*")
