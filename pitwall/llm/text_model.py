"""Scores of texts under a byte model and a word model, both counted over all training texts.

The byte model is prediction by partial matching: the longest known context of up to four bytes
predicts the next byte. Bytes not seen there escape to the next shorter context, where those
already ruled out take no share. Above the bytes stand phrases of about sixteen words, cut where
the words themselves say so: a phrase that occurs in training takes its share there, and any other
one escapes to its bytes. So copied passages are recognised, however rare they are.

The word model scores each word by its count alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.tables import stored
from pitwall.llm.words import LOWER, NOT_SPACE, Words, hash_words, joined, mix, row_slices

ORDER = 4
#: What holds a smaller share of its kind is looked up by a join: words, phrases, and bytes after
#: rare contexts. So no table that tasks hold can exceed these numbers of rows, however large the
#: corpus is.
CONTEXTS = 1 << 15
FREQUENT = {"word": 1 << 20, "phrase": 1 << 17, "bytes": 1 << 20}
#: A probability smaller than another by this power of ten is lost when the two are added.
DIGITS = 17
#: One in so many pairs of words ends a phrase.
PHRASE = 16
#: Stands before and after every text; it is no byte of UTF-8.
EDGE = 255


def find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each of ``wanted`` stands in the sorted ``keys``, and whether it does."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return place, keys[place] == wanted


class Counts(NamedTuple):
    """How often things of one kind occur: the frequent ones (sorted), all, and the distinct."""

    keys: np.ndarray
    n: np.ndarray
    total: int
    distinct: int

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """Counts of ``hashes``, 0 for all that aren't frequent."""
        place, hit = find(self.keys, hashes)
        out = np.zeros(len(hashes), np.int64)
        out[hit] = self.n[place[hit]]
        return out


class TextModel(NamedTuple):
    """Common contexts of each length (sorted), the table row of the first of each, the
    probabilities of all bytes in each context, frequent byte groups of other contexts (sorted)
    with theirs, and the counts of words, phrases and texts."""

    contexts: list[np.ndarray]
    first_row: list[int]
    chances: np.ndarray
    groups: np.ndarray
    group_chances: np.ndarray
    words: Counts
    phrases: Counts
    texts: int


def phrases(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all phrases and where each one starts in the bytes of ``words``.

    A phrase ends one byte after a word that, with the word before it, hashes to a multiple of
    PHRASE, or at the end of the text. So equal passages are cut alike wherever they stand.
    """
    before = np.zeros(len(words.hashes), np.uint64)
    before[1:] = words.hashes[:-1]
    before[words.first[:-1][np.diff(words.first) > 0]] = 0
    last = mix(words.hashes * np.uint64(3) + before) % np.uint64(PHRASE) == 0
    starts = np.union1d(words.texts[:-1], words.end[last] + 1)
    starts = starts[starts < words.texts[-1]]
    data = LOWER[words.data[:words.texts[-1]]].astype(np.uint64) + np.uint64(1)
    place = np.arange(len(data)) - np.repeat(starts, np.diff(starts, append=len(data)))
    return mix(np.add.reduceat(data * mix(place.astype(np.uint64) + np.uint64(1)), starts)), starts


def byte_groups(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every byte with the ORDER bytes before it, as one number, and where each text starts.

    The byte itself is the lowest. Each text ends with EDGE and has only EDGE before it.
    """
    data, starts = joined(texts)
    data = LOWER[data]
    data[starts[1:] - 1] = EDGE
    groups = data.astype(np.uint64)
    edges = np.uint64(int.from_bytes(bytes([EDGE] * ORDER), "big"))
    for k in range(1, ORDER + 1):
        groups[k:] |= data[:-k].astype(np.uint64) << np.uint64(8 * k)
    for k in range(ORDER):  # contexts that would reach into the text before
        at = starts[:-1] + k
        at = at[at < starts[1:]]
        own = groups[at] & np.uint64((1 << 8 * (k + 1)) - 1)
        groups[at] = own | (edges >> np.uint64(8 * k) << np.uint64(8 * (k + 1)))
    return groups, starts


def _tally(kind: str, values: np.ndarray) -> pa.RecordBatch:
    values.sort()
    first = np.flatnonzero(np.append(True, values[1:] != values[:-1])[:len(values)])
    return pa.RecordBatch.from_arrays(
        [pa.array([kind]).take(pa.array(np.zeros(len(first), np.int8))), pa.array(values[first].view(np.int64)),
         pa.array(np.diff(first, append=len(values)))], ["kind", "key", "n"])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One kind is counted after the other, so that a task holds the arrays of one only."""
    for batch in batches:
        for low, high in row_slices(batch.column(0)):
            texts = batch.column(0).slice(low, high - low)
            words = hash_words(texts, NOT_SPACE, LOWER)
            keys = phrases(words)[0]
            yield _tally("word", words.hashes)
            del words
            yield _tally("phrase", keys)
            del keys
            yield _tally("bytes", byte_groups(texts)[0])


def byte_chances(rows: pd.DataFrame) -> tuple[list[np.ndarray], list[int], np.ndarray]:
    """Probabilities of every byte in every context, from counts (order, context, byte, n).

    An escape has the weight of the number of different bytes seen (method C).
    """
    contexts, first_row, tables = [], [], []
    seen_above = rest_above = None
    for order in range(ORDER + 1):
        part = rows[rows["order"] == order]
        known, place = np.unique(part["context"].to_numpy(np.uint64), return_inverse=True)
        if order == 0 and not len(known):
            known = np.zeros(1, np.uint64)
        seen = np.zeros((len(known), 256), np.float32)
        seen[place, part["byte"].to_numpy(int)] = part["n"]
        if order == 0:
            rest = np.full((1, 256), 1.0) * (seen == 0)
            rest /= np.maximum(rest.sum(axis=1, keepdims=True), 1)
        else:
            up = np.searchsorted(contexts[-1], known & np.uint64((1 << 8 * (order - 1)) - 1))
            left = np.where(seen > 0, 0, seen_above[up])
            kinds = np.count_nonzero(left, axis=1)[:, None]
            weight = np.maximum(left.sum(axis=1, keepdims=True) + kinds, 1)
            escape = np.where(kinds > 0, kinds / weight, 1)
            rest = np.where(left > 0, left / weight, np.where(seen_above[up] > 0, 0, escape * rest_above[up]))
        kinds = np.count_nonzero(seen, axis=1)[:, None]
        weight = np.maximum(seen.sum(axis=1, keepdims=True) + kinds, 1)
        escape = np.where(kinds > 0, kinds / weight, 1)
        first_row.append(sum(map(len, contexts)))
        contexts.append(known)
        tables.append(np.where(seen > 0, seen / weight, escape * rest).astype(np.float32))
        seen_above, rest_above = seen, rest
    return contexts, first_row, np.concatenate(tables)


def _frequent(counts: DataFrame, kind: str) -> Counts:
    """The counts of one kind, with only those keys that hold a fixed share or more of it."""
    own = counts.where(F.col("kind") == kind)
    distinct, total = own.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    rows = own.where(F.col("n") * FREQUENT[kind] >= total).select("key", "n").toPandas()
    keys = rows["key"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    return Counts(keys[order], rows["n"].to_numpy(np.int64)[order], total, distinct)


def byte_contexts(counts: DataFrame) -> DataFrame:
    """Every context of up to ORDER bytes, from the ``counts`` of byte groups.

    One row (order, context) holds ``total`` and ``kinds``, the numbers of bytes and of different
    bytes seen there, ``n``, the count of each, and ``above``, how often the context without its
    first byte has the same ones.
    """
    known = (counts.where("kind = 'bytes'")
             .select("n", F.explode(F.sequence(F.lit(0), F.lit(ORDER))).alias("order"), "key")
             .selectExpr("n", "order", "key & 255 byte",
                         "shiftright(key, 8) & (cast(pow(2, 8 * order) as long) - 1) context")
             .groupBy("order", "context", "byte").agg(F.sum("n").alias("n")))
    shorter = known.selectExpr("order + 1 order", "context shorter", "byte", "n n_above")
    return (known.withColumn("shorter", F.expr("context & (cast(pow(2, 8 * (order - 1)) as long) - 1)"))
            .join(shorter, ["order", "shorter", "byte"], "left")
            .groupBy("order", "context").agg(
                F.sum("n").alias("total"), F.count("*").alias("kinds"), F.sum("n_above").alias("above"),
                F.map_from_entries(F.collect_list(F.struct("byte", "n"))).alias("n")))


def rare_chances(groups: DataFrame, contexts: DataFrame) -> DataFrame:
    """The log10 probability (``log``) of the last byte of each ``group`` after the others.

    Follows the rule of ``byte_chances``, for any group and with all ``contexts``.
    """
    out = groups.select("group")
    for order in range(ORDER + 1):
        own = contexts.where(F.col("order") == order).drop("order")
        # The shortest contexts are few, and each one is that of many groups.
        out = (out.withColumn("context", F.expr(f"shiftright(group, 8) & {(1 << 8 * order) - 1}L"))
               .join(F.broadcast(own) if order < 2 else own, "context", "left")
               .withColumn("n", F.expr("element_at(n, group & 255)")))
        if order == 0:
            rest = other = "1D / greatest(256 - coalesce(kinds, 0), 1)"
        else:
            left, weight = "(last_kinds - kinds)", "greatest(last_total - above + last_kinds - kinds, 1)"
            rest = f"""case when last_n is not null then last_n / {weight}
                       when {left} > 0 then {left} / {weight} * last_rest else last_rest end"""
            other = "chance"
        out = out.withColumn("rest", F.expr(rest)).selectExpr(
            "group", "n last_n", "total last_total", "kinds last_kinds", "rest last_rest",
            f"""case when n is not null then n / (total + kinds)
                when total is not null then kinds / (total + kinds) * rest else {other} end chance""")
    return out.select("group", F.log10("chance").alias("log"))


def fit_text_model(texts: DataFrame) -> tuple[TextModel, tuple[DataFrame, DataFrame]]:
    """Count the words, phrases and byte groups of all ``text`` values.

    Returns the model and what scoring joins: all counts (kind, key, n) and all byte contexts.
    """
    counts = stored(texts.select("text").mapInArrow(_count, "kind string, key long, n long")
                    .groupBy("kind", "key").agg(F.sum("n").alias("n")), "counts")
    contexts = stored(byte_contexts(counts), "contexts")
    bytes_ = contexts.where("order = 0").agg(F.coalesce(F.sum("total"), F.lit(0))).first()[0]
    common = F.col("total") * CONTEXTS >= bytes_
    rows = contexts.where(common).select("order", "context", F.explode("n").alias("byte", "n")).toPandas()
    groups = (contexts.where(~common & (F.col("order") == ORDER))
              .select("context", "total", "kinds", F.explode("n").alias("byte", "n"))
              .where(F.col("n") * FREQUENT["bytes"] >= bytes_)
              .selectExpr("shiftleft(context, 8) | byte key", "n / (total + kinds) chance").toPandas())
    groups = groups.sort_values("key")
    return TextModel(*byte_chances(rows), groups["key"].to_numpy(np.uint64), groups["chance"].to_numpy(np.float32),
                     _frequent(counts, "word"), _frequent(counts, "phrase"), texts.count()), (counts, contexts)


def phrase_scores(seen: np.ndarray, counts: Counts, below: np.ndarray) -> np.ndarray:
    """The log10 probability of phrases counted ``seen`` times, whose bytes have ``below``.

    The escape to the bytes has the weight of the number of different phrases.
    """
    kinds = max(counts.distinct, 1)
    known = np.log10(np.maximum(seen, 1) / kinds + 10 ** np.maximum(below, -300))
    return np.log10(kinds / (counts.total + kinds)) + np.where(seen > 0, known, below)


def byte_scores(model: TextModel, texts: pa.Array, starts: np.ndarray) -> tuple[np.ndarray, pa.ListArray]:
    """The log10 probabilities of the parts of ``texts`` that begin at ``starts``.

    Byte groups that the model doesn't hold are left out, and listed for each part.
    """
    groups, _ = byte_groups(texts)
    logs = np.log10(model.chances[model.first_row[ORDER]:]).ravel()
    group_logs = np.log10(model.group_chances)
    out, rare = np.zeros(len(groups), np.float32), np.zeros(len(groups), bool)
    for low in range(0, len(groups), 1 << 18):
        part = groups[low:low + (1 << 18)]
        place, hit = find(model.contexts[ORDER], part >> np.uint64(8))
        out[low:low + len(part)][hit] = logs[place[hit] * 256 + (part[hit] & np.uint64(255)).astype(np.int64)]
        others = np.flatnonzero(~hit)
        place, hit = find(model.groups, part[others])
        out[low + others[hit]] = group_logs[place[hit]]
        rare[low + others[~hit]] = True
    first = np.searchsorted(np.flatnonzero(rare), np.append(starts, len(groups)))
    return (np.add.reduceat(out, starts, dtype=np.float64),
            pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(groups[rare].view(np.int64))))


def _lists(values: pa.Array, chosen: np.ndarray, first: np.ndarray) -> pa.Array:
    """The ``chosen`` values, one list for each text."""
    ends = np.append(0, np.cumsum(chosen)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends[first]), values.filter(pa.array(chosen)))


def _score(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: TextModel = shared.value
        weight = model.words.total + model.texts + 0.5 * (model.words.distinct + (model.texts > 0) + 1)
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for low, high in row_slices(batch.column(1)):
                ids, texts = (c.slice(low, high - low) for c in batch.columns)
                words = hash_words(texts, NOT_SPACE, LOWER)
                n = np.diff(words.first)
                seen = model.words.of(words.hashes)
                sums = np.append(0, np.cumsum(np.log10((seen + 0.5) / weight)))
                found = np.append(0, np.cumsum(seen > 0))
                part = lambda x: x[words.first[1:]] - x[words.first[:-1]]
                keys, starts = phrases(words)
                spelt, rare = byte_scores(model, texts, starts)
                often = model.phrases.of(keys)
                # Further bytes only lower a spelling that is lost beside its phrase's own share.
                lost = spelt < np.log10(np.maximum(often, 1) / max(model.phrases.distinct, 1)) - DIGITS
                open_ = (often == 0) | ((np.diff(rare.offsets) > 0) & ~lost)
                first = np.searchsorted(starts, words.texts)
                scores = np.where(open_, 0, phrase_scores(often, model.phrases, spelt))
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.arange(row, row + len(n))), ids, pa.array(n + 1),
                    pa.array(part(found) + (model.texts > 0)),
                    pa.array(part(sums) + np.log10((model.texts + 0.5) / weight)),
                    pa.array(np.add.reduceat(scores, first[:-1])),
                    _lists(pa.array(words.hashes.view(np.int64)), seen == 0, words.first),
                    _lists(pa.StructArray.from_arrays([pa.array(keys.view(np.int64)), pa.array(spelt), rare],
                                                      ["key", "spelt", "groups"]), open_, first)],
                    ["row", "doc_id", "n_tokens", "n_known", "base_score", "score", "words", "phrases"])
                row += len(n)
    return run


def _open_phrases(scored: DataFrame, phrases: Counts, counts: DataFrame, contexts: DataFrame) -> DataFrame:
    """Scores (``gain``) of the phrases that the model alone couldn't score, with their ``row``."""
    kinds = max(phrases.distinct, 1)
    share = F.col("n") / kinds
    lost = F.coalesce(F.col("spelt") < F.log10(share) - DIGITS, F.lit(False))
    found = stored(scored.select("row", F.posexplode("phrases").alias("place", "p")).select("row", "place", "p.*")
                   .join(counts.where("kind = 'phrase'").drop("kind"), "key", "left")
                   .select("row", "place", "n", "spelt", F.when(~lost, F.col("groups")).alias("groups")), "phrases")
    rare = found.select("row", "place", "n", "spelt", F.explode("groups").alias("group"))
    spelt = (rare.join(rare_chances(rare.select("group").distinct(), contexts), "group")
             .groupBy("row", "place").agg(F.first("n").alias("n"), (F.first("spelt") + F.sum("log")).alias("spelt")))
    whole = found.where("coalesce(size(groups), 0) <= 0").select("row", "place", "n", "spelt").union(spelt)
    known = F.when(F.col("n").isNull(), F.col("spelt")).otherwise(F.log10(share + F.pow(F.lit(10.0), "spelt")))
    return whole.select("row", F.lit(0), F.lit(0.0), known + float(np.log10(kinds / (phrases.total + kinds))))


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score every whole text by models counted over all texts of ``training``.

    Both take ``text``, and ``docs`` takes ``doc_id``; other columns are ignored. Returns one row
    per input row: ``doc_id``; ``n_tokens`` (words and one end) and ``n_known`` (those that occur
    in training); ``train_tokens``; ``base_score`` and ``score``, the log10 probabilities by the
    word model and by the model of phrases and bytes. Words end at ASCII white space. ASCII letters
    lose their case in both models. Null texts count as empty ones, which have only an end.
    """
    model, (counts, contexts) = fit_text_model(training)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    scored = stored(docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        _score(shared), "row long, doc_id long, n_tokens long, n_known long, base_score double, score double, "
        "words array<long>, phrases array<struct<key: long, spelt: double, groups: array<long>>>"), "scores")
    # Rare words were scored as unseen; those that do occur add the difference.
    words = (scored.select("row", F.explode("words").alias("key")).join(counts.where("kind = 'word'"), "key")
             .select("row", F.lit(1).alias("more"), F.log10(F.col("n") * 2 + 1).alias("base_gain"),
                     F.lit(0.0).alias("gain")))
    more = (words.union(_open_phrases(scored, model.phrases, counts, contexts)).groupBy("row")
            .agg(F.sum("more").alias("more"), F.sum("base_gain").alias("base_gain"), F.sum("gain").alias("gain")))
    added = lambda score, gain: (F.col(score) + F.coalesce(gain, F.lit(0.0))).alias(score)
    return scored.join(more, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(model.words.total + model.texts).cast("long").alias("train_tokens"),
        added("base_score", "base_gain"), added("score", "gain"))
