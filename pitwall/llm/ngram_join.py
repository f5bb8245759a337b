"""Near-copies among documents by the Jaccard similarity of their word n-grams.

MinHash signatures are cut into bands. Documents that share a band meet in one bucket, where
every pair is checked on its full n-gram sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.tables import components, in_batches, keep_members, local_roots, meeting, pair_blocks, stored, without_rows
from pitwall.llm.words import hash_words, mix, row_slices, word_groups

BLOCK = 512


def band_plan(similarity: float, recall: float, rows: int = 5) -> tuple[int, int]:
    """(bands, rows): how many bands of ``rows`` hashes find pairs at ``similarity`` with a
    chance of at least ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity ** rows)), rows


def signatures(grams: np.ndarray, first: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """Band hashes, one row per text; texts without n-grams get zeros."""
    out = np.zeros((len(first) - 1, bands), np.uint64)
    filled = np.flatnonzero(np.diff(first))
    if not len(filled):
        return out
    short = (grams >> np.uint64(32)).astype(np.uint32)
    factors = np.random.default_rng(1).integers(1, 2 ** 32, (2, bands * rows), dtype=np.uint32)
    for k in range(bands * rows):
        least = np.minimum.reduceat(short * (factors[0, k] | np.uint32(1)) + factors[1, k],
                                    first[:-1][filled])
        band = k // rows
        out[filled, band] = mix(out[filled, band] * np.uint64(31) + least + np.uint64(k + 1))
    return out


def _contents(grams: np.ndarray, first: np.ndarray) -> pa.Array:
    """A hash of all n-grams of each text in order."""
    place = np.arange(len(grams)) - np.repeat(first[:-1], np.diff(first))
    sums = np.zeros(len(grams) + 1, np.uint64)
    np.cumsum(mix(grams + place.astype(np.uint64)), out=sums[1:])
    return pa.array((sums[first[1:]] - sums[first[:-1]]).view(np.int64))


def _sign(size: int, bands: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in row_slices(batch.column(1), 1 << 20):
                ids, texts = (c.slice(low, high - low) for c in batch.columns)
                grams, first = word_groups(hash_words(texts), size)
                n = np.diff(first)
                signed = signatures(grams, first, bands, rows).view(np.int64)
                yield pa.RecordBatch.from_arrays([
                    ids, pa.array(n), _contents(grams, first),
                    pa.ListArray.from_arrays(np.arange(len(n) + 1, dtype=np.int32) * bands,
                                             pa.array(signed.ravel()))],
                    ["doc_id", "n_grams", "content", "bands"])
    return run


def _gram_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in row_slices(batch.column(1), 1 << 20):
                ids, texts = (c.slice(low, high - low) for c in batch.columns)
                grams, first = word_groups(hash_words(texts), size)
                sets = [np.unique(grams[a:b]).view(np.int64) for a, b in zip(first[:-1], first[1:])]
                yield pa.RecordBatch.from_arrays(
                    [ids, _contents(grams, first), pa.array(sets, pa.list_(pa.int64()))],
                    ["doc_id", "content", "grams"])
    return run


def shared_counts(sets: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """How many values each pair of sets has in common."""
    member = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, place, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    member, place = member[(often := seen[place] > 1)], place[often]
    _, place = np.unique(place, return_inverse=True)
    out = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(place, kind="stable")
    member, place = member[order], place[order]
    for low in range(0, int(place[-1]) + 1 if len(place) else 0, columns):
        a, b = np.searchsorted(place, (low, low + columns))
        part = np.zeros((len(sets), columns), np.float32)
        part[member[a:b], place[a:b] - low] = 1
        out += part @ part.T
    return out


def _verify(similarity: float):
    def run(key: tuple, table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        band, a, b = key[0].as_py(), key[2].as_py(), key[3].as_py()
        ids, copies, own = (table[c].to_numpy() for c in ("doc_id", "copies", "own_block"))
        bands = np.array(table["bands"].to_pylist())
        sets = [np.asarray(s.values) for s in table["grams"]]
        order = np.argsort(ids)
        ids, copies, own, bands = ids[order], copies[order], own[order], bands[order]
        content = table["content"].to_numpy()[order]
        sets = [sets[i] for i in order]
        sizes = np.array([len(s) for s in sets])
        both = shared_counts(sets)
        linked = both >= similarity * (sizes[:, None] + sizes[None, :] - both) - 1e-6
        linked &= meeting(own, a, b)
        for earlier in range(band):  # a pair counts in the first band that it shares
            linked &= bands[:, earlier][:, None] != bands[:, earlier][None, :]
        found = linked.any(axis=1)
        return pa.table({"doc_id": ids[found], "content": content[found],
                         "links": (linked @ copies)[found].astype(np.int64),
                         "root": ids[local_roots(linked)][found]})
    return run


def ngram_links(docs: DataFrame, size: int = 5, similarity: float = 0.8,
                recall: float = 0.995) -> DataFrame:
    """Group documents whose sets of ``size``-word n-grams have a Jaccard similarity of at
    least ``similarity``.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row per distinct
    ``doc_id``: ``n_links`` (other documents linked directly), ``component_id`` (the smallest
    id reachable by links) and ``kept`` (whether the document is that one). Words are runs of
    letters and digits without case. Texts of fewer than ``size`` words have one n-gram of all
    their words. Null, empty and wordless texts link with nothing. Rows without an id are left
    out, and of rows that share an id each text is compared.

    Documents with the same words are compared once. Buckets with equal members are checked
    once, and large ones in blocks, so copies cost nothing and no task holds a whole bucket.
    """
    bands, rows = band_plan(similarity, recall)
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    signed = stored(in_batches(docs).mapInArrow(_sign(size, bands, rows),
                                                "doc_id long, n_grams long, content long, bands array<long>"),
                    "signatures")
    filled = signed.where("n_grams > 0")
    classes = stored(filled.groupBy("content", "n_grams").agg(
        F.min("doc_id").alias("class_id"), F.count("*").alias("copies"),
        F.first("bands").alias("bands")), "classes")

    slots = classes.select(F.col("class_id").alias("doc_id"), "content", "copies", "bands",
                           F.posexplode("bands").alias("band", "value"))
    buckets = (slots.groupBy("band", "value").agg(
        F.count("*").alias("n"), F.sum(F.xxhash64("doc_id", "content").cast("decimal(38,0)")).alias("who"))
        .where("n > 1").groupBy("n", "who").agg(F.min(F.struct("band", "value")).alias("b"))
        .select("b.band", "b.value", "n"))
    members = stored(slots.join(buckets, ["band", "value"]), "buckets")
    sets = (keep_members(docs, "doc_id", members.select("doc_id"))
            .mapInArrow(_gram_sets(size), "doc_id long, content long, grams array<long>")
            .groupBy("doc_id", "content").agg(F.max("grams").alias("grams")))
    found = stored(
        pair_blocks(members.join(sets, ["doc_id", "content"]), F.col("n"), "doc_id", BLOCK)
        .groupBy("band", "value", "cell_a", "cell_b")
        .applyInArrow(_verify(similarity), "doc_id long, content long, links long, root long"), "pairs")

    links = found.groupBy(F.col("doc_id").alias("class_id"), "content").agg(F.sum("links").alias("links"))
    joined = components(found.select(F.col("doc_id").alias("a"), F.col("root").alias("b")))
    named = (classes.select("content", "n_grams", "class_id", "copies")
             .join(links, ["class_id", "content"], "left")
             .join(joined, F.col("class_id") == F.col("node"), "left"))
    return (signed.select("doc_id", "content", "n_grams").join(named, ["content", "n_grams"], "left")
            .groupBy("doc_id").agg(
                F.max(F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)))
                .alias("n_links"),
                F.min(F.coalesce("component", "class_id", "doc_id")).alias("component_id"))
            .withColumn("kept", F.col("component_id") == F.col("doc_id")))


def drop_near_copies(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one row left of each group of texts that :func:`ngram_links` finds.

    Keeps all columns. Each row counts as a document of its own, also if it shares its id with
    others or has none; so one of several equal rows stays. Texts without words stay.
    """
    return without_rows(docs, lambda texts: ngram_links(texts, **options).where("not kept"))
