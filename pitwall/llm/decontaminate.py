"""Benchmark passages inside documents, found by latent semantic retrieval.

Passages are vectors of word weights (TF-IDF). A randomised singular value decomposition, whose
products are computed over all passages by Spark, gives the latent space that holds most of them.
What a passage has outside that space is kept as a random sketch, so that unusual passages of a
large benchmark are found as well. Windows of the documents that point the same way as a passage
are then compared with it word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.tables import in_batches, stored, without_rows
from pitwall.llm.words import hash_words, row_slices

#: Words are numbered by hash. This bounds every table of weights and vectors.
TERMS = 1 << 17
#: Dimensions of the latent space and of the sketch of what lies outside it.
RANK, SKETCH = 128, 128
#: Further dimensions while the space is searched for, and products with all passages.
SPARE, PRODUCTS = 10, 3
#: Words that make up more than this part of all have only the weight LIGHT.
COMMON, LIGHT = 1e-3, np.float32(0.1)
STEP = 8
#: Items searched for in one pass over the documents, about, and windows compared at once.
ITEMS, WINDOWS = 50_000, 2048
#: Parts of an item's cosine with a window holding it unchanged, and of its words in order.
SIMILAR, OVERLAP, WITH_ANSWER = 0.55, 0.8, 0.6


class Space(NamedTuple):
    """The row of each term in ``vectors`` (-1: none), which hold latent and sketched dimensions,
    times the term's weight."""

    rows: np.ndarray
    vectors: np.ndarray


class Items(NamedTuple):
    """Items searched for with windows of one width: ids, directions (one column each), and the
    least part of a window's weight that must lie in the benchmark's words."""

    ids: np.ndarray
    directions: np.ndarray
    least: float


def _terms(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(TERMS)).astype(np.int64)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(TERMS, np.int64)
    for batch in batches:
        for low, high in row_slices(batch.column(0), 1 << 20):
            counts += np.bincount(_terms(hash_words(batch.column(0).slice(low, high - low)).hashes),
                                  minlength=TERMS)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["term", "n"])


def term_weights(texts: DataFrame) -> np.ndarray:
    """Weights of all terms by how rare they are among all words of ``text``.

    A weight is the logarithm of how many times rarer than COMMON a term is. More common ones
    get a token weight, since they say nothing about where a passage comes from.
    """
    rows = (texts.select("text").mapInArrow(_count_terms, "term long, n long")
            .groupBy("term").agg(F.sum("n").alias("n")).toPandas())  # TERMS rows at most
    counts = np.ones(TERMS)
    counts[rows["term"]] += rows["n"]
    return np.maximum(np.log(COMMON * counts.sum() / counts), LIGHT).astype(np.float32)


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of each item, and those of its last line, which holds the answer."""
    for batch in batches:
        for low, high in row_slices(batch.column(1)):
            ids, texts = (c.slice(low, high - low) for c in batch.columns)
            last = pa.array([(t or "").strip().rpartition("\n")[2] for t in texts.to_pylist()], pa.string())
            columns = [[w.hashes[a:b].tobytes() for a, b in zip(w.first[:-1], w.first[1:])]
                       for w in (hash_words(texts), hash_words(last))]
            yield pa.RecordBatch.from_arrays([ids, *(pa.array(c, pa.binary()) for c in columns)],
                                             ["item_id", "words", "answer"])


def passage_vector(words: bytes, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Terms of a passage and their weights, as a vector of length 1.

    Common words are left out, unless the passage has no others.
    """
    terms, counts = np.unique(_terms(np.frombuffer(words, np.uint64)), return_counts=True)
    rare = weights[terms] > LIGHT
    if rare.any():
        terms, counts = terms[rare], counts[rare]
    values = counts * weights[terms]
    return terms, values / np.linalg.norm(values)


def _passage_terms(weights):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [passage_vector(w, weights.value)[0] for w in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(np.concatenate(own)) if own else [], pa.int64())], ["term"])
    return run


def _times_passages(weights, shared):
    """Each task's part of the product of the passages' Gram matrix with a basis."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used, basis = shared.value
        total = np.zeros_like(basis)
        for batch in batches:
            for words in batch.column(0).to_pylist():
                terms, values = passage_vector(words, weights.value)
                at = np.searchsorted(used, terms)
                total[at] += np.outer(values, values @ basis[at])
        filled = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(filled), pa.array([total[i].tobytes() for i in filled], pa.binary())], ["at", "part"])
    return run


def _add_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for at, part in zip(*(c.to_pylist() for c in batch.columns)):
            sums[at] = sums.get(at, 0) + np.frombuffer(part, np.float32)
    yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()),
                                      pa.array([v.tobytes() for v in sums.values()], pa.binary())], ["at", "part"])


def latent_space(passages: DataFrame, weights) -> Space:
    """The space of the largest singular vectors of all ``passages``, by randomised decomposition.

    A random basis is multiplied with the passages' Gram matrix and made orthogonal again, a few
    times. The passages stay in Spark; a basis has one row for each of their terms, TERMS at most.
    """
    words = passages.select("words")
    used = np.sort(words.mapInArrow(_passage_terms(weights), "term long").distinct().toPandas()["term"].to_numpy())
    draw = np.random.default_rng(1)
    basis = draw.standard_normal((len(used), RANK + SPARE), np.float32)
    for _ in range(PRODUCTS):
        shared = words.sparkSession.sparkContext.broadcast((used, basis))
        parts = (words.mapInArrow(_times_passages(weights, shared), "at long, part binary")
                 .repartition("at").mapInArrow(_add_parts, "at long, part binary").toPandas())
        product = np.zeros_like(basis)
        product[parts["at"]] = np.frombuffer(b"".join(parts["part"]), np.float32).reshape(-1, basis.shape[1])
        shared.destroy()
        basis, rest = np.linalg.qr(product)
        basis = np.pad(basis, ((0, 0), (0, product.shape[1] - basis.shape[1])))
    turn, sizes, _ = np.linalg.svd(rest)
    latent = basis[:, :len(turn)] @ turn[:, :len(sizes)][:, sizes > 1e-5 * sizes.max()][:, :RANK]
    sketch = draw.standard_normal((len(used), SKETCH), np.float32) / np.float32(np.sqrt(SKETCH))
    sketch -= latent @ (latent.T @ sketch)
    rows = np.full(TERMS, -1, np.int32)
    rows[used] = np.arange(len(used))
    return Space(rows, np.hstack([latent, sketch]) * weights.value[used][:, None])


def window_width(words: int) -> int:
    """Width of windows that, moved by STEP words, surely hold a passage of so many words."""
    width = 2 * STEP
    while width < words + STEP - 1:
        width += max(STEP, width // 4 // STEP * STEP)
    return width


def _directions(weights, space):
    """Items as directions in the space, scaled so that a product of 1 or more is similar enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight, (rows, vectors) = weights.value, space.value
        usual = float((weight ** 2 * np.exp(-weight)).sum() / np.exp(-weight).sum())
        for batch in batches:
            widths, least, directions = [], [], []
            for words in batch.column(1).to_pylist():
                terms, values = passage_vector(words, weight)
                own = (values / weight[terms]) @ vectors[rows[terms]]
                n = len(words) // 8
                size = float((weight[_terms(np.frombuffer(words, np.uint64))] ** 2).sum())
                widths.append(window_width(n))
                # The cosine with a window of usual words around the item, and what may go missing of it.
                limit = SIMILAR * np.sqrt(size / (size + usual * (widths[-1] - n)))
                least.append(limit * np.linalg.norm(own))
                directions.append((own / (own @ own) / limit).astype(np.float32).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(widths, pa.int64()), pa.array(least, pa.float64()),
                 pa.array(directions, pa.binary())], ["item_id", "width", "least", "direction"])
    return run


def _by_width(passages: DataFrame, weights, space) -> dict[int, Items]:
    """Directions of about ITEMS passages, by the width of windows that can hold them."""
    rows = passages.select("item_id", "words").mapInArrow(
        _directions(weights, space), "item_id long, width long, least double, direction binary").toPandas()
    return {int(width): Items(some["item_id"].to_numpy(),
                              np.frombuffer(b"".join(some["direction"]), np.float32).reshape(len(some), -1).T,
                              float(some["least"].min()))
            for width, some in rows.groupby("width")}


def common_words(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, on bits of one integer."""
    places: dict[int, int] = {}
    for i, word in enumerate(a.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    free = full = (1 << len(a)) - 1
    for word in b.tolist():
        if hit := free & places.get(word, 0):
            free = (free + hit | free - hit) & full
    return len(a) - free.bit_count()


def _overlap(item: np.ndarray, answer: np.ndarray, words: np.ndarray) -> float:
    """The part of an item's words found in order; 0 if that isn't enough for a match."""
    part = common_words(item, words) / len(item)
    if part >= OVERLAP:
        return part
    n = len(answer)
    if part < WITH_ANSWER or not 0 < n < len(item) or n > len(words):
        return 0.0
    answered = (np.lib.stride_tricks.sliding_window_view(words, n) == answer).all(axis=1).any()
    return part if answered else 0.0


def _windows(weights: np.ndarray, space: Space, items: dict[int, Items], hashes: np.ndarray,
             first: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(begin, end, item_id) of windows similar enough to an item.

    Windows begin every STEP words, so each is a run of blocks of STEP words. Running sums of the
    words' vectors serve the windows of all widths.
    """
    terms = _terms(hashes)
    row, squares = space.rows[terms], weights[terms].astype(float) ** 2
    total = np.append(0, np.cumsum(squares))
    known = np.append(0, np.cumsum(np.where(row >= 0, squares, 0)))
    counts = -(-np.diff(first) // STEP)
    ends = np.cumsum(counts)
    last = np.repeat(ends, counts)  # the block after the text's last one
    begin = np.append((np.arange(len(last)) - np.repeat(ends - counts, counts)) * STEP + np.repeat(first[:-1], counts),
                      len(hashes))
    for low in range(0, len(last), WINDOWS):
        here = np.arange(low, min(low + WINDOWS, len(last)))
        open_, cover = {}, np.zeros(WINDOWS + max(items) // STEP + 1, int)
        for width, some in items.items():
            stop = np.minimum(here + width // STEP, last[here])
            norm = total[begin[stop]] - total[begin[here]]
            # The sketch keeps lengths only roughly, hence the 0.8.
            kept = known[begin[stop]] - known[begin[here]] >= (0.8 * some.least) ** 2 * norm
            if kept.any():
                open_[width] = here[kept], stop[kept], np.sqrt(norm[kept])
                np.add.at(cover, here[kept] - low, 1)
                np.add.at(cover, stop[kept] - low, -1)
        if not open_:
            continue
        high = max(int(stop.max()) for _, stop, _ in open_.values())
        block = np.repeat(np.arange(high - low), np.diff(begin[low:high + 1]))
        at = np.flatnonzero((row[begin[low]:begin[high]] >= 0) & (np.cumsum(cover) > 0)[block])
        if not len(at):
            continue
        sums = np.zeros((len(at) + 1, space.vectors.shape[1]), np.float32)
        np.cumsum(space.vectors[row[begin[low] + at]], axis=0, out=sums[1:])
        before = np.searchsorted(block[at], np.arange(high - low + 1))
        for width, (start, stop, norm) in open_.items():
            near = (sums[before[stop - low]] - sums[before[start - low]]) @ items[width].directions >= norm[:, None]
            for i, j in zip(*np.nonzero(near)):
                yield int(begin[start[i]]), int(begin[stop[i]]), int(items[width].ids[j])


def _search(weights, space, items):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in row_slices(batch.column(1), 1 << 20):
                ids, texts = (c.slice(low, high - low) for c in batch.columns)
                words = hash_words(texts)
                found = list(_windows(weights.value, space.value, items.value, words.hashes, words.first))
                docs = np.searchsorted(words.first, [a for a, _, _ in found], "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(docs, pa.int64())), pa.array([i for _, _, i in found], pa.int64()),
                     pa.array([words.hashes[a:b].tobytes() for a, b, _ in found], pa.binary())],
                    ["doc_id", "item_id", "window"])
    return run


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = [_overlap(*(np.frombuffer(x, np.uint64) for x in row))
                 for row in zip(*(batch.column(c).to_pylist() for c in ("words", "answer", "window")))]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("item_id"), pa.array(parts, pa.float64())],
                                         ["doc_id", "item_id", "overlap"])


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Which documents hold which benchmark items: (doc_id, item_id, overlap).

    Takes ``doc_id`` and ``text`` of ``docs`` and ``item_id`` and ``text`` of ``benchmark``. An
    item is found where a window of the document holds at least OVERLAP of its words in order,
    or WITH_ANSWER of them and its whole last line. Null, empty and wordless texts and rows
    without an id match nothing. Every text is searched whole. Repeated rows count as one.

    The documents are read once for every ITEMS items.
    """
    spark = docs.sparkSession
    docs = docs.where("doc_id is not null").selectExpr("cast(doc_id as long) doc_id", "text")
    passages = stored(benchmark.where("item_id is not null").selectExpr("cast(item_id as long) item_id", "text")
                      .mapInArrow(_passages, "item_id long, words binary, answer binary")
                      .where("octet_length(words) > 0"), "passages")
    found = spark.createDataFrame([], "doc_id long, item_id long, overlap double")
    n = passages.count()
    if not n:
        return found
    weights = spark.sparkContext.broadcast(term_weights(docs))
    space = spark.sparkContext.broadcast(latent_space(passages, weights))
    blocks = -(-n // ITEMS)
    for block in range(blocks):
        part = passages.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        items = spark.sparkContext.broadcast(_by_width(part, weights, space))
        if items.value:
            near = in_batches(docs).mapInArrow(_search(weights, space, items), "doc_id long, item_id long, window binary")
            found = found.union(near.join(part, "item_id").select("doc_id", "item_id", "words", "answer", "window")
                                .mapInArrow(_compare, found.schema))
    return found.where("overlap > 0").groupBy("doc_id", "item_id").agg(F.max("overlap").alias("overlap"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark item. Keeps all columns.

    Rows that share an id are judged one by one; those with a null text stay.
    """
    return without_rows(docs, lambda texts: find_passages(texts, benchmark))
