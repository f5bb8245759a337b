"""Repeated lines, found also where a few characters differ.

A line cut into ``EDITS + 1`` segments keeps at least one of them whole under ``EDITS`` edits.
So lines are looked up by their segments, at the places where an edit can have moved them, and
lines that meet there are compared by edit distance. Lines with other digits say something else,
as the rows of a table do, and are never taken for each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.tables import in_batches, keep_members, meeting, pair_blocks, stored
from pitwall.llm.words import mix, powers, row_slices

EDITS = 2
#: Shorter lines are repeated only if they are equal.
SHORTEST = 10 * EDITS
BLOCK = 512
_PIECE = 1 << 19


def _counted(marks: np.ndarray) -> np.ndarray:
    """How many are marked before each place, and in all. Few bytes each, as there is one for every character."""
    out = np.zeros(len(marks) + 1, np.int32)
    np.cumsum(marks, dtype=np.int32, out=out[1:])
    return out


def _lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(code points, start, end, text number, line number) of the lines that aren't blank."""
    values = [t or "" for t in texts.to_pylist()]
    codes = np.frombuffer("\n".join([*values, ""]).encode("utf-32-le"), np.uint32)
    end = np.flatnonzero(codes == 10)
    start = np.append(0, end[:-1] + 1)
    first = np.zeros(len(values), np.int64)
    np.cumsum([len(v) + 1 for v in values[:-1]], out=first[1:])
    owner = np.searchsorted(first, start, "right") - 1
    number = np.arange(len(start)) - np.searchsorted(start, first)[owner]
    shown = _counted(codes > 32)
    full = shown[end] > shown[start]
    return codes, start[full], end[full], owner[full], number[full]


def _pieces(codes: np.ndarray, start: np.ndarray, end: np.ndarray) -> Iterator[tuple]:
    """Ranges of lines of bounded size, each with a function (begin, end) that hashes substrings."""
    low = 0
    while low < len(start):
        at = start[low]
        high = max(low + 1, int(np.searchsorted(end, at + _PIECE, "right")))
        span = int(end[high - 1] - at)
        up, down = powers(span + 1)
        sums = np.zeros(span + 1, np.uint64)
        np.cumsum((codes[at:at + span].astype(np.uint64) + np.uint64(1)) * up[:span], out=sums[1:])
        yield low, high, lambda a, b: mix((sums[b - at] - sums[a - at]) * down[a - at])
        low = high


def line_hashes(codes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.uint64), *(
        hashed(start[a:b], end[a:b]) for a, b, hashed in _pieces(codes, start, end))])


def digit_hashes(codes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the digits of each line."""
    digit = (codes >= 48) & (codes <= 57)
    before = _counted(digit)
    return line_hashes(codes[digit], before[start], before[end])


def segment(length: np.ndarray, i: int) -> tuple[np.ndarray, np.ndarray]:
    """Begin and size of segment ``i`` of lines; the last segments take what is left over."""
    size, longer = np.divmod(length, EDITS + 1)
    before = np.maximum(i - (EDITS + 1 - longer), 0)
    return i * size + before, size + (i >= EDITS + 1 - longer)


def segment_keys(codes: np.ndarray, start: np.ndarray, end: np.ndarray) -> Iterator[tuple]:
    """(first line, last line, keys, whether the key is the line's own segment).

    A line looks for lines of its length and up to EDITS shorter. If all edits before a segment
    and after it are to stay within EDITS, it can have moved to few places only.
    """
    digits = digit_hashes(codes, start, end)
    for low, high, hashed in _pieces(codes, start, end):
        begin, length = start[low:high], (end - start)[low:high]
        for shorter in range(EDITS + 1):
            for i in range(EDITS + 1):
                place, size = segment(length - shorter, i)
                for moved in range(max(-i, shorter - (EDITS - i)), min(i, shorter + EDITS - i) + 1):
                    at = begin + place + moved
                    salt = ((length - shorter) * (EDITS + 1) + i).astype(np.uint64)
                    yield low, high, mix(hashed(at, at + size) + mix(salt + digits[low:high])), shorter == 0 and moved == 0


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low, high in row_slices(batch.column(2)):
            part = batch.slice(low, high - low)
            codes, start, end, owner, number = _lines(part.column(2))
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(pa.array(owner)), part.column(1).take(pa.array(owner)),
                 pa.array(number.astype(np.int32)), pa.array(line_hashes(codes, start, end).view(np.int64))],
                ["doc_id", "doc", "number", "line"])


def _distinct_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    codes, start, end, *_ = _lines(texts)
    long = end - start >= SHORTEST
    start, end = start[long], end[long]
    hashes, one = np.unique(line_hashes(codes, start, end), return_index=True)
    one.sort()
    return codes, start[one], end[one], hashes


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low, high in row_slices(batch.column(0)):
            codes, start, end, _ = _distinct_lines(batch.column(0).slice(low, high - low))
            lines = line_hashes(codes, start, end).view(np.int64)
            for a, b, keys, own in segment_keys(codes, start, end):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.view(np.int64)), pa.array(lines[a:b]), pa.array(np.full(b - a, own))],
                    ["key", "line", "own"])


def _shared_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by key and line, the keys of several lines, one row per line."""
    left = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)]

    def groups(keys: np.ndarray, lines: np.ndarray, own: np.ndarray) -> pa.RecordBatch:
        new = np.flatnonzero(np.diff(keys, prepend=~keys[:1]) != 0)
        other = np.append(True, (keys[1:] != keys[:-1]) | (lines[1:] != lines[:-1]))
        several = (np.add.reduceat(other.astype(int), new) > 1) & np.logical_or.reduceat(own, new)
        keep = np.repeat(several, np.diff(np.append(new, len(keys)))) & other
        return pa.RecordBatch.from_arrays([pa.array(keys[keep]), pa.array(lines[keep])], ["key", "line"])

    for batch in batches:
        if not batch.num_rows:
            continue
        rows = [np.concatenate([a, c.to_numpy(zero_copy_only=False)]) for a, c in zip(left, batch.columns)]
        last = int(np.searchsorted(rows[0], rows[0][-1]))  # the last key may go on in the next batch
        if last:
            yield groups(*(r[:last] for r in rows))
        left = [r[last:] for r in rows]
    if len(left[0]):
        yield groups(*left)


def _line_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low, high in row_slices(batch.column(0)):
            codes, start, end, _ = _distinct_lines(batch.column(0).slice(low, high - low))
            texts = [codes[a:b].tobytes().decode("utf-32-le") for a, b in zip(start, end)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(line_hashes(codes, start, end).view(np.int64)), pa.array(texts, pa.string())],
                ["line", "text"])


def within_edits(a: str, b: str, edits: int = EDITS) -> bool:
    """Whether at most ``edits`` insertions, deletions and replacements turn ``a`` into ``b``.

    Bit ``k`` of ``reached[e]`` says that ``e`` edits can match what was read of ``b`` with that
    of ``a`` up to ``k - edits`` characters more. Only this band can lead to a match.
    """
    if abs(len(a) - len(b)) > edits:
        return False
    if a == b:
        return True
    places: dict[str, int] = {}
    for i, letter in enumerate(a):
        places[letter] = places.get(letter, 0) | 1 << i + edits
    band = (1 << 2 * edits + 1) - 1
    reached = [(1 << edits + e + 1) - (1 << edits) for e in range(edits + 1)]
    for j, letter in enumerate(b):
        equal = places.get(letter, 0) >> j
        before, below = reached, 0
        reached = []
        for e in range(edits + 1):
            now = before[e] & equal
            if e:
                now |= before[e - 1] | before[e - 1] >> 1 | below << 1
            below = now & band
            reached.append(below)
        if not reached[edits]:
            return False
    return bool(reached[edits] >> len(a) - len(b) + edits & 1)


def _digits(line: str) -> str:
    return "".join(c for c in line if "0" <= c <= "9")


def _earlier_near(key: tuple, table: pa.Table) -> pa.Table:
    """The lines of a cell that have an earlier one within EDITS and with the same digits."""
    table = table.sort_by([("doc_id", "ascending"), ("doc", "ascending"), ("number", "ascending")])
    texts, lines = table["text"].to_pylist(), table["line"].to_numpy()
    digits = [_digits(t) for t in texts]
    length = np.array([len(t) for t in texts])
    letters = np.zeros((len(texts), 64), np.int16)
    for i, t in enumerate(texts):
        letters[i] = np.bincount(np.frombuffer(t.encode("utf-32-le"), np.uint32) % 64, minlength=64)
    compare = np.tril(meeting(table["own_block"].to_numpy(), key[1].as_py(), key[2].as_py()), -1)
    compare &= np.abs(length[:, None] - length[None, :]) <= EDITS
    found = []
    for i in range(1, len(texts)):
        near = np.flatnonzero(compare[i])
        # An edit changes the counts of two letters at most.
        near = near[np.abs(letters[near] - letters[i]).sum(axis=1) <= 2 * EDITS]
        if any(digits[j] == digits[i] and within_edits(texts[j], texts[i]) for j in near):
            found.append(lines[i])
    return pa.table({"line": pa.array(found, pa.int64())})


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Lines to remove: (doc, numbers), for each text that has any.

    ``doc`` is ``xxhash64(doc_id, text)`` and ``numbers`` are line numbers from 0. A line is
    repeated if an equal line comes earlier, or one with the same digits within EDITS edits when
    it has SHORTEST characters or more. Order is that of doc_id, nulls first, and then of lines.
    """
    docs = in_batches(docs).select("doc_id", F.xxhash64("doc_id", "text").alias("doc"), "text")
    lines = stored(docs.selectExpr("cast(doc_id as long)", "doc", "text").mapInArrow(
        _occurrences, "doc_id long, doc long, number int, line long"), "lines")
    first = stored(lines.groupBy("line").agg(F.min(F.struct("doc_id", "doc", "number")).alias("first")), "first")

    texts = docs.select("text")
    shared = stored(texts.mapInArrow(_keys, "key long, line long, own boolean").repartition("key")
                    .sortWithinPartitions("key", "line").mapInArrow(_shared_keys, "key long, line long"), "keys")
    groups = (shared.groupBy("key").agg(F.count("*").alias("n"),
                                        F.sum(F.xxhash64("line").cast("decimal(38,0)")).alias("who"))
              .groupBy("n", "who").agg(F.min("key").alias("key")).select("key", "n"))  # equal groups once
    wanted = (keep_members(texts.mapInArrow(_line_texts, "line long, text string"), "line", shared)
              .groupBy("line").agg(F.first("text").alias("text"))
              .join(first, "line").select("line", "text", "first.*"))
    near = (pair_blocks(shared.join(groups, "key").join(wanted, "line"), F.col("n"), "line", BLOCK)
            .groupBy("key", "cell_a", "cell_b").applyInArrow(_earlier_near, "line long")
            .distinct().withColumn("near", F.lit(True)))

    again = lines.join(first.join(near, "line", "left"), "line").where(
        "near or not (first.doc <=> doc and first.number <=> number)")
    return again.groupBy("doc").agg(F.collect_set("number").alias("numbers"))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with each repeated line left only where it first occurs.

    Keeps all rows and columns. Adds ``_lines_removed``, their number. Blank lines stay, and so
    do null and empty texts. A text whose lines are all repeated becomes empty. Equal rows count
    as one.
    """
    gone = repeated_lines(docs).select(F.col("doc").alias("_doc"), F.col("numbers").alias("_gone"))
    left = F.array_join(F.filter(F.split("text", "\n", -1), lambda line, i: ~F.array_contains("_gone", i)), "\n")
    return (docs.withColumn("_doc", F.xxhash64("doc_id", "text")).join(gone, "_doc", "left")
            .withColumn("text", F.when(F.col("_gone").isNull(), F.col("text")).otherwise(left))
            .withColumn("_lines_removed", F.coalesce(F.array_size("_gone"), F.lit(0)))
            .select(*docs.columns, "_lines_removed"))
