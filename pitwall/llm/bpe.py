"""Byte-pair encoding and decoding of document texts with a public vocabulary file.

Some pairs of bytes never stand next to each other inside any token of the vocabulary. No merge
can cross such a pair, so each one is a certain cut: the fragments between cuts are encoded on
their own and the ids put together. Fragments repeat far more often than words, which is what
makes remembering their ids pay.
"""

from __future__ import annotations

import heapq
import json
import sys
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from pitwall.llm.tables import in_batches
from pitwall.llm.words import row_slices

#: How byte-level vocabularies split a text before merging: contractions, words, numbers,
#: other signs, white space.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
                      r"| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
_PART = 1 << 20
_REMEMBERED = 300_000
_NONE = 1 << 62


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a vocabulary file, mapped back to the byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairs(dict):
    """Ids of the pieces of a text, packed as little-endian 32-bit integers, by piece."""

    def __init__(self, vocabulary: bytes):
        super().__init__()
        spec, letters = json.loads(vocabulary), byte_letters()
        spell = lambda token: bytes(letters[c] for c in token)
        ids = {spell(token): i for token, i in spec["model"]["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: b for b, i in ids.items()} | {i: t.encode() for t, i in self.special.items()}
        self.single = [ids[bytes([b])] for b in range(256)]
        self.merges = {}  # rank and new id in one number, by pair of ids
        for rank, pair in enumerate(spec["model"]["merges"]):
            a, b = map(spell, pair.split(" ") if isinstance(pair, str) else pair)
            self.merges.setdefault((ids[a], ids[b]), rank << 32 | ids[a + b])
        self.inside = {pair for token in ids for pair in zip(token, token[1:])}
        self.fragments: dict[bytes, bytes] = {}
        names = "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))
        self.markers = regex.compile(f"({names})") if names else None

    def __missing__(self, piece: str) -> bytes:
        text, inside = piece.encode(), self.inside
        cuts = [i for i, pair in enumerate(zip(text, text[1:]), 1) if pair not in inside]
        if cuts:
            packed = b"".join(self._fragment(text[a:b]) for a, b in zip([0, *cuts], [*cuts, len(text)]))
        else:
            packed = self._pack(text)
        if len(text) < 64:
            if len(self) >= _REMEMBERED:
                self.clear()
            self[piece] = packed
        return packed

    def forget(self) -> None:
        """Free the memory of pieces encoded so far."""
        self.clear()
        self.fragments.clear()

    def _fragment(self, text: bytes) -> bytes:
        if (known := self.fragments.get(text)) is not None:
            return known
        packed = self._pack(text)
        if len(text) < 64:
            if len(self.fragments) >= _REMEMBERED:
                self.fragments.clear()
            self.fragments[text] = packed
        return packed

    def _pack(self, text: bytes) -> bytes:
        ids = self.merge(text) if len(text) < 256 else self.merge_long(text)
        return array("I", ids).tobytes() if sys.byteorder == "little" else np.array(ids, "<u4").tobytes()

    def merge(self, text: bytes) -> list[int]:
        """Merge neighbouring tokens, lowest rank first and leftmost first among equals."""
        ids, find = [self.single[b] for b in text], self.merges.get
        ranks = [find(pair, _NONE) for pair in zip(ids, ids[1:])]
        while ranks and (best := min(ranks)) != _NONE:
            i = ranks.index(best)
            ids[i:i + 2] = [best & 0xFFFFFFFF]
            del ranks[i]
            if i:
                ranks[i - 1] = find((ids[i - 1], ids[i]), _NONE)
            if i < len(ranks):
                ranks[i] = find((ids[i], ids[i + 1]), _NONE)
        return ids

    def merge_long(self, text: bytes) -> list[int]:
        """As :meth:`merge`, with a queue, so that the time hardly grows faster than the text."""
        ids: list[int | None] = [self.single[b] for b in text]
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        find = self.merges.get
        queue = [(m, i) for i, pair in enumerate(zip(ids, ids[1:])) if (m := find(pair))]
        heapq.heapify(queue)
        while queue:
            best, i = heapq.heappop(queue)
            j = after[i]
            if ids[i] is None or j >= len(ids) or find((ids[i], ids[j])) != best:
                continue
            ids[i], ids[j] = new, _ = best & 0xFFFFFFFF, None
            after[i] = k = after[j]
            if k < len(ids):
                before[k] = i
                if m := find((new, ids[k])):
                    heapq.heappush(queue, (m, i))
            if (h := before[i]) >= 0 and (m := find((ids[h], new))):
                heapq.heappush(queue, (m, h))
        return [i for i in ids if i is not None]

    def encode(self, text: str) -> bytes:
        """Packed ids of a whole text."""
        parts = self.markers.split(text) if self.markers else [text]
        return b"".join(self.special[p].to_bytes(4, "little") if p in self.special
                        else b"".join(map(self.__getitem__, SPLIT.findall(q)))
                        for p in parts for q in ([p] if p in self.special else _parts(p)))

    def decode(self, packed: bytes) -> str:
        """The text of packed ids; bytes that are no valid UTF-8 become U+FFFD."""
        ids = np.frombuffer(packed, "<u4").tolist()
        return b"".join(map(self.tokens.__getitem__, ids)).decode("utf-8", "replace")


def _parts(text: str) -> Iterator[str]:
    """Cut a very long text before spaces that follow a word, where a piece always ends."""
    low = 0
    while len(text) - low > _PART:
        high = text.find(" ", low + _PART)
        while high > 0 and text[high - 1].isspace():
            high = text.find(" ", high + 1)
        if high < 0:
            break
        yield text[low:high]
        low = high
    yield text[low:]


@lru_cache(maxsize=2)
def _loaded(vocabulary: bytes) -> BytePairs:
    return BytePairs(vocabulary)


def _over_batches(docs: DataFrame, path: str, fields: str, step) -> DataFrame:
    with open(path, "rb") as file:  # one vocabulary file, a few MB
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _loaded(shared.value)
        try:
            for batch in batches:
                for low, high in row_slices(batch.column(0)):
                    part = batch.slice(low, high - low)
                    new = step(pairs, part.column(0).to_pylist())
                    yield pa.RecordBatch.from_arrays([*part.columns[1:], *new.values()],
                                                     [*part.schema.names[1:], *new])
        finally:
            pairs.forget()  # Spark keeps the process for the tasks of later jobs
    return in_batches(docs).mapInArrow(run, fields)


def encode_texts(docs: DataFrame, vocabulary_path: str, keep: Sequence[str] = ()) -> DataFrame:
    """Token ids of every document: (doc_id, n_tokens, tokens), one row per input row.

    Takes ``doc_id``, ``text`` and the columns named in ``keep``, which are returned as they
    are, and ignores others. ``tokens`` packs the ids as little-endian 32-bit integers. Special
    tokens of the vocabulary are recognised in the text and none are added. Null and empty
    texts have no tokens.
    """
    def step(pairs: BytePairs, texts: list[str | None]) -> dict[str, pa.Array]:
        packed = [pairs.encode(t or "") for t in texts]
        return {"n_tokens": pa.array([len(p) // 4 for p in packed], pa.int64()),
                "tokens": pa.array(packed, pa.binary())}
    docs = docs.select("text", "doc_id", *keep)
    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema[1:])
    return _over_batches(docs, vocabulary_path, fields + "n_tokens long, tokens binary", step)


def decode_tokens(encoded: DataFrame, vocabulary_path: str) -> DataFrame:
    """The texts of :func:`encode_texts`: (doc_id, tokens, text); null tokens give null."""
    def step(pairs: BytePairs, tokens: list[bytes | None]) -> dict[str, pa.Array]:
        return {"tokens": pa.array(tokens, pa.binary()),
                "text": pa.array([None if t is None else pairs.decode(t) for t in tokens], pa.string())}
    return _over_batches(encoded.select("tokens", "doc_id"), vocabulary_path,
                         "doc_id long, tokens binary, text string", step)
