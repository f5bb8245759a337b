"""Words of Arrow text columns as 64-bit hashes, computed with numpy over whole batches.

A word's hash comes from one running polynomial sum over the bytes of the batch, so the cost
per byte does not depend on how many words, prefixes or word groups are asked for.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
_PIECE = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, np.uint64), np.ones(1, np.uint64))

_codes = np.arange(256)
#: Bytes of words in normalised text: ASCII letters and digits, and every non-ASCII byte.
LETTERS = (_codes >= 128) | np.isin(_codes, np.frombuffer(
    b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", np.uint8))
#: Bytes of words that end only at ASCII white space.
NOT_SPACE = ~np.isin(_codes, np.frombuffer(b" \t\n\v\f\r", np.uint8))
#: Upper-case ASCII letters mapped to lower case, every other byte to itself.
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


class Words(NamedTuple):
    """Words of several texts in order. ``first[i]:first[i + 1]`` are those of text ``i``.

    ``start`` and ``end`` are places in ``data``, where text ``i`` begins at ``texts[i]``.
    """

    hashes: np.ndarray
    first: np.ndarray
    prefixes: dict[int, np.ndarray]
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray
    texts: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``n`` of each."""
    global _powers
    if len(_powers[0]) < n:
        n = max(n, _PIECE + 1)
        up, down = np.full(n, _BASE, np.uint64), np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
        up[0] = down[0] = 1
        _powers = np.multiply.accumulate(up), np.multiply.accumulate(down)
    return _powers


def row_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``size`` bytes each; a longer text gets a range of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    low = 0
    while low < len(ends):
        done = ends[low - 1] if low else 0
        high = max(low + 1, int(np.searchsorted(ends, done + size, "right")))
        yield low, high
        low = high


def joined(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts with a line end after each, and where each text starts."""
    parts = pc.fill_null(texts, "").cast(pa.binary()).to_pylist()
    starts = np.zeros(len(parts) + 1, np.int64)
    np.cumsum([len(p) + 1 for p in parts], out=starts[1:])
    parts.append(b"")
    return np.frombuffer(b"\n".join(parts), np.uint8), starts


def hash_words(texts: pa.Array, word_bytes: np.ndarray = LETTERS, fold: np.ndarray | None = None,
               prefixes: tuple[int, ...] = ()) -> Words:
    """Hash every word of ``texts``; nulls count as empty.

    Letters lose their case, in ASCII only if ``fold`` maps bytes to bytes. ``prefixes`` asks
    for hashes of the first so many bytes of each word as well.
    """
    data, starts = joined(pc.utf8_lower(texts) if fold is None else texts)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = word_bytes[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = edges[::2], edges[1::2]
    values = (np.arange(256) if fold is None else fold).astype(np.uint64) + np.uint64(1)
    hashes = np.empty(len(start), np.uint64)
    heads = {k: np.empty(len(start), np.uint64) for k in prefixes}
    low = 0
    while low < len(start):
        at = start[low]
        high = max(low + 1, int(np.searchsorted(end, at + _PIECE, "right")))
        span = int(end[high - 1] - at)
        up, down = powers(span + 1)
        sums = np.zeros(span + 1, np.uint64)
        np.cumsum(values[data[at:at + span]] * up[:span], out=sums[1:])
        s, e = start[low:high] - at, end[low:high] - at
        hashes[low:high] = mix((sums[e] - sums[s]) * down[s])
        for k, out in heads.items():
            out[low:high] = mix((sums[np.minimum(s + k, e)] - sums[s]) * down[s] + np.uint64(k))
        low = high
    return Words(hashes, np.searchsorted(start, starts), heads, start, end, data, starts)


def word_groups(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, and where each text's runs begin.

    A text with fewer words, but at least one, has a single run of all its words.
    """
    counts = np.diff(words.first)
    h = words.hashes
    left = np.repeat(words.first[1:], counts) - np.arange(len(h))  # words from here to the end
    out = h.copy()
    for k in range(1, size):
        part = np.zeros(len(h), np.uint64)
        part[:-k or None] = h[k:] * np.uint64(2 * k + 1) + (h[k:] >> np.uint64(k))
        part[left <= k] = 0
        out = out * np.uint64(_BASE) + part
    whole = left >= size
    short = words.first[:-1][(counts > 0) & (counts < size)]
    whole[short] = True
    first = np.zeros(len(words.first), np.int64)
    np.cumsum(np.where(counts >= size, counts - size + 1, np.minimum(counts, 1)), out=first[1:])
    return mix(out[whole]), first
