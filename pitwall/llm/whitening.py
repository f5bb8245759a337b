"""Principal components of vectors, and vectors whitened by them.

The tasks take their vectors one at a time: each adds a rank-one term to the spectrum of what was
seen before, whose new eigenvalues solve a secular equation. The spectra of all tasks are joined
by further rank-one updates. Last, the exact covariance of all vectors in the directions found is
summed over the table and diagonalised (a Rayleigh-Ritz step), which removes rounding errors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Groups in which partial results are joined before the last task joins theirs.
GROUPS = 256
#: Steps towards the roots of a secular equation, at most; six or so suffice.
STEPS = 80


@dataclass
class Spectrum:
    """Number and mean of some vectors, and the eigenvalues (ascending) and eigenvectors (columns)
    of the sum of their centred squares."""

    n: float
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, dims: int) -> "Spectrum":
        return cls(0.0, np.zeros(dims), np.zeros(dims), np.eye(dims))

    def add_term(self, weight: float, direction: np.ndarray) -> None:
        """Add ``weight`` (0 or more) times the square of a vector to the matrix."""
        z = self.vectors.T @ direction
        tiny = 8 * np.finfo(float).eps * (self.values[-1] + weight * (z @ z))
        if weight * (z @ z) <= tiny:
            return
        # Deflation: among equal eigenvalues, a reflection leaves one with a part in the new term.
        ends = np.flatnonzero(np.append(np.diff(self.values) > tiny, True))
        starts = np.append(0, ends[:-1] + 1)
        for start, end in zip(starts[ends > starts], ends[ends > starts] + 1):
            if (size := np.linalg.norm(z[start:end])) > 0:
                mirror = z[start:end] / size
                sign = 1.0 if mirror[-1] >= 0 else -1.0
                mirror[-1] += sign
                mirror /= np.linalg.norm(mirror)
                block = self.vectors[:, start:end]
                block -= 2 * np.outer(block @ mirror, mirror)
                z[start:end] = 0
                z[end - 1] = -sign * size
        # Directions with hardly any part in the new term keep their eigenvalues.
        live = np.flatnonzero(weight * np.linalg.norm(z) * np.abs(z) > tiny)
        values, directions = _secular(self.values[live], z[live], weight)
        self.values[live] = values
        self.vectors[:, live] = self.vectors[:, live] @ directions
        order = np.argsort(self.values, kind="stable")
        self.values, self.vectors = self.values[order], self.vectors[:, order]

    def add_vector(self, vector: np.ndarray) -> None:
        off = vector - self.mean
        self.add_term(self.n / (self.n + 1), off)
        self.n += 1
        self.mean += off / self.n

    def join(self, other: "Spectrum") -> None:
        """Take in the vectors of another spectrum."""
        if other.n == 0:
            return
        both = self.n + other.n
        for value, vector in zip(other.values, other.vectors.T):
            self.add_term(max(value, 0.0), vector)
        off = other.mean - self.mean
        self.add_term(self.n * other.n / both, off)
        self.mean += off * (other.n / both)
        self.n = both


def _secular(d: np.ndarray, z: np.ndarray, weight: float) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and eigenvectors of diag(d) + weight z z', for ascending, distinct ``d``.

    Each eigenvalue is the root of 1 + weight sum(z^2 / (d - x)) between two neighbours of ``d``. It
    is kept as its distance from the nearer one. A step goes to the root of a function with two
    poles that has the same value and slopes; where that leaves the bounds, they are halved.
    """
    n = len(d)
    row = np.arange(n)
    squares = weight * z * z
    gaps = np.append(np.diff(d), squares.sum())
    at_middle = 1 + (squares / (d - (d + gaps / 2)[:, None])).sum(axis=1)
    upper = (at_middle < 0) & (row < n - 1)  # the root lies nearer to the upper neighbour
    near = np.where(upper, np.append(d[1:], d[-1]), d)
    offsets = d - near[:, None]
    lower_pole, upper_pole = np.where(upper, -gaps, 0.0), np.where(upper, 0.0, gaps)
    low = np.where(upper, -gaps / 2, 0.0)
    high = np.where(upper | (row == n - 1), upper_pole, gaps / 2)
    below = np.tri(n)
    x = (low + high) / 2
    for _ in range(STEPS):
        differences = offsets - x[:, None]
        terms = squares / differences
        value = 1 + terms.sum(axis=1)
        terms /= differences
        slope = terms.sum(axis=1)
        left = np.einsum("ij,ij->i", terms, below)
        low, high = np.where(value < 0, x, low), np.where(value < 0, high, x)
        to_left, to_right = lower_pole - x, upper_pole - x
        both = to_left * to_right
        a = (to_left + to_right) * value - both * slope
        c = value - to_left * left - to_right * (slope - left)
        root = np.sqrt(np.abs(a * a - 4 * both * value * c))
        with np.errstate(all="ignore"):
            step = np.where(a > 0, 2 * both * value / (a + root), (a - root) / (2 * c))
        done = np.abs(step) <= 1e-15 * np.abs(x)
        if done.all():
            break
        moved = x + step
        x = np.where(done | (moved > low) & (moved < high), moved, (low + high) / 2)
    differences = offsets - x[:, None]  # [i, j] is d[j] - eigenvalue[i], without cancellation
    # The term for which these eigenvalues are exact makes the eigenvectors orthogonal.
    steps = d - d[:, None]
    steps[row, row] = 1.0
    exact = np.sqrt(np.abs(np.prod(differences.T / steps, axis=1)))
    directions = (np.copysign(exact, z) / differences).T
    return near + x, directions / np.linalg.norm(directions, axis=0)


@dataclass
class Whitening:
    """Principal components of a table of vectors, the largest first."""

    n: int
    sums: np.ndarray
    trace: float
    eigenvalues: np.ndarray
    components: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(self.n, 1)


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, dims)


def _reduced(rows: DataFrame, partial: Callable[[np.ndarray, object], object], join: Callable, dims: int) -> list:
    """Fold the vectors of each task by ``partial``, and the results by ``join``, in two steps of tasks.

    A result is a list of arrays; its size depends on ``dims`` alone. Returns [] for no vectors.
    """
    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = None
        for batch in batches:
            state = partial(_matrix(batch.column(0), dims), state)
        if state is not None:
            yield pa.RecordBatch.from_pydict({"state": [np.concatenate([np.ravel(a) for a in state])]}, schema)

    def joined(table: pa.Table) -> pa.Table:
        states = table["state"].combine_chunks()
        first, *others = np.split(states.flatten().to_numpy(), len(states))
        for other in others:
            first = join(first, other)
        return pa.Table.from_pydict({"state": [first]}, schema)
    schema = pa.schema([("state", pa.list_(pa.float64()))])
    kind = "state array<double>"
    each = rows.mapInArrow(fold, kind).withColumn("group", F.expr(f"spark_partition_id() % {GROUPS}"))
    last = each.groupBy("group").applyInArrow(joined, kind).groupBy().applyInArrow(joined, kind).collect()
    return [np.array(r.state) for r in last]


def _find_spectrum(rows: np.ndarray, state: tuple | None) -> tuple:
    *figures, sums = state or (*_parts(Spectrum.empty(rows.shape[1])), np.zeros(rows.shape[1]))
    spectrum = Spectrum(float(figures[0][0]), *figures[1:])
    for row in rows:
        spectrum.add_vector(row)
    return *_parts(spectrum), sums + rows.sum(axis=0)


def _parts(s: Spectrum) -> tuple:
    return np.array([s.n]), s.mean, s.values, s.vectors


def _read(flat: np.ndarray, dims: int) -> tuple[Spectrum, np.ndarray]:
    n, mean, values, vectors, sums = np.split(flat, np.cumsum([1, dims, dims, dims * dims]))
    return Spectrum(float(n[0]), mean.copy(), values.copy(), vectors.reshape(dims, dims).copy()), sums


def sound_vectors(rows: DataFrame, vector: str = "vector") -> DataFrame:
    """Rows whose vector has no null and no value that isn't finite, and has the usual length.

    That is the commonest length, or the larger of two that are equally common.
    """
    sound = rows.where(f"""coalesce(size(`{vector}`) > 0 and forall(`{vector}`, x -> x is not null and
        not isnan(double(x)) and abs(double(x)) < double('infinity')), false)""")
    dims = sound.groupBy(F.size(vector).alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    return sound.where(F.size(vector) == (dims.dims if dims else 0))


def fit_whitening(rows: DataFrame, vector: str = "vector", components: int = 8) -> Whitening | None:
    """The largest principal components of a column of vectors that are all sound (see
    :func:`sound_vectors`); None for an empty table. Repeated rows all count.

    A task holds a square matrix of the vectors' length and one batch of rows.
    """
    first = rows.select(F.size(vector)).first()
    if first is None:
        return None
    dims = first[0]
    only = rows.select(F.col(vector).cast("array<double>"))

    def join(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        (one, sums), (other, more) = _read(a, dims), _read(b, dims)
        one.join(other)
        return np.concatenate([np.ravel(p) for p in (*_parts(one), sums + more)])
    spectrum, sums = _read(_reduced(only, _find_spectrum, join, dims)[0], dims)
    mean, basis = sums / spectrum.n, np.linalg.qr(spectrum.vectors)[0]

    def squares(batch: np.ndarray, state: tuple | None) -> tuple:
        seen = (batch - mean) @ basis
        return ((state[0] if state else 0) + seen.T @ seen,)
    exact = _reduced(only, squares, np.add, dims)[0].reshape(dims, dims) / spectrum.n
    values, turned = np.linalg.eigh(exact)
    keep = np.argsort(-values, kind="stable")[:components]
    return Whitening(int(spectrum.n), sums, float(np.trace(exact)), values[keep], (basis @ turned)[:, keep])


def project(batch: np.ndarray, model: Whitening) -> np.ndarray:
    """Whitened coordinates of vectors; NaN along a component in which all vectors are equal."""
    flat = model.eigenvalues <= 1e-12 * max(model.trace, 0.0)
    scale = np.where(flat, np.nan, np.sqrt(np.where(flat, 1.0, model.eigenvalues)))
    return (batch - model.mean) @ model.components / scale


def whiten(rows: DataFrame, model: Whitening, vector: str = "vector", name: str = "whitened") -> DataFrame:
    """Add each vector's whitened coordinates, an array of doubles, one for each component."""
    dims, at = len(model.sums), rows.columns.index(vector)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = project(_matrix(batch.column(at), dims), model)
            ends = np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(ends, pa.array(found.ravel()))], [*batch.schema.names, name])
    return rows.mapInArrow(run, T.StructType([*rows.schema.fields, T.StructField(name, T.ArrayType(T.DoubleType()))]))


def identity_error(rows: DataFrame, model: Whitening, vector: str = "vector") -> float:
    """How far the covariance of the whitened vectors is from the identity: the largest entry's."""
    dims, k = len(model.sums), len(model.eigenvalues)

    def moments(batch: np.ndarray, state: tuple | None) -> tuple:
        found = project(batch, model)
        return ((state[0] if state else 0) + found.sum(axis=0), (state[1] if state else 0) + found.T @ found)
    flat = _reduced(rows.select(F.col(vector).cast("array<double>")), moments, np.add, dims)[0]
    mean, squares = flat[:k] / model.n, flat[k:].reshape(k, k) / model.n
    return float(np.nanmax(np.abs(squares - np.outer(mean, mean) - np.eye(k)), initial=0.0))
