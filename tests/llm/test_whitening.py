"""Whitening against an eigendecomposition of the whole table."""

from __future__ import annotations

import numpy as np
import pytest

from pitwall.llm.whitening import Spectrum, fit_whitening, identity_error, sound_vectors, whiten


@pytest.mark.parametrize("dims,rank,rows", [(1, 1, 30), (6, 6, 200), (12, 3, 100), (20, 20, 8)])
def test_rank_one_updates_give_the_spectrum(dims, rank, rows):
    rng = np.random.default_rng(dims)
    table = np.round(rng.normal(size=(rows, rank)) @ rng.normal(size=(rank, dims)) * 50) + 1e5
    table[rows // 2:rows // 2 + 3] = table[0]
    whole, left, right = (Spectrum.empty(dims) for _ in range(3))
    for i, row in enumerate(table):
        whole.add_vector(row)
        (left if i % 3 else right).add_vector(row)
    left.join(right)
    off = table - table.mean(axis=0)
    for found in (whole, left):
        again = found.vectors * found.values @ found.vectors.T
        assert np.abs(again - off.T @ off).max() <= 1e-11 * np.abs(off.T @ off).max()
        assert np.abs(found.vectors.T @ found.vectors - np.eye(dims)).max() < 1e-12


def test_whitened_vectors(spark):
    rng = np.random.default_rng(5)
    table = rng.normal(size=(400, 10)) @ rng.normal(size=(10, 10)) + 1000
    odd = [(900, None), (901, []), (902, [1.0]), (903, [float("nan")] * 10), (904, [1.0] * 9 + [None]), (905, [float("inf")] * 10)]
    rows = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(table)] + odd, "id long, vector array<double>")
    sound = sound_vectors(rows.repartition(7))
    model = fit_whitening(sound, components=4)
    assert model.n == 400 and model.sums == pytest.approx(table.sum(axis=0))
    values, vectors = np.linalg.eigh(np.cov(table.T, bias=True))
    assert model.eigenvalues == pytest.approx(values[::-1][:4], rel=1e-12)
    assert model.trace == pytest.approx(values.sum(), rel=1e-12)
    got = np.array([r.whitened for r in whiten(sound, model).orderBy("id").collect()])
    want = (table - table.mean(axis=0)) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert np.abs(np.abs(got) - np.abs(want)).max() < 1e-9
    assert identity_error(sound, model) < 1e-9


def test_equal_vectors_and_no_vectors(spark):
    rows = spark.createDataFrame([([1.0, 2.0],)] * 3, "vector array<double>")
    model = fit_whitening(rows)
    assert model.trace == 0 and all(np.isnan(r.whitened).all() for r in whiten(rows, model).collect())
    assert fit_whitening(sound_vectors(rows.limit(0))) is None
