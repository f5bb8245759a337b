"""Language of texts by a small bidirectional gated recurrent network over their bytes."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.words import joined, row_slices

SPAN = 128
ROWS = 2048


class Direction(NamedTuple):
    """Weights of one reading direction: of input bytes and of the state, for the gates
    "keep" and "reset" and for the new state."""

    inputs: np.ndarray
    state: np.ndarray


class LanguageModel(NamedTuple):
    languages: list[str]
    ahead: Direction
    back: Direction
    output: np.ndarray
    bias: np.ndarray


def _read(layer: Direction, codes: np.ndarray, trace: list | None = None) -> np.ndarray:
    """States (place, unit, row) after each byte of ``codes`` (place, row).

    ``trace`` collects what training needs.
    """
    size = layer.state.shape[1]
    state = np.zeros((size, codes.shape[1]), np.float32)
    out = np.empty((len(codes), *state.shape), np.float32)
    for t, row in enumerate(codes):
        gates, fed = layer.inputs.take(row, axis=1), layer.state @ state
        new = gates[2 * size:]
        gates = gates[:2 * size]
        gates += fed[:2 * size]
        np.maximum(gates, 0, out=gates)
        np.minimum(gates, 1, out=gates)
        keep, reset = gates[:size], gates[size:]
        new += reset * fed[2 * size:]
        np.tanh(new, out=new)
        if trace is not None:
            trace.append((row, state, gates, new, fed[2 * size:]))
        state = new + keep * (state - new)
        out[t] = state
    return out


def _chances(model: LanguageModel, codes: np.ndarray, traces: tuple = (None, None)) -> tuple:
    """The languages' probabilities (place, language, row), and the states they come from."""
    states = np.concatenate([_read(model.ahead, codes, traces[0]),
                             _read(model.back, codes[::-1], traces[1])[::-1]], axis=1)
    chances = np.exp(np.minimum(model.output @ states + model.bias, 60))
    chances /= chances.sum(axis=1, keepdims=True)
    return chances, states


def _back_through(layer: Direction, trace: list, slopes: np.ndarray) -> Direction:
    """Gradients of one direction, from those of its states, back through time."""
    size = layer.state.shape[1]
    inputs, weights = np.zeros_like(layer.inputs.T, order="C"), np.zeros_like(layer.state)
    later = np.zeros_like(slopes[0])
    for (row, state, gates, new, fed), slope in zip(reversed(trace), slopes[::-1]):
        slope = slope + later
        keep, reset = gates[:size], gates[size:]
        inner = slope * (1 - keep) * (1 - new ** 2)
        moved = np.concatenate([slope * (state - new), inner * fed]) * ((gates > 0) & (gates < 1))
        np.add.at(inputs, row, np.concatenate([moved, inner]).T)
        both = np.concatenate([moved, inner * reset])
        weights += both @ state.T
        later = slope * keep + layer.state.T @ both
    return Direction(inputs.T, weights)


def _spans_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts cut into spans of SPAN bytes: (bytes by place and span, used places, first spans)."""
    data, starts = joined(texts)
    sizes = np.diff(starts)
    first = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(-(-sizes // SPAN), out=first[1:])
    codes, used = np.full(first[-1] * SPAN, 32, np.uint8), np.zeros(first[-1] * SPAN, bool)
    for begin, size, to in zip(starts, sizes, first * SPAN):
        codes[to:to + size] = data[begin:begin + size]
        used[to:to + size] = True
    return codes.reshape(-1, SPAN).T, used.reshape(-1, SPAN).T, first


def fit_languages(sample: pd.DataFrame, size: int = 8, steps: int = 250, rows: int = 192,
                  rate: float = 0.02) -> LanguageModel:
    """Train on ``text`` and ``label`` by backpropagation through time, with Adam.

    Without any row the only language is ``und``. Training reads the first half of each span of
    bytes, from which the states of the second half follow in the same way."""
    if not len(sample):
        sample = pd.DataFrame({"text": ["-"], "label": ["und"]})
    random = np.random.default_rng(5)
    languages = sorted(sample["label"].unique())
    codes, used, first = _spans_of(pa.array(sample["text"], pa.string()))
    codes, used = codes[:SPAN // 2], used[:SPAN // 2]
    truth = np.repeat([languages.index(x) for x in sample["label"]], np.diff(first))
    pools = [np.flatnonzero(truth == k) for k in range(len(languages))]
    draw = lambda *shape: random.normal(0, 0.2, shape).astype(np.float32)
    model = LanguageModel(languages, Direction(draw(3 * size, 256), draw(3 * size, size)),
                          Direction(draw(3 * size, 256), draw(3 * size, size)),
                          draw(len(languages), 2 * size), np.zeros((len(languages), 1), np.float32))
    for layer in (model.ahead, model.back):
        layer.inputs[:2 * size] += 0.5  # gates start half open
    values = [*model.ahead, *model.back, model.output, model.bias]
    moments = [(np.zeros_like(v), np.zeros_like(v)) for v in values]
    for step in range(1, steps + 1):
        drawn = np.concatenate([random.choice(p, max(1, rows // len(languages))) for p in pools])
        traces: tuple[list, list] = ([], [])
        error, states = _chances(model, codes[:, drawn], traces)
        error[:, truth[drawn], np.arange(len(drawn))] -= 1
        error *= used[:, None, drawn] / np.float32(max(1, used[:, drawn].sum()))
        slopes = model.output.T @ error
        changes = [*_back_through(model.ahead, traces[0], slopes[:, :size]),
                   *_back_through(model.back, traces[1], slopes[::-1, size:]),
                   np.tensordot(error, states, ((0, 2), (0, 2))), error.sum(axis=(0, 2))[:, None]]
        for value, (mean, square), change in zip(values, moments, changes):
            mean += 0.1 * (change - mean)
            square += 0.01 * (change ** 2 - square)
            value -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return model


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of every whole text: (doc_id, lang_pred, score), one row per input row.

    Takes ``doc_id`` and ``text`` and ignores other columns. Every byte's place gets a
    probability for each language; their mean decides and is the ``score``. The state starts
    anew every 128 bytes. Texts that are null or have no letter are ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array(model.languages, object)
        for batch in batches:
            for low, high in row_slices(batch.column(1)):
                ids, texts = (c.slice(low, high - low) for c in batch.columns)
                codes, used, first = _spans_of(texts)
                sums = np.empty((codes.shape[1], len(names)))
                for a in range(0, len(sums), ROWS):
                    chances, _ = _chances(model, codes[:, a:a + ROWS])
                    sums[a:a + ROWS] = (chances * used[:, None, a:a + ROWS]).sum(axis=0).T
                means = np.add.reduceat(sums, first[:-1])
                means /= means.sum(axis=1, keepdims=True)
                lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
                best = means.argmax(axis=1)
                yield pa.RecordBatch.from_arrays([
                    ids, pa.array(np.where(lettered, names[best], "und"), pa.string()),
                    pa.array(np.where(lettered, means[np.arange(len(best)), best], 0.0))],
                    ["doc_id", "lang_pred", "score"])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, lang_pred string, score double")
