"""Score the quality of whole texts with a small network over pooled word vectors.

Word vectors come from random indexing: every word has a fixed sparse random
vector, and what a word means is the sum of its neighbours' vectors. A text is
the mean of its words' vectors; a two-layer network turns that into a
probability, whose temperature is set on labelled rows that the network has not
seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streakline.llm import text_scan as ts
from streakline.llm.sampling import class_sample

_BINS, _SIZE = 1 << 15, 48
# Character kinds that make up a word's shape.
_KIND = np.full(256, 1, np.uint8)
_KIND[ord("a") : ord("z") + 1] = 2
_KIND[0x80:] = 2
_KIND[ord("A") : ord("Z") + 1] = 3
_KIND[ord("0") : ord("9") + 1] = 4


class QualityModel(NamedTuple):
    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and bin of each word: half of the bins are for words, half for their shapes.

    A shape has the kinds of a word's first and last two characters, so that new
    words have a known vector too.
    """
    data, offsets = ts.scan(texts)
    words = ts.spans(data, offsets, ~ts.among(ts.SPACES))
    kind = _KIND[data].astype(np.int64)
    first, last = words.start, words.end - 1
    length = np.minimum(last - first, 15)
    marks = np.where(kind[last] == 1, data[last], 0)
    shape = (kind[first] * 5 + kind[np.minimum(first + 1, last)]) * 25 + kind[np.maximum(last - 1, first)] * 5 + kind[last]
    shape = ts.mixed(((shape * 16 + length) * 256 + marks).astype(np.uint64))
    word = ts.hashes(ts.LOWER[data], words.start, words.end)
    half = np.uint64(_BINS // 2)
    return words.row, np.stack([word % half, shape % half + half], 1).astype(np.int64)


def _index_vectors() -> np.ndarray:
    """A fixed sparse vector of ones and minus ones for every bin."""
    draw = np.random.default_rng(0)
    found = np.zeros((_BINS, _SIZE), np.float32)
    for sign in (1, -1, 1, -1):
        found[np.arange(_BINS), draw.integers(0, _SIZE, _BINS)] += sign
    return found


def _word_vectors(row: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Sum of the neighbours' index vectors for each bin, at unit length."""
    index = _index_vectors()
    total = index * 0.5  # an unknown word is its own index vector
    for gap in (1, 2):
        near = row[gap:] == row[:-gap]
        left, right = terms[:-gap][near], terms[gap:][near]
        for own, other in ((left, right), (right, left)):
            for k in range(2):
                pairs, count = np.unique(own[:, k].astype(np.int64) * _BINS + other[:, 1], return_counts=True)
                for at in range(0, len(pairs), 50_000):
                    part, times = pairs[at : at + 50_000], count[at : at + 50_000, None]
                    np.add.at(total, part // _BINS, index[part % _BINS] * times)
    return total / np.maximum(np.linalg.norm(total, axis=1, keepdims=True), 1e-6)


def _pooled(vectors: np.ndarray, row: np.ndarray, terms: np.ndarray, n: int) -> np.ndarray:
    """Mean vectors of a text's words and shapes, their lengths, and the text's length."""
    count = np.bincount(row, minlength=n)
    parts = []
    for k in range(2):
        mean = np.zeros((n, _SIZE), np.float32)
        if len(row):
            begin = np.flatnonzero(np.diff(row, prepend=-1))
            for at in range(0, _SIZE, 8):
                mean[row[begin], at : at + 8] = np.add.reduceat(vectors[terms[:, k], at : at + 8], begin)
        mean /= np.maximum(count, 1)[:, None]
        parts += [mean, np.linalg.norm(mean, axis=1, keepdims=True)]
    return np.hstack([*parts, np.log1p(count)[:, None]])


def _forward(x: np.ndarray, layers: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    w1, b1, w2, b2 = layers
    hidden = np.maximum(x @ w1 + b1, 0)
    return hidden, (hidden @ w2 + b2)[:, 0]


def _probability(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def _train(x: np.ndarray, y: np.ndarray, hidden: int = 32, rounds: int = 60) -> list[np.ndarray]:
    """Fit the two layers by Adam on the cross entropy, with weight decay."""
    draw = np.random.default_rng(1)
    n = x.shape[1]
    layers = [draw.normal(0, n**-0.5, (n, hidden)), np.zeros(hidden), draw.normal(0, hidden**-0.5, (hidden, 1)), np.zeros(1)]
    mean, square, step = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers], 0
    for _ in range(rounds):
        order = draw.permutation(len(x))
        for at in range(0, len(x), 128):
            xs, ys = x[order[at : at + 128]], y[order[at : at + 128]]
            h, logit = _forward(xs, layers)
            error = ((_probability(logit) - ys) / len(xs))[:, None]
            back = (error @ layers[2].T) * (h > 0)
            slopes = [xs.T @ back + 1e-4 * layers[0], back.sum(0), h.T @ error + 1e-4 * layers[2], error.sum(0)]
            step += 1
            for w, g, m, s in zip(layers, slopes, mean, square):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                w -= 0.003 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return layers


def fit(docs: DataFrame, labels: DataFrame, texts_per_class: int = 2500) -> QualityModel:
    """Learn from the ``quality`` (0 or 1) of labelled documents.

    About ``texts_per_class`` whole texts of each class are read by the driver.
    The classes are weighted by their true shares when the probabilities are
    calibrated. Labels without a document, and null labels or texts, are left out.
    """
    known = labels.where("quality IN (0, 1)").select("doc_id", "quality")
    chosen, shares = class_sample(known, "quality", texts_per_class)
    sample = docs.where("text IS NOT NULL").select("doc_id", "text")
    found = sample.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "quality").toArrow().sort_by("doc_id")
    y = found.column("quality").to_numpy().astype(float)
    parts, n = [], 0
    for batch in ts.slices(found.to_batches(), "text"):
        row, terms = _terms(batch.column("text"))
        parts.append((row + n, terms.astype(np.int32)))
        n += batch.num_rows
    row, terms = (np.concatenate(x) for x in zip(*(parts or [(np.zeros(0, int), np.zeros((0, 2), int))])))
    vectors = _word_vectors(row, terms)
    x = _pooled(vectors, row, terms, len(y))
    centre, scale = x.mean(0) if len(x) else x.sum(0), x.std(0) + 1e-3 if len(x) else x.sum(0) + 1
    x = (x - centre) / scale
    check = np.arange(len(y)) % 5 == 0
    layers = _train(x[~check], y[~check])
    # The sample holds both classes about equally; the last bias brings back their shares.
    if min(shares.get(0, 0), shares.get(1, 0), y.sum(), (1 - y).sum()) > 0:
        layers[3] += np.log(shares[1] / shares[0]) - np.log(y.sum() / (1 - y).sum())
        weight = np.where(y[check] == 1, shares[1] / y.sum(), shares[0] / (1 - y).sum())
    else:
        weight = np.ones(int(check.sum()))
    logit = _forward(x[check], layers)[1]

    def loss(temperature: float) -> float:
        p = np.clip(_probability(logit / temperature), 1e-6, 1 - 1e-6)
        return -float((weight * np.where(y[check] == 1, np.log(p), np.log(1 - p))).sum())

    return QualityModel(vectors, centre, scale, layers, min(np.geomspace(0.5, 8, 40), key=loss))


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """All columns of the documents and ``quality_score``, from 0 to 1, of each whole text.

    A null text scores like an empty one, as a text without words. Equal texts get
    equal scores. A column that is already called ``quality_score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.drop("quality_score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors, centre, scale, layers, temperature = shared.value
        for batch in ts.slices(batches, "text"):
            row, terms = _terms(batch.column("text"))
            x = (_pooled(vectors, row, terms, batch.num_rows) - centre) / scale
            found = _probability(_forward(x, layers)[1] / temperature)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found)], [*batch.schema.names, "quality_score"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(run, f"{kinds}, quality_score double")
