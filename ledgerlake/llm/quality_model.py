"""Quality classifier: random-indexing word vectors, pooled per document, and a small calibrated network.

Each word (a whole run of letters, case kept, of digits or of symbols) has a fixed sparse random index
vector; its context vector sums the index vectors of its neighbours over the whole corpus. A
document is the mean of its words' vectors; two numpy layers score it, and a temperature fitted on
rows that the training did not see makes the scores probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.batches import bound_batches, in_blocks, lowest_hashes, slices, sum_arrays, utf8
from ledgerlake.llm.tokens import runs

BITS = 14
SIZE = 48
NONZERO = 4
REACH = 2
ECHO = 12
ECHOED = 0
_BLOCKS = 64


def _buckets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each word's bucket and text; a word pair seen again within ``ECHO`` words counts as the one word ECHOED."""
    keys, owner, _, _ = runs(texts)
    echoed = np.zeros(len(keys), bool)
    pairs = keys[1:] * np.uint64(3) + keys[:-1]
    for back in range(1, min(ECHO, len(pairs) - 1) + 1):
        echoed[back + 1 :] |= (pairs[back:] == pairs[:-back]) & (owner[back + 1 :] == owner[: -back - 1])
    words = ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BITS)).astype(np.int64)
    words[echoed] = ECHOED
    return words, owner


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """For each word bucket, the places and signs of its index vector's few entries."""
    random = np.random.default_rng(1)
    places = random.random((1 << BITS, SIZE)).argpartition(NONZERO, axis=1)[:, :NONZERO]
    return places, random.choice([-1.0, 1.0], places.shape)


def word_vectors(documents: DataFrame, text: str = "text") -> np.ndarray:
    """Context vectors learnt from all texts, joined by each word's own index vector; one row per word bucket."""
    bound_batches(documents.sparkSession)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, signs = _index_vectors()
        sums = np.zeros((1 << BITS) * SIZE)
        for batch in batches:
            for _, some in slices(batch.column(0).to_pylist()):
                words, owner = _buckets(some)
                for step in range(1, REACH + 1):
                    near = owner[step:] == owner[:-step]
                    for a, b in ((words[step:][near], words[:-step][near]), (words[:-step][near], words[step:][near])):
                        for k in range(NONZERO):
                            sums += np.bincount(a * SIZE + places[b, k], signs[b, k], len(sums))
        yield in_blocks(sums, _BLOCKS)

    sums = sum_arrays(documents.select(utf8(text).alias("text")).mapInArrow(add, "block int, amounts binary"))
    context = np.concatenate([sums[k] for k in sorted(sums)]).reshape(-1, SIZE) if sums else np.zeros((1 << BITS, SIZE))
    seen = np.abs(context).sum(axis=1) > 0
    context = context / np.maximum(np.linalg.norm(context, axis=1, keepdims=True), 1e-9)
    context[seen] -= context[seen].mean(axis=0) if seen.any() else 0
    context /= np.maximum(np.linalg.norm(context, axis=1, keepdims=True), 1e-9)
    places, signs = _index_vectors()
    own = np.zeros_like(context)
    np.put_along_axis(own, places, signs / np.sqrt(NONZERO), axis=1)
    return (context + own).astype(np.float32)


def pool(vectors: np.ndarray, texts: list[bytes]) -> np.ndarray:
    """The mean vector of each text's words; zero for a text without any."""
    pooled = np.zeros((len(texts), vectors.shape[1]))
    for at, some in slices(texts):
        words, owner = _buckets(some)
        if len(words):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            sums = np.add.reduceat(vectors[words], starts, axis=0)
            pooled[at + owner[starts]] = sums / np.diff(np.append(starts, len(words)))[:, None]
    return pooled


@dataclass(frozen=True)
class Network:
    """Two layers over standardised inputs; ``temperature`` divides the output before the sigmoid."""

    mean: np.ndarray
    scale: np.ndarray
    first: np.ndarray
    second: np.ndarray
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        hidden = np.tanh(_with_ones((x - self.mean) / self.scale) @ self.first)
        return _with_ones(hidden) @ self.second

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(x) / self.temperature)


def _with_ones(x: np.ndarray) -> np.ndarray:
    return np.hstack([x, np.ones((len(x), 1))])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_network(x: np.ndarray, y: np.ndarray, hidden: int = 16, turns: int = 400, decay: float = 1e-3) -> Network:
    """Train on four fifths of the rows with Adam, then fit the temperature on the rest."""
    random = np.random.default_rng(2)
    if len(np.unique(y)) < 2:
        always = 2 * y.mean() * 8 - 8 if len(y) else 0.0
        return Network(np.zeros(x.shape[1]), np.ones(x.shape[1]), np.zeros((x.shape[1] + 1, 1)), np.array([0.0, always]))
    apart = random.random(len(y)) < 0.2
    mean, scale = x[~apart].mean(axis=0), x[~apart].std(axis=0) + 1e-6
    inputs, target = _with_ones((x[~apart] - mean) / scale), y[~apart]
    weights = [random.normal(0, inputs.shape[1] ** -0.5, (inputs.shape[1], hidden)), random.normal(0, hidden**-0.5, hidden + 1)]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    for turn in range(1, turns + 1):
        middle = np.tanh(inputs @ weights[0])
        error = (_sigmoid(_with_ones(middle) @ weights[1]) - target) / len(target)
        slopes = [inputs.T @ (np.outer(error, weights[1][:-1]) * (1 - middle**2)), _with_ones(middle).T @ error]
        for i, slope in enumerate(slopes):
            slope = slope + decay * weights[i] / len(weights[i])
            moments[i] = (0.9 * moments[i][0] + 0.1 * slope, 0.999 * moments[i][1] + 0.001 * slope**2)
            weights[i] = weights[i] - 0.02 * (moments[i][0] / (1 - 0.9**turn)) / (np.sqrt(moments[i][1] / (1 - 0.999**turn)) + 1e-8)
    network = Network(mean, scale, *weights)
    if not apart.any():
        return network
    outputs, target = network.logits(x[apart]), y[apart]

    def loss(temperature: float) -> float:
        p = np.clip(_sigmoid(outputs / temperature), 1e-6, 1 - 1e-6)
        return -(target * np.log(p) + (1 - target) * np.log(1 - p)).mean()

    return Network(mean, scale, *weights, min(np.geomspace(0.25, 16, 61), key=loss))


@dataclass(frozen=True)
class QualityModel:
    vectors: np.ndarray
    network: Network


def train(documents: DataFrame, labels: DataFrame, max_labelled: int = 20_000) -> QualityModel:
    """Word vectors from all ``documents`` (doc_id, text); the network from ``labels`` (doc_id, quality 0 or 1).

    The network sees at most ``max_labelled`` labelled rows, drawn by a hash of the id.
    """
    vectors = word_vectors(documents)
    known = lowest_hashes(labels.where("quality IN (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality")), max_labelled, "doc_id")
    pooled = F.arrow_udf(lambda texts: _lists(pool(vectors, texts.to_pylist())), "array<double>")
    rows = documents.select("doc_id", "text").join(known, "doc_id").select("quality", pooled(utf8("text")).alias("x")).collect()
    rows.sort(key=lambda r: (r.quality, r.x))
    x = np.array([r.x for r in rows]).reshape(-1, SIZE)
    return QualityModel(vectors, fit_network(x, np.array([r.quality for r in rows], dtype=float)))


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], pa.array(rows.ravel()))


def quality(model: QualityModel, text: Column | str = "text") -> Column:
    """The probability that a whole text is of good quality. A null text is scored as an empty one."""

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.network.probabilities(pool(model.vectors, texts.to_pylist())))

    return F.arrow_udf(score, "double")(utf8(text))
