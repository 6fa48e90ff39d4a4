"""Toxicity: a chain of linear models, one per category, each fed the probabilities of the ones before.

The features are the presence of whole words and of word beginnings (five bytes),
chosen by how well they tell labelled documents apart. Later models are trained with out-of-fold
probabilities of the earlier ones, so that they see them as uncertain as they will be in use.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.batches import bound_batches, lowest_hashes, slices, utf8
from ledgerlake.llm.tokens import runs

BEGINNING_BYTES = 5
FOLDS = 5
_BEGINNING = np.uint64(1) << np.uint64(63)


def _terms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(text, term) pairs, repeats included: hashes of whole words, and the beginnings of longer ones, case ignored."""
    keys, owner, lengths, first = runs(texts, lower=True)
    long = lengths > BEGINNING_BYTES
    short = first[long] & np.uint64((1 << 8 * BEGINNING_BYTES) - 1)
    return np.concatenate([owner, owner[long]]), np.concatenate([keys & ~_BEGINNING, short | _BEGINNING])


def _term_lists(texts: pa.Array) -> pa.Array:
    lists: list[np.ndarray] = []
    for _, some in slices(texts.to_pylist()):
        owner, terms = _terms(some)
        order = np.argsort(owner, kind="stable")
        parts = np.split(terms[order].view(np.int64), np.searchsorted(owner[order], np.arange(1, len(some))))
        lists += [np.unique(part) for part in parts]
    return pa.array(lists, pa.list_(pa.int64()))


@dataclass(frozen=True)
class ToxicityChain:
    """``terms`` in order; per category a weight for each term, each earlier category and one constant."""

    categories: tuple[str, ...]
    terms: np.ndarray
    weights: tuple[np.ndarray, ...]

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Text x category probabilities."""
        scores = np.zeros((len(texts), len(self.categories)))
        for at, some in slices(texts):
            owner, terms = _terms(some)
            place = np.minimum(np.searchsorted(self.terms, terms), max(len(self.terms) - 1, 0))
            known = self.terms[place] == terms if len(self.terms) else np.zeros(len(terms), bool)
            owner, place = np.divmod(np.unique(owner[known] * len(self.terms) + place[known]), max(len(self.terms), 1))
            part = scores[at : at + len(some)]
            for k, weights in enumerate(self.weights):
                linear = np.bincount(owner, weights[place], len(some)) + weights[-1]
                part[:, k] = _sigmoid(linear + _odds(part[:, :k]) @ weights[len(self.terms) : -1])
        return scores


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _odds(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 0.01, 0.99)
    return np.log(p / (1 - p))


def _logistic(x: np.ndarray, y: np.ndarray, decay: float = 2e-4, turns: int = 500) -> np.ndarray:
    """Weights of a logistic regression on ``x`` with a constant last column, by accelerated gradient steps."""
    start = np.zeros(x.shape[1])
    if not len(y):
        return start
    start[-1] = np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5))
    weights = ahead = start
    penalty = np.full(x.shape[1], decay)
    penalty[-1] = 0
    step = 1 / (0.25 * np.linalg.norm(x, 2) ** 2 / len(y) + decay)
    for turn in range(turns):
        new = ahead - step * (x.T @ (_sigmoid(x @ ahead) - y) / len(y) + penalty * ahead)
        ahead = new + turn / (turn + 3) * (new - weights)
        weights = new
    return weights


def fit_chain(present: np.ndarray, labels: np.ndarray, categories: Sequence[str], terms: np.ndarray) -> ToxicityChain:
    """Fit on document x term presence and document x category labels, in the categories' order."""
    fold = np.random.default_rng(3).integers(0, FOLDS, len(labels))
    earlier = np.empty((len(labels), 0))
    weights = []
    for k in range(len(categories)):
        x, y = np.hstack([present, _odds(earlier), np.ones((len(labels), 1))]), labels[:, k]
        weights.append(_logistic(x, y))
        unseen = np.zeros(len(labels))
        for f in range(FOLDS if k < len(categories) - 1 else 0):
            unseen[fold == f] = _sigmoid(x[fold == f] @ _logistic(x[fold != f], y[fold != f]))
        earlier = np.hstack([earlier, unseen[:, None]])
    return ToxicityChain(tuple(categories), terms, tuple(weights))


def train(
    documents: DataFrame, labels: DataFrame, categories: Sequence[str], max_labelled: int = 20_000, max_terms: int = 500
) -> ToxicityChain:
    """Learn from ``documents`` (doc_id, text) and ``labels`` (doc_id and a 0/1 column per category, null: 0).

    At most ``max_labelled`` labelled rows are used, drawn by a hash of the id. The terms kept are the
    ``max_terms`` whose share among labelled documents differs most from the rest, by chi-square.
    """
    bound_batches(documents.sparkSession)
    marks = labels.groupBy("doc_id").agg(*(F.coalesce(F.max(F.col(c).cast("int")), F.lit(0)).alias(f"_{i}") for i, c in enumerate(categories)))
    names = [f"_{i}" for i in range(len(categories))]
    known = lowest_hashes(marks.where(F.col("doc_id").isNotNull()), max_labelled, "doc_id")
    listed = F.arrow_udf(_term_lists, "array<long>")(utf8("text"))
    labelled = documents.select("doc_id", "text").join(known, "doc_id").select("doc_id", *names, listed.alias("terms")).persist()
    totals = labelled.agg(F.count("*"), *(F.sum(n) for n in names)).first()
    n, marked = totals[0], [x or 0 for x in totals[1:]]
    per_term = labelled.select(*names, F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n"), *(F.sum(c).alias(c) for c in names))
    gains = []
    for name, of in zip(names, marked, strict=True):
        gap = F.col(name) * F.lit(float(n)) - F.col("n") * F.lit(float(of))
        gains.append(F.when(gap > 0, gap * gap / (F.col("n") * (F.lit(float(n + 1)) - F.col("n")) * max(of, 1))).otherwise(0.0))
    best = per_term.where("n >= 3").select("term", F.greatest(*gains, F.lit(0.0)).alias("gain")).where("gain > 0")
    terms = np.array([r.term for r in best.orderBy(F.desc("gain"), "term").limit(max_terms).collect()], dtype=np.int64).view(np.uint64)
    terms = np.sort(terms)
    chosen = F.array(*(F.lit(int(t)) for t in terms.view(np.int64))) if len(terms) else F.array().cast("array<long>")
    sample = labelled.select("doc_id", *names, F.array_intersect("terms", chosen).alias("terms")).collect()
    labelled.unpersist()
    sample.sort(key=lambda r: r.doc_id)
    present = np.zeros((len(sample), len(terms)))
    for i, row in enumerate(sample):
        present[i, np.searchsorted(terms, np.array(row.terms, dtype=np.int64).view(np.uint64))] = 1
    return fit_chain(present, np.array([[r[c] for c in names] for r in sample], dtype=float).reshape(-1, len(names)), categories, terms)


def toxicity(chain: ToxicityChain, text: Column | str = "text") -> Column:
    """A struct with the probability of each category for a whole text; a null text is scored as an empty one."""

    def score(texts: pa.Array) -> pa.Array:
        scores = chain.score(texts.to_pylist())
        return pa.StructArray.from_arrays([pa.array(c) for c in scores.T.copy()], names=list(chain.categories))

    return F.arrow_udf(score, ", ".join(f"`{c}` double" for c in chain.categories))(utf8(text))
