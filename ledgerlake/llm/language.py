"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training sums n-gram counts per language over all tasks; the matrix of log probabilities has a fixed
size and goes to the executors with the scoring function.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.batches import bound_batches, in_blocks, slices, sum_arrays

BITS = 15
ORDERS = (1, 2, 3)
UNKNOWN = "und"
_BLOCKS = 16
_MIX = np.uint32(0x9E3779B1)


@cache
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed n-grams of lower-cased letters (all else is one kind of gap) as (orders, chars); each text's start; its letters.

    The gap after each text is as long as an n-gram reaches back, so none holds letters of two texts.
    """
    gap = " " * (max(ORDERS) - 1)
    lowered = [t.lower() + gap for t in texts]
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "replace"), np.uint32)
    letter = _letters()[codes]
    codes = np.where(letter, codes, np.uint32(32))
    starts = np.concatenate([[0], np.cumsum([len(t) for t in lowered])[:-1]]).astype(np.int64)
    hashed = np.zeros(len(codes), np.uint32)
    grams = np.empty((len(ORDERS), len(codes)), np.uint32)
    for i, n in enumerate(ORDERS):
        shifted = np.roll(codes, n - 1) if n > 1 else codes
        hashed = (hashed ^ shifted) * _MIX + np.uint32(n)
        grams[i] = (hashed ^ (hashed >> np.uint32(15))) * _MIX >> np.uint32(32 - BITS)
    return grams, starts, np.add.reduceat(letter.astype(np.int64), starts)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    log_probabilities: np.ndarray  # hashed n-gram x language

    def score(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The index of the likeliest language (-1: no letters) and its probability, per text."""
        best, sure = np.full(len(texts), -1), np.zeros(len(texts))
        for at, some in slices(texts) if self.languages else ():
            grams, starts, letters = _grams(some)
            total = sum(np.add.reduceat(self.log_probabilities[g], starts, axis=0, dtype=np.float64) for g in grams)
            total -= total.max(axis=1, keepdims=True)
            rows, known = np.arange(at, at + len(some)), letters > 0
            best[rows[known]] = total.argmax(axis=1)[known]
            sure[rows[known]] = (1 / np.exp(total).sum(axis=1))[known]
        return best, sure


def train(documents: DataFrame, text: str = "text", language: str = "lang") -> LanguageModel:
    """Fit the model on every row that has a text and a language; ``languages`` stay few, as their matrix is broadcast."""
    bound_batches(documents.sparkSession)
    known = documents.where(F.col(text).isNotNull() & F.col(language).isNotNull())
    languages = sorted(r[0] for r in known.select(language).distinct().collect())
    if not languages:
        return LanguageModel([], np.zeros((1 << BITS, 0), np.float32))
    index = {x: i for i, x in enumerate(languages)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), 1 << BITS), np.int64)
        for batch in batches:
            texts, codes = batch.column(0).to_pylist(), np.array([index[x] for x in batch.column(1).to_pylist()])
            for i in np.unique(codes):
                for _, some in slices([texts[k] for k in np.flatnonzero(codes == i)]):
                    counts[i] += np.bincount(_grams(some)[0].ravel(), minlength=1 << BITS)
        yield in_blocks(counts, len(languages) * _BLOCKS)

    parts = known.select(F.col(text), F.col(language)).mapInArrow(count, "block int, amounts binary")
    sums = sum_arrays(parts)
    counts = np.concatenate([sums[k] for k in sorted(sums)]).reshape(len(languages), -1)
    smooth = counts + 0.5
    return LanguageModel(languages, np.log(smooth / smooth.sum(axis=1, keepdims=True)).T.astype(np.float32))


def predict(model: LanguageModel, text: Column | str = "text") -> Column:
    """A struct (lang_pred, score) for a whole text: ``und`` and 0 for a text that is null or has no letter."""

    @F.arrow_udf("lang_pred string, score double")
    def score(texts: pa.Array) -> pa.Array:
        best, sure = model.score([t or "" for t in texts.to_pylist()])
        names = np.array([*model.languages, UNKNOWN], dtype=object)
        return pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(sure)], names=["lang_pred", "score"])

    return score(text)
