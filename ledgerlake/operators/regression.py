"""Linear least squares from one distributed aggregation."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

# Directions of the standardised features with less than this share of the largest variance count as constant.
SINGULAR = 1e-11


def _moments(groups: Sequence[Row], n_numbers: int, n_categories: int) -> tuple[np.ndarray, list[list[int]]]:
    """The mean products of all model columns (constant, numbers, one per category value, target), and each feature's columns."""
    values = [sorted({g[f"c{i}"] for g in groups}, key=str) for i in range(n_categories)]
    starts = np.cumsum([1 + n_numbers, *map(len, values)])
    width = int(starts[-1]) + 1
    products = np.zeros((width, width))
    numbers = [0, *range(1, n_numbers + 1), width - 1]
    for g in groups:
        block = np.zeros((n_numbers + 2, n_numbers + 2))
        block[np.triu_indices(n_numbers + 2)] = g["products"]
        block = np.triu(block) + np.triu(block, 1).T
        dummies = [int(starts[i]) + values[i].index(g[f"c{i}"]) for i in range(n_categories)]
        products[np.ix_(numbers, numbers)] += block
        for d in dummies:
            products[d, numbers] += block[0]
            products[numbers, d] += block[0]
            products[d, dummies] += block[0, 0]
    features = [[i + 1] for i in range(n_numbers)] + [list(range(int(starts[i]), int(starts[i + 1]))) for i in range(n_categories)]
    return products / products[0, 0], features


def _least_error(means: np.ndarray, columns: list[int]) -> float:
    """The least mean squared error of the last column as a linear function of ``columns`` and a constant."""
    target = means.shape[0] - 1
    used = [*columns, target]
    covariance = means[np.ix_(used, used)] - np.outer(means[0, used], means[0, used])
    spread = np.sqrt(np.clip(np.diag(covariance), 0, None))
    moving = [i for i in range(len(columns)) if spread[i] > 1e-9 * np.sqrt(means[used[i], used[i]])]
    if not moving or not spread[-1]:
        return float(spread[-1] ** 2)
    scaled = covariance[np.ix_(moving, moving)] / np.outer(spread[moving], spread[moving])
    towards = covariance[moving, -1] / spread[moving]
    return float(max(covariance[-1, -1] - towards @ np.linalg.pinv(scaled, rcond=SINGULAR, hermitian=True) @ towards, 0.0))


def feature_contributions(df: DataFrame, target: Column, numbers: Sequence[str], categories: Sequence[str]) -> DataFrame:
    """How much worse the best linear model of ``target`` gets without each feature.

    ``numbers`` enter the model as they are, each value of ``categories`` with an effect of its own. Rows
    with a NULL or a non-finite value in any of them are left out. One row per feature: ``feature``,
    ``error_all`` (least mean squared error with all features) and ``error_without``; NULL errors if no row is left.

    One pass sums the products of all numbers per combination of category values. Only these sums reach
    Spark's driver, so categories must have few values (codes, hours); the number of rows doesn't matter.
    """
    model = [F.lit(1.0), *[F.col(c).cast("double") for c in numbers], target.cast("double")]
    named = df.select(*[m.alias(f"x{i}") for i, m in enumerate(model)], *[F.col(c).alias(f"c{i}") for i, c in enumerate(categories)])
    finite = [F.abs(F.col(f"x{i}")) < float("inf") for i in range(1, len(model))] + [F.col(f"c{i}").isNotNull() for i in range(len(categories))]
    pairs = zip(*np.triu_indices(len(model)), strict=True)
    sums = F.array(*[F.sum(F.col(f"x{i}") * F.col(f"x{j}")) for i, j in pairs])
    groups = named.where(reduce(lambda a, b: a & b, finite)).groupBy(*[f"c{i}" for i in range(len(categories))]).agg(sums.alias("products")).collect()
    names = [*numbers, *categories]
    rows: list[tuple] = [(name, None, None) for name in names]
    if groups:
        means, features = _moments(groups, len(numbers), len(categories))
        every = _least_error(means, sum(features, []))
        without = [_least_error(means, sum((f for k, f in enumerate(features) if k != left), [])) for left in range(len(names))]
        rows = [(name, every, max(every, error)) for name, error in zip(names, without, strict=True)]
    return df.sparkSession.createDataFrame(rows, "feature string, error_all double, error_without double")
