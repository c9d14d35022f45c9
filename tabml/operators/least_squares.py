"""Penalized least squares at many penalties at once, on categories with very many values.

A fit sees its rows only through the count, sums and products of each combination of categories. One pass adds these
up. All fits and their errors follow from them, without a matrix as wide as there are category values.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabml.operators.logistic import _step
from tabml.operators.tuning import TuningResult, _pick_best
from tabml.operators.weights import LinearWeights

ROUNDS = 300
SWEEPS = 4


def summed_rows(df: DataFrame, groups: list[str], numbers: list[str]) -> DataFrame:
    """(groups, rows, sums, products): the count of each group, the sums of its numbers and of their products in pairs."""
    x = [F.col(c).cast("double") for c in numbers]
    sums = [F.sum(v).alias(f"_s{i}") for i, v in enumerate(x)]
    pairs = [F.sum(x[i] * x[j]).alias(f"_p{i}_{j}") for i in range(len(x)) for j in range(i, len(x))]
    products = F.array(*(F.col(f"_p{min(i, j)}_{max(i, j)}") for i in range(len(x)) for j in range(len(x))))
    return df.groupBy(*groups).agg(F.count(F.lit(1)).alias("rows"), *sums, *pairs).select(
        *groups, "rows", F.array(*(f"_s{i}" for i in range(len(x)))).alias("sums"), products.alias("products"))


def _errors(places: list[np.ndarray], rows: np.ndarray, sums: np.ndarray, squares: np.ndarray, model: tuple) -> np.ndarray:
    """Sum of each model's squared errors on rows of which these are the sums; the last of the numbers is the label."""
    guess = model[2] + sum(b[at] for b, at in zip(model[0], places, strict=True))
    weights = np.vstack([model[1], -np.ones(len(model[2]))])
    return (rows[:, None] * guess ** 2 + 2 * guess * (sums @ weights)).sum(axis=0) + np.einsum("km,kl,lm->m", weights, squares, weights)


def _mixed(tried: list[np.ndarray], reached: list[np.ndarray]) -> np.ndarray:
    """Where rounds that went from ``tried`` to ``reached`` lead in the end, if they go on as they do (Anderson's method).

    A rare value that mostly meets one other rare value would need thousands of rounds otherwise.
    """
    left = np.stack(reached) - np.stack(tried)
    products = np.einsum("kdm,ldm->mkl", left, left)
    products += np.eye(len(tried)) * (1e-12 * np.trace(products, axis1=1, axis2=2) + 1e-300)[:, None, None]
    shares = np.linalg.solve(products, np.ones((len(products), len(tried), 1)))[..., 0]
    return np.einsum("mk,kdm->dm", shares / shares.sum(axis=1, keepdims=True), np.stack(reached))


def _fit(places: list[np.ndarray], sizes: list[int], rows: np.ndarray, sums: np.ndarray, products: np.ndarray, points: list[tuple[float, float]]) -> tuple:
    """(coefficients of the categories, of the numbers, constants), a column for each point.

    The last of the numbers is the label. Penalties weigh coefficients as if all inputs and the label had a spread of 1.
    """
    reg, share = np.array(points, float).T
    count, width, models = rows.sum(), sums.shape[1] - 1, len(points)
    means = sums.sum(axis=0) / count
    centred, squares = sums - rows[:, None] * means, products.sum(axis=0) - count * np.outer(means, means)
    shares = [np.bincount(at, rows, size + 1) / count for at, size in zip(places, sizes, strict=True)]
    scales = [np.sqrt(np.append(s[:-1] * (1 - s[:-1]), 0)) for s in shares]
    scales.append(np.sqrt(np.maximum(np.diagonal(squares)[:width], 0) / count))
    spread = np.sqrt(max(squares[width, width], 0) / count)
    cut, scale = np.cumsum([*(size + 1 for size in sizes), width]), np.concatenate([*scales, [0]])[:, None]

    def model(flat: np.ndarray) -> tuple:
        *of_categories, of_numbers, constant = np.split(flat, cut)
        return of_categories, of_numbers, constant[0]

    def cost(flat: np.ndarray) -> np.ndarray:
        sized = flat * scale
        return _errors(places, rows, centred, squares, model(flat)) / 2 + count * reg * (
            share * np.abs(sized).sum(axis=0) + (1 - share) / 2 / spread * (sized ** 2).sum(axis=0))

    now, tried, reached = np.zeros((cut[-1] + 1, models)), [], []
    if spread > 0:
        repeated = lambda a: np.repeat(a[..., None], models, axis=-1)
        curve, cross, own = repeated(rows.astype(float)), repeated(centred[:, :width]), repeated(squares[:width, :width])
        for _ in range(ROUNDS):
            of_categories, of_numbers, constant = model(now)
            guess = constant + sum(b[at] for b, at in zip(of_categories, places, strict=True))
            slope = curve * guess + np.einsum("ckm,km->cm", cross, of_numbers) - centred[:, [width]]
            slopes = np.einsum("ckm,cm->km", cross, guess) + squares[:width, :width] @ of_numbers - squares[:width, [width]]
            new = _step(places, np.concatenate([slope[:, None], curve[:, None], cross], axis=1), slopes, own, model(now),
                        reg * (1 - share) / spread * count, reg * share * count, scales, SWEEPS)
            tried, reached = [*tried[-5:], now], [*reached[-5:], np.concatenate([*new[0], new[1], new[2][None]])]
            ahead = _mixed(tried, reached)
            now = np.where(cost(ahead) < cost(reached[-1]), ahead, reached[-1])
            if (np.abs(reached[-1] - tried[-1]) * np.where(np.arange(len(scale)) < cut[-2], 1, np.maximum(scale[:, 0], 1e-3))[:, None]).max() <= 1e-8 * spread:
                break
    of_categories, of_numbers, constant = model(now)
    return of_categories, of_numbers, constant + means[width] - means[:width] @ of_numbers


def _fits(places: list[np.ndarray], rows: np.ndarray, sums: np.ndarray, products: np.ndarray, model: tuple) -> list[float]:
    """Share of the label's variance that each model explains."""
    count = rows.sum()
    if not count:
        return [float("nan")] * len(model[2])
    means = sums.sum(axis=0) / count
    centred, squares = sums - rows[:, None] * means, products.sum(axis=0) - count * np.outer(means, means)
    around = model[0], model[1], model[2] + means[:-1] @ model[1] - means[-1]
    whole = squares[-1, -1]
    return [float(1 - e / whole) if whole > 0 else float("nan") for e in _errors(places, rows, centred, squares, around)]


def tune_least_squares(cells: DataFrame, held_back: str, categories: dict[str, int], grid: list[tuple[float, float]]) -> TuningResult:
    """``tune`` with ``linear_estimator`` and r2, all (penalty, L1 share) of ``grid`` at once.

    `cells` are ``summed_rows`` of the numbers and, last, the label, with columns of indexes from 0 for the categories
    and 1 in ``held_back`` for validation. ``categories`` says how many indexes of each have a coefficient of their own.
    """
    sizes = [*categories.values()]
    places = [F.least(F.col(c), F.lit(size)).cast("int").alias(c) for c, size in categories.items()]
    found = cells.select(held_back, *places, "rows", "sums", "products").toPandas()
    if found.empty:
        raise ValueError("no rows to fit on")
    at, rows = [found[c].to_numpy() for c in categories], found["rows"].to_numpy()
    sums, aside = np.stack(found["sums"].to_numpy()), found[held_back].to_numpy() == 1
    products = np.stack(found["products"].to_numpy()).reshape(len(rows), sums.shape[1], -1)

    def side(mask: np.ndarray) -> tuple:
        return [a[mask] for a in at], rows[mask], sums[mask], products[mask]

    inner, *of_inner = side(~aside)
    metrics = _fits(*side(aside), _fit(inner, sizes, *of_inner, grid))
    best = grid[_pick_best(metrics)]
    of_categories, of_numbers, constant = _fit(at, sizes, rows, sums, products, [best])
    weights = np.concatenate([*(b[:size, 0] for b, size in zip(of_categories, sizes, strict=True)), of_numbers[:, 0]])
    return TuningResult(LinearWeights(weights, float(constant[0])), best, list(grid), metrics)
