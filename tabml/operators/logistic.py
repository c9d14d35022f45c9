"""Logistic regression at many penalties at once, by Newton's method.

Every step takes one pass over the rows for all penalties together. The pass adds up the slopes and curvatures of
each combination of categories; from these sums the next coefficients follow without the rows. A few passes are
enough, however many penalties there are. Rows are packed into blocks of whole numbers, a few bytes to a row.
With many rows the first steps take only some of the blocks. The fit goes on from there until it has settled on all rows.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabml.operators.tuning import TuningResult, _pick_best
from tabml.operators.weights import LinearWeights

PASSES = 40
SWEEPS = 2000
SHIFTS = 80
#: Values with fewer rows start from 0: a step from a coefficient that few rows have pushed far out leads astray.
COMMON = 100
#: The most that a category's coefficient moves in one step. Up to here a Newton step on few rows can't raise their loss.
REACH = 1.5
#: With this many rows, a fit on one block in LOTS gives the start for the fit on all.
MANY = 1_000_000
LOTS = 16


def _packed(width: int):
    def run(batches):
        for lot, side, rows in ((i % LOTS, *part) for i, batch in enumerate(batches) for part in batch.groupby("held_back")):
            rows = rows.sort_values("key", kind="stable")
            keys, first = np.unique(rows["key"].to_numpy(), return_index=True)
            x = rows[[f"x{i}" for i in range(width)]].to_numpy().astype("<i4")
            yield pd.DataFrame({"held_back": [side], "lot": [lot], "keys": [keys.astype("<i8").tobytes()], "first": [first.astype("<i8").tobytes()],
                                "x": [x.tobytes()], "y": [rows["y"].to_numpy().astype("i1").tobytes()]})
    return run


def _blocks(df: DataFrame, held_back: Column, categories: dict[str, int], numbers: list[str], label: str) -> DataFrame:
    """Rows as blocks, each of one side of the split, those with the same categories side by side.

    ``categories`` are columns of indexes; those from the given size on have no coefficient.
    """
    key = reduce(lambda k, c: k * F.lit(categories[c] + 1) + F.least(F.col(c), F.lit(categories[c])).cast("long"), categories, F.lit(0).cast("long"))
    rows = df.select(key.alias("key"), *(F.col(c).cast("int").alias(f"x{i}") for i, c in enumerate(numbers)), F.col(label).cast("int").alias("y"), held_back.cast("int").alias("held_back"))
    # every task sends its sums to the driver on each pass, so there are few tasks
    few = rows.coalesce(4 * df.sparkSession.sparkContext.defaultParallelism)
    return few.mapInPandas(_packed(len(numbers)), "held_back int, lot int, keys binary, first binary, x binary, y binary")


def _places(keys: np.ndarray, sizes: list[int]) -> list[np.ndarray]:
    """The index in each category column that a combination's key stands for."""
    found = []
    for size in reversed(sizes):
        found.append(keys % (size + 1))
        keys = keys // (size + 1)
    return found[::-1]


def _scores(block, sizes: list[int], of_categories: list[np.ndarray], of_numbers: np.ndarray, constant: np.ndarray):
    """(keys, first row of each, numbers, labels, log odds of every row in every model)."""
    keys, first = np.frombuffer(block.keys, "<i8"), np.frombuffer(block.first, "<i8")
    y = np.frombuffer(block.y, "i1").astype(float)
    x = np.frombuffer(block.x, "<i4").reshape(len(y), -1).astype(float)
    shared = constant + sum(b[at] for b, at in zip(of_categories, _places(keys, sizes), strict=True))
    return keys, first, x, y, np.repeat(shared, np.diff(np.append(first, len(y))), axis=0) + x @ of_numbers


def _summed(sizes: list[int], model: tuple):
    """Per combination of categories, for each model: sums of the slope, of the curvature, and of the curvature times each number."""
    def run(batches):
        found, whole = {}, 0
        for batch in batches:
            for block in batch.itertuples():
                keys, first, x, y, odds = _scores(block, sizes, *model)
                chance = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
                slope, curve = chance - y[:, None], chance * (1 - chance)
                loss = -np.log(np.maximum(np.where(y[:, None] > 0, chance, 1 - chance), 1e-300)).sum(axis=0)
                squares = (x[:, :, None] * x[:, None, :]).reshape(len(x), -1)
                whole = whole + np.vstack([loss, x.T @ slope, squares.T @ curve])
                each = np.stack([np.add.reduceat(v, first, axis=0) for v in (slope, curve, *(curve * x[:, [k]] for k in range(x.shape[1])))], axis=1)
                for key, sums in zip(keys.tolist(), each, strict=True):
                    found[key] = found[key] + sums if key in found else sums
        if found:
            yield pd.DataFrame({"keys": [np.array([*found], "<i8").tobytes()], "sums": [np.stack([*found.values()]).tobytes()], "whole": [whole.tobytes()]})
    return run


def _totals(blocks: DataFrame, sizes: list[int], model: tuple) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(keys, sums of each key, sums of all rows); a row for each task reaches the driver."""
    width, models = model[1].shape
    parts = blocks.mapInPandas(_summed(sizes, model), "keys binary, sums binary, whole binary").collect()
    if not parts:
        raise ValueError("no rows to fit on")
    keys, at = np.unique(np.concatenate([np.frombuffer(p["keys"], "<i8") for p in parts]), return_inverse=True)
    sums = np.zeros((len(keys), 2 + width, models))
    np.add.at(sums, at, np.concatenate([np.frombuffer(p["sums"]).reshape(-1, 2 + width, models) for p in parts]))
    return keys, sums, sum(np.frombuffer(p["whole"]).reshape(-1, models) for p in parts)


def _shrunk(value: np.ndarray, by: np.ndarray) -> np.ndarray:
    return np.sign(value) * np.maximum(np.abs(value) - by, 0)


def _set_together(old, pull, curves, below, steep):
    """(shift of the constant, new coefficients) that are best for one column of categories, all else being equal.

    Nearly every row has one of the column's coefficients, so setting these and the constant in turn would take very long.
    """
    curves = np.maximum(curves, 1e-300)
    free = curves * old - pull
    parts = np.where(below > 0, 1 / np.where(below > 0, below, 1), 0)
    low, high, whole = (free / curves).min(axis=0), (free / curves).max(axis=0), curves.sum(axis=0)
    shift = np.clip(0, low, high)
    for turn in range(SHIFTS):
        new = _shrunk(free - curves * shift, steep) * parts
        slope = (curves * (shift + new) - free).sum(axis=0)  # never falls as the constant grows
        if (np.abs(slope) <= 1e-11 * whole).all():
            break
        low, high = np.where(slope < 0, shift, low), np.where(slope > 0, shift, high)
        bend = (curves * (1 - np.where(new != 0, curves * parts, 0))).sum(axis=0)
        ahead = shift - slope / np.maximum(bend, 1e-300)
        middle = (low + high) / 2
        shift = np.where(slope == 0, shift, middle if turn % 2 else np.where((ahead > low) & (ahead < high), ahead, middle))
    return shift, _shrunk(free - curves * shift, steep) * parts


def _step(places, sums, slopes, squares, model, flat, steep, scales, sweeps=SWEEPS):
    """Coefficients that minimize the penalized second-order form of the loss around ``model``, a column at a time.

    Categories of one column never meet in a row, so all of them are set together.
    """
    of_categories, of_numbers, constant = [b.copy() for b in model[0]], model[1].copy(), model[2].copy()
    rest, curve, cross = sums[:, 0].copy(), sums[:, 1], sums[:, 2:]
    slopes, width = slopes.copy(), len(of_numbers)
    orders = [np.argsort(at, kind="stable") for at in places]
    firsts = [np.unique(at[order], return_index=True) for at, order in zip(places, orders, strict=True)]
    curves = [np.add.reduceat(curve[order], first, axis=0) for order, (_, first) in zip(orders, firsts, strict=True)]
    whole, whole_cross = np.maximum(curve.sum(axis=0), 1e-300), cross.sum(axis=0)
    enough = None
    for _ in range(sweeps):
        moved = 0.0
        for c, (at, order, (used, first)) in enumerate(zip(places, orders, firsts, strict=True)):
            old, scale = of_categories[c][used], scales[c][used][:, None]
            pull = np.add.reduceat(rest[order], first, axis=0)
            shift, new = _set_together(old, pull, curves[c], np.where(scale > 0, curves[c] + flat * scale ** 2, 0), steep * scale)
            of_categories[c][used] = new
            constant += shift
            change = np.zeros_like(of_categories[c])
            change[used] = new - old + shift
            change = change[at]
            rest += curve * change
            slopes += np.einsum("ckm,cm->km", cross, change)
            moved = max(moved, np.abs((new - old) * scale).max())
        for k in range(width):
            scale = scales[-1][k]
            below = squares[k, k] + flat * scale ** 2
            new = _shrunk(squares[k, k] * of_numbers[k] - slopes[k], steep * scale) / np.where(below > 0, below, 1) if scale > 0 else 0 * constant
            change = new - of_numbers[k]
            of_numbers[k] = new
            rest += cross[:, k] * change
            slopes += squares[k] * change
            moved = max(moved, np.abs(change * scale).max())
        change = -rest.sum(axis=0) / whole
        constant += change
        rest += curve * change
        slopes += whole_cross * change
        moved = max(moved, np.abs(change).max())
        enough = enough or max(moved * 1e-3, 1e-7)  # the next pass corrects what a large step leaves over
        if moved < enough:
            break
    return of_categories, of_numbers, constant


def _spreads(blocks: DataFrame, sizes: list[int], width: int) -> tuple[float, list[np.ndarray]]:
    """(number of rows, standard deviations of each category's values and, last, of the numbers)."""
    none = [np.zeros((size + 1, 1)) for size in sizes], np.zeros((width, 1)), np.zeros(1)
    keys, sums, whole = _totals(blocks, sizes, none)  # without coefficients every row's curvature is a quarter
    counts, rows, squares = sums[:, 1, 0] * 4, sums[:, 1, 0].sum() * 4, whole[width + 1:].reshape(width, width, -1)
    means, free = sums[:, 2:, 0].sum(axis=0) * 4 / rows, max(rows - 1, 1)
    shares = [np.bincount(at, counts, size + 1) / rows for at, size in zip(_places(keys, sizes), sizes, strict=True)]
    scales = [np.sqrt(np.append(s[:-1] * (1 - s[:-1]), 0) * rows / free) for s in shares]  # what lies beyond the size has no coefficient
    return rows, [*scales, np.sqrt(np.maximum(np.diagonal(squares[:, :, 0]) * 4 - rows * means ** 2, 0) / free)]


def _each(change, *models: tuple) -> tuple:
    """The model whose arrays come from ``change`` of the other models' arrays."""
    return [change(*a) for a in zip(*(m[0] for m in models), strict=True)], change(*(m[1] for m in models)), change(*(m[2] for m in models))


def _fit(blocks: DataFrame, sizes: list[int], points: list[tuple[float, float]], spreads: tuple, start: tuple | None = None) -> tuple:
    """(coefficients of the categories, of the numbers, constants), a column for each penalty and L1 share of ``points``.

    ``spreads`` are those of the blocks. The optimum doesn't depend on the model to ``start`` from, only the number of passes does.
    """
    reg, share = np.array(points).T
    rows, scales = spreads
    width = len(scales[-1])
    model = start or ([np.zeros((size + 1, len(points))) for size in sizes], np.zeros((width, len(points))), np.zeros(len(points)))
    found, before, last, left = _each(np.copy, model), model, np.full(len(points), np.inf), np.arange(len(points))
    for _ in range(PASSES):
        keys, sums, whole = _totals(blocks, sizes, model)
        places, slopes, squares = _places(keys, sizes), whole[1:width + 1], whole[width + 1:].reshape(width, width, -1)
        sized = [b * s[:, None] for b, s in zip([*model[0], model[1]], scales, strict=True)]
        loss = whole[0] / rows + sum(reg[left] * (share[left] * np.abs(b).sum(axis=0) + (1 - share[left]) / 2 * (b ** 2).sum(axis=0)) for b in sized)
        for whole_array, part in zip([*found[0], *found[1:]], [*model[0], *model[1:]], strict=True):
            whole_array[..., left] = part
        more = ~(np.abs(loss - last) <= 1e-9 * np.maximum(loss, 1e-3))
        if not more.any():
            break
        left, worse = left[more], (loss > last)[more]  # fits that have settled take no part in later passes
        model, before, last, loss = _each(lambda a: a[..., more], model), _each(lambda a: a[..., more], before), last[more], loss[more]
        new = _step(places, sums[..., more], slopes[:, more], squares[..., more], model, reg[left] * (1 - share[left]) * rows, reg[left] * share[left] * rows, scales)
        new = [np.clip(a, b - REACH, b + REACH) for a, b in zip(new[0], model[0], strict=True)], *new[1:]
        halved = _each(lambda a, b: (a + b) / 2, model, before)  # a step too far is halved
        before, last = _each(lambda a, b: np.where(worse, a, b), before, model), np.where(worse, last, loss)
        model = _each(lambda a, b: np.where(worse, a, b), halved, new)
    return found


def _start(model: tuple, spreads: tuple) -> tuple:
    """A start for a fit on more rows from a model fitted on rows with these ``spreads``."""
    rows, scales = spreads
    return [np.where(rows * scale[:, None] ** 2 < COMMON, 0, b) for b, scale in zip(model[0], scales[:-1], strict=True)], *model[1:]


def _begun(blocks: DataFrame, sizes: list[int], width: int, points: list[tuple[float, float]]) -> tuple:
    """A start for the fit on `blocks` from a fit on some of them."""
    some = blocks.filter("lot = 0")
    spreads = _spreads(some, sizes, width)
    return _start(_fit(some, sizes, points, spreads), spreads)


def _right(sizes: list[int], model: tuple):
    def run(batches):
        right, rows = 0, 0
        for batch in batches:
            for block in batch.itertuples():
                *_, y, odds = _scores(block, sizes, *model)
                right, rows = right + ((odds > 0) == (y[:, None] > 0)).sum(axis=0), rows + len(y)
        if rows:
            yield pd.DataFrame({"right": [right.tolist()], "rows": [rows]})
    return run


def tune_logistic(df: DataFrame, held_back: Column, categories: dict[str, int], numbers: list[str],
                  grid: list[tuple[float, float]], label: str = "label") -> TuningResult:
    """``tune`` with ``logistic_estimator`` and accuracy, all (penalty, L1 share) of ``grid`` at once.

    ``categories`` are columns of indexes from 0, with the number of them that have a coefficient of their own;
    ``numbers`` are columns of whole numbers. The model takes vectors of both, in this order.
    """
    sizes = [*categories.values()]
    blocks = _blocks(df, held_back, categories, numbers, label).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        inner = blocks.filter("held_back = 0")
        spreads = _spreads(inner, sizes, len(numbers))
        fitted = _fit(inner, sizes, grid, spreads, _begun(inner, sizes, len(numbers), grid) if spreads[0] >= MANY else None)
        parts = blocks.filter("held_back = 1").mapInPandas(_right(sizes, fitted), "right array<long>, rows long").collect()
        rows = sum(p["rows"] for p in parts)
        metrics = [sum(p["right"][i] for p in parts) / rows if rows else float("nan") for i in range(len(grid))]
        at = _pick_best(metrics)
        won = [b[:, [at]] for b in fitted[0]], fitted[1][:, [at]], fitted[2][[at]]
        of_categories, of_numbers, constant = _fit(blocks, sizes, [grid[at]], _spreads(blocks, sizes, len(numbers)), _start(won, spreads))
        weights = np.concatenate([*(b[:size, 0] for b, size in zip(of_categories, sizes, strict=True)), of_numbers[:, 0]])
        return TuningResult(LinearWeights(weights, float(constant[0])), grid[at], list(grid), metrics)
    finally:
        blocks.unpersist()
