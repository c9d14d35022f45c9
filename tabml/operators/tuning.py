"""Grid search on one validation split.

The inner split is a hash of each row's values rather than ``rand()``: a lost
and recomputed partition reproduces the same split, and so does a rerun. The
training rows are persisted once, for the grid and the refit, and released after.
Grid points are fitted concurrently from a thread pool; each fit is an
ordinary distributed Spark job.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabml.functions.columns import row_unit


def param_grid(regs, l1_ratios):
    """Cartesian product of penalties and L1 shares, in that nesting order."""
    return [(float(r), float(a)) for r in regs for a in l1_ratios]


def weighted_r2_score(scored: DataFrame, label: str = "label", prediction: str = "prediction", weight: str = "weight"):
    w, y = F.col(weight), F.col(label).cast("double")
    mean = scored.agg(F.sum(w * y) / F.sum(w)).first()[0]
    if mean is None:
        return float("nan")
    row = scored.agg(F.sum(w * (y - F.col(prediction)) ** 2).alias("sse"), F.sum(w * (y - mean) ** 2).alias("all")).first()
    return 1.0 - row["sse"] / row["all"] if row["all"] else float("nan")


def r2_score(scored: DataFrame, label: str = "label", prediction: str = "prediction"):
    y = F.col(label).cast("double")
    err = y - F.col(prediction).cast("double")
    row = scored.agg(F.sum(err * err).alias("sse"), F.var_pop(y).alias("v"),
                     F.count(F.lit(1)).alias("n")).first()
    if row is None or not row["n"] or row["v"] is None or row["v"] == 0:
        return float("nan")
    return 1.0 - row["sse"] / (row["v"] * row["n"])


def accuracy_score(scored: DataFrame, label: str = "label", prediction: str = "prediction"):
    row = scored.agg(F.avg((F.col(label).cast("double") ==
                            F.col(prediction).cast("double")).cast("double")).alias("a")).first()
    return float("nan") if row is None or row["a"] is None else float(row["a"])


@dataclass
class TuningResult:
    best_model: object
    best_params: tuple
    grid: list
    metrics: list
    extras: dict = field(default_factory=dict)

    def best_index(self):
        return self.grid.index(self.best_params)


def _pick_best(metrics):
    best, best_i = None, None
    for i, m in enumerate(metrics):
        if m is None or (isinstance(m, float) and math.isnan(m)):
            continue
        if best is None or m > best:
            best, best_i = m, i
    if best_i is None:
        raise ValueError("no grid point produced a usable validation score")
    return best_i


def held_back_rows(cols, seed: int = 7, train_share: float = 0.9):
    """1 for rows of the inner validation split, by a hash of ``cols``, else 0."""
    return (row_unit(cols, seed) >= train_share).cast("int")


def tune(make_estimator, grid, train: DataFrame, score=r2_score, seed: int = 7,
         train_share: float = 0.9, split_cols=None, parallelism: int = 4, held_back: str | None = None) -> TuningResult:
    """Fit ``make_estimator(*point)`` for every grid point on an inner training
    split, score each on the inner validation rows, refit the best on ``train``.

    Scores that are NaN or missing never win. Rows that are split already say so in ``held_back``, 1 for validation.
    """
    # sorted by side, so that reading one side skips the stored batches of the other
    side = F.col(held_back) if held_back else held_back_rows(split_cols or train.columns, seed, train_share)
    train = train.withColumn("_held_back", side).sortWithinPartitions("_held_back").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        inner_train, inner_valid = train.filter("_held_back = 0"), train.filter("_held_back = 1")

        def run(point):
            model = make_estimator(*point).fit(inner_train)
            return score(model.transform(inner_valid))

        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            metrics = list(pool.map(run, grid))
        best_i = _pick_best(metrics)
        best_model = make_estimator(*grid[best_i]).fit(train)
    finally:
        train.unpersist()
    return TuningResult(best_model, grid[best_i], list(grid), metrics)


def grid_table(spark: SparkSession, result: TuningResult) -> DataFrame:
    """(reg, l1_ratio, metric, is_best): every grid point, the winner flagged."""
    best_i = result.best_index()
    rows = [(float(r), float(a), None if m is None or math.isnan(m) else float(m), i == best_i)
            for i, ((r, a), m) in enumerate(zip(result.grid, result.metrics))]
    schema = T.StructType([T.StructField("reg", T.DoubleType()),
                           T.StructField("l1_ratio", T.DoubleType()),
                           T.StructField("metric", T.DoubleType()),
                           T.StructField("is_best", T.BooleanType())])
    return spark.createDataFrame(rows, schema)
