"""Choosing a model's columns step by step, from one pass over the rows.

All least-squares fits on any of the columns follow from the sums of their pairwise products. Each
task adds these up for its rows, Spark adds up the tasks, and the steps are then taken on a matrix whose
size depends on the columns and the distinct categories alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabml.operators.features import frequency_dictionary


def product_sums(df: DataFrame, numbers: list[str], categories: list[str]) -> tuple[int, dict[str, list[int]], np.ndarray]:
    """(rows, places of each column, centred sums of products); a category has a place for each value but its rarest.

    Numbers are brought to mean 0 and deviation 1 first. NULLs are not allowed.
    """
    wide = [F.col(c).cast("double") for c in numbers]
    stats = df.agg(F.count(F.lit(1)).alias("n"), F.array(*map(F.avg, wide)).alias("means"), F.array(*map(F.stddev_pop, wide)).alias("spreads")).first()
    values: dict[str, list[str]] = {c: [] for c in categories}
    if categories:
        for r in frequency_dictionary(df, categories).orderBy("column", "index").collect():
            values[r["column"]].append(r["value"])
    places, width = {c: [i] for i, c in enumerate(numbers)}, len(numbers)
    for c in categories:
        kept = max(len(values[c]) - 1, 0)
        places[c] = list(range(width, width + kept))
        width += kept
    if not stats["n"]:
        return 0, places, np.zeros((width, width))
    means = np.array(stats["means"])
    spreads = np.array([s or 1.0 for s in stats["spreads"]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((width + 1, width + 1))
        for batch in batches:
            x = np.zeros((len(batch), width + 1))
            x[:, -1] = 1
            for i, c in enumerate(numbers):
                x[:, i] = (batch[c].to_numpy(zero_copy_only=False) - means[i]) / spreads[i]
            for c in categories:
                at = {value: i for value, i in zip(values[c], places[c])}
                own = np.array([at.get(v, -1) for v in batch[c].to_pylist()])
                rows = np.flatnonzero(own >= 0)
                x[rows, own[rows]] = 1
            sums += x.T @ x
        yield pa.RecordBatch.from_pydict({"place": np.arange(sums.size), "total": sums.ravel()})

    cells = df.select(*(F.col(c).cast("double").alias(c) for c in numbers), *(F.col(c).cast("string").alias(c) for c in categories))
    sums = np.zeros((width + 1) ** 2)
    for r in cells.mapInArrow(run, "place long, total double").groupBy("place").agg(F.sum("total")).collect():
        sums[r[0]] = r[1]
    sums = sums.reshape(width + 1, width + 1)
    return stats["n"], places, sums[:-1, :-1] - np.outer(sums[:-1, -1], sums[-1, :-1]) / stats["n"]


def select_columns(rows: int, places: dict[str, list[int]], sums: np.ndarray, target: str, least_gain: float = 0.001) -> list[tuple[str, float]]:
    """(column, adjusted R2 once it is added) for each step, until no column adds ``least_gain``."""
    goal, chosen, steps, reached = places[target][0], [], [], 0.0

    def adjusted(columns: list[str]) -> float:
        at = [i for c in columns for i in places[c]]
        free = rows - len(at) - 1
        if free <= 0 or sums[goal, goal] <= 0:
            return -np.inf
        fitted = np.linalg.pinv(sums[np.ix_(at, at)], rcond=1e-10, hermitian=True) @ sums[at, goal]
        return float(1 - (1 - sums[at, goal] @ fitted / sums[goal, goal]) * (rows - 1) / free)

    while open_ := [c for c in places if c != target and c not in chosen]:
        scores = [adjusted([*chosen, c]) for c in open_]
        first = next(i for i, score in enumerate(scores) if score >= max(scores) - 1e-9)
        if not scores[first] - reached >= least_gain:
            break
        reached = scores[first]
        chosen.append(open_[first])
        steps.append((open_[first], reached))
    return steps
