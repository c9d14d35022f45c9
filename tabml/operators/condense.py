"""Few weighted rows that stand for many in least squares.

A least-squares fit sees its rows only through their number, sums and products. Rows that are alike in their
categories can therefore be replaced by a few with the same ones: the fit, its penalties and its error stay the same.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _points(width: int):
    """From the means and covariances of a group's ``width`` numbers: rows, of equal weight, that have the same ones.

    They lie in pairs around the mean, along the axes in which the group's rows vary.
    """
    def run(means: pd.Series, products: pd.Series) -> pd.Series:
        centre = np.stack(means.to_numpy())[:, None, :]
        sizes, axes = np.linalg.eigh(np.stack(products.to_numpy()).reshape(-1, width, width))
        steps = (axes * np.sqrt(np.clip(sizes, 0, None) * width)[:, None, :]).transpose(0, 2, 1)
        whole = np.concatenate([centre + steps, centre - steps], axis=1)
        return pd.Series([rows.ravel() if step.any() else rows[0] for rows, step in zip(whole, steps, strict=True)])
    return run


def condensed_rows(df: DataFrame, groups: list[str], numbers: list[str], weight: str = "weight") -> DataFrame:
    """(groups, numbers, weight): at most two rows for each number and group, with the group's count, means and covariances.

    ``numbers`` hold no NULL. One pass over `df` adds up the groups before anything is shuffled.
    """
    width = len(numbers)
    x = [F.col(c).cast("double") for c in numbers]
    pairs = {(i, j): F.covar_pop(x[i], x[j]).alias(f"_p{i}_{j}") for i in range(width) for j in range(i, width)}
    cells = df.groupBy(*groups).agg(F.count(F.lit(1)).alias("_n"), F.array(*map(F.avg, x)).alias("_means"), *pairs.values()).filter("_n > 0")
    products = F.array(*(F.col(f"_p{min(i, j)}_{max(i, j)}") for i in range(width) for j in range(width)))
    points = F.pandas_udf(_points(width), "array<double>")("_means", products)
    # dealt out anew, since the rows are few but a fit on many categories works long on each
    cells = cells.select(*groups, "_n", points.alias("_points")).repartition(df.sparkSession.sparkContext.defaultParallelism)
    count = (F.size("_points") / width).cast("int")
    each = cells.select(*groups, "_points", (F.col("_n") / count).alias(weight), F.explode(F.sequence(F.lit(0), count - 1)).alias("_i"))
    return each.select(*groups, *(F.col("_points")[F.col("_i") * width + k].alias(c) for k, c in enumerate(numbers)), weight)
