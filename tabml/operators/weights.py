"""Linear models over categories with very many values, kept as tables.

Each value has a row with its weight. Rows find the weights by joins with these tables, which are small beside
the rows, so neither plans nor tasks carry the values.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabml.operators.features import frequency_dictionary

UNSEEN = ("skip", "keep")


@dataclass
class LinearWeights:
    """Coefficients of the categories' values, column by column, then those of the numbers; and the constant."""
    coefficients: np.ndarray
    intercept: float


def save_places(cells: DataFrame, categories: list[str], rows: str, path: str) -> DataFrame:
    """Save each value's place in its column, the most frequent first: (column, value, place), read from ``path``.

    ``rows`` says how many rows each of `cells` stands for.
    """
    found = frequency_dictionary(cells, categories, rows).select("column", "value", F.col("index").cast("int").alias("place"))
    found.write.parquet(path)
    return cells.sparkSession.read.parquet(path)


def coefficient_counts(places: DataFrame, categories: list[str], unseen: str = "skip") -> dict[str, int]:
    """How many values of each column have a coefficient: all but the least frequent, or all if unseen values are kept."""
    counts = {r["column"]: r["count"] for r in places.groupBy("column").count().collect()}
    return {c: counts.get(c, 1) - (unseen == "skip") for c in categories}


def _found(df: DataFrame, values: DataFrame, column: str, take: str, name: str, unseen: str, otherwise: Column) -> DataFrame:
    if unseen not in UNSEEN:
        raise ValueError(f"unseen must be one of {UNSEEN}")
    own = values.filter((F.col("column") == column) & F.col("value").isNotNull()).select(F.col("value").alias("_value"), F.col(take).alias(name))
    joined = df.join(F.broadcast(own), F.col(column).cast("string") == F.col("_value"), "inner" if unseen == "skip" else "left")
    return joined.drop("_value").withColumn(name, F.coalesce(name, otherwise))


def with_places(df: DataFrame, places: DataFrame, sizes: dict[str, int], unseen: str = "skip") -> DataFrame:
    """`df` with ``<column>__idx``, the place of each category's value. Rows with unseen values go, or count as the place after the last."""
    for c, size in sizes.items():
        df = _found(df, places, c, "place", f"{c}__idx", unseen, F.lit(size))
    return df


def save_weights(places: DataFrame, sizes: dict[str, int], numbers: list[str], model: LinearWeights, path: str) -> str:
    """Save a model as one table (column, value, weight); the numbers and the constant, '', have no value."""
    spark, cut = places.sparkSession, np.cumsum([*sizes.values()])
    *of_values, of_numbers = np.split(np.asarray(model.coefficients, float), cut)
    each = pd.concat([pd.DataFrame({"column": c, "place": np.arange(len(w)), "weight": w}) for c, w in zip(sizes, of_values, strict=True)])
    weights = spark.createDataFrame([*zip(each["column"], each["place"].tolist(), each["weight"].tolist(), strict=True)], "column string, place int, weight double")
    whole = [(c, None, float(w)) for c, w in zip([*numbers, ""], [*of_numbers, model.intercept], strict=True)]
    known = places.join(F.broadcast(weights), ["column", "place"], "left").select("column", "value", F.coalesce("weight", F.lit(0.0)).alias("weight"))
    known.unionByName(spark.createDataFrame(whole, "column string, value string, weight double")).write.parquet(path)
    return path


def with_scores(df: DataFrame, path: str, categories: list[str], name: str, unseen: str = "skip") -> DataFrame:
    """`df` with the value of the linear model saved at ``path``. Rows with unseen values go, or get no weight for these."""
    weights = df.sparkSession.read.parquet(path)
    plain = {r["column"]: r["weight"] for r in weights.filter("value is null").collect()}
    score = F.lit(plain.pop(""))
    for c, w in plain.items():
        score = score + F.col(c) * F.lit(w)
    for c in categories:
        df = _found(df, weights, c, "weight", f"_{c}_weight", unseen, F.lit(0.0))
        score = score + F.col(f"_{c}_weight")
    return df.withColumn(name, score).drop(*(f"_{c}_weight" for c in categories))
