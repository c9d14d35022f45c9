"""Evaluation of scored tables, each a single aggregate over the scored rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def regression_metrics(scored: DataFrame, label: str = "label",
                       prediction: str = "prediction", with_mae: bool = False) -> DataFrame:
    """One row: rows, mse, rmse, r2[, mae].

    r2 = 1 - SSE / SST with SST from the population variance of the label, so
    the aggregate is numerically stable; NULL when every label is equal.
    """
    y = F.col(label).cast("double")
    err = y - F.col(prediction).cast("double")
    aggs = [F.count(F.lit(1)).cast("bigint").alias("rows"),
            F.avg(err * err).alias("mse"),
            F.sum(err * err).alias("_sse"),
            F.var_pop(y).alias("_var")]
    if with_mae:
        aggs.append(F.avg(F.abs(err)).alias("mae"))
    out = scored.agg(*aggs)
    sst = F.col("_var") * F.col("rows")
    out = out.withColumns({
        "rmse": F.sqrt(F.col("mse")),
        "r2": F.when(sst > 0, F.lit(1.0) - F.try_divide(F.col("_sse"), sst)),
    })
    cols = ["rows", "mse", "rmse"] + (["mae"] if with_mae else []) + ["r2"]
    return out.select(*cols)


def classification_accuracy(scored: DataFrame, label: str = "label",
                            prediction: str = "prediction") -> DataFrame:
    """One row: rows, accuracy, positive_share (label 1), majority_share."""
    y = F.col(label).cast("double")
    p = F.col(prediction).cast("double")
    out = scored.agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                     F.avg((y == p).cast("double")).alias("accuracy"),
                     F.avg((y == 1.0).cast("double")).alias("positive_share"))
    return out.withColumn("majority_share",
                          F.greatest(F.col("positive_share"), 1 - F.col("positive_share")))


def confusion_counts(scored: DataFrame, label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """(label, prediction, count) for the pairs that occur; absent pairs are absent."""
    return (scored.groupBy(F.col(label).cast("int").alias("label"),
                           F.col(prediction).cast("int").alias("prediction"))
                  .agg(F.count(F.lit(1)).cast("bigint").alias("count")))


def _binary_cells(scored: DataFrame, label: str, prediction: str) -> DataFrame:
    y = F.col(label).cast("int")
    p = F.col(prediction).cast("int")
    return scored.agg(
        F.sum(((y == 1) & (p == 1)).cast("bigint")).alias("tp"),
        F.sum(((y == 0) & (p == 1)).cast("bigint")).alias("fp"),
        F.sum(((y == 0) & (p == 0)).cast("bigint")).alias("tn"),
        F.sum(((y == 1) & (p == 0)).cast("bigint")).alias("fn"),
    ).na.fill(0)


def class_rates(scored: DataFrame, label: str = "label",
                prediction: str = "prediction") -> DataFrame:
    """(label, tpr, fpr) per class present among the rows, for two classes 0/1.

    tpr = share of the class predicted as itself; fpr = share of the other class
    predicted as this class. A rate with a zero denominator is NULL.
    """
    cells = _binary_cells(scored, label, prediction)
    pos = F.col("tp") + F.col("fn")
    neg = F.col("tn") + F.col("fp")
    rows = F.array(
        F.struct(F.lit(0).alias("label"), F.try_divide(F.col("tn"), neg).alias("tpr"),
                 F.try_divide(F.col("fn"), pos).alias("fpr"), (neg > 0).alias("present")),
        F.struct(F.lit(1).alias("label"), F.try_divide(F.col("tp"), pos).alias("tpr"),
                 F.try_divide(F.col("fp"), neg).alias("fpr"), (pos > 0).alias("present")),
    )
    return (cells.select(F.inline(rows)).filter("present")
                 .select(F.col("label").cast("int"), F.col("tpr").cast("double"),
                         F.col("fpr").cast("double")))


def positive_likelihood(scored: DataFrame, label: str = "label",
                        prediction: str = "prediction") -> DataFrame:
    """One row: likelihood = tpr1 / (tpr1 + fpr0), which equals recall, and precision."""
    cells = _binary_cells(scored, label, prediction)
    pos = F.col("tp") + F.col("fn")
    tpr1 = F.try_divide(F.col("tp"), pos)
    fpr0 = F.try_divide(F.col("fn"), pos)
    return cells.select(
        F.try_divide(tpr1, tpr1 + fpr0).cast("double").alias("likelihood"),
        F.try_divide(F.col("tp"), F.col("tp") + F.col("fp")).cast("double").alias("precision"))


def binary_report(scored: DataFrame, label: str = "label",
                  prediction: str = "prediction") -> DataFrame:
    """One row of tp, fp, tn, fn, accuracy, recall and precision."""
    cells = _binary_cells(scored, label, prediction)
    n = F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn")
    return cells.select(
        "tp", "fp", "tn", "fn",
        F.try_divide(F.col("tp") + F.col("tn"), n).alias("accuracy"),
        F.try_divide(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall"),
        F.try_divide(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"))
