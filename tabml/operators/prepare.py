"""Row and column preparation: filters, fills, de-duplication, set-asides, splits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabml.functions.columns import keyed_unit, row_unit


def active_rows(df: DataFrame, flag: str = "is_cancelled") -> DataFrame:
    """Rows known not to be cancelled: the flag is false. True and NULL go.

    Written as an equality so that it reaches the scan as a pushed filter.
    """
    return df.filter(F.col(flag) == F.lit(False))


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Each distinct row once; NULL equals NULL.

    A hash aggregate on all columns with map-side combine: a value repeated
    many times collapses inside each map task before the shuffle.
    """
    return df.distinct()


def any_null(cols):
    """True when any of the columns is NULL."""
    expr = F.lit(False)
    for c in cols:
        expr = expr | F.col(c).isNull()
    return expr


def set_aside_nulls(df: DataFrame, cols):
    """Split rows into (kept, set_aside): set aside rows with a NULL in ``cols``."""
    flag = any_null(cols)
    return df.filter(~flag), df.filter(flag)


def with_keyed_side(df: DataFrame, key: str, seed: int = 42, train_share: float = 0.8,
                    u_col: str = "u", side_col: str = "side") -> DataFrame:
    """Tag each row 'train' or 'holdout' by a hash of its key.

    All rows of one key fall on one side; the result does not depend on
    partitioning, row order or run.
    """
    u = keyed_unit(key, seed)
    return (df.withColumn(u_col, u)
              .withColumn(side_col, F.when(F.col(u_col) < train_share, F.lit("train"))
                          .otherwise(F.lit("holdout"))))


def keyed_split(df: DataFrame, key: str, seed: int = 42, train_share: float = 0.8):
    """(train, holdout) by a hash of ``key``; disjoint and exhaustive."""
    u = keyed_unit(key, seed)
    return df.filter(u < train_share), df.filter(u >= train_share)


def row_split(df: DataFrame, cols=None, seed: int = 42, train_share: float = 0.9):
    """(train, holdout) by a hash of the row's values.

    Unlike ``randomSplit`` the assignment is a pure function of the row, so a
    recomputed partition (after a lost executor) puts every row on the same side
    again, and copies of a row never straddle the split.
    """
    cols = list(cols or df.columns)
    u = row_unit(cols, seed)
    return df.filter(u < train_share), df.filter(u >= train_share)
