"""Running totals, ranks and medians of large groups.

A window over a group sorts the whole group in one task. Here all rows are dealt to tasks by ranges of the
sort order instead, and each range adds what the ranges before it hold.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabml.session import shared_folder


def running_totals(df: DataFrame, groups: list[str], order: list[Column], totals: dict[str, str | Column]) -> DataFrame:
    """`df` with each of ``totals`` (new name to summed value) summed over the group's rows up to and including the row.

    NULL is a group. Rows that tie in ``order`` are taken in any order. The ranges are kept in the checkpoint folder,
    so that rows computed again can't fall into other ranges.
    """
    shared_folder(df.sparkSession)
    by = [*(F.col(g).asc_nulls_first() for g in groups), *order]
    ranged = df.withColumns({name: F.lit(value) if isinstance(value, int) else value for name, value in totals.items()})
    ranged = ranged.repartitionByRange(*by).withColumn("_range", F.spark_partition_id()).checkpoint()
    earlier = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = ranged.groupBy("_range", *groups).agg(*(F.sum(t).alias(t) for t in totals)).select(
        F.col("_range").alias("_r"), *(F.col(g).alias(f"_g{i}") for i, g in enumerate(groups)),
        *(F.coalesce(F.sum(t).over(earlier), F.lit(0)).alias(f"_before_{t}") for t in totals))
    own = Window.partitionBy("_range", *groups).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    same = [F.col("_range") == F.col("_r"), *(F.col(g).eqNullSafe(F.col(f"_g{i}")) for i, g in enumerate(groups))]
    return (ranged.withColumns({t: F.sum(t).over(own) for t in totals}).join(before, reduce(lambda a, b: a & b, same))
            .withColumns({t: F.col(t) + F.col(f"_before_{t}") for t in totals}).select(*df.columns, *totals))


def ranked(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """`df` with the rows' places in ``order``, from 1 without gaps."""
    return running_totals(df, [], order, {name: F.lit(1).cast("long")})


def exact_medians(df: DataFrame, groups: list[str], value: str) -> DataFrame:
    """(groups, median): each group's middle value, or the mean of the two middle ones. NULLs are skipped.

    A group without values has no row.
    """
    counted = df.filter(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_n"))
    placed = running_totals(counted, groups, [F.col(value)], {"_upto": F.col("_n")})
    sizes = counted.groupBy(*(F.col(g).alias(f"_s{i}") for i, g in enumerate(groups))).agg(F.sum("_n").alias("_size"))
    same = reduce(lambda a, b: a & b, (F.col(g).eqNullSafe(F.col(f"_s{i}")) for i, g in enumerate(groups)))
    lower, upper = F.floor((F.col("_size") + 1) / 2), F.floor(F.col("_size") / 2) + 1

    def holds(rank: Column) -> Column:
        return (F.col("_upto") >= rank) & (F.col("_upto") - F.col("_n") < rank)

    middle = placed.join(sizes, same).filter(holds(lower) | holds(upper))
    return middle.groupBy(*groups).agg(F.avg(F.col(value).cast("double")).alias("median"))
