"""What houses are worth: comparable sales, and how prices move from month to month."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabml.functions.columns import keyed_unit, month_start, sale_day
from tabml.operators.levels import linked_levels
from tabml.operators.nearest import nearest_earlier
from tabml.operators.places import nearest_places
from tabml.operators.prepare import set_aside_nulls
from tabml.operators.ranks import ranked
from tabml.operators.selection import product_sums, select_columns
from tabml.plans.common import cached, table
from tabml.plans.houses import CATEGORY_COLUMNS, SPLIT_SEED, fit_price_model, price_rows


def _sales_once(spark: SparkSession, folder: str) -> DataFrame:
    """Sales with copies removed: rows equal in (id, date) are copies."""
    return table(spark, folder, "house_sales").dropDuplicates(["id", "date"])


def house_comparable_sales(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """For each sale, the ``n`` earlier sales of other houses in its zipcode that are closest in living area."""
    used = _sales_once(spark, folder).filter("zipcode is not null and sqft_living > 0")
    rows = used.select(F.col("zipcode").alias("group"), F.col("sqft_living").alias("size"),
                       F.col("date").alias("day"), "id", "price")
    return nearest_earlier(rows, n).select(
        "id", F.col("day").alias("date"), "rank", F.col("other_id").alias("comparable_id"),
        F.col("other_day").alias("comparable_date"), F.col("other_price").alias("comparable_price"))


HOUSE_COMPARABLE_SALES_SQL = """
WITH s AS (SELECT DISTINCT ON (id, date) * FROM house_sales WHERE zipcode IS NOT NULL AND sqft_living > 0),
ranked AS (
  SELECT a.id, a.date, b.id AS comparable_id, b.date AS comparable_date, b.price AS comparable_price,
         CAST(row_number() OVER (PARTITION BY a.id, a.date
              ORDER BY abs(a.sqft_living - b.sqft_living), b.date DESC, b.id) AS INTEGER) AS rank
  FROM s a JOIN s b ON a.zipcode = b.zipcode AND b.date < a.date AND b.id <> a.id)
SELECT id, date, rank, comparable_id, comparable_date, comparable_price FROM ranked WHERE rank <= 5
"""


def house_neighbour_areas(spark: SparkSession, folder: str, n: int = 15) -> DataFrame:
    """Mean living area and lot of the ``n`` houses nearest to each house, so that new houses get these inputs too.

    A house counts once, as last sold. Houses without a valid location are left out, also as neighbours.
    """
    last = F.max_by(F.struct("lat", "long", "sqft_living", "sqft_lot"), "date").alias("last")
    houses = (table(spark, folder, "house_sales").groupBy("id").agg(last)
              .select("id", "last.lat", "last.long", F.struct("last.sqft_living", "last.sqft_lot").alias("value"))
              .filter("lat between -90 and 90 and long between -180 and 180"))

    def mean(name: str) -> Column:
        known = F.filter(F.col("found.value")[name], lambda v: v.isNotNull())
        return F.try_divide(F.aggregate(known, F.lit(0.0), lambda a, b: a + b), F.size(known))

    return nearest_places(houses, n).select(
        "id", F.size("found").alias("neighbours"), F.try_element_at("found", F.lit(-1))["metres"].alias("farthest_m"),
        mean("sqft_living").alias("sqft_living15"), mean("sqft_lot").alias("sqft_lot15"))


HOUSE_NEIGHBOUR_AREAS_SQL = """
WITH h AS (SELECT * FROM (SELECT DISTINCT ON (id) * FROM house_sales ORDER BY id, date DESC)
           WHERE lat BETWEEN -90 AND 90 AND long BETWEEN -180 AND 180),
found AS (
  SELECT a.id, min({'m': CAST(round(round(2 * 6371000 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
                   + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.long - a.long) / 2), 2)))), 6)) AS BIGINT),
                    'id': b.id, 'living': b.sqft_living, 'lot': b.sqft_lot}, 15) AS near
  FROM h a JOIN h b ON a.id <> b.id GROUP BY a.id)
SELECT h.id, CAST(coalesce(len(near), 0) AS INTEGER) AS neighbours, near[-1].m AS farthest_m,
       list_avg([x.living FOR x IN near]) AS sqft_living15, list_avg([x.lot FOR x IN near]) AS sqft_lot15
FROM h LEFT JOIN found USING (id)
"""


def house_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly price index (first month 100) from houses that sold more than once.

    Each two successive sales of a house tell how prices moved between their months. The index fits all of them best,
    in the logarithm, so it doesn't move when dearer houses happen to sell. Only sums per pair of months reach the
    driver. A month that no chain of resales links to the first has no index.
    """
    sales = _sales_once(spark, folder).filter("price > 0").select("id", "date", "price", month_start(sale_day("date")).alias("month"))
    by_date = Window.partitionBy("id").orderBy("date")  # a house has one sale a day at most
    moves = sales.select("month", F.lag("month").over(by_date).alias("since"), F.ln(F.col("price") / F.lag("price").over(by_date)).alias("move"))
    sums = moves.groupBy("since", "month").agg(F.count(F.lit(1)).alias("n"), F.sum("move").alias("move")).collect()
    months = sorted({r["month"] for r in sums} | {r["since"] for r in sums} - {None})
    at = {month: i for i, month in enumerate(months)}
    links = [(at[r["since"]], at[r["month"]], r["n"], r["move"]) for r in sums if r["since"]]
    pairs = [sum(n for a, b, n, _ in links if i in (a, b)) for i in range(len(months))]
    rows = [(month, n, None if level is None else 100 * math.exp(level))
            for month, n, level in zip(months, pairs, linked_levels(len(months), links), strict=True)]
    return spark.createDataFrame(rows, "month date, pairs bigint, index double")


def house_column_selection(spark: SparkSession, folder: str) -> DataFrame:
    """The columns that explain house prices best, added one by one while the fit gains from them."""
    sales = _sales_once(spark, folder)
    offered = [c for c in sales.columns if c not in ("id", "date", "price")]
    used, _ = set_aside_nulls(sales, offered)
    count, places, sums = product_sums(used, ["price", *(c for c in offered if c not in CATEGORY_COLUMNS)], CATEGORY_COLUMNS)
    steps = select_columns(count, {c: places[c] for c in ["price", *offered]}, sums, "price")
    return spark.createDataFrame([(i + 1, *step) for i, step in enumerate(steps)], "step int, column string, adjusted_r2 double")


FOLDS = 5


def house_price_check(spark: SparkSession, folder: str) -> DataFrame:
    """All sales by how far their price is from what a model expects that has seen no sale of the house.

    Houses are dealt into five folds by a hash of their id. Each fold is judged by a model tuned on the other four.
    """
    used, _ = price_rows(_sales_once(spark, folder))
    used = used.withColumn("fold", F.floor(keyed_unit("id", SPLIT_SEED) * FOLDS).cast("int"))

    def build() -> list:
        return [fit_price_model(used.filter(F.col("fold") != fold), handle_invalid="keep") for fold in range(FOLDS)]

    fits = cached(spark, ("house_price_check", folder), build, "house_sales")
    judged = [fit["tuning"].best_model.transform(fit["encoder"].transform(used.filter(F.col("fold") == fold)))
              .select("id", "date", "fold", F.col("label").alias("price"), "prediction") for fold, fit in enumerate(fits)]
    return ranked(reduce(DataFrame.unionByName, judged), [F.desc(F.abs(F.col("price") - F.col("prediction"))), F.col("id"), F.col("date")]).select(
        "rank", "id", "date", "fold", "price", "prediction")
