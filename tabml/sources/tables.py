"""Declared schemas of the four exports and a reader for their Parquet copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

GYM_COMPETITORS = T.StructType([
    T.StructField("CompetitorID", T.LongType()),
    T.StructField("Gender", T.StringType()),
    T.StructField("Age", T.IntegerType()),
    T.StructField("Height", T.IntegerType()),
    T.StructField("Weight", T.IntegerType()),
    T.StructField("NoOfReps", T.IntegerType()),
])

HOUSE_SALES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("date", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("bedrooms", T.IntegerType()),
    T.StructField("bathrooms", T.DoubleType()),
    T.StructField("sqft_living", T.IntegerType()),
    T.StructField("sqft_lot", T.IntegerType()),
    T.StructField("floors", T.DoubleType()),
    T.StructField("waterfront", T.IntegerType()),
    T.StructField("view", T.IntegerType()),
    T.StructField("condition", T.IntegerType()),
    T.StructField("grade", T.IntegerType()),
    T.StructField("sqft_above", T.IntegerType()),
    T.StructField("sqft_basement", T.IntegerType()),
    T.StructField("yr_built", T.IntegerType()),
    T.StructField("yr_renovated", T.IntegerType()),
    T.StructField("zipcode", T.IntegerType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("long", T.DoubleType()),
    T.StructField("sqft_living15", T.IntegerType()),
    T.StructField("sqft_lot15", T.IntegerType()),
])

CHAPTER_VIEWS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("observation_date", T.DateType()),
    T.StructField("is_cancelled", T.BooleanType()),
    T.StructField("payment_method_type", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("rebill_period_in_months", T.IntegerType()),
    T.StructField("firstSub", T.IntegerType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("all_time_views", T.IntegerType()),
    T.StructField("last_month_views", T.IntegerType()),
    T.StructField("next_month_views", T.IntegerType()),
])

FREE_TRIALS = T.StructType([
    T.StructField("trial_id", T.LongType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("country", T.StringType()),
    T.StructField("rebill_period", T.IntegerType()),
    T.StructField("chapter_access_count", T.IntegerType()),
    T.StructField("seconds_watched", T.IntegerType()),
    T.StructField("payments_made", T.IntegerType()),
])

SCHEMAS = {
    "gym_competitors": GYM_COMPETITORS,
    "house_sales": HOUSE_SALES,
    "chapter_views": CHAPTER_VIEWS,
    "free_trials": FREE_TRIALS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet copy of table ``name`` kept in ``folder``.

    Columns are selected by name in declared order, so a projection later in
    the plan still prunes the scan to the columns it uses.
    """
    df = spark.read.parquet(table_path(folder, name))
    schema = SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
