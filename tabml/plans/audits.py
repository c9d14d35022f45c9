"""Data-quality audits across the exports: country values, text columns and model-input NULLs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.functions.columns import country_group, ratio
from tabml.operators.prepare import active_rows
from tabml.plans.common import table

CLEAN_CODE = r"^([A-Z]{2}|UNKNOWN)\z"
# Leading and trailing white space, as removed before suggesting a repair.
EDGE_SPACE = r"^\s+|\s+$"

_DUCK_GROUP = """CASE WHEN country IN ('GB', 'US', 'IN', 'UNKNOWN') THEN country
  WHEN country IN ('BE', 'BG', 'CZ', 'DK', 'DE', 'EE', 'IE', 'EL', 'ES', 'FR', 'HR', 'IT', 'CY',
                   'LV', 'LT', 'LU', 'HU', 'MT', 'NL', 'AT', 'PL', 'PT', 'RO', 'SI', 'SK', 'FI',
                   'SE', 'CH', 'IS', 'NO', 'LI', 'EU') THEN 'EUROPE'
  ELSE 'OTHER' END"""


def _country_counts(spark, sf_dir, name):
    """(table, country, rows) per raw country value of one table; NULL is a value."""
    t = table(spark, sf_dir, name).select("country")
    return t.groupBy("country").agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
        F.lit(name).alias("table"), "country", "rows")


def country_grouping(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every raw country value of both tables with its group and row count.

    Counting happens per raw value before the rule is applied, so the rule
    runs once per distinct value rather than once per row.
    """
    counts = _country_counts(spark, sf_dir, "free_trials").unionByName(
        _country_counts(spark, sf_dir, "chapter_views"))
    return counts.select("table", "country", country_group("country").alias("country_group"),
                         "rows")


COUNTRY_GROUPING_SQL = f"""
SELECT 'free_trials' AS "table", country, {_DUCK_GROUP} AS country_group, COUNT(*) AS rows
FROM free_trials GROUP BY country
UNION ALL
SELECT 'chapter_views', country, {_DUCK_GROUP}, COUNT(*) FROM chapter_views GROUP BY country
"""


def country_code_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raw country values that are not clean codes, with a repair when one is obvious.

    Clean is exactly two upper-case ASCII letters or 'UNKNOWN'. The suggestion
    is the value trimmed of edge white space and upper-cased, when that is clean.
    """
    counts = _country_counts(spark, sf_dir, "chapter_views").unionByName(
        _country_counts(spark, sf_dir, "free_trials"))
    clean = F.coalesce(F.col("country").rlike(CLEAN_CODE), F.lit(False))
    fixed = F.upper(F.regexp_replace(F.col("country"), EDGE_SPACE, ""))
    return counts.filter(~clean).select(
        "table", "country", F.length("country").cast("int").alias("length"), "rows",
        F.when(fixed.rlike(CLEAN_CODE), fixed).alias("suggestion"))


COUNTRY_CODE_AUDIT_SQL = """
WITH c AS (
  SELECT 'chapter_views' AS "table", country, COUNT(*) AS rows FROM chapter_views GROUP BY country
  UNION ALL
  SELECT 'free_trials', country, COUNT(*) FROM free_trials GROUP BY country)
SELECT "table", country, CAST(length(country) AS INTEGER) AS length, rows,
       CASE WHEN regexp_full_match(upper(regexp_replace(country, '^\\s+|\\s+$', '', 'g')),
                                   '([A-Z]{2}|UNKNOWN)')
            THEN upper(regexp_replace(country, '^\\s+|\\s+$', '', 'g')) END AS suggestion
FROM c
WHERE country IS NULL OR NOT regexp_full_match(country, '([A-Z]{2}|UNKNOWN)')
"""


def _null_audit(df: DataFrame, job: str, cols) -> DataFrame:
    """Rows entering ``job``, per needed column the NULL count, and rows set aside."""
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | F.col(c).isNull()
    aggs = [F.count(F.lit(1)).alias("rows_total"),
            F.sum(any_null.cast("bigint")).alias("rows_set_aside")]
    aggs += [F.sum(F.col(c).isNull().cast("bigint")).alias(f"n_{i}") for i, c in enumerate(cols)]
    row = df.agg(*aggs)
    return row.select(F.inline(F.array(*[
        F.struct(F.lit(job).alias("job"), F.lit(c).alias("column"),
                 F.col("rows_total").cast("bigint").alias("rows_total"),
                 F.coalesce(F.col(f"n_{i}"), F.lit(0)).cast("bigint").alias("rows_null"),
                 F.coalesce(F.col("rows_set_aside"), F.lit(0)).cast("bigint")
                  .alias("rows_set_aside"))
        for i, c in enumerate(cols)])))


#: what each model job needs, by its table
NEEDED = {
    "gym_reps": ("gym_competitors", ["Gender", "Age", "Height", "Weight", "NoOfReps"]),
    "house_price": ("house_sales", ["bedrooms", "bathrooms", "sqft_living", "sqft_above_percentage", "floors",
                                    "condition", "grade", "zipcode", "waterfront"]),
    "subscriber_views": ("chapter_views", ["payment_method_type", "country", "rebill_period_in_months", "age"]),
    "trial_conversion": ("free_trials", ["rebill_period", "chapter_access_count", "seconds_watched"]),
}


def model_input_null_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows each model job sets aside for a missing input, per job and column."""
    entering = {name: table(spark, sf_dir, name) for name, _ in NEEDED.values()}
    entering["house_sales"] = entering["house_sales"].withColumn("sqft_above_percentage", ratio("sqft_above", "sqft_living"))
    entering["chapter_views"] = active_rows(entering["chapter_views"])
    return reduce(DataFrame.unionByName, (_null_audit(entering[name], job, cols) for job, (name, cols) in NEEDED.items()))


def _duck_audit(job, source, cols):
    any_null = " OR ".join(f"{c} IS NULL" for c in cols)
    return "\nUNION ALL\n".join(
        f"SELECT '{job}' AS job, '{c}' AS \"column\", COUNT(*) AS rows_total, "
        f"COUNT(*) FILTER (WHERE {c} IS NULL) AS rows_null, "
        f"COUNT(*) FILTER (WHERE {any_null}) AS rows_set_aside FROM {source}"
        for c in cols)


_ENTERING = {
    "house_sales": """(SELECT *, CASE WHEN sqft_living = 0 THEN NULL ELSE CAST(sqft_above AS DOUBLE) / sqft_living END
                       AS sqft_above_percentage FROM house_sales) h""",
    "chapter_views": "(SELECT * FROM chapter_views WHERE is_cancelled = false) v",
}

MODEL_INPUT_NULL_AUDIT_SQL = "\nUNION ALL\n".join(
    _duck_audit(job, _ENTERING.get(name, name), cols) for job, (name, cols) in NEEDED.items())


TEXT_COLUMNS = {"gym_competitors": ["Gender"], "house_sales": ["date"], "chapter_views": ["payment_method_type", "country"],
                "free_trials": ["country"]}


def text_columns_describe(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Values, missing ones, distinct ones, and first and last in code-point order, of every text column.

    Each table is read once, and its rows are counted per value before anything else.
    """
    def described(name: str, columns: list[str]) -> DataFrame:
        cells = F.inline(F.array(*(F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns)))
        values = table(spark, sf_dir, name).select(cells).groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows"))
        present = F.when(F.col("value").isNotNull(), F.col("rows")).otherwise(0)
        found = values.groupBy("column").agg(
            F.sum(present).alias("count"), F.sum(F.col("rows") - present).alias("nulls"), F.count("value").alias("distinct_values"),
            F.min("value").alias("min"), F.max("value").alias("max"))
        every = spark.createDataFrame([(name, c) for c in columns], "table string, column string")  # empty tables too
        return every.join(found, "column", "left").na.fill(0, ["count", "nulls", "distinct_values"]).select("table", *found.columns)

    return reduce(DataFrame.unionByName, (described(name, columns) for name, columns in TEXT_COLUMNS.items()))


TEXT_COLUMNS_DESCRIBE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS "table", '{c}' AS "column", COUNT({c}) AS count, COUNT(*) - COUNT({c}) AS nulls,
       COUNT(DISTINCT {c}) AS distinct_values, MIN({c}) AS min, MAX({c}) AS max FROM {name}"""
    for name, columns in TEXT_COLUMNS.items() for c in columns)
