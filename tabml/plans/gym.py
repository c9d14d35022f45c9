"""Gym contest: how many repetitions will a competitor manage?

Least squares of ``NoOfReps`` on age, height, weight and the raw gender value
(one indicator per value but the least frequent), fitted on every usable row and
scored on the same rows. Rows with a NULL model column are set aside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.operators.features import feature_names, fit_encoder, frequency_dictionary
from tabml.operators.metrics import regression_metrics
from tabml.operators.models import fit_linear, model_coefficients
from tabml.operators.prepare import set_aside_nulls
from tabml.plans.common import cached, table

MODEL_COLUMNS = ["Gender", "Age", "Height", "Weight", "NoOfReps"]
NUMERIC = ["Age", "Height", "Weight"]
CATEGORICAL = ["Gender"]


def gym_model_rows(gym: DataFrame):
    """(used, set_aside): rows with every model column present, label renamed."""
    kept, aside = set_aside_nulls(gym, MODEL_COLUMNS)
    used = kept.select("CompetitorID", "Gender", *NUMERIC,
                       F.col("NoOfReps").alias("label"))
    return used, aside


def fit_gym_model(gym: DataFrame):
    """Fit the repetitions model; returns a dict of encoder, model and names."""
    used, aside = gym_model_rows(gym)
    encoder = fit_encoder(used, CATEGORICAL, NUMERIC, numeric_first=True)
    encoded = encoder.transform(used).select("CompetitorID", "label", "features")
    model = fit_linear(encoded)
    names = feature_names(encoder, CATEGORICAL, NUMERIC, numeric_first=True)
    return {"encoder": encoder, "model": model, "names": names, "used": used,
            "set_aside": aside}


def _fit(spark: SparkSession, sf_dir: str):
    return cached(spark, ("gym", sf_dir),
                  lambda: fit_gym_model(table(spark, sf_dir, "gym_competitors")), "gym_competitors")


def gym_scored(fit) -> DataFrame:
    encoded = fit["encoder"].transform(fit["used"])
    return fit["model"].transform(encoded)


def gym_reps_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per used competitor row: CompetitorID, label, fitted prediction."""
    scored = gym_scored(_fit(spark, sf_dir))
    return scored.select(F.col("CompetitorID").cast("bigint"), F.col("label").cast("int"),
                         F.col("prediction").cast("double"))


def gym_reps_coefficients(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Weights of Age, Height, Weight, each kept 'Gender=<value>', and the intercept."""
    fit = _fit(spark, sf_dir)
    return model_coefficients(spark, fit["model"], fit["names"])


def gym_training_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """rows, mse, rmse, r2 of the model on the rows it was fitted on."""
    return regression_metrics(gym_scored(_fit(spark, sf_dir))).select(
        "rows", "mse", "rmse", "r2")


def gym_set_aside(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count of rows set aside for a NULL model column."""
    fit = _fit(spark, sf_dir)
    return fit["set_aside"].agg(F.count(F.lit(1)).cast("bigint").alias("rows_set_aside"))


def gym_gender_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The gender dictionary: raw value, row count, frequency-ranked index."""
    gym = table(spark, sf_dir, "gym_competitors")
    d = frequency_dictionary(gym, ["Gender"])
    return d.select(F.col("value"), F.col("rows").cast("bigint"), F.col("index"))


GYM_GENDER_INDEX_SQL = """
SELECT value, rows, CAST(row_number() OVER (ORDER BY rows DESC, value) - 1 AS DOUBLE) AS index
FROM (SELECT Gender AS value, COUNT(*) AS rows FROM gym_competitors
      WHERE Gender IS NOT NULL GROUP BY Gender) t
"""


def gym_reps_by_gender_age_band(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Competitors and repetitions per raw gender and ten-year age band; copies once."""
    gym = table(spark, sf_dir, "gym_competitors").dropDuplicates(["CompetitorID"])
    band = (F.floor(F.col("Age") / 10) * 10).cast("int")
    return (gym.groupBy(F.col("Gender"), band.alias("age_band"))
               .agg(F.count(F.lit(1)).cast("bigint").alias("competitors"),
                    F.avg(F.col("NoOfReps").cast("double")).alias("mean_reps"),
                    F.max("NoOfReps").cast("int").alias("max_reps")))


GYM_REPS_BY_GENDER_AGE_BAND_SQL = """
SELECT Gender, CAST(floor(Age / 10) * 10 AS INTEGER) AS age_band,
       COUNT(*) AS competitors, AVG(CAST(NoOfReps AS DOUBLE)) AS mean_reps,
       MAX(NoOfReps) AS max_reps
FROM (SELECT DISTINCT ON (CompetitorID) * FROM gym_competitors) g
GROUP BY 1, 2
"""
