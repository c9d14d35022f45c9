"""Subscribers of the video-course site: activity, next month's views, and churn.

Jobs over ``chapter_views`` snapshots: filters and fills, baseline rules and
their metrics, feature vectors, least-squares and logistic models (plain, on a
grid, and tuned on a validation split), summaries per country group, plan and
month, and current-state tables per subscriber.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabml.functions.columns import (country_group, label_inactive, month_start,
                                     zero_if_null)
from tabml.operators.condense import condensed_rows
from tabml.operators.features import encoding_stages
from tabml.operators.least_squares import summed_rows, tune_least_squares
from tabml.operators.logistic import tune_logistic
from tabml.operators.metrics import (binary_report, class_rates, classification_accuracy,
                                     confusion_counts, positive_likelihood,
                                     regression_metrics)
from tabml.operators.models import fit_linear, fit_logistic, linear_estimator, model_coefficients
from tabml.operators.prepare import active_rows, dedupe_rows, row_split, set_aside_nulls
from tabml.operators.state import replace_table, table_folder
from tabml.operators.stats import spread
from tabml.operators.tuning import grid_table, held_back_rows, param_grid
from tabml.operators.weights import coefficient_counts, save_places, save_weights, with_places, with_scores
from tabml.plans.common import cached, table
from tabml.session import run_folder

CATEGORICAL = ["payment_method_type", "country", "rebill_period_in_months"]
NUMERIC = ["firstSub", "age", "all_time_views", "last_month_views"]
FILLED = ["firstSub", "all_time_views", "last_month_views"]
REGS = [0.01, 0.1, 0.3, 0.5, 0.7, 1.0]
L1S = [0.0, 0.5, 1.0]
SPLIT_SEED = 42
INNER_SEED = 7
TRAIN_SHARE = 0.9


def _views(spark, sf_dir):
    return table(spark, sf_dir, "chapter_views")


def inactive_flag(c="next_month_views"):
    """True when no views are recorded next month: NULL, zero or negative."""
    return F.coalesce(F.col(c) <= 0, F.lit(True))


def baseline_inactive(c="last_month_views"):
    """The naive churn rule: predict inactive when last month had no views."""
    return F.coalesce(F.col(c) <= 0, F.lit(True))


# ---------------------------------------------------------------- preparation

def active_subscriber_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Observations known not to be cancelled; the date and the flag are dropped."""
    return active_rows(_views(spark, sf_dir)).drop("observation_date", "is_cancelled")


ACTIVE_SUBSCRIBER_FILTER_SQL = """
SELECT customer_id, payment_method_type, country, rebill_period_in_months, firstSub, age,
       all_time_views, last_month_views, next_month_views
FROM chapter_views WHERE is_cancelled = false
"""


def subscriber_null_fill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """First-subscription and view counts with NULL as 0; the views label; age untouched."""
    v = _views(spark, sf_dir)
    return v.select("customer_id", "observation_date",
                    zero_if_null("firstSub").alias("firstSub"), "age",
                    zero_if_null("all_time_views").alias("all_time_views"),
                    zero_if_null("last_month_views").alias("last_month_views"),
                    zero_if_null("next_month_views").alias("label"))


SUBSCRIBER_NULL_FILL_SQL = """
SELECT customer_id, observation_date, COALESCE(firstSub, 0) AS firstSub, age,
       COALESCE(all_time_views, 0) AS all_time_views,
       COALESCE(last_month_views, 0) AS last_month_views,
       COALESCE(next_month_views, 0) AS label
FROM chapter_views
"""


def subscriber_inactive_label(spark: SparkSession, sf_dir: str) -> DataFrame:
    """label 1 when no views are recorded next month (NULL, zero or negative), else 0."""
    v = _views(spark, sf_dir)
    return v.select("customer_id", "observation_date", "next_month_views",
                    label_inactive("next_month_views").alias("label"))


SUBSCRIBER_INACTIVE_LABEL_SQL = """
SELECT customer_id, observation_date, next_month_views,
       CASE WHEN next_month_views > 0 THEN 0 ELSE 1 END AS label
FROM chapter_views
"""


def prepared_rows(views: DataFrame, label: str = "views", require=None):
    """(used, set_aside) for the subscriber models.

    Active rows only; firstSub and view counts NULL -> 0; rows with a NULL in a
    required column (by default age and the three categories) are set aside.
    ``label='views'`` gives next month's views with NULL as 0, ``'inactive'``
    gives 1 when nothing was watched next month.
    """
    require = list(require) if require is not None else ["age"] + CATEGORICAL
    a = active_rows(views)
    filled = a.withColumns({c: zero_if_null(c) for c in FILLED})
    if label == "views":
        lab = zero_if_null("next_month_views")
    else:
        lab = label_inactive("next_month_views")
    filled = filled.withColumn("label", lab.cast("int"))
    kept, aside = set_aside_nulls(filled, require)
    cols = ["customer_id", "observation_date", "label"] + CATEGORICAL + NUMERIC
    return kept.select(*cols), aside


# ---------------------------------------------------------------- baselines

def _baseline_rows(spark, sf_dir):
    a = active_rows(_views(spark, sf_dir))
    return a.select(label_inactive("next_month_views").alias("label"),
                    F.when(baseline_inactive(), 1).otherwise(0).alias("prediction"))


def churn_baseline_confusion(spark: SparkSession, sf_dir: str) -> DataFrame:
    """(label, prediction, count) of the rule 'inactive when last month had no views'."""
    return confusion_counts(_baseline_rows(spark, sf_dir))


_BASELINE_SQL = """(SELECT CASE WHEN next_month_views > 0 THEN 0 ELSE 1 END AS label,
        CASE WHEN last_month_views > 0 THEN 0 ELSE 1 END AS prediction
      FROM chapter_views WHERE is_cancelled = false)"""

CHURN_BASELINE_CONFUSION_SQL = f"""
SELECT label, prediction, COUNT(*) AS count FROM {_BASELINE_SQL} b GROUP BY 1, 2
"""


def churn_baseline_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """True and false positive rate of each class present, for the baseline rule."""
    return class_rates(_baseline_rows(spark, sf_dir))


CHURN_BASELINE_RATES_SQL = f"""
WITH c AS (
  SELECT SUM(CASE WHEN label = 1 AND prediction = 1 THEN 1 ELSE 0 END) AS tp,
         SUM(CASE WHEN label = 0 AND prediction = 1 THEN 1 ELSE 0 END) AS fp,
         SUM(CASE WHEN label = 0 AND prediction = 0 THEN 1 ELSE 0 END) AS tn,
         SUM(CASE WHEN label = 1 AND prediction = 0 THEN 1 ELSE 0 END) AS fn
  FROM {_BASELINE_SQL} b)
SELECT 0 AS label, tn / NULLIF(tn + fp, 0) AS tpr, fn / NULLIF(tp + fn, 0) AS fpr
FROM c WHERE tn + fp > 0
UNION ALL
SELECT 1, tp / NULLIF(tp + fn, 0), fp / NULLIF(tn + fp, 0) FROM c WHERE tp + fn > 0
"""


def churn_baseline_likelihood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """tpr1 / (tpr1 + fpr0), which equals recall, beside true precision."""
    return positive_likelihood(_baseline_rows(spark, sf_dir))


CHURN_BASELINE_LIKELIHOOD_SQL = f"""
WITH c AS (
  SELECT SUM(CASE WHEN label = 1 AND prediction = 1 THEN 1 ELSE 0 END)::DOUBLE AS tp,
         SUM(CASE WHEN label = 0 AND prediction = 1 THEN 1 ELSE 0 END)::DOUBLE AS fp,
         SUM(CASE WHEN label = 1 AND prediction = 0 THEN 1 ELSE 0 END)::DOUBLE AS fn
  FROM {_BASELINE_SQL} b)
SELECT (tp / NULLIF(tp + fn, 0)) / NULLIF(tp / NULLIF(tp + fn, 0) + fn / NULLIF(tp + fn, 0), 0)
         AS likelihood,
       tp / NULLIF(tp + fp, 0) AS precision
FROM c
"""


def views_baseline_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Error of forecasting next month's views as last month's (NULL as 0)."""
    a = active_rows(_views(spark, sf_dir)).select(
        zero_if_null("next_month_views").alias("label"),
        zero_if_null("last_month_views").alias("prediction"))
    return regression_metrics(a, with_mae=True).select("rows", "mse", "rmse", "mae", "r2")


VIEWS_BASELINE_METRICS_SQL = """
WITH p AS (SELECT CAST(COALESCE(next_month_views, 0) AS DOUBLE) AS y,
                  CAST(COALESCE(last_month_views, 0) AS DOUBLE) AS f
           FROM chapter_views WHERE is_cancelled = false)
SELECT COUNT(*) AS rows, AVG((y - f) * (y - f)) AS mse, SQRT(AVG((y - f) * (y - f))) AS rmse,
       AVG(ABS(y - f)) AS mae,
       CASE WHEN VAR_POP(y) > 0 THEN 1 - SUM((y - f) * (y - f)) / (VAR_POP(y) * COUNT(*)) END AS r2
FROM p
"""


# ---------------------------------------------------------------- feature vectors

def _encoder_pipeline(handle_invalid="error"):
    stages = encoding_stages(CATEGORICAL, NUMERIC, handle_invalid=handle_invalid)
    return Pipeline(stages=stages)


def subscriber_feature_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Feature array of each used active observation: one-hot payment method,
    country and rebill period (k-1 wide each), then the four numeric columns."""
    used, _ = prepared_rows(_views(spark, sf_dir), require=["age"] + CATEGORICAL)
    enc = _encoder_pipeline().fit(used)
    return enc.transform(used).select(
        "customer_id", "observation_date", vector_to_array("features").alias("features"))


def _vec_sql(c):
    return f"""(SELECT CAST({c} AS VARCHAR) AS value,
         row_number() OVER (ORDER BY COUNT(*) DESC, CAST({c} AS VARCHAR)) - 1 AS idx,
         COUNT(*) OVER () AS k
       FROM used GROUP BY {c})"""


SUBSCRIBER_FEATURE_VECTORS_SQL = f"""
WITH used AS (
  SELECT customer_id, observation_date, payment_method_type, country, rebill_period_in_months,
         COALESCE(firstSub, 0) AS firstSub, age, COALESCE(all_time_views, 0) AS all_time_views,
         COALESCE(last_month_views, 0) AS last_month_views
  FROM chapter_views
  WHERE is_cancelled = false AND age IS NOT NULL AND payment_method_type IS NOT NULL
    AND country IS NOT NULL AND rebill_period_in_months IS NOT NULL)
SELECT u.customer_id, u.observation_date,
  list_concat(
    list_transform(range(p.k - 1), lambda i: CASE WHEN i = p.idx THEN 1.0 ELSE 0.0 END),
    list_transform(range(c.k - 1), lambda i: CASE WHEN i = c.idx THEN 1.0 ELSE 0.0 END),
    list_transform(range(r.k - 1), lambda i: CASE WHEN i = r.idx THEN 1.0 ELSE 0.0 END),
    [CAST(u.firstSub AS DOUBLE), CAST(u.age AS DOUBLE), CAST(u.all_time_views AS DOUBLE),
     CAST(u.last_month_views AS DOUBLE)]) AS features
FROM used u
JOIN {_vec_sql('payment_method_type')} p ON u.payment_method_type = p.value
JOIN {_vec_sql('country')} c ON u.country = c.value
JOIN {_vec_sql('rebill_period_in_months')} r ON CAST(u.rebill_period_in_months AS VARCHAR) = r.value
"""


def subscriber_vectors_set_aside(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Active observations without a feature vector: how many, and how many lack each column."""
    needed = ["age"] + CATEGORICAL
    _, aside = prepared_rows(_views(spark, sf_dir), require=needed)
    return aside.agg(F.count(F.lit(1)).alias("rows"),
                     *[F.count_if(F.col(c).isNull()).alias(f"no_{c}") for c in needed])


SUBSCRIBER_VECTORS_SET_ASIDE_SQL = """
SELECT COUNT(*) AS rows, COUNT(*) - COUNT(age) AS no_age,
       COUNT(*) - COUNT(payment_method_type) AS no_payment_method_type,
       COUNT(*) - COUNT(country) AS no_country,
       COUNT(*) - COUNT(rebill_period_in_months) AS no_rebill_period_in_months
FROM chapter_views
WHERE is_cancelled = false AND (age IS NULL OR payment_method_type IS NULL OR country IS NULL
                                OR rebill_period_in_months IS NULL)
"""


# ---------------------------------------------------------------- plain fits

def views_least_squares_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Least squares of next month's views on all used rows, scored on the same rows."""
    def build():
        used, _ = prepared_rows(_views(spark, sf_dir))
        used = spread(used)
        enc = _encoder_pipeline().fit(used)
        few = enc.transform(condensed_rows(used, CATEGORICAL, [*NUMERIC, "label"]))
        return {"encoder": enc, "model": fit_linear(few, weight="weight"), "used": used}
    fit = cached(spark, ("views_ols", sf_dir), build, "chapter_views")
    scored = fit["model"].transform(fit["encoder"].transform(fit["used"]))
    return scored.select("customer_id", "observation_date", F.col("label").cast("int"),
                         F.col("prediction").cast("double"))


def views_elastic_net_grid(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Elastic-net weights of the four numeric features at every grid point.

    One pass condenses the prepared rows to a few, on which the 18 fits run, six at a time.
    """
    used, _ = prepared_rows(_views(spark, sf_dir), require=["age"])
    data = VectorAssembler(inputCols=NUMERIC, outputCol="features").transform(
        condensed_rows(used, [], [*NUMERIC, "label"])).select("label", "features", "weight").persist()

    def weights(point):
        model = linear_estimator(*point, weight="weight").fit(data)
        coefs = [float(x) for x in model.coefficients.toArray()] + [float(model.intercept)]
        return [(*point, name, c) for name, c in zip(NUMERIC + ["intercept"], coefs, strict=True)]

    try:
        with ThreadPoolExecutor(6) as pool:
            tables = [row for rows in pool.map(weights, param_grid(REGS, L1S)) for row in rows]
    finally:
        data.unpersist()
    schema = T.StructType([T.StructField("reg", T.DoubleType()),
                           T.StructField("l1_ratio", T.DoubleType()),
                           T.StructField("feature", T.StringType()),
                           T.StructField("coefficient", T.DoubleType())])
    return spark.createDataFrame(tables, schema)


CHURN_FEATURES = ["firstSub", "age", "all_time_views", "last_month_views",
                  "rebill_period_in_months"]


def _churn_logistic(spark, sf_dir):
    def build():
        used, _ = prepared_rows(_views(spark, sf_dir), label="inactive",
                                require=["age", "rebill_period_in_months"])
        used = spread(used)
        data = VectorAssembler(inputCols=CHURN_FEATURES, outputCol="features").transform(used)
        model = fit_logistic(data, 0.01, 0.0)
        return {"model": model, "data": data}
    return cached(spark, ("churn_logistic", sf_dir), build, "chapter_views")


def churn_logistic_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ridge logistic regression (lambda 0.01) of next-month inactivity: the weights."""
    fit = _churn_logistic(spark, sf_dir)
    return model_coefficients(spark, fit["model"], CHURN_FEATURES)


def _churn_scored(fit):
    out = fit["model"].transform(fit["data"])
    return out.withColumn("probability_1", vector_to_array("probability")[1])


def churn_probabilities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Probability of inactivity and the predicted class of every used observation."""
    scored = _churn_scored(_churn_logistic(spark, sf_dir))
    return scored.select("customer_id", "observation_date", F.col("label").cast("int"),
                         F.col("probability_1").alias("probability"),
                         F.col("prediction").cast("int"))


def churn_training_accuracy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """rows, accuracy and positive share of the ridge logistic model on its own rows."""
    scored = _churn_scored(_churn_logistic(spark, sf_dir))
    return classification_accuracy(scored).select("rows", "accuracy", "positive_share")


# ---------------------------------------------------------------- tuned models

def fit_tuned(train: DataFrame, kind: str, unseen: str = "skip") -> dict:
    """Tune the 18 grid points on an inner split of prepared rows, refit the winner and save it.

    ``kind`` is 'views' (least squares) or 'churn' (logistic regression). Rows with a category value that was not
    seen are later left out (``unseen`` is 'skip') or scored without it ('keep').
    """
    folder = run_folder(train.sparkSession, f"{kind}_model")
    side = held_back_rows(["customer_id", "observation_date", "label", *CATEGORICAL, *NUMERIC], INNER_SEED, TRAIN_SHARE)
    rows = spread(train)
    if kind == "views":
        cells = summed_rows(rows.withColumn("held_back", side), [*CATEGORICAL, "held_back"], [*NUMERIC, "label"])
    else:
        cells = rows.groupBy(*CATEGORICAL).agg(F.count(F.lit(1)).alias("rows"))
    cells = cells.persist()
    try:
        places = save_places(cells, CATEGORICAL, "rows", f"{folder}/places")
        sizes = coefficient_counts(places, CATEGORICAL, unseen)
        placed = with_places(cells if kind == "views" else rows, places, sizes, unseen)
        indexes = {f"{c}__idx": size for c, size in sizes.items()}
        if kind == "views":
            result = tune_least_squares(placed, "held_back", indexes, param_grid(REGS, L1S))
        else:
            result = tune_logistic(placed, side, indexes, NUMERIC, param_grid(REGS, L1S))
    finally:
        cells.unpersist()
    return {"model": save_weights(places, sizes, NUMERIC, result.best_model, f"{folder}/weights"), "tuning": result, "train": train}


def scored_views(rows: DataFrame, model: str, unseen: str = "skip") -> DataFrame:
    """Prepared rows with the ``prediction`` of the views model saved at ``model``."""
    return with_scores(rows, model, CATEGORICAL, "prediction", unseen)


def scored_churn(rows: DataFrame, model: str, unseen: str = "skip") -> DataFrame:
    """Prepared rows with the ``probability`` that nothing is watched, by the churn model saved at ``model``, and the ``prediction``."""
    odds = with_scores(rows, model, CATEGORICAL, "_odds", unseen)
    return odds.withColumns({"probability": 1 / (1 + F.exp(-F.col("_odds"))), "prediction": (F.col("_odds") > 0).cast("double")}).drop("_odds")


def _tuned(spark, sf_dir, kind):
    def build():
        used, aside = prepared_rows(_views(spark, sf_dir),
                                    label="views" if kind == "views" else "inactive")
        train, holdout = row_split(used, used.columns, SPLIT_SEED, TRAIN_SHARE)
        return {**fit_tuned(train, kind), "holdout": holdout, "set_aside": aside}
    return cached(spark, (f"{kind}_tuned", sf_dir), build, "chapter_views")


def subscriber_views_tuned(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Held-out observations scored by the tuned least-squares views model."""
    fit = _tuned(spark, sf_dir, "views")
    scored = scored_views(fit["holdout"], fit["model"])
    return scored.select("customer_id", "observation_date", F.col("label").cast("int"),
                         F.col("prediction").cast("double"))


def subscriber_views_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Training and holdout mse, rmse and r2 of the tuned views model, and its grid point."""
    fit = _tuned(spark, sf_dir, "views")
    reg, l1 = fit["tuning"].best_params
    parts = []
    for scope in ("train", "holdout"):
        parts.append(regression_metrics(scored_views(fit[scope], fit["model"])).select(
            F.lit(scope).alias("scope"), "mse", "rmse", "r2", F.lit(reg).alias("reg"),
            F.lit(l1).alias("l1_ratio")))
    return parts[0].unionByName(parts[1])


def subscriber_views_preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The first 50 holdout predictions beside their labels, by customer and day."""
    scored = subscriber_views_tuned(spark, sf_dir)
    return scored.orderBy("customer_id", "observation_date", "label", "prediction").limit(50)


def views_tuning_grid(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validation r2 of each of the 18 grid points of the views tuning; the winner flagged."""
    return grid_table(spark, _tuned(spark, sf_dir, "views")["tuning"])


def scored_churn_holdout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Held-out observations with label, prediction and the chance that nothing is watched."""
    fit = _tuned(spark, sf_dir, "churn")
    scored = scored_churn(fit["holdout"], fit["model"])
    return scored.select("customer_id", "observation_date", F.col("label").cast("int"),
                         F.col("prediction").cast("int"), "probability")


def subscriber_churn_tuned(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Held-out observations classified by the tuned logistic churn model."""
    return scored_churn_holdout(spark, sf_dir)


def subscriber_churn_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Accuracy (train and holdout), recall, precision, confusion counts and grid point."""
    fit = _tuned(spark, sf_dir, "churn")
    reg, l1 = fit["tuning"].best_params
    train_acc = classification_accuracy(scored_churn(fit["train"], fit["model"])).select("accuracy")
    rep = binary_report(scored_churn(fit["holdout"], fit["model"])).crossJoin(
        train_acc.withColumnRenamed("accuracy", "train_accuracy"))
    metrics = [("train_accuracy", F.col("train_accuracy")),
               ("holdout_accuracy", F.col("accuracy")),
               ("holdout_recall", F.col("recall")),
               ("holdout_precision", F.col("precision")),
               ("reg", F.lit(reg)), ("l1_ratio", F.lit(l1)),
               ("tp", F.col("tp")), ("fp", F.col("fp")), ("tn", F.col("tn")), ("fn", F.col("fn"))]
    return rep.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("metric"), v.cast("double").alias("value")) for n, v in metrics])))


def churn_tuning_grid(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validation accuracy of each of the 18 grid points of the churn tuning."""
    return grid_table(spark, _tuned(spark, sf_dir, "churn")["tuning"])


# ---------------------------------------------------------------- summaries

def subscriber_activity_by_country_group(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows, subscribers, active rows, inactive share and mean next views per country group."""
    v = _views(spark, sf_dir)
    active = F.col("is_cancelled") == F.lit(False)
    return (v.groupBy(country_group("country").alias("country_group"))
             .agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                  F.countDistinct("customer_id").cast("bigint").alias("customers"),
                  F.sum(active.cast("bigint")).cast("bigint").alias("active_rows"),
                  F.avg(F.when(active, inactive_flag().cast("double"))).alias("inactive_share"),
                  F.avg(F.when(active, zero_if_null("next_month_views").cast("double")))
                   .alias("mean_next_views"))
             .na.fill(0, ["active_rows"]))


_DUCK_GROUP = """CASE WHEN country IN ('GB', 'US', 'IN', 'UNKNOWN') THEN country
  WHEN country IN ('BE', 'BG', 'CZ', 'DK', 'DE', 'EE', 'IE', 'EL', 'ES', 'FR', 'HR', 'IT', 'CY',
                   'LV', 'LT', 'LU', 'HU', 'MT', 'NL', 'AT', 'PL', 'PT', 'RO', 'SI', 'SK', 'FI',
                   'SE', 'CH', 'IS', 'NO', 'LI', 'EU') THEN 'EUROPE'
  ELSE 'OTHER' END"""

SUBSCRIBER_ACTIVITY_BY_COUNTRY_GROUP_SQL = f"""
SELECT {_DUCK_GROUP} AS country_group, COUNT(*) AS rows, COUNT(DISTINCT customer_id) AS customers,
       COUNT(*) FILTER (WHERE is_cancelled = false) AS active_rows,
       AVG(CASE WHEN COALESCE(next_month_views <= 0, true) THEN 1.0 ELSE 0.0 END)
         FILTER (WHERE is_cancelled = false) AS inactive_share,
       AVG(CAST(COALESCE(next_month_views, 0) AS DOUBLE)) FILTER (WHERE is_cancelled = false)
         AS mean_next_views
FROM chapter_views GROUP BY 1
"""


def churn_rate_by_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Inactivity next month of active rows per raw payment method and rebill period."""
    a = active_rows(_views(spark, sf_dir))
    g = a.groupBy("payment_method_type", "rebill_period_in_months").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.sum(inactive_flag().cast("bigint")).cast("bigint").alias("inactive"))
    return g.withColumn("inactive_share", F.col("inactive") / F.col("rows"))


CHURN_RATE_BY_PLAN_SQL = """
SELECT payment_method_type, rebill_period_in_months, COUNT(*) AS rows,
       SUM(CASE WHEN COALESCE(next_month_views <= 0, true) THEN 1 ELSE 0 END) AS inactive,
       SUM(CASE WHEN COALESCE(next_month_views <= 0, true) THEN 1 ELSE 0 END) / COUNT(*)
         AS inactive_share
FROM chapter_views WHERE is_cancelled = false GROUP BY 1, 2
"""


def monthly_subscriber_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per month of observation: rows, subscribers, cancellations, unknown status, views."""
    v = _views(spark, sf_dir)
    return (v.groupBy(month_start("observation_date").alias("month"))
             .agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                  F.countDistinct("customer_id").cast("bigint").alias("customers"),
                  F.sum(F.coalesce(F.col("is_cancelled").cast("bigint"), F.lit(0)))
                   .cast("bigint").alias("cancelled"),
                  F.sum(F.col("is_cancelled").isNull().cast("bigint")).cast("bigint")
                   .alias("unknown_status"),
                  F.sum(zero_if_null("last_month_views")).cast("bigint").alias("views")))


MONTHLY_SUBSCRIBER_SNAPSHOT_SQL = """
SELECT date_trunc('month', observation_date)::DATE AS month, COUNT(*) AS rows,
       COUNT(DISTINCT customer_id) AS customers,
       COUNT(*) FILTER (WHERE is_cancelled) AS cancelled,
       COUNT(*) FILTER (WHERE is_cancelled IS NULL) AS unknown_status,
       SUM(COALESCE(last_month_views, 0)) AS views
FROM chapter_views GROUP BY 1
"""


def subscriber_top_viewers(spark: SparkSession, sf_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` subscribers with the highest recorded all-time views (ties by id).

    A partial aggregate per subscriber, then a distributed top-k: each task
    keeps only its best ``n`` rows.
    """
    v = _views(spark, sf_dir)
    per = (v.groupBy("customer_id")
            .agg(F.max("all_time_views").alias("max_all_time_views"),
                 F.max("observation_date").alias("last_seen"))
            .filter(F.col("max_all_time_views").isNotNull()))
    top = per.orderBy(F.col("max_all_time_views").desc(), F.col("customer_id").asc()).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(F.col("max_all_time_views").desc(),
                                           F.col("customer_id").asc())).cast("int").alias("rank"),
        "customer_id", F.col("max_all_time_views").cast("int"), "last_seen")


SUBSCRIBER_TOP_VIEWERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY max_all_time_views DESC, customer_id) AS INTEGER) AS rank,
       customer_id, max_all_time_views, last_seen
FROM (SELECT customer_id, MAX(all_time_views) AS max_all_time_views,
             MAX(observation_date) AS last_seen
      FROM chapter_views GROUP BY customer_id HAVING MAX(all_time_views) IS NOT NULL) t
ORDER BY max_all_time_views DESC, customer_id LIMIT 100
"""


def latest_observation_state(views: DataFrame) -> DataFrame:
    """One current-state row per subscriber from any set of observation rows.

    Three aggregation levels, all with map-side combine: distinct rows, then per
    (subscriber, day), then the latest day per subscriber chosen by ``max`` of a
    struct led by the date. A subscriber with a third of all rows therefore never
    lands whole in one task, as a window over the subscriber would.
    """
    distinct = views.groupBy(*views.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_day = distinct.groupBy("customer_id", "observation_date").agg(
        F.sum("_copies").alias("rows_on_last"),
        F.count(F.lit(1)).alias("distinct_on_last"),
        F.max("all_time_views").alias("max_all_time_views"),
        F.max(F.col("is_cancelled").cast("int")).alias("_cancel"))
    latest = per_day.groupBy("customer_id").agg(F.max(F.struct(
        "observation_date", "rows_on_last", "distinct_on_last", "max_all_time_views",
        "_cancel")).alias("s"))
    return latest.select(
        "customer_id", F.col("s.observation_date").alias("last_seen"),
        F.col("s.rows_on_last").cast("bigint").alias("rows_on_last"),
        F.col("s.distinct_on_last").cast("bigint").alias("distinct_on_last"),
        F.col("s.max_all_time_views").cast("int").alias("max_all_time_views"),
        (F.col("s._cancel") == 1).alias("cancelled_on_last"))


def subscriber_latest_observation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Latest observation day per subscriber and what was recorded on it, written as a table."""
    return replace_table(latest_observation_state(_views(spark, sf_dir)),
                         table_folder(spark, "subscriber_latest_observation", sf_dir))


SUBSCRIBER_LATEST_OBSERVATION_SQL = """
WITH last AS (SELECT customer_id, MAX(observation_date) AS d FROM chapter_views GROUP BY 1),
on_last AS (SELECT v.* FROM chapter_views v JOIN last l
            ON v.customer_id = l.customer_id AND v.observation_date = l.d)
SELECT customer_id, MAX(observation_date) AS last_seen, COUNT(*) AS rows_on_last,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM on_last o2
                              WHERE o2.customer_id = o.customer_id)) AS distinct_on_last,
       MAX(all_time_views) AS max_all_time_views,
       CASE WHEN BOOL_OR(is_cancelled) THEN true
            WHEN COUNT(is_cancelled) > 0 THEN false END AS cancelled_on_last
FROM on_last o GROUP BY customer_id
"""


def distinct_subscribers_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exact rows and HyperLogLog++ distinct subscribers (1% target error) per group."""
    v = _views(spark, sf_dir)
    return (v.groupBy(country_group("country").alias("country_group"))
             .agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                  F.approx_count_distinct("customer_id", 0.01).cast("bigint")
                   .alias("customers_approx")))


def dedupe_chapter_views(views: DataFrame, path: str) -> DataFrame:
    """Write each distinct observation row once to ``path`` and return the table."""
    dedupe_rows(views).write.mode("overwrite").parquet(path)
    return views.sparkSession.read.parquet(path)


def chapter_views_dedupe(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The observations with rows sent twice removed, written as a table."""
    from tabml.session import run_folder
    return dedupe_chapter_views(_views(spark, sf_dir), run_folder(spark, "chapter_views_dedupe"))


CHAPTER_VIEWS_DEDUPE_SQL = "SELECT DISTINCT * FROM chapter_views"
