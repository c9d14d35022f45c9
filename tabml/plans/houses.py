"""House sales: which columns move with price, and what will a house sell for?

Profiling jobs (describe, correlations), a repeatable split keyed on the house
id, category dictionaries and one-hot encodings, and a tuned elastic-net price
model with its reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.functions.columns import keyed_unit, month_start, ratio, sale_day
from tabml.operators.features import (dictionary_labels, encoding_stages,
                                      frequency_dictionary, one_hot_arrays)
from tabml.operators.metrics import regression_metrics
from tabml.operators.models import fit_elastic_net, linear_estimator, model_coefficients
from tabml.operators.prepare import dedupe_rows, keyed_split, set_aside_nulls
from tabml.operators.ranks import exact_medians
from tabml.operators.stats import (approx_quantiles, correlation_matrix, describe_columns,
                                   describe_fields, gram_correlations, target_correlations)
from tabml.operators.tuning import grid_table, param_grid, r2_score, tune
from tabml.plans.common import cached, table

NUMERIC_COLUMNS = [
    "id", "price", "bedrooms", "bathrooms", "sqft_living", "sqft_lot", "floors",
    "waterfront", "view", "condition", "grade", "sqft_above", "sqft_basement", "yr_built",
    "yr_renovated", "zipcode", "lat", "long", "sqft_living15", "sqft_lot15",
]
CATEGORY_COLUMNS = ["condition", "grade", "zipcode"]

# Columns the profile drops before correlating with price ('lang' does not exist).
PROFILE_FIRST_DROP = ["id", "date", "waterfront", "view", "condition", "grade",
                      "yr_renovated", "zipcode", "lat", "lang"]
# Columns the profile drops before correlating every pair.
PROFILE_SECOND_DROP = ["sqft_lot", "sqft_lot15", "yr_built", "sqft_living15"]

SPLIT_SEED = 42
TRAIN_SHARE = 0.8

PRICE_NUMERIC = ["bedrooms", "bathrooms", "sqft_living", "sqft_above_percentage", "floors"]
PRICE_AFTER = ["waterfront"]
PRICE_REGS = [0.01, 0.1, 0.5]
PRICE_L1 = [0.0, 0.5, 1.0]


def _sales(spark, sf_dir):
    return table(spark, sf_dir, "house_sales")


def _sql_list(names):
    return ", ".join(f"'{n}'" for n in names)


# ---------------------------------------------------------------- profiling

def house_above_ratio(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Share of living area above ground per sale; NULL for a missing or zero divisor."""
    s = _sales(spark, sf_dir)
    return s.select("id", "date", "sqft_above", "sqft_living",
                    ratio("sqft_above", "sqft_living").alias("sqft_above_percentage"))


HOUSE_ABOVE_RATIO_SQL = """
SELECT id, date, sqft_above, sqft_living,
       CASE WHEN sqft_living = 0 THEN NULL
            ELSE CAST(sqft_above AS DOUBLE) / sqft_living END AS sqft_above_percentage
FROM house_sales
"""


def house_describe(spark: SparkSession, sf_dir: str) -> DataFrame:
    """count, mean, sample stddev, min and max of every numeric column, in one scan."""
    return describe_columns(_sales(spark, sf_dir), NUMERIC_COLUMNS)


HOUSE_DESCRIBE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", COUNT({c}) AS count, AVG(CAST({c} AS DOUBLE)) AS mean, "
    f"STDDEV_SAMP(CAST({c} AS DOUBLE)) AS stddev, CAST(MIN({c}) AS DOUBLE) AS min, "
    f"CAST(MAX({c}) AS DOUBLE) AS max FROM house_sales"
    for c in NUMERIC_COLUMNS)


def _pair_sql(a, b, source, nulls):
    if nulls == "zero":
        xa, xb = f"COALESCE(CAST({a} AS DOUBLE), 0)", f"COALESCE(CAST({b} AS DOUBLE), 0)"
        cond = "TRUE"
    else:
        xa, xb = f"CAST({a} AS DOUBLE)", f"CAST({b} AS DOUBLE)"
        cond = f"{a} IS NOT NULL AND {b} IS NOT NULL"
    if a == b:
        corr = f"CASE WHEN STDDEV_SAMP({xa}) > 0 THEN 1.0 END"
    else:
        corr = (f"GREATEST(-1.0, LEAST(1.0, COVAR_SAMP({xa}, {xb}) / "
                f"NULLIF(STDDEV_SAMP({xa}) * STDDEV_SAMP({xb}), 0)))")
    return corr, cond, source


def _corr_sql(pairs, source, nulls, extra_select="", with_count=False):
    parts = []
    for a, b in pairs:
        corr, cond, src = _pair_sql(a, b, source, nulls)
        n = f", COUNT(*) AS n" if with_count else ""
        parts.append(f"SELECT {extra_select}'{a}' AS column_a, '{b}' AS column_b, "
                     f"{corr} AS corr{n} FROM {src} WHERE {cond}")
    return "\nUNION ALL\n".join(parts)


def house_price_correlations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pearson correlation of price with each other numeric column, NULLs skipped pairwise."""
    cols = [c for c in NUMERIC_COLUMNS if c != "price"]
    out = target_correlations(_sales(spark, sf_dir), "price", cols, nulls="pairwise",
                              with_count=True)
    return out.select(F.col("column_b").alias("column"), "corr", "n")


HOUSE_PRICE_CORRELATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", GREATEST(-1.0, LEAST(1.0, COVAR_SAMP(price, CAST({c} AS DOUBLE))"
    f" / NULLIF(STDDEV_SAMP(price) * STDDEV_SAMP(CAST({c} AS DOUBLE)), 0))) AS corr, "
    f"COUNT(*) AS n FROM house_sales WHERE {c} IS NOT NULL"
    for c in NUMERIC_COLUMNS if c != "price")


def house_correlation_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Correlation of every ordered pair of the 20 numeric columns (400 rows), pairwise."""
    return correlation_matrix(_sales(spark, sf_dir), NUMERIC_COLUMNS, nulls="pairwise")


HOUSE_CORRELATION_MATRIX_SQL = _corr_sql(
    [(a, b) for a in NUMERIC_COLUMNS for b in NUMERIC_COLUMNS], "house_sales", "pairwise")


def profile_columns(columns, first_drop=PROFILE_FIRST_DROP, second_drop=PROFILE_SECOND_DROP):
    """The columns kept by each profile stage, in table order."""
    stage1 = [c for c in columns if c not in set(first_drop)]
    stage2 = [c for c in stage1 if c not in set(second_drop)]
    return stage1, stage2


def house_fields_profile(spark: SparkSession, sf_dir: str,
                         first_drop=PROFILE_FIRST_DROP,
                         second_drop=PROFILE_SECOND_DROP) -> DataFrame:
    """Two-stage correlation profile with NULL counted as 0.

    Stage 'price': price against each column left after the first drop list.
    Stage 'pairs': every ordered pair left after the second drop list. Both
    stages are computed by one aggregate over one scan.
    """
    sales = _sales(spark, sf_dir)
    stage1, stage2 = profile_columns(sales.columns, first_drop, second_drop)
    pairs = [("price", c) for c in stage1] + [(a, b) for a in stage2 for b in stage2]
    tags = ["price"] * len(stage1) + ["pairs"] * (len(stage2) ** 2)
    return gram_correlations(sales.drop(*first_drop), pairs, nulls="zero", tags=tags)


_PROFILE_STAGE1, _PROFILE_STAGE2 = profile_columns(["id", "date"] + NUMERIC_COLUMNS[1:])
HOUSE_FIELDS_PROFILE_SQL = (
    _corr_sql([("price", c) for c in _PROFILE_STAGE1], "house_sales", "zero", "'price' AS stage, ")
    + "\nUNION ALL\n"
    + _corr_sql([(a, b) for a in _PROFILE_STAGE2 for b in _PROFILE_STAGE2], "house_sales",
                "zero", "'pairs' AS stage, "))


def house_fields_describe(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The describe step of the profile: every column, text included, in one scan."""
    return describe_fields(_sales(spark, sf_dir))


HOUSE_FIELDS_DESCRIBE_SQL = f"""
SELECT *, CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text
FROM ({HOUSE_DESCRIBE_SQL}) d
UNION ALL
SELECT 'date', COUNT(date), NULL, NULL, NULL, NULL, MIN(date), MAX(date) FROM house_sales
"""


# ---------------------------------------------------------------- keyed split

def house_keyed_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Side of each house by md5('42:' || id): 'train' when u < 0.8, else 'holdout'."""
    s = _sales(spark, sf_dir)
    counted = s.groupBy("id").agg(F.count(F.lit(1)).cast("bigint").alias("sales"))
    u = keyed_unit("id", SPLIT_SEED)
    return counted.select(
        "id", u.alias("u"),
        F.when(u < TRAIN_SHARE, F.lit("train")).otherwise(F.lit("holdout")).alias("side"),
        "sales")


_DUCK_U = "CAST(('0x' || substr(md5('42:' || CAST(id AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0"

HOUSE_KEYED_SPLIT_SQL = f"""
SELECT id, {_DUCK_U} AS u,
       CASE WHEN {_DUCK_U} < 0.8 THEN 'train' ELSE 'holdout' END AS side,
       COUNT(*) AS sales
FROM house_sales GROUP BY id
"""


def _side(u):
    return F.when(u < TRAIN_SHARE, F.lit("train")).otherwise(F.lit("holdout"))


def house_split_balance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows, houses and mean price on each side of the keyed split."""
    s = _sales(spark, sf_dir).withColumn("side", _side(keyed_unit("id", SPLIT_SEED)))
    return s.groupBy("side").agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                                 F.countDistinct("id").cast("bigint").alias("houses"),
                                 F.avg("price").alias("mean_price"))


HOUSE_SPLIT_BALANCE_SQL = f"""
SELECT CASE WHEN {_DUCK_U} < 0.8 THEN 'train' ELSE 'holdout' END AS side,
       COUNT(*) AS rows, COUNT(DISTINCT id) AS houses, AVG(price) AS mean_price
FROM house_sales GROUP BY 1
"""


def house_unseen_holdout_categories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Category values met in holdout rows and in no training row, per column.

    One unpivot and one aggregate: no join, so no side is broadcast or skewed.
    """
    s = _sales(spark, sf_dir).withColumn("holdout", keyed_unit("id", SPLIT_SEED) >= TRAIN_SHARE)
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
        for c in CATEGORY_COLUMNS]))
    long = s.select("holdout", pairs.alias("p")).select("holdout", "p.column", "p.value")
    agg = (long.filter(F.col("value").isNotNull()).groupBy("column", "value")
               .agg(F.sum(F.col("holdout").cast("bigint")).alias("holdout_rows"),
                    F.sum((~F.col("holdout")).cast("bigint")).alias("train_rows")))
    return (agg.filter((F.col("train_rows") == 0) & (F.col("holdout_rows") > 0))
               .select("column", "value", F.col("holdout_rows").cast("bigint")))


HOUSE_UNSEEN_HOLDOUT_CATEGORIES_SQL = "\nUNION ALL\n".join(f"""
SELECT '{c}' AS "column", CAST({c} AS VARCHAR) AS value,
       SUM(CASE WHEN {_DUCK_U} >= 0.8 THEN 1 ELSE 0 END) AS holdout_rows
FROM house_sales WHERE {c} IS NOT NULL GROUP BY {c}
HAVING SUM(CASE WHEN {_DUCK_U} < 0.8 THEN 1 ELSE 0 END) = 0
   AND SUM(CASE WHEN {_DUCK_U} >= 0.8 THEN 1 ELSE 0 END) > 0""" for c in CATEGORY_COLUMNS)


# ---------------------------------------------------------------- dictionaries

def house_category_indexes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Dictionaries of condition, grade and zipcode (text values, ranked by frequency)."""
    d = frequency_dictionary(_sales(spark, sf_dir), CATEGORY_COLUMNS)
    return d.select("column", "value", F.col("rows").cast("bigint"), "index")


HOUSE_CATEGORY_INDEXES_SQL = """
SELECT "column", value, rows,
       CAST(row_number() OVER (PARTITION BY "column" ORDER BY rows DESC, value) - 1 AS DOUBLE)
         AS index
FROM (
  SELECT 'condition' AS "column", CAST(condition AS VARCHAR) AS value, COUNT(*) AS rows
  FROM house_sales WHERE condition IS NOT NULL GROUP BY 2
  UNION ALL
  SELECT 'grade', CAST(grade AS VARCHAR), COUNT(*) FROM house_sales
  WHERE grade IS NOT NULL GROUP BY 2
  UNION ALL
  SELECT 'zipcode', CAST(zipcode AS VARCHAR), COUNT(*) FROM house_sales
  WHERE zipcode IS NOT NULL GROUP BY 2
) t
"""


def house_one_hot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One-hot arrays (k-1 wide, least frequent value all zeros) per category column."""
    s = _sales(spark, sf_dir).select("id", "date", *CATEGORY_COLUMNS)
    return one_hot_arrays(s, CATEGORY_COLUMNS).select(
        "id", "date", "condition_vec", "grade_vec", "zipcode_vec")


def _one_hot_sql(c):
    return f"""(SELECT CAST({c} AS VARCHAR) AS value,
         row_number() OVER (ORDER BY COUNT(*) DESC, CAST({c} AS VARCHAR)) - 1 AS idx,
         COUNT(*) OVER () AS k
       FROM house_sales WHERE {c} IS NOT NULL GROUP BY {c})"""


HOUSE_ONE_HOT_SQL = f"""
SELECT s.id, s.date,
  CASE WHEN s.condition IS NOT NULL THEN
    list_transform(range(c.k - 1), lambda i: CASE WHEN i = c.idx THEN 1.0 ELSE 0.0 END) END
    AS condition_vec,
  CASE WHEN s.grade IS NOT NULL THEN
    list_transform(range(g.k - 1), lambda i: CASE WHEN i = g.idx THEN 1.0 ELSE 0.0 END) END
    AS grade_vec,
  CASE WHEN s.zipcode IS NOT NULL THEN
    list_transform(range(z.k - 1), lambda i: CASE WHEN i = z.idx THEN 1.0 ELSE 0.0 END) END
    AS zipcode_vec
FROM house_sales s
LEFT JOIN {_one_hot_sql('condition')} c ON CAST(s.condition AS VARCHAR) = c.value
LEFT JOIN {_one_hot_sql('grade')} g ON CAST(s.grade AS VARCHAR) = g.value
LEFT JOIN {_one_hot_sql('zipcode')} z ON CAST(s.zipcode AS VARCHAR) = z.value
"""


# ---------------------------------------------------------------- aggregates

def _sales_once(spark, sf_dir):
    """Sales with copies removed: rows equal in (id, date) are copies."""
    return _sales(spark, sf_dir).dropDuplicates(["id", "date"])


def _with_medians(means: DataFrame, sales: DataFrame, by: str) -> DataFrame:
    """``means`` (one row per value of ``by``, NULL included) with the exact median price of each."""
    medians = exact_medians(sales, [by], "price").select(F.col(by).alias("_by"), F.col("median").alias("median_price"))
    return means.join(medians, means[by].eqNullSafe(medians["_by"]))


def house_monthly_price_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sales, exact median and mean price per calendar month of sale."""
    s = _sales_once(spark, sf_dir).select(month_start(sale_day("date")).alias("month"), "price")
    means = s.groupBy("month").agg(F.count(F.lit(1)).alias("sales"), F.avg("price").alias("mean_price"))
    return _with_medians(means, s, "month").select("month", "sales", "median_price", "mean_price")


HOUSE_MONTHLY_PRICE_TREND_SQL = """
SELECT date_trunc('month', strptime(substr(date, 1, 8), '%Y%m%d'))::DATE AS month,
       COUNT(*) AS sales, MEDIAN(price) AS median_price, AVG(price) AS mean_price
FROM (SELECT DISTINCT ON (id, date) * FROM house_sales) s GROUP BY 1
"""


def house_zipcode_prices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per zipcode: sales, houses, exact median price and mean price per square foot."""
    s = _sales_once(spark, sf_dir)
    per_sqft = F.when(F.col("sqft_living") > 0, F.col("price") / F.col("sqft_living"))
    means = s.groupBy("zipcode").agg(F.count(F.lit(1)).alias("sales"), F.countDistinct("id").alias("houses"),
                                     F.avg(per_sqft).alias("mean_price_per_sqft"))
    return _with_medians(means, s, "zipcode").select("zipcode", "sales", "houses", "median_price", "mean_price_per_sqft")


HOUSE_ZIPCODE_PRICES_SQL = """
SELECT zipcode, COUNT(*) AS sales, COUNT(DISTINCT id) AS houses, MEDIAN(price) AS median_price,
       AVG(CASE WHEN sqft_living > 0 THEN price / sqft_living END) AS mean_price_per_sqft
FROM (SELECT DISTINCT ON (id, date) * FROM house_sales) s GROUP BY zipcode
"""


def house_price_quantiles_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate quartiles of price per zipcode from mergeable sketches."""
    q = approx_quantiles(_sales(spark, sf_dir), ["zipcode"], "price", [0.25, 0.5, 0.75])
    return q.select("zipcode", F.col("_n").cast("bigint").alias("sales"),
                    F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p75"))


def house_resales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Houses sold on two or more dates: first and last sale and the price change."""
    s = _sales_once(spark, sf_dir)
    g = s.groupBy("id").agg(
        F.count(F.lit(1)).cast("bigint").alias("sales"),
        F.min(F.struct("date", "price")).alias("first"),
        F.max(F.struct("date", "price")).alias("last"))
    return g.filter(F.col("sales") >= 2).select(
        "id", "sales", F.col("first.date").alias("first_date"),
        F.col("last.date").alias("last_date"), F.col("first.price").alias("first_price"),
        F.col("last.price").alias("last_price"),
        (F.try_divide(F.col("last.price"), F.col("first.price")) - 1).alias("change"))


HOUSE_RESALES_SQL = """
SELECT id, COUNT(*) AS sales, MIN(date) AS first_date, MAX(date) AS last_date,
       arg_min(price, date) AS first_price, arg_max(price, date) AS last_price,
       arg_max(price, date) / arg_min(price, date) - 1 AS change
FROM (SELECT DISTINCT ON (id, date) * FROM house_sales) s
GROUP BY id HAVING COUNT(*) >= 2
"""


def dedupe_house_sales(sales: DataFrame, path: str, spark: SparkSession) -> DataFrame:
    """Write each distinct sale row once to ``path`` and return the written table."""
    dedupe_rows(sales).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def house_sales_dedupe(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The export with rows sent twice removed, written as a table and read back."""
    from tabml.session import run_folder
    return dedupe_house_sales(_sales(spark, sf_dir), run_folder(spark, "house_sales_dedupe"),
                              spark)


HOUSE_SALES_DEDUPE_SQL = "SELECT DISTINCT * FROM house_sales"


# ---------------------------------------------------------------- price model

def price_rows(sales: DataFrame):
    """(used, set_aside): the ratio feature derived, rows with a NULL feature set aside."""
    s = sales.withColumn("sqft_above_percentage", ratio("sqft_above", "sqft_living"))
    needed = PRICE_NUMERIC + CATEGORY_COLUMNS + PRICE_AFTER
    kept, aside = set_aside_nulls(s, needed)
    used = kept.select("id", "date", F.col("price").alias("label"), *needed)
    return used, aside


def house_elastic_net_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Elastic net (lambda 0.1, L1 share 0.5) of price on the numeric house features."""
    from pyspark.ml.feature import VectorAssembler
    used, _ = price_rows(_sales(spark, sf_dir))
    feats = PRICE_NUMERIC + PRICE_AFTER
    data = VectorAssembler(inputCols=feats, outputCol="features").transform(used)
    model = fit_elastic_net(data, 0.1, 0.5)
    return model_coefficients(spark, model, feats)


def fit_price_model(train: DataFrame, handle_invalid: str = "skip", seed: int = 43,
                    parallelism: int = 4):
    """Fit dictionaries on ``train``, tune the 3 x 3 grid on an inner keyed split
    (by house id, so resales stay together) and refit the winner on ``train``."""
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import VectorAssembler
    vec = [f"{c}__vec" for c in CATEGORY_COLUMNS]
    stages = encoding_stages(CATEGORY_COLUMNS, [], handle_invalid=handle_invalid)[:-1]
    stages.append(VectorAssembler(inputCols=PRICE_NUMERIC + vec + PRICE_AFTER,
                                  outputCol="features", handleInvalid="error"))
    encoder = Pipeline(stages=stages).fit(train)
    encoded = encoder.transform(train).select("id", "date", "label", "features", *CATEGORY_COLUMNS,
                                              *[f"{c}__idx" for c in CATEGORY_COLUMNS])
    result = tune(lambda r, a: linear_estimator(r, a), param_grid(PRICE_REGS, PRICE_L1),
                  encoded, score=r2_score, seed=seed, train_share=TRAIN_SHARE,
                  split_cols=["id"], parallelism=parallelism)
    names = list(PRICE_NUMERIC)
    keep = handle_invalid == "keep"
    for c, labels in zip(CATEGORY_COLUMNS, dictionary_labels(encoder)):
        names.extend(f"{c}={v}" for v in (labels if keep else labels[:-1]))
    names.extend(PRICE_AFTER)
    return {"encoder": encoder, "tuning": result, "names": names, "encoded_train": encoded}


def _tuned(spark, sf_dir):
    def build():
        used, aside = price_rows(_sales(spark, sf_dir))
        train, holdout = keyed_split(used, "id", SPLIT_SEED, TRAIN_SHARE)
        fit = fit_price_model(train)
        fit.update({"train": train, "holdout": holdout, "set_aside": aside})
        return fit
    return cached(spark, ("house_price", sf_dir), build, "house_sales")


def _price_scored_holdout(fit):
    model = fit["tuning"].best_model
    return model.transform(fit["encoder"].transform(fit["holdout"]))


def house_price_tuned(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Held-out sales scored by the tuned, refitted price model (unseen categories set aside)."""
    scored = _price_scored_holdout(_tuned(spark, sf_dir))
    return scored.select("id", "date", F.col("label").cast("double"),
                         F.col("prediction").cast("double"))


def house_price_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Training and holdout mse, rmse and r2 of the tuned model, with the winning grid point."""
    fit = _tuned(spark, sf_dir)
    reg, l1 = fit["tuning"].best_params
    model = fit["tuning"].best_model
    train_scored = model.transform(fit["encoded_train"])
    parts = []
    for scope, scored in (("train", train_scored), ("holdout", _price_scored_holdout(fit))):
        parts.append(regression_metrics(scored).select(
            F.lit(scope).alias("scope"), "mse", "rmse", "r2",
            F.lit(reg).alias("reg"), F.lit(l1).alias("l1_ratio")))
    return parts[0].unionByName(parts[1])


def house_price_coefficients(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Coefficients of the refitted price model, one per feature position, and the intercept."""
    fit = _tuned(spark, sf_dir)
    names = fit["names"]
    coefs = model_coefficients(spark, fit["tuning"].best_model, names)
    order = {n: i for i, n in enumerate(names + ["intercept"])}
    pos = F.create_map(*[x for n, i in order.items() for x in (F.lit(n), F.lit(i))])
    return coefs.select(pos[F.col("feature")].alias("position"), "feature", "coefficient")


def house_price_grid(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validation r2 of every grid point of the price tuning, the winner flagged."""
    return grid_table(spark, _tuned(spark, sf_dir)["tuning"])


NEW_SALES_FROM = "20230101"


def house_price_score_new_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tune and refit on sales before 2023, then score every later sale.

    Dictionaries come from the earlier sales only; a category value they have
    not seen is encoded as all zeros and flagged ``unseen``.
    """
    def build():
        used, _ = price_rows(_sales(spark, sf_dir))
        train = used.filter(F.col("date") < NEW_SALES_FROM)
        later = used.filter(F.col("date") >= NEW_SALES_FROM)
        fit = fit_price_model(train, handle_invalid="keep")
        fit["later"] = later
        return fit
    fit = cached(spark, ("house_price_new_sales", sf_dir), build, "house_sales")
    scored = fit["tuning"].best_model.transform(fit["encoder"].transform(fit["later"]))
    unseen = F.lit(False)
    for c, labels in zip(CATEGORY_COLUMNS, dictionary_labels(fit["encoder"])):
        unseen = unseen | (F.col(f"{c}__idx") >= float(len(labels)))
    return scored.select("id", "date", F.col("label").cast("double"),
                         F.col("prediction").cast("double"), unseen.alias("unseen"))
