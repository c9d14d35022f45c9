"""Free trials: will a trial user pay?

Labels and summaries of the trials, the country legend, feature vectors, and a
depth-3 Gini tree and a 20-tree forest compared on one holdout keyed on the
trial id, with their split rules as tables.
"""

from __future__ import annotations

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from itertools import accumulate

from pyspark.ml import Pipeline
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.functions.columns import country_group, keyed_unit, label_at_least, month_start, register_grouping
from tabml.operators.features import category_text_stage, decode_index, dictionary_labels, frequency_dictionary, index_category
from tabml.operators.models import fit_decision_tree, fit_random_forest, rules_text, tree_estimator, tree_rules
from tabml.operators.prepare import set_aside_nulls
from tabml.operators.stats import deal_by_key
from tabml.plans.common import cached, table

SPLIT_SEED = 42
TRAIN_SHARE = 0.9
RULE_THRESHOLD = 6000
BUCKET_SECONDS = 600
BUCKET_CAP = 36000
FEATURES = ["country_group__idx", "rebill_period", "chapter_access_count", "seconds_watched"]
NEEDED = ["seconds_watched", "rebill_period", "chapter_access_count"]

_DUCK_GROUP = """CASE WHEN country IN ('GB', 'US', 'IN', 'UNKNOWN') THEN country
  WHEN country IN ('BE', 'BG', 'CZ', 'DK', 'DE', 'EE', 'IE', 'EL', 'ES', 'FR', 'HR', 'IT', 'CY',
                   'LV', 'LT', 'LU', 'HU', 'MT', 'NL', 'AT', 'PL', 'PT', 'RO', 'SI', 'SK', 'FI',
                   'SE', 'CH', 'IS', 'NO', 'LI', 'EU') THEN 'EUROPE'
  ELSE 'OTHER' END"""


def _trials(spark, sf_dir):
    return table(spark, sf_dir, "free_trials")


def _trials_once(spark, sf_dir):
    """Trials with copies removed: rows equal in trial_id are copies."""
    return _trials(spark, sf_dir).dropDuplicates(["trial_id"])


def paid(c="payments_made"):
    return F.coalesce(F.col(c) >= 1, F.lit(False))


# ---------------------------------------------------------------- labels and summaries

def trial_paid_label(spark: SparkSession, sf_dir: str) -> DataFrame:
    """label 1 when at least one payment followed the trial, else 0 (NULL gives 0)."""
    t = _trials(spark, sf_dir)
    return t.select("trial_id", "payments_made", label_at_least("payments_made").alias("label"))


TRIAL_PAID_LABEL_SQL = """
SELECT trial_id, payments_made, CASE WHEN payments_made >= 1 THEN 1 ELSE 0 END AS label
FROM free_trials
"""


def _conversion_aggs():
    return [F.count(F.lit(1)).cast("bigint").alias("trials"),
            F.sum(paid().cast("bigint")).cast("bigint").alias("converted")]


def trial_daily_signups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trials and conversions per UTC day of trial start; copies count once."""
    t = _trials_once(spark, sf_dir)
    day = F.to_date(F.to_utc_timestamp(F.col("started_at"), F.current_timezone()))
    g = t.groupBy(day.alias("day")).agg(*_conversion_aggs())
    return g.withColumn("conversion_rate", F.col("converted") / F.col("trials"))


TRIAL_DAILY_SIGNUPS_SQL = """
SELECT CAST(timezone('UTC', started_at) AS DATE) AS day, COUNT(*) AS trials,
       COUNT(*) FILTER (WHERE payments_made >= 1) AS converted,
       COUNT(*) FILTER (WHERE payments_made >= 1) / COUNT(*) AS conversion_rate
FROM (SELECT DISTINCT ON (trial_id) * FROM free_trials) t GROUP BY 1
"""


def trial_conversion_by_country_group(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Conversion rate and mean watch time per country group; copies count once."""
    t = _trials_once(spark, sf_dir)
    g = t.groupBy(country_group("country").alias("country_group")).agg(
        *_conversion_aggs(), F.avg(F.col("seconds_watched").cast("double")).alias("mean_seconds"))
    return g.select("country_group", "trials", "converted",
                    (F.col("converted") / F.col("trials")).alias("conversion_rate"),
                    "mean_seconds")


TRIAL_CONVERSION_BY_COUNTRY_GROUP_SQL = f"""
SELECT {_DUCK_GROUP} AS country_group, COUNT(*) AS trials,
       COUNT(*) FILTER (WHERE payments_made >= 1) AS converted,
       COUNT(*) FILTER (WHERE payments_made >= 1) / COUNT(*) AS conversion_rate,
       AVG(CAST(seconds_watched AS DOUBLE)) AS mean_seconds
FROM (SELECT DISTINCT ON (trial_id) * FROM free_trials) t GROUP BY 1
"""


def trial_engagement_buckets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Conversion per ten-minute band of watch time; 36000 s and above share one band."""
    t = _trials_once(spark, sf_dir)
    bucket = F.least(F.floor(F.col("seconds_watched") / BUCKET_SECONDS) * BUCKET_SECONDS,
                     F.lit(BUCKET_CAP)).cast("int")
    g = t.groupBy(bucket.alias("bucket")).agg(*_conversion_aggs())
    return g.withColumn("conversion_rate", F.col("converted") / F.col("trials"))


TRIAL_ENGAGEMENT_BUCKETS_SQL = """
SELECT CAST(LEAST(floor(seconds_watched / 600) * 600, 36000) AS INTEGER) AS bucket,
       COUNT(*) AS trials, COUNT(*) FILTER (WHERE payments_made >= 1) AS converted,
       COUNT(*) FILTER (WHERE payments_made >= 1) / COUNT(*) AS conversion_rate
FROM (SELECT DISTINCT ON (trial_id) * FROM free_trials) t GROUP BY 1
"""


def trial_rule_accuracy(spark: SparkSession, sf_dir: str,
                        threshold: int = RULE_THRESHOLD) -> DataFrame:
    """Accuracy of 'pays when more than ``threshold`` seconds were watched'."""
    t = _trials(spark, sf_dir)
    y = paid().cast("double")
    p = F.coalesce(F.col("seconds_watched") > threshold, F.lit(False)).cast("double")
    out = t.agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                F.avg((y == p).cast("double")).alias("accuracy"),
                F.avg(y).alias("positive_share"))
    return out.withColumn("majority_share",
                          F.greatest(F.col("positive_share"), 1 - F.col("positive_share")))


TRIAL_RULE_ACCURACY_SQL = """
WITH r AS (SELECT CASE WHEN payments_made >= 1 THEN 1.0 ELSE 0.0 END AS y,
                  CASE WHEN seconds_watched > 6000 THEN 1.0 ELSE 0.0 END AS p FROM free_trials)
SELECT COUNT(*) AS rows, AVG(CASE WHEN y = p THEN 1.0 ELSE 0.0 END) AS accuracy,
       AVG(y) AS positive_share, GREATEST(AVG(y), 1 - AVG(y)) AS majority_share
FROM r
"""


def trial_seconds_median_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per rebill period: exact counts and an approximate median of watch time, in one pass."""
    t = _trials(spark, sf_dir)
    return t.groupBy("rebill_period").agg(
        F.count(F.lit(1)).cast("bigint").alias("trials"),
        F.count("seconds_watched").cast("bigint").alias("watched"),
        F.percentile_approx("seconds_watched", 0.5, 10000).cast("int").alias("median_seconds"))


def trial_country_legend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each country group with its trial count and frequency-ranked category index."""
    t = _trials(spark, sf_dir).select(country_group("country").alias("country_group"))
    d = frequency_dictionary(t, ["country_group"])
    return d.select(F.col("index").alias("countryIndex"), "value",
                    F.col("rows").cast("bigint").alias("trials"))


TRIAL_COUNTRY_LEGEND_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY trials DESC, value) - 1 AS DOUBLE) AS countryIndex,
       value, trials
FROM (SELECT {_DUCK_GROUP} AS value, COUNT(*) AS trials FROM free_trials GROUP BY 1) t
"""


def trial_country_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each trial's country group, by the grouping rule registered as a SQL function."""
    rule = register_grouping(spark, "country_group")
    return _trials(spark, sf_dir).selectExpr("trial_id", "country", f"{rule}(country) AS country_group")


TRIAL_COUNTRY_GROUPS_SQL = f"SELECT trial_id, country, {_DUCK_GROUP} AS country_group FROM free_trials"


def trial_decoded_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each trial's category index, and the country group that the index stands for."""
    t = _trials(spark, sf_dir).select("trial_id", country_group("country").alias("country_group"))
    _, indexed = index_category(t, "country_group", "country_index")
    return decode_index(indexed, "country_index", "decoded").select("trial_id", "country_index", "decoded")


TRIAL_DECODED_GROUPS_SQL = f"""
SELECT trial_id, countryIndex AS country_index, value AS decoded
FROM free_trials JOIN ({TRIAL_COUNTRY_LEGEND_SQL}) d ON value = {_DUCK_GROUP}
"""


# ---------------------------------------------------------------- model inputs

def prepared_trials(trials: DataFrame, *others: str):
    """(kept, set_aside): label and country group derived; rows with a NULL
    feature (watch time, rebill period, chapters) set aside. ``others`` are kept too."""
    t = trials.select("trial_id", label_at_least("payments_made").alias("label"),
                      country_group("country").alias("country_group"), "rebill_period",
                      "chapter_access_count", "seconds_watched", *others)
    return set_aside_nulls(t, NEEDED)


def feature_pipeline(handle_invalid: str = "error") -> Pipeline:
    """Index the country group (nominal metadata kept for categorical splits) and
    assemble [group index, rebill period, chapters, seconds watched]. With ``handle_invalid``
    'keep', groups unseen when fitting share an index of their own."""
    return Pipeline(stages=[
        category_text_stage(["country_group"]),
        StringIndexer(inputCol="country_group__txt", outputCol="country_group__idx",
                      stringOrderType="frequencyDesc", handleInvalid=handle_invalid),
        VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="error"),
    ])


def trial_feature_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label and [group index, rebill period, chapters, seconds] of each kept trial."""
    kept, _ = prepared_trials(_trials(spark, sf_dir))
    enc = feature_pipeline().fit(kept)
    return enc.transform(kept).select("trial_id", F.col("label").cast("int"),
                                      vector_to_array("features").alias("features"))


TRIAL_FEATURE_VECTORS_SQL = f"""
WITH k AS (SELECT trial_id, CASE WHEN payments_made >= 1 THEN 1 ELSE 0 END AS label,
                  {_DUCK_GROUP} AS g, rebill_period, chapter_access_count, seconds_watched
           FROM free_trials
           WHERE seconds_watched IS NOT NULL AND rebill_period IS NOT NULL
             AND chapter_access_count IS NOT NULL),
d AS (SELECT g, row_number() OVER (ORDER BY COUNT(*) DESC, g) - 1 AS idx FROM k GROUP BY g)
SELECT k.trial_id, k.label,
       [CAST(d.idx AS DOUBLE), CAST(k.rebill_period AS DOUBLE),
        CAST(k.chapter_access_count AS DOUBLE), CAST(k.seconds_watched AS DOUBLE)] AS features
FROM k JOIN d ON k.g = d.g
"""


# ---------------------------------------------------------------- models

def _models(spark, sf_dir):
    def build():
        kept, aside = prepared_trials(_trials(spark, sf_dir))
        enc = feature_pipeline().fit(kept)
        encoded = enc.transform(kept).select("trial_id", "label", "features")
        u = keyed_unit("trial_id", SPLIT_SEED)
        train = deal_by_key(encoded.filter(u < TRAIN_SHARE), "trial_id").persist()
        holdout = encoded.filter(u >= TRAIN_SHARE)
        try:
            tree = fit_decision_tree(train, max_depth=3, seed=SPLIT_SEED)
            forest = fit_random_forest(train, max_depth=3, num_trees=20, seed=SPLIT_SEED)
        finally:
            train.unpersist()
        return {"encoder": enc, "tree": tree, "forest": forest, "train": encoded.filter(
            u < TRAIN_SHARE), "holdout": holdout, "kept": kept, "set_aside": aside}
    return cached(spark, ("trial_models", sf_dir), build, "free_trials")


def _both_predictions(fit, rows):
    tree = fit["tree"].transform(rows).select(
        "trial_id", "label", F.col("prediction").cast("int").alias("tree_prediction"),
        "features")
    return fit["forest"].transform(tree).select(
        "trial_id", F.col("label").cast("int"), "tree_prediction",
        F.col("prediction").cast("int").alias("forest_prediction"))


def trial_conversion_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Held-out trials with the tree's and the forest's 0/1 predictions."""
    fit = _models(spark, sf_dir)
    return _both_predictions(fit, fit["holdout"])


def trial_conversion_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tree and forest accuracy on the shared holdout, split sizes, majority share."""
    fit = _models(spark, sf_dir)
    scored = _both_predictions(fit, fit["holdout"])
    y = F.col("label").cast("double")
    h = scored.agg(
        F.avg((F.col("tree_prediction") == F.col("label")).cast("double")).alias("tree_accuracy"),
        F.avg((F.col("forest_prediction") == F.col("label")).cast("double"))
         .alias("forest_accuracy"),
        F.count(F.lit(1)).cast("double").alias("holdout_rows"),
        F.avg(y).alias("_pos"))
    n_train = fit["train"].agg(F.count(F.lit(1)).cast("double").alias("training_rows"))
    both = h.crossJoin(n_train).withColumn(
        "majority_share", F.greatest(F.col("_pos"), 1 - F.col("_pos")))
    names = ["tree_accuracy", "forest_accuracy", "training_rows", "holdout_rows",
             "majority_share"]
    return both.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("metric"), F.col(n).cast("double").alias("value"))
        for n in names])))


def _score_all(model, fit):
    rows = fit["encoder"].transform(fit["kept"])
    out = model.transform(rows)
    return out.select("trial_id", F.col("label").cast("int"),
                      F.col("prediction").cast("int"),
                      vector_to_array("probability")[1].alias("probability"))


def trial_decision_tree(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A depth-3 Gini tree fitted on all prepared trials, scoring those trials."""
    def build():
        kept, _ = prepared_trials(_trials(spark, sf_dir))
        enc = feature_pipeline().fit(kept)
        data = deal_by_key(enc.transform(kept), "trial_id").persist()
        try:
            model = fit_decision_tree(data, max_depth=3, seed=SPLIT_SEED)
        finally:
            data.unpersist()
        return {"encoder": enc, "kept": kept, "model": model}
    fit = cached(spark, ("trial_tree_all", sf_dir), build, "free_trials")
    return _score_all(fit["model"], fit)


def trial_random_forest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A 20-tree depth-3 forest fitted on all prepared trials, with class probabilities."""
    def build():
        kept, _ = prepared_trials(_trials(spark, sf_dir))
        enc = feature_pipeline().fit(kept)
        data = deal_by_key(enc.transform(kept), "trial_id").persist()
        try:
            model = fit_random_forest(data, max_depth=3, num_trees=20, seed=SPLIT_SEED)
        finally:
            data.unpersist()
        return {"encoder": enc, "kept": kept, "model": model}
    fit = cached(spark, ("trial_forest_all", sf_dir), build, "free_trials")
    return _score_all(fit["model"], fit)


def trial_tree_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Splits and leaves of the conversion tree and of each forest tree.

    ``feature`` indexes [country group, rebill period, chapters, seconds]; a
    country split lists the group indexes sent left in ``categories``.
    """
    from tabml.session import run_folder
    fit = _models(spark, sf_dir)
    folder = run_folder(spark, "trial_tree_rules")
    tree = tree_rules(spark, fit["tree"], folder, "tree")
    forest = tree_rules(spark, fit["forest"], folder, "forest")
    return tree.unionByName(forest)


def trial_tree_rules_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The conversion tree and each forest tree as if/else text, with the names of country groups."""
    fit = _models(spark, sf_dir)
    names, groups = ["country", *FEATURES[1:]], dictionary_labels(fit["encoder"])[0]
    trees = defaultdict(dict)
    for r in trial_tree_rules(spark, sf_dir).collect():  # 21 trees of 15 nodes at most
        trees[r["model"], r["tree"]][r["node"]] = r
    rows = [(model, tree, rules_text(nodes, names, {"country": groups})) for (model, tree), nodes in sorted(trees.items())]
    return spark.createDataFrame(rows, "model string, tree int, rules string")


def _two_digits(c: str) -> Column:
    """The number cut to its first two digits, so that large values share a cell."""
    unit = F.pow(F.lit(10.0), F.floor(F.log10(c)) - 1)
    return F.when(F.col(c) < 100, F.col(c).cast("double")).otherwise(F.floor(F.col(c) / unit) * unit).alias(c)


def trial_conversion_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How well the conversion tree predicts each month's trials when it has seen only earlier ones.

    All fits learn from one table of counts per month, label and features, large numbers cut to two digits. It grows
    with the number of different trials, not with that of trials, and the trials themselves are read once.
    """
    month = month_start(F.to_date(F.to_utc_timestamp("started_at", F.current_timezone())))
    kept, _ = prepared_trials(_trials_once(spark, sf_dir).withColumn("month", month), "month")
    cells = kept.groupBy("month", "label", "country_group", "rebill_period", *map(_two_digits, ["chapter_access_count", "seconds_watched"])).agg(
        F.count(F.lit(1)).cast("double").alias("weight")).persist()

    def tested(month, seen: int) -> tuple:
        earlier = cells.filter(F.col("month") < F.lit(month))
        encoder = feature_pipeline("keep").fit(earlier)
        model = tree_estimator(max_depth=3, seed=SPLIT_SEED).setWeightCol("weight").fit(encoder.transform(earlier))
        scored = model.transform(encoder.transform(cells.filter(F.col("month") == F.lit(month))))
        right = F.sum(F.when(F.col("prediction") == F.col("label"), F.col("weight")).otherwise(0.0))
        r = scored.agg(F.sum("weight").alias("n"), right.alias("right"), F.sum(F.col("label") * F.col("weight")).alias("paid")).first()
        return month, seen, int(r["n"]), r["right"] / r["n"], max(r["paid"], r["n"] - r["paid"]) / r["n"]

    try:
        sizes = sorted(cells.groupBy("month").agg(F.sum("weight").cast("bigint")).collect())
        upto = list(accumulate(n for _, n in sizes))
        with ThreadPoolExecutor(4) as pool:
            rows = list(pool.map(tested, [m for m, _ in sizes[1:]], upto[:-1]))
    finally:
        cells.unpersist()
    return spark.createDataFrame(rows, "month date, training_trials bigint, trials bigint, accuracy double, majority_share double")


def trial_sql_preparation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The trials prepared in SQL: country replaced by its group, through the rule registered as countryGrouping."""
    rule, t = register_grouping(spark, "countryGrouping"), _trials(spark, sf_dir)
    columns = ", ".join(f"{rule}(country) AS country" if c == "country" else c for c in t.columns)
    return spark.sql(f"SELECT {columns}, CASE WHEN payments_made >= 1 THEN 1 ELSE 0 END AS label FROM {{trials}}", trials=t)


TRIAL_SQL_PREPARATION_SQL = f"""
SELECT * REPLACE ({_DUCK_GROUP} AS country), CASE WHEN payments_made >= 1 THEN 1 ELSE 0 END AS label FROM free_trials
"""


def decoded_countries(encoded: DataFrame, legend: DataFrame) -> DataFrame:
    """``encoded`` (trial_id, countryIndex) with the group that ``legend`` (countryIndex, value) gives the index."""
    return encoded.join(legend.select("countryIndex", "value"), "countryIndex").select("trial_id", "countryIndex", "value")
