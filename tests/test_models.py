"""Fits follow their data: rewritten tables, unseen categories, wide models, storage layout."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tabml.operators.features import feature_names, fit_encoder
from tabml.operators.models import fit_elastic_net, fit_random_forest
from tabml.operators.stats import deal_by_key
from tabml.plans import audits, gym


def test_rewritten_table_is_fitted_anew(spark, scratch, small_dir):
    rows = spark.read.parquet(f"{small_dir}/gym_competitors.parquet")
    rows.write.parquet(f"{scratch}/gym_competitors.parquet")
    before = {r.feature: r.coefficient for r in gym.gym_reps_coefficients(spark, scratch).collect()}
    rows.withColumn("NoOfReps", F.col("NoOfReps") * 3).write.mode("overwrite").parquet(f"{scratch}/gym_competitors.parquet")
    after = {r.feature: r.coefficient for r in gym.gym_reps_coefficients(spark, scratch).collect()}
    assert before.keys() == after.keys()
    assert all(abs(after[k] - 3 * before[k]) < 1e-6 * (1 + abs(after[k])) for k in before)


def test_unseen_category_is_all_zeros(spark):
    seen = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("b", 3.0)], "c string, x double")
    encoder = fit_encoder(seen, ["c"], ["x"], handle_invalid="keep")
    new = spark.createDataFrame([("z", 7.0), ("b", 8.0)], "c string, x double")
    rows = [r.v for r in encoder.transform(new).select(vector_to_array("features").alias("v")).collect()]
    assert rows == [[0.0, 0.0, 7.0], [0.0, 1.0, 8.0]]
    assert feature_names(encoder, ["c"], ["x"]) == ["c=a", "c=b", "x"]


def test_least_squares_takes_more_than_4096_features(spark):
    rows = spark.range(5000).select(F.concat(F.lit("v"), F.col("id")).alias("c"), (F.col("id") % 7).cast("double").alias("x"),
                                    (F.col("id") % 7 * 2.0 + 1).alias("label"))
    encoded = fit_encoder(rows, ["c"], ["x"]).transform(rows)
    model = fit_elastic_net(encoded, 0.1, 0.0)
    assert len(model.coefficients) == 5000 and model.coefficients[4999] > 0.5


def test_forest_depends_on_rows_alone(spark):
    rows = spark.range(600).select("id", (F.col("id") % 3 == 0).cast("double").alias("label"),
                                   F.array((F.xxhash64("id") % 10).cast("double"), (F.col("id") % 9).cast("double")).alias("a"))
    from pyspark.ml.functions import array_to_vector
    rows = rows.select("id", "label", array_to_vector("a").alias("features"))
    texts = {fit_random_forest(deal_by_key(rows.repartition(n), "id"), num_trees=5).toDebugString.split("\n", 1)[1] for n in (2, 7)}
    assert len(texts) == 1


def test_code_followed_by_a_line_break_is_reported(spark, scratch, small_dir):
    for name in ("chapter_views", "free_trials"):
        rows = spark.read.parquet(f"{small_dir}/{name}.parquet").limit(3)
        rows.withColumn("country", F.lit("GB\n")).write.parquet(f"{scratch}/{name}.parquet")
    assert audits.country_code_audit(spark, scratch).count() > 0
