import numpy as np
import pytest
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import functions as F

from tabml.operators.least_squares import summed_rows, tune_least_squares
from tabml.operators.models import linear_estimator
from tabml.operators.tuning import r2_score
from tabml.operators.weights import LinearWeights, coefficient_counts, save_places, save_weights, with_places, with_scores


def test_joint_least_squares_equal_single_fits(spark):
    rng = np.random.default_rng(4)
    a, b = rng.integers(0, 90, 3000), rng.integers(0, 2000, 3000)
    g, h = rng.integers(0, 9, 3000) * rng.integers(0, 2, 3000), rng.integers(0, 3, 3000)
    y = 0.1 * a + 0.01 * b + 3 * (g == 0) - 2 * h + rng.normal(size=3000)
    rows = [(float(p), float(q), int(r), int(s), float(t)) for p, q, r, s, t in zip(g, h, a, b, y)] + [(9.0, 2.0, 1, 1, 50.0)]
    df = spark.createDataFrame(rows, "g double, h double, a int, b int, label double").withColumn("side", (F.col("a") % 10 == 0).cast("int"))
    grid = [(0.01, 0.0), (0.1, 1.0), (0.3, 0.5), (1.0, 0.0)]
    found = tune_least_squares(summed_rows(df, ["g", "h", "side"], ["a", "b", "label"]), "side", {"g": 9, "h": 2}, grid)
    hot = OneHotEncoder(inputCols=["g", "h"], outputCols=["gs", "hs"]).fit(df).transform(df)
    wide = VectorAssembler(inputCols=["gs", "hs", "a", "b"], outputCol="features").transform(hot).cache()
    single = [r2_score(linear_estimator(*p).fit(wide.filter("side = 0")).transform(wide.filter("side = 1"))) for p in grid]
    assert found.metrics == pytest.approx(single, abs=1e-5)
    best = linear_estimator(*found.best_params).fit(wide)
    assert [*found.best_model.coefficients] == pytest.approx([*best.coefficients], abs=1e-4)
    assert found.best_model.intercept == pytest.approx(best.intercept, abs=1e-4)


def test_saved_weights_score_rows_by_their_values(spark, scratch):
    seen = spark.createDataFrame([("a", 5), ("", 3), ("b", 1)], "c string, n int")
    places = save_places(seen, ["c"], "n", f"{scratch}/places")
    assert {r.value: r.place for r in places.collect()} == {"a": 0, "": 1, "b": 2}
    assert coefficient_counts(places, ["c"]) == {"c": 2} and coefficient_counts(places, ["c"], "keep") == {"c": 3}
    path = save_weights(places, {"c": 2}, ["x"], LinearWeights(np.array([10.0, 20.0, 0.5]), 1.0), f"{scratch}/weights")
    new = spark.createDataFrame([("a", 2), ("", 4), ("b", 6), ("z", 8)], "c string, x int")
    assert {r.c: r.s for r in with_scores(new, path, ["c"], "s").collect()} == {"a": 12, "": 23, "b": 4}
    assert {r.c: r.s for r in with_scores(new, path, ["c"], "s", "keep").collect()} == {"a": 12, "": 23, "b": 4, "z": 5}
    assert {r.c: r.c__idx for r in with_places(new, places, {"c": 3}, "keep").collect()} == {"a": 0, "": 1, "b": 2, "z": 3}
