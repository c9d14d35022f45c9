import numpy as np
import pytest
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import functions as F

from tabml.operators import logistic
from tabml.operators.logistic import tune_logistic
from tabml.operators.models import logistic_estimator
from tabml.operators.tuning import accuracy_score


def test_joint_fits_equal_single_ones(spark):
    rng = np.random.default_rng(5)
    x = np.column_stack([rng.integers(0, 90, 4000), rng.integers(0, 2000, 4000)])
    g, h = rng.integers(0, 6, 4000) * rng.integers(0, 2, 4000), rng.integers(0, 3, 4000)
    y = rng.random(4000) < 1 / (1 + np.exp(2 - 0.002 * x[:, 1] - 0.6 * (g == 0) + 0.5 * h))
    df = spark.createDataFrame([(float(a), float(b), int(c), int(d), int(e)) for a, b, (c, d), e in zip(g, h, x, y)],
                               "g double, h double, a int, b int, label int").withColumn("side", (F.col("a") % 10 == 0).cast("int"))
    grid = [(0.01, 0.0), (0.05, 1.0), (0.1, 0.5), (1.0, 0.5)]
    found = tune_logistic(df, F.col("side"), {"g": 5, "h": 2}, ["a", "b"], grid)
    hot = OneHotEncoder(inputCols=["g", "h"], outputCols=["gs", "hs"]).fit(df).transform(df)
    wide = VectorAssembler(inputCols=["gs", "hs", "a", "b"], outputCol="features").transform(hot).cache()
    single = [accuracy_score(logistic_estimator(*p).fit(wide.filter("side = 0")).transform(wide.filter("side = 1"))) for p in grid]
    assert found.metrics == pytest.approx(single, abs=0.005)
    best = logistic_estimator(*found.best_params).setTol(1e-10).fit(wide)
    assert [*found.best_model.coefficients] == pytest.approx([*best.coefficients], abs=1e-4)
    assert found.best_model.intercept == pytest.approx(best.intercept, abs=1e-4)


def test_many_rows_take_few_passes(spark, monkeypatch):
    n, passes, totals = 300_000, [], logistic._totals
    x, g = F.pmod(F.xxhash64("id"), F.lit(100)), F.pmod(F.xxhash64("id", F.lit(1)), F.lit(4))
    chance = F.pmod(F.xxhash64("id", F.lit(2)), F.lit(1000)) / 1000
    df = spark.range(0, n, 1, 2).select(g.cast("int").alias("g"), x.cast("int").alias("x"), (
        chance < 1 / (1 + F.exp(4 - 0.08 * x + 2 * (g == 1).cast("int")))).cast("int").alias("label"))
    monkeypatch.setattr(logistic, "_totals", lambda blocks, *a: passes.append(blocks.agg(F.sum(F.length("y"))).first()[0]) or totals(blocks, *a))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 2000)
    try:
        found = {}
        for many in (n * 2, n // 2):
            monkeypatch.setattr(logistic, "MANY", many)
            passes.clear()
            model = tune_logistic(df, (F.col("x") % 10 == 0).cast("int"), {"g": 3}, ["x"], [(0.001, 0.0), (0.01, 0.5)]).best_model
            found[many] = sum(passes), [*model.coefficients, model.intercept]
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    (plain, slow), (begun, fast) = found.values()
    assert begun < 0.9 * plain
    assert fast == pytest.approx(slow, abs=1e-4)
