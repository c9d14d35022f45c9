import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from tabml.operators.condense import condensed_rows
from tabml.operators.models import linear_estimator


def test_fits_on_condensed_rows_equal_fits_on_all(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(3000, 2)) * [1, 40] + [0, 500]
    group = rng.integers(0, 5, 3000)
    y = x @ [2.0, -0.3] + 3 * group + rng.normal(size=3000)
    rows = [(int(g) if g else None, float(a), float(b), float(c)) for g, (a, b), c in zip(group, x, y)] + [(77, 1.0, 2.0, 3.0)]
    df = spark.createDataFrame(rows, "g int, a double, b double, label double")
    few = condensed_rows(df, ["g"], ["a", "b", "label"])
    assert few.count() == 5 * 6 + 1
    assert few.agg(F.sum("weight")).first()[0] == pytest.approx(3001)

    def fit(frame, weight, penalty):
        wide = frame.withColumn("g", F.coalesce("g", F.lit(0)))
        model = linear_estimator(*penalty, weight=weight).fit(VectorAssembler(inputCols=["g", "a", "b"], outputCol="features").transform(wide))
        return [*model.coefficients, model.intercept]

    for penalty in [(0.0, 0.0), (0.3, 0.0), (0.3, 0.5)]:
        assert fit(few, "weight", penalty) == pytest.approx(fit(df, None, penalty), rel=1e-5)
