import math

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from tabml.operators import features, metrics, stats
from tabml.operators.models import fit_elastic_net, fit_linear, fit_logistic
from tabml.operators.tuning import _pick_best


def test_correlation_null_handling(spark):
    df = spark.createDataFrame([(1, 2), (2, None), (3, 7), (4, 8)], "x int, y int")
    zero = stats.gram_correlations(df, [("x", "y")], nulls="zero").first()["corr"]
    pair = stats.gram_correlations(df, [("x", "y")], nulls="pairwise").first()["corr"]
    assert round(zero, 6) == 0.835658
    assert round(pair, 6) == 0.984324
    slow = stats.correlation_pairs(df, [("x", "y")], nulls="pairwise").first()["corr"]
    assert abs(slow - pair) < 1e-12


def test_constant_column_correlation_is_null(spark):
    df = spark.createDataFrame([(1, 5), (2, 5), (3, 5), (4, 5)], "x int, k int")
    rows = stats.correlation_matrix(df, ["x", "k"]).collect()
    got = {(r.column_a, r.column_b): r.corr for r in rows}
    assert got[("x", "k")] is None and got[("k", "k")] is None and got[("x", "x")] == 1.0


def test_gram_matches_numpy_on_random_data(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(1e6, 3, 500)
    y = 2 * x + rng.normal(0, 1, 500)
    z = rng.normal(0, 1, 500)
    rows = [(float(a), float(b) if i % 7 else None, float(c)) for i, (a, b, c) in
            enumerate(zip(x, y, z))]
    df = spark.createDataFrame(rows, "x double, y double, z double")
    got = {(r.column_a, r.column_b): r.corr
           for r in stats.correlation_matrix(df, ["x", "y", "z"]).collect()}
    mask = np.array([r[1] is not None for r in rows])
    want = np.corrcoef(x[mask], y[mask])[0, 1]
    assert abs(got[("x", "y")] - want) < 1e-9
    assert got[("x", "y")] == got[("y", "x")]


def test_describe(spark):
    df = spark.createDataFrame([(1, 2.0), (3, None), (None, 4.0)], "a int, b double")
    got = {r.column: r for r in stats.describe_columns(df).collect()}
    assert got["a"]["count"] == 2 and got["a"]["mean"] == 2.0
    assert abs(got["a"]["stddev"] - math.sqrt(2)) < 1e-12
    assert got["b"]["min"] == 2.0 and got["b"]["max"] == 4.0


def test_frequency_dictionary_ties_in_text_order(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (10,), (3,)], "v int")
    got = sorted((r["index"], r["value"]) for r in features.frequency_dictionary(df, ["v"]).collect())
    assert [v for _, v in got] == ["1", "10", "2", "3"]


def test_one_hot_arrays(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (10,), (3,), (None,)], "v int")
    rows = features.one_hot_arrays(df, ["v"]).collect()
    by_value = {r.v: r.v_vec for r in rows}
    assert by_value[1] == [1.0, 0.0, 0.0]
    assert by_value[10] == [0.0, 1.0, 0.0]
    assert by_value[3] == [0.0, 0.0, 0.0]
    assert by_value[None] is None


def test_one_hot_single_value_fails(spark):
    df = spark.createDataFrame([("a",), ("a",)], "v string")
    with pytest.raises(Exception):
        features.one_hot_arrays(df, ["v"]).collect()


def test_encoder_accepts_empty_string_category(spark):
    df = spark.createDataFrame([("", 1.0), ("x", 2.0), ("x", 3.0), ("y", 1.0)], "c string, n double")
    model = features.fit_encoder(df, ["c"], ["n"])
    names = features.feature_names(model, ["c"], ["n"])
    assert names == ["c=x", "c=", "n"]
    assert model.transform(df).count() == 4


def test_class_rates_and_likelihood(spark):
    rows = [(0, 0)] * 106 + [(0, 1)] * 15 + [(1, 0)] * 18 + [(1, 1)] * 61
    df = spark.createDataFrame(rows, "label int, prediction int")
    lk = metrics.positive_likelihood(df).first()
    assert round(lk.likelihood, 6) == 0.772152 and round(lk.precision, 6) == 0.802632
    rates = {r.label: r for r in metrics.class_rates(df).collect()}
    assert abs(rates[0].fpr - (1 - rates[1].tpr)) < 1e-12
    one_class = spark.createDataFrame([(1, 1), (1, 0)], "label int, prediction int")
    assert [r.label for r in metrics.class_rates(one_class).collect()] == [1]


def test_regression_metrics(spark):
    df = spark.createDataFrame([(1.0, 1.5), (2.0, 2.0), (3.0, 2.0)], "label double, prediction double")
    m = metrics.regression_metrics(df, with_mae=True).first()
    assert abs(m.mse - (0.25 + 0 + 1) / 3) < 1e-12
    assert abs(m.r2 - (1 - 1.25 / 2.0)) < 1e-12
    const = spark.createDataFrame([(1.0, 1.0), (1.0, 2.0)], "label double, prediction double")
    assert metrics.regression_metrics(const).first().r2 is None


def _design(spark, n=400, seed=1):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 3)) * [1.0, 5.0, 0.2] + [0, 10, 1]
    y = x @ [1.5, -0.3, 4.0] + 2 + rng.normal(0, 0.5, n)
    rows = [tuple(map(float, r)) + (float(t),) for r, t in zip(x, y)]
    df = spark.createDataFrame(rows, "a double, b double, c double, label double")
    return x, y, VectorAssembler(inputCols=["a", "b", "c"], outputCol="features").transform(df)


def test_least_squares_matches_numpy(spark):
    x, y, df = _design(spark)
    model = fit_linear(df)
    design = np.hstack([x, np.ones((len(y), 1))])
    beta = np.linalg.lstsq(design, y, rcond=None)[0]
    assert np.allclose(list(model.coefficients) + [model.intercept], beta, atol=1e-8)


def _enet_objective(x, y, b, b0, lam, alpha):
    s = x.std(axis=0)
    sy = y.std()
    r = y - x @ b - b0
    return (r @ r) / (2 * len(y)) + lam * (alpha * np.abs(b * s).sum()
                                           + (1 - alpha) / (2 * sy) * ((b * s) ** 2).sum())


def _cd_enet(x, y, lam, alpha, iters=5000):
    """Coordinate descent on the same objective, in standardized coordinates."""
    mu, s, sy = x.mean(0), x.std(0), y.std()
    z = (x - mu) / s
    yc = y - y.mean()
    w = np.zeros(x.shape[1])
    n = len(y)
    for _ in range(iters):
        for j in range(len(w)):
            r = yc - z @ w + z[:, j] * w[j]
            rho = z[:, j] @ r / n
            l1, l2 = lam * alpha, lam * (1 - alpha) / sy
            w[j] = np.sign(rho) * max(abs(rho) - l1, 0) / (z[:, j] @ z[:, j] / n + l2)
    b = w / s
    return b, y.mean() - mu @ b


@pytest.mark.parametrize("lam,alpha", [(0.1, 0.0), (0.1, 0.5), (0.5, 1.0)])
def test_elastic_net_matches_coordinate_descent(spark, lam, alpha):
    x, y, df = _design(spark)
    model = fit_elastic_net(df, lam, alpha)
    b, b0 = _cd_enet(x, y, lam, alpha)
    got = np.array(list(model.coefficients))
    assert abs(_enet_objective(x, y, got, model.intercept, lam, alpha)
               - _enet_objective(x, y, b, b0, lam, alpha)) < 1e-6
    assert np.allclose(got, b, atol=1e-3)


def test_ridge_logistic_matches_newton(spark):
    rng = np.random.default_rng(5)
    n = 600
    x = rng.normal(size=(n, 2)) * [1.0, 3.0]
    p = 1 / (1 + np.exp(-(x @ [1.2, -0.4] + 0.3)))
    y = (rng.random(n) < p).astype(float)
    rows = [(float(a), float(b), float(t)) for (a, b), t in zip(x, y)]
    df = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(
        spark.createDataFrame(rows, "a double, b double, label double"))
    lam = 0.01
    model = fit_logistic(df, lam, 0.0)
    s = x.std(axis=0, ddof=1)
    w = np.zeros(3)
    design = np.hstack([x, np.ones((n, 1))])
    pen = np.diag(list(lam * s ** 2) + [0.0])
    for _ in range(50):
        q = 1 / (1 + np.exp(-design @ w))
        grad = design.T @ (q - y) / n + pen @ w
        hess = (design.T * (q * (1 - q))) @ design / n + pen
        w -= np.linalg.solve(hess, grad)
    got = np.array(list(model.coefficients) + [model.intercept])
    assert np.allclose(got, w, atol=1e-4)


def test_nan_never_wins():
    assert _pick_best([float("nan"), 0.5, None, 0.7, float("nan")]) == 3
    with pytest.raises(ValueError):
        _pick_best([float("nan"), None])
