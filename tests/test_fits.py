"""Fitted jobs checked against plain calculations over the same rows, or against the condition that their optimum meets."""

import numpy as np
import pandas as pd
import pytest

from tabml.plans import gym, houses, streams, subscribers, trials


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


def _frame(df):
    return pd.DataFrame([r.asDict() for r in df.collect()])


def _weights(df, names):
    found = {r.feature: r.coefficient for r in df.collect()}
    assert list(found) == [*names, "intercept"]
    return np.array([found[n] for n in names]), found["intercept"]


def _active(folder, needed):
    v = pd.read_parquet(f"{folder}/chapter_views.parquet")
    v = v[v.is_cancelled.eq(False)].dropna(subset=needed)
    return v.fillna({"firstSub": 0, "all_time_views": 0, "last_month_views": 0, "next_month_views": 0})


def _fit_quality(rows):
    error = ((rows.label - rows.prediction) ** 2).mean()
    return error, error**0.5, 1 - error / rows.label.var(ddof=0)


def test_gym_rows_set_aside(spark, folder):
    rows = pd.read_parquet(f"{folder}/gym_competitors.parquet")
    needed = ["Gender", "Age", "Height", "Weight", "NoOfReps"]
    assert gym.gym_set_aside(spark, folder).first()[0] == rows[needed].isna().any(axis=1).sum()


def test_elastic_net_of_prices_is_optimal(spark, folder):
    names = [*houses.PRICE_NUMERIC, *houses.PRICE_AFTER]
    b, b0 = _weights(houses.house_elastic_net_fit(spark, folder), names)
    h = pd.read_parquet(f"{folder}/house_sales.parquet")
    h["sqft_above_percentage"] = h.sqft_above / h.sqft_living.where(h.sqft_living != 0)
    h = h.dropna(subset=[*names, *houses.CATEGORY_COLUMNS])
    x, y = h[names].to_numpy(float), h.price.to_numpy()
    spread = x.std(axis=0)

    def cost(b, b0):
        error = y - x @ b - b0
        return error @ error / (2 * len(y)) + 0.1 * (0.5 * np.abs(b * spread).sum() + 0.25 / y.std() * ((b * spread) ** 2).sum())

    least = cost(b, b0)
    for i in range(len(names)):
        for step in (-1e-3, 1e-3):
            moved = b.copy()
            moved[i] += step * y.std() / spread[i]
            assert cost(moved, b0 - x.mean(axis=0) @ (moved - b)) >= least * (1 - 1e-9)


def test_views_least_squares_leave_errors_unrelated_to_inputs(spark, folder):
    rows = _frame(subscribers.views_least_squares_fit(spark, folder))
    used = _active(folder, ["age", "payment_method_type", "country", "rebill_period_in_months"])
    x = np.hstack([pd.get_dummies(used[c]).to_numpy(float) for c in subscribers.CATEGORICAL] + [used[subscribers.NUMERIC].to_numpy(float)])
    assert len(rows) == len(used)
    y = used.next_month_views.to_numpy(float)
    x = x / np.maximum(x.max(axis=0), 1)
    best = y - x @ np.linalg.lstsq(x, y, rcond=None)[0]
    assert _fit_quality(rows)[0] == pytest.approx((best**2).mean(), rel=1e-6)


def test_logistic_weights_are_optimal_and_score_as_they_say(spark, folder):
    names = subscribers.CHURN_FEATURES
    b, b0 = _weights(subscribers.churn_logistic_fit(spark, folder), names)
    used = _active(folder, ["age", "rebill_period_in_months"])
    x, y = used[names].to_numpy(float), (used.next_month_views <= 0).to_numpy(float)
    p = 1 / (1 + np.exp(-(x @ b + b0)))
    spread = x.std(axis=0, ddof=1)
    pull = (x - x.mean(axis=0)).T @ (p - y) / len(y) / spread + 0.01 * b * spread
    assert abs((p - y).mean()) < 1e-4 and np.abs(pull).max() < 1e-3
    rows = _frame(subscribers.churn_probabilities(spark, folder))
    assert np.allclose(np.sort(rows.probability), np.sort(p)) and (rows.prediction == (rows.probability > 0.5)).all()
    found = subscribers.churn_training_accuracy(spark, folder).first()
    assert tuple(found) == pytest.approx((len(y), ((p > 0.5) == y).mean(), y.mean()))


def test_elastic_net_grid_shrinks_with_the_penalty(spark, folder):
    rows = _frame(subscribers.views_elastic_net_grid(spark, folder))
    assert len(rows) == 18 * 5
    used = _active(folder, ["age"])
    spread = used[subscribers.NUMERIC].astype(float).std()
    rows["size"] = (rows.coefficient * rows.feature.map(spread)).abs()
    sizes = rows[rows.feature != "intercept"].groupby(["l1_ratio", "reg"])["size"].sum()
    assert all((sizes[share].diff().dropna() <= 1e-6).all() for share in (0.5, 1.0))


@pytest.mark.parametrize("report, tuned", [(houses.house_price_report, houses.house_price_tuned),
                                           (subscribers.subscriber_views_report, subscribers.subscriber_views_tuned)])
def test_reports_follow_from_the_predictions(spark, data_root, report, tuned):
    path = f"{data_root}/sf0.01"
    found = {r.scope: r for r in report(spark, path).collect()}["holdout"]
    assert (found.mse, found.rmse, found.r2) == pytest.approx(_fit_quality(_frame(tuned(spark, path))), rel=1e-9)


def test_price_grid_and_coefficients_fit_the_model(spark, data_root):
    path = f"{data_root}/sf0.01"
    grid = _frame(houses.house_price_grid(spark, path))
    assert len(grid) == 9 and grid.metric[grid.is_best].tolist() == [grid.metric.max()]
    weights = _frame(houses.house_price_coefficients(spark, path)).set_index("feature").coefficient
    h = pd.read_parquet(f"{path}/house_sales.parquet").drop_duplicates(["id", "date"]).set_index(["id", "date"])
    h["sqft_above_percentage"] = h.sqft_above / h.sqft_living
    for r in houses.house_price_tuned(spark, path).limit(200).collect():
        own = h.loc[(r.id, r.date)]
        numbers = sum(weights[c] * own[c] for c in [*houses.PRICE_NUMERIC, *houses.PRICE_AFTER])
        groups = sum(weights.get(f"{c}={int(own[c])}", 0) for c in houses.CATEGORY_COLUMNS)
        assert numbers + groups + weights["intercept"] == pytest.approx(r.prediction, rel=1e-6)


def test_new_sales_are_scored_and_unseen_values_flagged(spark, data_root):
    path = f"{data_root}/sf0.01"
    rows = _frame(houses.house_price_score_new_sales(spark, path))
    h = pd.read_parquet(f"{path}/house_sales.parquet")
    h["sqft_above_percentage"] = h.sqft_above / h.sqft_living.where(h.sqft_living != 0)
    h = h.dropna(subset=[*houses.PRICE_NUMERIC, *houses.CATEGORY_COLUMNS, *houses.PRICE_AFTER])
    old, new = h[h.date < "2023"], h[h.date >= "2023"]
    unseen = np.logical_or.reduce([~new[c].isin(old[c]) for c in houses.CATEGORY_COLUMNS])
    assert len(rows) == len(new) and rows.unseen.sum() == unseen.sum()
    assert _fit_quality(rows)[2] >= 0.8


def test_preview_shows_the_first_predictions(spark, folder):
    key = ["customer_id", "observation_date", "label", "prediction"]
    whole = sorted(tuple(r) for r in subscribers.subscriber_views_tuned(spark, folder).select(key).collect())
    assert [tuple(r) for r in subscribers.subscriber_views_preview(spark, folder).select(key).collect()] == whole[:50]


@pytest.mark.parametrize("job", [trials.trial_decision_tree, trials.trial_random_forest])
def test_trees_score_all_prepared_trials(spark, data_root, job):
    path = f"{data_root}/sf0.01"
    rows = _frame(job(spark, path))
    t = pd.read_parquet(f"{path}/free_trials.parquet").dropna(subset=trials.NEEDED)
    assert sorted(rows.trial_id) == sorted(t.trial_id)
    assert (rows.prediction == (rows.probability > 0.5)).all() and (rows.prediction == rows.label).mean() >= 0.75


def test_streamed_observations_are_all_scored(spark, folder):
    rows = _frame(streams.subscriber_views_stream_scoring(spark, folder))
    assert len(rows) > 0 and rows.prediction.notna().all()
