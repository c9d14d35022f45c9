import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from duck import duck_rows, rows_key
from tabml.plans import gym, houses, subscribers, trials


def test_gym_fit_matches_numpy(spark, small_dir):
    import pandas as pd
    pdf = pd.read_parquet(f"{small_dir}/gym_competitors.parquet").dropna(
        subset=["Gender", "Age", "Height", "Weight", "NoOfReps"])
    dummies = pd.get_dummies(pdf["Gender"]).astype(float)
    x = np.hstack([pdf[["Age", "Height", "Weight"]].to_numpy(float), dummies.to_numpy()[:, :-1],
                   np.ones((len(pdf), 1))])
    beta = np.linalg.lstsq(x, pdf["NoOfReps"].to_numpy(float), rcond=None)[0]
    want = dict(zip(pdf["CompetitorID"], x @ beta))
    got = gym.gym_reps_fit(spark, small_dir).collect()
    assert len(got) == len(pdf)
    assert max(abs(r.prediction - want[r.CompetitorID]) for r in got) < 1e-6
    m = gym.gym_training_metrics(spark, small_dir).first()
    assert m.rows == len(pdf) and abs(m.rmse ** 2 - m.mse) < 1e-9


def test_latest_observation_matches_brute_force(spark, data_root):
    import pandas as pd
    path = os.path.join(data_root, "odd")
    pdf = pd.read_parquet(f"{path}/chapter_views.parquet")
    got = {r.customer_id: r for r in subscribers.latest_observation_state(
        subscribers._views(spark, path)).collect()}
    last = pdf.groupby("customer_id")["observation_date"].max()
    for cid in list(last.index)[:300]:
        day = pdf[(pdf.customer_id == cid) & (pdf.observation_date == last[cid])]
        r = got[cid]
        assert r.rows_on_last == len(day)
        assert r.distinct_on_last == len(day.astype(str).drop_duplicates())
        flags = day["is_cancelled"].dropna()
        want = None if flags.empty else bool(flags.any())
        assert r.cancelled_on_last == want


def test_approximations_within_bounds(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    approx = {r.country_group: r.customers_approx
              for r in subscribers.distinct_subscribers_approx(spark, path).collect()}
    exact = dict(duck_rows(f"""SELECT {subscribers._DUCK_GROUP}, COUNT(DISTINCT customer_id)
                               FROM chapter_views GROUP BY 1""", path))
    assert approx.keys() == exact.keys()
    assert all(abs(approx[g] - exact[g]) <= 0.05 * exact[g] for g in exact)
    prices = duck_rows("SELECT zipcode, LIST(price ORDER BY price) FROM house_sales GROUP BY 1",
                       path)
    q = {r.zipcode: r for r in houses.house_price_quantiles_approx(spark, path).collect()}
    for zipcode, values in prices:
        n = len(values)
        for pct, v in ((25, q[zipcode].p25), (50, q[zipcode].p50), (75, q[zipcode].p75)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - pct / 100 * n) for r in ranks) <= max(1, 0.01 * n)
    watched = duck_rows("""SELECT rebill_period, LIST(seconds_watched ORDER BY seconds_watched)
                           FROM free_trials WHERE seconds_watched IS NOT NULL GROUP BY 1""", path)
    med = {r.rebill_period: r for r in trials.trial_seconds_median_approx(spark, path).collect()}
    for period, values in watched:
        n = len(values)
        assert med[period].watched == n
        ranks = [i + 1 for i, x in enumerate(values) if x == med[period].median_seconds]
        assert ranks and min(abs(r - 0.5 * n) for r in ranks) <= max(1, 0.01 * n)


def test_tuned_models_meet_quality(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    rep = {r.scope: r for r in houses.house_price_report(spark, path).collect()}
    assert rep["train"].r2 >= 0.85 and rep["holdout"].r2 >= 0.85
    grid = subscribers.views_tuning_grid(spark, path).collect()
    assert len(grid) == 18 and sum(r.is_best for r in grid) == 1
    churn = {r.metric: r.value for r in subscribers.subscriber_churn_report(spark, path).collect()}
    assert churn["holdout_accuracy"] >= 0.76
    n = churn["tp"] + churn["fp"] + churn["tn"] + churn["fn"]
    assert abs(churn["holdout_accuracy"] - (churn["tp"] + churn["tn"]) / n) < 1e-12
    trial = {r.metric: r.value for r in trials.trial_conversion_report(spark, path).collect()}
    assert trial["tree_accuracy"] >= 0.75 and trial["forest_accuracy"] >= 0.75
    share = trial["holdout_rows"] / (trial["holdout_rows"] + trial["training_rows"])
    assert 0.08 <= share <= 0.12


def test_house_split_keeps_resales_together(spark, data_root):
    path = os.path.join(data_root, "odd")
    fit = houses._tuned(spark, path)
    train_ids = fit["train"].select("id").distinct()
    hold_ids = fit["holdout"].select("id").distinct()
    assert train_ids.join(hold_ids, "id").count() == 0


def test_tree_rules_reproduce_tree(spark, data_root):
    path = os.path.join(data_root, "sf0.001")
    rules = trials.trial_tree_rules(spark, path).filter(F.col("model") == "tree").collect()
    nodes = {r.node: r for r in rules}
    fit = trials._models(spark, path)
    scored = fit["tree"].transform(fit["holdout"]).select("features", "prediction").collect()
    for row in scored:
        node = nodes[0]
        while node.left is not None:
            x = row.features[node.feature]
            go_left = (x in node.categories) if node.categories is not None else x <= node.threshold
            node = nodes[node.left if go_left else node.right]
        assert node.prediction == row.prediction
