"""Laws of the jobs around fitted models, on the sample tables."""

import os
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabml.plans import trials


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def _parsed(text):
    """A function from (country, numbers by name) to (class, share), read from a tree's text."""
    lines = text.splitlines()

    def block(at, depth):
        line = lines[at]
        assert line.startswith("  " * depth) and depth <= 3
        line = line.strip()
        if line.startswith("predict"):
            c, share = re.fullmatch(r"predict ([01]) \((\d\.\d{4,})\)", line).groups()
            return (lambda row: (int(c), float(share))), at + 1
        name, op, value = re.fullmatch(r"if (\w+) (<=|in) (.*):", line).groups()
        yes, at = block(at + 1, depth + 1)
        assert lines[at] == "  " * depth + "else:"
        no, at = block(at + 1, depth + 1)
        if op == "<=":
            return (lambda row: yes(row) if row[name] <= float(value) else no(row)), at
        return (lambda row: yes(row) if row[name] in value[1:-1].split(", ") else no(row)), at

    found, end = block(0, 0)
    assert end == len(lines)
    return found


def test_tree_texts_read_back_give_the_models_predictions(spark, folder):
    texts = {(r.model, r.tree): r.rules for r in trials.trial_tree_rules_text(spark, folder).collect()}
    assert sorted(texts) == [("forest", i) for i in range(20)] + [("tree", 0)]
    parsed = {key: _parsed(text) for key, text in texts.items()}
    rows = trials.prepared_trials(trials._trials(spark, folder))[0].toPandas().rename(columns={"country_group": "country"})
    rows = rows.drop_duplicates("trial_id")
    wanted = {r.trial_id: r for r in trials.trial_conversion_models(spark, folder).collect()}
    right = np.zeros(2)
    for row in rows.to_dict("records"):
        tree = parsed["tree", 0](row)[0]
        forest = int(np.mean([parsed["forest", i](row)[1] for i in range(20)]) > 0.5)
        right += tree == row["label"], forest == row["label"]
        if row["trial_id"] in wanted:
            assert (tree, forest) == (wanted[row["trial_id"]].tree_prediction, wanted[row["trial_id"]].forest_prediction)
    assert (right / len(rows) >= 0.75).all()


def test_backtest_counts_and_accuracy(spark, folder):
    rows = sorted(trials.trial_conversion_backtest(spark, folder).collect())
    t = pd.read_parquet(f"{folder}/free_trials.parquet").drop_duplicates("trial_id").dropna(
        subset=["rebill_period", "chapter_access_count", "seconds_watched"])
    sizes = t.groupby(t.started_at.dt.strftime("%Y-%m-01")).size()
    assert [(str(r.month), r.trials) for r in rows] == list(sizes.items())[1:]
    assert [r.training_trials for r in rows] == sizes.cumsum().tolist()[:-1]
    assert sum(r.accuracy * r.trials for r in rows) / sum(r.trials for r in rows) >= 0.75
    assert all(0.5 <= r.majority_share <= 1 for r in rows)


def test_country_rule_answers_by_name(spark, folder):
    trials.trial_sql_preparation(spark, folder)
    found = spark.createDataFrame([("GB",), ("FR",), ("fr",), (None,)], "x string").select(F.expr("countryGrouping(x)")).collect()
    assert [r[0] for r in found] == ["GB", "EUROPE", "OTHER", "OTHER"]


def test_missing_inputs_equal_plain_counts(spark, folder):
    from tabml.plans import audits

    found = {(r.job, r.column): r for r in audits.model_input_null_audit(spark, folder).collect()}
    assert len(found) == 21
    v = pd.read_parquet(f"{folder}/chapter_views.parquet")
    tables = {"gym_reps": pd.read_parquet(f"{folder}/gym_competitors.parquet"), "house_price": pd.read_parquet(f"{folder}/house_sales.parquet"),
              "subscriber_views": v[v.is_cancelled.eq(False)], "trial_conversion": pd.read_parquet(f"{folder}/free_trials.parquet")}
    h = tables["house_price"]
    h["sqft_above_percentage"] = h.sqft_above / h.sqft_living.where(h.sqft_living != 0)
    for (job, column), r in found.items():
        needed = [c for j, c in found if j == job]
        assert (r.rows_total, r.rows_null) == (len(tables[job]), tables[job][column].isna().sum())
        assert r.rows_set_aside == tables[job][needed].isna().any(axis=1).sum()
