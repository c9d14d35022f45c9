"""The price index compared with a plain least-squares solve, and its laws, on made-up sales."""

import numpy as np
import pandas as pd
import pytest

from tabml.operators.levels import linked_levels
from tabml.plans import valuation


def _write(spark, folder, rows, data_root):
    """House sales (id, date, price) in the shape of the register."""
    empty = spark.read.parquet(f"{data_root}/odd/house_sales.parquet").limit(0)
    df = spark.createDataFrame(rows, "id long, date string, price double")
    empty.unionByName(df, allowMissingColumns=True).write.parquet(f"{folder}/house_sales.parquet")
    return folder


def _by_hand(path):
    sales = pd.read_parquet(f"{path}/house_sales.parquet").drop_duplicates(["id", "date"]).query("price > 0").sort_values(["id", "date"])
    month = sales.date.str[:6]
    months = sorted(month.unique())
    before, same = month.shift(), sales.id == sales.id.shift()
    x = np.array([[(m == b) - (m == a) for m in months] for a, b in zip(before[same], month[same])], float)
    y = np.log(sales.price / sales.price.shift())[same].to_numpy()
    return months, 100 * np.exp(np.r_[0, np.linalg.lstsq(x[:, 1:], y, rcond=None)[0]])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_index_equals_a_plain_solve(spark, data_root, folder):
    rows = sorted(valuation.house_price_index(spark, f"{data_root}/{folder}").collect())
    months, levels = _by_hand(f"{data_root}/{folder}")
    assert [r.month.strftime("%Y%m") for r in rows] == months
    assert all(r["index"] is None or abs(r["index"] - level) < 1e-6 for r, level in zip(rows, levels))
    assert rows[0]["index"] == 100 and sum(r["index"] is None for r in rows) < len(rows) / 2


def test_unlinked_months_and_scale(spark, scratch, data_root):
    days = ["20220105", "20220210", "20220310", "20220410", "20220506"]
    sales = [(1, 0, 100.0), (1, 1, 110.0), (1, 1, 110.0), (2, 2, 50.0), (2, 3, 75.0), (3, 4, 10.0), (4, 0, 5.0), (4, 1, 0.0)]
    found = []
    for scale in (1, 7):
        rows = [(i, f"{days[d]}T000000", scale * p) for i, d, p in sales]
        path = _write(spark, f"{scratch}/{scale}", rows, data_root)
        found.append([(r.pairs, r["index"]) for r in sorted(valuation.house_price_index(spark, path).collect())])
    assert [n for n, _ in found[0]] == [1, 1, 1, 1, 0]
    for rows in found:
        assert rows[0][1] == 100 and abs(rows[1][1] - 110) < 1e-9 and [i for _, i in rows[2:]] == [None] * 3
    assert valuation.house_price_index(spark, _write(spark, f"{scratch}/none", [], data_root)).count() == 0


def test_levels_follow_chains():
    assert linked_levels(4, [(0, 2, 1, 1.0), (2, 1, 2, 4.0), (3, 3, 5, 0.0)]) == pytest.approx([0, 3, 1, None])


def test_selected_columns_equal_plain_fits(spark, data_root):
    path = f"{data_root}/sf0.001"
    found = [(r.step, r.column, r.adjusted_r2) for r in valuation.house_column_selection(spark, path).collect()]
    sales = pd.read_parquet(f"{path}/house_sales.parquet").drop_duplicates(["id", "date"]).dropna()
    y, chosen, steps, reached = sales.price.to_numpy(), [], [], 0.0
    blocks = {c: pd.get_dummies(sales[c]).to_numpy(float)[:, 1:] if c in ("condition", "grade", "zipcode") else sales[[c]].to_numpy(float)
              for c in sales.columns if c not in ("id", "date", "price")}
    while True:
        scores = {}
        for c in blocks.keys() - set(chosen):
            x = np.hstack([np.ones((len(y), 1)), *(blocks[b] for b in [*chosen, c])])
            x = x / np.maximum(np.abs(x).max(axis=0), 1e-9)
            rest = y - x @ np.linalg.lstsq(x, y, rcond=None)[0]
            scores[c] = 1 - rest @ rest / ((y - y.mean()) ** 2).sum() * (len(y) - 1) / (len(y) - x.shape[1])
        best = max(scores, key=scores.get)
        if scores[best] - reached < 0.001:
            break
        reached = scores[best]
        chosen.append(best)
        steps.append((len(chosen), best, pytest.approx(reached, abs=1e-6)))
    assert found == steps


def test_each_sale_is_judged_by_a_model_that_never_saw_the_house(spark, data_root):
    rows = pd.DataFrame([r.asDict() for r in valuation.house_price_check(spark, f"{data_root}/sf0.01").collect()])
    assert sorted(rows["rank"]) == list(range(1, len(rows) + 1)) and set(rows.fold) == set(range(5))
    assert (rows.groupby("id").fold.nunique() == 1).all()
    gaps = (rows.price - rows.prediction).abs()[rows["rank"].argsort()]
    assert (gaps.diff().dropna() <= 0).all()
    assert 1 - ((rows.price - rows.prediction) ** 2).sum() / ((rows.price - rows.price.mean()) ** 2).sum() >= 0.85
