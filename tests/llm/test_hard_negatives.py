"""Hard negatives compared with all products, on made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabml.llm import hard_negatives


def _by_hand(rows):
    rows = [r for r in rows if r[2] is not None and r[1] is not None and all(x is not None and np.isfinite(x) for x in r[1])]
    width = max(len(r[1]) for r in rows)
    x = np.floor(256 * np.array([list(r[1]) + [0.0] * (width - len(r[1])) for r in rows], np.float32).astype(float))
    ids, labels, out = np.array([r[0] for r in rows]), np.array([r[2] for r in rows]), []
    for a in np.flatnonzero(ids % 50 == 0):
        scores = x @ x[a]
        order = [i for i in np.lexsort((ids, -scores)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            near = [i for i in order if labels[i] != labels[a] and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]][:3]
            out += [(ids[a], ids[p], rank + 1, ids[n], scores[p], scores[n]) for rank, n in enumerate(near)]
    return sorted(tuple(map(int, r)) for r in out)


def _found(spark, rows):
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumn("row", F.lit("clash")).withColumn("block", F.lit(1))
    return sorted(tuple(r) for r in hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 50 == 0).collect())


def _rows(count, width, labels, seed, spread):
    """Vectors in loose clusters, of lengths that differ by `spread`."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(8, width))
    x = (centres[rng.integers(0, 8, count)] + rng.normal(size=(count, width)) * 0.4) * np.exp(rng.normal(size=(count, 1)) * spread)
    return [(i, v.tolist(), int(rng.integers(0, labels))) for i, v in enumerate(x)]


@pytest.mark.parametrize("count, width, labels, spread", [(5000, 3, 4, 1.0), (3000, 16, 10, 0.0), (600, 2, 300, 0.3)])
def test_negatives_equal_all_products(spark, count, width, labels, spread):
    rows = _rows(count, width, labels, count, spread)
    assert _found(spark, rows) == _by_hand(rows)


def test_common_vectors_odd_rows_and_hot_labels(spark):
    rows = [(i, v, 0 if i % 3 else label) for i, v, label in _rows(1500, 4, 5, 7, 0.2)]
    rows += [(i, [0.5, 0.5, 0.5, 0.5], i % 2) for i in range(1500, 2500)]
    rows += [(3000, None, 1), (3050, [1.0, None], 1), (3100, [float("nan")], 1), (3150, [float("inf")], 2), (3200, [1.0], None),
             (3250, [], 1), (3300, [0.0, 0.0], 1), (3350, [2.0], 1), (3400, [1.0, 1.0, 1.0, 1.0, 9.0], 0)]
    assert _found(spark, rows) == _by_hand(rows)


def test_repeated_rows_and_no_rows(spark):
    rows = [(50, [1.0, 0.0], 1), (50, [1.0, 0.0], 1), (7, [0.8, 0.1], 2)]
    assert _found(spark, rows) == [(50, 50, 1, 7, 65536, 52224)] * 2
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([], "vec_id long, embedding array<float>, label int"), F.lit(True)).count() == 0


def test_narrow_ranges_are_looked_up_in_lists():
    rng = np.random.default_rng(2)
    rows = np.floor(rng.normal(size=(4000, 3)) * 1000)
    index = hard_negatives.LengthBuckets(np.arange(4000), np.arange(4000), rows)
    bucket = max(index.buckets, key=lambda b: len(b.rows))
    lengths = np.sqrt((rows**2).sum(axis=1))
    least = 0.98 * lengths[:200] * bucket.longest
    query, place, score = bucket.reaching(rows[:200], lengths[:200], least)
    all_scores = rows[:200] @ bucket.rows.T
    assert sorted(zip(query.tolist(), place.tolist())) == sorted(zip(*(x.tolist() for x in np.nonzero(all_scores >= least[:, None]))))
    assert (score == all_scores[query, place]).all()
