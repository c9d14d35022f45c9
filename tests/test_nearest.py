"""Nearest earlier rows compared with brute force, on made-up sales."""

import random

import pytest

from tabml.operators.nearest import nearest_earlier


def _by_hand(rows, k):
    out = []
    for group, size, day, own, _ in rows:
        earlier = [r for r in rows if r[0] == group and r[2] < day and r[3] != own]
        earlier.sort(key=lambda r: (abs(r[1] - size), [-ord(c) for c in r[2]], r[3]))
        out += [(own, day, i + 1, r[3], r[2], r[4]) for i, r in enumerate(earlier[:k])]
    return sorted(out)


@pytest.mark.parametrize("sizes, days, houses", [(400, 60, 5000), (3, 5, 5000), (40, 300, 12)])
@pytest.mark.parametrize("block_rows", [40, 400])
def test_nearest_earlier_equals_brute_force(spark, sizes, days, houses, block_rows):
    rng, rows = random.Random(sizes), {}
    for _ in range(1500):
        house, day = rng.randrange(houses), f"{rng.randrange(days):04d}"
        group = 0 if rng.random() < 0.5 else rng.randrange(5)  # one group holds more than half
        rows[house, day] = (group, rng.randrange(sizes), day, house, float(rng.randrange(100)))
    rows = list(rows.values())
    df = spark.createDataFrame(rows, "group int, size int, day string, id long, price double")
    assert sorted(tuple(r) for r in nearest_earlier(df, 5, block_rows).collect()) == _by_hand(rows, 5)


def test_no_rows(spark):
    assert nearest_earlier(spark.createDataFrame([], "group int, size int, day string, id long, price double"), 5).count() == 0
