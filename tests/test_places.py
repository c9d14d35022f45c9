"""Nearest places compared with brute force, on made-up locations."""

import math
import random

import pytest

from tabml.operators.places import EARTH_METRES, nearest_places


def _metres(a, b):
    (lat, long), (lat2, long2) = ([math.radians(x) for x in p[1:3]] for p in (a, b))
    h = math.sin((lat2 - lat) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((long2 - long) / 2) ** 2
    return math.floor(round(2 * EARTH_METRES * math.asin(min(1, math.sqrt(h))), 6) + 0.5)


def _by_hand(rows, k):
    return {a[0]: sorted((_metres(a, b), b[0], b[3]) for b in rows if b[0] != a[0])[:k] for a in rows}


def _town(rng, lat, long, width):
    return lat + round(rng.uniform(-width, width), 5), long + round(rng.uniform(-width, width), 5)


@pytest.mark.parametrize("block_rows", [30, 200, 5000])
def test_nearest_places_equal_brute_force(spark, block_rows):
    rng, rows = random.Random(block_rows), []
    for i in range(700):
        kind = rng.random()
        if kind < 0.35:
            place = (47.5, -122.25)  # one place holds a third of all rows
        elif kind < 0.6:
            place = _town(rng, 47.51, -122.2, 0.0001)  # many within a few metres
        elif kind < 0.8:
            place = _town(rng, 10.0, 0.0, 0.2)
            place = place[0], (place[1] + 360) % 360 - 180  # on both sides of the date line
        elif kind < 0.9:
            place = (rng.choice([90.0, 89.9999, -0.0, 0.0]), rng.choice([-180.0, 180.0, 0.0, -0.0, 77.0]))
        else:
            place = (rng.uniform(-80, 80), rng.uniform(-180, 180))
        rows.append((i * 7 % 1009, *place, None if i % 9 == 0 else i))
    df = spark.createDataFrame(rows, "id long, lat double, long double, value int")
    found = {r.id: [tuple(f) for f in r.found] for r in nearest_places(df, 5, block_rows).collect()}
    assert found == _by_hand(rows, 5)


def test_few_rows_and_none(spark):
    df = spark.createDataFrame([(1, 0.0, 0.0, "a"), (2, 0.0, 180.0, None), (3, 1.0, 0.0, "c")], "id long, lat double, long double, value string")
    found = {r.id: [f.id for f in r.found] for r in nearest_places(df, 5, 1).collect()}
    assert found == {1: [3, 2], 2: [3, 1], 3: [1, 2]}
    assert [r.found for r in nearest_places(df.limit(1), 5).collect()] == [[]]
    assert nearest_places(df.limit(0), 5).count() == 0
