"""Running totals, ranks and medians compared with plain calculations, on made-up rows."""

import statistics

from pyspark.sql import functions as F

from tabml.operators.ranks import exact_medians, ranked, running_totals


def _rows(spark):
    """One group holds most rows; one is NULL; values repeat."""
    rows = [(None if i % 11 == 0 else "a" if i % 5 else "b", i * 7919 % 513 / 4) for i in range(3000)] + [("c", None), ("a", None), ("d", 1.0)]
    return rows, spark.createDataFrame(rows, "g string, x double").repartition(7)


def test_running_totals_go_on_across_ranges(spark):
    rows, df = _rows(spark)
    counted = df.groupBy("g", "x").agg(F.count(F.lit(1)).alias("n"))
    found = running_totals(counted, ["g"], [F.col("x")], {"upto": F.col("n")}).collect()
    assert len(found) == len({(g, x) for g, x in rows})
    for r in found:
        assert r.upto == sum(g == r.g and (x is None or (r.x is not None and x <= r.x)) for g, x in rows)


def test_ranks_have_no_gaps(spark):
    _, df = _rows(spark)
    found = sorted(ranked(df, [F.desc("x"), "g"]).collect(), key=lambda r: r["rank"])
    assert [r["rank"] for r in found] == list(range(1, 3004))
    values = [r.x for r in found if r.x is not None]
    assert values == sorted(values, reverse=True)


def test_medians_are_exact(spark):
    rows, df = _rows(spark)
    found = {r.g: r.median for r in exact_medians(df, ["g"], "x").collect()}
    assert found == {g: statistics.median([x for h, x in rows if h == g and x is not None]) for g in (None, "a", "b", "d")}
    assert exact_medians(df.limit(0), ["g"], "x").count() == 0
