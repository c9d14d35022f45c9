import math

from pyspark.sql import functions as F

from tabml.functions.columns import (country_group, keyed_unit, label_at_least, label_inactive,
                                     ratio, register_grouping, zero_if_null)


def test_country_rule_edge_values(spark):
    values = ["GB", "UNKNOWN", "CH", "EU", "EL", "GR", "gb", "", None, " GB", "UK", "US", "IN"]
    df = spark.createDataFrame([(v,) for v in values], "country string")
    got = [r[0] for r in df.select(country_group("country")).collect()]
    assert got == ["GB", "UNKNOWN", "EUROPE", "EUROPE", "EUROPE", "OTHER", "OTHER", "OTHER",
                   "OTHER", "OTHER", "OTHER", "US", "IN"]


def test_registered_grouping_matches_column_rule(spark):
    register_grouping(spark, "grp")
    values = ["GB", "DE", "de", None, "XX", "EU"]
    df = spark.createDataFrame([(v,) for v in values], "country string")
    a = [r[0] for r in df.select(country_group("country")).collect()]
    b = [r[0] for r in df.selectExpr("grp(country)").collect()]
    assert a == b
    plan = df.selectExpr("grp(country)")._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan


def test_labels_and_fills(spark):
    df = spark.createDataFrame([(None,), (0,), (1,), (4,), (-1,)], "v int")
    paid = [r[0] for r in df.select(label_at_least("v")).collect()]
    inactive = [r[0] for r in df.select(label_inactive("v")).collect()]
    filled = [r[0] for r in df.select(zero_if_null("v")).collect()]
    assert paid == [0, 0, 1, 1, 0]
    assert inactive == [1, 1, 0, 0, 1]
    assert filled == [0, 0, 1, 4, -1]


def test_zero_fill_keeps_nan(spark):
    df = spark.createDataFrame([(None,), (float("nan"),), (3.0,)], "v double")
    got = [r[0] for r in df.select(zero_if_null("v")).collect()]
    assert got[0] == 0 and math.isnan(got[1]) and got[2] == 3.0


def test_ratio_never_fails(spark):
    df = spark.createDataFrame([(1, 2), (1, 0), (1, None), (None, 3)], "a int, b int")
    assert [r[0] for r in df.select(ratio("a", "b")).collect()] == [0.5, None, None, None]


def test_keyed_unit_is_md5_prefix(spark):
    import hashlib
    ids = [1000000006, 7, 123456789012]
    df = spark.createDataFrame([(i,) for i in ids], "id long")
    got = [r[0] for r in df.select(keyed_unit("id", 42)).collect()]
    want = [int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16) / 2 ** 32 for i in ids]
    assert got == want


def test_keyed_unit_ignores_partitioning(spark):
    df = spark.range(2000).withColumnRenamed("id", "k")
    a = {r.k: r.u for r in df.select("k", keyed_unit("k").alias("u")).collect()}
    b = {r.k: r.u for r in df.repartition(7).select("k", keyed_unit("k").alias("u")).collect()}
    assert a == b
