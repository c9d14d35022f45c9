"""Replaced and upserted tables when runs repeat or stop midway, on made-up sales."""

import os

from tabml.operators import state


def test_a_run_that_stops_leaves_the_old_table(spark, scratch):
    target = f"{scratch}/table"
    assert state.current_table(spark, target) is None
    first = state.replace_table(spark.range(3), target)
    os.makedirs(f"{target}/v000002")  # what a stopped run leaves: files, but no mark of completion
    assert state.current_table(spark, target).count() == 3
    second = state.replace_table(spark.range(5), target)
    assert (first.count(), second.count(), state.current_table(spark, target).count()) == (3, 5, 5)
    assert state.next_version(spark, target) == 4


def test_a_batch_rewrites_only_the_buckets_it_touches(spark, scratch):
    sales = spark.range(200).selectExpr("id", "'20220101T000000' AS date", "1.0D AS price")
    later = spark.createDataFrame([(7, "20230101T000000", 9.0), (7, "20210101T000000", 3.0)], "id long, date string, price double")
    target = f"{scratch}/sales"
    assert len(state.upsert_latest_sales(spark, target, sales, 16)) == 16
    before = state._held(spark, target)
    for _ in range(2):
        touched = state.upsert_latest_sales(spark, target, later, 16)
        assert len(touched) == 1
    after = state._held(spark, target)
    assert {b for b in before if before[b] != after[b]} == touched
    rows = {r.id: tuple(r)[1:] for r in state.latest_sales_table(spark, target).collect()}
    assert len(rows) == 200 and rows[7] == ("20230101T000000", 9.0, 3) and rows[8] == ("20220101T000000", 1.0, 1)
    assert state.upsert_latest_sales(spark, target, later.limit(0), 16) == set()
