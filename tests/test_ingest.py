import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabml.operators.state import latest_sales_table, upsert_latest_sales
from tabml.sources import csv as csvsrc
from tabml.sources.incremental import load_new_batches, read_loaded
from tabml.sources.tables import CHAPTER_VIEWS, GYM_COMPETITORS, SCHEMAS


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


# Rows made up for the test: quoted commas, doubled quotes, a line break, an empty
# string beside a NULL, a leading space, non-ASCII text and a line that does not parse.
GYM_A = ('CompetitorID,Gender,Age,Height,Weight,NoOfReps\n'
         '1,M,30,180,80,25\n'
         '2," F",,170,60,\n'
         '3,"",40,160,70,20\n'
         '4,,41,161,71,21\n'
         'x5,M,1,1,1,1\n')
GYM_B = ('NoOfReps,Weight,Height,Age,Gender,CompetitorID\n'
         '30,90,190,22,"Ü, ""q""\nline",6\n')


def test_csv_binds_by_header_and_quarantines(spark, scratch):
    _write(f"{scratch}/in/a.csv", GYM_A)
    _write(f"{scratch}/in/sub/b.csv", GYM_B)
    loaded, bad = csvsrc.load_csv_table(spark, f"{scratch}/in", GYM_COMPETITORS,
                                        f"{scratch}/t", f"{scratch}/q")
    rows = {r.CompetitorID: r for r in loaded.collect()}
    assert set(rows) == {1, 2, 3, 4, 6}
    assert rows[2].Gender == " F" and rows[2].Age is None and rows[2].NoOfReps is None
    assert rows[3].Gender == "" and rows[4].Gender is None
    assert rows[6].Gender == 'Ü, "q"\nline' and rows[6].Age == 22 and rows[6].NoOfReps == 30
    assert [r.raw_line for r in bad.collect()] == ["x5,M,1,1,1,1"]


def test_csv_missing_column_fails(spark, scratch):
    _write(f"{scratch}/in/a.csv", "CompetitorID,Gender,Age,Height,Weight\n1,M,3,4,5\n")
    with pytest.raises(csvsrc.HeaderMismatch):
        csvsrc.read_csv_by_header(spark, f"{scratch}/in", GYM_COMPETITORS)


def test_schema_inference_report(spark, scratch):
    _write(f"{scratch}/e/a.csv", "i,big,d,b,day,ts,txt,empty\n"
           "1,3000000000,1.5,TRUE,2020-01-02,2023-02-01T00:10:45.527733Z,20220528T000000,\n"
           "2,4,2,false,2020-01-03,2023-02-01T00:10:46.000001Z,x,\n")
    rep = {r.column: r.type for r in csvsrc.csv_schema_report(
        spark, {"e": f"{scratch}/e"}).collect()}
    assert rep == {"i": "int", "big": "bigint", "d": "double", "b": "boolean", "day": "date",
                   "ts": "timestamp", "txt": "string", "empty": "string"}


def test_incremental_load_restarts_without_double_load(spark, scratch, data_root):
    path = os.path.join(data_root, "sf0.001")
    src = spark.read.parquet(f"{path}/chapter_views.parquet")
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in src.columns]), F.lit(4))
    for i in range(4):
        (src.filter(bucket == i).coalesce(1).write.options(
            header="true", escape='"', ignoreLeadingWhiteSpace="false",
            ignoreTrailingWhiteSpace="false").csv(f"{scratch}/inbox/b{i}"))
    args = (f"{scratch}/inbox", f"{scratch}/t", f"{scratch}/ledger", CHAPTER_VIEWS)
    assert len(load_new_batches(spark, *args, max_batches=1)) == 1
    assert len(load_new_batches(spark, *args)) == 3
    assert load_new_batches(spark, *args) == []
    out = read_loaded(spark, f"{scratch}/t", CHAPTER_VIEWS)
    assert out.exceptAll(src).count() == 0 and src.exceptAll(out).count() == 0


def test_latest_sale_upsert_is_order_free_and_idempotent(spark, scratch, data_root):
    path = os.path.join(data_root, "odd")
    sales = spark.read.parquet(f"{path}/house_sales.parquet")
    bucket = F.pmod(F.xxhash64("id", "date"), F.lit(3))
    results = []
    for order, target in (([0, 1, 2], "a"), ([2, 1, 0, 1], "b")):
        for i in order:
            upsert_latest_sales(spark, f"{scratch}/{target}", sales.filter(bucket == i))
        results.append(sorted(tuple(r) for r in latest_sales_table(
            spark, f"{scratch}/{target}").collect()))
    assert results[0] == results[1]
    whole = {r.id: r for r in sales.groupBy("id").agg(
        F.max(F.struct("date", "price")).alias("l"),
        F.countDistinct("date").alias("n")).select("id", "l.date", "l.price", "n").collect()}
    for id_, date, price, n in results[0]:
        assert (date, price, n) == (whole[id_].date, whole[id_].price, whole[id_].n)


GYM_HEADER = "CompetitorID,Gender,Age,Height,Weight,NoOfReps\n"


def test_incremental_load_loses_nothing(spark, scratch):
    _write(f"{scratch}/inbox/monday/data.csv", GYM_HEADER + "1,M,30,180,80,50\n")
    _write(f"{scratch}/inbox/tuesday/data.csv", GYM_HEADER + "2,F,31,170,60,55\nx2,F,31,170,60,55\n")
    _write(f"{scratch}/inbox/wednesday/data.csv", GYM_HEADER)
    args = (f"{scratch}/inbox", f"{scratch}/t", f"{scratch}/ledger", GYM_COMPETITORS)
    assert len(load_new_batches(spark, *args)) == 3
    assert load_new_batches(spark, *args) == []
    assert sorted(r.CompetitorID for r in read_loaded(spark, f"{scratch}/t", GYM_COMPETITORS).collect()) == [1, 2]
    rejected = spark.read.parquet(f"{scratch}/t_rejected").collect()
    assert [r.raw_line for r in rejected] == ["x2,F,31,170,60,55"]


def test_incremental_load_starts_with_an_empty_batch(spark, scratch):
    _write(f"{scratch}/inbox/a.csv", GYM_HEADER)
    args = (f"{scratch}/inbox", f"{scratch}/t", f"{scratch}/ledger", GYM_COMPETITORS)
    assert len(load_new_batches(spark, *args)) == 1
    assert load_new_batches(spark, *args) == []
    assert read_loaded(spark, f"{scratch}/t", GYM_COMPETITORS).count() == 0


def test_incremental_load_repeats_a_batch_that_was_not_recorded(spark, scratch):
    _write(f"{scratch}/inbox/a.csv", GYM_HEADER + "1,M,30,180,80,50\n")
    load_new_batches(spark, f"{scratch}/inbox", f"{scratch}/t", f"{scratch}/lost", GYM_COMPETITORS)
    # stopped after the write: the ledger knows nothing of it
    load_new_batches(spark, f"{scratch}/inbox", f"{scratch}/t", f"{scratch}/ledger", GYM_COMPETITORS)
    assert read_loaded(spark, f"{scratch}/t", GYM_COMPETITORS).count() == 1


def test_large_files_without_line_breaks_in_values_are_cut(spark, scratch):
    schema = T.StructType([T.StructField("n", T.LongType()), T.StructField("s", T.StringType())])
    rows = [(i, f'made "up", value {i}') for i in range(20_000)]
    plain, broken = f"{scratch}/plain", f"{scratch}/broken"
    for path, more in ((plain, []), (broken, [(-1, "two\nlines")])):
        spark.createDataFrame(rows + more, schema).coalesce(1).write.options(header=True, quote='"', escape='"').csv(path)
    spark.conf.set("spark.sql.files.maxPartitionBytes", 100_000)
    try:
        for path, count in ((plain, 20_000), (broken, 20_001)):
            whole = csvsrc.read_csv_by_header(spark, path, schema)
            cut = csvsrc.read_csv_by_header(spark, path, schema, whole_bytes=1000)
            assert whole.rdd.getNumPartitions() == 1 and (cut.rdd.getNumPartitions() > 3) == (path == plain)
            found = {tuple(r) for r in cut.select("n", "s").collect()}
            assert len(found) == count and found == {tuple(r) for r in whole.select("n", "s").collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
