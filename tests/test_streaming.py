import os

from pyspark.sql import functions as F

from duck import rows_key
from tabml.plans import streams
from tabml.streaming import jobs


def _stage_files(spark, df, folder, parts):
    """Split a table into ``parts`` Parquet files that arrive one after another."""
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(parts))
    for i in range(parts):
        df.filter(bucket == i).coalesce(1).write.parquet(f"{folder}/f{i:02d}")


def _copy(src, dst):
    import shutil
    shutil.copytree(src, dst)


def test_country_counts_restart(spark, scratch, data_root):
    path = os.path.join(data_root, "odd")
    views = spark.read.parquet(f"{path}/chapter_views.parquet")
    _stage_files(spark, views, f"{scratch}/staged", 4)
    inbox = f"{scratch}/inbox"
    os.makedirs(inbox)
    for i in range(4):
        _copy(f"{scratch}/staged/f{i:02d}", f"{inbox}/f{i:02d}")
        stream = spark.readStream.schema(views.schema).option("recursiveFileLookup", "true") \
            .parquet(inbox)
        jobs.country_counts_stream(stream, f"{scratch}/out", f"{scratch}/ck")
    got = jobs.latest_snapshot(spark, f"{scratch}/out")
    batch = streams.chapter_views_stream_country_counts(spark, path)
    assert rows_key(got.collect()) == rows_key(batch.collect())


def _stage_by_time(spark, trials, folder):
    """Three files in start-time order; one in ten rows of the 20 days before a cut
    arrives late, in the next file, and every trial appears again as a copy there."""
    cuts = ["2023-06-01", "2023-10-01"]
    ts = F.col("started_at")
    part = F.when(ts < F.lit(cuts[0]).cast("timestamp"), 0) \
            .when(ts < F.lit(cuts[1]).cast("timestamp"), 1).otherwise(2)
    late = F.lit(False)
    for c in cuts:
        cut = F.lit(c).cast("timestamp")
        late = late | ((ts < cut) & (ts >= cut - F.expr("INTERVAL 20 DAYS")))
    late = late & (F.pmod(F.col("trial_id"), F.lit(10)) == 0)
    staged = trials.withColumn("_p", F.when(late, part + 1).otherwise(part))
    copies = trials.filter(F.pmod(F.col("trial_id"), F.lit(50)) == 0).withColumn("_p", part)
    both = staged.unionByName(copies)
    for i in range(3):
        both.filter(F.col("_p") == i).drop("_p").coalesce(1).write.parquet(f"{folder}/f{i:02d}")


def test_dedupe_and_labels_restart_with_late_rows(spark, scratch, data_root):
    path = os.path.join(data_root, "odd")
    trials = spark.read.parquet(f"{path}/free_trials.parquet")
    _stage_by_time(spark, trials, f"{scratch}/staged")
    inbox = f"{scratch}/inbox"
    os.makedirs(inbox)
    for i in range(3):
        _copy(f"{scratch}/staged/f{i:02d}", f"{inbox}/f{i:02d}")
        stream = spark.readStream.schema(trials.schema).option("recursiveFileLookup", "true") \
            .parquet(inbox)
        jobs.trial_labels_stream(stream, f"{scratch}/labels", f"{scratch}/ck1")
        stream = spark.readStream.schema(trials.schema).option("recursiveFileLookup", "true") \
            .parquet(inbox)
        jobs.daily_conversions_stream(stream, f"{scratch}/daily", f"{scratch}/ck2")
    labels = spark.read.parquet(f"{scratch}/labels")
    assert labels.count() == trials.select("trial_id").distinct().count()
    assert labels.groupBy("trial_id").count().filter("count > 1").count() == 0
    daily = jobs.latest_snapshot(spark, f"{scratch}/daily")
    once = trials.dropDuplicates(["trial_id"])
    want = once.groupBy(F.to_date("started_at").alias("day")).agg(
        F.count(F.lit(1)).alias("trials"),
        F.sum(F.coalesce(F.col("payments_made") >= 1, F.lit(False)).cast("long")).alias("c"))
    assert rows_key(daily.collect()) == rows_key(want.collect())


def _in_several_files(spark, data_root, folder, table):
    """The small tables' ``table`` again, as a folder of three Parquet files."""
    spark.read.parquet(f"{data_root}/sf0.001/{table}.parquet").repartition(3).write.parquet(f"{folder}/{table}.parquet")
    return folder


def test_country_counts_of_a_table_in_several_files(spark, scratch, data_root):
    folder = _in_several_files(spark, data_root, scratch, "chapter_views")
    got, want = (streams.chapter_views_stream_country_counts(spark, f) for f in (folder, f"{data_root}/sf0.001"))
    assert rows_key(got.collect()) == rows_key(want.collect()) != []


def test_distinct_rows_of_a_table_in_several_files(spark, scratch, data_root):
    folder = _in_several_files(spark, data_root, scratch, "chapter_views")
    got = streams.chapter_views_stream_dedupe(spark, folder)
    assert rows_key(got.collect()) == rows_key(spark.read.parquet(f"{folder}/chapter_views.parquet").distinct().collect())


def test_daily_conversions_of_a_table_in_several_files(spark, scratch, data_root):
    folder = _in_several_files(spark, data_root, scratch, "free_trials")
    got, want = (streams.free_trials_stream_daily_conversions(spark, f) for f in (folder, f"{data_root}/sf0.001"))
    assert rows_key(got.collect()) == rows_key(want.collect()) != []


def test_labels_of_a_table_in_several_files(spark, scratch, data_root):
    folder = _in_several_files(spark, data_root, scratch, "free_trials")
    got, want = (streams.free_trials_stream_labeling(spark, f) for f in (folder, f"{data_root}/sf0.001"))
    assert rows_key(got.select("trial_id", "label").collect()) == rows_key(want.select("trial_id", "label").collect()) != []


def test_scores_of_a_table_in_several_files(spark, scratch, data_root):
    folder = _in_several_files(spark, data_root, scratch, "chapter_views")
    got, want = (streams.subscriber_views_stream_scoring(spark, f).select("customer_id", "observation_date", "label")
                 for f in (folder, f"{data_root}/sf0.001"))
    assert rows_key(got.collect()) == rows_key(want.collect()) != []
