"""Structured Streaming jobs over arriving observation and trial files.

Every job keeps its progress and operator state in a checkpoint folder, so a
stopped query restarts where it left off: no row is lost, counted twice or
emitted twice. Outputs are either appended through the file sink (whose commit
log makes appends exactly-once) or, for running aggregates, rewritten per
micro-batch by ``foreachBatch`` under the batch id, which is idempotent when a
batch is replayed after a failure.

Runs use ``trigger(availableNow=True)``: all data present at start is processed
in bounded micro-batches and the query stops; scheduling a run again continues
from the checkpoint.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.functions.columns import country_group, label_at_least
from tabml.sources.tables import SCHEMAS

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# Rows may arrive up to 30 days behind the newest event time; one day of margin.
TRIAL_LATENESS = "31 days"


@contextmanager
def rocksdb_state(spark: SparkSession):
    """Queries started within keep large state (distinct rows, seen ids) in RocksDB on local disk instead of
    executor memory, unless a provider was chosen explicitly. The session's own setting comes back afterwards."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    chosen = current and not current.endswith("HDFSBackedStateStoreProvider")
    if not chosen:
        spark.conf.set(key, ROCKSDB)
    try:
        yield
    finally:
        if not chosen:
            spark.conf.set(key, current) if current else spark.conf.unset(key)


def read_stream(spark: SparkSession, folder: str, table: str, glob: str | None = None,
                max_files: int | None = None) -> DataFrame:
    """Parquet files of ``table`` arriving in ``folder`` as a stream (declared schema)."""
    r = spark.readStream.schema(SCHEMAS[table])
    if glob:
        r = r.option("pathGlobFilter", glob)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(folder)


def _run(query):
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def _snapshot_writer(out: str):
    """foreachBatch sink that rewrites the full result under the batch id."""
    def write(batch_df: DataFrame, batch_id: int):
        batch_df.write.mode("overwrite").parquet(f"{out}/batch={batch_id:012d}")
    return write


def latest_snapshot(spark: SparkSession, out: str) -> DataFrame:
    """The result written by the newest completed micro-batch."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(out)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = sorted(st.getPath().getName() for st in fs.listStatus(p)
                   if st.getPath().getName().startswith("batch=")
                   and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")))
    return spark.read.parquet(f"{out}/{names[-1]}")


def country_counts_stream(stream: DataFrame, out: str, checkpoint: str):
    """Running counts per country group: rows, active rows, next-month inactive.

    The state holds one row per group, so it stays tiny whatever the volume;
    each micro-batch rewrites the complete result.
    """
    active = F.col("is_cancelled") == F.lit(False)
    inactive = F.coalesce(F.col("next_month_views") <= 0, F.lit(True))
    agg = stream.groupBy(country_group("country").alias("country_group")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(active.cast("bigint")), F.lit(0)).cast("bigint").alias("active_rows"),
        F.coalesce(F.sum((active & inactive).cast("bigint")), F.lit(0)).cast("bigint")
         .alias("inactive_next"))
    q = (agg.writeStream.outputMode("complete").foreachBatch(_snapshot_writer(out))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return _run(q)


def distinct_rows_stream(stream: DataFrame, out: str, checkpoint: str):
    """Append each distinct observation row once, late rows included.

    Deduplication on all columns keeps every seen row in state (no watermark:
    late rows must not be dropped), which is why the state lives in RocksDB.
    """
    with rocksdb_state(stream.sparkSession):
        q = (stream.dropDuplicates().writeStream.outputMode("append").format("parquet")
                   .option("path", out).option("checkpointLocation", checkpoint)
                   .trigger(availableNow=True).start())
    return _run(q)


def daily_conversions_stream(stream: DataFrame, out: str, checkpoint: str,
                             lateness: str = TRIAL_LATENESS):
    """Trials and conversions per UTC day of start; copies of a trial count once.

    Copies carry the same start time, so de-duplicating on (trial_id, started_at)
    under a watermark drops every copy while letting the seen-id state expire
    once rows can no longer arrive.
    """
    deduped = (stream.withWatermark("started_at", lateness)
                     .dropDuplicates(["trial_id", "started_at"]))
    day = F.to_date(F.to_utc_timestamp(F.col("started_at"), F.current_timezone()))
    agg = deduped.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("trials"),
        F.coalesce(F.sum(F.coalesce(F.col("payments_made") >= 1, F.lit(False)).cast("bigint")),
                   F.lit(0)).cast("bigint").alias("converted"))
    q = (agg.writeStream.outputMode("complete").foreachBatch(_snapshot_writer(out))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return _run(q)


def trial_labels_stream(stream: DataFrame, out: str, checkpoint: str,
                        lateness: str = TRIAL_LATENESS):
    """Each trial once with its country group and paid label, appended to ``out``."""
    deduped = (stream.withWatermark("started_at", lateness)
                     .dropDuplicates(["trial_id", "started_at"]))
    labeled = deduped.select("trial_id", "started_at",
                             country_group("country").alias("country_group"),
                             label_at_least("payments_made").alias("label"))
    q = (labeled.writeStream.outputMode("append").format("parquet").option("path", out)
                .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return _run(q)


def score_views_stream(stream: DataFrame, model_path: str, out: str, checkpoint: str):
    """Score arriving observations with a saved views model and append predictions.

    The same preparation as training applies (active rows, NULL counts as 0);
    rows with a NULL model input or a category the model has not seen are set
    aside.
    """
    from tabml.functions.columns import zero_if_null
    from tabml.operators.weights import with_scores

    categories = ["payment_method_type", "country", "rebill_period_in_months"]
    prepared = (stream.filter(F.col("is_cancelled") == F.lit(False))
                      .withColumns({c: zero_if_null(c) for c in
                                    ["firstSub", "all_time_views", "last_month_views"]})
                      .withColumn("label", zero_if_null("next_month_views").cast("int"))
                      .dropna(subset=["age", *categories]))
    scored = with_scores(prepared, model_path, categories, "prediction").select("customer_id", "observation_date", "label",
                                              F.col("prediction").cast("double"))
    q = (scored.writeStream.outputMode("append").format("parquet").option("path", out)
               .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return _run(q)
