"""Tables that jobs replace or keep up to date, safe against runs that stop midway.

A replaced table lives in numbered folders. A new version is written beside the old one and counts once Spark
has marked it complete, so readers never meet a half-written table, and results returned earlier stay readable.

The table of latest sales is kept in buckets by house id. A batch rewrites the buckets it touches. A small commit
record, itself such a replaced table, says which version holds each bucket.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabml.session import shared_folder

#: Enough for small tables; let a bucket hold some hundred megabytes.
BUCKETS = 16

STATE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("date", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("dates", T.ArrayType(T.StringType())),
])


def table_folder(spark: SparkSession, name: str, source: str) -> str:
    """Where the table ``name`` derived from the folder ``source`` is kept."""
    return f"{shared_folder(spark)}/tabml-tables/{name}-{hashlib.sha1(source.encode()).hexdigest()[:12]}"


def _versions(spark: SparkSession, target: str) -> dict[int, bool]:
    """Numbers of the versions in ``target``, and whether each is complete."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    folder = path(target)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return {}
    found = [st.getPath() for st in fs.listStatus(folder) if st.isDirectory()]
    return {int(p.getName()[1:]): fs.exists(path(p, "_SUCCESS")) for p in found
            if p.getName().startswith("v") and p.getName()[1:].isdigit()}


def _version_path(target: str, version: int) -> str:
    return f"{target.rstrip('/')}/v{version:06d}"


def next_version(spark: SparkSession, target: str) -> int:
    """A number that no run has used, complete or not."""
    return max(_versions(spark, target), default=0) + 1


def current_table(spark: SparkSession, target: str) -> DataFrame | None:
    """The newest complete version, if there is one."""
    complete = [version for version, done in _versions(spark, target).items() if done]
    return spark.read.parquet(_version_path(target, max(complete))) if complete else None


def replace_table(df: DataFrame, target: str) -> DataFrame:
    """Write ``df`` as the new version of the table in ``target`` and return it."""
    path = _version_path(target, next_version(df.sparkSession, target))
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def batch_state(batch: DataFrame) -> DataFrame:
    """Reduce a batch of sales to one state row per id.

    Copies (equal id and date) collapse first, with map-side combine, so a
    house sent many times never holds more than its distinct sale dates.
    """
    sales = batch.select("id", "date", "price").dropDuplicates(["id", "date"])
    return sales.groupBy("id").agg(
        F.max(F.struct("date", "price")).alias("_l"),
        F.collect_set("date").alias("dates")).select(
        "id", F.col("_l.date").alias("date"), F.col("_l.price").alias("price"), "dates")


def merge_states(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per id, keep the sale with the greatest date and the union of dates seen."""
    both = old.select("id", "date", "price", "dates").unionByName(
        new.select("id", "date", "price", "dates"))
    return both.groupBy("id").agg(
        F.max(F.struct("date", "price")).alias("_l"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("dates")))).alias("dates"),
    ).select("id", F.col("_l.date").alias("date"), F.col("_l.price").alias("price"), "dates")


def _held(spark: SparkSession, target: str) -> dict[int, int]:
    """The version that holds each bucket, by the newest commit record."""
    record = current_table(spark, f"{target}/commits")
    return {r["bucket"]: r["version"] for r in record.collect()} if record else {}


def _read_buckets(spark: SparkSession, target: str, held: dict[int, int]) -> DataFrame:
    paths = [f"{_version_path(f'{target}/data', version)}/bucket={bucket}" for bucket, version in sorted(held.items())]
    return spark.read.schema(STATE_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], STATE_SCHEMA)


def upsert_latest_sales(spark: SparkSession, target: str, batch: DataFrame, buckets: int = BUCKETS) -> set[int]:
    """Apply one batch of sales; returns the buckets it rewrote.

    Inserts new ids, replaces a row only by a later sale, and is a no-op in content when the same batch is applied
    again. One run at a time may write a table, always with the same number of ``buckets``.
    """
    bucket = F.pmod(F.xxhash64("id"), F.lit(buckets)).cast("int")
    touched = {r[0] for r in batch.select(bucket).distinct().collect()}
    if not touched:
        return touched
    held = _held(spark, target)
    old = _read_buckets(spark, target, {b: v for b, v in held.items() if b in touched})
    version = next_version(spark, f"{target}/data")
    merged = merge_states(old, batch_state(batch)).withColumn("bucket", bucket)
    merged.repartition("bucket").write.partitionBy("bucket").parquet(_version_path(f"{target}/data", version))
    rows = sorted({**held, **dict.fromkeys(touched, version)}.items())
    replace_table(spark.createDataFrame(rows, "bucket int, version int").coalesce(1), f"{target}/commits")
    return touched


def latest_sales_table(spark: SparkSession, target: str) -> DataFrame:
    """(id, date, price, sales): each house's latest sale and its count of sale dates."""
    s = _read_buckets(spark, target, _held(spark, target))
    return s.select("id", "date", "price", F.size("dates").cast("bigint").alias("sales"))
