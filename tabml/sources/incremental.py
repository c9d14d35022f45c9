"""Restart-safe incremental loading of batch files into one table.

Each batch file is written into its own partition of the target, named after the
file, with dynamic partition overwrite. Loading a batch is therefore idempotent:
a run that stops after writing a batch but before recording it rewrites the same
partition on restart instead of appending a second copy. A ledger table records
finished batches so later runs skip them.
"""

from __future__ import annotations

import hashlib
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabml.sources.csv import CORRUPT, list_data_files, qualified, read_csv_by_header

BATCH_COL = "_batch"
LEDGER_SCHEMA = T.StructType([T.StructField("batch", T.StringType()),
                              T.StructField("file", T.StringType()),
                              T.StructField("rows", T.LongType()),
                              T.StructField("loaded_at", T.DoubleType())])


def batch_id(path: str) -> str:
    """A stable partition name for a batch file: its name plus a digest of its place in the inbox."""
    name = path.rstrip("/").rsplit("/", 1)[-1]
    safe = "".join(ch if ch.isalnum() or ch in "-_." else "_" for ch in name)
    return f"{safe}-{hashlib.sha1(path.encode()).hexdigest()[:12]}"


def loaded_files(spark: SparkSession, ledger: str) -> set:
    if not list_data_files(spark, ledger, suffix=".parquet"):
        return set()
    return {r["file"] for r in spark.read.schema(LEDGER_SCHEMA).parquet(ledger).select("file").distinct().collect()}


def load_new_batches(spark: SparkSession, inbox: str, target: str, ledger: str,
                     schema: T.StructType, quarantine: str | None = None,
                     max_batches: int | None = None) -> list:
    """Append every batch file of ``inbox`` not yet in ``ledger`` to ``target``.

    Lines that do not parse go to ``quarantine`` (``<target>_rejected`` unless named) as
    ``raw_line``. A batch without rows is recorded too. Returns the batch ids loaded by
    this run. ``max_batches`` bounds one run (a later run picks up the rest).
    """
    quarantine = quarantine or f"{target.rstrip('/')}_rejected"
    done = loaded_files(spark, ledger)
    todo = [f for f in list_data_files(spark, inbox) if f not in done]
    if max_batches is not None:
        todo = todo[:max_batches]
    loaded, root = [], qualified(spark, inbox)
    for f in todo:
        bid = batch_id(f.removeprefix(root).lstrip("/") or f)
        # kept until both outputs are written: a raw line can't be read from the file on its own
        parsed = read_csv_by_header(spark, f, schema).withColumn(BATCH_COL, F.lit(bid)).persist()
        good = parsed.filter(F.col(CORRUPT).isNull()).select(*[c.name for c in schema.fields], BATCH_COL)
        bad = parsed.filter(F.col(CORRUPT).isNotNull()).select(F.col(CORRUPT).alias("raw_line"), BATCH_COL)
        for rows, folder in ((good, target), (bad, quarantine)):
            (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                 .partitionBy(BATCH_COL).parquet(folder))
        count = good.count()
        parsed.unpersist()
        spark.createDataFrame([(bid, f, count, time.time())], LEDGER_SCHEMA) \
             .coalesce(1).write.mode("append").parquet(ledger)
        loaded.append(bid)
    return loaded


def read_loaded(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """The loaded table in declared columns (the batch partition column dropped)."""
    with_batch = T.StructType([*schema.fields, T.StructField(BATCH_COL, T.StringType())])
    return spark.read.schema(with_batch).parquet(target).select(*[c.name for c in schema.fields])
