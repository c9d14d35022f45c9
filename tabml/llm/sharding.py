"""A reproducible global shuffle into shards of equal row counts.

Rows are numbered 0 to N - 1 in an order that depends only on their content. A Feistel
network permutes the numbers; a result of N or more is permuted again until it falls below
N (cycle walking). The permuted number gives a row's shard and its slot there, so both can be
computed for any row number without looking at the other rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.llm.common import checkpointed, read
from tabml.llm.words import mix

ROUNDS = 4


def permute(numbers: np.ndarray, n: int, seed: int) -> np.ndarray:
    """A permutation of 0 .. n - 1, applied to `numbers`."""
    half = np.uint64(max(1, (max(n - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(seed) * np.uint64(0x9E3779B97F4A7C15 % (1 << 32)))
    out = numbers.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        x = out[walking]
        left, right = x >> half, x & mask
        for key in keys:
            left, right = right, left ^ (mix(right + key) & mask)
        out[walking] = (left << half) | right
        walking = walking[out[walking] >= n]
    return out.astype(np.int64)


def number_rows(df: DataFrame, keys: list[str]) -> tuple[DataFrame, int]:
    """`df` with `row_number` (0 to N - 1, in an order fixed by `keys`), and N.

    Rows that agree in all keys are numbered in any order among themselves. Only the number of
    rows in each partition reaches the driver.
    """
    ranged = df.withColumn("_order", F.xxhash64(*keys)).withColumn("_tie", F.monotonically_increasing_id())
    order = ["_order", *keys, "_tie"]
    placed = checkpointed(ranged.repartitionByRange(*order).sortWithinPartitions(*order).drop("_order", "_tie")
                          .withColumn("_place", F.monotonically_increasing_id()))
    part = F.shiftright("_place", 33)
    counts = dict(placed.groupBy(part.alias("part")).count().collect())
    before = np.zeros(max(counts, default=-1) + 2, np.int64)
    for i, n in counts.items():
        before[i + 1] = n
    before = np.cumsum(before)

    @F.pandas_udf("long")
    def numbered(place: pd.Series) -> pd.Series:
        return pd.Series(before[place.to_numpy() >> 33] + (place.to_numpy() & ((1 << 33) - 1)))

    return placed.withColumn("row_number", numbered("_place")).drop("_place"), int(before[-1])


def shard_rows(df: DataFrame, shards: int, keys: list[str], seed: int = 1) -> DataFrame:
    """`df` with `row_number`, `shard` (0 to shards - 1) and `slot` (gapless from 0 in each shard).

    Shards differ by one row at most. The same rows get the same places however they are stored.
    An empty table stays empty; null keys are ordinary values. Columns named row_number,
    shard or slot are replaced.
    """
    numbered, n = number_rows(df.drop("row_number", "shard", "slot"), keys)

    @F.pandas_udf("long")
    def shuffled(number: pd.Series) -> pd.Series:
        return pd.Series(permute(number.to_numpy(), n, seed))

    placed = numbered.withColumn("_to", shuffled("row_number"))
    return (placed.withColumn("shard", (F.col("_to") % shards).cast("int"))
            .withColumn("slot", F.expr(f"_to div {shards}")).drop("_to"))


def document_shards(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """Shard and slot of every document, with its size in bytes (one more than its text) and checksum."""
    text = F.coalesce("text", F.lit(""))
    docs = read(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = shard_rows(docs, shards, ["doc_id", "size", "text_crc32"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
