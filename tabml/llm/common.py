"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.session import shared_folder
from tabml.sources.tables import table_path


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def checkpointed(df: DataFrame) -> DataFrame:
    """Compute `df` once and keep it in the cluster's shared checkpoint folder."""
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def key_remainder(key: str, modulus: int) -> Column:
    """crc32 of the key written as text, modulo `modulus`; -1 for a null key."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % modulus, F.lit(-1))


def map_batches(df: DataFrame, per_batch: Callable[[pa.RecordBatch], dict], schema: str,
                names: list[str] | None = None) -> DataFrame:
    """`mapInArrow` for a function that turns one batch into a dict of columns.

    `per_batch` may be an object whose set-up is costly: it is sent once to each task. `names`
    must be given where a type in `schema` holds a comma.
    """
    names = names or [part.split()[0].strip("`") for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                columns = per_batch(batch)
                yield pa.RecordBatch.from_arrays([pa.array(columns[n]) for n in names], names=names)

    return df.mapInArrow(run, schema)


def lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A list column: row i holds values[bounds[i]:bounds[i + 1]]."""
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values))
