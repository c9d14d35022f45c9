"""Helpers shared by the end-to-end jobs."""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession

from tabml.sources.csv import files_version
from tabml.sources.tables import read_table, table_path

_CACHE: dict = {}
_LOCK = threading.Lock()


def cached(spark: SparkSession, key, build, table_name: str):
    """Reuse a fitted result (models, dictionaries, metrics) within one session.

    ``key`` is (name, folder). Several reports share one fit; only small driver-side
    objects are kept, never table rows. Once a file of the table ``table_name`` was
    added, removed or rewritten, the result is built anew and replaces the old one.
    """
    k = (spark.sparkContext.applicationId, key)
    version = files_version(spark, table_path(key[1], table_name))
    with _LOCK:
        if k in _CACHE and _CACHE[k][0] == version:
            return _CACHE[k][1]
    value = build()
    with _LOCK:
        _CACHE[k] = (version, value)
    return value


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)
