"""Streaming jobs run over a table folder: each stream reads the table's Parquet
file(s) from ``sf_dir`` as they arrive, runs to completion and returns the output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabml.session import run_folder
from tabml.streaming import jobs


def _arriving(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    """The table as a stream, be it one Parquet file or a folder of them.

    A stream takes a single file only by a pattern, hence the braces.
    """
    return jobs.read_stream(spark, f"{sf_dir.rstrip('/')}/{{{table}.parquet}}", table)


def chapter_views_stream_country_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Running counts of rows, active rows and next-month-inactive rows per country group."""
    base = run_folder(spark, "chapter_views_stream_country_counts")
    stream = _arriving(spark, sf_dir, "chapter_views")
    jobs.country_counts_stream(stream, f"{base}/out", f"{base}/checkpoint")
    return jobs.latest_snapshot(spark, f"{base}/out")


def chapter_views_stream_dedupe(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each distinct observation row appended once to an output folder."""
    base = run_folder(spark, "chapter_views_stream_dedupe")
    stream = _arriving(spark, sf_dir, "chapter_views")
    jobs.distinct_rows_stream(stream, f"{base}/out", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/out")


def free_trials_stream_daily_conversions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trials and conversions per event-time day, copies once, late rows accepted."""
    base = run_folder(spark, "free_trials_stream_daily_conversions")
    stream = _arriving(spark, sf_dir, "free_trials")
    jobs.daily_conversions_stream(stream, f"{base}/out", f"{base}/checkpoint")
    return jobs.latest_snapshot(spark, f"{base}/out")


def free_trials_stream_labeling(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each trial once, with its country group and paid label, appended to a folder."""
    base = run_folder(spark, "free_trials_stream_labeling")
    stream = _arriving(spark, sf_dir, "free_trials")
    jobs.trial_labels_stream(stream, f"{base}/out", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/out")


def subscriber_views_stream_scoring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Observations scored as they arrive by the tuned views model, saved beforehand."""
    from tabml.plans.subscribers import _tuned

    base = run_folder(spark, "subscriber_views_stream_scoring")
    fit = _tuned(spark, sf_dir, "views")
    stream = _arriving(spark, sf_dir, "chapter_views")
    jobs.score_views_stream(stream, fit["model"], f"{base}/out", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/out")


CHAPTER_VIEWS_STREAM_COUNTRY_COUNTS_SQL = """
SELECT CASE WHEN country IN ('GB', 'US', 'IN', 'UNKNOWN') THEN country
  WHEN country IN ('BE', 'BG', 'CZ', 'DK', 'DE', 'EE', 'IE', 'EL', 'ES', 'FR', 'HR', 'IT', 'CY',
                   'LV', 'LT', 'LU', 'HU', 'MT', 'NL', 'AT', 'PL', 'PT', 'RO', 'SI', 'SK', 'FI',
                   'SE', 'CH', 'IS', 'NO', 'LI', 'EU') THEN 'EUROPE'
  ELSE 'OTHER' END AS country_group,
  COUNT(*) AS rows, COUNT(*) FILTER (WHERE is_cancelled = false) AS active_rows,
  COUNT(*) FILTER (WHERE is_cancelled = false AND COALESCE(next_month_views <= 0, true))
    AS inactive_next
FROM chapter_views GROUP BY 1
"""

CHAPTER_VIEWS_STREAM_DEDUPE_SQL = "SELECT DISTINCT * FROM chapter_views"

FREE_TRIALS_STREAM_DAILY_CONVERSIONS_SQL = """
SELECT CAST(timezone('UTC', started_at) AS DATE) AS day, COUNT(*) AS trials,
       COUNT(*) FILTER (WHERE payments_made >= 1) AS converted
FROM (SELECT DISTINCT ON (trial_id) * FROM free_trials) t GROUP BY 1
"""

FREE_TRIALS_STREAM_LABELING_SQL = """
SELECT trial_id, started_at,
  CASE WHEN country IN ('GB', 'US', 'IN', 'UNKNOWN') THEN country
  WHEN country IN ('BE', 'BG', 'CZ', 'DK', 'DE', 'EE', 'IE', 'EL', 'ES', 'FR', 'HR', 'IT', 'CY',
                   'LV', 'LT', 'LU', 'HU', 'MT', 'NL', 'AT', 'PL', 'PT', 'RO', 'SI', 'SK', 'FI',
                   'SE', 'CH', 'IS', 'NO', 'LI', 'EU') THEN 'EUROPE'
  ELSE 'OTHER' END AS country_group,
  CASE WHEN payments_made >= 1 THEN 1 ELSE 0 END AS label
FROM (SELECT DISTINCT ON (trial_id) * FROM free_trials) t
"""
