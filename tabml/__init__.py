"""tabml: supervised learning on tables, expressed as Spark DataFrame jobs.

The package loads exported tables (Parquet or comma-separated text), profiles and
cleans them, encodes categories, makes repeatable splits, fits and tunes MLlib
models, and returns every report as a DataFrame.

Layout:

- ``tabml.sources``    reading tables, CSV loads with quarantine, incremental loads
- ``tabml.functions``  column expressions: country groups, labels, ratios, keyed hashes
- ``tabml.operators``  reusable DataFrame operators: preparation, statistics,
                       feature encoding, models, tuning, metrics, state tables
- ``tabml.plans``      end-to-end jobs for the gym, house, subscriber and trial data
- ``tabml.streaming``  Structured Streaming versions of the ingest and counting jobs
"""

__version__ = "0.1.0"
