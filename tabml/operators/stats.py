"""Column statistics as single-pass aggregations.

Each report is one global aggregate over the table, so it costs one scan with
map-side partial aggregation, whatever the number of columns or pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                 T.DoubleType, T.DecimalType)


def numeric_columns(df: DataFrame, exclude=()):
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in set(exclude)]


def describe_columns(df: DataFrame, cols=None) -> DataFrame:
    """(column, count, mean, stddev, min, max) per numeric column.

    NULLs are skipped; stddev is the sample deviation, NULL under two values.
    Unlike ``DataFrame.describe`` the statistics stay typed as numbers.
    """
    cols = list(cols or numeric_columns(df))
    stats = [F.struct(
        F.lit(c).alias("column"),
        F.count(c).cast("bigint").alias("count"),
        F.avg(F.col(c).cast("double")).alias("mean"),
        F.stddev_samp(F.col(c).cast("double")).alias("stddev"),
        F.min(F.col(c)).cast("double").alias("min"),
        F.max(F.col(c)).cast("double").alias("max"),
    ) for c in cols]
    return df.agg(F.array(*stats).alias("s")).select(F.inline("s"))


def describe_fields(df: DataFrame, cols=None) -> DataFrame:
    """(column, count, mean, stddev, min, max, min_text, max_text) per numeric or text column.

    Numbers are described as by ``describe_columns``. A text column has a count and its first
    and last value in code-point order; its other statistics are NULL.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    stats = []
    for c in cols or [n for n, t in types.items() if isinstance(t, (*NUMERIC_TYPES, T.StringType))]:
        text = isinstance(types[c], T.StringType)
        number = F.lit(None).cast("double") if text else F.col(c).cast("double")
        value = F.col(c) if text else F.lit(None).cast("string")
        stats.append(F.struct(
            F.lit(c).alias("column"), F.count(c).cast("bigint").alias("count"),
            F.avg(number).alias("mean"), F.stddev_samp(number).alias("stddev"),
            F.min(number).alias("min"), F.max(number).alias("max"),
            F.min(value).alias("min_text"), F.max(value).alias("max_text")))
    return df.agg(F.array(*stats).alias("s")).select(F.inline("s"))


def _corr_expr(x, y):
    """Pearson correlation from sample moments; NULL for a constant column or n < 2."""
    raw = F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))
    return F.greatest(F.lit(-1.0), F.least(F.lit(1.0), raw))


def _masked(a: str, b: str, nulls: str):
    xa, xb = F.col(a).cast("double"), F.col(b).cast("double")
    if nulls == "zero":
        return F.coalesce(xa, F.lit(0.0)), F.coalesce(xb, F.lit(0.0))
    if nulls == "pairwise":
        both = xa.isNotNull() & xb.isNotNull()
        return F.when(both, xa), F.when(both, xb)
    raise ValueError("nulls must be 'zero' or 'pairwise'")


def _self_corr(c: str, nulls: str):
    x = F.col(c).cast("double")
    if nulls == "zero":
        x = F.coalesce(x, F.lit(0.0))
    sd = F.stddev_samp(x)
    return F.when(sd > 0, F.lit(1.0))


def correlation_pairs(df: DataFrame, pairs, nulls: str = "pairwise",
                      with_count: bool = False, tags=None, tag_name: str = "stage") -> DataFrame:
    """(column_a, column_b, corr[, n]) for each pair, all in one aggregate.

    ``nulls='pairwise'`` uses the rows where both values are present;
    ``nulls='zero'`` counts a NULL as 0. Symmetric pairs are computed once and
    mirrored, and the diagonal is exactly 1 unless the column is constant.
    With ``tags`` (one per pair), a leading ``tag_name`` column labels each row.
    """
    pairs = list(pairs)
    canon = {}
    for a, b in pairs:
        key = (a, b) if a <= b else (b, a)
        canon.setdefault(key, len(canon))
    aggs = []
    for (a, b), i in canon.items():
        if a == b:
            corr = _self_corr(a, nulls)
            n = F.count(a) if nulls == "pairwise" else F.count(F.lit(1))
        else:
            xa, xb = _masked(a, b, nulls)
            corr = _corr_expr(xa, xb)
            n = F.count(xa)
        aggs.append(F.struct(corr.alias("corr"), n.cast("bigint").alias("n")).alias(f"p{i}"))
    row = df.agg(*aggs)
    out = []
    for j, (a, b) in enumerate(pairs):
        key = (a, b) if a <= b else (b, a)
        i = canon[key]
        fields = [F.lit(tags[j]).alias(tag_name)] if tags is not None else []
        fields += [F.lit(a).alias("column_a"), F.lit(b).alias("column_b"),
                  F.col(f"p{i}.corr").alias("corr")]
        if with_count:
            fields.append(F.col(f"p{i}.n").alias("n"))
        out.append(F.struct(*fields))
    return row.select(F.inline(F.array(*out)))


def _gram_partition(cols, shifts, zero_nulls):
    """Per partition, the Gram matrix of [mask, x, x^2] as (pos, value) rows."""
    import numpy as np
    import pandas as pd

    k = len(cols)
    shift = np.asarray(shifts, dtype="float64")

    def run(batches):
        g = np.zeros((3 * k, 3 * k))
        for pdf in batches:
            x = pdf[cols].to_numpy(dtype="float64", na_value=np.nan)
            if zero_nulls:
                x = np.nan_to_num(x, nan=0.0)
            m = ~np.isnan(x)
            x = np.where(m, x - shift, 0.0)
            z = np.hstack([m.astype("float64"), x, x * x])
            g += z.T @ z
        yield pd.DataFrame({"pos": np.arange(g.size, dtype="int64"), "value": g.ravel()})
    return run


def _corr_from_gram(n_ab, s_a, s_b, s_aa, s_bb, s_ab, rel=1e-12):
    if n_ab < 2:
        return None
    ssa = s_aa - s_a * s_a / n_ab
    ssb = s_bb - s_b * s_b / n_ab
    if ssa <= rel * max(s_aa, 1e-300) or ssb <= rel * max(s_bb, 1e-300):
        return None
    c = float((s_ab - s_a * s_b / n_ab) / (ssa * ssb) ** 0.5)
    return max(-1.0, min(1.0, c))


def gram_correlations(df: DataFrame, pairs, nulls: str = "pairwise", with_count: bool = False,
                      tags=None, tag_name: str = "stage") -> DataFrame:
    """Same result as ``correlation_pairs``, computed from one Gram matrix.

    Each partition builds Z'Z for Z = [present, x - mean, (x - mean)^2] with
    numpy, and Spark sums the partials by position. The statistics grow with the
    square of the column count, never with the rows; the correlations are then
    derived from those few numbers. Shifting by the column means keeps the
    sums free of cancellation.
    """
    spark = df.sparkSession
    pairs = list(pairs)
    cols = sorted({c for p in pairs for c in p})
    k = len(cols)
    num = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    if nulls == "zero":
        means = num.agg(*[F.avg(F.coalesce(F.col(c), F.lit(0.0))).alias(c) for c in cols]).first()
    else:
        means = num.agg(*[F.avg(c).alias(c) for c in cols]).first()
    shifts = [0.0 if means[c] is None else float(means[c]) for c in cols]
    parts = spread(num)
    sums = (parts.mapInPandas(_gram_partition(cols, shifts, nulls == "zero"),
                              "pos long, value double")
                 .groupBy("pos").agg(F.sum("value").alias("value")).collect())
    import numpy as np
    g = np.zeros(9 * k * k)
    for r in sums:
        g[r["pos"]] = r["value"]
    g = g.reshape(3 * k, 3 * k).tolist()
    idx = {c: i for i, c in enumerate(cols)}
    rows = []
    for j, (a, b) in enumerate(pairs):
        ia, ib = idx[a], idx[b]
        n_ab = g[ia][ib]
        s_a, s_b = g[k + ia][ib], g[k + ib][ia]
        s_aa, s_bb = g[2 * k + ia][ib], g[2 * k + ib][ia]
        s_ab = g[k + ia][k + ib]
        if a == b:
            ss = s_aa - s_a * s_a / n_ab if n_ab else 0.0
            corr = 1.0 if n_ab >= 2 and ss > 1e-12 * max(s_aa, 1e-300) else None
        else:
            corr = _corr_from_gram(n_ab, s_a, s_b, s_aa, s_bb, s_ab)
        row = ([tags[j]] if tags is not None else []) + [a, b, corr]
        if with_count:
            row.append(int(round(n_ab)))
        rows.append(tuple(row))
    fields = ([T.StructField(tag_name, T.StringType())] if tags is not None else []) + [
        T.StructField("column_a", T.StringType()), T.StructField("column_b", T.StringType()),
        T.StructField("corr", T.DoubleType())]
    if with_count:
        fields.append(T.StructField("n", T.LongType()))
    return spark.createDataFrame(rows, T.StructType(fields))


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Repartition round-robin when the input has fewer partitions than cores.

    A large table already arrives in many splits and is left alone; a single
    unsplittable file would otherwise keep CPU-heavy work on one task.
    """
    spark = df.sparkSession
    want = min_partitions or spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < want:
        return df.repartition(want)
    return df


def target_correlations(df: DataFrame, target: str, cols, nulls: str = "zero",
                        with_count: bool = False) -> DataFrame:
    """Correlation of ``target`` with each column of ``cols``."""
    return gram_correlations(df, [(target, c) for c in cols], nulls, with_count)


def correlation_matrix(df: DataFrame, cols, nulls: str = "pairwise") -> DataFrame:
    """Correlation of every ordered pair of ``cols``, diagonal included."""
    return gram_correlations(df, [(a, b) for a in cols for b in cols], nulls)


def approx_quantiles(df: DataFrame, group_cols, value: str, probs,
                     accuracy: int = 10000) -> DataFrame:
    """Per group, approximate quantiles of ``value`` with rank error ~ 1/accuracy.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    across partitions, so a large group never materializes its values.
    """
    q = F.percentile_approx(F.col(value), list(probs), accuracy)
    return df.groupBy(*group_cols).agg(q.alias("_q"), F.count(F.lit(1)).alias("_n"))


def deal_by_key(df: DataFrame, key: str, rows_each: int = 100_000) -> DataFrame:
    """Partition by hash of ``key`` and order by it, in as many partitions as the row count asks.

    A forest's bootstrap samples follow the partitions, so a fit on the result depends on
    the rows alone, not on how they were stored or on the number of cores.
    """
    parts = max(8, -(-df.count() // rows_each))
    return df.repartition(parts, key).sortWithinPartitions(key)
