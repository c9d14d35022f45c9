"""Category dictionaries, one-hot encoding and feature assembly.

Dictionaries are ranked by descending frequency, ties by ascending text, which
is the order MLlib's ``StringIndexer`` uses; the SQL form below computes the
same ranking as a table without sending anything to the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import (IndexToString, OneHotEncoder, SQLTransformer,
                                StringIndexer, StringIndexerModel, VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def frequency_dictionary(df: DataFrame, cols, rows: str | None = None) -> DataFrame:
    """(column, value, rows, index) for each column's distinct non-NULL text values.

    A row of `df` counts once, or as often as its column ``rows`` says.

    Values are the decimal text of numbers. ``index`` runs from 0.0 by
    descending ``rows``, ties by ascending text (code-point order). The window
    only sees distinct values, so its partitions grow with the cardinality of a
    column, not with the row count.
    """
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
        for c in cols]))
    times = F.col(rows).cast("long") if rows else F.lit(1).cast("long")
    counted = (df.select(pairs.alias("p"), times.alias("times")).select("p.column", "p.value", "times")
                 .filter(F.col("value").isNotNull())
                 .groupBy("column", "value").agg(F.sum("times").alias("rows")))
    w = Window.partitionBy("column").orderBy(F.col("rows").desc(), F.col("value").asc())
    return counted.withColumn("index", (F.row_number().over(w) - 1).cast("double"))


def index_category(df: DataFrame, col: str, out: str, handle_invalid: str = "error"):
    """Fit a frequency-ranked index of ``col``; returns (model, indexed df)."""
    model = StringIndexer(inputCol=col, outputCol=out, handleInvalid=handle_invalid,
                          stringOrderType="frequencyDesc").fit(df)
    return model, model.transform(df)


def decode_index(df: DataFrame, col: str, out: str) -> DataFrame:
    """Recover the category text from an index column's metadata."""
    return IndexToString(inputCol=col, outputCol=out).transform(df)


def encoding_stages(categorical, numeric, handle_invalid: str = "error",
                    features: str = "features", numeric_first: bool = False):
    """Index -> one-hot (last category dropped) -> assemble, as pipeline stages.

    The assembled vector holds the one-hot blocks in the order of
    ``categorical`` and the ``numeric`` columns after them, or before them with
    ``numeric_first``. With ``handle_invalid='keep'`` the indexer puts values unseen when
    fitting into a category of their own. It comes last and is the one dropped, so
    they are encoded as all zeros instead of failing.
    """
    categorical = list(categorical)
    idx = [f"{c}__idx" for c in categorical]
    vec = [f"{c}__vec" for c in categorical]
    stages = []
    if categorical:
        stages.append(category_text_stage(categorical))
        stages.append(StringIndexer(inputCols=[f"{c}__txt" for c in categorical],
                                    outputCols=idx,
                                    handleInvalid=handle_invalid,
                                    stringOrderType="frequencyDesc"))
        stages.append(OneHotEncoder(inputCols=idx, outputCols=vec, dropLast=True,
                                    handleInvalid="error"))
    inputs = list(numeric) + vec if numeric_first else vec + list(numeric)
    stages.append(VectorAssembler(inputCols=inputs, outputCol=features,
                                  handleInvalid="error"))
    return stages


TEXT_PREFIX = "="


def category_text_stage(cols) -> SQLTransformer:
    """Pipeline stage adding ``<c>__txt`` = '=' || text of ``c`` for each column.

    Dictionary labels become attribute names in the one-hot metadata, which may
    not be empty; the common prefix keeps the empty string a valid category
    and leaves the frequency ranking and its tie order unchanged.
    """
    exprs = ", ".join(f"concat('{TEXT_PREFIX}', CAST(`{c}` AS STRING)) AS `{c}__txt`"
                      for c in cols)
    return SQLTransformer(statement=f"SELECT *, {exprs} FROM __THIS__")


def dictionary_labels(pipeline_model):
    """The fitted dictionaries, one list of raw category texts per column."""
    for stage in pipeline_model.stages:
        if isinstance(stage, StringIndexerModel):
            return [[v[len(TEXT_PREFIX):] for v in labels] for labels in stage.labelsArray]
    return []


def fit_encoder(df: DataFrame, categorical, numeric, handle_invalid: str = "error",
                features: str = "features", numeric_first: bool = False):
    """Fit the encoding stages on ``df`` and return the PipelineModel."""
    return Pipeline(stages=encoding_stages(categorical, numeric, handle_invalid,
                                           features, numeric_first)).fit(df)


def one_hot_arrays(df: DataFrame, cols, suffix: str = "_vec") -> DataFrame:
    """Append, per column, a one-hot array of k-1 doubles (least frequent value = zeros).

    The k distinct values of each column are looked up in a fitted index, so rows are neither
    joined nor shuffled, however common a value is. A NULL value gets a NULL array. A
    column with a single distinct value cannot be encoded and raises ValueError.
    """
    cols = list(cols)
    text = category_text_stage(cols).transform(df)
    index = StringIndexer(inputCols=[f"{c}__txt" for c in cols], outputCols=[f"{c}__idx" for c in cols],
                          handleInvalid="keep", stringOrderType="frequencyDesc").fit(text)
    out = index.transform(text)
    for c, labels in zip(cols, index.labelsArray):
        if len(labels) == 1:
            raise ValueError(f"column {c} has a single value and cannot be one-hot encoded")
        places = F.array(*[F.lit(i) for i in range(len(labels) - 1)]).cast("array<int>")
        hot = F.transform(places, lambda i: (i == F.col(f"{c}__idx")).cast("double"))
        out = out.withColumn(f"{c}{suffix}", F.when(F.col(c).isNotNull(), hot))
    return out.drop(*[f"{c}__{end}" for c in cols for end in ("txt", "idx")])


def feature_names(encoder_model, categorical, numeric, prefix_sep: str = "=",
                  numeric_first: bool = False):
    """Names of the assembled vector's positions, e.g. 'Gender=M', then the numerics.

    Taken from the fitted dictionaries, in the one-hot order (last label dropped,
    or all labels kept when unseen values are kept as zeros).
    """
    names = list(numeric) if numeric_first else []
    if categorical:
        keep_invalid = any(getattr(st, "getHandleInvalid", lambda: "")() == "keep"
                           for st in encoder_model.stages if isinstance(st, StringIndexerModel))
        for c, labels in zip(categorical, dictionary_labels(encoder_model)):
            kept = labels if keep_invalid else labels[:-1]
            names.extend(f"{c}{prefix_sep}{v}" for v in kept)
    if not numeric_first:
        names.extend(numeric)
    return names
