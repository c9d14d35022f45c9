"""Model fitting, scoring and inspection on MLlib estimators.

Least squares uses the normal-equation solver up to 4,096 features: one distributed
pass gathers the feature Gram matrix, and the solve runs on the driver over a p x p
matrix, so a fit costs one scan whatever the penalty. Wider models are fitted by
distributed L-BFGS. Logistic regression and the trees are MLlib's distributed trainers.
"""

from __future__ import annotations

from pyspark.ml.classification import (DecisionTreeClassifier, LogisticRegression,
                                       RandomForestClassifier)
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def linear_estimator(reg: float = 0.0, l1_ratio: float = 0.0, features: str = "features",
                     label: str = "label", weight: str | None = None) -> LinearRegression:
    weighted = {"weightCol": weight} if weight else {}
    return LinearRegression(featuresCol=features, labelCol=label, regParam=float(reg),
                            elasticNetParam=float(l1_ratio), solver="auto",
                            standardization=True, fitIntercept=True, **weighted)


def fit_linear(df: DataFrame, features: str = "features", label: str = "label", weight: str | None = None):
    """Ordinary least squares with an intercept."""
    return linear_estimator(0.0, 0.0, features, label, weight).fit(df)


def fit_elastic_net(df: DataFrame, reg: float, l1_ratio: float,
                    features: str = "features", label: str = "label"):
    """Minimizes SSE/(2n) + reg * (l1 * sum|b_j s_j| + (1 - l1)/(2 s_y) * sum (b_j s_j)^2)."""
    return linear_estimator(reg, l1_ratio, features, label).fit(df)


def logistic_estimator(reg: float = 0.0, l1_ratio: float = 0.0, features: str = "features",
                       label: str = "label") -> LogisticRegression:
    return LogisticRegression(featuresCol=features, labelCol=label, regParam=float(reg),
                              elasticNetParam=float(l1_ratio), family="binomial",
                              standardization=True, fitIntercept=True, maxIter=100,
                              tol=1e-6, threshold=0.5)


def fit_logistic(df: DataFrame, reg: float, l1_ratio: float,
                 features: str = "features", label: str = "label"):
    """Binary logistic regression: mean log loss plus the elastic-net penalty."""
    return logistic_estimator(reg, l1_ratio, features, label).fit(df)


def tree_estimator(max_depth: int = 3, seed: int = 42, features: str = "features",
                   label: str = "label", max_bins: int = 32) -> DecisionTreeClassifier:
    return DecisionTreeClassifier(featuresCol=features, labelCol=label, maxDepth=max_depth,
                                  impurity="gini", maxBins=max_bins, seed=seed)


def fit_decision_tree(df: DataFrame, max_depth: int = 3, seed: int = 42,
                      features: str = "features", label: str = "label", max_bins: int = 32):
    """Gini classification tree; categorical features split by subsets of values."""
    return tree_estimator(max_depth, seed, features, label, max_bins).fit(df)


def forest_estimator(max_depth: int = 3, num_trees: int = 20, seed: int = 42,
                     features: str = "features", label: str = "label",
                     max_bins: int = 32) -> RandomForestClassifier:
    return RandomForestClassifier(featuresCol=features, labelCol=label, maxDepth=max_depth,
                                  numTrees=num_trees, impurity="gini", maxBins=max_bins,
                                  seed=seed, featureSubsetStrategy="auto",
                                  subsamplingRate=1.0, bootstrap=True)


def fit_random_forest(df: DataFrame, max_depth: int = 3, num_trees: int = 20,
                      seed: int = 42, features: str = "features", label: str = "label",
                      max_bins: int = 32):
    """Bagged Gini trees."""
    return forest_estimator(max_depth, num_trees, seed, features, label, max_bins).fit(df)


def model_coefficients(spark: SparkSession, model, names) -> DataFrame:
    """(feature, coefficient) for each named position, then 'intercept'.

    The table has one row per feature, so its size is fixed by the model, not
    by the data it was fitted on.
    """
    coefs = [float(v) for v in model.coefficients.toArray()]
    if len(coefs) != len(names):
        raise ValueError("feature names do not match the model width")
    rows = list(zip(names, coefs)) + [("intercept", float(model.intercept))]
    schema = T.StructType([T.StructField("feature", T.StringType()),
                           T.StructField("coefficient", T.DoubleType())])
    return spark.createDataFrame(rows, schema)


def tree_rules(spark: SparkSession, model, folder: str, model_name: str) -> DataFrame:
    """(model, tree, node, feature, threshold, categories, left, right, prediction, ...)

    The fitted tree or forest is saved to ``folder`` with MLlib's writer and its
    node table is read back as a DataFrame: one row per split or leaf.
    """
    path = f"{folder.rstrip('/')}/{model_name}"
    model.write().overwrite().save(path)
    nodes = spark.read.parquet(f"{path}/data")
    if "treeID" in nodes.columns:
        nodes = nodes.select("treeID", "nodeData.*")
    else:
        nodes = nodes.select(F.lit(0).alias("treeID"), "*")
    is_leaf = F.col("leftChild") < 0
    split = F.col("split")
    continuous = split.getField("numCategories") < 0
    return nodes.select(
        F.lit(model_name).alias("model"),
        F.col("treeID").cast("int").alias("tree"),
        F.col("id").cast("int").alias("node"),
        F.when(is_leaf, F.lit(None).cast("int"))
         .otherwise(split.getField("featureIndex")).cast("int").alias("feature"),
        F.when(~is_leaf & continuous,
               split.getField("leftCategoriesOrThreshold")[0]).cast("double").alias("threshold"),
        F.when(~is_leaf & ~continuous,
               split.getField("leftCategoriesOrThreshold")).alias("categories"),
        F.when(is_leaf, F.lit(None).cast("int")).otherwise(F.col("leftChild")).cast("int")
         .alias("left"),
        F.when(is_leaf, F.lit(None).cast("int")).otherwise(F.col("rightChild")).cast("int")
         .alias("right"),
        F.col("prediction").cast("double").alias("prediction"),
        F.col("impurity").cast("double").alias("impurity"),
        F.col("gain").cast("double").alias("gain"),
        F.col("rawCount").cast("bigint").alias("rows"),
        F.col("impurityStats").alias("class_weights"),
    )


def rules_text(nodes: dict, names: list[str], categories: dict[str, list[str]], node: int = 0, depth: int = 0) -> str:
    """One tree of ``tree_rules`` (node number to row) as nested if/else lines, two spaces to a level.

    ``names`` are the features' names; ``categories`` lists the values of those that are categories. A leaf says the
    more common class and the share of class 1 among its training rows.
    """
    own, indent = nodes[node], "  " * depth
    if own["left"] is None:
        share = own["class_weights"][1] / sum(own["class_weights"])
        return f"{indent}predict {int(share > 0.5)} ({share:.6f})\n"
    name = names[own["feature"]]
    if own["categories"] is None:
        condition = f"{name} <= {own['threshold']!r}"
    else:
        condition = f"{name} in {{{', '.join(categories[name][int(i)] for i in sorted(own['categories']))}}}"
    left, right = (rules_text(nodes, names, categories, own[side], depth + 1) for side in ("left", "right"))
    return f"{indent}if {condition}:\n{left}{indent}else:\n{right}"
