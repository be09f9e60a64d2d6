"""Explanations of model scores: additive per-input contributions and decision paths.

* Logistic model: ``beta_j (x_j - mean_j)`` in log-odds, pure column arithmetic.
* Gradient-boosted trees: exact path-dependent tree SHAP (Lundberg et al., 2020), computed
  for a whole batch of accounts at once, leaf by leaf, over the broadcast trees (the model's
  size is fixed by its number of trees and depth).
* Decision tree: the conditions on the way to each account's leaf, one broadcast join.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from math import factorial

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mulescope.operators.models import as_model_input

CONTRIBUTION_SCHEMA = ("cuenta string, feature string, value double, contribution double, "
                       "base_value double, margin double")


def _assembled(model: PipelineModel, df: DataFrame, numeric: list[str]) -> DataFrame:
    """Rows with the assembled input vector as an array, ``x``."""
    out = model.transform(as_model_input(df, numeric))
    return out.select("cuenta", vector_to_array("features").alias("x"), "rawPrediction", "probability")


def _names_table(spark: SparkSession, names: list[str], extra: dict[str, list[float]]) -> DataFrame:
    rows = [(i, n, *[float(v[i]) for v in extra.values()]) for i, n in enumerate(names)]
    schema = "idx int, feature string, " + ", ".join(f"{k} double" for k in extra)
    return spark.createDataFrame(rows, schema)


def explain_linear(model: PipelineModel, numeric: list[str], names: list[str],
                   training: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per account and input: value, ``beta (x - mean over training rows)``, the shared
    base value ``intercept + sum beta mean`` and the account's margin (log-odds)."""
    spark = accounts.sparkSession
    lr = model.stages[-1]
    beta = lr.coefficients.toArray()
    train_x = _assembled(model, training.where(F.col("split") == "train"), numeric)
    k = len(names)
    means_row = train_x.select(*[F.avg(F.col("x")[i]).alias(f"m{i}") for i in range(k)]).first()
    means = [float(means_row[f"m{i}"]) for i in range(k)]
    base = float(lr.intercept) + float(np.dot(beta, means))
    # One row per input (a fixed, small model summary): broadcast.
    coef = _names_table(spark, names, {"beta": list(beta), "mean": means})
    x = _assembled(model, accounts, numeric)
    margin = F.col("rawPrediction")  # [-m, m] for logistic regression
    long = x.select("cuenta", vector_to_array(margin)[1].alias("margin"),
                    F.posexplode("x").alias("idx", "value"))
    return (long.join(F.broadcast(coef), "idx")
                .select("cuenta", "feature", "value",
                        (F.col("beta") * (F.col("value") - F.col("mean"))).alias("contribution"),
                        F.lit(base).alias("base_value"), "margin"))


# Tree SHAP -----------------------------------------------------------------------------

def _classifier_dir(spark: SparkSession, model_path: str) -> str:
    """Folder of the saved pipeline's classifier stage, found from the stages' metadata
    (read through Spark, so any shared file system works)."""
    meta = spark.read.json(os.path.join(model_path, "stages", "*", "metadata")).select(
        "class", F.col("_metadata.file_path").alias("path"))
    for row in meta.collect():
        if row["class"].endswith("ClassificationModel"):
            return row["path"].rsplit("/metadata/", 1)[0]
    raise ValueError(f"no classifier stage under {model_path}")


def read_tree_nodes(spark: SparkSession, model_path: str) -> tuple[list[dict], list[float]]:
    """Nodes of the saved tree-ensemble stage (the pipeline's last stage), per tree,
    with the tree weights. The node table is the model's own saved Parquet."""
    stage = _classifier_dir(spark, model_path)
    data = spark.read.parquet(os.path.join(stage, "data"))
    if "treeID" in data.columns:
        nodes = data.select("treeID", "nodeData.*")
        # Saved as (tree id, tree metadata, tree weight) tuple columns.
        meta = spark.read.parquet(os.path.join(stage, "treesMetadata"))
        meta = meta.toDF("treeID", "metadata", "weights")
        weights = {r["treeID"]: float(r["weights"]) for r in meta.collect()}
    else:
        nodes = data.withColumn("treeID", F.lit(0))
        weights = {0: 1.0}
    trees: dict[int, list] = {}
    for r in nodes.collect():
        trees.setdefault(r["treeID"], []).append(r)
    out = []
    for tid in sorted(trees):
        rows = sorted(trees[tid], key=lambda r: r["id"])
        n = len(rows)
        tree = {k: np.zeros(n) for k in ("value", "cover", "threshold")}
        tree["left"] = np.full(n, -1, dtype=np.int64)
        tree["right"] = np.full(n, -1, dtype=np.int64)
        tree["feature"] = np.full(n, -1, dtype=np.int64)
        tree["categories"] = [None] * n
        for r in rows:
            i = r["id"]
            tree["value"][i] = r["prediction"]
            tree["cover"][i] = r["rawCount"]
            tree["left"][i] = r["leftChild"]
            tree["right"][i] = r["rightChild"]
            if r["leftChild"] >= 0:
                sp = r["split"]
                tree["feature"][i] = sp["featureIndex"]
                if sp["numCategories"] == -1:
                    tree["threshold"][i] = sp["leftCategoriesOrThreshold"][0]
                else:
                    tree["categories"][i] = set(sp["leftCategoriesOrThreshold"])
        out.append(tree)
    return out, [weights[t] for t in sorted(trees)]


def _goes_left(tree: dict, node: int, x: np.ndarray) -> np.ndarray:
    """Which rows of ``x`` go left at a split."""
    values, categories = x[:, tree["feature"][node]], tree["categories"][node]
    return values <= tree["threshold"][node] if categories is None else np.isin(values, list(categories))


def leaf_paths(tree: dict, node: int = 0, above: tuple = ()) -> Iterator[tuple[int, tuple]]:
    """Leaves from left to right, each with the splits above it: (node, whether the path goes left)."""
    if tree["left"][node] < 0:
        yield node, above
        return
    yield from leaf_paths(tree, tree["left"][node], (*above, (node, True)))
    yield from leaf_paths(tree, tree["right"][node], (*above, (node, False)))


def tree_shap(tree: dict, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Path-dependent SHAP values (rows by inputs) and predictions of one tree for the rows of ``x``.

    Each leaf is a small game among the inputs that are split on above it. If an input is known,
    its splits let a row through or not; if not, they let its share of the training rows through.
    An input's value is its Shapley value in this game, summed over the leaves.
    """
    left = {node: _goes_left(tree, node, x) for node in np.flatnonzero(tree["left"] >= 0)}
    values, prediction = np.zeros(x.shape), np.zeros(len(x))
    for leaf, path in leaf_paths(tree):
        passed: dict[int, np.ndarray] = {}
        share: dict[int, float] = {}
        for node, goes_left in path:
            feature, child = tree["feature"][node], tree["left" if goes_left else "right"][node]
            passed[feature] = passed.get(feature, True) & (left[node] == goes_left)
            share[feature] = share.get(feature, 1.0) * tree["cover"][child] / tree["cover"][node]
        n, value = len(passed), tree["value"][leaf]
        prediction += value * np.prod([*passed.values()], axis=0)
        weights = np.array([factorial(k) * factorial(n - k - 1) / factorial(n) for k in range(n)])
        for feature in passed:
            known = np.zeros((n, len(x)))  # row k: sum over all sets of k known other inputs
            known[0] = 1
            for other in passed.keys() - {feature}:
                known[1:] = share[other] * known[1:] + passed[other] * known[:-1]
                known[0] *= share[other]
            values[:, feature] += value * (passed[feature] - share[feature]) * (weights @ known)
    return values, prediction


def expected_value(tree: dict) -> float:
    """Cover-weighted mean leaf value of one tree."""
    leaves = tree["left"] < 0
    return float(np.sum(tree["value"][leaves] * tree["cover"][leaves]) / tree["cover"][0])


def explain_trees(spark: SparkSession, model: PipelineModel, model_path: str,
                  numeric: list[str], names: list[str], accounts: DataFrame) -> DataFrame:
    """Exact tree SHAP values of the ensemble's raw margin per account and input."""
    trees, weights = read_tree_nodes(spark, model_path)
    base = float(sum(w * expected_value(t) for t, w in zip(trees, weights)))
    shared = spark.sparkContext.broadcast((trees, weights, list(names), base))
    x = _assembled(model, accounts, numeric).select("cuenta", "x")

    def explain_batches(batches):
        trees_b, weights_b, names_b, base_b = shared.value
        k = len(names_b)
        for pdf in batches:
            inputs = np.array(pdf["x"].tolist(), dtype=float).reshape(-1, k)
            values, margin = np.zeros(inputs.shape), np.zeros(len(inputs))
            for tree, weight in zip(trees_b, weights_b):
                of_tree, prediction = tree_shap(tree, inputs)
                values += weight * of_tree
                margin += weight * prediction
            yield pd.DataFrame({
                "cuenta": pdf["cuenta"].repeat(k).to_numpy(), "feature": names_b * len(inputs),
                "value": inputs.ravel(), "contribution": values.ravel(), "base_value": base_b,
                "margin": margin.repeat(k)})

    return x.mapInPandas(explain_batches, CONTRIBUTION_SCHEMA)


# Decision paths ------------------------------------------------------------------------

def decision_paths(spark: SparkSession, model: PipelineModel, model_path: str,
                   numeric: list[str], names: list[str], accounts: DataFrame) -> DataFrame:
    """Ordered split conditions from the root to each account's leaf.

    The model names each account's leaf, numbered from left to right. One join adds the
    steps to that leaf, a table of at most ``depth * 2^depth`` rows.
    """
    (tree,), _ = read_tree_nodes(spark, model_path)
    steps = [(float(leaf), step, int(node), goes_left) for leaf, (_, path) in enumerate(leaf_paths(tree))
             for step, (node, goes_left) in enumerate(path, 1)]
    names_df = spark.createDataFrame(list(enumerate(names)), "fidx int, feature string")
    split = spark.read.parquet(os.path.join(_classifier_dir(spark, model_path), "data")).select(
        F.col("id").alias("node"), F.col("split.featureIndex").alias("fidx"),
        F.col("split.leftCategoriesOrThreshold").alias("cats"), F.col("split.numCategories").alias("ncat"))
    listed = F.concat(F.lit(" in {"), F.array_join(F.transform("cats", lambda c: c.cast("string")), ", "), F.lit("}"))
    is_left = F.concat("feature", F.when(F.col("ncat") == -1, F.concat(F.lit(" <= "), F.col("cats")[0].cast("string")))
                       .otherwise(listed))
    conditions = (spark.createDataFrame(steps, "leaf double, step int, node int, went_left boolean")
                  .join(split, "node").join(names_df, "fidx")
                  .select("leaf", "step", "feature", F.when(F.col("went_left"), is_left).otherwise(
                      F.concat(F.lit("NOT ("), is_left, F.lit(")"))).alias("condition"), "went_left"))
    leaves = model.transform(as_model_input(accounts, numeric), {model.stages[-1].leafCol: "leaf"}).select(
        "cuenta", "leaf", vector_to_array("probability")[1].alias("leaf_probability"))
    return leaves.join(F.broadcast(conditions), "leaf").select(
        "cuenta", "step", "feature", "condition", "went_left", "leaf_probability")


# Summaries -------------------------------------------------------------------------------

def global_importance(contributions: dict[str, DataFrame],
                      model_importance: dict[str, DataFrame]) -> DataFrame:
    """Per model and input: mean absolute contribution, the model's own importance and
    the rank by mean absolute contribution (ties by feature)."""
    parts = []
    for name, contrib in contributions.items():
        m = (contrib.groupBy("feature").agg(F.avg(F.abs("contribution")).alias("mean_abs_contribution"))
                    .join(model_importance[name], "feature", "left")
                    .withColumn("model", F.lit(name)))
        parts.append(m)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    # One row per model and input: a small table.
    w = Window.partitionBy("model").orderBy(F.col("mean_abs_contribution").desc(), F.col("feature").asc())
    return out.select("model", "feature", "mean_abs_contribution", "model_importance",
                      F.row_number().over(w).cast("int").alias("rank"))


def explained_review_queue(scores: DataFrame, contributions: DataFrame,
                           capacity: int = 200) -> DataFrame:
    """Top-``capacity`` accounts by score (ties by account) with the three inputs that
    raise each account's risk most."""
    top = scores.orderBy(F.col("score").desc(), F.col("cuenta").asc()).limit(capacity)
    w = Window.partitionBy(F.lit(0)).orderBy(F.col("score").desc(), F.col("cuenta").asc())
    ranked = top.select(F.row_number().over(w).alias("rank"), "cuenta", "score")
    pos = contributions.where(F.col("contribution") > 0).join(ranked.select("cuenta"), "cuenta", "left_semi")
    wr = Window.partitionBy("cuenta").orderBy(F.col("contribution").desc(), F.col("feature").asc())
    reasons = (pos.withColumn("_r", F.row_number().over(wr)).where(F.col("_r") <= 3)
                  .groupBy("cuenta").agg(*[F.max(F.when(F.col("_r") == i, F.col("feature"))).alias(f"reason_{i}")
                                          for i in (1, 2, 3)]))
    return (ranked.join(reasons, "cuenta", "left")
                  .select(F.col("rank").cast("int"), "cuenta", "score", "reason_1", "reason_2", "reason_3"))
