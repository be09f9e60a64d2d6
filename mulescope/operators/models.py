"""Mule classifiers as Spark ML pipelines: preparation fitted with the model, saved and
reloaded as one unit.

Preparation: numeric and boolean inputs are median-imputed (fitted on training rows
only), text inputs are indexed by frequency with an extra slot for null or unseen values
and one-hot coded, then everything is assembled into one vector. Training, scoring and
metrics all run distributed; only model parameters reach the driver.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier,
                                       LogisticRegression)
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mulescope.operators.evaluation import auc_metrics, empty_safe_auc
from mulescope.session import materialize

ID_COLUMNS = ("cuenta", "label", "split", "fold")
SPLITS = ("train", "validation", "test")
KINDS = ("logistic", "decision_tree", "gbt")
NULL_SLOT = "(null or unseen)"


def input_columns(df: DataFrame, exclude=ID_COLUMNS) -> tuple[list[str], list[str]]:
    """Model inputs of a training table: (numeric-or-boolean, text) column names."""
    numeric, text = [], []
    for f in df.schema.fields:
        if f.name in exclude:
            continue
        (text if isinstance(f.dataType, T.StringType) else numeric).append(f.name)
    return numeric, text


def case_examples(cases: DataFrame) -> DataFrame:
    """Rows of a per-case training set as training input: its features, the label and one split."""
    return cases.drop("case_id", "opened_at", "decided_at", "as_of").withColumns(
        {"split": F.lit("train"), "fold": F.lit(0)})


def as_model_input(df: DataFrame, numeric: list[str]) -> DataFrame:
    """Cast numeric and boolean inputs to double (the imputer's input type)."""
    return df.withColumns({c: F.col(c).cast("double") for c in numeric})


def make_classifier(kind: str, params: dict | None = None, weight_col: str | None = None):
    params = dict(params or {})
    common = {"featuresCol": "features", "labelCol": "label", "seed": 42}
    if kind == "logistic":
        est = LogisticRegression(featuresCol="features", labelCol="label",
                                 maxIter=params.pop("maxIter", 100),
                                 regParam=params.pop("regParam", 0.01),
                                 elasticNetParam=params.pop("elasticNetParam", 0.0), **params)
    elif kind == "decision_tree":
        est = DecisionTreeClassifier(maxDepth=params.pop("maxDepth", 5),
                                     minInstancesPerNode=params.pop("minInstancesPerNode", 2),
                                     **common, **params)
    elif kind == "gbt":
        est = GBTClassifier(maxIter=params.pop("maxIter", 20), maxDepth=params.pop("maxDepth", 3),
                            stepSize=params.pop("stepSize", 0.1), **common, **params)
    else:
        raise ValueError(f"unknown model kind {kind!r}")
    if weight_col:
        est.setWeightCol(weight_col)
    return est


def build_pipeline(numeric: list[str], text: list[str], kind: str,
                   params: dict | None = None, weight_col: str | None = None) -> Pipeline:
    """Imputer + StringIndexer/OneHotEncoder + VectorAssembler + classifier."""
    imputed = [f"{c}__imp" for c in numeric]
    indexed = [f"{c}__idx" for c in text]
    onehot = [f"{c}__oh" for c in text]
    stages = [Imputer(inputCols=numeric, outputCols=imputed, strategy="median")]
    if text:
        stages += [StringIndexer(inputCols=text, outputCols=indexed, handleInvalid="keep",
                                 stringOrderType="frequencyDesc"),
                   OneHotEncoder(inputCols=indexed, outputCols=onehot, handleInvalid="error",
                                 dropLast=False)]
    stages += [VectorAssembler(inputCols=imputed + onehot, outputCol="features",
                               handleInvalid="keep"),
               make_classifier(kind, params, weight_col)]
    return Pipeline(stages=stages)


def feature_names(model: PipelineModel, df: DataFrame, numeric: list[str]) -> list[str]:
    """Names of the assembled vector's slots, read from its ML attribute metadata:
    numeric inputs by name, one-hot slots as ``<column>=<value>`` (the slot for null or
    unseen values is ``<column>=(null or unseen)``)."""
    schema = model.transform(as_model_input(df.limit(0), numeric)).schema
    attrs = schema["features"].metadata["ml_attr"]["attrs"]
    slots = {}
    for group in attrs.values():
        for a in group:
            name = a["name"]
            if "__oh_" in name:
                col, value = name.split("__oh_", 1)
                name = f"{col}={NULL_SLOT if value == '__unknown' else value}"
            else:
                name = name.removesuffix("__imp")
            slots[a["idx"]] = name
    return [slots[i] for i in range(len(slots))]


def class_weights(train: DataFrame, label: str = "label") -> DataFrame:
    """Weights inversely proportional to class frequency in ``train``."""
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("_c"))
    total = counts.agg(F.sum("_c").alias("_t"), F.count(F.lit(1)).alias("_k"))
    w = counts.withColumn("_z", F.lit(0)).join(F.broadcast(total.withColumn("_z", F.lit(0))), "_z")
    w = w.select(label, (F.col("_t") / (F.col("_k") * F.col("_c"))).alias("class_weight"))
    return train.join(F.broadcast(w), label, "left")


def fit(training: DataFrame, kind: str, params: dict | None = None,
        weighted: bool = False) -> tuple[PipelineModel, list[str], list[str]]:
    """Fit preparation and classifier together on the ``train`` rows only."""
    numeric, text = input_columns(training)
    train = as_model_input(training.where(F.col("split") == "train"), numeric)
    weight_col = None
    if weighted:
        train = class_weights(train)
        weight_col = "class_weight"
    model = build_pipeline(numeric, text, kind, params, weight_col).fit(train)
    return model, numeric, text


def score(model: PipelineModel, df: DataFrame, numeric: list[str]) -> DataFrame:
    """Add ``score``: the model probability of label 1."""
    out = model.transform(as_model_input(df, numeric))
    # A model fitted on negatives only has a one-class probability vector: P(1) = 0.
    return out.withColumn("score", F.coalesce(F.get(vector_to_array("probability"), 1), F.lit(0.0)))


def split_metrics(scored: DataFrame, splits=SPLITS) -> DataFrame:
    """n, positives, ROC area and average precision per split (every split listed)."""
    m = auc_metrics(scored, "score", "label", ["split"])
    spark = scored.sparkSession
    names = spark.createDataFrame([(s,) for s in splits], "split string")
    return (names.join(m, "split", "left")
                 .select("split", F.coalesce("n", F.lit(0)).cast("long").alias("n_accounts"),
                         F.coalesce("n_pos", F.lit(0)).cast("long").alias("n_pos"),
                         "roc_auc", "pr_auc"))


def save_and_reload(model: PipelineModel, path: str) -> PipelineModel:
    """Persist the fitted unit and load it back (the loaded copy is what scores)."""
    model.write().overwrite().save(path)
    return PipelineModel.load(path)


def coefficient_table(model: PipelineModel, names: list[str]) -> DataFrame:
    """Logistic coefficients per input plus the intercept (a small model summary)."""
    lr = model.stages[-1]
    rows = [(n, float(b)) for n, b in zip(names, lr.coefficients.toArray())]
    rows.append(("(intercept)", float(lr.intercept)))
    return SparkSession.getActiveSession().createDataFrame(rows, "feature string, coefficient double")


def importance_table(model: PipelineModel, names: list[str]) -> DataFrame:
    """The tree model's normalised split-gain importance per input."""
    imp = model.stages[-1].featureImportances.toArray()
    rows = [(n, float(v)) for n, v in zip(names, imp)]
    return SparkSession.getActiveSession().createDataFrame(rows, "feature string, importance double")


def train_and_report(training: DataFrame, kind: str, out_dir: str, params: dict | None = None,
                     weighted: bool = False) -> tuple[DataFrame, PipelineModel, list[str], list[str]]:
    """Fit on train rows, save and reload, write coefficients or importances, and
    return per-split quality of the reloaded model."""
    model, numeric, text = fit(training, kind, params, weighted)
    reloaded = save_and_reload(model, os.path.join(out_dir, "model"))
    names = feature_names(reloaded, training, numeric)
    table = coefficient_table(reloaded, names) if kind == "logistic" else importance_table(reloaded, names)
    table.write.mode("overwrite").parquet(os.path.join(out_dir, "coefficients" if kind == "logistic"
                                                       else "importances"))
    metrics = split_metrics(score(reloaded, training, numeric))
    return metrics, reloaded, numeric, text


def rank_kinds(folds: DataFrame, kinds=KINDS) -> DataFrame:
    """``kind, mean_roc_auc, chosen`` from the fold results: true for the kind with the best mean.

    Null folds are left out, a null mean ranks lowest, and ties go to the first of ``kinds``.
    """
    order = F.array_position(F.array(*map(F.lit, kinds)), F.col("kind"))
    best = Window.orderBy(F.desc_nulls_last("mean_roc_auc"), order)  # one row per kind
    return (folds.groupBy("kind").agg(F.avg("roc_auc").alias("mean_roc_auc"))
            .withColumn("chosen", F.row_number().over(best) == 1))


def select_model(training: DataFrame, out_dir: str, kinds=KINDS) -> DataFrame:
    """One row per kind: cross-validated mean, and the winner's quality on the test rows.

    The winner is refitted, preparation included, on all rows outside the test split and saved
    under ``out_dir``. Test rows take part in neither the choice nor the fit.
    """
    ranked = materialize(rank_kinds(cross_validate(training, kinds), kinds))
    winner = ranked.where("chosen").first()["kind"]
    test = training.where("split = 'test'")
    rest = training.where("split <> 'test'").withColumn("split", F.lit("train"))
    model, numeric, _ = fit(rest, winner)
    model = save_and_reload(model, os.path.join(out_dir, "model"))
    quality = empty_safe_auc(score(model, test, numeric)).first()
    of_winner = lambda name: F.when(F.col("chosen"), F.lit(quality[name]).cast("double"))
    return ranked.select("kind", "mean_roc_auc", "chosen", F.lit(rest.count()).cast("long").alias("n_fit"),
                         F.lit(test.count()).cast("long").alias("n_test"),
                         of_winner("roc_auc").alias("test_roc_auc"), of_winner("pr_auc").alias("test_pr_auc"))


def cross_validate(training: DataFrame, kinds=KINDS, folds: int = 5,
                   params: dict | None = None) -> DataFrame:
    """ROC area per model kind and fold on the non-test rows; preparation is refitted
    inside every fold (each fit sees only the other folds)."""
    rows = training.where(F.col("split") != "test")
    results = []
    for kind in kinds:
        for f in range(folds):
            fold_train = rows.withColumn("split", F.when(F.col("fold") == f, "validation")
                                         .otherwise("train"))
            model, numeric, _ = fit(fold_train, kind, (params or {}).get(kind))
            scored = score(model, fold_train.where(F.col("split") == "validation"), numeric)
            m = auc_metrics(scored, "score", "label")
            results.append(m.select(F.lit(kind).alias("kind"), F.lit(f).alias("fold"),
                                    F.col("n").alias("n_valid"), "n_pos", "roc_auc"))
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


def out_of_fold_scores(cases: DataFrame, kind: str = "logistic", folds: int = 5) -> DataFrame:
    """``case_id, score`` of every case by a model that never saw its account.

    ``cases`` is a per-case training set with the ``fold`` of each case's account. The cases of a fold
    are scored by a model fitted, preparation included, on the cases of the other folds. The score is
    null where these lack one of the labels.
    """
    none = cases.select("case_id", F.lit(None).cast("double").alias("score"))
    scored = [none.limit(0)]
    for fold in range(folds):
        others, own = cases.where(F.col("fold") != fold), F.col("fold") == fold
        if others.select("label").distinct().count() < 2:
            scored.append(none.where(own))
            continue
        model, numeric, _ = fit(case_examples(others), kind)
        scored.append(score(model, cases.where(own), numeric).select("case_id", "score"))
    return reduce(DataFrame.union, scored)
