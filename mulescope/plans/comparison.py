"""Should a newly trained model replace the existing risk score? Both rank the same later cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mulescope.operators import models
from mulescope.operators.evaluation import auc_metrics, found_at_top
from mulescope.operators.labels import score_before
from mulescope.session import materialize

CUTOFF = dt.datetime(2025, 7, 1)


def compare_with_legacy_score(cases: DataFrame, scores: DataFrame, cutoff: dt.datetime = CUTOFF,
                              kind: str = "logistic") -> DataFrame:
    """Quality of the legacy score and of a new model on the cases opened from ``cutoff`` on.

    ``cases`` is a training set with one row per case. The model learns from cases decided before
    ``cutoff``, so no test case takes part in fitting. Test cases are those with a legacy score.
    ``n_found`` counts the mules among as many top-ranked cases as there are mules. Without both
    labels to learn from, the model has no figures.
    """
    later = F.lit(cutoff).cast("timestamp_ntz")
    test = materialize(score_before(cases.where(F.col("opened_at") >= later), scores, "case_id").where("score is not null"))
    training = materialize(models.case_examples(cases.where(F.col("decided_at") < later)))
    ranked = test.select(F.lit("legacy").alias("scorer"), "case_id", "label", "score")
    if training.select("label").distinct().count() == 2:
        model, numeric, _ = models.fit(training, kind)
        scored = models.score(model, test.drop("score"), numeric)
        ranked = materialize(ranked.union(scored.select(F.lit("model"), "case_id", "label", "score")))
    quality = auc_metrics(ranked, partition_by=["scorer"]).select("scorer", "roc_auc", "pr_auc")
    found = found_at_top(ranked, "case_id", ["scorer"])
    sizes = test.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1).alias("n_pos"))
    rows = sizes.select(F.explode(F.array(F.lit("legacy"), F.lit("model"))).alias("scorer"), "n", "n_pos")
    n_found = F.coalesce("n_found", F.when(F.col("scorer") == "legacy", 0)).cast("long")
    return rows.join(quality, "scorer", "left").join(found, "scorer", "left").select(
        "scorer", "n", "n_pos", "roc_auc", "pr_auc", n_found.alias("n_found"))
