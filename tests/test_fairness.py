"""Error rates per customer group, and scores by models that never saw the account."""

import collections

from pyspark.sql import functions as F

from mulescope import jobs
from mulescope.operators import evaluation, models


def test_rates_follow_from_counts(spark):
    """Letter case joins groups, null is one of its own, and a null score raises no alert."""
    rows = [("es", 1, 0.9), ("ES", 0, 0.5), ("Es", 0, 0.49), (None, 0, 0.7), (None, 0, None), ("fr", 1, None), ("fr", 1, 0.8)]
    df = spark.createDataFrame(rows, "country string, label int, score double").withColumn("kind", F.lit("x"))
    found = {(r.attribute, r.group_value): tuple(r)[2:] for r in
             evaluation.error_rates_by_group(df, ("country", "kind")).collect()}
    assert found == {("country", "ES"): (3, 1, 2, 1, 0.5, 1.0), ("country", None): (2, 0, 1, 1, 0.5, None),
                     ("country", "FR"): (2, 2, 1, 0, None, 0.5), ("kind", "X"): (7, 3, 4, 2, 0.5, 2 / 3)}
    assert evaluation.error_rates_by_group(df.limit(0), ("country",)).count() == 0


def test_scores_ignore_the_labels_of_their_own_fold(spark):
    rows = [(i, f"a{i}", i % 5, i // 5 % 2, 10.0 * (i // 5 % 2) + i % 3, "p" if i % 7 else "q") for i in range(100)]
    names = "case_id bigint, cuenta string, fold int, label int, amount double, os string"
    scores = lambda rows: {r.case_id: r.score for r in models.out_of_fold_scores(spark.createDataFrame(rows, names)).collect()}
    first = scores(rows)
    assert all((first[i] >= 0.5) == (label == 1) for i, _, _, label, *_ in rows)
    changed = scores([(i, c, fold, 1 - label if fold == 0 else label, *rest) for i, c, fold, label, *rest in rows])
    assert all(abs(changed[i] - first[i]) < 1e-6 for i in range(0, 100, 5))
    # Only fold 0 holds mules: its own cases have nobody to learn from.
    alone = scores([(i, c, fold, int(fold == 0 and label), *rest) for i, c, fold, label, *rest in rows])
    assert {i for i, score in alone.items() if score is None} == set(range(0, 100, 5))


def test_audit_counts_every_case_once_per_attribute(spark, sf001):
    audit = jobs.audit_score_fairness(spark, sf001).collect()
    cases = jobs.case_training_set(spark, sf001)
    sums = collections.defaultdict(collections.Counter)
    for row in audit:
        sums[row.attribute].update({c: row[c] for c in ("n_cases", "n_pos", "n_alerts", "n_false_alerts")})
    assert len(sums) == 4 and len({tuple(sorted(x.items())) for x in sums.values()}) == 1
    total = sums["age_band"]
    assert total["n_cases"] == cases.count() and total["n_pos"] == cases.where("label = 1").count()
    hits, harmless = total["n_alerts"] - total["n_false_alerts"], total["n_cases"] - total["n_pos"]
    assert hits / total["n_pos"] > total["n_false_alerts"] / harmless
