import pytest

from mulescope import jobs
from mulescope.operators import evaluation, labels
from tests.oracle import assert_matches_sql

CASES = [
    ("latest_case_label", labels.LATEST_CASE_LABEL_SQL),
    ("split_stratified", labels.SPLIT_STRATIFIED_SQL),
    ("score_asof_case", labels.SCORE_ASOF_CASE_SQL),
    ("confusion_metrics", evaluation.CONFUSION_METRICS_SQL),
    ("auc_metrics", evaluation.AUC_METRICS_SQL),
    ("pr_curve", evaluation.PR_CURVE_SQL),
    ("lift_table", evaluation.LIFT_TABLE_SQL),
    ("capacity_threshold", evaluation.CAPACITY_THRESHOLD_SQL),
    ("review_queue", evaluation.REVIEW_QUEUE_SQL),
]


@pytest.mark.parametrize("which", ["sf", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, odd_dir, which, name, sql):
    d = sf001 if which == "sf" else odd_dir
    assert_matches_sql(getattr(jobs, name)(spark, d), sql, d)
