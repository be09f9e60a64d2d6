import pytest
from pyspark.sql import functions as F

from mulescope import jobs
from mulescope.operators import drift, labels
from tests.oracle import assert_matches_sql

CASES = [
    ("split_by_time", labels.SPLIT_BY_TIME_SQL),
    ("class_balance", labels.CLASS_BALANCE_SQL),
    ("segment_cube", labels.SEGMENT_CUBE_SQL),
    ("device_sharing_groups", labels.DEVICE_SHARING_GROUPS_SQL),
    ("legacy_score_evaluation", labels.LEGACY_SCORE_EVALUATION_SQL),
    ("score_drift_psi", drift.SCORE_DRIFT_PSI_SQL),
]


@pytest.mark.parametrize("which", ["sf", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, odd_dir, which, name, sql):
    d = sf001 if which == "sf" else odd_dir
    assert_matches_sql(getattr(jobs, name)(spark, d), sql, d, rel=1e-7)


def test_approx_unique_descriptions_within_five_percent(spark, sf001):
    est = jobs.approx_unique_descriptions(spark, sf001)
    exact = jobs.account_aggregates(spark, sf001).select("cuenta", "n_transactions", "n_unique_descriptions")
    rows = est.join(exact, ["cuenta", "n_transactions"]).collect()
    assert len(rows) == exact.count()
    for r in rows:
        assert abs(r.n_unique_descriptions_est - r.n_unique_descriptions) <= max(1, 0.05 * r.n_unique_descriptions)


def test_approx_percentiles_rank_error(spark, sf001):
    tx = jobs.clean_transactions(spark, sf001).select(
        "tx_category", F.date_format("fecoper", "yyyy-MM").alias("month"), F.abs("efecbruto").alias("a"))
    values = {}
    for r in tx.collect():
        values.setdefault((r.tx_category, r.month), []).append(r.a)
    for r in jobs.approx_amount_percentiles(spark, sf001).collect():
        vals = sorted(values[(r.tx_category, r.month)])
        n = len(vals)
        assert r.n == n
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - p * n) for k in ranks) <= max(1, 0.001 * n) + 1


def test_approx_profile_close_to_exact(spark, sf001):
    exact = {r.column_name: r for r in jobs.profile_master(spark, sf001).collect()}
    for r in jobs.approx_profile_master(spark, sf001).collect():
        e = exact[r.column_name]
        assert (r.n_rows, r.n_null, r.min_value, r.max_value) == (e.n_rows, e.n_null, e.min_value, e.max_value)
        assert abs(r.n_distinct - e.n_distinct) <= 0.05 * e.n_distinct + 1
