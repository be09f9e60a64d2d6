import math

import pytest
from pyspark.sql import functions as F

from mulescope import jobs
from mulescope.functions.stats import _gamma_q
from mulescope.operators import drift
from tests.oracle import assert_matches_sql


def test_ks_matches_brute_force_sql(spark, sf001):
    ks = jobs.drift_ks(spark, sf001).drop("p_value")
    assert_matches_sql(ks, drift.DRIFT_KS_SQL, sf001, rel=1e-9)


def test_psi_matches_sql(spark, sf001):
    assert_matches_sql(jobs.drift_psi(spark, sf001), drift.DRIFT_PSI_SQL, sf001, rel=1e-7)


def test_baseline_against_itself_has_no_drift(spark, sf001):
    tx = jobs.clean_transactions(spark, sf001)
    long = drift.quarterly_long(tx)
    base = long.where(F.col("period") == "2024Q1")
    # Relabel a copy of the baseline as a later period: identical distributions.
    twin = base.withColumn("period", F.lit("2099Q1"))
    ks = drift.ks_by_period(base.unionByName(twin), "2024Q1").collect()
    assert ks and all(r.ks_stat == 0 and r.p_value == 1.0 for r in ks)
    baselines = long.select("feature").distinct().withColumn("base", F.lit("2024Q1"))
    psi = drift.psi_by_period(base.unionByName(twin), "feature", baselines).collect()
    assert psi and all(abs(r.psi) < 1e-12 for r in psi)


def test_kolmogorov_pvalue_against_series(spark):
    rows = spark.createDataFrame([(x,) for x in (0.0, 0.3, 0.6, 0.9, 1.2, 2.0)], "l double")
    got = {r.l: r.p for r in rows.select("l", drift.kolmogorov_pvalue(F.col("l")).alias("p")).collect()}
    for lam, p in got.items():
        if lam == 0:
            assert p == 1.0
            continue
        series = 2 * sum((-1) ** (k - 1) * math.exp(-2 * k * k * lam * lam) for k in range(1, 2000))
        assert p == pytest.approx(min(1.0, max(0.0, series)), abs=1e-9)


def test_chi2_tail_known_values():
    # Upper-tail probabilities of the chi-square distribution (standard table values).
    assert _gamma_q(1 / 2, 3.841458820694124 / 2) == pytest.approx(0.05, abs=1e-9)
    assert _gamma_q(10 / 2, 18.307038053275146 / 2) == pytest.approx(0.05, abs=1e-9)
    assert _gamma_q(2 / 2, 2 / 2) == pytest.approx(math.exp(-1), abs=1e-12)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_chi2_statistic_matches_sql(spark, sf001, odd_dir, which):
    from mulescope.operators.cleaning import CLEAN_TRANSACTIONS_CTE
    d = sf001 if which == "sf" else odd_dir
    sql = drift.DRIFT_CHI2_STATISTIC_SQL.replace("{ledger}", CLEAN_TRANSACTIONS_CTE)
    got = jobs.drift_chi2(spark, d)
    assert_matches_sql(got.drop("p_value"), sql, d, rel=1e-9)
    assert got.where("dof > 0 AND (p_value < 0 OR p_value > 1 OR p_value IS NULL)").count() == 0
