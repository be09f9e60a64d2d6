"""Case work, features as of a case, and what is built on them."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from mulescope import jobs
from mulescope.functions.parse import age_in_years
from mulescope.operators import cases, drift, evaluation, features, labels
from mulescope.session import materialize
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("which", ["sf", "odd"])
@pytest.mark.parametrize("name,sql", [("open_case_dossier", cases.OPEN_CASE_DOSSIER_SQL),
                                      ("mule_detection_delay", cases.MULE_DETECTION_DELAY_SQL),
                                      ("daily_balances", cases.DAILY_BALANCES_SQL)])
def test_matches_sql(spark, sf001, odd_dir, which, name, sql):
    d = sf001 if which == "sf" else odd_dir
    assert_matches_sql(getattr(jobs, name)(spark, d), sql, d, rel=1e-7)


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return materialize(jobs.clean_accounts(spark, sf001)), materialize(jobs.clean_transactions(spark, sf001))


def close(a, b):
    return a == b or isinstance(a, float) and isinstance(b, float) and np.isclose(a, b, rtol=1e-7, atol=1e-9)


def test_case_features_equal_the_feature_table_of_that_day(spark, sf001, tables):
    accounts, tx = tables
    decided = labels.decided_cases(jobs.raw_cases(spark, sf001))
    found = features.case_features(accounts, tx, decided).orderBy("case_id").collect()
    assert len(found) == decided.join(accounts, "cuenta", "left_semi").count() > 20
    for case in (found[0], found[-1]):
        then = accounts.withColumn("age_years", age_in_years(F.col("fecha_de_nacimiento"), case.as_of))
        row = features.feature_table(then, tx, case.as_of).where(F.col("cuenta") == case.cuenta).first()
        assert case.as_of == case.opened_at.date() - dt.timedelta(days=1)
        assert all(close(case[c], row[c]) for c in features.CASE_COLUMNS[6:])


def test_later_movements_change_no_case(spark, sf001, tables):
    accounts, tx = tables
    case = labels.decided_cases(jobs.raw_cases(spark, sf001)).join(accounts, "cuenta", "left_semi").limit(1)
    opened = case.first().opened_at.date()
    both = [features.case_features(accounts, rows, case).first() for rows in (tx, tx.where(F.col("fecoper") < F.lit(opened)))]
    assert both[0] == both[1]


def test_feature_table_equals_its_parts(tables):
    accounts, tx = tables
    whole = {row.cuenta: row for row in features.feature_table(accounts, tx).collect()}
    for part in (features.transaction_features(tx), features.inter_arrival(tx), features.burstiness(tx),
                 features.recency_features(accounts, tx)):
        for row in part.collect():
            assert all(close(row[c], whole[row.cuenta][c]) for c in part.columns), row


def test_feature_drift(spark, tables):
    quarterly = materialize(drift.quarterly_features(tables[1]))
    rows = {(row.feature, row.period): row for row in drift.feature_drift(quarterly, "2024Q1").collect()}
    values = quarterly.toPandas().groupby("period")
    names = [c for c in quarterly.columns if c not in ("cuenta", "period")]
    assert {feature for feature, _ in rows} == set(names) and len(names) == 15
    assert all(row.psi >= 0 and 0 <= row.ks_stat <= 1 for row in rows.values())
    for name in ("n_transactions", "credit_share", "pass_through_ratio"):
        a, b = (np.sort(values.get_group(q)[name].dropna().astype(float).round(6)) for q in ("2024Q1", "2025Q1"))
        at = np.concatenate([a, b])
        gap = np.abs(np.searchsorted(a, at, "right") / len(a) - np.searchsorted(b, at, "right") / len(b)).max()
        row = rows[name, "2025Q1"]
        assert np.isclose(row.ks_stat, gap) and row.n_accounts == len(values.get_group("2025Q1"))
        assert row.n_null == row.n_accounts - len(b)
    same = quarterly.where("period = '2024Q1'")
    again = drift.feature_drift(same.union(same.withColumn("period", F.lit("2024Q2")).select(same.columns)), "2024Q1")
    assert {(row.psi, row.ks_stat) for row in again.collect()} == {(0.0, 0.0)}


def test_ranking_with_one_hot_score(spark):
    """Half of all rows share a score, so ranges have to cut through it by key."""
    rows = [(f"{i:05}", 0.5 if i % 2 else i / 5000, int(i % 7 == 0)) for i in range(4000)]
    df = spark.createDataFrame(rows, "cuenta string, score double, label int")
    ranked = sorted(rows, key=lambda row: (-row[1], row[0]))
    lift = {row.decile: row.n_pos for row in evaluation.lift_table(df).collect()}
    assert lift == {i + 1: sum(row[2] for row in ranked[400 * i:400 * i + 400]) for i in range(10)}
    n_pos = sum(row[2] for row in rows)
    found = evaluation.found_at_top(df.withColumn("scorer", F.lit("x")), "cuenta", ["scorer"]).first()
    assert found.n_found == sum(row[2] for row in ranked[:n_pos])


def test_comparison_follows_from_the_tables(spark, sf001):
    rows = {row.scorer: row for row in jobs.compare_with_legacy_score(spark, sf001).collect()}
    known = jobs.clean_accounts(spark, sf001).select("cuenta")
    late = labels.decided_cases(jobs.raw_cases(spark, sf001)).join(known, "cuenta", "left_semi").where(
        F.col("opened_at") >= F.lit(dt.datetime(2025, 7, 1)))
    ranked = [(-row.score, row.case_id, row.label) for row in
              labels.score_before(late, jobs.raw_scores(spark, sf001), "case_id").collect() if row.score is not None]
    n_pos = sum(row[2] for row in ranked)
    assert (rows["legacy"].n, rows["legacy"].n_pos) == (rows["model"].n, rows["model"].n_pos) == (len(ranked), n_pos)
    assert rows["legacy"].n_found == sum(row[2] for row in sorted(ranked)[:n_pos]) and rows["model"].n_found <= n_pos
