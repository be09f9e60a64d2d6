"""Jobs that run again, or on data that later grows, give the same results."""

import datetime as dt

from pyspark.sql import functions as F

from mulescope import jobs
from mulescope.operators import drift, ledger, models
from mulescope.plans import backtest


def test_features_ignore_later_data(spark, sf001):
    as_of = dt.date(2024, 6, 30)
    accounts = jobs.clean_accounts(spark, sf001)
    tx = jobs.clean_transactions(spark, sf001)
    then = backtest.features_as_of(accounts, tx, as_of)
    changed = backtest.features_as_of(accounts.withColumn("balance_2025_12_31", F.lit(9e9)),
                                      tx.where(F.col("fecoper") <= as_of), as_of)
    assert then.exceptAll(changed).count() == changed.exceptAll(then).count() == 0


def test_backtest_covers_every_label(spark, sf001):
    accounts = jobs.clean_accounts(spark, sf001).limit(30)
    tx = jobs.clean_transactions(spark, sf001).join(accounts.select("cuenta"), "cuenta", "left_semi").limit(200)
    days = [dt.datetime(2023, 11, 5), dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 31, 23)]
    labels = spark.createDataFrame([(i, str(i), 0, day, day) for i, day in enumerate(days)],
                                   "case_id bigint, cuenta string, label int, opened_at timestamp_ntz, decided_at timestamp_ntz")
    rows = backtest.walk_forward_backtest(spark, accounts, tx, labels).collect()
    assert [(row.quarter, row.n_eval) for row in rows] == [("2023Q4", 1), ("2024Q1", 2)]


def test_best_kind_by_mean(spark):
    folds = spark.createDataFrame([("gbt", 0.9), ("gbt", None), ("logistic", 0.9), ("decision_tree", None)],
                                  "kind string, roc_auc double")
    found = {row.kind: (row.mean_roc_auc, row.chosen) for row in models.rank_kinds(folds).collect()}
    assert found == {"gbt": (0.9, False), "logistic": (0.9, True), "decision_tree": (None, False)}


def test_drift_without_baseline(spark):
    long = spark.createDataFrame([("x", "2024Q2", 1.0), ("x", "2024Q2", 2.0)], "feature string, period string, value double")
    row = drift.ks_by_period(long, "2024Q1").first()
    assert (row.n_baseline, row.n_period, row.ks_stat) == (0, 2, None)


def test_decision_paths_of_every_account(spark, odd_dir):
    paths = jobs.decision_paths(spark, odd_dir)
    accounts = jobs.clean_accounts(spark, odd_dir)
    assert paths.select("cuenta").distinct().count() == accounts.count()


def test_quarantine_and_ledger_are_all_movements(spark, odd_dir):
    kept = jobs.clean_transactions(spark, odd_dir).count()
    assert jobs.quarantine_movements(spark, odd_dir).count() + kept == jobs.raw_movements(spark, odd_dir).count()
