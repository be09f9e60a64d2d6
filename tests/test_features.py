import datetime as dt

import pytest
from pyspark.sql import functions as F

from mulescope import jobs
from mulescope.operators import features
from tests.oracle import assert_matches_sql

CASES = [
    ("transaction_features", features.TRANSACTION_FEATURES_SQL),
    ("recency_features", features.RECENCY_FEATURES_SQL),
    ("inter_arrival", features.INTER_ARRIVAL_SQL),
    ("burstiness", features.BURSTINESS_SQL),
    ("rolling_features", features.ROLLING_FEATURES_SQL),
    ("account_features", features.ACCOUNT_FEATURES_SQL),
    ("rapid_pass_through", features.RAPID_PASS_THROUGH_SQL),
]


@pytest.mark.parametrize("which", ["sf", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, odd_dir, which, name, sql):
    d = sf001 if which == "sf" else odd_dir
    assert_matches_sql(getattr(jobs, name)(spark, d), sql, d, rel=1e-7)


def test_feature_table_has_one_row_per_account(spark, sf001):
    ft = jobs.feature_table(spark, sf001)
    accounts = jobs.clean_accounts(spark, sf001)
    assert ft.count() == accounts.count() == ft.select("cuenta").distinct().count()
    assert ft.where("n_transactions IS NULL OR n_gaps IS NULL").count() == 0


def test_features_ignore_rows_after_as_of(spark, sf001):
    from pyspark.sql import functions as F
    tx = jobs.clean_transactions(spark, sf001)
    accounts = jobs.clean_accounts(spark, sf001)
    early = tx.where(F.col("fecoper") <= F.lit("2025-12-31"))
    a = features.feature_table(accounts, tx).orderBy("cuenta").collect()
    b = features.feature_table(accounts, early).orderBy("cuenta").collect()
    assert a == b


def test_stored_days_answer_any_date(spark, sf001):
    """Totals of the whole ledger give the features of an earlier date, without what came later."""
    accounts, tx = jobs.clean_accounts(spark, sf001), jobs.clean_transactions(spark, sf001)
    as_of = dt.date(2025, 3, 31)
    found = features.features_from_days(accounts, features.active_days(tx), as_of)
    wanted = features.feature_table(accounts, tx.where(F.col("fecoper") <= F.lit(as_of)), as_of)
    columns = ["cuenta", "n_transactions", "active_days", "days_since_last_tx", "gap_median", "gap_max"]
    assert found.select(columns).exceptAll(wanted.select(columns)).isEmpty()
    assert found.count() == wanted.count()


def test_training_set_takes_a_given_feature_table(spark, sf001, monkeypatch):
    accounts = jobs.feature_table(spark, sf001)
    wanted = jobs.training_set(spark, sf001).count()
    monkeypatch.setattr(jobs, "feature_table", None)
    assert jobs.training_set(spark, sf001, accounts).count() == wanted
