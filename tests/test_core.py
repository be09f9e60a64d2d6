import re

import pytest

from mulescope import jobs
from mulescope.operators import cleaning, ledger
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_clean_accounts_matches_sql(spark, sf001, odd_dir, which):
    d = sf001 if which == "sf" else odd_dir
    assert_matches_sql(jobs.clean_accounts(spark, d), cleaning.CLEAN_ACCOUNTS_SQL, d)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_clean_transactions_matches_sql(spark, sf001, odd_dir, which):
    d = sf001 if which == "sf" else odd_dir
    assert_matches_sql(jobs.clean_transactions(spark, d), cleaning.CLEAN_TRANSACTIONS_SQL, d)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_account_master_matches_sql(spark, sf001, odd_dir, which):
    d = sf001 if which == "sf" else odd_dir
    assert_matches_sql(jobs.account_master(spark, d), ledger.ACCOUNT_MASTER_SQL, d)


def test_cleaning_is_short_enough_to_be_compiled(spark, sf001, capsys):
    """The JVM interprets generated methods of more than 8000 bytes, which takes several times as long."""
    cleaning.typed_transactions(jobs.raw_movements(spark, sf001)).explain("codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000
