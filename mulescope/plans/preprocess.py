"""The preprocessing job: raw exports to written accounts, transactions and master.

Stages, each one distributed Spark work:

1. clean the account export (one keyed aggregation);
2. clean the movement export (one projection, a semi-join on account keys, a filter);
3. write both tables;
4. aggregate the written ledger per account and left-join the written accounts;
5. write the master.

Later stages read the written tables back, so a rerun after a failure recomputes only
what is missing and no plan carries the whole lineage. Output folders are replaced.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mulescope.functions.parse import DEFAULT_AS_OF
from mulescope.operators import cleaning, ledger
from mulescope.sources.exports import read_export, split_malformed
from mulescope.sources.tables import read_written, write_table

AUDIT_SCHEMA = "stage string, rows_in bigint, rows_out bigint"


def preprocess_run(spark: SparkSession, raw_accounts: DataFrame, raw_movements: DataFrame,
                   out_dir: str, fmt: str = "parquet",
                   as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Run the job and return the audit: one row per stage with rows in and out."""
    paths = {name: os.path.join(out_dir, name) for name in ("accounts", "transactions", "master")}
    accounts = cleaning.clean_accounts(raw_accounts, as_of)
    write_table(accounts, paths["accounts"], fmt)

    keys = cleaning.account_keys(raw_accounts)
    typed = cleaning.typed_transactions(raw_movements)
    known = cleaning.known_account_rows(typed, keys)
    write_table(cleaning.drop_incomplete(known), paths["transactions"], fmt)

    written_accounts = read_written(spark, paths["accounts"], fmt, accounts.schema)
    written_tx = read_written(spark, paths["transactions"], fmt, typed.schema)
    master = ledger.account_master(written_accounts, ledger.account_aggregates(written_tx, as_of))
    write_table(master, paths["master"], fmt)
    written_master = read_written(spark, paths["master"], fmt, master.schema)

    # Counts: the raw inputs in one pass each; the matched ledger rows before the
    # completeness filter; the written tables from their files.
    n_snapshot = raw_accounts.count()
    n_movements = raw_movements.count()
    n_known = known.count()
    n_accounts = written_accounts.count()
    n_tx = written_tx.count()
    n_master = written_master.count()
    rows = [("accounts_dedup", n_snapshot, n_accounts),
            ("transactions_orphans", n_movements, n_known),
            ("transactions_incomplete", n_known, n_tx),
            ("write_accounts", n_accounts, n_accounts),
            ("write_transactions", n_tx, n_tx),
            ("write_master", n_master, n_master)]
    return spark.createDataFrame(rows, AUDIT_SCHEMA)


def preprocess_folder(spark: SparkSession, raw_dir: str, out_dir: str, fmt: str = "parquet",
                      as_of: dt.date = DEFAULT_AS_OF, accounts_file: str = "mulas.csv",
                      movements_file: str = "movimientos.csv") -> DataFrame:
    """Run the job on the two exports in ``raw_dir`` and return the audit.

    An export is one file, or a folder of files that each have the header. Records with too many
    fields are written to ``malformed`` and take no further part; those with too few stay.
    """
    exports = [read_export(spark, os.path.join(raw_dir, name), None) for name in (accounts_file, movements_file)]
    (accounts, bad_accounts), (movements, bad_movements) = map(split_malformed, exports)
    write_table(bad_accounts.union(bad_movements), os.path.join(out_dir, "malformed"), fmt)
    return preprocess_run(spark, accounts, movements, out_dir, fmt, as_of)
