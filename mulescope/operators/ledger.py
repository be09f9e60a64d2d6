"""Per-account ledger aggregates and the account master table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mulescope.functions.parse import DEFAULT_AS_OF
from mulescope.functions.text import CATEGORIES

COUNT_COLUMNS = ("n_transactions", "n_credits", "n_debits", "n_unique_descriptions")
FLOW_COLUMNS = ("total_credit", "total_debit", "net_flow", "gross_volume")
AGGREGATE_COLUMNS = (
    "n_transactions", "n_credits", "n_debits", "n_unique_descriptions", "total_credit",
    "total_debit", "net_flow", "gross_volume", "mean_abs_amount", "max_abs_amount",
    "first_tx_date", "last_tx_date", "tx_window_days", "days_since_last_tx",
) + tuple(f"n_tx_{c}" for c in CATEGORIES)


def credit_sum(signed: Column) -> Column:
    """Sum of positive signed amounts, 0.0 when there are none."""
    return F.coalesce(F.sum(F.when(signed > 0, signed)), F.lit(0.0))


def debit_sum(signed: Column) -> Column:
    """Sum of negative signed amounts (<= 0), 0.0 when there are none."""
    return F.coalesce(F.sum(F.when(signed < 0, signed)), F.lit(0.0))


def account_aggregates(tx: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                       categories=CATEGORIES) -> DataFrame:
    """One row per account of a cleaned ledger: counts, flows, amounts, dates, categories.

    A single ``groupBy(cuenta).agg``: counts, sums, min and max combine map-side, so a
    hot account is reduced before the shuffle. The exact distinct description count
    adds a (cuenta, desmovefec) pre-aggregation, which spreads a hot account over many
    partitions. All rows count, including those after ``as_of``; null keys are dropped.
    """
    signed = F.col("signed_amount")
    amount = F.abs(F.col("efecbruto"))
    cat = F.col("tx_category")
    agg = (tx.where(F.col("cuenta").isNotNull())
             .groupBy("cuenta")
             .agg(F.count(F.lit(1)).alias("n_transactions"),
                  F.count_if(F.col("is_credit")).alias("n_credits"),
                  F.count_if(F.col("is_debit")).alias("n_debits"),
                  F.count_distinct(F.col("desmovefec")).alias("n_unique_descriptions"),
                  credit_sum(signed).alias("total_credit"),
                  debit_sum(signed).alias("total_debit"),
                  F.sum(amount).alias("gross_volume"),
                  F.avg(amount).alias("mean_abs_amount"),
                  F.max(amount).alias("max_abs_amount"),
                  F.min("fecoper").alias("first_tx_date"),
                  F.max("fecoper").alias("last_tx_date"),
                  *[F.count_if(cat == c).alias(f"n_tx_{c}") for c in categories]))
    return _with_derived(agg, as_of, [f"n_tx_{c}" for c in categories])


def _with_derived(agg: DataFrame, as_of: dt.date, category_counts: list[str]) -> DataFrame:
    return agg.select(
        "cuenta", "n_transactions", "n_credits", "n_debits", "n_unique_descriptions",
        "total_credit", "total_debit",
        (F.col("total_credit") + F.col("total_debit")).alias("net_flow"),
        "gross_volume", "mean_abs_amount", "max_abs_amount", "first_tx_date", "last_tx_date",
        F.datediff("last_tx_date", "first_tx_date").cast("long").alias("tx_window_days"),
        F.datediff(F.lit(as_of), F.col("last_tx_date")).cast("long").alias("days_since_last_tx"),
        *category_counts)


def merge_aggregates(parts: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Aggregates of a ledger from the :func:`account_aggregates` rows of its separate parts.

    A description that occurs in several parts must be counted in one of them only. Every
    ledger row has an amount, so the mean follows from volume and count.
    """
    counts = [c for c in parts.columns if c.startswith("n_")]
    agg = parts.groupBy("cuenta").agg(
        *[F.sum(c).alias(c) for c in (*counts, "total_credit", "total_debit", "gross_volume")],
        F.max("max_abs_amount").alias("max_abs_amount"),
        F.min("first_tx_date").alias("first_tx_date"), F.max("last_tx_date").alias("last_tx_date"))
    return _with_derived(agg.withColumn("mean_abs_amount", F.col("gross_volume") / F.col("n_transactions")),
                         as_of, [c for c in counts if c.startswith("n_tx_")])


def account_master(accounts: DataFrame, aggregates: DataFrame) -> DataFrame:
    """Every cleaned account, left-joined with its aggregates, counts and flows zero-filled.

    Both inputs come out of aggregations keyed by ``cuenta``, so they are already
    hash-partitioned on the join key and the join adds no further exchange.
    Accounts without movements keep null means, maxima and dates.
    """
    agg_cols = [c for c in aggregates.columns if c != "cuenta"]
    joined = accounts.join(aggregates, on="cuenta", how="left")
    fill_counts = [c for c in agg_cols if c.startswith("n_")]
    fill_flows = [c for c in agg_cols if c in FLOW_COLUMNS]
    filled = joined.fillna(0, subset=fill_counts).fillna(0.0, subset=fill_flows)
    return filled.select(*accounts.columns, *agg_cols)


def monthly_account_flows(tx: DataFrame) -> DataFrame:
    """Rows, credits, debits and net flow per account and calendar month of ``fecoper``."""
    signed = F.col("signed_amount")
    return (tx.where(F.col("cuenta").isNotNull())
              .groupBy("cuenta", F.trunc("fecoper", "month").alias("month"))
              .agg(F.count(F.lit(1)).alias("n_transactions"),
                   credit_sum(signed).alias("total_credit"),
                   debit_sum(signed).alias("total_debit"))
              .withColumn("net_flow", F.col("total_credit") + F.col("total_debit")))


# Expected-result SQL (DuckDB dialect) for the aggregates and the master table, over the raw
# tables as views; built on the cleaners' SQL.
def _aggregates_sql_body() -> str:
    cats = ",\n       ".join(f"count(*) FILTER (WHERE tx_category = '{c}')::BIGINT AS n_tx_{c}"
                            for c in CATEGORIES)
    return f"""account_aggregates AS (
SELECT cuenta, count(*)::BIGINT AS n_transactions,
       count(*) FILTER (WHERE is_credit)::BIGINT AS n_credits,
       count(*) FILTER (WHERE is_debit)::BIGINT AS n_debits,
       count(DISTINCT desmovefec)::BIGINT AS n_unique_descriptions,
       coalesce(sum(signed_amount) FILTER (WHERE signed_amount > 0), 0.0) AS total_credit,
       coalesce(sum(signed_amount) FILTER (WHERE signed_amount < 0), 0.0) AS total_debit,
       coalesce(sum(signed_amount) FILTER (WHERE signed_amount > 0), 0.0)
         + coalesce(sum(signed_amount) FILTER (WHERE signed_amount < 0), 0.0) AS net_flow,
       sum(abs(efecbruto)) AS gross_volume, avg(abs(efecbruto)) AS mean_abs_amount,
       max(abs(efecbruto)) AS max_abs_amount,
       min(fecoper) AS first_tx_date, max(fecoper) AS last_tx_date,
       datediff('day', min(fecoper), max(fecoper))::BIGINT AS tx_window_days,
       datediff('day', max(fecoper), DATE '2025-12-31')::BIGINT AS days_since_last_tx,
       {cats}
FROM clean_transactions WHERE cuenta IS NOT NULL GROUP BY cuenta)"""


def _master_sql() -> str:
    from mulescope.operators.cleaning import CLEAN_ACCOUNTS_CTE, CLEAN_TRANSACTIONS_CTE
    zero = ", ".join(f"coalesce(g.{c}, 0) AS {c}" for c in AGGREGATE_COLUMNS
                     if c.startswith("n_"))
    flows = ", ".join(f"coalesce(g.{c}, 0.0) AS {c}" for c in FLOW_COLUMNS)
    rest = ", ".join(f"g.{c}" for c in AGGREGATE_COLUMNS
                     if not c.startswith("n_") and c not in FLOW_COLUMNS)
    return (f"WITH {CLEAN_ACCOUNTS_CTE},\n{CLEAN_TRANSACTIONS_CTE},\n{_aggregates_sql_body()}\n"
            f"SELECT a.*, {zero}, {flows}, {rest}\n"
            f"FROM clean_accounts a LEFT JOIN account_aggregates g ON a.cuenta = g.cuenta")


def _aggregates_sql() -> str:
    from mulescope.operators.cleaning import CLEAN_TRANSACTIONS_CTE
    return (f"WITH {CLEAN_TRANSACTIONS_CTE},\n{_aggregates_sql_body()}\n"
            f"SELECT * FROM account_aggregates")


ACCOUNT_AGGREGATES_SQL = _aggregates_sql()
ACCOUNT_MASTER_SQL = _master_sql()
