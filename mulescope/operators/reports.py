"""Monitoring and exploration reports over the cleaned ledger and accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mulescope.functions.parse import month_label
from mulescope.operators.ledger import credit_sum, debit_sum


def category_month_rollup(tx: DataFrame) -> DataFrame:
    """Counts and flows by (year, month, category), rolled up to month, year and total.

    ``rollup`` plans one Expand plus one aggregation (partial on the map side); a
    rolled-up column is null, and detail rows never hold nulls there.
    """
    signed = F.col("signed_amount")
    return (tx.rollup(F.year("fecoper").alias("year"), F.month("fecoper").alias("month"),
                      F.col("tx_category"))
              .agg(F.count(F.lit(1)).alias("n_transactions"), credit_sum(signed).alias("total_credit"),
                   debit_sum(signed).alias("total_debit"))
              .select(F.col("year").cast("int"), F.col("month").cast("int"), "tx_category",
                      F.col("n_transactions").cast("long"), "total_credit", "total_debit"))


def segment_cube(accounts_with_band: DataFrame, labels: DataFrame) -> DataFrame:
    """Mule rate for every combination of holder type and age band, with subtotals.

    ``grouping()`` tells a rolled-up column (flag true) from a real null value.
    """
    rows = accounts_with_band.join(labels.select("cuenta", "label"), "cuenta", "left")
    cube = (rows.cube("tipo_de_persona_titular", "age_band")
                .agg(F.grouping("tipo_de_persona_titular").alias("_gh"),
                     F.grouping("age_band").alias("_ga"),
                     F.count(F.lit(1)).alias("n_accounts"),
                     F.count("label").alias("n_labeled"),
                     F.count_if(F.col("label") == 1).alias("n_mules")))
    return cube.select("tipo_de_persona_titular", "age_band",
                       (F.col("_gh") == 1).alias("all_holders"), (F.col("_ga") == 1).alias("all_ages"),
                       F.col("n_accounts").cast("long"), F.col("n_labeled").cast("long"),
                       F.col("n_mules").cast("long"),
                       F.try_divide(F.col("n_mules"), F.col("n_labeled")).cast("double")
                       .alias("mule_rate"))


def top_accounts_by_volume(tx: DataFrame, k: int = 10) -> DataFrame:
    """Each month's ``k`` accounts with the largest gross volume (ties by account).

    The rank filter over a window becomes a group limit that Spark also applies before
    the shuffle, so each month's partition holds at most ``k`` rows per upstream task.
    """
    per = (tx.where(F.col("cuenta").isNotNull())
             .groupBy(month_label(F.col("fecoper")).alias("month"), "cuenta")
             .agg(F.sum(F.abs("efecbruto")).alias("gross_volume"),
                  F.count(F.lit(1)).alias("n_transactions")))
    w = Window.partitionBy("month").orderBy(F.col("gross_volume").desc(), F.col("cuenta").asc())
    return (per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
               .select("month", F.col("rank").cast("int"), "cuenta", "gross_volume",
                       F.col("n_transactions").cast("long")))


def top_uncategorized_descriptions(tx: DataFrame, k: int = 100,
                                   category: str = "other") -> DataFrame:
    """The ``k`` most frequent descriptions of the catch-all category, with the number
    of distinct accounts using each (a distributed top-k, then a rank over k rows)."""
    per = (tx.where((F.col("tx_category") == category) & F.col("desmovefec").isNotNull())
             .groupBy("desmovefec")
             .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("cuenta").alias("n_accounts")))
    # Code-point order for ties: compare the UTF-8 bytes, which sort like code points.
    order = [F.col("n_rows").desc(), F.encode("desmovefec", "UTF-8").asc()]
    top = per.orderBy(*order).limit(k)
    w = Window.partitionBy(F.lit(0)).orderBy(*order)
    return top.select(F.row_number().over(w).alias("rank"), "desmovefec",
                      F.col("n_rows").cast("long"), F.col("n_accounts").cast("long"))


def approx_unique_descriptions(tx: DataFrame, log_size: int = 14) -> DataFrame:
    """Exact rows and a HyperLogLog estimate of distinct descriptions per account.

    Sketches merge map-side, so a busy account never needs its descriptions in one
    place, and an account with few descriptions has a small sketch. With ``2**14``
    registers the relative standard error is below 1 percent.
    """
    return (tx.where(F.col("cuenta").isNotNull()).groupBy("cuenta")
              .agg(F.count(F.lit(1)).cast("long").alias("n_transactions"),
                   F.hll_sketch_estimate(F.hll_sketch_agg("desmovefec", F.lit(log_size))).cast("long")
                   .alias("n_unique_descriptions_est")))


def approx_amount_percentiles(tx: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact counts and sketch-based p50, p90, p99 of amounts per category and month;
    rank error about ``1 / accuracy`` of the group size."""
    return (tx.groupBy("tx_category", month_label(F.col("fecoper")).alias("month"))
              .agg(F.count(F.lit(1)).cast("long").alias("n"),
                   F.percentile_approx(F.abs("efecbruto"), [0.5, 0.9, 0.99], accuracy).alias("_p"))
              .select("tx_category", "month", "n", F.col("_p")[0].alias("p50"),
                      F.col("_p")[1].alias("p90"), F.col("_p")[2].alias("p99")))


def amount_bin(amount) -> "F.Column":
    """Decade bin of an absolute amount: floor(log10) clamped to -2..6, or 'zero'."""
    a = F.abs(amount)
    decade = F.least(F.greatest(F.floor(F.log10(a)), F.lit(-2)), F.lit(6)).cast("int")
    return F.when(a == 0, F.lit("zero")).otherwise(decade.cast("string"))


def distribution_by_period(tx: DataFrame) -> DataFrame:
    """Rows and shares per month on shared bins, for amounts and for categories."""
    long = tx.select(month_label(F.col("fecoper")).alias("period"), F.explode(F.array(
        F.struct(F.lit("abs_amount").alias("feature"), amount_bin(F.col("efecbruto")).alias("bin")),
        F.struct(F.lit("tx_category").alias("feature"), F.col("tx_category").alias("bin"))
    )).alias("fb")).select("fb.feature", "period", "fb.bin")
    counts = long.groupBy("feature", "period", "bin").agg(F.count(F.lit(1)).alias("n"))
    # Shares within (feature, period): a window over the aggregated bins only.
    w = Window.partitionBy("feature", "period")
    return counts.select("feature", "period", "bin", F.col("n").cast("long"),
                         (F.col("n") / F.sum("n").over(w)).alias("share"))


# Expected-result SQL (DuckDB dialect), over the raw tables as views.
def _with_ledger(body: str, extra_ctes: str = "") -> str:
    from mulescope.operators.cleaning import CLEAN_TRANSACTIONS_CTE
    return f"WITH {CLEAN_TRANSACTIONS_CTE}{extra_ctes}\n{body}"


CATEGORY_MONTH_ROLLUP_SQL = _with_ledger("""
SELECT year(fecoper)::INT AS year, month(fecoper)::INT AS month, tx_category,
       count(*) AS n_transactions,
       coalesce(sum(signed_amount) FILTER (WHERE signed_amount > 0), 0) AS total_credit,
       coalesce(sum(signed_amount) FILTER (WHERE signed_amount < 0), 0) AS total_debit
FROM clean_transactions
GROUP BY GROUPING SETS ((year(fecoper), month(fecoper), tx_category), (year(fecoper), month(fecoper)),
                        (year(fecoper)), ())""")

TOP_ACCOUNTS_BY_VOLUME_SQL = _with_ledger("""
SELECT month, rank, cuenta, gross_volume, n_transactions FROM (
  SELECT strftime(fecoper, '%Y-%m') AS month, cuenta, sum(abs(efecbruto)) AS gross_volume,
         count(*) AS n_transactions,
         row_number() OVER (PARTITION BY strftime(fecoper, '%Y-%m')
                            ORDER BY sum(abs(efecbruto)) DESC, cuenta) AS rank
  FROM clean_transactions WHERE cuenta IS NOT NULL GROUP BY 1, 2) WHERE rank <= 10""")

TOP_UNCATEGORIZED_DESCRIPTIONS_SQL = _with_ledger("""
SELECT row_number() OVER (ORDER BY n_rows DESC, desmovefec) AS rank, desmovefec, n_rows, n_accounts
FROM (SELECT desmovefec, count(*) AS n_rows, count(DISTINCT cuenta) AS n_accounts
      FROM clean_transactions WHERE tx_category = 'other' AND desmovefec IS NOT NULL GROUP BY 1)
ORDER BY n_rows DESC, desmovefec LIMIT 100""")

MONTHLY_ACCOUNT_FLOWS_SQL = _with_ledger("""
SELECT cuenta, date_trunc('month', fecoper)::DATE AS month, count(*) AS n_transactions,
       coalesce(sum(signed_amount) FILTER (WHERE signed_amount > 0), 0) AS total_credit,
       coalesce(sum(signed_amount) FILTER (WHERE signed_amount < 0), 0) AS total_debit,
       coalesce(sum(signed_amount) FILTER (WHERE signed_amount > 0), 0)
         + coalesce(sum(signed_amount) FILTER (WHERE signed_amount < 0), 0) AS net_flow
FROM clean_transactions WHERE cuenta IS NOT NULL GROUP BY 1, 2""")

DISTRIBUTION_BY_PERIOD_SQL = _with_ledger("""
, long AS (
  SELECT 'abs_amount' AS feature, strftime(fecoper, '%Y-%m') AS period,
         CASE WHEN efecbruto = 0 THEN 'zero'
              ELSE least(greatest(floor(log10(abs(efecbruto))), -2), 6)::INT::VARCHAR END AS bin
  FROM clean_transactions
  UNION ALL
  SELECT 'tx_category', strftime(fecoper, '%Y-%m'), tx_category FROM clean_transactions)
SELECT feature, period, bin, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY feature, period) AS share
FROM long GROUP BY feature, period, bin""")
