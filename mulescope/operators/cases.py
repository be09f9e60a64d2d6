"""Views of single accounts for case work: open cases, confirmed mules and daily balances.

All read the ledger with one row per file and line, as an extract may be delivered twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mulescope.functions.parse import DEFAULT_AS_OF
from mulescope.operators.cleaning import CLEAN_ACCOUNTS_CTE, CLEAN_TRANSACTIONS_CTE
from mulescope.operators.evaluation import CURRENT_SCORES_CTE
from mulescope.operators.labels import LATEST_CASE_LABEL_CTE, current_scores, decided_cases, strip
from mulescope.operators.ledger import credit_sum, debit_sum
from mulescope.session import store

HANDSET = ["device_name", "device_brand", "device_model"]


def lines_of(tx: DataFrame, accounts: DataFrame) -> DataFrame:
    """The ledger lines of ``accounts`` (cuenta), each once."""
    return tx.join(accounts.select("cuenta"), "cuenta", "left_semi").dropDuplicates(["source_file", "source_line"])


def open_case_dossier(cases: DataFrame, scores: DataFrame, labels: DataFrame, accounts: DataFrame, tx: DataFrame,
                      days: int = 90, largest: int = 10) -> DataFrame:
    """One row per open case with what its reviewer needs.

    That is the account's current risk score and last label, count and flows of its movements from
    ``days`` before the opening on, the ``largest`` of them by amount, and the confirmed mules that
    use the same handset. The ranking keeps the largest few per case in every partition before it
    shuffles, so a very busy account never meets in one task. Lists are empty when nothing
    qualifies, and a case of an unknown account stays.
    """
    cases = cases.where("closed_at is null").select("case_id", strip(F.col("cuenta")).alias("cuenta"), "opened_at", "origin")
    since = cases.select("case_id", "cuenta", F.date_sub(F.col("opened_at").cast("date"), days).alias("since"))
    # Stored, as it feeds both the totals and the ranking.
    recent = store(lines_of(tx, cases).join(since, "cuenta").where("fecoper >= since").select(
        "case_id", "fecoper", "signed_amount", "efecbruto", "desmovefec", "tx_category", "source_file", "source_line"), "recent")
    flows = recent.groupBy("case_id").agg(
        F.count(F.lit(1)).alias("n_transactions"), credit_sum(F.col("signed_amount")).alias("total_credit"),
        debit_sum(F.col("signed_amount")).alias("total_debit"))
    by_size = Window.partitionBy("case_id").orderBy(F.abs("efecbruto").desc(), F.col("fecoper").desc(),
                                                    "source_file", "source_line")
    movement = F.struct("place", F.struct("fecoper", "signed_amount", "desmovefec", "tx_category").alias("movement"))
    top = (recent.withColumn("place", F.row_number().over(by_size)).where(F.col("place") <= largest).groupBy("case_id")
           .agg(F.array_sort(F.collect_list(movement))["movement"].alias("largest_movements")))
    known = accounts.dropna(subset=HANDSET).select("cuenta", *HANDSET)
    mules = known.join(labels.where("label = 1").select("cuenta"), "cuenta", "left_semi").withColumnRenamed("cuenta", "mule")
    shared = (cases.select("case_id", "cuenta").join(known, "cuenta").join(mules, HANDSET).where("mule <> cuenta")
              .groupBy("case_id").agg(F.array_sort(F.collect_set("mule")).alias("handset_mules")))
    out = (cases.join(current_scores(scores).select("cuenta", "score"), "cuenta", "left")
           .join(labels.select("cuenta", F.col("label").alias("last_label")), "cuenta", "left")
           .join(flows, "case_id", "left").join(top, "case_id", "left").join(shared, "case_id", "left"))
    return out.fillna(0, subset=["n_transactions", "total_credit", "total_debit"]).select(
        "case_id", "cuenta", "opened_at", "origin", "score", "last_label", "n_transactions", "total_credit", "total_debit",
        F.coalesce("largest_movements", F.array()).alias("largest_movements"),
        F.coalesce("handset_mules", F.array()).alias("handset_mules"))


def mule_detection_delay(cases: DataFrame, scores: DataFrame, tx: DataFrame, threshold: float = 0.5) -> DataFrame:
    """One row per confirmed mule: money that left before its first confirmed case was opened.

    ``avoidable_debit`` is the part that left after the day of the first alert, a score of at least
    ``threshold``. Cases, scores and movements after the opening change nothing.
    """
    mules = (decided_cases(cases).where("label = 1").groupBy("cuenta")
             .agg(F.min(F.struct("opened_at", "case_id")).alias("first")).select("cuenta", "first.case_id", "first.opened_at"))
    alerts = scores.where(F.col("score") >= threshold).join(mules, "cuenta").where("scored_at <= opened_at")
    mules = mules.join(alerts.groupBy("cuenta").agg(F.min("scored_at").alias("first_alert_at")), "cuenta", "left")
    opened, alerted = F.col("opened_at").cast("date"), F.col("first_alert_at").cast("date")
    lost = (lines_of(tx, mules).join(mules.select("cuenta", "opened_at", "first_alert_at"), "cuenta")
            .where(F.col("fecoper") < opened).groupBy("cuenta").agg(
        debit_sum(F.col("signed_amount")).alias("total_debit"),
        debit_sum(F.when(F.col("fecoper") > alerted, F.col("signed_amount"))).alias("avoidable_debit")))
    return mules.join(lost, "cuenta", "left").select(
        "cuenta", "case_id", "opened_at", "first_alert_at", F.datediff(opened, alerted).cast("long").alias("lead_days"),
        F.coalesce("total_debit", F.lit(0.0)).alias("total_debit"),
        F.coalesce("avoidable_debit", F.lit(0.0)).alias("avoidable_debit"))


def daily_balances(accounts: DataFrame, tx: DataFrame, balance_day: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Net flow and closing balance per account and day with movements.

    Balances are reckoned from the one known at the end of ``balance_day``, back and forth; they
    are null where it is unknown. The window sees one row per active day of an account.
    """
    lines = tx.where("cuenta is not null").dropDuplicates(["source_file", "source_line"])
    days = lines.groupBy("cuenta", F.col("fecoper").alias("day")).agg(F.sum("signed_amount").alias("net_flow"))
    account = Window.partitionBy("cuenta")
    so_far = F.sum("net_flow").over(account.orderBy("day"))
    at_balance_day = F.sum(F.when(F.col("day") <= F.lit(balance_day), F.col("net_flow")).otherwise(0.0)).over(account)
    known = accounts.select("cuenta", F.col("balance_2025_12_31").alias("known"))
    moved = days.withColumn("moved", so_far - at_balance_day)
    return moved.join(known, "cuenta", "left").select("cuenta", "day", F.round("net_flow", 2).alias("net_flow"),
                                                      F.round(F.col("known") + F.col("moved"), 2).alias("balance"))


# Expected-result SQL (DuckDB dialect), brute force over the raw tables as views.
LINES_CTE = f"""{CLEAN_ACCOUNTS_CTE},
{CLEAN_TRANSACTIONS_CTE},
lines AS (SELECT DISTINCT ON (source_file, source_line) * FROM clean_transactions WHERE cuenta IS NOT NULL)"""

DAILY_BALANCES_SQL = f"""WITH {LINES_CTE},
days AS (SELECT cuenta, fecoper AS day, sum(signed_amount) AS net_flow FROM lines GROUP BY ALL)
SELECT d.cuenta, d.day, round(d.net_flow, 2) AS net_flow, round(a.balance_2025_12_31
  - coalesce((SELECT sum(x.net_flow) FROM days x
              WHERE x.cuenta = d.cuenta AND x.day > d.day AND x.day <= DATE '2025-12-31'), 0)
  + coalesce((SELECT sum(x.net_flow) FROM days x
              WHERE x.cuenta = d.cuenta AND x.day <= d.day AND x.day > DATE '2025-12-31'), 0), 2) AS balance
FROM days d LEFT JOIN clean_accounts a USING (cuenta)"""

MULE_DETECTION_DELAY_SQL = f"""WITH {LINES_CTE},
mules AS (
  SELECT DISTINCT ON (trim(cuenta)) trim(cuenta) AS cuenta, case_id, opened_at FROM case_outcomes
  WHERE closed_at IS NOT NULL AND trim(outcome) = 'MULA' ORDER BY trim(cuenta), opened_at, case_id),
alerted AS (
  SELECT m.*, (SELECT min(scored_at) FROM risk_scores s
               WHERE s.cuenta = m.cuenta AND s.score >= 0.5 AND s.scored_at <= m.opened_at) AS first_alert_at
  FROM mules m),
lost AS (SELECT m.cuenta, l.fecoper, l.signed_amount, m.first_alert_at FROM alerted m JOIN lines l
         ON l.cuenta = m.cuenta AND l.fecoper < CAST(m.opened_at AS DATE) AND l.signed_amount < 0)
SELECT a.*, date_diff('day', CAST(first_alert_at AS DATE), CAST(opened_at AS DATE)) AS lead_days,
  coalesce((SELECT sum(signed_amount) FROM lost l WHERE l.cuenta = a.cuenta), 0.0) AS total_debit,
  coalesce((SELECT sum(signed_amount) FROM lost l WHERE l.cuenta = a.cuenta
            AND l.fecoper > CAST(l.first_alert_at AS DATE)), 0.0) AS avoidable_debit
FROM alerted a"""

OPEN_CASE_DOSSIER_SQL = f"""WITH {LINES_CTE},
{LATEST_CASE_LABEL_CTE},
{CURRENT_SCORES_CTE},
opened AS (SELECT case_id, trim(cuenta) AS cuenta, opened_at, origin FROM case_outcomes WHERE closed_at IS NULL),
recent AS (SELECT o.case_id, l.* FROM opened o JOIN lines l
           ON l.cuenta = o.cuenta AND l.fecoper >= CAST(o.opened_at AS DATE) - 90),
flows AS (
  SELECT case_id, count(*) AS n_transactions, coalesce(sum(signed_amount) FILTER (WHERE signed_amount > 0), 0) AS total_credit,
    coalesce(sum(signed_amount) FILTER (WHERE signed_amount < 0), 0) AS total_debit,
    list(row(fecoper, signed_amount, desmovefec, tx_category)
         ORDER BY abs(efecbruto) DESC, fecoper DESC, source_file, source_line)[1:10] AS largest_movements
  FROM recent GROUP BY case_id),
shared AS (
  SELECT o.case_id, list(m.cuenta ORDER BY m.cuenta) AS handset_mules
  FROM opened o JOIN clean_accounts a ON a.cuenta = o.cuenta
  JOIN clean_accounts m ON m.device_name = a.device_name AND m.device_brand = a.device_brand
    AND m.device_model = a.device_model AND m.cuenta <> a.cuenta
  JOIN latest_case_label l ON l.cuenta = m.cuenta AND l.label = 1 GROUP BY o.case_id)
SELECT o.case_id, o.cuenta, o.opened_at, o.origin, s.score, l.label AS last_label,
  coalesce(f.n_transactions, 0) AS n_transactions, coalesce(f.total_credit, 0.0) AS total_credit,
  coalesce(f.total_debit, 0.0) AS total_debit, coalesce(f.largest_movements, []) AS largest_movements,
  coalesce(h.handset_mules, []) AS handset_mules
FROM opened o LEFT JOIN current_scores s ON s.cuenta = o.cuenta LEFT JOIN latest_case_label l ON l.cuenta = o.cuenta
LEFT JOIN flows f ON f.case_id = o.case_id LEFT JOIN shared h ON h.case_id = o.case_id"""
