"""Labels from compliance cases, legacy scores as of a date, and reproducible splits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mulescope.operators.ordered import running_totals

DECIDING_OUTCOMES = {"MULA": 1, "NO MULA": 0}


def strip(col: Column) -> Column:
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def latest_case_label(cases: DataFrame, outcomes=DECIDING_OUTCOMES) -> DataFrame:
    """One label per account: its latest decided case (closed, outcome ``MULA`` or
    ``NO MULA``), ties to the larger case id. Open and inconclusive cases are counted in
    ``n_cases`` but never decide. One aggregate per account (map-side combined)."""
    outcome = strip(F.col("outcome"))
    counting = F.col("closed_at").isNotNull() & outcome.isin(list(outcomes))
    label = None
    for name, value in outcomes.items():
        label = (F.when(outcome == name, F.lit(value)) if label is None
                 else label.when(outcome == name, F.lit(value)))
    decided = F.when(counting, F.struct(F.col("closed_at").alias("decided_at"),
                                        F.col("case_id"), F.col("opened_at"),
                                        label.alias("label")))
    agg = (cases.groupBy(strip(F.col("cuenta")).alias("cuenta"))
                .agg(F.count(F.lit(1)).alias("n_cases"), F.max(decided).alias("d")))
    return (agg.where(F.col("d").isNotNull())
               .select("cuenta", F.col("d.label").cast("int").alias("label"),
                       F.col("d.case_id").alias("case_id"), F.col("d.opened_at").alias("opened_at"),
                       F.col("d.decided_at").alias("decided_at"),
                       F.col("n_cases").cast("long")))


def distinct_scores(scores: DataFrame) -> DataFrame:
    """Risk-score rows with exact repeats removed and null scores dropped."""
    return scores.where(F.col("score").isNotNull()).dropDuplicates()


def current_scores(scores: DataFrame) -> DataFrame:
    """Each account's latest non-null score, ties to the larger model version."""
    latest = F.max(F.struct("scored_at", "model_version", "score"))
    return (distinct_scores(scores).groupBy("cuenta").agg(latest.alias("s"))
                                   .select("cuenta", "s.score", "s.model_version", "s.scored_at"))


def score_before(cases: DataFrame, scores: DataFrame, key: str) -> DataFrame:
    """``cases`` with the account's latest non-null score from on or before the opening of each.

    ``key`` tells the cases apart. Ties go to the larger model version; nulls when none.
    """
    s = distinct_scores(scores).select(F.col("cuenta").alias("_c"), "scored_at", "model_version", "score")
    asked = cases.select(F.col(key).alias("_key"), F.col("cuenta").alias("_account"), "opened_at")
    before = (asked.join(s, (F.col("_account") == F.col("_c")) & (F.col("scored_at") <= F.col("opened_at")))
                   .groupBy("_key").agg(F.max(F.struct("scored_at", "model_version", "score")).alias("s"))
                   .select(F.col("_key").alias(key), "s.model_version", "s.scored_at", "s.score"))
    return cases.join(before, key, "left")


def score_asof_case(labels: DataFrame, scores: DataFrame) -> DataFrame:
    """The score of each labeled account just before its deciding case was opened."""
    return score_before(labels, scores, "cuenta").select(
        "cuenta", "label", "opened_at", "decided_at", "model_version", "scored_at", "score")


def decided_cases(cases: DataFrame, outcomes=DECIDING_OUTCOMES) -> DataFrame:
    """Every decided case with its label: ``case_id, cuenta, label, opened_at, decided_at``."""
    outcome = strip(F.col("outcome"))
    label = F.coalesce(*[F.when(outcome == name, F.lit(value)) for name, value in outcomes.items()])
    return cases.where(F.col("closed_at").isNotNull() & outcome.isin(list(outcomes))).select(
        "case_id", strip(F.col("cuenta")).alias("cuenta"), label.cast("int").alias("label"), "opened_at",
        F.col("closed_at").alias("decided_at"))


def split_stratified(labels: DataFrame, seed: int = 42, ratios=(0.6, 0.2, 0.2),
                     folds: int = 5, key: str = "cuenta", label: str = "label") -> DataFrame:
    """Train/validation/test split within each class, plus a cross-validation fold.

    Accounts are ordered within their class by ``md5('<seed>:<key>')`` (ties by key);
    position ``i`` of ``n`` goes to train when ``i < floor(r1 n)``, validation when
    ``i < floor((r1 + r2) n)``, else test; ``fold = floor(folds * i / n)``. Positions come
    from distributed running totals, so no class is ranked in a single task.
    """
    h = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key)))
    df = labels.select(key, label, h.alias("_h"), F.lit(1).alias("_one"))
    pos = running_totals(df, [("_h", True), (key, True)], ["_one"], [label])
    sizes = labels.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    pos = pos.join(F.broadcast(sizes), label).withColumn("_i", F.col("_one_cum") - 1)
    cut1 = F.floor(F.lit(ratios[0]) * F.col("_n"))
    cut2 = F.floor(F.lit(ratios[0] + ratios[1]) * F.col("_n"))
    split = (F.when(F.col("_i") < cut1, F.lit("train"))
              .when(F.col("_i") < cut2, F.lit("validation")).otherwise(F.lit("test")))
    fold = F.floor(F.lit(folds) * F.col("_i") / F.col("_n")).cast("int")
    return pos.select(key, F.col(label).cast("int").alias(label), split.alias("split"),
                      fold.alias("fold"))


def split_by_time(labels: DataFrame, cutoffs=(dt.datetime(2025, 1, 1), dt.datetime(2025, 7, 1)),
                  gap_days: int = 0, ts: str = "decided_at") -> DataFrame:
    """Half-open periods on the decision time: train before the first cutoff,
    validation up to the second, test after; rows inside a gap before a cutoff are left out."""
    t = F.col(ts)
    c1, c2 = (F.lit(c).cast("timestamp_ntz") for c in cutoffs)
    gap = F.expr(f"INTERVAL {int(gap_days)} DAYS")
    split = (F.when(t < c1 - gap, F.lit("train"))
              .when((t >= c1) & (t < c2 - gap), F.lit("validation"))
              .when(t >= c2, F.lit("test")))
    return (labels.select("cuenta", F.col("label").cast("int"), t.alias(ts), split.alias("split"))
                  .where(F.col("split").isNotNull()))


def class_balance(labels: DataFrame, accounts: DataFrame, segment: str = "pais_residencia_ok",
                  level_name: str = "residence") -> DataFrame:
    """Accounts per label and their share, overall and within each segment value."""
    lab = labels.select("cuenta", "label").join(accounts.select("cuenta", segment), "cuenta")
    per_seg = lab.groupBy(F.col(segment).alias("segment"), "label").agg(
        F.count(F.lit(1)).alias("n_accounts"))
    overall = per_seg.groupBy("label").agg(F.sum("n_accounts").alias("n_accounts"))
    # Both inputs are aggregates (segments x labels rows): windows over them are small.
    w_all = Window.partitionBy(F.lit(0))
    w_seg = Window.partitionBy("segment")
    a = overall.select(F.lit("all").alias("level"), F.lit(None).cast("string").alias("segment"),
                       "label", F.col("n_accounts").cast("long"),
                       (F.col("n_accounts") / F.sum("n_accounts").over(w_all)).alias("share"))
    s = per_seg.select(F.lit(level_name).alias("level"), "segment", "label",
                       F.col("n_accounts").cast("long"),
                       (F.col("n_accounts") / F.sum("n_accounts").over(w_seg)).alias("share"))
    return a.unionByName(s)


# Expected-result SQL (DuckDB dialect) over ``case_outcomes`` and ``risk_scores`` views.
LATEST_CASE_LABEL_CTE = """
latest_case_label AS (
  SELECT cuenta, label, case_id, opened_at, decided_at, n_cases FROM (
    SELECT trim(cuenta) AS cuenta,
           CASE trim(outcome) WHEN 'MULA' THEN 1 ELSE 0 END AS label,
           case_id, opened_at, closed_at AS decided_at,
           count(*) OVER (PARTITION BY trim(cuenta)) AS n_cases,
           closed_at IS NOT NULL AND trim(outcome) IN ('MULA', 'NO MULA') AS counting,
           row_number() OVER (PARTITION BY trim(cuenta)
                              ORDER BY (closed_at IS NOT NULL AND trim(outcome) IN ('MULA', 'NO MULA')) DESC,
                                       closed_at DESC, case_id DESC) AS rn
    FROM case_outcomes) WHERE rn = 1 AND counting)"""
LATEST_CASE_LABEL_SQL = f"WITH {LATEST_CASE_LABEL_CTE}\nSELECT * FROM latest_case_label"

SPLIT_STRATIFIED_SQL = f"""WITH {LATEST_CASE_LABEL_CTE},
ranked AS (
  SELECT cuenta, label,
         row_number() OVER (PARTITION BY label ORDER BY md5('42:' || cuenta), cuenta) - 1 AS i,
         count(*) OVER (PARTITION BY label) AS n
  FROM latest_case_label)
SELECT cuenta, label,
       CASE WHEN i < floor(0.6 * n) THEN 'train' WHEN i < floor(0.8 * n) THEN 'validation'
            ELSE 'test' END AS split,
       floor(5 * i / n)::INT AS fold
FROM ranked"""

SCORE_ASOF_CASE_CTE = f"""{LATEST_CASE_LABEL_CTE},
scores AS (SELECT DISTINCT * FROM risk_scores WHERE score IS NOT NULL),
score_asof_case AS (
  SELECT l.cuenta, l.label, l.opened_at, l.decided_at, s.model_version, s.scored_at, s.score
  FROM latest_case_label l LEFT JOIN (
    SELECT l2.cuenta, s2.model_version, s2.scored_at, s2.score,
           row_number() OVER (PARTITION BY l2.cuenta ORDER BY s2.scored_at DESC,
                              s2.model_version DESC) AS rn
    FROM latest_case_label l2 JOIN scores s2
      ON s2.cuenta = l2.cuenta AND s2.scored_at <= l2.opened_at) s
  ON s.cuenta = l.cuenta AND s.rn = 1)"""
SCORE_ASOF_CASE_SQL = f"WITH {SCORE_ASOF_CASE_CTE}\nSELECT * FROM score_asof_case"


def _more_label_sqls() -> dict[str, str]:
    from mulescope.operators.cleaning import CLEAN_ACCOUNTS_CTE
    out = {}
    out["split_by_time"] = f"""WITH {LATEST_CASE_LABEL_CTE}
SELECT cuenta, label, decided_at,
       CASE WHEN decided_at < TIMESTAMP '2025-01-01' THEN 'train'
            WHEN decided_at < TIMESTAMP '2025-07-01' THEN 'validation' ELSE 'test' END AS split
FROM latest_case_label"""
    out["class_balance"] = f"""WITH {LATEST_CASE_LABEL_CTE}, {CLEAN_ACCOUNTS_CTE},
j AS (SELECT l.label, a.pais_residencia_ok FROM latest_case_label l JOIN clean_accounts a USING (cuenta))
SELECT 'all' AS level, NULL::VARCHAR AS segment, label, count(*) AS n_accounts,
       count(*) / sum(count(*)) OVER () AS share FROM j GROUP BY label
UNION ALL
SELECT 'residence', pais_residencia_ok, label, count(*),
       count(*) / sum(count(*)) OVER (PARTITION BY pais_residencia_ok) FROM j
GROUP BY pais_residencia_ok, label"""
    out["segment_cube"] = f"""WITH {LATEST_CASE_LABEL_CTE}, {CLEAN_ACCOUNTS_CTE},
j AS (SELECT a.tipo_de_persona_titular,
             CASE WHEN age_years IS NULL THEN NULL WHEN floor(age_years) >= 65 THEN '65+'
                  WHEN floor(age_years) >= 55 THEN '55-64' WHEN floor(age_years) >= 45 THEN '45-54'
                  WHEN floor(age_years) >= 35 THEN '35-44' WHEN floor(age_years) >= 25 THEN '25-34'
                  ELSE '14-24' END AS age_band, l.label
      FROM clean_accounts a LEFT JOIN latest_case_label l USING (cuenta))
SELECT tipo_de_persona_titular, age_band,
       grouping(tipo_de_persona_titular) = 1 AS all_holders, grouping(age_band) = 1 AS all_ages,
       count(*) AS n_accounts, count(label) AS n_labeled, count(*) FILTER (WHERE label = 1) AS n_mules,
       count(*) FILTER (WHERE label = 1) / nullif(count(label), 0) AS mule_rate
FROM j GROUP BY CUBE (tipo_de_persona_titular, age_band)"""
    out["device_sharing_groups"] = f"""WITH {LATEST_CASE_LABEL_CTE}, {CLEAN_ACCOUNTS_CTE}
SELECT device_name, device_brand, device_model, count(*) AS n_accounts, count(l.label) AS n_labeled,
       count(*) FILTER (WHERE l.label = 1) AS n_mules, list_sort(list(a.cuenta)) AS accounts
FROM clean_accounts a LEFT JOIN latest_case_label l USING (cuenta)
WHERE device_name IS NOT NULL AND device_brand IS NOT NULL AND device_model IS NOT NULL
GROUP BY device_name, device_brand, device_model HAVING count(*) >= 2"""
    out["legacy_score_evaluation"] = f"""WITH {LATEST_CASE_LABEL_CTE},
s AS (SELECT DISTINCT * FROM risk_scores WHERE score IS NOT NULL),
r AS (SELECT s.model_version, strftime(s.scored_at, '%Y-%m') AS month, s.cuenta, s.score, l.label
      FROM s JOIN latest_case_label l ON l.cuenta = s.cuenta AND l.decided_at > s.scored_at)
SELECT model_version, month, count(*) AS n, count(*) FILTER (WHERE label = 1) AS n_pos,
       CASE WHEN count(*) FILTER (WHERE label = 1) > 0 AND count(*) FILTER (WHERE label <> 1) > 0 THEN
         (SELECT sum(CASE WHEN p.score > q.score THEN 1.0 WHEN p.score = q.score THEN 0.5 ELSE 0 END)
          FROM r p JOIN r q ON p.model_version = q.model_version AND p.month = q.month
          WHERE p.label = 1 AND q.label <> 1 AND p.model_version = g.model_version AND p.month = g.month)
         / (count(*) FILTER (WHERE label = 1) * count(*) FILTER (WHERE label <> 1)) END AS roc_auc
FROM r g GROUP BY model_version, month"""
    return out


MORE_LABEL_SQL = _more_label_sqls()
SPLIT_BY_TIME_SQL = MORE_LABEL_SQL["split_by_time"]
CLASS_BALANCE_SQL = MORE_LABEL_SQL["class_balance"]
SEGMENT_CUBE_SQL = MORE_LABEL_SQL["segment_cube"]
DEVICE_SHARING_GROUPS_SQL = MORE_LABEL_SQL["device_sharing_groups"]
LEGACY_SCORE_EVALUATION_SQL = MORE_LABEL_SQL["legacy_score_evaluation"]
