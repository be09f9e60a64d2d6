"""Scoring quality: confusion counts, ROC and PR areas, PR curve, lift, and the alert
threshold and review queue that fit a team's review capacity.

All ranking metrics work on counts per distinct score value with distributed running
totals (:mod:`mulescope.operators.ordered`), so ties enter together and no ordering of
all rows happens in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mulescope.operators.ordered import running_totals


def confusion_metrics(df: DataFrame, threshold: float = 0.5, score: str = "score",
                      label: str = "label") -> DataFrame:
    """TP, FP, FN, TN, precision and recall with ``score >= threshold`` as an alert."""
    s = df.where(F.col(score).isNotNull())
    pred = F.col(score) >= threshold
    pos = F.col(label) == 1
    c = s.agg(F.count_if(pred & pos).alias("tp"), F.count_if(pred & ~pos).alias("fp"),
              F.count_if(~pred & pos).alias("fn"), F.count_if(~pred & ~pos).alias("tn"))
    return c.select(F.lit(float(threshold)).alias("threshold"),
                    *[F.col(x).cast("long") for x in ("tp", "fp", "fn", "tn")],
                    F.try_divide(F.col("tp"), F.col("tp") + F.col("fp")).cast("double")
                    .alias("precision"),
                    F.try_divide(F.col("tp"), F.col("tp") + F.col("fn")).cast("double")
                    .alias("recall"))


def score_counts(df: DataFrame, score: str = "score", label: str = "label",
                 partition_by=()) -> DataFrame:
    """Positives and negatives per distinct score, with running totals from the top
    score down (``pos_cum``, ``neg_cum``: rows scoring at or above this one)."""
    counts = (df.where(F.col(score).isNotNull())
                .groupBy(*partition_by, F.col(score).alias("t"))
                .agg(F.count_if(F.col(label) == 1).alias("pos"),
                     F.count_if(F.col(label) != 1).alias("neg")))
    return running_totals(counts, [("t", False)], ["pos", "neg"], list(partition_by))


def auc_metrics(df: DataFrame, score: str = "score", label: str = "label",
                partition_by=()) -> DataFrame:
    """ROC area (ties count one half) and average precision; null without both classes.

    ROC: sum over scores of ``pos * (negatives below + neg / 2)`` over ``P * N``.
    AP: sum over scores of ``pos / P * precision(score >= t)``.
    """
    part = list(partition_by)
    cum = score_counts(df, score, label, part)
    if part:
        totals = cum.groupBy(*part).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
        terms = cum.join(F.broadcast(totals), part, "inner")
    else:
        # Two scalars: attach them as literals.
        t = cum.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")).first()
        terms = cum.withColumns({"P": F.lit(t["P"] or 0), "N": F.lit(t["N"] or 0)})
    terms = terms.select(
        *part, "P", "N",
        (F.col("pos") * (F.col("N") - F.col("neg_cum") + 0.5 * F.col("neg"))).alias("_roc"),
        (F.col("pos") * F.col("pos_cum") / (F.col("pos_cum") + F.col("neg_cum"))).alias("_ap"))
    agg = terms.groupBy(*part).agg(F.first("P").alias("P"), F.first("N").alias("N"),
                                   F.sum("_roc").alias("_roc"), F.sum("_ap").alias("_ap"))
    both = (F.col("P") > 0) & (F.col("N") > 0)
    return agg.select(*part, F.coalesce(F.col("P") + F.col("N"), F.lit(0)).cast("long").alias("n"),
                      F.coalesce(F.col("P"), F.lit(0)).cast("long").alias("n_pos"),
                      F.when(both, F.col("_roc") / (F.col("P") * F.col("N"))).alias("roc_auc"),
                      F.when(both, F.col("_ap") / F.col("P")).alias("pr_auc"))


def found_at_top(df: DataFrame, key: str, partition_by: list[str], score: str = "score",
                 label: str = "label") -> DataFrame:
    """``n_found``: positives among each group's ``n_pos`` highest scores (ties by key)."""
    rows = df.where(F.col(score).isNotNull()).select(
        *partition_by, key, score, F.lit(1).alias("_one"), (F.col(label) == 1).cast("long").alias("_pos"))
    ranked = running_totals(rows, [(score, False), (key, True)], ["_one"], partition_by)
    positives = rows.groupBy(*partition_by).agg(F.sum("_pos").alias("_n_pos"))
    top = (F.col("_one_cum") <= F.col("_n_pos")) & (F.col("_pos") == 1)
    return ranked.join(positives, partition_by).groupBy(*partition_by).agg(F.count_if(top).alias("n_found"))


def empty_safe_auc(df: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """:func:`auc_metrics` that still returns one row (n = 0) for an empty input."""
    m = auc_metrics(df, score, label)
    empty = df.sparkSession.createDataFrame([(0, 0, None, None)],
                                            "n bigint, n_pos bigint, roc_auc double, pr_auc double")
    # auc_metrics gives one row, or none for an empty input: keep the first of the two.
    return (m.withColumn("_o", F.lit(0)).unionByName(empty.withColumn("_o", F.lit(1)))
             .orderBy("_o").limit(1).drop("_o"))


def pr_curve(df: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Alerts, TP, FP, precision and recall at every distinct score as the threshold."""
    cum = score_counts(df, score, label)
    total_pos = cum.agg(F.sum("pos")).first()[0] or 0
    return (cum.withColumn("P", F.lit(total_pos))
               .select(F.col("t").cast("double").alias("threshold"),
                       (F.col("pos_cum") + F.col("neg_cum")).cast("long").alias("n_alerts"),
                       F.col("pos_cum").cast("long").alias("tp"),
                       F.col("neg_cum").cast("long").alias("fp"),
                       (F.col("pos_cum") / (F.col("pos_cum") + F.col("neg_cum"))).alias("precision"),
                       F.try_divide(F.col("pos_cum"), F.col("P")).cast("double").alias("recall")))


def lift_table(df: DataFrame, score: str = "score", label: str = "label", key: str = "cuenta",
               bins: int = 10) -> DataFrame:
    """Lift and capture per score decile (rows by score descending, ties by key)."""
    rows = df.where(F.col(score).isNotNull()).select(
        key, score, (F.col(label) == 1).cast("long").alias("_pos"), F.lit(1).alias("_one"))
    pos = running_totals(rows, [(score, False), (key, True)], ["_one"])
    t = rows.agg(F.count(F.lit(1)).alias("_n"), F.sum("_pos").alias("_P")).first()
    pos = pos.withColumns({"_n": F.lit(t["_n"]), "_P": F.lit(t["_P"] or 0)})
    decile = (F.floor(F.lit(bins) * (F.col("_one_cum") - 1) / F.col("_n")) + 1).cast("int")
    per = (pos.groupBy(decile.alias("decile"))
              .agg(F.count(F.lit(1)).alias("n"), F.sum("_pos").alias("n_pos"),
                   F.first("_n").alias("_N"), F.first("_P").alias("_P")))
    # At most ``bins`` rows: a window over them is trivial.
    w = Window.partitionBy(F.lit(0)).orderBy("decile").rowsBetween(Window.unboundedPreceding, 0)
    base = F.col("_P") / F.col("_N")
    has_pos = F.col("_P") > 0
    rate = F.col("n_pos") / F.col("n")
    return per.select(
        "decile", F.col("n").cast("long"), F.col("n_pos").cast("long"), rate.alias("rate"),
        F.when(has_pos, rate / base).alias("lift"),
        F.when(has_pos, (F.sum("n_pos").over(w) / F.sum("n").over(w)) / base).alias("cum_lift"),
        F.when(has_pos, F.sum("n_pos").over(w) / F.col("_P")).alias("cum_capture"))


def capacity_threshold(current: DataFrame, capacity: int = 200, score: str = "score") -> DataFrame:
    """The smallest distinct score ``t`` whose alerts (scores >= t) fit ``capacity``."""
    counts = current.where(F.col(score).isNotNull()).groupBy(F.col(score).alias("t")).agg(
        F.count(F.lit(1)).alias("c"))
    cum = running_totals(counts, [("t", False)], ["c"])
    best = (cum.where(F.col("c_cum") <= capacity)
               .agg(F.min_by("t", "t").alias("threshold"), F.min_by("c_cum", "t").alias("n_alerts"),
                    F.lit(1).alias("_k")))
    total = counts.agg(F.coalesce(F.sum("c"), F.lit(0)).alias("n_scored"), F.lit(1).alias("_k"))
    # Two one-row aggregates side by side (global aggregates always give one row).
    return (total.join(best, "_k")
                 .select(F.lit(capacity).cast("long").alias("capacity"),
                         F.col("n_scored").cast("long"), F.col("threshold").cast("double"),
                         F.coalesce("n_alerts", F.lit(0)).cast("long").alias("n_alerts")))


def error_rates_by_group(scored: DataFrame, attributes: tuple[str, ...], threshold: float = 0.5) -> DataFrame:
    """How often each group of customers is flagged wrongly: one row per attribute and value.

    ``scored`` has ``label``, ``score`` and the text columns ``attributes``, whose values are compared in
    upper case; null is a group of its own. A null score raises no alert. ``false_alert_rate`` is the
    share of the harmless that is flagged, ``recall`` the share of the mules; null without any.
    """
    pairs = F.array(*[F.struct(F.lit(a).alias("attribute"), F.upper(a).alias("group_value")) for a in attributes])
    alert, mule = F.coalesce(F.col("score") >= threshold, F.lit(False)), F.col("label") == 1
    counts = (scored.select(F.explode(pairs).alias("of"), alert.alias("alert"), mule.alias("mule"))
              .groupBy("of.attribute", "of.group_value")
              .agg(F.count(F.lit(1)).alias("n_cases"), F.count_if("mule").alias("n_pos"),
                   F.count_if("alert").alias("n_alerts"), F.count_if(F.expr("alert and not mule")).alias("n_false_alerts")))
    return counts.withColumns({"false_alert_rate": F.expr("try_divide(n_false_alerts, n_cases - n_pos)"),
                               "recall": F.expr("try_divide(n_alerts - n_false_alerts, n_pos)")})


def review_queue(current: DataFrame, capacity: int = 200, score: str = "score",
                 key: str = "cuenta", extra=("model_version", "scored_at")) -> DataFrame:
    """The ``capacity`` highest-scoring accounts (ties by key), ranked from 1.

    ``orderBy(...).limit`` plans as a distributed top-k: each partition keeps its best
    ``capacity`` rows and only those are merged, so the ranking window sees at most
    ``capacity`` rows.
    """
    top = (current.where(F.col(score).isNotNull())
                  .orderBy(F.col(score).desc(), F.col(key).asc()).limit(capacity))
    w = Window.partitionBy(F.lit(0)).orderBy(F.col(score).desc(), F.col(key).asc())
    return top.select(F.row_number().over(w).alias("rank"), key, score, *extra)


# Expected-result SQL (DuckDB dialect): brute-force definitions over the labeled legacy scores.
def _on_scored(body: str) -> str:
    from mulescope.operators.labels import SCORE_ASOF_CASE_CTE
    return (f"WITH {SCORE_ASOF_CASE_CTE},\n"
            f"scored AS (SELECT * FROM score_asof_case WHERE score IS NOT NULL)\n{body}")


CONFUSION_METRICS_SQL = _on_scored("""
SELECT 0.5 AS threshold,
       count(*) FILTER (WHERE score >= 0.5 AND label = 1) AS tp,
       count(*) FILTER (WHERE score >= 0.5 AND label <> 1) AS fp,
       count(*) FILTER (WHERE score < 0.5 AND label = 1) AS fn,
       count(*) FILTER (WHERE score < 0.5 AND label <> 1) AS tn,
       tp / nullif(tp + fp, 0) AS precision, tp / nullif(tp + fn, 0) AS recall
FROM scored""")

AUC_METRICS_SQL = _on_scored("""
, pairs AS (
  SELECT sum(CASE WHEN p.score > q.score THEN 1.0 WHEN p.score = q.score THEN 0.5 ELSE 0 END) AS wins
  FROM scored p JOIN scored q ON p.label = 1 AND q.label <> 1),
thresholds AS (
  SELECT DISTINCT t.score AS t,
         (SELECT count(*) FILTER (WHERE label = 1) FROM scored s WHERE s.score >= t.score) AS tp_t,
         (SELECT count(*) FROM scored s WHERE s.score >= t.score) AS n_t,
         (SELECT count(*) FILTER (WHERE label = 1) FROM scored s WHERE s.score = t.score) AS pos_t
  FROM scored t),
totals AS (SELECT count(*) AS n, count(*) FILTER (WHERE label = 1) AS n_pos FROM scored)
SELECT n, n_pos,
       CASE WHEN n_pos > 0 AND n > n_pos THEN (SELECT wins FROM pairs) / (n_pos * (n - n_pos)) END AS roc_auc,
       CASE WHEN n_pos > 0 AND n > n_pos
            THEN (SELECT sum(pos_t * tp_t / n_t) FROM thresholds) / n_pos END AS pr_auc
FROM totals""")

PR_CURVE_SQL = _on_scored("""
, th AS (SELECT DISTINCT score AS t FROM scored),
counts AS (SELECT t, count(*) AS n_alerts, count(*) FILTER (WHERE s.label = 1) AS tp,
                  count(*) FILTER (WHERE s.label <> 1) AS fp
           FROM th JOIN scored s ON s.score >= th.t GROUP BY t)
SELECT t AS threshold, n_alerts, tp, fp, tp / n_alerts AS precision,
       tp / nullif((SELECT count(*) FILTER (WHERE label = 1) FROM scored), 0) AS recall
FROM counts""")

LIFT_TABLE_SQL = _on_scored("""
, pos AS (SELECT label, (row_number() OVER (ORDER BY score DESC, cuenta) - 1) AS i,
                 count(*) OVER () AS n_all, count(*) FILTER (WHERE label = 1) OVER () AS p_all
          FROM scored),
dec AS (SELECT (floor(10 * i / n_all) + 1)::INT AS decile, count(*) AS n,
               count(*) FILTER (WHERE label = 1) AS n_pos, any_value(n_all) AS n_all,
               any_value(p_all) AS p_all FROM pos GROUP BY 1)
SELECT decile, n, n_pos, n_pos / n AS rate,
       CASE WHEN p_all > 0 THEN (n_pos / n) / (p_all / n_all) END AS lift,
       CASE WHEN p_all > 0 THEN (sum(n_pos) OVER w / sum(n) OVER w) / (p_all / n_all) END AS cum_lift,
       CASE WHEN p_all > 0 THEN sum(n_pos) OVER w / p_all END AS cum_capture
FROM dec WINDOW w AS (ORDER BY decile ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)""")

CURRENT_SCORES_CTE = """
current_scores AS (
  SELECT cuenta, score, model_version, scored_at FROM (
    SELECT *, row_number() OVER (PARTITION BY cuenta ORDER BY scored_at DESC, model_version DESC) AS rn
    FROM (SELECT DISTINCT * FROM risk_scores WHERE score IS NOT NULL)) WHERE rn = 1)"""

CAPACITY_THRESHOLD_SQL = f"""WITH {CURRENT_SCORES_CTE},
t AS (SELECT DISTINCT c.score AS t,
             (SELECT count(*) FROM current_scores s WHERE s.score >= c.score) AS alerts
      FROM current_scores c)
SELECT 200::BIGINT AS capacity, (SELECT count(*) FROM current_scores) AS n_scored,
       (SELECT min(t) FROM t WHERE alerts <= 200) AS threshold,
       coalesce((SELECT alerts FROM t WHERE alerts <= 200 ORDER BY t LIMIT 1), 0) AS n_alerts"""

REVIEW_QUEUE_SQL = f"""WITH {CURRENT_SCORES_CTE}
SELECT row_number() OVER (ORDER BY score DESC, cuenta) AS rank, cuenta, score, model_version,
       scored_at
FROM current_scores ORDER BY score DESC, cuenta LIMIT 200"""
