"""Drift between a baseline period and later periods: two-sample Kolmogorov-Smirnov,
population stability index and Pearson chi-square, plus the shared-bin tables behind
drift charts.

Features are stacked into one long ``(feature, period, value)`` table so every feature
shares each pass. Per-period work replicates only the baseline's small summaries
(value counts or bin shares) once per later period, a bounded factor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mulescope.functions.parse import quarter_label
from mulescope.functions.stats import chi2_pvalue, kolmogorov_pvalue
from mulescope.operators.features import ledger_profile
from mulescope.operators.ordered import exact_quantiles, running_totals
from mulescope.session import materialize


def numeric_drift_features() -> dict:
    """Amount features compared across periods."""
    return {"abs_amount": F.abs(F.col("efecbruto")), "signed_amount": F.col("signed_amount")}


CATEGORICAL_DRIFT_FEATURES = ("tx_category", "tipprod")
NULL_CATEGORY = "\u0000null"


def stack_features(df: DataFrame, period, features: dict) -> DataFrame:
    """(feature, period, value) rows, one per input row and feature."""
    return df.select(period.alias("period"), F.explode(F.array(*[
        F.struct(F.lit(name).alias("feature"), expr.cast("double").alias("value"))
        for name, expr in features.items()])).alias("fv")).select("fv.feature", "period", "fv.value")


def ks_by_period(long: DataFrame, baseline: str) -> DataFrame:
    """KS statistic and asymptotic p-value of each later period against ``baseline``.

    The largest ECDF gap is found on counts per distinct value: the baseline's counts
    are paired with each later period's, and both are accumulated in value order with
    distributed running totals.
    """
    counts = materialize(long.where(F.col("value").isNotNull())
                         .groupBy("feature", "period", "value").agg(F.count(F.lit(1)).alias("c")))
    later = counts.where(F.col("period") > baseline).select("feature", "period").distinct()
    base = counts.where(F.col("period") == baseline).select(
        "feature", "value", F.col("c").alias("cb"), F.lit(0).cast("long").alias("cp"))
    base = base.join(F.broadcast(later), "feature")
    other = counts.where(F.col("period") > baseline).select(
        "feature", "value", F.lit(0).cast("long").alias("cb"), F.col("c").alias("cp"), "period")
    paired = (base.unionByName(other).groupBy("feature", "period", "value")
                  .agg(F.sum("cb").alias("cb"), F.sum("cp").alias("cp")))
    cum = running_totals(paired, [("value", True)], ["cb", "cp"], ["feature", "period"])
    totals = paired.groupBy("feature", "period").agg(F.sum("cb").alias("nb"), F.sum("cp").alias("np"))
    gap = (cum.join(F.broadcast(totals), ["feature", "period"])
              .withColumn("_d", F.abs(F.try_divide("cb_cum", "nb") - F.col("cp_cum") / F.col("np"))))
    d = gap.groupBy("feature", "period").agg(F.max("_d").alias("ks_stat"),
                                             F.first("nb").alias("nb"), F.first("np").alias("np"))
    scale = F.sqrt(F.try_divide(F.col("nb") * F.col("np"), F.col("nb") + F.col("np")))
    return d.select("feature", "period", F.col("nb").cast("long").alias("n_baseline"),
                    F.col("np").cast("long").alias("n_period"), "ks_stat",
                    kolmogorov_pvalue(F.col("ks_stat") * scale).alias("p_value"))


def psi_by_period(long: DataFrame, group: str, baselines: DataFrame, bins: int = 10,
                  floor: float = 1e-6, edge_digits: int | None = None) -> DataFrame:
    """Population stability index of every period against its group's baseline period.

    ``long`` has ``group``, ``period`` and ``value``; ``baselines`` maps each group to
    its baseline period (column ``base``). Edges are the baseline's exact deciles
    (duplicates removed) with open outer bins and a bin for nulls; shares are floored
    at ``floor``. ``edge_digits`` rounds the edges, so that values of few decimals that equal an
    interpolated edge fall on one side. Returns ``group, period, n, psi``. Everything after the first step
    works on counts per distinct value.
    """
    probs = [i / bins for i in range(1, bins)]
    counts = materialize(long.groupBy(group, "period", "value").agg(F.count(F.lit(1)).alias("c")))
    base_counts = counts.join(F.broadcast(baselines), group).where(F.col("period") == F.col("base"))
    q = exact_quantiles(base_counts, "value", probs, [group], weight="c")
    edge = F.col("quantile") if edge_digits is None else F.round("quantile", edge_digits)
    edges = q.groupBy(group).agg(F.array_sort(F.collect_set(edge)).alias("_edges"))
    v = F.col("value")
    binned = counts.join(F.broadcast(edges), group, "left").withColumn(
        "_bin", F.when(v.isNull(), F.lit(-1)).otherwise(
            F.size(F.filter(F.coalesce("_edges", F.array().cast("array<double>")), lambda e: e < v))))
    per_bin = binned.groupBy(group, "period", "_bin").agg(F.sum("c").alias("c"))
    totals = per_bin.groupBy(group, "period").agg(F.sum("c").alias("n"))
    shares = per_bin.join(totals, [group, "period"]).select(
        group, "period", "_bin", (F.col("c") / F.col("n")).alias("p"))
    base_shares = (shares.join(F.broadcast(baselines), group)
                         .where(F.col("period") == F.col("base"))
                         .select(group, "_bin", F.col("p").alias("q")))
    grid = base_shares.join(totals.select(group, "period"), group)
    joined = grid.join(shares, [group, "period", "_bin"], "full_outer")
    p = F.greatest(F.coalesce("p", F.lit(0.0)), F.lit(floor))
    qq = F.greatest(F.coalesce("q", F.lit(0.0)), F.lit(floor))
    psi = joined.groupBy(group, "period").agg(F.sum((p - qq) * F.log(p / qq)).alias("psi"))
    return totals.join(psi, [group, "period"]).select(group, "period", F.col("n").cast("long"), "psi")


def quarterly_features(tx: DataFrame) -> DataFrame:
    """Behaviour features of every account from each calendar quarter's movements alone."""
    quarters = tx.where("cuenta is not null").withColumn("period", quarter_label(F.col("fecoper")))
    return ledger_profile(quarters, ["cuenta", "period"])


def feature_drift(quarterly: DataFrame, baseline: str, digits: int = 6) -> DataFrame:
    """Drift of every feature of :func:`quarterly_features` in each quarter after ``baseline``.

    Accounts are the observations. Both tests take all features at once, from values rounded to
    ``digits``; an unknown value is a bin of its own for the stability index and left out of the
    Kolmogorov-Smirnov statistic. Either is null where one side has nothing to compare.
    """
    names = [c for c in quarterly.columns if c not in ("cuenta", "period")]
    long = stack_features(quarterly, F.col("period"), {name: F.round(F.col(name).cast("double"), digits) for name in names})
    counts = long.groupBy("feature", "period").agg(F.count(F.lit(1)).alias("n_accounts"),
                                                   F.count_if(F.col("value").isNull()).alias("n_null"))
    baselines = counts.where(F.col("period") == baseline).select("feature", F.col("period").alias("base"))
    psi = psi_by_period(long, "feature", baselines, edge_digits=digits + 3)
    ks = ks_by_period(long, baseline)
    return (counts.where(F.col("period") > baseline).join(baselines, "feature", "left")
            .join(psi.select("feature", "period", "psi"), ["feature", "period"], "left")
            .join(ks.select("feature", "period", "ks_stat"), ["feature", "period"], "left")
            .select("feature", "period", "n_accounts", "n_null",
                    F.when(F.col("base").isNotNull(), F.col("psi")).alias("psi"), "ks_stat"))


def chi2_by_period(tx: DataFrame, period, baseline: str,
                   features=CATEGORICAL_DRIFT_FEATURES) -> DataFrame:
    """Pearson chi-square of the 2 x k table (baseline vs period counts over the k
    categories seen in either), no continuity correction, ``k - 1`` degrees."""
    long = tx.select(period.alias("period"), F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"),
                 F.coalesce(F.col(f).cast("string"), F.lit(NULL_CATEGORY)).alias("cat"))
        for f in features])).alias("fc")).select("fc.feature", "period", "fc.cat")
    # Stored, as it is small and used for the baseline, the later periods and their list.
    counts = materialize(long.groupBy("feature", "period", "cat").agg(F.count(F.lit(1)).alias("c")))
    later = counts.where(F.col("period") > baseline).select("feature", "period").distinct()
    base = (counts.where(F.col("period") == baseline)
                  .select("feature", "cat", F.col("c").alias("b"))
                  .join(F.broadcast(later), "feature"))
    other = counts.where(F.col("period") > baseline).select("feature", "period", "cat",
                                                            F.col("c").alias("o"))
    cells = base.join(other, ["feature", "period", "cat"], "full_outer").fillna(0, subset=["b", "o"])
    tot = cells.groupBy("feature", "period").agg(F.sum("b").alias("_rb"), F.sum("o").alias("_ro"),
                                                 F.count(F.lit(1)).alias("k"))
    g = cells.join(tot, ["feature", "period"])
    grand = F.col("_rb") + F.col("_ro")
    col_tot = F.col("b") + F.col("o")
    eb = F.col("_rb") * col_tot / grand
    eo = F.col("_ro") * col_tot / grand
    term = (F.when(eb > 0, F.pow(F.col("b") - eb, 2) / eb).otherwise(0.0)
            + F.when(eo > 0, F.pow(F.col("o") - eo, 2) / eo).otherwise(0.0))
    stat = g.groupBy("feature", "period").agg(F.sum(term).alias("chi2"), F.first("k").alias("k"))
    dof = (F.col("k") - 1).cast("long")
    return stat.select("feature", "period", "chi2", dof.alias("dof"),
                       F.when(dof > 0, chi2_pvalue(F.col("chi2"), dof)).alias("p_value"))


def quarterly_long(tx: DataFrame) -> DataFrame:
    return stack_features(tx, quarter_label(F.col("fecoper")), numeric_drift_features())


def drift_ks(tx: DataFrame, baseline: str = "2024Q1") -> DataFrame:
    """KS drift of movement amounts per later quarter against ``baseline``."""
    return ks_by_period(quarterly_long(tx), baseline)


def drift_psi(tx: DataFrame, baseline: str = "2024Q1", bins: int = 10) -> DataFrame:
    """PSI of movement amounts per later quarter against ``baseline``."""
    long = quarterly_long(tx)
    baselines = long.sparkSession.createDataFrame(
        [(name, baseline) for name in numeric_drift_features()], "feature string, base string")
    out = psi_by_period(long, "feature", baselines, bins)
    return (out.where(F.col("period") > baseline)
               .select("feature", "period", F.col("n").alias("n_period"), "psi"))


def drift_chi2(tx: DataFrame, baseline: str = "2024Q1") -> DataFrame:
    """Chi-square drift of category and product-type mix per later quarter."""
    return chi2_by_period(tx, quarter_label(F.col("fecoper")), baseline)


def score_drift_psi(scores: DataFrame, bins: int = 10) -> DataFrame:
    """PSI of each monthly run of a scoring model against the version's first month."""
    s = scores.dropDuplicates().select(
        F.col("model_version"), F.date_format("scored_at", "yyyy-MM").alias("period"),
        F.col("score").alias("value"))
    baselines = s.groupBy("model_version").agg(F.min("period").alias("base"))
    psi = psi_by_period(s, "model_version", baselines, bins)
    nulls = s.groupBy("model_version", "period").agg(F.count_if(F.col("value").isNull()).alias("n_null"))
    return (psi.join(nulls, ["model_version", "period"])
               .select("model_version", F.col("period").alias("month"), F.col("n").alias("n_scores"),
                       F.col("n_null").cast("long"), "psi"))


# Expected-result SQL (DuckDB dialect), brute force over the raw tables as views.
def _quarterly(body: str) -> str:
    from mulescope.operators.cleaning import CLEAN_TRANSACTIONS_CTE
    return f"""WITH {CLEAN_TRANSACTIONS_CTE},
long AS (
  SELECT 'abs_amount' AS feature, year(fecoper) || 'Q' || quarter(fecoper) AS period,
         abs(efecbruto) AS value FROM clean_transactions
  UNION ALL
  SELECT 'signed_amount', year(fecoper) || 'Q' || quarter(fecoper), signed_amount
  FROM clean_transactions){body}"""


DRIFT_KS_SQL = _quarterly("""
, base AS (SELECT feature, value FROM long WHERE period = '2024Q1'),
later AS (SELECT DISTINCT feature, period FROM long WHERE period > '2024Q1'),
pts AS (SELECT DISTINCT l.feature, l.period, x.value FROM later l
        JOIN long x ON x.feature = l.feature AND (x.period = l.period OR x.period = '2024Q1')),
n AS (SELECT l.feature, l.period,
             (SELECT count(*) FROM base b WHERE b.feature = l.feature) AS nb,
             (SELECT count(*) FROM long x WHERE x.feature = l.feature AND x.period = l.period) AS np
      FROM later l),
gaps AS (
  SELECT p.feature, p.period,
         abs((SELECT count(*) FROM base b WHERE b.feature = p.feature AND b.value <= p.value) / n.nb
             - (SELECT count(*) FROM long x WHERE x.feature = p.feature AND x.period = p.period
                AND x.value <= p.value) / n.np) AS d
  FROM pts p JOIN n USING (feature, period))
SELECT g.feature, g.period, n.nb AS n_baseline, n.np AS n_period, max(d) AS ks_stat
FROM gaps g JOIN n USING (feature, period) GROUP BY g.feature, g.period, n.nb, n.np""")

DRIFT_PSI_SQL = _quarterly("""
, edges AS (
  SELECT feature, list_sort(list_distinct([quantile_cont(value, 0.1), quantile_cont(value, 0.2),
         quantile_cont(value, 0.3), quantile_cont(value, 0.4), quantile_cont(value, 0.5),
         quantile_cont(value, 0.6), quantile_cont(value, 0.7), quantile_cont(value, 0.8),
         quantile_cont(value, 0.9)])) AS e
  FROM long WHERE period = '2024Q1' GROUP BY feature),
binned AS (
  SELECT l.feature, l.period,
         CASE WHEN value IS NULL THEN -1 ELSE len(list_filter(e, lambda x: x < value)) END AS bin
  FROM long l JOIN edges USING (feature)),
shares AS (
  SELECT feature, period, bin, count(*) / sum(count(*)) OVER (PARTITION BY feature, period) AS p
  FROM binned GROUP BY feature, period, bin),
periods AS (SELECT feature, period, count(*) AS n FROM long WHERE period > '2024Q1' GROUP BY ALL),
bins AS (SELECT DISTINCT feature, bin FROM shares)
SELECT pe.feature, pe.period, pe.n AS n_period,
       sum((greatest(coalesce(sp.p, 0), 1e-6) - greatest(coalesce(sb.p, 0), 1e-6))
           * ln(greatest(coalesce(sp.p, 0), 1e-6) / greatest(coalesce(sb.p, 0), 1e-6))) AS psi
FROM periods pe JOIN bins b ON b.feature = pe.feature
LEFT JOIN shares sp ON sp.feature = pe.feature AND sp.period = pe.period AND sp.bin = b.bin
LEFT JOIN shares sb ON sb.feature = pe.feature AND sb.period = '2024Q1' AND sb.bin = b.bin
GROUP BY pe.feature, pe.period, pe.n""")

SCORE_DRIFT_PSI_SQL = """
WITH s AS (SELECT DISTINCT * FROM risk_scores),
r AS (SELECT model_version, strftime(scored_at, '%Y-%m') AS month, score FROM s),
base AS (SELECT model_version, min(month) AS bm FROM r GROUP BY model_version),
edges AS (
  SELECT r.model_version, list_sort(list_distinct([quantile_cont(score, 0.1), quantile_cont(score, 0.2),
         quantile_cont(score, 0.3), quantile_cont(score, 0.4), quantile_cont(score, 0.5),
         quantile_cont(score, 0.6), quantile_cont(score, 0.7), quantile_cont(score, 0.8),
         quantile_cont(score, 0.9)])) AS e
  FROM r JOIN base b ON b.model_version = r.model_version AND r.month = b.bm GROUP BY r.model_version),
binned AS (SELECT r.model_version, r.month,
                  CASE WHEN score IS NULL THEN -1 ELSE len(list_filter(e, lambda x: x < score)) END AS bin
           FROM r JOIN edges USING (model_version)),
shares AS (SELECT model_version, month, bin,
                  count(*) / sum(count(*)) OVER (PARTITION BY model_version, month) AS p
           FROM binned GROUP BY model_version, month, bin),
runs AS (SELECT model_version, month, count(*) AS n, count(*) - count(score) AS n_null FROM r GROUP BY ALL),
bins AS (SELECT DISTINCT model_version, bin FROM shares)
SELECT ru.model_version, ru.month, ru.n AS n_scores, ru.n_null,
       sum((greatest(coalesce(sp.p, 0), 1e-6) - greatest(coalesce(sb.p, 0), 1e-6))
           * ln(greatest(coalesce(sp.p, 0), 1e-6) / greatest(coalesce(sb.p, 0), 1e-6))) AS psi
FROM runs ru JOIN base b USING (model_version) JOIN bins bi ON bi.model_version = ru.model_version
LEFT JOIN shares sp ON sp.model_version = ru.model_version AND sp.month = ru.month AND sp.bin = bi.bin
LEFT JOIN shares sb ON sb.model_version = ru.model_version AND sb.month = b.bm AND sb.bin = bi.bin
GROUP BY ru.model_version, ru.month, ru.n, ru.n_null"""

# The chi-square statistic and degrees of freedom (DuckDB has no chi-square tail, so the
# p-value is left out).
DRIFT_CHI2_STATISTIC_SQL = """WITH {ledger},
long AS (
  SELECT 'tx_category' AS feature, year(fecoper) || 'Q' || quarter(fecoper) AS period,
         coalesce(tx_category, '<null>') AS cat FROM clean_transactions
  UNION ALL
  SELECT 'tipprod', year(fecoper) || 'Q' || quarter(fecoper), coalesce(tipprod, '<null>')
  FROM clean_transactions),
c AS (SELECT feature, period, cat, count(*) AS n FROM long GROUP BY ALL),
later AS (SELECT DISTINCT feature, period FROM c WHERE period > '2024Q1'),
cells AS (
  SELECT l.feature, l.period, k.cat,
         coalesce((SELECT n FROM c WHERE c.feature = l.feature AND c.period = '2024Q1' AND c.cat = k.cat), 0) AS b,
         coalesce((SELECT n FROM c WHERE c.feature = l.feature AND c.period = l.period AND c.cat = k.cat), 0) AS o
  FROM later l JOIN (SELECT DISTINCT feature, period, cat FROM c) k
    ON k.feature = l.feature AND (k.period = l.period OR k.period = '2024Q1')
  GROUP BY ALL),
tot AS (SELECT feature, period, sum(b) AS rb, sum(o) AS ro, count(*) AS k FROM cells GROUP BY ALL)
SELECT feature, period,
       sum(CASE WHEN rb * (b + o) > 0 THEN power(b - rb * (b + o) / (rb + ro), 2) / (rb * (b + o) / (rb + ro)) ELSE 0 END
         + CASE WHEN ro * (b + o) > 0 THEN power(o - ro * (b + o) / (rb + ro), 2) / (ro * (b + o) / (rb + ro)) ELSE 0 END)
         AS chi2,
       any_value(k) - 1 AS dof
FROM cells JOIN tot USING (feature, period) GROUP BY feature, period"""
