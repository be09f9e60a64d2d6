"""Per-account model features: onboarding data, ledger behaviour and timing.

Ledger features use only rows dated on or before ``as_of`` (no leakage). Per-row and
gap statistics are computed from per-(account, day) totals, so an account with a huge
number of movements costs at most one row per active day in any window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mulescope.functions.parse import DEFAULT_AS_OF, age_in_years
from mulescope.functions.text import CATEGORIES
from mulescope.operators.ledger import credit_sum, debit_sum

# Age bands by whole years of age: (lower bound, label); the last is open-ended.
AGE_BANDS = ((14, "14-24"), (25, "25-34"), (35, "35-44"), (45, "45-54"), (55, "55-64"),
             (65, "65+"))
DEVICE_FIELDS = ("os", "device_name", "device_brand", "device_model")
ROLLING_DAYS = (7, 30, 90)


def age_band(age):
    years = F.floor(age)
    expr = None
    for lower, name in reversed(AGE_BANDS):
        expr = F.when(years >= lower, F.lit(name)) if expr is None else expr.when(years >= lower, F.lit(name))
    return F.when(age.isNotNull(), expr)


def onboarding_columns() -> list[Column]:
    """Age band, country mismatches and missing device fields of cleaned accounts."""
    return [age_band(F.col("age_years")).alias("age_band"),
            (F.col("pais_de_nacionalidad_titular") != F.col("pais_residencia_ok")).alias("residence_differs"),
            (F.col("pais_de_nacimiento") != F.col("pais_de_nacionalidad_titular")).alias("birth_country_differs"),
            sum(F.col(c).isNull().cast("int") for c in DEVICE_FIELDS).cast("int").alias("n_missing_device_fields")]


def account_features(accounts: DataFrame) -> DataFrame:
    """Age band, country mismatches, missing device fields, and how many accounts share
    the same known handset brand and model (a grouped count joined back)."""
    handset = ["device_brand", "device_model"]
    sharing = (accounts.where(F.col("device_brand").isNotNull() & F.col("device_model").isNotNull())
                       .groupBy(*handset).agg(F.count(F.lit(1)).alias("n_accounts_same_device")))
    base = accounts.select("cuenta", "device_brand", "device_model", *onboarding_columns())
    out = base.join(sharing, handset, "left")
    return out.select("cuenta", "age_band", "residence_differs", "birth_country_differs",
                      "n_missing_device_fields", F.col("n_accounts_same_device").cast("long"))


def ledger_up_to(tx: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Ledger rows with a key, dated on or before ``as_of``."""
    return tx.where(F.col("cuenta").isNotNull() & (F.col("fecoper") <= F.lit(as_of)))


def transaction_features(tx: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                         categories=CATEGORIES) -> DataFrame:
    """Pass-through ratio, credit share, category shares, amount deviation, active days."""
    return ledger_profile(ledger_up_to(tx, as_of), ["cuenta"], categories)


def ledger_profile(tx: DataFrame, by: list[str], categories=CATEGORIES) -> DataFrame:
    """The columns of :func:`transaction_features` for every combination of ``by``."""
    signed = F.col("signed_amount")
    agg = (tx.groupBy(*by)
           .agg(F.count(F.lit(1)).alias("n_transactions"),
                F.count_if("is_credit").alias("_credits"),
                credit_sum(signed).alias("_credit"), debit_sum(signed).alias("_debit"),
                F.stddev_samp(F.abs("efecbruto")).alias("amount_stddev"),
                F.count_distinct("fecoper").alias("active_days"),
                *[F.count_if(F.col("tx_category") == c).alias(f"_n_{c}") for c in categories]))
    n = F.col("n_transactions")
    return agg.select(
        *by, F.col("n_transactions").cast("long"),
        F.when(F.col("_credit") != 0, -F.col("_debit") / F.col("_credit")).alias("pass_through_ratio"),
        (F.col("_credits") / n).alias("credit_share"), "amount_stddev",
        F.col("active_days").cast("long"),
        *[(F.col(f"_n_{c}") / n).alias(f"share_{c}") for c in categories])


def daily_totals(tx: DataFrame) -> DataFrame:
    """Rows, credits and debits per account and operation day."""
    signed = F.col("signed_amount")
    return (tx.where(F.col("cuenta").isNotNull())
              .groupBy("cuenta", "fecoper")
              .agg(F.count(F.lit(1)).alias("_n"), credit_sum(signed).alias("_cr"),
                   debit_sum(signed).alias("_db")))


def rolling_features(tx: DataFrame, days=ROLLING_DAYS) -> DataFrame:
    """For every ledger row: the account's count, credits and debits over the trailing
    N days (same-day rows included), for each N.

    Windows run over per-(account, day) totals, ordered by day number with a range
    frame, and are joined back to the rows on (account, day): a busy account's rows
    spread over its days in the join instead of meeting in one window task.
    """
    daily = daily_totals(tx)
    w = lambda n: (Window.partitionBy("cuenta").orderBy(F.unix_date("fecoper"))
                   .rangeBetween(1 - n, 0))
    cols = {}
    for n in days:
        cols[f"n_{n}d"] = F.sum("_n").over(w(n)).cast("long")
        cols[f"credit_{n}d"] = F.sum("_cr").over(w(n))
        cols[f"debit_{n}d"] = F.sum("_db").over(w(n))
    windows = daily.select("cuenta", "fecoper", *[v.alias(k) for k, v in cols.items()])
    rows = tx.where(F.col("cuenta").isNotNull()).select(
        "cuenta", "fecoper", "source_file", "source_line", "signed_amount")
    return rows.join(windows, ["cuenta", "fecoper"]).select(
        "cuenta", "fecoper", "source_file", "source_line", "signed_amount", *cols)


def recency_features(accounts: DataFrame, tx: DataFrame,
                     as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Days from the last movement, last credit and last debit to ``as_of``."""
    last = (ledger_up_to(tx, as_of).groupBy("cuenta")
            .agg(F.max("fecoper").alias("_last"),
                 F.max(F.when(F.col("is_credit"), F.col("fecoper"))).alias("_last_cr"),
                 F.max(F.when(F.col("is_debit"), F.col("fecoper"))).alias("_last_db")))
    since = lambda c: F.datediff(F.lit(as_of), F.col(c)).cast("long")
    return (accounts.select("cuenta").join(last, "cuenta", "left")
                    .select("cuenta", since("_last").alias("days_since_last_tx"),
                            since("_last_cr").alias("days_since_last_credit"),
                            since("_last_db").alias("days_since_last_debit")))


def gap_moments(tx: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per account: gaps between consecutive movements in day order, summarised.

    With ``c_d`` rows on each active day, an account's ``k`` rows give ``k - 1`` gaps:
    ``k - m`` zeros (same-day neighbours, ``m`` active days) and the ``m - 1`` gaps
    between consecutive active days. One aggregation over per-day rows (each day
    contributes its gap to the previous day once and ``c_d - 1`` zeros as a weighted
    value); moments are exact integer sums (decimal).
    """
    per_day = (ledger_up_to(tx, as_of).groupBy("cuenta", "fecoper")
               .agg(F.count(F.lit(1)).alias("_c")))
    w = Window.partitionBy("cuenta").orderBy("fecoper")
    gaps = per_day.withColumn("_gap", F.datediff("fecoper", F.lag("fecoper").over(w)).cast("long"))
    weighted = gaps.select("cuenta", F.explode(F.array(
        F.struct(F.col("_gap").alias("g"), F.lit(1).cast("long").alias("f"), F.col("_c").alias("c")),
        F.struct(F.lit(0).cast("long").alias("g"), (F.col("_c") - 1).cast("long").alias("f"),
                 F.lit(0).cast("long").alias("c")))).alias("w")).select("cuenta", "w.*")
    # A value counts when it exists (the first day has no gap) with a positive weight.
    g = F.when(F.col("g").isNotNull() & (F.col("f") > 0), F.col("g"))
    dec = "decimal(38,0)"
    moments = weighted.groupBy("cuenta").agg(
        (F.sum("c") - 1).alias("n_gaps"),
        F.sum((g * F.col("f")).cast(dec)).alias("_s"),
        F.sum((g * g * F.col("f")).cast(dec)).alias("_q"),
        F.min(g).alias("gap_min"), F.max(g).alias("gap_max"),
        F.percentile(g, 0.5, F.col("f")).alias("gap_median"))
    return moments.select(
        "cuenta", F.col("n_gaps").cast("long"),
        F.col("gap_min").cast("double"), F.col("gap_max").cast("double"),
        F.col("gap_median").cast("double"),
        F.col("_s").cast("double").alias("_s"),
        # n * Q - S^2, exact in decimal, is n^2 times the population variance.
        (F.col("n_gaps").cast(dec) * F.col("_q") - F.col("_s") * F.col("_s")).cast("double")
        .alias("_m2n"))


def inter_arrival(tx: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                  moments: DataFrame | None = None) -> DataFrame:
    """Count, min, mean, median, max and sample deviation of day gaps per account."""
    g = gap_moments(tx, as_of) if moments is None else moments
    n = F.col("n_gaps").cast("double")
    has = F.col("n_gaps") > 0
    return g.select(
        "cuenta", "n_gaps",
        F.when(has, F.col("gap_min")).alias("gap_min"),
        F.when(has, F.col("_s") / n).alias("gap_mean"),
        F.when(has, F.col("gap_median")).alias("gap_median"),
        F.when(has, F.col("gap_max")).alias("gap_max"),
        F.when(F.col("n_gaps") > 1, F.sqrt(F.col("_m2n") / (n * (n - 1)))).alias("gap_stddev"))


def burstiness(tx: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
               moments: DataFrame | None = None) -> DataFrame:
    """``(sigma - mu) / (sigma + mu)`` of the gaps, population sigma (Goh and Barabasi);
    null below two gaps or when ``sigma + mu = 0``."""
    g = gap_moments(tx, as_of) if moments is None else moments
    n = F.col("n_gaps").cast("double")
    mu = F.col("_s") / n
    sigma = F.sqrt(F.col("_m2n")) / n
    ok = (F.col("n_gaps") > 1) & ((sigma + mu) != 0)
    return g.select("cuenta", "n_gaps",
                    F.when(ok, (sigma - mu) / (sigma + mu)).alias("burstiness"))


def active_days(tx: DataFrame, categories=CATEGORIES) -> DataFrame:
    """One row per account and day with movements: totals from which every behaviour feature
    follows, the days since the previous active day, and the mean amount of the first one."""
    amount = F.abs("efecbruto")
    days = tx.where("cuenta is not null").groupBy("cuenta", "fecoper").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("is_credit").alias("credits"), F.count_if("is_debit").alias("debits"),
        credit_sum(F.col("signed_amount")).alias("credit"), debit_sum(F.col("signed_amount")).alias("debit"),
        F.avg(amount).alias("mean"), F.var_pop(amount).alias("variance"),
        *[F.count_if(F.col("tx_category") == c).alias(f"n_{c}") for c in categories])
    order = Window.partitionBy("cuenta").orderBy("fecoper")
    return days.withColumns({"gap": F.datediff("fecoper", F.lag("fecoper").over(order)).cast("long"),
                             "first_mean": F.first("mean").over(order)})


def behaviour(days: DataFrame, by: str, as_of: Column, categories=CATEGORIES) -> DataFrame:
    """All behaviour and timing features of each ``by`` from its rows of :func:`active_days`.

    ``k`` movements on ``m`` days have ``k - m`` gaps of zero days and those between the days.
    Deviations are taken from the first day's mean, which later movements don't change.
    """
    shift, exact = F.col("mean") - F.col("first_mean"), "decimal(38,0)"
    agg = days.groupBy(by).agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("days"), F.sum("credits").alias("credits"),
        F.sum("credit").alias("credit"), F.sum("debit").alias("debit"),
        F.sum(F.col("n") * shift).alias("shift"), F.sum(F.col("n") * (F.col("variance") + shift * shift)).alias("squares"),
        F.max("fecoper").alias("last"), F.max(F.when(F.col("credits") > 0, F.col("fecoper"))).alias("last_credit"),
        F.max(F.when(F.col("debits") > 0, F.col("fecoper"))).alias("last_debit"), F.first(as_of).alias("as_of"),
        F.coalesce(F.sum("gap"), F.lit(0)).alias("gap_sum"),
        F.coalesce(F.sum(F.col("gap") * F.col("gap")), F.lit(0)).alias("gap_squares"),
        # One number for each active day at most, so its length is bounded by the calendar.
        F.array_sort(F.collect_list("gap")).alias("gaps"), *[F.sum(f"n_{c}").alias(f"n_{c}") for c in categories])
    n, zeros, gaps = F.col("n"), F.col("n") - F.col("days"), F.col("n") - 1
    at = lambda i: F.when(i < zeros, F.lit(0)).otherwise(F.get("gaps", (i - zeros).cast("int")))
    since = lambda c: F.datediff("as_of", c).cast("long")
    # n * sum of squares - square of the sum, exact in decimal, is n^2 times the population variance.
    spread = (gaps.cast(exact) * F.col("gap_squares") - F.col("gap_sum").cast(exact) * F.col("gap_sum")).cast("double")
    mean, deviation, some = F.col("gap_sum") / gaps, F.sqrt(spread) / gaps, gaps > 0
    variance = F.greatest(F.col("squares") - F.col("shift") * F.col("shift") / n, F.lit(0.0)) / (n - 1)
    return agg.select(
        by, n.alias("n_transactions"), F.when(F.col("credit") != 0, -F.col("debit") / F.col("credit")).alias("pass_through_ratio"),
        (F.col("credits") / n).alias("credit_share"), F.when(n > 1, F.sqrt(variance)).alias("amount_stddev"),
        F.col("days").alias("active_days"), *[(F.col(f"n_{c}") / n).alias(f"share_{c}") for c in categories],
        since("last").alias("days_since_last_tx"), since("last_credit").alias("days_since_last_credit"),
        since("last_debit").alias("days_since_last_debit"), gaps.alias("n_gaps"),
        F.when(some, at(F.lit(0))).cast("double").alias("gap_min"), F.when(some, mean).alias("gap_mean"),
        F.when(some, (at(F.floor((gaps - 1) / 2)) + at(F.ceil((gaps - 1) / 2))) / 2).alias("gap_median"),
        F.when(some, at(gaps - 1)).cast("double").alias("gap_max"),
        F.when(gaps > 1, F.sqrt(spread / (gaps * (gaps - 1)))).alias("gap_stddev"),
        F.when((gaps > 1) & (mean + deviation != 0), (deviation - mean) / (deviation + mean)).alias("burstiness"))


BEHAVIOUR_COLUMNS = (
    "n_transactions", "pass_through_ratio", "credit_share", "amount_stddev", "active_days",
    *[f"share_{c}" for c in CATEGORIES],
    "days_since_last_tx", "days_since_last_credit", "days_since_last_debit",
    "n_gaps", "gap_min", "gap_mean", "gap_median", "gap_max", "gap_stddev", "burstiness")
ACCOUNT_INPUTS = ("age_years", "tipo_de_persona_titular", "os", "device_brand", "pais_residencia_ok")
FEATURE_TABLE_COLUMNS = (
    "cuenta", "age_band", "residence_differs", "birth_country_differs",
    "n_missing_device_fields", "n_accounts_same_device", *BEHAVIOUR_COLUMNS, "balance_2025_12_31", *ACCOUNT_INPUTS)
CASE_COLUMNS = (
    "case_id", "cuenta", "label", "opened_at", "decided_at", "as_of", "age_band", "residence_differs",
    "birth_country_differs", "n_missing_device_fields", *BEHAVIOUR_COLUMNS, *ACCOUNT_INPUTS)


def feature_table(accounts: DataFrame, tx: DataFrame,
                  as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One leakage-free feature row per account: account data plus every behaviour feature.

    The ledger is totalled per account and day once, and all features come from those totals."""
    return features_from_days(accounts, active_days(ledger_up_to(tx, as_of)), as_of)


def features_from_days(accounts: DataFrame, days: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """:func:`feature_table` from the ledger's :func:`active_days`, of which later ones don't count.

    Stored days answer any number of as-of dates without another look at the ledger."""
    # Accounts without a key have a row too.
    onboarding = account_features(accounts).withColumnRenamed("cuenta", "_cuenta")
    known = accounts.select("cuenta", "balance_2025_12_31", *ACCOUNT_INPUTS).join(
        onboarding, F.col("cuenta").eqNullSafe(F.col("_cuenta"))).drop("_cuenta")
    found = behaviour(days.where(F.col("fecoper") <= F.lit(as_of)), "cuenta", F.lit(as_of))
    return known.join(found, "cuenta", "left").fillna(0, subset=["n_transactions", "n_gaps"]).select(*FEATURE_TABLE_COLUMNS)


def case_features(accounts: DataFrame, tx: DataFrame, cases: DataFrame) -> DataFrame:
    """:func:`case_features_from_days` of the ledger ``tx``, reduced to the cases' accounts first."""
    return case_features_from_days(accounts, active_days(tx.join(cases.select("cuenta"), "cuenta", "left_semi")), cases)


def case_features_from_days(accounts: DataFrame, days: DataFrame, cases: DataFrame) -> DataFrame:
    """One row per case of a known account, with its features as of the day before it was opened.

    ``days`` are the ledger's :func:`active_days`, and ``cases`` has
    ``case_id, cuenta, label, opened_at, decided_at``. Every case has its own as-of
    day, and is answered from the account's totals per day up to then. Balances and shared
    handsets are left out, as they describe a later state of the account.
    """
    asked = cases.withColumn("as_of", F.date_sub(F.col("opened_at").cast("date"), 1))
    before = days.join(asked.select("case_id", "cuenta", "as_of"), "cuenta").where("fecoper <= as_of")
    known = asked.join(accounts, "cuenta").withColumn("age_years", age_in_years(F.col("fecha_de_nacimiento"), F.col("as_of")))
    known = known.select(*CASE_COLUMNS[:6], *onboarding_columns(), *ACCOUNT_INPUTS)
    return (known.join(behaviour(before, "case_id", F.col("as_of")), "case_id", "left")
            .fillna(0, subset=["n_transactions", "n_gaps"]).select(*CASE_COLUMNS))


def device_sharing_groups(accounts: DataFrame, labels: DataFrame) -> DataFrame:
    """Handsets (name, brand, model, all known) used by two or more accounts, with how
    many of those accounts are labeled and confirmed mules, and the sorted accounts."""
    handset = ["device_name", "device_brand", "device_model"]
    known = accounts.where(F.col("device_name").isNotNull() & F.col("device_brand").isNotNull()
                           & F.col("device_model").isNotNull())
    lab = labels.select("cuenta", "label")
    # Most handsets have one account; only shared ones are gathered.
    shared = known.groupBy(*handset).agg(F.count(F.lit(1)).alias("_n")).where("_n >= 2").select(*handset)
    rows = known.select("cuenta", *handset).join(shared, handset, "left_semi").join(lab, "cuenta", "left")
    return (rows.groupBy(*handset)
                .agg(F.count(F.lit(1)).alias("n_accounts"),
                     F.count(F.col("label")).alias("n_labeled"),
                     F.count_if(F.col("label") == 1).alias("n_mules"),
                     F.sort_array(F.collect_list("cuenta")).alias("accounts"))
                .select(*handset, F.col("n_accounts").cast("long"), F.col("n_labeled").cast("long"),
                        F.col("n_mules").cast("long"), "accounts"))


# Expected-result SQL (DuckDB dialect), brute force over the raw tables as views.
def _with_ledger(body: str, accounts: bool = False) -> str:
    from mulescope.operators.cleaning import CLEAN_ACCOUNTS_CTE, CLEAN_TRANSACTIONS_CTE
    ctes = [CLEAN_TRANSACTIONS_CTE] + ([CLEAN_ACCOUNTS_CTE] if accounts else [])
    return ("WITH " + ",\n".join(ctes) + ",\nupto AS (SELECT * FROM clean_transactions "
            "WHERE cuenta IS NOT NULL AND fecoper <= DATE '2025-12-31')\n" + body)


TRANSACTION_FEATURES_SQL = _with_ledger(
    "SELECT cuenta, count(*) AS n_transactions,\n"
    "  CASE WHEN coalesce(sum(signed_amount) FILTER (WHERE signed_amount > 0), 0) <> 0 THEN\n"
    "    -coalesce(sum(signed_amount) FILTER (WHERE signed_amount < 0), 0)\n"
    "    / sum(signed_amount) FILTER (WHERE signed_amount > 0) END AS pass_through_ratio,\n"
    "  count(*) FILTER (WHERE is_credit) / count(*) AS credit_share,\n"
    "  stddev_samp(abs(efecbruto)) AS amount_stddev, count(DISTINCT fecoper) AS active_days,\n  "
    + ",\n  ".join(f"count(*) FILTER (WHERE tx_category = '{c}') / count(*) AS share_{c}"
                   for c in CATEGORIES)
    + "\nFROM upto GROUP BY cuenta")

RECENCY_FEATURES_SQL = _with_ledger("""
SELECT a.cuenta,
  datediff('day', max(t.fecoper), DATE '2025-12-31') AS days_since_last_tx,
  datediff('day', max(t.fecoper) FILTER (WHERE t.is_credit), DATE '2025-12-31') AS days_since_last_credit,
  datediff('day', max(t.fecoper) FILTER (WHERE t.is_debit), DATE '2025-12-31') AS days_since_last_debit
FROM clean_accounts a LEFT JOIN upto t ON t.cuenta = a.cuenta GROUP BY a.cuenta""", accounts=True)

_GAPS_CTE = """, gaps AS (
  SELECT cuenta, datediff('day', lag(fecoper) OVER (PARTITION BY cuenta ORDER BY fecoper), fecoper)
         AS gap FROM upto)"""

INTER_ARRIVAL_SQL = _with_ledger(_GAPS_CTE + """
SELECT cuenta, count(gap) AS n_gaps, min(gap)::DOUBLE AS gap_min, avg(gap) AS gap_mean,
       quantile_cont(gap, 0.5) AS gap_median, max(gap)::DOUBLE AS gap_max,
       stddev_samp(gap) AS gap_stddev
FROM gaps GROUP BY cuenta""")

BURSTINESS_SQL = _with_ledger(_GAPS_CTE + """
SELECT cuenta, count(gap) AS n_gaps,
       CASE WHEN count(gap) >= 2 AND stddev_pop(gap) + avg(gap) <> 0
            THEN (stddev_pop(gap) - avg(gap)) / (stddev_pop(gap) + avg(gap)) END AS burstiness
FROM gaps GROUP BY cuenta""")

ROLLING_FEATURES_SQL = _with_ledger("""
, rows_ AS (SELECT * FROM clean_transactions WHERE cuenta IS NOT NULL)
SELECT r.cuenta, r.fecoper, r.source_file, r.source_line, r.signed_amount,
""" + ",\n".join(
    f"  count(*) FILTER (WHERE o.fecoper > r.fecoper - {n}) AS n_{n}d,\n"
    f"  coalesce(sum(o.signed_amount) FILTER (WHERE o.fecoper > r.fecoper - {n} AND o.signed_amount > 0), 0) AS credit_{n}d,\n"
    f"  coalesce(sum(o.signed_amount) FILTER (WHERE o.fecoper > r.fecoper - {n} AND o.signed_amount < 0), 0) AS debit_{n}d"
    for n in ROLLING_DAYS) + """
FROM (SELECT *, row_number() OVER () AS rid FROM rows_) r
JOIN rows_ o ON o.cuenta = r.cuenta AND o.fecoper <= r.fecoper AND o.fecoper > r.fecoper - 90
GROUP BY r.rid, r.cuenta, r.fecoper, r.source_file, r.source_line, r.signed_amount""")

ACCOUNT_FEATURES_SQL = _with_ledger("""
, dev AS (SELECT device_brand, device_model, count(*) AS n FROM clean_accounts
          WHERE device_brand IS NOT NULL AND device_model IS NOT NULL GROUP BY ALL)
SELECT a.cuenta,
  CASE WHEN age_years IS NULL THEN NULL WHEN floor(age_years) >= 65 THEN '65+'
       WHEN floor(age_years) >= 55 THEN '55-64' WHEN floor(age_years) >= 45 THEN '45-54'
       WHEN floor(age_years) >= 35 THEN '35-44' WHEN floor(age_years) >= 25 THEN '25-34'
       ELSE '14-24' END AS age_band,
  pais_de_nacionalidad_titular <> pais_residencia_ok AS residence_differs,
  pais_de_nacimiento <> pais_de_nacionalidad_titular AS birth_country_differs,
  ((a.os IS NULL)::INT + (a.device_name IS NULL)::INT + (a.device_brand IS NULL)::INT
   + (a.device_model IS NULL)::INT) AS n_missing_device_fields,
  d.n AS n_accounts_same_device
FROM clean_accounts a LEFT JOIN dev d
  ON d.device_brand = a.device_brand AND d.device_model = a.device_model""", accounts=True)


def rapid_pass_through(tx: DataFrame, days: int = 3, min_credit: float = 1000.0,
                       min_ratio: float = 0.8, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Account-days where money passes straight through: over the trailing ``days`` days
    (same-day rows included) credits reach ``min_credit`` and debits take out at least
    ``min_ratio`` of them, the typical footprint of a mule account.

    Windows run over per-(account, day) totals (bounded by active days per account).
    """
    daily = daily_totals(ledger_up_to(tx, as_of))
    w = (Window.partitionBy("cuenta").orderBy(F.unix_date("fecoper")).rangeBetween(1 - days, 0))
    rolled = daily.select("cuenta", F.col("fecoper").alias("day"),
                          F.sum("_cr").over(w).alias("credit_window"),
                          (-F.sum("_db").over(w)).alias("debit_window"),
                          F.sum("_n").over(w).cast("long").alias("n_window"))
    ratio = F.col("debit_window") / F.col("credit_window")
    return (rolled.where((F.col("credit_window") >= min_credit) & (ratio >= min_ratio))
                  .select("cuenta", "day", "credit_window", "debit_window", "n_window",
                          ratio.alias("out_in_ratio")))


RAPID_PASS_THROUGH_SQL = _with_ledger("""
, daily AS (SELECT cuenta, fecoper AS day, count(*) AS n,
                   coalesce(sum(signed_amount) FILTER (WHERE signed_amount > 0), 0) AS cr,
                   coalesce(sum(signed_amount) FILTER (WHERE signed_amount < 0), 0) AS db
            FROM upto GROUP BY cuenta, fecoper),
rolled AS (SELECT a.cuenta, a.day, sum(b.cr) AS credit_window, -sum(b.db) AS debit_window,
                  sum(b.n) AS n_window
           FROM daily a JOIN daily b ON b.cuenta = a.cuenta AND b.day <= a.day AND b.day > a.day - 3
           GROUP BY a.cuenta, a.day)
SELECT cuenta, day, credit_window, debit_window, n_window, debit_window / credit_window AS out_in_ratio
FROM rolled WHERE credit_window >= 1000 AND debit_window / credit_window >= 0.8""")
