"""Walk-forward backtest: replay history quarter by quarter as the model would have
lived it.

For each quarter ``q`` (in order), with ``as_of`` the day before ``q`` starts:

1. accounts whose label was decided during ``q`` are scored with the current model and
   the quarter's ROC area and average precision are recorded;
2. the population stability index of all accounts' scores, from the ledger up to ``as_of``,
   against the scores when the model was trained is recorded; when it exceeds ``psi_limit``
   (or no model exists yet), a new model is trained for the next quarters on accounts decided
   in the trailing ``train_quarters`` quarters before ``q``.

A decided account is learned from and judged by its features as of the day before its case was
opened, so what a case brings about, such as a blocked account, never counts.

The loop runs over a handful of quarters on the driver; every step inside is a
distributed Spark job, and only model parameters and one metrics row per quarter reach
the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mulescope.functions.parse import age_in_years
from mulescope.operators import features, models
from mulescope.operators.drift import psi_by_period
from mulescope.operators.evaluation import empty_safe_auc
from mulescope.session import materialize, store

RESULT_SCHEMA = ("quarter string, as_of date, model_as_of date, retrained boolean, n_train bigint, "
                 "n_eval bigint, n_pos bigint, roc_auc double, pr_auc double, score_psi double")


def quarter_start(year: int, q: int) -> dt.date:
    return dt.date(year, 3 * (q - 1) + 1, 1)


def shift_quarters(day: dt.date, n: int) -> dt.date:
    """The first day of the quarter ``n`` quarters after (or before) ``day``'s quarter."""
    index = day.year * 4 + (day.month - 1) // 3 + n
    return quarter_start(index // 4, index % 4 + 1)


def quarters_between(first: dt.date, last: dt.date) -> list[tuple[int, int]]:
    out, y, q = [], first.year, (first.month - 1) // 3 + 1
    while quarter_start(y, q) <= last:
        out.append((y, q))
        y, q = (y + 1, 1) if q == 4 else (y, q + 1)
    return out


def features_as_of(accounts: DataFrame, tx: DataFrame, as_of: dt.date, days: DataFrame | None = None) -> DataFrame:
    """The feature table as it could have been built on ``as_of``.

    ``days`` are the ledger's totals per account and day, if they are there already.

    Ages are those of that day. The balance is known for one later day only, so it is left
    out (0 for every account).
    """
    then = (accounts.withColumn("age_years", age_in_years(F.col("fecha_de_nacimiento"), as_of))
            .withColumn("balance_2025_12_31", F.lit(0.0)))
    return features.features_from_days(then, days or features.active_days(tx), as_of)


def _score_psi(baseline: DataFrame, current: DataFrame) -> float | None:
    long = (baseline.select(F.lit("score").alias("g"), F.lit("base").alias("period"), F.col("score").alias("value"))
            .unionByName(current.select(F.lit("score").alias("g"), F.lit("now").alias("period"),
                                        F.col("score").alias("value"))))
    baselines = long.sparkSession.createDataFrame([("score", "base")], "g string, base string")
    row = psi_by_period(long, "g", baselines).where(F.col("period") == "now").first()
    return None if row is None else float(row["psi"])


def walk_forward_backtest(spark: SparkSession, accounts: DataFrame, tx: DataFrame,
                          labels: DataFrame, train_quarters: int = 4, psi_limit: float = 0.1,
                          kind: str = "logistic") -> DataFrame:
    """One row per quarter from the first decided label to the last (see the module description).

    Every label is evaluated in exactly one quarter; no label gives no rows. ``score_psi`` is the
    drift measured before any retraining, null while there is no model.
    """
    labels = materialize(labels.where("decided_at is not null")
                         .select("case_id", "cuenta", "label", "opened_at", "decided_at"))
    # The ledger is read once; every quarter and case is answered from its totals per day.
    days = store(features.active_days(tx), "active_days")
    cases = materialize(features.case_features_from_days(accounts, days, labels))
    first, last = labels.agg(F.min("decided_at").cast("date"), F.max("decided_at").cast("date")).first()
    if first is None:
        return spark.createDataFrame([], RESULT_SCHEMA)
    results = []
    model = numeric = None
    model_as_of = None
    train_scores = None
    n_train = 0
    for year, q in quarters_between(first, last):
        start = quarter_start(year, q)
        as_of = start - dt.timedelta(days=1)
        end = shift_quarters(start, 1)
        feats = materialize(features_as_of(accounts, tx, as_of, days))
        retrained = False
        psi = None
        if model is not None:
            now_scores = models.score(model, feats, numeric).select("cuenta", "score")
            psi = _score_psi(train_scores, now_scores)
        if model is None or (psi is not None and psi > psi_limit):
            window_start = shift_quarters(start, -train_quarters)
            train_labels = cases.where((F.col("decided_at") >= F.lit(window_start))
                                       & (F.col("decided_at") < F.lit(start)))
            training = models.case_examples(train_labels)
            classes = training.select("label").distinct().count()
            if classes == 2:
                model, numeric, _ = models.fit(training, kind)
                model_as_of = as_of
                n_train = training.count()
                train_scores = materialize(models.score(model, feats, numeric).select("cuenta", "score"))
                retrained = True
        decided_now = (F.col("decided_at") >= F.lit(start)) & (F.col("decided_at") < F.lit(end))
        if model is not None:
            m = empty_safe_auc(models.score(model, cases.where(decided_now), numeric)).first()
        else:
            evaluated = labels.where(decided_now)
            m = {"n": evaluated.count(), "n_pos": evaluated.where("label = 1").count(),
                 "roc_auc": None, "pr_auc": None}
        results.append((f"{year}Q{q}", as_of, model_as_of, retrained, n_train, int(m["n"]),
                        int(m["n_pos"]), m["roc_auc"], m["pr_auc"], psi))
    return spark.createDataFrame(results, RESULT_SCHEMA)
