"""Named queries: one function per job, each taking ``(spark, tables_dir)``.

``tables_dir`` holds the landed Parquet tables (``account_snapshot``, ``movements``,
``case_outcomes``, ``risk_scores``). Each function builds a lazy plan over whole
tables and returns its DataFrame; jobs that write tables put them in a fresh folder
under ``spark.checkpoint.dir`` (see :mod:`mulescope.session`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mulescope.operators import (cases, cleaning, drift, evaluation, explain, features, labels, ledger,
                                 models, prepare, quality, reports)
from mulescope.session import materialize, run_dir
from mulescope.sources.tables import (ACCOUNT_SNAPSHOT, CASE_OUTCOMES, MOVEMENTS, RISK_SCORES,
                                      read_table, write_table)


# Core preprocessing chain -------------------------------------------------------------

def raw_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ACCOUNT_SNAPSHOT)


def raw_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, MOVEMENTS)


def clean_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One cleaned row per account key, earliest line first."""
    return cleaning.clean_accounts(raw_accounts(spark, tables_dir))


def clean_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed ledger of the movements of known accounts."""
    keys = cleaning.account_keys(raw_accounts(spark, tables_dir))
    return cleaning.clean_transactions(raw_movements(spark, tables_dir), keys)


def account_aggregates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-account ledger summary."""
    return ledger.account_aggregates(clean_transactions(spark, tables_dir))


def account_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every account with its ledger summary."""
    return ledger.account_master(clean_accounts(spark, tables_dir),
                                 account_aggregates(spark, tables_dir))


def monthly_account_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money in and out per account and month."""
    return ledger.monthly_account_flows(clean_transactions(spark, tables_dir))


def raw_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CASE_OUTCOMES)


def raw_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, RISK_SCORES)


def known_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.account_keys(raw_accounts(spark, tables_dir))


# Data quality --------------------------------------------------------------------------

def validate_account_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schema and value violations of the raw account export."""
    return quality.validate_account_export(raw_accounts(spark, tables_dir))


def validate_movement_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schema and value violations of the raw movement export."""
    return quality.validate_movement_export(raw_movements(spark, tables_dir),
                                            known_keys(spark, tables_dir))


def quarantine_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw movement lines the cleaning drops, with the reason, written next to the cleaned ledger."""
    out = run_dir(spark, "ledger")
    write_table(clean_transactions(spark, tables_dir), f"{out}/transactions")
    quarantine = quality.quarantine_movements(raw_movements(spark, tables_dir), known_keys(spark, tables_dir))
    return spark.read.parquet(write_table(quarantine, f"{out}/quarantine"))


def duplicate_movement_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reloaded and double-posted lines per extract file."""
    return quality.duplicate_movement_report(raw_movements(spark, tables_dir))


def extract_lateness_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late movements arrive per daily extract."""
    return quality.extract_lateness_profile(raw_movements(spark, tables_dir))


def profile_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact profile of the master's numeric columns."""
    return quality.profile_columns(account_master(spark, tables_dir))


def approx_profile_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-pass sketch profile of the master's numeric columns."""
    return quality.approx_profile_columns(account_master(spark, tables_dir))


# Labels, splits and the legacy score ----------------------------------------------------

def latest_case_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One label per account from its latest decided case."""
    return labels.latest_case_label(raw_cases(spark, tables_dir))


def split_stratified(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reproducible 60/20/20 split within each class, with 5 folds."""
    return labels.split_stratified(latest_case_label(spark, tables_dir))


def split_by_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split labeled accounts by decision time."""
    return labels.split_by_time(latest_case_label(spark, tables_dir))


def class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label counts and shares, overall and per residence country."""
    return labels.class_balance(latest_case_label(spark, tables_dir),
                                clean_accounts(spark, tables_dir))


def score_asof_case(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy score of each labeled account just before its deciding case opened."""
    return labels.score_asof_case(latest_case_label(spark, tables_dir),
                                  raw_scores(spark, tables_dir))


def _scored_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return score_asof_case(spark, tables_dir).where(F.col("score").isNotNull())


def confusion_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts of the legacy score at threshold 0.5."""
    return evaluation.confusion_metrics(_scored_labels(spark, tables_dir), 0.5)


def auc_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC area and average precision of the legacy score."""
    return evaluation.empty_safe_auc(_scored_labels(spark, tables_dir))


def pr_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision and recall of the legacy score at every threshold."""
    return evaluation.pr_curve(_scored_labels(spark, tables_dir))


def lift_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lift and capture of the legacy score by decile."""
    return evaluation.lift_table(_scored_labels(spark, tables_dir))


def capacity_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest legacy-score threshold whose alerts fit 200 reviews."""
    return evaluation.capacity_threshold(labels.current_scores(raw_scores(spark, tables_dir)), 200)


def review_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 200 accounts with the highest current legacy score."""
    return evaluation.review_queue(labels.current_scores(raw_scores(spark, tables_dir)), 200)


def legacy_score_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC area of each monthly legacy-score run on outcomes decided after it."""
    lab = latest_case_label(spark, tables_dir).select("cuenta", "label", "decided_at")
    s = labels.distinct_scores(raw_scores(spark, tables_dir))
    rows = (s.join(lab, "cuenta").where(F.col("decided_at") > F.col("scored_at"))
             .withColumn("month", F.date_format("scored_at", "yyyy-MM")))
    m = evaluation.auc_metrics(rows, partition_by=["model_version", "month"])
    return m.select("model_version", "month", "n", "n_pos", "roc_auc")


# Features ------------------------------------------------------------------------------

def account_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Onboarding features per account."""
    return features.account_features(clean_accounts(spark, tables_dir))


def transaction_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger behaviour features per account up to the as-of date."""
    return features.transaction_features(clean_transactions(spark, tables_dir))


def rolling_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing 7/30/90-day activity for every ledger row."""
    return features.rolling_features(clean_transactions(spark, tables_dir))


def recency_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days since the last movement, credit and debit."""
    return features.recency_features(clean_accounts(spark, tables_dir),
                                     clean_transactions(spark, tables_dir))


def inter_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap statistics between consecutive movements."""
    return features.inter_arrival(clean_transactions(spark, tables_dir))


def burstiness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Burstiness of each account's activity."""
    return features.burstiness(clean_transactions(spark, tables_dir))


def rapid_pass_through(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account-days where credits of 1000 or more leave again (80 percent) within 3 days."""
    return features.rapid_pass_through(clean_transactions(spark, tables_dir))


def feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One leakage-free model feature row per account."""
    return features.feature_table(clean_accounts(spark, tables_dir),
                                  clean_transactions(spark, tables_dir))


def device_sharing_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Handsets shared by several accounts, with their mule counts."""
    return features.device_sharing_groups(clean_accounts(spark, tables_dir),
                                          latest_case_label(spark, tables_dir))


# Reports and drift ---------------------------------------------------------------------

def category_month_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and flows rolled up from category by month to the grand total."""
    return reports.category_month_rollup(clean_transactions(spark, tables_dir))


def segment_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mule rate by holder type and age band, with subtotals."""
    acc = clean_accounts(spark, tables_dir).withColumn("age_band", features.age_band(F.col("age_years")))
    return reports.segment_cube(acc, latest_case_label(spark, tables_dir))


def top_accounts_by_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's ten largest accounts by gross volume."""
    return reports.top_accounts_by_volume(clean_transactions(spark, tables_dir), 10)


def top_uncategorized_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most frequent uncategorised descriptions."""
    return reports.top_uncategorized_descriptions(clean_transactions(spark, tables_dir), 100)


def approx_unique_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch estimate of distinct descriptions per account."""
    return reports.approx_unique_descriptions(clean_transactions(spark, tables_dir))


def approx_amount_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch percentiles of amounts per category and month."""
    return reports.approx_amount_percentiles(clean_transactions(spark, tables_dir))


def distribution_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly distributions of amounts and categories on shared bins."""
    return reports.distribution_by_period(clean_transactions(spark, tables_dir))


def drift_ks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KS drift of amounts per quarter against 2024Q1."""
    return drift.drift_ks(clean_transactions(spark, tables_dir), "2024Q1")


def drift_psi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PSI drift of amounts per quarter against 2024Q1."""
    return drift.drift_psi(clean_transactions(spark, tables_dir), "2024Q1")


def drift_chi2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chi-square drift of category and product mix per quarter against 2024Q1."""
    return drift.drift_chi2(clean_transactions(spark, tables_dir), "2024Q1")


def feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drift of account features per quarter against 2024Q1; the features are written as a table."""
    quarterly = write_table(drift.quarterly_features(clean_transactions(spark, tables_dir)), run_dir(spark, "quarterly_features"))
    return drift.feature_drift(spark.read.parquet(quarterly), "2024Q1")


def score_drift_psi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PSI of each legacy-score run against its version's first month."""
    return drift.score_drift_psi(raw_scores(spark, tables_dir))


# Preparation -----------------------------------------------------------------------------

def impute_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Master inputs with nulls filled from statistics of the training accounts."""
    master = account_master(spark, tables_dir)
    train = split_stratified(spark, tables_dir).where(F.col("split") == "train").select("cuenta")
    fills = prepare.fit_imputer(master.join(train, "cuenta", "left_semi"))
    return prepare.impute(master, fills)


def encode_categoricals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency-ordered integer codes of categorical account fields."""
    return prepare.encode_categoricals(clean_accounts(spark, tables_dir))


def scale_zscore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardised numeric master columns."""
    return prepare.scale(account_master(spark, tables_dir), method="zscore")


def scale_minmax(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric master columns rescaled to [0, 1]."""
    return prepare.scale(account_master(spark, tables_dir), method="minmax")


# Case work -------------------------------------------------------------------------------

def open_case_dossier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a reviewer needs for every open case, written as a table."""
    dossier = cases.open_case_dossier(
        raw_cases(spark, tables_dir), raw_scores(spark, tables_dir), latest_case_label(spark, tables_dir),
        clean_accounts(spark, tables_dir), clean_transactions(spark, tables_dir))
    return spark.read.parquet(write_table(dossier, run_dir(spark, "open_case_dossier")))


def mule_detection_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money that left each confirmed mule before its case, and after the first alert."""
    return cases.mule_detection_delay(raw_cases(spark, tables_dir), raw_scores(spark, tables_dir),
                                      clean_transactions(spark, tables_dir))


def daily_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closing balance of every account and day with movements."""
    return cases.daily_balances(clean_accounts(spark, tables_dir), clean_transactions(spark, tables_dir))


# Models ----------------------------------------------------------------------------------

def training_set(spark: SparkSession, tables_dir: str, accounts: DataFrame | None = None) -> DataFrame:
    """Feature rows of labeled accounts with their label, split and fold.

    ``accounts`` is the feature table, if it is there already.
    """
    split = split_stratified(spark, tables_dir).select("cuenta", "label", "split", "fold")
    return (accounts or feature_table(spark, tables_dir)).join(split, "cuenta")


def case_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every decided case with its account's features from before it was opened, written as a table."""
    rows = features.case_features(clean_accounts(spark, tables_dir), clean_transactions(spark, tables_dir),
                                  labels.decided_cases(raw_cases(spark, tables_dir)))
    return spark.read.parquet(write_table(rows, run_dir(spark, "case_training_set")))


def compare_with_legacy_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A new model and the legacy score on the same cases, all opened after the model's training."""
    from mulescope.plans.comparison import compare_with_legacy_score as compare
    return compare(case_training_set(spark, tables_dir), raw_scores(spark, tables_dir))


def audit_score_fairness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """False alerts and recall of the model by age, holder type, residence and nationality.

    Every case is scored by a model that never saw its account.
    """
    folds = split_stratified(spark, tables_dir).select("cuenta", "fold")
    cases = materialize(case_training_set(spark, tables_dir).join(folds, "cuenta"))
    nationality = clean_accounts(spark, tables_dir).select("cuenta", "pais_de_nacionalidad_titular")
    scored = cases.join(models.out_of_fold_scores(cases), "case_id").join(nationality, "cuenta", "left")
    return evaluation.error_rates_by_group(
        scored, ("age_band", "tipo_de_persona_titular", "pais_residencia_ok", "pais_de_nacionalidad_titular"))


def _train(spark: SparkSession, tables_dir: str, kind: str, name: str, accounts: DataFrame | None = None):
    training = materialize(training_set(spark, tables_dir, accounts))
    return models.train_and_report(training, kind, run_dir(spark, name)) + (training,)


def train_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic-regression mule classifier: quality per split."""
    return _train(spark, tables_dir, "logistic", "train_logistic")[0]


def train_decision_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decision-tree mule classifier: quality per split."""
    return _train(spark, tables_dir, "decision_tree", "train_decision_tree")[0]


def train_gbt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gradient-boosted-trees mule classifier: quality per split."""
    return _train(spark, tables_dir, "gbt", "train_gbt")[0]


def cross_validate_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC area per model kind on five stratified folds of the non-test accounts.

    The mean of every kind and the best one are written as ``model_choice`` beside the folds.
    """
    out = run_dir(spark, "cross_validation")
    folds = spark.read.parquet(write_table(
        models.cross_validate(materialize(training_set(spark, tables_dir))), f"{out}/folds"))
    write_table(models.rank_kinds(folds), f"{out}/model_choice")
    return folds


def select_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pick the model kind by cross-validation, refit and save it, and judge it on the test accounts."""
    return models.select_model(materialize(training_set(spark, tables_dir)), run_dir(spark, "selected_model"))


def _scored_logistic(spark: SparkSession, tables_dir: str, accounts: DataFrame | None = None):
    accounts = accounts or materialize(feature_table(spark, tables_dir))
    metrics, model, numeric, text, training = _train(spark, tables_dir, "logistic", "score_accounts", accounts)
    scores = models.score(model, accounts, numeric).select("cuenta", "score")
    return model, numeric, text, training, accounts, scores


def score_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mule risk score for every account from the saved and reloaded logistic model."""
    out = run_dir(spark, "account_scores")
    scores = _scored_logistic(spark, tables_dir)[5]
    scores.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def explain_linear(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-input log-odds contributions of each account's logistic score."""
    model, numeric, text, training, accounts, _ = _scored_logistic(spark, tables_dir)
    names = models.feature_names(model, training, numeric)
    out = run_dir(spark, "explain_linear")
    explain.explain_linear(model, numeric, names, training, accounts).write.parquet(out)
    return spark.read.parquet(out)


def _gbt_explained(spark: SparkSession, tables_dir: str, accounts: DataFrame | None = None):
    path = run_dir(spark, "train_gbt")
    accounts = accounts or materialize(feature_table(spark, tables_dir))
    training = materialize(training_set(spark, tables_dir, accounts))
    metrics, model, numeric, text = models.train_and_report(training, "gbt", path)
    names = models.feature_names(model, training, numeric)
    contrib = explain.explain_trees(spark, model, f"{path}/model", numeric, names, accounts)
    return model, names, contrib


def explain_trees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact tree SHAP contributions of each account's boosted-trees margin."""
    contrib = _gbt_explained(spark, tables_dir)[2]
    out = run_dir(spark, "explain_trees")
    contrib.write.parquet(out)
    return spark.read.parquet(out)


def global_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inputs ranked by mean absolute contribution for the logistic and boosted models."""
    accounts = materialize(feature_table(spark, tables_dir))
    model, numeric, text, training, _, _ = _scored_logistic(spark, tables_dir, accounts)
    names = models.feature_names(model, training, numeric)
    linear = explain.explain_linear(model, numeric, names, training, accounts)
    coef = models.coefficient_table(model, names).select(
        "feature", F.abs("coefficient").alias("model_importance"))
    gbt_model, gbt_names, trees = _gbt_explained(spark, tables_dir, accounts)
    imp = models.importance_table(gbt_model, gbt_names).select(
        "feature", F.col("importance").alias("model_importance"))
    return explain.global_importance({"logistic": linear, "gbt": trees},
                                     {"logistic": coef, "gbt": imp})


def decision_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split conditions on each account's path through the decision tree."""
    path = run_dir(spark, "train_decision_tree")
    accounts = materialize(feature_table(spark, tables_dir))
    training = materialize(training_set(spark, tables_dir, accounts))
    metrics, model, numeric, text = models.train_and_report(training, "decision_tree", path, {"maxDepth": 5})
    names = models.feature_names(model, training, numeric)
    return explain.decision_paths(spark, model, f"{path}/model", numeric, names, accounts)


def explained_review_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 200 accounts by model score with their three strongest risk reasons."""
    model, numeric, text, training, accounts, scores = _scored_logistic(spark, tables_dir)
    names = models.feature_names(model, training, numeric)
    # Only the queued accounts need explaining: a distributed top-k, then their inputs.
    queued = scores.orderBy(F.col("score").desc(), F.col("cuenta").asc()).limit(200).select("cuenta")
    contrib = explain.explain_linear(model, numeric, names, training,
                                     accounts.join(queued, "cuenta", "left_semi"))
    out = run_dir(spark, "explained_review_queue")
    explain.explained_review_queue(scores, contrib, 200).write.parquet(out)
    return spark.read.parquet(out)


# Whole preprocessing job ----------------------------------------------------------------

def preprocess_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the preprocessing job into a fresh folder and return its audit of row counts."""
    from mulescope.plans.preprocess import preprocess_run as run
    return run(spark, raw_accounts(spark, tables_dir), raw_movements(spark, tables_dir),
               run_dir(spark, "preprocess"))


def walk_forward_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarter-by-quarter replay of scoring, drift checks and retraining, over all decided cases."""
    from mulescope.plans.backtest import walk_forward_backtest as backtest
    return backtest(spark, materialize(clean_accounts(spark, tables_dir)),
                    clean_transactions(spark, tables_dir),
                    latest_case_label(spark, tables_dir))
