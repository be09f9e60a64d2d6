"""Model-input preparation with exact, documented statistics: imputation, categorical
codes and scaling.

Statistics are fitted in one aggregation over a long ``(feature, value)`` table and
joined back as a small per-feature table, so any number of columns costs one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mulescope.operators.ordered import exact_quantiles

IMPUTE_MEDIAN = ("age_years", "balance_2025_12_31", "mean_abs_amount", "days_since_last_tx")
IMPUTE_MODE = ("os", "device_brand")
ENCODE_COLUMNS = ("os", "device_brand", "tipo_de_documento", "pais_residencia_ok",
                  "tipo_de_persona_titular")
SCALE_COLUMNS = ("balance_2025_12_31", "age_years", "n_transactions", "gross_volume",
                 "net_flow", "days_since_last_tx")


def long_table(df: DataFrame, columns, key: str = "cuenta", as_double: bool = True) -> DataFrame:
    """(key, feature, value) rows for the named columns."""
    cast = "double" if as_double else "string"
    return df.select(key, F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast(cast).alias("value")) for c in columns
    ])).alias("fv")).select(key, "fv.feature", "fv.value")


def fit_imputer(fit_rows: DataFrame, median_cols=IMPUTE_MEDIAN, mode_cols=IMPUTE_MODE, mean_cols=()) -> DataFrame:
    """One row of fill values: exact medians (mean of the two middle values when even), modes
    (most frequent non-null value, ties to the smallest) and means. A column without any value
    in ``fit_rows`` has null."""
    fills = fit_rows.agg(F.lit(1).alias("_k"), *[F.avg(F.col(c).cast("double")).alias(f"_fill_{c}") for c in mean_cols])
    if median_cols:
        med = exact_quantiles(long_table(fit_rows, median_cols), "value", [0.5], ["feature"])
        med_row = med.groupBy().pivot("feature", list(median_cols)).agg(F.first("quantile"))
        fills = fills.join(med_row.select(F.lit(1).alias("_k"), *[F.col(c).alias(f"_fill_{c}") for c in median_cols]), "_k")
    if mode_cols:
        modes = (long_table(fit_rows, mode_cols, as_double=False).where(F.col("value").isNotNull())
                 .groupBy("feature", "value").agg(F.count(F.lit(1)).alias("c"))
                 .groupBy("feature").agg(F.min(F.struct((-F.col("c")).alias("nc"), "value")).alias("m")))
        mode_row = modes.groupBy().pivot("feature", list(mode_cols)).agg(F.first("m.value"))
        fills = fills.join(mode_row.select(F.lit(1).alias("_k"), *[F.col(c).alias(f"_fill_{c}") for c in mode_cols]), "_k")
    return fills.drop("_k")


def impute(df: DataFrame, fills: DataFrame, median_cols=IMPUTE_MEDIAN, mode_cols=IMPUTE_MODE, key: str = "cuenta",
           mean_cols=(), constants: dict | None = None) -> DataFrame:
    """Replace nulls with the fitted values and flag them in ``<column>_missing``.

    ``constants`` maps further columns to a value of your own, which needs no fitting. The
    fitted values are one small row; they are attached as literals."""
    row = fills.first()
    numbers, constants = [*median_cols, *mean_cols], constants or {}
    filled = [F.coalesce(F.col(c).cast("double"), F.lit(row[f"_fill_{c}"]).cast("double")).alias(c) for c in numbers]
    filled += [F.coalesce(F.col(c), F.lit(row[f"_fill_{c}"]).cast("string")).alias(c) for c in mode_cols]
    filled += [F.coalesce(F.col(c), F.lit(value).cast(df.schema[c].dataType)).alias(c) for c, value in constants.items()]
    flags = [F.col(c).isNull().alias(f"{c}_missing") for c in [*numbers, *mode_cols, *constants]]
    return df.select(key, *filled, *flags)


def encode_categoricals(df: DataFrame, columns=ENCODE_COLUMNS, key: str = "cuenta") -> DataFrame:
    """Integer codes per categorical column: values by falling frequency (ties by value),
    coded 0, 1, ...; null gets ``n_levels``, the one extra one-hot slot."""
    long = long_table(df, columns, key, as_double=False)
    levels = (long.where(F.col("value").isNotNull()).groupBy("feature", "value")
                  .agg(F.count(F.lit(1)).alias("c")))
    # Ranked within each feature over its distinct values only.
    w = Window.partitionBy("feature").orderBy(F.col("c").desc(), F.col("value").asc())
    coded = levels.select("feature", "value", (F.row_number().over(w) - 1).alias("code"))
    n_levels = levels.groupBy("feature").agg(F.count(F.lit(1)).alias("n_levels"))
    out = (long.join(coded, ["feature", "value"], "left")
               .join(F.broadcast(n_levels), "feature", "left")
               .withColumn("n_levels", F.coalesce("n_levels", F.lit(0))))
    return out.select(key, "feature", "value",
                      F.coalesce("code", "n_levels").cast("int").alias("code"),
                      F.col("n_levels").cast("int"))


def scale(df: DataFrame, columns=SCALE_COLUMNS, method: str = "zscore",
          key: str = "cuenta", fit_rows: DataFrame | None = None) -> DataFrame:
    """Per feature, ``(x - mean) / sample sd`` (0 when sd is 0 or undefined) or
    ``(x - min) / (max - min)`` (0.5 when max = min or undefined); null stays null.

    The statistics come from ``fit_rows``, such as the training rows, or else from ``df`` itself.
    With other rows, min-max values can lie outside 0 to 1."""
    long = long_table(df, columns, key)
    fitted = long if fit_rows is None else long_table(fit_rows, columns, key)
    stats = fitted.groupBy("feature").agg(F.avg("value").alias("_mean"), F.stddev_samp("value").alias("_sd"),
                                        F.min("value").alias("_min"), F.max("value").alias("_max"))
    j = long.join(F.broadcast(stats), "feature", "left")
    v = F.col("value")
    if method == "zscore":
        ok = F.col("_sd").isNotNull() & (F.col("_sd") != 0)
        scaled = F.when(v.isNull(), None).when(ok, (v - F.col("_mean")) / F.col("_sd")).otherwise(0.0)
    elif method == "minmax":
        span = F.col("_max") - F.col("_min")
        scaled = F.when(v.isNull(), None).when(span != 0, (v - F.col("_min")) / span).otherwise(0.5)
    else:
        raise ValueError(f"unknown scaling method {method!r}")
    return j.select(key, "feature", "value", scaled.cast("double").alias("scaled"))


# Expected-result SQL (DuckDB dialect), over the raw tables as views.
def _prepare_sqls() -> dict[str, str]:
    from mulescope.operators.cleaning import CLEAN_ACCOUNTS_CTE
    from mulescope.operators.labels import LATEST_CASE_LABEL_CTE
    from mulescope.operators.ledger import ACCOUNT_MASTER_SQL
    out = {}
    med = ", ".join(f"quantile_cont({c}, 0.5) FILTER (WHERE is_train) AS f_{c}" for c in IMPUTE_MEDIAN)
    mode = ", ".join(
        f"(SELECT {c} FROM fit WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1) AS f_{c}"
        for c in IMPUTE_MODE)
    filled = ", ".join(f"coalesce({c}::DOUBLE, f_{c}) AS {c}" for c in IMPUTE_MEDIAN)
    filled_m = ", ".join(f"coalesce({c}, f_{c}) AS {c}" for c in IMPUTE_MODE)
    flags = ", ".join(f"{c} IS NULL AS {c}_missing" for c in IMPUTE_MEDIAN + IMPUTE_MODE)
    out["impute_features"] = f"""WITH master AS ({ACCOUNT_MASTER_SQL}),
{LATEST_CASE_LABEL_CTE},
ranked AS (
  SELECT cuenta, row_number() OVER (PARTITION BY label ORDER BY md5('42:' || cuenta), cuenta) - 1 AS i,
         count(*) OVER (PARTITION BY label) AS n
  FROM latest_case_label),
split AS (SELECT cuenta, CASE WHEN i < floor(0.6 * n) THEN 'train' WHEN i < floor(0.8 * n)
          THEN 'validation' ELSE 'test' END AS split FROM ranked),
tagged AS (SELECT m.*, s.split = 'train' AND s.split IS NOT NULL AS is_train
           FROM master m LEFT JOIN split s ON s.cuenta = m.cuenta),
fit AS (SELECT * FROM tagged WHERE is_train),
fills AS (SELECT {med}, {mode} FROM tagged)
SELECT cuenta, {filled}, {filled_m}, {flags} FROM tagged, fills"""
    unions = " UNION ALL ".join(f"SELECT cuenta, '{c}' AS feature, {c} AS value FROM clean_accounts"
                                for c in ENCODE_COLUMNS)
    out["encode_categoricals"] = f"""WITH {CLEAN_ACCOUNTS_CTE},
long AS ({unions}),
levels AS (SELECT feature, value, row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, value) - 1 AS code
           FROM long WHERE value IS NOT NULL GROUP BY feature, value),
n AS (SELECT feature, count(*) AS n_levels FROM levels GROUP BY feature)
SELECT l.cuenta, l.feature, l.value, coalesce(v.code, coalesce(n.n_levels, 0))::INT AS code,
       coalesce(n.n_levels, 0)::INT AS n_levels
FROM long l LEFT JOIN levels v ON v.feature = l.feature AND v.value = l.value
LEFT JOIN n ON n.feature = l.feature"""
    sunions = " UNION ALL ".join(f"SELECT cuenta, '{c}' AS feature, {c}::DOUBLE AS value FROM master"
                                 for c in SCALE_COLUMNS)
    base = f"""WITH master AS ({ACCOUNT_MASTER_SQL}),
long AS ({sunions}),
st AS (SELECT feature, avg(value) AS mu, stddev_samp(value) AS sd, min(value) AS lo, max(value) AS hi
       FROM long GROUP BY feature)"""
    out["scale_zscore"] = base + """
SELECT cuenta, feature, value, CASE WHEN value IS NULL THEN NULL WHEN sd IS NULL OR sd = 0 THEN 0.0
       ELSE (value - mu) / sd END AS scaled FROM long JOIN st USING (feature)"""
    out["scale_minmax"] = base + """
SELECT cuenta, feature, value, CASE WHEN value IS NULL THEN NULL WHEN hi = lo THEN 0.5
       ELSE (value - lo) / (hi - lo) END AS scaled FROM long JOIN st USING (feature)"""
    return out


PREPARE_SQL = _prepare_sqls()
IMPUTE_FEATURES_SQL = PREPARE_SQL["impute_features"]
ENCODE_CATEGORICALS_SQL = PREPARE_SQL["encode_categoricals"]
SCALE_ZSCORE_SQL = PREPARE_SQL["scale_zscore"]
SCALE_MINMAX_SQL = PREPARE_SQL["scale_minmax"]
