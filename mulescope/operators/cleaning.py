"""Cleaning the raw account and movement exports into typed tables.

Both cleaners are row-wise projections of built-in functions (no Python), so
they scale with the scan. Accounts end in one keyed aggregation for keep-first
deduplication; movements end in a semi-join against the account keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mulescope.functions.parse import (DEFAULT_AS_OF, age_in_years, parse_compact_date,
                                       parse_number)
from mulescope.functions.text import (categorize_description, normalize_whitespace,
                                      null_placeholders, repair_mojibake)

# Export headers that do not lower-case into the clean name (the first is a typo in
# the export; the balance header has two spellings).
ACCOUNT_HEADER_RENAMES = {
    "TIPO_DE_PERSONA_TIULAR": "tipo_de_persona_titular",
    "SALDO_31/12/2025": "balance_2025_12_31",
    "SALDO_31_12_2025": "balance_2025_12_31",
}

ACCOUNT_TEXT_COLUMNS = ("cuenta", "dato_persona_titular", "tipo_de_persona_titular",
                        "pais_de_nacimiento", "pais_de_nacionalidad_titular",
                        "pais_residencia_ok", "provincia_ok", "tipo_de_documento", "os",
                        "device_name", "device_brand", "device_model")
ACCOUNT_PLACEHOLDER_COLUMNS = ("pais_de_nacimiento", "pais_de_nacionalidad_titular",
                               "pais_residencia_ok", "provincia_ok", "os", "device_name",
                               "device_brand", "device_model")
ACCOUNT_REQUIRED = ("cuenta", "fecha_de_nacimiento", "pais_de_nacimiento",
                    "pais_de_nacionalidad_titular", "pais_residencia_ok", "provincia_ok",
                    "tipo_de_documento", "balance_2025_12_31")
ACCOUNT_COLUMNS = ("cuenta", "dato_persona_titular", "tipo_de_persona_titular",
                   "fecha_de_nacimiento", "pais_de_nacimiento", "pais_de_nacionalidad_titular",
                   "pais_residencia_ok", "provincia_ok", "tipo_de_documento", "os",
                   "device_name", "device_brand", "device_model", "balance_2025_12_31")
DOCUMENT_RECODES = {"NF-DNI": "NIF-DNI"}

TX_TEXT_COLUMNS = ("cuenta", "indcarabo", "desmovefec", "tipoper", "observac", "tipprod")
TX_REQUIRED = ("cuenta", "fecoper", "fecvalor", "efecbruto", "indcarabo", "desmovefec")
TX_COLUMNS = ("cuenta", "fecoper", "fecvalor", "efecbruto", "indcarabo", "desmovefec",
              "tipoper", "observac", "tipprod")

# Columns that order rows as they appeared in the exports ("file order").
FILE_ORDER = ("source_file", "source_line")


class MissingColumnsError(ValueError):
    """A required export column is absent."""


def normalize_headers(df: DataFrame, renames: dict[str, str] | None = None) -> DataFrame:
    """Strip and lower-case column names, after exact renames; ``/`` becomes ``_``."""
    renames = renames or {}
    names = []
    for name in df.columns:
        stripped = name.strip()
        new = renames.get(stripped, stripped)
        names.append(new.lower().replace("/", "_"))
    return df.toDF(*names)


def require_columns(df: DataFrame, required) -> None:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"required columns missing: {missing}")


def _present(df: DataFrame, columns) -> list[str]:
    return [c for c in columns if c in df.columns]


def clean_account_key(col: Column) -> Column:
    """An account key as the cleaners store it: whitespace-normalised."""
    return normalize_whitespace(col)


def clean_transaction_key(col: Column) -> Column:
    """A ledger account key: whitespace-normalised, then encoding-repaired."""
    return repair_mojibake(normalize_whitespace(col))


def clean_text(col: Column) -> Column:
    """Movement text, whitespace-normalised and encoding-repaired.

    The rules are applied to an array of one value. Spark keeps such functions out of the code
    that it generates for a whole stage, which six text columns would make too long for the
    JVM to compile.
    """
    return F.transform(F.transform(F.array(col), normalize_whitespace), repair_mojibake)[0]


def typed_accounts(raw: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Row-wise cleaning of the account export, before deduplication."""
    df = normalize_headers(raw, ACCOUNT_HEADER_RENAMES)
    require_columns(df, ACCOUNT_REQUIRED)
    cols = {c: normalize_whitespace(F.col(c)) for c in _present(df, ACCOUNT_TEXT_COLUMNS)}
    df = df.withColumns(cols)
    recode = F.col("tipo_de_documento")
    for old, new in DOCUMENT_RECODES.items():
        recode = F.when(recode == old, F.lit(new)).otherwise(recode)
    df = df.withColumns({
        "tipo_de_documento": recode,
        **{c: null_placeholders(F.col(c)) for c in _present(df, ACCOUNT_PLACEHOLDER_COLUMNS)},
        "fecha_de_nacimiento": parse_compact_date(F.col("fecha_de_nacimiento")),
        "balance_2025_12_31": parse_number(F.col("balance_2025_12_31")),
    })
    return df.withColumn("age_years", age_in_years(F.col("fecha_de_nacimiento"), as_of))


def keep_first(df: DataFrame, key: str, order_by=FILE_ORDER) -> DataFrame:
    """One row per ``key`` (null is one key): the row that sorts first by ``order_by``.

    Expressed as ``min(struct(order..., payload...))`` per key, an ordinary aggregate
    with map-side partial aggregation, so a key repeated on many lines is reduced
    before the shuffle and no ranking window (with its full sort) is needed.
    """
    payload = [c for c in df.columns if c != key and c not in order_by]
    first = F.min(F.struct(*[F.col(c) for c in order_by], *[F.col(c) for c in payload]))
    out = df.groupBy(key).agg(first.alias("_first"))
    return out.select(key, *[F.col(f"_first.{c}").alias(c) for c in df.columns if c != key]) \
              .select(*df.columns)


def clean_accounts(raw: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                   order_by=FILE_ORDER) -> DataFrame:
    """One typed, cleaned row per account key, the earliest in file order.

    Columns: the cleaned export columns (extra columns pass through), then
    ``age_years``. Exact repeats collapse with the rest of their key.
    """
    typed = typed_accounts(raw, as_of)
    known = _present(typed, ACCOUNT_COLUMNS)
    extra = [c for c in typed.columns if c not in known and c != "age_years"]
    typed = typed.select(*known, *extra, "age_years")
    return keep_first(typed, "cuenta", order_by)


def account_keys(raw_accounts: DataFrame) -> DataFrame:
    """Distinct cleaned account keys of the account export (null is a key)."""
    df = normalize_headers(raw_accounts, ACCOUNT_HEADER_RENAMES)
    require_columns(df, ("cuenta",))
    return df.select(clean_account_key(F.col("cuenta")).alias("cuenta")).distinct()


def typed_transactions(raw: DataFrame) -> DataFrame:
    """Row-wise cleaning of the movement export: text, dates, amount, sign, category."""
    df = normalize_headers(raw)
    require_columns(df, TX_REQUIRED)
    df = df.withColumns({
        **{c: clean_text(F.col(c)) for c in _present(df, TX_TEXT_COLUMNS)},
        "fecoper": parse_compact_date(F.col("fecoper")),
        "fecvalor": parse_compact_date(F.col("fecvalor")),
        "efecbruto": parse_number(F.col("efecbruto")),
    })
    sign = (F.when(F.col("indcarabo") == "+", F.lit(1))
             .when(F.col("indcarabo") == "-", F.lit(-1)).otherwise(F.lit(0)))
    known = _present(df, TX_COLUMNS)
    extra = [c for c in df.columns if c not in known]
    # Upper-case the description once; the keyword rules test it many times.
    df = df.withColumn("_desc_upper", F.upper(F.coalesce(F.col("desmovefec"), F.lit(""))))
    return df.select(
        *known, *extra,
        # + 0.0 turns a zero debit's -0.0 into 0.0.
        (sign.cast("double") * F.abs(F.col("efecbruto")) + F.lit(0.0)).alias("signed_amount"),
        (sign == 1).alias("is_credit"),
        (sign == -1).alias("is_debit"),
        categorize_description(F.col("_desc_upper"), upper_cased=True).alias("tx_category"),
    )


def known_account_rows(tx: DataFrame, keys: DataFrame | None) -> DataFrame:
    """Keep ledger rows whose key is a known account (null matches null).

    A left-semi join: adaptive execution broadcasts the key set when its runtime size
    is under the broadcast limit and otherwise sort-merges, splitting a hot account's
    partition (skew join). ``None`` keeps every row.
    """
    if keys is None:
        return tx
    k = keys.select(F.col("cuenta").alias("_known"))
    return tx.join(k, tx["cuenta"].eqNullSafe(k["_known"]), "left_semi")


def drop_incomplete(tx: DataFrame) -> DataFrame:
    """Drop rows without an operation date or an amount; a missing value date is kept."""
    return tx.where(F.col("fecoper").isNotNull() & F.col("efecbruto").isNotNull())


def clean_transactions(raw: DataFrame, known_keys: DataFrame | None = None) -> DataFrame:
    """Typed ledger of known accounts. Repeated lines all stay (no deduplication)."""
    return drop_incomplete(known_account_rows(typed_transactions(raw), known_keys))


# Expected-result SQL (DuckDB dialect) stating what the cleaners return, over the raw tables
# registered as views named ``account_snapshot`` and ``movements``. Tests compare the
# Spark operators with it.

def _sql_whitespace(expr: str) -> str:
    ws = ("[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
          "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+")
    return f"trim(regexp_replace({expr}, '{ws}', ' ', 'g'), ' ')"


def _sql_placeholder(expr: str) -> str:
    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in sorted(
        ("", "no info", "noinfo", "n/a", "na", "none", "null", "nan", "-", "?")))
    return f"CASE WHEN lower({expr}) IN ({tokens}) THEN NULL ELSE {expr} END"


def _sql_date(expr: str) -> str:
    parsed = f"try_strptime({expr}, '%Y%m%d')::DATE"
    return (f"CASE WHEN regexp_full_match({expr}, '[0-9]{{8}}') AND year({parsed}) "
            f"BETWEEN 1678 AND 2261 THEN {parsed} END")


def _sql_number(expr: str) -> str:
    return (f"CASE WHEN regexp_full_match({expr}, "
            f"'\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*') "
            f"THEN TRY_CAST(trim({expr}, ' \\t\\n\\r') AS DOUBLE) END")


def _sql_mojibake(expr: str) -> str:
    from mulescope.functions.text import CP1252_HIGH
    byte_map = {ch: b for b in range(0x80, 0xA0)
                for ch in [bytes([b]).decode("cp1252", errors="ignore")] if ch}
    cases = " ".join(f"WHEN '{ch}' THEN {b}" for ch, b in byte_map.items())
    allowed = "\\x00-\\x7F\\x{A0}-\\x{FF}" + "".join(f"\\x{{{ord(c):X}}}" for c in CP1252_HIGH)
    hexed = (f"array_to_string(list_transform(string_split({expr}, ''), lambda c: "
             f"printf('%02X', CASE c {cases} ELSE ord(c) END)), '')")
    decoded = f"try(decode(unhex({hexed})))"
    return (f"CASE WHEN {expr} = '' THEN {expr} WHEN regexp_full_match({expr}, '[{allowed}]*') "
            f"AND {decoded} IS NOT NULL THEN {decoded} ELSE {expr} END")


def _sql_category(expr: str) -> str:
    from mulescope.functions.text import CATEGORY_RULES
    u = f"upper(coalesce({expr}, ''))"
    whens = " ".join(
        "WHEN " + " OR ".join(f"contains({u}, '{kw}')" for kw in kws) + f" THEN '{name}'"
        for name, kws in CATEGORY_RULES)
    return f"CASE {whens} ELSE 'other' END"


CLEAN_ACCOUNTS_CTE = f"""
acc_ws AS (
  SELECT {_sql_whitespace('CUENTA')} AS cuenta,
         {_sql_whitespace('DATO_PERSONA_TITULAR')} AS dato_persona_titular,
         {_sql_whitespace('TIPO_DE_PERSONA_TIULAR')} AS tipo_de_persona_titular,
         FECHA_DE_NACIMIENTO AS fecha_raw,
         {_sql_whitespace('PAIS_DE_NACIMIENTO')} AS pais_de_nacimiento,
         {_sql_whitespace('PAIS_DE_NACIONALIDAD_TITULAR')} AS pais_de_nacionalidad_titular,
         {_sql_whitespace('PAIS_RESIDENCIA_OK')} AS pais_residencia_ok,
         {_sql_whitespace('PROVINCIA_OK')} AS provincia_ok,
         {_sql_whitespace('TIPO_DE_DOCUMENTO')} AS tipo_de_documento,
         {_sql_whitespace('OS')} AS os,
         {_sql_whitespace('DEVICE_NAME')} AS device_name,
         {_sql_whitespace('DEVICE_BRAND')} AS device_brand,
         {_sql_whitespace('DEVICE_MODEL')} AS device_model,
         SALDO_31_12_2025 AS saldo_raw, source_file, source_line
  FROM account_snapshot),
acc_typed AS (
  SELECT cuenta, dato_persona_titular, tipo_de_persona_titular,
         {_sql_date('fecha_raw')} AS fecha_de_nacimiento,
         {_sql_placeholder('pais_de_nacimiento')} AS pais_de_nacimiento,
         {_sql_placeholder('pais_de_nacionalidad_titular')} AS pais_de_nacionalidad_titular,
         {_sql_placeholder('pais_residencia_ok')} AS pais_residencia_ok,
         {_sql_placeholder('provincia_ok')} AS provincia_ok,
         CASE WHEN tipo_de_documento = 'NF-DNI' THEN 'NIF-DNI' ELSE tipo_de_documento END
           AS tipo_de_documento,
         {_sql_placeholder('os')} AS os,
         {_sql_placeholder('device_name')} AS device_name,
         {_sql_placeholder('device_brand')} AS device_brand,
         {_sql_placeholder('device_model')} AS device_model,
         {_sql_number('saldo_raw')} AS balance_2025_12_31,
         source_file, source_line
  FROM acc_ws),
clean_accounts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, CASE WHEN round(datediff('day', fecha_de_nacimiento, DATE '2025-12-31')
                              / 365.25, 2) BETWEEN 14 AND 110
                   THEN round(datediff('day', fecha_de_nacimiento, DATE '2025-12-31')
                              / 365.25, 2) END AS age_years,
           row_number() OVER (PARTITION BY cuenta ORDER BY source_file, source_line) AS rn
    FROM acc_typed) WHERE rn = 1)"""

CLEAN_TRANSACTIONS_CTE = f"""
tx_ws AS (
  SELECT {_sql_whitespace('CUENTA')} AS cuenta, FECOPER AS fecoper_raw,
         FECVALOR AS fecvalor_raw, EFECBRUTO AS efecbruto_raw,
         {_sql_whitespace('INDCARABO')} AS indcarabo,
         {_sql_whitespace('DESMOVEFEC')} AS desmovefec,
         {_sql_whitespace('TIPOPER')} AS tipoper,
         {_sql_whitespace('OBSERVAC')} AS observac,
         {_sql_whitespace('TIPPROD')} AS tipprod, source_file, source_line
  FROM movements),
tx_fixed AS (
  SELECT {_sql_mojibake('cuenta')} AS cuenta, {_sql_date('fecoper_raw')} AS fecoper,
         {_sql_date('fecvalor_raw')} AS fecvalor, {_sql_number('efecbruto_raw')} AS efecbruto,
         {_sql_mojibake('indcarabo')} AS indcarabo, {_sql_mojibake('desmovefec')} AS desmovefec,
         {_sql_mojibake('tipoper')} AS tipoper, {_sql_mojibake('observac')} AS observac,
         {_sql_mojibake('tipprod')} AS tipprod, source_file, source_line
  FROM tx_ws),
clean_transactions AS (
  SELECT cuenta, fecoper, fecvalor, efecbruto, indcarabo, desmovefec, tipoper, observac,
         tipprod, source_file, source_line,
         (CASE indcarabo WHEN '+' THEN 1 WHEN '-' THEN -1 ELSE 0 END) * abs(efecbruto) + 0.0
           AS signed_amount,
         coalesce(indcarabo = '+', false) AS is_credit,
         coalesce(indcarabo = '-', false) AS is_debit,
         {_sql_category('desmovefec')} AS tx_category
  FROM tx_fixed t
  WHERE EXISTS (SELECT 1 FROM (SELECT DISTINCT {_sql_whitespace('CUENTA')} AS k
                               FROM account_snapshot) a
                WHERE a.k IS NOT DISTINCT FROM t.cuenta)
    AND fecoper IS NOT NULL AND efecbruto IS NOT NULL)"""

CLEAN_ACCOUNTS_SQL = f"WITH {CLEAN_ACCOUNTS_CTE}\nSELECT * FROM clean_accounts"
CLEAN_TRANSACTIONS_SQL = f"WITH {CLEAN_TRANSACTIONS_CTE}\nSELECT * FROM clean_transactions"
