"""A small dirty export pair with expectations worked out by hand from the cleaning
rules. The account numbers, names and amounts are made up for the test."""

import datetime as dt
import os

import pytest

from mulescope.operators import cleaning, ledger
from mulescope.plans.preprocess import preprocess_folder, preprocess_run
from mulescope.sources.landing import land_exports, read_landing

ACCOUNTS_CSV = """CUENTA;TIPO_DE_PERSONA_TIULAR;FECHA_DE_NACIMIENTO;PAIS_DE_NACIMIENTO;PAIS_DE_NACIONALIDAD_TITULAR;PAIS_RESIDENCIA_OK;PROVINCIA_OK;TIPO_DE_DOCUMENTO;OS;SALDO_31/12/2025
001;FISICA;19851231;ESPAÑA;ESPAÑA;ESPAÑA;  LA   RIOJA ;NF-DNI;No Info;100.50
002;FISICA;20120102;NA;n/a;ESPAÑA;MADRID;NIE;iOS;1,5
001;FISICA;19700101;PERU;PERU;ESPAÑA;SORIA;NIE;iOS;999
003;FISICA;20120103;ESPAÑA;ESPAÑA;ESPAÑA;-;N/A;Android;-20
004;FISICA;19900230;ESPAÑA;ESPAÑA;ESPAÑA;LUGO;NIF-DNI;?;0
004;FISICA;19900230;ESPAÑA;ESPAÑA;ESPAÑA;LUGO;NIF-DNI;?;0
"""

# The fourth description is deliberately garbled (UTF-8 read as Windows-1252).
MOVEMENTS_CSV = """CUENTA;FECOPER;FECVALOR;EFECBRUTO;INDCARABO;DESMOVEFEC
001;20251201;20251201;1000;+;TRANSFERENCIA NOMINA
001;20251202;bad;400;-;Bizum enviado
001;20251202;bad;400;-;Bizum  enviado
001;20251211;20251211;-50;+;SUSCRIPCIÃ“N FONDOS
002;20251230;;30;?;COMISIÓN
002;20260102;;10;-;
003;20251301;;5;+;INTERESES
003;20251201;;abc;+;INTERESES
999;20251201;;70;+;BIZUM
"""

EXPECTED = {
    "pais_de_nacimiento": ["ESPAÑA", None, "ESPAÑA", "ESPAÑA"],
    "provincia_ok": ["LA RIOJA", "MADRID", None, "LUGO"],
    "tipo_de_documento": ["NIF-DNI", "NIE", "N/A", "NIF-DNI"],
    "os": [None, "iOS", "Android", None],
    "balance_2025_12_31": [100.5, None, -20.0, 0.0],
    "age_years": [40.0, 14.0, None, None],
    "n_transactions": [4, 2, 0, 0],
    "n_credits": [2, 0, 0, 0],
    "n_debits": [2, 1, 0, 0],
    "total_credit": [1050.0, 0.0, 0.0, 0.0],
    "total_debit": [-800.0, -10.0, 0.0, 0.0],
    "gross_volume": [1850.0, 40.0, 0.0, 0.0],
    "mean_abs_amount": [462.5, 20.0, None, None],
    "max_abs_amount": [1000.0, 30.0, None, None],
    "first_tx_date": [dt.date(2025, 12, 1), dt.date(2025, 12, 30), None, None],
    "last_tx_date": [dt.date(2025, 12, 11), dt.date(2026, 1, 2), None, None],
    "n_unique_descriptions": [3, 1, 0, 0],
    "net_flow": [250.0, -10.0, 0.0, 0.0],
    "tx_window_days": [10, 3, None, None],
    "days_since_last_tx": [20, -2, None, None],
    "n_tx_bizum": [2, 0, 0, 0],
    "n_tx_transfer": [1, 0, 0, 0],
    "n_tx_investment": [1, 0, 0, 0],
    "n_tx_other": [0, 2, 0, 0],
    "n_tx_fee": [0, 0, 0, 0],
}


def test_preprocess_from_raw_files(spark, tmp_path):
    (tmp_path / "mulas.csv").write_text(ACCOUNTS_CSV, encoding="utf-8")
    # Made up for the test: a record with more fields than the header and one with fewer.
    extra = "001" + ";x" * 12 + "\n002;20251203\n"
    (tmp_path / "movimientos.csv").write_text(MOVEMENTS_CSV.rstrip("\n") + "\n" + extra, encoding="utf-8")
    out = tmp_path / "out"
    audit = {r.stage: (r.rows_in, r.rows_out) for r in preprocess_folder(spark, str(tmp_path), str(out)).collect()}
    assert audit["transactions_orphans"] == (10, 9) and audit["write_master"] == (4, 4)
    assert [r.source_line for r in spark.read.parquet(str(out / "malformed")).collect()] == [11]


def test_landing_keeps_short_records_and_sets_long_ones_aside(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "movs_20250101_001.csv").write_text('A;B;C\n1;2;3\n4;5\n6;7;8;9\n"x;y";"a""b";\n', encoding="utf-8")
    table = f"file://{tmp_path}/landed"
    report = land_exports(spark, f"file://{tmp_path}/in", table, ["A", "B", "C"])
    assert (report["rows_landed"], report["malformed"]) == (3, 1)
    rows = read_landing(spark, table, ["A", "B", "C"]).orderBy("source_line").collect()
    assert [tuple(row)[:3] + (row.source_line,) for row in rows] == [
        ("1", "2", "3", 2), ("4", "5", None, 3), ("x;y", 'a"b', None, 5)]
