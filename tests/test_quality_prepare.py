import pytest

from mulescope import jobs
from mulescope.operators import prepare


def test_quarantine_plus_ledger_is_everything(spark, sf001):
    raw = jobs.raw_movements(spark, sf001).count()
    assert jobs.quarantine_movements(spark, sf001).count() + jobs.clean_transactions(spark, sf001).count() == raw


def test_mean_and_constant_imputation(spark):
    rows = [("a", 1.0, None, None), ("b", 4.0, "x", 7), ("c", None, "y", None)]
    df = spark.createDataFrame(rows, "cuenta string, amount double, os string, days int")
    fills = prepare.fit_imputer(df.where("cuenta <> 'c'"), (), (), mean_cols=("amount",))
    out = prepare.impute(df, fills, (), (), mean_cols=("amount",), constants={"os": "unknown", "days": -1})
    assert out.schema["days"].dataType == df.schema["days"].dataType
    assert sorted(map(tuple, out.collect())) == [("a", 1.0, "unknown", -1, False, True, True), ("b", 4.0, "x", 7, False, False, False),
                                                 ("c", 2.5, "y", -1, True, False, True)]


@pytest.mark.parametrize("method,expected", [("zscore", {"a": -1.0, "b": 1.0, "c": 9.0, "d": None}),
                                             ("minmax", {"a": 0.0, "b": 1.0, "c": 5.0, "d": None})])
def test_scaling_fitted_on_chosen_rows(spark, method, expected):
    df = spark.createDataFrame([("a", 0.0), ("b", 2.0), ("c", 10.0), ("d", None)], "cuenta string, x double")
    chosen = df.where("cuenta in ('a', 'b')")
    scaled = {row.cuenta: row.scaled for row in prepare.scale(df, ["x"], method, fit_rows=chosen).collect()}
    spread = 2 ** 0.5 if method == "zscore" else 1.0  # the sample deviation of 0 and 2
    assert scaled == pytest.approx({k: v if v is None else v / spread for k, v in expected.items()})
    without = prepare.scale(df, ["x"], method, fit_rows=df.limit(0)).where("value is not null").collect()
    assert {row.scaled for row in without} == {0.0 if method == "zscore" else 0.5} and len(without) == 3
