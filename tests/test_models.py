import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from mulescope import jobs
from mulescope.operators import explain, models
from mulescope.session import materialize, run_dir


@pytest.fixture(scope="module")
def training(spark, sf001):
    return materialize(jobs.training_set(spark, sf001))


@pytest.fixture(scope="module")
def accounts(spark, sf001):
    return materialize(jobs.feature_table(spark, sf001))


def test_training_set_is_labeled_accounts(spark, sf001, training):
    labels = jobs.latest_case_label(spark, sf001)
    accounts = jobs.clean_accounts(spark, sf001)
    expected = labels.join(accounts, "cuenta", "left_semi").count()
    assert training.count() == expected
    assert {r.split for r in training.select("split").distinct().collect()} <= {"train", "validation", "test"}


@pytest.mark.parametrize("kind", ["logistic", "decision_tree", "gbt"])
def test_reloaded_model_scores_identically(spark, training, kind):
    model, numeric, _ = models.fit(training, kind)
    path = run_dir(spark, f"test_{kind}")
    model.write().overwrite().save(path)
    again = PipelineModel.load(path)
    a = {r.cuenta: r.score for r in models.score(model, training, numeric).collect()}
    b = {r.cuenta: r.score for r in models.score(again, training, numeric).collect()}
    assert a == b
    assert all(0.0 <= v <= 1.0 for v in a.values())
    metrics = models.split_metrics(models.score(again, training, numeric))
    assert [r.split for r in metrics.orderBy("split").collect()] == ["test", "train", "validation"]


def test_linear_contributions_add_up(spark, training, accounts):
    model, numeric, _ = models.fit(training, "logistic")
    names = models.feature_names(model, training, numeric)
    contrib = explain.explain_linear(model, numeric, names, training, accounts)
    sums = (contrib.groupBy("cuenta").agg(F.sum("contribution").alias("s"), F.first("base_value").alias("b"),
                                          F.first("margin").alias("m")).collect())
    bases = {round(r.b, 9) for r in sums}
    assert len(bases) == 1
    for r in sums:
        assert r.b + r.s == pytest.approx(r.m, rel=1e-6, abs=1e-9)
    scores = {r.cuenta: r.score for r in models.score(model, accounts, numeric).collect()}
    for r in sums:
        assert 1 / (1 + np.exp(-r.m)) == pytest.approx(scores[r.cuenta], rel=1e-9)


def test_tree_shap_adds_up_and_ignores_unused_inputs(spark, training, accounts):
    path = run_dir(spark, "test_gbt_shap")
    _, model, numeric, text = models.train_and_report(training, "gbt", path)
    names = models.feature_names(model, training, numeric)
    contrib = explain.explain_trees(spark, model, f"{path}/model", numeric, names, accounts)
    rows = contrib.groupBy("cuenta").agg(F.sum("contribution").alias("s"), F.first("base_value").alias("b"),
                                         F.first("margin").alias("m")).collect()
    raw = {r.cuenta: float(r.rawPrediction[1]) for r in
           model.transform(models.as_model_input(accounts, numeric)).select("cuenta", "rawPrediction").collect()}
    assert len({round(r.b, 9) for r in rows}) == 1
    for r in rows:
        assert r.b + r.s == pytest.approx(r.m, rel=1e-6, abs=1e-9)
        assert r.m == pytest.approx(raw[r.cuenta], rel=1e-9, abs=1e-12)
    trees, _ = explain.read_tree_nodes(spark, f"{path}/model")
    used = {int(f) for t in trees for f in t["feature"] if f >= 0}
    unused = [n for i, n in enumerate(names) if i not in used]
    if unused:
        assert contrib.where(F.col("feature").isin(unused) & (F.col("contribution") != 0)).count() == 0


def test_tree_shap_matches_brute_force_shapley():
    # Exact Shapley values of a small tree by enumerating coalitions (path-dependent
    # conditional expectations), against the fast recursion.
    import itertools
    import math
    # Input 0 is split on twice on one path; input 2 has categories.
    tree = {"left": np.array([1, 3, 7, -1, 5, -1, -1, -1, -1]), "right": np.array([2, 4, 8, -1, 6, -1, -1, -1, -1]),
            "feature": np.array([0, 1, 2, -1, 0, -1, -1, -1, -1]),
            "threshold": np.array([0.5, 0.5, 0, 0, 0.1, 0, 0, 0, 0]),
            "value": np.array([0.0, 0.0, 0.0, 1.0, 0.0, -2.0, 5.0, 3.0, 0.5]),
            "cover": np.array([10.0, 6.0, 4.0, 2.0, 4.0, 1.0, 3.0, 3.0, 1.0]),
            "categories": [None, None, {1.0, 2.0}, *[None] * 6]}

    def goes_left(node, x):
        value, categories = x[tree["feature"][node]], tree["categories"][node]
        return value <= tree["threshold"][node] if categories is None else value in categories

    def expect(node, x, known):
        if tree["left"][node] < 0:
            return tree["value"][node]
        f = tree["feature"][node]
        l, r = tree["left"][node], tree["right"][node]
        if f in known:
            return expect(l if goes_left(node, x) else r, x, known)
        c = tree["cover"]
        return (c[l] * expect(l, x, known) + c[r] * expect(r, x, known)) / c[node]

    rows = np.array([[0.2, 0.9, 0.0], [0.05, 0.9, 1.0], [0.7, 0.1, 2.0], [0.7, 0.1, 0.0]])
    values, predictions = explain.tree_shap(tree, rows)
    n = 3
    for x, phi, prediction in zip(rows, values, predictions):
        assert prediction == expect(0, x, {0, 1, 2})
        for i in range(n):
            others = [j for j in range(n) if j != i]
            exact = 0.0
            for k in range(n):
                for s in itertools.combinations(others, k):
                    w = math.factorial(k) * math.factorial(n - k - 1) / math.factorial(n)
                    exact += w * (expect(0, x, set(s) | {i}) - expect(0, x, set(s)))
            assert phi[i] == pytest.approx(exact, abs=1e-12)


def test_decision_paths_hold(spark, training, accounts):
    path = run_dir(spark, "test_paths")
    _, model, numeric, _ = models.train_and_report(training, "decision_tree", path)
    names = models.feature_names(model, training, numeric)
    steps = explain.decision_paths(spark, model, f"{path}/model", numeric, names, accounts).collect()
    inputs = {r.cuenta: dict(zip(names, r.features.toArray())) for r in
              model.transform(models.as_model_input(accounts, numeric)).select("cuenta", "features").collect()}
    scores = {r.cuenta: r.score for r in models.score(model, accounts, numeric).collect()}
    numbers = {}
    for r in steps:
        numbers.setdefault(r.cuenta, []).append(r.step)
        assert r.leaf_probability == pytest.approx(scores[r.cuenta], rel=1e-12)
        condition = r.condition if r.went_left else r.condition.removeprefix("NOT (").removesuffix(")")
        rest, value = condition.removeprefix(r.feature), inputs[r.cuenta][r.feature]
        if rest.startswith(" <= "):
            assert (value <= float(rest[4:])) == r.went_left
        else:
            assert (value in map(float, rest[5:-1].split(", "))) == r.went_left
    assert numbers.keys() == inputs.keys()
    assert all(sorted(n) == list(range(1, len(n) + 1)) for n in numbers.values())
