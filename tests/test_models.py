import numpy as np
import pytest
from fleetlife.operators import models
from fleetlife.operators import models
from fleetlife.operators import (
    balanced_weights, classifier_terms, fit_failure_classifier, fit_forest_rul, fit_linear_rul,
    predict_failure, predict_rul,
)
from fleetlife.sources import load_model, save_model


def synthetic(spark, n=400, seed=0, constant=True):
    rng = np.random.default_rng(seed)
    X = rng.normal(size=(n, 3))
    y = 3.0 + X @ np.array([2.0, -1.0, 0.5]) + rng.normal(scale=0.3, size=n)
    rows = [(float(a), float(b), float(c), 1.0, float(t)) for (a, b, c), t in zip(X, y)]
    return spark.createDataFrame(rows, "x1 double, x2 double, x3 double, k double, y double"), X, y


def test_least_squares_matches_numpy_and_zeroes_constant_column(spark):
    df, X, y = synthetic(spark)
    model = fit_linear_rul(df, ["x1", "x2", "k", "x3"], "y")
    design = np.column_stack([X[:, 0], X[:, 1], np.ones(len(X)), X[:, 2], np.ones(len(X))])
    expected, *_ = np.linalg.lstsq(design, y, rcond=None)
    got = dict(model.terms())
    assert got["k"] == pytest.approx(0.0, abs=1e-9)
    assert got["x1"] == pytest.approx(expected[0], rel=1e-9)
    assert got["x3"] == pytest.approx(expected[3], rel=1e-9)
    pred = df.select(model.prediction().alias("p")).toPandas()["p"].to_numpy()
    assert np.allclose(pred, design @ expected, atol=1e-9)


def newton_logistic(X, y, s, iters=50):
    """Weighted logistic regression, L2 = 1/2 |w|^2 on coefficients, free intercept."""
    Z = np.column_stack([X, np.ones(len(X))])
    beta = np.zeros(Z.shape[1])
    pen = np.eye(Z.shape[1])
    pen[-1, -1] = 0.0
    for _ in range(iters):
        p = 1.0 / (1.0 + np.exp(-Z @ beta))
        grad = pen @ beta + Z.T @ (s * (p - y))
        hess = pen + Z.T @ (Z * (s * p * (1 - p))[:, None])
        beta -= np.linalg.solve(hess, grad)
    return beta


def test_balanced_logistic_matches_newton_solve(spark):
    rng = np.random.default_rng(1)
    X = rng.normal(size=(300, 3))
    y = (X[:, 0] - 0.5 * X[:, 1] + rng.normal(scale=0.8, size=300) > 1.2).astype(int)
    rows = [(float(a), float(b), float(c), int(t)) for (a, b, c), t in zip(X, y)]
    df = spark.createDataFrame(rows, "a double, b double, c double, label int")
    counts = {c: int((y == c).sum()) for c in (0, 1)}
    s = np.array([len(y) / (2.0 * counts[t]) for t in y])
    expected = newton_logistic(X, y, s)
    model = fit_failure_classifier(df, ["a", "b", "c"], "label")
    got = np.array([v for _, v in classifier_terms(model)])
    assert np.allclose(got, expected, rtol=1e-8, atol=1e-10)
    probs = predict_failure(df, model).select("probability", "flag").toPandas()
    expected_p = 1 / (1 + np.exp(-(np.column_stack([X, np.ones(300)]) @ expected)))
    assert np.allclose(probs["probability"], expected_p, atol=1e-9)
    assert ((probs["probability"] >= 0.5).astype(int) == probs["flag"]).all()


def test_constant_column_gets_zero_coefficient(spark):
    rows = [(float(i % 7), 0.0, 1 if i % 7 > 4 else 0) for i in range(70)]
    df = spark.createDataFrame(rows, "a double, zero double, label int")
    terms = dict(fit_failure_classifier(df, ["a", "zero"], "label").terms())
    assert terms["zero"] == pytest.approx(0.0, abs=1e-12)


def test_classifier_refuses_single_class(spark):
    df = spark.createDataFrame([(0.1, 0), (0.2, 0)], "a double, label int")
    with pytest.raises(ValueError):
        fit_failure_classifier(df, ["a"], "label")


def test_balanced_weights_sum_to_rows(spark):
    df = spark.createDataFrame([(0,)] * 9 + [(1,)] * 3, "label int")
    rows = {r.label: r for r in balanced_weights(df).collect()}
    assert rows[1].weight == pytest.approx(2.0) and rows[0].weight == pytest.approx(12 / 18)
    assert sum(r.weight * r.rows for r in rows.values()) == pytest.approx(12)


def test_missing_model_and_unreadable_model(spark, tmp_out):
    assert load_model(spark, f"{tmp_out}/nothing-here") is None
    bogus = f"{tmp_out}/bogus"
    spark.createDataFrame([(1,)], "a int").write.parquet(bogus)
    with pytest.raises(Exception):
        load_model(spark, bogus)


def test_model_prediction_is_null_when_a_feature_is_missing(spark):
    df, _, _ = synthetic(spark, n=50)
    model = fit_linear_rul(df, ["x1", "x2"], "y")
    probe = spark.createDataFrame([(1.0, None), (1.0, float("nan")), (1.0, 2.0)], "x1 double, x2 double")
    out = predict_rul(probe, model, features=["x1", "x2"]).collect()
    assert [r.predicted_rul is None for r in out] == [True, True, False]
    assert {r.prediction_source for r in out} == {"model"}


def test_large_training_tables_are_sorted_by_a_trees_leaves(spark):
    rng = np.random.default_rng(5)
    rows = [(float(a), float(b), float((a > 0) + 2 * (b > 0))) for a, b in rng.choice([-2, -1, 1, 2], (600, 2))]
    df = spark.createDataFrame(rows, "a double, b double, y double").repartition(2)
    parts = models.in_tree_order(df, ["a", "b"], "y", 2, 32).rdd.glom().collect()
    assert sorted(tuple(r) for part in parts for r in part) == sorted(rows)
    for part in parts:  # one run of rows for each of the four leaves
        assert 1 + sum(r.y != s.y for r, s in zip(part, part[1:])) == 4
    # The forest doesn't depend on how its input was laid out.
    fits = [models.fit_forest_rul(d, ["a", "b"], "y", trees=3, max_depth=3, tree_order_above=100) for d in (df, df.repartition(5))]
    assert fits[0].stages[-1].toDebugString.split("\n")[1:] == fits[1].stages[-1].toDebugString.split("\n")[1:]
