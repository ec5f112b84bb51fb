"""The forest's splits and sums, against numpy and known functions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlife.operators import fit_forest_rul, forest, raw_prediction
from fleetlife.sources.models import load_model, save_model


def steps(spark, scale=1.0, n=3000):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(n, 2))
    y = scale * (np.where(x[:, 0] > 0.5, 40, 0) + np.where(x[:, 1] > -0.2, 7, 0))
    return spark.createDataFrame([(*map(float, r), float(v)) for r, v in zip(x, y)], "a double, b double, y double")


def test_sums_of_all_partitions_give_the_best_split(spark):
    df = steps(spark).repartition(3)
    cuts = [np.array([-1.0, 0.0, 0.5, 1.0]), np.array([-0.2, 0.3])]
    blocks = forest.binned(df, ["a", "b"], "y", cuts, block=400).cache()
    root = dict(first=0, depth=0, child=np.zeros(1, np.int64), feature=np.zeros(1, np.int64), cut=np.full(1, 255, np.uint8))
    found = forest.best_splits(forest.level_sums(blocks, [root] * 4, 2, 5, 1, False), 2, 5).collect()
    assert sorted(r.tree for r in found) == [0, 1, 2, 3]
    assert len({r.n for r in found}) > 1 and all(2700 < r.n < 3300 for r in found)  # every tree draws its own rows
    assert {(r.feature, r.cut) for r in found} == {(0, 2)}
    for r in found:
        assert 0 < r.gain < r.squares / r.n - (r.s / r.n) ** 2
    blocks.unpersist()


def test_fractional_labels_split_like_whole_ones(spark):
    whole, part = (fit_forest_rul(steps(spark, scale), ["a", "b"], "y", trees=3, max_depth=3) for scale in (1.0, 0.37))
    probe = steps(spark)
    for model, scale in ((whole, 1.0), (part, 0.37)):
        errors = [abs(r._raw - scale * r.y) for r in raw_prediction(probe, model).collect()]
        assert np.median(errors) < 1e-6 and np.mean(errors) < 2 * scale


def test_only_one_of_two_siblings_is_summed(spark):
    blocks = forest.binned(steps(spark).repartition(3), ["a", "b"], "y", [np.linspace(-2, 2, 15)] * 2, block=400).cache()
    for tree in forest.grow(blocks, 3, 2, 16, 3, 1, groups=2):
        inner = np.flatnonzero(tree["child"] != np.arange(len(tree["child"])))
        left = tree["child"][inner]
        assert len(inner) >= 3
        for figure in tree["stats"].T[:3]:
            assert np.array_equal(figure[left] + figure[left + 1], figure[inner])
    halves = dict(first=1, depth=1, child=np.array([1, 1, 2]), feature=np.zeros(3, np.int64), cut=np.array([7, 255, 255], np.uint8))
    both, one = (forest.level_sums(blocks, [halves | more], 2, 16, 1, False).collect() for more in ({}, {"small": np.array([1])}))
    assert [np.frombuffer(r.totals).reshape(3, 2)[:, 1].tolist() for r in both] == [np.frombuffer(r.totals).tolist() for r in one]
    blocks.unpersist()


def test_many_rows_at_a_time_predict_like_the_saved_model(spark, tmp_path):
    rows = steps(spark, 0.37)
    model = fit_forest_rul(rows, ["a", "b"], "y", trees=5, max_depth=7)
    assert model.stages[-1].by_bins
    save_model(model, str(tmp_path / "forest"))
    rows = rows.union(spark.createDataFrame([(None, 1.0, 0.0), (float("inf"), -1e9, 0.0)], rows.schema))
    now, later = (raw_prediction(rows, m).collect() for m in (model, load_model(spark, str(tmp_path / "forest"))))
    assert now == later and now[-2]._raw is None


def test_sums_do_not_depend_on_the_order_of_partial_ones(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(forest, "stored", lambda df, purpose, stored=forest.stored: kept.append(stored(df, purpose)) or kept[-1])
    fit_forest_rul(steps(spark, 0.37), ["a", "b"], "y", trees=1, max_depth=1)
    labels = np.concatenate([np.frombuffer(r.labels) for r in kept[0].collect()])
    orders = [labels, labels[::-1], np.sort(labels)]
    assert len({float(np.cumsum(x)[-1]) for x in orders}) == 1 and len(set(labels % 1)) > 2


@pytest.mark.parametrize("features, nodes", [(1, 1), (4, 2), (5, 3), (5, 40)])
def test_sums_by_feature_node_and_bin(features, nodes):
    rng = np.random.default_rng(8)
    x, node, value = rng.integers(0, 32, (500, features)).astype(np.uint8), rng.integers(0, nodes, 500), rng.integers(-9, 9, 500).astype(float)
    wanted = np.zeros((features, nodes, 32))
    for f in range(features):
        np.add.at(wanted[f], (node, x[:, f]), value)
    assert np.array_equal(forest.feature_sums(x, node, value, nodes, 32), wanted.reshape(features, -1))


def test_rows_are_predicted_once_however_often_the_value_is_used(spark):
    rows = steps(spark)
    scored = raw_prediction(rows, fit_forest_rul(rows, ["a", "b"], "y", trees=2, max_depth=2)).where("_raw is not null")
    plan = scored.agg(F.sum("_raw"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("predict(") == 1


def test_thresholds_keep_every_one_of_few_values():
    assert forest.cut_points(np.array([3.0] * 98 + [1.0, 2.0, np.nan]), 32).tolist() == [1.0, 2.0]
    assert len(forest.cut_points(np.arange(1000.0), 32)) == 31
    assert forest.cut_points(np.array([5.0, 5.0]), 32).tolist() == []


def test_forest_refuses_missing_labels_and_empty_tables(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, None)], "a double, y double")
    for rows in (df, df.where("a > 5")):
        with pytest.raises(ValueError, match="label"):
            fit_forest_rul(rows, ["a"], "y", trees=2)
    only = df.where("a = 1")
    assert raw_prediction(only, fit_forest_rul(only, ["a"], "y", trees=2)).first()._raw == 2.0
