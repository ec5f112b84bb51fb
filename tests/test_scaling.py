"""Scaling learned from training units, and its use on readings that were never scaled."""

import pytest
from pyspark.sql import functions as F

from fleetlife.operators.scaling import SCALED_COLUMNS, learn_scaling, scaled_columns
from fleetlife.plans import queries


def test_constant_and_missing_values(spark):
    rows = spark.createDataFrame([(0.1, 1.0, None), (0.1, 3.0, None), (0.1, float("nan"), None)], "a double, b double, c double")
    columns = scaled_columns(learn_scaling(rows, ["a", "b", "c"]))
    assert [tuple(r) for r in rows.select(*columns.values()).collect()] == [(0.0, -1.0, None), (0.0, 1.0, None), (0.0, None, None)]


def test_training_rows_have_mean_0_and_deviation_1(spark, small_dir):
    scaled = queries.scale_raw_telemetry(spark, small_dir)
    raw = spark.read.parquet(f"{small_dir}/raw_cycles.parquet")
    assert scaled.count() == raw.count()
    units = {r["split"]: r["n"] for r in scaled.groupBy("split").agg(F.countDistinct("unit").alias("n")).collect()}
    assert units["test"] == -(-(units["test"] + units["train"]) // 4)
    assert scaled.where("(unit is null) != (split is null)").count() == 0
    train = scaled.where("split = 'train'")
    figures = train.agg(*(F.struct(F.avg(c), F.stddev_pop(c)) for c in SCALED_COLUMNS)).first()
    for mean, deviation in figures:
        assert mean == pytest.approx(0, abs=1e-9)
        assert deviation == 0 or deviation == pytest.approx(1)
