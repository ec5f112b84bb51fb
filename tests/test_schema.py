import math

import pytest
from pyspark.sql import functions as F

from fleetlife import constants as K
from fleetlife.operators import (
    assemble_features, complete_readings, drop_unused, features_by_exclusion, features_by_prefix,
    select_features, sensor_series_long,
)
from helpers import telemetry


def test_drop_unused_ignores_absent_names_and_drops_the_helper(spark):
    df = spark.createDataFrame([(1, 2, 0.5, 1.0, 7)], "unit bigint, cycle bigint, sensor_1 double, sensor_2 double, max_cycle bigint")
    assert drop_unused(df).columns == ["unit", "cycle", "sensor_2"]


def test_exclusion_is_case_insensitive_and_keeps_extras(spark):
    df = spark.createDataFrame([(1, 2, 3, 0.5, "x")], "UNIT bigint, Cycle bigint, rul bigint, sensor_2 double, note string")
    assert features_by_exclusion(df).columns == ["sensor_2", "note"]


def test_prefix_matches_the_start_only(spark):
    df = spark.createDataFrame([(1.0, 2.0, 3.0, 4.0)], "sensor_1 double, my_sensor_2 double, operational_setting_1 double, RUL double")
    assert features_by_prefix(df).columns == ["sensor_1", "operational_setting_1"]


def test_select_features_binds_by_name(spark):
    df = telemetry(spark, [(1, 1, 0, 0.5)])
    shuffled = df.select(*reversed(df.columns))
    assert select_features(shuffled).columns == list(K.FEATURES)


def test_assembled_vector_is_null_when_a_feature_is_missing(spark):
    df = telemetry(spark, [(1, 1, 0, 0.5), (1, 2, 1, 0.25)])
    df = df.withColumn("sensor_9", F.when(F.col("cycle") == 2, F.lit(float("nan"))).otherwise(F.col("sensor_9")))
    rows = {r.cycle: r.features for r in assemble_features(df).collect()}
    assert rows[1] == [0.5] * 16 and rows[2] is None


def test_completed_readings_fill_null_nan_and_absent_columns(spark):
    df = spark.createDataFrame([(1, None, float("nan"), 0.1234)], "scenario_id bigint, op_setting_1 double, sensor_2 double, sensor_3 double")
    row = complete_readings(df).select("scenario_id", *K.FEATURES).first()
    assert row.op_setting_1 == 0.0 and row.sensor_2 == 0.0 and row.sensor_3 == 0.1234 and row.sensor_21 == 0.0


def test_long_series_keeps_null_and_nan(spark):
    df = telemetry(spark, [(1, 1, 0, 0.5)]).withColumn("sensor_3", F.lit(None).cast("double")) \
        .withColumn("sensor_4", F.lit(float("nan")))
    rows = {r.sensor: r.value for r in sensor_series_long(df).collect()}
    assert rows["sensor_2"] == 0.5 and rows["sensor_3"] is None and math.isnan(rows["sensor_4"])
    assert len(rows) == 4
