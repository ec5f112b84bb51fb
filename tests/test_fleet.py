import pytest
from pyspark.sql import functions as F

from fleetlife import constants as K
from fleetlife.operators import (
    MissingFeaturesError, dedupe_telemetry, latest_reading, list_units, prediction_view,
    reading_at, require_features, unit_history, unit_summary,
)
from fleetlife.plans import jobs
from helpers import telemetry


@pytest.fixture
def cycles(spark):
    # unit 1: cycles 1, 2 (sent twice, the later copy changed), 4; unit 2: 1, 3; one null unit
    return telemetry(spark, [(1, 1, 0, 0.1), (1, 2, 5, 0.2), (1, 2, 9, 0.9), (1, 4, 3, 0.4),
                             (2, 1, 1, 1.0), (2, 3, 2, 2.0), (None, 5, 4, 0.0)])


def test_reading_at_earliest_copy_and_absent_cycles(spark, cycles):
    requests = spark.createDataFrame([(10, 1, 2), (11, 1, 3), (12, 9, 1), (13, 1, 2), (14, 2, None)],
                                     "request_id bigint, unit bigint, cycle bigint")
    out = {r.request_id: r for r in reading_at(cycles, requests).collect()}
    assert sorted(out) == [10, 13]
    assert out[10].sensor_2 == pytest.approx(0.2)


def test_dedupe_keeps_first_received_and_is_idempotent(spark, cycles):
    once = dedupe_telemetry(cycles)
    assert once.count() == 5
    assert once.where("unit = 1 and cycle = 2").first().sensor_2 == pytest.approx(0.2)
    assert sorted(map(tuple, dedupe_telemetry(once).collect())) == sorted(map(tuple, once.collect()))


def test_latest_reading_and_summary(spark, cycles):
    latest = {r.unit: r.cycle for r in latest_reading(cycles).collect()}
    assert latest == {1: 4, 2: 3}
    summary = {r.unit: (r.records, r.first_cycle, r.last_cycle) for r in unit_summary(cycles).collect()}
    assert summary == {1: (4, 1, 4), 2: (2, 1, 3)}
    assert [r.unit for r in list_units(cycles).collect()] == [1, 2]


def test_unit_history_order(spark, cycles):
    units = spark.createDataFrame([(1,), (1,), (7,)], "unit bigint")
    rows = [(r.unit, r.cycle, r.sensor_2) for r in unit_history(cycles, units).collect()]
    assert [(u, c) for u, c, _ in rows] == [(1, 1), (1, 2), (1, 2), (1, 4)]
    assert rows[1][2] == pytest.approx(0.2)


def test_require_features_names_every_absent_one_in_order(spark, cycles):
    partial = cycles.drop("sensor_21", "sensor_2")
    with pytest.raises(MissingFeaturesError) as err:
        require_features(partial)
    assert err.value.missing == ["sensor_2", "sensor_21"]
    assert require_features(cycles) is cycles


def test_prediction_view_keeps_ids_that_exist(spark, cycles):
    scored = jobs.score_table(cycles)
    assert prediction_view(scored).columns == ["unit", "cycle", "predicted_rul"]
    assert prediction_view(scored.drop("unit")).columns == ["cycle", "predicted_rul"]
    bare = scored.drop("unit", "cycle")
    assert prediction_view(bare).columns == bare.columns


def test_score_table_keeps_every_column_and_row(spark, cycles):
    extra = cycles.withColumn("remarks", F.lit("  x, \"y\"\n"))
    scored = jobs.score_table(extra)
    assert scored.columns == extra.columns + ["predicted_rul", "prediction_source"]
    assert scored.count() == extra.count()
    assert {r.prediction_source for r in scored.collect()} == {K.SOURCE_HEURISTIC}


def test_assess_fills_unset_features(spark):
    rows = [(1, None, float("nan")), (2, 8.0, 8.0)]
    df = spark.createDataFrame(rows, "scenario_id bigint, op_setting_1 double, sensor_2 double")
    out = {r.scenario_id: r for r in jobs.assess_readings(df).collect()}
    assert out[1].predicted_rul == 125.0 and out[1].band == "healthy" and out[1].op_setting_1 == 0.0
    assert out[1].sensor_21 == 0.0
    assert out[2].predicted_rul == pytest.approx(125 * 2.718281828459045 ** -1.0, abs=0.05)


def test_history_and_series_accept_a_list_of_units(spark, cycles):
    from fleetlife.operators import sensor_series
    rows = [(r.unit, r.cycle) for r in unit_history(cycles, [2]).collect()]
    assert rows == [(2, 1), (2, 3)]
    series = sensor_series(cycles, sensors=["sensor_2"], units=[1])
    assert series.columns == ["unit", "cycle", "sensor_2"]
    assert [r.cycle for r in series.collect()] == [1, 2, 2, 4]
