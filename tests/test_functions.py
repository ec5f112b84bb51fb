import math

import pytest
from pyspark.sql import functions as F

from fleetlife import constants as K
from fleetlife import functions as fn
from fleetlife.operators import label_rul
from helpers import FEATURE_SCHEMA, reading, telemetry


def values(df, col):
    return [r[col] for r in df.collect()]


def one_column(spark, vals, type_="double"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(vals)], f"i int, x {type_}").orderBy("i")


def test_label_counts_cycles_not_rows(spark):
    df = telemetry(spark, [(1, 1, 0, 0.0), (1, 2, 1, 0.0), (1, 5, 2, 0.0)])
    assert values(label_rul(df).orderBy("cycle"), "rul") == [4, 3, 0]


def test_label_is_capped_at_125(spark):
    df = telemetry(spark, [(7, c, c, 0.0) for c in (1, 74, 75, 76, 200)])
    assert values(label_rul(df).orderBy("cycle"), "rul") == [125, 125, 125, 124, 0]


def test_label_null_ids_keep_row_with_null_label(spark):
    df = telemetry(spark, [(1, 3, 0, 0.0), (1, None, 1, 0.0), (None, 2, 2, 0.0), (None, 9, 3, 0.0)])
    out = {(r.unit, r.cycle): r.rul for r in label_rul(df).collect()}
    assert out == {(1, 3): 0, (1, None): None, (None, 2): None, (None, 9): None}


def test_label_replaces_existing_label_in_any_case(spark):
    df = telemetry(spark, [(1, 1, 0, 0.0), (1, 3, 1, 0.0)]).withColumn("RUL", F.lit(999))
    out = label_rul(df)
    assert [c for c in out.columns if c.lower() == "rul"] == ["rul"]
    assert sorted(values(out, "rul")) == [0, 2]


def test_failure_label_is_inclusive_on_uncapped_life(spark):
    df = one_column(spark, [29, 30, 31, None], "bigint")
    assert values(df.select(fn.label_failure("x").alias("y")), "y") == [1, 1, 0, None]


def test_cap_is_upper_side_only(spark):
    df = one_column(spark, [-5, 0, 124, 125, 126, 400, None], "bigint")
    out = df.select(fn.cap_rul("x").alias("y"))
    assert values(out, "y") == [-5, 0, 124, 125, 125, 125, None]
    assert dict(out.dtypes)["y"] == "bigint"


def test_clip_and_round_half_even(spark):
    df = one_column(spark, [-3.0, 130.0, 0.25, 0.75, 0.8500000000000001, None, float("nan")])
    out = df.select(fn.clip_prediction("x").alias("served"), fn.clip_prediction("x", decimals=None).alias("clipped"))
    assert values(out, "served") == [0.0, 125.0, 0.2, 0.8, 0.8, None, None]
    assert values(out, "clipped") == [0.0, 125.0, 0.25, 0.75, 0.8500000000000001, None, None]


@pytest.mark.parametrize("level,expected", [(0.0, 125.0), (0.5, 75.8), (-1.0, 46.0), (2.0, 16.9), (8.0, 0.0)])
def test_heuristic_levels(spark, level, expected):
    df = spark.createDataFrame([reading(**{f: level for f in K.FEATURES})], FEATURE_SCHEMA)
    assert df.select(fn.heuristic_rul().alias("p")).first().p == expected


def test_heuristic_skips_missing_values(spark):
    one = {f: None for f in K.FEATURES}
    one["sensor_11"] = 1.0
    nan_rest = {f: float("nan") for f in K.FEATURES}
    nan_rest["op_setting_1"] = -1.0
    none = {f: None for f in K.FEATURES}
    df = spark.createDataFrame([reading(**one), reading(**nan_rest), reading(**none)], FEATURE_SCHEMA)
    out = df.select(fn.heuristic_rul().alias("p"), fn.feature_magnitude().alias("m")).collect()
    assert [r.p for r in out] == [46.0, 46.0, None]
    assert [r.m for r in out] == [1.0, 1.0, None]


def test_heuristic_never_rises_with_magnitude(spark):
    levels = [0.0, 0.01, 0.1, 0.3, 1.0, 3.0, 10.0, 1e6]
    df = spark.createDataFrame([reading(**{f: v for f in K.FEATURES}) for v in levels], FEATURE_SCHEMA)
    preds = [r.p for r in df.select(fn.heuristic_rul().alias("p")).collect()]
    assert all(a >= b for a, b in zip(preds, preds[1:]))


def test_probability_flag_is_inclusive(spark):
    df = one_column(spark, [0.4999, 0.5, 0.9, None, float("nan")])
    assert values(df.select(fn.flag_from_probability("x").alias("y")), "y") == [0, 1, 1, None, None]


def test_rul_flag_is_inclusive(spark):
    df = one_column(spark, [29.9, 30.0, 30.1, None])
    assert values(df.select(fn.flag_from_rul("x").alias("y")), "y") == [1, 1, 0, None]


def test_bands_use_strict_bounds(spark):
    df = one_column(spark, [29.9, 30.0, 59.9, 60.0, None, float("nan")])
    assert values(df.select(fn.health_band("x").alias("b")), "b") == [
        "critical", "warning", "warning", "healthy", None, None]


def test_phm_terms(spark):
    df = one_column(spark, [-13.0, -10.0, 0.0, 10.0])
    got = values(df.select(fn.phm_term("x").alias("y")), "y")
    for g, e in zip(got, [1.718282, 1.158106, 0.0, 1.718282]):
        assert math.isclose(g, e, abs_tol=1e-6)


def test_round_half_even_matches_numpy(spark):
    import numpy as np
    rng = np.random.default_rng(5)
    xs = list(np.round(rng.uniform(0, 125, 500), 2)) + [0.05, 0.15, 0.25, 2.45, 124.95]
    df = one_column(spark, [float(x) for x in xs])
    got = values(df.select(fn.round_half_even("x", 1).alias("y")), "y")
    assert got == [float(v) for v in np.round(np.array(xs, dtype=float), 1)]
