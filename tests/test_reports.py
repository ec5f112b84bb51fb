"""Reports whose results plain Python can state, on small made-up fleets."""

import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlife import constants as K
from fleetlife.operators.running import exact_quantiles, running
from fleetlife.plans import forests, queries, reports
from helpers import FEATURE_SCHEMA, telemetry


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_running_totals_across_buckets(spark):
    rng = random.Random(1)
    rows = [(u, rng.randrange(60), rng.randrange(9)) for u in (1, 2) for _ in range(80)]
    df = spark.createDataFrame(rows, "k long, at long, v long")
    got = running(df, ["k"], F.floor(F.col("at") / 7), "at", {"s": ("sum", "v"), "lo": ("min", "v"), "hi": ("max", "v")})
    upto = lambda k, at: [v for k2, a, v in rows if k2 == k and a <= at]
    assert rows_of(got) == sorted((k, a, v, sum(upto(k, a)), min(upto(k, a)), max(upto(k, a))) for k, a, v in rows)


def test_running_totals_after_a_row(spark):
    df = spark.range(100).withColumn("k", F.lit(1))
    got = running(df, ["k"], F.floor(F.col("id") / 9), "id", {"s": ("sum", "id")}, inclusive=False, descending=True)
    assert {r.id: r.s for r in got.collect()} == {i: sum(range(i + 1, 100)) for i in range(100)}


def test_exact_quantiles(spark):
    rng = random.Random(2)
    rows = [(g, rng.choice([rng.gauss(0, 1), 0.5])) for g in "ab" for _ in range(203)] + [("c", 1.0), ("c", None)]
    got = exact_quantiles(spark.createDataFrame(rows, "g string, v double"), "g", "v", {"low": 0.05, "high": 0.95}, buckets=10)
    expected = []
    for g in "abc":
        values = sorted(v for g2, v in rows if g2 == g and v is not None)
        expected.append((g, *(values[int(np.ceil(p * len(values) - 1e-9)) - 1] for p in (0.05, 0.95))))
    assert rows_of(got) == expected


def fleet(spark, units, seed=0):
    """A made-up fleet whose sensors are level until ``onset`` and then drift: (unit, onset, last cycle)."""
    rng, rows, t0 = random.Random(seed), [], datetime(2025, 1, 1)
    for unit, onset, last in units:
        for cycle in range(1, last + 1):
            if cycle not in (1, last) and rng.random() < 0.05:
                continue
            drift = 0.05 * max(0, cycle - onset)
            values = [rng.gauss(drift if f.startswith("sensor") else 0, 0.2) for f in K.FEATURES]
            values[5] = None if rng.random() < 0.1 else float("nan") if rng.random() < 0.1 else values[5]
            rows.append((unit, cycle, t0, t0 + timedelta(hours=cycle), *values))
    return spark.createDataFrame(rows, "unit long, cycle long, recorded_at timestamp_ntz, received_at timestamp_ntz, " + FEATURE_SCHEMA)


def test_wear_onset_is_the_best_bend(spark, monkeypatch):
    monkeypatch.setattr(reports, "STRETCH", 16)
    df = fleet(spark, [(1, 60, 130), (2, 20, 90), (3, 5, 40), (4, 1, 1), (5, 1, 3)])
    data = df.toPandas()
    got = {r.unit: r for r in reports.wear_onset(df.union(df.limit(20))).collect()}
    assert got[4].onset_cycle is None and got[4].last_cycle == 1
    for unit, planted in ((1, 60), (2, 20), (3, 5)):
        own = data[data.unit == unit]
        errors = {}
        for b in own.cycle[own.cycle < own.cycle.max()]:
            errors[b] = 0.0
            for sensor in reports.SENSORS:
                known = own[own[sensor].notna()]
                x = np.column_stack((np.ones(len(known)), np.maximum(0, known.cycle - b)))
                fit = np.linalg.lstsq(x, known[sensor], rcond=None)[0]
                errors[b] += float(((known[sensor] - x @ fit) ** 2).sum())
        assert got[unit].onset_cycle == min(errors, key=lambda b: (errors[b], b))
        assert abs(got[unit].onset_cycle - planted) <= 6
        assert got[unit].worn_cycles == got[unit].last_cycle - got[unit].onset_cycle


def test_wear_onset_of_a_unit_with_huge_cycle_numbers(spark):
    df = fleet(spark, [(1, 60, 130)])
    far = df.withColumn("cycle", F.col("cycle") * 50_000_000)
    near, = reports.wear_onset(df).collect()
    assert rows_of(reports.wear_onset(far)) == [(1, *(50_000_000 * v for v in near[1:]))]


def test_gaps_reach_across_stretches(spark, monkeypatch):
    monkeypatch.setattr(reports, "STRETCH", 4)
    df = telemetry(spark, [(1, c, 0, 0.0) for c in (3, 4, 4, 17, 18, 30)] + [(2, 1, 0, 0.0), (2, 2, 0, 0.0), (None, 9, 0, 0.0), (3, None, 0, 0.0), (3, 0, 0, 0.0)])
    assert rows_of(reports.telemetry_gaps(df)) == [(1, 1, 2, 2), (1, 5, 16, 12), (1, 19, 29, 11)]


def test_telemetry_received_later_changes_no_snapshot(spark):
    t0 = datetime(2025, 1, 1)
    requests = spark.createDataFrame([(1, 1, None, t0 + timedelta(seconds=5000)), (2, 1, 2, t0 + timedelta(seconds=5000)), (3, 1, 9, t0 + timedelta(seconds=5000)),
                                      (4, 8, None, t0), (5, 1, None, t0 + timedelta(seconds=10))], "request_id long, unit long, cycle long, requested_at timestamp_ntz")
    early = [(1, 1, 10, 0.0), (1, 2, 4000, 1.0), (1, 2, 4500, 5.0), (1, 5, 5000, 0.5)]
    late = [(1, 2, 5001, 0.0), (1, 9, 6000, 0.0), (1, 0, 9000, 0.0)]
    first = rows_of(reports.fleet_snapshot_as_of(telemetry(spark, early), requests))
    assert first == rows_of(reports.fleet_snapshot_as_of(telemetry(spark, early + late), requests))
    assert [r[:7] for r in first] == [(1, 1, 5, 4, 1, 5, 75.8), (2, 1, 2, 4, 1, 5, 46.0), (5, 1, 1, 1, 1, 1, 125.0)]


def test_policies_on_an_unseen_fleet(spark, small_dir):
    got = {r.policy: r for r in queries.compare_maintenance_policies(spark, small_dir).collect()}
    assert set(got) == {"predicted", "fixed_125", "fixed_150", "fixed_175", "fixed_200"}
    cycles = spark.read.parquet(f"{small_dir}/engine_cycles.parquet").toPandas().dropna(subset=["unit", "cycle"])
    ends = cycles.groupby("unit").cycle.max()
    for at in reports.FIXED_REPLACEMENTS:
        row = got[f"fixed_{at}"]
        assert (row.units, row.failures) == (len(ends), int((ends <= at).sum()))
        assert row.life_used == pytest.approx(float((ends.clip(upper=at) / ends).mean()))
    assert 0 <= got["predicted"].failures <= len(ends)


def test_backtest_trains_on_earlier_failures_only(spark, small_dir):
    df = spark.read.parquet(f"{small_dir}/engine_cycles.parquet").toPandas().dropna(subset=["unit", "cycle"])
    of = df.groupby("unit")
    df["rul"] = (of.cycle.transform("max") - df.cycle).clip(upper=125)
    df["month"] = of.received_at.transform("max").dt.to_period("M")
    df = df.dropna(subset=list(K.FEATURES))
    expected = {}
    for month, test in df.groupby("month"):
        errors = []
        for back in (0, 6):
            train = df[df.month < month - back]
            if len(train):
                mean = train[list(K.FEATURES)].mean()
                fit = np.linalg.lstsq(np.column_stack((train[list(K.FEATURES)] - mean, np.ones(len(train)))), train.rul, rcond=None)[0]
                predicted = np.clip((test[list(K.FEATURES)] - mean) @ fit[:-1] + fit[-1], 0, 125)
                errors.append(float(np.sqrt(((predicted - test.rul) ** 2).mean())))
            else:
                errors.append(None)
        if errors[0] is not None:
            expected[month.to_timestamp().date()] = (df[df.month < month].unit.nunique(), test.unit.nunique(), len(test), *errors)
    got = {r.month: tuple(r)[1:] for r in queries.retraining_backtest(spark, small_dir).collect()}
    assert got.keys() == expected.keys() and len(got) > 2
    for month, row in got.items():
        assert row[:4] == pytest.approx(expected[month][:4], rel=1e-6)
        assert row[4] == (None if expected[month][4] is None else pytest.approx(expected[month][4], rel=1e-6))


def test_backtest_sums_are_sent_by_month_not_by_unit(spark):
    rows = spark.range(4000).select(F.make_date(F.lit(2025), F.col("id") % 2 + 1, F.lit(1)).alias("month"), F.col("id").alias("unit"), F.lit(2.0).alias("a"))
    sums = reports.product_sums(rows, ["a"], [(0, 0), (1, 0), (1, 1)])
    assert [r["v"].toArray().tolist() for r in sums.collect()] == [[8000.0, 4000.0, 2000.0]] * 2
    assert "unit" not in sums._jdf.queryExecution().executedPlan().toString()


# --- forests ----------------------------------------------------------------------

def test_partners_are_a_random_reordering(spark):
    df = spark.range(3000).select("id", (F.col("id") % 50).alias("v")).repartition(5)
    rows = forests.with_partner(df, ["id", "v"]).collect()
    assert sorted(r.id for r in rows) == sorted(r.partner.id for r in rows) == list(range(3000))
    assert abs(np.corrcoef([r.id for r in rows], [r.partner.id for r in rows])[0, 1]) < 0.1


@pytest.fixture(scope="module")
def worn(spark):
    return fleet(spark, [(u, 20 + u % 30, 60 + u % 50) for u in range(1, 61)]).cache()


def test_importance_belongs_to_the_sensors(spark, worn):
    got = forests.sensor_importance(worn, trees=8, max_depth=6).collect()
    assert sorted(r.feature for r in got) == sorted(K.FEATURES) and len({r.rmse for r in got}) == 1
    top = max(got, key=lambda r: r.shuffled_rmse)
    assert top.feature.startswith("sensor") and top.shuffled_rmse > top.rmse


def test_ranges_hold_the_true_life(spark, worn, tmp_out):
    got = forests.prediction_ranges(worn, f"{tmp_out}/m", trees=8, max_depth=6).collect()
    assert 0.8 <= np.mean([r.lower <= r.rul <= r.upper for r in got]) <= 0.98
    assert len({r.unit for r in got}) == 15
    split = forests.three_way_split(worn).groupBy("split").agg(F.count_distinct("unit").alias("n"))
    assert {r.split: r.n for r in split.collect()} == {"test": 15, "calibration": 15, "train": 30}
    # What is saved serves new readings.
    bands = {r.band for r in spark.read.parquet(f"{tmp_out}/m/ranges").collect()}
    assert bands <= {"critical", "warning", "healthy"} and bands


def test_saved_baselines_score_alike(spark, small_dir):
    got = queries.serve_saved_baselines(spark, small_dir)
    labelled = spark.read.parquet(f"{small_dir}/labelled_cycles.parquet")
    rows = got.collect()
    assert len(rows) == labelled.count() and any(r.predicted_rul is not None for r in rows)
    assert all(r.predicted_rul == r.reloaded_rul and r.probability == r.reloaded_probability for r in rows)


def test_linear_predictions_match_a_direct_solve(spark, small_dir):
    df = spark.read.parquet(f"{small_dir}/labelled_cycles.parquet").toPandas()
    features = [c for c in df.columns if c.startswith(K.LABELLED_PREFIXES)]
    known = df.dropna(subset=["unit_number", "RUL", *features])
    x = np.column_stack((known[features].to_numpy(float) - known[features].mean().to_numpy(), np.ones(len(known))))
    fit = np.linalg.lstsq(x, known.RUL.clip(upper=125).to_numpy(float), rcond=None)[0]
    whole = df.dropna(subset=features)
    expected = np.clip((whole[features].to_numpy(float) - known[features].mean().to_numpy()) @ fit[:-1] + fit[-1], 0, 125)
    got = [r.predicted_rul for r in queries.predict_linear_rul(spark, small_dir).collect()]
    assert np.allclose(sorted(v for v in got if v is not None), np.sort(expected), atol=1e-6) and len(got) == len(df)
