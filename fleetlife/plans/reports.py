"""Reports on a fleet's history: drift, survival, gaps, onset of wear, policies, retraining and served predictions.

Each takes DataFrames and returns one.  Rows without a unit or cycle are
ignored, and NaN is missing.  None of them orders all rows of one unit in a
single task, so a test-cell engine may hold a third of all rows.
"""

from __future__ import annotations

import math
from typing import Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlife import constants as K
from fleetlife.functions import clip_prediction, health_band, heuristic_rul, nan_to_null, phm_term
from fleetlife.operators import (
    complete_rows, dedupe_telemetry, fit_linear_rul, last_cycle_by_unit, predict_rul, raw_prediction, readings_at, with_ids,
)
from fleetlife.operators.running import running
from fleetlife.operators.sizing import join_checked, stored

SENSORS = K.FEATURES[2:]
FIXED_REPLACEMENTS = (125, 150, 175, 200)
#: Cycles are ordered in stretches of this many.
STRETCH = 4096
#: Largest table of many columns per unit that is broadcast.
WIDE_BROADCAST_ROWS = 200_000


def _values(df: DataFrame, columns: Sequence[str], *keep: str) -> DataFrame:
    """One row per reading and feature: ``keep``, feature and value (NaN as null)."""
    return df.select(*keep, *(nan_to_null(F.col(c).cast("double")).alias(c) for c in columns)).unpivot(
        list(keep), list(columns), "feature", "value")


def feature_drift_report(telemetry: DataFrame, uploads: DataFrame, features: Sequence[str] = K.FEATURES,
                         rows_per_bucket: int = 1_000_000, max_buckets: int = 1024) -> DataFrame:
    """Per month of upload and feature: how far the month's values lie from the telemetry's.

    ``distance`` is the largest difference between the two cumulative shares
    (the two-sample Kolmogorov-Smirnov statistic), exactly.  Both tables are first
    counted by distinct value.  The telemetry's running count is then taken once, at
    every value that either table has, and serves all months.
    """
    month = F.trunc("uploaded_at", "month").alias("month")
    by_month = uploads.select(month, *features)
    trained = _values(telemetry, features).where("value is not null").groupBy("feature", "value").agg(F.count("*").alias("trained"))
    sent = _values(by_month, features, "month").where("value is not null").groupBy("feature", "value", "month").agg(F.count("*").alias("n"))
    sent = stored(sent, "sent-values")
    # One row per distinct value: how often the telemetry has it, and each month.
    merged = (trained.withColumn("months", F.lit(None).cast("array<struct<month:date,n:bigint>>"))
              .unionByName(sent.groupBy("feature", "value").agg(F.lit(0).cast("bigint").alias("trained"), F.collect_list(F.struct("month", "n")).alias("months"))))
    values = stored(merged.groupBy("feature", "value").agg(F.sum("trained").alias("trained"), F.first("months", ignorenulls=True).alias("months")), "distinct-values")
    # Buckets of all features' values alike: their edges only balance the work.
    buckets = max(2, min(max_buckets, math.ceil(values.count() / rows_per_bucket)))
    edges = sorted(set(values.approxQuantile("value", [i / buckets for i in range(1, buckets)], 0.25 / buckets)) - {math.inf, -math.inf}) or [0.0]
    placed = Bucketizer(splits=[-math.inf, *edges, math.inf], inputCol="value", outputCol="part").transform(values)
    ranked = running(placed, ["feature"], F.col("part"), "value", {"upto": ("sum", "trained")})
    points = ranked.where("months is not null").select("feature", "value", "part", "upto", "trained", F.explode("months").alias("m")).select(
        "feature", "value", "part", "upto", "trained", "m.month", "m.n")
    both = running(points, ["feature", "month"], F.col("part"), "value", {"sent": ("sum", "n")})
    sizes = values.groupBy("feature").agg(F.nullif(F.sum("trained"), F.lit(0)).alias("all_trained"))
    counted = by_month.groupBy("month").agg(F.count("*").alias("rows"), *(F.count(nan_to_null(F.col(f).cast("double"))).alias(f) for f in features))
    table = counted.unpivot(["month", "rows"], list(features), "feature", "readings").join(F.broadcast(sizes), "feature", "left")
    # Between two values of the month only the telemetry's share moves, so the
    # largest difference lies at one of them or just before it.
    apart = lambda t, s: F.abs(t / F.col("all_trained") - s / F.col("readings"))
    distance = both.join(F.broadcast(table), ["feature", "month"]).groupBy("feature", "month").agg(F.max(F.greatest(
        apart(F.col("upto"), F.col("sent")), apart(F.col("upto") - F.col("trained"), F.col("sent") - F.col("n")))).alias("distance"))
    return table.join(distance, ["feature", "month"], "left").select(
        "month", "feature", "readings", (F.col("rows") - F.col("readings")).alias("missing"), "distance")


def fleet_survival(telemetry: DataFrame, uploads: DataFrame) -> DataFrame:
    """The share of units that live past each cycle at which one failed (the product-limit estimate).

    Units of ``telemetry`` failed at their last cycle; units found only in
    ``uploads`` were still alive at theirs.
    """
    failed = last_cycle_by_unit(with_ids(telemetry), name="cycle").withColumn("failed", F.lit(1))
    seen = last_cycle_by_unit(with_ids(uploads), name="cycle").withColumn("failed", F.lit(0))
    ends = failed.unionByName(seen.join(failed.select(K.UNIT), K.UNIT, "left_anti"))
    # One row per distinct last cycle: as many as the longest life has cycles, whatever the fleet's size.
    cycles = ends.groupBy("cycle").agg(F.count("*").alias("left"), F.sum("failed").alias("failures"))
    later = Window.orderBy(F.desc("cycle"))
    risk = cycles.withColumn("at_risk", F.sum("left").over(later)).where("failures > 0")
    return risk.select("cycle", "at_risk", "failures",
                       F.product(1 - F.col("failures") / F.col("at_risk")).over(Window.orderBy("cycle")).alias("survival"))


def telemetry_gaps(telemetry: DataFrame) -> DataFrame:
    """The stretches of cycles, from 1 to a unit's last, for which it never delivered a reading."""
    had = with_ids(telemetry).where(F.col(K.CYCLE) >= 1).select(K.UNIT, K.CYCLE).distinct()
    seen = running(had, [K.UNIT], F.floor(F.col(K.CYCLE) / STRETCH), K.CYCLE, {"before": ("max", K.CYCLE)}, inclusive=False)
    first = F.coalesce(F.col("before"), F.lit(0)) + 1
    return seen.where(first < F.col(K.CYCLE)).select(
        K.UNIT, first.alias("first_missing"), (F.col(K.CYCLE) - 1).alias("last_missing"), (F.col(K.CYCLE) - first).alias("missing"))


def wear_onset(telemetry: DataFrame, sensors: Sequence[str] = SENSORS) -> DataFrame:
    """Per unit, the cycle after which its sensors begin to drift.

    Each sensor is described as level up to a cycle and as a straight line after it; the
    onset is the unit's cycle for which this leaves the smallest squared error over
    all sensors.  Sums over all later cycles give that error for every candidate at once.
    """
    value = lambda s: nan_to_null(F.col(s).cast("double"))
    first = stored(dedupe_telemetry(telemetry).select(K.UNIT, K.CYCLE, *(value(s).alias(s) for s in sensors)), "first-readings")
    last = last_cycle_by_unit(first)
    over_all = lambda terms: sum((F.coalesce(t, F.lit(0.0)) for t in terms), F.lit(0.0))
    whole = first.groupBy(K.UNIT).agg(
        over_all(F.var_pop(s) * F.count(s) for s in sensors).alias("flat"), over_all(F.sum(F.col(s) * F.col(s)) for s in sensors).alias("yy"),
        *(F.count(s).cast("double").alias(f"all_{s}") for s in sensors), *(F.avg(s).alias(f"mean_{s}") for s in sensors))
    # Time is counted back from the unit's end, in doubles: the sums of squares stay in range and keep
    # their precision however long the unit lived.
    left = F.col("left")
    rows = join_checked(first, last.join(whole, K.UNIT), K.UNIT, "inner", max_rows=WIDE_BROADCAST_ROWS).select(
        K.UNIT, K.CYCLE, (F.col("last_cycle") - F.col(K.CYCLE)).cast("double").alias("left"), "flat", "yy",
        *(f"all_{s}" for s in sensors), *((F.col(s) - F.col(f"mean_{s}")).alias(s) for s in sensors))
    sums = {}
    for s in sensors:
        known = F.col(s).isNotNull().cast("double")
        for name, term in (("n", known), ("t", known * left), ("tt", known * left * left), ("y", F.col(s)), ("ty", F.col(s) * left)):
            sums[f"{name}_{s}"] = ("sum", F.coalesce(term, F.lit(0.0)))
    later = running(rows, [K.UNIT], F.floor(F.col(K.CYCLE) / STRETCH), K.CYCLE, sums, inclusive=False, descending=True)

    def explained(s: str):
        """What the line after the candidate takes off the sensor's squared error."""
        n, t, tt, y, ty = (F.col(f"{name}_{s}") for name in ("n", "t", "tt", "y", "ty"))
        h = left * n - t                               # sums of h = cycles after the candidate,
        hh = left * left * n - 2 * left * t + tt       # of its square
        hy = left * y - ty                             # and of its product with the sensor, less the sensor's mean
        spread = hh - h * h / F.greatest(F.col(f"all_{s}"), F.lit(1.0))
        return F.when(spread > 1e-14 * hh, hy * hy / spread)

    error = F.col("flat") - over_all(explained(s) for s in sensors)
    errors = later.where(left > 0).select(K.UNIT, K.CYCLE, "yy", error.alias("error")).withColumn(
        "error", F.when(F.col("error") > 1e-12 * F.col("yy"), F.col("error")).otherwise(0.0))  # less is a perfect fit's rounding
    best = errors.groupBy(K.UNIT).agg(F.min_by(K.CYCLE, F.struct("error", K.CYCLE)).alias("onset_cycle"))
    return last.join(best, K.UNIT, "left").select(
        K.UNIT, "onset_cycle", "last_cycle", (F.col("last_cycle") - F.col("onset_cycle")).alias("worn_cycles"))


def compare_maintenance_policies(telemetry: DataFrame, labelled: DataFrame, replace_at: float = K.HORIZON,
                                 schedules: Sequence[int] = FIXED_REPLACEMENTS, cap: int = K.RUL_CAP) -> DataFrame:
    """Failures and life used if units were replaced on predicted life, or at fixed cycles.

    The least-squares model is fitted on the ``labelled`` fleet and judged on the units of
    ``telemetry``, which it never saw.  A unit that isn't replaced before its last cycle fails.
    """
    known = labelled.withColumnsRenamed({"operational_setting_1": "op_setting_1", "operational_setting_2": "op_setting_2"})
    life = F.least(F.col(K.SUPPLIED_RUL), F.lit(cap)).cast("double")
    model = fit_linear_rul(complete_rows(known, K.FEATURES, (K.LABELLED_UNIT, K.SUPPLIED_RUL)).withColumn("_life", life), K.FEATURES, "_life")
    scored = raw_prediction(with_ids(telemetry), model, "_raw")
    units = scored.groupBy(K.UNIT).agg(F.max(K.CYCLE).alias("end"), F.min(F.when(F.col("_raw") <= replace_at, F.col(K.CYCLE))).alias("warned"))
    policies = [F.struct(F.lit("predicted").alias("policy"), F.col("warned").alias("at")),
                *(F.struct(F.lit(f"fixed_{at}").alias("policy"), F.lit(at).cast("bigint").alias("at")) for at in schedules)]
    tried = units.select("end", F.explode(F.array(*policies)).alias("p")).select("end", "p.policy", F.when(F.col("p.at") < F.col("end"), F.col("p.at")).alias("at"))
    return tried.groupBy("policy").agg(F.count("*").alias("units"), F.count_if(F.col("at").isNull()).alias("failures"),
                                       F.avg(F.coalesce("at", "end") / F.col("end")).alias("life_used"))


def fleet_snapshot_as_of(telemetry: DataFrame, requests: DataFrame, model=None) -> DataFrame:
    """For each request, the unit's summary and predicted life from what had been received when it was made.

    Readings and requests of a unit are ordered by time within each hour, and whole hours
    are summed before that.  A cycle's first reading is the only one that can count, so it
    is looked up once and then only compared with the time of the request.
    """
    asked = requests.select("request_id", K.UNIT, F.col(K.CYCLE).alias("_asked"), F.col("requested_at").alias("at")).where(F.col(K.UNIT).isNotNull())
    clean = join_checked(with_ids(telemetry), asked.select(K.UNIT).distinct(), K.UNIT, "left_semi")
    had = clean.select(F.lit(None).cast("bigint").alias("request_id"), K.UNIT, F.lit(None).cast("bigint").alias("_asked"), F.col("received_at").alias("at"),
                       F.col(K.CYCLE).alias("_had"), F.lit(1).cast("bigint").alias("_one"), F.lit(False).alias("_request"))
    events = had.unionByName(asked.withColumns({"_had": F.lit(None).cast("bigint"), "_one": F.lit(0).cast("bigint"), "_request": F.lit(True)}))
    summed = running(events, [K.UNIT], F.date_trunc("hour", "at"), "at", {
        "records": ("sum", "_one"), "first_cycle": ("min", "_had"), "last_cycle": ("max", "_had")})
    known = stored(summed.where("_request and records > 0").withColumn(K.CYCLE, F.coalesce("_asked", "last_cycle")), "requests-as-of")
    found = readings_at(clean, known.select(K.UNIT, K.CYCLE))
    scored = predict_rul(found, model).select(K.UNIT, K.CYCLE, "received_at", "predicted_rul")
    return known.join(scored, [K.UNIT, K.CYCLE]).where(F.col("received_at") <= F.col("at")).select(
        "request_id", K.UNIT, K.CYCLE, "records", "first_cycle", "last_cycle", "predicted_rul", health_band(F.col("predicted_rul")).alias("band"))


def served_prediction_outcomes(telemetry: DataFrame, uploads: DataFrame, horizon: int = K.HORIZON, cap: int = K.RUL_CAP) -> DataFrame:
    """Per month of upload: how right the served predictions were for units that have failed since."""
    rows = uploads.select(K.UNIT, K.CYCLE, F.trunc("uploaded_at", "month").alias("month"), heuristic_rul().alias("served"))
    left = F.col("last_cycle") - F.col(K.CYCLE)
    known = join_checked(rows, last_cycle_by_unit(with_ids(telemetry)), K.UNIT, "left").select(
        "month", "served", F.when((left >= 0) & F.col("served").isNotNull(), left).alias("left"))
    e = F.when(F.col("left").isNotNull(), F.col("served") - F.least(F.col("left"), F.lit(cap)))
    late, flagged = F.col("left") <= horizon, F.col("served") <= horizon
    return known.groupBy("month").agg(
        F.count("*").alias("readings"), F.count("left").alias("followed"), F.sqrt(F.avg(e * e)).alias("rmse"), F.avg(F.abs(e)).alias("mae"),
        F.sum(phm_term(e)).alias("phm_score"), F.count_if(late & ~flagged).alias("missed"), F.count_if(~late & flagged).alias("false_alarms"))


def _solved(sums: np.ndarray, features: int) -> np.ndarray | None:
    """Smallest-norm least squares, intercept last, from the sum of ``z z'`` over rows ``z = (features, life, 1)``."""
    n = sums[-1, -1]
    if not n:
        return None
    means = sums[-1, :-1] / n
    gram = sums[:-1, :-1] - n * np.outer(means, means)
    moves = np.diag(gram)[:features] > 1e-12 * np.diag(sums)[:features]  # a constant column keeps a trace of rounding
    w = np.zeros(features)
    if moves.any():
        w[moves] = np.linalg.pinv(gram[:features, :features][np.ix_(moves, moves)], hermitian=True) @ gram[:features, features][moves]
    return np.append(w, means[features] - w @ means[:features])


def product_sums(rows: DataFrame, columns: Sequence[str], pairs: Sequence[tuple[int, int]]) -> DataFrame:
    """Per month, ``v``: the sum of ``z_i * z_j`` for each of the ``pairs``, where ``z`` is ``columns`` and a final 1.

    Nothing is counted by unit here, so each task sends one vector for a month, not one for each of its units.
    """
    z = [*(F.col(c).cast("double") for c in columns), F.lit(1.0)]
    products = rows.select("month", array_to_vector(F.array(*(z[i] * z[j] for i, j in pairs))).alias("v"))
    return products.groupBy("month").agg(Summarizer.sum(F.col("v")).alias("v"))


def retraining_backtest(telemetry: DataFrame, features: Sequence[str] = K.FEATURES, stale_months: int = 6, cap: int = K.RUL_CAP) -> DataFrame:
    """Per month: the error, on units that ended in it, of a least-squares model trained on those that ended before.

    ``stale_rmse`` is that of a model that is ``stale_months`` older.  The sums that
    define a model are taken once for each month and then added up, so one pass over the rows
    trains all models.
    """
    clean = with_ids(telemetry)
    ends = clean.groupBy(K.UNIT).agg(F.max(K.CYCLE).alias("_last"), F.trunc(F.max("received_at"), "month").alias("month"))
    life = F.least(F.col("_last") - F.col(K.CYCLE), F.lit(cap)).cast("double").alias("rul")
    rows = stored(join_checked(complete_rows(clean, features), ends, K.UNIT, "inner").select(K.UNIT, "month", life, *features), "rows-by-month")
    size = len(features) + 2
    pairs = [(i, j) for i in range(size) for j in range(i + 1)]
    # One row for each month.
    units = {r["month"]: r["units"] for r in rows.groupBy("month").agg(F.count_distinct(K.UNIT).alias("units")).collect()}
    held, models = [], []
    for row in product_sums(rows, [*features, "rul"], pairs).orderBy("month").collect():
        matrix = np.zeros((size, size))
        for (i, j), x in zip(pairs, row["v"].toArray()):
            matrix[i, j] = matrix[j, i] = x
        held.append((row["month"], units[row["month"]], matrix))
    number = lambda m: 12 * m.year + m.month
    for month, tested, _ in held:
        before = lambda back: [h for h in held if number(h[0]) < number(month) - back]
        fits = [_solved(sum((h[2] for h in before(back)), np.zeros((size, size))), len(features)) for back in (0, stale_months)]
        if fits[0] is not None:
            models.append((month, sum(h[1] for h in before(0)), tested, *(None if f is None else f.tolist() for f in fits)))
    fitted = telemetry.sparkSession.createDataFrame(models, "month date, train_units long, test_units long, fresh array<double>, stale array<double>")

    def squared(model: str):
        raw = F.get(model, F.lit(len(features)))
        for i, f in enumerate(features):
            raw = raw + F.get(model, F.lit(i)) * F.col(f)
        return F.pow(clip_prediction(raw, cap, decimals=None) - F.col("rul"), 2)
    return rows.join(F.broadcast(fitted), "month").groupBy("month", "train_units", "test_units").agg(
        F.count("*").alias("test_rows"),
        F.sqrt(F.avg(squared("fresh"))).alias("rmse"), F.sqrt(F.avg(squared("stale"))).alias("stale_rmse")).select(
        "month", "train_units", "test_units", "test_rows", "rmse", "stale_rmse")
