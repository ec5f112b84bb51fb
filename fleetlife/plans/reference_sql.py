"""Reference SQL (DuckDB) stating what the named queries return.

Tables are registered as views under their own names.  The texts are built
from the same feature list the library uses, so both sides agree on which
columns are features.  Floating report figures are rounded to six decimals
on both sides.
"""

from __future__ import annotations

from fleetlife import constants as K

_F = K.FEATURES
_LABELLED_F = ("operational_setting_1", "operational_setting_2") + K.FEATURES[2:]


def _nan(c: str) -> str:
    # DuckDB's isnan() can miss NaNs read from Parquet; their text form cannot.
    return f"(CAST({c} AS VARCHAR) IN ('nan', '-nan'))"


def _value(c: str) -> str:
    """A double that is null where the stored value is null or NaN."""
    return f"(CASE WHEN {c} IS NULL OR {_nan(c)} THEN NULL ELSE {c} END)"


def _magnitude(features=_F) -> str:
    total = " + ".join(f"coalesce(abs({_value(c)}), 0.0)" for c in features)
    present = " + ".join(f"(CASE WHEN {c} IS NULL OR {_nan(c)} THEN 0 ELSE 1 END)" for c in features)
    return f"(({total}) / CAST(nullif({present}, 0) AS DOUBLE))"


def _heuristic(features=_F) -> str:
    m = _magnitude(features)
    return (f"(CASE WHEN {m} IS NULL THEN NULL ELSE "
            f"round_even(least(greatest(125.0 * exp(-{m}), 0.0), 125.0) * 10, 0) / 10 END)")


def heuristic_sql(features=_F) -> str:
    """The fallback predictor as a DuckDB expression over the feature columns."""
    return _heuristic(features)


def _band(p: str) -> str:
    return (f"(CASE WHEN {p} < 30 THEN 'critical' WHEN {p} < 60 THEN 'warning' "
            f"WHEN {p} IS NOT NULL THEN 'healthy' END)")


_COMPLETE = " AND ".join(f"{c} IS NOT NULL AND NOT {_nan(c)}" for c in _F)
_CYCLE_COLUMNS = ("unit, cycle, op_setting_1, op_setting_2, op_setting_3, "
                  + ", ".join(f"sensor_{i}" for i in range(1, 22)) + ", recorded_at, received_at")
_UPLOAD_COLUMNS = ("reading_id, upload_id, uploaded_at, sensor_21, unit, sensor_3, op_setting_2, sensor_11, "
                   "sensor_2, sensor_15, cycle, sensor_9, sensor_20, op_setting_1, sensor_4, sensor_13, "
                   "sensor_7, sensor_17, sensor_12, sensor_14, sensor_8, remarks")

_LAST = "last AS (SELECT unit, max(cycle) AS last FROM engine_cycles WHERE unit IS NOT NULL GROUP BY unit)"

_RUL = "(CASE WHEN l.last - e.cycle > 125 THEN 125 ELSE l.last - e.cycle END)"

# Every engine_cycles row with rul, uncapped life, label and the fallback's prediction.
_SCORED = f"""{_LAST},
scored AS (
  SELECT e.unit, e.cycle, {_RUL} AS rul, l.last - e.cycle AS left_cycles,
         {_heuristic()} AS predicted_rul
  FROM engine_cycles e LEFT JOIN last l ON e.unit = l.unit
),
ev AS (
  SELECT unit, cycle, CAST(rul AS DOUBLE) AS truth, predicted_rul,
         CASE WHEN left_cycles <= 30 THEN 1 ELSE 0 END AS label,
         CASE WHEN predicted_rul <= 30 THEN 1 ELSE 0 END AS flag,
         -predicted_rul AS score,
         predicted_rul - CAST(rul AS DOUBLE) AS d
  FROM scored WHERE rul IS NOT NULL AND predicted_rul IS NOT NULL
)"""

_REG = ("count(*) AS rows, round(sqrt(avg(d * d)), 6) AS rmse, round(avg(abs(d)), 6) AS mae, "
        "round(sum(CASE WHEN d < 0 THEN exp(-d / 13) - 1 ELSE exp(d / 10) - 1 END), 6) AS phm_score")


def _ranking(source: str) -> str:
    """CTEs g and rk over ``source(label, score)``: exact ROC area and average precision."""
    return f"""g AS (
  SELECT score, CAST(sum(label) AS DOUBLE) AS pos, CAST(sum(1 - label) AS DOUBLE) AS neg
  FROM {source} GROUP BY score
),
c AS (
  SELECT pos, neg,
         sum(pos) OVER (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
         sum(neg) OVER (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp
  FROM g
),
rk AS (
  SELECT CASE WHEN sum(pos) * sum(neg) > 0
              THEN round(sum(neg * (tp - pos / 2)) / (sum(pos) * sum(neg)), 6) END AS roc_auc,
         CASE WHEN sum(pos) > 0 THEN round(sum(pos * tp / (tp + fp)) / sum(pos), 6) ELSE 0.0 END
           AS average_precision
  FROM c
)"""


_F1 = ("round(coalesce(2.0 * sum(CASE WHEN label = 1 AND flag = 1 THEN 1 ELSE 0 END) / "
       "nullif(2.0 * sum(CASE WHEN label = 1 AND flag = 1 THEN 1 ELSE 0 END) "
       "+ sum(CASE WHEN label = 0 AND flag = 1 THEN 1 ELSE 0 END) "
       "+ sum(CASE WHEN label = 1 AND flag = 0 THEN 1 ELSE 0 END), 0), 0.0), 6) AS f1")

READING_URGENCY_SQL = f"""
WITH {_LAST},
s AS (
  SELECT e.unit, e.cycle, {_RUL} AS rul, {_heuristic()} AS predicted_rul
  FROM engine_cycles e LEFT JOIN last l ON e.unit = l.unit
)
SELECT unit, cycle, rul, predicted_rul, {_band('predicted_rul')} AS band FROM s
"""

LABEL_RUL_SQL = f"""
WITH {_LAST}
SELECT e.*, {_RUL} AS rul FROM engine_cycles e LEFT JOIN last l ON e.unit = l.unit
"""

ATTACH_LAST_CYCLE_SQL = f"""
WITH {_LAST}
SELECT e.*, l.last AS max_cycle FROM engine_cycles e LEFT JOIN last l ON e.unit = l.unit
"""

LAST_CYCLE_BY_UNIT_SQL = """
SELECT unit, max(cycle) AS last_cycle FROM engine_cycles WHERE unit IS NOT NULL GROUP BY unit
"""

CAP_RUL_SQL = """
SELECT unit_number, time_in_cycles, RUL, CASE WHEN RUL > 125 THEN 125 ELSE RUL END AS capped_rul
FROM labelled_cycles
"""

LABEL_FAILURE_SQL = """
SELECT unit_number, time_in_cycles, RUL, CAST(CASE WHEN RUL IS NULL THEN NULL WHEN RUL <= 30 THEN 1 ELSE 0 END AS INTEGER) AS label
FROM labelled_cycles
"""

FEATURE_MAGNITUDE_SQL = f"SELECT unit, cycle, {_magnitude()} AS magnitude FROM engine_cycles"

HEURISTIC_RUL_SQL = f"SELECT unit, cycle, {_heuristic()} AS predicted_rul FROM engine_cycles"

HEALTH_BAND_SQL = f"""
WITH s AS (SELECT unit, cycle, {_heuristic()} AS predicted_rul FROM engine_cycles)
SELECT unit, cycle, predicted_rul, {_band('predicted_rul')} AS band FROM s
"""

FLAG_FROM_RUL_SQL = f"""
WITH s AS (SELECT unit, cycle, {_heuristic()} AS predicted_rul FROM engine_cycles)
SELECT unit, cycle, predicted_rul, CAST(predicted_rul <= 30 AS INTEGER) AS flag, -predicted_rul AS score FROM s
"""

DROP_UNUSED_SQL = """
SELECT unit, cycle, op_setting_1, op_setting_2, sensor_2, sensor_3, sensor_4, sensor_7, sensor_8, sensor_9,
       sensor_11, sensor_12, sensor_13, sensor_14, sensor_15, sensor_17, sensor_20, sensor_21,
       recorded_at, received_at
FROM engine_cycles
"""

SELECT_FEATURES_SQL = f"SELECT {', '.join(_F)} FROM engine_cycles"

FEATURES_BY_PREFIX_SQL = ("SELECT operational_setting_1, operational_setting_2, operational_setting_3, "
                          + ", ".join(f"sensor_{i}" for i in range(1, 22)) + " FROM labelled_cycles")

FEATURES_BY_EXCLUSION_SQL = ("SELECT op_setting_1, op_setting_2, op_setting_3, "
                             + ", ".join(f"sensor_{i}" for i in range(1, 22))
                             + ", recorded_at, received_at FROM engine_cycles")

REQUIRE_FEATURES_SQL = "SELECT * FROM scoring_uploads"

ASSEMBLE_FEATURES_SQL = f"""
SELECT unit, cycle,
       CASE WHEN {_COMPLETE} THEN CAST([{', '.join(_F)}] AS DOUBLE[]) END AS features
FROM engine_cycles
"""

COMPLETE_READINGS_SQL = ("SELECT scenario_id, "
                         + ", ".join(f"coalesce({_value(c)}, 0.0) AS {c}" for c in _F)
                         + " FROM whatif_readings")

DEDUPE_TELEMETRY_SQL = f"""
SELECT {_CYCLE_COLUMNS} FROM (
  SELECT *, row_number() OVER (PARTITION BY unit, cycle ORDER BY received_at) AS rn
  FROM engine_cycles WHERE unit IS NOT NULL AND cycle IS NOT NULL
) WHERE rn = 1
"""

LIST_UNITS_SQL = "SELECT DISTINCT unit FROM engine_cycles WHERE unit IS NOT NULL ORDER BY unit"

UNIT_SUMMARY_SQL = """
SELECT unit, count(*) AS records, min(cycle) AS first_cycle, max(cycle) AS last_cycle
FROM engine_cycles WHERE unit IS NOT NULL GROUP BY unit
"""

UNIT_HISTORY_SQL = """
SELECT e.* FROM engine_cycles e
WHERE e.unit IN (SELECT unit FROM snapshot_requests WHERE unit IS NOT NULL)
ORDER BY e.unit, e.cycle NULLS LAST, e.received_at
"""

LATEST_READING_SQL = f"""
SELECT {_CYCLE_COLUMNS} FROM (
  SELECT *, row_number() OVER (PARTITION BY unit ORDER BY cycle DESC, received_at) AS rn
  FROM engine_cycles WHERE unit IS NOT NULL AND cycle IS NOT NULL
) WHERE rn = 1
"""

_FIRST_RECEIVED = """first_received AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY unit, cycle ORDER BY received_at) AS rn
    FROM engine_cycles WHERE unit IS NOT NULL AND cycle IS NOT NULL
  ) WHERE rn = 1
)"""

READING_AT_SQL = f"""
WITH {_FIRST_RECEIVED}
SELECT r.request_id, {', '.join('f.' + c.strip() for c in _CYCLE_COLUMNS.split(','))}
FROM snapshot_requests r JOIN first_received f ON r.unit = f.unit AND r.cycle = f.cycle
WHERE r.cycle IS NOT NULL
"""

SENSOR_SERIES_SQL = """
SELECT unit, cycle, sensor_2, sensor_3, sensor_4, sensor_7 FROM engine_cycles
ORDER BY unit NULLS LAST, cycle NULLS LAST
"""

SENSOR_SERIES_LONG_SQL = " UNION ALL ".join(
    f"SELECT unit, cycle, '{s}' AS sensor, {s} AS value FROM engine_cycles" for s in K.DEFAULT_SERIES)

PREVIEW_SQL = "SELECT * FROM scoring_uploads ORDER BY reading_id LIMIT 5"

SCORE_TABLE_SQL = f"SELECT *, {_heuristic()} AS predicted_rul, 'heuristic' AS prediction_source FROM scoring_uploads"

PREDICTION_VIEW_SQL = f"SELECT unit, cycle, {_heuristic()} AS predicted_rul FROM scoring_uploads"

LOAD_MODEL_SQL = f"SELECT reading_id, {_heuristic()} AS predicted_rul, 'heuristic' AS prediction_source FROM scoring_uploads"

FLEET_SNAPSHOT_SQL = f"""
WITH clean AS (SELECT * FROM engine_cycles WHERE unit IS NOT NULL AND cycle IS NOT NULL),
summary AS (
  SELECT unit, count(*) AS records, min(cycle) AS first_cycle, max(cycle) AS last_cycle FROM clean GROUP BY unit
),
{_FIRST_RECEIVED},
asked AS (
  SELECT r.request_id, r.unit, coalesce(r.cycle, s.last_cycle) AS cycle, s.records, s.first_cycle, s.last_cycle
  FROM snapshot_requests r JOIN summary s ON r.unit = s.unit
),
scored AS (
  SELECT a.request_id, a.unit, a.cycle, a.records, a.first_cycle, a.last_cycle,
         {_heuristic()} AS predicted_rul
  FROM asked a JOIN first_received f ON a.unit = f.unit AND a.cycle = f.cycle
)
SELECT *, {_band('predicted_rul')} AS band FROM scored
"""

ASSESS_READINGS_SQL = f"""
WITH filled AS ({COMPLETE_READINGS_SQL}),
s AS (SELECT *, {_heuristic()} AS predicted_rul FROM filled)
SELECT *, {_band('predicted_rul')} AS band FROM s
"""

FLEET_BAND_COUNTS_SQL = f"""
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY unit ORDER BY cycle DESC, uploaded_at, reading_id) AS rn
    FROM scoring_uploads WHERE unit IS NOT NULL AND cycle IS NOT NULL
  ) WHERE rn = 1
),
s AS (SELECT {_heuristic()} AS predicted_rul FROM cur)
SELECT {_band('predicted_rul')} AS band, count(*) AS units FROM s GROUP BY 1
"""

STREAM_LATEST_HEALTH_SQL = f"""
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY unit ORDER BY cycle DESC, uploaded_at, reading_id) AS rn
    FROM scoring_uploads WHERE unit IS NOT NULL AND cycle IS NOT NULL
  ) WHERE rn = 1
),
s AS (SELECT unit, cycle, reading_id, {_heuristic()} AS predicted_rul FROM cur)
SELECT *, {_band('predicted_rul')} AS band FROM s
"""

STREAM_SCORE_TELEMETRY_SQL = f"""
WITH s AS (SELECT unit, cycle, recorded_at, received_at, {_heuristic()} AS predicted_rul FROM engine_cycles)
SELECT *, {_band('predicted_rul')} AS band FROM s
"""

RMSE_SQL = f"WITH {_SCORED} SELECT round(sqrt(avg(d * d)), 6) AS rmse FROM ev"

MAE_SQL = f"WITH {_SCORED} SELECT round(avg(abs(d)), 6) AS mae FROM ev"

PHM_SCORE_SQL = (f"WITH {_SCORED} SELECT round(sum(CASE WHEN d < 0 THEN exp(-d / 13) - 1 "
                 f"ELSE exp(d / 10) - 1 END), 6) AS phm_score FROM ev")

ROC_AUC_SQL = f"WITH {_SCORED}, {_ranking('ev')} SELECT roc_auc FROM rk"

AVERAGE_PRECISION_SQL = f"WITH {_SCORED}, {_ranking('ev')} SELECT average_precision FROM rk"

APPROX_RANKING_METRICS_SQL = (f"WITH {_SCORED}, {_ranking('ev')} "
                              f"SELECT (SELECT count(*) FROM ev) AS rows, roc_auc, average_precision FROM rk")

EVALUATE_HEURISTIC_SQL = f"""
WITH {_SCORED}, {_ranking('ev')},
reg AS (SELECT {_REG}, {_F1} FROM ev)
SELECT rows, rmse, mae, phm_score, f1, roc_auc, average_precision FROM reg, rk
"""

EVALUATE_HEURISTIC_LABELLED_SQL = f"""
WITH ev AS (
  SELECT CAST(CASE WHEN RUL > 125 THEN 125 ELSE RUL END AS DOUBLE) AS truth, predicted_rul,
         CASE WHEN RUL <= 30 THEN 1 ELSE 0 END AS label,
         CASE WHEN predicted_rul <= 30 THEN 1 ELSE 0 END AS flag,
         -predicted_rul AS score,
         predicted_rul - CAST(CASE WHEN RUL > 125 THEN 125 ELSE RUL END AS DOUBLE) AS d
  FROM (SELECT RUL, {_heuristic(_LABELLED_F)} AS predicted_rul FROM labelled_cycles)
  WHERE RUL IS NOT NULL AND predicted_rul IS NOT NULL
),
{_ranking('ev')},
reg AS (SELECT {_REG}, {_F1} FROM ev)
SELECT rows, rmse, mae, phm_score, f1, roc_auc, average_precision FROM reg, rk
"""

UNIT_ERROR_REPORT_SQL = f"WITH {_SCORED} SELECT unit, {_REG} FROM ev GROUP BY unit"

BALANCED_WEIGHTS_SQL = """
WITH c AS (
  SELECT CAST(CASE WHEN RUL <= 30 THEN 1 ELSE 0 END AS INTEGER) AS label, count(*) AS rows
  FROM labelled_cycles WHERE RUL IS NOT NULL GROUP BY 1
)
SELECT label, rows, CAST(sum(rows) OVER () AS DOUBLE) / (2.0 * rows) AS weight FROM c
"""

# Usable rows of both exports; life is derived for one and supplied for the other.
UNIFY_TRAINING_DATA_SQL = (
    f"WITH {_LAST}, a AS (SELECT e.*, l.last - e.cycle AS life FROM engine_cycles e JOIN last l USING (unit)) "
    f"SELECT 'engine_cycles' AS source, unit, cycle, {', '.join(_F)}, least(life, 125) AS rul, CAST(life <= 30 AS INTEGER) AS label "
    f"FROM a WHERE life IS NOT NULL AND {_COMPLETE} UNION ALL "
    f"SELECT 'labelled_cycles', unit_number, time_in_cycles, {', '.join(_LABELLED_F)}, least(RUL, 125), CAST(RUL <= 30 AS INTEGER) "
    f"FROM labelled_cycles WHERE unit_number IS NOT NULL AND time_in_cycles IS NOT NULL AND RUL IS NOT NULL AND "
    + " AND ".join(f"{c} IS NOT NULL AND NOT {_nan(c)}" for c in _LABELLED_F))

_LARGE = " + ".join(f"CAST(coalesce(abs({_value(c)}) > 10, false) AS INTEGER)" for c in _F[2:])
_KNOWN = " + ".join(f"CAST({_value(c)} IS NOT NULL AS INTEGER)" for c in _F[2:])

# Readings with mostly large sensors are scaled by the unscaled telemetry before they are scored.
RESCUE_UNSCALED_UPLOADS_SQL = (
    "WITH s AS (SELECT " + ", ".join(f"avg({_value(c)}) AS m_{c}, stddev_pop({_value(c)}) AS d_{c}" for c in _F) + " FROM raw_cycles), "
    f"u AS (SELECT *, 2 * ({_LARGE}) > ({_KNOWN}) AS unscaled FROM scoring_uploads), "
    "r AS (SELECT reading_id, upload_id, unscaled, "
    + ", ".join(f"CASE WHEN unscaled THEN ({_value(c)} - m_{c}) / d_{c} ELSE {c} END AS {c}" for c in _F) + " FROM u, s), "
    f"p AS (SELECT reading_id, upload_id, unscaled, {_heuristic()} AS predicted_rul FROM r) "
    f"SELECT *, {_band('predicted_rul')} AS band FROM p")

TELEMETRY_GAPS_SQL = """
WITH c AS (SELECT DISTINCT unit, cycle FROM engine_cycles WHERE unit IS NOT NULL AND cycle >= 1),
p AS (SELECT unit, cycle, coalesce(lag(cycle) OVER (PARTITION BY unit ORDER BY cycle), 0) AS before FROM c)
SELECT unit, before + 1 AS first_missing, cycle - 1 AS last_missing, cycle - before - 1 AS missing
FROM p WHERE cycle - before > 1
"""

FLEET_SURVIVAL_SQL = """
WITH f AS (SELECT unit, max(cycle) AS t FROM engine_cycles WHERE unit IS NOT NULL AND cycle IS NOT NULL GROUP BY unit),
alive AS (SELECT unit, max(cycle) AS t FROM scoring_uploads
          WHERE unit IS NOT NULL AND cycle IS NOT NULL AND unit NOT IN (SELECT unit FROM f) GROUP BY unit),
ends AS (SELECT t FROM f UNION ALL SELECT t FROM alive),
k AS (SELECT d.t AS cycle, (SELECT count(*) FROM ends WHERE ends.t >= d.t) AS at_risk,
             (SELECT count(*) FROM f WHERE f.t = d.t) AS failures FROM (SELECT DISTINCT t FROM f) d)
SELECT cycle, at_risk, failures, product(1 - failures / at_risk) OVER (ORDER BY cycle) AS survival FROM k
"""

FLEET_SNAPSHOT_AS_OF_SQL = f"""
WITH e AS (SELECT * FROM engine_cycles WHERE unit IS NOT NULL AND cycle IS NOT NULL),
s AS (SELECT r.request_id, r.unit AS of_unit, r.requested_at, r.cycle AS asked, count(*) AS records,
             min(e.cycle) AS first_cycle, max(e.cycle) AS last_cycle
      FROM snapshot_requests r JOIN e ON e.unit = r.unit AND e.received_at <= r.requested_at GROUP BY ALL),
f AS (SELECT *, row_number() OVER (PARTITION BY unit, cycle ORDER BY received_at) AS place FROM e),
p AS (SELECT request_id, unit, cycle, records, first_cycle, last_cycle, {_heuristic()} AS predicted_rul
      FROM s JOIN f ON unit = of_unit AND cycle = coalesce(asked, last_cycle) AND place = 1 AND received_at <= requested_at)
SELECT *, {_band("predicted_rul")} AS band FROM p
"""

SERVED_PREDICTION_OUTCOMES_SQL = f"""
WITH l AS (SELECT unit AS of_unit, max(cycle) AS last FROM engine_cycles WHERE unit IS NOT NULL AND cycle IS NOT NULL GROUP BY unit),
r AS (SELECT CAST(date_trunc('month', uploaded_at) AS DATE) AS month, last - cycle AS cycles_left, {_heuristic()} AS served
      FROM scoring_uploads LEFT JOIN l ON unit = of_unit),
k AS (SELECT month, served, CASE WHEN cycles_left >= 0 AND served IS NOT NULL THEN cycles_left END AS cycles_left FROM r),
e AS (SELECT *, CASE WHEN cycles_left IS NOT NULL THEN served - least(cycles_left, 125) END AS e FROM k)
SELECT month, count(*) AS readings, count(e) AS followed, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae,
       sum(CASE WHEN e < 0 THEN exp(-e / 13) - 1 ELSE exp(e / 10) - 1 END) AS phm_score,
       count(*) FILTER (cycles_left <= 30 AND served > 30) AS missed,
       count(*) FILTER (cycles_left > 30 AND served <= 30) AS false_alarms
FROM e GROUP BY month
"""


def _long(table: str, keep: str = "") -> str:
    return " UNION ALL ".join(f"SELECT {keep} '{c}' AS feature, {_value(c)} AS value FROM {table}" for c in _F)


# Both tables' values in one order per month and feature; the shares are compared at every value.
FEATURE_DRIFT_REPORT_SQL = f"""
WITH t AS ({_long("engine_cycles")}),
m AS ({_long("scoring_uploads", "CAST(date_trunc('month', uploaded_at) AS DATE) AS month,")}),
u AS (SELECT month, feature, value, 1 AS t, 0 AS m FROM t, (SELECT DISTINCT month FROM m) WHERE value IS NOT NULL
      UNION ALL SELECT month, feature, value, 0, 1 FROM m WHERE value IS NOT NULL),
r AS (SELECT month, feature, sum(t) OVER w / nullif(sum(t) OVER a, 0) AS ft, sum(m) OVER w / nullif(sum(m) OVER a, 0) AS fm
      FROM u WINDOW w AS (PARTITION BY month, feature ORDER BY value), a AS (PARTITION BY month, feature)),
d AS (SELECT month, feature, max(abs(ft - fm)) AS distance FROM r GROUP BY month, feature),
n AS (SELECT month, feature, count(value) AS readings, count(*) - count(value) AS missing FROM m GROUP BY month, feature)
SELECT month, feature, readings, missing, distance FROM n LEFT JOIN d USING (month, feature)
"""

STREAM_LABEL_RUL_SQL = f"""
WITH l AS (SELECT unit AS of_unit, max(cycle) AS last FROM engine_cycles WHERE unit IS NOT NULL AND cycle IS NOT NULL GROUP BY unit)
SELECT DISTINCT ON (unit, cycle, received_at) unit, cycle, received_at, {", ".join(_F)}, least(last - cycle, 125) AS rul
FROM engine_cycles JOIN l ON unit = of_unit WHERE cycle IS NOT NULL
"""

_WEAR = [f for f in _F if f.startswith("sensor_")]


def _recent_means(table: str, unit: str, cycle: str) -> str:
    """Each cycle's sensor means over itself and the nine cycles before it."""
    means = ", ".join(f"avg(CASE WHEN NOT {_nan(s)} THEN {s} END) OVER w AS {s}" for s in _WEAR)
    return f"""SELECT * FROM (SELECT DISTINCT {unit} AS unit, {cycle} AS cycle, {means} FROM {table} WHERE {unit} IS NOT NULL AND {cycle} IS NOT NULL
      WINDOW w AS (PARTITION BY {unit} ORDER BY {cycle} RANGE BETWEEN 9 PRECEDING AND CURRENT ROW)) WHERE {" AND ".join(f"{s} IS NOT NULL" for s in _WEAR)}"""


SIMILAR_HISTORIES_SQL = f"""
WITH k AS ({_recent_means("engine_cycles", "unit", "cycle")}),
q AS (SELECT DISTINCT ON (unit) * FROM ({_recent_means("labelled_cycles", "unit_number", "time_in_cycles")}) ORDER BY unit, cycle DESC),
d AS (SELECT q.unit AS unit_number, k.unit AS similar_unit, k.cycle AS similar_cycle, sqrt({" + ".join(f"(q.{s} - k.{s}) ** 2" for s in _WEAR)}) AS distance FROM q, k),
n AS (SELECT DISTINCT ON (unit_number, similar_unit) * FROM d ORDER BY unit_number, similar_unit, distance, similar_cycle),
r AS (SELECT *, row_number() OVER (PARTITION BY unit_number ORDER BY distance, similar_unit) AS rank FROM n),
l AS (SELECT unit AS similar_unit, max(cycle) AS last FROM engine_cycles GROUP BY unit)
SELECT unit_number, rank, similar_unit, similar_cycle, distance, least(last - similar_cycle, 125) AS similar_rul,
       avg(least(last - similar_cycle, 125)) OVER (PARTITION BY unit_number) AS predicted_rul
FROM r JOIN l USING (similar_unit) WHERE rank <= 10
"""

# What each named query returns, by query name.
REFERENCE_SQL = {
    "reading_urgency": READING_URGENCY_SQL,
    "label_rul": LABEL_RUL_SQL,
    "attach_last_cycle": ATTACH_LAST_CYCLE_SQL,
    "last_cycle_by_unit": LAST_CYCLE_BY_UNIT_SQL,
    "cap_rul": CAP_RUL_SQL,
    "label_failure": LABEL_FAILURE_SQL,
    "feature_magnitude": FEATURE_MAGNITUDE_SQL,
    "heuristic_rul": HEURISTIC_RUL_SQL,
    "health_band": HEALTH_BAND_SQL,
    "flag_from_rul": FLAG_FROM_RUL_SQL,
    "drop_unused": DROP_UNUSED_SQL,
    "select_features": SELECT_FEATURES_SQL,
    "features_by_prefix": FEATURES_BY_PREFIX_SQL,
    "features_by_exclusion": FEATURES_BY_EXCLUSION_SQL,
    "require_features": REQUIRE_FEATURES_SQL,
    "assemble_features": ASSEMBLE_FEATURES_SQL,
    "complete_readings": COMPLETE_READINGS_SQL,
    "dedupe_telemetry": DEDUPE_TELEMETRY_SQL,
    "list_units": LIST_UNITS_SQL,
    "unit_summary": UNIT_SUMMARY_SQL,
    "unit_history": UNIT_HISTORY_SQL,
    "latest_reading": LATEST_READING_SQL,
    "reading_at": READING_AT_SQL,
    "sensor_series": SENSOR_SERIES_SQL,
    "sensor_series_long": SENSOR_SERIES_LONG_SQL,
    "preview": PREVIEW_SQL,
    "prediction_view": PREDICTION_VIEW_SQL,
    "score_table": SCORE_TABLE_SQL,
    "fleet_snapshot": FLEET_SNAPSHOT_SQL,
    "assess_readings": ASSESS_READINGS_SQL,
    "fleet_band_counts": FLEET_BAND_COUNTS_SQL,
    "write_predictions": SCORE_TABLE_SQL,
    "load_model": LOAD_MODEL_SQL,
    "evaluate_heuristic": EVALUATE_HEURISTIC_SQL,
    "evaluate_heuristic_labelled": EVALUATE_HEURISTIC_LABELLED_SQL,
    "unit_error_report": UNIT_ERROR_REPORT_SQL,
    "balanced_weights": BALANCED_WEIGHTS_SQL,
    "unify_training_data": UNIFY_TRAINING_DATA_SQL,
    "rescue_unscaled_uploads": RESCUE_UNSCALED_UPLOADS_SQL,
    "stream_score_uploads": SCORE_TABLE_SQL,
    "stream_score_telemetry": STREAM_SCORE_TELEMETRY_SQL,
    "stream_assess_readings": ASSESS_READINGS_SQL,
    "stream_latest_health": STREAM_LATEST_HEALTH_SQL,
    "stream_label_rul": STREAM_LABEL_RUL_SQL,
    "telemetry_gaps": TELEMETRY_GAPS_SQL,
    "fleet_survival": FLEET_SURVIVAL_SQL,
    "fleet_snapshot_as_of": FLEET_SNAPSHOT_AS_OF_SQL,
    "served_prediction_outcomes": SERVED_PREDICTION_OUTCOMES_SQL,
    "feature_drift_report": FEATURE_DRIFT_REPORT_SQL,
}


def all_sql() -> dict[str, str]:
    """Every reference SQL text, by query name."""
    return dict(REFERENCE_SQL)
