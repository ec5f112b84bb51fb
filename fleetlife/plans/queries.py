"""Named queries over a folder of Parquet tables.

Each function takes a session and the folder holding the tables
(``engine_cycles``, ``labelled_cycles``, ``scoring_uploads``,
``whatif_readings``, ``snapshot_requests``, ``raw_cycles``) and returns a DataFrame.  Report
queries round floating figures to six decimal places; the library
functions they call keep full precision.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlife import constants as K
from fleetlife import functions as fn
from fleetlife.operators import fleet, labels, models, schema, scoring
from fleetlife.plans import forests, jobs, reports
from fleetlife.session import run_dir, tune
from fleetlife.sources import csv as csvio
from fleetlife.sources import models as modelio
from fleetlife.sources.tables import read_table, stream_table, table_path
from fleetlife import streaming

PLACES = 6


def _round(df: DataFrame, places: int = PLACES) -> DataFrame:
    """Round every double column of a report to ``places`` decimals."""
    return df.select(*[F.round(F.col(f.name), places).alias(f.name) if f.dataType.typeName() == "double"
                       else F.col(f.name) for f in df.schema.fields])


def _table(spark, root, name):
    return read_table(tune(spark), root, name)


def _cycles(spark, root):
    return _table(spark, root, "engine_cycles")


def _labelled(spark, root):
    return _table(spark, root, "labelled_cycles")


def _uploads(spark, root):
    return _table(spark, root, "scoring_uploads")


def _whatif(spark, root):
    return _table(spark, root, "whatif_readings")


def _requests(spark, root):
    return _table(spark, root, "snapshot_requests")


# --- labels and per-reading functions -----------------------------------------

def reading_urgency(spark: SparkSession, root: str) -> DataFrame:
    """Every reading's capped remaining life, fallback prediction and urgency band."""
    return jobs.reading_urgency(_cycles(spark, root))


def label_rul(spark: SparkSession, root: str) -> DataFrame:
    """Every telemetry row with its capped remaining useful life."""
    return labels.label_rul(_cycles(spark, root))


def attach_last_cycle(spark: SparkSession, root: str) -> DataFrame:
    """Every telemetry row with its unit's last observed cycle."""
    return labels.attach_last_cycle(_cycles(spark, root))


def last_cycle_by_unit(spark: SparkSession, root: str) -> DataFrame:
    """Each unit's last observed cycle."""
    return labels.last_cycle_by_unit(_cycles(spark, root))


def cap_rul(spark: SparkSession, root: str) -> DataFrame:
    """The supplied remaining life of the pre-labelled export, capped at 125."""
    df = _labelled(spark, root)
    return df.select(K.LABELLED_UNIT, K.LABELLED_CYCLE, K.SUPPLIED_RUL,
                     fn.cap_rul(F.col(K.SUPPLIED_RUL)).alias("capped_rul"))


def label_failure(spark: SparkSession, root: str) -> DataFrame:
    """The 0/1 within-30-cycles label of every pre-labelled reading."""
    df = _labelled(spark, root)
    return df.select(K.LABELLED_UNIT, K.LABELLED_CYCLE, K.SUPPLIED_RUL,
                     fn.label_failure(F.col(K.SUPPLIED_RUL)).alias("label"))


def feature_magnitude(spark: SparkSession, root: str) -> DataFrame:
    """Mean absolute value of each reading's serving features."""
    return _cycles(spark, root).select(K.UNIT, K.CYCLE, fn.feature_magnitude().alias("magnitude"))


def heuristic_rul(spark: SparkSession, root: str) -> DataFrame:
    """The fallback predicted life of every reading."""
    return _cycles(spark, root).select(K.UNIT, K.CYCLE, fn.heuristic_rul().alias("predicted_rul"))


def health_band(spark: SparkSession, root: str) -> DataFrame:
    """The fallback prediction of every reading and its maintenance band."""
    scored = _cycles(spark, root).select(K.UNIT, K.CYCLE, fn.heuristic_rul().alias("predicted_rul"))
    return scored.withColumn("band", fn.health_band("predicted_rul"))


def flag_from_rul(spark: SparkSession, root: str) -> DataFrame:
    """The fallback prediction used as a failure classifier: flag and ranking score."""
    scored = _cycles(spark, root).select(K.UNIT, K.CYCLE, fn.heuristic_rul().alias("predicted_rul"))
    pred = F.col("predicted_rul")
    return scored.select(K.UNIT, K.CYCLE, pred, fn.flag_from_rul(pred).alias("flag"), (-pred).alias("score"))


# --- projections and lookups ----------------------------------------------------

def drop_unused(spark: SparkSession, root: str) -> DataFrame:
    """Telemetry without the eight columns training never uses."""
    return schema.drop_unused(_cycles(spark, root))


def select_features(spark: SparkSession, root: str) -> DataFrame:
    """The 16 serving features in serving order."""
    return schema.select_features(_cycles(spark, root))


def features_by_prefix(spark: SparkSession, root: str) -> DataFrame:
    """The settings and sensor columns of the pre-labelled export, by name prefix."""
    return schema.features_by_prefix(_labelled(spark, root))


def features_by_exclusion(spark: SparkSession, root: str) -> DataFrame:
    """Every telemetry column except unit, cycle and a label."""
    return schema.features_by_exclusion(_cycles(spark, root))


def require_features(spark: SparkSession, root: str) -> DataFrame:
    """The upload, unchanged, once every serving feature is found."""
    return schema.require_features(_uploads(spark, root))


def assemble_features(spark: SparkSession, root: str) -> DataFrame:
    """Each reading's serving features as one ordered array."""
    return schema.assemble_features(_cycles(spark, root)).select(K.UNIT, K.CYCLE, "features")


def complete_readings(spark: SparkSession, root: str) -> DataFrame:
    """What-if readings with every unset feature set to 0.0."""
    filled = schema.complete_readings(_whatif(spark, root))
    return filled.select("scenario_id", *K.FEATURES)


def dedupe_telemetry(spark: SparkSession, root: str) -> DataFrame:
    """One reading per unit and cycle, the first received."""
    return fleet.dedupe_telemetry(_cycles(spark, root))


def list_units(spark: SparkSession, root: str) -> DataFrame:
    """The distinct units, ascending."""
    return fleet.list_units(_cycles(spark, root))


def unit_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per unit: readings, first and last cycle."""
    return fleet.unit_summary(_cycles(spark, root))


def unit_history(spark: SparkSession, root: str) -> DataFrame:
    """The full readings of the units named in the snapshot requests, in order."""
    return fleet.unit_history(_cycles(spark, root), _requests(spark, root))


def latest_reading(spark: SparkSession, root: str) -> DataFrame:
    """Each unit's reading at its last observed cycle."""
    return fleet.latest_reading(_cycles(spark, root))


def reading_at(spark: SparkSession, root: str) -> DataFrame:
    """The reading at each requested unit and cycle."""
    return fleet.reading_at(_cycles(spark, root), _requests(spark, root))


def sensor_series(spark: SparkSession, root: str) -> DataFrame:
    """The default sensors by cycle for every unit."""
    return fleet.sensor_series(_cycles(spark, root))


def sensor_series_long(spark: SparkSession, root: str) -> DataFrame:
    """The default sensor series, one row per reading and sensor."""
    return fleet.sensor_series_long(_cycles(spark, root))


def preview(spark: SparkSession, root: str) -> DataFrame:
    """The first five upload rows by reading id."""
    return fleet.preview(_uploads(spark, root))


def prediction_view(spark: SparkSession, root: str) -> DataFrame:
    """Scored upload rows with only their ids and the prediction."""
    return fleet.prediction_view(jobs.score_table(_uploads(spark, root)))


# --- scoring ------------------------------------------------------------------

def score_table(spark: SparkSession, root: str) -> DataFrame:
    """Every upload row with the fallback prediction and its source."""
    return jobs.score_table(_uploads(spark, root))


def fleet_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Unit summary and fallback predicted life for every snapshot request."""
    return jobs.fleet_snapshot(_cycles(spark, root), _requests(spark, root))


def assess_readings(spark: SparkSession, root: str) -> DataFrame:
    """What-if scenarios, completed, predicted and banded by the fallback."""
    return jobs.assess_readings(_whatif(spark, root))


def upload_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per upload batch: how many readings lack ids or features, were never scaled or were sent before."""
    return jobs.upload_quality_report(_uploads(spark, root))


def rescue_unscaled_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Every upload's fallback prediction and band, with never-scaled readings scaled first."""
    return jobs.rescue_unscaled_uploads(_uploads(spark, root), _table(spark, root, "raw_cycles"))


def maintenance_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Every reading at which an in-service unit's maintenance band worsened."""
    return jobs.maintenance_alerts(_uploads(spark, root))


def fleet_band_counts(spark: SparkSession, root: str) -> DataFrame:
    """Units per maintenance band, judged on each unit's current upload."""
    return jobs.fleet_band_counts(_uploads(spark, root))


def load_model(spark: SparkSession, root: str) -> DataFrame:
    """Load from a path holding no model, then score the uploads with the fallback."""
    model = modelio.load_model(spark, run_dir(spark, "no-model"))
    scored = jobs.score_table(_uploads(spark, root), model)
    return scored.select("reading_id", "predicted_rul", "prediction_source")


def write_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Write the scored uploads as CSV, and read the written folder back by name."""
    scored = jobs.score_table(_uploads(spark, root))
    path = run_dir(spark, "predictions")
    csvio.write_predictions(scored, path)
    types = dict(csvio.UPLOAD_TYPES, predicted_rul="double", prediction_source="string")
    back = csvio.read_csv_by_name(spark, path, types, multiline=True, nan_as_null=False, keep_empty=True)
    return back.select(*scored.columns)


# --- evaluation ---------------------------------------------------------------


def evaluate_heuristic(spark: SparkSession, root: str) -> DataFrame:
    """All six evaluation figures of the fallback in one row."""
    return _round(jobs.evaluate_heuristic(_cycles(spark, root)))


def evaluate_heuristic_labelled(spark: SparkSession, root: str) -> DataFrame:
    """The fallback's six figures on the pre-labelled export."""
    return _round(jobs.evaluate_heuristic_labelled(_labelled(spark, root)))


def unit_error_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-unit error of the fallback."""
    return _round(jobs.unit_error_report(_cycles(spark, root)))


def scoreboard(spark: SparkSession, root: str) -> DataFrame:
    """F1, ROC area and average precision of the fallback and a least-squares model."""
    return _round(jobs.model_scoreboard(_cycles(spark, root)))


# --- splitting and models -----------------------------------------------------


def balanced_weights(spark: SparkSession, root: str) -> DataFrame:
    """Class weights that balance failure and non-failure pre-labelled rows."""
    df = _labelled(spark, root).where(F.col(K.SUPPLIED_RUL).isNotNull())
    return models.balanced_weights(df.withColumn("label", fn.label_failure(F.col(K.SUPPLIED_RUL))))


def fit_failure_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Coefficients of the balanced logistic failure classifier."""
    model, _ = jobs.classifier_coefficients(_labelled(spark, root))
    return models.terms_frame(spark, models.classifier_terms(model))


def predict_failure(spark: SparkSession, root: str) -> DataFrame:
    """Failure probability and flag of every pre-labelled reading."""
    df = _labelled(spark, root)
    model, _ = jobs.classifier_coefficients(df)
    return models.predict_failure(df, model).select(K.LABELLED_UNIT, K.LABELLED_CYCLE, "probability", "flag")


def fit_linear_rul(spark: SparkSession, root: str) -> DataFrame:
    """Coefficients of the least-squares model of capped remaining life."""
    return models.terms_frame(spark, jobs.linear_on_labelled(_labelled(spark, root)).terms())


def predict_linear_rul(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares life predictions, clipped and unrounded."""
    df = _labelled(spark, root)
    model = jobs.linear_on_labelled(df)
    scored = scoring.raw_prediction(df, model, "_raw")
    return scored.select(K.LABELLED_UNIT, K.LABELLED_CYCLE,
                         fn.clip_prediction(F.col("_raw"), decimals=None).alias("predicted_rul"))


def predict_rul(spark: SparkSession, root: str) -> DataFrame:
    """Upload predictions from a least-squares model through the serving path."""
    model = models.fit_linear_rul(jobs.forest_training_rows(_cycles(spark, root)), K.FEATURES, "rul")
    scored = scoring.predict_rul(_uploads(spark, root), model)
    return scored.select("reading_id", "predicted_rul", "prediction_source")


def compare_baselines(spark: SparkSession, root: str) -> DataFrame:
    """Logistic and linear baselines on one unit-grouped split of the pre-labelled export."""
    return _round(jobs.compare_baselines(_labelled(spark, root)))


def compare_all_models(spark: SparkSession, root: str) -> DataFrame:
    """Fallback, linear, logistic and forest on one unit-grouped split of the telemetry."""
    return _round(jobs.compare_all_models(_cycles(spark, root)))


def forest_holdout_eval(spark: SparkSession, root: str) -> DataFrame:
    """The forest's error on held-out units."""
    return _round(jobs.forest_holdout_eval(_cycles(spark, root)))


def forest_unit_report(spark: SparkSession, root: str) -> DataFrame:
    """Per held-out unit: the forest's error, to find the engines it serves worst."""
    return _round(jobs.forest_unit_report(_cycles(spark, root)))


def fit_forest_rul(spark: SparkSession, root: str) -> DataFrame:
    """The forest's in-sample fit on every usable telemetry row."""
    return jobs.forest_fit_in_sample(_cycles(spark, root))


def unify_training_data(spark: SparkSession, root: str) -> DataFrame:
    """Both fleets' usable readings in one labelled training table."""
    return jobs.unify_training_data(_cycles(spark, root), _labelled(spark, root))


def scale_raw_telemetry(spark: SparkSession, root: str) -> DataFrame:
    """Unscaled telemetry, z-scaled by its training units, with every unit's side of the split."""
    return jobs.scale_raw_telemetry(_table(spark, root, "raw_cycles"), run_dir(spark, "scaling"))


def train_rul_model(spark: SparkSession, root: str) -> DataFrame:
    """Train the forest on the telemetry and save it; one summary row."""
    _, summary = jobs.train_rul_model(_cycles(spark, root), run_dir(spark, "rul-model"))
    return summary


def save_model(spark: SparkSession, root: str) -> DataFrame:
    """Fit, save twice to one path, reload, and score the uploads with both copies."""
    model = jobs.fit_forest(_cycles(spark, root))
    path = run_dir(spark, "saved-model")
    modelio.save_model(model, path, overwrite=True)
    modelio.save_model(model, path, overwrite=True)
    reloaded = modelio.load_model(spark, path)
    uploads = _uploads(spark, root)
    first = scoring.predict_rul(uploads, model).select("reading_id", "predicted_rul")
    second = scoring.predict_rul(uploads, reloaded).select(
        "reading_id", F.col("predicted_rul").alias("reloaded_rul"))
    return first.join(second, "reading_id")


def score_table_with_model(spark: SparkSession, root: str) -> DataFrame:
    """Validate the upload, train the forest, and score the upload with it."""
    uploads = schema.require_features(_uploads(spark, root))
    return jobs.score_table(uploads, jobs.fit_forest(_cycles(spark, root)))


def fleet_snapshot_with_model(spark: SparkSession, root: str) -> DataFrame:
    """Fleet snapshot with the trained forest's in-sample prediction."""
    cycles = _cycles(spark, root)
    return jobs.fleet_snapshot(cycles, _requests(spark, root), jobs.fit_forest(cycles))


def assess_readings_with_model(spark: SparkSession, root: str) -> DataFrame:
    """What-if scenarios assessed by the trained forest."""
    return jobs.assess_readings(_whatif(spark, root), jobs.fit_forest(_cycles(spark, root)))


def sensor_importance(spark: SparkSession, root: str) -> DataFrame:
    """How much the forest's held-out error grows without each setting and sensor."""
    return forests.sensor_importance(_cycles(spark, root))


def prediction_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Held-out forest predictions with a range that holds the true life nine times in ten."""
    return forests.prediction_ranges(_cycles(spark, root), run_dir(spark, "ranged-model"))


def serve_saved_baselines(spark: SparkSession, root: str) -> DataFrame:
    """Every pre-labelled reading scored by the linear and logistic models, before and after saving them."""
    return forests.serve_saved_baselines(_labelled(spark, root), run_dir(spark, "baselines"))


def retraining_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Month by month: the error of a model trained on earlier failures, and of one six months staler."""
    return reports.retraining_backtest(_cycles(spark, root))


# --- reports on the fleet's history ---------------------------------------------

def feature_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Per month and feature: how far uploads have moved from the telemetry, to decide when to retrain."""
    return reports.feature_drift_report(_cycles(spark, root), _uploads(spark, root))


def compare_maintenance_policies(spark: SparkSession, root: str) -> DataFrame:
    """Failures and life used when replacing units on predicted life and on fixed schedules."""
    return reports.compare_maintenance_policies(_cycles(spark, root), _labelled(spark, root))


def fleet_snapshot_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Every snapshot request answered from the telemetry that had arrived by then."""
    return reports.fleet_snapshot_as_of(_cycles(spark, root), _requests(spark, root))


def fleet_survival(spark: SparkSession, root: str) -> DataFrame:
    """The share of the fleet that lives past each cycle."""
    return reports.fleet_survival(_cycles(spark, root), _uploads(spark, root))


def wear_onset(spark: SparkSession, root: str) -> DataFrame:
    """The cycle at which each unit's sensors begin to drift."""
    return reports.wear_onset(_cycles(spark, root))


def telemetry_gaps(spark: SparkSession, root: str) -> DataFrame:
    """The stretches of cycles that each unit never delivered."""
    return reports.telemetry_gaps(_cycles(spark, root))


def served_prediction_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Month by month, how right the served predictions were for units that have failed since."""
    return reports.served_prediction_outcomes(_cycles(spark, root), _uploads(spark, root))


# --- streaming ----------------------------------------------------------------

def _stream(spark, root, name):
    return stream_table(tune(spark), table_path(root, name))


def stream_score_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Stream the uploads through the fallback into an append table, then read it."""
    out, ckpt = run_dir(spark, "scored-uploads"), run_dir(spark, "scored-uploads-checkpoint")
    streaming.run_to_end(streaming.stream_score_uploads(_stream(spark, root, "scoring_uploads"), out, ckpt))
    return spark.read.parquet(out)


def stream_score_telemetry(spark: SparkSession, root: str) -> DataFrame:
    """Stream the telemetry through the fallback and band, then read the appended table."""
    out, ckpt = run_dir(spark, "scored-telemetry"), run_dir(spark, "scored-telemetry-checkpoint")
    streaming.run_to_end(streaming.stream_score_telemetry(_stream(spark, root, "engine_cycles"), out, ckpt))
    return spark.read.parquet(out)


def stream_assess_readings(spark: SparkSession, root: str) -> DataFrame:
    """Stream what-if scenarios through the assessment, then read the appended table."""
    out, ckpt = run_dir(spark, "assessed"), run_dir(spark, "assessed-checkpoint")
    streaming.run_to_end(streaming.stream_assess_readings(_stream(spark, root, "whatif_readings"), out, ckpt))
    return spark.read.parquet(out)


def stream_latest_health(spark: SparkSession, root: str) -> DataFrame:
    """Stream uploads into per-unit current health, then read each unit's current row."""
    out, ckpt = run_dir(spark, "latest-health"), run_dir(spark, "latest-health-checkpoint")
    streaming.run_to_end(streaming.stream_latest_health(_stream(spark, root, "scoring_uploads"), out, ckpt))
    return streaming.read_latest_health(spark, out)


def stream_label_rul(spark: SparkSession, root: str) -> DataFrame:
    """Stream the telemetry into a labelled training table, and close it once the stream has ended."""
    out, ckpt = run_dir(spark, "labelled-telemetry"), run_dir(spark, "labelled-telemetry-checkpoint")
    streaming.run_to_end(streaming.stream_label_rul(_stream(spark, root, "engine_cycles"), out, ckpt))
    streaming.release_labels(spark, out, quiet_days=None)
    return streaming.read_labels(spark, out)
