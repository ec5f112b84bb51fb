"""End-to-end jobs composed from the operators.

Each job takes DataFrames (and, where it persists something, a path) and
returns a DataFrame; reading the inputs is left to the caller.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlife import constants as K
from fleetlife.functions import (
    cap_rul, clip_prediction, flag_from_probability, flag_from_rul, health_band, heuristic_rul,
    label_failure, nan_to_null,
)
from fleetlife.operators import (
    apply_split, classification_metrics, complete_readings, complete_rows,
    drop_unused, first_per_key, fit_failure_classifier, fit_forest_rul, fit_linear_rul, label_rul,
    predict_rul, prefix_columns, raw_prediction, readings_at, regression_metrics, remaining_life,
    require_features, split_units, unit_summary, with_ids,
)
from fleetlife.operators.metrics import evaluation_metrics, scoreboard
from fleetlife.operators.models import failure_probability
from fleetlife.operators.scaling import UNSCALED_ABOVE, is_unscaled, learn_scaling, scaled_columns
from fleetlife.operators.schema import complete
from fleetlife.operators.sizing import join_checked
from fleetlife.session import shared_dir
from fleetlife.sources.csv import UPLOAD_TYPES, read_csv_by_name, read_upload_csv, write_predictions
from fleetlife.sources.models import save_model

EVALUATION_COLUMNS = ("model", "test_units", "test_rows", "rmse", "mae", "phm_score",
                      "f1", "roc_auc", "average_precision")


# --- labelling and the fallback's urgency ------------------------------------

def reading_urgency(telemetry: DataFrame, model=None) -> DataFrame:
    """For every reading: capped remaining life, predicted life and urgency band."""
    scored = predict_rul(label_rul(telemetry), model)
    return scored.select(K.UNIT, K.CYCLE, "rul", "predicted_rul",
                         health_band(F.col("predicted_rul")).alias("band"))


def failure_view(telemetry: DataFrame, features: Sequence[str] = K.FEATURES,
                 horizon: int = K.HORIZON) -> DataFrame:
    """Every reading with its capped life ``rul`` and failure ``label`` from the uncapped life."""
    rows = remaining_life(telemetry)
    return rows.withColumn("label", label_failure(F.col("rul_uncapped"), horizon))


def heuristic_scored(telemetry: DataFrame, features: Sequence[str] = K.FEATURES,
                     horizon: int = K.HORIZON) -> DataFrame:
    """Labelled readings scored by the fallback: truth, prediction, label, flag and score."""
    rows = failure_view(telemetry, features, horizon).withColumn("predicted_rul", heuristic_rul(features))
    pred = F.col("predicted_rul")
    return rows.select(
        K.UNIT, K.CYCLE, "rul", pred, "label",
        flag_from_rul(pred, horizon).alias("flag"), (-pred).alias("score"),
    ).where(F.col("rul").isNotNull() & pred.isNotNull())


def evaluate(scored: DataFrame, truth: str = "rul", prediction: str = "predicted_rul",
             label: str = "label", flag: str = "flag", score: str = "score",
             by: Sequence[str] = ()) -> DataFrame:
    """``rows`` and the six evaluation figures of scored rows, per group."""
    return evaluation_metrics(scored, truth, prediction, label, flag, score, by)


def evaluate_heuristic(telemetry: DataFrame) -> DataFrame:
    """The fallback's six figures over every labelled reading, in one row."""
    return evaluate(heuristic_scored(telemetry))


def evaluate_heuristic_labelled(labelled: DataFrame, cap: int = K.RUL_CAP,
                                horizon: int = K.HORIZON) -> DataFrame:
    """The fallback's six figures on a pre-labelled export against its supplied life."""
    features = ("operational_setting_1", "operational_setting_2") + K.FEATURES[2:]
    labelled = labelled.withColumn("predicted_rul", heuristic_rul(features))
    pred = F.col("predicted_rul")
    rul = F.col(K.SUPPLIED_RUL)
    rows = labelled.select(
        cap_rul(rul, cap).alias("truth"), pred,
        label_failure(rul, horizon).alias("label"), flag_from_rul(pred, horizon).alias("flag"),
        (-pred).alias("score"),
    ).where(F.col("truth").isNotNull() & F.col("predicted_rul").isNotNull())
    return evaluate(rows, truth="truth")


def unit_error_report(telemetry: DataFrame) -> DataFrame:
    """Per unit: rows, RMSE, MAE and maintenance score of the fallback."""
    return regression_metrics(heuristic_scored(telemetry), "rul", "predicted_rul", [K.UNIT])


# --- scoring ------------------------------------------------------------------

def score_table(uploads: DataFrame, model=None) -> DataFrame:
    """Validate an upload, then append the prediction and its source to every row."""
    return predict_rul(require_features(uploads), model)


def assess_readings(readings: DataFrame, model=None, keep: Sequence[str] = ("scenario_id",)) -> DataFrame:
    """What-if scenarios: unset features become 0.0, then predict and band."""
    filled = complete_readings(readings)
    scored = predict_rul(filled, model)
    return scored.select(*keep, *K.FEATURES, "predicted_rul",
                         health_band(F.col("predicted_rul")).alias("band"))


def fleet_snapshot(telemetry: DataFrame, requests: DataFrame, model=None) -> DataFrame:
    """For each request: the unit's summary and the predicted life at the requested
    (or, when null, latest) cycle.  Unknown units and unsent cycles give no row."""
    wanted = requests.select(K.UNIT).where(F.col(K.UNIT).isNotNull()).distinct()
    clean = join_checked(with_ids(telemetry), wanted, K.UNIT, "left_semi")
    summary = unit_summary(clean)
    asked = (requests.select("request_id", K.UNIT, F.col(K.CYCLE).alias("_requested"))
             .join(summary, K.UNIT, "inner")
             .withColumn(K.CYCLE, F.coalesce(F.col("_requested"), F.col("last_cycle"))))
    found = readings_at(clean, asked.select(K.UNIT, K.CYCLE))
    scored = predict_rul(found, model).select(K.UNIT, K.CYCLE, "predicted_rul")
    return asked.join(scored, [K.UNIT, K.CYCLE], "inner").select(
        "request_id", K.UNIT, K.CYCLE, "records", "first_cycle", "last_cycle", "predicted_rul",
        health_band(F.col("predicted_rul")).alias("band"))


def current_readings(uploads: DataFrame) -> DataFrame:
    """Each unit's current upload row: largest cycle, then earliest upload, then smallest id."""
    order = [F.col(K.CYCLE).desc(), F.col("uploaded_at").asc(), F.col("reading_id").asc()]
    return first_per_key(with_ids(uploads), [K.UNIT], order)


def fleet_band_counts(uploads: DataFrame, model=None) -> DataFrame:
    """How many units sit in each band, judged on each unit's current reading."""
    scored = predict_rul(current_readings(uploads), model)
    return (scored.select(health_band(F.col("predicted_rul")).alias("band"))
            .groupBy("band").agg(F.count(F.lit(1)).alias("units")))


def upload_quality_report(uploads: DataFrame, unscaled_above: float = UNSCALED_ABOVE) -> DataFrame:
    """Per upload batch: readings, and how many of them are unusable in which way.

    A reading is ``unscaled`` when more than half of its sensors exceed
    ``unscaled_above``, and ``repeated`` when an earlier one has the same unit,
    cycle and features.  Missing values agree with each other.
    """
    values = {f: nan_to_null(F.col(f)) + F.lit(0.0) for f in K.FEATURES}  # adding 0.0 makes -0.0 equal 0.0
    rows = uploads.select("upload_id", "uploaded_at", "reading_id", K.UNIT, K.CYCLE, *(c.alias(f) for f, c in values.items()))
    same = Window.partitionBy(K.UNIT, K.CYCLE, *K.FEATURES).orderBy("uploaded_at", "reading_id")
    marked = rows.select(
        "upload_id", (F.col(K.UNIT).isNull() | F.col(K.CYCLE).isNull()).alias("without_ids"),
        (~complete(K.FEATURES)).alias("incomplete"), is_unscaled(above=unscaled_above).alias("unscaled"),
        (F.row_number().over(same) > 1).alias("repeated"))
    return marked.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("readings"),
        *(F.count_if(c).alias(c) for c in ("without_ids", "incomplete", "unscaled", "repeated")))


def rescue_unscaled_uploads(uploads: DataFrame, raw: DataFrame, model=None) -> DataFrame:
    """Score every upload, after scaling those readings that were sent unscaled.

    They are scaled by all of the ``raw`` telemetry.  Each reading is judged by
    itself, as an unscaled one may sit in a scaled upload.
    """
    scaled = scaled_columns(learn_scaling(raw, K.FEATURES))
    marked = uploads.select("reading_id", "upload_id", *K.FEATURES, is_unscaled().alias("unscaled"))
    rescued = marked.withColumns({f: F.when(F.col("unscaled"), scaled[f]).otherwise(F.col(f)) for f in K.FEATURES})
    return predict_rul(rescued, model).select(
        "reading_id", "upload_id", "unscaled", "predicted_rul", health_band(F.col("predicted_rul")).alias("band"))


def maintenance_alerts(uploads: DataFrame, model=None) -> DataFrame:
    """One row per reading whose band is worse than its unit's band before; units start healthy.

    The first upload of a unit's cycle counts; readings without a prediction are skipped.
    """
    first = first_per_key(with_ids(uploads), [K.UNIT, K.CYCLE], [F.col("uploaded_at").asc(), F.col("reading_id").asc()])
    judged = (predict_rul(first, model).where(F.col("predicted_rul").isNotNull())
              .select("reading_id", K.UNIT, K.CYCLE, health_band(F.col("predicted_rul")).alias("band"), "predicted_rul"))
    before = F.lag("band", 1, K.BAND_HEALTHY).over(Window.partitionBy(K.UNIT).orderBy(K.CYCLE))
    rank = lambda band: F.when(band == K.BAND_CRITICAL, 2).when(band == K.BAND_WARNING, 1).otherwise(0)
    return (judged.withColumn("previous_band", before).where(rank(F.col("band")) > rank(F.col("previous_band")))
            .select("reading_id", K.UNIT, K.CYCLE, "previous_band", "band", "predicted_rul"))


# --- training -----------------------------------------------------------------

def forest_training_rows(telemetry: DataFrame, features: Sequence[str] = K.FEATURES) -> DataFrame:
    """Labelled rows usable for training: labels first, then rows with ids and all features."""
    labelled = label_rul(drop_unused(telemetry))
    return complete_rows(labelled, features, required=(K.UNIT, K.CYCLE))


def unify_training_data(telemetry: DataFrame, labelled: DataFrame, horizon: int = K.HORIZON,
                        cap: int = K.RUL_CAP) -> DataFrame:
    """Usable rows of both exports under one set of names, with capped life and failure label.

    Life is derived for run-to-failure telemetry, from each unit's last cycle
    over all rows, and taken as supplied for the pre-labelled export, some of
    whose units still fly.  ``source`` tells equal unit numbers apart.
    """
    settings = {"operational_setting_1": "op_setting_1", "operational_setting_2": "op_setting_2"}
    derived = remaining_life(telemetry).withColumn("_life", F.col("rul_uncapped"))
    supplied = labelled.withColumnsRenamed({K.LABELLED_UNIT: K.UNIT, K.LABELLED_CYCLE: K.CYCLE, K.SUPPLIED_RUL: "_life", **settings})

    def usable(rows: DataFrame, source: str) -> DataFrame:
        life = F.col("_life")
        return complete_rows(rows, required=(K.UNIT, K.CYCLE, "_life")).select(
            F.lit(source).alias("source"), K.UNIT, K.CYCLE, *K.FEATURES,
            cap_rul(life, cap).cast("bigint").alias("rul"), label_failure(life, horizon).cast("int").alias("label"))
    return usable(derived, "engine_cycles").unionByName(usable(supplied, "labelled_cycles"))


def scale_raw_telemetry(raw: DataFrame, path: str, seed: int = K.SEED, test_fraction: float = K.TEST_FRACTION) -> DataFrame:
    """Every row with its unit's ``split`` and all settings and sensors scaled by the training units alone.

    The scaling is written to ``path``, so that later readings can be scaled
    alike.  Rows without a unit are scaled too, but belong to neither side.
    """
    split = split_units(raw, K.UNIT, test_fraction, seed)
    rows = join_checked(raw, split, K.UNIT, "left")
    learn_scaling(rows.where(F.col("split") == "train")).write.parquet(path)
    scaled = scaled_columns(raw.sparkSession.read.parquet(path))
    return rows.select("record_id", K.UNIT, K.CYCLE, "split", *(c.alias(name) for name, c in scaled.items()))


def train_rul_model(telemetry: DataFrame, path: str, trees: int = K.FOREST_TREES,
                    seed: int = K.SEED, max_depth: int = K.FOREST_DEPTH):
    """Prune, label, fit the forest on every usable row and save it (replacing any earlier copy).

    Returns the model and a one-row summary: rows, units, features, trees.
    """
    rows = forest_training_rows(telemetry)
    model = fit_forest_rul(rows, K.FEATURES, "rul", trees=trees, seed=seed, max_depth=max_depth)
    save_model(model, path, overwrite=True)
    summary = rows.agg(F.count(F.lit(1)).alias("rows"), F.countDistinct(K.UNIT).alias("units")).select(
        "rows", "units", F.lit(len(K.FEATURES)).alias("features"), F.lit(trees).alias("trees"))
    return model, summary


def fit_forest(telemetry: DataFrame, trees: int = K.FOREST_TREES, seed: int = K.SEED,
               max_depth: int = K.FOREST_DEPTH):
    """The remaining-life forest fitted on every usable telemetry row."""
    return fit_forest_rul(forest_training_rows(telemetry), K.FEATURES, "rul",
                          trees=trees, seed=seed, max_depth=max_depth)


def forest_fit_in_sample(telemetry: DataFrame, model=None) -> DataFrame:
    """The forest's in-sample fit: unit, cycle, rul and the fitted value, per usable row."""
    rows = forest_training_rows(telemetry)
    model = model or fit_forest_rul(rows, K.FEATURES, "rul")
    fitted = raw_prediction(rows, model, "_raw")
    return fitted.select(K.UNIT, K.CYCLE, "rul",
                         clip_prediction(F.col("_raw"), decimals=None).alias("fitted"))


# --- model comparison ---------------------------------------------------------

def evaluate_models(scored: DataFrame, unit: str, truth: str = "truth",
                    prediction: str = "prediction") -> DataFrame:
    """Per model: held-out units and rows, regression figures (null without a
    life prediction) and the failure-ranking figures."""
    base = scored.groupBy("model").agg(F.countDistinct(unit).alias("test_units"),
                                       F.count(F.lit(1)).alias("test_rows"))
    reg = regression_metrics(scored, truth, prediction, ["model"]).drop("rows")
    cls = classification_metrics(scored, "label", "flag", "score", ["model"])
    return base.join(reg, "model", "left").join(cls, "model", "left").select(*EVALUATION_COLUMNS)


def _life_model_rows(name: str, rows: DataFrame, unit: str, pred, horizon: int) -> DataFrame:
    staged = rows.withColumn("prediction", pred)
    p = F.col("prediction")
    return staged.select(F.lit(name).alias("model"), unit, F.col("truth"), p,
                         "label", flag_from_rul(p, horizon).alias("flag"), (-p).alias("score"))


def _classifier_rows(name: str, test: DataFrame, model, unit: str) -> DataFrame:
    scored = failure_probability(test, model, "_probability")
    p = F.col("_probability")
    return scored.select(F.lit(name).alias("model"), unit, F.col("truth"),
                         F.lit(None).cast("double").alias("prediction"), "label",
                         flag_from_probability(p).alias("flag"), p.alias("score"))


def model_scoreboard(telemetry: DataFrame, horizon: int = K.HORIZON, cap: int = K.RUL_CAP) -> DataFrame:
    """F1, ROC area and average precision of the fallback and of a least-squares model
    fitted on the same rows, against the same failure labels."""
    features = list(K.FEATURES)
    rows = complete_rows(failure_view(telemetry, features, horizon), features, required=(K.UNIT, K.CYCLE))
    linear = fit_linear_rul(rows, features, "rul")
    parts = [("heuristic", heuristic_rul(features, cap)),
             ("linear", clip_prediction(linear.prediction(), cap, decimals=None))]
    scored = None
    for name, pred in parts:
        p = F.col("_prediction")
        part = rows.withColumn("_prediction", pred).select(
            F.lit(name).alias("model"), "label", flag_from_rul(p, horizon).alias("flag"), (-p).alias("score"))
        scored = part if scored is None else scored.unionByName(part)
    return scoreboard(scored)


def split_rows(rows: DataFrame, unit: str, seed: int = K.SEED,
               test_fraction: float = K.TEST_FRACTION, fleet: DataFrame | None = None) -> DataFrame:
    """Rows with their unit's ``split``, computed once for every model.

    The held-out share is taken of all units of ``fleet`` (default: ``rows``),
    whether or not they have usable rows.

    The result is checkpointed to the shared folder: each model fit reads
    it, and a lost executor is then recovered from the written rows rather
    than by recomputing the split from the source.
    """
    shared_dir(rows.sparkSession)
    assignment = split_units(rows if fleet is None else fleet, unit, test_fraction, seed)
    return apply_split(rows, assignment, unit).checkpoint(eager=True)


def compare_baselines(labelled: DataFrame, horizon: int = K.HORIZON, cap: int = K.RUL_CAP,
                      seed: int = K.SEED, test_fraction: float = K.TEST_FRACTION) -> DataFrame:
    """A balanced logistic classifier and a least-squares regressor on one unit-grouped
    split of a pre-labelled export; class weights come from the training rows only."""
    unit = K.LABELLED_UNIT
    features = prefix_columns(labelled)
    rows = complete_rows(labelled, features, required=(unit, K.SUPPLIED_RUL)).withColumns({
        "label": label_failure(F.col(K.SUPPLIED_RUL), horizon),
        "truth": cap_rul(F.col(K.SUPPLIED_RUL), cap).cast("double")})
    data = split_rows(rows, unit, seed, test_fraction, labelled)
    train, test = data.where(F.col("split") == "train"), data.where(F.col("split") == "test")
    classifier = fit_failure_classifier(train, features, "label")
    linear = fit_linear_rul(train, features, "truth")
    linear_pred = clip_prediction(linear.prediction(), cap, decimals=None)
    scored = _classifier_rows("logistic", test, classifier, unit).unionByName(
        _life_model_rows("linear", test, unit, linear_pred, horizon))
    return evaluate_models(scored, unit)


def compare_all_models(telemetry: DataFrame, horizon: int = K.HORIZON, cap: int = K.RUL_CAP,
                       seed: int = K.SEED, test_fraction: float = K.TEST_FRACTION,
                       trees: int = K.FOREST_TREES, max_depth: int = K.FOREST_DEPTH) -> DataFrame:
    """Fallback, linear, logistic and forest models on one unit-grouped split of
    run-to-failure telemetry, with regression and failure-ranking figures."""
    unit, features = K.UNIT, list(K.FEATURES)
    labelled = failure_view(drop_unused(telemetry), features, horizon)
    rows = complete_rows(labelled, features, required=(K.UNIT, K.CYCLE)).withColumn(
        "truth", F.col("rul").cast("double"))
    data = split_rows(rows, unit, seed, test_fraction, telemetry)
    train, test = data.where(F.col("split") == "train"), data.where(F.col("split") == "test")
    linear = fit_linear_rul(train, features, "truth")
    classifier = fit_failure_classifier(train, features, "label")
    forest = fit_forest_rul(train, features, "truth", trees=trees, seed=seed, max_depth=max_depth)
    forest_pred = raw_prediction(test, forest, "_forest")
    parts = [
        _life_model_rows("heuristic", test, unit, heuristic_rul(features, cap), horizon),
        _life_model_rows("linear", test, unit, clip_prediction(linear.prediction(), cap, None), horizon),
        _classifier_rows("logistic", test, classifier, unit),
        _life_model_rows("forest", forest_pred, unit, clip_prediction(F.col("_forest"), cap, None), horizon),
    ]
    scored = parts[0]
    for part in parts[1:]:
        scored = scored.unionByName(part)
    return evaluate_models(scored, unit)


def forest_holdout_eval(telemetry: DataFrame, cap: int = K.RUL_CAP, seed: int = K.SEED,
                        test_fraction: float = K.TEST_FRACTION, trees: int = K.FOREST_TREES,
                        max_depth: int = K.FOREST_DEPTH) -> DataFrame:
    """Hold out whole units, train the forest on the rest, report its held-out error."""
    rows = forest_training_rows(telemetry)
    data = split_rows(rows, K.UNIT, seed, test_fraction, telemetry)
    train, test = data.where(F.col("split") == "train"), data.where(F.col("split") == "test")
    forest = fit_forest_rul(train, K.FEATURES, "rul", trees=trees, seed=seed, max_depth=max_depth)
    pred = raw_prediction(test, forest, "_raw").withColumn(
        "prediction", clip_prediction(F.col("_raw"), cap, decimals=None))
    pred = pred.withColumn("_all", F.lit(0))
    units = pred.groupBy("_all").agg(F.countDistinct(K.UNIT).alias("test_units"),
                                     F.count(F.lit(1)).alias("test_rows"))
    metrics = regression_metrics(pred, "rul", "prediction", ["_all"])
    return units.join(metrics, "_all", "left").select("test_units", "test_rows", "rmse", "mae", "phm_score")


def forest_unit_report(telemetry: DataFrame, cap: int = K.RUL_CAP, seed: int = K.SEED,
                       test_fraction: float = K.TEST_FRACTION, trees: int = K.FOREST_TREES,
                       max_depth: int = K.FOREST_DEPTH) -> DataFrame:
    """Per held-out unit: rows, RMSE, MAE and maintenance score of the forest
    trained on the other units, to find the engines it serves worst."""
    rows = forest_training_rows(telemetry)
    data = split_rows(rows, K.UNIT, seed, test_fraction, telemetry)
    train, test = data.where(F.col("split") == "train"), data.where(F.col("split") == "test")
    forest = fit_forest_rul(train, K.FEATURES, "rul", trees=trees, seed=seed, max_depth=max_depth)
    pred = raw_prediction(test, forest, "_raw").withColumn(
        "prediction", clip_prediction(F.col("_raw"), cap, decimals=None))
    return regression_metrics(pred, "rul", "prediction", [K.UNIT])


def score_upload_csv(spark, source: str, target: str, model=None) -> DataFrame:
    """The upload flow end to end: read a CSV upload by header name, validate it,
    append the prediction, write every column plus the prediction as CSV, and
    return the written table read back."""
    uploads = read_upload_csv(spark, source)
    scored = score_table(uploads, model)
    write_predictions(scored, target)
    types = dict(UPLOAD_TYPES, predicted_rul="double", prediction_source="string")
    return read_csv_by_name(spark, target, types, multiline=True).select(*scored.columns)


def classifier_coefficients(labelled: DataFrame, horizon: int = K.HORIZON):
    """The balanced logistic classifier fitted on every usable pre-labelled row, and its features."""
    unit = K.LABELLED_UNIT
    features = prefix_columns(labelled)
    rows = complete_rows(labelled, features, required=(unit, K.SUPPLIED_RUL)).withColumn(
        "label", label_failure(F.col(K.SUPPLIED_RUL), horizon))
    return fit_failure_classifier(rows, features, "label"), features


def linear_on_labelled(labelled: DataFrame, cap: int = K.RUL_CAP):
    """The least-squares model of capped life fitted on every usable pre-labelled row."""
    unit = K.LABELLED_UNIT
    features = prefix_columns(labelled)
    rows = complete_rows(labelled, features, required=(unit, K.SUPPLIED_RUL)).withColumn(
        "truth", cap_rul(F.col(K.SUPPLIED_RUL), cap).cast("double"))
    return fit_linear_rul(rows, features, "truth")
