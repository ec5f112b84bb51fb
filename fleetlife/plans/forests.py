"""What the remaining-life forest relies on, how far to trust it, and serving saved models."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlife import constants as K
from fleetlife.functions import clip_prediction, health_band
from fleetlife.operators import apply_split, failure_probability, fit_forest_rul, predict_rul, raw_prediction, split_units
from fleetlife.operators.running import exact_quantiles, running
from fleetlife.operators.sizing import stored
from fleetlife.plans.jobs import classifier_coefficients, forest_training_rows, linear_on_labelled, split_rows
from fleetlife.sources.models import load_model, save_model


def with_partner(df: DataFrame, columns: Sequence[str], seed: int = K.SEED) -> DataFrame:
    """Every row with ``partner``, the ``columns`` of a random row; each row is a partner exactly once.

    The rows are ranked in two random orders, and those of equal rank are joined.
    """
    def ranked(salt: int) -> DataFrame:
        dealt = df.withColumns({"_at": F.xxhash64(F.lit(seed), F.lit(salt), F.monotonically_increasing_id()), "_one": F.lit(1)})
        return running(dealt, [], F.shiftright("_at", 54), "_at", {"_rank": ("sum", "_one")}, inclusive=False)
    partners = ranked(1).select("_rank", F.struct(*columns).alias("partner"))
    return ranked(0).join(partners, "_rank").select(*df.columns, "partner")


def sensor_importance(telemetry: DataFrame, features: Sequence[str] = K.FEATURES, seed: int = K.SEED,
                      test_fraction: float = K.TEST_FRACTION, trees: int = K.FOREST_TREES, max_depth: int = K.FOREST_DEPTH) -> DataFrame:
    """Per feature: the forest's held-out error, and that error once the feature's values are shuffled among the rows.

    The forest is fitted once, on the other units.  One random partner per held-out row
    supplies the shuffled value of each feature in turn.
    """
    data = split_rows(forest_training_rows(telemetry), K.UNIT, seed, test_fraction, telemetry)
    forest = fit_forest_rul(data.where("split = 'train'"), features, "rul", trees=trees, seed=seed, max_depth=max_depth)
    held = stored(with_partner(data.where("split = 'test'").select("rul", *features), features, seed), "shuffled")
    changed = F.explode(F.array(F.lit(""), *map(F.lit, features))).alias("feature")
    tried = held.select("rul", changed, "partner", *features).select(
        "rul", "feature", *(F.when(F.col("feature") == f, F.col(f"partner.{f}")).otherwise(F.col(f)).alias(f) for f in features))
    e = clip_prediction(F.col("_raw"), decimals=None) - F.col("rul")
    errors = raw_prediction(tried, forest, "_raw").groupBy("feature").agg(F.sqrt(F.avg(e * e)).alias("shuffled_rmse"))
    unchanged = F.max(F.when(F.col("feature") == "", F.col("shuffled_rmse"))).over(Window.partitionBy())  # over one row per feature
    return errors.select("feature", unchanged.alias("rmse"), "shuffled_rmse").where("feature != ''")


def three_way_split(rows: DataFrame, unit: str = K.UNIT, fraction: float = K.TEST_FRACTION, seed: int = K.SEED) -> DataFrame:
    """Every row with its unit's ``split``: 'test' and 'calibration' hold ``ceil(fraction * units)`` units each, 'train' the rest."""
    first = stored(split_units(rows, unit, fraction, seed), "split")
    rest = first.where("split = 'train'").select(unit)
    size = first.where("split = 'test'").count()
    second = split_units(rest, unit, (size - 0.5) / rest.count(), seed + 1)
    roles = first.where("split = 'test'").unionByName(second.select(unit, F.when(F.col("split") == "test", "calibration").otherwise("train").alias("split")))
    return apply_split(rows, roles, unit)


def with_ranges(scored: DataFrame, ranges: DataFrame) -> DataFrame:
    """Scored rows (``predicted_rul``, ``band``) with ``lower`` and ``upper``, by their band's row in ``ranges``."""
    bound = lambda c: clip_prediction(F.col("predicted_rul") + F.col(c), decimals=None)
    return scored.join(F.broadcast(ranges), "band", "left").select(*scored.columns, bound("low").alias("lower"), bound("high").alias("upper"))  # a row per band


def prediction_ranges(telemetry: DataFrame, path: str, share: float = 0.9, seed: int = K.SEED, fraction: float = K.TEST_FRACTION,
                      trees: int = K.FOREST_TREES, max_depth: int = K.FOREST_DEPTH) -> DataFrame:
    """The forest's predictions for units it never saw, each with a range that holds the true life in ``share`` of cases.

    The ranges are the errors, band by band, on a further set of units.  The model is
    saved under ``path``/model and each band's errors under ``path``/ranges.
    """
    data = stored(three_way_split(forest_training_rows(telemetry), K.UNIT, fraction, seed), "three-way-split")
    forest = fit_forest_rul(data.where("split = 'train'"), K.FEATURES, "rul", trees=trees, seed=seed, max_depth=max_depth)
    scored = raw_prediction(data.where("split != 'train'"), forest, "_raw").withColumn("predicted_rul", clip_prediction(F.col("_raw"), decimals=None))
    scored = stored(scored.select("split", K.UNIT, K.CYCLE, "rul", "predicted_rul", health_band(F.col("predicted_rul")).alias("band")), "held-out")
    errors = scored.where("split = 'calibration'").select("band", (F.col("rul") - F.col("predicted_rul")).alias("error"))
    save_model(forest, f"{path}/model")
    exact_quantiles(errors, "band", "error", {"low": (1 - share) / 2, "high": (1 + share) / 2}).write.parquet(f"{path}/ranges")
    ranges = telemetry.sparkSession.read.parquet(f"{path}/ranges")
    return with_ranges(scored.where("split = 'test'").drop("split"), ranges)


def serve_saved_baselines(labelled: DataFrame, path: str) -> DataFrame:
    """Fit, save and reload the linear and logistic models, and score every reading with both copies of each."""
    spark = labelled.sparkSession
    linear, classifier = linear_on_labelled(labelled), classifier_coefficients(labelled)[0]
    saved = {name: load_model(spark, save_model(model, f"{path}/{name}", overwrite=True)) for name, model in (("linear", linear), ("logistic", classifier))}
    scored = labelled
    for model, name in ((linear, "predicted_rul"), (saved["linear"], "reloaded_rul")):
        scored = predict_rul(scored, model, output=name).drop("prediction_source")
    for model, name in ((classifier, "probability"), (saved["logistic"], "reloaded_probability")):
        scored = failure_probability(scored, model, name)
    return scored.select(K.LABELLED_UNIT, K.LABELLED_CYCLE, "predicted_rul", "reloaded_rul", "probability", "reloaded_probability")
