"""The one serving path: score readings with a fitted model or the fallback.

Scoring is a narrow projection: it appends ``predicted_rul`` and
``prediction_source`` to every input row, keeps every input column, needs no
shuffle and works unchanged on a streaming DataFrame.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlife import constants as K
from fleetlife.functions import clip_prediction, heuristic_rul
from fleetlife.operators.models import PREDICTION, LinearRul, model_features, output_column
from fleetlife.operators.schema import complete, require_features


def raw_prediction(df: DataFrame, model, output: str = "_raw") -> DataFrame:
    """Every row plus the model's unclipped prediction; null when a model feature is missing."""
    features = model_features(model)
    require_features(df, features)
    if isinstance(model, LinearRul):
        value = model.prediction()
        return df.withColumn(output, F.when(complete(features), value))
    if not isinstance(model, Transformer):
        raise TypeError(f"cannot score with {type(model).__name__}; pass a fitted Spark ML model")
    by_bins = getattr(model.stages[-1] if isinstance(model, PipelineModel) else model, "by_bins", None)
    if by_bins:  # a forest fitted in this session
        return df.withColumn(output, F.when(complete(features), by_bins([F.col(f) for f in features])))
    scored = model.transform(df)
    return scored.select(*df.columns, F.when(complete(features), F.col(output_column(model, "predictionCol", PREDICTION))).alias(output))


def predict_rul(df: DataFrame, model=None, features: Sequence[str] = K.FEATURES,
                cap: float = K.RUL_CAP, decimals: int | None = 1,
                output: str = "predicted_rul", source: str = "prediction_source") -> DataFrame:
    """Every row plus the predicted life, clipped to ``[0, cap]`` and rounded, and its source.

    With a model, features are bound by the names the model recorded; with
    none, the heuristic fallback applies and ``source`` says so.
    """
    if model is None:
        require_features(df, features)
        return df.withColumns({output: heuristic_rul(features, cap, decimals),
                               source: F.lit(K.SOURCE_HEURISTIC)})
    scored = raw_prediction(df, model, "_raw")
    return scored.select(*df.columns, clip_prediction(F.col("_raw"), cap, decimals).alias(output),
                         F.lit(K.SOURCE_MODEL).alias(source))

