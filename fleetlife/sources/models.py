"""Model persistence in MLlib's own format."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from fleetlife.sources import paths


def save_model(model, path: str, overwrite: bool = False) -> str:
    """Persist a fitted pipeline, or a linear or logistic model as one; with ``overwrite`` an existing model at ``path`` is replaced."""
    writer = (model.pipeline() if hasattr(model, "pipeline") else model).write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(path)
    return path


def load_model(spark: SparkSession, path: str) -> PipelineModel | None:
    """The model saved at ``path``, or None when nothing is there.

    Only a missing path means "no model": anything else at the path that is
    not a readable model raises, rather than silently falling back.
    """
    if not paths.exists(spark, path):
        return None
    return PipelineModel.load(path)
