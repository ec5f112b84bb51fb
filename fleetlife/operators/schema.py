"""Projections and schema checks over telemetry and readings.

These only touch the plan's schema: none of them starts a job, and
Catalyst prunes the unread columns at the Parquet scan.
"""

from __future__ import annotations

from functools import reduce
from operator import and_
from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlife import constants as K
from fleetlife.functions import missing, nan_to_null


class MissingFeaturesError(ValueError):
    """A table lacks serving features; ``missing`` lists them in serving order."""

    def __init__(self, missing_features: Sequence[str]):
        self.missing = list(missing_features)
        super().__init__(f"Missing columns: {self.missing}")


def drop_unused(df: DataFrame, columns: Iterable[str] = K.UNUSED_COLUMNS + (K.HELPER_COLUMN,)) -> DataFrame:
    """Drop the columns that training never uses; absent names are ignored."""
    present = set(df.columns)
    return df.drop(*[c for c in columns if c in present])


def select_features(df: DataFrame, features: Sequence[str] = K.FEATURES) -> DataFrame:
    """Exactly the serving features, found by name, in serving order."""
    require_features(df, features)
    return df.select(*features)


def prefix_columns(df: DataFrame, prefixes: Sequence[str] = K.LABELLED_PREFIXES) -> list[str]:
    """Names of the columns that start with one of ``prefixes``, in table order."""
    return [c for c in df.columns if c.startswith(tuple(prefixes))]


def features_by_prefix(df: DataFrame, prefixes: Sequence[str] = K.LABELLED_PREFIXES) -> DataFrame:
    """Every column whose name starts with one of ``prefixes``, in table order."""
    return df.select(*prefix_columns(df, prefixes))


def exclusion_columns(df: DataFrame, exclude: Sequence[str] = (K.UNIT, K.CYCLE, K.SUPPLIED_RUL)) -> list[str]:
    """Names of all columns except ``exclude``, compared without regard to case."""
    dropped = {c.lower() for c in exclude}
    return [c for c in df.columns if c.lower() not in dropped]


def features_by_exclusion(df: DataFrame, exclude: Sequence[str] = (K.UNIT, K.CYCLE, K.SUPPLIED_RUL)) -> DataFrame:
    """Every column except the id and label columns, in table order."""
    return df.select(*exclusion_columns(df, exclude))


def require_features(df: DataFrame, features: Sequence[str] = K.FEATURES) -> DataFrame:
    """Return ``df`` unchanged when every feature exists by exact name; raise otherwise.

    The check reads only the schema, so it fails before any job runs, and
    it names every absent feature in serving order.
    """
    present = set(df.columns)
    absent = [f for f in features if f not in present]
    if absent:
        raise MissingFeaturesError(absent)
    return df


def complete(features: Sequence[str] = K.FEATURES) -> Column:
    """True where every feature is neither null nor NaN."""
    return ~reduce(lambda a, b: a | b, [missing(f) for f in features])


def complete_rows(df: DataFrame, features: Sequence[str] = K.FEATURES,
                  required: Sequence[str] = ()) -> DataFrame:
    """Rows whose ``required`` columns are set and whose features are all present."""
    conditions = [F.col(c).isNotNull() for c in required] + [complete(features)]
    return df.where(reduce(and_, conditions))


def assemble_features(df: DataFrame, features: Sequence[str] = K.FEATURES,
                      output: str = "features") -> DataFrame:
    """Add ``output``, an array of the features in the given order; null when any is missing."""
    vector = F.array(*[F.col(f).cast("double") for f in features])
    return df.withColumn(output, F.when(complete(features), vector))


def complete_readings(df: DataFrame, features: Sequence[str] = K.FEATURES,
                      default: float = 0.0) -> DataFrame:
    """Fill every unset feature with ``default``: null or NaN values, and absent columns.

    Set values are kept exactly; columns other than the features are kept
    in place, and absent feature columns are appended.
    """
    present = set(df.columns)
    filled = {f: F.coalesce(nan_to_null(F.col(f).cast("double")), F.lit(float(default)))
              for f in features if f in present}
    added = {f: F.lit(float(default)) for f in features if f not in present}
    return df.withColumns({**filled, **added})
