"""Z-scaling of raw telemetry with figures that are learned once and kept.

The figures are a small table (one row per column), so they can be written
beside a model and applied to later readings in the same way.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlife import constants as K
from fleetlife.functions import nan_to_null

SCALED_COLUMNS = tuple(f"op_setting_{i}" for i in range(1, 4)) + tuple(f"sensor_{i}" for i in range(1, 22))
#: No scaled sensor of a working engine is this large; raw ones usually are.
UNSCALED_ABOVE = 10.0


def learn_scaling(df: DataFrame, columns: Sequence[str] = SCALED_COLUMNS) -> DataFrame:
    """``column``, ``mean`` and ``deviation`` (population) over each column's non-missing values.

    A column whose values are all equal gets that value and a deviation of 1,
    so it scales to exactly 0.  A column without values gets nulls.
    """
    def figures(c: str) -> Column:
        v = nan_to_null(F.col(c))
        constant = F.min(v) == F.max(v)
        return F.struct(F.lit(c).alias("column"), F.when(constant, F.min(v)).otherwise(F.avg(v)).alias("mean"),
                        F.when(constant, 1.0).otherwise(F.stddev_pop(v)).alias("deviation"))
    return df.agg(F.array(*(figures(c) for c in columns)).alias("all")).select(F.inline("all"))


def scaled_columns(scaling: DataFrame) -> dict[str, Column]:
    """Each column of ``scaling`` as (value - mean) / deviation; missing values stay null."""
    return {r["column"]: (nan_to_null(F.col(r["column"])) - F.lit(r["mean"])) / F.lit(r["deviation"])
            for r in scaling.collect()}  # one row per column


def is_unscaled(features: Sequence[str] = K.FEATURES, above: float = UNSCALED_ABOVE) -> Column:
    """True where more than half of a reading's non-missing sensors exceed ``above``."""
    sensors = [nan_to_null(F.col(f)) for f in features if f.startswith("sensor_")]
    known = sum((c.isNotNull().cast("int") for c in sensors), F.lit(0))
    large = sum((F.coalesce(F.abs(c) > above, F.lit(False)).cast("int") for c in sensors), F.lit(0))
    return 2 * large > known
