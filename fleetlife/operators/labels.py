"""Run-to-failure labels: each unit's failure point and the capped remaining life.

A unit's largest observed cycle is taken as its failure point.  The per-unit
maxima come from a partially aggregated ``groupBy``: every map task reduces
its rows to one per unit before the shuffle, so a unit holding a third of
all rows costs no more than any other.  The maxima are then joined back,
broadcast when counting proves the table small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlife import constants as K
from fleetlife.operators.sizing import join_checked


def _capped(cycles_left, cap: int):
    # Integer arithmetic on cycles: no NaN is possible, null stays null.
    return F.when(cycles_left > F.lit(cap), F.lit(cap).cast("bigint")).otherwise(cycles_left)


def last_cycle_by_unit(df: DataFrame, unit: str = K.UNIT, cycle: str = K.CYCLE,
                       name: str = "last_cycle") -> DataFrame:
    """One row per non-null unit with its largest non-null cycle."""
    return (df.where(F.col(unit).isNotNull())
            .groupBy(unit).agg(F.max(cycle).alias(name)))


def attach_last_cycle(df: DataFrame, unit: str = K.UNIT, cycle: str = K.CYCLE,
                      name: str = K.HELPER_COLUMN) -> DataFrame:
    """Every row plus its unit's last cycle; null-unit rows get null and never match each other."""
    last = last_cycle_by_unit(df, unit, cycle, name)
    return join_checked(df, last, on=unit, how="left").select(*df.columns, name)


def label_rul(df: DataFrame, cap: int = K.RUL_CAP, unit: str = K.UNIT,
              cycle: str = K.CYCLE, label: str = "rul") -> DataFrame:
    """Every row plus ``label = min(last - cycle, cap)``; null when unit or cycle is null.

    The label counts cycles, not rows, and a column already named ``label``
    (in any case) is replaced.  It assumes every unit ran to failure, so it
    must see a unit's whole history: apply it before any filter on cycle.
    """
    keep = [c for c in df.columns if c.lower() != label.lower()]
    base = df.select(*keep)
    helper = "_last_cycle"
    withlast = attach_last_cycle(base, unit, cycle, helper)
    rul = _capped(F.col(helper) - F.col(cycle), cap)
    return withlast.withColumn(label, rul).drop(helper)


def remaining_life(df: DataFrame, unit: str = K.UNIT, cycle: str = K.CYCLE,
                   cap: int = K.RUL_CAP, capped: str = "rul",
                   uncapped: str = "rul_uncapped") -> DataFrame:
    """Every row plus the uncapped cycles to failure and its capped form."""
    helper = "_last_cycle"
    withlast = attach_last_cycle(df, unit, cycle, helper)
    left = F.col(helper) - F.col(cycle)
    return (withlast.withColumn(uncapped, left)
            .withColumn(capped, _capped(F.col(uncapped), cap))
            .drop(helper))
