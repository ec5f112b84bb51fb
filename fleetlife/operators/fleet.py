"""Fleet lookups: units, per-unit summaries, histories and single readings.

The dashboard looks at one engine at a time; these operators answer the same
questions for every unit or every request at once.  Top-1-per-key selections
use ``row_number() == 1``, which Spark plans with a partial group limit
before the shuffle, so each map task forwards at most one row per key and a
unit holding a large share of the rows does not overload one task.
"""

from __future__ import annotations

from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlife import constants as K
from fleetlife.operators.sizing import join_checked


def _order(spec: Iterable) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in spec]


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence) -> DataFrame:
    """The first row of each key under ``order``; ties must be identical rows."""
    w = Window.partitionBy(*keys).orderBy(*_order(order))
    rank = "_rank_in_key"
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) == 1).drop(rank)


def with_ids(df: DataFrame, unit: str = K.UNIT, cycle: str = K.CYCLE) -> DataFrame:
    """Rows whose unit and cycle are both set."""
    return df.where(F.col(unit).isNotNull() & F.col(cycle).isNotNull())


def list_units(df: DataFrame, unit: str = K.UNIT) -> DataFrame:
    """The distinct non-null units, ascending."""
    return df.select(unit).where(F.col(unit).isNotNull()).distinct().orderBy(unit)


def unit_summary(df: DataFrame, unit: str = K.UNIT, cycle: str = K.CYCLE) -> DataFrame:
    """Per non-null unit: its row count (repeats and null cycles included), first and last cycle."""
    return (df.where(F.col(unit).isNotNull()).groupBy(unit)
            .agg(F.count(F.lit(1)).alias("records"),
                 F.min(cycle).alias("first_cycle"),
                 F.max(cycle).alias("last_cycle")))


def unit_history(df: DataFrame, units, unit: str = K.UNIT, cycle: str = K.CYCLE,
                 tiebreak: Sequence[str] = ("received_at",)) -> DataFrame:
    """Every row of the chosen units, ordered by unit, cycle (nulls last) and ``tiebreak``.

    ``units`` is a DataFrame with a ``unit`` column or a list of ids.
    """
    if isinstance(units, DataFrame):
        chosen = units.select(unit).where(F.col(unit).isNotNull()).distinct()
        rows = join_checked(df, chosen, on=unit, how="left_semi")
    else:
        rows = df.where(F.col(unit).isin(list(units)))
    order = [F.col(unit).asc_nulls_last(), F.col(cycle).asc_nulls_last()]
    order += [F.col(c).asc_nulls_last() for c in tiebreak if c in df.columns]
    return rows.orderBy(*order)


def dedupe_telemetry(df: DataFrame, unit: str = K.UNIT, cycle: str = K.CYCLE,
                     received: str = "received_at") -> DataFrame:
    """One row per (unit, cycle), the first received; rows without ids are left out.

    Exact repeats collapse, and a later re-send with changed values loses to
    the first copy.  Running it on its own output changes nothing.
    """
    return first_per_key(with_ids(df, unit, cycle), [unit, cycle], [received])


def latest_reading(df: DataFrame, unit: str = K.UNIT, cycle: str = K.CYCLE,
                   tiebreak: Sequence[str] = ("received_at",)) -> DataFrame:
    """Each unit's row at its largest cycle; among copies the first by ``tiebreak``."""
    order = [F.col(cycle).desc()] + [F.col(c).asc() for c in tiebreak]
    return first_per_key(with_ids(df, unit, cycle), [unit], order)


def readings_at(df: DataFrame, keys: DataFrame, unit: str = K.UNIT, cycle: str = K.CYCLE,
                received: str = "received_at") -> DataFrame:
    """The first-received reading at each distinct (unit, cycle) of ``keys``.

    The telemetry is first cut down to the requested keys with a semi-join
    (broadcast when the key set is proven small), so only matching rows
    reach the de-duplicating shuffle.
    """
    wanted = keys.select(unit, cycle).where(F.col(unit).isNotNull() & F.col(cycle).isNotNull()).distinct()
    matched = join_checked(with_ids(df, unit, cycle), wanted, on=[unit, cycle], how="left_semi")
    return first_per_key(matched, [unit, cycle], [received])


def reading_at(df: DataFrame, requests: DataFrame, request_id: str = "request_id",
               unit: str = K.UNIT, cycle: str = K.CYCLE,
               received: str = "received_at") -> DataFrame:
    """For each request with a cycle, the one reading at that unit and cycle.

    Requests with no matching reading give no row; repeated requests each
    give one.  Columns: the request id, unit, cycle, then every other
    telemetry column.
    """
    asked = requests.where(F.col(cycle).isNotNull()).select(request_id, unit, cycle)
    found = readings_at(df, asked, unit, cycle, received)
    rest = [c for c in df.columns if c not in (unit, cycle)]
    return asked.join(found, [unit, cycle], "inner").select(request_id, unit, cycle, *rest)


def sensor_series(df: DataFrame, sensors: Sequence[str] = K.DEFAULT_SERIES, units=None,
                  unit: str = K.UNIT, cycle: str = K.CYCLE) -> DataFrame:
    """Chosen sensors by cycle, for all units or the chosen ones, ordered by unit and cycle."""
    rows = df if units is None else df.where(F.col(unit).isin(list(units)))
    return (rows.select(unit, cycle, *sensors)
            .orderBy(F.col(unit).asc_nulls_last(), F.col(cycle).asc_nulls_last()))


def sensor_series_long(df: DataFrame, sensors: Sequence[str] = K.DEFAULT_SERIES,
                       unit: str = K.UNIT, cycle: str = K.CYCLE) -> DataFrame:
    """The sensor series in long form: one row per reading and sensor."""
    return df.select(unit, cycle, *sensors).unpivot(
        [unit, cycle], list(sensors), "sensor", "value")


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str] = ("reading_id",)) -> DataFrame:
    """The first ``n`` rows under an ordering; deterministic when the ordering is unique."""
    return df.orderBy(*order_by).limit(n)


def prediction_view(df: DataFrame, prediction: str = "predicted_rul",
                    ids: Sequence[str] = (K.UNIT, K.CYCLE)) -> DataFrame:
    """Whichever id columns exist plus the prediction; every column when no id exists."""
    present = [c for c in ids if c in df.columns]
    return df.select(*present, prediction) if present else df
