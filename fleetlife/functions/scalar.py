"""Scalar functions of the RUL workload, as native Spark Column expressions.

Every function takes columns (or column names) and returns a Column, so it
stays inside whole-stage code generation and works the same in batch and
streaming plans.  Missing values follow one rule throughout: NaN is turned
into null on entry, and null propagates, so a dead sensor feed never looks
like a healthy reading.
"""

from __future__ import annotations

from functools import reduce
from operator import add
from typing import Iterable, Union

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlife import constants as K

ColumnLike = Union[Column, str]


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: ColumnLike) -> Column:
    """The value, or null where it is NaN."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def missing(c: ColumnLike) -> Column:
    """True where the value is null or NaN."""
    c = _col(c)
    return c.isNull() | F.isnan(c)


def round_half_even(c: ColumnLike, decimals: int = 1) -> Column:
    """Round to ``decimals`` places with ties to even, as ``rint(x * 10^d) / 10^d``.

    Spark's ``round`` rounds half up and ``bround`` works on the decimal
    expansion; scaling then ``rint`` rounds the binary value the same way
    NumPy's ``round`` does.
    """
    scale = float(10 ** decimals)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def clip_prediction(c: ColumnLike, cap: float = K.RUL_CAP,
                    decimals: int | None = 1) -> Column:
    """Clip a raw life prediction to ``[0, cap]``; round it unless ``decimals`` is None.

    Null (and NaN) stays null: it never becomes 0 or ``cap``.  Pass a column
    reference for an expensive raw value: the input is referenced three times.
    """
    x = _col(c).cast("double")
    # greatest/least skip nulls and rank NaN highest, so both are excluded first.
    bounded = F.least(F.greatest(x, F.lit(0.0)), F.lit(float(cap)))
    clipped = F.when(x.isNotNull() & ~F.isnan(x), bounded)
    return clipped if decimals is None else round_half_even(clipped, decimals)


def feature_magnitude(features: Iterable[ColumnLike] = K.FEATURES) -> Column:
    """Mean of ``|x|`` over the features that are neither null nor NaN; null if none is set."""
    values = [nan_to_null(_col(f).cast("double")) for f in features]
    total = reduce(add, [F.coalesce(F.abs(v), F.lit(0.0)) for v in values])
    present = reduce(add, [v.isNotNull().cast("int") for v in values])
    return F.try_divide(total, present)


def heuristic_rul(features: Iterable[ColumnLike] = K.FEATURES,
                  cap: float = K.RUL_CAP, decimals: int | None = 1) -> Column:
    """The untrained fallback predictor: ``cap * exp(-magnitude)``, clipped and rounded.

    The further the scaled features stray from zero, the more worn the
    engine is taken to be.  It is a placeholder, not a trained model.
    The magnitude is a mean of absolute values, so ``m >= 0`` and
    ``cap * exp(-m)`` already lies in ``(0, cap]``: clipping cannot change
    it and is left out, which keeps the expression (referenced by every
    figure built on it) small.  Null when no feature is set.
    """
    value = F.lit(float(cap)) * F.exp(-feature_magnitude(features))
    return value if decimals is None else round_half_even(value, decimals)


def health_band(pred: ColumnLike, critical_below: float = K.CRITICAL_BELOW,
                warning_below: float = K.WARNING_BELOW) -> Column:
    """Maintenance band of a (rounded) predicted life; strict bounds, null stays null."""
    p = _col(pred)
    # NaN compares above every number, so it falls through to the last test.
    return (F.when(p < F.lit(critical_below), F.lit(K.BAND_CRITICAL))
            .when(p < F.lit(warning_below), F.lit(K.BAND_WARNING))
            .when(p.isNotNull() & ~F.isnan(p), F.lit(K.BAND_HEALTHY)))


def flag_from_probability(p: ColumnLike,
                          threshold: float = K.PROBABILITY_THRESHOLD) -> Column:
    """1 where the failure probability reaches the threshold (inclusive), else 0; null stays null."""
    return (nan_to_null(p) >= F.lit(threshold)).cast("int")


def flag_from_rul(pred: ColumnLike, horizon: float = K.HORIZON) -> Column:
    """Use a life prediction as a failure classifier: 1 within the horizon (inclusive)."""
    return (nan_to_null(pred) <= F.lit(horizon)).cast("int")


def cap_rul(rul: ColumnLike, cap: int = K.RUL_CAP) -> Column:
    """Cap a remaining-life label on the upper side only; null stays null."""
    r = _col(rul)
    # Not least(): it skips nulls, so a missing label would become the cap.
    # NaN ranks above every number, so it is nulled first; the label keeps its type.
    return F.when(F.isnan(r), F.lit(None)).when(r > F.lit(cap), F.lit(cap)).otherwise(r)


def label_failure(rul: ColumnLike, horizon: int = K.HORIZON) -> Column:
    """1 when the uncapped remaining life is within the horizon (inclusive), else 0."""
    return (nan_to_null(rul) <= F.lit(horizon)).cast("int")


def phm_term(error: ColumnLike, early_scale: float = K.EARLY_SCALE,
             late_scale: float = K.LATE_SCALE) -> Column:
    """One row's share of the asymmetric maintenance score, ``d = predicted - truth``.

    Early predictions (``d < 0``) cost ``exp(-d / 13) - 1``; late ones cost
    ``exp(d / 10) - 1``, which grows faster.
    """
    d = _col(error)
    return (F.when(d < F.lit(0.0), F.exp(-d / F.lit(early_scale)) - F.lit(1.0))
            .otherwise(F.exp(d / F.lit(late_scale)) - F.lit(1.0)))
