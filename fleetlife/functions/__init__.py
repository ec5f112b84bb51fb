"""Column-to-column scalar functions; all are JVM-side Spark expressions."""

from fleetlife.functions.scalar import (
    cap_rul,
    clip_prediction,
    feature_magnitude,
    flag_from_probability,
    flag_from_rul,
    health_band,
    heuristic_rul,
    label_failure,
    missing,
    nan_to_null,
    phm_term,
    round_half_even,
)

__all__ = [
    "cap_rul", "clip_prediction", "feature_magnitude",
    "flag_from_probability", "flag_from_rul", "health_band", "heuristic_rul",
    "label_failure", "missing", "nan_to_null", "phm_term", "round_half_even",
]
