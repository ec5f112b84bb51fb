"""DataFrame-to-DataFrame operators of the RUL workload."""

from fleetlife.operators.fleet import (
    dedupe_telemetry, first_per_key, latest_reading, list_units, prediction_view, preview,
    reading_at, readings_at, sensor_series, sensor_series_long, unit_history, unit_summary,
    with_ids,
)
from fleetlife.operators.labels import attach_last_cycle, label_rul, last_cycle_by_unit, remaining_life
from fleetlife.operators.models import (
    FailureClassifier, LinearRul, balanced_weights, classifier_terms, failure_probability,
    fit_failure_classifier, fit_forest_rul,
    fit_linear_rul, model_features, predict_failure, terms_frame,
)
from fleetlife.operators.schema import (
    MissingFeaturesError, assemble_features, complete, complete_readings, complete_rows,
    drop_unused, exclusion_columns, features_by_exclusion, features_by_prefix, prefix_columns,
    require_features, select_features,
)
from fleetlife.operators.scoring import predict_rul, raw_prediction
from fleetlife.operators.sizing import fits_broadcast, join_checked

__all__ = [name for name in dir() if not name.startswith("_")]
