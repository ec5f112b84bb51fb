"""Small builders for test inputs."""

from __future__ import annotations

from fleetlife import constants as K

FEATURE_SCHEMA = ", ".join(f"{f} double" for f in K.FEATURES)


def reading(**values):
    """A reading with every serving feature set to 0.0 unless given."""
    row = {f: 0.0 for f in K.FEATURES}
    row.update(values)
    return row


def telemetry(spark, rows):
    """A telemetry table from (unit, cycle, received_at_seconds, feature value) tuples;
    every feature gets the same value."""
    from datetime import datetime, timedelta
    base = datetime(2025, 1, 1)
    data = [(u, c, base + timedelta(seconds=r), base + timedelta(seconds=r), *([v] * len(K.FEATURES)))
            for u, c, r, v in rows]
    schema = "unit bigint, cycle bigint, recorded_at timestamp_ntz, received_at timestamp_ntz, " + FEATURE_SCHEMA
    return spark.createDataFrame(data, schema)
