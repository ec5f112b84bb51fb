"""Structured Streaming jobs with exactly-once sinks."""

from fleetlife.streaming.jobs import (
    append_to_table, compact_latest_health, read_latest_health, run_to_end, stream_assess_readings,
    stream_latest_health, stream_score_telemetry, stream_score_uploads,
)
from fleetlife.streaming.labels import read_labels, release_labels, stream_label_rul

__all__ = [
    "append_to_table", "compact_latest_health", "read_labels", "read_latest_health", "release_labels", "run_to_end",
    "stream_assess_readings", "stream_label_rul", "stream_latest_health", "stream_score_telemetry", "stream_score_uploads",
]
