"""Sources and sinks: Parquet tables, name-bound CSV, models and stream sources."""

from fleetlife.sources.csv import (
    read_csv_by_name, read_telemetry, read_upload_csv, write_csv, write_predictions,
)
from fleetlife.sources.models import load_model, save_model
from fleetlife.sources.tables import read_table, stream_table, table_path

__all__ = [
    "read_csv_by_name", "read_telemetry", "read_upload_csv", "write_csv", "write_predictions",
    "load_model", "save_model", "read_table", "stream_table", "table_path",
]
