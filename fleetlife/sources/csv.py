"""CSV sources and sinks that bind columns by header name.

Spark's CSV reader takes the first file's header for every file, and an
explicit schema binds by position, so a file whose header is in another
order would silently swap columns.  Here every file's header line is read
first (one line per file), files are grouped by header, each group is read
with its own header order, and the groups are cast by name and unioned by
name.  Values are read as strings and cast by name; NaN becomes null on
entry.  Quoted fields may hold commas, doubled quotes and line breaks.
"""

from __future__ import annotations

import csv as pycsv
from collections import OrderedDict
from concurrent.futures import ThreadPoolExecutor
from typing import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fleetlife import constants as K
from fleetlife.functions import nan_to_null
from fleetlife.sources import paths

_SENSORS = tuple(f"sensor_{i}" for i in range(1, 22))
_SETTINGS = ("op_setting_1", "op_setting_2", "op_setting_3")

# Types of the telemetry columns a reader knows; others are inferred.
TELEMETRY_TYPES: Mapping[str, str] = OrderedDict(
    [(K.UNIT, "bigint"), (K.CYCLE, "bigint")]
    + [(c, "double") for c in _SETTINGS + _SENSORS]
    + [("recorded_at", "timestamp_ntz"), ("received_at", "timestamp_ntz")])

# Types of the columns of an upload of readings to score.
UPLOAD_TYPES: Mapping[str, str] = OrderedDict(
    [("reading_id", "bigint"), ("upload_id", "bigint"), ("uploaded_at", "timestamp_ntz"),
     (K.UNIT, "bigint"), (K.CYCLE, "bigint")]
    + [(c, "double") for c in K.FEATURES]
    + [("remarks", "string")])

#: Headers read at a time; most of the time goes into opening files.
HEADERS_AT_ONCE = 32

_READ_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8",
                 "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

_WRITE_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8",
                  "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                  "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
                  "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def _header(line: str) -> tuple[str, ...]:
    return tuple(next(pycsv.reader([line])))


def _typed(name: str, type_name: str, nan_as_null: bool = True):
    c = F.col(f"`{name}`")
    if type_name == "double" and nan_as_null:
        return nan_to_null(c.cast("double")).alias(name)
    if type_name == "bigint":
        # A column with gaps is often exported with decimals: 12.0 is 12, 12.5 fails the cast.
        c = F.regexp_replace(c, r"^(\s*[+-]?\d+)\.0*(\s*)$", "$1")
    return c.cast(type_name).alias(name)


def _inferred(spark: SparkSession, groups, options: Mapping[str, str], columns: list[str]) -> dict[str, str]:
    """One type for each column over all groups of files: numbers of several types are doubles, other mixtures text."""
    found: dict[str, set[str]] = {c: set() for c in columns}
    for group in groups:
        for f in spark.read.options(**options).option("inferSchema", "true").csv(group).schema.fields:
            if f.name in found:
                found[f.name].add(f.dataType.simpleString())
    numbers = {"int", "bigint", "double"}
    return {c: t.pop() if len(t) == 1 else "double" if t <= numbers else "string" for c, t in found.items()}


def read_csv_by_name(spark: SparkSession, path: str, types: Mapping[str, str],
                     multiline: bool = False, missing_ok: bool = False,
                     infer_unknown: bool = True, nan_as_null: bool = True,
                     order: str = "header", keep_empty: bool = False) -> DataFrame | None:
    """Read the CSV file or folder at ``path``, binding every column by its header name.

    Known columns get the types in ``types``; other columns keep an inferred
    type (or stay strings with ``infer_unknown=False``).  With
    ``order="header"`` the columns follow the first file's header; with
    ``order="types"`` the known columns come first, in the order of
    ``types``, then the others in header order.  NaN in a double
    column becomes null unless ``nan_as_null`` is off.  A missing path raises
    ``FileNotFoundError``, or gives None when ``missing_ok`` is set.
    ``multiline`` allows quoted line breaks, at the cost of reading each
    file in one task.  A quoted empty field is null, as uploads mean it, unless
    ``keep_empty`` is set: written tables quote only texts that are empty.
    """
    if not paths.exists(spark, path):
        if missing_ok:
            return None
        raise FileNotFoundError(path)
    files = paths.data_files(spark, path)
    if not files:
        raise FileNotFoundError(f"no data files at {path}")
    groups: "OrderedDict[tuple[str, ...], list[str]]" = OrderedDict()
    with ThreadPoolExecutor(HEADERS_AT_ONCE) as pool:
        headers = list(pool.map(lambda f: _header(paths.first_line(spark, f)), files))
    for header, f in zip(headers, files):
        groups.setdefault(header, []).append(f)
    first = next(iter(groups))
    if order == "types":
        columns = [c for c in types if c in first] + [c for c in first if c not in types]
    else:
        columns = list(first)
    options = dict(_READ_OPTIONS, multiLine=str(bool(multiline)).lower())
    if keep_empty:
        options["nullValue"] = "\0null\0"  # stands for a field without quotes and text; no written text holds it
    unknown = [c for c in columns if c not in types]
    inferred = _inferred(spark, groups.values(), options, unknown) if unknown and infer_unknown else {}
    parts = []
    for header, group in groups.items():
        if sorted(header) != sorted(columns):
            raise ValueError(f"CSV files at {path} disagree on their columns: {list(header)} vs {columns}")
        schema = StructType([StructField(c, StringType()) for c in header])
        raw = spark.read.options(**options).schema(schema).csv(group)
        cols = [_typed(c, types.get(c) or inferred.get(c, "string"), nan_as_null) for c in columns]
        parts.append(raw.select(*cols))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def read_telemetry(spark: SparkSession, path: str, missing_ok: bool = False) -> DataFrame | None:
    """Run-to-failure telemetry from CSV files with a header, typed by column name.

    Columns come in the canonical telemetry order, whatever the files' order.
    """
    return read_csv_by_name(spark, path, TELEMETRY_TYPES, multiline=False, missing_ok=missing_ok,
                            order="types")


def read_upload_csv(spark: SparkSession, path: str, missing_ok: bool = False) -> DataFrame | None:
    """An upload of readings whose free text may hold quotes and line breaks."""
    return read_csv_by_name(spark, path, UPLOAD_TYPES, multiline=True, missing_ok=missing_ok)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as UTF-8 CSV: one header line per file, no index column,
    quoted fields with doubled inner quotes, null as an empty field, text
    byte for byte (no trimming) and timestamps to the microsecond."""
    df.write.mode(mode).options(**_WRITE_OPTIONS).csv(path)


def write_predictions(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write scored rows, every input column plus the prediction, as CSV."""
    write_csv(df, path, mode)
