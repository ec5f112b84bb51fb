"""Parquet tables and streaming file sources."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetlife.sources import paths


def table_path(root: str, name: str) -> str:
    """Where table ``name`` lies under a folder of Parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A Parquet table of a data folder; filters and projections reach the scan."""
    return spark.read.parquet(table_path(root, name))


def stream_table(spark: SparkSession, path: str, schema: StructType | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over the Parquet files landing at ``path``.

    ``path`` is a folder that files arrive in, or a single file.  The file
    source tracks which files it has processed in the query's checkpoint, so
    a restarted query resumes with the files it has not yet seen.
    """
    if schema is None:
        schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if not paths.is_dir(spark, path):
        # The file source lists folders; a one-character class turns a single
        # file into a glob that matches exactly that file.
        folder, name = posixpath.split(path)
        path = posixpath.join(folder, f"[{name[0]}]{name[1:]}")
    return reader.parquet(path)
