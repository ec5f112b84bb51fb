"""Session helpers: a tuned SparkSession for local runs and the shared work folder.

Jobs that cut lineage or keep streaming progress write under the folder the
cluster names in ``spark.checkpoint.dir``.  Only a local session without that
setting gets a fresh private folder, so nothing on a cluster ever lands on a
machine-local disk.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession


DEFAULT_HUGE_METHOD_LIMIT = "65535"
HUGE_METHOD_LIMIT = "8000"


def build_session(master: str = "local[*]", app_name: str = "fleetlife",
                  shuffle_partitions: int = 8, driver_memory: str = "8g",
                  extra: dict | None = None) -> SparkSession:
    """A session with adaptive execution, skew-join splitting and the UI off.

    The fallback predictor and the metrics fuse many expressions into one
    generated method; the codegen limit below keeps such stages fast.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        # Stages whose fused method exceeds what the JVM will JIT-compile
        # fall back to per-operator code, which runs several times faster.
        .config("spark.sql.codegen.hugeMethodLimit", HUGE_METHOD_LIMIT)
        # Checkpoint files are removed once their DataFrame is no longer referenced.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.driver.memory", driver_memory)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def tune(spark: SparkSession) -> SparkSession:
    """Apply the codegen limit the wide feature expressions need, unless the
    session already chose its own value.  It changes speed, never results."""
    key = "spark.sql.codegen.hugeMethodLimit"
    if spark.conf.get(key, DEFAULT_HUGE_METHOD_LIMIT) == DEFAULT_HUGE_METHOD_LIMIT:
        spark.conf.set(key, HUGE_METHOD_LIMIT)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, set up locally when unset.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  A
    local session without one gets a new private folder; any other session
    without one is a configuration error.
    """
    conf = spark.sparkContext.getConf()
    path = conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if path:
        return path
    master = conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every "
            "executor and the driver share")
    path = tempfile.mkdtemp(prefix="fleetlife-")
    spark.sparkContext.setCheckpointDir(path)
    return spark.sparkContext.getCheckpointDir() or path


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the shared folder for one run's output."""
    base = shared_dir(spark)
    return f"{base.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def ship_library(spark: SparkSession) -> None:
    """Send this package to the executors, so that tasks can import it where it isn't installed."""
    package = os.path.dirname(os.path.abspath(__file__))
    context = spark.sparkContext
    if getattr(context, "_fleetlife_sent", None) is None:
        target = os.path.join(tempfile.mkdtemp(prefix="fleetlife-code-"), "fleetlife_code")
        context._fleetlife_sent = shutil.make_archive(target, "zip", os.path.dirname(package), os.path.basename(package))
        context.addPyFile(context._fleetlife_sent)


def local_path(path: str) -> str | None:
    """The file-system path for a local ``file:`` or plain path, else None."""
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        return None
    return os.path.abspath(path)
