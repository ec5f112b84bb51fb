"""Structured Streaming jobs: stateless scoring and per-unit current health.

Every job writes to a sink that is exactly-once across stops and restarts:
the file source records processed files and the sink records committed
batches in the query's checkpoint folder, so a restarted query resumes
where it stopped, and no row is lost or written twice.  No watermark is
set: nothing is dropped for arriving late.

Scoring jobs append to a Parquet table.  The current-health job keeps one
row per unit in the aggregation state and appends each batch's changed
units to a change table; the latest change of each unit is its current
row, and a replayed batch only repeats identical rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlife import constants as K
from fleetlife.functions import health_band
from fleetlife.operators.fleet import first_per_key, with_ids
from fleetlife.operators.schema import require_features
from fleetlife.operators.scoring import predict_rul
from fleetlife.plans.jobs import assess_readings

BATCH_ID = "batch_id"


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "1 minute")


def append_to_table(df: DataFrame, output: str, checkpoint: str, available_now: bool = True,
                    interval: str | None = None, name: str | None = None) -> StreamingQuery:
    """Start appending a streaming DataFrame to the Parquet table at ``output``."""
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, available_now, interval).start(output)


def stream_score_uploads(stream: DataFrame, output: str, checkpoint: str, model=None,
                         available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Score uploads as they land: every input column plus prediction and source.

    The feature columns are validated before the query starts.
    """
    scored = predict_rul(require_features(stream), model)
    return append_to_table(scored, output, checkpoint, available_now, interval)


def stream_score_telemetry(stream: DataFrame, output: str, checkpoint: str, model=None,
                           available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Score telemetry as it lands with its urgency band.  Remaining-life labels need
    a unit's future rows, so they stay a batch job."""
    scored = predict_rul(require_features(stream), model).select(
        K.UNIT, K.CYCLE, "recorded_at", "received_at", "predicted_rul",
        health_band(F.col("predicted_rul")).alias("band"))
    return append_to_table(scored, output, checkpoint, available_now, interval)


def stream_assess_readings(stream: DataFrame, output: str, checkpoint: str, model=None,
                           available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Assess what-if scenarios as they arrive: fill unset features, predict, band."""
    return append_to_table(assess_readings(stream, model), output, checkpoint, available_now, interval)


CURRENT_COLUMNS = (K.UNIT, K.CYCLE, "reading_id", "predicted_rul", "band")


def stream_latest_health(stream: DataFrame, output: str, checkpoint: str,
                         available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Keep each unit's current health as readings stream in, late ones included.

    A unit's current row has its largest cycle; among several, the earliest
    upload, then the smallest reading id.  The choice is a ``min_by`` over
    that ordering, kept per unit in the state store, so an out-of-order
    row replaces the current one only when the rule says so.
    """
    scored = predict_rul(with_ids(stream)).withColumn("band", health_band(F.col("predicted_rul")))
    order = F.struct((-F.col(K.CYCLE)).alias("c"), F.col("uploaded_at").alias("u"),
                     F.col("reading_id").alias("r"))
    value = F.struct(*[F.col(c) for c in CURRENT_COLUMNS[1:]])
    current = scored.groupBy(K.UNIT).agg(F.min_by(value, order).alias("_current"))
    flat = current.select(K.UNIT, *[F.col(f"_current.{c}").alias(c) for c in CURRENT_COLUMNS[1:]])

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(BATCH_ID, F.lit(batch_id).cast("bigint")).write.mode("append").parquet(output)

    writer = (flat.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(write_changes))
    return _trigger(writer, available_now, interval).start()


def read_latest_health(spark: SparkSession, output: str) -> DataFrame:
    """The current row of every unit from the change table of ``stream_latest_health``."""
    changes = spark.read.parquet(output)
    return first_per_key(changes, [K.UNIT], [F.col(BATCH_ID).desc()]).select(*CURRENT_COLUMNS)


def compact_latest_health(spark: SparkSession, output: str, target: str) -> DataFrame:
    """Write one row per unit, its current one, from the change table ``output`` to the new table ``target``.

    Stop the stream first, and restart it with the same checkpoint and
    ``target`` as its output.  Rows keep their batch, so later changes win and
    a batch that is replayed after a crash only repeats what is there.
    """
    changes = spark.read.parquet(output)
    first_per_key(changes, [K.UNIT], [F.col(BATCH_ID).desc()]).write.parquet(target)
    return spark.read.parquet(target)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to process everything it found, and re-raise its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
