"""A labelled training table that grows as engines fail.

A reading's remaining life is known only once its unit has failed, which shows
by its silence.  Each batch's readings are stored, with one row per unit that
says how far it came.  Units that have been silent long enough then get all their
readings labelled.  One that reports again is labelled anew after its next
silence, and its newest labels replace the others.

Everything is appended and nothing is dropped for arriving late.  A batch
that is replayed after a crash repeats rows, which readers collapse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlife import constants as K
from fleetlife.operators.fleet import with_ids
from fleetlife.operators.sizing import join_checked, stored
from fleetlife.sources import paths

KEY = (K.UNIT, K.CYCLE, "received_at")
#: Readings are stored in this many folders by unit, so that labelling a few units reads few of them.
SHARDS = 64


def _table(spark: SparkSession, output: str, name: str) -> DataFrame | None:
    path = f"{output}/{name}"
    return spark.read.parquet(path) if paths.exists(spark, path) else None


def stream_label_rul(stream: DataFrame, output: str, checkpoint: str, quiet_days: int = 60, cap: int = K.RUL_CAP,
                     available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Store streamed telemetry under ``output`` and label each unit once it has been silent for ``quiet_days``.

    A unit is silent when the newest reading of any unit came that long after its own last one.
    """
    shard = F.pmod(F.xxhash64(K.UNIT), F.lit(SHARDS)).cast("int").alias("shard")
    readings = with_ids(stream).select(*KEY, *K.FEATURES, shard)

    def store(batch: DataFrame, batch_id: int) -> None:
        batch = stored(batch, "telemetry-batch")
        batch.write.mode("append").partitionBy("shard").parquet(f"{output}/readings")
        batch.groupBy(K.UNIT).agg(F.max(K.CYCLE).alias("last_cycle"), F.max("received_at").alias("heard"), F.lit(batch_id).cast("bigint").alias("batch_id")) \
            .write.mode("append").parquet(f"{output}/units")
        release_labels(batch.sparkSession, output, quiet_days, cap)

    writer = readings.writeStream.option("checkpointLocation", checkpoint).foreachBatch(store)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval or "1 minute")
    return writer.start()


def release_labels(spark: SparkSession, output: str, quiet_days: int | None = 60, cap: int = K.RUL_CAP) -> None:
    """Label the units that fell silent since their last labels; with ``quiet_days`` None, all that have new readings.

    The stream does this after each batch.  Call it when the stream has ended for good.
    """
    units = _table(spark, output, "units")
    if units is None:
        return
    units = units.groupBy(K.UNIT).agg(F.max("last_cycle").alias("last_cycle"), F.max("heard").alias("heard"), F.max("batch_id").alias("version"))
    released = _table(spark, output, "released")
    if released is not None:
        units = units.join(released.select(K.UNIT, "version"), [K.UNIT, "version"], "left_anti")
    if quiet_days is not None:
        # As text, so that no time zone comes in.
        newest = _table(spark, output, "units").agg(F.max("heard").cast("string")).first()[0]
        heard = F.lit(newest).cast(units.schema["heard"].dataType)
        units = units.where(F.col("heard") < heard - F.expr(f"INTERVAL {int(quiet_days)} DAYS"))
    due = stored(units.withColumn("shard", F.pmod(F.xxhash64(K.UNIT), F.lit(SHARDS)).cast("int")), "silent-units")
    shards = [r[0] for r in due.select("shard").distinct().collect()]  # SHARDS at most
    if not shards:
        return
    readings = _table(spark, output, "readings").where(F.col("shard").isin(shards)).drop("shard")
    rul = F.least(F.col("last_cycle") - F.col(K.CYCLE), F.lit(cap).cast("bigint"))
    labelled = join_checked(readings, due.select(K.UNIT, "last_cycle", "version"), K.UNIT, "inner").dropDuplicates([*KEY])
    labelled.select(*KEY, *K.FEATURES, rul.alias("rul"), "version").write.mode("append").parquet(f"{output}/labels")
    # Last, so that a crash before this labels the same units again.
    due.select(K.UNIT, "version").write.mode("append").parquet(f"{output}/released")


def read_labels(spark: SparkSession, output: str) -> DataFrame:
    """Every released reading once, with the newest labels of its unit."""
    newest = _table(spark, output, "released").groupBy(K.UNIT).agg(F.max("version").alias("version"))
    labels = _table(spark, output, "labels")
    return join_checked(labels, newest, [K.UNIT, "version"], "left_semi").dropDuplicates([*KEY]).select(*KEY, *K.FEATURES, "rul")
