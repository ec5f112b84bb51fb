from pyspark.sql import functions as F

from fleetlife.operators import fits_broadcast, join_checked, last_cycle_by_unit
from helpers import telemetry


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_join_falls_back_to_a_shuffle_join_beyond_the_bound(spark):
    # One hot unit holds most rows; the others have a few cycles each.
    rows = [(1, c, c, 0.0) for c in range(1, 301)] + [(u, c, c, 0.0) for u in range(2, 12) for c in (1, 2, 3)]
    df = telemetry(spark, rows)
    last = last_cycle_by_unit(df, name="max_cycle")
    assert fits_broadcast(last, 100) and not fits_broadcast(last, 5)
    small = join_checked(df, last, "unit", "left", max_rows=100)
    large = join_checked(df, last, "unit", "left", max_rows=5)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" in plan(small)
        assert "BroadcastHashJoin" not in plan(large)
        got = sorted(tuple(r) for r in large.select("unit", "cycle", "max_cycle").collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert got == sorted(tuple(r) for r in small.select("unit", "cycle", "max_cycle").collect())
    assert {r.unit: r.max_cycle for r in large.select("unit", "max_cycle").distinct().collect()}[1] == 300


def test_counting_stops_past_the_bound(spark):
    df = spark.range(0, 10_000).withColumn("k", F.col("id") % 7)
    assert fits_broadcast(df, 10_000) and not fits_broadcast(df, 9_999)


def test_a_hot_unit_is_split_beyond_the_bound(spark):
    rows = spark.range(0, 60_000, 1, 12).select(
        F.when(F.col("id") % 3 > 0, 1).otherwise(F.col("id")).alias("unit"), F.col("id").alias("cycle"), F.sha2(F.col("id").cast("string"), 256).alias("text"))
    small = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
             "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    for key, value in small.items():
        spark.conf.set(key, value)
    try:
        joined = join_checked(rows, last_cycle_by_unit(rows), "unit", "left", max_rows=5)
        assert sum(1 for _ in joined.toLocalIterator()) == 60_000
        joined.collect()
        assert "skew=true" in plan(joined)
    finally:
        for key in small:
            spark.conf.unset(key)
