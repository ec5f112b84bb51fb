import os
from datetime import datetime, timedelta

from fleetlife import constants as K
from fleetlife.sources import stream_table
from fleetlife.streaming import (
    compact_latest_health, read_latest_health, run_to_end, stream_latest_health, stream_score_uploads,
)

SCHEMA = ("reading_id bigint, upload_id bigint, uploaded_at timestamp_ntz, unit bigint, cycle bigint, "
          + ", ".join(f"{f} double" for f in K.FEATURES) + ", remarks string")


def land(spark, folder, name, rows):
    """Write one Parquet file of upload rows, then move it into the landing folder whole."""
    t0 = datetime(2025, 1, 1)
    data = [(rid, 1, t0 + timedelta(minutes=m), unit, cycle, *([level] * len(K.FEATURES)), None)
            for rid, unit, cycle, m, level in rows]
    staging = os.path.join(os.path.dirname(folder), "staging", name)
    spark.createDataFrame(data, SCHEMA).coalesce(1).write.parquet(staging)
    part = next(f for f in os.listdir(staging) if f.endswith(".parquet"))
    os.makedirs(folder, exist_ok=True)
    os.rename(os.path.join(staging, part), os.path.join(folder, f"{name}.parquet"))


def test_scoring_resumes_without_loss_or_repeats(spark, tmp_out):
    landing, out, ckpt = (os.path.join(tmp_out, p) for p in ("landing", "out", "ckpt"))
    schema = spark.createDataFrame([], SCHEMA).schema
    land(spark, landing, "b1", [(1, 1, 1, 0, 0.0), (2, 1, 2, 1, 0.5)])
    land(spark, landing, "b2", [(3, 2, 1, 2, 1.0)])
    run_to_end(stream_score_uploads(stream_table(spark, landing, schema, max_files_per_trigger=1), out, ckpt))
    assert spark.read.parquet(out).count() == 3
    land(spark, landing, "b3", [(4, 2, 2, 3, 2.0), (4, 2, 2, 3, 2.0)])
    run_to_end(stream_score_uploads(stream_table(spark, landing, schema), out, ckpt))
    result = spark.read.parquet(out)
    assert sorted(r.reading_id for r in result.collect()) == [1, 2, 3, 4, 4]
    preds = {r.reading_id: r.predicted_rul for r in result.collect()}
    assert preds[1] == 125.0 and preds[3] == 46.0 and preds[4] == 16.9


def test_current_health_follows_the_rule_across_batches(spark, tmp_out):
    landing, out, ckpt = (os.path.join(tmp_out, p) for p in ("landing", "out", "ckpt"))
    schema = spark.createDataFrame([], SCHEMA).schema
    land(spark, landing, "b1", [(10, 1, 10, 5, 0.0), (11, 2, 3, 5, 8.0)])
    run_to_end(stream_latest_health(stream_table(spark, landing, schema), out, ckpt))
    # Late rows: an older cycle must not win; the same cycle uploaded earlier must.
    land(spark, landing, "b2", [(12, 1, 4, 9, 8.0), (13, 1, 10, 1, 2.0), (14, 2, 7, 9, 0.5), (None, None, 99, 0, 0.0)])
    run_to_end(stream_latest_health(stream_table(spark, landing, schema), out, ckpt))
    current = {r.unit: r for r in read_latest_health(spark, out).collect()}
    assert set(current) == {1, 2}
    assert (current[1].cycle, current[1].reading_id, current[1].predicted_rul, current[1].band) == (10, 13, 16.9, "critical")
    assert (current[2].cycle, current[2].reading_id, current[2].band) == (7, 14, "healthy")


def test_stop_mid_stream_then_resume(spark, tmp_out):
    import time
    landing, out, ckpt = (os.path.join(tmp_out, p) for p in ("landing", "out", "ckpt"))
    schema = spark.createDataFrame([], SCHEMA).schema
    for i in range(4):
        land(spark, landing, f"b{i}", [(10 * i + 1, i, 1, i, 0.0), (10 * i + 2, i, 2, i, 1.0)])
    first = stream_score_uploads(stream_table(spark, landing, schema, max_files_per_trigger=1),
                                 out, ckpt, available_now=False, interval="1 second")
    deadline = time.time() + 120
    while (first.lastProgress is None or first.lastProgress["batchId"] < 0) and time.time() < deadline:
        time.sleep(0.2)
    first.stop()
    run_to_end(stream_score_uploads(stream_table(spark, landing, schema), out, ckpt))
    ids = sorted(r.reading_id for r in spark.read.parquet(out).collect())
    assert ids == sorted(10 * i + k for i in range(4) for k in (1, 2))


def test_compaction_keeps_current_health_and_the_stream_goes_on(spark, tmp_out):
    landing, ckpt, first, second, third = (os.path.join(tmp_out, p) for p in ("landing", "ckpt", "one", "two", "three"))
    schema = spark.createDataFrame([], SCHEMA).schema
    for i, cycle in enumerate((3, 5)):
        land(spark, landing, f"b{i}", [(i, 1, cycle, i, 0.5), (10 + i, 2 + i, 1, i, 0.0)])
        run_to_end(stream_latest_health(stream_table(spark, landing, schema), first, ckpt))
    before = {tuple(r) for r in read_latest_health(spark, first).collect()}
    assert compact_latest_health(spark, first, second).count() == len(before) == 3
    assert {tuple(r) for r in read_latest_health(spark, second).collect()} == before
    land(spark, landing, "b2", [(20, 1, 9, 5, 1.0)])
    run_to_end(stream_latest_health(stream_table(spark, landing, schema), second, ckpt))
    assert compact_latest_health(spark, second, third).count() == 3
    assert {r.unit: r.cycle for r in read_latest_health(spark, third).collect()} == {1: 9, 2: 1, 3: 1}


def test_labels_follow_silence_and_corrections(spark, tmp_out):
    from fleetlife.operators import label_rul
    from fleetlife.streaming import read_labels, release_labels, stream_label_rul
    from helpers import telemetry
    landing, out, ckpt = (os.path.join(tmp_out, p) for p in ("cycles", "labels", "ckpt"))
    day = 86_400
    batches = [
        [(1, c, c * day, 0.1) for c in range(1, 6)] + [(2, 1, day, 0.2), (2, 1, day, 0.2), (None, 3, day, 0.0)],
        [(3, c, (c + 99) * day, 0.3) for c in range(1, 4)],                         # unit 1 and 2 have fallen silent
        [(1, 9, 103 * day, 0.4), (2, 0, 2 * day, 0.5), (4, 1, 300 * day, 0.6)],     # unit 1 reports again, unit 2 late
    ]
    schema = telemetry(spark, []).schema
    seen = []
    for rows in batches:
        telemetry(spark, rows).write.mode("append").parquet(landing)
        run_to_end(stream_label_rul(stream_table(spark, landing, schema), out, ckpt))
        seen.append({r.unit: 0 for r in read_labels(spark, out).collect()} if os.path.exists(f"{out}/released") else {})
    assert [sorted(s) for s in seen] == [[], [1, 2], [1, 2, 3]]
    release_labels(spark, out, quiet_days=None)
    release_labels(spark, out, quiet_days=None)  # nothing new to label
    everything = telemetry(spark, [r for rows in batches for r in rows]).where("unit is not null").distinct()
    expected = sorted(tuple(r) for r in label_rul(everything).select("unit", "cycle", "received_at", "sensor_2", "rul").collect())
    assert sorted(tuple(r) for r in read_labels(spark, out).select("unit", "cycle", "received_at", "sensor_2", "rul").collect()) == expected
