"""Physical-plan properties: pruning, no Python evaluation, no needless shuffles."""

from fleetlife.plans import queries


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_is_a_narrow_projection(spark, small_dir):
    text = plan(queries.score_table(spark, small_dir))
    assert "Exchange" not in text
    assert "EvalPython" not in text


def test_labels_broadcast_the_per_unit_maxima_and_prune_the_scan(spark, small_dir):
    df = queries.reading_urgency(spark, small_dir)
    text = plan(df)
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text
    assert "EvalPython" not in text
    assert "ReadSchema" in text
    assert "op_setting_3" not in text and "sensor_1:" not in text


def test_top_one_per_unit_limits_before_the_shuffle(spark, small_dir):
    text = plan(queries.latest_reading(spark, small_dir))
    assert "WindowGroupLimit" in text


def test_metrics_stay_in_the_jvm(spark, small_dir):
    assert "EvalPython" not in plan(queries.evaluate_heuristic(spark, small_dir))
