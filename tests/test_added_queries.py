from fleetlife.plans import queries


def test_forest_unit_report_covers_the_held_out_units(spark, small_dir):
    report = queries.forest_unit_report(spark, small_dir).collect()
    overall = queries.forest_holdout_eval(spark, small_dir).first()
    assert len(report) == overall.test_units
    assert sum(r.rows for r in report) == overall.test_rows
    assert all(r.mae <= r.rmse + 1e-9 for r in report)
