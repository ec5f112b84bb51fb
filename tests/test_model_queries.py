"""Laws of the model-backed queries, which have no reference SQL."""

import pytest
from pyspark.sql import functions as F

from fleetlife.plans import queries
from fleetlife.operators import fit_linear_rul


def test_saved_model_reloads_and_predicts_identically(spark, small_dir):
    df = queries.save_model(spark, small_dir)
    uploads = spark.read.parquet(f"{small_dir}/scoring_uploads.parquet")
    assert df.count() == uploads.count()
    assert df.where(~F.col("predicted_rul").eqNullSafe(F.col("reloaded_rul"))).count() == 0
    assert df.where("predicted_rul < 0 or predicted_rul > 125").count() == 0
    assert df.where("predicted_rul is not null").count() > 0


def test_holdout_laws(spark, small_dir):
    row = queries.forest_holdout_eval(spark, small_dir).first()
    units = spark.read.parquet(f"{small_dir}/engine_cycles.parquet").where("unit is not null") \
        .select("unit").distinct().count()
    assert row.test_units == -(-units // 4)
    assert row.mae <= row.rmse


def test_training_summary(spark, small_dir):
    row = queries.train_rul_model(spark, small_dir).first()
    assert (row.features, row.trees) == (16, 200)
    assert row.rows > 0 and row.units > 0


def test_linear_serving_path_reports_its_source(spark, small_dir):
    df = queries.predict_rul(spark, small_dir)
    assert {r.prediction_source for r in df.select("prediction_source").distinct().collect()} == {"model"}
    served = df.where("predicted_rul is not null").select("predicted_rul").collect()
    assert all(0 <= r.predicted_rul <= 125 and round(r.predicted_rul, 1) == r.predicted_rul for r in served)


def test_baselines_hold_out_a_quarter_of_units(spark, medium_dir):
    rows = {r.model: r for r in queries.compare_baselines(spark, medium_dir).collect()}
    assert set(rows) == {"logistic", "linear"}
    assert rows["logistic"].test_units == rows["linear"].test_units
    assert rows["logistic"].rmse is None and rows["linear"].rmse is not None
    assert rows["linear"].mae <= rows["linear"].rmse


@pytest.mark.parametrize("name", ["score_table_with_model", "assess_readings_with_model"])
def test_forest_scores_stay_in_range(spark, small_dir, name):
    df = getattr(queries, name)(spark, small_dir)
    assert df.where("predicted_rul < 0 or predicted_rul > 125").count() == 0
    assert df.where("predicted_rul is not null and round(predicted_rul, 1) != predicted_rul").count() == 0
