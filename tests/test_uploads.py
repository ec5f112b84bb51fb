import pytest
from pyspark.sql import functions as F

from fleetlife import constants as K
from fleetlife.operators import fit_forest_rul, fit_linear_rul, predict_rul
from fleetlife.operators.models import fit_failure_classifier, predict_failure
from fleetlife.plans import jobs, queries
from fleetlife.sources import load_model, save_model
from fleetlife.sources.csv import read_csv_by_name


def _readings(spark, rows):
    """Readings whose features all equal one value."""
    df = spark.createDataFrame(rows, "reading_id long, upload_id long, uploaded_at timestamp_ntz, unit long, cycle long, x double")
    return df.select("*", *(F.col("x").alias(f) for f in K.FEATURES)).drop("x")


def test_upload_quality_counts_each_fault(spark):
    from datetime import datetime
    t = datetime(2026, 1, 1)
    rows = [(1, 1, t, 5, 1, 0.0), (2, 1, t, 5, 1, -0.0), (3, 2, t, None, 1, 600.0), (4, 2, t, 6, 1, None)]
    got = {r["upload_id"]: tuple(r)[1:] for r in jobs.upload_quality_report(_readings(spark, rows)).collect()}
    assert got == {1: (2, 0, 0, 0, 1), 2: (2, 1, 1, 1, 0)}


def test_alerts_name_every_worsening(spark):
    from datetime import datetime
    t = datetime(2026, 1, 1)
    # 0 is healthy, 1 warning and 3 critical.
    rows = [(i, 1, t, 5, i, x) for i, x in enumerate([0.0, 1.0, 3.0, 0.0, 1.0, 1.0])]
    got = [(r["reading_id"], r["previous_band"], r["band"]) for r in jobs.maintenance_alerts(_readings(spark, rows)).orderBy("reading_id").collect()]
    assert got == [(1, "healthy", "warning"), (2, "warning", "critical"), (4, "healthy", "warning")]


def test_whole_numbers_may_have_a_decimal_point(spark, tmp_out):
    spark.createDataFrame([("4100000012.0",), ("7",), (None,)], "unit string").write.option("header", True).csv(f"{tmp_out}/good")
    got = {r[0] for r in read_csv_by_name(spark, f"{tmp_out}/good", {"unit": "bigint"}).collect()}
    assert got - {None} == {4100000012, 7}
    spark.createDataFrame([("12.5",)], "unit string").write.option("header", True).csv(f"{tmp_out}/bad")
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        read_csv_by_name(spark, f"{tmp_out}/bad", {"unit": "bigint"}).collect()


def test_capped_life_can_be_written(spark, small_dir, tmp_out):
    queries.cap_rul(spark, small_dir).write.parquet(f"{tmp_out}/capped")


def _training(spark):
    return spark.range(400).select(
        (F.sin("id") * 3).alias("a"), (F.cos(F.col("id") * 7)).alias("b"), F.col("id").alias("row"),
        (F.sin("id") * 20 + 60 + F.cos(F.col("id") * 7)).alias("y"), (F.sin(F.col("id") * 1.3) > 0).cast("int").alias("label"))


def test_forest_does_not_depend_on_the_layout(spark):
    rows = _training(spark)
    fits = [fit_forest_rul(rows.repartition(n), ["a", "b"], "y", trees=3, max_depth=5) for n in (3, 11)]
    one, other = ([r["predicted_rul"] for r in predict_rul(rows, m, decimals=None).orderBy("row").collect()] for m in fits)
    assert one == other


def test_linear_and_logistic_models_reload_and_score_alike(spark, tmp_out):
    rows = _training(spark)
    linear = fit_linear_rul(rows, ["a", "b"], "y")
    save_model(linear, f"{tmp_out}/linear")
    read = load_model(spark, f"{tmp_out}/linear")
    both = predict_rul(rows, linear).select("row", "predicted_rul").exceptAll(predict_rul(rows, read).select("row", "predicted_rul"))
    assert both.count() == 0
    logistic = fit_failure_classifier(rows, ["a", "b"])
    save_model(logistic, f"{tmp_out}/logistic")
    a, b = (predict_failure(rows, m).orderBy("row").toPandas()["probability"] for m in (logistic, load_model(spark, f"{tmp_out}/logistic")))
    assert abs(a - b).max() < 1e-12


def test_an_ordinary_pipeline_scores_with_its_own_features(spark):
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression
    rows = _training(spark)
    model = Pipeline(stages=[VectorAssembler(inputCols=["a", "b"], outputCol="v"), LinearRegression(featuresCol="v", labelCol="y")]).fit(rows)
    assert predict_rul(rows, model).where("predicted_rul is null").count() == 0
