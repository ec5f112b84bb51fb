import os

from fleetlife.session import HUGE_METHOD_LIMIT, run_dir, shared_dir, tune


def test_local_session_gets_a_shared_folder(spark):
    folder = shared_dir(spark)
    assert folder and shared_dir(spark) == folder
    a, b = run_dir(spark, "x"), run_dir(spark, "x")
    assert a != b and a.startswith(folder.rstrip("/"))


def test_tune_keeps_an_explicit_setting(spark):
    key = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(key)
    try:
        spark.conf.set(key, "12345")
        tune(spark)
        assert spark.conf.get(key) == "12345"
        spark.conf.unset(key)
        tune(spark)
        assert spark.conf.get(key) == HUGE_METHOD_LIMIT
    finally:
        spark.conf.set(key, before)


def test_checkpoint_folder_exists_locally(spark):
    folder = shared_dir(spark)
    local = folder[len("file:"):] if folder.startswith("file:") else folder
    assert os.path.isdir(local)
