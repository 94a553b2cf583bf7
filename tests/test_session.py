"""Session helpers: the shared output folder."""

from routewatch.session import job_dir, run_dir, shared_dir


def test_outputs_go_under_the_checkpoint_folder(spark):
    root = shared_dir(spark)
    assert root == spark.sparkContext.getCheckpointDir().rpartition("/")[0]
    assert job_dir(spark, "x") == f"{root}/routewatch/x"
    a, b = run_dir(spark, "x"), run_dir(spark, "x")
    assert a != b and a.startswith(f"{root}/routewatch/x/run-")


def test_jobs_that_reuse_outputs_keep_inputs_apart(spark):
    assert job_dir(spark, "x", "/data/a") == job_dir(spark, "x", "/data/a/") != job_dir(spark, "x", "/data/b")
