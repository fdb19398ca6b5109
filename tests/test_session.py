"""Session helpers: the shared folder and spreading small inputs."""

from docpulse.session import run_dir, shared_dir, spread_small_input


def test_shared_folder_comes_from_the_session(spark):
    base = spark.conf.get("spark.checkpoint.dir")
    assert shared_dir(spark) == base.rstrip("/")
    first, second = run_dir(spark, "job"), run_dir(spark, "job")
    assert first.startswith(f"{base.rstrip('/')}/runs/job-") and first != second


def test_spread_only_small_inputs(spark):
    cores = spark.sparkContext.defaultParallelism
    small = spark.range(100).coalesce(1)
    assert spread_small_input(small).rdd.getNumPartitions() == cores
    large = spark.range(1000).repartition(cores * 2)
    assert spread_small_input(large) is large
    assert sorted(r.id for r in spread_small_input(small).collect()) == list(range(100))
