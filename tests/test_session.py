"""Session helpers: the shared working folder and scoped settings."""

from ledgerlens.session import checkpoint_root, scoped_conf, state_partitions, work_dir


def test_work_dirs_live_under_the_session_checkpoint_root(spark):
    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getCheckpointDir()
    first, second = work_dir(spark, "job"), work_dir(spark, "job")
    assert first.startswith(root.rstrip("/") + "/job-") and first != second


def test_scoped_conf_restores_previous_values(spark):
    key, other = "spark.sql.shuffle.partitions", "ledgerlens.test.unset"
    before = spark.conf.get(key)
    with scoped_conf(spark, {key: "3", other: "x"}):
        assert spark.conf.get(key) == "3"
        assert spark.conf.get(other) == "x"
    assert spark.conf.get(key) == before
    assert spark.conf.get(other, None) is None


def test_state_partitions_follow_the_session_or_else_the_cluster(spark):
    key = "spark.sql.shuffle.partitions"
    with scoped_conf(spark, {key: "8000"}):
        assert state_partitions(spark) == 8000
        spark.conf.unset(key)
        assert state_partitions(spark) == 2 * spark.sparkContext.defaultParallelism
