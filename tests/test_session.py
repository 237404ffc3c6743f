"""Work folders live below the session's checkpoint folder and never collide."""

from __future__ import annotations

from sensorlag.session import checkpoint_root, new_run_dir


def test_run_dirs_are_unique_and_below_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getConf().get("spark.checkpoint.dir")
    a, b = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert a != b
    assert a.startswith(root.rstrip("/") + "/sensorlag/job-")
