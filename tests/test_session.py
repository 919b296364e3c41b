"""The shared work folder comes from the session's checkpoint setting."""

from __future__ import annotations

from shoplake.session import new_run_dir, shared_dir


def test_run_folders_live_under_the_configured_checkpoint_folder(spark):
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    assert shared_dir(spark) == configured.rstrip("/")
    first, second = new_run_dir(spark, "x"), new_run_dir(spark, "x")
    assert first != second
    assert first.startswith(configured) and second.startswith(configured)
