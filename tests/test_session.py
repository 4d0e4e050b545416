"""Working folders come from the session's checkpoint setting."""

from __future__ import annotations

from tradelens.session import checkpoint_root, scratch_path


def test_scratch_paths_live_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    assert root
    configured = spark.conf.get("spark.checkpoint.dir")
    assert root.split(":", 1)[-1].startswith(configured.split(":", 1)[-1])
    a, b = scratch_path(spark, "job"), scratch_path(spark, "job")
    assert a != b
    assert a.startswith(root.rstrip("/") + "/tradelens/job-")
