"""The command line lists the jobs and runs one into a Parquet folder."""

from __future__ import annotations

import os

from tradelens.__main__ import main
from tradelens.plans.registry import JOBS

from conftest import data_dir


def test_list_names_every_job(capsys):
    main(["list"])
    out = capsys.readouterr().out
    assert all(f"{name}:" in out for name in JOBS)


def test_run_writes_the_result(spark, scratch):
    out = f"{scratch}/hubs"
    main(["run", "regional_hubs", os.path.join(data_dir(), "sf0.001"), "--out", out])
    assert spark.read.parquet(out).count() == 10
