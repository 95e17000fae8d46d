"""The command line runs a job and stores its result."""

from __future__ import annotations

from terrastat.__main__ import jobs, main
from terrastat.plans import (addresses, age, areas, indicators, panel, population, residence, revisions, schools,
                             spatial, territory)

from tests.conftest import data_dir


def test_lists_jobs():
    names = jobs()
    modules = (addresses, age, areas, indicators, panel, population, residence, revisions, schools, spatial, territory)
    listed = [job.__name__ for module in modules for job in module.JOBS]
    assert sorted(names) == sorted(listed)
    assert "territorial_rollup" in names and "school_geocode" in names and "read_register" not in names


def test_runs_a_job(spark, tmp_path):
    out = str(tmp_path / "rollup")
    assert main(["territorial_rollup", data_dir("sf0.001"), "--out", out, "--format", "csv"]) == 0
    stored = spark.read.option("header", True).csv(out)
    assert stored.count() == jobs()["territorial_rollup"](spark, data_dir("sf0.001")).count()
