"""Plan shape of the jobs: no row-at-a-time Python, no global windows, and
Python (Arrow-batched) only where names are normalised."""

from __future__ import annotations

import json

import pytest

from tests.conftest import data_dir
from tests.test_sql_statements import CASES

# Jobs that compare or print names run the Arrow-batched NFC normaliser.
NORMALISES_NAMES = {"territory_register_load", "register_hierarchy_check", "population_panel_build",
                    "intercensal_growth_build", "growth_comparison", "transpose_growth",
                    "urbanization_rate", "share_of_parent", "unit_set_share",
                    "formatted_population_table", "formatted_growth_table", "formatted_share_table",
                    "formatted_urbanization_table", "schools_unknown_municipality"}


def _nodes(df) -> list[dict]:
    """Physical plan nodes (before adaptive re-planning) as JSON objects."""
    return json.loads(df._jdf.queryExecution().sparkPlan().toJSON())


def _global_windows(df) -> int:
    return sum(1 for n in _nodes(df) if n["class"].endswith(".WindowExec") and not n["partitionSpec"])


def test_global_window_is_detected(spark):
    from pyspark.sql import Window, functions as F

    assert _global_windows(spark.range(5).withColumn("r", F.row_number().over(Window.orderBy("id")))) == 1


@pytest.mark.parametrize("job", [c[0] for c in CASES], ids=[c[0].__name__ for c in CASES])
def test_plan_shape(spark, job):
    df = job(spark, data_dir("sf0.001"))
    classes = {n["class"].split(".")[-1] for n in _nodes(df)}
    assert "BatchEvalPythonExec" not in classes
    assert _global_windows(df) == 0
    if job.__name__ not in NORMALISES_NAMES:
        assert "ArrowEvalPythonExec" not in classes
