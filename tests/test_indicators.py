"""The long table holds each source's values as they are."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from terrastat.plans import age, indicators, population, schools

from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_values_equal_their_sources(spark, folder):
    path = data_dir(folder)
    table = indicators.territorial_indicators_build(spark, path)
    found = {(r.level, r.unit_code, r.year, r.indicator): r.value for r in table.collect()}
    want = {}
    for r in population.territorial_rollup(spark, path).where("sit = 'total'").collect():
        want[r.level, r.unit_code, r.year, "population"] = r["pop"]
    for r in population.urbanization_all_units(spark, path).collect():
        want[r.level, r.unit_code, r.year, "urbanization"] = r.rate
    for r in population.intercensal_growth_all_units(spark, path).collect():
        want[r.level, r.unit_code, int(r.period[-4:]), "growth"] = r.rate
    for r in age.age_dependency_all_units(spark, path).collect():
        want |= {(r.level, r.unit_code, r.ano, "dependency"): r.dependency, (r.level, r.unit_code, r.ano, "ageing"): r.ageing}
    municipal = schools.school_indicators_by_municipality(spark, path).select(F.lit("municipality"), "*")
    for level, unit, year, *values in municipal.collect() + schools.school_indicators_by_region(spark, path).collect():
        names = ("schools", "rooms_used", "rooms_climatised", "rooms_accessible", "devices")
        want |= {(level, unit, year, name): value for name, value in zip(names, [*values[:4], values[4] or 0], strict=True)}
    assert table.count() == len(found)
    assert found == pytest.approx({k: v for k, v in want.items() if v is not None})
