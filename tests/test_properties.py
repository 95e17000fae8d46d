"""Properties: results do not depend on how inputs are split into files,
and column functions agree with plain Python on generated values."""

from __future__ import annotations

import bisect
import math
import os
from decimal import ROUND_HALF_EVEN, Decimal

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from terrastat.functions.categories import DENSITY_BREAKS, DENSITY_LABELS, bin_left_closed
from terrastat.functions.formatting import br_percent
from terrastat.plans import age, panel, population, schools

from tests.conftest import data_dir, rows

RESPLIT_JOBS = [population.territorial_rollup, panel.formatted_population_table, panel.growth_comparison,
                age.age_export_ingest, age.age_pyramid, schools.school_address_ids,
                schools.school_census_upsert, population.growth_ranking_by_state]


@pytest.fixture(scope="module")
def resplit_dir(spark, tmp_path_factory):
    """The sf0.01 tables rewritten as seven files each, rows in another order."""
    folder = tmp_path_factory.mktemp("resplit")
    source = data_dir("sf0.01")
    for name in os.listdir(source):
        if name.endswith(".parquet"):
            (spark.read.parquet(os.path.join(source, name)).repartition(7)
             .write.parquet(str(folder / name)))
    return str(folder)


@pytest.mark.parametrize("job", RESPLIT_JOBS, ids=[j.__name__ for j in RESPLIT_JOBS])
def test_splitting_inputs_changes_nothing(spark, resplit_dir, job):
    first = job(spark, data_dir("sf0.01")).toPandas()
    second = job(spark, resplit_dir).toPandas()
    assert rows(first) == rows(second)


def _expected_percent(x: float, decimals: int) -> str:
    value = Decimal(repr(x * 100)).quantize(Decimal(1).scaleb(-decimals), rounding=ROUND_HALF_EVEN)
    if value == 0:
        value = abs(value)
    text = f"{value:,.{decimals}f}".replace(",", "_").replace(".", ",").replace("_", ".")
    return text + "%"


@settings(max_examples=60, deadline=None)
@given(st.lists(st.floats(min_value=-2.0, max_value=2.0, allow_nan=False), min_size=1, max_size=20))
def test_percent_text_matches_decimal_rounding(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.t for r in df.select(br_percent(F.col("x"), 2).alias("t")).collect()]
    assert got == [_expected_percent(v, 2) for v in values]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.one_of(st.none(), st.just(float("nan")), st.sampled_from([float(b) for b in DENSITY_BREAKS[:-1]]),
                          st.floats(min_value=-5, max_value=500)), min_size=1, max_size=30))
def test_density_bins_match_bisect(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "d double")
    label, ordinal = bin_left_closed(F.col("d"), DENSITY_BREAKS, DENSITY_LABELS)
    got = [(r.l, r.o) for r in df.select(label.alias("l"), ordinal.alias("o")).collect()]
    expected = []
    for v in values:
        if v is None or math.isnan(v) or v < 0:
            expected.append((None, None))
        else:
            i = bisect.bisect_right(DENSITY_BREAKS, v)
            expected.append((DENSITY_LABELS[i - 1], i))
    assert got == expected


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["Homens", "Mulheres"]),
                          st.sampled_from(["0-4", "5-9", "80+", "Idade ignorada"]),
                          st.integers(min_value=0, max_value=500)), min_size=1, max_size=12))
def test_redistribution_conserves_each_group(spark, cells):
    from pyspark.sql import functions as G

    from terrastat.plans.age import harmonize, redistribute

    # Made-up records of one municipality and census; repeated labels are summed first.
    rows = [("f", i, "historic", 1, "x", grid, 1991, sex, pop) for i, (sex, grid, pop) in enumerate(cells)]
    records = spark.createDataFrame(rows, "file_name string, line_no int, kind string, munic_co bigint, "
                                          "munic_no string, grid string, ano int, sex string, pop bigint")
    out = {r.sex: r.s for r in redistribute(harmonize(records)).groupBy("sex").agg(G.sum("pop").alias("s")).collect()}
    for sex in {c[0] for c in cells}:
        known = sum(p for s, g, p in cells if s == sex and g != "Idade ignorada")
        unknown = sum(p for s, g, p in cells if s == sex and g == "Idade ignorada")
        has_known = any(s == sex and g != "Idade ignorada" for s, g, _ in cells)
        if not has_known:
            assert sex not in out
        elif known > 0:
            assert out[sex] == pytest.approx(known + unknown)
        else:
            assert out[sex] == 0
