"""Tables published again and again: earlier results and editions stay readable."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from terrastat.plans import age, panel, population, schools, territory
from terrastat.sources import store

from tests.conftest import data_dir

STORING_JOBS = [territory.territory_register_load, population.census_series_build, population.census_series_all,
                panel.population_panel_build, panel.intercensal_growth_build, panel.population_by_residence,
                age.age_sex_structure_build, age.age_table_by_sex, schools.school_register_build, schools.school_geocode,
                schools.school_register_all_years, schools.school_directory]


@pytest.mark.parametrize("job", STORING_JOBS, ids=lambda job: job.__name__)
def test_earlier_results_stay_readable_after_a_rerun(spark, job):
    first = job(spark, data_dir("sf0.001"))
    second = job(spark, data_dir("sf0.001"))
    assert first.count() == second.count() > 0


def rows(spark, *values):
    return spark.createDataFrame([(v, n % 2) for n, v in enumerate(values)], "v string, part int")


def test_a_write_stopped_midway_leaves_the_table(spark, tmp_path, monkeypatch):
    path = f"{tmp_path}/t"
    store.write_table(rows(spark, "a", "b"), path, ["part"])
    broken = rows(spark, "c").withColumn("v", F.raise_error(F.lit("stopped")).cast("string"))
    with pytest.raises(Exception, match="stopped"):
        store.write_table(broken, path, ["part"])

    def write(df, folder, partition_by=None):
        df.write.parquet(folder)
        raise RuntimeError("stopped before the table was named")

    monkeypatch.setattr(store, "write_files", write)
    with pytest.raises(RuntimeError):
        store.write_table(rows(spark, "d"), path)
    assert sorted(r.v for r in store.read_current(spark, path, rows(spark, "x").schema).collect()) == ["a", "b"]


def test_editions_are_replaced_one_by_one(spark, tmp_path):
    path, schema = f"{tmp_path}/t", rows(spark, "x").schema
    assert store.read_editions(spark, path, schema).count() == store.read_current(spark, path, schema).count() == 0
    old = store.write_table(rows(spark, "a", "b"), path, ["part"], edition="2020")
    store.write_table(rows(spark, "c"), path, ["part"], edition="draft, 50%/x")
    store.write_table(rows(spark, "a", None), path, ["part"], edition="2020")
    found = store.read_editions(spark, path, schema)
    assert found.columns == ["v", "part", "edition"]
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, [("a", 0, "2020"), (None, 1, "2020"), ("c", 0, "draft, 50%/x")]))
    assert sorted(r.v for r in old.collect()) == ["a", "b"]
    assert [r.v for r in store.read_current(spark, path, schema).orderBy("part").collect()] == ["a", None]
    assert len(store.superseded(spark, path)) == 1


def test_series_editions(spark, tmp_path):
    series, path = population.census_series(spark, data_dir("sf0.001")).checkpoint(), f"{tmp_path}/series"
    for year in (1980, 2022, 1980):
        population.publish_series_edition(series.where(F.col("ano") <= year), path, year)
    found = population.series_editions(spark, path)
    latest = found.where("edition = 2022").drop("edition")
    assert latest.exceptAll(series).count() == series.exceptAll(latest).count() == 0
    assert found.where("edition = 1980").count() == series.where("ano <= 1980").count()
    assert found.schema.simpleString() == "struct<edition:int,munic_co:bigint,uf:bigint,ano:int,sit:string,pop:bigint>"
