"""Laws the published figures obey, checked on the test tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from terrastat.functions.calendar import CENSUS_DATES, periods
from terrastat.plans import age, panel, population, schools, spatial, territory
from terrastat.sources.store import read_current
from terrastat.sources.tables import read_table

from tests.conftest import data_dir

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_parents_equal_sum_of_children(spark, folder):
    rolled = population.territorial_rollup(spark, data_dir(folder))
    codes = territory.register_codes(spark, data_dir(folder))
    muni = rolled.where(F.col("level") == "municipality").join(
        codes, F.col("unit_code") == F.col("munic_co"))
    for level, col in [("micro", "micro_co"), ("meso", "meso_co"), ("state", "uf_co")]:
        sums = muni.groupBy(col, "year", "sit").agg(F.coalesce(F.sum("pop"), F.lit(0)).alias("s"))
        parents = rolled.where(F.col("level") == level)
        joined = parents.join(sums.withColumnRenamed(col, "unit_code"), ["unit_code", "year", "sit"])
        assert joined.where(F.col("pop") != F.col("s")).count() == 0
        assert joined.count() == parents.count()


@pytest.mark.parametrize("folder", FOLDERS)
def test_growth_reproduces_the_later_census(spark, folder):
    growth = panel.intercensal_growth_build(spark, data_dir(folder))
    table = panel.build_population_panel(spark, data_dir(folder))
    joined = growth.join(table, ["ut_co", "ordem"]).collect()
    for row in joined:
        for y0, y1, t in periods({y: CENSUS_DATES[y] for y in (1970, 1980, 1991, 2000, 2010, 2022)}):
            rate = row[f"gr{y0}_{y1}"]
            if rate is not None:
                assert math.isclose(row[f"total{y0}"] * math.exp(rate * t), row[f"total{y1}"], rel_tol=1e-9)


@pytest.mark.parametrize("folder", FOLDERS)
def test_shares_sum_to_100(spark, folder):
    shares = panel.share_of_parent(spark, data_dir(folder))
    sums = (shares.where(F.col("ut_co").isNotNull()).groupBy("year")
            .agg(F.sum("share").alias("s"), F.count("share").alias("n")).collect())
    for r in sums:
        if r.n:
            assert r.s == pytest.approx(100.0)


@pytest.mark.parametrize("folder", FOLDERS)
def test_pyramid_shares_sum_to_one(spark, folder):
    pyramid = age.age_pyramid(spark, data_dir(folder))
    for r in pyramid.groupBy("ano").agg(F.sum(F.abs("rel")).alias("s")).collect():
        assert r.s == pytest.approx(1.0)


@pytest.mark.parametrize("folder", FOLDERS)
def test_states_equal_sum_of_municipalities(spark, folder):
    structure = age.age_structure_all_municipalities(spark, data_dir(folder))
    codes = territory.register_codes(spark, data_dir(folder)).select("munic_co", "uf_co")
    muni = (structure.where(F.col("level") == "municipality")
            .join(codes, F.col("unit_code") == F.col("munic_co"))
            .groupBy("uf_co", "ano", "grid_ord", "sex").agg(F.sum("pop").alias("s")))
    states = structure.where(F.col("level") == "state")
    joined = states.join(muni, (states.unit_code == muni.uf_co) & (states.ano == muni.ano)
                         & states.grid_ord.eqNullSafe(muni.grid_ord) & (states.sex == muni.sex)).collect()
    assert len(joined) == states.count()
    for r in joined:
        assert r.pop == pytest.approx(r.s)


@pytest.mark.parametrize("folder", FOLDERS)
def test_geocoding_keeps_one_row_per_school(spark, folder):
    register = schools.build_school_register(spark, data_dir(folder))
    geo = schools.school_geocode(spark, data_dir(folder))
    assert geo.count() == register.count() == geo.select("CO_ENTIDADE").distinct().count()


@pytest.mark.parametrize("folder", FOLDERS)
def test_approximate_percentiles_are_within_tolerance(spark, folder):
    cells = read_table(spark, data_dir(folder), "density_cells").toPandas()
    valid = sorted(v for v in cells["density"] if v is not None and not math.isnan(v) and v >= 0)
    n = len(valid)
    for r in spatial.density_percentiles_approx(spark, data_dir(folder)).collect():
        assert r.n_valid == n
        target = math.ceil(r.p * n)
        ranks = [i + 1 for i, v in enumerate(valid) if v == r.value]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_conflicting_register_rows_fail(spark, tmp_path):
    register = read_table(spark, data_dir("sf0.001"), "territory_register")
    # A made-up conflicting copy of one municipality under another name.
    clash = register.limit(1).withColumn("munic_no", F.lit("Outro Nome"))
    folder = tmp_path / "data"
    register.unionByName(clash).write.parquet(str(folder / "territory_register.parquet"))
    with pytest.raises(ValueError, match="conflicting"):
        territory.territory_register_load(spark, str(folder), out_dir=str(tmp_path / "out"))


def test_missing_dictionary_variable_fails(spark, tmp_path):
    folder = tmp_path / "data"
    read_table(spark, data_dir("sf0.001"), "school_microdata").drop("NO_BAIRRO").write.parquet(
        str(folder / "school_microdata.parquet"))
    read_table(spark, data_dir("sf0.001"), "school_dictionary").write.parquet(
        str(folder / "school_dictionary.parquet"))
    with pytest.raises(ValueError, match="NO_BAIRRO"):
        schools.build_school_register(spark, str(folder))


def test_ingest_restart_adds_no_duplicates(spark, tmp_path):
    out = str(tmp_path / "store")
    first = age.age_export_ingest(spark, data_dir("sf0.01"), out_dir=out).count()
    second = age.age_export_ingest(spark, data_dir("sf0.01"), out_dir=out)
    assert second.count() == first
    assert second.groupBy("file_name", "line_no").count().where(F.col("count") > 1).count() == 0


def test_store_round_trip_keeps_types(spark):
    back = population.table_store_roundtrip(spark, data_dir("odd"))
    assert back.schema.simpleString() == "struct<munic_co:bigint,uf:bigint,ano:int,sit:string,pop:bigint>"


def test_rows_without_key_are_quarantined(spark, tmp_path):
    records = read_table(spark, data_dir("sf0.001"), "school_microdata")
    # Made-up defect: two copies of a record lose their school code.
    broken = records.limit(2).withColumn("CO_ENTIDADE", F.lit(None).cast("bigint"))
    folder = tmp_path / "data"
    records.unionByName(broken).write.parquet(str(folder / "school_microdata.parquet"))
    out = str(tmp_path / "store")
    merged = schools.school_census_upsert(spark, str(folder), out_dir=out)
    assert merged.where(F.col("CO_ENTIDADE").isNull()).count() == 0
    assert merged.count() == schools.latest_revisions(records).count()
    assert read_current(spark, f"{out}/school_quarantine", records.schema).count() == 2


def test_unit_lacking_a_vintage_leaves_the_panel(spark, tmp_path):
    folder = tmp_path / "data"
    for name in ("territory_register", "population_wide"):
        read_table(spark, data_dir("sf0.01"), name).write.parquet(str(folder / f"{name}.parquet"))
    # The latest census without the state's own row.
    (read_table(spark, data_dir("sf0.01"), "residence_latest").where(F.col("code") != 11)
     .write.parquet(str(folder / "residence_latest.parquet")))
    table = panel.build_population_panel(spark, str(folder))
    assert table.where(F.col("ordem") == 3).count() == 0
    assert table.where(F.col("ordem") == 2).count() == 1
    rates = panel.transpose_growth(spark, str(folder)).collect()
    assert len(rates) == 5 and all(r.rate_11 is None for r in rates)


def test_missing_census_is_not_bridged(spark, tmp_path):
    folder = tmp_path / "data"
    # Made-up territory of one municipality whose 1991 total is missing.
    register = [(11, "Estado", 1101, "Inter", 110001, "Imed", 1101, "Meso", 11001, "Micro", 15, 1100015, "Vila")]
    spark.createDataFrame(register, read_table(spark, data_dir("sf0.001"), "territory_register").schema) \
        .write.parquet(str(folder / "territory_register.parquet"))
    wide_schema = read_table(spark, data_dir("sf0.001"), "population_wide").schema
    totals = {1970: 1000, 1980: 1100, 1991: None, 2000: 1300, 2010: 1400}
    cells = []
    for y in (1970, 1980, 1991, 2000, 2010):
        cells += [totals[y], None, None]
    spark.createDataFrame([("MU", 1100015, "Vila", *cells)], wide_schema) \
        .write.parquet(str(folder / "population_wide.parquet"))
    spark.createDataFrame([("MU", 1100015, "Vila (AB)", 1500)],
                          read_table(spark, data_dir("sf0.001"), "population_latest").schema) \
        .write.parquet(str(folder / "population_latest.parquet"))
    rates = {(r.level, r.period): r.rate for r in population.intercensal_growth_all_units(spark, str(folder)).collect()}
    assert rates[("municipality", "1980-1991")] is None and rates[("municipality", "1991-2000")] is None
    assert math.isclose(rates[("municipality", "1970-1980")], math.log(1.1) / 10)
    assert math.isclose(rates[("municipality", "2010-2022")], math.log(1500 / 1400) / 12)
    # Parents count the missing total as 0, which has no growth rate either.
    assert rates[("state", "1991-2000")] is None
