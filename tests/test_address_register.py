"""Address numbers last: over new loads, repeated ones and stops. Addresses are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from terrastat.plans import addresses, schools
from terrastat.sources import store

from tests.conftest import data_dir

SCHEMA = "endereco string, NO_MUNICIPIO string, NO_UF string, CO_CEP string, pupils int"


def load(spark, table, year, *streets):
    rows = spark.createDataFrame([(s, "X", "Y", None if s == "B" else "1", n) for n, s in enumerate(streets)], SCHEMA)
    return addresses.number_new_addresses(spark, rows, year, table)


def numbers(spark, table):
    return {r.endereco: (r.address_id, r.first_year) for r in addresses.address_register(spark, table).collect()}


def test_only_new_addresses_get_numbers(spark, tmp_path, monkeypatch):
    table = str(tmp_path / "register")
    assert load(spark, table, 2019) == 0 and numbers(spark, table) == {}
    assert load(spark, table, 2019, "D", "B", None, "D") == 3
    first = {"B": (1, 2019), "D": (2, 2019), None: (3, 2019)}
    assert numbers(spark, table) == first
    with monkeypatch.context() as patched:
        patched.setattr(store, "_file_system", None)
        with pytest.raises(TypeError):
            load(spark, table, 2020, "A")
    assert load(spark, table, 2020, "E", "B", "A", None) == 2
    assert load(spark, table, 2020, "E", "B", "A", None) == load(spark, table, 2019, "D") == 0
    assert numbers(spark, table) == first | {"A": (4, 2020), "E": (5, 2020)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_register_of_the_school_census(spark, folder):
    register = addresses.address_number_register(spark, data_dir(folder)).cache()
    again = addresses.address_number_register(spark, data_dir(folder))
    assert register.exceptAll(again).count() == again.exceptAll(register).count() == 0
    known = schools.school_address_ids(spark, data_dir(folder)).select(*addresses.ADDRESS)
    assert register.select(*addresses.ADDRESS).exceptAll(known).count() == 0 and register.count() == known.count()
    rows = schools.microdata(spark, data_dir(folder)).select(
        schools.address(F.col("DS_ENDERECO"), F.col("NU_ENDERECO")).alias("endereco"), *addresses.ADDRESS[1:], "NU_ANO_CENSO").collect()
    years = {}
    for *place, year in rows:
        years[tuple(place)] = min(year, years.get(tuple(place), year))
    order = sorted(years, key=lambda place: (years[place], [(v is None, (v or "").encode()) for v in place]))
    assert {r[0]: (tuple(r[1:5]), r[5]) for r in register.collect()} == {n: (place, years[place]) for n, place in enumerate(order, 1)}
