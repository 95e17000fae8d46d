"""A register that gives every school address a lasting number."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from terrastat.operators.numbering import number_rows
from terrastat.plans.schools import address, microdata
from terrastat.session import warehouse_for
from terrastat.sources.store import EDITION, read_editions, write_table

ADDRESS = ["endereco", "NO_MUNICIPIO", "NO_UF", "CO_CEP"]
REGISTER_SCHEMA = "address_id bigint, endereco string, NO_MUNICIPIO string, NO_UF string, CO_CEP string, first_year int"


def address_register(spark: SparkSession, table: str) -> DataFrame:
    """All numbered addresses (address_id, the address, first_year) of the register at ``table``."""
    return read_editions(spark, table, T.DataType.fromDDL(REGISTER_SCHEMA)).drop(EDITION)


def number_new_addresses(spark: SparkSession, addresses: DataFrame, year: int, table: str) -> int:
    """Give numbers to those of ``addresses`` that the register lacks; returns how many there are.

    Numbers go on from the greatest one without gaps, in the order of the address.
    A missing part of an address equals a missing one. Each load adds an edition
    that holds the new addresses alone and is published last: a load stopped on
    the way gives the same numbers when it is repeated, and a finished one then
    adds nothing. Loads run one at a time, the oldest year first.
    """
    known = address_register(spark, table)
    greatest = known.agg(F.max("address_id")).first()[0] or 0
    present = [addresses[c].eqNullSafe(known[c]) for c in ADDRESS]
    new = number_rows(addresses.select(*ADDRESS).distinct().join(known, present, "left_anti"),
                      [F.col(c).asc_nulls_last() for c in ADDRESS], "position").checkpoint()
    count = new.count()
    if count:
        numbered = new.select((F.col("position") + greatest).alias("address_id"), *ADDRESS, F.lit(year).cast("int").alias("first_year"))
        write_table(numbered, table, edition=f"from {greatest + 1}")
    return count


def address_number_register(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The address register after loading the school census year by year."""
    table = f"{out_dir or warehouse_for(spark, data_dir)}/address_register"
    rows = microdata(spark, data_dir)
    years = [r[0] for r in rows.select("NU_ANO_CENSO").where("NU_ANO_CENSO is not null").distinct().collect()]
    for year in sorted(years):
        loaded = rows.where(F.col("NU_ANO_CENSO") == year)
        number_new_addresses(spark, loaded.withColumn("endereco", address(F.col("DS_ENDERECO"), F.col("NU_ENDERECO"))), year, table)
    return address_register(spark, table)


# The jobs of this module, each a function of (spark, data_dir).
JOBS = (address_number_register,)
