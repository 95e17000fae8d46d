"""All published indicators in one long table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from terrastat.plans.age import age_dependency_all_units
from terrastat.plans.population import intercensal_growth_all_units, territorial_rollup, urbanization_all_units
from terrastat.plans.schools import school_indicators_by_municipality, school_indicators_by_region
from terrastat.session import warehouse_for
from terrastat.sources.store import write_table


def long_form(rows: DataFrame, year: Column, values: dict[str, str]) -> DataFrame:
    """(level, unit_code, year, indicator, value), a row for each of ``values`` (indicator: column) that is not NULL."""
    cells = F.array(*[F.struct(F.lit(name).alias("indicator"), F.col(column).cast("double").alias("value")) for name, column in values.items()])
    return (rows.select("level", F.col("unit_code").cast("bigint").alias("unit_code"), year.cast("int").alias("year"), F.inline(cells))
            .where("value is not null"))


def territorial_indicators_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Population, urbanisation, growth, age and school indicators of every unit, stored by indicator.

    Urbanisation and growth are fractions, the other ratios percentages. A
    growth rate stands under the later of its two censuses.
    """
    year = F.col("year")
    municipal = school_indicators_by_municipality(spark, data_dir).withColumnRenamed("CO_MUNICIPIO", "unit_code").withColumn("level", F.lit("municipality"))
    schools = municipal.unionByName(school_indicators_by_region(spark, data_dir)).withColumn("devices", F.coalesce("devices", F.lit(0)))
    parts = [
        long_form(territorial_rollup(spark, data_dir).where("sit = 'total'"), year, {"population": "pop"}),
        long_form(urbanization_all_units(spark, data_dir), year, {"urbanization": "rate"}),
        long_form(intercensal_growth_all_units(spark, data_dir), F.regexp_extract("period", r"(\d{4})\D*$", 1), {"growth": "rate"}),
        long_form(age_dependency_all_units(spark, data_dir), F.col("ano"), {"dependency": "dependency", "ageing": "ageing"}),
        long_form(schools, F.col("NU_ANO_CENSO"), {"schools": "n_schools", "rooms_used": "rooms_used", "rooms_climatised": "pct_climatizadas",
                                                   "rooms_accessible": "pct_acessiveis", "devices": "devices"}),
    ]
    table = parts[0]
    for part in parts[1:]:
        table = table.unionByName(part)
    return write_table(table, f"{out_dir or warehouse_for(spark, data_dir)}/territorial_indicators", partition_by=["indicator"])


# The jobs of this module, each a function of (spark, data_dir).
JOBS = (territorial_indicators_build,)
