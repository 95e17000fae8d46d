"""Areas that can be compared over all censuses.

Municipalities are founded by splitting others, so their early censuses are
missing. Pooling each with the neighbours it was split from gives areas whose
population is known for every census.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from terrastat.functions.numbers import parse_code_text
from terrastat.operators.borders import common_borders, outline_edges
from terrastat.plans.population import ALL_YEARS, territorial_rollup
from terrastat.session import checkpoint_root, warehouse_for
from terrastat.sources.store import write_table
from terrastat.sources.tables import read_table


def grow_areas(municipalities: DataFrame, borders: DataFrame) -> DataFrame:
    """(munic_co, area_co) for every one of ``municipalities`` (munic_co, founded).

    Each one with ``founded`` true starts an area. Then, round after round, those
    without an area join the neighbour with the longest common border among the
    neighbours that have one; of equal borders that of the smaller code counts.
    Municipalities that no area reaches stay alone. ``borders`` has (a, b, length)
    in both orders.
    """
    checkpoint_root(municipalities.sparkSession)
    borders = borders.checkpoint()
    reached = municipalities.where("founded").select("munic_co", F.col("munic_co").alias("area_co")).checkpoint()
    waiting = municipalities.where("founded is not true").select("munic_co").checkpoint()
    areas = reached
    while not reached.isEmpty():
        # Whoever borders an area of an earlier round has joined by now, so only the newest members can win others.
        reached = (borders.join(reached.withColumnRenamed("munic_co", "b"), "b").withColumnRenamed("a", "munic_co")
                   .join(waiting, "munic_co", "left_semi").groupBy("munic_co")
                   .agg(F.max_by("area_co", F.struct("length", -F.col("b"))).alias("area_co")).checkpoint())
        waiting = waiting.join(reached, "munic_co", "left_anti").checkpoint()
        areas = areas.unionByName(reached)
    return areas.unionByName(waiting.withColumn("area_co", F.col("munic_co")))


def area_series(totals: DataFrame, areas: DataFrame) -> DataFrame:
    """(area_co, year, n_munic, pop) for every area and census; missing figures count as 0."""
    years = areas.withColumn("year", F.explode(F.array(*map(F.lit, ALL_YEARS))))
    return (years.join(totals, ["munic_co", "year"], "left").groupBy("area_co", "year")
            .agg(F.count("*").alias("n_munic"), F.coalesce(F.sum("pop"), F.lit(0)).cast("bigint").alias("pop")))


def store_comparable_areas(spark: SparkSession, data_dir: str, edges: DataFrame, out_dir: str) -> DataFrame:
    """Pool the municipalities along their common borders; each one's area and the areas' series are stored.

    ``edges`` (owner, x1, y1, x2, y2) are those of the municipal outlines, the
    owner being the municipality's code. Areas never cross a state line.
    """
    totals = (territorial_rollup(spark, data_dir).where("level = 'municipality' and sit = 'total'")
              .select(F.col("unit_code").alias("munic_co"), "year", "pop"))
    founded = F.bool_or((F.col("year") == ALL_YEARS[0]) & F.col("pop").isNotNull())
    borders = common_borders(edges).where("a div 100000 = b div 100000")
    areas = write_table(grow_areas(totals.groupBy("munic_co").agg(founded.alias("founded")), borders), f"{out_dir}/comparable_areas")
    return write_table(area_series(totals, areas), f"{out_dir}/comparable_area_series")


def comparable_areas(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Population of comparable areas, from the municipal outlines as they are."""
    outlines = (read_table(spark, data_dir, "boundaries").select(parse_code_text(F.col("muni_code7")).alias("owner"), "wkb")
                .where("owner is not null"))
    return store_comparable_areas(spark, data_dir, outline_edges(outlines), out_dir or warehouse_for(spark, data_dir))


# The jobs of this module, each a function of (spark, data_dir).
JOBS = (comparable_areas,)
