"""Revised municipal figures carried into the stored roll-up, change by change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from terrastat.operators.hierarchy import unit_array
from terrastat.plans.population import LATEST_YEAR, territorial_rollup, unit_levels
from terrastat.plans.territory import register_codes
from terrastat.session import warehouse_for
from terrastat.sources.store import publications, read_current, write_table
from terrastat.sources.tables import read_table

REVISED_SCHEMA = "level string, unit_code bigint, pop_before bigint, pop bigint, n_revised bigint"


def start_revisions(rollup: DataFrame, table: str) -> DataFrame:
    """Store ``rollup`` (level, unit_code, pop) as the state before any revision."""
    pop = F.col("pop").cast("bigint")
    return write_table(rollup.select("level", "unit_code", pop.alias("pop_before"), pop.alias("pop"), F.lit(0).cast("bigint").alias("n_revised")), table)


def apply_revisions(spark: SparkSession, table: str, revisions: DataFrame, codes: DataFrame) -> DataFrame:
    """Replace municipal figures of the stored roll-up by ``revisions`` (munic_co, pop) and return it.

    Every unit that contains the municipality changes by the difference to its
    stored figure; ``codes`` is the register with one row per municipality. A
    revision delivered again differs in nothing, so it changes nothing, and
    neither does one without a figure or for an unknown municipality. Of several
    figures for one municipality in one delivery the greatest counts. The new
    state is published as a whole: after a stop, apply the delivery again.
    """
    stored = read_current(spark, table, T.DataType.fromDDL(REVISED_SCHEMA))
    figures = stored.where("level = 'municipality'").select(F.col("unit_code").alias("munic_co"), F.col("pop").alias("old"), "n_revised")
    news = revisions.where("pop is not null").groupBy("munic_co").agg(F.max("pop").alias("new"))
    revised = codes.join(news, "munic_co").join(figures, "munic_co", "left").where("not new <=> old")
    changes = (revised.select(F.inline(unit_array(unit_levels())), (F.col("new") - F.coalesce("old", F.lit(0))).alias("change"),
                              F.when(F.coalesce("n_revised", F.lit(0)) == 0, 1).otherwise(0).alias("first"))
               .groupBy("level", "unit_code").agg(F.sum("change").alias("change"), F.sum("first").alias("first")))
    pop = F.when(F.col("change").isNull(), F.col("pop")).otherwise(F.coalesce("pop", F.lit(0)) + F.col("change"))
    return write_table(stored.join(changes, ["level", "unit_code"], "full").select(
        "level", "unit_code", "pop_before", pop.cast("bigint").alias("pop"),
        (F.coalesce("n_revised", F.lit(0)) + F.coalesce("first", F.lit(0))).cast("bigint").alias("n_revised")), table)


def population_revisions_apply(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The latest census of all units with the revised totals of the extract by residence.

    The roll-up is computed and stored on the first run; later runs only add what was revised since.
    """
    table = f"{out_dir or warehouse_for(spark, data_dir)}/population_revised"
    if not publications(spark, table):
        start_revisions(territorial_rollup(spark, data_dir).where(F.col("year") == LATEST_YEAR), table)
    revisions = read_table(spark, data_dir, "residence_latest").select(F.col("code").alias("munic_co"), F.col(f"total{LATEST_YEAR}").alias("pop"))
    return apply_revisions(spark, table, revisions, register_codes(spark, data_dir))


# The jobs of this module, each a function of (spark, data_dir).
JOBS = (population_revisions_apply,)
