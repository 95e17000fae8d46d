"""Urban and rural population of every municipality, fitted to the published state figures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from terrastat.plans.population import LATEST_YEAR, SITS, WIDE_MEASURES, territorial_rollup
from terrastat.session import checkpoint_root, warehouse_for
from terrastat.sources.store import write_table
from terrastat.sources.tables import read_table

# Steps end when no factor moves by more than this, relatively.
PRECISION, MOST_STEPS = 1e-12, 100


def logit(share: Column) -> Column:
    return F.ln(share / (1 - share))


def urban_share(shift: Column) -> Column:
    """f*u / (f*u + r) for a shift of ln f: exactly 1 where r is 0, and 0 where u is."""
    urban = F.exp(shift) * F.col("u")
    return urban / (urban + F.col("r"))


def fit_shifts(rows: DataFrame) -> DataFrame:
    """(state, year, shift): the logarithm of the factor f that fits each state's municipalities to its figures.

    ``rows`` has state, year, pop, u, r, odds = ln(u / r) and the state's published
    urban_state and rural_state. A municipality then has pop * f*u / (f*u + r)
    urban people, and the sums of a state's urban and rural people stand as the
    published figures do. States that no factor fits are left out.

    Each step sums up the people of all states for their present factors, so a
    state may have any number of municipalities. Newton's method gives the next
    factor, or the middle of the range still possible if that lies outside it.
    """
    group = ["state", "year"]
    both = F.col("urban_state") + F.col("rural_state")
    sums = rows.groupBy(*group, "urban_state", "rural_state").agg(
        F.sum("pop").alias("people"), F.sum(F.when(F.col("r") == 0, F.col("pop")).otherwise(0)).alias("urban"),
        F.sum(F.when(F.col("odds").isNotNull(), F.col("pop")).otherwise(0)).alias("mixed"),
        F.min("odds").alias("least"), F.max("odds").alias("most")).where(both > 0)
    # Urban people still wanted from the mixed municipalities, both times the published sum to stay in whole numbers.
    sums = sums.withColumns({"wanted": F.col("people") * F.col("urban_state") - F.col("urban") * both, "room": F.col("mixed") * both}).checkpoint()
    target = logit(F.col("wanted") / F.col("room"))
    state = (sums.where("wanted > 0 and wanted < room").select(*group, target.alias("target"), (target - F.col("most")).alias("low"), (target - F.col("least")).alias("high"))
             .withColumns({"shift": (F.col("low") + F.col("high")) / 2, "moved": F.lit(None).cast("double")}))
    mixed = rows.where("odds is not null and pop > 0").select(*group, "pop", "u", "r", "odds").checkpoint()
    for _ in range(MOST_STEPS):
        share = urban_share(F.col("shift"))
        found = (mixed.join(state, group).groupBy(*group, "target", "low", "high", "shift")
                 .agg((F.sum(F.col("pop") * share) / F.sum("pop")).alias("mean"), (F.sum(F.col("pop") * share * (1 - share)) / F.sum("pop")).alias("slope"))
                 .withColumn("error", logit(F.col("mean")) - F.col("target"))
                 .withColumns({"low": F.when(F.col("error") < 0, F.col("shift")).otherwise(F.col("low")),
                               "high": F.when(F.col("error") > 0, F.col("shift")).otherwise(F.col("high")),
                               "newton": F.col("shift") - F.col("error") * F.col("mean") * (1 - F.col("mean")) / F.col("slope")})
                 .withColumn("next", F.when(F.expr("newton between low and high"), F.col("newton")).otherwise((F.col("low") + F.col("high")) / 2)))
        state = found.select(*group, "target", "low", "high", F.col("next").alias("shift"),
                             (F.abs(F.col("next") - F.col("shift")) / (1 + F.abs("next"))).alias("moved")).checkpoint()
        if (state.agg(F.max("moved")).first()[0] or 0) <= PRECISION:
            break
    return state.select(*group, "shift").unionByName(sums.where("wanted = 0 and room = 0").select(*group, F.lit(0.0).alias("shift")))


def fit_residence(municipal: DataFrame, published: DataFrame) -> DataFrame:
    """(munic_co, year, urb, rur, fitted) for municipal totals and their urban and rural parts.

    Both tables have code, year, urb and rur, ``municipal`` also total; the codes
    of ``published`` are states. Negative figures count as missing. A municipality
    without both parts, or with nobody in either, takes the proportion of its
    state; without that one either its parts are NULL. ``fitted`` is false where
    the state's figures are missing or cannot be met; the municipality's own
    proportion then stays. Zeros stay zero.
    """
    checkpoint_root(municipal.sparkSession)

    def known(name: str) -> Column:
        return F.when(F.col(name) >= 0, F.col(name))

    states = published.select(F.col("code").alias("state"), "year", known("urb").alias("urban_state"), known("rur").alias("rural_state"))
    rows = (municipal.where("total >= 0").select(F.col("code").alias("munic_co"), F.expr("code div 100000").alias("state"), "year", F.col("total").alias("pop"),
                                                 known("urb").alias("u"), known("rur").alias("r")).join(states, ["state", "year"], "left"))
    own = F.coalesce(F.col("u") + F.col("r") > 0, F.lit(False))
    rows = rows.withColumns({"u": F.when(own, F.col("u")).otherwise(F.col("urban_state")), "r": F.when(own, F.col("r")).otherwise(F.col("rural_state"))})
    rows = rows.withColumn("odds", F.when(F.expr("u > 0 and r > 0"), F.ln("u") - F.ln("r"))).checkpoint()
    fitted = rows.join(fit_shifts(rows), ["state", "year"], "left")
    urban = F.when(F.col("u") + F.col("r") > 0, F.col("pop") * urban_share(F.coalesce("shift", F.lit(0.0))))
    return fitted.select("munic_co", "year", urban.alias("urb"), (F.col("pop") - urban).alias("rur"), F.col("shift").isNotNull().alias("fitted"))


def by_residence(rows: DataFrame) -> DataFrame:
    """Rows (code, year, sit, pop) with a column for each residence; repeats count once."""
    return rows.groupBy("code", "year").agg(*[F.max(F.when(F.col("sit") == sit, F.col("pop"))).alias(sit) for sit in SITS])


def residence_series_fitted(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Complete urban and rural population of every municipality for all censuses, stored as a table."""
    latest = read_table(spark, data_dir, "residence_latest").select(
        "code", F.lit(LATEST_YEAR).alias("year"), F.inline(F.array(*[F.struct(F.lit(sit).alias("sit"), F.col(f"{sit}{LATEST_YEAR}").alias("pop")) for sit in ("urb", "rur")])))
    municipal = territorial_rollup(spark, data_dir).where("level = 'municipality'").select(F.col("unit_code").alias("code"), "year", "sit", "pop")
    measure = F.split("measure", "_")
    published = (read_table(spark, data_dir, "population_wide").where("level = 'UF'").unpivot(["code"], WIDE_MEASURES, "measure", "pop")
                 .select("code", measure[1].cast("int").alias("year"), measure[0].alias("sit"), "pop"))
    fitted = fit_residence(by_residence(municipal.unionByName(latest)), by_residence(published.unionByName(latest)))
    return write_table(fitted, f"{out_dir or warehouse_for(spark, data_dir)}/residence_series_fitted")


# The jobs of this module, each a function of (spark, data_dir).
JOBS = (residence_series_fitted,)
