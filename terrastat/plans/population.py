"""Census population series, territorial roll-ups and their indicators.

Inputs are the historic wide extract (total, urban and rural population
for 1970-2010 in columns named ``<residence>_<year>``), the latest census
totals (2022) and the latest census by residence.  Everything is computed
in long form ``(unit, year, residence, pop)`` and pivoted only at the end.

Conventions shared by all jobs here:

* only rows of level ``MU`` are municipalities; published state ('UF') and
  country ('BR') rows are used only where a job says so;
* identical repeated source rows count once, differing rows of one code
  and vintage are summed (NULL only when all are NULL);
* a municipality keeps NULL for a census it did not exist in, while any
  parent sums its municipalities with NULL counted as 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F, types as T

from terrastat.functions.calendar import CENSUS_DATES, period_label, periods
from terrastat.functions.numbers import ratio
from terrastat.operators.growth import annual_growth
from terrastat.operators.hierarchy import rollup_hierarchy
from terrastat.plans.territory import FOCUS_MESO, register_codes
from terrastat.session import fresh_folder, warehouse_for
from terrastat.sources.store import export_csv, read_editions, write_table
from terrastat.sources.tables import read_table

WIDE_YEARS = (1970, 1980, 1991, 2000, 2010)
LATEST_YEAR = 2022
ALL_YEARS = WIDE_YEARS + (LATEST_YEAR,)
SITS = ("total", "urb", "rur")
WIDE_MEASURES = [f"{s}_{y}" for y in WIDE_YEARS for s in SITS]

# Territorial levels of the roll-up, from the municipality up, with their rank.
ROLLUP_LEVELS = ["municipality", "micro", "meso", "imed", "inter", "state", "country"]
COUNTRY_CODE = 1


# ---------------------------------------------------------------- series

def wide_series(wide: DataFrame) -> DataFrame:
    """Municipal rows of the wide extract as (code, ano, sit, pop).

    Identical copies are removed first, with partial (map-side)
    aggregation, so even a huge group of copies shrinks before any
    shuffle; differing rows of a code are then summed into one row per
    code, whose unpivot needs no further aggregation.
    """
    rows = wide.where(F.col("level") == "MU").where(F.col("code").isNotNull()).distinct()
    per_code = rows.groupBy("code").agg(*[F.sum(m).alias(m) for m in WIDE_MEASURES])
    long = per_code.unpivot(["code"], WIDE_MEASURES, "measure", "pop")
    parts = F.split("measure", "_")
    return long.select("code", F.get(parts, 1).cast("int").alias("ano"),
                       F.get(parts, 0).alias("sit"), "pop")


def latest_series(latest: DataFrame) -> DataFrame:
    """Municipal rows of the latest census totals as (code, ano, sit, pop)."""
    rows = (latest.where(F.col("level") == "MU").where(F.col("code").isNotNull())
            .select("level", "code", "name", "pop").distinct())
    return (rows.groupBy("code").agg(F.sum("pop").alias("pop"))
            .select("code", F.lit(LATEST_YEAR).alias("ano"), F.lit("total").alias("sit"), "pop"))


def municipal_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both vintages stacked by column name: (code, ano, sit, pop)."""
    wide = wide_series(read_table(spark, data_dir, "population_wide"))
    latest = latest_series(read_table(spark, data_dir, "population_latest"))
    return wide.unionByName(latest)


def census_series(spark: SparkSession, data_dir: str, meso: int | None = None) -> DataFrame:
    """Long series (munic_co, uf, ano, sit, pop) of registered municipalities,
    optionally of one mesoregion only."""
    codes = register_codes(spark, data_dir)
    if meso is not None:
        codes = codes.where(F.col("meso_co") == meso)
    series = municipal_series(spark, data_dir)
    kept = series.join(codes.select(F.col("munic_co").alias("code")), "code", "left_semi")
    return kept.select(F.col("code").alias("munic_co"),
                       F.expr("code div 100000").alias("uf"),
                       "ano", "sit", F.col("pop").cast("bigint").alias("pop"))


def census_series_build(spark: SparkSession, data_dir: str, meso: int = FOCUS_MESO,
                        out_dir: str | None = None) -> DataFrame:
    """Focus region series: stored partitioned by year and exported as CSV,
    one folder per municipality."""
    out = out_dir or warehouse_for(spark, data_dir)
    stored = write_table(census_series(spark, data_dir, meso), f"{out}/census_series",
                         partition_by=["ano"])
    export_csv(stored, f"{out}/export/census_series", partition_by=["munic_co"])
    return stored


def census_series_all(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Series of every registered municipality, stored partitioned by year."""
    out = out_dir or warehouse_for(spark, data_dir)
    return write_table(census_series(spark, data_dir), f"{out}/census_series_all",
                       partition_by=["ano"])


SERIES_SCHEMA = "munic_co bigint, uf bigint, ano int, sit string, pop bigint"


def publish_series_edition(series: DataFrame, path: str, year: int) -> DataFrame:
    """Publish ``series`` as the edition of one census year and the table's current content.

    Earlier editions stay readable; publishing a year again replaces that year's edition alone.
    """
    return write_table(series, path, partition_by=["ano"], edition=str(year))


def series_editions(spark: SparkSession, path: str) -> DataFrame:
    """All published editions of the series, each row with its edition's census year."""
    rows = read_editions(spark, path, T.DataType.fromDDL(SERIES_SCHEMA))
    return rows.select(F.col("edition").cast("int"), *[c for c in rows.columns if c != "edition"])


def table_store_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full series to a new folder partitioned by year and return
    what storage gives back (same columns, types and rows)."""
    return write_table(census_series(spark, data_dir), fresh_folder(spark, "census-series"),
                       partition_by=["ano"])


# ---------------------------------------------------------------- roll-up

def unit_levels() -> list[tuple[str, Column]]:
    """The levels with the register column that holds a municipality's unit."""
    codes = [F.col(c) for c in ("munic_co", "micro_co", "meso_co", "imed_co", "inter_co", "uf_co")]
    return list(zip(ROLLUP_LEVELS, [*codes, F.lit(COUNTRY_CODE)]))


def territorial_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """(level, unit_code, year, sit, pop) for every unit of every level.

    One expansion per municipal row and one aggregation build all seven
    levels; the register side of the join is one row per municipality.
    """
    codes = register_codes(spark, data_dir)
    series = municipal_series(spark, data_dir)
    facts = series.join(codes, series.code == codes.munic_co, "inner")
    rolled = rollup_hierarchy(facts.withColumnRenamed("ano", "year"), unit_levels(),
                              ["year", "sit"], "pop", leaf_level="municipality")
    return rolled.select("level", "unit_code", F.col("year").cast("int").alias("year"), "sit",
                         F.col("pop").cast("bigint").alias("pop"))


def _level_rank() -> Column:
    expr = F.lit(None).cast("int")
    for i, name in reversed(list(enumerate(ROLLUP_LEVELS, start=1))):
        expr = F.when(F.col("level") == name, F.lit(i)).otherwise(expr)
    return expr


def _cell(sit: str, year: int) -> Column:
    return F.max(F.when((F.col("sit") == sit) & (F.col("year") == year), F.col("pop")))


def territorial_panel_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per unit of the roll-up with residence x census as columns."""
    cells = [_cell(s, y).alias(f"{s}{y}") for y in WIDE_YEARS for s in SITS]
    cells.append(_cell("total", LATEST_YEAR).alias(f"total{LATEST_YEAR}"))
    wide = territorial_rollup(spark, data_dir).groupBy("level", "unit_code").agg(*cells)
    return wide.select("level", "unit_code", _level_rank().alias("ordem"),
                       *[f"{s}{y}" for y in WIDE_YEARS for s in SITS], f"total{LATEST_YEAR}")


def growth_periods() -> list[tuple[int, int, float]]:
    return periods({y: CENSUS_DATES[y] for y in ALL_YEARS})


def intercensal_growth_all_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual growth per unit and period; a missing census is never bridged
    because each period reads exactly its two censuses."""
    totals = (territorial_rollup(spark, data_dir).where(F.col("sit") == "total")
              .groupBy("level", "unit_code")
              .agg(*[F.max(F.when(F.col("year") == y, F.col("pop"))).alias(f"p{y}")
                     for y in ALL_YEARS]))
    rates = F.array(*[F.struct(F.lit(period_label(y0, y1)).alias("period"),
                               annual_growth(F.col(f"p{y0}"), F.col(f"p{y1}"), t).alias("rate"))
                      for y0, y1, t in growth_periods()])
    return totals.select("level", "unit_code", F.inline(rates))


def urbanization_all_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Urban over total population per unit and census up to 2010; parents
    use their summed values, so their rate is a ratio of sums."""
    rolled = territorial_rollup(spark, data_dir).where(F.col("year").isin(*WIDE_YEARS))
    pair = rolled.groupBy("level", "unit_code", "year").agg(
        F.max(F.when(F.col("sit") == "urb", F.col("pop"))).alias("urb"),
        F.max(F.when(F.col("sit") == "total", F.col("pop"))).alias("total"))
    return pair.select("level", "unit_code", "year", ratio(F.col("urb"), F.col("total")).alias("rate"))


# Census pairs compared by absolute change: consecutive censuses and the whole span.
CHANGE_PAIRS = [(1970, 1980), (1980, 1991), (1991, 2000), (2000, 2010), (2010, 2022), (1970, 2022)]


def absolute_change_all_units(spark: SparkSession, data_dir: str,
                              pairs: list[tuple[int, int]] | None = None) -> DataFrame:
    """pop(y1) - pop(y0) by unit, level and residence, for units with a row
    at both censuses."""
    pairs = pairs or CHANGE_PAIRS
    years = sorted({y for p in pairs for y in p})
    by_unit = territorial_rollup(spark, data_dir).groupBy("level", "unit_code", "sit").agg(
        *[F.max(F.when(F.col("year") == y, F.col("pop"))).alias(f"p{y}") for y in years],
        *[F.max(F.when(F.col("year") == y, F.lit(True))).alias(f"h{y}") for y in years])
    rows = F.array(*[F.struct(F.lit(y0).alias("y0"), F.lit(y1).alias("y1"),
                              (F.col(f"p{y1}") - F.col(f"p{y0}")).alias("change"),
                              F.coalesce(F.col(f"h{y0}") & F.col(f"h{y1}"), F.lit(False)).alias("_both"))
                     for y0, y1 in pairs])
    return (by_unit.select("level", "unit_code", "sit", F.inline(rows))
            .where("_both").drop("_both")
            .select("level", "unit_code", "sit", F.col("y0").cast("int"), F.col("y1").cast("int"),
                    F.col("change").cast("bigint")))


# ---------------------------------------------------------------- reconciliation and validation

def reconcile_parent_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published state and country cells against the sum of their
    municipalities; states take the sum, the country keeps its figure."""
    wide = read_table(spark, data_dir, "population_wide")
    children = wide_series(wide)
    sums = rollup_hierarchy(children.withColumnRenamed("ano", "year"),
                            [("UF", F.expr("code div 100000")), ("BR", F.lit(COUNTRY_CODE))],
                            ["year", "sit"], "pop")
    parents = (wide.where(F.col("level").isin("UF", "BR")).distinct()
               .unpivot(["level", "code"], WIDE_MEASURES, "measure", "published"))
    parts = F.split("measure", "_")
    parents = parents.select(
        "level", "code", F.get(parts, 1).cast("int").alias("year"), F.get(parts, 0).alias("sit"),
        "published",
        F.when(F.col("level") == "BR", F.lit(COUNTRY_CODE)).otherwise(F.col("code")).alias("_unit"))
    joined = parents.join(
        sums.select("level", F.col("unit_code").alias("_unit"), "year", "sit",
                    F.col("pop").alias("children_sum")),
        ["level", "_unit", "year", "sit"], "left")
    children_sum = F.coalesce(F.col("children_sum"), F.lit(0)).cast("bigint")
    return joined.select(
        "level", "code", "year", "sit", F.col("published").cast("bigint").alias("published"),
        children_sum.alias("children_sum"),
        (F.col("published") - children_sum).cast("bigint").alias("diff"),
        F.when(F.col("level") == "UF", children_sum)
         .otherwise(F.col("published")).cast("bigint").alias("reconciled"))


def population_extract_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract rows that cannot be placed in the territory, and registered
    municipalities an extract leaves out: (source, issue, code, n)."""
    known = register_codes(spark, data_dir).select(F.col("munic_co").alias("code"))
    sources = {
        "population_wide": read_table(spark, data_dir, "population_wide").select("level", "code"),
        "population_latest": read_table(spark, data_dir, "population_latest").select("level", "code"),
        "residence_latest": read_table(spark, data_dir, "residence_latest")
        .select(F.lit(None).cast("string").alias("level"), "code"),
    }
    findings = []
    for name, rows in sources.items():
        if name == "residence_latest":
            placed = rows.where(F.col("code") > 99999)
            covering = rows.where(F.col("code").isNotNull())
        else:
            placed = rows.where((F.col("level") == "MU") & F.col("code").isNotNull())
            covering = placed
        unknown = (placed.join(known, "code", "left_anti").groupBy("code")
                   .agg(F.count(F.lit(1)).alias("n"))
                   .select(F.lit(name).alias("source"), F.lit("unknown_code").alias("issue"), "code", "n"))
        nulls = (rows.where(F.col("code").isNull()).groupBy()
                 .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 0)
                 .select(F.lit(name).alias("source"), F.lit("null_code").alias("issue"),
                         F.lit(None).cast("bigint").alias("code"), "n"))
        missing = (known.join(covering.select("code"), "code", "left_anti")
                   .select(F.lit(name).alias("source"), F.lit("missing_municipality").alias("issue"),
                           "code", F.lit(0).cast("bigint").alias("n")))
        findings += [unknown, nulls, missing]
    out = findings[0]
    for f in findings[1:]:
        out = out.unionByName(f)
    return out.select("source", "issue", F.col("code").cast("bigint"), F.col("n").cast("bigint"))


def growth_ranking_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Municipalities ranked within their state by mean growth, fastest
    first (ties by the smaller code)."""
    from terrastat.operators.numbering import rank_within

    rates = (intercensal_growth_all_units(spark, data_dir)
             .where((F.col("level") == "municipality") & F.col("rate").isNotNull()))
    means = rates.groupBy("unit_code").agg(F.avg("rate").alias("mean_rate"),
                                           F.count(F.lit(1)).cast("int").alias("n_periods"))
    states = register_codes(spark, data_dir).select(F.col("munic_co").alias("unit_code"), "uf_co")
    ranked = rank_within(means.join(states, "unit_code"), ["uf_co"],
                         [F.col("mean_rate").desc(), F.col("unit_code").asc()], "rank_in_state")
    return ranked.select("uf_co", "unit_code", "mean_rate", "n_periods", "rank_in_state")


def municipal_share_of_region_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each municipality's percentage of its mesoregion's total population
    per census, for every mesoregion of the register, with a 'Total' row
    (municipality NULL) per region and census holding the sum of shares.

    The region totals come from the same roll-up as the municipal figures,
    so a region's shares sum to 100 whenever any municipality has a value.
    """
    rolled = territorial_rollup(spark, data_dir).where(F.col("sit") == "total")
    codes = register_codes(spark, data_dir).select(F.col("munic_co").alias("unit_code"), "meso_co")
    muni = rolled.where(F.col("level") == "municipality").join(codes, "unit_code")
    regions = (rolled.where(F.col("level") == "meso")
               .select(F.col("unit_code").alias("meso_co"), "year", F.col("pop").alias("_region")))
    shares = muni.join(regions, ["meso_co", "year"]).select(
        "meso_co", F.col("unit_code").alias("munic_co"), "year",
        (F.lit(100.0) * ratio(F.col("pop"), F.col("_region"))).alias("share"))
    totals = (shares.groupBy("meso_co", "year").agg(F.coalesce(F.sum("share"), F.lit(0.0)).alias("share"))
              .select("meso_co", F.lit(None).cast("bigint").alias("munic_co"), "year", "share"))
    return shares.unionByName(totals)


# Each level with the levels right above it.
PARENT_LEVELS = [("municipality", "micro"), ("micro", "meso"), ("meso", "state"),
                 ("municipality", "imed"), ("imed", "inter"), ("inter", "state"), ("state", "country")]


def share_of_parent_all_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each unit's percentage of its parent's population, at every level of the
    register, per census and residence.

    A unit spread over several parents has a row for each, with the people who
    live in both, so the shares within a parent sum to 100. The share is NULL
    when the unit's figure is missing or the parent has nobody.
    """
    unit = dict(unit_levels())
    series = municipal_series(spark, data_dir)
    facts = series.join(register_codes(spark, data_dir), series.code == F.col("munic_co"))
    pairs = F.array(*[F.struct(F.lit(low).alias("level"), unit[low].cast("bigint").alias("unit_code"),
                               F.lit(high).alias("parent_level"), unit[high].cast("bigint").alias("parent_code"))
                      for low, high in PARENT_LEVELS])
    keys = ["level", "unit_code", "parent_level", "parent_code", "year", "sit"]
    summed = (facts.select(F.inline(pairs), F.col("ano").cast("int").alias("year"), "sit", "pop")
              .groupBy(*keys).agg(F.sum("pop").cast("bigint").alias("pop")))
    pop = F.when(F.col("level") == "municipality", F.col("pop")).otherwise(F.coalesce("pop", F.lit(0)))
    # One row per unit is left here, so a parent's window stays small.
    siblings = Window.partitionBy("level", "parent_level", "parent_code", "year", "sit")
    parent_pop = F.coalesce(F.sum("pop").over(siblings), F.lit(0))
    return (summed.select(*keys, pop.cast("bigint").alias("pop"), parent_pop.cast("bigint").alias("parent_pop"))
            .withColumn("share", F.lit(100.0) * ratio(F.col("pop"), F.col("parent_pop"))))


# The jobs of this module, each a function of (spark, data_dir).
JOBS = (
    census_series_build,
    census_series_all,
    table_store_roundtrip,
    territorial_rollup,
    territorial_panel_all,
    intercensal_growth_all_units,
    urbanization_all_units,
    absolute_change_all_units,
    reconcile_parent_totals,
    population_extract_validation,
    growth_ranking_by_state,
    municipal_share_of_region_all,
    share_of_parent_all_levels,
)
