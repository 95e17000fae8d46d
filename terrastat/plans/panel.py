"""The focus panel and the published indicators built from it.

The panel holds the country, the focus state, the focus region and the
region's municipalities, with total, urban and rural population for six
censuses.  Municipal and regional figures come from the municipal rows;
the state is rebuilt from its municipalities for 1970-2010 (published
state totals of early censuses are known to be wrong) and taken as
published for 2022; the country is taken as published.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from terrastat.functions.calendar import period_label
from terrastat.functions.formatting import br_integer, br_percent
from terrastat.functions.numbers import ratio
from terrastat.functions.text import strip_space
from terrastat.operators.growth import annual_growth
from terrastat.operators.numbering import number_rows
from terrastat.plans.population import (ALL_YEARS, LATEST_YEAR, SITS, WIDE_MEASURES,
                                        growth_periods, census_series)
from terrastat.plans.territory import FOCUS_MESO, focus_municipalities, register_codes
from terrastat.session import warehouse_for
from terrastat.sources.store import write_table
from terrastat.sources.tables import read_table

FOCUS_STATE = 11
COUNTRY_CODE = 1
# Panel rank of each kind of unit.
ORDEM_MUNICIPALITY, ORDEM_REGION, ORDEM_STATE, ORDEM_COUNTRY = 1, 2, 3, 4

PANEL_MEASURES = [f"{s}{y}" for y in ALL_YEARS for s in SITS]
GROWTH_COLUMNS = [f"gr{y0}_{y1}" for y0, y1, _ in growth_periods()]


def _sum_measure(name: str, keep_null_for_leaf: bool) -> Column:
    s = F.sum(name)
    if keep_null_for_leaf:
        return F.when(F.col("ordem") == ORDEM_MUNICIPALITY, s).otherwise(F.coalesce(s, F.lit(0)))
    return s


def build_population_panel(spark: SparkSession, data_dir: str, meso: int = FOCUS_MESO,
                           state: int = FOCUS_STATE, country: int = COUNTRY_CODE) -> DataFrame:
    """The panel as a DataFrame (see the module docstring)."""
    focus = focus_municipalities(spark, data_dir, meso)
    focus_codes = focus.select(F.col("munic_co").alias("code"), F.lit(True).alias("_focus"))

    # 1970-2010: each distinct municipal row feeds its municipality and the
    # region when it is a focus municipality, and the state when its code
    # lies in the state; the country row is taken as published.
    wide = read_table(spark, data_dir, "population_wide")
    mu = wide.where((F.col("level") == "MU") & F.col("code").isNotNull()).distinct()
    mu = mu.join(focus_codes, "code", "left")
    targets = F.array(
        F.when(F.col("_focus"), F.struct(F.lit(ORDEM_MUNICIPALITY).alias("ordem"),
                                         F.col("code").alias("ut_co"))),
        F.when(F.col("_focus"), F.struct(F.lit(ORDEM_REGION).alias("ordem"),
                                         F.lit(meso).cast("bigint").alias("ut_co"))),
        F.when(F.expr("code div 100000") == state,
               F.struct(F.lit(ORDEM_STATE).alias("ordem"), F.lit(state).cast("bigint").alias("ut_co"))))
    expanded = (mu.select(F.explode(F.filter(targets, lambda t: t.isNotNull())).alias("t"),
                          *WIDE_MEASURES)
                .select("t.ordem", "t.ut_co", *WIDE_MEASURES))
    early = expanded.groupBy("ordem", "ut_co").agg(
        *[_sum_measure(m, True).alias(m.replace("_", "")) for m in WIDE_MEASURES])
    br = (wide.where((F.col("level") == "BR") & (F.col("code") == country)).distinct()
          .groupBy().agg(*[F.sum(m).alias(m.replace("_", "")) for m in WIDE_MEASURES],
                         F.count(F.lit(1)).alias("_n"))
          .where(F.col("_n") > 0).drop("_n")
          .select(F.lit(ORDEM_COUNTRY).alias("ordem"), F.lit(country).cast("bigint").alias("ut_co"),
                  *[m.replace("_", "") for m in WIDE_MEASURES]))
    early = early.unionByName(br)

    # 2022 by residence: municipalities and their sum for the region; the
    # state's and the country's own rows as published.
    res = read_table(spark, data_dir, "residence_latest").distinct()
    res = res.join(focus_codes, "code", "left")
    latest_cols = [f"{s}{LATEST_YEAR}" for s in SITS]
    targets = F.array(
        F.when(F.col("_focus"), F.struct(F.lit(ORDEM_MUNICIPALITY).alias("ordem"),
                                         F.col("code").alias("ut_co"))),
        F.when(F.col("_focus"), F.struct(F.lit(ORDEM_REGION).alias("ordem"),
                                         F.lit(meso).cast("bigint").alias("ut_co"))),
        F.when(F.col("code") == state, F.struct(F.lit(ORDEM_STATE).alias("ordem"),
                                                F.col("code").alias("ut_co"))),
        F.when(F.col("code") == country, F.struct(F.lit(ORDEM_COUNTRY).alias("ordem"),
                                                  F.col("code").alias("ut_co"))))
    late = (res.select(F.explode(F.filter(targets, lambda t: t.isNotNull())).alias("t"), *latest_cols)
            .select("t.ordem", "t.ut_co", *latest_cols)
            .groupBy("ordem", "ut_co").agg(
                *[F.when(F.col("ordem") == ORDEM_REGION, F.coalesce(F.sum(c), F.lit(0)))
                  .otherwise(F.sum(c)).alias(c) for c in latest_cols]))

    # Names: municipalities and region from the register, state and country
    # as published in the wide extract.
    names = (focus.select(F.lit(ORDEM_MUNICIPALITY).alias("ordem"), F.col("munic_co").alias("ut_co"),
                          F.col("munic_no").alias("ut"))
             .unionByName(focus.groupBy().agg(F.min("meso_no").alias("ut"))
                          .where(F.col("ut").isNotNull())
                          .select(F.lit(ORDEM_REGION).alias("ordem"),
                                  F.lit(meso).cast("bigint").alias("ut_co"), "ut"))
             .unionByName(wide.where(((F.col("level") == "UF") & (F.col("code") == state))
                                     | ((F.col("level") == "BR") & (F.col("code") == country)))
                          .groupBy("level", "code").agg(F.min(strip_space(F.col("name"))).alias("ut"))
                          .select(F.when(F.col("level") == "UF", F.lit(ORDEM_STATE))
                                  .otherwise(F.lit(ORDEM_COUNTRY)).alias("ordem"),
                                  F.col("code").alias("ut_co"), "ut")))

    panel = early.join(late, ["ordem", "ut_co"], "inner").join(names, ["ordem", "ut_co"], "left")
    return panel.select(F.col("ut_co").cast("bigint"), "ut", F.col("ordem").cast("int"),
                        *[F.col(m).cast("bigint") for m in PANEL_MEASURES])


def population_panel_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the panel and store it as a table."""
    out = out_dir or warehouse_for(spark, data_dir)
    return write_table(build_population_panel(spark, data_dir), f"{out}/population_panel")


def growth_table(panel: DataFrame) -> DataFrame:
    """Annual growth of the total population per panel unit and period."""
    return panel.select("ut_co", "ut", "ordem", *[
        annual_growth(F.col(f"total{y0}"), F.col(f"total{y1}"), t).alias(f"gr{y0}_{y1}")
        for y0, y1, t in growth_periods()])


def intercensal_growth_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Growth rates of every panel unit, stored as a table."""
    out = out_dir or warehouse_for(spark, data_dir)
    return write_table(growth_table(build_population_panel(spark, data_dir)), f"{out}/growth")


def _growth_long(growth: DataFrame) -> DataFrame:
    rows = F.array(*[F.struct(F.lit(period_label(y0, y1)).alias("period"),
                              F.col(f"gr{y0}_{y1}").alias("rate"))
                     for y0, y1, _ in growth_periods()])
    return growth.select("ut_co", "ut", "ordem", F.inline(rows))


def growth_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Period growth rates in long form with a chart order for the
    municipalities: rank by mean rate, slowest first."""
    long = _growth_long(growth_table(build_population_panel(spark, data_dir))).where(
        F.col("rate").isNotNull())
    means = (long.where(F.col("ordem") == ORDEM_MUNICIPALITY)
             .groupBy("ut_co").agg(F.avg("rate").alias("_mean")))
    ranked = number_rows(means, [F.col("_mean").asc(), F.col("ut_co").asc()], "mean_rank")
    return (long.join(ranked.select("ut_co", F.lit(ORDEM_MUNICIPALITY).alias("ordem"),
                                    F.col("mean_rank").cast("int")),
                      ["ut_co", "ordem"], "left")
            .select("ut_co", "ordem", "period", "rate", "mean_rank"))


def transpose_growth(spark: SparkSession, data_dir: str,
                     units: tuple[int, ...] = (COUNTRY_CODE, FOCUS_STATE, FOCUS_MESO)) -> DataFrame:
    """Periods as rows, the chosen comparison units as columns."""
    growth = growth_table(build_population_panel(spark, data_dir)).where(F.col("ut_co").isin(*units))
    long = _growth_long(growth)
    wide = long.groupBy("period").agg(
        *[F.max(F.when(F.col("ut_co") == u, F.col("rate"))).alias(f"rate_{u}") for u in units])
    all_periods = long.sparkSession.createDataFrame(
        [(period_label(y0, y1),) for y0, y1, _ in growth_periods()], "period string")
    return all_periods.join(wide, "period", "left").select("period", *[f"rate_{u}" for u in units])


def urbanization_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Urban over total population per panel unit and census."""
    panel = build_population_panel(spark, data_dir)
    rows = F.array(*[F.struct(F.lit(y).alias("year"),
                              ratio(F.col(f"urb{y}"), F.col(f"total{y}")).alias("rate"))
                     for y in ALL_YEARS])
    return panel.select("ut_co", "ordem", F.inline(rows))


def _municipal_totals_long(panel: DataFrame) -> DataFrame:
    rows = F.array(*[F.struct(F.lit(y).alias("year"), F.col(f"total{y}").alias("total"))
                     for y in ALL_YEARS])
    return panel.where(F.col("ordem") == ORDEM_MUNICIPALITY).select("ut_co", "ut", F.inline(rows))


def shares_of_region(panel_df: DataFrame) -> DataFrame:
    """Each municipality's percentage of the sum of the panel's municipal
    totals per census, plus a 'Total' row per census (sum of the shares)."""
    long = _municipal_totals_long(panel_df)
    # One row per census year: a bounded table joined back by broadcast.
    sums = long.groupBy("year").agg(F.sum("total").alias("_s"))
    shares = (long.join(F.broadcast(sums), "year")
              .select("ut_co", "ut", "year",
                      (F.lit(100.0) * ratio(F.col("total"), F.col("_s"))).alias("share")))
    totals = (shares.groupBy("year").agg(F.coalesce(F.sum("share"), F.lit(0.0)).alias("share"))
              .select(F.lit(None).cast("bigint").alias("ut_co"), F.lit("Total").alias("ut"),
                      "year", "share"))
    return shares.unionByName(totals).select("ut_co", "ut", F.col("year").cast("int"), "share")


def share_of_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each focus municipality's percentage of the region per census, plus
    a 'Total' row per census holding the sum of the shares."""
    return shares_of_region(build_population_panel(spark, data_dir))


def share_table_text(shares: DataFrame) -> DataFrame:
    """Shares as percentage text with one decimal, one column per census."""
    wide = shares.groupBy("ut_co", "ut").agg(
        *[F.max(F.when(F.col("year") == y, F.col("share"))).alias(f"_s{y}") for y in ALL_YEARS])
    return wide.select("ut_co", "ut", *[br_percent(F.col(f"_s{y}"), 1, scale=1.0).alias(f"s{y}")
                                        for y in ALL_YEARS])


def growth_table_text(growth: DataFrame) -> DataFrame:
    """Growth rates as percentage text with two decimals, one column per period."""
    return growth.select("ut_co", "ordem", "ut", *[
        br_percent(F.col(c), 2).alias("p" + c[2:]) for c in GROWTH_COLUMNS])


# Named sets of municipalities whose joint share of the region is reported:
# a single municipality, and the municipalities of one microregion.
DEFAULT_SETS = {"hot": [1100015]}
DEFAULT_SET_MICRO = {"micro_11001": 11001}
SET_YEARS = (1970, 2022)


def unit_set_share(spark: SparkSession, data_dir: str, sets: dict[str, list[int]] | None = None,
                   micro_sets: dict[str, int] | None = None,
                   years: tuple[int, ...] = SET_YEARS, meso: int = FOCUS_MESO) -> DataFrame:
    """Joint share of named municipality sets in the region's total.

    The sum is strict: a member present in the panel with a NULL total makes
    the set's share NULL.
    """
    sets = DEFAULT_SETS if sets is None else sets
    micro_sets = DEFAULT_SET_MICRO if micro_sets is None else micro_sets
    panel = build_population_panel(spark, data_dir, meso=meso)
    members = spark.createDataFrame([(k, int(c)) for k, codes in sets.items() for c in codes],
                                    "set_name string, ut_co bigint")
    codes = register_codes(spark, data_dir)
    for name, micro in micro_sets.items():
        members = members.unionByName(codes.where(F.col("micro_co") == micro)
                                      .select(F.lit(name).alias("set_name"),
                                              F.col("munic_co").alias("ut_co")))
    long = _municipal_totals_long(panel).where(F.col("year").isin(*years))
    joined = long.join(members.distinct(), "ut_co")
    agg = joined.groupBy("set_name", "year").agg(
        F.when(F.count("total") == F.count(F.lit(1)), F.sum("total")).alias("_sum"))
    region = (panel.where((F.col("ordem") == ORDEM_REGION) & (F.col("ut_co") == meso))
              .select(F.inline(F.array(*[F.struct(F.lit(y).alias("year"),
                                                  F.col(f"total{y}").alias("_region"))
                                         for y in years]))))
    grid = spark.createDataFrame([(k, y) for k in list(sets) + list(micro_sets) for y in years],
                                 "set_name string, year int")
    out = grid.join(agg, ["set_name", "year"], "left").join(region, "year", "left")
    return out.select("set_name", F.col("year").cast("int"),
                      ratio(F.col("_sum"), F.col("_region")).alias("share"))


# ---------------------------------------------------------------- by residence

# Published labels and order of the residence rows.
RESIDENCE_LABELS = [("urb", "Urbana", 1), ("rur", "Rural", 2), ("total", "Total", 3)]


def build_population_by_residence(spark: SparkSession, data_dir: str, meso: int = FOCUS_MESO) -> DataFrame:
    series = census_series(spark, data_dir, meso)
    sums = series.groupBy("sit").agg(
        *[F.coalesce(F.sum(F.when(F.col("ano") == y, F.col("pop"))), F.lit(0)).alias(f"pop_{y}")
          for y in ALL_YEARS])
    labels = spark.createDataFrame(RESIDENCE_LABELS, "sit string, label string, ordem int")
    out = labels.join(sums, "sit", "left")
    cols = []
    for y in ALL_YEARS:
        value = F.coalesce(F.col(f"pop_{y}"), F.lit(0))
        if y == LATEST_YEAR:
            # the latest census source has totals only
            value = F.when(F.col("sit") == "total", value)
        cols.append(value.cast("bigint").alias(f"pop_{y}"))
    return out.select(F.col("label").alias("sit"), "ordem", *cols)


def population_by_residence(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Focus region population by residence and census, stored as a table."""
    out = out_dir or warehouse_for(spark, data_dir)
    return write_table(build_population_by_residence(spark, data_dir), f"{out}/population_by_residence")


def census_report_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of headline figures: totals and absolute changes."""
    res = build_population_by_residence(spark, data_dir)

    def pick(label: str, col: str) -> Column:
        return F.max(F.when(F.col("sit") == label, F.col(col)))

    row = res.agg(pick("Total", "pop_1970").alias("pop1970"), pick("Total", "pop_2010").alias("pop2010"),
                  pick("Total", "pop_2022").alias("pop2022"), pick("Urbana", "pop_2000").alias("urban2000"),
                  pick("Urbana", "pop_2010").alias("urban2010"), pick("Rural", "pop_2000").alias("rur2000"),
                  pick("Rural", "pop_2010").alias("rur2010"))
    return row.select("*", (F.col("pop2022") - F.col("pop1970")).alias("diff_1"),
                      (F.col("pop2022") - F.col("pop2010")).alias("diff_2"),
                      (F.col("urban2010") - F.col("urban2000")).alias("diff_3"),
                      (F.col("rur2010") - F.col("rur2000")).alias("diff_4"))


# ---------------------------------------------------------------- published text tables

def formatted_population_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Census totals per panel unit as Brazilian-formatted text, with the
    printing position (by rank, then code)."""
    panel = build_population_panel(spark, data_dir)
    text = panel.select("ut_co", "ordem", "ut", *[br_integer(F.col(f"total{y}")).alias(f"c{y}")
                                                  for y in ALL_YEARS])
    numbered = number_rows(text, [F.col("ordem").asc(), F.col("ut_co").asc()], "position")
    return numbered.select(F.col("position").cast("int"), "ut_co", "ordem", "ut",
                           *[f"c{y}" for y in ALL_YEARS])


def formatted_growth_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth rates as percentages with two decimals ('4,33%')."""
    return growth_table_text(growth_table(build_population_panel(spark, data_dir)))


def formatted_share_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shares of the region as percentages with one decimal ('54,6%')."""
    return share_table_text(share_of_parent(spark, data_dir))


def formatted_urbanization_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Urbanisation rates per panel unit as percentages with one decimal
    ('79,3%'), '...' where a census has no urban count or no total."""
    table = build_population_panel(spark, data_dir)
    return table.select("ut_co", "ordem", "ut", *[
        br_percent(ratio(F.col(f"urb{y}"), F.col(f"total{y}")), 1).alias(f"u{y}") for y in ALL_YEARS])


# The jobs of this module, each a function of (spark, data_dir).
JOBS = (
    population_panel_build,
    intercensal_growth_build,
    growth_comparison,
    transpose_growth,
    urbanization_rate,
    share_of_parent,
    unit_set_share,
    population_by_residence,
    census_report_figures,
    formatted_population_table,
    formatted_growth_table,
    formatted_share_table,
    formatted_urbanization_table,
)
