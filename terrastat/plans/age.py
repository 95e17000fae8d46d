"""Age-sex structure from census exports.

The exports give population by municipality, census year, sex and
five-year age group, with an 'unknown age' group in historic censuses and
a 'Total' line in the exports that carry totals.  The jobs harmonise
labels, spread unknown ages pro rata, and build structures and pyramids
for regions, municipalities and states.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F, types as T

from terrastat.functions.categories import age_group_labels, ordinal_of
from terrastat.functions.numbers import ratio
from terrastat.functions.text import leading_integer
from terrastat.operators.hierarchy import unit_array
from terrastat.plans.population import unit_levels
from terrastat.plans.territory import FOCUS_MESO, register_codes
from terrastat.session import warehouse_for
from terrastat.sources.export_tables import read_records, store_exports
from terrastat.sources.framed_text import RECORD_COLUMNS, data_lines, export_records, parse_data_lines
from terrastat.sources.store import export_csv, path_exists, read_editions, write_table
from terrastat.sources.tables import read_table
from terrastat.sources.text_lines import numbered_lines

UNKNOWN_AGE = "Idade ignorada"
TOTAL_LABEL = "Total"
MEN, WOMEN = "Homens", "Mulheres"
LATEST_YEAR = 2022
# Labels of the oldest groups after harmonisation, folded into the open group.
FOLDED_TO_TOP = ["80-84", "85-89", "90-94", "95-99", "100+"]
TOP_GROUP = "80+"
STRUCTURE_GROUPS = age_group_labels()  # '0-4', '5-9', ..., '75-79', '80+'
# Positions, from 1, of the groups that begin working age and old age.
FIRST_WORKING, FIRST_OLD = STRUCTURE_GROUPS.index("15-19") + 1, STRUCTURE_GROUPS.index("65-69") + 1


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed records of all age-sex exports (quarantined lines left out)."""
    return export_records(read_table(spark, data_dir, "age_sex_lines"))[0]


# ---------------------------------------------------------------- ingest

def age_export_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse the exports into a records table partitioned by kind (and by
    file, the unit of a load) plus a quarantine table.

    Files listed as finished are skipped. A file is listed only after its
    records and its quarantined lines are stored, so a run stopped anywhere is
    completed by the next one.
    """
    out = out_dir or warehouse_for(spark, data_dir)
    lines = read_table(spark, data_dir, "age_sex_lines")
    finished = f"{out}/age_files_finished"
    if path_exists(spark, finished):
        lines = lines.join(spark.read.schema("file_name string").parquet(finished).distinct(), "file_name", "left_anti")
    store_exports(lines, out, uuid.uuid4().hex[:12])
    lines.select("file_name").distinct().write.mode("append").parquet(finished)
    return read_records(spark, out)


FILE_ROWS = ("file_name string, line_no int, kind string, munic_co bigint, munic_no string, grid string, ano int, sex string, "
             "pop bigint, pop_status string, line string, reason string, content string")


def age_export_files_ingest(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Load a folder of export text files into ``table`` and return all its records.

    Beside the count, pop_status tells whether the file gives it ('ok'), says
    that it is missing, or holds something unreadable ('invalid').

    The table is partitioned by content ('record', 'quarantine' or 'file') and
    kind. A load skips files that have a 'file' row and publishes everything it
    reads at once, so a run repeated after a stop loses and repeats nothing.
    """
    schema = T.DataType.fromDDL(FILE_ROWS)
    loaded = read_editions(spark, table, schema).where("content = 'file'").select("file_name").distinct()
    lines = numbered_lines(spark, folder, skip=loaded)
    parsed = parse_data_lines(data_lines(lines))
    quarantined = ~F.col("_ok")
    rows = parsed.select(*[c for c in schema.fieldNames() if c not in ("line", "content")], F.when(quarantined, F.col("line")).alias("line"),
                         F.when(quarantined, F.lit("quarantine")).otherwise(F.lit("record")).alias("content"))
    files = lines.groupBy("file_name").agg(F.max("line_no").alias("line_no")).withColumn("content", F.lit("file"))
    if not files.isEmpty():
        write_table(rows.unionByName(files, allowMissingColumns=True).select(*schema.fieldNames()), table, ["content", "kind"],
                    edition=uuid.uuid4().hex[:12])
    return read_editions(spark, table, schema).where("content = 'record'").select(*RECORD_COLUMNS, "pop_status")


def quarantined_file_lines(spark: SparkSession, table: str) -> DataFrame:
    """Lines that ``age_export_files_ingest`` could not read, with their place and the reason."""
    rows = read_editions(spark, table, T.DataType.fromDDL(FILE_ROWS))
    return rows.where("content = 'quarantine'").select("file_name", "line_no", "kind", "line", "reason")


# ---------------------------------------------------------------- harmonise and redistribute

def harmonized_label(grid: Column) -> Column:
    """'0 a 4 anos' -> '0-4', '100 anos ou mais' -> '100+' -> '80+'."""
    short = F.regexp_replace(F.regexp_replace(F.regexp_replace(grid, " a ", "-"), " anos", ""),
                             " ou mais", "+")
    return F.when(short.isin(*FOLDED_TO_TOP), F.lit(TOP_GROUP)).otherwise(short)


def harmonize(recs: DataFrame) -> DataFrame:
    """Historic and latest records summed by harmonised label."""
    return (recs.where(F.col("kind").isin("historic", "latest"))
            .groupBy("munic_co", "ano", "sex", harmonized_label(F.col("grid")).alias("grid"))
            .agg(F.coalesce(F.sum("pop"), F.lit(0)).cast("bigint").alias("pop")))


def harmonize_age_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return harmonize(records(spark, data_dir)).select("munic_co", "ano", "sex", "grid", "pop")


def spread_unknown(harmonized: DataFrame, keep_unplaced: bool = False) -> DataFrame:
    """Spread each historic (municipality, year, sex) group's unknown-age count
    over its known groups pro rata; later censuses stay as they are.

    An unknown count without people of known age to follow is left out, or
    kept as a row of its own with ``keep_unplaced``. Groups hold one row per
    label, so the window partitions stay small whatever the data size."""
    group = Window.partitionBy("munic_co", "ano", "sex")
    unknown = F.coalesce((F.col("grid") == UNKNOWN_AGE) & (F.col("ano") < LATEST_YEAR), F.lit(False))
    ign = F.coalesce(F.sum(F.when(unknown, F.col("pop"))).over(group), F.lit(0))
    total = F.coalesce(F.sum(F.when(~unknown, F.col("pop"))).over(group), F.lit(0))
    spread = harmonized.select("*", unknown.alias("_unknown"), ign.alias("_ign"), total.alias("_total"))
    stays = ~F.col("_unknown") | ((F.col("_total") <= 0) & F.lit(keep_unplaced))
    pop = F.when((F.col("_total") > 0) & (F.col("ano") < LATEST_YEAR),
                 F.col("pop") + F.col("_ign") * F.col("pop") / F.col("_total")
                 ).otherwise(F.col("pop").cast("double"))
    return spread.where(stays).select("munic_co", "ano", "sex", "grid", pop.cast("double").alias("pop"))


def redistribute(harmonized: DataFrame) -> DataFrame:
    """The historic censuses with unknown ages spread."""
    return spread_unknown(harmonized.where(F.col("ano") < LATEST_YEAR))


def redistribute_unknown_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return redistribute(harmonize(records(spark, data_dir)))


def spread_unknown_in_persons(harmonized: DataFrame) -> DataFrame:
    """Spread people of unknown age over the known groups, each person whole.

    Every group gets its share rounded down. The persons left over go one each to
    the groups that lost the greatest fractions, younger groups first. Without
    people of known age a municipality's rows stay as they are.
    """
    group = Window.partitionBy("munic_co", "ano", "sex")
    unknown = F.col("grid").eqNullSafe(UNKNOWN_AGE)
    rows = harmonized.withColumns({"unknown": unknown, "people": F.coalesce(F.sum(F.when(unknown, F.col("pop"))).over(group), F.lit(0)),
                                   "known": F.coalesce(F.sum(F.when(~unknown, F.col("pop"))).over(group), F.lit(0))})
    spread = F.when((F.col("known") > 0) & ~F.col("unknown"), F.col("people") * F.col("pop"))
    rows = rows.withColumns({"whole": F.call_function("div", spread, F.col("known")), "lost": F.try_mod(spread, F.col("known"))})
    place = F.row_number().over(group.orderBy(F.col("lost").desc_nulls_last(), leading_integer(F.col("grid")).asc_nulls_last(), "grid"))
    rows = rows.withColumns({"place": place, "left": F.col("people") - F.coalesce(F.sum("whole").over(group), F.lit(0))})
    more = F.col("whole") + (F.col("place") <= F.col("left")).cast("bigint")
    return (rows.where((F.col("known") <= 0) | ~F.col("unknown"))
            .select("munic_co", "ano", "sex", "grid", (F.col("pop") + F.coalesce(more, F.lit(0))).cast("bigint").alias("pop")))


def unknown_age_whole_persons(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Historic age groups with people of unknown age spread in whole persons, stored as a table."""
    out = out_dir or warehouse_for(spark, data_dir)
    historic = harmonize(records(spark, data_dir)).where(F.col("ano") < LATEST_YEAR)
    return write_table(spread_unknown_in_persons(historic), f"{out}/unknown_age_whole_persons")


def _structure_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redistributed historic rows and harmonised latest rows, stacked, with
    the structure's ordered age group (NULL for labels outside it)."""
    stacked = spread_unknown(harmonize(records(spark, data_dir)).where(F.col("ano") <= LATEST_YEAR))
    ordinal = ordinal_of(F.col("grid"), STRUCTURE_GROUPS)
    return stacked.select("munic_co", "ano", "sex", F.when(ordinal.isNotNull(), F.col("grid")).alias("grid"),
                          ordinal.alias("grid_ord"), "pop")


def build_age_sex_structure(spark: SparkSession, data_dir: str, meso: int = FOCUS_MESO) -> DataFrame:
    codes = register_codes(spark, data_dir).where(F.col("meso_co") == meso).select("munic_co")
    rows = _structure_input(spark, data_dir).join(codes, "munic_co", "left_semi")
    return (rows.groupBy("ano", "grid_ord", "grid", "sex").agg(F.sum("pop").alias("pop"))
            .select(F.lit(meso).cast("bigint").alias("meso_co"), F.col("ano").cast("int"), "grid",
                    F.col("grid_ord").cast("int"), "sex", F.col("pop").cast("double")))


def age_sex_structure_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Focus region structure by year, ordered age group and sex, stored."""
    out = out_dir or warehouse_for(spark, data_dir)
    return write_table(build_age_sex_structure(spark, data_dir), f"{out}/age_sex_structure")


def pyramid_shares(structure: DataFrame, unit: str) -> DataFrame:
    """Each cell's share of its unit-year population of both sexes,
    negative for men.  The per-year totals are one row per unit and year."""
    totals = structure.groupBy(unit, "ano").agg(F.sum("pop").alias("_t"))
    rel = F.try_divide(F.col("pop"), F.when(F.col("_t") != 0, F.col("_t")))
    rel = F.when(F.col("sex") == MEN, -rel).otherwise(rel)
    return structure.join(totals, [unit, "ano"]).select(unit, "ano", "grid", "grid_ord", "sex",
                                                         rel.alias("rel"))


def age_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    return pyramid_shares(build_age_sex_structure(spark, data_dir), "meso_co")


def age_structure_all_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Structure of every registered municipality and of every state."""
    codes = register_codes(spark, data_dir).select("munic_co", "uf_co")
    rows = _structure_input(spark, data_dir).join(codes, "munic_co")
    units = F.array(F.struct(F.lit("municipality").alias("level"), F.col("munic_co").alias("unit_code")),
                    F.struct(F.lit("state").alias("level"), F.col("uf_co").alias("unit_code")))
    expanded = rows.select(F.inline(units), "ano", "grid", "grid_ord", "sex", "pop")
    return (expanded.groupBy("level", "unit_code", "ano", "grid_ord", "grid", "sex")
            .agg(F.sum("pop").alias("pop"))
            .select("level", F.col("unit_code").cast("bigint"), F.col("ano").cast("int"), "grid",
                    F.col("grid_ord").cast("int"), "sex", F.col("pop").cast("double")))


def age_pyramid_all_states(spark: SparkSession, data_dir: str) -> DataFrame:
    states = age_structure_all_municipalities(spark, data_dir).where(F.col("level") == "state")
    return pyramid_shares(states.drop("level"), "unit_code")


def age_dependency_all_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Children (under 15), people of working age and the elderly (65 and over)
    of every territorial unit and census, with the dependency and ageing ratios.

    Unknown ages are spread where possible and counted apart where not, so the
    four counts of a unit add up to its population. Ratios of larger units are
    ratios of sums, NULL when the divisor is 0."""
    people = spread_unknown(harmonize(records(spark, data_dir)).where(F.col("ano") <= LATEST_YEAR), keep_unplaced=True)
    ordinal = ordinal_of(F.col("grid"), STRUCTURE_GROUPS)
    stage = (F.when(ordinal < FIRST_WORKING, "young").when(ordinal < FIRST_OLD, "working")
             .when(ordinal >= FIRST_OLD, "old").otherwise("unknown"))
    stages = ["young", "working", "old", "unknown"]
    rows = people.withColumn("_stage", stage).join(register_codes(spark, data_dir), "munic_co")
    units = rows.select(F.inline(unit_array(unit_levels())), F.col("ano").cast("int").alias("ano"), "_stage", "pop")
    counts = units.groupBy("level", "unit_code", "ano").agg(
        *[F.sum(F.when(F.col("_stage") == s, F.col("pop")).otherwise(0.0)).alias(s) for s in stages])
    return counts.select("*", (100 * ratio(F.col("young") + F.col("old"), F.col("working"))).alias("dependency"),
                         (100 * ratio(F.col("old"), F.col("young"))).alias("ageing"))


# ---------------------------------------------------------------- exports with totals

def _totals_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return records(spark, data_dir).where(F.col("kind") == "totals")


def build_age_table_by_sex(spark: SparkSession, data_dir: str, meso: int | None = FOCUS_MESO,
                           top: int = 80) -> DataFrame:
    """The table of one mesoregion's municipalities, or of all with ``meso=None``."""
    codes = register_codes(spark, data_dir)
    if meso is not None:
        codes = codes.where(F.col("meso_co") == meso)
    codes = codes.select("munic_co")
    rows = (_totals_records(spark, data_dir).join(codes, "munic_co", "left_semi")
            .where(~F.coalesce(F.col("grid") == TOTAL_LABEL, F.lit(False))))
    lower = leading_integer(F.col("grid"))
    grid_num = F.when(lower >= top, F.lit(top)).otherwise(lower)

    def by_sex(sex: str) -> Column:
        has = F.max(F.when(F.col("sex") == sex, F.lit(1)))
        return F.when(has.isNotNull(),
                      F.coalesce(F.sum(F.when(F.col("sex") == sex, F.col("pop"))), F.lit(0)))

    table = rows.groupBy("munic_co", "ano", grid_num.alias("grid_num")).agg(
        by_sex(MEN).cast("bigint").alias("homens"), by_sex(WOMEN).cast("bigint").alias("mulheres"))
    grid_str = (F.when(F.col("grid_num") == top, F.lit(f"{top}+"))
                .when(F.col("grid_num").isNotNull(),
                      F.format_string("%02d-%02d", F.col("grid_num"), F.col("grid_num") + 4)))
    return table.select("munic_co", F.col("ano").cast("int"), F.col("grid_num").cast("int"),
                        grid_str.alias("grid_str"), "homens", "mulheres")


def age_table_by_sex(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Focus municipalities by year and age group, one column per sex, stored
    and exported as CSV with one folder per municipality."""
    out = out_dir or warehouse_for(spark, data_dir)
    table = write_table(build_age_table_by_sex(spark, data_dir), f"{out}/age_table_by_sex")
    export_csv(table, f"{out}/export/age_table_by_sex", partition_by=["munic_co"])
    return table


def age_table_by_sex_all_municipalities(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every registered municipality by year and age group, one column per sex, stored."""
    out = out_dir or warehouse_for(spark, data_dir)
    return write_table(build_age_table_by_sex(spark, data_dir, meso=None), f"{out}/age_table_by_sex_all")


def age_total_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published 'Total' lines against the sum of their age groups."""
    rows = _totals_records(spark, data_dir)
    is_total = F.coalesce(F.col("grid") == TOTAL_LABEL, F.lit(False))
    agg = rows.groupBy("munic_co", "ano", "sex").agg(
        F.sum(F.when(is_total, F.col("pop"))).alias("published"),
        F.coalesce(F.sum(F.when(~is_total, F.col("pop"))), F.lit(0)).alias("groups"),
        F.count(F.when(F.col("pop").isNull(), F.lit(1))).alias("n_missing"))
    return agg.select("munic_co", F.col("ano").cast("int"), "sex",
                      F.col("published").cast("bigint"), F.col("groups").cast("bigint"),
                      F.col("n_missing").cast("bigint"),
                      (F.col("published") - F.col("groups")).cast("bigint").alias("diff"))


# The jobs of this module, each a function of (spark, data_dir).
JOBS = (
    age_export_ingest,
    harmonize_age_labels,
    redistribute_unknown_age,
    unknown_age_whole_persons,
    age_sex_structure_build,
    age_pyramid,
    age_structure_all_municipalities,
    age_pyramid_all_states,
    age_dependency_all_units,
    age_table_by_sex,
    age_table_by_sex_all_municipalities,
    age_total_consistency,
)
