"""Territorial register: typing, cleaning, validation and storage.

The register has one row per municipality with its state, intermediate
and immediate region, meso- and microregion (codes and names).  Every
other job attaches territory through it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from terrastat.functions.text import clean_name
from terrastat.session import warehouse_for
from terrastat.sources.store import write_table
from terrastat.sources.tables import read_table

FOCUS_MESO = 1101

CODE_COLUMNS = ["uf_co", "inter_co", "imed_co", "meso_co", "micro_co", "munic_co5", "munic_co"]
NAME_COLUMNS = ["uf_no", "inter_no", "imed_nm", "meso_no", "micro_no", "munic_no"]
REGISTER_COLUMNS = ["uf_co", "uf_no", "inter_co", "inter_no", "imed_co", "imed_nm", "meso_co",
                    "meso_no", "micro_co", "micro_no", "munic_co5", "munic_co", "munic_no"]
# (level, code column, name column) of each level of the register.
LEVELS = [("uf", "uf_co", "uf_no"), ("meso", "meso_co", "meso_no"),
          ("micro", "micro_co", "micro_no"), ("inter", "inter_co", "inter_no"),
          ("imed", "imed_co", "imed_nm"), ("munic", "munic_co", "munic_no")]


def read_register(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "territory_register").select(
        *[F.col(c).cast("bigint") if c in CODE_COLUMNS else F.col(c) for c in REGISTER_COLUMNS])


def clean_register(register: DataFrame) -> DataFrame:
    """Names trimmed of any white space and in NFC form; codes unchanged."""
    return register.select(*[clean_name(c).alias(c) if c in NAME_COLUMNS else F.col(c)
                             for c in REGISTER_COLUMNS])


def register_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per municipality code with the codes of all its parents.

    Repeated register rows are copies, so any one of them serves.
    """
    return (read_register(spark, data_dir)
            .select("munic_co", "micro_co", "meso_co", "imed_co", "inter_co", "uf_co")
            .dropDuplicates(["munic_co"]))


def focus_municipalities(spark: SparkSession, data_dir: str, meso: int = FOCUS_MESO) -> DataFrame:
    """Municipalities of one mesoregion with cleaned names."""
    reg = read_register(spark, data_dir).where(F.col("meso_co") == meso)
    return clean_register(reg).dropDuplicates(["munic_co"])


def cleaned_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned register with identical rows counted once."""
    return clean_register(read_register(spark, data_dir)).distinct()


def conflicting_codes(register: DataFrame) -> list[int]:
    """All municipality codes that still have two different rows."""
    rows = (register.groupBy("munic_co").count().where(F.col("count") > 1)
            .select("munic_co").orderBy("munic_co").collect())
    return [r.munic_co for r in rows]


def territory_register_load(spark: SparkSession, data_dir: str, meso: int = FOCUS_MESO,
                            out_dir: str | None = None) -> DataFrame:
    """Type and clean the register, require one row per municipality code,
    and store both the register and the focus region's subset."""
    register = cleaned_register(spark, data_dir)
    bad = conflicting_codes(register)
    if bad:
        raise ValueError(f"municipality codes with conflicting register rows: {bad}")
    out = out_dir or warehouse_for(spark, data_dir)
    stored = write_table(register, f"{out}/territory_register")
    write_table(stored.where(F.col("meso_co") == meso), f"{out}/territory_register_focus")
    return stored


def register_hierarchy_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Findings (rule, code, n) about the register's code structure,
    parents and names; n counts the register rows involved."""
    reg = clean_register(read_register(spark, data_dir))

    structure = (reg.select(
        "munic_co",
        F.when(F.expr("munic_co div 100000") != F.col("uf_co"), F.lit("uf_prefix")).alias("r1"),
        F.when(F.pmod("munic_co", F.lit(100000)) != F.col("munic_co5"), F.lit("code5")).alias("r2"))
        .select("munic_co", F.explode(F.array("r1", "r2")).alias("rule"))
        .where(F.col("rule").isNotNull())
        .groupBy("rule", F.col("munic_co").alias("code")).agg(F.count(F.lit(1)).alias("n")))

    # One expansion covers every "one value per code" rule: a level's name,
    # and the parent of microregions and immediate regions.
    checks = [F.struct(F.lit("two_names_" + lvl).alias("rule"), F.lit(lvl).alias("lvl"), F.col(code).alias("code"),
                       F.col(name).alias("attr")) for lvl, code, name in LEVELS]
    checks += [
        F.struct(F.lit("two_parents").alias("rule"), F.lit("micro").alias("lvl"), F.col("micro_co").alias("code"),
                 F.col("meso_co").cast("string").alias("attr")),
        F.struct(F.lit("two_parents").alias("rule"), F.lit("imed").alias("lvl"), F.col("imed_co").alias("code"),
                 F.col("inter_co").cast("string").alias("attr")),
    ]
    per_code = (reg.select(F.inline(F.array(*checks)))
                .groupBy("rule", "lvl", "code")
                .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("attr").alias("d"))
                .where(F.col("d") > 1)
                .groupBy("rule", "code").agg(F.sum("n").alias("n")))

    duplicates = (reg.groupBy(*REGISTER_COLUMNS).agg(F.count(F.lit(1)).alias("c"))
                  .where(F.col("c") > 1)
                  .groupBy(F.col("munic_co").alias("code")).agg(F.sum("c").alias("n"))
                  .select(F.lit("duplicate_row").alias("rule"), "code", "n"))

    return (structure.unionByName(per_code).unionByName(duplicates)
            .select("rule", F.col("code").cast("bigint").alias("code"),
                    F.col("n").cast("bigint").alias("n")))


# The jobs of this module, each a function of (spark, data_dir).
JOBS = (
    territory_register_load,
    register_hierarchy_check,
)
