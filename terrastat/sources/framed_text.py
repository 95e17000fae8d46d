"""Framed CSV exports delivered as line tables.

Statistical-office exports carry a fixed preamble (title lines and a
header), then CSV data lines, then a footer that starts at the first line
containing ``Fonte:`` (the source note) and runs to the end.  Exports
arrive as a table of ``(file_name, line_no, line)``; this module keeps the
data lines of each file, parses them and separates lines that cannot be
read (quarantine) from typed records.

The footer position is one aggregate row per file, joined back to the
lines; no file is ever gathered into one task, so a single huge export
parallelises like many small ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

FOOTER_TOKEN = "Fonte:"

# Export families recognised by file-name prefix: (prefix, kind, preamble
# lines, fields per data line).  The latest census adds a constant third
# field that is skipped.
EXPORT_FAMILIES = [
    ("censos_1970_2010_", "historic", 4, 6),
    ("censo_2022_", "latest", 3, 7),
    ("pop_munic_idade_total_", "totals", 4, 6),
]

RECORD_COLUMNS = ["file_name", "line_no", "kind", "munic_co", "munic_no", "grid", "ano", "sex", "pop"]
RECORD_SCHEMA = ("file_name string, line_no int, kind string, munic_co bigint, munic_no string, "
                 "grid string, ano int, sex string, pop bigint")
QUARANTINE_SCHEMA = "file_name string, line_no int, kind string, line string, reason string"

# What an export writes for a count it does not have.
MISSING_COUNTS = ("", "NA", "...", "-")

_MAX_FIELDS = max(f for _, _, _, f in EXPORT_FAMILIES)
_FIELDS_SCHEMA = ", ".join(f"f{i} string" for i in range(_MAX_FIELDS))
# Quoted parts of a CSV line; a field with "" inside is two of them side by side.
_QUOTED = r'"[^"]*"'


def _family_column(value_of) -> Column:
    expr = F.lit(None)
    for family in reversed(EXPORT_FAMILIES):
        expr = F.when(F.col("file_name").startswith(family[0]), F.lit(value_of(family))).otherwise(expr)
    return expr


def classify_files(lines: DataFrame) -> DataFrame:
    """Attach kind, preamble length and field count; drop unknown files."""
    return (lines.select("file_name", "line_no", "line",
                         _family_column(lambda f: f[1]).alias("kind"),
                         _family_column(lambda f: f[2]).alias("preamble"),
                         _family_column(lambda f: f[3]).alias("n_fields"))
            .where(F.col("kind").isNotNull()))


def first_footers(lines: DataFrame) -> DataFrame:
    """The number of each file's first footer line, for files that have one."""
    return (lines.where(F.col("line").contains(FOOTER_TOKEN))
            .groupBy("file_name").agg(F.min("line_no").alias("footer")))


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines after each file's preamble and before its first footer line."""
    classified = classify_files(lines)
    framed = classified.join(first_footers(classified), "file_name", "left")
    return framed.where((F.col("line_no") > F.col("preamble"))
                        & (F.col("footer").isNull() | (F.col("line_no") < F.col("footer"))))


def parse_data_lines(framed: DataFrame) -> DataFrame:
    """Parse framed lines; ``_ok`` tells records from quarantined lines."""
    n_found = F.size(F.split(F.regexp_replace("line", _QUOTED, ""), ",", -1))
    parsed = framed.select(
        "file_name", "line_no", "kind", "line", "n_fields", n_found.alias("_n"),
        F.from_csv("line", _FIELDS_SCHEMA, {"escape": '"'}).alias("_f"))
    latest = F.col("kind") == "latest"

    def field(regular: int, with_skip: int) -> Column:
        return F.when(latest, F.col(f"_f.f{with_skip}")).otherwise(F.col(f"_f.f{regular}"))

    typed = F.struct(
        F.col("_f.f0").try_cast("bigint").alias("munic_co"),
        F.coalesce("_f.f1", F.lit("")).alias("munic_no"),
        F.coalesce(field(2, 3), F.lit("")).alias("grid"),
        field(3, 4).try_cast("int").alias("ano"),
        F.coalesce(field(4, 5), F.lit("")).alias("sex"),
        field(5, 6).try_cast("bigint").alias("pop"),
        F.when(field(5, 6).try_cast("bigint").isNotNull(), F.lit("ok"))
         .when(F.coalesce(field(5, 6), F.lit("")).isin(*MISSING_COUNTS), F.lit("missing"))
         .otherwise(F.lit("invalid")).alias("pop_status"),
        F.when(F.col("_n") != F.col("n_fields"), F.lit("field_count"))
         .when(F.col("_f.f0").try_cast("bigint").isNull(), F.lit("munic_co"))
         .when(field(3, 4).try_cast("int").isNull(), F.lit("ano"))
         .alias("reason"))
    # The parsed fields leave through a generator: filters on them (records
    # versus quarantine, later filters of callers) then stay above it instead
    # of being pushed down with a second copy of the CSV parser.
    out = parsed.select("file_name", "line_no", "kind", "line", F.inline(F.array(typed)))
    return out.withColumn("_ok", F.col("reason").isNull())


def split_parsed(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records, quarantine) of parsed data lines."""
    records = parsed.where("_ok").select(*RECORD_COLUMNS)
    quarantine = parsed.where(~F.col("_ok")).select("file_name", "line_no", "kind", "line", "reason")
    return records, quarantine


def export_records(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records, quarantine) of a table of export lines."""
    return split_parsed(parse_data_lines(data_lines(lines)))
