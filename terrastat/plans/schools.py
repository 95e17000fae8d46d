"""School census: merged records, registers, indicators and geocoding.

School microdata hold one record per school and census year as loaded,
plus later revisions (same school-year, newer ``TS_ATUALIZACAO``).  Every
job starts from the newest revision of each school-year; registers keep
active schools (``TP_SITUACAO_FUNCIONAMENTO`` 1) and derive room shares, a
device count and a cleaned address for geocoding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from terrastat.functions.numbers import ratio, sentinel_as_zero
from terrastat.functions.text import clean_name, digit_runs, remove_literals, remove_words, search_form
from terrastat.operators.dedupe import latest_per_key
from terrastat.operators.hierarchy import unit_array
from terrastat.operators.near_texts import near_texts
from terrastat.operators.numbering import number_rows
from terrastat.operators.upsert import merge_latest, read_merged
from terrastat.plans.territory import FOCUS_MESO, cleaned_register
from terrastat.session import checkpoint_root, warehouse_for
from terrastat.sources.store import export_csv, write_table
from terrastat.sources.tables import read_table

KEY = ["CO_ENTIDADE", "NU_ANO_CENSO"]
REVISION = "TS_ATUALIZACAO"
ACTIVE = 1
REGISTER_YEAR = 2021
SENTINEL = 88888
# Tokens meaning "no number", removed from addresses in this order.
ADDRESS_REMOVALS = ["S/NO", "S/N", "SN", "º"]
DEVICE_COLUMNS = ["QT_DESKTOP_ALUNO", "QT_COMP_PORTATIL_ALUNO", "QT_TABLET_ALUNO"]
# Source columns consumed by the derived columns (and the status filter).
CONSUMED = ["TP_SITUACAO_FUNCIONAMENTO", "QT_SALAS_UTILIZA_CLIMATIZADAS",
            "QT_SALAS_UTILIZADAS_ACESSIVEIS"] + DEVICE_COLUMNS
# Dictionary rows describing the derived columns: (var, description, tipo).
DERIVED_DICTIONARY = [
    ("PROP_SALAS_CLIMATIZADAS", "Proporção de salas climatizadas (%)", "Num"),
    ("PROP_SALAS_ACESSIVEIS", "Proporção de salas acessíveis (%)", "Num"),
    ("QT_COMP_TABLET", "Quantidade de computadores ou tablets para uso dos alunos", "Num"),
    ("endereco", "Endereço", "Char"),
]
DICTIONARY_RANGE = (1, 55)
ADDRESS_KEYS = [("endereco", "street"), ("NO_MUNICIPIO", "city"), ("NO_UF", "state"),
                ("CO_CEP", "postalcode")]


def microdata(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "school_microdata")


def latest_revisions(records: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Newest revision of each school-year (rows with a NULL key left out).

    With ``columns``, only these and the key are read and carried along.
    """
    keyed = records.where(F.col("CO_ENTIDADE").isNotNull() & F.col("NU_ANO_CENSO").isNotNull())
    if columns is not None:
        keyed = keyed.select(*dict.fromkeys([*KEY, REVISION, *columns]))
    return latest_per_key(keyed, KEY, REVISION)


# ---------------------------------------------------------------- derived columns

def _street_and_number(street: Column, number: Column) -> Column:
    return F.when(number.isNull(), street).otherwise(F.concat(street, F.lit(", "), number))


def address(street: Column, number: Column) -> Column:
    """'street, number' (street alone without a number), minus the no-number tokens."""
    return remove_literals(_street_and_number(street, number), ADDRESS_REMOVALS)


def readable_address(street: Column, number: Column) -> Column:
    """The same with the tokens removed only as words of their own, so 'RUA SNALA' keeps its name."""
    joined = remove_literals(_street_and_number(street, number), ["º"])
    return remove_words(joined, [t for t in ADDRESS_REMOVALS if t != "º"])


def device_count(cols: list[str] = DEVICE_COLUMNS) -> Column:
    """Sum of device counts, the sentinel counting as 0; NULL if any is NULL."""
    total = sentinel_as_zero(F.col(cols[0]), SENTINEL)
    for c in cols[1:]:
        total = total + sentinel_as_zero(F.col(c), SENTINEL)
    return total.cast("int")


def derived_columns() -> list[Column]:
    used = F.col("QT_SALAS_UTILIZADAS")
    return [
        (F.lit(100.0) * ratio(F.col("QT_SALAS_UTILIZA_CLIMATIZADAS"), used)).alias("PROP_SALAS_CLIMATIZADAS"),
        (F.lit(100.0) * ratio(F.col("QT_SALAS_UTILIZADAS_ACESSIVEIS"), used)).alias("PROP_SALAS_ACESSIVEIS"),
        device_count().alias("QT_COMP_TABLET"),
        address(F.col("DS_ENDERECO"), F.col("NU_ENDERECO")).alias("endereco"),
    ]


# ---------------------------------------------------------------- merged table

def school_census_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge all records into the stored school-year table (newest revision
    wins) and quarantine records without a key."""
    out = out_dir or warehouse_for(spark, data_dir)
    records = microdata(spark, data_dir)
    bad_key = F.col("CO_ENTIDADE").isNull() | F.col("NU_ANO_CENSO").isNull()
    write_table(records.where(bad_key), f"{out}/school_quarantine")
    table = f"{out}/school_census"
    merge_latest(records.where(~bad_key), table, KEY, REVISION, "NU_ANO_CENSO")
    return read_merged(spark, table, records.schema, KEY, REVISION)


# What the derived columns are computed from.
DERIVED_FROM = [*CONSUMED, "QT_SALAS_UTILIZADAS", "DS_ENDERECO", "NU_ENDERECO"]


def active_register(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """Active schools of every year with the named and the derived columns."""
    rows = latest_revisions(microdata(spark, data_dir), [*columns, *DERIVED_FROM]).where(
        F.col("TP_SITUACAO_FUNCIONAMENTO") == ACTIVE)
    return rows.select("*", *derived_columns())


def school_register_all_years(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or warehouse_for(spark, data_dir)
    reg = active_register(spark, data_dir, ["CO_MUNICIPIO"]).select(
        "CO_ENTIDADE", "NU_ANO_CENSO", "CO_MUNICIPIO", "PROP_SALAS_CLIMATIZADAS",
        "PROP_SALAS_ACESSIVEIS", "QT_COMP_TABLET", "endereco")
    return write_table(reg, f"{out}/school_register_all_years", partition_by=["NU_ANO_CENSO"])


# ---------------------------------------------------------------- focus register and dictionary

def dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "school_dictionary")


def chosen_variables(spark: SparkSession, data_dir: str, available: list[str]) -> list[str]:
    """Variables the dictionary selects (by number range), in the records'
    column order and each once, even when the dictionary repeats one.

    The dictionary is metadata (one row per variable), so its names are
    collected; a named variable missing from the data fails the job.
    """
    lo, hi = DICTIONARY_RANGE
    rows = (dictionary(spark, data_dir).where(F.col("n").between(lo, hi) & F.col("var").isNotNull())
            .select("var").distinct().collect())
    named = {r.var for r in rows}
    missing = sorted(named - set(available))
    if missing:
        raise ValueError(f"dictionary variables missing from the school records: {missing}")
    return [c for c in available if c in named]


def build_school_register(spark: SparkSession, data_dir: str, year: int = REGISTER_YEAR,
                          meso: int = FOCUS_MESO) -> DataFrame:
    records = microdata(spark, data_dir)
    chosen = [v for v in chosen_variables(spark, data_dir, records.columns) if v not in CONSUMED]
    rows = records.where((F.col("NU_ANO_CENSO") == year) & (F.col("CO_MESORREGIAO") == meso))
    rows = latest_revisions(rows).where(F.col("TP_SITUACAO_FUNCIONAMENTO") == ACTIVE)
    return rows.select(*chosen, *derived_columns())


def extend_dictionary(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """Dictionary rows of the surviving variables plus the derived ones."""
    names = spark.createDataFrame([(c,) for c in columns], "var string")
    kept = dictionary(spark, data_dir).join(names, "var", "left_semi")
    derived = spark.createDataFrame(
        [(None, v, d, t, None, None) for v, d, t in DERIVED_DICTIONARY if v in columns],
        "n int, var string, description string, tipo string, tam int, categorias string")
    return kept.select("n", "var", "description", "tipo", "tam", "categorias").unionByName(derived)


def school_dictionary_extend(spark: SparkSession, data_dir: str) -> DataFrame:
    return extend_dictionary(spark, data_dir, build_school_register(spark, data_dir).columns)


def school_register_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Focus register of one census year: stored, and exported as CSV
    together with its dictionary."""
    out = out_dir or warehouse_for(spark, data_dir)
    stored = write_table(build_school_register(spark, data_dir), f"{out}/school_register")
    export_csv(stored, f"{out}/export/school_register")
    export_csv(extend_dictionary(spark, data_dir, stored.columns), f"{out}/export/school_register_dictionary")
    return stored


# ---------------------------------------------------------------- geocoding

def best_gazetteer_match(spark: SparkSession, data_dir: str) -> DataFrame:
    return best_match(read_table(spark, data_dir, "gazetteer"))


def best_match(gaz: DataFrame) -> DataFrame:
    """One gazetteer row per address key: greatest importance, then the
    smaller latitude, then the smaller longitude."""
    keys = [g for _, g in ADDRESS_KEYS]
    best = gaz.groupBy(*keys).agg(F.min_by(F.struct("lat", "long"),
                                           F.struct(-F.col("importance"), "lat", "long")).alias("_b"))
    return best.select(*keys, F.col("_b.lat").alias("lat"), F.col("_b.long").alias("long"))


def _address_match(left: DataFrame, right: DataFrame) -> list[Column]:
    return [left[s].eqNullSafe(right[g]) for s, g in ADDRESS_KEYS]


def school_geocode(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Coordinates for every school of the register by exact address match.

    The gazetteer is first reduced to one row per address, so the left
    join keeps exactly one row per school; a hot address shared by many
    schools is split by adaptive skew handling.
    """
    out = out_dir or warehouse_for(spark, data_dir)
    reg = build_school_register(spark, data_dir)
    best = best_gazetteer_match(spark, data_dir)
    geo = reg.join(best, _address_match(reg, best), "left").select(reg["*"], best["lat"], best["long"])
    stored = write_table(geo, f"{out}/school_register_geocoded")
    return stored.select("CO_ENTIDADE", "endereco", "lat", "long")


def geocode_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of active school-years whose address the gazetteer resolves."""
    named = ["CO_MUNICIPIO", "NO_MUNICIPIO", "NO_UF", "CO_CEP"]
    reg = active_register(spark, data_dir, named).select(*named, "NU_ANO_CENSO", "endereco")
    keys = read_table(spark, data_dir, "gazetteer").select(*[g for _, g in ADDRESS_KEYS]).distinct()
    keys = keys.withColumn("_hit", F.lit(1))
    joined = reg.join(keys, _address_match(reg, keys), "left")
    agg = joined.groupBy("CO_MUNICIPIO", "NU_ANO_CENSO").agg(
        F.count(F.lit(1)).alias("n_schools"), F.count("_hit").alias("n_matched"))
    return agg.select("CO_MUNICIPIO", "NU_ANO_CENSO", "n_schools", "n_matched",
                      (F.col("n_matched") / F.col("n_schools")).alias("match_rate"))


def school_address_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct addresses of all records, numbered in address order, with
    the first school and the number of schools at each."""
    rows = microdata(spark, data_dir).select(
        address(F.col("DS_ENDERECO"), F.col("NU_ENDERECO")).alias("endereco"),
        "NO_MUNICIPIO", "NO_UF", "CO_CEP", "CO_ENTIDADE")
    keys = ["endereco", "NO_MUNICIPIO", "NO_UF", "CO_CEP"]
    addresses = rows.groupBy(*keys).agg(F.min("CO_ENTIDADE").alias("first_school"),
                                        F.count_distinct("CO_ENTIDADE").alias("n_schools"))
    numbered = number_rows(addresses, [F.col(k).asc_nulls_last() for k in keys], "address_id")
    return numbered.select("address_id", *keys, "first_school", "n_schools")


def match_addresses(addresses: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """(address_id, match, lat, long, distance) for addresses (address_id, endereco, NO_MUNICIPIO, NO_UF, CO_CEP).

    'exact' addresses stand in the gazetteer as they are. 'near' ones differ from
    an entry of the same city in spelling only: all numbers are equal, and at
    most a tenth of the letters differ. Of several nearest entries one with the
    same postcode is taken first, then the most important. Others stay without
    coordinates.
    """
    best = best_match(gazetteer)
    found = addresses.join(best, _address_match(addresses, best), "left").select(addresses["*"], best["lat"], best["long"]).checkpoint()

    def keyed(df: DataFrame, street: str, city: str, state: str, postcode: str) -> DataFrame:
        text = search_form(F.col(street))
        return df.withColumns({"text": text, "numbers": digit_runs(text), "city_key": search_form(F.col(city)), "state_key": search_form(F.col(state)),
                               "postcode": F.coalesce(F.regexp_replace(postcode, "[^0-9]", ""), F.lit(""))})

    keys = ["state_key", "city_key", "numbers"]
    open_ = keyed(found.where("lat is null"), *[s for s, _ in ADDRESS_KEYS]).select("address_id", *keys, "text", F.col("postcode").alias("wanted"))
    entries = keyed(gazetteer, *[g for _, g in ADDRESS_KEYS]).select(*keys, F.col("text").alias("other"), "postcode", "importance", "lat", "long")
    pairs = near_texts(open_, entries.withColumnRenamed("other", "text"), keys)
    nearest = (pairs.groupBy(*keys, "text").agg(F.min("distance").alias("distance")).join(pairs, [*keys, "text", "distance"]))
    rank = F.struct(F.col("wanted") != F.col("postcode"), -F.col("importance"), "lat", "long")
    near = (open_.join(nearest, [*keys, "text"]).join(entries, [*keys, "other"]).groupBy("address_id")
            .agg(F.min_by(F.struct("lat", "long", "distance"), rank).alias("near")).select("address_id", "near.*"))
    exact = found.where("lat is not null").select("address_id", F.lit("exact").alias("match"), "lat", "long", F.lit(0).alias("distance"))
    rest = found.where("lat is null").select("address_id").join(near, "address_id", "left").select(
        "address_id", F.when(F.col("lat").isNotNull(), F.lit("near")).alias("match"), "lat", "long", "distance")
    return exact.unionByName(rest)


def school_address_match(spark: SparkSession, addresses: DataFrame, gazetteer: DataFrame, table: str) -> DataFrame:
    """Match the addresses and store the result as a table."""
    checkpoint_root(spark)
    return write_table(match_addresses(addresses, gazetteer), table)


# ---------------------------------------------------------------- indicators and validation

def _indicators(schools: DataFrame, keys: list[str]) -> DataFrame:
    """Active schools, rooms in use, climatised and accessible room shares
    (ratios of sums) and devices per group."""
    used = F.col("QT_SALAS_UTILIZADAS")

    def share(part: str) -> Column:
        both = F.col(part).isNotNull() & used.isNotNull()
        num = F.sum(F.when(both, F.col(part)))
        den = F.sum(F.when(both, used))
        return F.lit(100.0) * ratio(num, den)

    return schools.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_schools"),
        F.coalesce(F.sum(used), F.lit(0)).cast("bigint").alias("rooms_used"),
        share("QT_SALAS_UTILIZA_CLIMATIZADAS").alias("pct_climatizadas"),
        share("QT_SALAS_UTILIZADAS_ACESSIVEIS").alias("pct_acessiveis"),
        F.sum("QT_COMP_TABLET").cast("bigint").alias("devices"))


def school_indicators_by_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The infrastructure indicators per municipality and census year."""
    return _indicators(active_register(spark, data_dir, ["CO_MUNICIPIO"]), ["CO_MUNICIPIO", "NU_ANO_CENSO"])


def school_indicators_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """The infrastructure indicators per microregion, mesoregion and state and census year."""
    levels = {"micro": "CO_MICRORREGIAO", "meso": "CO_MESORREGIAO", "state": "CO_UF"}
    schools = active_register(spark, data_dir, list(levels.values()))
    units = unit_array([(level, F.col(code)) for level, code in levels.items()])
    rows = schools.select(F.inline(units), "NU_ANO_CENSO", "QT_COMP_TABLET", "QT_SALAS_UTILIZADAS",
                          "QT_SALAS_UTILIZA_CLIMATIZADAS", "QT_SALAS_UTILIZADAS_ACESSIVEIS")
    return (_indicators(rows, ["level", "unit_code", "NU_ANO_CENSO"])
            .withColumn("devices", F.coalesce("devices", F.lit(0).cast("bigint"))))


def status_changes(rows: DataFrame) -> DataFrame:
    """Schools active, opened and closed per municipality and census year, from one row per school-year.

    A school that moves closes in one municipality and opens in the other. The
    first census has nothing to compare with: its changes are NULL.
    """
    # One value per census, so the years fit in the plan itself.
    years = sorted(r[0] for r in rows.select("NU_ANO_CENSO").distinct().collect())
    if not years:
        years = [None]
    following = F.element_at(F.array(*[F.lit(y) for y in [*years[1:], None]]),
                             F.array_position(F.array(*[F.lit(y) for y in years]), F.col("NU_ANO_CENSO")).cast("int"))
    active = rows.where(F.col("TP_SITUACAO_FUNCIONAMENTO") == ACTIVE)
    seen = active.select("CO_ENTIDADE", "CO_MUNICIPIO", F.inline(F.array(
        F.struct(F.col("NU_ANO_CENSO"), F.lit(1).alias("now"), F.lit(0).alias("before")),
        F.struct(following.alias("NU_ANO_CENSO"), F.lit(0).alias("now"), F.lit(1).alias("before")))))
    per_school = (seen.where(F.col("NU_ANO_CENSO").isNotNull()).groupBy("CO_ENTIDADE", "CO_MUNICIPIO", "NU_ANO_CENSO")
                  .agg(F.max("now").alias("now"), F.max("before").alias("before")))
    grid = active.select("CO_MUNICIPIO").distinct().select(
        F.lit(None).cast("bigint").alias("CO_ENTIDADE"), "CO_MUNICIPIO",
        F.explode(F.array(*[F.lit(y).cast("int") for y in years])).alias("NU_ANO_CENSO"),
        F.lit(0).alias("now"), F.lit(0).alias("before"))

    def change(more: str, less: str) -> Column:
        counted = F.sum(F.when(F.col(more) > F.col(less), 1).otherwise(0))
        return F.when(F.col("NU_ANO_CENSO") != years[0], counted).cast("bigint")

    return per_school.unionByName(grid).groupBy("CO_MUNICIPIO", "NU_ANO_CENSO").agg(
        F.sum("now").cast("bigint").alias("n_active"), change("now", "before").alias("n_opened"),
        change("before", "now").alias("n_closed"))


def school_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schools opened and closed between consecutive censuses, per municipality."""
    return status_changes(latest_revisions(microdata(spark, data_dir), ["CO_MUNICIPIO", "TP_SITUACAO_FUNCIONAMENTO"]))


def school_directory(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every school ever recorded, as its latest census describes it, with the years covered; stored."""
    out = out_dir or warehouse_for(spark, data_dir)
    described = ["NO_ENTIDADE", "CO_MUNICIPIO", "TP_SITUACAO_FUNCIONAMENTO", "DS_ENDERECO", "NU_ENDERECO",
                 "NO_BAIRRO", "CO_CEP"]
    year = F.col("NU_ANO_CENSO")
    schools = latest_revisions(microdata(spark, data_dir), described).groupBy("CO_ENTIDADE").agg(
        F.min(year).alias("first_year"), F.max(year).alias("last_year"), F.count(year).cast("int").alias("n_years"),
        F.max_by(F.struct(*described), year).alias("_last"))
    rows = schools.select("CO_ENTIDADE", "first_year", "last_year", "n_years", "_last.*").select(
        "CO_ENTIDADE", "NO_ENTIDADE", "CO_MUNICIPIO", "first_year", "last_year", "n_years",
        F.col("TP_SITUACAO_FUNCIONAMENTO").eqNullSafe(ACTIVE).alias("active"),
        readable_address(F.col("DS_ENDERECO"), F.col("NU_ENDERECO")).alias("endereco"), "NO_BAIRRO", "CO_CEP")
    return write_table(rows, f"{out}/school_directory")


def schools_unknown_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose municipality is unknown to the register, or whose
    municipality or mesoregion name or code disagrees with it.

    Records are first counted per distinct (code, names) combination, so
    name normalisation runs on a few distinct values, not on every record.
    """
    combos = (microdata(spark, data_dir)
              .groupBy("CO_MUNICIPIO", "NO_MUNICIPIO", "CO_MESORREGIAO", "NO_MESORREGIAO")
              .agg(F.count(F.lit(1)).alias("n")))
    combos = combos.select("CO_MUNICIPIO", "CO_MESORREGIAO", "n",
                           clean_name("NO_MUNICIPIO").alias("no_mun"),
                           clean_name("NO_MESORREGIAO").alias("no_meso"))
    reg = (cleaned_register(spark, data_dir).dropDuplicates(["munic_co"])
           .select("munic_co", "munic_no", "meso_co", "meso_no"))
    joined = combos.join(reg, combos.CO_MUNICIPIO == reg.munic_co, "left")
    known = reg.munic_co.isNotNull()
    issues = F.array(
        F.when(~known, F.lit("unknown")),
        F.when(known & ~F.col("no_mun").eqNullSafe(F.col("munic_no")), F.lit("name_mismatch")),
        F.when(known & (~F.col("CO_MESORREGIAO").eqNullSafe(F.col("meso_co"))
                        | ~F.col("no_meso").eqNullSafe(F.col("meso_no"))), F.lit("meso_mismatch")))
    flagged = joined.select("CO_MUNICIPIO", "n", F.explode(issues).alias("issue")).where(
        F.col("issue").isNotNull())
    return (flagged.groupBy("CO_MUNICIPIO", "issue").agg(F.sum("n").cast("bigint").alias("n_rows"))
            .select("CO_MUNICIPIO", "issue", "n_rows"))


# The jobs of this module, each a function of (spark, data_dir).
JOBS = (
    school_census_upsert,
    school_register_all_years,
    school_register_build,
    school_dictionary_extend,
    school_geocode,
    geocode_match_rate,
    school_address_ids,
    school_indicators_by_municipality,
    school_indicators_by_region,
    school_status_changes,
    school_directory,
    schools_unknown_municipality,
)
