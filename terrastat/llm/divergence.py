"""How the sources of each language differ in their choice of words.

Many sources repeat each other's texts. Equal texts of a language are brought
together first, with the number of times each source has them, so each text is
split into words once. Its counts then go to every source by that number.

Sources are compared on the words that both have. Words that one or both lack
have a fixed share there, so they enter through counts alone.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrastat.llm.workers import share_package
from terrastat.session import fresh_folder
from terrastat.sources.tables import read_table

# Letters A-Z in lower case, other letters of ASCII as they are, all else of ASCII as a space.
LETTERS = bytes(b if b >= 128 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
# Counted words a task holds before it hands them on.
HELD_WORDS = 800_000
# Shares are whole parts of this number, plus one.
SCALE = 1_000_000_000


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, source, term, documents, count) from rows (lang, text, copies: how often each source has the text).

    A task may give a term several times; the sums over all rows count.
    """
    counts, documents = defaultdict(Counter), defaultdict(Counter)

    def rows() -> Iterator[pa.RecordBatch]:
        for (lang, source), terms in counts.items():
            size = len(terms)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * size, pa.string()), pa.array([source] * size, pa.string()), pa.array(terms.keys(), pa.binary()).cast(pa.string()),
                 pa.array([documents[lang, source][t] for t in terms], pa.int64()), pa.array(terms.values(), pa.int64())],
                names=["lang", "source", "term", "documents", "count"])
        counts.clear()
        documents.clear()

    held = 0
    for batch in batches:
        for lang, text, copies in zip(*(batch.column(c) for c in ("lang", "text", "copies")), strict=True):
            terms = text.as_py().encode().translate(LETTERS).split()
            once = set(terms)
            for copy in copies.as_py():
                key, times = (lang.as_py(), copy["source"]), copy["times"]
                held -= len(counts[key])
                if times == 1:
                    counts[key].update(terms)
                    documents[key].update(once)
                else:
                    counts[key].update({t: n * times for t, n in Counter(terms).items()})
                    documents[key].update(dict.fromkeys(once, times))
                held += len(counts[key])
            if held > HELD_WORDS:
                yield from rows()
                held = 0
    yield from rows()


def distinct_texts(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each language's distinct texts (lang, text, copies) and its groups (lang, source), for rows (lang, source, text)."""
    rows = df.select("lang", "source", "text", F.unhex(F.sha2("text", 256)).alias("digest"))
    times = rows.groupBy("lang", "digest", "source").agg(F.count("*").alias("times"))
    folder = fresh_folder(df.sparkSession, "text-copies")
    times.groupBy("lang", "digest").agg(F.collect_list(F.struct("source", "times")).alias("copies")).write.parquet(folder)
    copies = df.sparkSession.read.parquet(folder)
    texts = rows.groupBy("lang", "digest").agg(F.first("text").alias("text")).join(copies, ["lang", "digest"])
    groups = copies.select("lang", F.explode("copies.source").alias("source")).distinct()
    return texts.select("lang", "text", "copies"), groups


def share(count: Column, total: Column, terms: Column) -> Column:
    """One plus the smoothed share of a term, in whole parts of SCALE."""
    return F.call_function("div", (count + 2).cast("decimal(20,0)") * F.lit(SCALE), (total + 2 * terms).cast("decimal(20,0)")) + 1


def difference(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def compare_sources(df: DataFrame, least_documents: int = 10, top: int = 10) -> DataFrame:
    """(lang, source, part, item, value, rank) for ``df`` (lang, source, text).

    Terms are runs of letters and of characters beyond ASCII, with A-Z in lower
    case. Only terms in at least ``least_documents`` documents of a language
    count there. Part ``pair`` compares each source with every other one of its
    language; part ``term`` lists up to ``top`` terms that a source uses more
    than its language does. Nulls count as empty names and texts, repeated rows
    as documents of their own; other columns are ignored.
    """
    spark = df.sparkSession
    share_package(spark)
    texts, groups = distinct_texts(df.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")]))
    counted = (texts.mapInArrow(count_words, "lang string, source string, term string, documents long, count long")
               .groupBy("lang", "term", "source").agg(F.sum("documents").alias("documents"), F.sum("count").alias("count")))
    folder = fresh_folder(spark, "kept-terms")
    (counted.groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.sum("count").alias("count"),
                                         F.collect_list(F.struct("source", "count")).alias("sources"))
     .where(F.col("documents") >= least_documents).drop("documents").write.parquet(folder))
    kept = spark.read.parquet(folder)

    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("count").alias("lang_total"))
    uses = kept.select("lang", "term", F.col("count").alias("lang_count"), F.inline("sources"))
    totals = uses.groupBy("lang", "source").agg(F.sum("count").alias("total"), F.count("*").alias("used"))
    known = (groups.join(langs, "lang", "left").join(totals, ["lang", "source"], "left").na.fill(0)
             .withColumn("absent", F.when(F.col("terms") > 0, share(F.lit(0), F.col("total"), F.col("terms")))).checkpoint())
    folder = fresh_folder(spark, "term-shares")
    (uses.join(known, ["lang", "source"])
     .select("lang", "source", "term", "absent", share(F.col("count"), F.col("total"), F.col("terms")).alias("p"),
             share(F.col("lang_count"), F.col("lang_total"), F.col("terms")).alias("q")).write.parquet(folder))
    shares = spark.read.parquet(folder)
    value_order = [F.col("value").desc(), F.col("item")]
    ranked = F.row_number().over(Window.partitionBy("lang", "source").orderBy(*value_order))
    terms = (shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), difference(F.col("p"), F.col("q")).alias("value"))
             .withColumn("rank", ranked).where(F.col("rank") <= top))
    return source_pairs(known, shares).withColumn("rank", ranked).unionByName(terms)


def source_pairs(known: DataFrame, shares: DataFrame) -> DataFrame:
    """(lang, source, part, item, value) for every ordered pair of a language's sources."""
    pairs = (known.select("lang", "source", "terms", "used", "absent")
             .join(known.select("lang", F.col("source").alias("item"), F.col("used").alias("item_used"), F.col("absent").alias("item_absent")), "lang")
             .where("source <> item"))
    # A source's terms against the other one's share of absent terms: equal shares are compared once.
    alike = shares.groupBy("lang", "source", "p").agg(F.count("*").alias("times"))
    alone = (alike.join(pairs.select("lang", "source", "item", "item_absent"), ["lang", "source"])
             .groupBy("lang", "source", "item").agg(F.sum(F.col("times") * difference(F.col("p"), F.col("item_absent"))).alias("alone")))
    # Terms that both have, with what the sums above counted for them taken back.
    found = (shares.groupBy("lang", "term").agg(F.sort_array(F.collect_list(F.struct("source", "p", "absent"))).alias("rows"))
             .select("lang", "rows", F.posexplode("rows").alias("place", "x"))
             .select("lang", "x", F.explode(F.slice("rows", F.col("place") + 2, F.size("rows"))).alias("y")))
    p, q, p0, q0 = (F.col(c) for c in ("x.p", "y.p", "x.absent", "y.absent"))
    both = (found.groupBy("lang", F.col("x.source").alias("a"), F.col("y.source").alias("b"))
            .agg(F.sum(difference(p, q) - difference(p, q0) - difference(p0, q) + difference(p0, q0)).alias("both"))
            .select("lang", F.inline(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item"), "both"),
                                             F.struct(F.col("b").alias("source"), F.col("a").alias("item"), "both")))))
    back = alone.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), F.col("alone").alias("back"))
    neither = (F.col("terms") - F.col("used") - F.col("item_used")) * difference(F.col("absent"), F.col("item_absent"))
    return (reduce(lambda df, part: df.join(part, ["lang", "source", "item"], "left"), [alone, back, both], pairs).withColumn("neither", neither).na.fill(0)
            .select("lang", "source", F.lit("pair").alias("part"), "item", (F.col("neither") + F.col("alone") + F.col("back") + F.col("both")).alias("value")))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language lie apart, and the terms that mark each one."""
    return compare_sources(read_table(spark, data_dir, "documents"))
