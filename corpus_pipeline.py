"""Turns raw documents into packed training sequences, stage by stage.

Each stage is a function (spark, docs, data_dir) that returns what goes on.
``run`` stores every stage's result as Parquet under the shared checkpoint
folder and hands the stored table to the next one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrastat.llm.language_id import UNKNOWN, identify_languages, reference_texts
from terrastat.llm.packing import pack_texts
from terrastat.llm.secret_scan import mask_secrets
from terrastat.llm.shingle_join import bounded_broadcast, similar_texts
from terrastat.llm.toxicity import fit_toxicity, score_toxicity
from terrastat.session import fresh_folder
from terrastat.sources.tables import read_table


def _keep(docs: DataFrame, judge, condition: Column) -> DataFrame:
    """The rows, with all their columns, whose text ``judge`` finds good."""
    return judge(docs.select(F.struct("*").alias("row"), "text")).where(condition).select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the labelled ones, doesn't find toxic; null texts are scored as empty ones."""
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    return _keep(docs, lambda df: score_toxicity(df, model), F.col("predicted") == 0)


def drop_unknown_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with text in a language; without any labelled language all with text stay."""
    references = reference_texts(docs)
    return _keep(docs, lambda df: identify_languages(df, references), F.col("lang_pred") != UNKNOWN) if references else docs


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles.

    The smallest id stays. Rows that share an id but not their text are judged
    apart; exact repeats of a row's id and text go. Null texts, texts without
    words and other rows without an id all stay.
    """
    rows = similar_texts(docs, words=5, percent=80)
    grouped = rows.where("n_shingles > 0 and doc_id is not null")
    best = grouped.groupBy("component_id").agg(F.min(F.struct("doc_id", "text_hash")).alias("best"))
    copies = (grouped.join(best, "component_id").where(F.struct("doc_id", "text_hash") != F.col("best"))
              .select("doc_id", "text_hash").distinct().checkpoint())
    kept = _matching(docs, bounded_broadcast(copies), "left_anti")
    repeated = rows.groupBy("doc_id", "text_hash").count().where("count > 1").select("doc_id", "text_hash").checkpoint()
    if repeated.isEmpty():
        return kept
    again = bounded_broadcast(repeated)
    return (_matching(kept, again, "left_anti")
            .unionByName(_matching(kept, again, "left_semi").dropDuplicates(["doc_id", "text"])))


def _matching(docs: DataFrame, rows: DataFrame, how: str) -> DataFrame:
    """``docs`` joined by id and text to ``rows`` (doc_id, text_hash)."""
    marked = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"))
    return marked.join(rows, ["doc_id", "text_hash"], how).select("row.*")


def mask_secret_strings(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets masked and n_chars to match."""
    masked = mask_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' tokens in sequences of 2048, one row per piece; a null text has its end token alone."""
    return pack_texts(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_language),
    ("near_copies", drop_near_copies),
    ("secrets", mask_secret_strings),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        folder = fresh_folder(spark, f"corpus-{name}")
        stage(spark, docs, data_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
