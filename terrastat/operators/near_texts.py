"""Pairs of texts that differ by few typing errors, without comparing all of them.

Texts may differ by a tenth of the longer one's length. Cut into pieces of four
characters, a text has more than twice as many pieces as it may have errors, so
at least one of any ``errors + 1`` pieces stands unchanged in the other text,
and near its old place. The rarest pieces of each text are looked up; only texts
that share one are compared letter by letter. No pair is missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

PIECE = 4


def near_enough(distance: Column, left: Column, right: Column) -> Column:
    return 10 * distance <= F.greatest(F.length(left), F.length(right))


def near_texts(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """(*keys, text, other, distance) for texts of ``left`` and ``right`` (*keys, text) that are alike enough.

    Only texts with equal keys are compared; NULL texts and keys match nothing.
    Distance is the least number of single characters to insert, delete or
    replace. Repeated texts count once.
    """
    texts, others = (df.select(*keys, "text").dropna().distinct() for df in (left, right))
    length = F.length("text")
    # A tenth of the longer text is at most a ninth of this one.
    errors = F.floor(length / 9)
    starts = F.sequence(F.lit(0), F.greatest(F.floor(length / PIECE) - 1, F.lit(0)).cast("int"))
    pieces = others.select(*keys, "text", errors.alias("errors"), F.explode(starts).alias("n")).select(
        *keys, "text", "errors", (F.col("n") * PIECE).alias("at"), F.substring("text", F.col("n") * PIECE + 1, F.lit(PIECE)).alias("piece"))
    common = pieces.groupBy(*keys, "piece").agg(F.count("*").alias("uses"))
    index = (pieces.join(common, [*keys, "piece"]).groupBy(*keys, "text", "errors")
             .agg(F.sort_array(F.collect_list(F.struct("uses", "at", "piece"))).alias("pieces"))
             .select(*keys, F.col("text").alias("other"), "errors", F.inline(F.slice("pieces", F.lit(1), F.col("errors").cast("int") + 1)))
             .drop("uses"))
    places = F.sequence(F.lit(0), F.greatest(length - PIECE, F.lit(0)).cast("int"))
    looked_up = texts.select(*keys, "text", F.explode(places).alias("place")).withColumn(
        "piece", F.substring("text", F.col("place") + 1, F.lit(PIECE)))
    found = (looked_up.join(index, [*keys, "piece"]).where(F.abs(F.col("place") - F.col("at")) <= F.col("errors"))
             .select(*keys, "text", "other").distinct())
    distance = F.levenshtein("text", "other")
    return found.withColumn("distance", distance).where(near_enough(F.col("distance"), F.col("text"), F.col("other")))
