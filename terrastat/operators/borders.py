"""How long the outlines of neighbours run along each other.

Every edge lies on a line, given by its slope and offset, and covers a stretch
of it. Edges on one line are compared tile by tile along that line, so an edge
meets only those near it, and what two edges share is summed over the tiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from terrastat.operators.outlines import cut, tiles

# Decimals to which lines must agree, and to which common lengths are given.
LINE_DIGITS, LENGTH_DIGITS = 9, 6


def outline_edges(outlines: DataFrame) -> DataFrame:
    """(owner, x1, y1, x2, y2) of all edges of ``outlines`` (owner, wkb); a repeated outline counts once."""
    pieces = outlines.select("owner", "wkb", F.xxhash64("owner", "wkb").alias("piece")).dropDuplicates(["piece"])
    edges = pieces.select("piece", "wkb").mapInArrow(cut, "piece long, x1 double, y1 double, x2 double, y2 double")
    return edges.join(pieces.select("piece", "owner"), "piece").select("owner", "x1", "y1", "x2", "y2")


def common_borders(edges: DataFrame) -> DataFrame:
    """(a, b, length) for every two owners whose edges (owner, x1, y1, x2, y2) overlap, in both orders.

    Outlines that only touch in a point have no common border. Edges without
    length or with a missing end count for nothing.
    """
    dx, dy = F.col("x2") - F.col("x1"), F.col("y2") - F.col("y1")
    # Steep lines are followed along y and the others along x, so that no slope exceeds 1.
    ends = edges.where("x1 <> x2 or y1 <> y2").withColumn("steep", F.abs(dy) > F.abs(dx)).select(
        "owner", "steep", (F.when(F.col("steep"), dx).otherwise(dy) / F.when(F.col("steep"), dy).otherwise(dx)).alias("slope"),
        F.expr("if(steep, struct(y1 as along, x1 as across), struct(x1 as along, y1 as across))").alias("p"),
        F.expr("if(steep, struct(y2 as along, x2 as across), struct(x2 as along, y2 as across))").alias("q"))
    line = ["steep", "slope", "offset"]
    stretches = (ends.withColumns({"first": F.least("p", "q"), "last": F.greatest("p", "q")})
                 .select("owner", "steep", F.round("slope", LINE_DIGITS).alias("slope"),
                         F.round(F.col("first.across") - F.col("slope") * F.col("first.along"), LINE_DIGITS).alias("offset"),
                         F.col("first.along").alias("low"), F.col("last.along").alias("high"))
                 .groupBy("owner", *line, "low", "high").agg(F.count("*").alias("times")))
    # Tiles as long as the average edge: no more than two for each edge on average.
    side = stretches.agg(F.avg(F.col("high") - F.col("low"))).first()[0] or 1.0
    tiled = stretches.withColumn("tile", tiles("low", "high", side))
    others = tiled.select(*line, "tile", F.col("owner").alias("b"), F.col("low").alias("low_b"), F.col("high").alias("high_b"),
                          F.col("times").alias("times_b"))
    pairs = tiled.withColumnRenamed("owner", "a").join(others, [*line, "tile"]).where("a <> b and low < high_b and low_b < high")
    shared = (F.least("high", "high_b", (F.col("tile") + 1) * F.lit(side)) - F.greatest("low", "low_b", F.col("tile") * F.lit(side)))
    length = F.greatest(shared, F.lit(0.0)) * F.col("times") * F.col("times_b") * F.sqrt(1 + F.col("slope") * F.col("slope"))
    return pairs.groupBy("a", "b").agg(F.round(F.sum(length), LENGTH_DIGITS).alias("length")).where("length > 0")
