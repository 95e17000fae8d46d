"""Which outline a point lies in.

Outlines are cut into edges, and edges and points are dealt to the tiles of a
grid. A point then meets only the outlines whose envelope holds it, and of each
only the edges in its own row of tiles: a ray from the point to the right
crosses an odd number of them when the point is inside. Holes and separate parts
need no special care that way.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from terrastat.session import ship_with_tasks
from terrastat.sources.geopackage import wkb_rings

# Rows of tiles that an outline of average height spans.
ROWS_PER_OUTLINE = 8


def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(piece, x1, y1, x2, y2) of every edge of the outlines (piece, wkb)."""
    for batch in batches:
        for piece, wkb in zip(batch.column("piece").to_pylist(), batch.column("wkb"), strict=True):
            rings = wkb_rings(wkb.as_py())
            ends = ([x[:-1] for x, _ in rings], [y[:-1] for _, y in rings], [x[1:] for x, _ in rings], [y[1:] for _, y in rings])
            columns = [np.concatenate([np.empty(0), *part]) for part in ends]
            yield pa.RecordBatch.from_arrays([pa.array([piece] * len(columns[0]), pa.int64()), *map(pa.array, columns)],
                                             names=["piece", "x1", "y1", "x2", "y2"])


def tiles(low: str, high: str, side: float) -> Column:
    """One row for each tile between two coordinates, both included."""
    return F.explode(F.sequence(F.floor(F.col(low) / side), F.floor(F.col(high) / side)))


def owners_at(points: DataFrame, outlines: DataFrame) -> DataFrame:
    """``points`` (x, y, ...) with ``owner``, the smallest owner of an outline that contains the point, or NULL.

    ``outlines`` has owner, wkb (polygon or multipolygon) and the envelope
    xmin, ymin, xmax, ymax. Edges belong to the inside, those of holes too. An
    owner may have several outlines, and a repeated outline counts once. Every
    point stays, also without coordinates.
    """
    height = outlines.agg(F.avg(F.col("ymax") - F.col("ymin"))).first()[0]
    side = (height or 1.0) / ROWS_PER_OUTLINE
    pieces = outlines.withColumn("piece", F.xxhash64("owner", "wkb")).dropDuplicates(["piece"])
    boxes = (pieces.select("owner", "piece", "xmin", "ymin", "xmax", "ymax", tiles("xmin", "xmax", side).alias("column"))
             .withColumn("row", tiles("ymin", "ymax", side)))
    edges = (pieces.select("piece", "wkb").mapInArrow(cut, "piece long, x1 double, y1 double, x2 double, y2 double")
             .withColumns({"low": F.least("y1", "y2"), "high": F.greatest("y1", "y2")}).withColumn("row", tiles("low", "high", side)))
    places = (points.select("x", "y").where("x is not null and y is not null").distinct()
              .withColumns({"column": F.floor(F.col("x") / side), "row": F.floor(F.col("y") / side)}))
    near = (places.join(boxes, ["column", "row"]).where("x between xmin and xmax and y between ymin and ymax")
            .select("x", "y", "row", "owner", "piece"))
    # Positive left of the edge as it runs, negative right of it, zero on its line.
    turn = (F.col("x2") - F.col("x1")) * (F.col("y") - F.col("y1")) - (F.col("x") - F.col("x1")) * (F.col("y2") - F.col("y1"))
    crossed = (F.expr("y1 <= y and y < y2") & (turn > 0)) | (F.expr("y2 <= y and y < y1") & (turn < 0))
    touched = (turn == 0) & F.expr("y between low and high and x between least(x1, x2) and greatest(x1, x2)")
    inside = (near.join(edges, ["piece", "row"]).groupBy("x", "y", "owner", "piece")
              .agg(((F.count_if(crossed) % 2 == 1) | F.bool_or(touched)).alias("inside")).where("inside"))
    return points.join(inside.groupBy("x", "y").agg(F.min("owner").alias("owner")), ["x", "y"], "left")


ship_with_tasks(sys.modules[__name__])
