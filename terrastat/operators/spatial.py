"""Envelope predicates and extents of feature layers.

Features carry their geometry as WKB plus an envelope
(xmin, ymin, xmax, ymax); selection by area works on the envelope only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def envelope_meets(box: dict[str, float]) -> Column:
    """The row's envelope meets the box, edges included."""
    return ((F.col("xmin") <= F.lit(box["xmax"])) & (F.col("xmax") >= F.lit(box["xmin"]))
            & (F.col("ymin") <= F.lit(box["ymax"])) & (F.col("ymax") >= F.lit(box["ymin"])))


def extent(df: DataFrame) -> DataFrame:
    """One row: least xmin/ymin, greatest xmax/ymax and the feature count."""
    return df.agg(F.min("xmin").alias("xmin"), F.min("ymin").alias("ymin"),
                  F.max("xmax").alias("xmax"), F.max("ymax").alias("ymax"),
                  F.count(F.lit(1)).alias("n_features"))


def box_of(extent_df: DataFrame) -> dict[str, float] | None:
    """The four numbers of a one-row extent, or None when it is empty.

    Only the aggregate (four values) reaches the driver; turning it into
    literals lets the Parquet reader skip row groups outside the box.
    """
    row = extent_df.select("xmin", "ymin", "xmax", "ymax").first()
    if row is None or any(row[k] is None for k in ("xmin", "ymin", "xmax", "ymax")):
        return None
    return {k: float(row[k]) for k in ("xmin", "ymin", "xmax", "ymax")}
