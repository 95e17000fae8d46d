"""Keeping one row per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def latest_per_key(df: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """One row per key: the row with the greatest ``order_col``.

    Ties on ``order_col`` are broken by a hash of the whole row, so the
    choice is the same on every run.  ``max_by`` aggregates partially on
    the map side, so a key with many revisions does not gather in one task.
    """
    cols = df.columns
    order = F.struct(F.col(order_col), F.xxhash64(*cols))
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*cols), order).alias("_row"))
    return picked.select(*[F.col("_row." + c).alias(c) for c in cols])


def first_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per key: the first whole row in the given order."""
    cols = df.columns
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*cols), F.struct(*order)).alias("_row"))
    return picked.select(*[F.col("_row." + c).alias(c) for c in cols])
