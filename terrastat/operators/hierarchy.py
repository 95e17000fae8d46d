"""Rolling municipal figures up a territorial hierarchy in one pass."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def unit_array(levels: list[tuple[str, Column]]) -> Column:
    """The (level, unit_code) pairs that a municipal row belongs to."""
    return F.array(*[F.struct(F.lit(name).alias("level"), code.cast("bigint").alias("unit_code"))
                     for name, code in levels])


def rollup_hierarchy(facts: DataFrame, levels: list[tuple[str, Column]], keys: list[str],
                     value: str, leaf_level: str | None = None) -> DataFrame:
    """Sum ``value`` for every unit of every level, per ``keys``.

    Each fact row is expanded once per level with that level's unit code
    (the same expansion grouping sets perform), then one aggregation with
    partial map-side sums builds all levels together.  The leaf level keeps
    its own value (NULL stays NULL); parents count NULL as 0.

    Returns columns ``level, unit_code, *keys, value``.
    """
    expanded = facts.select(F.inline(unit_array(levels)), *keys, value)
    summed = expanded.groupBy("level", "unit_code", *keys).agg(F.sum(value).alias("_s"))
    result = F.coalesce(F.col("_s"), F.lit(0))
    if leaf_level is not None:
        result = F.when(F.col("level") == leaf_level, F.col("_s")).otherwise(result)
    return summed.select("level", "unit_code", *keys, result.alias(value))
