"""Ordered categories: left-closed bins and age-group labels."""

from __future__ import annotations

import math

from pyspark.sql import Column, functions as F

# Density map classes in inhabitants per hectare: left-closed intervals on
# these breaks, the last one open-ended.
DENSITY_BREAKS = [0, 1, 5, 10, 25, 50, 100, 150, math.inf]
DENSITY_LABELS = ["<1", "1-5", "5-10", "10-25", "25-50", "50-100", "100-150", ">150"]


def bin_left_closed(value: Column, breaks: list[float], labels: list[str]) -> tuple[Column, Column]:
    """(label, ordinal) of the interval [b_i, b_i+1) holding the value.

    Values below the first break, NULL and NaN fall in no class (NULL).
    """
    if len(labels) != len(breaks) - 1:
        raise ValueError("need one label per interval")
    valid = value.isNotNull() & ~F.isnan(value)
    label = F.lit(None).cast("string")
    ordinal = F.lit(None).cast("int")
    for i in range(len(labels) - 1, -1, -1):
        lo, hi = breaks[i], breaks[i + 1]
        cond = valid & (value >= F.lit(float(lo)))
        if not math.isinf(hi):
            cond = cond & (value < F.lit(float(hi)))
        label = F.when(cond, F.lit(labels[i])).otherwise(label)
        ordinal = F.when(cond, F.lit(i + 1)).otherwise(ordinal)
    return label, ordinal


def age_group_labels(width: int = 5, top: int = 80, pad: bool = False) -> list[str]:
    """'0-4', '5-9', ..., '75-79', '80+' (zero-padded as '05-09' when asked)."""
    fmt = "{:02d}-{:02d}" if pad else "{}-{}"
    out = [fmt.format(lo, lo + width - 1) for lo in range(0, top, width)]
    return out + [f"{top}+"]


def ordinal_of(col: Column, levels: list[str]) -> Column:
    """1-based position of the value among the levels, NULL when absent."""
    return F.nullif(F.array_position(F.array(*[F.lit(v) for v in levels]), col), F.lit(0)).cast("int")
