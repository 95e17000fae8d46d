"""Continuous annual growth between censuses."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def annual_growth(p0: Column, p1: Column, years: float) -> Column:
    """ln(p1 / p0) / years; NULL when either end is NULL or not positive."""
    return F.when((p0 > 0) & (p1 > 0),
                  F.log(p1.cast("double") / p0.cast("double")) / F.lit(float(years)))
