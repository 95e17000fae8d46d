"""Brazilian number formatting for published tables.

Decimal mark ',' and thousands mark '.'; missing values print as '...'.
Rounding is half to even, as in the published tables.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

MISSING = "..."


def _swap_marks(text: Column) -> Column:
    # format_number writes 1,234.5; the published style is 1.234,5
    return F.translate(text, ",.", ".,")


def br_integer(col: Column) -> Column:
    """1234567 -> '1.234.567'; NULL -> '...'."""
    return F.coalesce(_swap_marks(F.format_number(col.cast("bigint"), 0)), F.lit(MISSING))


def br_decimal(col: Column, decimals: int) -> Column:
    """Half-to-even rounded decimal text, never '-0,00'."""
    rounded = F.bround(col.cast("double"), decimals)
    rounded = F.when(rounded == 0, F.lit(0.0)).otherwise(rounded)
    return _swap_marks(F.format_number(rounded, decimals))


def br_percent(col: Column, decimals: int, scale: float = 100.0) -> Column:
    """0.0433 -> '4,33%' (scale 100); NULL -> '...'."""
    return F.coalesce(F.concat(br_decimal(col * F.lit(scale), decimals), F.lit("%")),
                      F.lit(MISSING))
