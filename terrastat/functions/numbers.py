"""Number parsing and safe arithmetic."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from terrastat.functions.text import strip_space


def parse_integer(col: Column) -> Column:
    """Text to bigint; NULL when the text is not an integer."""
    return col.try_cast("bigint")


def parse_code_text(col: Column) -> Column:
    """A code stored as text ('1100015', ' 1100015 ', '1100015.0') as bigint.

    Text that is not a number, or a number with a fraction, gives NULL.
    """
    as_double = strip_space(col).try_cast("double")
    return F.when(
        (~F.isnan(as_double)) & (as_double == F.floor(as_double)), as_double.cast("bigint")
    )


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, NULL when either is NULL or the divisor is 0."""
    return F.try_divide(numerator.cast("double"), F.when(denominator != 0, denominator))


def sentinel_as_zero(col: Column, sentinel: int = 88888) -> Column:
    """Count the 'beyond the limit' sentinel as 0, keeping NULL as NULL."""
    return F.when(col == sentinel, F.lit(0)).otherwise(col)
