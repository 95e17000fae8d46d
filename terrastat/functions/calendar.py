"""Census calendar: reference dates and exact period lengths in years."""

from __future__ import annotations

from datetime import date

# Reference dates of the censuses: 1 September for 1970, 1980 and 1991,
# 1 August for 2000, 2010 and 2022.
CENSUS_DATES: dict[int, date] = {
    1970: date(1970, 9, 1),
    1980: date(1980, 9, 1),
    1991: date(1991, 9, 1),
    2000: date(2000, 8, 1),
    2010: date(2010, 8, 1),
    2022: date(2022, 8, 1),
}


def _add_years(d: date, years: int) -> date:
    try:
        return d.replace(year=d.year + years)
    except ValueError:  # 29 February in a common year
        return d.replace(year=d.year + years, day=28)


def years_between(start: date, end: date) -> float:
    """Whole years elapsed plus the elapsed fraction of the next year.

    1991-09-01 to 2000-08-01 is 8 whole years and 335 of the 366 days of
    the following year (1999-09-01 to 2000-09-01).
    """
    whole = end.year - start.year
    if _add_years(start, whole) > end:
        whole -= 1
    a = _add_years(start, whole)
    b = _add_years(start, whole + 1)
    return whole + (end - a).days / (b - a).days


def periods(calendar: dict[int, date] | None = None) -> list[tuple[int, int, float]]:
    """Consecutive census periods as (first year, last year, length in years)."""
    cal = calendar or CENSUS_DATES
    years = sorted(cal)
    return [(y0, y1, years_between(cal[y0], cal[y1])) for y0, y1 in zip(years, years[1:])]


def period_label(y0: int, y1: int, sep: str = "-") -> str:
    return f"{y0}{sep}{y1}"
