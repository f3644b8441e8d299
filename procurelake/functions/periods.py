"""Calendar expressions: years, period starts and day shifts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Report grains and the ``trunc`` unit of each; a day is its own period.
GRAINS = {"year": "year", "quarter": "quarter", "month": "month", "day": None}


def calendar_year(c: Column | str) -> Column:
    """Calendar year as a long."""
    c = F.col(c) if isinstance(c, str) else c
    return F.year(c).cast("long")


def period_start(c: Column | str, grain: str) -> Column:
    """First day of the year, quarter or month holding the date; the date itself for 'day'."""
    c = F.col(c) if isinstance(c, str) else c
    if grain not in GRAINS:
        raise ValueError(f"unknown grain {grain!r}; expected one of {sorted(GRAINS)}")
    unit = GRAINS[grain]
    return c if unit is None else F.trunc(c, unit)


def shift_days(c: Column | str, n: int = 1) -> Column:
    """The date plus ``n`` days."""
    c = F.col(c) if isinstance(c, str) else c
    return c if n == 0 else F.date_add(c, n)
