"""Column expressions used by the procurement jobs."""
from procurelake.functions.periods import calendar_year, period_start, shift_days

__all__ = [
    "calendar_year",
    "period_start",
    "shift_days",
]
