"""Column expressions used across operators (time arithmetic, text cleanup)."""

from encore.functions.timecols import (
    epoch_seconds,
    floor_div,
    utc_date,
    utc_day_number,
    utc_hour,
    utc_week_start,
    utc_weekday,
)

__all__ = [
    "epoch_seconds",
    "floor_div",
    "utc_date",
    "utc_day_number",
    "utc_hour",
    "utc_week_start",
    "utc_weekday",
]
