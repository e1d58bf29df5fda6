"""Column expressions shared by the operators."""

from postlens.functions.dates import (
    parse_created_at,
    utc_date,
    utc_hour,
    utc_wall_clock,
    zoned_date,
    zoned_year,
)

__all__ = ["parse_created_at", "utc_date", "utc_hour", "utc_wall_clock", "zoned_date", "zoned_year"]
