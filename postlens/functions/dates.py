"""Post and account times.

Times arrive as text in the layout ``Www Mmm dd HH:mm:ss +hhmm yyyy`` (for example
``Wed Oct 10 20:19:24 +0000 2018``). Spark's datetime parser rejects a weekday field,
so the weekday is checked only for shape and parsing starts at the month. The offset is
applied, giving an instant. Days, hours and years are then derived with epoch
arithmetic or an explicit zone conversion, so no result depends on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-string layout: weekday, month, two-digit day, time, numeric offset, year.
CREATED_AT_LAYOUT = r"^\S{3} [A-Z][a-z]{2} \d{2} \d{2}:\d{2}:\d{2} [+-]\d{4} \d{4}$"
_PARSE_PATTERN = "MMM dd HH:mm:ss Z yyyy"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_created_at(c) -> Column:
    """Text to TIMESTAMP instant; null for null, empty, other layouts or impossible dates."""
    c = _col(c)
    return F.when(
        c.rlike(CREATED_AT_LAYOUT),
        F.try_to_timestamp(F.substring(c, 5, 64), F.lit(_PARSE_PATTERN)),
    )


def utc_date(ts) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def utc_hour(ts) -> Column:
    """The instant truncated to the start of its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(ts)) / 3600) * 3600)


def utc_wall_clock(ts) -> Column:
    """TIMESTAMP_NTZ holding the UTC wall-clock time of an instant (microsecond exact)."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(_col(ts)), F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00"))
    )


def zoned_date(ts, tz: str = "UTC") -> Column:
    """Calendar date of an instant in the named zone, with its daylight-saving rules."""
    if tz == "UTC":
        return utc_date(ts)
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall_clock(ts)).cast("date")


def zoned_year(ts, tz: str = "UTC") -> Column:
    """Calendar year of an instant in the named zone."""
    return F.year(zoned_date(ts, tz))
