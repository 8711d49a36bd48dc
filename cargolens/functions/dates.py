"""Date parsing and calendar expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cargolens.schema import HOLIDAY_MONTH_DAYS, SEASON_BY_MONTHS

# Accepted date spellings; anything else parses to null.
ISO_SHAPE = r"\A\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?\z"
MONTH_FIRST_SHAPE = r"\A(\d{1,2})/(\d{1,2})/(\d{4})\z"
# Uploaded files also spell the month, as in 23-Aug-2022.
UPLOAD_DATE_FORMAT, UPLOAD_DATE_SHAPE = "d-MMM-yyyy", r"^\d{1,2}-[A-Za-z]{3}-\d{4}$"

_MICROS_PER_DAY = 86_400_000_000



def parse_date(col: Column | str) -> Column:
    """Parse ``YYYY-MM-DD``, ``YYYY-MM-DD HH:MM:SS`` or month-first ``M/D/YYYY``; else null.

    Strict parsing: impossible calendar dates and junk text give null instead of failing.
    The shape is tested first, since a cast alone reads more spellings, and reads them several
    times faster than a date pattern does.
    """
    c = F.col(col) if isinstance(col, str) else col
    month_first = F.regexp_replace(c, MONTH_FIRST_SHAPE, "$3-$1-$2")
    return F.when(c.rlike(ISO_SHAPE), c.try_cast("timestamp")).when(c.rlike(MONTH_FIRST_SHAPE), month_first.try_cast("timestamp"))


def parse_upload_date(col: Column | str) -> Column:
    """:func:`parse_date`, and ``D-Mon-YYYY``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(parse_date(c), F.when(c.rlike(UPLOAD_DATE_SHAPE), F.try_to_timestamp(F.initcap(c), F.lit(UPLOAD_DATE_FORMAT))))


def days_between_floor(start: Column | str, end: Column | str) -> Column:
    """Whole 24-hour days from start to end, rounded down (so -0.5 days is -1)."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    diff = F.unix_micros(e.cast("timestamp")) - F.unix_micros(s.cast("timestamp"))
    return F.floor(diff / F.lit(float(_MICROS_PER_DAY))).cast("bigint")


def month_start(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(c.cast("date"), "month")


def season(month: Column) -> Column:
    expr = None
    for name, months in SEASON_BY_MONTHS.items():
        cond = month.isin(*months)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.otherwise("Unknown")


def is_holiday(ts: Column) -> Column:
    return F.date_format(ts, "MM-dd").isin(*HOLIDAY_MONTH_DAYS).cast("int")


def iso_week(ts: Column) -> Column:
    return F.weekofyear(ts)


def weekday_monday0(ts: Column) -> Column:
    """0 = Monday .. 6 = Sunday."""
    return F.weekday(ts)
