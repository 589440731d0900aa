"""Date parsing and date flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month/day/four-digit-year at the start of the text, after optional white
# space.  Anything after it (a time, a note) is ignored.
_MDY_PREFIX = r"^\s*(\d{1,2}/\d{1,2}/\d{4})"


def parse_mdy(text: Column) -> Column:
    """Parse month/day/year text; invalid or other text gives NULL.

    Two-digit years, ISO dates, impossible days (2/30) and junk are NULL.
    ``try_to_date`` never raises, so ANSI mode cannot fail the job on bad
    input.
    """
    prefix = F.regexp_extract(text, _MDY_PREFIX, 1)
    return F.try_to_date(F.nullif(prefix, F.lit("")), "M/d/yyyy")


def before_flag(date: Column, cutoff: str) -> Column:
    """1 when the date is before the cutoff, 0 on or after, NULL when missing."""
    return (date < F.to_date(F.lit(cutoff))).cast("int")


def median_date(date: Column, times: Column | None = None) -> tuple[Column, Column]:
    """Exact median of a date column as (unrounded day number, date).

    The median of an even count is the mean of the two middle days, which can
    fall on a half day; the date is that value rounded down.  With ``times`` each
    date counts as often as that column says.
    """
    days = F.median(F.unix_date(date)) if times is None else F.percentile(F.unix_date(date), 0.5, times)
    return days, F.date_from_unix_date(F.floor(days).cast("int"))
