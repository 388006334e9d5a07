"""Repair of dirty account times and tenure arithmetic.

Account approval and creation times are stored as text that may be NULL,
the MySQL zero date ``0000-00-00 00:00:00``, empty or malformed.  A valid
time is ``yyyy-MM-dd HH:mm:ss`` naming a real calendar instant; anything else
is replaced by the platform epoch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The platform went live on this day; invalid account times fall back to it.
EPOCH = "2015-04-08 00:00:00"
# Every tenure is computed as of this date.
AS_OF = "2019-12-31 00:00:00"

_TIME_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
_MICROS_PER_DAY = 86_400_000_000


def ntz(text: str) -> Column:
    """A TIMESTAMP_NTZ literal."""
    return F.lit(text).try_cast("timestamp_ntz")


def parse_time_text(col: Column | str) -> Column:
    """Naive timestamp of a ``yyyy-MM-dd HH:mm:ss`` text, NULL when invalid.

    Surrounding white space is ignored; impossible dates such as Feb 30 or the
    zero date give NULL because ``try_cast`` refuses them.
    """
    c = F.col(col) if isinstance(col, str) else col
    s = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.when(s.rlike(_TIME_TEXT), s.try_cast("timestamp_ntz"))


def repaired_time(col: Column | str, epoch: str = EPOCH) -> Column:
    """Parsed time, with the epoch in place of NULL, zero or malformed text."""
    return F.coalesce(parse_time_text(col), ntz(epoch))


def elapsed_days(start: Column, as_of: str = AS_OF) -> Column:
    """Whole days elapsed from ``start`` to ``as_of``.

    Counts elapsed time, not calendar midnights (so 12 hours is day 0), and
    rounds toward minus infinity when ``start`` lies after ``as_of``.
    """
    micros = F.timestamp_diff("MICROSECOND", start, ntz(as_of))
    return F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("bigint")


def years_of(days: Column) -> Column:
    """Tenure in years as used throughout scoring: days / 365."""
    return days / F.lit(365.0)
