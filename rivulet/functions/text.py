"""Text column functions: tokenising lines, splitting code points, trimming and times as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020: what a Java String.trim() removes at both ends.
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))
# The above plus the no-break space U+00A0, used when normalising sensor ids.
CONTROL_SPACE_NBSP = CONTROL_AND_SPACE + "\u00a0"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def space_tokens(line) -> Column:
    """Split a line on single spaces, keeping leading and inner empty tokens.

    An empty line gives ``[""]``, a line of spaces only gives ``[]``, and any other line has
    its trailing spaces removed before splitting. Only U+0020 separates; tabs, carriage
    returns, punctuation and case stay inside tokens. A null line gives null.
    """
    line = _col(line)
    stripped = F.rtrim(line)
    return (F.when(line.isNull(), F.lit(None))
            .when(line == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, " ", -1)))


def code_points(line) -> Column:
    """Split a string into its Unicode code points (supplementary characters stay whole).

    Empty and null strings give an empty array.
    """
    line = _col(line)
    parts = F.regexp_extract_all(line, F.lit("(?s)(.)"), 1)
    return F.when(line.isNull() | (line == ""), F.array().cast("array<string>")).otherwise(parts)


def strip_chars(c, chars: str = CONTROL_AND_SPACE) -> Column:
    """Remove leading and trailing characters found in ``chars``; null stays null.

    ``trim`` with a character set scans the ends only, with no regular expression.
    """
    return F.trim(_col(c), F.lit(chars))


def hour_of(ts) -> Column:
    """The UTC hour containing a timestamp, as a timestamp (independent of the session zone)."""
    secs = F.unix_seconds(_col(ts))
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(3600)))


def hour_of_epoch_seconds(ts) -> Column:
    """The UTC hour containing an epoch-seconds value, as a timestamp."""
    s = _col(ts)
    return F.timestamp_seconds(s - F.pmod(s, F.lit(3600)))


def day_of_epoch_seconds(ts) -> Column:
    """The UTC calendar day of an epoch-seconds value."""
    return F.date_from_unix_date(F.floor(_col(ts) / F.lit(86400)).cast("int"))


def day_of(ts) -> Column:
    """The UTC calendar day of a timestamp."""
    return day_of_epoch_seconds(F.unix_seconds(_col(ts)))


def utc_text(ts, fmt: str = "yyyy-MM-dd HH:mm:ss.SSS") -> Column:
    """Format a timestamp in UTC whatever the session time zone is."""
    seconds = (F.unix_micros(_col(ts)).cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    wall = F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
    return F.date_format(wall, fmt)
