"""Date helpers for the text dates of the observation files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Not ``$``, which also matches before a line break at the end.
_EIGHT_DIGITS = r"\A[0-9]{8}\z"


def parse_compact_date(col: Column | str) -> Column:
    """``yyyyMMdd`` text to a date; NULL unless it is eight digits forming a real date.

    The regular-expression gate rejects ISO dates, blanks and padded text; the cast
    turns impossible dates such as ``20200230`` or month 13 into NULL instead of
    failing the job.  A cast from ISO text takes a fraction of the time that a
    parser with a date pattern takes, and every raw row is parsed.
    """
    c = F.col(col) if isinstance(col, str) else col
    iso = F.concat(c.substr(1, 4), F.lit("-"), c.substr(5, 2), F.lit("-"), c.substr(7, 2))
    return F.when(c.rlike(_EIGHT_DIGITS), iso.try_cast("date"))


def file_year(src_file: Column | str) -> Column:
    """Data year of a delivered file: the four leading characters of its name.

    Both ``YYYY.csv`` and ``YYYY_yyyyMMdd.csv`` carry the data year first.
    """
    c = F.col(src_file) if isinstance(src_file, str) else src_file
    return F.substring(c, 1, 4).try_cast("int")


def season_of(date_col: Column | str, start_month: int = 7) -> Column:
    """Winter season of a date: season S runs from S-07-01 to (S+1)-06-30."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.when(F.month(d) >= start_month, F.year(d)).otherwise(F.year(d) - 1)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / 86400).cast("int"))
