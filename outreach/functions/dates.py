"""Date and time parsing that tolerates junk: bad text becomes NULL, never an error."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from outreach.functions.text import col_

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_DMY_DATE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"
_CALL_TIME = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]{1,9})?([+-][0-9]{2}:[0-9]{2}|Z)?$"


def parse_date(c: str | Column) -> Column:
    """A real calendar date written `yyyy-MM-dd` or `dd/MM/yyyy`, else NULL."""
    s = F.trim(col_(c))
    return (
        F.when(s.rlike(_ISO_DATE), F.try_to_date(s, "yyyy-MM-dd"))
        .when(s.rlike(_DMY_DATE), F.try_to_date(s, "dd/MM/yyyy"))
    )


def parse_dmy_date(c: str | Column) -> Column:
    """A real date written `dd/MM/yyyy`, else NULL."""
    s = F.trim(col_(c))
    return F.when(s.rlike(_DMY_DATE), F.try_to_date(s, "dd/MM/yyyy"))


def leading_iso_date(c: str | Column) -> Column:
    """The first ten characters read as a `yyyy-MM-dd` date (a time part may follow), else NULL."""
    s = F.substring(F.trim(col_(c)), 1, 10)
    return F.when(s.rlike(_ISO_DATE), F.try_to_date(s, "yyyy-MM-dd"))


def call_time(c: str | Column) -> Column:
    """Dialer call time as local wall-clock time (timestamp without zone).

    `2026-12-01T10:00:00.000-05:00` and `2026-12-01 10:00:00` both give 2026-12-01 10:00:00;
    the offset is dropped because the text already holds local time. Anything else is NULL.
    """
    s = F.trim(col_(c))
    text = F.concat_ws(" ", F.regexp_extract(s, _CALL_TIME, 1), F.regexp_extract(s, _CALL_TIME, 2))
    return F.when(s.rlike(_CALL_TIME), text.try_cast("timestamp_ntz"))


def as_of_literal(as_of: datetime) -> Column:
    return F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def as_of_date(as_of: datetime) -> Column:
    return F.lit(as_of.date().isoformat()).cast("date")


def days_between(later: Column, earlier: Column) -> Column:
    """Whole days from `earlier` to `later`; negative when `earlier` is after `later`."""
    return F.datediff(later, earlier)


def run_stamps(as_of: datetime) -> dict[str, Column]:
    """Hour, hour:minute and day of a run, as the sending platform expects them."""
    return {
        "hour": F.lit(as_of.strftime("%H")),
        "hour_minute": F.lit(as_of.strftime("%H:%M")),
        "day": F.lit(as_of.strftime("%d/%m/%Y")),
    }
