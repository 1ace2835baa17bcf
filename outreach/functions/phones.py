"""Phone-number cleaning, validation and labelling as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from outreach import rules
from outreach.functions.text import col_


def clean_phone(c: str | Column) -> Column:
    """Trimmed phone text with one trailing `.0` dropped (spreadsheet exports add it)."""
    return F.regexp_replace(F.trim(col_(c)), r"\.0$", "")


def phone_number(c: str | Column) -> Column:
    """The cleaned phone as a number, or NULL unless it is all digits."""
    s = clean_phone(c)
    return F.when(s.rlike(r"^[0-9]{1,18}$"), s.cast("long"))


def in_range(num: Column, bounds: tuple[int, int]) -> Column:
    return num.between(F.lit(bounds[0]), F.lit(bounds[1]))


def valid_phone_text(
    c: str | Column,
    mobile: tuple[int, int] | None = rules.CAMPAIGN_MOBILE,
    landline: tuple[int, int] | None = rules.CAMPAIGN_LANDLINE,
) -> Column:
    """The cleaned phone text when it falls in one of the given ranges, else NULL."""
    s = clean_phone(c)
    num = F.when(s.rlike(r"^[0-9]{1,18}$"), s.cast("long"))
    conds = []
    if mobile is not None:
        conds.append(in_range(num, mobile))
    if landline is not None:
        conds.append(in_range(num, landline))
    ok = conds[0]
    for extra in conds[1:]:
        ok = ok | extra
    return F.when(ok, s)


def is_valid_mobile(c: str | Column, bounds: tuple[int, int] = rules.CAMPAIGN_MOBILE) -> Column:
    return F.coalesce(in_range(phone_number(c), bounds), F.lit(False))


def is_valid_landline(c: str | Column, bounds: tuple[int, int] = rules.CAMPAIGN_LANDLINE) -> Column:
    return F.coalesce(in_range(phone_number(c), bounds), F.lit(False))


def line_type_label(c: str | Column, mobile: tuple[int, int] = rules.LABEL_MOBILE) -> Column:
    """`Celular` for a number in the mobile label range, `Fijo` for anything else, NULL included."""
    return F.when(F.coalesce(in_range(phone_number(c), mobile), F.lit(False)), "Celular").otherwise("Fijo")


def dialer_line_type(c: str | Column, below: int = rules.DIALER_MOBILE_BELOW) -> Column:
    """Dialer lists: `Celular` below the landline prefix, `Fijo` otherwise."""
    return F.when(F.coalesce(phone_number(c) < F.lit(below), F.lit(False)), "Celular").otherwise("Fijo")


def area_digit(city_field: str | Column, areas: dict[str, str] = rules.AREA_DIGITS) -> Column:
    """Landline area digit for a `CITY/DEPARTMENT` field; blank means the default city."""
    key = F.substring_index(F.coalesce(col_(city_field), F.lit("")), "/", 1)
    key = F.when(key == "", F.lit(rules.DEFAULT_AREA_CITY)).otherwise(key)
    by_digit: dict[str, list[str]] = {}
    for city, digit in areas.items():
        by_digit.setdefault(digit, []).append(city)
    expr = None
    for digit, cities in by_digit.items():
        cond = key.isin(*cities)
        expr = F.when(cond, F.lit(digit)) if expr is None else expr.when(cond, F.lit(digit))
    return expr


def directory_phone_text(c: str | Column) -> Column:
    """Phone text as the assignment directory cleans it.

    One trailing `.0` is dropped, then the text is upper-cased and spaces, letters, `*`,
    `.` and `-` are removed, so `234 5678` becomes `2345678`.
    """
    s = F.regexp_replace(col_(c), r"\.0$", "")
    return F.regexp_replace(F.upper(s), r"[\sA-Z*.\-]", "")


def repaired_landline(digits: Column, area: Column) -> Column:
    """Upgrade an old landline: 7 digits get `60` + area digit, 8 digits get `60`.

    A NULL area (unknown city) repairs nothing, even for 8 digits.
    """
    n = F.length(digits)
    ok = digits.rlike(r"^[0-9]+$") & area.isNotNull()
    return (
        F.when(ok & (n == 7), F.concat(F.lit("60"), area, digits))
        .when(ok & (n == 8), F.concat(F.lit("60"), digits))
    )
