"""Row filters of the campaign audience, written as predicates over prepared columns.

Each returns a Column so a job can AND them into one `where`, which Catalyst pushes
below the contact explode and, where it can, into the scan.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from outreach import rules
from outreach.functions import phones as ph
from outreach.functions.text import col_


def stage_origin(stage: Column, origin: Column, stages: tuple[str, ...], origins: tuple[str, ...] | None) -> Column:
    """Stage in the expanded stage set and, when given, origin in the origin set."""
    cond = F.coalesce(stage.isin(*stages), F.lit(False))
    if origins is not None:
        cond = cond & F.coalesce(origin.isin(*origins), F.lit(False))
    return cond


def unpaid(payment_type: str | Column) -> Column:
    """Payment type NULL, empty, `Pago Parcial` or `Sin Pago` (case and padding ignored)."""
    t = F.lower(F.trim(col_(payment_type)))
    return F.coalesce(t.isin("", *rules.UNPAID_TYPES), F.lit(True))


def due_date_in(due: Column, dates: tuple[date, ...] | None) -> Column:
    if dates is None:
        return F.lit(True)
    return F.coalesce(due.isin(*[F.lit(d.isoformat()).cast("date") for d in dates]), F.lit(False))


def not_contacted_on(last_contact: Column, day: Column) -> Column:
    """Drop accounts whose last direct contact is the given day."""
    return ~last_contact.eqNullSafe(day)


def has_reference(reference: Column) -> Column:
    return F.coalesce(F.trim(reference) != "", F.lit(False))


def amount_between(amount: Column, low: int | None, high: int | None) -> Column:
    """Amounts within inclusive bounds, `None` for no bound. A NULL amount is never selected."""
    keep = amount.isNotNull()
    if low is not None:
        keep = keep & F.coalesce(amount >= low, F.lit(False))
    if high is not None:
        keep = keep & F.coalesce(amount <= high, F.lit(False))
    return keep


def discount_class(no_discount: Column, wanted: str) -> Column:
    if wanted == "Con Descuento":
        return ~no_discount
    if wanted == "Sin Descuento":
        return no_discount
    return F.lit(True)


def phone_class(c: Column, wanted: str, mobile=rules.CAMPAIGN_MOBILE, landline=rules.CAMPAIGN_LANDLINE) -> Column:
    """Cleaned phone text if it is of the wanted class (`Celular`, `Fijo`, anything else both)."""
    if wanted == "Celular":
        return ph.valid_phone_text(c, mobile, None)
    if wanted == "Fijo":
        return ph.valid_phone_text(c, None, landline)
    return ph.valid_phone_text(c, mobile, landline)


def usable_email(c: str | Column) -> Column:
    """Trimmed, lower-cased email cell when usable, else NULL.

    Unusable: NULL, empty, no `@`, or a placeholder such as `notiene` anywhere in the cell.
    """
    e = F.lower(F.trim(col_(c)))
    bad = F.lit(False)
    for token in rules.EMAIL_PLACEHOLDERS:
        bad = bad | F.contains(e, F.lit(token))
    return F.when((e != "") & F.contains(e, F.lit("@")) & ~bad, e)


def email_channel(email: Column) -> Column:
    """`EMAIL` when the cell holds exactly one address, `DELIMITAR` when it must be split."""
    return F.when(F.regexp_count(email, F.lit("@")) == 1, "EMAIL").otherwise("DELIMITAR")
