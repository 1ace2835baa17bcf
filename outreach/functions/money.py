"""Amounts, discounts and bands with exact decimal arithmetic (no floating point)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from outreach import rules
from outreach.functions.text import col_

AMOUNT_TYPE = "decimal(24,6)"
PERCENT_TYPE = "decimal(9,4)"
_AMOUNT_TEXT = r"^-?[0-9]+(\.[0-9]+)?$"
_PERCENT_TEXT = r"^[0-9]+(\.[0-9]+)?%?$"
_PAST_SIXTH_DECIMAL = r"(\.[0-9]{6})[0-9]+$"


def parse_amount(c: str | Column) -> Column:
    """Amount text with `.` as decimal mark (optionally negative) as a decimal, else NULL.

    Decimals past the sixth are cut off. Decimal-comma text, `N/A`, empty cells and words are
    NULL, and so are amounts of more than 18 digits before the decimal mark.
    """
    s = F.trim(col_(c))
    return F.when(s.rlike(_AMOUNT_TEXT), F.regexp_replace(s, _PAST_SIXTH_DECIMAL, "$1").try_cast(AMOUNT_TYPE))


def parse_amount_non_negative(c: str | Column) -> Column:
    a = parse_amount(c)
    return F.when(a >= 0, a)


def whole_units(amount: Column) -> Column:
    """Truncate a decimal amount toward zero to a whole number of units (bigint)."""
    return amount.cast("long")


def is_no_discount(c: str | Column) -> Column:
    """True when the discount cell means no discount: NULL, `0`, `0%`, `N/A`, `Sin Descuento`."""
    s = F.upper(F.trim(col_(c)))
    return F.coalesce(s.isin(*rules.NO_DISCOUNT_TOKENS), F.lit(True))


def normalized_discount(c: str | Column) -> Column:
    """The discount cell with every no-discount token written as `0`, other text trimmed."""
    return F.when(is_no_discount(c), F.lit("0")).otherwise(F.trim(col_(c)))


def discount_percent(c: str | Column) -> Column:
    """Discount as a percent 0-100: 0 for no-discount tokens, `10`, `10%`, `15.5`; else NULL."""
    s = F.trim(col_(c))
    num = F.when(s.rlike(_PERCENT_TEXT), F.regexp_replace(s, "%", "").try_cast(PERCENT_TYPE))
    return F.when(is_no_discount(c), F.lit(0).cast(PERCENT_TYPE)).when(num <= 100, num)


def net_amount(gross: Column, percent: Column) -> Column:
    """Gross less the discount, truncated to whole units: gross x (1 - percent x 0.01)."""
    factor = F.lit(1).cast("decimal(1,0)") - percent * F.lit(0.01).cast("decimal(3,2)")
    return whole_units(gross * factor)


def format_money(amount: Column) -> Column:
    """`$ 1,234,567`: whole units with thousands commas, as message text."""
    return F.concat(F.lit("$ "), F.format_number(amount, 0))


def decimal_comma(amount: Column) -> Column:
    """Two decimal places with a comma as decimal mark and no grouping: `1234,50`."""
    return F.translate(amount.cast("decimal(24,2)").cast("string"), ".", ",")


def band(amount: Column, bands: tuple[tuple[int, str], ...] = rules.TELECOM_BANDS,
         top: str = rules.TELECOM_TOP_BAND) -> Column:
    """Label of the first band whose inclusive upper bound holds the amount; NULL stays NULL."""
    expr = None
    for upper, label in bands:
        cond = amount <= F.lit(upper)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.when(amount.isNotNull(), F.lit(top))


def auto_fee_basis_points(client_type: Column) -> Column:
    expr = None
    for name, bp in rules.AUTO_FEE_BASIS_POINTS.items():
        cond = client_type == name
        expr = F.when(cond, F.lit(bp)) if expr is None else expr.when(cond, F.lit(bp))
    return expr.otherwise(F.lit(0))


def auto_payable_share(range_: Column) -> Column:
    expr = None
    for name, share in rules.AUTO_PAYABLE_SHARE.items():
        cond = range_ == name
        expr = F.when(cond, F.lit(share)) if expr is None else expr.when(cond, F.lit(share))
    return expr.otherwise(F.lit(rules.AUTO_DEFAULT_SHARE))


def settlement_offer(debt: Column, fee_bp: Column, share: Column) -> Column:
    """Auto-loan offer: debt x (1 + fee/10000) x share/100, truncated to whole units."""
    fee = fee_bp.cast("decimal(5,0)") * F.lit(0.0001).cast("decimal(5,4)")
    pct = share.cast("decimal(3,0)") * F.lit(0.01).cast("decimal(3,2)")
    return whole_units(debt * (F.lit(1).cast("decimal(1,0)") + fee) * pct)
