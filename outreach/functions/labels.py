"""Code-to-label lookups (origins, call statuses, dialer lists, stages) as CASE expressions.

The tables are small and fixed, so a CASE chain keeps the lookup inside whole-stage
code generation instead of joining a lookup table.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from outreach import rules
from outreach.functions.text import col_


def lookup(c: Column, table: dict[str, str], default: Column | str | None = None) -> Column:
    expr = None
    for key, value in table.items():
        cond = c == F.lit(key)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    if default is None:
        return expr
    return expr.otherwise(default if isinstance(default, Column) else F.lit(default))


def origin_code(c: str | Column) -> Column:
    """Origin as a code: trimmed and upper-cased."""
    return F.upper(F.trim(col_(c)))


def product_label(origin: Column) -> Column:
    """SMS and email product name of an origin code; other origins pass through."""
    return lookup(origin, {k: v[0] for k, v in rules.ORIGIN_LABELS.items()}, origin)


def bot_product_label(origin: Column) -> Column:
    return lookup(origin, {k: v[1] for k, v in rules.ORIGIN_LABELS.items()}, origin)


def service_action(origin: Column) -> Column:
    return lookup(origin, {k: v[2] for k, v in rules.ORIGIN_LABELS.items()}, rules.DEFAULT_SERVICE_ACTION)


def routing_code(origin: Column) -> Column:
    return lookup(origin, {k: v[3] for k, v in rules.ORIGIN_LABELS.items()}, rules.DEFAULT_ROUTING_CODE)


def call_status_description(status: str | Column) -> Column:
    return lookup(col_(status), {k: v[0] for k, v in rules.CALL_STATUSES.items()}, rules.UNKNOWN_STATUS)


def is_effective(status: str | Column) -> Column:
    return F.coalesce(col_(status).isin(*rules.EFFECTIVE_CODES), F.lit(False))


def is_touch(status: str | Column) -> Column:
    return F.coalesce(col_(status).isin(*rules.TOUCH_CODES), F.lit(False))


def effectiveness_label(status: str | Column) -> Column:
    return F.when(is_effective(status), "Efectivo").otherwise("No efectivo")


def list_campaign(list_id: str | Column) -> Column:
    return lookup(col_(list_id), rules.LIST_CAMPAIGNS, rules.DEFAULT_LIST_CAMPAIGN)


def list_channel(list_id: str | Column) -> Column:
    return (
        F.when(F.coalesce(col_(list_id).isin(*rules.TRANSACTIONAL_LISTS), F.lit(False)), rules.TRANSACTIONAL_CHANNEL)
        .otherwise(rules.INTERCOM_CHANNEL)
    )


def title_product(title: str | Column) -> Column:
    return lookup(col_(title), rules.TITLE_PRODUCTS, rules.UNKNOWN_TITLE)


def customer_segment(customer_type: str | Column) -> Column:
    """`Personas` for customer types 81, 84 and 87; everything else, NULL included, `Negocios`."""
    t = F.trim(col_(customer_type))
    return F.when(F.coalesce(t.isin(*rules.PERSON_CUSTOMER_TYPES), F.lit(False)), "Personas").otherwise("Negocios")


def intake_stage(origin: Column, potential: Column, pre_potential: Column, written_off: Column,
                 refinanced: Column, campaign: Column, initial_stage: Column) -> Column:
    """Stage of an assignment account from its flags, origin and campaign (first rule wins).

    A flag counts only when it is exactly `Y` (or exactly `N` for the refinanced rule);
    120, 150 and 180 merge into `120 - 180`, and a BSCS pre-potential account of the two
    convergent campaigns is `Prepotencial Especial`.
    """
    def flag_stage(position: int) -> Column:
        return lookup(origin, {o: names[position] for o, names in rules.INTAKE_FLAG_STAGES.items()})

    all_no = (potential == "N") & (pre_potential == "N") & (written_off == "N")
    stage = (
        F.when(potential == "Y", flag_stage(0))
        .when(pre_potential == "Y", flag_stage(1))
        .when(written_off == "Y", flag_stage(2))
        .when(all_no & (refinanced == "Y"), F.lit(rules.INTAKE_REFINANCED_STAGE))
        .otherwise(initial_stage)
    )
    merged = F.when(stage.isin(*rules.INTAKE_MERGED_STAGES), F.lit(rules.INTAKE_MERGED_LABEL)).otherwise(stage)
    special = (merged == "Prepotencial") & (origin == "BSCS") & F.coalesce(campaign.isin(*rules.PREPOTENCIAL_SPECIAL_CAMPAIGNS), F.lit(False))
    return F.when(special, F.lit("Prepotencial Especial")).otherwise(merged)
