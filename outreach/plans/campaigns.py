"""Telecom campaign lists: SMS, email, IVR, voice bots, dialer, phone matrix.

Every list starts from the same prepared account frame (`prepare_telecom`): the portfolio
is read once, each row gets its typed and cleaned account columns, and the audience
filters run before the contact columns are exploded. A list is then one explode, one
filter on the phone class and one aggregate-based de-duplication: one scan, one shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outreach import rules
from outreach.functions import dates as dt
from outreach.functions import labels as lb
from outreach.functions import money as mn
from outreach.functions import phones as ph
from outreach.functions import text as tx
from outreach.operators import filters as fl
from outreach.operators.dedup import keep_lowest
from outreach.operators.reshape import chunk_slots, list_by_key, pivot_slots, unpivot_contacts
from outreach.sources.tables import TELECOM_PORTFOLIO, read_table
from outreach.spec import (
    DEFAULT_DIALER_SPEC,
    DEFAULT_IVR_SPEC,
    DEFAULT_SPEC,
    CampaignSpec,
)

# Columns of the raw telecom portfolio, in file order; they break ties between copies.
PORTFOLIO_COLUMNS: tuple[str, ...] = (
    "identificacion", "nombrecompleto", "cuenta", "cuenta2", "marca", "origen", "Mod_init_cta",
    "descuento", "marca_refinanciado", "tipo_pago", "ciudad", "referencia", "fecha_vencimiento",
    "fechagestion_contactodirecto", "fecha_asignacion", "fechapromesa", "customer_type_id",
    "mejorperfil_mes", "plan",
) + rules.TELECOM_PHONE_COLUMNS + ("email1",)


def raw_tiebreak(columns=PORTFOLIO_COLUMNS) -> list[str]:
    """Tie-break order among copies of an account: debtor, then the other raw columns."""
    return ["identificacion"] + [c for c in columns if c != "identificacion"]


def prepare_telecom(portfolio: DataFrame, restage: bool = True) -> DataFrame:
    """Add the typed account columns every telecom job reads.

    acct / acct_next: account ids without dashes. origin: upper-cased code. stage: lower-cased
    stage, REFINANCIADO accounts restaged as `potencial a castigar` when `restage`. marca2:
    `Apple Manual` for manually assigned accounts, else the stage. discount: no-discount tokens
    written as `0`. gross / net: exact decimals truncated to whole units. reference: the
    account for RR, else `referencia`. name: the standard name. last_contact: date of the
    last direct contact, `2000-04-30` when there was none.
    """
    refinanced = F.coalesce(F.upper(F.trim("marca_refinanciado")) == "REFINANCIADO", F.lit(False))
    raw_stage = F.lower(F.trim("marca"))
    stage = F.when(refinanced, F.lit(rules.REFINANCED_STAGE)).otherwise(raw_stage) if restage else raw_stage
    gross = mn.parse_amount("Mod_init_cta")
    pct = mn.discount_percent("descuento")
    acct = tx.campaign_account("cuenta")
    origin = lb.origin_code("origen")
    blank_pay = tx.is_blank("tipo_pago")
    last_contact = F.coalesce(dt.leading_iso_date("fechagestion_contactodirecto"),
                              F.lit(rules.LAST_CONTACT_DEFAULT).cast("date"))
    out = portfolio.withColumns({
        "acct": acct,
        "acct_next": tx.campaign_account("cuenta2"),
        "origin": origin,
        "stage": stage,
        "discount": mn.normalized_discount("descuento"),
        "discount_pct": pct,
        "no_discount": mn.is_no_discount("descuento"),
        "pay_type": F.when(blank_pay, F.lit("Sin Pago")).otherwise(F.col("tipo_pago")),
        "unpaid": fl.unpaid("tipo_pago"),
        "gross_units": mn.whole_units(gross),
        "net_units": mn.net_amount(gross, pct),
        "due_date": dt.parse_date("fecha_vencimiento"),
        "reference": F.when(origin == "RR", acct).otherwise(F.col("referencia")),
        "name": tx.clean_name("nombrecompleto"),
        "last_contact": last_contact,
    })
    return out.withColumn(
        "marca2",
        F.when(F.coalesce(F.trim("ciudad") == rules.APPLE_MANUAL_CITY, F.lit(False)),
               F.lit(rules.APPLE_MANUAL_LABEL)).otherwise(F.col("stage")),
    )


def audience(df: DataFrame, spec: CampaignSpec, amount_col: str = "gross_units") -> Column:
    """The campaign audience predicate: stage and origin, unpaid, due date, payment reference,
    amount bounds on `amount_col` and discount class."""
    return (
        fl.stage_origin(F.col("stage"), F.col("origin"), spec.stage_set(), spec.origin_set())
        & F.col("unpaid")
        & fl.due_date_in(F.col("due_date"), spec.due_dates)
        & fl.has_reference(F.col("reference"))
        & fl.amount_between(F.col(amount_col), spec.amount_min, spec.amount_max)
        & fl.discount_class(F.col("no_discount"), spec.discount_class)
    )


def read_prepared(spark: SparkSession, base: str, restage: bool = True) -> DataFrame:
    """The telecom portfolio with its prepared account columns."""
    return prepare_telecom(read_table(spark, base, TELECOM_PORTFOLIO).select(*PORTFOLIO_COLUMNS), restage=restage)


def telecom_audience(spark: SparkSession, base: str, spec: CampaignSpec, amount_col: str = "gross_units",
                     restage: bool = True) -> DataFrame:
    """Prepared portfolio rows that pass the campaign audience."""
    prepared = read_prepared(spark, base, restage)
    return prepared.where(audience(prepared, spec, amount_col))


def explode_phones(df: DataFrame, columns, line_class: str, mobile=rules.CAMPAIGN_MOBILE,
                   landline=rules.CAMPAIGN_LANDLINE, value_name: str = "phone") -> DataFrame:
    """One row per valid phone cell of the wanted class; invalid cells never become rows."""
    return unpivot_contacts(
        df, columns, value_name=value_name, drop_columns=False,
        clean=lambda x: fl.phone_class(x, line_class, mobile, landline),
    )


# ---------------------------------------------------------------- SMS


SMS_COLUMNS: tuple[str, ...] = (
    "Identificacion", "Cuenta_Next", "Cuenta", "Fecha_Asignacion", "Edad_Mora", "CRM", "Saldo_Asignado",
    "Segmento", "Form_Moneda", "Nombre_Completo", "Rango", "Referencia", "Dato_Contacto", "Hora_Envio",
    "Hora_Real", "Fecha_Envio", "marca2", "DCTO", "DEUDA_REAL", "FLP", "PRODUCTO", "fechapromesa",
    "TIPO_PAGO", "MEJOR PERFIL", "DIAS DE MORA", "NOMBRE CORTO",
)


def one_row_per_phone(accounts: DataFrame, columns: Sequence[str], line_class: str) -> DataFrame:
    """One row per (account, valid phone), from the account's lowest row with that phone.

    Accounts are placed by their number before their phones become rows. The de-duplication
    finds them in place, so each account row is shuffled once and not once per phone. A
    portfolio lists an account in a few rows at most.
    """
    phones = explode_phones(accounts.repartition("acct"), columns, line_class)
    return keep_lowest(phones, ["acct", "phone"], raw_tiebreak())


def sms_rows_from(prepared: DataFrame, spec: CampaignSpec) -> DataFrame:
    """Audience rows exploded to valid mobiles, one per (account, mobile), before layout."""
    return one_row_per_phone(prepared.where(audience(prepared, spec)), rules.TELECOM_PHONE_COLUMNS, "Celular")


def sms_rows(spark: SparkSession, base: str, spec: CampaignSpec = DEFAULT_SPEC) -> DataFrame:
    return sms_rows_from(read_prepared(spark, base), spec)


def sms_layout(rows: DataFrame, spec: CampaignSpec) -> DataFrame:
    stamps = dt.run_stamps(spec.as_of)
    return rows.select(
        F.col("identificacion").alias("Identificacion"),
        F.col("acct").alias("Cuenta_Next"),
        F.col("acct_next").alias("Cuenta"),
        F.col("fecha_asignacion").alias("Fecha_Asignacion"),
        F.col("stage").alias("Edad_Mora"),
        F.col("origin").alias("CRM"),
        F.col("net_units").alias("Saldo_Asignado"),
        F.col("customer_type_id").alias("Segmento"),
        mn.format_money(F.col("net_units")).alias("Form_Moneda"),
        F.col("name").alias("Nombre_Completo"),
        mn.band(F.col("net_units")).alias("Rango"),
        F.col("reference").alias("Referencia"),
        F.col("phone").alias("Dato_Contacto"),
        stamps["hour"].alias("Hora_Envio"),
        stamps["hour_minute"].alias("Hora_Real"),
        stamps["day"].alias("Fecha_Envio"),
        F.col("marca2"),
        F.col("discount").alias("DCTO"),
        F.col("gross_units").alias("DEUDA_REAL"),
        F.col("due_date").cast("string").alias("FLP"),
        lb.product_label(F.col("origin")).alias("PRODUCTO"),
        F.col("fechapromesa"),
        F.col("pay_type").alias("TIPO_PAGO"),
        F.col("mejorperfil_mes").alias("MEJOR PERFIL"),
        dt.days_between(dt.as_of_date(spec.as_of), F.col("due_date")).alias("DIAS DE MORA"),
        tx.short_name(F.col("name")).alias("NOMBRE CORTO"),
    )


def telecom_sms(spark: SparkSession, base: str, spec: CampaignSpec = DEFAULT_SPEC) -> DataFrame:
    """SMS list: one row per (account, valid mobile) of the campaign audience.

    Carries the net amount (gross less discount, whole units) as number, as message text and
    as amount band, the greeting name and the run's send stamps.
    """
    return sms_layout(sms_rows(spark, base, spec), spec)


# ---------------------------------------------------------------- email

EMAIL_COLUMNS: tuple[str, ...] = (
    "Canal", "Dato_Contacto", "descuento", "Edad_Mora", "CRM", "Form_Moneda", "Nombre_Completo",
    "Referencia", "Cuenta", "marca2", "B", "C",
)


def email_rows(prepared_audience: DataFrame) -> DataFrame:
    rows = prepared_audience.withColumn("email", fl.usable_email("email1")).where(F.col("email").isNotNull())
    return keep_lowest(rows, ["acct_next", "email"], ["acct"] + raw_tiebreak())


def telecom_email(spark: SparkSession, base: str, spec: CampaignSpec = DEFAULT_SPEC) -> DataFrame:
    """Email list: one row per (next-system account, usable email cell) of the audience.

    The whole cell is kept; `Canal` says whether it holds one address (EMAIL) or several
    that the sender must split (DELIMITAR).
    """
    return email_list_from(read_prepared(spark, base), spec)


def email_list_from(prepared: DataFrame, spec: CampaignSpec, extra: tuple[str, ...] = ()) -> DataFrame:
    """The email list of prepared accounts, with the prepared columns named in `extra` at its end."""
    rows = email_rows(prepared.where(audience(prepared, spec)))
    return rows.select(
        fl.email_channel(F.col("email")).alias("Canal"),
        F.col("email").alias("Dato_Contacto"),
        F.col("discount").alias("descuento"),
        F.col("stage").alias("Edad_Mora"),
        lb.product_label(F.col("origin")).alias("CRM"),
        mn.format_money(F.col("net_units")).alias("Form_Moneda"),
        F.col("name").alias("Nombre_Completo"),
        F.col("reference").alias("Referencia"),
        F.col("acct_next").alias("Cuenta"),
        F.col("marca2"),
        F.lit("CONTEO").alias("B"),
        F.lit("FORMULA").alias("C"),
        *extra,
    )


# ---------------------------------------------------------------- IVR and dialer


def ivr_rows(spark: SparkSession, base: str, spec: CampaignSpec, restage: bool = True) -> DataFrame:
    return ivr_rows_from(read_prepared(spark, base, restage), spec)


def ivr_rows_from(prepared: DataFrame, spec: CampaignSpec) -> DataFrame:
    """Audience rows not contacted on the run day, one per valid phone across all accounts
    (the lowest account keeps a phone shared by several)."""
    rows = prepared.where(audience(prepared, spec))
    rows = rows.where(fl.not_contacted_on(F.col("last_contact"), dt.as_of_date(spec.as_of)))
    phones = explode_phones(rows, rules.TELECOM_PHONE_COLUMNS, spec.line_class)
    return keep_lowest(phones, ["phone"], ["acct"] + raw_tiebreak())


def telecom_ivr(spark: SparkSession, base: str, spec: CampaignSpec = DEFAULT_IVR_SPEC) -> DataFrame:
    """IVR list: one row per phone across all accounts, skipping accounts reached today.

    Account ids keep their dashes, as the dialer matches them to the portfolio file.
    """
    return ivr_list_from(read_prepared(spark, base), spec)


def ivr_list_from(prepared: DataFrame, spec: CampaignSpec) -> DataFrame:
    rows = ivr_rows_from(prepared, spec)
    return rows.select(
        F.col("identificacion").alias("VENDOR LEAD CODE"),
        F.col("cuenta").alias("SOURCE ID"),
        F.col("phone").alias("PHONE NUMBER"),
        F.col("origin").alias("TITLE"),
        F.col("stage").alias("FIRST NAME"),
        F.lit("").alias("**"),
        F.col("due_date").cast("string").alias("LAST NAME"),
        F.col("fecha_asignacion").alias("FECHA_ASIGNACION"),
        F.col("last_contact").cast("string").alias("FECHA_CONTACTO"),
        F.col("net_units").alias("MONTO_INICIAL"),
        F.col("marca2"),
        F.col("discount").alias("DESCUENTO"),
        F.col("pay_type").alias("tipo_pago"),
        dt.days_between(dt.as_of_date(spec.as_of), F.col("due_date")).alias("DIAS DE MORA"),
        tx.short_name(F.col("name")).alias("NOMBRE"),
        ph.dialer_line_type(F.col("phone")).alias("Tipo de Linea"),
    )


def telecom_dialer(spark: SparkSession, base: str, spec: CampaignSpec = DEFAULT_DIALER_SPEC,
                   extra: tuple[str, ...] = ()) -> DataFrame:
    """Predictive-dialer list: one row per phone for the chosen due dates.

    Like the IVR list but without restaging refinanced accounts and without amounts in the
    output; empty filler columns keep the dialer's upload layout. The prepared columns named in
    `extra` come at its end.
    """
    rows = ivr_rows(spark, base, spec, restage=False)
    return rows.select(
        F.col("phone").alias("Telefono 1"),
        F.lit("").alias("Telefono 2"),
        F.lit("").alias("Telefono 3"),
        F.lit("").alias("**"),
        F.col("identificacion").alias("Documento"),
        F.col("origin").alias("CRM Origen"),
        F.lit("").alias("**2"),
        F.col("cuenta").alias("Cuenta"),
        F.col("stage").alias("Marca"),
        dt.days_between(dt.as_of_date(spec.as_of), F.col("due_date")).alias("DIAS DE MORA"),
        F.col("discount").alias("DESCUENTO"),
        ph.dialer_line_type(F.col("phone")).alias("Tipo de Linea"),
        *extra,
    )


# ---------------------------------------------------------------- voice bots


def bot_single_rows(prepared: DataFrame, spec: CampaignSpec) -> DataFrame:
    return one_row_per_phone(prepared.where(audience(prepared, spec, "net_units")), rules.TELECOM_BOT_PHONE_COLUMNS,
                             spec.line_class)


def telecom_bot_single(spark: SparkSession, base: str, spec: CampaignSpec = DEFAULT_IVR_SPEC) -> DataFrame:
    """Voice-bot list: one row per (account, phone); the amount bounds test the net amount."""
    return bot_single_list_from(read_prepared(spark, base), spec)


def bot_single_list_from(prepared: DataFrame, spec: CampaignSpec) -> DataFrame:
    rows = bot_single_rows(prepared, spec)
    return rows.select(
        F.col("stage").alias("NOMBRE CAMPANA"),
        F.col("identificacion").alias("IDENTIFICACION"),
        F.col("name").alias("NOMBRE COMPLETO"),
        F.lit("").alias("APELLIDO COMPLETO"),
        F.col("phone").alias("CELULAR"),
        F.col("net_units").alias("MONTO"),
        lb.bot_product_label(F.col("origin")).alias("MARCA"),
        lb.service_action(F.col("origin")).alias("ESTADO"),
        dt.days_between(dt.as_of_date(spec.as_of), F.col("due_date")).alias("DIAS MORA"),
        lb.routing_code(F.col("origin")).alias("CAJA"),
        F.col("acct").alias("cuenta"),
        F.col("acct_next").alias("CUENTA_NEXT"),
        F.col("discount").alias("DCTO_"),
        F.col("due_date").cast("string").alias("FLP"),
        F.col("origin").alias("Producto_"),
        F.col("mejorperfil_mes").alias("Mejor Gestion"),
    )


def telecom_bot_triples(spark: SparkSession, base: str, spec: CampaignSpec = DEFAULT_IVR_SPEC) -> DataFrame:
    """Voice-bot list by debtor: the debtor's lowest eligible account with a valid phone,
    its distinct phones in ascending order (mobiles before landlines), up to nine, three
    per row."""
    rows = telecom_audience(spark, base, spec, amount_col="net_units")
    attrs = keep_lowest(rows.drop(*rules.TELECOM_BOT_PHONE_COLUMNS, "min", "email1"),
                        ["identificacion", "acct"], raw_tiebreak([c for c in PORTFOLIO_COLUMNS
                                                                  if c not in rules.TELECOM_PHONE_COLUMNS
                                                                  and c != "email1"]))
    phones = explode_phones(rows.select("identificacion", "acct", *rules.TELECOM_BOT_PHONE_COLUMNS),
                            rules.TELECOM_BOT_PHONE_COLUMNS, spec.line_class).select("identificacion", "acct", "phone")
    slots = pivot_slots(phones, ["identificacion", "acct"], "phone", 9, "p")
    # The lowest account per debtor among accounts that have a phone.
    first = keep_lowest(slots, ["identificacion"], ["acct"])
    joined = first.join(attrs, ["identificacion", "acct"], "inner")
    chunks = chunk_slots(joined, [f"p{i}" for i in range(1, 10)], 3,
                         ["phone_number", "phone_number_2", "phone_number_3"])
    chunks = chunks.where(F.length("phone_number") > 5)
    return chunks.select(
        "identificacion", "phone_number", "phone_number_2", "phone_number_3",
        F.col("name").alias("full_name"),
        F.col("net_units").alias("saldo"),
        F.col("due_date").cast("string").alias("fecha_pago"),
        F.col("acct").alias("CUENTA"),
        lb.bot_product_label(F.col("origin")).alias("PRODUCTO"),
        F.col("stage").alias("Edad_Mora"),
        F.col("discount").alias("DCTO"),
        F.col("acct_next").alias("CUENTA_NEXT"),
        F.col("mejorperfil_mes").alias("Mejor Gestion"),
    )


# ---------------------------------------------------------------- phone matrix and accounts


def phone_matrix(spark: SparkSession, base: str) -> DataFrame:
    """One row per account not written off: its first 13 distinct valid phones ascending,
    the net amount and how many mobiles and landlines it has.

    Accounts without any valid phone are absent. `contactability` codes each slot as 1
    mobile, 2 landline, 3 empty; sorting on it puts the most reachable accounts first.
    """
    prepared = prepare_telecom(read_table(spark, base, TELECOM_PORTFOLIO).select(*PORTFOLIO_COLUMNS))
    live = prepared.where(F.coalesce(F.col("stage") != rules.WRITTEN_OFF_STAGE, F.lit(True)))
    # `referencia` is the last raw column in use: copies that differ only past it give the same row. Columns
    # are prepared anew for the rows kept, so that the sort behind the de-duplication carries raw ones alone.
    used = PORTFOLIO_COLUMNS[:PORTFOLIO_COLUMNS.index("referencia") + 1]
    lowest = keep_lowest(live.select("acct", *used), ["acct"], raw_tiebreak(used))
    attrs = prepare_telecom(lowest.withColumns({c: F.lit(None).cast("string") for c in PORTFOLIO_COLUMNS if c not in used}))
    phones = explode_phones(live.select("acct", *rules.TELECOM_PHONE_COLUMNS), rules.TELECOM_PHONE_COLUMNS,
                            "Todas", rules.CAMPAIGN_MOBILE, rules.MATRIX_LANDLINE).select("acct", "phone")
    slots = pivot_slots(phones, ["acct"], "phone", 13, "phone")
    out = slots.join(attrs, "acct", "inner")
    slot_cols = [F.col(f"phone{i}") for i in range(1, 14)]
    nums = F.array(*[F.when(c != "", c.cast("long")) for c in slot_cols])
    n_mobile = F.size(F.filter(nums, lambda x: x.between(*rules.MATRIX_COUNT_MOBILE)))
    n_land = F.size(F.filter(nums, lambda x: x.between(*rules.MATRIX_COUNT_LANDLINE)))
    code = F.concat(*[
        F.when(c == "", "3").when(c.cast("long").between(*rules.MATRIX_COUNT_MOBILE), "1").otherwise("2")
        for c in slot_cols
    ])
    return out.select(
        "identificacion",
        F.col("acct").alias("cuenta"),
        F.col("acct_next").alias("cuenta2"),
        *[f"phone{i}" for i in range(1, 14)],
        F.col("stage").alias("marca"),
        "marca2",
        F.col("origin").alias("origen"),
        F.col("net_units").alias("Mod_init_cta"),
        F.col("name").alias("nombrecompleto"),
        "referencia",
        F.col("discount").alias("descuento"),
        F.when(n_mobile > 0, "SI TIENE").otherwise("NO TIENE").alias("MOVIL"),
        n_mobile.cast("long").alias("No.Movil"),
        F.when(n_land > 0, "SI TIENE").otherwise("NO TIENE").alias("FIJO"),
        n_land.cast("long").alias("No.Fijo"),
        code.alias("contactability"),
    )


ACCOUNTS_PER_DEBTOR_STAGES: tuple[str, ...] = ("30", "potencial", "prechurn", "castigo")


def accounts_per_debtor(spark: SparkSession, base: str,
                        stages: tuple[str, ...] = ACCOUNTS_PER_DEBTOR_STAGES) -> DataFrame:
    """Each debtor's distinct accounts in the given stages, sorted and joined with `;`."""
    rows = read_table(spark, base, TELECOM_PORTFOLIO).select("identificacion", "cuenta", "marca")
    rows = rows.where(F.lower(F.trim("marca")).isin(*stages)).withColumn("acct", tx.campaign_account("cuenta"))
    listed = list_by_key(rows, "identificacion", "acct", "Cuentas")
    return listed.select(F.col("identificacion").alias("Identificacion"), "Cuentas")
