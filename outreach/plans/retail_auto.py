"""Retail-credit and auto-loan campaign lists.

Both follow the telecom pattern (filter the portfolio, explode phone columns, de-duplicate
with an aggregate) with their own eligibility rules, amounts and layouts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outreach import rules
from outreach.functions import dates as dt
from outreach.functions import money as mn
from outreach.functions import text as tx
from outreach.operators import filters as fl
from outreach.operators.dedup import keep_lowest
from outreach.operators.reshape import pivot_slots, unpivot_contacts
from outreach.plans.campaigns import audience, prepare_telecom
from outreach.spec import DEFAULT_AS_OF, DEFAULT_AUTO_SPEC, CampaignSpec
from outreach.sources.tables import AUTO_PORTFOLIO, RETAIL_PORTFOLIO, read_table


@dataclass(frozen=True)
class RetailSpec:
    """Retail list choices: tier (`Honorarios`, `Brigada`, `Sin clasificar`, or None for all),
    benefit (`Con Descuento`, `Sin Descuento`, or None), phone class, products (`Todos` or
    product, store or age-band names) and inclusive bounds on the fee amount."""

    as_of: datetime = DEFAULT_AS_OF
    tier: str | None = None
    benefit: str | None = None
    line_class: str = "Todas"
    products: tuple[str, ...] = (rules.RETAIL_ALL_PRODUCTS,)
    amount_min: int | None = None
    amount_max: int | None = None

    def with_(self, **changes) -> "RetailSpec":
        return replace(self, **changes)


DEFAULT_RETAIL_SPEC = RetailSpec()

RETAIL_COLUMNS: tuple[str, ...] = (
    "Llave", "Identificacion", "Nombre", "Dias_Mora", "Credito", "Marca", "Franja", "PAGO_REAL",
    "ULTIMO_PERFIL_MES", "Telefono_Bot_1", "Telefono_Bot_2", "Pago_Minimo_a_la_fecha", "HONORARIO_REAL",
    "VALOR_CON_DESCUENTO", "Telefono1", "Telefono2", "ESTADO_INTERMEDIO_BOT", "tipo_pago",
)


def retail_tier(days: Column, ivr: bool) -> Column:
    """Tier by days overdue: Brigada from 366 days; bot lists call 1-365 Honorarios and the
    rest Sin clasificar; IVR lists call 361-365 Sin clasificar and the rest Honorarios."""
    brigada = days >= rules.RETAIL_BRIGADA_FROM
    if ivr:
        return F.when(brigada, "Brigada").when(days.between(361, 365), "Sin clasificar").otherwise("Honorarios")
    return F.when(brigada, "Brigada").when(days.between(1, 365), "Honorarios").otherwise("Sin clasificar")


def retail_eligible(df: DataFrame, spec: RetailSpec, ivr: bool) -> DataFrame:
    """Unpaid credits outside the closed outcomes (and, for IVR, held by the debtor), of the
    chosen products, tier, benefit and fee range."""
    days = F.trim("Dias_Mora")
    days_num = F.when(days.rlike(r"^-?[0-9]{1,9}$"), days.cast("int"))
    rows = df.withColumns({
        "__days": days_num,
        "tier": retail_tier(days_num, ivr),
        "fee": mn.whole_units(mn.parse_amount("HONORARIO_REAL")),
    }).withColumn("benefit", F.when(F.col("tier") == "Brigada", "Con Descuento").otherwise("Sin Descuento"))
    keep = (F.coalesce(F.lower(F.trim("PAGO_REAL")) == rules.RETAIL_UNPAID, F.lit(False))
            & F.coalesce(~F.col("ULTIMO_PERFIL_MES").isin(*rules.RETAIL_EXCLUDED_PROFILES), F.lit(False)))
    if ivr:
        keep = keep & F.coalesce(F.col("ESTADO_INTERMEDIO_BOT") != rules.RETAIL_NOT_HOLDER, F.lit(False)) \
            & fl.unpaid("tipo_pago")
    if rules.RETAIL_ALL_PRODUCTS not in spec.products:
        chosen = [p.strip().upper() for p in spec.products]
        keep = keep & F.coalesce(
            F.upper(F.trim("Credito")).isin(*chosen) | F.upper(F.trim("Marca")).isin(*chosen)
            | F.upper(F.trim("Franja")).isin(*chosen), F.lit(False))
    if spec.tier is not None:
        keep = keep & (F.col("tier") == spec.tier)
    if spec.benefit is not None:
        keep = keep & (F.col("benefit") == spec.benefit)
    keep = keep & fl.amount_between(F.col("fee"), spec.amount_min, spec.amount_max)
    return rows.where(keep)


def _retail(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, RETAIL_PORTFOLIO).select(*RETAIL_COLUMNS)


def retail_bot(spark: SparkSession, base: str, spec: RetailSpec = DEFAULT_RETAIL_SPEC) -> DataFrame:
    """Voice-bot list: each debtor's lowest eligible credit with a valid phone and its distinct
    phones in three slots. The amount is the discounted value from 366 days overdue, else the
    minimum payment."""
    rows = retail_eligible(_retail(spark, base), spec, ivr=False)
    amount = F.when(F.col("__days") >= rules.RETAIL_BRIGADA_FROM, F.col("VALOR_CON_DESCUENTO")) \
        .otherwise(F.col("Pago_Minimo_a_la_fecha"))
    rows = rows.withColumn("amount", amount)
    phones = unpivot_contacts(rows.select("Identificacion", "Llave", *rules.RETAIL_BOT_PHONE_COLUMNS),
                              rules.RETAIL_BOT_PHONE_COLUMNS, "phone",
                              clean=lambda x: fl.phone_class(x, spec.line_class))
    slots = pivot_slots(phones, ["Identificacion", "Llave"], "phone", 3, "slot")
    first = keep_lowest(slots, ["Identificacion"], ["Llave"])
    attrs = keep_lowest(rows.drop(*rules.RETAIL_BOT_PHONE_COLUMNS), ["Identificacion", "Llave"])
    out = first.join(attrs, ["Identificacion", "Llave"])
    return out.select(
        "Llave", "Identificacion",
        F.col("slot1").alias("Telefono 1"), F.col("slot2").alias("Telefono 2"), F.col("slot3").alias("Telefono 3"),
        tx.clean_name("Nombre").alias("Nombre"), F.col("amount").alias("Pago_Min"), "Dias_Mora",
        F.lit(spec.as_of.strftime("%d/%m/%Y")).alias("Fecha"), F.col("Marca").alias("Cuenta"),
        F.col("Credito").alias("Producto"),
    )


def retail_ivr(spark: SparkSession, base: str, spec: RetailSpec = DEFAULT_RETAIL_SPEC) -> DataFrame:
    """IVR list: one row per valid phone of eligible credits (the lowest credit keeps a shared
    phone), with tier, benefit and fee."""
    rows = retail_eligible(_retail(spark, base), spec, ivr=True)
    phones = unpivot_contacts(rows, rules.RETAIL_IVR_PHONE_COLUMNS, "phone", drop_columns=False,
                              clean=lambda x: fl.phone_class(x, spec.line_class))
    best = keep_lowest(phones, ["phone"], ["Llave", "Identificacion"])
    return best.select(
        F.col("Identificacion").alias("VENDOR LEAD CODE"), F.col("Marca").alias("SOURCE ID"),
        F.col("phone").alias("PHONE NUMBER"), F.lit("").alias("TITLE"), F.col("Credito").alias("FIRST NAME"),
        F.lit("").alias("**"), F.col("Franja").alias("LAST NAME"), tx.clean_name("Nombre").alias("NOMBRE"),
        F.col("tier").alias("Tipo de Cliente"), "Dias_Mora", F.col("benefit").alias("Beneficio"),
        F.col("HONORARIO_REAL").alias("Honorarios"),
    )


# ---------------------------------------------------------------- auto loans

AUTO_COLUMNS: tuple[str, ...] = (
    "identificacion", "cuenta", "nombrecompleto", "placa", "rango", "tipo_de_cliente", "deuda_total",
    "dias_de_mora", "estado", "etapa_procesal", "proceso_actual", "mejorperfil_mes", "fecha_castigo",
    "fecha_ingreso", "fechagestion",
) + rules.AUTO_PHONE_COLUMNS


@dataclass(frozen=True)
class AutoSpec:
    """Auto list choices: ranges and client types (None for all, compared after defaults),
    phone class and inclusive bounds on the amount each list tests."""

    as_of: datetime = DEFAULT_AS_OF
    ranges: tuple[str, ...] | None = None
    client_types: tuple[str, ...] | None = None
    line_class: str = "Celular"
    amount_min: int | None = None
    amount_max: int | None = None
    pbx: str = ""

    def with_(self, **changes) -> "AutoSpec":
        return replace(self, **changes)


DEFAULT_AUTO_LIST_SPEC = AutoSpec()


def prepare_auto(df: DataFrame) -> DataFrame:
    """Auto loans with defaults for blank range and client type, the cleaned name, fee, share,
    truncated debt and settlement offer."""
    rango = F.when(tx.is_blank("rango"), F.lit(rules.AUTO_NULL_RANGE)).otherwise(F.col("rango"))
    client = F.when(tx.is_blank("tipo_de_cliente"), F.lit(rules.AUTO_NULL_CLIENT_TYPE)).otherwise(F.col("tipo_de_cliente"))
    rows = df.withColumns({"rango": rango, "tipo_de_cliente": client})
    debt = mn.parse_amount("deuda_total")
    return rows.withColumns({
        "acct": tx.campaign_account("cuenta"),
        "name": tx.clean_name("nombrecompleto"),
        "fee_bp": mn.auto_fee_basis_points(F.col("tipo_de_cliente")),
        "share": mn.auto_payable_share(F.col("rango")),
        "debt": mn.whole_units(debt),
    }).withColumn("offer", mn.settlement_offer(debt, F.col("fee_bp"), F.col("share")))


def auto_eligible(df: DataFrame, spec: AutoSpec, amount_col: str,
                  excluded_profiles: Sequence[str] = rules.AUTO_EXCLUDED_PROFILES) -> DataFrame:
    keep = (F.coalesce(~F.col("mejorperfil_mes").isin(*excluded_profiles), F.lit(False))
            & F.coalesce(~F.col("proceso_actual").isin(*rules.AUTO_EXCLUDED_PROCESSES), F.lit(False))
            & fl.amount_between(F.col(amount_col), spec.amount_min, spec.amount_max))
    if spec.ranges is not None:
        keep = keep & F.col("rango").isin(*spec.ranges)
    if spec.client_types is not None:
        keep = keep & F.col("tipo_de_cliente").isin(*spec.client_types)
    return df.where(keep)


def _auto(spark: SparkSession, base: str) -> DataFrame:
    return prepare_auto(read_table(spark, base, AUTO_PORTFOLIO).select(*AUTO_COLUMNS))


def _auto_phones(rows: DataFrame, line_class: str, key: Sequence[str]) -> DataFrame:
    phones = unpivot_contacts(rows, rules.AUTO_PHONE_COLUMNS, "phone", drop_columns=False,
                              clean=lambda x: fl.phone_class(x, line_class))
    return keep_lowest(phones, list(key), ["acct", "identificacion"])


AUTO_MESSAGES: tuple[str, ...] = (
    "Tienes una oferta para normalizar tu credito de vehiculo. Comunicate con nosotros.",
    "Tu credito de vehiculo presenta mora. Aprovecha las opciones de pago disponibles.",
    "El credito del vehiculo de placa {placa} tiene una oferta de pago vigente.",
    "Evita procesos adicionales sobre tu credito de vehiculo: acuerda tu pago hoy.",
    "Recuerda que puedes pagar tu credito de vehiculo en los canales autorizados.",
    "Gracias por atender este mensaje sobre tu credito de vehiculo.",
)


def auto_sms(spark: SparkSession, base: str, spec: AutoSpec = DEFAULT_AUTO_LIST_SPEC) -> DataFrame:
    """Auto SMS list: one row per (loan, valid mobile) with the settlement offer, its band
    and six messages; the amount bounds test the offer."""
    from outreach.plans.campaign_reports import render_template
    rows = auto_eligible(_auto(spark, base), spec, "offer")
    best = _auto_phones(rows, "Celular", ["acct", "phone"])
    stamps = dt.run_stamps(spec.as_of)
    out = best.select(
        "identificacion", F.col("acct").alias("cuenta"), "fecha_castigo", "rango", "placa", "tipo_de_cliente",
        F.col("offer").alias("deuda_total"), "estado", mn.format_money(F.col("offer")).alias("Form_Moneda"),
        F.col("name").alias("nombrecompleto"),
        mn.band(F.col("offer"), rules.AUTO_BANDS, rules.AUTO_TOP_BAND).alias("Rango_Deuda"),
        F.col("phone").alias("Dato_Contacto"), F.lit("SMS_NORMAL").alias("Canal"),
        stamps["hour"].alias("Hora_Envio"), stamps["hour_minute"].alias("Hora_Real"), stamps["day"].alias("Fecha_Hoy"),
        F.col("debt").alias("DEUDA_REAL"), "dias_de_mora", "mejorperfil_mes",
        (F.col("fee_bp") / 100).alias("Honorarios GM"), F.col("share").alias("Descuento Rango"),
        tx.short_name(F.col("name")).alias("NOMBRE CORTO"),
    )
    return out.withColumns({f"SMS_{i}": render_template(t) for i, t in enumerate(AUTO_MESSAGES, start=1)})


def auto_ivr(spark: SparkSession, base: str, spec: AutoSpec = DEFAULT_AUTO_LIST_SPEC) -> DataFrame:
    """Auto IVR list: one row per valid phone (the lowest loan keeps a shared phone), with the
    offer and greeting name; the amount bounds test the offer."""
    rows = auto_eligible(_auto(spark, base), spec, "offer")
    best = _auto_phones(rows, spec.line_class, ["phone"])
    return best.select(
        F.col("identificacion").alias("VENDOR LEAD CODE"), F.col("cuenta").alias("SOURCE ID"),
        F.col("phone").alias("PHONE NUMBER"), F.col("rango").alias("TITLE"),
        F.col("tipo_de_cliente").alias("FIRST NAME"), F.lit("").alias("**"),
        F.col("fecha_castigo").alias("LAST NAME"), F.col("fecha_ingreso").alias("FECHA_ASIGNACION"),
        F.col("fechagestion").alias("FECHA_CONTACTO"), F.col("offer").alias("MONTO_INICIAL"),
        F.col("debt").alias("DEUDA_REAL"), F.col("estado").alias("ESTADO"),
        F.col("dias_de_mora").alias("DIAS DE MORA"), tx.short_name(F.col("name")).alias("NOMBRE"),
        (F.col("fee_bp") / 100).alias("Honorarios GM"), F.col("share").alias("Descuento Rango"),
        F.when(F.col("phone").cast("long") < F.lit(rules.DIALER_MOBILE_BELOW), "Celular").otherwise("Fijo")
        .alias("Tipo de Linea"),
    )


def auto_bot(spark: SparkSession, base: str, spec: AutoSpec = DEFAULT_AUTO_LIST_SPEC) -> DataFrame:
    """Auto voice-bot lists, one row per (loan, phone): `list` is `saldo_insoluto` for the
    outstanding-balance range and `otros` for the rest. Amounts are the unadjusted debt."""
    rows = auto_eligible(_auto(spark, base), spec, "debt")
    best = _auto_phones(rows, spec.line_class, ["acct", "phone"])
    outstanding = F.upper(F.trim("rango")) == rules.AUTO_OUTSTANDING_RANGE
    return best.select(
        F.when(outstanding, "saldo_insoluto").otherwise("otros").alias("list"),
        F.col("rango").alias("NOMBRE CAMPANA"), F.col("identificacion").alias("IDENTIFICACION"),
        F.col("name").alias("NOMBRE COMPLETO"), F.lit("").alias("APELLIDO COMPLETO"),
        F.col("phone").alias("CELULAR"), F.col("debt").alias("MONTO"),
        F.when(outstanding, F.lit(rules.AUTO_OUTSTANDING_RANGE)).otherwise(F.col("tipo_de_cliente")).alias("PROCESO"),
        F.col("debt").alias("VALOR ADEUDADO"), F.col("placa").alias("PLACA"),
        F.when(~outstanding, F.col("fecha_castigo")).alias("FECHA CASTIGO"), F.lit(spec.pbx).alias("PBX"),
        "dias_de_mora", "mejorperfil_mes", F.col("fee_bp").alias("Honorarios GM"),
        F.col("share").alias("Descuento Rango"),
    )


AUTO_EMAIL_COLUMNS = AUTO_COLUMNS + ("email1", "cuenta2", "marca", "origen", "Mod_init_cta", "descuento",
                                     "referencia", "fecha_vencimiento", "tipo_pago")


def auto_email(spark: SparkSession, base: str, spec: CampaignSpec = DEFAULT_AUTO_SPEC,
               extra: tuple[str, ...] = ()) -> DataFrame:
    """Auto email list: one row per eligible loan and usable email cell, with the auto
    exclusion lists applied (a wrong phone does not stop an email). The prepared columns named
    in `extra` come at its end."""
    raw = read_table(spark, base, AUTO_PORTFOLIO).select(*AUTO_EMAIL_COLUMNS)
    with_missing = raw.withColumns({c: F.lit(None).cast("string") for c in (
        "marca_refinanciado", "ciudad", "fechagestion_contactodirecto", "fecha_asignacion", "fechapromesa",
        "customer_type_id", "plan", "fijo1", "fijo2", "fijo3", "min") if c not in raw.columns})
    prepared = prepare_telecom(with_missing, restage=False)
    keep = (audience(prepared, spec)
            & F.coalesce(~F.col("proceso_actual").isin(*rules.AUTO_EXCLUDED_PROCESSES), F.lit(False))
            & F.coalesce(~F.col("mejorperfil_mes").isin(*rules.AUTO_EMAIL_EXCLUDED_PROFILES), F.lit(False)))
    order = ["acct", "identificacion"] + [c for c in AUTO_EMAIL_COLUMNS if c != "identificacion"]
    rows = prepared.where(keep).withColumn("email", fl.usable_email("email1")).where(F.col("email").isNotNull())
    best = keep_lowest(rows, ["acct_next", "email"], order)
    return best.select(
        fl.email_channel(F.col("email")).alias("Canal"), F.col("email").alias("Dato_Contacto"),
        F.col("discount").alias("descuento"), "rango", "tipo_de_cliente",
        mn.format_money(F.col("net_units")).alias("Form_Moneda"), F.col("name").alias("Nombre_Completo"),
        F.col("reference").alias("Referencia"), F.col("acct_next").alias("Cuenta"),
        F.lit("1").alias("A"), F.lit("CONTEO").alias("B"), F.lit("FORMULA").alias("C"), *extra,
    )


def auto_offer_summary(spark: SparkSession, base: str) -> DataFrame:
    """Loans, truncated debt, offers and top-band offers by range and client type."""
    raw = read_table(spark, base, AUTO_PORTFOLIO).select(*AUTO_COLUMNS).withColumn("acct", tx.campaign_account("cuenta"))
    # The copy is chosen by its values as delivered, before blank ones get their defaults.
    loans = prepare_auto(keep_lowest(raw, ["acct"], ["identificacion"] + [c for c in AUTO_COLUMNS if c != "identificacion"]))
    top = F.col("offer") > F.lit(rules.AUTO_BANDS[-1][0])
    return loans.groupBy("rango", "tipo_de_cliente").agg(
        F.count(F.lit(1)).alias("loans"),
        F.coalesce(F.sum("debt"), F.lit(0)).cast("long").alias("debt_total"),
        F.coalesce(F.sum("offer"), F.lit(0)).cast("long").alias("offer_total"),
        F.count_if(F.coalesce(top, F.lit(False))).alias("band_top"),
    )
