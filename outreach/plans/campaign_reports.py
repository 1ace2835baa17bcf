"""Jobs around a telecom campaign: rendered messages, a preview grid, monitoring seeds,
a hold-out control group, an exclusion audit, skip-tracing candidates and the daily run."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from outreach import rules
from outreach.functions import text as tx
from outreach.operators import filters as fl
from outreach.operators.dedup import keep_lowest
from outreach.plans import campaigns as cp
from outreach.plans.campaigns import audience, prepare_telecom, raw_tiebreak
from outreach.plans.portfolio import mobile_array, read_portfolio
from outreach.session import checkpoint_root
from outreach.sources.delimited import AS_GIVEN, replace_folder
from outreach.spec import DEFAULT_IVR_SPEC, DEFAULT_SPEC, CampaignSpec

# ---------------------------------------------------------------- messages

# Message wordings SMS_1..SMS_21. `{P}` is the product phrase: " de su servicio {PRODUCTO}"
# for BSCS, RR and SGA accounts and nothing for other origins. `__WHATSAPP__` is left for the
# sending platform to fill in.
MESSAGE_TEMPLATES: tuple[str, ...] = (
    "Hola {NOMBRE CORTO}, tu cuenta{P} tiene un saldo de {Form_Moneda}. Paga con la referencia {Referencia}.",
    "{NOMBRE CORTO}, recuerda ponerte al dia{P}: saldo {Form_Moneda}, referencia {Referencia}.",
    "Tu obligacion{P} esta pendiente por {Form_Moneda}. Referencia de pago {Referencia}.",
    "{NOMBRE CORTO}, evita la suspension{P}. Paga {Form_Moneda} con la referencia {Referencia}.",
    "Tienes un saldo vencido{P} de {Form_Moneda}. Usa la referencia {Referencia} para pagar.",
    "{NOMBRE CORTO}, queremos ayudarte con tu deuda{P} de {Form_Moneda}. Referencia {Referencia}.",
    "Ultimo aviso{P}: saldo {Form_Moneda}. Paga hoy con la referencia {Referencia}.",
    "{NOMBRE CORTO}, tu pago{P} de {Form_Moneda} sigue pendiente. Referencia {Referencia}.",
    "Normaliza tu cuenta{P}. Saldo {Form_Moneda}, referencia {Referencia}. Escribenos a __WHATSAPP__.",
    "{NOMBRE CORTO}, aun puedes pagar tu saldo{P} de {Form_Moneda} con la referencia {Referencia}.",
    "{NOMBRE CORTO}, tienes un descuento de {DCTO} en tu deuda{P} hasta el {Fecha_Envio}. Paga {Form_Moneda}, referencia {Referencia}.",
    "Tu cuenta{P} registra mora por {Form_Moneda}. Referencia {Referencia}.",
    "{NOMBRE CORTO}, paga {Form_Moneda} y sigue disfrutando tu servicio{P}. Referencia {Referencia}.",
    "Te recordamos tu saldo{P}: {Form_Moneda}. Referencia de pago {Referencia}.",
    "{NOMBRE CORTO}, acuerda tu pago{P} de {Form_Moneda} en __WHATSAPP__. Referencia {Referencia}.",
    "Saldo pendiente{P}: {Form_Moneda}. Paga con la referencia {Referencia} en cualquier punto autorizado.",
    "{NOMBRE CORTO}, tu referencia de pago{P} es {Referencia} y tu saldo {Form_Moneda}.",
    "Evita reportes: cancela {Form_Moneda}{P} con la referencia {Referencia}.",
    "{NOMBRE CORTO}, tu saldo{P} es {Form_Moneda}. Paga en linea con la referencia {Referencia}.",
    "Aviso de cobro{P}: {Form_Moneda} por pagar, referencia {Referencia}.",
    "{NOMBRE CORTO}, gracias por tu atencion. Saldo{P} {Form_Moneda}, referencia {Referencia}.",
)
PRODUCT_PHRASE = " de su servicio {PRODUCTO}"
PRODUCT_ORIGINS: tuple[str, ...] = ("BSCS", "RR", "SGA")
_PLACEHOLDER = re.compile(r"\{([^{}]+)\}")


def render_template(template: str, values: dict[str, Column] | None = None) -> Column:
    """A message column: literal text with `{column}` placeholders; any NULL value gives NULL.

    `values` replaces the columns of some placeholders."""
    pieces: list[Column] = []
    pos = 0
    for m in _PLACEHOLDER.finditer(template):
        if m.start() > pos:
            pieces.append(F.lit(template[pos:m.start()]))
        pieces.append((values or {}).get(m.group(1), F.col(f"`{m.group(1)}`")).cast("string"))
        pos = m.end()
    if pos < len(template):
        pieces.append(F.lit(template[pos:]))
    return F.concat(*pieces)


def render_messages(sms_list: DataFrame, templates: Sequence[str] = MESSAGE_TEMPLATES,
                    origin_col: str = "CRM") -> DataFrame:
    """Add `SMS_0` (empty) and one rendered column per template, worded by origin family.

    People with a one-word name have no greeting name; they are greeted by that word."""
    values = {"NOMBRE CORTO": F.coalesce("NOMBRE CORTO", "Nombre_Completo")} if "Nombre_Completo" in sms_list.columns else {}
    family = F.coalesce(F.col(origin_col).isin(*PRODUCT_ORIGINS), F.lit(False))
    cols = {"SMS_0": F.lit("")}
    for i, template in enumerate(templates, start=1):
        with_product = render_template(template.replace("{P}", PRODUCT_PHRASE), values)
        without = render_template(template.replace("{P}", ""), values)
        cols[f"SMS_{i}"] = F.when(family, with_product).otherwise(without)
    return sms_list.withColumns(cols)


def telecom_sms_messages(spark: SparkSession, base: str, spec: CampaignSpec = DEFAULT_SPEC) -> DataFrame:
    """The SMS list plus 22 message columns for the sending platform."""
    return render_messages(cp.telecom_sms(spark, base, spec))


# ---------------------------------------------------------------- preview


#: Accounts in `otros` are counted where they occur but have no fixed row.
PREVIEW_STAGES: tuple[str, ...] = tuple(s for s in rules.ALL_STAGES if s != "otros")


def campaign_preview_from(campaign: DataFrame, stages: Sequence[str] = PREVIEW_STAGES,
                          origins: Sequence[str] = rules.ORIGINS) -> DataFrame:
    """Distinct accounts, their gross debt and contact rows of an SMS list on a stage x origin grid.

    An account counts once, in the cell and with the debt of its row with the lowest contact.
    Every (stage, origin) of the grid appears, zero-filled; other pairs present get their own
    rows; `Total` rows per stage, per origin and overall are sums of the cells.
    """
    per_account = campaign.groupBy("Cuenta_Next", F.col("Edad_Mora").alias("stage"), F.col("CRM").alias("origin")).agg(
        F.count(F.lit(1)).alias("rows"), F.min(F.struct("Dato_Contacto", "DEUDA_REAL")).alias("lowest"))
    first = F.row_number().over(Window.partitionBy("Cuenta_Next").orderBy("lowest")) == 1
    cells = per_account.withColumn("first", first).groupBy("stage", "origin").agg(
        F.count_if("first").alias("accounts"),
        F.coalesce(F.sum(F.when(F.col("first"), F.col("lowest.DEUDA_REAL"))), F.lit(0)).alias("gross_debt"),
        F.sum("rows").alias("contact_rows"))
    grid_schema = StructType([StructField("stage", StringType()), StructField("origin", StringType())])
    grid = campaign.sparkSession.createDataFrame([(s, o) for s in stages for o in origins], grid_schema)
    full = grid.join(cells, (grid.stage.eqNullSafe(cells.stage)) & (grid.origin.eqNullSafe(cells.origin)), "full") \
        .select(F.coalesce(grid.stage, cells.stage).alias("stage"), F.coalesce(grid.origin, cells.origin).alias("origin"),
                F.coalesce("accounts", F.lit(0)).alias("accounts"), F.coalesce("gross_debt", F.lit(0)).alias("gross_debt"),
                F.coalesce("contact_rows", F.lit(0)).alias("contact_rows"))
    totals = full.cube("stage", "origin").agg(
        F.sum("accounts").alias("accounts"), F.sum("gross_debt").alias("gross_debt"),
        F.sum("contact_rows").alias("contact_rows"), F.grouping_id().alias("__g"))
    return totals.select(
        F.when(F.col("__g").bitwiseAND(2) > 0, F.lit("Total")).otherwise(F.col("stage")).alias("stage"),
        F.when(F.col("__g").bitwiseAND(1) > 0, F.lit("Total")).otherwise(F.col("origin")).alias("origin"),
        F.col("accounts").cast("long"), F.col("gross_debt").cast("long"), F.col("contact_rows").cast("long"))


def campaign_preview(spark: SparkSession, base: str, spec: CampaignSpec = DEFAULT_SPEC) -> DataFrame:
    """Preview of a telecom SMS campaign without writing it: accounts, gross debt and contact
    rows per stage and origin, with totals."""
    return campaign_preview_from(cp.telecom_sms(spark, base, spec))


# ---------------------------------------------------------------- seeds and hold-out

SEED_COLUMNS: tuple[str, ...] = ("Identificacion", "Cuenta_Next", "Cuenta", "Dato_Contacto", "Saldo_Asignado",
                                 "Nombre_Completo")
SEED_TYPES: dict[str, str] = {"Saldo_Asignado": "bigint"}


def append_seed_rows(campaign: DataFrame, seeds: Sequence[dict]) -> DataFrame:
    """The campaign rows (seed false) plus each caller-supplied seed row once (seed true).

    A seed names some of the listed columns; the others are NULL. Naming any other column
    is an error. Seeds are kept even when their (account, contact) is already in the list.
    """
    for s in seeds:
        unknown = set(s) - set(SEED_COLUMNS)
        if unknown:
            raise ValueError(f"unknown seed columns: {sorted(unknown)}")
    spark = campaign.sparkSession
    schema = StructType([StructField(c, StringType()) for c in SEED_COLUMNS])
    seed_df = spark.createDataFrame([tuple(None if s.get(c) is None else str(s.get(c)) for c in SEED_COLUMNS)
                                     for s in seeds], schema)
    typed = [F.col(c).cast(SEED_TYPES.get(c, "string")).alias(c) for c in SEED_COLUMNS]
    base = campaign.select(*typed, F.lit(False).alias("seed"))
    return base.unionByName(seed_df.select(*typed, F.lit(True).alias("seed")))


def holdout_groups(campaign: DataFrame, fraction: float = 0.1, seed: int = 0,
                   debtor_col: str = "Identificacion") -> DataFrame:
    """Every campaign row with `group` holdout or treated, decided per debtor.

    The draw is a hash of the debtor id and the seed, so it is stable across reruns and
    partitionings and independent of the other debtors in the list.
    """
    bucket = F.pmod(F.xxhash64(F.lit(str(seed)), F.col(debtor_col)), F.lit(1_000_000))
    group = F.when(bucket < F.lit(int(round(fraction * 1_000_000))), "holdout").otherwise("treated")
    return campaign.withColumn("group", group)


def control_group_holdout(spark: SparkSession, base: str, spec: CampaignSpec = DEFAULT_SPEC,
                          fraction: float = 0.1, seed: int = 0) -> DataFrame:
    """The SMS list split into a stable hold-out share of debtors and the treated rest."""
    return holdout_groups(cp.telecom_sms(spark, base, spec), fraction, seed).select(
        "Identificacion", "Cuenta_Next", "Dato_Contacto", "group")


def write_holdout(grouped: DataFrame, campaign_path: str, holdout_path: str) -> None:
    grouped.where(F.col("group") == "treated").drop("group").write.mode("overwrite").parquet(campaign_path)
    grouped.where(F.col("group") == "holdout").drop("group").write.mode("overwrite").parquet(holdout_path)


# ---------------------------------------------------------------- audit and skip tracing


def exclusion_reasons(prepared: DataFrame, spec: CampaignSpec) -> Column:
    """The first audience check an account row fails, in campaign order, or `selected`."""
    checks = [
        ("stage", F.coalesce(F.col("stage").isin(*spec.stage_set()), F.lit(False))),
        ("origin", F.lit(True) if spec.origin_set() is None
         else F.coalesce(F.col("origin").isin(*spec.origin_set()), F.lit(False))),
        ("paid", F.col("unpaid")),
        ("due_date", fl.due_date_in(F.col("due_date"), spec.due_dates)),
        ("reference", fl.has_reference(F.col("reference"))),
        ("amount", fl.amount_between(F.col("gross_units"), spec.amount_min, spec.amount_max)),
        ("discount", fl.discount_class(F.col("no_discount"), spec.discount_class)),
        ("no_mobile", F.size(mobile_array()) > 0),
    ]
    expr = None
    for name, ok in checks:
        expr = F.when(~ok, F.lit(name)) if expr is None else expr.when(~ok, F.lit(name))
    return expr.otherwise(F.lit("selected"))


def campaign_exclusion_audit(spark: SparkSession, base: str, spec: CampaignSpec = DEFAULT_SPEC) -> DataFrame:
    """For every account, the first campaign rule that kept it out, or `selected`."""
    prepared = prepare_telecom(read_portfolio(spark, base))
    best = keep_lowest(prepared, ["acct"], raw_tiebreak())
    return best.select(F.col("acct").alias("cuenta"), exclusion_reasons(best, spec).alias("reason"),
                       F.size(mobile_array()).alias("mobiles"))


def unreachable_accounts(spark: SparkSession, base: str, spec: CampaignSpec = DEFAULT_SPEC) -> DataFrame:
    """Audience accounts with no known valid phone anywhere and no usable email."""
    from outreach.plans.engagement import account_contact_book
    prepared = prepare_telecom(read_portfolio(spark, base))
    eligible = keep_lowest(prepared.where(audience(prepared, spec)), ["acct"], raw_tiebreak())
    eligible = eligible.where(fl.usable_email("email1").isNull())
    book = account_contact_book(spark, base).select(F.col("account").alias("acct")).distinct()
    return eligible.join(book, "acct", "left_anti").select(
        F.col("acct").alias("cuenta"), "identificacion", "origen", F.col("stage").alias("marca"),
        F.col("net_units").alias("net"))


# ---------------------------------------------------------------- daily run

DAILY_CHANNELS: tuple[str, ...] = ("sms", "email", "ivr", "bot")


def daily_lists(spark: SparkSession, base: str, spec: CampaignSpec = DEFAULT_IVR_SPEC) -> dict[str, DataFrame]:
    """The four telecom lists of one spec from a single read of the portfolio.

    The prepared portfolio is checkpointed once into the session's checkpoint folder; every
    list then reads that copy, so the source is scanned and cleaned one time and a lost
    executor does not re-read it.
    """
    checkpoint_root(spark)
    return lists_from(cp.read_prepared(spark, base).checkpoint(eager=True), spec)


def lists_from(prepared: DataFrame, spec: CampaignSpec) -> dict[str, DataFrame]:
    """The SMS, email, IVR and voice-bot lists of prepared accounts."""
    sms_spec = spec.with_(line_class="Celular")
    return {
        "sms": cp.sms_layout(cp.sms_rows_from(prepared, sms_spec), sms_spec),
        "email": cp.email_list_from(prepared, spec),
        "ivr": cp.ivr_list_from(prepared, spec),
        "bot": cp.bot_single_list_from(prepared, spec),
    }


def _account_of(channel: str) -> Column:
    return {
        "sms": F.col("Cuenta_Next"),
        "email": F.col("Cuenta"),
        "ivr": tx.campaign_account("SOURCE ID"),
        "bot": F.col("cuenta"),
    }[channel]


def daily_summary(lists: dict[str, DataFrame]) -> DataFrame:
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(_account_of(ch)).alias("accounts"))
        .select(F.lit(ch).alias("channel"), "rows", "accounts")
        for ch, df in lists.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def daily_campaign_run(spark: SparkSession, base: str, spec: CampaignSpec = DEFAULT_IVR_SPEC) -> DataFrame:
    """Rows and distinct accounts of the day's SMS, email, IVR and bot lists for one spec."""
    return daily_summary(daily_lists(spark, base, spec))


def write_daily_run(spark: SparkSession, lists: dict[str, DataFrame], out_root: str, spec: CampaignSpec) -> dict[str, str]:
    """Write each list to `<out_root>/<channel>/<yyyyMMdd>`, published only when it is complete.

    A rerun for the same day puts its lists in the place of the earlier ones, which are moved
    aside. A failed channel leaves the day's folder as it was.
    """
    written = {}
    for channel, rows in lists.items():
        written[channel] = f"{out_root.rstrip('/')}/{channel}/{spec.as_of:%Y%m%d}"
        replace_folder(spark, written[channel], rows.write.options(**AS_GIVEN).csv)
    return written
