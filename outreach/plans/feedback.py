"""Contact feedback: dialer call results, touch counts per account and channel, and the
call-log reports built on them.

All counts are grouped aggregates, so Spark combines them on the map side; a monitoring
account dialled on every list, or the NULL account, costs one partial row per map task.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outreach import rules
from outreach.functions import dates as dt
from outreach.functions import labels as lb
from outreach.functions import phones as ph
from outreach.functions import text as tx
from outreach.operators.reshape import pivot_slots
from outreach.sources.delimited import AS_GIVEN
from outreach.sources.tables import AGENT_LOGINS, CALL_LOG, DIRECTORY, SEND_LOG, read_table

CALL_COLUMNS: tuple[str, ...] = (
    "last_local_call_time", "status", "vendor_lead_code", "source_id", "list_id", "phone_number",
    "title", "first_name", "last_name",
)
TOUCH_COLUMNS: tuple[str, ...] = ("Cuenta_Real", "Cuenta_Sin_Punto", "Marca", "Recurso", "Cantidad")


# ---------------------------------------------------------------- call results


def decode_calls(calls: DataFrame) -> DataFrame:
    """Add decoded call columns, keeping the raw ones.

    call_time: local call time. status_text: status description. effective / touch: the status
    is one of the effective / touch codes. product: origin product from `title`. stage_label:
    `first_name`, blank read as `0`. campaign and channel: from the dialer list. line_type:
    Celular or Fijo. For retail (PASH) lists the origin is the old account and the account
    becomes `debtor_stage_account`, as the retail portfolio keys calls.
    """
    stage = F.when(tx.is_blank("first_name"), F.lit("0")).otherwise(F.col("first_name"))
    campaign = lb.list_campaign("list_id")
    retail = campaign == rules.RETAIL_CAMPAIGN
    return calls.withColumns({
        "call_time": dt.call_time("last_local_call_time"),
        "status_text": lb.call_status_description("status"),
        "effective": lb.is_effective("status"),
        "touch": lb.is_touch("status"),
        "stage_label": stage,
        "campaign": campaign,
        "channel": lb.list_channel("list_id"),
        "line_type": ph.line_type_label("phone_number"),
        "origin_label": F.when(retail, F.col("source_id")).otherwise(lb.title_product("title")),
        "account_label": F.when(
            retail, F.concat(F.col("vendor_lead_code"), F.lit("_"), stage, F.lit("_"), F.col("source_id"))
        ).otherwise(F.col("source_id")),
    })


CALL_RESULT_COLUMNS: tuple[str, ...] = (
    "Ultima Marcacion", "Estado de Llamada", "Documento", "Cuenta", "Lista - Canal", "Linea", "Origen",
    "Marca", "FLP", "Campana", "Canal", "Tipo de Linea", "Efectividad",
)


def call_results_layout(decoded: DataFrame) -> DataFrame:
    return decoded.select(
        F.col("call_time").alias("Ultima Marcacion"),
        F.col("status_text").alias("Estado de Llamada"),
        F.col("vendor_lead_code").alias("Documento"),
        F.col("account_label").alias("Cuenta"),
        F.col("list_id").alias("Lista - Canal"),
        F.col("phone_number").alias("Linea"),
        F.col("origin_label").alias("Origen"),
        F.col("stage_label").alias("Marca"),
        F.col("last_name").alias("FLP"),
        F.col("campaign").alias("Campana"),
        F.col("channel").alias("Canal"),
        F.col("line_type").alias("Tipo de Linea"),
        F.when(F.col("effective"), "Efectivo").otherwise("No efectivo").alias("Efectividad"),
    )


def call_results_from(calls: DataFrame, call_date: date | None = None, stage: str | None = None,
                      channel: str | None = None) -> DataFrame:
    """Decoded call results with the optional filters: call day, stage and channel
    (`Transaccionales`, `IVR Intercom`, or None for all)."""
    decoded = decode_calls(calls)
    if call_date is not None:
        decoded = decoded.where(F.to_date("call_time") == F.lit(call_date.isoformat()).cast("date"))
    if stage is not None:
        decoded = decoded.where(F.col("stage_label") == stage)
    if channel == "Transaccionales":
        decoded = decoded.where(F.col("channel") == rules.TRANSACTIONAL_CHANNEL)
    elif channel is not None:
        decoded = decoded.where(F.col("channel") == rules.INTERCOM_CHANNEL)
    return call_results_layout(decoded)


def call_results(spark: SparkSession, base: str, call_date: date | None = None, stage: str | None = None,
                 channel: str | None = None) -> DataFrame:
    """Consolidated dialer results: every call decoded, no de-duplication."""
    return call_results_from(read_table(spark, base, CALL_LOG).select(*CALL_COLUMNS), call_date, stage, channel)


def effective_phones(spark: SparkSession, base: str, width: int = 30) -> DataFrame:
    """Per (account, debtor, origin, stage), the distinct phones that had an effective call,
    ascending, in `phone_1..phone_30`; empty text past the last phone."""
    results = call_results(spark, base).where(F.col("Efectividad") == "Efectivo")
    return pivot_slots(results, ["Cuenta", "Documento", "Origen", "Marca"], "Linea", width, "phone_")


# ---------------------------------------------------------------- distinct calls


def dedup_calls(calls: DataFrame) -> DataFrame:
    """One row per distinct call (all nine call columns, NULL equal to NULL), with its first
    delivery (lowest file time, then file name) and how many rows held it."""
    first = F.min(F.struct(F.col("file_time"), F.col("file_name")))
    return (
        calls.groupBy(*CALL_COLUMNS)
        .agg(first.alias("__first"), F.count(F.lit(1)).alias("copies"))
        .select(*CALL_COLUMNS, F.col("__first.file_name").alias("first_file"),
                F.col("__first.file_time").alias("first_seen"), "copies")
    )


def call_log_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Distinct dialer calls: exact repeats and re-exported calls collapse to their first delivery."""
    calls = read_table(spark, base, CALL_LOG).select("file_name", "file_time", *CALL_COLUMNS)
    return dedup_calls(calls)


def distinct_decoded_calls(spark: SparkSession, base: str) -> DataFrame:
    return decode_calls(call_log_dedup(spark, base))


def _time_desc_key(ts: Column) -> Column:
    """A number that sorts call times newest first, read from the wall-clock text (zone-free)."""
    return F.lit(0) - F.date_format(ts, "yyyyMMddHHmmss").cast("long")


def last_call_per_account(spark: SparkSession, base: str) -> DataFrame:
    """Latest call per account with its status and phone, plus call and effective-call counts."""
    calls = distinct_decoded_calls(spark, base).withColumn("cuenta", tx.campaign_account("source_id"))
    calls = calls.where(F.col("cuenta").isNotNull() & F.col("call_time").isNotNull())
    latest = F.min(F.struct(
        _time_desc_key(F.col("call_time")).alias("t"),
        F.col("phone_number").isNull().alias("pn"), F.col("phone_number").alias("p"),
        F.col("status").isNull().alias("sn"), F.col("status").alias("s"),
        F.col("call_time").alias("ct"),
    ))
    return calls.groupBy("cuenta").agg(
        latest.alias("__l"),
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.col("effective")).alias("effective_calls"),
    ).select(
        "cuenta", F.col("__l.ct").alias("last_call"), F.col("__l.s").alias("last_status"),
        F.col("__l.p").alias("last_phone"), "calls", "effective_calls",
    )


def bad_phone_suppression(spark: SparkSession, base: str, k: int = 2) -> DataFrame:
    """Phones out of service on at least `k` distinct calls and never touched."""
    calls = distinct_decoded_calls(spark, base).withColumn("phone", ph.clean_phone("phone_number"))
    calls = calls.where(F.col("phone").isNotNull() & (F.col("phone") != ""))
    per_phone = calls.groupBy("phone").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.col("status") == rules.OUT_OF_SERVICE_STATUS).alias("out_of_service"),
        F.count_if(F.col("touch")).alias("touches"),
        F.max("call_time").alias("last_call"),
    )
    return per_phone.where((F.col("out_of_service") >= k) & (F.col("touches") == 0))


def validate_calls(calls: DataFrame, span_start: str = rules.CALL_SPAN_START) -> DataFrame:
    """Every call-log row with the sorted codes of the checks it fails.

    bad_time, unknown_status, no_account, bad_phone (not 10 digits), unknown_list,
    outside_span (call day before `span_start` or after the file landed) and repeat (an exact
    copy of an earlier row in read order). `source_row` numbers rows within their file.
    """
    read_order = calls.withColumn("__pos", F.monotonically_increasing_id())
    all_cols = [c for c in calls.columns]
    in_file = Window.partitionBy("file_name").orderBy("__pos")
    same_row = Window.partitionBy(*all_cols).orderBy("__pos")
    t = dt.call_time("last_local_call_time")
    account = F.translate(F.col("source_id"), "-", "")
    checks = [
        ("bad_phone", ~F.coalesce(ph.clean_phone("phone_number").rlike(r"^[0-9]{10}$"), F.lit(False))),
        ("bad_time", t.isNull()),
        ("no_account", F.coalesce(account == "", F.lit(True))),
        ("outside_span", F.coalesce((F.to_date(t) < F.lit(span_start).cast("date"))
                                    | (F.to_date(t) > F.to_date("file_time")), F.lit(False))),
        ("repeat", F.row_number().over(same_row) > 1),
        ("unknown_list", ~F.coalesce(F.col("list_id").isin(*rules.KNOWN_LISTS), F.lit(False))),
        ("unknown_status", ~F.coalesce(F.col("status").isin(*rules.CALL_STATUSES), F.lit(False))),
    ]
    reasons = F.filter(F.array(*[F.when(cond, F.lit(code)) for code, cond in checks]), lambda x: x.isNotNull())
    return read_order.select(
        "*",
        F.row_number().over(in_file).cast("long").alias("source_row"),
        reasons.alias("reasons"),
    ).withColumn("valid", F.size("reasons") == 0).drop("__pos")


def call_log_validate(spark: SparkSession, base: str) -> DataFrame:
    """Validation verdict for every dialer row: file, position in file, reasons, valid."""
    calls = read_table(spark, base, CALL_LOG)
    return validate_calls(calls).select("file_name", "source_row", "reasons", "valid")


def write_validated(validated: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Valid rows go to the call table, the rest with their reasons to quarantine."""
    validated.where("valid").drop("reasons", "valid").write.mode("overwrite").parquet(clean_path)
    validated.where(~F.col("valid")).drop("valid").write.mode("overwrite").parquet(quarantine_path)


# ---------------------------------------------------------------- touch counts


def _stage_or_zero(c: Column) -> Column:
    return F.when(tx.is_blank(c), F.lit("0")).otherwise(c)


def _touch_counts(rows: DataFrame, key: Column, other: Column | None, stage: Column, resource: str) -> DataFrame:
    keyed = rows.select(key.alias("Cuenta_Real"), (other if other is not None else F.lit(None).cast("string"))
                        .alias("__other"), _stage_or_zero(stage).alias("__stage"))
    agg = keyed.groupBy("Cuenta_Real").agg(
        F.min("__other").alias("Cuenta_Sin_Punto"),
        F.min("__stage").alias("Marca"),
        F.count(F.lit(1)).alias("Cantidad"),
    )
    if other is None:
        agg = agg.withColumn("Cuenta_Sin_Punto", F.col("Cuenta_Real"))
    return agg.select("Cuenta_Real", "Cuenta_Sin_Punto", "Marca", F.lit(resource).alias("Recurso"), "Cantidad")


def sends_of(send_log: DataFrame, channel: str) -> DataFrame:
    return send_log.where(F.col("file_name").startswith(f"{channel}/"))


def touches_sms_from(send_log: DataFrame) -> DataFrame:
    rows = sends_of(send_log, "SMS").where(F.col("file_name").endswith(".csv"))
    key = F.coalesce(tx.blank_to_null("Cuenta"), F.lit("0"))
    return _touch_counts(rows, key, F.col("Cuenta_Next"), F.col("Edad_Mora"), "Mensajeria")


def touches_email_from(send_log: DataFrame) -> DataFrame:
    rows = sends_of(send_log, "EMAIL").withColumn("__acct", F.trim("Cuenta"))
    rows = rows.where(F.col("__acct").isNotNull() & ~F.col("__acct").isin("", "0"))
    return _touch_counts(rows, F.col("__acct"), None, F.col("Edad_Mora"), "EMAIL")


def touches_bot_from(send_log: DataFrame) -> DataFrame:
    rows = sends_of(send_log, "BOT")
    stage = F.coalesce(F.col("Edad_de_Mora"), F.col("NOMBRE_CAMPANA"), F.col("Edad_Mora"))
    return _touch_counts(rows, F.trim("Cuenta_Next"), F.col("Cuenta"), stage, "BOT")


def touches_ivr_from(call_log: DataFrame) -> DataFrame:
    rows = call_log.where(F.col("status").isin(*rules.TOUCH_CODES))
    return _touch_counts(rows, F.translate(F.col("source_id"), "-", ""), None, F.col("first_name"), "IVR")


SEND_COLUMNS: tuple[str, ...] = (
    "file_name", "file_time", "Cuenta_Next", "Cuenta", "Edad_Mora", "Edad_de_Mora", "NOMBRE_CAMPANA",
    "Dato_Contacto", "Fecha_Envio",
)


def touches_sms(spark: SparkSession, base: str) -> DataFrame:
    """SMS sends per account (blank accounts count under `0`)."""
    return touches_sms_from(read_table(spark, base, SEND_LOG))


def touches_email(spark: SparkSession, base: str) -> DataFrame:
    """Email sends per account; sends without an account are ignored."""
    return touches_email_from(read_table(spark, base, SEND_LOG))


def touches_bot(spark: SparkSession, base: str) -> DataFrame:
    """Voice-bot contacts per next-system account, across both bot file layouts."""
    return touches_bot_from(read_table(spark, base, SEND_LOG))


def touches_ivr(spark: SparkSession, base: str) -> DataFrame:
    """Connected dialer calls (touch statuses) per account, dashes removed."""
    return touches_ivr_from(read_table(spark, base, CALL_LOG))


def touches_all_from(send_log: DataFrame, call_log: DataFrame) -> DataFrame:
    return (
        touches_sms_from(send_log)
        .unionByName(touches_email_from(send_log))
        .unionByName(touches_bot_from(send_log))
        .unionByName(touches_ivr_from(call_log))
    )


def touches_all(spark: SparkSession, base: str) -> DataFrame:
    """The four channel touch counts in one table keyed by (Recurso, Cuenta_Real)."""
    return touches_all_from(read_table(spark, base, SEND_LOG), read_table(spark, base, CALL_LOG))


def write_touches(touches: DataFrame, path: str, sep: str = ",") -> None:
    """One output folder per channel (`Recurso=...`), headed delimited parts."""
    (touches.sortWithinPartitions("Recurso", "Cuenta_Real").write.mode("overwrite").partitionBy("Recurso")
     .options(**AS_GIVEN, sep=sep).csv(path))


# ---------------------------------------------------------------- files and agents


def count_file_lines(spark: SparkSession, base: str) -> DataFrame:
    """Rows and lines (rows plus a header) of every delivered file of the three logs."""
    parts = []
    for name in (CALL_LOG, SEND_LOG, DIRECTORY):
        rows = read_table(spark, base, name).select("file_name")
        parts.append(rows.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(name).alias("source_table"), "file_name", "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("lines", F.col("rows") + 1)


LOGIN_COLUMNS: tuple[str, ...] = ("usuario", "nombre", "campana", "sede", "fecha", "usuhoraentrada", "usuhorasalida")


def agent_login_spans_from(logins: DataFrame) -> DataFrame:
    keep = [c for c in logins.columns if c not in ("path", "outpath_file")]
    out = logins.select(*keep).withColumns({
        "usuhoraentrada": F.trim(F.substring_index("usuhoraentrada", ",", 1)),
        "usuhorasalida": F.trim(F.substring_index("usuhorasalida", ",", -1)),
        "fecha": F.substring("fecha", 1, 10),
    })
    return out.select(*LOGIN_COLUMNS)


def agent_login_spans(spark: SparkSession, base: str) -> DataFrame:
    """Per login sheet line: first entry time, last exit time and the plain date."""
    return agent_login_spans_from(read_table(spark, base, AGENT_LOGINS))


def _minutes_of_day(c: Column) -> Column:
    m = F.regexp_extract(c, r"^([0-9]{1,2}):([0-9]{2})$", 1)
    s = F.regexp_extract(c, r"^([0-9]{1,2}):([0-9]{2})$", 2)
    ok = c.rlike(r"^[0-9]{1,2}:[0-9]{2}$")
    h, mi = m.cast("int"), s.cast("int")
    return F.when(ok & (h < 24) & (mi < 60), h * 60 + mi)


def agent_daily_hours_from(logins: DataFrame) -> DataFrame:
    rows = logins.distinct()
    pairs = F.arrays_zip(
        F.split(F.coalesce(F.col("usuhoraentrada"), F.lit("")), ",").alias("e"),
        F.coalesce(F.split(F.col("usuhorasalida"), ","), F.array().cast("array<string>")).alias("x"),
    )
    rows = rows.withColumn("day", dt.leading_iso_date("fecha"))
    exploded = rows.select("usuario", "day", F.explode_outer(
        F.when(F.col("usuhoraentrada").isNotNull(), pairs)).alias("p"))
    entry = F.trim(F.col("p.e"))
    exit_ = F.trim(F.col("p.x"))
    em, xm = _minutes_of_day(entry), _minutes_of_day(exit_)
    has_entry = F.coalesce(entry != "", F.lit(False))
    has_exit = F.coalesce(exit_ != "", F.lit(False))
    session = em.isNotNull() & xm.isNotNull() & (xm >= em)
    per_pair = exploded.select(
        "usuario", "day",
        F.when(session, 1).otherwise(0).alias("s"),
        F.when(session, xm - em).otherwise(0).alias("m"),
        F.when(has_entry & ~has_exit, 1).otherwise(0).alias("o"),
    )
    return per_pair.groupBy("usuario", "day").agg(
        F.sum("s").cast("long").alias("sessions"),
        F.sum("m").cast("long").alias("minutes"),
        F.sum("o").cast("long").alias("open_entries"),
    )


def agent_daily_hours(spark: SparkSession, base: str) -> DataFrame:
    """Logged sessions and minutes per agent and day, entry and exit times paired by position."""
    return agent_daily_hours_from(read_table(spark, base, AGENT_LOGINS))


# ---------------------------------------------------------------- reports over calls and sends


def send_event_day(c: str | Column) -> Column:
    return dt.parse_dmy_date(c)


def late_file_report(spark: SparkSession, base: str) -> DataFrame:
    """Per delivered file: rows, event-date span, when it landed and whether it came late
    (more than one day after its last event)."""
    calls = read_table(spark, base, CALL_LOG).select(
        F.lit(CALL_LOG).alias("source_table"), "file_name", "file_time",
        F.to_date(dt.call_time("last_local_call_time")).alias("event_day"))
    sends = read_table(spark, base, SEND_LOG).select(
        F.lit(SEND_LOG).alias("source_table"), "file_name", "file_time",
        send_event_day("Fecha_Envio").alias("event_day"))
    per_file = calls.unionByName(sends).groupBy("source_table", "file_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("event_day").alias("first_event"),
        F.max("event_day").alias("last_event"),
        F.max("file_time").alias("landed"),
    )
    lag = F.datediff(F.to_date("landed"), F.col("last_event"))
    return per_file.withColumn("lag_days", lag).withColumn("late", F.col("lag_days") > 1)


def daily_dialer_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Per call day, campaign and channel: calls, distinct phones and accounts, touches,
    effective contacts and out-of-service numbers, over distinct calls."""
    calls = distinct_decoded_calls(spark, base).where(F.col("call_time").isNotNull())
    return calls.groupBy(F.to_date("call_time").alias("day"), F.col("campaign").alias("Campana"),
                         F.col("channel").alias("Canal")).agg(
        F.count(F.lit(1)).alias("calls"),
        F.countDistinct("phone_number").alias("phones"),
        F.countDistinct(F.translate("source_id", "-", "")).alias("accounts"),
        F.count_if(F.col("touch")).alias("touches"),
        F.count_if(F.col("effective")).alias("effective"),
        F.count_if(F.col("status") == rules.OUT_OF_SERVICE_STATUS).alias("out_of_service"),
    )


def hourly_contactability(spark: SparkSession, base: str) -> DataFrame:
    """Effective-contact rate by hour of day and line type over distinct calls."""
    calls = distinct_decoded_calls(spark, base).where(F.col("call_time").isNotNull())
    out = calls.groupBy(F.hour("call_time").alias("hour"), F.col("line_type")).agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.col("touch")).alias("touches"),
        F.count_if(F.col("effective")).alias("effective"),
    )
    return out.withColumn("effective_rate", F.col("effective") / F.col("calls"))
