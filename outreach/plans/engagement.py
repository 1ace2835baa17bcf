"""Engagement jobs that join contact history to the portfolio: contact rates, rolling
touch frequency, promise reminders, the per-account contact book and directory upserts.

Calls and sends are reduced to one row per account (and day) before they meet the
portfolio, so joins run on aggregates, never on raw event rows.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outreach import rules
from outreach.functions import dates as dt
from outreach.functions import labels as lb
from outreach.functions import phones as ph
from outreach.functions import text as tx
from outreach.operators.dedup import keep_lowest
from outreach.plans import feedback as fb
from outreach.plans import intake
from outreach.plans.portfolio import mobile_array, one_row_per_account, read_portfolio, valid_phone_array
from outreach.spec import DEFAULT_AS_OF
from outreach.sources.tables import CALL_LOG, SEND_LOG, landed_by, read_table
from outreach.sources.versions import publish, read_newest

CHANNELS: tuple[str, ...] = ("IVR", "SMS", "EMAIL", "BOT")


def contact_rate_by_stage(spark: SparkSession, base: str) -> DataFrame:
    """Called and effectively reached accounts, and call counts, by portfolio stage and origin."""
    calls = fb.distinct_decoded_calls(spark, base).withColumn("acct", F.translate("source_id", "-", ""))
    per_account = calls.groupBy("acct").agg(
        F.count(F.lit(1)).alias("calls"), F.count_if(F.col("effective")).alias("effective_calls"))
    accounts = one_row_per_account(read_portfolio(spark, base)).select(
        "acct", F.lower(F.trim("marca")).alias("stage"), "origen")
    joined = per_account.join(accounts, "acct")
    out = joined.groupBy("stage", "origen").agg(
        F.count(F.lit(1)).alias("accounts_called"),
        F.count_if(F.col("effective_calls") > 0).alias("accounts_effective"),
        F.sum("calls").cast("long").alias("calls"),
        F.sum("effective_calls").cast("long").alias("effective_calls"),
    )
    return out.withColumn("rate", F.col("accounts_effective") / F.col("accounts_called"))


def email_account_map(portfolio: DataFrame) -> DataFrame:
    """Next-system account without dots -> the lowest telecom account (cuenta without dashes)."""
    return portfolio.select(F.translate("cuenta2", ".", "").alias("email_key"),
                            tx.campaign_account("cuenta").alias("acct")) \
        .groupBy("email_key").agg(F.min("acct").alias("acct"))


def call_touches(calls: DataFrame, *keep: Column) -> DataFrame:
    """(account, day, channel, *keep) of the calls with a touch status, dated by local call day."""
    return calls.where(lb.is_touch("status")).select(
        F.translate("source_id", "-", "").alias("account"), F.to_date(dt.call_time("last_local_call_time")).alias("day"),
        F.lit("IVR").alias("channel"), *keep)


def send_touches(sends: DataFrame, email_accounts: DataFrame, *keep: Column) -> DataFrame:
    """(account, day, channel, *keep) of SMS, bot and email sends, dated by `Fecha_Envio`.

    Email sends carry only the next-system account; `email_accounts` maps it back to the telecom account.
    """
    channel = F.substring_index("file_name", "/", 1)
    sends = sends.select(channel.alias("channel"), dt.parse_dmy_date("Fecha_Envio").alias("day"), "Cuenta_Next",
                         F.translate("Cuenta", ".", "").alias("email_key"), *keep)
    kept = sends.columns[4:]
    direct = sends.where(F.col("channel").isin("SMS", "BOT")).select(F.col("Cuenta_Next").alias("account"), "day", "channel", *kept)
    email = sends.where(F.col("channel") == "EMAIL").join(email_accounts, "email_key", "left").select(
        F.col("acct").alias("account"), "day", "channel", *kept)
    return direct.unionByName(email)


def touch_events(spark: SparkSession, base: str, known_by: datetime | None = None) -> DataFrame:
    """One row per touch event: (account, day, channel).

    Events are distinct calls with a touch status and distinct sends. Those without a day or account are
    dropped. With `known_by`, only files that had landed by then count.
    """
    calls, sends = (landed_by(read_table(spark, base, t), known_by) for t in (CALL_LOG, SEND_LOG))
    events = call_touches(calls.select(*fb.CALL_COLUMNS).distinct()).unionByName(
        send_touches(sends.select(*fb.SEND_COLUMNS).distinct(), email_account_map(read_portfolio(spark, base))))
    return events.where(F.col("account").isNotNull() & F.col("day").isNotNull())


def rolling_touches_7d(spark: SparkSession, base: str) -> DataFrame:
    """Touches per account and day, over the day and over the trailing seven days, with the
    number of distinct channels used in that window."""
    daily = touch_events(spark, base).groupBy("account", "day", "channel").agg(F.count(F.lit(1)).alias("n"))
    per_day = daily.groupBy("account", "day").agg(
        F.sum("n").cast("long").alias("touches_day"), F.collect_set("channel").alias("__ch"))
    day_num = F.datediff(F.col("day"), F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("account").orderBy(day_num).rangeBetween(-6, 0)
    return per_day.select(
        "account", "day", "touches_day",
        F.sum("touches_day").over(w).cast("long").alias("touches_7d"),
        F.size(F.array_distinct(F.flatten(F.collect_list("__ch").over(w)))).alias("channels_7d"),
    )


def promise_followup_list(spark: SparkSession, base: str, as_of: datetime = DEFAULT_AS_OF,
                          horizon_days: int = 3) -> DataFrame:
    """Accounts whose payment promise falls within the horizon and that had no touch on the
    two days before the run day, with their last touch and best mobile."""
    today = as_of.date()
    acc = one_row_per_account(read_portfolio(spark, base))
    acc = acc.select("acct", "identificacion", dt.parse_date("fechapromesa").alias("promise_date"),
                     F.get(mobile_array(), 0).alias("best_mobile"))
    lo, hi = F.lit(today.isoformat()).cast("date"), F.lit((today + timedelta(days=horizon_days)).isoformat()).cast("date")
    acc = acc.where(F.col("promise_date").between(lo, hi))
    before = touch_events(spark, base).where(F.col("day") < lo).groupBy("account").agg(
        F.max("day").alias("last_touch"))
    recent_from = F.lit((today - timedelta(days=2)).isoformat()).cast("date")
    joined = acc.join(before, acc.acct == before.account, "left")
    joined = joined.where(F.coalesce(F.col("last_touch") < recent_from, F.lit(True)))
    return joined.select(
        F.col("acct").alias("cuenta"), "identificacion", "promise_date",
        F.datediff("promise_date", lo).alias("days_to_promise"), "last_touch", "best_mobile")


# ---------------------------------------------------------------- contact book

SOURCE_ORDER: tuple[str, ...] = ("portfolio", "directory", "assignment", "calls")


def _book_valid(c: Column) -> Column:
    return ph.valid_phone_text(c, rules.CAMPAIGN_MOBILE, rules.CAMPAIGN_LANDLINE)


def contact_book_sources(spark: SparkSession, base: str) -> DataFrame:
    """(account, phone, source) from the portfolio, both directories and effective calls."""
    port = read_portfolio(spark, base).select(
        tx.campaign_account("cuenta").alias("account"),
        F.explode(valid_phone_array()).alias("phone"), F.lit(0).alias("src"))
    merged = intake.directory_merge(spark, base).select(
        tx.campaign_account("cuenta").alias("account"), _book_valid("dato").alias("phone"), F.lit(1).alias("src"))
    extracted = intake.directory_extract(spark, base).select(
        tx.campaign_account("cuenta").alias("account"), _book_valid("dato").alias("phone"), F.lit(2).alias("src"))
    eff = fb.effective_phones(spark, base)
    eff = eff.select(tx.campaign_account("Cuenta").alias("account"),
                     F.explode(F.array(*[F.col(f"phone_{i}") for i in range(1, 31)])).alias("raw"))
    calls = eff.select("account", _book_valid("raw").alias("phone"), F.lit(3).alias("src"))
    return port.unionByName(merged).unionByName(extracted).unionByName(calls).where(F.col("phone").isNotNull())


def account_contact_book(spark: SparkSession, base: str) -> DataFrame:
    """Every known valid phone per telecom account with the sources that list it."""
    rows = contact_book_sources(spark, base)
    per = rows.groupBy("account", "phone").agg(
        *[F.max(F.when(F.col("src") == i, True)).alias(f"__s{i}") for i in range(len(SOURCE_ORDER))])
    names = F.concat_ws(",", *[F.when(F.col(f"__s{i}"), F.lit(n)) for i, n in enumerate(SOURCE_ORDER)])
    line = F.when(F.col("phone").cast("long").between(*rules.CAMPAIGN_MOBILE), "Celular").otherwise("Fijo")
    return per.select("account", "phone", line.alias("line_type"), names.alias("sources"))


# ---------------------------------------------------------------- directory upsert

UPSERT_COLUMNS: tuple[str, ...] = ("identificacion", "cuenta", "dato", "ciudad", "depto", "tipodato",
                                   "last_effective", "origin")


def effective_updates(call_results: DataFrame) -> DataFrame:
    """(cuenta, dato) keys of effective calls with their latest call time and lowest debtor."""
    eff = call_results.where(F.col("Efectividad") == "Efectivo").select(
        tx.campaign_account("Cuenta").alias("cuenta"), _book_valid("Linea").alias("dato"),
        F.col("Documento"), F.col("Ultima Marcacion").alias("t"))
    return eff.where(F.col("dato").isNotNull()).groupBy("cuenta", "dato").agg(
        F.max("t").alias("last_effective"), F.min("Documento").alias("identificacion"))


def merge_effective(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert effective phones into a directory table keyed by (cuenta, dato).

    Known pairs keep their values and take `last_effective`; new pairs are inserted with
    type `telefono`; pairs without updates stay as they are. The merge is a full outer join
    on the key, so applying it twice gives the same table.
    """
    t = target.alias("t")
    u = updates.alias("u")
    cond = F.col("t.cuenta").eqNullSafe(F.col("u.cuenta")) & (F.col("t.dato") == F.col("u.dato"))
    joined = t.join(u, cond, "full")
    in_target = F.col("t.dato").isNotNull()
    return joined.select(
        F.when(in_target, F.col("t.identificacion")).otherwise(F.col("u.identificacion")).alias("identificacion"),
        F.when(in_target, F.col("t.cuenta")).otherwise(F.col("u.cuenta")).alias("cuenta"),
        F.when(in_target, F.col("t.dato")).otherwise(F.col("u.dato")).alias("dato"),
        F.when(in_target, F.col("t.ciudad")).alias("ciudad"),
        F.when(in_target, F.col("t.depto")).alias("depto"),
        F.when(in_target, F.col("t.tipodato")).otherwise(F.lit("telefono")).alias("tipodato"),
        F.greatest("u.last_effective", "t.last_effective").alias("last_effective"),
        F.when(in_target, F.coalesce(F.col("t.origin"), F.lit("directory"))).otherwise(F.lit("calls")).alias("origin"),
    )


def directory_target(spark: SparkSession, base: str) -> DataFrame:
    d = intake.directory_merge(spark, base)
    return d.select("identificacion", tx.campaign_account("cuenta").alias("cuenta"), "dato", "ciudad", "depto",
                    "tipodato", F.lit(None).cast("timestamp_ntz").alias("last_effective"),
                    F.lit("directory").alias("origin"))


def directory_upsert_effective(spark: SparkSession, base: str) -> DataFrame:
    """The merged directory with effectively answered phones upserted."""
    target = keep_lowest(directory_target(spark, base), ["cuenta", "dato"], ["identificacion"])
    return merge_effective(target, effective_updates(fb.call_results(spark, base))).select(*UPSERT_COLUMNS)


def upsert_directory_table(spark: SparkSession, root: str, updates: DataFrame) -> int:
    """Merge `updates` into the newest version of the stored directory and publish the result.

    The first call starts from an existing version (see `outreach.sources.versions`). Inserts of
    earlier merges stay, and applying the same updates again gives the same rows.
    """
    current = read_newest(spark, root)
    if current is None:
        raise ValueError(f"no directory has been published to {root}")
    return publish(merge_effective(current, updates), root)
