"""Payments reported by the creditors: consolidation, the contacts they followed, and recovery over time."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outreach.functions import dates as dt
from outreach.functions import text as tx
from outreach.plans import campaigns as cp
from outreach.plans.campaign_reports import lists_from
from outreach.plans.engagement import touch_events
from outreach.plans.portfolio import net_units, one_row_per_account, read_portfolio
from outreach.sources.tables import AUTO_PORTFOLIO, PAYMENTS, RETAIL_PORTFOLIO, landed_by, read_table
from outreach.session import checkpoint_root
from outreach.spec import DEFAULT_AS_OF, DEFAULT_IVR_SPEC, CampaignSpec

PAYMENT_KEY: tuple[str, ...] = ("obligacion", "identificacion", "fecha", "valor", "asesor")
MONEY = "decimal(28,2)"


def obligation_key(c: str | Column) -> Column:
    """An obligation as payments and portfolios can be compared: without spaces, dots and dashes."""
    return tx.strip_chars(c, " .-")


def known_obligations(spark: SparkSession, base: str) -> DataFrame:
    """(key, portfolio, account), one row per obligation: the first portfolio that lists it."""
    telecom = read_portfolio(spark, base)
    sources = [(telecom, "cuenta", "cuenta", "telecom"), (telecom, "cuenta2", "cuenta", "telecom"),
               (read_table(spark, base, AUTO_PORTFOLIO), "cuenta", "cuenta", "auto"),
               (read_table(spark, base, RETAIL_PORTFOLIO), "Llave", "Llave", "retail")]
    rows = None
    for rank, (table, listed, account, portfolio) in enumerate(sources):
        own = table.select(obligation_key(listed).alias("key"), F.struct(
            F.lit(rank).alias("rank"), tx.campaign_account(account).alias("account"),
            F.lit(portfolio).alias("portfolio")).alias("match"))
        rows = own if rows is None else rows.unionByName(own)
    best = rows.where(F.col("key") != "").groupBy("key").agg(F.min("match").alias("match"))
    return best.select("key", "match.portfolio", "match.account")


def match_payments(payments: DataFrame, obligations: DataFrame) -> DataFrame:
    """Payments with their typed values, the account they are matched to, and why they cannot be applied."""
    value = F.trim("valor")
    typed = payments.withColumns({
        "key": obligation_key("obligacion"),
        "paid_on": dt.parse_date("fecha"),
        "amount": F.when(value.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?$"), value.try_cast("decimal(18,2)")),
    })
    matched = typed.join(obligations, "key", "left")
    no_key = F.coalesce(F.col("key") == "", F.lit(True))
    checks = [("bad_amount", F.col("amount").isNull()), ("bad_date", F.col("paid_on").isNull()),
              ("no_account", no_key), ("unknown_account", ~no_key & F.col("account").isNull())]
    reasons = F.filter(F.array(*[F.when(c, F.lit(code)) for code, c in checks]), lambda x: x.isNotNull())
    return matched.withColumn("reasons", reasons).withColumn("applied", F.size("reasons") == 0)


def payments_load(spark: SparkSession, base: str, known_by: datetime | None = None) -> DataFrame:
    """One row per distinct payment with its account, or the reasons why it cannot be applied.

    Payments reported again in later files count once; `copies` says how often they came. With
    `known_by`, only files that had landed by then count.
    """
    distinct = landed_by(read_table(spark, base, PAYMENTS), known_by).groupBy(*PAYMENT_KEY).agg(
        F.min("file_time").alias("first_seen"), F.count(F.lit(1)).alias("copies"))
    return match_payments(distinct, known_obligations(spark, base)).select(
        *PAYMENT_KEY, "portfolio", "account", "paid_on", "amount", "first_seen", "copies", "reasons", "applied")


def write_payments(payments: DataFrame, applied_path: str, unapplied_path: str) -> None:
    """Write applied payments to the payment table and the others, with their reasons, apart."""
    payments.where("applied").drop("reasons", "applied").write.mode("errorifexists").parquet(applied_path)
    payments.where("NOT applied").drop("applied").write.mode("errorifexists").parquet(unapplied_path)


def daily_telecom_payments(spark: SparkSession, base: str, known_by: datetime | None = None) -> DataFrame:
    """(account, paid_on, payments, amount, paid) of applied telecom payments; `paid` tells whether
    any was above zero, as reversals are negative."""
    applied = payments_load(spark, base, known_by).where(F.col("applied") & (F.col("portfolio") == "telecom"))
    return applied.groupBy("account", "paid_on").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").cast(MONEY).alias("amount"),
        F.max(F.col("amount") > 0).alias("paid"))


def payment_attribution(spark: SparkSession, base: str, days: int = 7) -> DataFrame:
    """Each account's payments of a day with the last day of contact in the `days` before.

    A payment day looks up each day of its window by key, so the join grows with the window's
    length and never pairs all payments of an account with all its contacts.
    """
    contacts = touch_events(spark, base).groupBy("account", "day").agg(
        F.count(F.lit(1)).alias("n"), F.concat_ws(",", F.array_sort(F.collect_set("channel"))).alias("channels"))
    paid = daily_telecom_payments(spark, base)
    window = F.sequence(F.date_sub("paid_on", days), F.col("paid_on"))
    joined = paid.withColumn("day", F.explode(window)).join(contacts, ["account", "day"], "left")
    last = F.max(F.when(F.col("n").isNotNull(), F.struct("day", "channels")))
    return joined.groupBy("account", "paid_on", "payments", "amount").agg(
        last.alias("last"), F.coalesce(F.sum("n"), F.lit(0)).alias("touches")).select(
        "account", "paid_on", "payments", "amount", F.col("last.day").alias("touch_day"), "last.channels", "touches")


def recovery_curve(spark: SparkSession, base: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Cumulative payments and paying accounts by day since assignment, per assignment date and origin."""
    accounts = one_row_per_account(read_portfolio(spark, base))
    accounts = accounts.select("acct", dt.parse_date("fecha_asignacion").alias("assigned"), "origen",
                               net_units(accounts).alias("net")).where(F.col("assigned") <= dt.as_of_date(as_of))
    group = ["assigned", "origen"]
    totals = accounts.groupBy(*group).agg(F.count(F.lit(1)).alias("accounts"),
                                          F.coalesce(F.sum("net"), F.lit(0)).alias("net_total"))
    every_day = totals.withColumn("day", F.explode(F.sequence(F.lit(0), F.datediff(dt.as_of_date(as_of), "assigned"))))

    day = F.datediff("paid_on", "assigned")
    paid = accounts.join(daily_telecom_payments(spark, base), F.col("acct") == F.col("account")) \
        .withColumn("day", day).where((F.col("day") >= 0) & (F.col("paid_on") <= dt.as_of_date(as_of)))
    first = F.min(F.when(F.col("paid"), F.col("day"))).over(Window.partitionBy("acct"))
    paid = paid.withColumn("new_payer", F.coalesce((F.col("day") == first).cast("long"), F.lit(0)))

    # Days without payments come from the first part, payments from the second; origins may be NULL.
    rows = every_day.select(*group, "day", "accounts", "net_total", F.lit(0).cast(MONEY).alias("amount"),
                            F.lit(0).cast("long").alias("new_payer")).unionByName(
        paid.select(*group, "day", "amount", "new_payer"), allowMissingColumns=True)
    daily = rows.groupBy(*group, "day").agg(
        F.max("accounts").alias("accounts"), F.max("net_total").alias("net_total"),
        F.sum("amount").alias("amount"), F.sum("new_payer").alias("new_payer"))
    so_far = Window.partitionBy(*group).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    curve = daily.select(*group, "day", "accounts", "net_total", F.sum("new_payer").over(so_far).alias("payers"),
                         F.sum("amount").over(so_far).cast(MONEY).alias("recovered"))
    rate = F.when(F.col("net_total") != 0, F.col("recovered").cast("double") / F.col("net_total"))
    return curve.withColumn("rate", rate)


def account_terms(portfolio: DataFrame) -> DataFrame:
    """(cuenta, debtor, assigned, net, delivered) of each telecom account: who owes, when it was assigned,
    its net amount, and its payment type as delivered."""
    accounts = one_row_per_account(portfolio)
    blank = tx.is_blank("tipo_pago")
    return accounts.select(
        F.col("acct").alias("cuenta"), F.trim("identificacion").alias("debtor"), dt.parse_date("fecha_asignacion").alias("assigned"),
        net_units(accounts).alias("net"), F.when(blank, "Sin Pago").otherwise(F.col("tipo_pago")).alias("delivered"))


def contacts_after_payoff(terms: DataFrame, payments: DataFrame, touches: DataFrame) -> DataFrame:
    """(account, day, channel, paid_off, days_after, touches): contacts made after an account was paid in full.

    `paid_off` is the first day on which the payments (account, paid_on, amount) since the account's
    assignment reach its net amount. A later reversal does not undo it. `touches` are (account, day, channel).
    """
    since = payments.join(terms.select(F.col("cuenta").alias("account"), "assigned", "net"), "account").where(
        F.coalesce(F.col("paid_on") >= F.col("assigned"), F.lit(True)))
    daily = since.groupBy("account", "net", "paid_on").agg(F.sum("amount").alias("amount"))
    so_far = F.sum("amount").over(Window.partitionBy("account").orderBy("paid_on"))
    paid_off = daily.withColumn("paid", so_far).where((F.col("paid") > 0) & (F.col("paid") >= F.col("net"))).groupBy(
        "account").agg(F.min("paid_on").alias("paid_off"))
    counts = touches.groupBy("account", "day", "channel").agg(F.count(F.lit(1)).alias("touches"))
    return counts.join(paid_off, "account").where(F.col("day") > F.col("paid_off")).select(
        "account", "day", "channel", "paid_off", F.datediff("day", "paid_off").alias("days_after"), "touches")


def campaigns_after_payments(spark: SparkSession, base: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """One row per telecom account with what it paid from its assignment to the run day, its
    payment type after that, and whether the payments take it off the campaigns.

    Accounts without a readable assignment date count all payments up to the run day.
    """
    return balances(spark, base, as_of).drop("debtor")


def balances(spark: SparkSession, base: str, as_of: datetime) -> DataFrame:
    """`campaigns_after_payments` with each account's debtor."""
    accounts = account_terms(read_portfolio(spark, base))
    in_time = (F.col("paid_on") <= dt.as_of_date(as_of)) & F.coalesce(F.col("paid_on") >= F.col("assigned"), F.lit(True))
    payments = daily_telecom_payments(spark, base)
    joined = accounts.join(payments, (F.col("cuenta") == F.col("account")) & in_time, "left")
    sums = joined.groupBy("cuenta", "debtor", "assigned", "net", "delivered").agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("paid"), F.max("paid_on").alias("last_payment"))
    settled = (F.col("paid") > 0) & F.coalesce(F.col("paid") >= F.col("net"), F.lit(False))
    in_part = (F.col("paid") > 0) & (F.col("delivered") != "Pago Total")
    typed = sums.withColumn("payment_type", F.when(settled, "Pago Total").when(in_part, "Pago Parcial")
                            .otherwise(F.col("delivered")))
    return typed.select("cuenta", "debtor", "assigned", "net", "paid", (F.col("net") - F.col("paid")).cast(MONEY).alias("balance"),
                        "last_payment", "payment_type", (~F.col("payment_type").isin("Pago Parcial", "Sin Pago")).alias("excluded"))


def lists_after_payments(spark: SparkSession, base: str, spec: CampaignSpec = DEFAULT_IVR_SPEC) -> dict[str, DataFrame]:
    """The day's SMS, email, IVR and voice-bot lists without the accounts that have paid.

    `campaign_reports.write_daily_run` writes them, one dated folder per list.
    """
    checkpoint_root(spark)
    status = campaigns_after_payments(spark, base, spec.as_of).where("NOT excluded").select(
        F.col("cuenta").alias("__acct"), "payment_type")
    portfolio = read_portfolio(spark, base)
    owing = portfolio.join(status, tx.campaign_account("cuenta") == F.col("__acct")).withColumn(
        "tipo_pago", F.col("payment_type")).select(*cp.PORTFOLIO_COLUMNS)
    return lists_from(cp.prepare_telecom(owing).checkpoint(), spec)
