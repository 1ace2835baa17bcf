"""What follows from payments: whose account an unapplied payment belongs to, who calls which debtor, and what
a campaign brought in."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outreach.functions import dates as dt
from outreach.functions import text as tx
from outreach.operators.ordering import with_read_position
from outreach.plans.campaign_reports import control_group_holdout
from outreach.plans.payments import MONEY, PAYMENT_KEY, balances, daily_telecom_payments, obligation_key, payments_load
from outreach.plans.portfolio import read_portfolio
from outreach.sources.delimited import write_delimited
from outreach.sources.tables import AGENT_LOGINS, AUTO_PORTFOLIO, RETAIL_PORTFOLIO, read_table
from outreach.spec import DEFAULT_AS_OF, DEFAULT_SPEC, CampaignSpec

# ---------------------------------------------------------------- unapplied payments


def debts_by_debtor(spark: SparkSession, base: str) -> DataFrame:
    """(payer, portfolio, account): every account that any portfolio row gives to a debtor."""
    sources = [(read_portfolio(spark, base), "identificacion", "cuenta", "telecom"),
               (read_table(spark, base, AUTO_PORTFOLIO), "identificacion", "cuenta", "auto"),
               (read_table(spark, base, RETAIL_PORTFOLIO), "Identificacion", "Llave", "retail")]
    rows = [table.select(obligation_key(debtor).alias("payer"), F.lit(name).alias("portfolio"), tx.campaign_account(account).alias("account"))
            for table, debtor, account, name in sources]
    return rows[0].unionByName(rows[1]).unionByName(rows[2]).where(F.col("payer") != "").distinct()


def match_unapplied(payments: DataFrame, debts: DataFrame) -> DataFrame:
    """Payments that only lack their account, with each debt of the payer as a candidate.

    An only candidate is proposed. Of several, the one that was paid last before this payment is, unless
    two share that day. Payments without a candidate keep one row.
    """
    unmatched = payments.where((F.size("reasons") == 1) & F.col("reasons")[0].isin("no_account", "unknown_account"))
    pairs = unmatched.select(*PAYMENT_KEY, "paid_on", "amount", obligation_key("identificacion").alias("payer")).join(
        debts, "payer", "left").drop("payer")
    # Earlier payments are found by one pass over each account's days, not by pairing all its payments.
    paid = payments.where("applied").select("portfolio", "account", "paid_on", F.col("paid_on").alias("earlier")).distinct()
    days = pairs.where("account IS NOT NULL").withColumn("asks", F.lit(True)).unionByName(paid, allowMissingColumns=True)
    until_then = Window.partitionBy("portfolio", "account").orderBy("paid_on")
    dated = days.withColumn("last_payment", F.max("earlier").over(until_then)).where("asks").drop("asks", "earlier")
    rows = dated.unionByName(pairs.where("account IS NULL"), allowMissingColumns=True)
    of_payment = Window.partitionBy(*PAYMENT_KEY)
    rows = rows.withColumns({"candidates": F.count("account").over(of_payment), "__latest": F.max("last_payment").over(of_payment)})
    is_latest = F.coalesce(F.col("last_payment") == F.col("__latest"), F.lit(False))
    only_latest = is_latest & (F.count_if(is_latest).over(of_payment) == 1)
    return rows.withColumn("proposed", (F.col("candidates") == 1) | only_latest).select(
        *PAYMENT_KEY, "portfolio", "account", "paid_on", "amount", "candidates", "last_payment", "proposed")


def unapplied_payment_match(spark: SparkSession, base: str) -> DataFrame:
    """The likely account of each payment that could not be applied, among the payer's debts."""
    return match_unapplied(payments_load(spark, base), debts_by_debtor(spark, base))


def write_matches(matches: DataFrame, proposed_path: str, open_path: str) -> None:
    """Proposed payments, ready to apply, and the payments that nothing is proposed for, with their candidates."""
    has_one = F.max("proposed").over(Window.partitionBy(*PAYMENT_KEY))
    matches.where("proposed").drop("proposed").write.mode("errorifexists").parquet(proposed_path)
    matches.withColumn("__any", has_one).where("NOT __any").drop("__any", "proposed").write.mode("errorifexists").parquet(open_path)


# ---------------------------------------------------------------- tasks of the agents


def share_out(debtors: DataFrame, agents: DataFrame) -> DataFrame:
    """Deal debtors (identificacion, debt) to agents (asesor) in turn, highest debt first.

    `prioridad` is the debtor's place among its agent's. Without agents both are NULL.
    """
    order = [F.desc("debt"), F.asc("identificacion")]
    placed = with_read_position(debtors.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint(), "place")
    # One row per agent at work.
    numbered = agents.select("asesor", (F.row_number().over(Window.orderBy("asesor")) - 1).alias("turn")).checkpoint()
    count = F.lit(numbered.count())
    turn = F.try_mod(F.col("place") - 1, count)
    dealt = placed.withColumn("turn", turn).join(F.broadcast(numbered), "turn", "left")
    first = F.floor(F.try_divide(F.col("place") - 1, count)).cast("long") + 1
    return dealt.select("identificacion", "asesor", first.alias("prioridad"), "debt")


def agents_at_work(logins: DataFrame, as_of: datetime, campaign: str = "TELECOM", days: int = 7) -> DataFrame:
    """(asesor): who logged in to the campaign in the last `days` days."""
    first = F.lit((as_of.date() - timedelta(days=days - 1)).isoformat()).cast("date")
    here = (F.upper(F.trim("campana")) == campaign) & dt.leading_iso_date("fecha").between(first, dt.as_of_date(as_of))
    return logins.where(here).select(F.trim("usuario").alias("asesor")).distinct()


def agent_task_plan(spark: SparkSession, base: str, as_of: datetime = DEFAULT_AS_OF, out_path: str | None = None) -> DataFrame:
    """Telecom debtors who still owe, shared out among the agents at work; with `out_path`, also as the
    platform's `;` task file."""
    owing = balances(spark, base, as_of).where("NOT excluded AND balance > 0")
    debtors = owing.groupBy(F.col("debtor").alias("identificacion")).agg(F.sum("balance").cast(MONEY).alias("debt"))
    plan = share_out(debtors, agents_at_work(read_table(spark, base, AGENT_LOGINS), as_of))
    if out_path is not None:
        write_delimited(plan.drop("debt"), out_path, 1, ["asesor", "prioridad"], sep=";", label="tareas")
    return plan


# ---------------------------------------------------------------- campaign lift


def lift_of(campaign: DataFrame, payments: DataFrame) -> DataFrame:
    """Payers and amounts of the held-out, the treated and all debtors, and the difference in their rates.

    `campaign` has (Identificacion, Cuenta_Next, group), `payments` (account, amount, paid) of the days that count.
    """
    accounts = campaign.select("group", "Identificacion", F.col("Cuenta_Next").alias("account")).distinct()
    sums = payments.groupBy("account").agg(F.sum("amount").alias("amount"), F.max("paid").alias("paid"))
    debtors = accounts.join(sums, "account", "left").groupBy("group", "Identificacion").agg(
        F.sum("amount").alias("amount"), F.coalesce(F.max("paid"), F.lit(False)).alias("paid"))
    totals = debtors.groupBy("group").agg(F.count(F.lit(1)).alias("debtors"), F.count_if("paid").alias("payers"), F.sum("amount").alias("amount"))

    def of(group: str, column: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("group") == group, F.col(column))), F.lit(0))
    both = totals.agg(*(of(g, c).alias(f"{g}_{c}") for g in ("treated", "holdout") for c in ("debtors", "payers", "amount")))
    rates = {g: F.try_divide(F.col(f"{g}_payers"), F.col(f"{g}_debtors")) for g in ("treated", "holdout")}
    spread = sum(r * (1 - r) / F.nullif(F.col(f"{g}_debtors"), F.lit(0)) for g, r in rates.items())
    rows = F.array(*(F.struct(F.lit(name).alias("group"), *(sum(F.col(f"{g}_{c}") for g in groups).alias(c) for c in ("debtors", "payers", "amount")))
                     for name, groups in {"holdout": ["holdout"], "treated": ["treated"], "all": ["treated", "holdout"]}.items()))
    return both.select((rates["treated"] - rates["holdout"]).alias("lift"), (1.96 * F.sqrt(spread)).alias("margin"), F.inline(rows)).select(
        "group", "debtors", "payers", F.col("amount").cast(MONEY).alias("amount"),
        F.try_divide(F.col("payers"), F.col("debtors")).alias("rate"), "lift", "margin")


def campaign_lift(spark: SparkSession, base: str, spec: CampaignSpec = DEFAULT_SPEC.with_(as_of=datetime(2026, 11, 30, 9, 30)),
                  fraction: float = 0.1, seed: int = 0, days: int = 30) -> DataFrame:
    """What the debtors of an SMS campaign paid in the `days` days after it, against those held out of it."""
    after = F.datediff("paid_on", dt.as_of_date(spec.as_of))
    payments = daily_telecom_payments(spark, base).where((after > 0) & (after <= days))
    return lift_of(control_group_holdout(spark, base, spec, fraction, seed), payments)
