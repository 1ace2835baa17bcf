"""The chance that a telecom account pays in the coming weeks, learned from what accounts did before.

The model is trained on the accounts as they stood one horizon ago, when it is known by now who paid. Every
feature takes a few levels, so accounts fall into a bounded number of cells. Training reads one row for each
cell, with the number of accounts in it, whatever the size of the portfolio.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outreach.functions import dates as dt
from outreach.functions import labels as lb
from outreach.operators.ordering import with_read_position
from outreach.plans.engagement import touch_events
from outreach.plans.payments import daily_telecom_payments
from outreach.plans.portfolio import net_units, one_row_per_account, read_portfolio
from outreach.rules import ORIGINS
from outreach.spec import expand_stages

AS_OF = date(2026, 11, 30)
HORIZON_DAYS = 30
#: Levels of each feature beyond the lowest or most common one, which needs no coefficient, and by how much a
#: level is expected to move the log odds. Little data leaves weak features without effect.
FEATURES: dict[str, tuple[tuple, float]] = {
    "payments": ((1, 2, 3), 2.0),
    "lapsed": ((1,), 1.0),
    "contacts": ((1, 2, 3), 0.3),
    "digits": ((4, 5, 6, 7), 0.3),
    "stage": (expand_stages(("Todo",)), 0.3),
    "origin": (ORIGINS, 0.3),
}


def _on(day: date) -> Column:
    return F.lit(day.isoformat()).cast("date")


def account_features(spark: SparkSession, base: str, day: date, horizon: int = HORIZON_DAYS) -> DataFrame:
    """(cuenta, the columns of FEATURES) of all accounts assigned by `day`, from files that had landed by its end.

    `payments` are days with a payment, `lapsed` tells that the last one is more than `horizon` days ago,
    `contacts` are those of the last `horizon` days, by powers of two.
    """
    known_by = datetime.combine(day, time.max)
    accounts = one_row_per_account(read_portfolio(spark, base))
    accounts = accounts.select(
        F.col("acct").alias("cuenta"), F.lower(F.trim("marca")).alias("stage"), lb.origin_code("origen").alias("origin"),
        F.least(F.length(net_units(accounts).cast("string")), F.lit(7)).alias("digits"),
        dt.parse_date("fecha_asignacion").alias("assigned")).where(F.col("assigned") <= _on(day))
    paid = daily_telecom_payments(spark, base, known_by).where(F.col("paid") & (F.col("paid_on") <= _on(day)))
    payments = paid.groupBy(F.col("account").alias("cuenta")).agg(
        F.least(F.count(F.lit(1)), F.lit(3)).alias("payments"),
        (F.max("paid_on") <= _on(day - timedelta(days=horizon))).cast("int").alias("lapsed"))
    touched = F.col("day").between(_on(day - timedelta(days=horizon - 1)), _on(day))
    contacts = touch_events(spark, base, known_by).where(touched).groupBy(F.col("account").alias("cuenta")).agg(
        F.least(F.floor(F.log2(F.count(F.lit(1)) + 1)), F.lit(3)).alias("contacts"))
    return accounts.join(payments, "cuenta", "left").join(contacts, "cuenta", "left").fillna(
        0, ["payments", "lapsed", "contacts", "digits"]).select("cuenta", *FEATURES)


def indicators() -> list[Column]:
    """For each level of each feature its expected effect, or 0 where an account has another level."""
    return [F.when(F.col(c) == level, effect).otherwise(0.0) for c, (levels, effect) in FEATURES.items() for level in levels]


def payers(spark: SparkSession, base: str, after: date, until: date, known_by: date) -> DataFrame:
    """Accounts with a payment above zero after one day and up to another, as far as was known by a third."""
    paid = daily_telecom_payments(spark, base, datetime.combine(known_by, time.max))
    return paid.where(F.col("paid") & (F.col("paid_on") > _on(after)) & (F.col("paid_on") <= _on(until))).select(
        F.col("account").alias("cuenta")).distinct()


def fit_chance(accounts: DataFrame, paid: DataFrame) -> Column:
    """The chance of payment as an expression of the features, learned from which `accounts` have `paid`."""
    labelled = accounts.join(paid.withColumn("paid", F.lit(1.0)), "cuenta", "left").fillna(0.0, ["paid"])
    cells = labelled.groupBy(*FEATURES, "paid").agg(F.count(F.lit(1)).cast("double").alias("n")).checkpoint()
    total = {r["paid"]: r["n"] for r in cells.groupBy("paid").agg(F.sum("n").alias("n")).collect()}
    if len(total) < 2:
        # Nobody or everybody paid, or there was nobody: nothing to tell accounts apart by.
        return F.lit((total.get(1.0, 0.0) + 1) / (sum(total.values()) + 2))
    # One sorted partition: sums are added in the same order in every run.
    rows = cells.coalesce(1).sortWithinPartitions(*FEATURES, "paid").select(
        array_to_vector(F.array(*indicators())).alias("features"), "paid", "n")
    model = LogisticRegression(labelCol="paid", weightCol="n", regParam=1 / sum(total.values()), standardization=False, tol=1e-9).fit(rows)
    terms = [F.lit(float(weight)) * level for weight, level in zip(model.coefficients, indicators(), strict=True)]
    return 1 / (1 + F.exp(-sum(terms, F.lit(float(model.intercept)))))


def payment_propensity(spark: SparkSession, base: str, as_of: date = AS_OF, horizon: int = HORIZON_DAYS) -> DataFrame:
    """(cuenta, probability, rank): how likely each account is to pay in the `horizon` days after `as_of`.

    Only files that had landed by the end of `as_of` are read, for training too.
    """
    then = as_of - timedelta(days=horizon)
    chance = fit_chance(account_features(spark, base, then, horizon), payers(spark, base, then, as_of, as_of))
    scored = account_features(spark, base, as_of, horizon).select("cuenta", F.round(chance, 9).alias("probability"))
    order = [F.desc("probability"), F.asc("cuenta")]
    return with_read_position(scored.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint(), "rank")
