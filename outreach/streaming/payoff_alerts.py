"""Contacts made after an account was paid in full, kept current as payment, call and send files land.

Payments arrive late, come again in later files and are reversed, so a file can move the day on which
an account was paid off, and with it alerts that were given before. Each batch therefore adds its distinct
payments and contacts to a stored table, and works out anew all alerts of the accounts it mentions.
What differs from the alerts so far is stored as the batch's changes, for those who act on them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from outreach.plans import feedback as fb
from outreach.plans.engagement import call_touches, email_account_map, send_touches
from outreach.plans.payments import PAYMENT_KEY, account_terms, contacts_after_payoff, known_obligations, match_payments
from outreach.plans.portfolio import read_portfolio
from outreach.streaming.feeds import CALL_LOG_SCHEMA, SEND_LOG_SCHEMA, read_landing, run_batches
from outreach.streaming.merged_table import MergedTable

PAYMENT_SCHEMA = StructType([StructField("file_name", StringType()), StructField("file_time", TimestampNTZType())]
                            + [StructField(c, StringType()) for c in PAYMENT_KEY])
EVENT_SCHEMA = StructType([
    StructField("account", StringType()), StructField("channel", StringType()), StructField("day", DateType()),
    StructField("amount", DecimalType(18, 2)), StructField("id", StringType()), StructField("copies", LongType())])
ALERTS = ArrayType(StructType([
    StructField("day", DateType()), StructField("channel", StringType()), StructField("paid_off", DateType()),
    StructField("days_after", IntegerType()), StructField("touches", LongType())]))
STATE_SCHEMA = StructType([StructField("account", StringType()), StructField("state", StructType([
    StructField("batch", LongType()), StructField("alerts", ALERTS)]))])
CHANGE_SCHEMA = StructType([
    StructField("batch", LongType()), StructField("account", StringType()), StructField("day", DateType()),
    StructField("channel", StringType()), StructField("change", StringType()), StructField("paid_off", DateType()),
    StructField("touches", LongType())])
#: The channel of payments among the stored events.
PAID = "payment"


def event_id(*columns: str) -> Column:
    """Tells events apart that differ in any of the columns; NULL equals NULL."""
    return F.md5(F.to_json(F.struct(*columns))).alias("id")


@dataclass(frozen=True)
class PayoffAlerts:
    """The tables below `root`: distinct events, the alerts of each account, and the changes of each batch."""

    root: str

    @property
    def events(self) -> MergedTable:
        return MergedTable(f"{self.root}/events", EVENT_SCHEMA, {"copies": F.sum("copies")})

    @property
    def states(self) -> MergedTable:
        return MergedTable(f"{self.root}/alerts", STATE_SCHEMA, {"state": F.max("state")})

    @property
    def changes(self) -> MergedTable:
        return MergedTable(f"{self.root}/changes", CHANGE_SCHEMA, {c: F.max(c) for c in ("change", "paid_off", "touches")})

    def take(self, rows: DataFrame, batch: int, terms: DataFrame) -> None:
        """Store what a batch adds, then bring the alerts of its accounts up to date.

        Everything is worked out from the tables as they were after the batch before, so a batch that is
        repeated after a failure gives the same rows again.
        """
        spark = rows.sparkSession
        self.events.add(rows, batch)
        added = self.events.part(spark, batch).select("account").distinct()
        events = self.events.read(spark, batch).join(added, "account", "left_semi")
        payments = events.where(F.col("channel") == PAID).withColumnRenamed("day", "paid_on")
        alerts = contacts_after_payoff(terms, payments, events.where(F.col("channel") != PAID))
        listed = alerts.groupBy("account").agg(F.array_sort(F.collect_list(
            F.struct("day", "channel", "paid_off", "days_after", "touches"))).alias("alerts"))
        # An account whose alerts are gone gets an empty list, which takes the place of the former one.
        now = added.join(listed, "account", "left").select("account", F.struct(
            F.lit(batch).cast("long").alias("batch"), F.coalesce("alerts", F.array().cast(ALERTS)).alias("alerts")).alias("state"))
        self.states.add(now, batch)
        before = self.states.read(spark, batch - 1).join(added, "account", "left_semi")
        self.changes.add(changed_alerts(before, self.states.part(spark, batch), batch), batch)

    def read(self, spark: SparkSession) -> DataFrame:
        """All alerts that hold now: (account, day, channel, paid_off, days_after, touches)."""
        return alert_rows(self.states.read(spark)).select(
            "account", "day", "channel", "paid_off", "days_after", "touches")


def alert_rows(states: DataFrame) -> DataFrame:
    return states.select("account", F.inline("state.alerts"))


def changed_alerts(before: DataFrame, now: DataFrame, batch: int) -> DataFrame:
    """What a batch did to the alerts of its accounts: `new`, `withdrawn`, or `changed` in date or number."""
    key = ["account", "day", "channel"]
    old = alert_rows(before).select(*key, F.struct("paid_off", "touches").alias("old"))
    new = alert_rows(now).select(*key, F.struct("paid_off", "touches").alias("new"))
    change = (F.when(F.col("old").isNull(), "new").when(F.col("new").isNull(), "withdrawn")
              .when(F.col("old") != F.col("new"), "changed"))
    held = F.coalesce("new", "old")
    return old.join(new, key, "full").withColumn("change", change).where("change IS NOT NULL").select(
        F.lit(batch).cast("long").alias("batch"), *key, "change", held["paid_off"].alias("paid_off"), held["touches"].alias("touches"))


def stream_payoff_alerts(spark: SparkSession, base: str, payment_landing: str, call_landing: str, send_landing: str,
                         root: str, checkpoint: str, files_per_batch: int | None = None) -> PayoffAlerts:
    """Process every landed file not yet seen and bring the alerts below `root` up to date.

    The portfolios below `base` stay as they are while the alerts are kept. Contacts and payments of
    accounts outside the telecom portfolio are not stored.
    """
    portfolio = read_portfolio(spark, base)
    terms, obligations = account_terms(portfolio).checkpoint(), known_obligations(spark, base).checkpoint()
    payments = match_payments(read_landing(spark, payment_landing, PAYMENT_SCHEMA, files_per_batch), obligations)
    paid = payments.where(F.col("applied") & (F.col("portfolio") == "telecom")).select(
        "account", F.lit(PAID).alias("channel"), F.col("paid_on").alias("day"), "amount", event_id(*PAYMENT_KEY))
    calls = call_touches(read_landing(spark, call_landing, CALL_LOG_SCHEMA, files_per_batch), event_id(*fb.CALL_COLUMNS))
    sends = send_touches(read_landing(spark, send_landing, SEND_LOG_SCHEMA, files_per_batch),
                         email_account_map(portfolio).checkpoint(), event_id(*fb.SEND_COLUMNS))
    events = paid.unionByName(calls.unionByName(sends), allowMissingColumns=True).where("day IS NOT NULL").join(
        terms.select(F.col("cuenta").alias("account")), "account", "left_semi")
    rows = events.select(*EVENT_SCHEMA.names[:-1], F.lit(1).cast("long").alias("copies"))
    alerts = PayoffAlerts(root.rstrip("/"))
    run_batches(rows, checkpoint, lambda added, batch: alerts.take(added, batch, terms))
    return alerts
