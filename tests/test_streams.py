"""Streaming jobs over files that the tests make up: restarts, late repeats, closed days."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from outreach import rules
from outreach.plans import feedback
from outreach.plans.campaigns import PORTFOLIO_COLUMNS
from outreach.sources.versions import read_newest
from outreach.streaming import feeds, payoff_alerts


def call_file(spark, landing, day, accounts, landed=None):
    """One file with a connected call to each account on `day` of December 2026."""
    landed = landed or datetime(2026, 12, day, 20)
    rows = [(f"ivr/{landed:%m%d}.csv", landed, f"2026-12-{day:02} 10:00:00", "TT", "1", a, "5", "3001", "RR", "30", None)
            for a in accounts]
    spark.createDataFrame(rows, feeds.CALL_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(landing)


@pytest.fixture()
def touch_status(monkeypatch):
    monkeypatch.setattr("outreach.rules.TOUCH_CODES", ("TT",))


def test_late_repeats_count_once_and_reading_stays_short(spark, scratch_dir):
    landing, path = f"{scratch_dir}/calls", f"{scratch_dir}/table"
    for day in range(1, 24):
        call_file(spark, landing, day, ["a", "b"])
    feeds.ingest_call_files(spark, landing, path, f"{scratch_dir}/ckpt", files_per_batch=1)
    call_file(spark, landing, 1, ["a"], datetime(2027, 3, 1))
    query = feeds.ingest_call_files(spark, landing, path, f"{scratch_dir}/ckpt", files_per_batch=1)
    assert not query.lastProgress["stateOperators"]
    table = feeds.distinct_calls_table(path)
    assert len(table.parts(spark)) < 8
    got = feeds.read_distinct_calls(spark, path)
    assert sorted(map(str, got.collect())) == sorted(map(str, feedback.dedup_calls(spark.read.parquet(landing)).collect()))
    assert got.count() == 46 and got.where("copies = 2").first()["first_seen"] == datetime(2026, 12, 1, 20)
    # A batch repeated after a failure changes nothing, whether or not it is part of a base by now.
    again = spark.read.parquet(landing).limit(5).select(
        *feedback.CALL_COLUMNS, F.struct("file_time", "file_name").alias("first"), F.lit(1).cast("long").alias("copies"))
    table.merged(again).write.parquet(f"{path}/batch=3-0")
    assert sorted(map(str, feeds.read_distinct_calls(spark, path).collect())) == sorted(map(str, got.collect()))


def test_days_close_after_their_allowance(spark, scratch_dir, touch_status):
    calls, sends = f"{scratch_dir}/calls", f"{scratch_dir}/sends"
    spark.createDataFrame([], feeds.SEND_LOG_SCHEMA).write.parquet(sends)

    def published(**options):
        feeds.stream_daily_touches(spark, calls, sends, f"{scratch_dir}/days", f"{scratch_dir}/late", f"{scratch_dir}/ckpt", 7)
        feeds.publish_closed_days(spark, f"{scratch_dir}/days", f"{scratch_dir}/closed", 7, **options)
        return {r["day"].day: (r["touches"], r["late_events"]) for r in read_newest(spark, f"{scratch_dir}/closed").collect()}

    call_file(spark, calls, 1, ["a", "b"])
    call_file(spark, calls, 2, ["a"])
    assert published() == {}
    call_file(spark, calls, 9, ["c"], datetime(2026, 12, 9, 1))
    assert published() == {1: (2, 0)}
    call_file(spark, calls, 1, ["late"], datetime(2026, 12, 9, 1) + timedelta(hours=1))
    assert published() == {1: (2, 1)}
    assert published(ended=True) == {1: (2, 1), 2: (1, 0), 9: (1, 0)}
    assert spark.read.parquet(f"{scratch_dir}/late").first()["day"] == date(2026, 12, 1)


def test_payoff_alerts_are_corrected_by_late_payments(spark, scratch_dir):
    """The portfolio, payments and calls are made up for the test."""
    base, payments, calls, sends = (f"{scratch_dir}/{n}" for n in ("base", "payments", "calls", "sends"))
    account = dict.fromkeys(PORTFOLIO_COLUMNS) | {"identificacion": "1", "cuenta": "4-0", "cuenta2": "9", "Mod_init_cta": "100",
                                                  "fecha_asignacion": "2026-12-01"}
    text = ", ".join(f"`{c}` string" for c in PORTFOLIO_COLUMNS)
    spark.createDataFrame([tuple(account.values())], text).write.parquet(f"{base}/portfolio.parquet")
    spark.createDataFrame([], "cuenta string").write.parquet(f"{base}/auto_portfolio.parquet")
    spark.createDataFrame([], "Llave string").write.parquet(f"{base}/retail_portfolio.parquet")
    spark.createDataFrame([], feeds.SEND_LOG_SCHEMA).write.parquet(sends)

    def pay(day, amount):
        rows = [("p.csv", datetime(2026, 12, 30), "40", "1", f"{day:02}/12/2026", str(amount), None)]
        spark.createDataFrame(rows, payoff_alerts.PAYMENT_SCHEMA).coalesce(1).write.mode("append").parquet(payments)

    def given():
        alerts = payoff_alerts.stream_payoff_alerts(spark, base, payments, calls, sends, f"{scratch_dir}/alerts", f"{scratch_dir}/ckpt")
        batch = max(int(p.rsplit("=", 1)[1].split("-")[0]) for p in alerts.changes.parts(spark))
        return ({(r["day"].day, r["paid_off"].day, r["touches"]) for r in alerts.read(spark).collect()},
                {(r["day"].day, r["change"]) for r in alerts.changes.part(spark, batch).collect()})

    status = rules.TOUCH_CODES[0]
    for day in (5, 10):
        rows = [("a.csv", datetime(2026, 12, day, 20), f"2026-12-{day:02} 10:00:00", status, "1", "4-0", "5", "3001", "RR", "30", None)]
        spark.createDataFrame(rows * 2, feeds.CALL_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(calls)
    pay(1, 60)
    assert given() == (set(), set())
    pay(7, 40)
    assert given() == ({(10, 7, 1)}, {(10, "new")})
    pay(3, 41)
    assert given() == ({(5, 3, 1), (10, 3, 1)}, {(5, "new"), (10, "changed")})
    pay(3, 41)
    assert given() == ({(5, 3, 1), (10, 3, 1)}, set())
    pay(2, -10)
    assert given() == ({(10, 7, 1)}, {(5, "withdrawn"), (10, "changed")})
    pay(12, -500)
    assert given() == ({(10, 7, 1)}, set())
