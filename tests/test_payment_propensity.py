"""Payment chances against the payments that followed, and against files that landed later."""

from datetime import date, datetime, time

from pyspark.sql import functions as F

from outreach.plans import payment_propensity as pp
from outreach.sources.tables import CALL_LOG, PAYMENTS, SEND_LOG, TELECOM_PORTFOLIO, landed_by, read_table, table_path


def test_likelier_payers_come_first(spark, sf001, scratch_dir):
    ranked = pp.payment_propensity(spark, sf001)
    paid = pp.payers(spark, sf001, pp.AS_OF, date(2026, 12, 30), date(2027, 12, 31)).withColumn("paid", F.lit(True))
    rows = sorted(ranked.join(paid, "cuenta", "left").collect(), key=lambda r: r["rank"])
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1)) and len({r["cuenta"] for r in rows}) == len(rows) > 1000
    assert rows == sorted(rows, key=lambda r: (-r["probability"], r["cuenta"]))
    yes, no = ([r["probability"] for r in rows if bool(r["paid"]) is paid] for paid in (True, False))
    higher = sum((a > b) + (a == b) / 2 for a in yes for b in no)
    assert higher > 0.6 * len(yes) * len(no)
    assert abs(sum(yes + no) / len(rows) - len(yes) / len(rows)) < 0.05

    # What landed after the day changes nothing.
    for table in (CALL_LOG, PAYMENTS, SEND_LOG, TELECOM_PORTFOLIO, "auto_portfolio", "retail_portfolio"):
        own = read_table(spark, sf001, table)
        known = landed_by(own, datetime.combine(pp.AS_OF, time.max)) if "file_time" in own.columns else own
        known.write.parquet(table_path(scratch_dir, table))
    assert sorted(pp.payment_propensity(spark, scratch_dir).collect()) == sorted(ranked.collect())


def test_without_any_payer_all_chances_are_equal(spark):
    accounts = spark.createDataFrame([("1", 0, 0, 0, 4, "30", "RR"), ("2", 1, 0, 0, 4, None, None)],
                                     "cuenta string, payments int, lapsed int, contacts int, digits int, stage string, origin string")
    nobody = accounts.select("cuenta").limit(0)
    assert [r[0] for r in accounts.select(pp.fit_chance(accounts, nobody)).collect()] == [0.25, 0.25]
    assert accounts.select(pp.fit_chance(accounts.limit(0), nobody)).first()[0] == 0.5
