"""Column rules on small hand-built rows, including junk and NULL values."""

from decimal import Decimal

from pyspark.sql import functions as F

from outreach import rules
from outreach.functions import dates as dt
from outreach.functions import labels as lb
from outreach.functions import money as mn
from outreach.functions import phones as ph
from outreach.functions import text as tx
from outreach.operators import filters as fl


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_campaign_mobile_range(spark):
    got = one_col(spark, ["3000000008", "3000000009", "3599999999", "3600000000", "abc", None, " 3101234567.0 "],
                  lambda c: fl.phone_class(c, "Celular"))
    assert got == [None, "3000000009", "3599999999", None, None, None, "3101234567"]


def test_email_cleaning_and_channel(spark):
    # Made-up addresses for the test.
    emails = ["Ana@Example.com", "notiene@example.com", "a@example.com,b@example.com", "none", None, " "]
    got = one_col(spark, emails, fl.usable_email)
    assert got == ["ana@example.com", None, "a@example.com,b@example.com", None, None, None]
    assert one_col(spark, ["a@x.co", "a@x.co;b@y.co"], fl.email_channel) == ["EMAIL", "DELIMITAR"]


def test_clean_name(spark):
    names = ["Sra. Ana  Muñoz 3", "Israel Rojas", "SR/SRA luis paz", "MUÃ‘OZ PEREZ", None, "123"]
    assert one_col(spark, names, tx.clean_name) == ["ANA MUNOZ", "ISRAEL ROJAS", "LUIS PAZ", "MUNOZ PEREZ", None, ""]


def test_short_name(spark):
    got = one_col(spark, ["ANA MARIA PAZ", "JUAN DE LA CRUZ", "ANA PAZ", "ANA"], tx.short_name)
    assert got == ["MARIA", "JUAN", "PAZ", None]


def test_net_amount_and_format(spark):
    df = spark.createDataFrame([("100000", d) for d in ["80", "10%", "N/A", "abc", "Sin Descuento", None]],
                               "g string, d string")
    rows = df.select(mn.net_amount(mn.parse_amount("g"), mn.discount_percent("d")).alias("n")).collect()
    assert [r.n for r in rows] == [20000, 90000, 100000, None, 100000, 100000]
    money = one_col(spark, [1234567, -1234], lambda c: mn.format_money(c), "bigint")
    assert money == ["$ 1,234,567", "$ -1,234"]
    assert one_col(spark, ["1234.5"], lambda c: mn.decimal_comma(mn.parse_amount(c))) == ["1234,50"]


def test_amount_parsing_rejects_junk(spark):
    got = one_col(spark, ["12.5", "-3", "1,5", "N/A", "", None, "3000000000"], mn.parse_amount)
    assert got == [Decimal("12.500000"), Decimal("-3.000000"), None, None, None, None, Decimal("3000000000.000000")]


def test_telecom_band(spark):
    df = spark.createDataFrame([("20000",), ("20000.9",), ("20001",), ("2000001",), (None,)], "a string")
    got = [r[0] for r in df.select(mn.band(mn.whole_units(mn.parse_amount("a")))).collect()]
    assert got == ["1 Menos a 20 mil", "1 Menos a 20 mil", "2 Entre 20 a 50 mil", rules.TELECOM_TOP_BAND, None]


def test_settlement_offer(spark):
    df = spark.createDataFrame([(10_000_000, "Integral", "R3")], "d long, t string, r string")
    got = df.select(mn.settlement_offer(F.col("d").cast("decimal(20,0)"), mn.auto_fee_basis_points(F.col("t")),
                                        mn.auto_payable_share(F.col("r")))).first()[0]
    assert got == 5_142_600


def test_intake_stage(spark):
    df = spark.createDataFrame(
        [("BSCS", "Y", "N", "Y", "N", "x", "30"), ("SGA", "N", "N", "N", "N", "x", "150"),
         ("RR", "N", "N", "N", "Y", "x", "0"), ("BSCS", "N", "Y", "N", "N", "PrePotencial Convergente Pyme_2", "0"),
         ("ASCARD", None, None, None, None, "x", None)],
        "o string, p string, pp string, w string, r string, c string, s string")
    got = [x[0] for x in df.select(lb.intake_stage(*[F.col(c) for c in ["o", "p", "pp", "w", "r", "c", "s"]])).collect()]
    assert got == ["Potencial", "120 - 180", "Potencial a Castigar", "Prepotencial Especial", None]


def test_days_between_due_dates(spark):
    df = spark.createDataFrame([("2024-01-10",), ("10/01/2024",), ("2024-01-20",), ("abc",), ("2024-02-30",)], "d string")
    got = [r[0] for r in df.select(dt.days_between(F.lit("2024-01-15").cast("date"), dt.parse_date("d"))).collect()]
    assert got == [5, 5, -5, None, None]


def test_call_time(spark):
    got = one_col(spark, ["2026-12-01T10:00:00.000-05:00", "2026-12-01 10:00:00", "2026-12-01T10:00:00.000-05:00 ",
                          "2026-13-01 10:00:00", None], lambda c: dt.call_time(c).cast("string"))
    assert got == ["2026-12-01 10:00:00", "2026-12-01 10:00:00", "2026-12-01 10:00:00", None, None]


def test_landline_repair(spark):
    df = spark.createDataFrame([("2345678", "CALI/VALLE"), ("2345678", None), ("42345678", "BOGOTA"),
                                ("2345678", "NARNIA")], "d string, city string")
    got = [r[0] for r in df.select(ph.repaired_landline(F.col("d"), ph.area_digit(F.col("city")))).collect()]
    assert got == ["6022345678", "6012345678", "6042345678", None]


def test_call_outcome(spark):
    got = spark.createDataFrame([("XFER",), ("AB",), ("NA",), ("ZZ",), ("xfer",)], "s string").select(
        lb.call_status_description("s"), lb.is_effective("s"), lb.is_touch("s")).collect()
    assert [tuple(r) for r in got] == [
        ("Se reprodujo mensaje completo", True, True), ("Buzon de voz lleno", False, True),
        ("No contesta", False, False), ("error", False, False), ("error", False, False)]
