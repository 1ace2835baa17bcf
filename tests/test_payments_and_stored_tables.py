"""Payment jobs on hand-worked rows, and stored tables that are merged more than once."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from outreach.plans import engagement, payments, portfolio
from outreach.plans.campaigns import PORTFOLIO_COLUMNS
from outreach.sources.versions import publish, read_newest
from outreach.streaming import feeds


def strings(spark, columns, rows):
    """Rows given as dicts over all-string columns; what a row leaves out is NULL."""
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], ", ".join(f"`{c}` string" for c in columns))


def account(cuenta, day, **values):
    return {"cuenta": cuenta, "cuenta2": f"9.{cuenta}", "identificacion": "1", "fecha_asignacion": day, **values}


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    """A small set of tables made up for these tests."""
    folder = str(tmp_path_factory.mktemp("tables"))
    seen = datetime(2026, 12, 20)
    paid = [("1-00", "02/12/2026", "60.005"), ("1-00", "02/12/2026", "60.005"), ("9.200", "2026-12-03", "10"),
            ("100", "04/12/2026", "-60.01"), ("A 7", "04/12/2026", "5"), ("100", "31/02/2026", "1,5"), (None, "04/12/2026", "5"),
            ("777", "04/12/2026", "5")]
    tables = {
        "portfolio": strings(spark, PORTFOLIO_COLUMNS, [
            account("100", "2026-12-01", origen="RR", Mod_init_cta="100"), account("200", "01/12/2026", origen="RR", Mod_init_cta="300"),
            account("300", "2026-12-30", Mod_init_cta="x"), account("400", "2027-01-01", origen="RR")]),
        "auto_portfolio": strings(spark, ["cuenta"], [{"cuenta": "A-7"}, {"cuenta": "100"}]),
        "retail_portfolio": strings(spark, ["Llave"], [{"Llave": "R1"}]),
        "payments": spark.createDataFrame(
            [("p.csv", seen, o, "1", f, v, None) for o, f, v in paid],
            "file_name string, file_time timestamp_ntz, obligacion string, identificacion string, fecha string, valor string, asesor string"),
        "call_log": spark.createDataFrame([], feeds.CALL_LOG_SCHEMA),
        "send_log": spark.createDataFrame([
            tuple({"file_name": f"{c}/a.csv", "file_time": seen, "Fecha_Envio": d, "Cuenta_Next": "100", "Cuenta": n}.get(f.name)
                  for f in feeds.SEND_LOG_SCHEMA)
            for c, d, n in [("SMS", "25/11/2026", "1"), ("SMS", "30/11/2026", "2"), ("BOT", "30/11/2026", "3"), ("SMS", "03/12/2026", "4")]],
            feeds.SEND_LOG_SCHEMA),
    }
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_payments_are_matched_once_or_set_aside(spark, base):
    rows = {(r["obligacion"], r["valor"]): r for r in payments.payments_load(spark, base).collect()}
    assert len(rows) == 7
    got = {k: (r["portfolio"], r["account"], r["amount"], r["copies"], r["reasons"]) for k, r in rows.items()}
    assert got == {
        ("1-00", "60.005"): ("telecom", "100", Decimal("60.01"), 2, []),
        ("9.200", "10"): ("telecom", "200", Decimal(10), 1, []),
        ("100", "-60.01"): ("telecom", "100", Decimal("-60.01"), 1, []),
        ("A 7", "5"): ("auto", "A7", Decimal(5), 1, []),
        ("100", "1,5"): ("telecom", "100", None, 1, ["bad_amount", "bad_date"]),
        (None, "5"): (None, None, Decimal(5), 1, ["no_account"]),
        ("777", "5"): (None, None, Decimal(5), 1, ["unknown_account"]),
    }


def test_payments_are_credited_to_the_last_contact_day(spark, base):
    got = {(r["account"], r["paid_on"].day): tuple(r)[2:] for r in payments.payment_attribution(spark, base).collect()}
    assert got == {
        ("100", 2): (1, Decimal("60.01"), date(2026, 11, 30), "BOT,SMS", 3),
        ("100", 4): (1, Decimal("-60.01"), date(2026, 12, 3), "SMS", 3),
        ("200", 3): (1, Decimal(10), None, None, 0),
    }


def test_recovery_has_every_day_and_falls_with_reversals(spark, base):
    rows = payments.recovery_curve(spark, base, datetime(2026, 12, 31)).collect()
    curve = {(r["assigned"].day, r["origen"], r["day"]): tuple(r)[3:] for r in rows}
    assert len(curve) == len(rows) == 31 + 2
    assert curve[1, "RR", 0] == (2, 400, 0, Decimal(0), 0.0)
    assert curve[1, "RR", 1] == (2, 400, 1, Decimal("60.01"), 60.01 / 400)
    assert curve[1, "RR", 2] == (2, 400, 2, Decimal("70.01"), 70.01 / 400)
    assert curve[1, "RR", 30] == (2, 400, 2, Decimal(10), 0.025)
    assert curve[30, None, 1] == (1, 0, 0, Decimal(0), None)


def test_directory_keeps_the_inserts_of_every_merge(spark, scratch_dir):
    schema = "identificacion string, cuenta string, dato string, ciudad string, depto string, tipodato string, last_effective timestamp_ntz, origin string"
    publish(spark.createDataFrame([("1", "a", "3001", "x", "y", "celular", None, "directory")], schema), scratch_dir)

    def updates(*rows):
        return spark.createDataFrame(rows, "cuenta string, dato string, last_effective timestamp_ntz, identificacion string")
    early, late = datetime(2026, 12, 1), datetime(2026, 12, 2)
    for batch in [updates(("a", "3001", late, "1"), ("b", "3002", late, "2"))] * 2 + [updates(("a", "3001", early, "1"), ("c", "3003", early, "3"))]:
        engagement.upsert_directory_table(spark, scratch_dir, batch)
    got = {(r["cuenta"], r["dato"], r["last_effective"], r["origin"]) for r in read_newest(spark, scratch_dir).collect()}
    assert got == {("a", "3001", late, "directory"), ("b", "3002", late, "calls"), ("c", "3003", early, "calls")}


def test_history_does_not_depend_on_the_order_of_snapshots(spark, scratch_dir):
    days = [("2026-10-01", "30"), ("2026-11-01", "60"), ("2026-12-01", "30")]
    snapshots = [strings(spark, PORTFOLIO_COLUMNS, [account("1-0", d, marca=m)]) for d, m in days]
    for at in (0, 2, 1, 1):
        portfolio.upsert_history(spark, f"{scratch_dir}/states", f"{scratch_dir}/history", snapshots[at])
    got = sorted((r["valid_from"].month, r["marca"], r["is_current"]) for r in read_newest(spark, f"{scratch_dir}/history").collect())
    assert got == [(10, "30", False), (11, "60", False), (12, "30", True)]
