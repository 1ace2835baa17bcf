"""Unapplied payments, agents' tasks, campaign lift and assignment changes, on rows made up for the test."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from outreach.plans import assignment_changes, collection, list_files
from outreach.plans.campaigns import PORTFOLIO_COLUMNS


def test_payments_go_to_the_debt_paid_last(spark):
    def payment(account, debtor, day, reasons=()):
        return (f"o{day}", debtor, f"{day}", "5", None, "telecom" if account else None, account, date(2026, 12, day), Decimal(5), list(reasons), not reasons)
    payments = spark.createDataFrame([
        payment("a", "1", 1), payment("b", "1", 3), payment("b", "1", 9), payment("a", "1", 9), payment("d", "3", 2), payment("e", "3", 2),
        payment(None, "1", 2, ["no_account"]), payment(None, " 1.", 4, ["unknown_account"]), payment(None, "1", 10, ["no_account"]),
        payment(None, "2", 5, ["no_account"]), payment(None, "3", 6, ["no_account"]), payment(None, None, 7, ["no_account"]),
        payment(None, "2", 8, ["bad_date", "no_account"])],
        "obligacion string, identificacion string, fecha string, valor string, asesor string, portfolio string, account string, "
        "paid_on date, amount decimal(18,2), reasons array<string>, applied boolean")
    debts = spark.createDataFrame([("1", "telecom", "a"), ("1", "telecom", "b"), ("2", "auto", "c"), ("3", "telecom", "d"), ("3", "telecom", "e")],
                                  "payer string, portfolio string, account string")
    rows = collection.match_unapplied(payments, debts).collect()
    found = {(int(r["fecha"]), r["account"]): (r["candidates"], r["last_payment"] and r["last_payment"].day, r["proposed"]) for r in rows}
    assert len(rows) == len(found) and found == {
        (2, "a"): (2, 1, True), (2, "b"): (2, None, False), (4, "a"): (2, 1, False), (4, "b"): (2, 3, True), (10, "a"): (2, 9, False),
        (10, "b"): (2, 9, False), (5, "c"): (1, None, True), (6, "d"): (2, 2, False), (6, "e"): (2, 2, False), (7, None): (0, None, False)}


def test_debtors_are_dealt_in_turn(spark):
    debtors = spark.createDataFrame([(str(i), Decimal(100 - i // 2)) for i in range(7)], "identificacion string, debt decimal(28,2)")
    logins = spark.createDataFrame([(" B ", "Telecom", "2026-12-31 00:00:00"), ("A", "TELECOM", "2026-12-25"), ("A", "telecom ", "2026-12-26"),
                                    ("C", "AUTO", "2026-12-31"), ("D", "TELECOM", "2026-12-24")], "usuario string, campana string, fecha string")
    agents = collection.agents_at_work(logins, datetime(2026, 12, 31))
    plan = {r["identificacion"]: (r["asesor"], r["prioridad"]) for r in collection.share_out(debtors, agents).collect()}
    assert plan == {str(i): ("AB"[i % 2], i // 2 + 1) for i in range(7)}
    alone = collection.share_out(debtors, agents.limit(0)).collect()
    assert len(alone) == 7 and {(r["asesor"], r["prioridad"]) for r in alone} == {(None, None)}


def test_lift_of_a_campaign(spark):
    campaign = spark.createDataFrame([("1", "a", "treated"), ("1", "b", "treated"), ("1", "b", "treated"), ("2", "c", "treated"), ("3", "d", "holdout"),
                                      ("4", "e", "holdout")], "Identificacion string, Cuenta_Next string, group string")
    payments = spark.createDataFrame([("a", Decimal(5), True), ("b", Decimal(7), True), ("c", Decimal(-2), False), ("x", Decimal(9), True)],
                                     "account string, amount decimal(28,2), paid boolean")
    rows = {r["group"]: tuple(r)[1:] for r in collection.lift_of(campaign, payments).collect()}
    margin = pytest.approx(1.96 * (0.25 / 2) ** 0.5)
    assert rows == {"holdout": (2, 0, 0, 0.0, 0.5, margin), "treated": (2, 1, 10, 0.5, 0.5, margin), "all": (4, 1, 10, 0.25, 0.5, margin)}
    empty = {r["group"]: tuple(r)[1:] for r in collection.lift_of(campaign.where("group = 'treated'"), payments).collect()}
    assert empty["holdout"] == (0, 0, 0, None, None, None) and empty["all"] == (2, 1, 10, 0.5, None, None)


def test_assignment_files_with_short_lines(spark, scratch_dir):
    fields = {1: "1.0", 2: "4-1", 3: "RR", 9: "10.5", 15: "01/12/2026"}
    header = ";".join(f"campo_{n:02d}" for n in range(1, 57))
    line = ";".join(fields.get(n, "") for n in range(1, 16))
    collapsed = ";".join([*line.replace("4-1", "42").split(";"), "x", '"street; 5;a;b"'])
    Path(scratch_dir, "in").mkdir()
    Path(scratch_dir, "in", "a.csv").write_text(f"{header}\n{line}\n{collapsed}\n")
    Path(scratch_dir, "in", "b.csv").write_text(f"{header}\n{line.replace('4-1', '43')}\n")
    rows = {r["source_row"]: r for r in assignment_changes.read_assignment_files(spark, f"{scratch_dir}/in").collect()}
    assert [rows[i]["2_"] for i in (1, 2, 3)] == ["4-1", "42", "43"]
    assert [rows[2][f"{n}_"] for n in range(16, 22)] == ["x", "street", " 5", "a", "b", None]

    def account(number, debtor, amount, origin="rr "):
        values = dict.fromkeys(PORTFOLIO_COLUMNS) | {"cuenta": number, "identificacion": debtor, "Mod_init_cta": amount, "origen": origin}
        return tuple(values.values())
    portfolio = spark.createDataFrame([account("41", "10", "10.50"), account("4-2", "11", None), account("44", "1", "1")],
                                      ", ".join(f"`{c}` string" for c in PORTFOLIO_COLUMNS))
    assigned = assignment_changes.current_accounts_from(assignment_changes.read_assignment_files(spark, f"{scratch_dir}/in"))
    changes = assignment_changes.assignment_changes(assigned, portfolio)
    assert {r["account"]: (r["change"], r["differs"]) for r in changes.collect()} == {
        "41": ("same", []), "42": ("changed", ["debtor", "gross"]), "43": ("new", []), "44": ("withdrawn", [])}
    assignment_changes.write_changes(changes, f"{scratch_dir}/out", parts=1)
    assert Path(scratch_dir, "out", "new", "new Part- 1.csv").read_text().splitlines()[1].startswith("43;")


def test_list_files_hold_every_row_in_order(spark, scratch_dir):
    rows = spark.createDataFrame([(str(i % 5), f'3{i};"x" ', i if i % 3 else None) for i in range(23)], "`the id` string, contact string, amount long")
    lists = {"odd list": list_files.ListFile(rows, ("amount",), "the id", "contact", descending=True, unwritten=("amount",), sep=";")}
    for _ in range(2):
        written = list_files.write_list_files(lists, scratch_dir, datetime(2026, 12, 31), 4)["odd list"].collect()
    written.sort(key=lambda r: (r["file_name"], r["line"]))
    wanted = sorted(rows.collect(), key=lambda r: (r["the id"], r["contact"]))
    wanted.sort(key=lambda r: "" if r["amount"] is None else str(r["amount"]), reverse=True)
    assert [(r["the id"], r["contact"]) for r in written] == [(r["the id"], r["contact"]) for r in wanted]
    assert [r["file_name"] for r in written][::5] == [f"odd list 20261231 Part- {i}.csv" for i in (1, 2, 3, 4, 4)]
