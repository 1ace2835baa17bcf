"""Jobs on rows that are easy to lose: uneven batches, empty phones, large or finely divided amounts."""

import csv
import glob
import os

import pytest
from pyspark.sql import functions as F

from outreach import rules
from outreach.functions import labels, money
from outreach.operators.components import connected_components
from outreach.operators.filters import amount_between
from outreach.operators.reshape import pivot_slots
from outreach.plans import campaign_reports, campaigns, feedback, retail_auto
from outreach.sources.delimited import scan_folder, scan_same_layout, split_contiguous
from outreach.streaming import feeds


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_batches_hold_every_row_in_order(spark, scratch_dir, adaptive):
    spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    try:
        rows = spark.range(40_000).select((F.col("id") * 7919 % 40_000).alias("k"), F.lit("x" * 50).alias("wide"))
        split_contiguous(rows.repartition(6), f"{scratch_dir}/batches", 4, order_by=["k"])
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    for batch in range(1, 5):
        keys = []
        for path in glob.glob(os.path.join(scratch_dir, "batches", f"batch={batch}", "*.csv")):
            with open(path) as file:
                keys += [int(r["k"]) for r in csv.DictReader(file, delimiter=";")]
        assert sorted(keys) == list(range((batch - 1) * 10_000, batch * 10_000))


def test_slots_keep_keys_without_values(spark):
    rows = spark.createDataFrame([("a", "2"), ("a", "1"), ("a", None), ("b", None)], "k string, v string")
    assert {tuple(r) for r in pivot_slots(rows, ["k"], "v", 2, "s").collect()} == {("a", "1", "2"), ("b", "", "")}


def test_amounts_of_any_length(spark):
    texts = ["1234.5678901", "0.99999999", "99999999999999999", "9" * 30, "-5", "1,5", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in rows.select(money.whole_units(money.parse_amount("t"))).collect()]
    assert got == [1234, 0, 99999999999999999, None, -5, None, None]


def test_amounts_without_bounds_are_all_selected(spark):
    rows = spark.createDataFrame([(-5,), (10**13,), (None,)], "a long")
    assert rows.where(amount_between(F.col("a"), None, None)).count() == 2
    assert rows.where(amount_between(F.col("a"), 0, None)).count() == 1


def test_long_chains_are_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(900, 800), (5, 5), (None, 7)], "a long, b long")
    groups = {r["node"]: r["component"] for r in connected_components(links, "a", "b").collect()}
    assert groups == {**dict.fromkeys(range(301), 0), 800: 800, 900: 800}
    assert connected_components(links.limit(0), "a", "b").count() == 0


def test_auto_offer_uses_the_exact_debt_and_values_as_given(spark):
    # Worked by hand: debt x (1 + fee) x share, then cut to whole units.
    rows = spark.createDataFrame(
        [("1000.75", "Integral", "R1"), ("1000.75", "INTEGRAL", "r2")], "deuda_total string, tipo_de_cliente string, rango string"
    ).select("*", F.lit("1").alias("cuenta"), F.lit("ANA PAZ").alias("nombrecompleto"))
    exact, other = retail_auto.prepare_auto(rows).orderBy("rango").select("fee_bp", "share", "offer").collect()
    assert exact["offer"] == int(1000.75 * (1 + exact["fee_bp"] / 10_000) * exact["share"] / 100)
    assert exact["fee_bp"] > 0 and exact["share"] < 100
    assert tuple(other) == (0, 100, 1000)


def test_special_prepotencial_needs_its_origin(spark):
    from outreach import rules
    campaign = rules.PREPOTENCIAL_SPECIAL_CAMPAIGNS[0]
    rows = spark.createDataFrame([("BSCS",), ("ASCARD",)], "o string").select("o", labels.intake_stage(
        F.col("o"), *[F.lit("N")] * 4, F.lit(campaign), F.lit("Prepotencial")).alias("stage"))
    assert {tuple(r) for r in rows.collect()} == {("BSCS", "Prepotencial Especial"), ("ASCARD", "Prepotencial")}


def test_agent_hours_with_an_unreadable_day(spark):
    rows = spark.createDataFrame(
        [("u1", "2026-10-01 00:00:00", "08:00,14:00", "12:00", "s1"), ("u1", "2026-10-01 00:00:00", "08:00,14:00", "12:00", "s2"),
         ("u2", "someday", "08:00", "09:30", "s1")],
        "usuario string, fecha string, usuhoraentrada string, usuhorasalida string, sede string")
    got = {r["usuario"]: (r["sessions"], r["minutes"], r["open_entries"]) for r in feedback.agent_daily_hours_from(rows).collect()}
    assert got == {"u1": (2, 480, 2), "u2": (1, 90, 0)}


def test_preview_counts_an_account_once(spark):
    rows = spark.createDataFrame(
        [("30", "RR", "1", "3002", 50), ("60", "RR", "1", "3001", 70), ("60", "RR", "1", "3003", 70), ("otros", None, "2", "3001", 5)],
        "Edad_Mora string, CRM string, Cuenta_Next string, Dato_Contacto string, DEUDA_REAL long")
    cells = {(r["stage"], r["origin"]): tuple(r)[2:] for r in campaign_reports.campaign_preview_from(rows).collect()}
    assert len({stage for stage, _ in cells} - {"Total", "otros"}) == 15
    assert cells["30", "RR"] == (0, 0, 1) and cells["60", "RR"] == (1, 70, 2) and cells["otros", None] == (1, 5, 1)
    assert cells["Total", "Total"] == (2, 75, 4) and cells["30", "BSCS"] == (0, 0, 0)


def test_preview_adds_up_the_finished_list(spark, sf001):
    campaign = campaigns.telecom_sms(spark, sf001).select("CRM", "Cuenta_Next").collect()
    cells = {(r["stage"], r["origin"]): r for r in campaign_reports.campaign_preview(spark, sf001).collect()}
    assert {o for _, o in cells} - {"Total"} == {r["CRM"] for r in campaign} | set(rules.ORIGINS)
    assert cells["Total", "Total"]["contact_rows"] == len(campaign)
    assert cells["Total", "Total"]["accounts"] == len({r["Cuenta_Next"] for r in campaign})


def test_sms_list_shuffles_each_account_row_once(spark, sf001):
    plan = campaigns.telecom_sms(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and plan.index("Generate explode") < plan.index("Exchange")


def test_phone_matrix_reads_only_columns_that_can_change_it(spark, sf001):
    plan = campaigns.phone_matrix(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "referencia#" in plan
    assert not any(f"{c}#" in plan for c in ("fechapromesa", "customer_type_id", "mejorperfil_mes", "email1"))


def test_only_csv_files_count_as_sms(spark):
    sends = spark.createDataFrame([("SMS/a.csv", "7"), ("SMS/a.txt", "7"), ("EMAIL/a.csv", "7")],
                                  "file_name string, Cuenta string").selectExpr(
        "*", "'1' AS Cuenta_Next", "'30' AS Edad_Mora", "'30' AS Edad_de_Mora", "'' AS NOMBRE_CAMPANA", "'' AS status",
        "'' AS source_id", "'' AS first_name")
    assert feedback.touches_sms_from(sends).first()["Cantidad"] == 1
    assert feeds.touch_rows(sends, sends).where("Recurso = 'Mensajeria'").count() == 1


def test_one_word_names_are_greeted(spark):
    columns = "`NOMBRE CORTO` string, Nombre_Completo string, CRM string, PRODUCTO string, Form_Moneda string, " \
              "Referencia string, DCTO string, Fecha_Envio string"
    rows = spark.createDataFrame([(None, "MADONNA", "RR", "Hogar", "$ 5", "9", "10%", "31/12/2026")], columns)
    row = campaign_reports.render_messages(rows).first()
    assert all(row[f"SMS_{i}"] for i in range(1, 22)) and "MADONNA" in row["SMS_1"]


def test_folder_scans_keep_quoted_values(spark, scratch_dir):
    line = '"p ""q;r"" s";3; x \n'
    with open(os.path.join(scratch_dir, "one.csv"), "w") as file:
        file.write('"a;b";c;d\n' + line)
    with open(os.path.join(scratch_dir, "two.csv"), "w") as file:
        file.write("d;c\n0;" + '"two\nlines"\n')
    rows = {r["file_name"]: r for r in scan_folder(spark, scratch_dir, csv_sep=";", multi_line=True).collect()}
    assert tuple(rows["one.csv"])[:3] == ('p "q;r" s', "3", " x ") and rows["two.csv"]["c"] == "two\nlines"
    assert rows["two.csv"]["a;b"] is None
    same = scan_same_layout(spark, scratch_dir, ["x", "y", "z"]).where("y = '3'").first()
    assert tuple(same) == ('p "q;r" s', "3", " x ")
