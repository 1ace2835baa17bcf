"""Jobs that read or write files, and scores of phones without calls, on rows made up for the tests."""

import csv
import glob
import os
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from outreach.plans import campaign_files, intake, list_files, payments, scoring
from outreach.plans.campaigns import PORTFOLIO_COLUMNS, telecom_sms
from outreach.sources.delimited import read_with_lines, scan_folder, write_equal_parts
from outreach.sources.tables import read_table
from outreach.spec import CampaignSpec
from tests.test_payments_and_stored_tables import account, strings


def data_lines(path):
    with open(path, newline="", encoding="utf-8") as file:
        return list(csv.DictReader(file))


def test_campaign_files_hold_the_lists_in_order(spark, scratch_dir):
    rows = [account(f"{i:03}", "2026-12-01", marca="30", origen="RR", Mod_init_cta="100", referencia="9", identificacion=str(i),
                    nombrecompleto="ANA PAZ", celular1=f"30{i:08}", email1=f"a{i}@b.co", plan=' a;"b\\" ñ ') for i in range(10, 17)]
    strings(spark, PORTFOLIO_COLUMNS, rows).write.parquet(f"{scratch_dir}/portfolio.parquet")
    table = read_table(spark, scratch_dir, "portfolio")
    table.write.options(header=True, sep=";", escape='"', ignoreLeadingWhiteSpace=False,
                        ignoreTrailingWhiteSpace=False).csv(f"{scratch_dir}/landing")
    assert {r["plan"] for r in campaign_files.scan_delimited(spark, f"{scratch_dir}/landing").collect()} == {' a;"b\\" ñ '}

    spec = CampaignSpec(as_of=datetime(2026, 12, 31, 9, 30))
    for _ in range(2):
        got = campaign_files.campaign_files(spark, f"{scratch_dir}/landing", f"{scratch_dir}/out", spec, parts=3).collect()
    assert {name: sum(r["list"] == name for r in got) for name in ("SMS", "EMAIL", "IVR")} == {"SMS": 7, "EMAIL": 7, "IVR": 7}
    sms = sorted((r["file_name"], r["line"], r["account"]) for r in got if r["list"] == "SMS")
    assert sms == [(f"SMS 20261231 Part- {p}.csv", n, a) for p, n, a in [
        (1, 1, "010"), (1, 2, "011"), (2, 1, "012"), (2, 2, "013"), (3, 1, "014"), (3, 2, "015"), (3, 3, "016")]]
    first = data_lines(f"{scratch_dir}/out/SMS-20261231/SMS 20261231 Part- 1.csv")
    assert list(first[0]) == telecom_sms(spark, scratch_dir, spec).columns and first[0]["Cuenta_Next"] == "010"
    ivr = data_lines(f"{scratch_dir}/out/IVR-20261231/IVR 20261231 Part- 1.csv")
    assert [r["SOURCE ID"] for r in ivr] == ["016", "015"]


def test_fewer_rows_than_parts_fill_the_last_file(spark, scratch_dir):
    write_equal_parts(spark.range(2), f"{scratch_dir}/few", 4, [F.col("id")], "few")
    files = glob.glob(f"{scratch_dir}/few/*.csv")
    assert [os.path.basename(f) for f in files] == ["few Part- 4.csv"] and len(data_lines(files[0])) == 2


def test_folders_of_mixed_layouts_keep_file_names(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/in/x y")
    for name, text in [("x y/b c+d.csv", "a,b\n1,2\n"), ("e.txt", "b\tc\n3\t4\n")]:
        with open(f"{scratch_dir}/in/{name}", "w") as file:
            file.write(text)
    got = {r["file_name"]: (r["a"], r["b"], r["c"]) for r in scan_folder(spark, f"{scratch_dir}/in").collect()}
    assert got == {"x y/b c+d.csv": ("1", "2", None), "e.txt": (None, "3", "4")}


def test_intake_outputs_add_up(spark, scratch_dir):
    columns = [intake.raw_field(n) for n in range(1, 57)]

    def row(acct, origin, kind, written_off):
        return {"campo_01": "1", "campo_02": acct, "campo_03": origin, "campo_05": "N", "campo_06": "N", "campo_07": written_off,
                "campo_13": "30", "campo_18": "x", "campo_42": kind, "campo_47": "3001234567"}
    rows = [row("1.0", "RR", "81", "N"), row("1-0", "RR", "81", None), row("2", "BSCS", " 84", "Y"), row("3", "SGA", "abc", "N"), row("4", "x", "1", "N")]
    strings(spark, columns, rows).write.parquet(f"{scratch_dir}/assignment_raw.parquet")
    counts = {r["output"]: (r["rows"], r["accounts"]) for r in intake.assignment_intake_run(spark, scratch_dir, f"{scratch_dir}/out").collect()}
    assert len(counts) == 12
    assert [counts[f"load|{o}"] for o in ("valid", "active", "rejects")] == [(3, 2), (1, 1), (1, 1)]
    assert counts["castigo|Multiorigen"] == counts["castigo|BSCS"] == counts["castigo|BSCS - SGA"] == (1, 1)
    assert counts["castigo|RR"] == (0, 0) and counts["directory"] == (4, 4)
    assert len(glob.glob(f"{scratch_dir}/out/*")) == 12


def test_accounts_that_paid_leave_the_campaigns(spark, scratch_dir):
    common = {"marca": "30", "origen": "RR", "referencia": "9", "nombrecompleto": "ANA PAZ"}
    listed = [account(a, d, Mod_init_cta=n, tipo_pago=t, celular1=f"300000010{a}", **common) for a, d, n, t in [
        ("1", "2026-12-01", "100", None), ("2", "2026-12-01", "100", "Sin Pago"), ("3", None, "x", "Pago Total"), ("4", "2026-12-05", "100", "")]]
    seen = datetime(2026, 12, 20)
    paid = [("1", "02/12/2026", "60"), ("1", "03/12/2026", "40"), ("2", "02/12/2026", "99.5"), ("3", "01/01/2020", "5"),
            ("4", "04/12/2026", "100"), ("2", "01/01/2027", "50")]
    strings(spark, PORTFOLIO_COLUMNS, listed).write.parquet(f"{scratch_dir}/portfolio.parquet")
    strings(spark, ["cuenta"], []).write.parquet(f"{scratch_dir}/auto_portfolio.parquet")
    strings(spark, ["Llave"], []).write.parquet(f"{scratch_dir}/retail_portfolio.parquet")
    spark.createDataFrame([("p.csv", seen, o, "1", f, v, None) for o, f, v in paid],
                          "file_name string, file_time timestamp_ntz, obligacion string, identificacion string, fecha string, "
                          "valor string, asesor string").write.parquet(f"{scratch_dir}/payments.parquet")
    got = {r["cuenta"]: tuple(r)[3:] for r in payments.campaigns_after_payments(spark, scratch_dir).collect()}
    assert got == {
        "1": (Decimal(100), Decimal(0), date(2026, 12, 3), "Pago Total", True),
        "2": (Decimal("99.5"), Decimal("0.5"), date(2026, 12, 2), "Pago Parcial", False),
        "3": (Decimal(5), None, date(2020, 1, 1), "Pago Total", True),
        "4": (Decimal(0), Decimal(100), None, "Sin Pago", False),
    }
    lists = payments.lists_after_payments(spark, scratch_dir)
    assert {(r["Cuenta_Next"], r["TIPO_PAGO"]) for r in lists["sms"].collect()} == {("2", "Pago Parcial"), ("4", "Sin Pago")}


def test_phones_without_calls_take_the_rate_of_similar_phones(spark):
    calls = spark.createDataFrame([("a", "1", "Celular", 1)] * 30 + [("a", "1", "Celular", 0)] * 10,
                                  "account string, phone string, line_type string, hit int")
    known = spark.createDataFrame([("a", "1", "Celular"), ("b", "2", "Celular"), ("b", "3", "Fijo")],
                                  "account string, phone string, line_type string")
    got = {r["phone"]: (r["calls"], r["score"]) for r in scoring.propensity_from(calls, known=known).collect()}
    assert got == {"1": (40, 0.75), "2": (0, 0.75), "3": (0, 0.75)}


def test_one_lucky_call_does_not_set_the_hour(spark):
    rows = [("1", 10, 1)] * 300 + [("1", 10, 0)] * 100 + [("1", 9, 0)] * 400 + [("2", 20, 1)] + [("3", 9, 0)]
    calls = spark.createDataFrame(rows, "phone string, hour int, hit int").withColumn("line_type", F.lit("Celular"))
    best = {r["phone"]: r["best_hour"] for r in scoring.best_hour_from(calls).collect()}
    assert best["1"] == best["3"] == 10


def test_scores_beat_the_overall_rate_where_phones_differ(spark):
    # Made-up calls: every phone answers two of three calls or one of ten, before and after the cutoff.
    rows = spark.range(6000).select(
        F.lit("a").alias("account"), (F.col("id") % 100).cast("string").alias("phone"), F.lit("Celular").alias("line_type"),
        F.when(F.col("id") < 4000, "2026-11-01").otherwise("2026-12-01").cast("timestamp_ntz").alias("call_time"),
        F.when(F.col("id") % 2 == 0, F.floor(F.col("id") / 100) % 3 < 2).otherwise(F.floor(F.col("id") / 100) % 10 == 0).cast("int").alias("hit"))
    loss = scoring.holdout_log_loss(rows, date(2026, 12, 1)).first()
    assert loss["n"] == 2000 and loss["model"] < 0.85 * loss["baseline"]


def test_parts_are_written_and_numbered_without_sorting_them_again(spark, scratch_dir):
    rows = spark.range(1003).select((F.col("id") * 7 % 1003).alias("n"), F.lit("x" * 50).alias("text"))
    write_equal_parts(rows, f"{scratch_dir}/many", 4, [F.col("n")], "many")
    files = [data_lines(f"{scratch_dir}/many/many Part- {i}.csv") for i in range(1, 5)]
    assert [len(f) for f in files] == [250, 250, 250, 253]
    assert [int(r["n"]) for f in files for r in f] == list(range(1003))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")  # several splits in each file
    try:
        back = read_with_lines(spark, f"{scratch_dir}/many", ["n", "text"])
        got = {(r["file_name"], r["line"]): r["n"] for r in back.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == {(f"many Part- {i}.csv", line): r["n"] for i, f in enumerate(files, 1) for line, r in enumerate(f, 1)}
    # A file's lines never meet in one task: only counts of its splits are put in order.
    plan = back._jdf.queryExecution().optimizedPlan().toString()
    assert "row_number" not in plan and "sum(__n" in plan


def test_list_files_number_lines_from_counts(spark, scratch_dir):
    rows = spark.createDataFrame([(str(i), f"30{i:08}", " a;b ") for i in range(10, 19)], "id string, phone string, city string")
    own = list_files.ListFile(rows, ("phone",), "id", "phone", descending=True, unwritten=("city",), sep=";")
    written = list_files.write_list_files({"bots": own}, scratch_dir, datetime(2026, 12, 31), parts=2)["bots"]
    got = [(r["file_name"], r["line"], r["id"]) for r in written.orderBy("file_name", "line").collect()]
    assert got == [(f"bots 20261231 Part- {1 + (n > 3)}.csv", n + 1 - 4 * (n > 3), str(18 - n)) for n in range(9)]
    assert "row_number" not in written._jdf.queryExecution().optimizedPlan().toString()
