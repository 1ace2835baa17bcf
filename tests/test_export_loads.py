"""Loads from growing folders against one load of everything; the files are made up for the test."""

from pathlib import Path

from pyspark.sql import functions as F

from outreach import rules
from outreach.plans import export_loads
from outreach.plans import feedback as fb
from outreach.plans.export_loads import ExportLoads
from outreach.sources.delimited import scan_folder

TOUCH, OTHER = rules.TOUCH_CODES[0], "no such status"
CALLS = {
    "ivr/1/a.csv": f'source_id,status,phone_number,first_name\n4-0,{TOUCH},0300,"30, or\n""so"""\n4-0,{OTHER},0300, 60 \n',
    "ivr/2/a b+c.csv": f"status,source_id\n{TOUCH},40\n",
    "ivr/2/t.txt": f"source_id\tstatus\n41\t{TOUCH}\n",
    "ivr/3/empty.csv": "source_id,status\n",
}
SENDS = {
    "SMS/x.csv": "Cuenta;Cuenta_Next;Edad_Mora\n9;40;30\n;41;\n",
    "EMAIL/y.csv": "Edad_Mora;Cuenta\n30;9\n30;0\n",
    "SMS/z.txt": "Cuenta\n9\n",
}


def put(folder, files, *names):
    for name in names:
        path = Path(folder, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(files[name])


def test_each_run_loads_what_is_new(spark, scratch_dir, monkeypatch):
    calls, sends = f"{scratch_dir}/calls", f"{scratch_dir}/sends"
    loads = ExportLoads(f"{scratch_dir}/loads")
    put(calls, CALLS, "ivr/1/a.csv")
    put(sends, SENDS, "SMS/x.csv")
    assert loads.load(spark, calls, sends) == 1
    put(calls, CALLS, "ivr/2/a b+c.csv", "ivr/2/t.txt")

    # A run that fails before its files are recorded leaves nothing that counts.
    def fail(*_):
        raise OSError("storage is gone")
    with monkeypatch.context() as broken:
        broken.setattr(export_loads, "publish", fail)
        try:
            loads.load(spark, calls, sends)
        except OSError:
            pass
    put(calls, CALLS, "ivr/3/empty.csv")
    put(sends, SENDS, "EMAIL/y.csv", "SMS/z.txt")
    assert loads.load(spark, calls, sends) == 2
    assert loads.load(spark, calls, sends) == 3

    found = {r["file_name"]: (r["run"], r["rows"], r["effective"], r["touches"]) for r in loads.files(spark).collect()}
    effective = int(TOUCH in rules.EFFECTIVE_CODES)
    assert found == {"ivr/1/a.csv": (1, 2, effective, 1), "ivr/2/a b+c.csv": (2, 1, effective, 1), "ivr/2/t.txt": (2, 1, effective, 1),
                     "ivr/3/empty.csv": (2, 0, 0, 0), "SMS/x.csv": (1, 2, 0, 2), "EMAIL/y.csv": (2, 2, 0, 1), "SMS/z.txt": (2, 1, 0, 0)}

    every_call = export_loads.with_columns(scan_folder(spark, calls, multi_line=True), fb.CALL_COLUMNS)
    every_send = export_loads.with_columns(scan_folder(spark, sends, ";", ";", multi_line=True), fb.SEND_COLUMNS)
    whole = fb.touches_all_from(every_send, every_call)
    assert sorted(map(str, loads.touch_counts(spark).collect())) == sorted(map(str, whole.collect()))
    assert sorted(map(str, loads.calls(spark).collect())) == sorted(map(str, fb.call_results_from(every_call).collect()))
    stages = {r["Marca"] for r in loads.calls(spark).where(F.col("Linea") == "0300").collect()}
    assert stages == {'30, or\n"so"', " 60 "}
