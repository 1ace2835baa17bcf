"""Operators checked against brute-force Python on small rows, including repeats and NULLs."""

import itertools
import random
from datetime import date

from pyspark.sql import functions as F

from outreach.operators.components import components_by_link
from outreach.operators.dedup import keep_lowest
from outreach.operators.ordering import contiguous_batches, with_read_position
from outreach.operators.reshape import pivot_slots
from outreach.plans.campaign_reports import append_seed_rows, holdout_groups
from outreach.plans.feedback import agent_login_spans_from, agent_daily_hours_from
from outreach.plans.intake import repair_assignment
from outreach.plans.retail_auto import retail_tier


def test_keep_lowest_is_partition_independent(spark):
    rows = [("k1", None, "b"), ("k1", "a", "z"), ("k1", "a", "c"), ("k2", "x", None), ("k2", "x", None), (None, "q", "r")]
    df = spark.createDataFrame(rows, "k string, a string, b string")
    one = sorted(map(tuple, keep_lowest(df, ["k"]).collect()), key=repr)
    many = sorted(map(tuple, keep_lowest(df.repartition(5), ["k"]).collect()), key=repr)
    assert one == many == sorted([("k1", "a", "c"), ("k2", "x", None), (None, "q", "r")], key=repr)


def test_pivot_slots_caps_and_fills(spark):
    rows = [("a", str(3000000000 + i)) for i in range(14)] + [("a", "3000000001"), ("b", "6011111111"), ("b", None)]
    out = {r[0]: list(r[1:]) for r in pivot_slots(spark.createDataFrame(rows, "k string, p string"), ["k"], "p", 13,
                                                  "phone").collect()}
    assert out["a"] == [str(3000000000 + i) for i in range(13)]
    assert out["b"] == ["6011111111"] + [""] * 12


def test_read_position_and_batches(spark):
    df = spark.range(0, 10, numPartitions=3).withColumnRenamed("id", "v")
    numbered = with_read_position(df, "pos")
    assert sorted((r.v, r.pos) for r in numbered.collect()) == [(i, i + 1) for i in range(10)]
    batches = contiguous_batches(numbered, "pos", 3, total=10)
    sizes = sorted(batches.groupBy("batch").count().collect())
    assert [r["count"] for r in sizes] == [3, 3, 4]


def test_connected_components_match_brute_force(spark):
    rnd = random.Random(7)
    edges = [(f"d{rnd.randint(0, 40):02d}", f"p{rnd.randint(0, 30):02d}") for _ in range(60)]
    edges += edges[:5]
    got = {r.identificacion: r.label for r in components_by_link(
        spark.createDataFrame(edges, "identificacion string, phone string"), "identificacion", "phone").collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_phone = {}
    for d, p in edges:
        by_phone.setdefault(p, []).append(d)
    for ds in by_phone.values():
        for a, b in itertools.pairwise(ds):
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {d for d, _ in edges}
    groups = {}
    for d in nodes:
        groups.setdefault(find(d), []).append(d)
    want = {d: min(g) for g in groups.values() for d in g}
    assert got == want


def test_holdout_is_stable_and_per_debtor(spark):
    rows = [(f"D{i % 500}", f"A{i}", f"3{i:09d}") for i in range(3000)]
    df = spark.createDataFrame(rows, "Identificacion string, Cuenta_Next string, Dato_Contacto string")
    a = {(r[0], r[1]): r[3] for r in holdout_groups(df, 0.2, seed=3).collect()}
    b = {(r[0], r[1]): r[3] for r in holdout_groups(df.repartition(7), 0.2, seed=3).collect()}
    assert a == b
    per_debtor = {}
    for (d, _), g in a.items():
        per_debtor.setdefault(d, set()).add(g)
    assert all(len(v) == 1 for v in per_debtor.values())
    share = sum(1 for v in per_debtor.values() if "holdout" in v) / len(per_debtor)
    assert abs(share - 0.2) < 3 * (0.2 * 0.8 / 500) ** 0.5


def test_append_seed_rows(spark):
    camp = spark.createDataFrame([("1", "A", "B", "300", 10, "X")],
                                 "Identificacion string, Cuenta_Next string, Cuenta string, Dato_Contacto string, "
                                 "Saldo_Asignado long, Nombre_Completo string")
    # Made-up monitoring recipient for the test.
    out = append_seed_rows(camp, [{"Dato_Contacto": "300", "Cuenta_Next": "A"}]).collect()
    assert len(out) == 2 and sorted(r.seed for r in out) == [False, True]
    try:
        append_seed_rows(camp, [{"Telefono": "1"}])
        raise AssertionError("unknown seed column accepted")
    except ValueError:
        pass


def test_repair_raw_assignment(spark):
    def row(fields):
        return tuple(fields.get(n) for n in range(1, 57))

    collapsed = row({1: "1", 2: "A", 17: "calle 1;2026-01-01;;SEG", 18: None, 41: "P1;81;Y", 42: "",
                     52: "3001,3002,,3004,3005,3006"})
    normal = row({1: "2", 2: "B", 17: "calle;x", 18: "2026", 52: None})
    schema = ", ".join(f"campo_{n:02d} string" for n in range(1, 57))
    out = sorted(repair_assignment(spark.createDataFrame([collapsed, normal], schema)).collect(), key=lambda r: r[1])
    a, b = out
    assert (a["17_"], a["18_"], a["19_"], a["20_"], a["21_"]) == ("calle 1", "2026-01-01", None, "SEG", None)
    assert (a["41_"], a["42_"], a["43_"]) == ("P1", "81", "Y")
    assert (a["52_"], a["53_"], a["54_"], a["55_"], a["56_"]) == ("3001", "3002", None, "3004", "3005,3006")
    assert (b["17_"], b["18_"], b["52_"], b["56_"]) == ("calle;x", "2026", None, None)


def test_agent_logins(spark):
    df = spark.createDataFrame(
        [("u1", "n", "c", "s", "2026-12-01 00:00:00", "08:00,13:00", "12:00,17:30", "p"),
         ("u1", "n", "c", "s", "2026-12-01 00:00:00", "08:00,13:00", "12:00,17:30", "p"),
         ("u2", "n", "c", "s", "2026-12-02 00:00:00", "09:00,14:00", "08:00", "p"),
         ("u3", "n", "c", "s", "2026-12-02 00:00:00", None, None, "p")],
        "usuario string, nombre string, campana string, sede string, fecha string, usuhoraentrada string, "
        "usuhorasalida string, path string")
    spans = agent_login_spans_from(df).collect()
    assert "path" not in spans[0].asDict() and spans[0].usuhoraentrada == "08:00" and spans[0].usuhorasalida == "17:30"
    hours = {(r.usuario, r.day): (r.sessions, r.minutes, r.open_entries) for r in agent_daily_hours_from(df).collect()}
    assert hours == {("u1", date(2026, 12, 1)): (2, 510, 0), ("u2", date(2026, 12, 2)): (0, 0, 1),
                     ("u3", date(2026, 12, 2)): (0, 0, 0)}


def test_retail_tiers(spark):
    df = spark.createDataFrame([(0,), (360,), (361,), (366,)], "d int")
    bot = [r[0] for r in df.select(retail_tier(F.col("d"), ivr=False)).collect()]
    ivr = [r[0] for r in df.select(retail_tier(F.col("d"), ivr=True)).collect()]
    assert bot == ["Sin clasificar", "Honorarios", "Honorarios", "Brigada"]
    assert ivr == ["Honorarios", "Honorarios", "Sin clasificar", "Brigada"]
