"""Sales file checks, amounts, revenue breakdowns, reports and reruns."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from rillet.operators import sales as ops
from rillet.plans import sales as plans
from rillet.sources.landing import land_sales_files

# Sales lines below are made up for the test, including deliberately bad values.
HEADER = "id_vente,ville,produit,prix,quantite"
# The six sales of the worked example: id, city, product, price, quantity.
GOLDEN = [
    ("1", "Casablanca", "PC", "8000", "2"),
    ("2", "Rabat", "Clavier", "300", "5"),
    ("3", "Marrakech", "Souris", "150", "10"),
    ("4", "Casablanca", "Ecran", "2500", "3"),
    ("5", "Tanger", "PC", "8500", "1"),
    ("6", "Rabat", "Ecran", "2300", "2"),
]
LINES = "file_name string, line_no bigint, id_vente string, ville string, produit string, prix string, quantite string"
LANDED = "file_name string, landed_at timestamp, header string, size_bytes bigint"


def landing(spark, files):
    """files: name -> (header, size, [rows])."""
    lines, landed = [], []
    for name, (header, size, rows) in files.items():
        landed.append((name, None, header, size))
        lines += [(name, i + 2, *r) for i, r in enumerate(rows)]
    return spark.createDataFrame(lines, LINES), spark.createDataFrame(landed, LANDED)


def test_golden_amounts_and_breakdowns(spark):
    lines, landed = landing(spark, {"ventes_1.csv": (HEADER, 200, GOLDEN)})
    clean = ops.with_amount(lines, landed)
    assert [r.montant for r in clean.orderBy("line_no").collect()] == [
        16000.0, 1500.0, 1500.0, 7500.0, 8500.0, 4600.0]
    city = {r.ville: r.revenue for r in ops.revenue_by(clean, "ville").collect()}
    assert city == {"Casablanca": 23500.0, "Rabat": 6100.0, "Marrakech": 1500.0, "Tanger": 8500.0}
    product = {r.produit: r.revenue for r in ops.revenue_by(clean, "produit").collect()}
    assert product == {"PC": 24500.0, "Clavier": 1500.0, "Souris": 1500.0, "Ecran": 12100.0}
    rows = ops.breakdown(clean).collect()
    assert sum(r.revenue for r in rows if r.section == "ville") == 39600.0
    assert sum(r.revenue for r in rows if r.section == "produit") == 39600.0


def test_report_lines(spark):
    lines, landed = landing(spark, {"ventes_1.csv": (HEADER, 200, GOLDEN)})
    report = ops.revenue_report(ops.with_amount(lines, landed)).collect()
    assert [r.section for r in report] == ["ville"] * 4 + ["produit"] * 4
    assert report[0].line == "Casablanca : 23500.0 DH"
    text = ops.report_text(ops.revenue_by(ops.with_amount(lines, landed), "ville"))
    assert [r.line for r in text.orderBy("line_no").collect()] == [
        "Rapport du pipeline Big Data", "=" * 28, "", "Casablanca : 23500.0 DH",
        "Marrakech : 1500.0 DH", "Rabat : 6100.0 DH", "Tanger : 8500.0 DH"]


def test_amount_text_has_one_or_two_decimals(spark):
    df = spark.createDataFrame([(1e7,), (12345678.25,), (0.125,), (2.5,)], "x double")
    from pyspark.sql import functions as F

    got = [r[0] for r in df.select(ops.report_line(F.lit("L"), F.col("x"))).collect()]
    assert got == ["L : 10000000.0 DH", "L : 12345678.25 DH", "L : 0.12 DH", "L : 2.5 DH"]


@pytest.mark.parametrize("header,size,row,reason", [
    (HEADER, 0, None, "empty_file"),
    ("ville,id_vente,produit,prix,quantite", 100, None, "bad_header"),
    ("ID_VENTE,VILLE,PRODUIT,PRIX,QUANTITE", 100, None, "bad_header"),
    ("\ufeff" + HEADER, 100, None, "bad_header"),
    (HEADER + ",extra", 100, None, "bad_header"),
    (None, 0, None, "empty_file"),
    (HEADER, 100, ("7", "X", "P", "abc", "1"), "bad_value"),
    (HEADER, 100, ("7", "X", "P", "12,50", "1"), "bad_value"),
    (HEADER, 100, ("7", "X", "P", "", "1"), "bad_value"),
    (HEADER, 100, ("7", "X", "P", "10", "2.0"), "bad_value"),
    (HEADER, 100, ("7", "X", "P", "10", "1e1"), "bad_value"),
])
def test_rejected_files(spark, header, size, row, reason):
    rows = GOLDEN + ([row] if row else [])
    lines, landed = landing(spark, {"bad.csv": (header, size, rows), "good.csv": (HEADER, 9, GOLDEN)})
    got = [tuple(r) for r in ops.rejected_files(lines, landed).collect()]
    assert got == [("bad.csv", reason, 1 if row else 0)]
    files = {r.file_name for r in ops.with_amount(lines, landed).collect()}
    assert files == {"good.csv"}


def test_loose_but_valid_numbers(spark):
    rows = [("1", "", "P", " 300 ", "2 "), ("2", "Ville ", "P", "+1.5e2", "-1")]
    lines, landed = landing(spark, {"f.csv": (HEADER, 9, rows)})
    got = [(r.ville, r.prix, r.quantite, r.montant) for r in ops.with_amount(lines, landed).orderBy("line_no").collect()]
    assert got == [("", 300.0, 2, 600.0), ("Ville ", 150.0, -1, -150.0)]


def test_no_usable_file_stops_the_run(spark):
    _, landed = landing(spark, {"a.csv": (None, 0, [])})
    with pytest.raises(RuntimeError):
        ops.require_usable(ops.landing_manifest(landed))
    with pytest.raises(RuntimeError):
        ops.require_usable(ops.landing_manifest(landed.limit(0)))


def test_etl_writes_zones_and_reruns_identically(spark, scratch):
    rows = GOLDEN + [("7", "", "PC", "10", "1"), ("8", None, "PC", "1", "1"), ("9", "Fès", "PC", "2", "1")]
    lines, landed = landing(spark, {"f.csv": (HEADER, 9, rows), "z.csv": (None, 0, [])})
    root = os.path.join(scratch, "etl")
    first = sorted(map(tuple, plans.run_sales_etl(lines, landed, root).collect()), key=str)
    second = sorted(map(tuple, plans.run_sales_etl(lines, landed, root).collect()), key=str)
    assert first == second
    assert dict(first)[""] == 10.0 and dict(first)[None] == 1.0
    assert plans.read_clean_zone(spark, f"{root}/clean").count() == len(rows)
    report_file = [f for f in os.listdir(f"{root}/report") if f.endswith(".txt")][0]
    text = open(f"{root}/report/{report_file}", encoding="utf-8").read().splitlines()
    assert text[:3] == ["Rapport du pipeline Big Data", "=" * 28, ""]
    json_file = [f for f in os.listdir(f"{root}/revenue_by_city") if f.endswith(".txt")][0]
    obj = json.loads(open(f"{root}/revenue_by_city/{json_file}", encoding="utf-8").read())
    assert obj["Fès"] == 2.0 and "Fès" in open(f"{root}/revenue_by_city/{json_file}", encoding="utf-8").read()
    quarantine = spark.read.parquet(f"{root}/quarantine").collect()
    assert [(r.file_name, r.reason) for r in quarantine] == [("z.csv", "empty_file")]


def test_breakdown_job_saves_both_json_objects(spark, scratch):
    lines, landed = landing(spark, {"f.csv": (HEADER, 9, GOLDEN)})
    root = os.path.join(scratch, "b")
    rows = plans.run_sales_breakdown(ops.with_amount(lines, landed), root).collect()
    assert len(rows) == 8
    for dim, expected in [("ville", 23500.0), ("produit", 24500.0)]:
        f = [x for x in os.listdir(f"{root}/revenue_by_{dim}") if x.endswith(".txt")][0]
        obj = json.loads(open(f"{root}/revenue_by_{dim}/{f}", encoding="utf-8").read())
        assert expected in obj.values()


def write_csv(folder, name, header, rows):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write("".join(",".join(r) + "\n" for r in [header.split(","), *rows]) if header else "")


def test_etl_from_csv_files_equals_the_table_version(spark, scratch):
    swapped = "ville,id_vente,produit,prix,quantite"
    files = {
        "a_swapped.csv": (swapped, 1, [("Rabat", "1", "PC", "5", "1")]),
        "b.csv": (HEADER, 1, GOLDEN),
        "c.csv": (HEADER, 1, [("7", "", "PC", "10", "2"), ("8", "Rabat", "PC", "0.5", "1")]),
        "d_bad.csv": (HEADER, 1, [("9", "Rabat", "PC", "abc", "1")]),
        "e_empty.csv": (None, 0, []),
    }
    for name, (header, _, rows) in files.items():
        write_csv(f"{scratch}/in", name, header, rows)
    got = plans.sales_etl_from_csv(spark, f"{scratch}/in", f"{scratch}/out")
    table = plans.run_sales_etl(*landing(spark, files), f"{scratch}/out2")
    expected = {"Casablanca": 23500.0, "Rabat": 6100.5, "Marrakech": 1500.0, "Tanger": 8500.0, "": 20.0}
    assert dict(map(tuple, got.collect())) == dict(map(tuple, table.collect())) == expected
    quarantine = spark.read.parquet(f"{scratch}/out/quarantine").collect()
    assert {(r.file_name, r.reason) for r in quarantine} == {
        ("a_swapped.csv", "bad_header"), ("d_bad.csv", "bad_value"), ("e_empty.csv", "empty_file")}
    with pytest.raises(FileNotFoundError):
        plans.sales_etl_from_csv(spark, f"{scratch}/missing", f"{scratch}/out3")


def test_breakdown_from_csv_stops_at_a_bad_file(spark, scratch):
    write_csv(f"{scratch}/in", "a.csv", HEADER, GOLDEN)
    rows = plans.sales_breakdown_from_csv(spark, f"{scratch}/in", f"{scratch}/out").collect()
    assert {r.label: r.revenue for r in rows if r.section == "produit"} == {
        "PC": 24500.0, "Clavier": 1500.0, "Souris": 1500.0, "Ecran": 12100.0}
    write_csv(f"{scratch}/in", "b.csv", HEADER, [("7", "Rabat", "PC", "abc", "1")])
    with pytest.raises(Exception, match="bad price or quantity in sale 7"):
        plans.sales_breakdown_from_csv(spark, f"{scratch}/in", f"{scratch}/out2").collect()
    write_csv(f"{scratch}/in", "c.csv", HEADER.upper(), GOLDEN)
    with pytest.raises(ValueError):
        plans.sales_breakdown_from_csv(spark, f"{scratch}/in", f"{scratch}/out3")


def test_daily_runs_from_csv(spark, scratch):
    """Made-up files of three days: odd names and texts, a marked header, and a day with an empty file only."""
    day = lambda d: dt.datetime(2026, 3, d, 20)
    odd = 'a "b", c\r\n d\n'
    landed = spark.createDataFrame([
        ("_x/1.csv", HEADER, 9, day(1)), ("x*1.csv", HEADER, 9, day(1)), ("bom.csv", "\ufeff" + HEADER, 9, day(1)),
        ("none.csv", None, 0, day(2)), ("late.csv", HEADER, 9, day(3))],
        "file_name string, header string, size_bytes bigint, landed_at timestamp")
    lines = spark.createDataFrame([
        ("_x/1.csv", 2, "1", odd, "PC", "2.5", "2"), ("_x/1.csv", 3, "1", odd, "PC", "2.5", " 2 "),
        ("x*1.csv", 2, None, None, None, "1", "1"), ("x*1.csv", 3, "", "", "", "3", "1"),
        ("bom.csv", 2, "1", "Rabat", "PC", "1", "1"), ("late.csv", 2, "1", " Rabat", "PC", "7", "1")],
        "file_name string, line_no bigint, id_vente string, ville string, produit string, prix string, quantite string")
    days = land_sales_files(lines, landed, f"{scratch}/in")
    assert days == ["2026-03-01", "2026-03-02", "2026-03-03"]
    rows = lambda df: {(r.run_date.day, r.ville, r.revenue) for r in df.collect()}
    expected = {(1, odd, 10.0), (1, "", 4.0), (3, " Rabat", 7.0)}
    assert rows(plans.run_sales_days(spark, f"{scratch}/in", f"{scratch}/out", days)) == expected
    failed = spark.read.parquet(f"{scratch}/out/runs").where("error is not null").collect()
    assert [r.run_date for r in failed] == ["2026-03-02"]
    reasons = spark.read.parquet(f"{scratch}/out/run_date=2026-03-01/quarantine").collect()
    assert [r.reason for r in reasons] == ["bad_header"]
    again = plans.run_sales_days(spark, f"{scratch}/in", f"{scratch}/out", days[2:])
    assert rows(again) == {(3, " Rabat", 7.0)}
    assert spark.read.parquet(f"{scratch}/out/run_date=2026-03-01/revenue").count() == 2


def test_landed_files_are_written_once_where_they_are_read(spark, scratch):
    """Made-up files: two with lines, one with a header only, and two without a size."""
    landed = spark.createDataFrame([
        (name, dt.datetime(2026, 3, 1), HEADER, size) for name, size in [("a", 9), ("b", 9), ("c", 9), ("d", 0), ("e", None)]], LANDED)
    lines = spark.createDataFrame([(name, k, str(k), "Rabat", "PC", "1", None) for name in "abd" for k in (3, 2)], LINES)
    assert land_sales_files(lines, landed, f"{scratch}/in") == ["2026-03-01"]
    found = {os.path.relpath(os.path.join(at, name), f"{scratch}/in"): open(os.path.join(at, name), encoding="utf-8").read()
             for at, _, names in os.walk(f"{scratch}/in") for name in names}
    assert {os.path.dirname(path) for path in found} == {"2026-03-01"}
    body = HEADER + '\n"2","Rabat","PC","1",\n"3","Rabat","PC","1",\n'
    assert sorted(found.values()) == sorted([body, body, HEADER + "\n", "", ""])
