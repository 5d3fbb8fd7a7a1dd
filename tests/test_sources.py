"""Landed-file checks on real files, CSV zones, JSON results and named views."""

from __future__ import annotations

import os

import pytest

from rillet.plans import sales as sales_plans
from rillet.sources.files import file_headers, require_dataset, require_header, zone_manifest
from rillet.sources.views import query_view

HEADER = ["id_vente", "ville", "produit", "prix", "quantite"]


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_manifest_lists_files_with_sizes(spark, scratch):
    write(f"{scratch}/zone/a.csv", "id_vente,ville\n1,X\n")
    write(f"{scratch}/zone/b.csv", "")
    got = {os.path.basename(r.path): r.length for r in zone_manifest(spark, f"{scratch}/zone").collect()}
    assert got == {"a.csv": 19}  # zero-byte files hold no data and are not listed


def test_require_dataset_stops_on_missing_or_empty(spark, scratch):
    with pytest.raises(FileNotFoundError):
        require_dataset(spark, f"{scratch}/nothing")
    write(f"{scratch}/empty/z.csv", "")
    with pytest.raises(FileNotFoundError):
        require_dataset(spark, f"{scratch}/empty")
    write(f"{scratch}/ok/a.csv", "x\n")
    assert require_dataset(spark, f"{scratch}/ok").count() == 1


def test_headers_are_first_lines(spark, scratch):
    write(f"{scratch}/in/a.csv", ",".join(HEADER) + "\n1,X,P,2,3\n4,Y,P,5,6\n")
    write(f"{scratch}/in/b.csv", "ville,id_vente,produit,prix,quantite\n1,X,P,2,3\n")
    got = {os.path.basename(r.file_path): r.header for r in file_headers(spark, f"{scratch}/in").collect()}
    assert got == {"a.csv": ",".join(HEADER), "b.csv": "ville,id_vente,produit,prix,quantite"}
    with pytest.raises(ValueError):
        require_header(spark, f"{scratch}/in", HEADER)
    assert require_header(spark, f"{scratch}/in/a.csv", HEADER).count() == 1


@pytest.mark.parametrize("content", ["", "\ufeff" + ",".join(HEADER) + "\n1,X,P,2,3\n"])
def test_header_check_stops_on_mark_or_empty_file(spark, scratch, content):
    write(f"{scratch}/in/a.csv", ",".join(HEADER) + "\r\n1,X,P,2,3\r\n")
    write(f"{scratch}/in/_SUCCESS", "")
    assert require_header(spark, f"{scratch}/in", HEADER).count() == 1
    write(f"{scratch}/in/b.csv", content)
    with pytest.raises(ValueError, match="b.csv"):
        require_header(spark, f"{scratch}/in", HEADER)


def test_preview_prints_schema_and_rows(spark, capsys):
    from rillet.sources.views import preview

    preview(spark.range(3).selectExpr("id", "repeat('x', 40) AS name"), 2)
    out = capsys.readouterr().out
    assert "|-- name: string" in out and out.count("x" * 40) == 2


def test_json_object_round_trip(spark, scratch):
    # Made-up city names with non-ASCII text and a quote.
    df = spark.createDataFrame([("Fès", 1.5), ('Sa"lé', 2.25), (None, 9.0)], "ville string, revenue double")
    path = f"{scratch}/result"
    sales_plans.write_result_json(df, "ville", "revenue", path)
    raw = open([os.path.join(path, f) for f in os.listdir(path) if f.endswith(".txt")][0],
               encoding="utf-8").read()
    assert "Fès" in raw
    back = {r.ville: r.revenue for r in sales_plans.read_result_json(spark, path, "ville", "revenue").collect()}
    assert back == {"Fès": 1.5, 'Sa"lé': 2.25}


def test_query_view(spark):
    df = spark.createDataFrame([(1,), (2,)], "x int")
    assert query_view(df, "numbers_view", "SELECT sum(x) AS s FROM numbers_view").first().s == 3
