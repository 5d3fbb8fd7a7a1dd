"""Loads of the sales warehouse: any order, repeated days, spellings, corrected days."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from rillet.plans import sales, warehouse
from rillet.sources.tables import read_table

HEADER = "id_vente,ville,produit,prix,quantite"
LINES = "file_name string, line_no bigint, id_vente string, ville string, produit string, prix string, quantite string"
LANDED = "file_name string, landed_at timestamp, header string, size_bytes bigint"


def load(spark, root, files):
    """Load files given as name -> (landing day in March, [(city, product, price, quantity)]), made up for the test."""
    landed = [(name, dt.datetime(2026, 3, day, 20), HEADER, 99) for name, (day, _) in files.items()]
    lines = [(name, i + 2, str(i), *row) for name, (_, rows) in files.items() for i, row in enumerate(rows)]
    warehouse.load_sales(spark.createDataFrame(lines, LINES), spark.createDataFrame(landed, LANDED), root)


def totals(spark, root):
    return sorted((r.load_date.day, *r[1:]) for r in warehouse.stored_sales(spark, root).collect())


def names(spark, root, table):
    return sorted(r.name for r in spark.read.parquet(f"{root}/{table}").collect())


FIRST = {"a": (1, [("Val d'Argan", "pc", "2", "3"), (" VAL  D'ARGAN ", "PC ", "1.5", "2"), (None, "pc", "1", "1")])}
SECOND = {"b": (2, [("", "Pc", "4", "1"), ("Rabat", None, "5", "2")]), "c": (2, [("Rabat", "", "1", "1")])}
EXPECTED = [(1, "", "PC", 1, 1, 1.0), (1, "VAL D'ARGAN", "PC", 2, 5, 9.0), (2, "", "PC", 1, 1, 4.0), (2, "RABAT", "", 2, 3, 11.0)]


def test_spellings_share_one_entry_in_any_order_of_loads(spark, scratch):
    for root, loads in ((f"{scratch}/1", [FIRST, SECOND]), (f"{scratch}/2", [SECOND, FIRST, SECOND, FIRST]),
                        (f"{scratch}/3", [FIRST | SECOND])):
        for files in loads:
            load(spark, root, files)
        assert totals(spark, root) == EXPECTED
        assert names(spark, root, "cities") == ["", "RABAT", "VAL D'ARGAN"]
        assert names(spark, root, "products") == ["", "PC"]


def test_a_day_loaded_again_replaces_that_day_only(spark, scratch):
    load(spark, scratch, FIRST | SECOND)
    load(spark, scratch, {"b": (2, [("Tanger", "pc", "1", "1")])})
    assert totals(spark, scratch) == EXPECTED[:2] + [(2, "TANGER", "PC", 1, 1, 1.0)]
    load(spark, scratch, {"b": (2, [("Tanger", "pc", "no price", "1")])})  # now rejected, so nothing is left
    assert totals(spark, scratch) == EXPECTED[:2]


def test_revenue_equals_the_city_report(spark, data_root):
    folder = os.path.join(data_root, "odd")
    stored = warehouse.sales_warehouse(spark, folder).agg(F.sum("revenue")).first()[0]
    assert abs(stored - sales.revenue_by_city(spark, folder).agg(F.sum("revenue")).first()[0]) < 1e-6 * stored
    assert read_table(spark, folder, "landed_files").count() > 0
