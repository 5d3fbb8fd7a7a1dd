"""Physical plans: no Python in batch queries, pruned scans, top-k without a global sort."""

from __future__ import annotations

import importlib
import os

import pytest

from rillet.operators import sales as sales_ops

BATCH_MODULES = ["rentals", "clicks", "text", "weather", "sensors", "sales"]
# Whole jobs that write their zones while they run; their steps are covered by the queries.
WRITING_JOBS = {"rentals_report", "sales_etl", "sales_breakdown", "revenue_report_text",
                "revenue_json_roundtrip", "sales_clean_zone"}
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _queries():
    out = []
    for m in BATCH_MODULES:
        mod = importlib.import_module(f"rillet.plans.{m}")
        for name in dir(mod):
            fn = getattr(mod, name)
            if (callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == mod.__name__
                    and fn.__code__.co_varnames[:2] == ("spark", "data_dir") and name not in WRITING_JOBS):
                out.append(pytest.param(m, name, id=name))
    return out


@pytest.mark.parametrize("module,name", _queries())
def test_batch_plans_run_without_python(spark, data_root, module, name):
    df = getattr(importlib.import_module(f"rillet.plans.{module}"), name)(
        spark, os.path.join(data_root, "sf0.001"))
    text = plan_text(df)
    assert not any(node in text for node in PYTHON_NODES), text


def test_scan_reads_only_needed_columns(spark, data_root):
    from rillet.plans import rentals

    text = plan_text(rentals.rentals_by_station(spark, os.path.join(data_root, "sf0.001")))
    read_schema = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "start_station" in read_schema and "price" not in read_schema


def test_top_station_is_a_top_k(spark, data_root):
    from rillet.plans import rentals

    text = plan_text(rentals.top_station(spark, os.path.join(data_root, "sf0.001")))
    assert "TakeOrderedAndProject" in text
    assert "Sort [" not in text


def test_breakdown_scans_the_clean_table_once(spark, scratch):
    clean = spark.createDataFrame(
        [("1", "A", "P", 1.0, 2, 2.0), ("2", "B", "Q", 3.0, 1, 3.0)],
        "id_vente string, ville string, produit string, prix double, quantite bigint, montant double",
    )
    path = os.path.join(scratch, "clean")
    clean.write.parquet(path)
    text = plan_text(sales_ops.breakdown(spark.read.parquet(path)))
    assert text.count("FileScan") == 1
    assert "Expand" in text
