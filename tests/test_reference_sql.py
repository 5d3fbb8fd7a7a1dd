"""Every query that has reference SQL gives the same rows as DuckDB running that SQL."""

from __future__ import annotations

import importlib
import os

import pytest

from compare import assert_same_rows

BATCH_MODULES = ["rentals", "clicks", "text", "weather", "sensors", "sales", "warehouse"]
STREAM_QUERIES = [
    ("rentals", "rentals_by_station_stream"),
    ("clicks", "click_stream"),
    ("clicks", "click_stream_global"),
    ("clicks", "count_listener"),
    ("clicks", "click_count_service"),
    ("clicks", "click_service_history"),
    ("text", "clean_text_stream"),
    ("text", "dead_letter_replay"),
    ("weather", "weather_stream"),
]


# One Spark run per day: compared on the smallest tables only.
DAILY_JOBS = {"sales_daily_runs"}


def _batch_cases():
    cases = []
    for m in BATCH_MODULES:
        plans = importlib.import_module(f"rillet.plans.{m}")
        sql = importlib.import_module(f"rillet.plans.{m}_sql")
        for const in sorted(dir(sql)):
            name = const[:-4].lower()
            if const.endswith("_SQL") and hasattr(plans, name) and name not in DAILY_JOBS:
                cases.append(pytest.param(m, name, id=name))
    return cases


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,name", _batch_cases())
def test_batch_query(spark, data_root, folder, module, name):
    plans = importlib.import_module(f"rillet.plans.{module}")
    sql = importlib.import_module(f"rillet.plans.{module}_sql")
    d = os.path.join(data_root, folder)
    assert_same_rows(getattr(plans, name)(spark, d), getattr(sql, name.upper() + "_SQL"), d)


def test_daily_runs(spark, data_root):
    test_batch_query(spark, data_root, "sf0.001", "sales", "sales_daily_runs")


@pytest.mark.parametrize("module,name", [pytest.param(m, n, id=n) for m, n in STREAM_QUERIES])
def test_stream_query(spark, data_root, module, name):
    from rillet.streaming import queries

    sql = importlib.import_module(f"rillet.plans.{module}_sql")
    d = os.path.join(data_root, "sf0.001")
    assert_same_rows(getattr(queries, name)(spark, d), getattr(sql, name.upper() + "_SQL"), d)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stats_by_batch_equal_raw_row_statistics(spark, data_root, folder):
    from rillet.plans import sensors, sensors_sql

    d = os.path.join(data_root, folder)
    assert_same_rows(sensors.sensor_stats_by_batch(spark, d),
                     sensors_sql.SENSOR_STATS_BY_BATCH_FROM_ROWS_SQL, d)
