"""Invariants across queries on the given tables: partitions of the input and matching totals."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from rillet.plans import clicks, rentals, sales, text, weather

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(params=FOLDERS)
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def seqs(df):
    return [r.seq for r in df.select("seq").collect()]


def test_routing_partitions_messages(spark, folder):
    clean, dead = seqs(text.clean_messages(spark, folder)), seqs(text.dead_letter_messages(spark, folder))
    every = seqs(spark.read.parquet(f"{folder}/messages.parquet"))
    assert not set(clean) & set(dead)
    assert sorted(clean + dead) == sorted(every)


def test_parsing_partitions_weather_lines(spark, folder):
    parsed, rejected = seqs(weather.parse_weather(spark, folder)), seqs(weather.rejected_weather_lines(spark, folder))
    assert sorted(parsed + rejected) == sorted(seqs(spark.read.parquet(f"{folder}/weather_lines.parquet")))


def test_parsing_partitions_count_updates(spark, folder):
    valid = seqs(clicks.parse_count_updates(spark, folder))
    rejected = seqs(clicks.rejected_count_updates(spark, folder))
    assert sorted(valid + rejected) == sorted(seqs(spark.read.parquet(f"{folder}/count_updates.parquet")))


def test_rental_group_counts_sum_to_rows(spark, folder):
    n = rentals.rental_count(spark, folder).first()[0]
    for query in (rentals.rentals_by_station, rentals.rentals_by_hour, rentals.rentals_by_gender,
                  rentals.rentals_by_age_group, rentals.station_hour_counts, rentals.age_group_by_gender,
                  rentals.rentals_daily, rentals.rentals_by_end_station, rentals.station_flows):
        assert sum(r.rental_count for r in query(spark, folder).collect()) == n, query.__name__


def test_cross_table_margins(spark, folder):
    cross = rentals.station_hour_counts(spark, folder).collect()
    by_station, by_hour = Counter(), Counter()
    for r in cross:
        by_station[r.start_station] += r.rental_count
        by_hour[r.start_hour] += r.rental_count
    assert by_station == Counter({r.start_station: r.rental_count for r in rentals.rentals_by_station(spark, folder).collect()})
    assert by_hour == Counter({r.start_hour: r.rental_count for r in rentals.rentals_by_hour(spark, folder).collect()})
    gender_age = rentals.age_group_by_gender(spark, folder).collect()
    by_gender = Counter()
    for r in gender_age:
        by_gender[r.gender] += r.rental_count
    assert by_gender == Counter({r.gender: r.rental_count for r in rentals.rentals_by_gender(spark, folder).collect()})


def test_sales_totals_agree(spark, folder):
    city = sum(r.revenue for r in sales.revenue_by_city(spark, folder).collect())
    product = sum(r.revenue for r in sales.revenue_by_product(spark, folder).collect())
    pairs = sales.revenue_by_city_product(spark, folder).collect()
    lines = sales.sales_with_amount(spark, folder).count()
    assert abs(city - product) <= 1e-6 * max(1.0, abs(city))
    assert abs(sum(r.revenue for r in pairs) - city) <= 1e-6 * max(1.0, abs(city))
    assert sum(r.line_count for r in pairs) == lines


def test_global_clicks_equal_user_clicks_plus_null_keys(spark, folder):
    total = clicks.clicks_global(spark, folder).first().click_count
    per_user = sum(r.click_count for r in clicks.clicks_by_user(spark, folder).collect())
    null_keys = spark.read.parquet(f"{folder}/click_records.parquet").where(
        "key IS NULL AND value IS NOT NULL").count()
    assert total == per_user + null_keys


def test_station_balance_counts_every_rental_twice(spark, folder):
    n = rentals.rental_count(spark, folder).first()[0]
    rows = rentals.station_balance(spark, folder).collect()
    assert sum(r.departures for r in rows) == n == sum(r.arrivals for r in rows)
    assert sum(r.balance for r in rows) == 0


def test_key_outcomes_sum_to_messages(spark, folder):
    rows = text.message_key_outcomes(spark, folder).collect()
    n = spark.read.parquet(f"{folder}/messages.parquet").count()
    assert sum(r.clean_count + r.dead_letter_count for r in rows) == n
