"""Shared helpers: single-evaluation filtering, distributed numbering, bounded semi-join."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from rillet.functions.numbers import truncating_int
from rillet.operators.common import dense_index, keep_rows, money_sum


def test_keep_rows_keeps_matching_rows_once(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (3, "c")], "id int, v string")
    out = keep_rows(df.withColumn("u", F.upper("v")), F.col("u").isNotNull(), ["id", "u"])
    assert sorted(map(tuple, out.collect())) == [(1, "A"), (3, "C")]
    assert out.columns == ["id", "u"]
    empty = keep_rows(df, F.lit(False), ["id"])
    assert empty.count() == 0 and empty.schema["id"].dataType.simpleString() == "int"


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_dense_index_matches_sorted_order(spark, partitions):
    names = [f"file_{i:04d}" for i in random.Random(1).sample(range(500), 60)]
    rows = [(n,) for n in names for _ in range(3)]  # repeated values count once
    df = spark.createDataFrame(rows, "name string")
    got = {r["name"]: r["index"] for r in dense_index(df, "name", partitions=partitions).collect()}
    assert got == {n: i for i, n in enumerate(sorted(set(names)))}


@pytest.mark.parametrize("amounts, expected", [
    ([0.1, 0.2, None], 0.3), ([1e30, 5.0], 1e30), ([3e-11, 3e-11], 6e-11), ([float("inf"), 1.0], float("inf")),
    ([None], None), ([], None), ([150.0, 149.99], 299.99)])
def test_money_sum(spark, amounts, expected):
    df = spark.createDataFrame([(a,) for a in amounts], "amount double")
    assert df.agg(money_sum(F.col("amount"))).first()[0] == expected


@pytest.mark.parametrize("text, number", [
    ("12.99999999999", 12), ("2147483647.99999999999", 2147483647), ("2147483648", None), ("-2147483648.5", -2147483648),
    (".5", 0), ("-.5", 0), ("-12.", -12), ("+7", 7), (".", None), ("", None), ("-", None), ("1.2.3", None), ("1-2", None),
    ("--1", None), ("1e2", None), (" 25 ", 25)])
def test_integers_are_cut_at_the_dot(spark, text, number):
    assert spark.createDataFrame([(text,)], "t string").select(truncating_int(F.col("t"))).first()[0] == number


@pytest.mark.parametrize("partitions", [1, 4])
def test_row_index_numbers_rows_null_first(spark, partitions):
    from rillet.operators.common import row_index

    df = spark.createDataFrame([("b", 1), (None, 2), ("a", 3), ("c", 4)], "k string, v int")
    got = [(r.k, r.v, r["index"]) for r in row_index(df, "k", partitions=partitions).orderBy("index").collect()]
    assert got == [(None, 2, 0), ("a", 3, 1), ("b", 1, 2), ("c", 4, 3)]


def test_row_index_on_many_rows_is_a_permutation(spark):
    from rillet.operators.common import row_index

    # Enough rows that range boundaries come from a real sample, not from every row.
    df = spark.range(0, 200_000).selectExpr("cast(id * 7919 % 200003 as string) as k")
    got = row_index(df, "k", partitions=16).select("k", "index")
    ordered = sorted(r.k for r in df.collect())
    numbered = {r.k: r["index"] for r in got.collect()}
    assert [numbered[k] for k in ordered] == list(range(len(ordered)))


def test_bike_idle_time_with_a_hot_bike(spark):
    import datetime as dt

    from rillet.operators.rentals import bike_idle_time

    rng = random.Random(11)
    base = dt.datetime(2026, 1, 5)
    # Made-up rentals: one bike with most of them, two others, missing times.
    rows = []
    for i in range(2000):
        bike = "BK-1" if i % 10 else rng.choice(["BK-2", "BK-3"])
        start = base + dt.timedelta(minutes=rng.randrange(0, 500000))
        end = start + dt.timedelta(minutes=rng.randrange(1, 90))
        rows.append((i, bike, start, end))
    rows += [(5000, "BK-2", None, base), (5001, "BK-3", base, None), (5002, "BK-4", base, base)]
    df = spark.createDataFrame(rows, "rental_id int, bike_id string, start_time timestamp, end_time timestamp")
    got = {r.bike_id: (r.rental_count, r.max_idle_minutes)
           for r in bike_idle_time(df).collect()}
    expected = {}
    for bike in {"BK-1", "BK-2", "BK-3", "BK-4"}:
        mine = sorted((s, e if e is not None else dt.datetime.min, i, e) for i, b, s, e in rows
                      if b == bike and s is not None)
        back, idles = None, []
        for start, _, _, end in mine:
            if back is not None and start >= back:
                idles.append((start - back).total_seconds() / 60)
            back = max((t for t in (back, end) if t is not None), default=None)
        expected[bike] = (len(mine), max(idles) if idles else None)
    assert got == expected


@pytest.mark.parametrize("accuracy", [5, 1000])
def test_exact_median(spark, accuracy):
    import random
    import statistics

    from rillet.operators.common import exact_median

    rng = random.Random(accuracy)
    rows = [("a", rng.choice([1.5, 2.25, 1e300])) for _ in range(501)] + [(None, rng.random()) for _ in range(1000)]
    rows += [("b", 1.0), ("b", 2.0), ("c", -4.0)]
    got = exact_median(spark.createDataFrame(rows, "k string, v double"), ["k"], "v", accuracy).collect()
    groups = {k: [v for key, v in rows if key == k] for k in ("a", "b", "c", None)}
    assert {r.k: (r.n, r.median) for r in got} == {k: (len(v), statistics.median(v)) for k, v in groups.items()}
