"""Rental typing and analyses on small inputs built here, including odd values."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from rillet.operators import rentals as ops
from rillet.plans.rentals import load_rentals_csv, rentals_report_csv

# Rental rows below are made up for the test, including deliberately bad values.
COLS = ops.RENTAL_COLUMNS


def raw(spark, rows):
    """Rows of the export as text; missing fields are NULL."""
    full = [tuple(r.get(c) for c in COLS) for r in rows]
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in COLS))


def one_col(spark, col, values):
    typed = ops.type_rentals(raw(spark, [{col: v} for v in values]))
    return [r[col] for r in typed.collect()]


def test_integer_typing_truncates_and_rejects(spark):
    values = ["12", "12.7", ".5", "-12.", " 25 ", "+7", "x", "1e2", "", None, "3000000000",
              "٣٤", "N/A", "--"]
    assert one_col(spark, "duration_minutes", values) == [
        12, 12, 0, -12, 25, 7, None, None, None, None, None, None, None, None]


def test_price_typing(spark):
    values = ["4.36", "1e3", "-5.00", "0", "12,50", "gratuit", None, " 7.5 "]
    assert one_col(spark, "price", values) == [4.36, 1000.0, -5.0, 0.0, None, None, None, 7.5]


def test_time_typing_only_exact_format(spark):
    values = ["2026-01-05 08:00:00", "2026-01-05T08:00:00", "05/01/2026 08:00", "", None,
              "2026-02-30 08:00:00"]
    assert one_col(spark, "start_time", values) == [
        dt.datetime(2026, 1, 5, 8, 0, 0), None, None, None, None, None]


def test_other_columns_pass_through(spark):
    row = {"gender": " F", "start_station": "Station É ", "end_station": None, "bike_id": "BK-00001"}
    out = ops.type_rentals(raw(spark, [row])).first()
    assert (out.gender, out.start_station, out.end_station, out.bike_id) == (
        " F", "Station É ", None, "BK-00001")


def test_bom_is_removed_from_first_column_name(spark):
    df = spark.createDataFrame([("1",)], "`\ufeffrental_id` string")
    assert ops.strip_header_bom(df).columns == ["rental_id"]


def test_age_bands(spark):
    ages = ["17", None, "18", "30", "31", "40", "41", "50", "51", "130", "-1"]
    typed = ops.type_rentals(raw(spark, [{"age": a} for a in ages]))
    bands = [r[0] for r in typed.select(ops.age_band(typed.age)).collect()]
    assert bands == ["Hors plage", "Hors plage", "18-30", "18-30", "31-40", "31-40", "41-50",
                     "41-50", "51+", "51+", "Hors plage"]


def test_long_rentals_strictly_over_limit_longest_first(spark):
    rows = [{"rental_id": i, "duration_minutes": d} for i, d in
            [("1", "30"), ("2", "31"), ("3", "45"), ("4", "31"), ("5", None)]]
    out = ops.long_rentals(ops.type_rentals(raw(spark, rows))).collect()
    assert [(r.rental_id, r.duration_minutes) for r in out] == [(3, 45), (2, 31), (4, 31)]


def test_morning_window_is_inclusive_of_whole_hours(spark):
    times = ["2026-01-05 06:59:59", "2026-01-05 07:00:00", "2026-01-05 12:59:59",
             "2026-01-05 13:00:00"]
    rows = [{"start_station": s, "start_time": t} for s, t in zip(["A", "B", "B", "A"], times)]
    rows += [{"start_station": "A", "start_time": "2026-01-05 06:00:00"}] * 3
    out = ops.top_station_in_hours(ops.type_rentals(raw(spark, rows))).collect()
    assert [tuple(r) for r in out] == [("B", 2)]


def test_top_station_tie_goes_to_smaller_name_null_first(spark):
    rows = [{"start_station": s} for s in ["B", "A", "B", "A"]]
    assert [tuple(r) for r in ops.top_station(raw(spark, rows)).collect()] == [("A", 2)]
    rows = [{"start_station": s} for s in ["A", None]]
    assert [tuple(r) for r in ops.top_station(raw(spark, rows)).collect()] == [(None, 1)]


def test_means_round_half_up(spark):
    rows = [{"start_station": "S", "duration_minutes": d} for d in ["1", "2", "2", "2"]] + [
        {"start_station": "T", "duration_minutes": d} for d in ["10", "11", "11", "11", "11", "11",
                                                             "11", "11"]]
    out = {r[0]: r[1] for r in ops.avg_duration_by_station(ops.type_rentals(raw(spark, rows))).collect()}
    assert out == {"S": 1.75, "T": 10.88}


def test_counts_sum_to_row_count(spark):
    rows = [{"gender": g, "start_station": s} for g, s in
            [("M", "A"), ("m", "A"), (None, None), ("", "B"), ("M", "A")]]
    df = raw(spark, rows)
    assert sum(r.rental_count for r in ops.rentals_by_gender(df).collect()) == 5
    assert [tuple(r) for r in ops.rentals_by_gender(df).collect()] == [
        ("M", 2), (None, 1), ("", 1), ("m", 1)]


def test_typing_rejects_counts_lost_values(spark):
    rows = [{"rental_id": "1", "age": "x", "price": "12,50", "start_time": "05/01/2026 08:00"},
            {"rental_id": "2.5", "age": None, "price": "3.0", "duration_minutes": ""}]
    got = {r.column_name: (r.raw_present, r.rejected)
           for r in ops.typing_rejects(raw(spark, rows)).collect()}
    assert got == {"rental_id": (2, 0), "age": (1, 1), "duration_minutes": (1, 1),
                   "price": (2, 1), "start_time": (1, 1), "end_time": (0, 0)}


def _write(path, text):
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_header_only_export(spark, scratch):
    path = os.path.join(scratch, "rentals.csv")
    _write(path, ",".join(COLS) + "\n")
    typed = load_rentals_csv(spark, path)
    assert ops.rental_count(typed).first()[0] == 0
    assert ops.total_revenue(typed).first()[0] is None
    assert ops.average_age(typed).first()[0] is None
    assert ops.rentals_by_station(typed).count() == 0


def test_csv_export_with_bom_is_typed(spark, scratch):
    path = os.path.join(scratch, "rentals.csv")
    _write(path, "\ufeff" + ",".join(COLS) + "\n1,34,M,A,B,2026-01-05 08:00:00,,12.7,4.5,BK-1\n")
    typed = load_rentals_csv(spark, path)
    r = typed.first()
    assert (r.rental_id, r.age, r.duration_minutes, r.price) == (1, 34, 12, 4.5)


def test_malformed_line_fails_before_any_result(spark, scratch):
    path = os.path.join(scratch, "rentals.csv")
    _write(path, ",".join(COLS) + "\n1,34,M,A,B,2026-01-05 08:00:00,,12,4.5,BK-1,extra,fields\n")
    with pytest.raises(Exception):
        rentals_report_csv(spark, path, os.path.join(scratch, "out"))


@pytest.mark.parametrize("folder", ["sf0.001", "odd", None])
def test_summary_gives_the_same_analyses(spark, data_root, folder):
    from rillet.plans import rentals as plans

    typed = plans.typed_rentals(spark, os.path.join(data_root, folder or "odd"))
    typed = typed if folder else typed.limit(0)
    summary = ops.rental_summary(typed).checkpoint()
    for name, analysis in plans.FROM_SUMMARY.items():
        got, want = analysis(summary), plans.ANALYSES[name](typed)
        assert got.dtypes == want.dtypes, name
        assert got.collect() == want.collect(), name
