"""Queries without reference SQL, checked against brute-force versions on the same tables."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from decimal import ROUND_HALF_EVEN, Decimal

import pytest

from rillet.operators import rentals as rental_ops
from rillet.plans import clicks, rentals, sales, sensors, text
from rillet.streaming import queries as streams

FOLDERS = ["sf0.001", "odd"]


def _within_rank(values: list, q: float, got, tolerance: float = 0.01) -> bool:
    """Some position of ``got`` in the sorted values lies within tolerance * n of q * n."""
    ordered = sorted(values)
    n = len(ordered)
    positions = [i + 1 for i, v in enumerate(ordered) if v == got]
    return any(abs(p - q * n) <= max(tolerance * n, 1) for p in positions)


@pytest.mark.parametrize("folder", FOLDERS)
def test_duration_quantiles(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    groups = defaultdict(list)
    for r in rentals.typed_rentals(spark, d).select("start_station", "duration_minutes").collect():
        if r.duration_minutes is not None:
            groups[r.start_station].append(r.duration_minutes)
    got = rentals.duration_quantiles_by_station(spark, d).collect()
    assert {r.start_station for r in got} == set(groups)
    for r in got:
        values = groups[r.start_station]
        assert r.n_durations == len(values)
        assert _within_rank(values, 0.5, r.p50) and _within_rank(values, 0.9, r.p90)


@pytest.mark.parametrize("folder", FOLDERS)
def test_sensor_quantiles(spark, data_root, folder):
    import math

    d = os.path.join(data_root, folder)
    groups = defaultdict(list)
    for r in spark.read.parquet(f"{d}/sensor_readings.parquet").select("capteur", "valeur").collect():
        if r.valeur is not None and not math.isnan(r.valeur):
            groups[r.capteur].append(r.valeur)
    got = sensors.sensor_value_quantiles(spark, d).collect()
    assert {r.capteur for r in got} == set(groups)
    for r in got:
        values = groups[r.capteur]
        assert r.n_values == len(values)
        assert _within_rank(values, 0.5, r.p50) and _within_rank(values, 0.95, r.p95)


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_clickers_within_five_percent(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    rows = spark.read.parquet(f"{d}/click_records.parquet").select("key", "value").collect()
    exact = len({r.key for r in rows if r.key is not None and r.value is not None})
    estimate = clicks.distinct_clickers_approx(spark, d).first()[0]
    assert abs(estimate - exact) <= 0.05 * exact


def _amount_text(x: float) -> str:
    """One or two decimals, half even on the exact value, no grouping."""
    two = Decimal(x).quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN)
    text = f"{two:f}"
    return text[:-1] if text.endswith("0") else text


@pytest.mark.parametrize("folder", FOLDERS)
def test_revenue_report_rows(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    city = {r.ville: r.revenue for r in sales.revenue_by_city(spark, d).collect()}
    product = {r.produit: r.revenue for r in sales.revenue_by_product(spark, d).collect()}
    report = sales.revenue_report(spark, d).collect()
    expected = [("ville", k, v) for k, v in sorted(city.items(), key=lambda kv: (kv[0] is not None, kv[0] or ""))]
    expected += [("produit", k, v) for k, v in sorted(product.items(), key=lambda kv: (kv[0] is not None, kv[0] or ""))]
    assert [(r.section, r.label) for r in report] == [(s, k) for s, k, _ in expected]
    for r, (_, label, revenue) in zip(report, expected):
        assert abs(r.revenue - revenue) <= 1e-6 * max(1.0, abs(revenue))
        assert r.line == f"{label if label is not None else ''} : {_amount_text(r.revenue)} DH"


@pytest.mark.parametrize("folder", FOLDERS)
def test_revenue_report_text(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    city = sorted(((r.ville, r.revenue) for r in sales.revenue_by_city(spark, d).collect()),
                  key=lambda kv: (kv[0] is not None, kv[0] or ""))
    lines = [tuple(r) for r in sales.revenue_report_text(spark, d).orderBy("line_no").collect()]
    expected = ["Rapport du pipeline Big Data", "=" * 28, ""] + [
        f"{k if k is not None else ''} : {_amount_text(v)} DH" for k, v in city]
    assert lines == list(zip(range(1, len(expected) + 1), expected))


def test_rentals_report_manifest(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    manifest = {r.analysis: r.row_count for r in rentals.rentals_report(spark, d).collect()}
    typed = rentals.typed_rentals(spark, d)
    assert set(manifest) == set(rentals.ANALYSES)
    for name, analysis in rentals.ANALYSES.items():
        assert manifest[name] == analysis(typed).count(), name
    assert manifest["rental_count"] == 1 and manifest["top_station"] == 1


def test_message_flow_metrics(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    metrics = Counter()
    for r in streams.message_flow_metrics(spark, d).collect():
        metrics[r.stage] += r.record_count
    n = spark.read.parquet(f"{d}/messages.parquet").count()
    outcomes = {r.outcome: r.record_count for r in text.message_outcome_counts(spark, d).collect()}
    assert metrics["input"] == metrics["cleaned"] == n
    assert metrics["clean"] == outcomes.get("valid", 0)
    assert metrics["clean"] + metrics["dead_letter"] == n


def test_typed_rentals_keep_every_row(spark, data_root):
    d = os.path.join(data_root, "odd")
    raw = spark.read.parquet(f"{d}/rentals.parquet")
    assert rental_ops.type_rentals(raw).count() == raw.count()
