"""Common routes and long-run shares against plain loops and an equation solver."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest

from rillet.operators import station_network
from rillet.plans import rentals

FOLDERS = ["sf0.001", "odd"]


def routes(rows, percent):
    rides = defaultdict(set)
    for bike, a, b, s, e in rows:
        if None not in (bike, a, b, s, e) and s < e:
            rides[bike].add((s, e, a, b))
    seen = defaultdict(set)
    for bike, own in rides.items():
        open_ = {(ride, (ride[2], ride[3])) for ride in own}
        while open_:
            grown = set()
            for (_, e, _, b), route in open_:
                seen[route].add(bike)
                after = [s for s, *_ in own if s >= e]
                grown |= {(r, (*route, r[3])) for r in own if after and r[0] == min(after) and r[2] == b}
            open_ = grown
    return {r: len(b) for r, b in seen.items() if 100 * len(b) >= percent * len(rides)}


@pytest.mark.parametrize("folder", FOLDERS)
def test_routes_equal_loop_over_bikes(spark, data_root, folder):
    typed = rentals.typed_rentals(spark, os.path.join(data_root, folder))
    rows = [tuple(r) for r in typed.select("bike_id", "start_station", "end_station", "start_time", "end_time").collect()]
    got = station_network.common_routes(typed).collect()
    assert {tuple(r.route): r.bikes for r in got} == routes(rows, 1) and len(got) == len(set(map(str, got)))


def test_longer_routes(spark):
    from datetime import datetime, timedelta

    at = lambda minutes: datetime(2026, 1, 5, 22) + timedelta(minutes=minutes)
    rows = []
    for bike, stops in {"x": "ABCABCA", "y": "ABCA", "z": "BAB"}.items():
        rows += [(bike, a, b, at(60 * i), at(60 * i + 60)) for i, (a, b) in enumerate(zip(stops, stops[1:]))]
    rows += [("z", "B", "C", at(120), at(130)), ("z", "B", "A", at(120), at(150)), ("z", "A", "A", at(5), at(5))]
    table = spark.createDataFrame(rows + rows[:3], "bike_id string, start_station string, end_station string, "
                                                   "start_time timestamp, end_time timestamp")
    got = {tuple(r.route): r.bikes for r in station_network.common_routes(table, 60).collect()}
    assert got == routes(rows, 60) and max(map(len, got)) == 4
    assert station_network.common_routes(table.limit(0)).collect() == []


@pytest.mark.parametrize("folder", FOLDERS)
def test_shares_stay_the_same_after_one_more_step(spark, data_root, folder):
    rides = [(r.start_station, r.end_station) for r in rentals.raw_rentals(spark, os.path.join(data_root, folder)).collect()]
    rides = [r for r in rides if None not in r]
    names = sorted({s for r in rides for s in r})
    at = {s: i for i, s in enumerate(names)}
    flow = np.zeros((len(names), len(names)))
    np.add.at(flow, ([at[a] for a, _ in rides], [at[b] for _, b in rides]), 1)
    out = flow.sum(axis=1)
    start = out / out.sum()
    step = np.where(out[:, None] > 0, 0.95 * flow / np.maximum(out, 1)[:, None] + 0.05 * start, start)
    got = {r.station: r for r in rentals.station_long_run_share(spark, os.path.join(data_root, folder)).collect()}
    share = np.array([got[s].share for s in names])
    assert len(got) == len(names) and abs(share.sum() - 1) < 1e-9
    assert np.allclose(share @ step, share, rtol=1e-6, atol=0)
    assert np.allclose([got[s].departure_share for s in names], start)
