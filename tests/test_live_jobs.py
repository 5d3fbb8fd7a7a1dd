"""Saved counts, sensor incidents and click sessions against plain loops over the same records."""

from __future__ import annotations

import math
import os
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from rillet.streaming import jobs, queries, saved_counts, sessions

FOLDERS = ["sf0.001", "odd"]
HOUR, GAP = timedelta(hours=1), timedelta(minutes=30)


# --- saved counts ----------------------------------------------------------------------

def counts(rows):
    return Counter(r.key for r in rows if r.key is not None and r.value is not None)


@pytest.mark.parametrize("folder", FOLDERS)
def test_saved_counts_equal_counts_so_far(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    rows = spark.read.parquet(f"{d}/click_records.parquet").orderBy("seq").collect()
    want = {(n, k, c) for n in (len(rows) // 2, len(rows)) for k, c in counts(rows[:n]).items()}
    got = [tuple(r) for r in queries.click_counts_restored(spark, d).collect()]
    assert len(got) == len(want) and set(got) == want


def test_earlier_batches_stay_readable(spark, scratch):
    click = lambda i, key: (i, datetime(2026, 1, 5), key, "click")
    for k, keys in enumerate([["a", "b", None], ["a", "a"], ["c"]]):
        spark.createDataFrame([click(10 * k + i, key) for i, key in enumerate(keys)], jobs.CLICK_RECORDS).write.parquet(
            f"{scratch}/in/part={k}")
        jobs.click_stream(spark, f"{scratch}/in/*/*.parquet", f"{scratch}/out")
    saved = lambda batch: {r.key: r.click_count for r in saved_counts.saved_click_counts(spark, f"{scratch}/out", batch).collect()}
    assert saved(0) == {"a": 1, "b": 1}
    assert saved(1) == {"a": 3, "b": 1}
    assert saved(None) == {"a": 3, "b": 1, "c": 1}


# --- sensor incidents -------------------------------------------------------------------

def incidents(files):
    """Notices of a loop over (file, sensor, value) in order of the files."""
    by_file = defaultdict(lambda: defaultdict(list))
    for name, sensor, value in files:
        if value is not None:
            by_file[name][sensor].append(value)
    out, open_ = [], {}
    high = lambda values: math.nan if any(map(math.isnan, values)) else max(values)
    for name in sorted(by_file):
        for sensor, values in by_file[name].items():
            alerts = [v for v in values if math.isnan(v) or v > 35]
            if alerts:
                known = sensor in open_
                open_[sensor] = open_.get(sensor, []) + alerts
                if not known:
                    out.append((sensor, name, "opened", len(alerts), high(alerts)))
            elif sensor in open_:
                past = open_.pop(sensor)
                out.append((sensor, name, "closed", len(past), high(past)))
    return sorted(map(repr, out))


# --- sessions ---------------------------------------------------------------------------

def visits(rows):
    """Sessions and late records of a loop over (seq, ts, key, value) in order of seq."""
    latest, on_time, late = None, defaultdict(list), []
    for seq, ts, key, value in sorted(rows):
        counted = key is not None and value is not None
        if latest is not None and ts < latest - HOUR:
            late += [seq] if counted else []
        elif counted:
            on_time[key].append(ts)
        latest = ts if latest is None else max(latest, ts)
    found = []
    for key, times in on_time.items():
        times.sort()
        first = 0
        for i in range(1, len(times) + 1):
            if i == len(times) or times[i] - times[i - 1] > GAP:
                found.append((key, times[first], times[i - 1], i - first))
                first = i
    return sorted(found), sorted(late)


@pytest.mark.parametrize("folder", FOLDERS)
def test_sessions_equal_loop_over_clicks(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    rows = [tuple(r) for r in spark.read.parquet(f"{d}/click_records.parquet").select("seq", "ts", "key", "value").collect()]
    found, late = visits(rows)
    got = sorted(tuple(r) for r in queries.click_sessions(spark, d).collect())
    assert got == found
    assert sum(r[3] for r in got) + len(late) == sum(1 for r in rows if r[2] is not None and r[3] is not None)


def test_sessions_do_not_depend_on_batches(spark, scratch):
    rng = random.Random(6)
    at, rows = datetime(2026, 1, 5), []
    for seq in range(240):
        at += timedelta(minutes=rng.choice([0, 1, 10, 30, 31]))
        behind = timedelta(minutes=rng.choice([0, 0, 0, 20, 60, 61, 200]))
        rows.append((seq, at - behind, rng.choice(["a", "b", None]), rng.choice(["click", "click", None])))
    for k in range(4):
        spark.createDataFrame(rows[60 * k:60 * k + 60], jobs.CLICK_RECORDS).coalesce(1).write.parquet(f"{scratch}/in/part={k}")
        # The job is stopped after every file and taken up again.
        got = sessions.click_sessions(spark, f"{scratch}/in/*/*.parquet", f"{scratch}/out")
        found, late = visits(rows[:60 * k + 60])
        assert sorted(tuple(r) for r in got.collect()) == found
        assert sorted(r.seq for r in sessions.late_clicks(spark, f"{scratch}/out").collect()) == late
    finished = spark.read.parquet(f"{scratch}/out/sessions").drop("batch_id").collect()
    assert len(finished) == len(set(finished)) > 5


def test_larger_batches_of_clicks_take_more_tasks(spark, scratch, monkeypatch):
    at = datetime(2026, 1, 5)
    rows = [(seq, at + timedelta(minutes=seq), f"user{seq % 7}", "click") for seq in range(200)]
    spark.createDataFrame(rows, jobs.CLICK_RECORDS).coalesce(1).write.parquet(f"{scratch}/in")
    tasks, merge = [], sessions.ops.merge_sessions

    def watched(known, gap):
        tasks.append(int(known.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        return merge(known, gap)

    monkeypatch.setattr(sessions.ops, "merge_sessions", watched)
    monkeypatch.setattr(sessions, "TASK_RECORDS", 10, raising=False)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    got = sessions.click_sessions(spark, f"{scratch}/in/*.parquet", f"{scratch}/out")
    assert sorted(tuple(r) for r in got.collect()) == visits(rows)[0]
    assert tasks == [20] and spark.conf.get("spark.sql.shuffle.partitions") == before
