"""Streams equal batches, per-batch outputs, and restarts that neither lose nor repeat."""

from __future__ import annotations

import os

import pytest

from rillet.operators import clicks as click_ops
from rillet.operators import text as text_ops
from rillet.streaming import jobs
from rillet.streaming.io import read_batches

BASE_MTIME = 1_700_000_000

# Three reading files of four rows: id, sensor, value (made up for the test).
SENSOR_FILES = {
    "capteurs_1.csv": [(1, "TEMP_1", 22.5), (2, "TEMP_2", 24.1), (3, "HUM_1", 60.3), (4, "TEMP_1", 23.2)],
    "capteurs_2.csv": [(5, "TEMP_1", 25.4), (6, "TEMP_2", 26.8), (7, "HUM_1", 65.1), (8, "TEMP_1", 40.7)],
    "capteurs_3.csv": [(9, "TEMP_2", 27.2), (10, "HUM_1", 70.6), (11, "TEMP_1", 21.9), (12, "TEMP_2", 45.3)],
}
# Statistics after each batch: sensor -> (mean, min, max, count).
EXPECTED_STATS = [
    {"TEMP_1": (22.85, 22.5, 23.2, 2), "TEMP_2": (24.1, 24.1, 24.1, 1), "HUM_1": (60.3, 60.3, 60.3, 1)},
    {"TEMP_1": (27.95, 22.5, 40.7, 4), "TEMP_2": (25.45, 24.1, 26.8, 2), "HUM_1": (62.7, 60.3, 65.1, 2)},
    {"TEMP_1": (26.74, 21.9, 40.7, 5), "TEMP_2": (30.85, 24.1, 45.3, 4),
     "HUM_1": (65.3333333, 60.3, 70.6, 3)},
]


def write_sensor_file(folder, index, name, rows):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write("id,timestamp,capteur,valeur,unite\n")
        for k, (i, sensor, value) in enumerate(rows):
            unit = "%" if sensor.startswith("HUM") else "C"
            ts = f"2026-03-30T09:0{index}:{5 * k:02d}"
            f.write(f"{i},{ts},CAPTEUR_{sensor},{value},{unit}\n")
    os.utime(path, (BASE_MTIME + index, BASE_MTIME + index))


def stats_by_batch(spark, out):
    snaps = jobs.sensor_stats_snapshots(spark, out).collect()
    result = {}
    for r in snaps:
        result.setdefault(r.batch_id, {})[r.capteur.replace("CAPTEUR_", "")] = (
            r.moyenne_valeur, r.valeur_min, r.valeur_max, r.nombre_mesures)
    return [result[b] for b in sorted(result)]


def assert_stats(got, expected):
    assert got.keys() == expected.keys()
    for k, (mean, lo, hi, n) in expected.items():
        g = got[k]
        assert abs(g[0] - mean) < 1e-6 and g[1:] == (lo, hi, n), (k, g)


def test_sensor_stream_one_file_per_batch(spark, scratch):
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    for i, (name, rows) in enumerate(SENSOR_FILES.items()):
        write_sensor_file(landing, i, name, rows)
    final = {r.capteur.replace("CAPTEUR_", ""): tuple(r)[1:] for r in
             jobs.monitor_sensors(spark, landing, out).collect()}
    per_batch = stats_by_batch(spark, out)
    assert len(per_batch) == 3
    for got, expected in zip(per_batch, EXPECTED_STATS):
        assert_stats(got, expected)
    assert_stats(final, EXPECTED_STATS[-1])
    alerts = sorted(r.id for r in jobs.sensor_alert_output(spark, out).collect())
    assert alerts == [3, 7, 8, 10, 12]


def test_sensor_stream_restart_reads_only_the_new_file(spark, scratch):
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    items = list(SENSOR_FILES.items())
    for i, (name, rows) in enumerate(items[:2]):
        write_sensor_file(landing, i, name, rows)
    jobs.monitor_sensors(spark, landing, out)
    write_sensor_file(landing, 2, *items[2])
    final = {r.capteur.replace("CAPTEUR_", ""): tuple(r)[1:] for r in
             jobs.monitor_sensors(spark, landing, out).collect()}
    assert sorted({r.batch_id for r in read_batches(spark, f"{out}/stats").collect()}) == [0, 1, 2]
    assert_stats(final, EXPECTED_STATS[-1])
    alerts = sorted(r.id for r in jobs.sensor_alert_output(spark, out).collect())
    assert alerts == [3, 7, 8, 10, 12]


def write_records(spark, folder, index, rows, schema):
    """One Parquet file of records, with a modification time that sets its arrival order."""
    path = os.path.join(folder, f"part-{index:03d}")
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(path)
    for f in os.listdir(path):
        if f.endswith(".parquet"):
            os.replace(os.path.join(path, f), os.path.join(folder, f"batch-{index:03d}.parquet"))
    os.utime(os.path.join(folder, f"batch-{index:03d}.parquet"), (BASE_MTIME + index,) * 2)


CLICKS = "seq bigint, ts timestamp, key string, value string"


def click_rows(start, pairs):
    return [(start + i, None, k, v) for i, (k, v) in enumerate(pairs)]


def test_local_checkpoints_use_plain_file_calls(spark, scratch):
    key = "spark.sql.streaming.checkpointFileManagerClass"
    default = "org.apache.spark.sql.execution.streaming.checkpointing.FileContextBasedCheckpointFileManager"
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    write_sensor_file(landing, 0, "a.csv", [(1, "TEMP_01", 40.0)])
    spark.conf.set(key, default)
    try:
        jobs.monitor_sensors(spark, landing, out)
        assert spark.conf.get(key) == default  # the session's own choice stays
    finally:
        spark.conf.unset(key)
    write_sensor_file(landing, 1, "b.csv", [(2, "TEMP_01", 20.0)])
    got = jobs.monitor_sensors(spark, landing, out).first()
    assert "FileSystemBased" in spark.conf.get(key)
    assert (got.moyenne_valeur, got.nombre_mesures) == (30.0, 2)
    assert jobs.sensor_alert_output(spark, out).count() == 1


def test_sensor_state_is_kept_in_the_partitions_asked_for(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    write_sensor_file(landing, 0, "a.csv", [(k, f"TEMP_{k:02d}", 20.0 + k) for k in range(9)])
    assert jobs.monitor_sensors(spark, landing, out, state_partitions=2).count() == 9
    assert sorted(d for d in os.listdir(f"{out}/_checkpoints/stats/state/0") if d.isdigit()) == ["0", "1"]


def test_click_stream_equals_batch_across_restart(spark, scratch):
    src, out = os.path.join(scratch, "clicks"), os.path.join(scratch, "out")
    os.makedirs(src)
    parts = [
        [("user1", "click"), ("user2", "click"), (None, "click"), ("user1", None)],
        [("user1", "click"), ("User1", "other"), ("", "click")],
        [("user2", "click"), ("user1", "CLICK")],
    ]
    write_records(spark, src, 0, click_rows(0, parts[0]), CLICKS)
    write_records(spark, src, 1, click_rows(10, parts[1]), CLICKS)
    jobs.click_stream(spark, src, out, files_per_batch=1)
    write_records(spark, src, 2, click_rows(20, parts[2]), CLICKS)
    got = {r.key: r.value for r in jobs.click_stream(spark, src, out, files_per_batch=1).collect()}
    everything = spark.createDataFrame(
        click_rows(0, parts[0]) + click_rows(10, parts[1]) + click_rows(20, parts[2]), CLICKS)
    expected = {r.key: str(r.click_count) for r in click_ops.clicks_by_user(everything).collect()}
    assert got == expected == {"user1": "3", "user2": "2", "User1": "1", "": "1"}
    assert sorted({r.batch_id for r in read_batches(spark, f"{out}/changes").collect()}) == [0, 1, 2]


def test_global_click_stream(spark, scratch):
    src = os.path.join(scratch, "clicks")
    os.makedirs(src)
    write_records(spark, src, 0, click_rows(0, [("a", "click"), (None, "x"), ("b", None)]), CLICKS)
    got = jobs.click_stream(spark, src, os.path.join(scratch, "out"), variant="Global").collect()
    assert [tuple(r) for r in got] == [("total", "2")]


KEYED = "seq bigint, key string, value string"


def test_count_listener_keeps_latest_valid_across_restart(spark, scratch):
    src, out = os.path.join(scratch, "updates"), os.path.join(scratch, "out")
    os.makedirs(src)
    write_records(spark, src, 0, [(0, "user1", "5"), (1, "user2", " 2 "), (2, "user1", "abc")], KEYED)
    jobs.count_listener(spark, src, out)
    write_records(spark, src, 1, [(3, "user1", "3"), (4, "user2", None), (5, None, "9")], KEYED)
    got = {r.key: r["count"] for r in jobs.count_listener(spark, src, out).collect()}
    assert got == {"user1": 3, "user2": 2}
    rejected = {r.seq: r.reason for r in read_batches(spark, f"{out}/rejected").collect()}
    assert rejected == {2: "not_integer", 4: "null_value", 5: "null_key"}


def test_weather_stream_publishes_after_each_reading(spark, scratch):
    src, out = os.path.join(scratch, "lines"), os.path.join(scratch, "out")
    os.makedirs(src)
    lines = ["Station1, 25.3, 60", "Station2, 35.0, 50", "Station2, 40.0, 45", "Station1, 32.0, 70"]
    for i, line in enumerate(lines):
        write_records(spark, src, i, [(i, None, line)], KEYED)
    final = {r.key: r.value for r in jobs.weather_stream(spark, src, out, files_per_batch=1).collect()}
    changes = sorted((r.batch_id, r.key, r.value) for r in read_batches(spark, f"{out}/averages").collect())
    assert changes == [
        (1, "Station2", "Temperature moyenne = 95.0 F, Humidite moyenne = 50.0 %"),
        (2, "Station2", "Temperature moyenne = 99.5 F, Humidite moyenne = 47.5 %"),
        (3, "Station1", "Temperature moyenne = 89.6 F, Humidite moyenne = 70.0 %"),
    ]
    assert final == {"Station2": changes[1][2], "Station1": changes[2][2]}


def test_text_stream_routes_every_record_once_across_restart(spark, scratch):
    src, out = os.path.join(scratch, "messages"), os.path.join(scratch, "out")
    os.makedirs(src)
    first = [(0, "k", " hello "), (1, "k", None), (2, "k", "spam!")]
    second = [(3, "k", "a" * 101), (4, "k", "ok"), (5, "k", "ok")]
    write_records(spark, src, 0, first, KEYED)
    jobs.clean_text_stream(spark, src, out)
    write_records(spark, src, 1, second, KEYED)
    got = {r.seq: (r.value, r.output, r.reason) for r in jobs.clean_text_stream(spark, src, out).collect()}
    batch = text_ops.validate_messages(spark.createDataFrame(first + second, KEYED))
    expected = {r.seq: (r.value, "clean" if r.reason is None else "dead_letter", r.reason)
                for r in batch.collect()}
    assert got == expected
    metrics = jobs.flow_metrics(spark, out).collect()
    inputs = sum(r.record_count for r in metrics if r.stage == "input")
    assert inputs == 6


@pytest.mark.parametrize("files_per_batch", [1, None])
def test_rentals_stream_equals_batch(spark, scratch, files_per_batch):
    from rillet.operators import rentals as rental_ops

    src, out = os.path.join(scratch, "rentals"), os.path.join(scratch, "out")
    os.makedirs(src)
    schema = ", ".join(f"{c} string" for c in rental_ops.RENTAL_COLUMNS)
    stations = [["A", "B", None], ["A", "a", "A "], ["B", None]]
    all_rows = []
    for i, part in enumerate(stations):
        rows = [tuple(s if c == "start_station" else None for c in rental_ops.RENTAL_COLUMNS) for s in part]
        all_rows += rows
        write_records(spark, src, i, rows, schema)
    got = {r.start_station: r.rental_count for r in
           jobs.rentals_by_station_stream(spark, src, out, files_per_batch).collect()}
    expected = {r.start_station: r.rental_count for r in
                rental_ops.rentals_by_station(spark.createDataFrame(all_rows, schema)).collect()}
    assert got == expected == {"A": 2, "B": 2, None: 2, "a": 1, "A ": 1}


def test_weather_stream_restart_resumes_state(spark, scratch):
    src, out = os.path.join(scratch, "lines"), os.path.join(scratch, "out")
    os.makedirs(src)
    # Made-up readings; the third file arrives after a stop.
    parts = [[(0, None, "S1,31.0,50"), (1, None, "S1,33.5,40")],
             [(2, None, "S2,40.0,45"), (3, None, "S1,30.5,44")],
             [(4, None, "S1,35.25,41"), (5, None, "S2,error,1")]]
    write_records(spark, src, 0, parts[0], KEYED)
    write_records(spark, src, 1, parts[1], KEYED)
    jobs.weather_stream(spark, src, out, files_per_batch=1)
    write_records(spark, src, 2, parts[2], KEYED)
    resumed = {r.key: r.value for r in jobs.weather_stream(spark, src, out, files_per_batch=1).collect()}
    one_run_src, one_run_out = os.path.join(scratch, "all"), os.path.join(scratch, "out2")
    os.makedirs(one_run_src)
    write_records(spark, one_run_src, 0, parts[0] + parts[1] + parts[2], KEYED)
    single = {r.key: r.value for r in jobs.weather_stream(spark, one_run_src, one_run_out).collect()}
    assert resumed == single
    t = (31.0 * 9 / 5 + 32 + 33.5 * 9 / 5 + 32 + 30.5 * 9 / 5 + 32 + 35.25 * 9 / 5 + 32) / 4
    assert resumed["S1"] == f"Temperature moyenne = {t:.1f} F, Humidite moyenne = 43.8 %"
    rejected = read_batches(spark, f"{out}/rejected").collect()
    assert [(r.seq, r.reason) for r in rejected] == [(5, "bad_number")]


def test_replayed_batch_replaces_its_output(spark, scratch):
    from rillet.streaming.io import batch_folder_writer, last_batch

    path = os.path.join(scratch, "snapshots")
    write = batch_folder_writer(path)
    first = spark.createDataFrame([("a", 1), ("b", 2)], "k string, n bigint")
    write(first, 0)
    write(spark.createDataFrame([("a", 3)], "k string, n bigint"), 1)
    write(spark.createDataFrame([("a", 3)], "k string, n bigint"), 1)  # replay of batch 1
    assert sorted(map(tuple, read_batches(spark, path).collect())) == [("a", 1, 0), ("a", 3, 1), ("b", 2, 0)]
    assert [tuple(r) for r in last_batch(spark, path).collect()] == [("a", 3)]


def test_click_count_service_across_restart(spark, scratch):
    src, out = os.path.join(scratch, "clicks"), os.path.join(scratch, "out")
    os.makedirs(src)
    write_records(spark, src, 0, click_rows(0, [("u1", "click"), ("u2", "click"), ("u1", "x")]), CLICKS)
    jobs.click_count_service(spark, src, out)
    write_records(spark, src, 1, click_rows(10, [("u2", "click"), (None, "click"), ("u3", None)]), CLICKS)
    table = {r.key: r["count"] for r in jobs.click_count_service(spark, src, out).collect()}
    assert table == {"u1": 2, "u2": 2}
    assert spark.read.parquet(f"{out}/total").first()[0] == 4
    assert sorted(tuple(r) for r in spark.read.parquet(f"{out}/snapshot").collect()) == [("u1", 2), ("u2", 2)]


def test_weather_sums_follow_arrival_order_across_small_batches(spark, scratch):
    import random

    from pyspark.sql import functions as F

    # Made-up readings, most of them of one station, whose sum depends on their order.
    rng = random.Random(3)
    rows = [(i, rng.choice(["HOT"] * 8 + ["S1", "S2"]), rng.choice([1e16, 0.1, 3.7, -1e16]), rng.random())
            for i in range(2000)]
    expected = {}
    for _, station, t, h in rows:
        n, a, b = expected.get(station, (0, 0.0, 0.0))
        expected[station] = (n + 1, a + t, b + h)
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "seq bigint, station string, sum_t double, sum_h double").withColumn(
        "reading_count", F.lit(1).cast("bigint"))
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "7")
    try:
        got = {r.station: (r.reading_count, r.sum_t, r.sum_h) for r in jobs.sums_in_order(df).collect()}
    finally:
        spark.conf.set(size, before)
    assert got == expected


def test_click_count_service_counts_clicks_that_arrive_while_it_runs(spark, scratch):
    import threading
    import time

    src, out = os.path.join(scratch, "clicks"), os.path.join(scratch, "out")
    os.makedirs(src)
    write_records(spark, src, 0, click_rows(0, [("u1", "click")]), CLICKS)
    service = threading.Thread(target=jobs.click_count_service, args=(spark, src, out),
                               kwargs={"every": "1 second"})
    service.start()

    def wait_for(expected):
        table = None
        for _ in range(60):
            time.sleep(1)
            if os.path.isdir(f"{out}/listener/latest/batch_id=0"):
                try:
                    table = {r.key: r["count"] for r in jobs.latest_table(spark, f"{out}/listener").collect()}
                except Exception:  # a batch folder is being written
                    continue
                if table == expected:
                    return
        raise AssertionError(table)

    try:
        wait_for({"u1": 1})
        write_records(spark, src, 1, click_rows(10, [("u1", "click"), ("u2", "click")]), CLICKS)
        wait_for({"u1": 2, "u2": 1})
    finally:
        for query in spark.streams.active:
            query.stop()
        service.join(60)
    assert spark.read.parquet(f"{out}/total").first()[0] == 3


def test_click_history_does_not_depend_on_batches(spark, scratch):
    """Made-up clicks over four days, with late ones, in one batch or in four with a restart."""
    import datetime as dt

    day = lambda d: dt.datetime(2026, 3, d, 12)
    rows = [(1, day(2), None, "click"), (2, day(2), "u1", "click"), (3, day(1), "u2", "click"), (4, day(3), "u1", None),
            (5, day(2), "u3", "click"), (6, day(3), "u1", "click"), (7, day(5), "u1", "click"), (8, day(3), "u4", "x")]
    expected = {(1, 0, 0), (2, 2, 2), (3, 4, 3), (5, 6, 4)}
    one, many = os.path.join(scratch, "one"), os.path.join(scratch, "many")
    os.makedirs(one)
    os.makedirs(many)
    write_records(spark, one, 0, rows, CLICKS)
    history = lambda src: {(r.day.day, r.total_clicks, r.users) for r in jobs.click_service_history(
        spark, src, f"{src}-out", files_per_batch=1).collect()}
    assert history(one) == expected
    for k in range(4):
        write_records(spark, many, k, rows[2 * k:2 * k + 2], CLICKS)
        if k == 1:
            assert history(many) == {(1, 0, 0), (2, 2, 2), (3, 2, 2)}
    assert history(many) == history(many) == expected


def test_failing_query_stops_its_siblings(spark, scratch):
    from rillet.streaming.io import read_stream, run_to_end, start

    src = os.path.join(scratch, "in")
    os.makedirs(src)
    write_records(spark, src, 0, [(0, "k", "v")], KEYED)
    stream = read_stream(spark, src, KEYED)

    def broken(batch, batch_id):
        raise ValueError("sink unavailable")

    continuous = start(stream, lambda b, i: None, os.path.join(scratch, "ck1"), mode="append",
                       every="1 second")
    failing = start(stream, broken, os.path.join(scratch, "ck2"), mode="append")
    with pytest.raises(Exception):
        run_to_end(continuous, failing)
    assert not continuous.isActive and not failing.isActive


def test_changelog_snapshots_give_the_same_table(spark, scratch):
    from rillet.streaming.io import changelog_writer, current_table, latest_per_key

    path = os.path.join(scratch, "changes")
    write = changelog_writer(path, ["key"], compact_every=2)
    schema = "key string, value string"
    # Made-up changed counts of five micro-batches; a NULL key is a key of its own.
    batches = [[("a", "1"), ("b", "1")], [("a", "2")], [(None, "1"), ("c", "1")], [("b", "2")],
               [("a", "3"), (None, "2")]]
    for i, rows in enumerate(batches):
        write(spark.createDataFrame(rows, schema), i)
        write(spark.createDataFrame(rows, schema), i)  # a replay changes nothing
    snaps = sorted(int(d.split("=")[1]) for d in os.listdir(os.path.join(path, "_compacted")))
    assert snaps == [1, 3]
    everything = latest_per_key(read_batches(spark, path), ["key"])
    expected = sorted(map(tuple, everything.collect()), key=repr)
    assert sorted(map(tuple, current_table(spark, path, ["key"]).collect()), key=repr) == expected
    assert expected == sorted([("a", "3"), ("b", "2"), ("c", "1"), (None, "2")], key=repr)


def test_replay_releases_once_while_the_stream_goes_on(spark, scratch):
    landing, out = f"{scratch}/in", f"{scratch}/out"
    arrive = lambda rows: spark.createDataFrame(rows, jobs.KEYED_RECORDS).coalesce(1).write.mode("append").parquet(landing)
    clean = lambda: sorted((r.seq, r.value) for r in read_batches(spark, f"{out}/clean", jobs.CLEAN_BATCHES).collect())
    waiting = lambda: sorted(r.seq for r in jobs.waiting_letters(spark, out).collect())
    # Messages made up for the test.
    arrive([(1, "a", "hello"), (2, "a", "Hackathon"), (3, None, "spam"), (4, "b", " "), (5, "b", "xxxx " * 30)])
    jobs.clean_text_stream(spark, landing, out)
    for _ in range(2):
        replayed = jobs.replay_dead_letters(spark, out)
        assert {r.seq: r.released for r in replayed.collect()} == {2: True, 3: False, 4: False, 5: False}
        assert clean() == [(1, "HELLO"), (2, "HACKATHON")] and waiting() == [3, 4, 5]
    arrive([(6, "a", "antispam"), (7, "a", "hack")])
    routed = jobs.clean_text_stream(spark, landing, out)
    assert sorted((r.seq, r.output) for r in routed.collect()) == [(1, "clean")] + [(n, "dead_letter") for n in range(2, 8)]
    jobs.replay_dead_letters(spark, out)
    assert clean() == [(1, "HELLO"), (2, "HACKATHON"), (6, "ANTISPAM")] and waiting() == [3, 4, 5, 7]
