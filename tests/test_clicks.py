"""Click counts, the count changelog and the latest-count table."""

from __future__ import annotations

import json

from rillet.operators import clicks as ops

# Click records and count updates below are made up for the test.
RECORDS = "seq bigint, key string, value string"


def clicks(spark, pairs):
    return spark.createDataFrame([(i, k, v) for i, (k, v) in enumerate(pairs)], RECORDS)


def as_dict(df, col):
    return {r.key: r[col] for r in df.collect()}


def test_per_user_and_global_counts(spark):
    base = [("user1", "click")] * 3 + [("user2", "click")] * 2 + [("user3", "click")]
    df = clicks(spark, base)
    assert as_dict(ops.clicks_by_user(df), "click_count") == {"user1": 3, "user2": 2, "user3": 1}
    assert as_dict(ops.clicks_global(df), "click_count") == {"total": 6}
    more = clicks(spark, base + [(None, "click"), ("user1", None), ("user3", "other")])
    assert as_dict(ops.clicks_by_user(more), "click_count") == {"user1": 3, "user2": 2, "user3": 2}
    assert as_dict(ops.clicks_global(more), "click_count") == {"total": 8}


def test_keys_are_exact_text(spark):
    df = clicks(spark, [("user1", "click"), ("User1", "click"), (" user1", "CLICK"), ("", "")])
    assert as_dict(ops.clicks_by_user(df), "click_count") == {
        "user1": 1, "User1": 1, " user1": 1, "": 1}


def test_global_count_with_no_input_has_no_row(spark):
    assert ops.clicks_global(clicks(spark, [("u", None)])).count() == 0


def test_variant_argument(spark):
    assert ops.is_global_variant("GLOBAL") and ops.is_global_variant("Global")
    assert not ops.is_global_variant("user") and not ops.is_global_variant(None)


def test_to_click_records_defaults_user(spark):
    df = clicks(spark, [(None, "x"), ("", None), (" ", "view"), ("User2", "click")])
    assert [tuple(r)[1:] for r in ops.to_click_records(df).orderBy("seq").collect()] == [
        ("user1", "click"), ("user1", "click"), (" ", "click"), ("User2", "click")]


def test_top_clickers_ties_by_key(spark):
    df = clicks(spark, [("b", "c"), ("a", "c"), ("c", "c"), ("c", "c")])
    assert [tuple(r) for r in ops.top_clickers(df, k=2).collect()] == [(1, "c", 2), (2, "a", 1)]


def updates(spark, pairs):
    return spark.createDataFrame([(i, k, v) for i, (k, v) in enumerate(pairs)], RECORDS)


def snapshot(spark, pairs):
    latest = ops.latest_by_key(ops.parse_count_updates(updates(spark, pairs)))
    return ([tuple(r) for r in ops.count_snapshot(latest).collect()],
            ops.total_clicks(latest).first()[0])


def test_snapshot_and_total_cases(spark):
    assert snapshot(spark, []) == ([], 0)
    assert snapshot(spark, [("user1", "5"), ("user2", " 2 "), ("user1", "3")]) == (
        [("user1", 3), ("user2", 2)], 5)
    assert snapshot(spark, [("user1", "5"), ("user1", "abc"), ("user1", "7.0"), ("user1", None),
                            (None, "9")]) == ([("user1", 5)], 5)
    assert snapshot(spark, [("user2", "1"), ("user10", "1")]) == ([("user10", 1), ("user2", 1)], 2)
    assert snapshot(spark, [("total", "6")]) == ([("totalClicks", 6)], 6)
    assert snapshot(spark, [("total", "6"), ("user1", "6")]) == ([("total", 6), ("user1", 6)], 12)


def test_count_text_rules(spark):
    values = [" 12 ", "12\t", "+12", "-3", "١٢", "abc", "", "7.0", "1e3", "0x1F",
              "99999999999999999999", "9223372036854775807"]
    df = updates(spark, [("k", v) for v in values])
    parsed = {r.seq: r["count"] for r in ops.parse_count_updates(df).collect()}
    assert parsed == {0: 12, 1: 12, 2: 12, 3: -3, 4: 12, 11: 9223372036854775807}
    reasons = {r.seq: r.reason for r in ops.rejected_count_updates(df).collect()}
    assert reasons == {i: "not_integer" for i in range(5, 11)}


def test_rejected_reasons_in_order(spark):
    df = updates(spark, [(None, None), ("k", None), (None, "5")])
    assert [r.reason for r in ops.rejected_count_updates(df).orderBy("seq").collect()] == [
        "null_key", "null_value", "null_key"]


def test_snapshot_json(spark):
    latest = ops.latest_by_key(ops.parse_count_updates(
        updates(spark, [("user2", "1"), ("user10", "4"), ("é\"q", "2")])))
    body = ops.count_snapshot_json(ops.count_snapshot(latest)).first()[0]
    assert list(json.loads(body).items()) == [("user10", 4), ("user2", 1), ("é\"q", 2)]
    empty = ops.latest_by_key(ops.parse_count_updates(updates(spark, [("k", "x")])))
    assert ops.count_snapshot_json(ops.count_snapshot(empty)).first()[0] == "{}"


def test_users_of_any_range_from_daily_summaries(spark, scratch):
    import random
    from datetime import date, datetime, timedelta

    from rillet.operators import active_users

    rng, path = random.Random(4), f"{scratch}/users"
    clicks = [(i, datetime(2026, 1, 1) + timedelta(days=rng.choice([0, 1, 2, 3, 9, 40])), f"user{rng.randrange(3000)}", "click")
              for i in range(12_000)] + [(99_999, datetime(2026, 1, 5), None, "click")]
    table = spark.createDataFrame(clicks, "seq long, ts timestamp, key string, value string")
    # Half of the clicks come later, and some of them twice.
    active_users.add_daily_users(table.where("seq < 7000"), path)
    active_users.add_daily_users(table.where("seq > 5000"), path)
    stored = active_users.daily_users(spark, path)

    def exact(first, last):
        return len({k for _, ts, k, _ in clicks if k and first <= ts.date() <= last})

    for first, last in ((date(2026, 1, 1), date(2026, 1, 3)), (date(2026, 1, 4), date(2026, 3, 1)), (date(2027, 1, 1), date(2027, 1, 2))):
        assert abs(active_users.users_between(stored, first, last) - exact(first, last)) <= 0.05 * exact(first, last)
    found = active_users.active_users(stored, users=1, week=7).collect()
    assert {r.day for r in found} == {ts.date() for _, ts, k, _ in clicks if k}
    for r in found:
        assert abs(r.users - exact(r.day, r.day)) <= 0.05 * exact(r.day, r.day)
        assert abs(r.week - exact(r.day - timedelta(days=6), r.day)) <= 0.05 * exact(r.day - timedelta(days=6), r.day)
