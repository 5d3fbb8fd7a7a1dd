"""Click and count-changelog queries over a folder of tables.

``click_records`` holds click events (seq, ts, key, value); ``count_updates``
is the changelog of per-key counts (seq, key, value as text).
"""

from __future__ import annotations

from rillet.operators import active_users as users
from rillet.operators import clicks as ops
from rillet.session import run_folder
from rillet.sources.tables import read_table


def _clicks(spark, data_dir):
    return read_table(spark, data_dir, "click_records")


def _updates(spark, data_dir):
    return read_table(spark, data_dir, "count_updates")


def _latest(spark, data_dir):
    return ops.latest_by_key(ops.parse_count_updates(_updates(spark, data_dir)))


def clicks_by_user(spark, data_dir):
    """Clicks per exact user key; records with a NULL key or value are skipped."""
    return ops.clicks_by_user(_clicks(spark, data_dir))


def clicks_global(spark, data_dir):
    """All clicks with a value counted under the single key 'total'."""
    return ops.clicks_global(_clicks(spark, data_dir))


def to_click_records(spark, data_dir):
    """Each action as a (user, 'click') record; a missing or empty user is 'user1'."""
    return ops.to_click_records(_clicks(spark, data_dir))


def top_clickers(spark, data_dir):
    """The ten users with the most clicks, ranked, ties to the smaller key."""
    return ops.top_clickers(_clicks(spark, data_dir))


def distinct_clickers_approx(spark, data_dir):
    """Estimated number of distinct users who clicked (HyperLogLog, 1% error)."""
    return ops.distinct_clickers_approx(_clicks(spark, data_dir))


def parse_count_updates(spark, data_dir):
    """Valid count updates with their count as a 64-bit integer."""
    return ops.parse_count_updates(_updates(spark, data_dir))


def rejected_count_updates(spark, data_dir):
    """Count updates the listener skips, with the first failing check."""
    return ops.rejected_count_updates(_updates(spark, data_dir))


def latest_by_key(spark, data_dir):
    """The count of each key's last valid update by arrival order."""
    return _latest(spark, data_dir)


def total_clicks(spark, data_dir):
    """Sum of the latest counts over all keys, as the total endpoint serves it."""
    return ops.total_clicks(_latest(spark, data_dir))


def count_snapshot(spark, data_dir):
    """Latest counts sorted by key; a lone 'total' is shown as 'totalClicks'."""
    return ops.count_snapshot(_latest(spark, data_dir))


def count_snapshot_json(spark, data_dir):
    """The count snapshot as the single JSON object a reader receives."""
    return ops.count_snapshot_json(ops.relabelled_counts(_latest(spark, data_dir)))


def click_counts_by_day(spark, data_dir):
    """Clicks per user and UTC day: each user's daily activity."""
    return ops.clicks_by_user_day(_clicks(spark, data_dir))


def late_click_share(spark, data_dir):
    """Per UTC day, click records more than an hour behind earlier arrivals, and their share."""
    return ops.late_share_by_day(_clicks(spark, data_dir))


def active_users(spark, data_dir):
    """Estimated different users per UTC day, and over the 7 and 28 days ending with it."""
    path = run_folder(spark, "daily-users")
    users.add_daily_users(_clicks(spark, data_dir), path)
    return users.active_users(users.daily_users(spark, path), daily_users=1, weekly_users=7, monthly_users=28)
