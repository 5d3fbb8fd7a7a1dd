"""Sensor queries over a folder of tables.

``sensor_readings`` holds the rows of the reading files, each tagged with the
``source_file`` it arrived in.
"""

from __future__ import annotations

from rillet.operators import sensors as ops
from rillet.sources.tables import read_table


def _readings(spark, data_dir):
    return read_table(spark, data_dir, "sensor_readings")


def sensor_stats(spark, data_dir):
    """Mean, minimum, maximum and count of readings per sensor."""
    return ops.sensor_stats(_readings(spark, data_dir))


def sensor_alerts(spark, data_dir):
    """Readings above 35.0, whatever their unit."""
    return ops.threshold_alerts(_readings(spark, data_dir))


def sensor_alert_counts(spark, data_dir):
    """Alerts per sensor with the first and last alert time."""
    return ops.alert_counts(_readings(spark, data_dir))


def sensor_value_quantiles(spark, data_dir):
    """Approximate median and 95th percentile of readings per sensor."""
    return ops.value_quantiles(_readings(spark, data_dir))


def sensor_stats_by_batch(spark, data_dir):
    """The running statistics table after each arriving file."""
    return ops.stats_by_batch(_readings(spark, data_dir))


def sensor_readings_per_file(spark, data_dir):
    """Per arrival file: rows, NULL values, alerts and distinct sensors."""
    return ops.readings_per_file(_readings(spark, data_dir))


def sensor_unit_mismatch(spark, data_dir):
    """Readings whose unit does not fit the sensor kind."""
    return ops.unit_mismatches(_readings(spark, data_dir))


def sensor_gaps(spark, data_dir):
    """Per sensor, the longest time between consecutive readings, to spot silent sensors."""
    return ops.longest_gaps(_readings(spark, data_dir))


def sensor_hourly_profile(spark, data_dir):
    """Readings and mean, minimum, maximum value per sensor kind and UTC hour of day."""
    return ops.hourly_profile(_readings(spark, data_dir))


def sensor_alert_episodes(spark, data_dir):
    """Each sensor's consecutive alerts as one incident with start, end, alerts and peak."""
    return ops.alert_episodes(_readings(spark, data_dir))


def sensor_drift(spark, data_dir):
    """Sensors whose level shifted for good, with the time and the medians before and after."""
    return ops.level_shifts(_readings(spark, data_dir))
