"""Weather-line queries over a folder of tables (``weather_lines``: seq, key, value)."""

from __future__ import annotations

from rillet.operators import weather as ops
from rillet.sources.tables import read_table


def _lines(spark, data_dir):
    return read_table(spark, data_dir, "weather_lines")


def parse_weather(spark, data_dir):
    """Typed readings of the well-formed station lines."""
    return ops.parse_weather(_lines(spark, data_dir))


def rejected_weather_lines(spark, data_dir):
    """Station lines that do not parse, with the first reason."""
    return ops.rejected_lines(_lines(spark, data_dir))


def weather_reject_counts(spark, data_dir):
    """Station lines per parse outcome."""
    return ops.reject_counts(_lines(spark, data_dir))


def hot_readings(spark, data_dir):
    """Parsed readings above 30 degrees Celsius."""
    return ops.hot_readings(ops.parse_weather(_lines(spark, data_dir)))


def readings_in_fahrenheit(spark, data_dir):
    """Parsed readings with the temperature in Fahrenheit."""
    return ops.readings_in_fahrenheit(ops.parse_weather(_lines(spark, data_dir)))


def station_averages(spark, data_dir):
    """Mean Fahrenheit temperature and humidity per station over hot readings."""
    return ops.station_averages(ops.parse_weather(_lines(spark, data_dir)))
