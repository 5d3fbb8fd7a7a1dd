"""Message queries over a folder of tables (``messages``: seq, key, value)."""

from __future__ import annotations


from rillet.operators import blocklist
from rillet.operators import text as ops
from rillet.sources.tables import read_table


def _messages(spark, data_dir):
    return read_table(spark, data_dir, "messages")


def normalize_messages(spark, data_dir):
    """Messages with cleaned text: NULL to '', trimmed, spaces collapsed, upper-cased."""
    return ops.normalize_messages(_messages(spark, data_dir))


def validate_messages(spark, data_dir):
    """Cleaned messages with the first rule each breaks (NULL when valid)."""
    return ops.validate_messages(_messages(spark, data_dir))


def clean_messages(spark, data_dir):
    """Messages that pass validation, with their cleaned text."""
    clean, _ = ops.route_messages(ops.validate_messages(_messages(spark, data_dir)))
    return clean


def dead_letter_messages(spark, data_dir):
    """Messages that fail validation, with cleaned text and reason."""
    _, dead = ops.route_messages(ops.validate_messages(_messages(spark, data_dir)))
    return dead


def message_outcome_counts(spark, data_dir):
    """Messages per validation outcome."""
    return ops.outcome_counts(ops.validate_messages(_messages(spark, data_dir)))


def screen_with_blocklist(spark, data_dir):
    """Cleaned messages flagged when they contain a stored forbidden word."""
    cleaned = ops.normalize_messages(_messages(spark, data_dir))
    words = read_table(spark, data_dir, "forbidden_words")
    return blocklist.screen_with_blocklist(cleaned, words).select("seq", "key", "value", "blocked")


def message_key_outcomes(spark, data_dir):
    """Clean and dead-letter record counts per message key, to find noisy senders."""
    return ops.key_outcomes(ops.validate_messages(_messages(spark, data_dir)))
