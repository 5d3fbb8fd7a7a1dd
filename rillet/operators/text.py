"""Message cleaning, validation and routing to a clean or a dead-letter output.

Everything here is a per-row expression: no shuffle, whole-stage code
generation end to end, and the same functions apply to streams.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.functions.text import clean_text, contains_any, is_blank, utf16_longer_than
from rillet.operators.common import keep_rows

MAX_LENGTH = 100
# Fragments that reject a message wherever they occur, even inside a word.
FORBIDDEN = ("HACK", "SPAM", "XXX")

VALID = "valid"


def normalize_messages(messages: DataFrame) -> DataFrame:
    """NULL to '', trim characters up to U+0020, collapse white space, upper-case."""
    return messages.withColumn("value", clean_text(F.col("value")))


def reason_of(value: Column, max_length: int = MAX_LENGTH,
              forbidden: Sequence[str] = FORBIDDEN) -> Column:
    """First broken rule of cleaned text: blank, then too long, then a forbidden fragment."""
    return (
        F.when(is_blank(value), "blank")
        .when(utf16_longer_than(value, max_length), "too_long")
        .when(contains_any(value, forbidden), "forbidden")
    )


def validate_messages(messages: DataFrame, max_length: int = MAX_LENGTH,
                      forbidden: Sequence[str] = FORBIDDEN) -> DataFrame:
    cleaned = normalize_messages(messages)
    return cleaned.withColumn("reason", reason_of(F.col("value"), max_length, forbidden))


def stands_alone(value: Column, words: Sequence[str] = FORBIDDEN) -> Column:
    """Whether any word occurs with neither a letter nor a decimal digit, of any script, beside it."""
    # The character before a word is matched itself: looking behind, Java sees only half of
    # one beyond U+FFFF.  Such a half is a surrogate (Cs) and cannot stand for the character.
    quoted = "|".join(f"\\Q{w}\\E" for w in words)
    return value.rlike(f"(?:\\A|[^\\p{{L}}\\p{{Nd}}\\p{{Cs}}])(?:{quoted})(?![\\p{{L}}\\p{{Nd}}])")


def judge_dead_letters(dead: DataFrame, forbidden: Sequence[str] = FORBIDDEN) -> DataFrame:
    """Dead letters with ``released``: rejected only for a forbidden word inside a longer, harmless one."""
    return dead.withColumn("released", (F.col("reason") == "forbidden") & ~stands_alone(F.col("value"), forbidden))


def route_messages(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split validated messages into (clean, dead_letter); both carry the cleaned text."""
    clean_cols = [c for c in validated.columns if c != "reason"]
    clean = keep_rows(validated, F.col("reason").isNull(), clean_cols)
    dead = keep_rows(validated, F.col("reason").isNotNull(), validated.columns)
    return clean, dead


def outcome_counts(validated: DataFrame) -> DataFrame:
    return validated.groupBy(F.coalesce(F.col("reason"), F.lit(VALID)).alias("outcome")).agg(
        F.count(F.lit(1)).alias("record_count")
    )


def key_outcomes(validated: DataFrame) -> DataFrame:
    """Per message key: records routed clean and to the dead-letter output."""
    return validated.groupBy("key").agg(
        F.count_if(F.col("reason").isNull()).alias("clean_count"),
        F.count_if(F.col("reason").isNotNull()).alias("dead_letter_count"),
    )
