"""Parsing numbers and times from text, one rule set per input format.

Every parser returns NULL for text it does not accept; callers decide
whether that drops a row, rejects a file or leaves a NULL in place.  They
use character checks and casts only (no regular expressions), which keeps
them cheap per row inside generated code.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from rillet.functions.text import trim_controls

def only_chars(c: Column, allowed: str) -> Column:
    """True when every character of ``c`` is one of ``allowed`` (no regular expression)."""
    return F.translate(c, allowed, "") == ""


# Spark's string-to-number casts follow Java's number text (Double.parseDouble,
# Long.parseLong with ASCII digits) and also accept 'inf'/'nan' spellings and,
# for decimals, digits of other scripts.  Each parser below restricts the
# characters first, then lets the cast check the structure.

DIGITS = "0123456789"


# --- integers of the rental export -------------------------------------------------

def truncating_int(c: Column) -> Column:
    """'12.7' -> 12, '.5' -> 0, '-12.' -> -12; 'x', '1e2', '' or out of range -> NULL.

    Sign, ASCII digits and an optional fraction of any length, cut off at the dot.
    """
    t = trim_controls(c)
    whole = F.substring_index(t, ".", 1)
    number = F.when(F.translate(whole, "+-", "") == "", F.lit(0)).otherwise(whole.try_cast("int"))
    return F.when(only_chars(t, DIGITS + "+-.") & t.try_cast("double").isNotNull(), number)


# --- decimal numbers with a dot ---------------------------------------------------

def dot_decimal(c: Column) -> Column:
    """Trimmed decimal or exponent text with a dot ('1e3' -> 1000.0); '12,50' -> NULL."""
    t = trim_controls(c)
    return F.when(only_chars(t, DIGITS + "+-.eE"), t.try_cast("double"))


# --- Java-style floating point text (station readings) ------------------------------
# The only Java number texts with an 'n' are these; Spark's cast also takes 'inf',
# 'nan' and 'infinity' in any letter case, which Java rejects.
JAVA_SPECIAL = ["NaN", "+NaN", "-NaN", "Infinity", "+Infinity", "-Infinity"]


def java_double(c: Column) -> Column:
    """Value of trimmed Java floating-point text ('35d', '5e1', '0x1.8p1', 'NaN', 'Infinity').

    NULL for anything Java's Double.parseDouble rejects ('inf', 'nan', 'error').
    """
    value = c.try_cast("double")
    java_text = ~F.lower(c).contains("n") | c.isin(JAVA_SPECIAL)
    return F.when(java_text, value)


def is_java_double(c: Column) -> Column:
    return java_double(c).isNotNull()


# --- 64-bit integers with any Unicode decimal digit (count updates) ---------------------
@lru_cache(maxsize=1)
def decimal_digit_map() -> tuple[str, str]:
    """Every BMP character of Unicode category Nd, and the ASCII digit it stands for.

    Built from the Unicode database by rule: a UTF-16 parser reads one code unit
    at a time, so only digits inside the Basic Multilingual Plane are accepted.
    """
    src, dst = [], []
    for cp in range(0x80, 0x10000):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


def unicode_long(c: Column) -> Column:
    """Signed 64-bit integer text, trimmed of characters up to U+0020.

    Optional '+' or '-', then decimal digits of any script ('١٢' is 12).
    '7.0', '1e3', '0x1F', '' and out-of-range numbers give NULL.
    """
    src, dst = decimal_digit_map()
    t = F.translate(trim_controls(c), src, dst)
    return F.when(only_chars(t, DIGITS + "+-"), t.try_cast("bigint"))


# --- sales file fields ------------------------------------------------------------
ASCII_WHITESPACE = " \t\n\x0b\f\r"


def plain_decimal(c: Column) -> Column:
    """Decimal number with optional surrounding white space, sign, dot and exponent."""
    t = F.btrim(c, F.lit(ASCII_WHITESPACE))
    return F.when(only_chars(t, DIGITS + "+-.eE"), t.try_cast("double"))


def plain_integer(c: Column) -> Column:
    """Integer with optional surrounding white space and sign ('2.0' and '1e1' fail)."""
    t = F.btrim(c, F.lit(ASCII_WHITESPACE))
    return F.when(only_chars(t, DIGITS + "+-"), t.try_cast("bigint"))


# --- timestamps -------------------------------------------------------------------
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def parse_time(c: Column) -> Column:
    """Exactly 'yyyy-MM-dd HH:mm:ss' in the session time zone; anything else is NULL.

    The parser takes fixed-width two-digit fields and the whole text; the
    length check keeps the year at four digits.
    """
    return F.when(F.length(c) == len(TIME_FORMAT), F.try_to_timestamp(c, F.lit(TIME_FORMAT)))
