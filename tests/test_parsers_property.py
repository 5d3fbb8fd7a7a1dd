"""Spark parsers against plain-Python statements of the same text rules, on random text."""

from __future__ import annotations

import math
import re
import unicodedata

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rillet.functions.numbers import (
    dot_decimal, java_double, plain_decimal, plain_integer, truncating_int, unicode_long,
)
from rillet.functions.text import trim_controls

# Characters that exercise every rule: digits of two scripts, signs, dots, exponents,
# suffixes, hex letters, spaces and controls, and letters of the special words.
ALPHABET = "0123456789٠١٢+-.eEdDfFxXpPaAcn NaIiftyy\t\x01,"
texts = st.text(alphabet=ALPHABET, max_size=12)
SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))


def java_trim(s: str) -> str:
    return s.strip("".join(chr(i) for i in range(0x21)))


def ref_unicode_long(s):
    t = java_trim(s)
    if not re.fullmatch(r"[+-]?[^\W_]+", t) or not all(
            unicodedata.category(c) == "Nd" and ord(c) < 0x10000 for c in t.lstrip("+-")):
        return None
    v = int(t[0] + "".join(str(unicodedata.decimal(c)) for c in t[1:]) if t[0] in "+-"
            else "".join(str(unicodedata.decimal(c)) for c in t))
    return v if -2**63 <= v < 2**63 else None


JAVA_NUMBER = re.compile(
    r"[+-]?(NaN|Infinity|((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|0[xX]([0-9a-fA-F]+\.?[0-9a-fA-F]*"
    r"|\.[0-9a-fA-F]+)[pP][+-]?\d+)[fFdD]?)", re.ASCII)


def ref_java_double(t):
    if not JAVA_NUMBER.fullmatch(t):
        return None
    body = t[:-1] if t[-1] in "fFdD" and "Infinity" not in t and "NaN" not in t else t
    if "x" in body.lower():
        sign = -1.0 if body.startswith("-") else 1.0
        return sign * float.fromhex(body.lstrip("+-"))
    return float(body)


def ref_truncating_int(s):
    t = java_trim(s)
    m = re.fullmatch(r"([+-]?)(\d*)(\.\d*)?", t, re.ASCII)
    if not m or not re.search(r"\d", t):
        return None
    v = int(m.group(1) + (m.group(2) or "0"))
    return v if -2**31 <= v < 2**31 else None


def ref_dot_decimal(s):
    t = java_trim(s)
    if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", t, re.ASCII):
        return float(t)
    return None


def ref_plain(s, pattern, conv):
    t = s.strip(" \t\n\x0b\f\r")
    return conv(t) if re.fullmatch(pattern, t, re.ASCII) else None


def spark_values(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


@SETTINGS
@given(st.lists(texts, min_size=40, max_size=40))
def test_unicode_long(spark, values):
    got = spark_values(spark, values, unicode_long)
    for v, g in zip(values, got):
        assert same(g, ref_unicode_long(v)), (v, g)


@SETTINGS
@given(st.lists(texts, min_size=40, max_size=40))
def test_java_double(spark, values):
    got = spark_values(spark, values, lambda c: java_double(trim_controls(c)))
    for v, g in zip(values, got):
        assert same(g, ref_java_double(java_trim(v))), (v, g)


@SETTINGS
@given(st.lists(texts, min_size=40, max_size=40))
def test_rental_number_typing(spark, values):
    ints = spark_values(spark, values, truncating_int)
    doubles = spark_values(spark, values, dot_decimal)
    for v, i, d in zip(values, ints, doubles):
        assert i == ref_truncating_int(v), (v, i)
        assert same(d, ref_dot_decimal(v)), (v, d)


@SETTINGS
@given(st.lists(texts, min_size=40, max_size=40))
def test_sales_number_typing(spark, values):
    decimals = spark_values(spark, values, plain_decimal)
    integers = spark_values(spark, values, plain_integer)
    for v, d, i in zip(values, decimals, integers):
        assert same(d, ref_plain(v, r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", float)), (v, d)
        want = ref_plain(v, r"[+-]?\d+", int)
        assert i == (want if want is None or -2**63 <= want < 2**63 else None), (v, i)


def java_is_whitespace(c: str) -> bool:
    """Java's Character.isWhitespace for one code point."""
    if c in "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f":
        return True
    return unicodedata.category(c) in ("Zs", "Zl", "Zp") and c not in "\xa0\u2007\u202f"


def ref_clean_and_reason(raw):
    t = java_trim("" if raw is None else raw)
    t = re.sub(r"[ \t\n\x0b\f\r]+", " ", t).upper()
    if all(java_is_whitespace(c) for c in t):
        return t, "blank"
    if sum(2 if ord(c) > 0xFFFF else 1 for c in t) > 100:
        return t, "too_long"
    if any(w in t for w in ("HACK", "SPAM", "XXX")):
        return t, "forbidden"
    return t, None


# Letters, case pairs, white space of several kinds, controls, an emoji and forbidden
# fragments; long runs push texts over the length limit.
message_chars = st.sampled_from(list("ahkpsxAHKPSX ßé\t\n\x0b\r\x01\x7f") +
                                ["\u00a0", "\u2003", "\u3000", "\u2007", "\U0001F600", "\ufb01"])
messages = st.one_of(st.none(), st.lists(message_chars, max_size=120).map("".join),
                     st.builds(lambda a, b: a + b, st.sampled_from(["spam", "hack", "xxx", ""]),
                               st.text(alphabet="ab ", max_size=110)))


@SETTINGS
@given(st.lists(messages, min_size=40, max_size=40))
def test_message_validation(spark, values):
    from rillet.operators.text import validate_messages

    df = spark.createDataFrame([(i, "k", v) for i, v in enumerate(values)],
                               "seq bigint, key string, value string")
    got = {r.seq: (r.value, r.reason) for r in validate_messages(df).collect()}
    for i, v in enumerate(values):
        assert got[i] == ref_clean_and_reason(v), (v, got[i])
