"""Column expressions for cleaning and checking text.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation with no Python in the data path.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character from U+0000 to U+0020: the set that a Java-style trim strips.
CONTROL_AND_SPACE = "".join(chr(i) for i in range(0x21))

# The six ASCII white-space characters: space, tab, LF, VT, FF, CR.
ASCII_WHITESPACE_RUN = "[ \\t\\n\\x0B\\f\\r]+"


def null_to_empty(c: Column) -> Column:
    return F.coalesce(c, F.lit(""))


def trim_controls(c: Column) -> Column:
    """Strip every character up to U+0020 from both ends (not U+00A0 or U+2003)."""
    return F.btrim(c, F.lit(CONTROL_AND_SPACE))


def collapse_spaces(c: Column) -> Column:
    """Each run of ASCII white space becomes one space."""
    return F.regexp_replace(c, ASCII_WHITESPACE_RUN, " ")


def upper_full(c: Column) -> Column:
    """Locale-independent upper case with full mapping ('ß' becomes 'SS')."""
    return F.upper(c)


def clean_text(c: Column) -> Column:
    """NULL to empty, trim, collapse white space, upper-case, in that order."""
    return upper_full(collapse_spaces(trim_controls(null_to_empty(c))))


# Java white space lies in U+0009..U+0020 or at U+1680 and above.
_FIRST_NON_ASCII_SPACE = 0x1680


def is_blank(c: Column) -> Column:
    """Empty, or only Java white space (U+00A0, U+2007 and U+202F are not white space).

    The pattern runs only for text that starts with a possible white-space
    character; most text is decided by its first character.
    """
    first = F.ascii(c)
    may_be_space = (first <= 0x20) | (first >= _FIRST_NON_ASCII_SPACE)
    return (c == "") | (may_be_space & c.rlike("\\A\\p{javaWhitespace}*\\z"))


def utf16_length(c: Column) -> Column:
    """Length in UTF-16 code units: a character outside the BMP counts twice."""
    return (F.octet_length(F.encode(c, "UTF-16BE")) / 2).cast("int")


def utf16_longer_than(c: Column, limit: int) -> Column:
    """Whether the UTF-16 length exceeds ``limit``.

    Code points never outnumber UTF-16 units and UTF-16 units never outnumber
    UTF-8 bytes, so only text between the two bounds needs the exact count.
    """
    return (
        F.when(F.octet_length(c) <= limit, F.lit(False))
        .when(F.length(c) > limit, F.lit(True))
        .otherwise(utf16_length(c) > limit)
    )


def contains_any(c: Column, words: Iterable[str]) -> Column:
    """True when any word occurs as a literal substring, with no word boundaries."""
    words = [w for w in words if w]
    if not words:
        return F.lit(False)
    cond = c.contains(words[0])
    for w in words[1:]:
        cond = cond | c.contains(w)
    return cond
