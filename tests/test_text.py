"""Message cleaning, validation, routing and blocklist screening."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from rillet.operators import blocklist
from rillet.operators import text as ops

# Each case: raw text, cleaned text, expected reason (None: valid).
# The messages are made up for the test, including the deliberately malformed ones.
CASES = [
    ("  hello   world ", "HELLO WORLD", None),
    ("\ta\n\nb\r", "A B", None),
    ("a\x0bb", "A B", None),
    ("\x01ok\x01", "OK", None),
    (None, "", "blank"),
    ("", "", "blank"),
    ("   ", "", "blank"),
    (" ", " ", "blank"),
    (" ", " ", None),
    ("this is spam", "THIS IS SPAM", "forbidden"),
    ("Hackathon", "HACKATHON", "forbidden"),
    ("xXx", "XXX", "forbidden"),
    ("s p a m", "S P A M", None),
    ("a" * 100, "A" * 100, None),
    ("a" * 101, "A" * 101, "too_long"),
    ("a" + " " * 200 + "b", "A B", None),
    ("ß" * 51, "S" * 102, "too_long"),
    ("\U0001F600" * 51, "\U0001F600" * 51, "too_long"),
    ("\U0001F600" * 50, "\U0001F600" * 50, None),
    ("spam" + "a" * 100, "SPAM" + "A" * 100, "too_long"),
    ("a\x7fb", "A\x7fB", None),
]


@pytest.fixture()
def messages(spark):
    rows = [(i, f"k{i % 3}", raw) for i, (raw, _, _) in enumerate(CASES)]
    return spark.createDataFrame(rows, "seq bigint, key string, value string")


def test_cleaning_and_reasons(messages):
    got = {r.seq: (r.value, r.reason) for r in ops.validate_messages(messages).collect()}
    for i, (_, cleaned, reason) in enumerate(CASES):
        assert got[i] == (cleaned, reason), CASES[i]


def test_cleaning_is_idempotent(messages):
    once = ops.normalize_messages(messages)
    twice = ops.normalize_messages(once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_routing_sends_each_record_to_exactly_one_output(messages):
    clean, dead = ops.route_messages(ops.validate_messages(messages))
    seqs = [r.seq for r in clean.collect()] + [r.seq for r in dead.collect()]
    assert sorted(seqs) == list(range(len(CASES)))
    assert clean.columns == ["seq", "key", "value"]
    assert dead.columns == ["seq", "key", "value", "reason"]


def test_outcome_counts_sum_to_input(messages):
    counts = {r.outcome: r.record_count for r in ops.outcome_counts(ops.validate_messages(messages)).collect()}
    assert sum(counts.values()) == len(CASES)
    assert set(counts) <= {"valid", "blank", "too_long", "forbidden"}


def _words(spark, words):
    return spark.createDataFrame([(w,) for w in words], "word string")


def test_blocklist_screening(spark):
    # Made-up messages and blocklist entries for the test.
    msgs = spark.createDataFrame(
        [(1, "k", "Crédit facile ici"), (2, "k", "rien"), (3, "k", "STRASSE x"), (4, "k", None),
         (5, "k", "un casino!")],
        "seq bigint, key string, value string",
    )
    words = _words(spark, [" crédit  facile ", "", "  ", "straße", "casino", "casino"])
    cleaned = ops.normalize_messages(msgs)
    got = {r.seq: r.blocked for r in
           blocklist.screen_with_blocklist(cleaned, words).collect()}
    assert got == {1: True, 2: False, 3: True, 4: False, 5: True}


def test_empty_blocklist_blocks_nothing(spark):
    msgs = spark.createDataFrame([(1, "k", "spam")], "seq bigint, key string, value string")
    got = blocklist.screen_with_blocklist(ops.normalize_messages(msgs), _words(spark, [" "]))
    assert [r.blocked for r in got.collect()] == [False]


def test_blocklist_entry_usage(spark):
    from rillet.operators import blocklist

    texts = ["AB CD EFGH IJK", "AB CD EFGH IJK", "AB", "X", "", "ÉTÉ 😀 AB", "CD EFGH IJKL", "😀"]
    entries = [" ab", "AB", "cd efgh ijk", "CD EFGH IJK", "x", "nowhere", "no", "", None, "😀", "É", "EFG", "H I"]
    got = blocklist.entry_usage(spark.createDataFrame([(t,) for t in texts], "value string"),
                                spark.createDataFrame([(e,) for e in entries], "entry string"))
    cleaned = {" ".join((e or "").split()).upper() for e in entries} - {""}
    hits = [[e for e in cleaned if e in t] for t in texts]
    want = {(e, sum(e in h for h in hits), sum(h == [e] for h in hits)) for e in cleaned}
    assert sorted(tuple(r) for r in got.collect()) == sorted(want)
    none = blocklist.entry_usage(spark.createDataFrame([], "value string"), spark.createDataFrame([("a",)], "entry string"))
    assert [tuple(r) for r in none.collect()] == [("A", 0, 0)]


# Cleaned texts, made up for the test, and whether a forbidden word stands alone in them.
ALONE = {
    "HACK": True, "SPAM!": True, "A XXX B": True, "HACKATHON HACK": True, "(HACK)": True, "_SPAM_": True, "\U0001F600HACK\U0001F600": True,
    "HACKATHON": False, "ANTISPAM": False, "XXXX": False, "HACK2": False, "\u0663SPAM": False, "\u00c9HACK": False,
    "\U00010400HACK": False, "HACK\U00010400": False, "": False, "FINE": False,
}


def test_forbidden_words_that_stand_alone(spark):
    rows = spark.createDataFrame([(t,) for t in ALONE], "value string")
    got = {r.value: r.alone for r in rows.select("value", ops.stands_alone(F.col("value")).alias("alone")).collect()}
    assert got == ALONE


def test_entries_are_found_anywhere_without_a_row_for_each_part_of_a_text(spark, capsys):
    rng = random.Random(3)
    made = lambda longest: "".join(rng.choice("AB É😀") for _ in range(rng.randrange(longest)))
    texts = [*{made(60) for _ in range(80)}, "A" * 300 + "B" + "A" * 300]
    entries = sorted({made(7) for _ in range(150)} - {""} | {"A" * 300 + "B", "A" * 301, texts[0]} - {""})
    found = blocklist.entry_hits(spark.createDataFrame(list(enumerate(texts)), "text_id long, value string").repartition(3),
                                 spark.createDataFrame([(e,) for e in entries], "entry string"))
    assert sorted(map(tuple, found.collect())) == sorted((i, e) for i, t in enumerate(texts) for e in entries if e in t)
    found.explain()
    assert "Generate" not in capsys.readouterr().out
