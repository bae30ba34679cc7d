"""Searching many patterns at once finds the same as testing each by itself."""

from __future__ import annotations

import random

import pandas as pd
from pyspark.sql import functions as F

from packetlens.functions.edit_distance import _match_long, match_within_edits
from packetlens.functions.multi_pattern import finder, patterns_in


def test_equals_single_tests():
    dice = random.Random(4)
    bytes_of = lambda n: bytes(dice.choices(b"ab\xe9\x00", k=n))
    patterns = list({bytes_of(dice.randint(0, 7)) for _ in range(200)})
    find = finder(patterns)
    for value in [b"", *(bytes_of(dice.randint(1, 60)) for _ in range(200))]:
        assert sorted(patterns[i] for i in find(value)) == sorted(p for p in patterns if p in value)
    assert finder([])(b"abc") == []


def test_approximate_search_misses_nothing():
    dice = random.Random(6)
    bytes_of = lambda n: bytes(dice.choices(b"ab\xe9\x00", k=n))
    patterns = list({bytes_of(dice.randint(0, 9)) for _ in range(60)})
    for k in (1, 2):
        find = finder(patterns, k)
        for value in [b"", *(bytes_of(dice.randint(1, 12)) for _ in range(60))]:
            held = match_within_edits(pd.Series([value] * len(patterns)), pd.Series(patterns), pd.Series([k] * len(patterns)))
            assert {i for i, p in enumerate(patterns) if held[i] or not p} <= set(find(value))


def test_one_edit_equals_bit_parallel_search():
    dice = random.Random(7)
    bytes_of = lambda n: bytes(dice.choices(b"abc", k=n))
    pairs = [(bytes_of(dice.randint(1, 14)), bytes_of(dice.randint(2, 9))) for _ in range(20000)]
    found = match_within_edits(*map(pd.Series, zip(*pairs)), pd.Series([1] * len(pairs)))
    assert found.tolist() == [_match_long(value, pattern, 1) for value, pattern in pairs]


def test_column(spark):
    rows = spark.createDataFrame([(0, None), (1, bytearray()), (2, bytearray(b"\xc3\xa9A"))], "id int, value binary")
    found = {r.id: r.f for r in rows.select("id", patterns_in(F.col("value"), [b"", b"\xa9A", b"\xc3\xa9A", b"x"]).alias("f")).collect()}
    assert found[0] is None and found[1] == [b""] and sorted(map(bytes, found[2])) == [b"", b"\xa9A", b"\xc3\xa9A"]


def test_only_ascii_letters_are_folded(spark):
    rows = spark.createDataFrame([(bytearray(b"Ab\xc9"),)], "value binary")
    found = rows.select(patterns_in(F.col("value"), [b"ab", b"Ab", b"b\xc9", b"b\xe9"], fold_case=True)).first()[0]
    assert sorted(map(bytes, found)) == [b"ab", b"b\xc9"]
