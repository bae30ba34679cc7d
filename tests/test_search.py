"""Exact and approximate payload search against known answers and a brute-force edit distance."""

from __future__ import annotations

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from packetlens.functions.edit_distance import match_windows, match_within_edits
from packetlens.operators.search import approx_contains, approx_prefilter, contains_bytes, search_range

KNOWN = [
    ("0C2B170B0A01020403030102047B170D0F", "0102040303010204", 0, True),
    ("0C2B170B0A0102041E030102047B170D0F", "0102040303010204", 0, False),
    ("0C2B170B0A0102041E030102047B170D0F", "0102040303010204", 1, True),
    ("207B180302000F", "18030200", 0, True),
    ("18030200", "18030200", 0, True),
    (b"some text blue lantern more text".hex(), b"blue lantern".hex(), 0, True),
]


def within_k_brute(text: bytes, pattern: bytes, k: int) -> bool:
    """Some non-empty run of ``text`` is within ``k`` edits of ``pattern`` (plain DP over every run)."""
    m = len(pattern)
    for s in range(len(text)):
        prev = list(range(m + 1))
        for e in range(s, len(text)):
            cur = [e - s + 1] + [0] * m
            for i in range(1, m + 1):
                cur[i] = min(prev[i - 1] + (text[e] != pattern[i - 1]), prev[i] + 1, cur[i - 1] + 1)
            if cur[m] <= k:
                return True
            prev = cur
    return False


def test_known_answers(spark):
    df = spark.createDataFrame(
        [(bytearray.fromhex(p), bytearray.fromhex(q), k, e) for p, q, k, e in KNOWN],
        "payload binary, pattern binary, k int, expected boolean",
    )
    for k in (0, 1):
        got = df.filter(F.col("k") == k).select(approx_contains(F.col("payload"), F.col("pattern"), k).alias("hit"), "expected").collect()
        assert all(r.hit == r.expected for r in got)


def _random_cases(n: int, seed: int):
    rng = random.Random(seed)
    cases = []
    for _ in range(n):
        alphabet = rng.choice([b"ab", b"abc", bytes(range(256))])
        text = bytes(rng.choice(alphabet) for _ in range(rng.randint(0, 16)))
        pattern = bytes(rng.choice(alphabet) for _ in range(rng.choice([1, 2, 3, 5, 8, rng.randint(1, 70)])))
        if text and rng.random() < 0.3:
            i = rng.randrange(len(text))
            pattern = text[i:i + rng.randint(1, 6)]
        cases.append((text, pattern, rng.randint(0, 3)))
    # Odd rows: empty text, pattern longer than the text, pattern at most k bytes.
    cases += [(b"", b"a", 1), (b"", b"ab", 2), (b"a", b"abcdef", 1), (b"x", b"ab", 2), (b"\xff", b"\xfe", 1)]
    return cases


def test_batched_matcher_equals_brute_force():
    cases = _random_cases(1500, 7)
    got = match_within_edits(pd.Series([c[0] for c in cases]), pd.Series([c[1] for c in cases]), pd.Series([c[2] for c in cases]))
    expected = [bool(t) and within_k_brute(t, p, k) for t, p, k in cases]
    assert got.tolist() == expected


def within_k_dp(text: bytes, pattern: bytes, k: int) -> bool:
    """Plain dynamic programme over the text where a match may start at any byte."""
    m = len(pattern)
    col = list(range(m + 1))
    for c in text:
        new = [0] * (m + 1)
        for i in range(1, m + 1):
            new[i] = min(col[i - 1] + (c != pattern[i - 1]), col[i] + 1, new[i - 1] + 1)
        if new[m] <= k:
            return True
        col = new
    return False


def _planted_cases(n: int, seed: int):
    """Long values with near copies of the pattern planted (windows and whole-value fallback)."""
    rng = random.Random(seed)
    cases = []
    for _ in range(n):
        alphabet = rng.choice([b"ab", b"abcd", bytes(range(256))])
        text = bytearray(rng.choice(alphabet) for _ in range(rng.randint(200, 3000)))
        m = rng.choice([2, 3, 4, 6, 9, 16, 40, 64, 70])
        pattern = bytes(rng.choice(alphabet) for _ in range(m))
        k = rng.randint(1, 3)
        for _ in range(rng.randint(0, 3)):
            copy = bytearray(pattern)
            for _ in range(rng.randint(0, k + 1)):
                op, i = rng.randrange(3), rng.randrange(len(copy))
                if op == 0:
                    copy[i] = rng.choice(alphabet)
                elif op == 1 and len(copy) > 1:
                    del copy[i]
                else:
                    copy.insert(i, rng.choice(alphabet))
            at = rng.randrange(len(text))
            text[at:at] = copy
        cases.append((bytes(text), pattern, k))
    return cases


def test_windowed_matcher_equals_dynamic_programme():
    cases = _planted_cases(120, 5)
    got = match_within_edits(pd.Series([c[0] for c in cases]), pd.Series([c[1] for c in cases]), pd.Series([c[2] for c in cases]))
    expected = [within_k_dp(t, p, k) for t, p, k in cases]
    assert got.tolist() == expected
    assert any(expected) and not all(expected)


def test_match_windows_cover_planted_match():
    text = bytes(1000) + b"abXdef" + bytes(1000)
    windows = match_windows(text, b"abcdef", 1)
    assert windows and all(b - a < 20 for a, b in windows)
    assert any(a <= 1000 and b >= 1006 for a, b in windows)
    assert match_windows(bytes(100), b"xyzw", 1) == []


def test_long_patterns_and_nulls():
    rng = random.Random(3)
    text = bytes(rng.getrandbits(8) for _ in range(300))
    pattern = bytearray(text[100:190])
    pattern[40] ^= 0xFF
    got = match_within_edits(pd.Series([text, text, None]), pd.Series([bytes(pattern), bytes(pattern), b"a"]), pd.Series([0, 1, 1]))
    assert got.tolist() == [False, True, False]


def test_spark_approx_equals_brute_force_and_is_monotone(spark):
    cases = _random_cases(300, 11)
    df = spark.createDataFrame([(bytearray(t), bytearray(p)) for t, p, _ in cases], "payload binary, pattern binary")
    cols = [approx_contains(F.col("payload"), F.col("pattern"), k).alias(f"k{k}") for k in range(3)]
    pre = [approx_prefilter(F.col("payload"), F.col("pattern"), k).alias(f"p{k}") for k in range(3)]
    rows = df.select("payload", "pattern", *cols, *pre).collect()
    for r in rows:
        t, p = bytes(r.payload), bytes(r.pattern)
        for k in range(3):
            expected = bool(t) and within_k_brute(t, p, k)
            assert r[f"k{k}"] == expected
            assert not expected or r[f"p{k}"]
        assert r.k0 <= r.k1 <= r.k2
        assert r.k0 == (bool(t) and p in t)


def test_ranges(spark):
    df = spark.createDataFrame([(bytearray(b"abcdef"),)], "v binary")
    row = df.select(
        contains_bytes(search_range("v", 2, 3), b"cde").alias("inside"),
        contains_bytes(search_range("v", 2, 3), b"def").alias("outside"),
        search_range("v", 4, 5).isNull().alias("overlong"),
        search_range("v", -1).isNull().alias("negative"),
    ).first()
    assert (row.inside, row.outside, row.overlong, row.negative) == (True, False, True, True)


@pytest.mark.parametrize("k", [1, 2])
def test_literal_pattern_prefilter(spark, k):
    df = spark.createDataFrame([(bytearray(b"xx\x18\x03\x02\x01yy"),), (bytearray(b""),), (bytearray(b"zzzz"),)], "v binary")
    got = [r.hit for r in df.select(approx_contains(F.col("v"), bytes.fromhex("18030200"), k).alias("hit")).collect()]
    assert got == [True, False, False]
