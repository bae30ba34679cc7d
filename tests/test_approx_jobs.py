"""Approximate signature matching over the smallest tables against an independent one-edit test."""

from __future__ import annotations

import re

import pytest

from pyspark.sql import functions as F

from packetlens.operators.decode import decode_packets
from packetlens.operators.detect import header_applies, inspectable, join_rules, rule_side
from packetlens.plans import jobs
from packetlens.plans.detection import compiled_rules
from packetlens.sources.captures import scan_captures
from packetlens.sources.tables import load_tables


def one_edit_regex(pattern: bytes) -> re.Pattern:
    """Regex of every byte string within one edit of ``pattern`` (bytes read as Latin-1)."""
    p = pattern.decode("latin-1")
    alts = {re.escape(p)}
    for i in range(len(p) + 1):
        alts.add(re.escape(p[:i]) + "." + re.escape(p[i:]))  # insertion
    for i in range(len(p)):
        alts.add(re.escape(p[:i]) + "." + re.escape(p[i + 1:]))  # substitution
        alts.add(re.escape(p[:i]) + re.escape(p[i + 1:]))  # deletion
    return re.compile("|".join(sorted(a for a in alts if a)), re.DOTALL)


def within_one_edit(payload: bytes, pattern: bytes) -> bool:
    if len(pattern) == 0:
        return True
    if len(payload) == 0:
        return False
    if len(pattern) <= 1:
        return True
    return one_edit_regex(pattern).search(payload.decode("latin-1")) is not None


def test_signature_match_approx_equals_one_edit_test(spark, small_tables):
    t = load_tables(spark, small_tables)
    packets = decode_packets(scan_captures(t.capture_files, t.capture_records))
    pairs = join_rules(inspectable(packets), rule_side(compiled_rules(t.rule_lines)), header_applies())
    expected = set()
    for r in pairs.select("file_id", "offset", "feed", "line_no", "payload", "pattern").collect():
        if within_one_edit(bytes(r.payload), bytes(r.pattern)):
            expected.add((r.file_id, r.offset, r.feed, r.line_no))
    got = {tuple(r) for r in jobs.signature_match_approx(spark, small_tables).select("file_id", "offset", "feed", "line_no").collect()}
    exact = {tuple(r) for r in jobs.signature_match(spark, small_tables).select("file_id", "offset", "feed", "line_no").collect()}
    assert got == expected
    assert exact <= got


def test_alert_counts_approx_bounds_exact_counts(spark, small_tables):
    key = ["sid", "src_ip", "rule_src_port", "dst_ip", "rule_dst_port"]
    exact = jobs.alert_counts(spark, small_tables).withColumnRenamed("num_detected", "exact")
    approx = jobs.alert_counts_approx(spark, small_tables)
    joined = exact.join(approx, key, "left")
    assert joined.filter(F.col("num_detected").isNull() | (F.col("num_detected") < F.col("exact"))).count() == 0


def test_payload_search_approx_at_zero_equals_exact(spark, small_tables):
    from packetlens.operators.search import search, search_approx

    t = load_tables(spark, small_tables)
    packets = decode_packets(scan_captures(t.capture_files, t.capture_records))
    pattern = bytes.fromhex("FF534D42")
    a = {tuple(r) for r in search(packets, pattern).select("file_id", "offset").collect()}
    b = {tuple(r) for r in search_approx(packets, pattern, 0).select("file_id", "offset").collect()}
    c = {tuple(r) for r in search_approx(packets, pattern, 1).select("file_id", "offset").collect()}
    assert a == b and b <= c


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("pattern,k,offset,length", [
    (bytes.fromhex("FF534D42"), 0, 0, None),
    (bytes.fromhex("18030200"), 1, 0, None),
    (b"GET ", 0, 0, 4),
    (b"HTTP", 1, 2, 40),
])
def test_record_search_equals_packet_table_search(spark, data_root, tables, pattern, k, offset, length):
    from packetlens.operators.search import SEARCH_COLUMNS, search, search_approx
    from packetlens.plans.detection import search_records

    t = load_tables(spark, f"{data_root}/{tables}")
    packets = decode_packets(scan_captures(t.capture_files, t.capture_records))
    if k == 0:
        expected = search(packets, pattern, offset, length)
    else:
        expected = search_approx(packets, pattern, k, offset, length)
    want = sorted(tuple(r) for r in expected.select(*SEARCH_COLUMNS).collect())
    got = sorted(tuple(r) for r in search_records(t, pattern, k, offset, length).collect())
    assert got == want
    assert want or tables == "odd"
