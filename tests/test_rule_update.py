"""Comparing two rule sets matches only the rules that can change a count."""

from __future__ import annotations

from packetlens.plans.rule_update import differing_rules, rule_update_impact
from packetlens.sources.tables import load_tables

LINE = "feed string, line_no int, value string"


def test_equal_and_exchanged_sets(spark, small_tables):
    t = load_tables(spark, small_tables)
    old, new = t.rule_lines.where("line_no % 10 != 3"), t.rule_lines.where("line_no % 10 != 7")
    assert rule_update_impact(t.capture_files, t.capture_records, old, old).count() == 0
    forth = rule_update_impact(t.capture_files, t.capture_records, old, new).collect()
    back = rule_update_impact(t.capture_files, t.capture_records, new, old).collect()
    assert forth and sorted((*r[:5], r[6], r[5]) for r in back) == sorted(map(tuple, forth))


def test_rules_that_stay_are_not_matched(spark):
    rule = lambda sid, content, port="80": f'alert tcp any any -> any {port} (content:"{content}"; sid:{sid};)'
    old = [rule(1, "a"), rule(2, "b"), rule(2, "c"), rule(3, "d"), rule(3, "d"), rule(4, "e")]
    # Sid 2 gets another content, one of two equal rules goes, and the rest moves to other lines.
    new = ["# moved", rule(1, "a"), rule(2, "b"), rule(2, "x"), rule(3, "d"), rule(4, "e"), rule(5, "f", "81")]
    frames = [spark.createDataFrame([("f", i, v) for i, v in enumerate(lines)], LINE) for lines in (old, new)]
    got = {(r.sid, bytes(r.pattern)): (r.in_old, r.in_new) for r in differing_rules(*frames).collect()}
    assert got == {("2", b"b"): (1, 1), ("2", b"c"): (1, 0), ("2", b"x"): (0, 1), ("3", b"d"): (2, 1), ("5", b"f"): (0, 1)}
