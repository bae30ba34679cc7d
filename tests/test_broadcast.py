"""Broadcast pieces of the rule table stay within their row and byte bounds and lose no rule."""

from __future__ import annotations

from pyspark.sql import functions as F

from packetlens.operators.detect import _row_bytes, rule_chunks, rule_side
from packetlens.plans.detection import compiled_rules
from packetlens.sources.tables import load_tables


def test_rule_pieces_are_bounded_and_complete(spark, data_root):
    rules = rule_side(compiled_rules(load_tables(spark, f"{data_root}/sf0.001").rule_lines))
    whole = rule_chunks(rules)
    assert len(whole) == 1
    total = rules.agg(F.sum(_row_bytes(rules))).first()[0]
    pieces = rule_chunks(rules, max_rows=10**6, max_bytes=total // 5)
    assert len(pieces) > 1
    for piece in pieces:
        assert (piece.agg(F.sum(_row_bytes(piece))).first()[0] or 0) <= total // 5
    keys = sorted(r for p in pieces for r in p.select("feed", "line_no").collect())
    assert keys == sorted(rules.select("feed", "line_no").collect())
