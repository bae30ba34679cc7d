"""Signature matching on hand-worked packets and rules (all made up)."""

from __future__ import annotations

from datetime import datetime, timedelta

from frames import tcp_frame, udp_frame

from packetlens.operators import reports
from packetlens.operators.decode import decode_packets
from packetlens.operators.detect import count_alerts, match_signatures
from packetlens.plans.detection import compiled_rules

FRAME = "file_id bigint, path string, offset bigint, ts timestamp, incl_len int, orig_len bigint, frame binary"


def _alerts(spark, frames: list[bytes], rules: list[str], k: int = 0):
    rows = [(1, "p", i, datetime(2026, 3, 2, 11, 0) - timedelta(minutes=i), len(f), len(f), f) for i, f in enumerate(frames)]
    lines = [("f", i, rule) for i, rule in enumerate(rules)]
    packets = decode_packets(spark.createDataFrame(rows, FRAME))
    return match_signatures(packets, compiled_rules(spark.createDataFrame(lines, "feed string, line_no int, value string")), k)


def _pairs(alerts) -> list[tuple[int, int]]:
    return sorted((r.offset, r.line_no) for r in alerts.collect())


def test_ports_and_addresses(spark):
    frames = [tcp_frame("10.0.0.1", 7, "10.0.0.2", 0, b"x"), tcp_frame("10.0.0.1", 7, "10.0.0.2", 80, b"x")]
    rules = [
        'alert tcp ANY Any -> aNY ANY (content:"x"; sid:1;)',  # a packet to port 0 fires once
        'alert tcp any any -> any 0 (content:"x"; sid:2;)',
        'alert tcp any 7 -> 10.0.0.2 80 (content:"x"; sid:3;)',
        'alert tcp any 8 -> any any (content:"x"; sid:4;)',
        'alert tcp 10.0.0.2 any -> any any (content:"x"; sid:5;)',
        'alert udp any any -> any any (content:"x"; sid:6;)',
    ]
    assert _pairs(_alerts(spark, frames, rules)) == [(0, 0), (0, 1), (1, 0), (1, 2)]


def test_repeated_lines_fire_once_each(spark):
    rule = 'alert tcp any any -> any any (content:"aa"; sid:1;)'
    alerts = _alerts(spark, [tcp_frame("10.0.0.1", 7, "10.0.0.2", 80, b"aaaa")], [rule, rule])
    assert _pairs(alerts) == [(0, 0), (0, 1)]
    assert [r.num_detected for r in count_alerts(alerts).collect()] == [2]


def test_pattern_lengths(spark):
    frames = [udp_frame("10.0.0.1", 7, "10.0.0.2", 9), udp_frame("10.0.0.1", 7, "10.0.0.2", 9, b"k" * 32), udp_frame("10.0.0.1", 7, "10.0.0.2", 9, b"k" * 33)]
    rules = [f'alert udp any any -> any any (content:"{"k" * n}"; sid:{n};)' for n in (0, 32, 33)]
    assert _pairs(_alerts(spark, frames, rules)) == [(0, 0), (1, 0), (1, 1), (2, 0), (2, 1), (2, 2)]


def test_late_packets_count_in_their_own_hour(spark):
    frames = [tcp_frame("10.0.0.1", 7, "10.0.0.2", 80, b"x")] * 2
    by_hour = reports.alerts_by_hour(_alerts(spark, frames, ['alert tcp any any -> any any (content:"x"; sid:1;)']))
    assert sorted((r.hour.minute, r.alerts) for r in by_hour.collect()) == [(0, 1), (0, 1)]


def test_payloads_go_to_the_search_once(spark):
    frames = [tcp_frame("10.0.0.1", 7, "10.0.0.2", 80, payload) for payload in (b"blue lantern", b"blue lntern", b"")]
    rules = ['alert tcp any any -> any 80 (content:"lantern"; sid:1;)', 'alert tcp any any -> any any (content:"lantern"; sid:2;)', 'alert tcp any any -> any 81 (content:"lantern"; sid:3;)', 'alert udp any any -> any any (content:"lantern"; sid:4;)']
    for k, expected in ((0, [(0, 0), (0, 1)]), (1, [(0, 0), (0, 1), (1, 0), (1, 1)])):
        alerts = _alerts(spark, frames, rules, k)
        assert alerts._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
        assert _pairs(alerts) == expected
