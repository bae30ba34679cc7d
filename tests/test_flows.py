"""Flows and port scans equal plain versions that look at every packet and every window."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

from packetlens.operators.flows import FLOW_KEY, flow_table, port_scans

START = datetime(2026, 3, 2, tzinfo=timezone.utc)
SCHEMA = "protocol string, src_ip string, src_port int, dst_ip string, dst_port int, ts timestamp, orig_len bigint, payload_len int"


def _packets(dice: random.Random, n: int, span: int) -> list[tuple]:
    """Random packets, all made up, within ``span`` seconds; one source sends most of them."""
    return [
        (dice.choice(["tcp", "udp"]), dice.choice(["a", "a", "a", "b", "c"]), 7, dice.choice("xyz"), dice.randint(0, 9), START + timedelta(seconds=dice.randint(0, span)), dice.randint(60, 99), dice.randint(0, 9))
        for _ in range(n)
    ]


def test_flows_split_at_longer_pauses(spark):
    rows = _packets(random.Random(1), 1500, 20_000)
    key = lambda r: r[:5]
    expected, last = [], None
    for r in sorted(rows, key=lambda r: (key(r), r[5])):
        if last is None or key(last) != key(r) or r[5] - last[5] > timedelta(seconds=60):
            expected.append([*key(r), r[5], r[5], 0, 0, 0])
        expected[-1][6:] = [r[5], expected[-1][7] + 1, expected[-1][8] + r[6], expected[-1][9] + r[7]]
        last = r
    got = flow_table(spark.createDataFrame(rows, SCHEMA)).collect()
    plain = lambda r: tuple(x.astimezone(timezone.utc) if isinstance(x, datetime) else x for x in r)
    assert sorted(map(plain, got)) == sorted(map(tuple, expected))
    assert flow_table(spark.createDataFrame([], SCHEMA)).columns[:5] == FLOW_KEY


def test_scans_take_the_fullest_window(spark):
    for seed, window in ((2, 600), (3, 60), (4, 1)):
        rows = _packets(random.Random(seed), 400, 6000)
        expected = {}
        for src in "abc":
            own = [r for r in rows if r[1] == src]
            for start in sorted({r[5] for r in own}):
                inside = [r for r in own if start <= r[5] < start + timedelta(seconds=window)]
                targets = len({(r[0], r[3], r[4]) for r in inside})
                if targets >= 3 and targets > expected.get(src, (0,))[0]:
                    expected[src] = (targets, start, len({r[3] for r in inside}), len({r[4] for r in inside}), len(inside))
        got = port_scans(spark.createDataFrame(rows, SCHEMA), timedelta(seconds=window), 3).collect()
        assert {r[0]: (r[1], r[2].astimezone(timezone.utc), *r[3:]) for r in got} == expected
