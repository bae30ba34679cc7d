"""Chains of infection, compared with following each chain host by host (all alerts made up)."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from packetlens.operators.spread import attack_spread

SCHEMA = "sid string, ts timestamp, src_ip string, dst_ip string"
START = datetime(2026, 3, 2)


def _by_hand(alerts):
    result = {}
    for sid in {a[0] for a in alerts}:
        own = [a for a in alerts if a[0] == sid]
        parents, seen = {}, {}
        for host in {a[2] for a in own} | {a[3] for a in own}:
            sent, received = [a[1] for a in own if a[2] == host], sorted((a[1], a[2]) for a in own if a[3] == host)
            seen[host] = min(sent + [r[0] for r in received])
            parents[host] = None if not received or (sent and min(sent) <= received[0][0]) else received[0][1]
        chains = {}
        for host in parents:
            chains[host] = [host]
            while parents[chains[host][-1]]:
                chains[host].append(parents[chains[host][-1]])
        for host, chain in chains.items():
            reached = sum(host in other[1:] for other in chains.values())
            result[sid, host] = (seen[host], parents[host], len(chain) - 1, chain[-1], reached)
    return result


def _check(spark, alerts):
    rows = attack_spread(spark.createDataFrame(alerts, SCHEMA)).collect()
    got = {(r.sid, r.host): (r.first_seen, r.parent, r.level, r.origin, r.reached) for r in rows}
    assert len(got) == len(rows) and got == _by_hand(alerts)
    return got


def test_random_alerts(spark):
    rng = random.Random(3)
    hosts = [f"10.0.0.{i}" for i in range(25)]
    # Few distinct times, so many are equal; a host may attack itself.
    alerts = [(str(rng.randint(1, 3)), START + timedelta(seconds=rng.randint(0, 20)), rng.choice(hosts), rng.choice(hosts)) for _ in range(120)]
    _check(spark, alerts)


def test_a_long_chain_with_branches(spark):
    alerts = [("1", START + timedelta(seconds=i), f"h{i}", f"h{i + 1}") for i in range(37)]
    alerts += [("1", START + timedelta(seconds=50 + i), "h5", f"leaf{i}") for i in range(10)]
    got = _check(spark, alerts)
    assert got["1", "h37"][2:] == (37, "h0", 0) and got["1", "h0"][4] == 47


def test_no_alerts(spark):
    assert attack_spread(spark.createDataFrame([], SCHEMA)).collect() == []
