"""Rule headers with blocks, lists, exceptions, ranges and variables apply as they are written."""

from __future__ import annotations

import random
import re

import pytest

from packetlens.functions.ranges import LAST_ADDRESS, LAST_PORT, reader, single_address, single_port
from packetlens.operators.decode import decode_packets
from packetlens.plans.detection import compiled_rules, detect_alerts
from packetlens.plans.networks import VARIABLES, detect_network_alerts
from packetlens.sources.captures import scan_captures
from packetlens.sources.tables import load_tables


def applies(token: str, value: int, kind: str, variables: dict[str, str]) -> bool:
    """Whether a well-formed token applies to one value, read from the outside in."""
    if token.startswith("!"):
        return not applies(token[1:], value, kind, variables)
    if token.startswith("$"):
        return applies(variables[token[1:]], value, kind, variables)
    if token.startswith("["):
        entries, depth, at = [], 0, 1
        for i, c in enumerate(token):
            depth += {"[": 1, "]": -1}.get(c, 0)
            if (c == "," and depth == 1) or (c == "]" and depth == 0):
                entries.append(token[at:i])
                at = i + 1
        plain = [e for e in entries if not e.startswith("!")]
        barred = any(applies(e[1:], value, kind, variables) for e in entries if e.startswith("!"))
        return not barred and (not plain or any(applies(e, value, kind, variables) for e in plain))
    if token.lower() == "any":
        return True
    if kind == "port":
        low, colon, high = token.partition(":")
        return int(low or 0) <= value <= int(high or LAST_PORT) if colon else value == int(low)
    address, _, bits = token.partition("/")
    number = 0
    for octet in address.split("."):
        number = number * 256 + int(octet)
    return number >> (32 - int(bits or 32)) == value >> (32 - int(bits or 32))


def _token(dice: random.Random, kind: str, depth: int = 0) -> str:
    roll = dice.random()
    if depth < 4 and roll < 0.25:
        return "!" + _token(dice, kind, depth + 1)
    if depth < 4 and roll < 0.6:
        return "[" + ",".join(_token(dice, kind, depth + 1) for _ in range(dice.randint(1, 4))) + "]"
    if roll < 0.65:
        return dice.choice(["any", "ANY"])
    if roll < 0.75:
        return dice.choice(["$HTTP_PORTS", "$ALL"]) if kind == "port" else dice.choice(["$HOME_NET", "$EXTERNAL_NET"])
    if kind == "port":
        a, b = sorted(dice.choices(range(12), k=2))
        return dice.choice([f"{a}", f"0{b}", f"{a}:{b}", f"{a}:", f":{b}"])
    return f"10.0.0{dice.randint(0, 1)}.{dice.randint(0, 7)}" + dice.choice(["", "", f"/{dice.randint(0, 32)}"])


@pytest.mark.parametrize("kind", ["address", "port"])
def test_ranges_hold_what_the_token_says(kind):
    dice = random.Random(2)
    variables = VARIABLES | {"ALL": "![3:5,$HTTP_PORTS]"}
    single, last = (single_port, LAST_PORT) if kind == "port" else (single_address, LAST_ADDRESS)
    read = reader(single, last, variables)
    values = [*range(13), 80, 8080, last] if kind == "port" else [(10 << 24) + (i << 8) + j for i in (0, 1, 9) for j in range(9)] + [0, last]
    for _ in range(1500):
        token = _token(dice, kind)
        ranges = read(token)
        assert all(a <= b for a, b in ranges) and all(b + 1 < c for (_, b), (c, _) in zip(ranges, ranges[1:]))
        for v in values:
            assert any(a <= v <= b for a, b in ranges) == applies(token, v, kind, variables), (token, v)


def test_unreadable_tokens():
    variables = {"A": "$B", "B": "$A", "PORTS": "[80,8080]"}
    address, port = reader(single_address, LAST_ADDRESS, variables), reader(single_port, LAST_PORT, variables)
    for token in ["", "!", "[]", "[10.0.0.1", "10.0.0.1]", "[10.0.0.1,]", "[10.0.0.1 10.0.0.2]", "10.0.0", "10.0.0.256", "10.0.0.1/33", "$A", "$PORTS", "$home_net", "10.0.0.1!", "[", "1" * 9999]:
        assert address(token) is None, token
    for token in [":", "65536", "5:4", "80,81", "[80][81]", "1:2:3", "$", "-1", "80x", "٣"]:
        assert port(token) is None, token
    deep = "[" * 100_000 + "10.0.0.1" + "]" * 100_000
    assert address(deep) == [(167772161, 167772161)] and address(deep[:-1]) is None


def test_alerts_equal_testing_every_pair(spark, small_tables):
    t = load_tables(spark, small_tables)
    alerts, left_out = detect_network_alerts(t)
    got = sorted((r.file_id, r.offset, r.feed, r.line_no) for r in alerts.collect())
    assert {(r.file_id, r.offset, r.feed, r.line_no) for r in detect_alerts(t).collect()} < set(got)

    packets = decode_packets(scan_captures(t.capture_files, t.capture_records), keep_invalid=False).collect()
    rules = compiled_rules(t.rule_lines).where("status IN ('ok', 'inert_header')").collect()
    unread = {(r.feed, r.line_no) for r in left_out.collect()}
    number = lambda address: int.from_bytes(bytes(int(x) for x in address.split(".")), "big")
    held: dict[tuple, bool] = {}

    def fits(token: str, value: int, kind: str) -> bool:
        key = (token, value, kind)
        if key not in held:
            held[key] = applies(token, value, kind, VARIABLES)
        return held[key]

    expected = [
        (p.file_id, p.offset, r.feed, r.line_no) for r in rules if (r.feed, r.line_no) not in unread for p in packets
        if r.protocol == p.protocol and bytes(r.pattern) in bytes(p.payload) and fits(r.dst_port, p.dst_port, "port") and fits(r.src_port, p.src_port, "port")
        and fits(r.src_ip, number(p.src_ip), "address") and fits(r.dst_ip, number(p.dst_ip), "address")
    ]
    assert got == sorted(expected)
    known = re.compile(r"\$(HOME_NET|EXTERNAL_NET|HTTP_PORTS)\b")
    assert all("$" in known.sub("", " ".join([r.src_ip, r.src_port, r.dst_ip, r.dst_port])) for r in left_out.collect())
