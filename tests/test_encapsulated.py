"""Tagged and IPv6 packets, built by hand (all made up)."""

from __future__ import annotations

import ipaddress
import struct

from frames import ethernet, ipv4, tcp, tcp_frame, udp
from pyspark.sql import functions as F

from packetlens.operators.decode import decode_packets
from packetlens.operators.encapsulated import decode_all_packets, ipv6_text
from packetlens.plans import jobs

SOURCE, TARGET = "2001:db8::1", "fe80::1:0:0:2"


def ipv6(next_header: int, body: bytes, length: int | None = None) -> bytes:
    size = len(body) if length is None else length
    return struct.pack(">IHBB", 6 << 28, size, next_header, 64) + ipaddress.ip_address(SOURCE).packed + ipaddress.ip_address(TARGET).packed + body


def tagged(frame: bytes, *tags: str) -> bytes:
    return frame[:12] + bytes.fromhex("".join(tags)) + frame[12:]


def _decoded(spark, frames: list[bytes], decode=decode_all_packets):
    rows = decode(spark.createDataFrame(list(enumerate(frames)), "n int, frame binary")).orderBy("n").collect()
    return [(r.status, r.protocol, r.src_ip, r.src_port, r.dst_ip, r.dst_port, r.payload and bytes(r.payload)) for r in rows]


def test_tags_are_skipped(spark):
    plain = tcp_frame("10.0.0.1", 7, "10.0.0.2", 80, b"hello")
    frames = [plain, tagged(plain, "81000005"), tagged(plain, "88a80001", "81008100"), tagged(plain, *["81000001"] * 300)]
    expected = ("ok", "tcp", "10.0.0.1", 7, "10.0.0.2", 80, b"hello")
    assert _decoded(spark, frames) == [expected] * 4
    cut_off = [plain[:12] + bytes.fromhex(rest) for rest in ("", "81", "8100", "81000001", "810000010800")]
    assert all(row[0] != "ok" for row in _decoded(spark, cut_off))


def test_ipv6_with_extensions(spark):
    segment = tcp(7, 80, b"hello")
    routing, options = bytes([6, 0]) + b"\0" * 6, bytes([43, 1]) + b"\0" * 14
    frames = [
        ethernet(ipv6(6, segment), 0x86DD),
        ethernet(ipv6(0, options + routing + segment), 0x86DD),
        tagged(ethernet(ipv6(17, udp(7, 80, b"hello") + b"trailer", 13), 0x86DD), "81000001"),
        ethernet(ipv6(60, (bytes([60, 0]) + b"\0" * 6) * 99 + bytes([6, 0]) + b"\0" * 6 + segment), 0x86DD),
    ]
    ends = (SOURCE, 7, TARGET, 80, b"hello")
    assert _decoded(spark, frames) == [("ok", "tcp", *ends), ("ok", "tcp", *ends), ("ok", "udp", *ends), ("ok", "tcp", *ends)]


def test_broken_ipv6_is_passed_over(spark):
    segment = tcp(7, 80, b"hello")
    whole = ethernet(ipv6(6, segment), 0x86DD)
    frames = [whole[:n] for n in range(54 + 20)]  # cut off anywhere in the headers
    frames += [
        ethernet(ipv6(44, b"\x06" + b"\0" * 7 + segment), 0x86DD),  # a fragment
        ethernet(ipv6(6, segment, 19), 0x86DD),  # less than the TCP header
        ethernet(ipv6(0, b"\x06"), 0x86DD),
        ethernet(ipv6(0, b"\x06\x09" + segment), 0x86DD),  # an extension longer than the frame
    ]
    assert all(row[0] != "ok" and row[-1] is None for row in _decoded(spark, frames))


def test_other_frames_decode_as_before(spark):
    frames = [b"", b"\0" * 13, ethernet(b"x" * 40, 0x0806), ethernet(b"x" * 50, 50), ethernet(ipv4("10.0.0.1", "10.0.0.2", 1, b"ping"))]
    frames += [tcp_frame("10.0.0.1", 7, "10.0.0.2", 80, b"hello")[:n] for n in range(14, 60, 3)]
    assert _decoded(spark, frames) == _decoded(spark, frames, decode_packets)


def test_addresses_as_text(spark):
    addresses = ["::", "::1", "1::", "0:0:1::", "10:0:0:5::1", "1:0:0:2:0:0:3:4", "1:0:2:3:4:5:6:7", "0:1:2:3:4:5:6:7", "abcd:ef01:2345:6789:a:b:c:d", "1:2:3:4:5:6:0:0", "100::a0:0:0:1"]
    rows = spark.createDataFrame([(ipaddress.ip_address(a).packed,) for a in addresses], "a binary")
    assert [r.t for r in rows.select(ipv6_text(F.col("a")).alias("t")).collect()] == [str(ipaddress.ip_address(a)) for a in addresses]


def test_adds_to_the_counts_of_plain_traffic(spark, small_tables):
    key = ["sid", "src_ip", "rule_src_port", "dst_ip", "rule_dst_port"]
    plain = {tuple(r[c] for c in key): r.num_detected for r in jobs.alert_counts(spark, small_tables).collect()}
    every = {tuple(r[c] for c in key): r.num_detected for r in jobs.vlan_ipv6_detection(spark, small_tables).collect()}
    assert all(every.get(k, 0) >= n for k, n in plain.items())
    assert sum(every.values()) > sum(plain.values())
