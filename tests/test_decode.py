"""Decoding of built frames: Ethernet kinds, IPv4 fields, ports, payload bounds and status."""

from __future__ import annotations

from frames import ethernet, ipv4, plan_text, tcp, tcp_frame, udp_frame
from pyspark.sql import functions as F

from packetlens.operators.decode import decode_packets


def _decode(spark, named_frames):
    df = spark.createDataFrame([(n, bytearray(f)) for n, f in named_frames], "name string, frame binary")
    return {r["name"]: r for r in decode_packets(df).collect()}


def test_udp_and_tcp_fields(spark):
    nbns = bytes(range(68))
    options = bytes.fromhex("020405b40402080a0000000100000000010303070000")[:20]
    rows = _decode(
        spark,
        [
            ("udp", udp_frame("172.16.121.129", 137, "172.16.121.2", 137, nbns)),
            ("syn", tcp_frame("127.0.0.1", 60706, "127.0.0.1", 22, b"", options)),
            ("full", tcp_frame("64.15.113.142", 443, "192.168.1.33", 16989, bytes(1460))),
        ],
    )
    u = rows["udp"]
    assert (u.protocol, u.src_ip, u.src_port, u.dst_ip, u.dst_port) == ("udp", "172.16.121.129", 137, "172.16.121.2", 137)
    assert (u.payload_offset, u.payload_len, u.status) == (42, 68, "ok")
    assert bytes(u.payload) == nbns
    s = rows["syn"]
    assert (s.src_port, s.dst_port, s.payload_offset, s.payload_len, s.status) == (60706, 22, 74, 0, "ok")
    assert bytes(s.payload) == b""
    f = rows["full"]
    assert (f.payload_offset, f.payload_len, f.truncated) == (54, 1460, False)


def test_truncated_frame_keeps_declared_length(spark):
    # IPv4 total length claims 85 bytes of TCP payload, but the capture stops after the header.
    frame = ethernet(ipv4("192.168.0.2", "192.168.0.1", 6, tcp(1550, 23), total_len=20 + 20 + 85))
    frame = frame + bytes(12) if len(frame) < 66 else frame
    r = _decode(spark, [("t", frame[:54])])["t"]
    assert (r.src_ip, r.src_port, r.dst_ip, r.dst_port) == ("192.168.0.2", 1550, "192.168.0.1", 23)
    assert (r.payload_offset, r.payload_len, r.status, r.truncated) == (54, 85, "ok", True)
    assert bytes(r.payload) == b""


def test_non_ip_and_invalid_frames(spark):
    llc = bytes.fromhex("001122334455") + bytes.fromhex("66778899aabb") + (84).to_bytes(2, "big") + bytes(84)
    padded = bytes.fromhex("001122334455") + bytes.fromhex("66778899aabb") + (39).to_bytes(2, "big") + bytes(46)
    arp = ethernet(bytes(28), ether_type=0x0806)
    rows = _decode(
        spark,
        [
            ("llc", llc),
            ("padded", padded),
            ("arp", arp),
            ("short", bytes(10)),
            ("unknown", ethernet(bytes(40), ether_type=0x1234)),
            ("icmp", ethernet(ipv4("10.0.0.1", "10.0.0.2", 1, bytes(8)))),
            ("liar", ethernet(ipv4("10.0.0.1", "10.0.0.2", 6, tcp(1, 2), total_len=10))),
        ],
    )
    assert (rows["llc"].link_kind, rows["llc"].status) == ("ieee_802_3", "non_ipv4")
    assert rows["padded"].link_kind == "ieee_802_3"
    assert (rows["arp"].link_kind, rows["arp"].status) == ("ethernet_ii", "non_ipv4")
    assert rows["short"].status == "bad_link"
    assert rows["unknown"].status == "bad_link"
    assert rows["icmp"].status == "other_transport"
    assert rows["liar"].status == "bad_length"
    assert all(r.payload is None for n, r in rows.items())


def test_decode_plan_stays_in_the_jvm(spark):
    df = spark.createDataFrame([(bytearray(udp_frame("1.2.3.4", 1, "5.6.7.8", 2, b"x")),)], "frame binary")
    plan = plan_text(decode_packets(df).select(F.col("payload"), "status"))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
