"""Builders of Ethernet frames and capture rows for the tests (all values made up)."""

from __future__ import annotations

import io
import struct
from contextlib import redirect_stdout


def ip_bytes(addr: str) -> bytes:
    return bytes(int(x) for x in addr.split("."))


def ethernet(payload: bytes, ether_type: int = 0x0800) -> bytes:
    return bytes.fromhex("001122334455") + bytes.fromhex("66778899aabb") + struct.pack(">H", ether_type) + payload


def ipv4(src: str, dst: str, proto: int, body: bytes, total_len: int | None = None, options: bytes = b"") -> bytes:
    ihl = 5 + len(options) // 4
    total = total_len if total_len is not None else ihl * 4 + len(body)
    header = struct.pack(">BBHHHBBH", 0x40 | ihl, 0, total, 1, 0, 64, proto, 0) + ip_bytes(src) + ip_bytes(dst) + options
    return header + body


def tcp(sport: int, dport: int, payload: bytes = b"", options: bytes = b"") -> bytes:
    offset = 5 + len(options) // 4
    return struct.pack(">HHIIBBHHH", sport, dport, 1, 0, offset << 4, 0x18, 1024, 0, 0) + options + payload


def udp(sport: int, dport: int, payload: bytes = b"") -> bytes:
    return struct.pack(">HHHH", sport, dport, 8 + len(payload), 0) + payload


def tcp_frame(src: str, sport: int, dst: str, dport: int, payload: bytes = b"", options: bytes = b"") -> bytes:
    return ethernet(ipv4(src, dst, 6, tcp(sport, dport, payload, options)))


def udp_frame(src: str, sport: int, dst: str, dport: int, payload: bytes = b"") -> bytes:
    return ethernet(ipv4(src, dst, 17, udp(sport, dport, payload)))


CLASSIC_HEADER = bytes.fromhex("d4c3b2a1") + struct.pack("<HHiIII", 2, 4, 0, 0, 65535, 1)


def plan_text(df) -> str:
    """The formatted physical plan of ``df``, as ``explain`` prints it."""
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()
