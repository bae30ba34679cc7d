"""Decoding Ethernet, IPv4, TCP and UDP headers of captured frames into columns.

Every function takes a DataFrame with a binary ``frame`` column, passes all
other columns through and adds the decoded fields.  The decoders are pure
column expressions: each field converts only its own one or two bytes, so the
whole decode is one projection inside whole-stage generated code, with no
Python on the executors.  Filters on decoded columns (such as the status) are
pushed below the projection with every field inlined, and filters get no
common-subexpression elimination; reading each field from its own bytes keeps
such a filter cheap.

Offsets count from 0 and numbers are big-endian, as on the wire.  Fields
whose bytes lie past the end of the frame are NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packetlens.functions.binary import dotted_quad_at, uint_be_at

# EtherType values that mark an Ethernet II frame; they are tested before
# the IEEE 802.3 length rule.
ETHERNET_II_TYPES = (
    0x0200, 0x0500, 0x0600, 0x0800, 0x0806, 0x1000, 0x6001, 0x6002, 0x6003, 0x6004,
    0x6007, 0x8035, 0x8038, 0x803C, 0x803E, 0x805B, 0x805C, 0x809B, 0x80F3, 0x8100,
    0x8137, 0x86DD, 0x8847, 0x8848, 0x8863, 0x8864, 0x88CC, 0x9000,
)

ETHERTYPE_IPV4 = 0x0800
ETHERTYPE_IPV6 = 0x86DD
ETHERNET_HEADER = 14  # destination MAC, source MAC, EtherType
IPV4_MIN_FRAME = 34  # Ethernet header plus the IPv4 fields read (up to the destination address)
UDP_HEADER = 8
IP_PROTO_TCP = 6
IP_PROTO_UDP = 17



def _frame() -> Column:
    return F.col("frame")


def _len() -> Column:
    return F.octet_length(_frame())


def _be(offset: Column | int, width: int) -> Column:
    """Unsigned big-endian field of the frame (callers guard the offset)."""
    return uint_be_at(_frame(), offset, width)


def _u(offset: Column | int, width: int) -> Column:
    """Unsigned field at ``offset``; NULL unless the frame holds all its bytes."""
    off = offset if isinstance(offset, Column) else F.lit(offset)
    return F.when(_len() >= off + width, _be(off, width).cast("int"))


def ethernet_columns() -> dict[str, Column]:
    ether_type = F.when(_len() >= ETHERNET_HEADER, _be(12, 2).cast("int"))
    body = _len() - ETHERNET_HEADER
    link_kind = (
        F.when(ether_type.isin(*ETHERNET_II_TYPES), "ethernet_ii")
        .when((ether_type < 60) & (ether_type <= body), "ieee_802_3")
        .when((ether_type >= 60) & (ether_type < 1500) & (ether_type == body), "ieee_802_3")
        .otherwise("invalid")
    )
    return {"ether_type": ether_type, "link_kind": link_kind}


def decode_ethernet(frames: DataFrame) -> DataFrame:
    """Add ``ether_type`` and ``link_kind`` (``ethernet_ii``, ``ieee_802_3`` or ``invalid``)."""
    return frames.withColumns(ethernet_columns())


def _is_ipv4() -> Column:
    ether_type = F.when(_len() >= ETHERNET_HEADER, _be(12, 2))
    return (ether_type == ETHERTYPE_IPV4) & (_len() >= IPV4_MIN_FRAME)


def ipv4_columns() -> dict[str, Column]:
    ipv4 = _is_ipv4()
    ihl = (_be(14, 1).bitwiseAND(15) * 4).cast("int")
    total = _be(16, 2).cast("int")
    return {
        "ihl": F.when(ipv4, ihl),
        "ip_payload_len": F.when(ipv4, total - ihl),
        "ip_proto": F.when(ipv4, _be(23, 1).cast("int")),
        "src_ip": F.when(ipv4, dotted_quad_at(_frame(), 26)),
        "dst_ip": F.when(ipv4, dotted_quad_at(_frame(), 30)),
    }


def decode_ipv4(df: DataFrame) -> DataFrame:
    """Add ``ihl, ip_payload_len, ip_proto, src_ip, dst_ip`` to IPv4 frames (NULL elsewhere).

    Only frames with EtherType 0800 and at least 34 bytes are decoded; VLAN,
    MPLS and IPv6 are not unwrapped, and version, checksums and fragment
    fields are ignored, so later fragments decode as if they had a transport
    header.
    """
    return df.withColumns(ipv4_columns())


def transport_columns() -> dict[str, Column]:
    """Ports and payload bounds for TCP (6) and UDP (17) rows of an IPv4-decoded frame."""
    ihl = F.col("ihl")
    proto = F.col("ip_proto")
    tcp = proto == IP_PROTO_TCP
    udp = proto == IP_PROTO_UDP
    transport = tcp | udp
    base = ihl + ETHERNET_HEADER
    tcp_header = F.when(tcp, (F.shiftright(_u(base + 12, 1), 4) * 4).cast("int"))
    payload_offset = F.when(tcp, base + tcp_header).when(udp, base + UDP_HEADER)
    payload_len = F.when(tcp, F.col("ip_payload_len") - tcp_header).when(udp, F.col("ip_payload_len") - UDP_HEADER)
    return {
        "src_port": F.when(transport, _u(base, 2)),
        "dst_port": F.when(transport, _u(base + 2, 2)),
        "tcp_header": tcp_header,
        "payload_offset": payload_offset.cast("int"),
        "payload_len": payload_len.cast("int"),
    }


def decode_transport(df: DataFrame) -> DataFrame:
    """Add ``src_port, dst_port, tcp_header, payload_offset, payload_len`` to TCP and UDP rows."""
    return df.withColumns(transport_columns())


def decode_tcp(df: DataFrame) -> DataFrame:
    """TCP rows of an IPv4-decoded frame table with ports, header length and payload bounds."""
    return decode_transport(df.filter(F.col("ip_proto") == IP_PROTO_TCP))


def decode_udp(df: DataFrame) -> DataFrame:
    """UDP rows of an IPv4-decoded frame table with ports and payload bounds."""
    return decode_transport(df.filter(F.col("ip_proto") == IP_PROTO_UDP)).drop("tcp_header")


def packet_status(network_types: tuple[int, ...] = (ETHERTYPE_IPV4,)) -> Column:
    """First problem that applies, or ``ok`` for an inspectable TCP/UDP packet.

    ``network_types`` are the EtherTypes whose network header was decoded.
    """
    ihl, proto = F.col("ihl"), F.col("ip_proto")
    tcp = proto == IP_PROTO_TCP
    udp = proto == IP_PROTO_UDP
    short_ip = ihl.isNull() | (_len() < IPV4_MIN_FRAME) | (_len() < ihl + ETHERNET_HEADER) | (F.col("ip_payload_len") < 0)
    short_transport = (tcp | udp) & (
        F.col("payload_offset").isNull() | (_len() < F.col("payload_offset")) | (F.col("payload_len") < 0)
    )
    return (
        F.when(F.col("link_kind") == "invalid", "bad_link")
        .when(~F.col("ether_type").isin(*network_types), "non_ipv4")
        .when(short_ip | short_transport, "bad_length")
        .when(~(tcp | udp), "other_transport")
        .otherwise("ok")
    )


def decode_packets(frames: DataFrame, keep_invalid: bool = True) -> DataFrame:
    """Decode every frame into a packet row.

    Adds ``ether_type, link_kind, ip_proto, protocol, src_ip, dst_ip, src_port,
    dst_port, payload_offset, payload_len, payload, truncated, status``.
    ``status`` is ``bad_link``, ``non_ipv4``, ``bad_length``,
    ``other_transport`` or ``ok``.  For ``ok`` rows ``payload`` holds the
    captured bytes from ``payload_offset``, at most ``payload_len`` of them,
    and ``truncated`` says fewer were captured; ``payload_len`` stays the
    declared length.  With ``keep_invalid=False`` only ``ok`` rows are kept.
    """
    df = inspect_payloads(decode_ipv4(decode_ethernet(frames)))
    return df if keep_invalid else df.filter(F.col("status") == "ok")


def inspect_payloads(df: DataFrame, network_types: tuple[int, ...] = (ETHERTYPE_IPV4,)) -> DataFrame:
    """Turn frames with a decoded network header into packet rows (see :func:`decode_packets`)."""
    df = decode_transport(df)
    proto = F.col("ip_proto")
    df = df.withColumns(
        {
            "protocol": F.when(proto == IP_PROTO_TCP, "tcp").when(proto == IP_PROTO_UDP, "udp"),
            "status": packet_status(network_types),
        }
    )
    ok = F.col("status") == "ok"
    available = _len() - F.col("payload_offset")
    return df.withColumns(
        {
            "payload": F.when(ok, _frame().substr(F.col("payload_offset") + 1, F.least(F.col("payload_len"), available))),
            "truncated": F.when(ok, available < F.col("payload_len")),
        }
    ).drop("ihl", "ip_payload_len", "tcp_header")


PACKET_COLUMNS = [
    "file_id", "path", "offset", "ts", "incl_len", "orig_len", "frame",
    "ether_type", "link_kind", "ip_proto", "protocol", "src_ip", "dst_ip",
    "src_port", "dst_port", "payload_offset", "payload_len", "payload",
    "truncated", "status",
]


def status_summary(packets: DataFrame) -> DataFrame:
    """Packets and truncated packets per ``(status, link_kind)``."""
    return packets.groupBy("status", "link_kind").agg(
        F.count(F.lit(1)).alias("packets"),
        F.count_if(F.coalesce(F.col("truncated"), F.lit(False))).alias("truncated_packets"),
    )


# Reference statements in DuckDB SQL (see ``packetlens.sources.captures``):
# the same decoding rules restated over hex text, used by the tests.

def _b(o: str) -> str:
    """DuckDB: unsigned byte at offset expression ``o`` of hex text ``h``; NULL past the end."""
    return f"(CASE WHEN L >= ({o}) + 1 THEN ('0x' || substr(h, 2 * ({o}) + 1, 2))::INTEGER END)"


def _w(o: str) -> str:
    """DuckDB: big-endian 16-bit value at offset expression ``o``; NULL past the end."""
    return f"(CASE WHEN L >= ({o}) + 2 THEN ('0x' || substr(h, 2 * ({o}) + 1, 4))::INTEGER END)"


def _quad(o: int) -> str:
    return " || '.' || ".join(f"{_b(str(o + i))}::VARCHAR" for i in range(4))


PACKETS_CTE = f""",
f0 AS (SELECT *, hex(frame) AS h, octet_length(frame) AS L FROM scan),
f1 AS (SELECT *, CASE WHEN L >= 14 THEN {_w('12')} END AS ether_type FROM f0),
f2 AS (
  SELECT *,
    CASE WHEN ether_type IN ({', '.join(str(t) for t in ETHERNET_II_TYPES)}) THEN 'ethernet_ii'
         WHEN ether_type < 60 AND ether_type <= L - 14 THEN 'ieee_802_3'
         WHEN ether_type >= 60 AND ether_type < 1500 AND ether_type = L - 14 THEN 'ieee_802_3'
         ELSE 'invalid' END AS link_kind,
    (ether_type = 2048 AND L >= 34) AS is_ipv4
  FROM f1),
f3 AS (
  SELECT *,
    CASE WHEN is_ipv4 THEN ({_b('14')} & 15) * 4 END AS ihl,
    CASE WHEN is_ipv4 THEN {_w('16')} - ({_b('14')} & 15) * 4 END AS ip_payload_len,
    CASE WHEN is_ipv4 THEN {_b('23')} END AS ip_proto,
    CASE WHEN is_ipv4 THEN {_quad(26)} END AS src_ip,
    CASE WHEN is_ipv4 THEN {_quad(30)} END AS dst_ip
  FROM f2),
f4 AS (
  SELECT *,
    CASE WHEN ip_proto IN (6, 17) THEN {_w('14 + ihl')} END AS src_port,
    CASE WHEN ip_proto IN (6, 17) THEN {_w('16 + ihl')} END AS dst_port,
    CASE WHEN ip_proto = 6 THEN ({_b('26 + ihl')} >> 4) * 4 END AS tcp_header
  FROM f3),
f5 AS (
  SELECT *,
    CASE WHEN ip_proto = 6 THEN 14 + ihl + tcp_header WHEN ip_proto = 17 THEN 22 + ihl END AS payload_offset,
    CASE WHEN ip_proto = 6 THEN ip_payload_len - tcp_header WHEN ip_proto = 17 THEN ip_payload_len - 8 END AS payload_len,
    CASE ip_proto WHEN 6 THEN 'tcp' WHEN 17 THEN 'udp' END AS protocol
  FROM f4),
f6 AS (
  SELECT *,
    CASE WHEN link_kind = 'invalid' THEN 'bad_link'
         WHEN ether_type <> 2048 THEN 'non_ipv4'
         WHEN L < 34 OR L < 14 + ihl OR ip_payload_len < 0 THEN 'bad_length'
         WHEN ip_proto IN (6, 17) AND (payload_offset IS NULL OR L < payload_offset OR payload_len < 0) THEN 'bad_length'
         WHEN ip_proto NOT IN (6, 17) THEN 'other_transport'
         ELSE 'ok' END AS status
  FROM f5),
packets AS (
  SELECT file_id, path, "offset", ts, incl_len, orig_len, frame, ether_type, link_kind, ip_proto, protocol,
    src_ip, dst_ip, src_port, dst_port, payload_offset, payload_len,
    CASE WHEN status = 'ok' THEN unhex(substr(h, 2 * payload_offset + 1, 2 * least(payload_len, L - payload_offset))) END AS payload,
    CASE WHEN status = 'ok' THEN L - payload_offset < payload_len END AS truncated,
    status, ihl, ip_payload_len, tcp_header
  FROM f6)"""


def _with_packets(select: str) -> str:
    from packetlens.sources.captures import SCAN_CTE

    return f"WITH {SCAN_CTE}{PACKETS_CTE}\n{select}"


ETHERNET_DECODE_SQL = _with_packets('SELECT file_id, "offset", ether_type, link_kind FROM packets')

IPV4_DECODE_SQL = _with_packets(
    'SELECT file_id, "offset", ihl, ip_payload_len, ip_proto, src_ip, dst_ip FROM packets'
)

TCP_DECODE_SQL = _with_packets(
    'SELECT file_id, "offset", src_port, dst_port, tcp_header, payload_offset, payload_len FROM packets WHERE ip_proto = 6'
)

UDP_DECODE_SQL = _with_packets(
    'SELECT file_id, "offset", src_port, dst_port, payload_offset, payload_len FROM packets WHERE ip_proto = 17'
)

PACKET_TABLE_SQL = _with_packets(f"SELECT {', '.join(c if c != 'offset' else chr(34) + c + chr(34) for c in PACKET_COLUMNS)} FROM packets")

PACKET_STATUS_SUMMARY_SQL = _with_packets(
    "SELECT status, link_kind, count(*) AS packets, count(*) FILTER (WHERE truncated) AS truncated_packets "
    "FROM packets GROUP BY status, link_kind"
)
