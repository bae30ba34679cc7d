"""Decoding packets behind VLAN tags, and IPv6 packets.

``decode_packets`` reads IPv4 right behind the Ethernet header and passes over
all else.  Here tags are taken out of the frame first, and an IPv6 header with
its extensions is brought into the same columns as an IPv4 header, so that
ports, payload and status follow by the same rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packetlens.functions.binary import uint_be_at
from packetlens.operators.decode import (
    ETHERNET_HEADER, ETHERTYPE_IPV4, ETHERTYPE_IPV6, decode_ethernet, decode_ipv4, inspect_payloads,
)

ADDRESSES = 12  # bytes of the two hardware addresses, which tags follow
TAG_TYPES = ("8100", "88A8")  # VLAN tags: of customers, of providers
TAGS = rf"\A(?:(?:{'|'.join(TAG_TYPES)})[0-9A-F]{{4}})*+"

IPV6_HEADER = 40
IPV6_EXTENSIONS = (0, 43, 60)  # hop-by-hop options, routing, destination options


def untagged(frame: Column) -> Column:
    """``frame`` without the VLAN tags behind its hardware addresses."""
    tags = F.regexp_extract(F.hex(frame.substr(F.lit(ADDRESSES + 1), F.octet_length(frame))), TAGS, 0)
    rest = frame.substr(F.lit(ADDRESSES + 1) + F.shiftright(F.length(tags), 1), F.octet_length(frame))
    is_tagged = F.hex(F.substring(frame, ADDRESSES + 1, 2)).isin(*TAG_TYPES)
    return F.when(is_tagged, F.concat(F.substring(frame, 1, ADDRESSES), rest)).otherwise(frame)


def ipv6_text(address: Column) -> Column:
    """An address of 16 bytes as text: hex groups, the first of the longest runs of zeros as ``::``."""
    digits = F.lower(F.hex(address))
    groups = F.transform(F.sequence(F.lit(0), F.lit(7)), lambda i: F.regexp_replace(digits.substr(i * 4 + 1, F.lit(4)), r"\A0{1,3}", ""))
    text = F.concat(F.lit(":"), F.array_join(groups, ":"), F.lit(":"))
    # Of two runs of zeros, the longer one is the greater text.
    longest = F.array_max(F.regexp_extract_all(text, F.lit(r"(?<=:)0(?::0)++(?=:)"), F.lit(0)))
    shortened = F.array_join(F.split(text, F.concat(F.lit(":"), longest, F.lit(":")), 2), "::")
    return F.regexp_replace(F.coalesce(shortened, text), r"\A:(?!:)|(?<!:):\z", "")


def _next_header(frame: Column) -> Column:
    """The first header behind IPv6's own that is no extension: ``proto``, and ``size`` of the extensions before it.

    ``proto`` is null if the frame ends within an extension.
    """
    start = ETHERNET_HEADER + IPV6_HEADER

    def step(at: Column, _: Column) -> Column:
        here = at["size"] + start
        whole = F.octet_length(frame) >= here + 2
        after = F.struct(
            F.when(whole, uint_be_at(frame, here, 1).cast("int")).alias("proto"),
            F.when(whole, (at["size"] + (uint_be_at(frame, here + 1, 1) + 1) * 8).cast("int")).otherwise(at["size"]).alias("size"),
        )
        return F.when(at["proto"].isin(*IPV6_EXTENSIONS), after).otherwise(at)

    first = F.struct(uint_be_at(frame, ETHERNET_HEADER + 6, 1).cast("int").alias("proto"), F.lit(0).alias("size"))
    # An extension has at least 8 bytes, which bounds their number.
    most = F.sequence(F.lit(0), F.shiftright(F.octet_length(frame) - start, 3))
    return F.when(first["proto"].isin(*IPV6_EXTENSIONS), F.aggregate(most, first, step)).otherwise(first)


def decode_ipv6(df: DataFrame) -> DataFrame:
    """Fill the columns of ``decode_ipv4`` for IPv6 frames; ``ihl`` includes the extensions.

    They stay null where the frame ends within the headers.
    """
    frame = F.col("frame")
    is_ipv6 = (F.col("ether_type") == ETHERTYPE_IPV6) & (F.octet_length(frame) >= ETHERNET_HEADER + IPV6_HEADER)
    df = df.withColumn("__next", F.when(is_ipv6, _next_header(frame)))
    whole = F.col("__next.proto").isNotNull()
    columns = {
        "ihl": F.col("__next.size") + IPV6_HEADER,
        "ip_payload_len": uint_be_at(frame, ETHERNET_HEADER + 4, 2).cast("int") - F.col("__next.size"),
        "ip_proto": F.col("__next.proto"),
        "src_ip": ipv6_text(F.substring(frame, ETHERNET_HEADER + 9, 16)),
        "dst_ip": ipv6_text(F.substring(frame, ETHERNET_HEADER + 25, 16)),
    }
    return df.withColumns({name: F.when(whole, value).otherwise(F.col(name)) for name, value in columns.items()}).drop("__next")


def decode_all_packets(frames: DataFrame) -> DataFrame:
    """Packet rows as of ``decode_packets``, also for tagged and IPv6 frames.

    ``frame`` loses its tags, and positions count without them.
    """
    plain = frames.withColumn("frame", untagged(F.col("frame")))
    return inspect_payloads(decode_ipv6(decode_ipv4(decode_ethernet(plain))), (ETHERTYPE_IPV4, ETHERTYPE_IPV6))
