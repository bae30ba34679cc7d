"""Writing packet field exports and compiled rule tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packetlens.functions.binary import lower_hex
from packetlens.session import cut_lineage

EXPORT_COLUMNS = ["src_ip", "dst_ip", "protocol", "tcp_src_port", "tcp_dst_port", "udp_src_port", "udp_dst_port", "data"]


def packet_fields(packets: DataFrame) -> DataFrame:
    """One row per frame: addresses, protocol, TCP and UDP ports and payload hex.

    Ports appear only for inspectable (``ok``) packets of their protocol;
    ``data`` is the lower-case hex of a non-empty payload of an ``ok`` row.
    """
    ok = F.col("status") == "ok"
    tcp = ok & (F.col("protocol") == "tcp")
    udp = ok & (F.col("protocol") == "udp")
    return packets.select(
        "file_id",
        "offset",
        "src_ip",
        "dst_ip",
        "protocol",
        F.when(tcp, F.col("src_port")).alias("tcp_src_port"),
        F.when(tcp, F.col("dst_port")).alias("tcp_dst_port"),
        F.when(udp, F.col("src_port")).alias("udp_src_port"),
        F.when(udp, F.col("dst_port")).alias("udp_dst_port"),
        F.when(ok & (F.octet_length("payload") > 0), lower_hex("payload")).alias("data"),
    )


def export_packet_fields(packets: DataFrame, path: str) -> DataFrame:
    """Write the packet fields as a CSV folder with a header line; return the field rows.

    The fields are computed once.  Nulls are written as empty fields.  The write is a narrow job: every task
    writes its own part file, nothing is gathered into one task.
    """
    fields = cut_lineage(packet_fields(packets))
    fields.select(*EXPORT_COLUMNS).write.option("header", "true").csv(path)
    return fields


def write_compiled_rules(compiled: DataFrame, path: str) -> DataFrame:
    """Write the compiled rule table (bad rules included, with their status) and read it back."""
    compiled.write.mode("overwrite").parquet(path)
    return compiled.sparkSession.read.parquet(path)


# Reference statement in DuckDB SQL for the exported field rows, used by the tests.
def _packet_field_export_sql() -> str:
    from packetlens.operators.decode import _with_packets

    return _with_packets(
        """SELECT file_id, "offset", src_ip, dst_ip, protocol,
  CASE WHEN status = 'ok' AND protocol = 'tcp' THEN src_port END AS tcp_src_port,
  CASE WHEN status = 'ok' AND protocol = 'tcp' THEN dst_port END AS tcp_dst_port,
  CASE WHEN status = 'ok' AND protocol = 'udp' THEN src_port END AS udp_src_port,
  CASE WHEN status = 'ok' AND protocol = 'udp' THEN dst_port END AS udp_dst_port,
  CASE WHEN status = 'ok' AND octet_length(payload) > 0 THEN lower(hex(payload)) END AS data
FROM packets"""
    )


PACKET_FIELD_EXPORT_SQL = _packet_field_export_sql()
