"""Detection with rule headers as their authors write them.

The detection job compares a rule's addresses and ports with a packet's as text,
so rules with address blocks, lists, exceptions, port ranges or variables never
fire there.  Here they apply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packetlens.functions.ranges import LAST_ADDRESS, LAST_PORT, address_number, address_ranges, in_ranges, port_ranges
from packetlens.plans.detection import alert_hits, compiled_rules, resolve_alerts
from packetlens.session import cut_lineage
from packetlens.sources.tables import CaptureTables

# A network's own addresses and services, as rule files name them.
VARIABLES = {"HOME_NET": "10.0.0.0/8", "EXTERNAL_NET": "!$HOME_NET", "HTTP_PORTS": "[80,8080]"}

ENDPOINTS = ["src_ip", "src_port", "dst_ip", "dst_port"]
LAST = {"ip": LAST_ADDRESS, "port": LAST_PORT}


def read_endpoints(compiled: DataFrame, variables: dict[str, str] = VARIABLES) -> DataFrame:
    """Rules whose status is ``ok`` or ``inert_header``, with the ranges of their addresses and ports.

    Adds ``src_ip_ranges, src_port_ranges, dst_ip_ranges, dst_port_ranges`` (null
    where a token cannot be read) and ``readable``.
    """
    rules = compiled.where("status IN ('ok', 'inert_header')")
    kinds = {"ip": address_ranges, "port": port_ranges}
    ranged = rules.withColumns({f"{name}_ranges": kinds[name.split("_")[1]](F.col(name), variables) for name in ENDPOINTS})
    unread = [F.col(f"{name}_ranges").isNull() for name in ENDPOINTS]
    return ranged.withColumn("readable", ~(unread[0] | unread[1] | unread[2] | unread[3]))


def network_rule_side(endpoints: DataFrame) -> DataFrame:
    """Readable rules in the shape that the packet join needs."""
    return endpoints.where("readable").select(
        "feed", "line_no", "sid", F.col("protocol").alias("rule_protocol"), F.col("src_port").alias("rule_src_port"),
        F.col("dst_port").alias("rule_dst_port"), "pattern", *[f"{name}_ranges" for name in ENDPOINTS],
        *[F.exists(f"{name}_ranges", lambda r: r["high"] - r["low"] == LAST[name.split("_")[1]]).alias(f"{name}_all") for name in ENDPOINTS],
    )


def network_header_applies() -> Column:
    """Join condition of a packet row and a rule row: each of the packet's values lies in the rule's ranges."""
    number = {"src_ip": address_number(F.col("src_ip")), "dst_ip": address_number(F.col("dst_ip")), "src_port": F.col("src_port"), "dst_port": F.col("dst_port")}
    condition = F.col("protocol") == F.col("rule_protocol")
    for name in ENDPOINTS:
        # Most rules leave most endpoints open, which costs no look at the ranges.
        condition &= F.col(f"{name}_all") | in_ranges(number[name], F.col(f"{name}_ranges"))
    return condition


def detect_network_alerts(tables: CaptureTables, variables: dict[str, str] = VARIABLES) -> tuple[DataFrame, DataFrame]:
    """Alerts over the raw tables, and the rules left out because an endpoint cannot be read.

    The alerts have the columns of ``signature_match``; the rules left out have
    ``feed, line_no, sid`` and the four tokens.
    """
    endpoints = cut_lineage(read_endpoints(compiled_rules(tables.rule_lines), variables))
    hits = cut_lineage(alert_hits(tables.capture_records, network_rule_side(endpoints), header=network_header_applies()))
    return resolve_alerts(hits, tables.capture_files), endpoints.where("NOT readable").select("feed", "line_no", "sid", *ENDPOINTS)
