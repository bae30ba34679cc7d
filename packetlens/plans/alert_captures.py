"""Captures cut down to the packets that raised alerts, for a closer look with packet tools."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from packetlens.functions.running import running_total
from packetlens.operators.detect import ALERTS_CTE, rule_side
from packetlens.plans.detection import alert_hits, compiled_rules, resolved_hits
from packetlens.session import cut_lineage
from packetlens.sources.captures import PCAP_HEADER_BYTES, RECORD_HEADER_BYTES, SEGMENT_BITS
from packetlens.sources.file_writer import record_bytes, write_files
from packetlens.sources.tables import CaptureTables

RECORD_FIELDS = ["ts_sec", "ts_usec", "incl_len", "orig_len", "frame"]


def alerted_packets(tables: CaptureTables) -> DataFrame:
    """Packets with alerts: ``file_id, offset, alerts`` and the fields of their capture record."""
    rules = cut_lineage(rule_side(compiled_rules(tables.rule_lines)))
    hits = alert_hits(tables.capture_records, rules, carried=RECORD_FIELDS)
    # A packet's alerts are gathered where they arise, so its frame is shuffled
    # once at most; copies of a record raise the same alerts.
    rule = F.when(~F.col("corrupt"), F.struct("feed", "line_no"))
    fields = [F.any_value(c).alias(c) for c in RECORD_FIELDS]
    packets = hits.groupBy("file_id", "offset", "corrupt").agg(F.size(F.collect_set(rule)).cast("bigint").alias("alerts"), *fields)
    return resolved_hits(cut_lineage(packets), tables.capture_files).select("file_id", "offset", "alerts", *RECORD_FIELDS)


def export_alerts(tables: CaptureTables, folder: str) -> DataFrame:
    """Write ``<folder>/<file_id>.pcap`` for each capture file with alerts, with only its alerted packets.

    Returns an index: ``file_id, offset`` of each packet in its capture,
    ``new_offset`` in the written file, and its number of ``alerts``.
    """
    alerted = alerted_packets(tables)
    size = (F.octet_length("frame") + RECORD_HEADER_BYTES).cast("bigint").alias("size")
    # Places in the written files follow from the packets' sizes, so frames are moved for the writing
    # only.  Sizes are summed up within segments of a capture, so a large one is spread over many tasks.
    sizes = cut_lineage(alerted.select("file_id", "offset", "alerts", size, F.shiftright("offset", SEGMENT_BITS).alias("segment")))
    segments = cut_lineage(sizes.groupBy("file_id", "segment").agg(F.sum("size").alias("bytes")))
    starts = running_total(segments, ["file_id"], ["segment"], F.col("bytes"), "start").select("file_id", "segment", "start")
    within = F.sum("size").over(W.partitionBy("file_id", "segment").orderBy("offset")) - F.col("size")
    index = sizes.withColumn("within", within).join(starts, ["file_id", "segment"])

    name = F.concat(F.col("file_id").cast("string"), F.lit(".pcap")).alias("file")
    records = alerted.select(name, F.col("offset").alias("position"), record_bytes(F.col("frame")).alias("content"))
    headers = tables.capture_files.select("file_id", "header").distinct().join(segments.select("file_id").distinct(), "file_id")
    pieces = records.unionByName(headers.select(name, F.lit(0).cast("bigint").alias("position"), F.substring("header", 1, PCAP_HEADER_BYTES).alias("content")))
    write_files(pieces, folder)
    return index.select("file_id", "offset", (F.col("start") + F.col("within") + PCAP_HEADER_BYTES).alias("new_offset"), "alerts")


# Reference statement in DuckDB SQL, used by the tests.
ALERT_PACKET_EXPORT_SQL = f"""WITH {ALERTS_CTE},
counted AS (SELECT file_id, "offset", count(*) AS alerts FROM alerts GROUP BY file_id, "offset")
SELECT c.file_id, c."offset",
  CAST(24 + coalesce(sum(16 + s.incl_len) OVER (PARTITION BY c.file_id ORDER BY c."offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS new_offset,
  c.alerts
FROM counted c JOIN scan s USING (file_id, "offset")"""
