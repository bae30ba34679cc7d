"""Many capture files merged into one capture per hour, in time order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packetlens.functions.running import running_total
from packetlens.session import cut_lineage
from packetlens.sources.captures import (
    CLASSIC_PCAP_MAGIC, MAX_RECORD_BYTES, PCAP_HEADER_BYTES, RECORD_HEADER_BYTES, SCAN_CTE, audit_captures, scan_captures,
)
from packetlens.sources.file_writer import record_bytes, uint32_le, write_files
from packetlens.sources.tables import CaptureTables

SECOND = 1_000_000  # microseconds
VERSION = "02000400"  # 2.4, the lowest byte of each number first


def merge_hourly(tables: CaptureTables, folder: str) -> DataFrame:
    """Write one capture per link type and UTC hour, such as ``<folder>/1-2026-03-02T07.pcap``.

    Packets are ordered by time, then ``file_id`` and ``offset``.  Returns where
    each went: ``file_id, offset, link_type, hour`` and ``new_offset``, its
    position in the written file.
    """
    link_types = audit_captures(tables.capture_files).select("file_id", "link_type").distinct()
    scanned = scan_captures(tables.capture_files, tables.capture_records).join(link_types, "file_id")
    micros = F.unix_micros("ts")
    packets = cut_lineage(
        scanned.select(
            "file_id", "offset", "link_type", micros.alias("micros"), F.expr("unix_micros(ts) div 3600000000").alias("hours"),
            F.expr(f"unix_micros(ts) div {SECOND}").alias("ts_sec"), (micros % SECOND).alias("ts_usec"), "incl_len", "orig_len", "frame",
        )
    )
    order = ["micros", "file_id", "offset"]
    day = F.date_from_unix_date(F.expr("hours div 24").cast("int")).cast("string")
    name = F.concat_ws("", F.col("link_type"), F.lit("-"), day, F.lit("T"), F.lpad((F.col("hours") % 24).cast("string"), 2, "0"), F.lit(".pcap"))
    records = packets.select(name.alias("file"), F.struct(*order).alias("position"), record_bytes(F.col("frame")).alias("content"))
    # Version, then time zone and accuracy of times (both 0), snap length, link type.
    fields = [F.unhex(F.lit(CLASSIC_PCAP_MAGIC + VERSION + "00" * 8)), uint32_le(F.lit(MAX_RECORD_BYTES)), uint32_le(F.col("link_type"))]
    first = F.struct(*[F.lit(-1).cast("bigint").alias(c) for c in order])
    headers = packets.select("link_type", "hours").distinct().select(name.alias("file"), first.alias("position"), F.concat(*fields).alias("content"))
    write_files(records.unionByName(headers), folder)

    # Positions need no frames, so only keys and sizes are shuffled for them.
    keys = packets.select("link_type", "hours", *order, "incl_len")
    size = (F.col("incl_len") + RECORD_HEADER_BYTES).cast("bigint")
    placed = running_total(keys, ["link_type", "hours"], order, size, "new_offset")
    hour = F.timestamp_seconds(F.col("hours") * 3600)
    return placed.select("file_id", "offset", "link_type", hour.alias("hour"), (F.col("new_offset") + PCAP_HEADER_BYTES).alias("new_offset"))


# Reference statement in DuckDB SQL, used by the tests.
HOURLY_CAPTURE_SQL = f"""WITH {SCAN_CTE},
linked AS (
  SELECT s.*, a.link_type, date_trunc('hour', s.ts) AS hour
  FROM scan s JOIN (SELECT DISTINCT file_id, link_type FROM audit) a USING (file_id))
SELECT file_id, "offset", link_type, hour,
  CAST(24 + coalesce(sum(16 + incl_len) OVER (PARTITION BY link_type, hour ORDER BY ts, file_id, "offset"
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS new_offset
FROM linked"""
