"""Capture catalogue audit and record scanning.

A capture file is readable when its first 24 bytes form a classic
little-endian, microsecond-resolution pcap header (magic ``D4 C3 B2 A1``).
Within a readable file, records are taken in file order until the first
corrupt one: a record whose captured length lies outside 1..524288, or whose
bytes are fewer or more than it declares.  That record and every later record
of the file are dropped; earlier records stand.  Redelivered records (same
file and offset) count once.

Scale notes
-----------
* The stop offset of each file is a ``min`` aggregate over the few corrupt
  records, so it is computed with map-side partial aggregation and is immune
  to a hot file holding a large share of all records.
* The per-file table (readability, path, stop offset) has at most one row per
  catalogued file.  It is broadcast only when the catalogue is proven to be
  small enough (see ``MAX_BROADCAST_FILES``); above that Spark plans a shuffle
  join and AQE splits the partition of a hot file.
* Redelivered copies are removed with ``distinct`` over plain columns, which
  plans as hash aggregation (partial, then final) instead of a sort.  Frame
  bytes are shuffled for it once; where the per-file table is too large to
  broadcast, the join uses the same partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packetlens.functions.binary import uint_le
from packetlens.session import row_count_at_most

# Magic numbers of capture file formats, as lower-case hex of the first four bytes.
CLASSIC_PCAP_MAGIC = "d4c3b2a1"  # classic pcap, little-endian, microsecond times
PCAPNG_MAGIC = "0a0d0d0a"  # pcapng section header block

PCAP_HEADER_BYTES = 24  # size of the classic pcap file header
RECORD_HEADER_BYTES = 16  # ts_sec, ts_usec, incl_len, orig_len
MAX_RECORD_BYTES = 524288  # largest captured length a record may declare

# Per-file tables are broadcast only when the catalogue has at most this many
# rows (about 100 bytes per file, so at most a few hundred MB per executor).
MAX_BROADCAST_FILES = 2_000_000

SEGMENT_BITS = 26  # bytes of a file that one task may take at once, as a power of two

FRAME_COLUMNS = ["file_id", "path", "offset", "ts", "incl_len", "orig_len", "frame"]


def capture_time(ts_sec: Column, ts_usec: Column) -> Column:
    """Capture time: ``ts_sec`` seconds plus ``ts_usec`` microseconds after the epoch (UTC).

    Computed from epoch microseconds, so it does not depend on the session
    time zone, and a microsecond field of 1,000,000 or more simply carries
    into the seconds.
    """
    return F.timestamp_micros(ts_sec * F.lit(1_000_000) + ts_usec)


def audit_captures(catalogue: DataFrame) -> DataFrame:
    """Say for each catalogued file whether it can be scanned, and why not.

    One row per distinct ``file_id`` with ``file_id, path, sensor, size, magic,
    link_type, status``.  ``status`` is the first of ``empty``,
    ``short_header``, ``pcapng``, ``bad_magic``, ``ok`` that applies.
    """
    files = catalogue.select("file_id", "path", "sensor", "size", "header").distinct()
    n = F.octet_length("header")
    magic = F.when(n >= 4, F.lower(F.hex(F.substring("header", 1, 4))))
    status = (
        F.when(n == 0, "empty")
        .when(n < PCAP_HEADER_BYTES, "short_header")
        .when(magic == PCAPNG_MAGIC, "pcapng")
        .when(magic != CLASSIC_PCAP_MAGIC, "bad_magic")
        .otherwise("ok")
    )
    return files.select(
        "file_id",
        "path",
        "sensor",
        "size",
        magic.alias("magic"),
        F.when(n >= PCAP_HEADER_BYTES, uint_le("header", 20, 4)).alias("link_type"),
        status.alias("status"),
    )


def bad_length(incl_len: Column) -> Column:
    return (incl_len < 1) | (incl_len > MAX_RECORD_BYTES)


def cut_off(incl_len: Column, data: Column) -> Column:
    return F.octet_length(data) != incl_len


def corrupt(incl_len: Column, data: Column) -> Column:
    """A record that ends its file: impossible captured length, or bytes that differ from it."""
    return bad_length(incl_len) | cut_off(incl_len, data)


def file_stops(records: DataFrame) -> DataFrame:
    """Offset and reason of the first corrupt record of each file that has one.

    ``file_id, stop_offset, stop_reason`` with ``stop_reason`` ``bad_length``
    or ``cut_off``.  Redelivered copies are identical, so they change nothing.
    """
    incl, data = F.col("incl_len"), F.col("data")
    reason = F.when(bad_length(incl), "bad_length").otherwise("cut_off")
    first = F.min(F.struct(F.col("rec_offset").alias("o"), reason.alias("r")))
    return (
        records.filter(corrupt(incl, data))
        .groupBy("file_id")
        .agg(first.alias("first"))
        .select("file_id", F.col("first.o").alias("stop_offset"), F.col("first.r").alias("stop_reason"))
    )


def readable_files(catalogue: DataFrame) -> DataFrame:
    """``file_id, path, sensor`` of the catalogued files whose status is ``ok``."""
    return audit_captures(catalogue).filter(F.col("status") == "ok").select("file_id", "path", "sensor")


def catalogue_is_small(catalogue: DataFrame, max_files: int = MAX_BROADCAST_FILES) -> bool:
    """Whether per-file tables derived from ``catalogue`` may be broadcast."""
    return row_count_at_most(catalogue.select("file_id"), max_files)


def per_file_side(per_file: DataFrame, small: bool) -> DataFrame:
    return F.broadcast(per_file) if small else per_file


def before_stop(offset: Column, stop: Column) -> Column:
    return stop.isNull() | (offset < stop)


def scan_captures(catalogue: DataFrame, records: DataFrame, max_broadcast_files: int = MAX_BROADCAST_FILES) -> DataFrame:
    """One row per valid record of every readable capture file.

    Columns ``file_id, path, offset, ts, incl_len, orig_len, frame``; key
    ``(file_id, offset)``.
    """
    rec = records.select("file_id", "rec_offset", "ts_sec", "ts_usec", "incl_len", "orig_len", "data")
    stops = file_stops(records).select("file_id", "stop_offset")
    files = readable_files(catalogue).select("file_id", "path").join(stops, "file_id", "left")
    if catalogue_is_small(catalogue, max_broadcast_files):
        found = rec.distinct().join(F.broadcast(files), "file_id")
    else:
        # Records are dealt out by file and segment, so a large file is spread
        # over many tasks; each file's row is repeated for its segments.
        segment = F.shiftright("rec_offset", SEGMENT_BITS).alias("segment")
        places = records.select("file_id", segment).distinct().join(files, "file_id")
        dealt = rec.withColumn("segment", segment).repartition("file_id", "segment").distinct()
        found = dealt.join(places.hint("merge"), ["file_id", "segment"])
    kept = found.filter(before_stop(F.col("rec_offset"), F.col("stop_offset")))
    return kept.select(
        "file_id",
        "path",
        F.col("rec_offset").alias("offset"),
        capture_time(F.col("ts_sec"), F.col("ts_usec")).alias("ts"),
        F.col("incl_len").cast("int").alias("incl_len"),
        F.col("orig_len").cast("long").alias("orig_len"),
        F.col("data").alias("frame"),
    )


def keep_scanned(rows: DataFrame, catalogue: DataFrame, records: DataFrame, max_broadcast_files: int = MAX_BROADCAST_FILES) -> DataFrame:
    """Of ``rows``, one or more per record (``file_id, offset``), those that a scan keeps, without copies.

    For jobs that need a few values of each frame: they take these values where
    ``records`` are read, so only the values are shuffled to remove copies.
    """
    files = readable_files(catalogue).select("file_id").join(file_stops(records).select("file_id", "stop_offset"), "file_id", "left")
    files = per_file_side(files, catalogue_is_small(catalogue, max_broadcast_files))
    kept = rows.join(files, "file_id").filter(before_stop(F.col("offset"), F.col("stop_offset")))
    return kept.select(*rows.columns).distinct()


def record_keys(records: DataFrame, *extra: str) -> DataFrame:
    """Distinct ``(file_id, rec_offset)`` keys with a ``corrupt`` flag and ``extra`` columns.

    Only the key and flag columns are shuffled, never the frame bytes.
    """
    return records.select(
        "file_id",
        "rec_offset",
        corrupt(F.col("incl_len"), F.col("data")).alias("corrupt"),
        F.when(bad_length(F.col("incl_len")), "bad_length").otherwise("cut_off").alias("reason"),
        *extra,
    ).distinct()


def key_stops(keys: DataFrame) -> DataFrame:
    first = F.min(F.struct(F.col("rec_offset").alias("o"), F.col("reason").alias("r")))
    return (
        keys.filter("corrupt")
        .groupBy("file_id")
        .agg(first.alias("first"))
        .select("file_id", F.col("first.o").alias("stop_offset"), F.col("first.r").alias("stop_reason"))
    )


def audit_records(catalogue: DataFrame, records: DataFrame, max_broadcast_files: int = MAX_BROADCAST_FILES) -> DataFrame:
    """Per readable file: records listed, kept and redelivered, and where and why scanning stopped.

    ``file_id, records_listed, duplicate_rows, records_kept, stop_offset,
    stop_reason``.  Files without records give zeros and nulls.
    """
    rows = records.select("file_id", "rec_offset", "incl_len", "data")
    per_key = rows.groupBy("file_id", "rec_offset").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(corrupt(F.col("incl_len"), F.col("data"))).alias("corrupt"),
        F.max(bad_length(F.col("incl_len"))).alias("is_bad_length"),
    )
    first = F.min(
        F.struct(
            F.col("rec_offset").alias("o"),
            F.when(F.col("is_bad_length"), "bad_length").otherwise("cut_off").alias("r"),
        )
    )
    stops = (
        per_key.filter("corrupt")
        .groupBy("file_id")
        .agg(first.alias("first"))
        .select("file_id", F.col("first.o").alias("stop_offset"), F.col("first.r").alias("stop_reason"))
    )
    small = catalogue_is_small(catalogue, max_broadcast_files)
    files = readable_files(catalogue).select("file_id").join(stops, "file_id", "left")
    counted = (
        per_key.join(per_file_side(files, small), "file_id")
        .groupBy("file_id")
        .agg(
            F.count(F.lit(1)).alias("records_listed"),
            F.sum(F.col("copies") - 1).alias("duplicate_rows"),
            F.count_if(before_stop(F.col("rec_offset"), F.col("stop_offset"))).alias("records_kept"),
        )
    )
    return files.join(counted, "file_id", "left").select(
        "file_id",
        F.coalesce("records_listed", F.lit(0)).cast("long").alias("records_listed"),
        F.coalesce("duplicate_rows", F.lit(0)).cast("long").alias("duplicate_rows"),
        F.coalesce("records_kept", F.lit(0)).cast("long").alias("records_kept"),
        "stop_offset",
        "stop_reason",
    )


def kept_record_keys(catalogue: DataFrame, records: DataFrame, *extra: str, max_broadcast_files: int = MAX_BROADCAST_FILES) -> DataFrame:
    """Keys of the records a scan keeps, with ``extra`` record columns.

    The same rows as :func:`scan_captures` without the frame bytes, for jobs
    that count records and need not move the frames.
    """
    keys = record_keys(records, *extra)
    files = readable_files(catalogue).select("file_id").join(key_stops(keys).select("file_id", "stop_offset"), "file_id", "left")
    files = per_file_side(files, catalogue_is_small(catalogue, max_broadcast_files))
    return keys.join(files, "file_id").filter(before_stop(F.col("rec_offset"), F.col("stop_offset")))


def count_packets(catalogue: DataFrame, records: DataFrame) -> DataFrame:
    """One row, ``packets``: records kept by a scan, decodable or not (0 on empty input)."""
    kept = kept_record_keys(catalogue, records)
    return kept.agg(F.count(F.lit(1)).cast("long").alias("packets"))


def count_packets_by_file(catalogue: DataFrame, records: DataFrame) -> DataFrame:
    """Per readable file: ``sensor``, ``packets`` and the least and greatest capture time."""
    ts = capture_time(F.col("ts_sec"), F.col("ts_usec")).alias("ts")
    kept = kept_record_keys(catalogue, records, ts)
    per_file = kept.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("packets"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    files = readable_files(catalogue).select("file_id", "sensor")
    return files.join(per_file, "file_id", "left").select(
        "file_id",
        "sensor",
        F.coalesce("packets", F.lit(0)).cast("long").alias("packets"),
        "first_ts",
        "last_ts",
    )


# Reference statements in DuckDB SQL over tables registered under their own
# names.  They restate the scan rules above independently of Spark, and the
# tests compare the Spark jobs with them.  Each ``*_CTE`` is a list of common
# table expressions that later statements build on.

CAPTURE_AUDIT_CTE = """
audit AS (
  SELECT file_id, path, sensor, size,
    CASE WHEN octet_length(header) >= 4 THEN lower(substr(hex(header), 1, 8)) END AS magic,
    CASE WHEN octet_length(header) >= 24 THEN ('0x' || substr(hex(header), 47, 2) || substr(hex(header), 45, 2)
      || substr(hex(header), 43, 2) || substr(hex(header), 41, 2))::BIGINT END AS link_type,
    CASE WHEN octet_length(header) = 0 THEN 'empty'
         WHEN octet_length(header) < 24 THEN 'short_header'
         WHEN lower(substr(hex(header), 1, 8)) = '0a0d0d0a' THEN 'pcapng'
         WHEN lower(substr(hex(header), 1, 8)) <> 'd4c3b2a1' THEN 'bad_magic'
         ELSE 'ok' END AS status
  FROM (SELECT DISTINCT file_id, path, sensor, size, header FROM capture_files)
)"""

SCAN_CTE = CAPTURE_AUDIT_CTE + """,
recs AS (SELECT DISTINCT file_id, rec_offset, ts_sec, ts_usec, incl_len, orig_len, data FROM capture_records),
stops AS (
  SELECT file_id, min(rec_offset) AS stop_offset,
    arg_min(CASE WHEN incl_len < 1 OR incl_len > 524288 THEN 'bad_length' ELSE 'cut_off' END, rec_offset) AS stop_reason
  FROM recs WHERE incl_len < 1 OR incl_len > 524288 OR octet_length(data) <> incl_len
  GROUP BY file_id
),
scan AS (
  SELECT r.file_id, a.path, r.rec_offset AS "offset", make_timestamp(r.ts_sec * 1000000 + r.ts_usec) AS ts,
    r.incl_len::INTEGER AS incl_len, r.orig_len, r.data AS frame
  FROM recs r JOIN audit a ON a.file_id = r.file_id AND a.status = 'ok'
  LEFT JOIN stops s ON s.file_id = r.file_id
  WHERE s.stop_offset IS NULL OR r.rec_offset < s.stop_offset
)"""

CAPTURE_AUDIT_SQL = f"WITH {CAPTURE_AUDIT_CTE} SELECT file_id, path, size, magic, link_type, status FROM audit"

PCAP_SCAN_SQL = f"WITH {SCAN_CTE} SELECT * FROM scan"

RECORD_AUDIT_SQL = f"""WITH {SCAN_CTE},
listed AS (SELECT file_id, count(DISTINCT rec_offset) AS n, count(*) AS rows FROM capture_records GROUP BY file_id),
kept AS (SELECT file_id, count(*) AS n FROM scan GROUP BY file_id)
SELECT a.file_id, coalesce(l.n, 0) AS records_listed, coalesce(l.rows - l.n, 0) AS duplicate_rows,
  coalesce(k.n, 0) AS records_kept, s.stop_offset, s.stop_reason
FROM audit a LEFT JOIN listed l USING (file_id) LEFT JOIN kept k USING (file_id) LEFT JOIN stops s USING (file_id)
WHERE a.status = 'ok'"""

PACKET_COUNT_SQL = f"WITH {SCAN_CTE} SELECT count(*) AS packets FROM scan"

PACKET_COUNT_BY_FILE_SQL = f"""WITH {SCAN_CTE}
SELECT a.file_id, a.sensor, count(s.file_id) AS packets, min(s.ts) AS first_ts, max(s.ts) AS last_ts
FROM audit a LEFT JOIN scan s USING (file_id) WHERE a.status = 'ok' GROUP BY a.file_id, a.sensor"""
