"""Catalogue audit and record scanning on built tables with copies, corrupt and unreadable files."""

from __future__ import annotations

import datetime as dt
import re

from frames import CLASSIC_HEADER, plan_text, udp_frame
from pyspark.sql import functions as F

from packetlens.sources.captures import audit_captures, audit_records, count_packets, scan_captures
from packetlens.sources.tables import load_tables

CAT_SCHEMA = "file_id bigint, path string, sensor string, received timestamp, size bigint, header binary"
REC_SCHEMA = "file_id bigint, sensor string, rec_offset bigint, ts_sec bigint, ts_usec bigint, incl_len bigint, orig_len bigint, data binary"
WHEN = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def _tables(spark):
    frame = udp_frame("10.0.0.1", 53, "10.0.0.2", 53, b"abc")
    n = len(frame)
    catalogue = [
        (1, "/c/1.pcap", "s1", WHEN, 1000, bytearray(CLASSIC_HEADER)),
        (1, "/c/1.pcap", "s1", WHEN, 1000, bytearray(CLASSIC_HEADER)),  # listed twice
        (2, "/c/2.pcap", None, WHEN, 0, bytearray()),  # empty
        (3, "/c/3.pcap", "s2", WHEN, 10, bytearray(CLASSIC_HEADER[:10])),  # short header
        (4, "/c/4.pcapng", "s2", WHEN, 100, bytearray(bytes.fromhex("0a0d0d0a") + bytes(20))),
        (5, "/c/5.pcap", "s2", WHEN, 100, bytearray(bytes.fromhex("a1b2c3d4") + bytes(20))),  # big-endian
        (6, "/c/6.pcap", "s3", WHEN, 24, bytearray(CLASSIC_HEADER)),  # header only
        (7, "/c/7.pcap", "s3", WHEN, 500, bytearray(CLASSIC_HEADER)),
    ]
    step = 16 + n
    records = [
        (1, "s1", 24, 1772409600, 5, n, n, bytearray(frame)),
        (1, "s1", 24, 1772409600, 5, n, n, bytearray(frame)),  # redelivered
        (1, "s1", 24 + step, 1772409601, 1_000_000, n, n, bytearray(frame)),  # microseconds carry
        (1, None, 24 + 2 * step, 1772409602, 0, 0, 0, bytearray()),  # impossible length stops the file
        (1, "s1", 24 + 2 * step + 16, 1772409603, 0, n, n, bytearray(frame)),  # listed after the stop
        (4, "s2", 24, 1772409600, 0, n, n, bytearray(frame)),  # unreadable file
        (7, "s3", 24, 1772409600, 0, n, n + 100, bytearray(frame)),
        (7, "s3", 24 + step, 1772409600, 0, n + 10, n + 10, bytearray(frame)),  # cut off
    ]
    return spark.createDataFrame(catalogue, CAT_SCHEMA), spark.createDataFrame(records, REC_SCHEMA)


def test_audit_statuses(spark):
    catalogue, _ = _tables(spark)
    status = {r.file_id: r.status for r in audit_captures(catalogue).collect()}
    assert status == {1: "ok", 2: "empty", 3: "short_header", 4: "pcapng", 5: "bad_magic", 6: "ok", 7: "ok"}
    link = {r.file_id: r.link_type for r in audit_captures(catalogue).collect()}
    assert link[1] == 1 and link[2] is None


def test_scan_keeps_records_before_the_first_corrupt_one(spark):
    catalogue, records = _tables(spark)
    scanned = scan_captures(catalogue, records).select("file_id", "offset", F.unix_micros("ts").alias("us"))
    rows = sorted(tuple(r) for r in scanned.collect())
    n = len(udp_frame("10.0.0.1", 53, "10.0.0.2", 53, b"abc"))
    start = 1772409600 * 1_000_000  # 2026-03-02 00:00 UTC
    assert rows == [(1, 24, start + 5), (1, 24 + 16 + n, start + 2_000_000), (7, 24, start)]
    assert count_packets(catalogue, records).first().packets == 3


def test_record_audit(spark):
    catalogue, records = _tables(spark)
    audit = {r.file_id: r for r in audit_records(catalogue, records).collect()}
    assert set(audit) == {1, 6, 7}
    one = audit[1]
    assert (one.records_listed, one.duplicate_rows, one.records_kept, one.stop_reason) == (4, 1, 2, "bad_length")
    assert (audit[6].records_listed, audit[6].stop_offset) == (0, None)
    assert (audit[7].records_kept, audit[7].stop_reason) == (1, "cut_off")


def test_empty_input(spark):
    catalogue, records = _tables(spark)
    assert count_packets(catalogue.limit(0), records.limit(0)).first().packets == 0


def test_large_catalogue_shuffles_frames_once(spark, small_tables):
    t = load_tables(spark, small_tables)
    scan = scan_captures(t.capture_files, t.capture_records)
    unbroadcast = scan_captures(t.capture_files, t.capture_records, max_broadcast_files=0)
    exchanges = re.findall(r"\n\(\d+\) Exchange\nInput \[\d+\]: \[(.*?)\]\n", plan_text(unbroadcast))
    assert sum("data#" in columns for columns in exchanges) == 1
    assert sorted(map(tuple, unbroadcast.collect()), key=repr) == sorted(map(tuple, scan.collect()), key=repr)
