"""Written outputs read back: report lines in byte order of their key, CSV export, ingest tables."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from packetlens.operators.decode import decode_packets
from packetlens.plans.detection import write_report
from packetlens.plans.export import EXPORT_COLUMNS, export_packet_fields
from packetlens.plans import ingest
from packetlens.plans.ingest import ingest_captures, read_ingested
from packetlens.sources.captures import audit_captures, scan_captures
from packetlens.sources.tables import load_tables

COUNTS_SCHEMA = "sid string, src_ip string, rule_src_port string, dst_ip string, rule_dst_port string, num_detected bigint"


def _read_parts(path: str) -> list[str]:
    lines = []
    for part in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(part, encoding="utf-8") as f:
            lines += f.read().splitlines()
    return lines


def test_report_lines_in_key_byte_order(spark, tmp_path):
    # Made-up counts: sid 491 must follow 2024220, and a non-ASCII address sorts by its bytes.
    counts = spark.createDataFrame(
        [
            ("491", "10.0.0.1", "any", "10.0.0.2", "80", 2),
            ("2024220", "10.0.0.1", "any", "10.0.0.2", "80", 5),
            ("2100001", "10.1.4.20", "any", "10.2.0.9", "53", 3),
            ("2100001", "10.1.4.2", "any", "10.2.0.9", "53", 1),
            ("é1", "1.1.1.1", "1", "2.2.2.2", "2", 7),
        ],
        COUNTS_SCHEMA,
    ).repartition(3)
    path = str(tmp_path / "report")
    write_report(counts, path)
    lines = _read_parts(path)
    keys = [line.split("\t")[0] for line in lines]
    assert keys == sorted(keys, key=lambda k: k.encode("utf-8"))
    assert "2100001, 10.1.4.20:any, 10.2.0.9:53\t3" in lines
    assert keys.index("2024220, 10.0.0.1:any, 10.0.0.2:80") < keys.index("491, 10.0.0.1:any, 10.0.0.2:80")
    assert len(lines) == 5


def test_csv_export_round_trip(spark, small_tables, tmp_path):
    t = load_tables(spark, small_tables)
    packets = decode_packets(scan_captures(t.capture_files, t.capture_records))
    path = str(tmp_path / "fields")
    fields = export_packet_fields(packets, path)
    back = spark.read.option("header", "true").schema(
        "src_ip string, dst_ip string, protocol string, tcp_src_port int, tcp_dst_port int, udp_src_port int, udp_dst_port int, data string"
    ).csv(path)
    assert back.columns == EXPORT_COLUMNS
    assert fields.select(*EXPORT_COLUMNS).exceptAll(back).count() == 0
    assert back.exceptAll(fields.select(*EXPORT_COLUMNS)).count() == 0


def test_ingest_rerun_leaves_tables_unchanged(spark, small_tables, tmp_path):
    t = load_tables(spark, small_tables)
    out = str(tmp_path / "ingest")
    first = ingest_captures(t.capture_files, t.capture_records, out)
    snapshot = {name: df.collect() for name, df in vars(first).items()}
    second = ingest_captures(t.capture_files, t.capture_records, out)
    for name, df in vars(second).items():
        assert sorted(map(tuple, df.collect()), key=repr) == sorted(map(tuple, snapshot[name]), key=repr)
    scan = scan_captures(t.capture_files, t.capture_records)
    assert second.frames.exceptAll(scan).count() == 0 and scan.exceptAll(second.frames).count() == 0
    bad = audit_captures(t.capture_files).filter(F.col("status") != "ok").count()
    assert second.quarantine.count() == bad
    assert second.early_stops.filter(F.col("stop_offset").isNull()).count() == 0


def test_ingest_restart_after_a_stop_between_tables(spark, small_tables, tmp_path, monkeypatch):
    t = load_tables(spark, small_tables)
    out = str(tmp_path / "ingest")
    rows = lambda df: sorted(map(tuple, df.collect()), key=repr)
    first = ingest_captures(t.capture_files, t.capture_records, out)
    expected = {name: rows(df) for name, df in vars(first).items()}

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as stopped:
        stopped.setattr(ingest.captures, "scan_captures", stop)
        with pytest.raises(KeyboardInterrupt):
            ingest_captures(t.capture_files, t.capture_records, out)
    os.makedirs(tmp_path / "ingest" / "frames" / "v=9.cut")  # what a stop within a table leaves
    for _ in range(2):
        assert {name: rows(df) for name, df in vars(read_ingested(spark, out)).items()} == expected
        ingest_captures(t.capture_files, t.capture_records, out)
