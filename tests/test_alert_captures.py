"""Captures cut down to alerted packets hold these packets and raise the same alerts."""

from __future__ import annotations

from frames import CLASSIC_HEADER, tcp_frame
from pyspark.sql import functions as F

from packetlens.functions import running
from packetlens.functions.running import running_total
from packetlens.operators.decode import decode_packets
from packetlens.operators.detect import count_alerts, match_signatures
from packetlens.plans import alert_captures
from packetlens.plans.alert_captures import export_alerts
from packetlens.plans.detection import compiled_rules, detect_alerts
from packetlens.session import cut_lineage
from packetlens.sources.captures import scan_captures
from packetlens.sources.pcap_source import list_files, read_pcap
from packetlens.sources.tables import CaptureTables, load_tables


def test_written_captures_scan_back(spark, small_tables, tmp_path):
    t = load_tables(spark, small_tables)
    folder = str(tmp_path / "captures")
    index = export_alerts(t, folder)
    back = read_pcap(spark, folder, 4096)
    file_id = F.regexp_extract("path", r"(\d+)\.pcap$", 1).cast("bigint")

    joined = index.join(scan_captures(t.capture_files, t.capture_records), ["file_id", "offset"])
    written = sorted(map(tuple, joined.select("file_id", "new_offset", "ts", "incl_len", "orig_len", "frame").collect()))
    assert written and written == sorted(map(tuple, back.select(file_id, "offset", "ts", "incl_len", "orig_len", "frame").collect()))
    assert len(list_files(folder)) == index.select("file_id").distinct().count()

    packets = decode_packets(back.withColumn("file_id", file_id))
    again = count_alerts(match_signatures(packets, compiled_rules(t.rule_lines)))
    assert sorted(again.collect()) == sorted(count_alerts(detect_alerts(t)).collect())


def test_frames_are_stored_once(spark, small_tables, tmp_path, monkeypatch):
    stored = []

    def noted(df):
        stored.append(df.columns)
        return cut_lineage(df)

    monkeypatch.setattr(alert_captures, "cut_lineage", noted)
    monkeypatch.setattr(running, "cut_lineage", noted)
    export_alerts(load_tables(spark, small_tables), str(tmp_path / "captures"))
    assert sum("frame" in columns for columns in stored) == 1


def test_places_follow_across_segments_and_copies(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(alert_captures, "SEGMENT_BITS", 8)
    hit = [tcp_frame("10.0.0.1", 4000, "10.0.0.2", 80, b"made-up-attack" + bytes(i)) for i in range(12)]
    miss = tcp_frame("10.0.0.1", 4000, "10.0.0.2", 80, b"nothing to see")
    # Made up for this test: packets 100 bytes apart, of which every fifth raises no alert; some come twice.
    # File 2 ends at a record without bytes, and file 3 is not a capture.
    frames = {100 * (i + 1): miss if i % 5 == 4 else frame for i, frame in enumerate(hit)}
    rows = [(f, "s", o, 1772409600, 0, len(d), len(d), bytearray(d)) for f in (1, 2, 3) for o, d in frames.items()]
    rows += rows[::3] + [(2, "s", 650, 1772409600, 0, 0, 0, bytearray())]
    header = {1: CLASSIC_HEADER, 2: CLASSIC_HEADER, 3: bytes(24)}
    tables = CaptureTables(
        spark.createDataFrame([(f, f"/c/{f}", "s", None, 1, bytearray(h)) for f, h in header.items()], "file_id bigint, path string, sensor string, received timestamp, size bigint, header binary"),
        spark.createDataFrame(rows, "file_id bigint, sensor string, rec_offset bigint, ts_sec bigint, ts_usec bigint, incl_len bigint, orig_len bigint, data binary"),
        spark.createDataFrame([("r", n, f'alert tcp any any -> any 80 (content:"attack"; sid:{n};)') for n in (1, 2)], "feed string, line_no int, value string"),
    )
    index = export_alerts(tables, str(tmp_path / "captures"))
    expected = []
    for file_id, end in ((1, 10_000), (2, 650)):
        place = 24
        for offset, frame in frames.items():
            if offset < end and frame != miss:
                expected.append((file_id, offset, place, 2))
                place += 16 + len(frame)
        assert (tmp_path / "captures" / f"{file_id}.pcap").stat().st_size == place
    assert sorted(map(tuple, index.collect())) == expected


def test_running_total_of_a_large_group(spark):
    rows = spark.range(2000).select(F.when(F.col("id") % 3 == 0, "a").when(F.col("id") % 50 == 1, F.col("id").cast("string")).otherwise("b").alias("g"), "id")
    got = running_total(rows, ["g"], ["id"], F.col("id") % 7, "before").collect()
    sums: dict[str, int] = {}
    for r in sorted(got, key=lambda r: r.id):
        assert r.before == sums.get(r.g, 0)
        sums[r.g] = r.before + r.id % 7
    assert len(got) == 2000
