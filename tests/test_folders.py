"""Detection and packet count over folders of raw pcap files and rule files."""

from __future__ import annotations

import struct

import pytest
from frames import CLASSIC_HEADER, tcp_frame, udp_frame

from packetlens.plans.folders import audit_folder, count_packets_in, detect_in
from packetlens.sources.pcap_source import PcapDataSource, read_pcap


def _pcap(*frames: bytes) -> bytes:
    return CLASSIC_HEADER + b"".join(struct.pack("<IIII", 1_772_409_600 + i, 0, len(f), len(f)) + f for i, f in enumerate(frames))


@pytest.fixture
def folders(tmp_path):
    """Two readable captures, one of another format, a cut-off header and an empty file; two rule files of one name.  All made up."""
    captures = tmp_path / "captures"
    (captures / "night").mkdir(parents=True)
    hit = tcp_frame("10.0.0.1", 4000, "10.0.0.2", 6113, b"..blue lantern..")
    (captures / "day.pcap").write_bytes(_pcap(hit, hit, tcp_frame("10.0.0.1", 4000, "10.0.0.2", 80, b"blue lantern")))
    (captures / "night" / "late.pcap").write_bytes(_pcap(udp_frame("10.0.0.3", 9, "10.0.0.4", 53, b"\x7e\x01")))
    (captures / "other.pcapng").write_bytes(bytes.fromhex("0a0d0d0a") + b"\0" * 40)
    (captures / "short.pcap").write_bytes(CLASSIC_HEADER[:9])
    (captures / "empty.pcap").write_bytes(b"")
    for name, rule in {"a": 'alert tcp any any -> any 6113 (content:"blue lantern"; sid:1;)', "b": 'alert udp any any -> any any (content:"|7E 01|"; sid:2;)'}.items():
        (tmp_path / "rules" / name).mkdir(parents=True)
        (tmp_path / "rules" / name / "local.rules").write_text(rule + "\n")
    return tmp_path


def test_report_and_audit(spark, folders):
    counts = detect_in(spark, str(folders / "captures"), str(folders / "rules" / "*"), str(folders / "out"))
    assert {(r.sid, r.num_detected) for r in counts.collect()} == {("1", 2), ("2", 1)}
    lines = [r.value for r in spark.read.text(str(folders / "out" / "report")).collect()]
    assert sorted(lines) == ["1, 10.0.0.1:any, 10.0.0.2:6113\t2", "2, 10.0.0.3:any, 10.0.0.4:any\t1"]
    audit = {r.path.rsplit("/", 1)[-1]: r.status for r in spark.read.parquet(str(folders / "out" / "audit")).collect()}
    assert audit == {"day.pcap": "ok", "late.pcap": "ok", "other.pcapng": "pcapng", "short.pcap": "short_header", "empty.pcap": "empty"}


def test_packet_count(spark, folders):
    out = str(folders / "count")
    assert [r.packets for r in count_packets_in(spark, str(folders / "captures"), out, 4096).collect()] == [4]
    assert [r.value for r in spark.read.text(out).collect()] == ["ALL\t4"]
    (folders / "none").mkdir()
    assert count_packets_in(spark, str(folders / "none"), str(folders / "zero")).first().packets == 0


def test_existing_output_folders_are_refused(spark, folders):
    (folders / "out").mkdir()
    (folders / "out" / "note").write_text("kept")
    with pytest.raises(FileExistsError):
        detect_in(spark, str(folders / "captures"), str(folders / "rules" / "*"), str(folders / "out"))
    with pytest.raises(FileExistsError):
        count_packets_in(spark, str(folders / "captures"), str(folders / "out"))
    assert [p.name for p in (folders / "out").iterdir()] == ["note"]


def test_audit_says_how_far_files_can_be_scanned(spark, folders):
    record = struct.pack("<IIII", 1_772_409_600, 0, 3, 3) + b"abc"
    (folders / "captures" / "bad.pcap").write_bytes(CLASSIC_HEADER + record + struct.pack("<IIII", 1, 0, 0, 9) + record)
    (folders / "captures" / "cut.pcap").write_bytes(CLASSIC_HEADER + record * 2 + record[:18])
    (folders / "captures" / "tail.pcap").write_bytes(CLASSIC_HEADER + record + b"123")
    (folders / "captures" / "none.pcap").write_bytes(CLASSIC_HEADER)
    got = {r.name: (r.status, r.packets, r.stop_offset, r.stop_reason) for r in audit_folder(spark, str(folders / "captures"), 4096).collect()}
    assert got == {
        "day.pcap": ("ok", 3, None, None), "late.pcap": ("ok", 1, None, None), "bad.pcap": ("ok", 1, 43, "bad_length"), "cut.pcap": ("ok", 2, 62, "cut_off"),
        "tail.pcap": ("ok", 1, 43, "cut_off"), "none.pcap": ("ok", 0, None, None), "empty.pcap": ("empty", None, None, None),
        "other.pcapng": ("pcapng", None, None, None), "short.pcap": ("short_header", None, None, None),
    }


def test_data_source_reads_the_same_records(spark, folders):
    captures = str(folders / "captures")
    frames = [tcp_frame("10.0.0.1", 1, "10.0.0.2", 2, bytes([i % 251]) * (i % 300)) for i in range(200)]
    (folders / "captures" / "long.pcap").write_bytes(_pcap(*frames) + b"cut")
    split = sorted(map(tuple, read_pcap(spark, captures, 4096).collect()))
    spark.dataSource.register(PcapDataSource)
    assert sorted(map(tuple, spark.read.format("pcap").load(captures).collect())) == split
    assert [bytes(r[5]) for r in split if r[0].endswith("long.pcap")] == frames and len(split) == 204
