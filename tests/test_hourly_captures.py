"""Hourly captures hold every packet once, in time order."""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import functions as F

from packetlens.plans.hourly_captures import merge_hourly
from packetlens.sources.captures import scan_captures
from packetlens.sources.pcap_source import read_pcap
from packetlens.sources.tables import load_tables


def test_written_captures_scan_back(spark, small_tables, tmp_path):
    t = load_tables(spark, small_tables)
    folder = str(tmp_path / "hours")
    index = merge_hourly(t, folder)
    name = F.regexp_extract("path", r"([^/]+)\.pcap$", 1)
    back = sorted(map(tuple, read_pcap(spark, folder, 1 << 16).select(name, "offset", "ts", "incl_len", "orig_len", "frame").collect()))

    file = F.concat_ws("-", "link_type", F.date_format("hour", "yyyy-MM-dd'T'HH"))
    joined = index.join(scan_captures(t.capture_files, t.capture_records), ["file_id", "offset"])
    assert back and back == sorted(map(tuple, joined.select(file, "new_offset", "ts", "incl_len", "orig_len", "frame").collect()))
    for _, packets in groupby(back, key=lambda r: r[0]):
        times = [r[2] for r in packets]
        assert times == sorted(times) and times[0].replace(minute=0, second=0, microsecond=0) == times[-1].replace(minute=0, second=0, microsecond=0)
