"""Each job equals its reference statement run by DuckDB over the same tables.

Runs over the smallest table folder and over the odd tables (nulls,
repeated rows and repeated keys).
"""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd
import pytest

from packetlens.operators import decode, detect, flows, reports, rules, search, spread, timing
from packetlens.plans import alert_captures, hourly_captures, jobs
from packetlens.sources import captures

CASES = {
    "pcap_scan": (jobs.pcap_scan, captures.PCAP_SCAN_SQL),
    "capture_audit": (jobs.capture_audit, captures.CAPTURE_AUDIT_SQL),
    "record_audit": (jobs.record_audit, captures.RECORD_AUDIT_SQL),
    "packet_count": (jobs.packet_count, captures.PACKET_COUNT_SQL),
    "packet_count_by_file": (jobs.packet_count_by_file, captures.PACKET_COUNT_BY_FILE_SQL),
    "capture_ingest": (jobs.capture_ingest, captures.PCAP_SCAN_SQL),
    "capture_gaps": (jobs.capture_gaps, timing.CAPTURE_GAPS_SQL),
    "capture_gap_summary": (jobs.capture_gap_summary, timing.CAPTURE_GAP_SUMMARY_SQL),
    "ethernet_decode": (jobs.ethernet_decode, decode.ETHERNET_DECODE_SQL),
    "ipv4_decode": (jobs.ipv4_decode, decode.IPV4_DECODE_SQL),
    "tcp_decode": (jobs.tcp_decode, decode.TCP_DECODE_SQL),
    "udp_decode": (jobs.udp_decode, decode.UDP_DECODE_SQL),
    "packet_table": (jobs.packet_table, decode.PACKET_TABLE_SQL),
    "packet_status_summary": (jobs.packet_status_summary, decode.PACKET_STATUS_SUMMARY_SQL),
    "rules_load": (jobs.rules_load, rules.RULES_LOAD_SQL),
    "rules_compile": (jobs.rules_compile, rules.RULES_COMPILE_SQL),
    "duplicate_sids": (jobs.duplicate_sids, rules.DUPLICATE_SIDS_SQL),
    "word_count": (jobs.word_count, rules.WORD_COUNT_SQL),
    "rule_status_summary": (jobs.rule_status_summary, rules.RULE_STATUS_SUMMARY_SQL),
    "payload_search": (jobs.payload_search, search.SMB_PAYLOAD_SEARCH_SQL),
    "rule_header_join": (jobs.rule_header_join, detect.RULE_HEADER_JOIN_SQL),
    "signature_match": (jobs.signature_match, detect.SIGNATURE_MATCH_SQL),
    "alert_counts": (jobs.alert_counts, detect.ALERT_COUNTS_SQL),
    "alert_packet_export": (jobs.alert_packet_export, alert_captures.ALERT_PACKET_EXPORT_SQL),
    "hourly_capture_merge": (jobs.hourly_capture_merge, hourly_captures.HOURLY_CAPTURE_SQL),
    "attack_spread": (jobs.attack_spread, spread.ATTACK_SPREAD_SQL),
    "flow_table": (jobs.flow_table, flows.FLOW_TABLE_SQL),
    "port_scan_report": (jobs.port_scan_report, flows.PORT_SCAN_SQL),
    "ids_detection": (jobs.ids_detection, detect.ALERT_COUNTS_SQL),
    "ids_detection_parity": (jobs.ids_detection_parity, detect.ALERT_COUNTS_PARITY_SQL),
    "signature_totals": (jobs.signature_totals, reports.SIGNATURE_TOTALS_SQL),
    "top_signatures": (jobs.top_signatures, reports.TOP_SIGNATURES_SQL),
    "host_pair_alerts": (jobs.host_pair_alerts, reports.HOST_PAIR_ALERTS_SQL),
    "alerts_by_hour": (jobs.alerts_by_hour, reports.ALERTS_BY_HOUR_SQL),
    "alert_counts_by_sensor": (jobs.alert_counts_by_sensor, reports.ALERT_COUNTS_BY_SENSOR_SQL),
    "rule_never_fired": (jobs.rule_never_fired, reports.RULE_NEVER_FIRED_SQL),
    "alert_counts_by_protocol": (jobs.alert_counts_by_protocol, reports.ALERTS_BY_PROTOCOL_SQL),
}


def _value(v):
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None).isoformat() if v.tzinfo else v.isoformat()
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime.combine(v, dt.time()).isoformat()
    if hasattr(v, "item"):
        return v.item()
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    return sorted((tuple(_value(v) for v in row) for row in df.itertuples(index=False)), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("capture_files", "capture_records", "rule_lines"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_reference_sql(spark, folder, duck, name):
    job, sql = CASES[name]
    got = job(spark, folder)
    spark_rows = got.toPandas()
    duck_rows = duck.sql(sql).df()
    assert list(spark_rows.columns) == list(duck_rows.columns)
    assert _rows(spark_rows) == _rows(duck_rows)
