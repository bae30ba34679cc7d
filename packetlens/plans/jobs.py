"""Ready-to-run jobs over a folder of input tables.

Each job takes a SparkSession and the folder holding ``capture_files``,
``capture_records`` and ``rule_lines`` and returns a DataFrame.  Jobs that
also write outputs (rule table, CSV export, text report) put them in a fresh
folder under the session's shared checkpoint folder and return the rows
they wrote.

These are thin compositions of the operators in ``packetlens.sources``,
``packetlens.operators`` and ``packetlens.plans.detection``; a data team
would call the operators directly with their own tables and paths.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packetlens.operators import decode as decode_ops
from packetlens.operators import flows, reports, spread
from packetlens.operators.timing import capture_gaps as find_capture_gaps
from packetlens.operators.timing import gap_summary
from packetlens.operators.detect import ALERT_COLUMNS, JOIN_COLUMNS, count_alerts, header_join
from packetlens.operators.rules import COMPILED_COLUMNS, duplicate_sids as find_duplicate_sids
from packetlens.operators.rules import status_summary as rule_status_counts
from packetlens.plans import detection
from packetlens.plans.alert_captures import export_alerts
from packetlens.plans.hourly_captures import merge_hourly
from packetlens.plans.networks import detect_network_alerts
from packetlens.plans.export import export_packet_fields, write_compiled_rules
from packetlens.plans.ingest import ingest_captures
from packetlens.plans.whole_rules import detect_all_traffic, detect_whole_rules
from packetlens.session import cut_lineage, scratch_path, shared_path
from packetlens.sources import captures
from packetlens.sources.rules import PARSED_COLUMNS, parse_rules, skipped_lines
from packetlens.sources.tables import load_tables

# Example parameters of the search jobs: the SMB signature byte run and a TLS
# record header (content type 18, version 03 02).
SEARCH_PATTERN = bytes.fromhex("FF534D42")
APPROX_PATTERN = bytes.fromhex("18030200")
APPROX_EDITS = 1


def _frames(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return captures.scan_captures(t.capture_files, t.capture_records)


def _packets(spark: SparkSession, base_dir: str) -> DataFrame:
    return decode_ops.decode_packets(_frames(spark, base_dir))


def _frame_values(spark: SparkSession, base_dir: str, decode: Callable[[DataFrame], DataFrame], columns: list[str]) -> DataFrame:
    """``columns`` of the decoded frames that a scan keeps, without shuffling the frames."""
    t = load_tables(spark, base_dir)
    decoded = decode(detection.record_frames(t.capture_records)).select("file_id", "offset", *columns)
    return captures.keep_scanned(decoded, t.capture_files, t.capture_records)


def _compiled(spark: SparkSession, base_dir: str) -> DataFrame:
    return detection.compiled_rules(load_tables(spark, base_dir).rule_lines)


# Captures


def pcap_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid records of every readable classic capture file."""
    return _frames(spark, base_dir)


def capture_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each catalogued capture file can be scanned, and why not."""
    t = load_tables(spark, base_dir)
    return captures.audit_captures(t.capture_files).drop("sensor")


def record_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per readable file: records listed, kept, redelivered, and where scanning stopped.

    Files that stopped early are also written as a quarantine list.
    """
    t = load_tables(spark, base_dir)
    audit = cut_lineage(captures.audit_records(t.capture_files, t.capture_records))
    audit.filter(F.col("stop_offset").isNotNull()).write.parquet(scratch_path(spark, "stopped_early"))
    return audit


def packet_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of records kept by the scan, decodable or not."""
    t = load_tables(spark, base_dir)
    return captures.count_packets(t.capture_files, t.capture_records)


def packet_count_by_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Packets and capture time range per readable file."""
    t = load_tables(spark, base_dir)
    return captures.count_packets_by_file(t.capture_files, t.capture_records)


def capture_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per readable file, records whose capture time steps back or jumps forward over an hour."""
    return find_capture_gaps(_frame_values(spark, base_dir, lambda frames: frames, ["ts"]))


def capture_gap_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Steps back and jumps in capture time per sensor and UTC day."""
    t = load_tables(spark, base_dir)
    return gap_summary(capture_gaps(spark, base_dir), captures.readable_files(t.capture_files))


# Decoding


def ethernet_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Link kind and EtherType of every scanned frame."""
    return _frame_values(spark, base_dir, decode_ops.decode_ethernet, ["ether_type", "link_kind"])


def ipv4_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """IPv4 header fields of every scanned frame (NULL where not IPv4)."""
    return _frame_values(spark, base_dir, decode_ops.decode_ipv4, ["ihl", "ip_payload_len", "ip_proto", "src_ip", "dst_ip"])


def tcp_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ports and payload bounds of TCP frames."""
    decode = lambda frames: decode_ops.decode_tcp(decode_ops.decode_ipv4(frames))
    return _frame_values(spark, base_dir, decode, ["src_port", "dst_port", "tcp_header", "payload_offset", "payload_len"])


def udp_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ports and payload bounds of UDP frames."""
    decode = lambda frames: decode_ops.decode_udp(decode_ops.decode_ipv4(frames))
    return _frame_values(spark, base_dir, decode, ["src_port", "dst_port", "payload_offset", "payload_len"])


def packet_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every scanned frame as a decoded packet row with a status."""
    return _packets(spark, base_dir).select(*decode_ops.PACKET_COLUMNS)


def packet_status_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frames per decode status and link kind."""
    return decode_ops.status_summary(_frame_values(spark, base_dir, decode_ops.decode_packets, ["status", "link_kind", "truncated"]))


def packet_field_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """CSV export of addresses, protocol, ports and payload hex of every frame."""
    values = ["status", "protocol", "src_ip", "src_port", "dst_ip", "dst_port", "payload"]
    return export_packet_fields(_frame_values(spark, base_dir, decode_ops.decode_packets, values), scratch_path(spark, "packet_fields"))


def _inspectable(spark: SparkSession, base_dir: str, columns: list[str]) -> DataFrame:
    decode = lambda frames: decode_ops.decode_packets(frames, keep_invalid=False)
    return _frame_values(spark, base_dir, decode, columns)


def flow_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flow records: who sent how much to whom, from when to when."""
    return flows.flow_table(_inspectable(spark, base_dir, [*flows.FLOW_KEY, "ts", "orig_len", "payload_len"]))


def port_scan_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hosts that reach many ports or hosts within an hour."""
    return flows.port_scans(_inspectable(spark, base_dir, [*flows.FLOW_KEY, "ts"]))


# Rules


def rules_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per rule line with header tokens, sid and first content."""
    return parse_rules(load_tables(spark, base_dir).rule_lines).select(*PARSED_COLUMNS)


def rules_compile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compiled rule table (pattern bytes, port bucket, status), written as Parquet."""
    return write_compiled_rules(_compiled(spark, base_dir), scratch_path(spark, "compiled_rules")).select(*COMPILED_COLUMNS)


def duplicate_sids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Signature ids used by more than one rule line."""
    return find_duplicate_sids(_compiled(spark, base_dir))


def rule_status_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule lines per compile status and rule file, with skipped lines."""
    lines = load_tables(spark, base_dir).rule_lines
    return rule_status_counts(detection.compiled_rules(lines), skipped_lines(lines))


def word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of each white-space-separated token over all rule lines."""
    return reports.word_count(load_tables(spark, base_dir).rule_lines)


# Search and matching


def payload_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inspectable packets whose payload holds the SMB signature bytes."""
    return detection.search_records(load_tables(spark, base_dir), SEARCH_PATTERN)


def payload_search_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inspectable packets whose payload holds a TLS record header within one edit."""
    return detection.search_records(load_tables(spark, base_dir), APPROX_PATTERN, APPROX_EDITS)


def rule_header_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every inspectable packet paired with every usable rule whose header applies."""
    headers = ["status", "protocol", "src_ip", "src_port", "dst_ip", "dst_port"]
    packets = _frame_values(spark, base_dir, decode_ops.decode_packets, headers)
    return header_join(packets, _compiled(spark, base_dir)).select(*JOIN_COLUMNS)


def _alerts(spark: SparkSession, base_dir: str, k: int = 0, max_pattern_len: int | None = None) -> DataFrame:
    return detection.detect_alerts(load_tables(spark, base_dir), k=k, max_pattern_len=max_pattern_len)


def signature_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts: inspectable packet and usable rule pairs whose header and pattern apply."""
    return _alerts(spark, base_dir).select(*ALERT_COLUMNS)


def signature_match_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts where the rule's pattern occurs within one edit."""
    return _alerts(spark, base_dir, k=APPROX_EDITS).select(*ALERT_COLUMNS)


def alert_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts per signature, host pair and rule ports."""
    return count_alerts(_alerts(spark, base_dir))


def network_rule_detection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alert counts when address blocks, lists, exceptions, port ranges and variables apply.

    Rules with an address or port that cannot be read are written as a list.
    """
    alerts, left_out = detect_network_alerts(load_tables(spark, base_dir))
    left_out.write.parquet(scratch_path(spark, "unread_rules"))
    return count_alerts(alerts)


def alert_packet_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Index of the packets that raised alerts, which are also written as capture files."""
    return export_alerts(load_tables(spark, base_dir), scratch_path(spark, "alert_captures"))


def content_option_detection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alert counts when all contents of a rule, their places and their case count.

    Rules with a content or number that cannot be read are written as a list.
    """
    alerts, left_out = detect_whole_rules(load_tables(spark, base_dir))
    left_out.write.parquet(scratch_path(spark, "unread_contents"))
    return count_alerts(alerts)


def vlan_ipv6_detection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alert counts with those of VLAN-tagged and IPv6 packets."""
    return count_alerts(detect_all_traffic(load_tables(spark, base_dir)))


def hourly_capture_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each packet lies in the captures written for each link type and hour."""
    return merge_hourly(load_tables(spark, base_dir), scratch_path(spark, "hourly_captures"))


def alert_counts_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alert counts when patterns may match within one edit."""
    return count_alerts(_alerts(spark, base_dir, k=APPROX_EDITS))


def _detection_with_report(spark: SparkSession, base_dir: str, name: str, max_pattern_len: int | None) -> DataFrame:
    counts = cut_lineage(count_alerts(_alerts(spark, base_dir, max_pattern_len=max_pattern_len)))
    detection.write_report(counts, scratch_path(spark, name))
    return counts


def ids_detection(spark: SparkSession, base_dir: str) -> DataFrame:
    """The detection job: counts per signature and host pair, also written as a text report."""
    return _detection_with_report(spark, base_dir, "ids_report", None)


def ids_detection_parity(spark: SparkSession, base_dir: str) -> DataFrame:
    """The detection job with only patterns of at most 32 bytes."""
    return _detection_with_report(spark, base_dir, "ids_report_parity", 32)


def alert_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alert counts written as ``key<TAB>count`` lines in key order; returns the written lines."""
    counts = count_alerts(_alerts(spark, base_dir))
    path = scratch_path(spark, "alert_report")
    detection.write_report(counts, path)
    return spark.read.text(path).select(F.col("value").alias("line"))


# Alert summaries


def signature_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per signature: alerts, packets and distinct hosts."""
    return reports.signature_totals(_alerts(spark, base_dir))


def top_signatures(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten signatures with the most alerts."""
    return reports.top_signatures(reports.signature_totals(_alerts(spark, base_dir)), 10)


def host_pair_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts and distinct signatures per source and destination address."""
    return reports.host_pair_alerts(_alerts(spark, base_dir))


def alerts_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts per signature and UTC hour of capture."""
    return reports.alerts_by_hour(_alerts(spark, base_dir))


def attack_spread(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per signature and host: who attacked it first, where that chain began, and how many it reached."""
    return spread.attack_spread(_alerts(spark, base_dir))


def alert_counts_by_sensor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts per capture sensor (from the catalogue) and signature."""
    t = load_tables(spark, base_dir)
    alerts = detection.detect_alerts(t)
    files = captures.readable_files(t.capture_files)
    return reports.alerts_by_sensor(alerts, files)


def alert_counts_by_protocol(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts per signature and transport (tcp or udp)."""
    t = load_tables(spark, base_dir)
    return reports.alerts_by_protocol(detection.detect_alerts(t), detection.compiled_rules(t.rule_lines))


def rule_never_fired(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usable rules that raised no alert over the whole input."""
    t = load_tables(spark, base_dir)
    return reports.rules_never_fired(detection.compiled_rules(t.rule_lines), detection.detect_alerts(t))


def capture_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest job: audit, scan and write the frames table with audit and quarantine outputs.

    Each input folder has one output folder, to which reruns and restarts return.
    """
    t = load_tables(spark, base_dir)
    source = hashlib.sha256(base_dir.encode()).hexdigest()[:12]
    return ingest_captures(t.capture_files, t.capture_records, shared_path(spark, f"capture_ingest-{source}")).frames
