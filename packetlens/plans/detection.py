"""The detection job: which signatures fired between which hosts, and how often.

``detect_alerts`` runs the whole pipeline from the raw tables in one pass
over the capture records:

1. every record is decoded with built-in expressions where it is read (no
   shuffle);
2. inspectable packets are broadcast-joined with the usable rules, and in
   the same left outer join every corrupt record is kept as a *marker* row
   (it has no join key, so it never matches a rule);
3. the join output, alerts plus markers, is small compared with the frames,
   so it is materialised in the shared checkpoint folder;
4. the first corrupt offset of each file comes from the markers (a ``min``
   with partial aggregation), and alerts of unreadable files or at or after
   that offset are dropped by a join with the per-file table;
5. redelivered records produce identical alerts, so copies are removed on
   the alert key ``(file_id, offset, feed, line_no)`` instead of shuffling
   the frames.

The frames are thus read once and never shuffled; the only shuffles move
alert rows.  ``count_alerts`` then pre-aggregates on every task before the
final shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packetlens.operators.decode import decode_packets
from packetlens.operators.detect import (
    ALERT_COLUMNS,
    MAX_BROADCAST_RULES,
    match_patterns,
    rule_side,
)
from packetlens.functions.edit_distance import within_edits
from packetlens.operators.rules import compile_rules
from packetlens.operators.search import SEARCH_COLUMNS, approx_prefilter, contains_bytes, search_range
from packetlens.session import cut_lineage
from packetlens.sources.captures import (
    MAX_BROADCAST_FILES,
    bad_length,
    before_stop,
    capture_time,
    catalogue_is_small,
    corrupt,
    per_file_side,
    readable_files,
)
from packetlens.sources.rules import parse_rules
from packetlens.sources.tables import CaptureTables


# Packet columns the rule join and the alert rows need (frames are not carried).
PROBE_COLUMNS = [
    "file_id", "offset", "ts", "protocol", "src_ip", "dst_ip", "src_port", "dst_port", "payload", "corrupt", "reason",
]


def compiled_rules(rule_lines: DataFrame) -> DataFrame:
    """Parse and compile rule lines (``rules_compile`` rows with ``text`` and ``tokens``)."""
    return compile_rules(parse_rules(rule_lines))


def record_frames(records: DataFrame) -> DataFrame:
    """Capture records as frames with a ``corrupt`` flag and its reason, copies not yet removed."""
    incl, data = F.col("incl_len"), F.col("data")
    return records.select(
        "file_id",
        F.col("rec_offset").alias("offset"),
        capture_time(F.col("ts_sec"), F.col("ts_usec")).alias("ts"),
        "ts_sec",
        "ts_usec",
        "incl_len",
        "orig_len",
        data.alias("frame"),
        corrupt(incl, data).alias("corrupt"),
        F.when(bad_length(incl), "bad_length").otherwise("cut_off").alias("reason"),
    )


def probe_packets(
    records: DataFrame, carried: list[str] | None = None, decode: Callable[[DataFrame], DataFrame] = decode_packets
) -> DataFrame:
    """Capture records decoded for the rule join, with the fields in ``carried`` besides."""
    packets = decode(record_frames(records))
    # No filter before the join: Catalyst would push it below the decoding
    # projection with every decoded field inlined.  Instead only inspectable,
    # intact packets get a join key; the others find no rule and, unless they
    # are corrupt markers, are dropped after the join.
    probe_protocol = F.when((F.col("status") == "ok") & ~F.col("corrupt"), F.col("protocol"))
    return packets.withColumn("protocol", probe_protocol).select(*PROBE_COLUMNS, *(carried or []))


def alert_hits(
    records: DataFrame,
    rules: DataFrame,
    k: int = 0,
    max_broadcast_rules: int = MAX_BROADCAST_RULES,
    header: Column | None = None,
    carried: list[str] | None = None,
    decode: Callable[[DataFrame], DataFrame] = decode_packets,
) -> DataFrame:
    """Rule hits of any set of capture records, plus a marker row per corrupt record.

    ``rules`` are rule-side rows (see ``rule_side``).  ``header`` replaces the
    test whether a rule's header applies, and ``carried`` names more fields of
    the record to keep.  ``decode`` turns frames into packets.  Works row by row, so it
    serves batches and stream micro-batches alike.  Columns are the alert
    columns plus ``corrupt`` and ``reason``; copies are not yet removed and
    stops not yet applied (see :func:`resolve_alerts`).
    """
    candidates = probe_packets(records, carried, decode)
    marker = F.col("corrupt")
    joined = match_patterns(candidates, rules, header, "left", max_broadcast_rules, k)
    return joined.filter(marker | F.col("line_no").isNotNull()).select(*ALERT_COLUMNS, "corrupt", "reason", *(carried or []))


def resolve_alerts(
    hits: DataFrame, catalogue: DataFrame, max_broadcast_files: int = MAX_BROADCAST_FILES, columns: list[str] = ALERT_COLUMNS
) -> DataFrame:
    """:func:`resolved_hits` with ``columns`` only, copies removed."""
    return resolved_hits(hits, catalogue, max_broadcast_files).select(*columns).distinct()


def resolved_hits(hits: DataFrame, catalogue: DataFrame, max_broadcast_files: int = MAX_BROADCAST_FILES) -> DataFrame:
    """Hit rows of readable files before each file's first corrupt record.

    ``hits`` are rows keyed by ``file_id, offset`` plus one marker row
    (``corrupt`` true) per corrupt record.
    """
    stops = hits.filter("corrupt").groupBy("file_id").agg(F.min("offset").alias("stop_offset"))
    files = readable_files(catalogue).select("file_id").join(stops, "file_id", "left")
    files = per_file_side(files, catalogue_is_small(catalogue, max_broadcast_files))
    return (
        hits.filter(~F.col("corrupt"))
        .join(files, "file_id")
        .filter(before_stop(F.col("offset"), F.col("stop_offset")))
    )


def search_records(
    tables: CaptureTables, pattern: bytes, k: int = 0, offset: int = 0, length: int | None = None
) -> DataFrame:
    """Scanned inspectable packets whose payload range holds ``pattern`` (within ``k`` edits).

    The same rows as ``search``/``search_approx`` over the scanned packet
    table, planned like the detection job: the pattern is tested on the raw
    records where they are read, and only hits and corrupt-record markers
    are materialised; copies are removed and each file's stop is applied on
    those few rows, so frame bytes are never shuffled.  Columns are
    ``SEARCH_COLUMNS``.
    """
    if k > 0 and len(pattern) < 1:
        raise ValueError("approximate search needs a pattern of at least one byte")
    packets = decode_packets(record_frames(tables.capture_records))
    rng = search_range("payload", offset, length)
    marker = F.col("corrupt")
    if k == 0:
        hit, verified = F.coalesce(contains_bytes(rng, pattern), F.lit(False)), F.lit(True)
        in_frame = contains_bytes("frame", pattern)
    else:
        hit = F.coalesce(approx_prefilter(rng, pattern, k), F.lit(False))
        verified = within_edits(rng, F.lit(bytearray(pattern)), k)
        in_frame = approx_prefilter("frame", pattern, k) if len(pattern) > k else F.lit(True)
    inspectable = (F.col("status") == "ok") & ~marker
    # The payload is part of the frame, so a payload hit needs a frame hit.
    # That test reads no decoded field and comes first: Catalyst inlines the
    # decoding into the pushed-down filter, and the conjuncts run in order.
    # The built-in tests run before the Python matcher, which sees only their survivors.
    hits = packets.filter(in_frame | marker).filter((inspectable & hit) | marker).filter(marker | verified)
    hits = cut_lineage(hits.select(*SEARCH_COLUMNS, "corrupt"))
    return resolve_alerts(hits, tables.capture_files, columns=SEARCH_COLUMNS)


def detect_alerts(
    tables: CaptureTables,
    k: int = 0,
    max_pattern_len: int | None = None,
    max_broadcast_rules: int = MAX_BROADCAST_RULES,
    max_broadcast_files: int = MAX_BROADCAST_FILES,
) -> DataFrame:
    """Alerts of the detection job over the raw tables (``signature_match`` rows).

    ``k`` allows approximate pattern matches within ``k`` edits;
    ``max_pattern_len`` keeps only rules whose pattern is at most that long.
    """
    rules = cut_lineage(rule_side(compiled_rules(tables.rule_lines), max_pattern_len))
    hits = cut_lineage(alert_hits(tables.capture_records, rules, k, max_broadcast_rules))
    return resolve_alerts(hits, tables.capture_files, max_broadcast_files)


def report_lines(counts: DataFrame, delimiter: str = ", ") -> DataFrame:
    """Report lines ``key<TAB>count`` with key ``sid, src:port, dst:port`` (``line`` column).

    ``key`` is kept for ordering: lines are ordered by key compared as text.
    """
    d = F.lit(delimiter)
    key = F.concat(
        F.col("sid"), d, F.col("src_ip"), F.lit(":"), F.col("rule_src_port"), d,
        F.col("dst_ip"), F.lit(":"), F.col("rule_dst_port"),
    )
    return counts.select(key.alias("key"), F.concat(key, F.lit("\t"), F.col("num_detected").cast("string")).alias("line"))


def write_report(counts: DataFrame, path: str, delimiter: str = ", ") -> None:
    """Write the alert report as text lines in ascending key order (byte order of UTF-8 text).

    Uses a range-partitioned global sort, so the part files concatenate in
    key order without funnelling the report through one task.  ``path`` must
    not exist yet.
    """
    lines = report_lines(counts, delimiter)
    # Binary comparison gives byte order irrespective of collation settings.
    ordered = lines.orderBy(F.encode("key", "UTF-8"), "line")
    ordered.select("line").write.text(path)


# Reference statement in DuckDB SQL for the report lines (delimiter ", "), used by the tests.
def _alert_report_sql() -> str:
    from packetlens.operators.detect import ALERTS_CTE

    return f"""WITH {ALERTS_CTE}
SELECT sid || ', ' || src_ip || ':' || rule_src_port || ', ' || dst_ip || ':' || rule_dst_port
  || chr(9) || CAST(count(*) AS VARCHAR) AS line
FROM alerts GROUP BY sid, src_ip, rule_src_port, dst_ip, rule_dst_port"""


ALERT_REPORT_SQL = _alert_report_sql()
