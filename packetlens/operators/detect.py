"""Joining packets to rules: header matching and signature matching.

A rule applies to a packet when their protocols are equal and each of the
rule's source address, destination address, source port and destination
port is ``any`` or equal to the packet's value.  A signature fires when the
rule also applies to the payload: its pattern occurs in the captured payload
bytes (exactly, or within ``k`` edits).

Physical plan
-------------
The rule table comes from rule feeds and does not grow with the traffic, so
it is the build side of a broadcast hash join, after a check that its row
count and estimated bytes are within bounds.  The packet side is never
shuffled.  A rule set above the bounds is split into chunks that are each
broadcast (the packets are scanned once per chunk) instead of shipping an
unbounded table.

* Signatures (``match_patterns``): one pass over a payload finds the patterns
  that it holds, whatever their number.  The pattern found is the hash key, so a
  packet only meets rules whose pattern it holds (exactly, or within ``k`` edits).
* Headers alone (``join_rules``): each packet is probed twice, once under its destination port and once under the wildcard
  bucket ``-1``, so the hash key is ``(protocol, port bucket)``.

The remaining header tests are a residual condition of the join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packetlens.operators.rules import NO_PORT_BUCKET, usable_rules
from packetlens.functions.multi_pattern import patterns_in
from packetlens.session import row_count_at_most

MAX_BROADCAST_RULES = 500_000
MAX_BROADCAST_RULE_BYTES = 256 * 1024 * 1024  # estimated row data of one broadcast piece
# The same for rules whose patterns are searched together: each Python worker
# holds about 30 times the patterns' bytes, which are a small part of the rows.
MAX_SEARCHED_RULE_BYTES = 32 * 1024 * 1024

RULE_SIDE_COLUMNS = [
    "feed", "line_no", "sid", "rule_protocol", "rule_src_ip", "rule_dst_ip",
    "rule_src_port", "rule_dst_port", "src_ip_any", "dst_ip_any", "src_port_num",
    "port_bucket", "pattern", "pattern_len",
]

JOIN_COLUMNS = ["file_id", "offset", "feed", "line_no", "sid", "src_ip", "rule_src_port", "dst_ip", "rule_dst_port"]
ALERT_COLUMNS = ["file_id", "offset", "ts", "feed", "line_no", "sid", "src_ip", "rule_src_port", "dst_ip", "rule_dst_port"]
COUNT_KEY = ["sid", "src_ip", "rule_src_port", "dst_ip", "rule_dst_port"]


def rule_side(compiled_rules: DataFrame, max_pattern_len: int | None = None) -> DataFrame:
    """Usable rules shaped for the packet join (rule columns prefixed with ``rule_``)."""
    rules = usable_rules(compiled_rules)
    if max_pattern_len is not None:
        rules = rules.filter(F.col("pattern_len") <= max_pattern_len)
    return rules.select(
        "feed",
        "line_no",
        "sid",
        F.col("protocol").alias("rule_protocol"),
        F.col("src_ip").alias("rule_src_ip"),
        F.col("dst_ip").alias("rule_dst_ip"),
        F.col("src_port").alias("rule_src_port"),
        F.col("dst_port").alias("rule_dst_port"),
        "src_ip_any",
        "dst_ip_any",
        "src_port_num",
        "port_bucket",
        "pattern",
        "pattern_len",
    )


def with_port_buckets(packets: DataFrame) -> DataFrame:
    """One row per packet and probe bucket: its destination port and the wildcard bucket."""
    return packets.withColumn("bucket", F.explode(F.array(F.col("dst_port"), F.lit(NO_PORT_BUCKET))))


def header_applies() -> Column:
    """Join condition of a bucketed packet row and a rule row (payload not considered)."""
    return (F.col("bucket") == F.col("port_bucket")) & _other_fields_apply()


def whole_header_applies() -> Column:
    """Join condition of a packet row and a rule row (payload not considered)."""
    return F.col("port_bucket").isin(NO_PORT_BUCKET, F.col("dst_port")) & _other_fields_apply()


def _other_fields_apply() -> Column:
    return (
        (F.col("protocol") == F.col("rule_protocol"))
        & (F.col("src_ip_any") | (F.col("rule_src_ip") == F.col("src_ip")))
        & (F.col("dst_ip_any") | (F.col("rule_dst_ip") == F.col("dst_ip")))
        & (F.col("src_port_num").isNull() | (F.col("src_port_num") == F.col("src_port")))
    )


def _row_bytes(rules: DataFrame) -> Column:
    """Estimated size of a rule row: its strings, binaries and ranges plus a fixed part per column."""
    size = {"string": F.octet_length, "binary": F.octet_length, "array": lambda name: F.size(name) * 32}
    varying = [F.coalesce(size[kind](f.name), F.lit(0)) for f in rules.schema.fields if (kind := f.dataType.typeName()) in size]
    return reduce(lambda a, b: a + b, varying, F.lit(8 * len(rules.columns))).cast("long")


def rule_chunks(rules: DataFrame, max_rows: int = MAX_BROADCAST_RULES, max_bytes: int = MAX_BROADCAST_RULE_BYTES) -> list[DataFrame]:
    """Split a rule table into pieces of proven size for broadcasting.

    Normally a single piece.  A rule set with more than ``max_rows`` rows or
    more than ``max_bytes`` of row data is split by a hash of ``(feed,
    line_no)``; the split is checked with a count and a byte sum per piece
    and refined until every piece is within both bounds.  Rule tables do not
    grow with the traffic, so the checks are cheap.
    """
    if row_count_at_most(rules, max_rows):
        total = rules.agg(F.sum(_row_bytes(rules))).first()[0] or 0
        if total <= max_bytes:
            return [rules]
    stats = rules.agg(F.count(F.lit(1)), F.sum(_row_bytes(rules))).first()
    pieces = 2 * max(stats[0] // max_rows + 1, (stats[1] or 0) // max_bytes + 1)
    while True:
        keyed = rules.withColumn("_piece", F.pmod(F.xxhash64("feed", "line_no"), F.lit(pieces)))
        per_piece = keyed.groupBy("_piece").agg(F.count(F.lit(1)).alias("n"), F.sum(_row_bytes(rules)).alias("bytes"))
        largest = per_piece.agg(F.max("n"), F.max("bytes")).first()
        if largest[0] <= max_rows and largest[1] <= max_bytes:
            return [keyed.filter(F.col("_piece") == i).drop("_piece") for i in range(pieces)]
        pieces *= 2


def join_rules(
    packets: DataFrame,
    rules: DataFrame,
    condition: Column,
    how: str = "inner",
    max_broadcast_rules: int = MAX_BROADCAST_RULES,
) -> DataFrame:
    """Broadcast-join bucketed packets with rule-side rows under ``condition``."""
    probes = with_port_buckets(packets)
    joined = [probes.join(F.broadcast(chunk), condition, how) for chunk in rule_chunks(rules, max_broadcast_rules)]
    return reduce(DataFrame.unionByName, joined)


def match_patterns(
    packets: DataFrame,
    rules: DataFrame,
    condition: Column | None = None,
    how: str = "inner",
    max_broadcast_rules: int = MAX_BROADCAST_RULES,
    k: int = 0,
    fold_case: bool = False,
) -> DataFrame:
    """Join packets with the rules whose ``pattern`` their ``payload`` holds, under ``condition``.

    Without a condition, a rule's whole header has to apply (:func:`whole_header_applies`).
    With ``k > 0`` the payload holds it within ``k`` edits.  With ``fold_case`` patterns
    are in lower case, and the payload's bytes A-Z count as such.  An empty pattern is held by every payload but null.  With ``how="left"`` a
    packet without any rule gives at least one row, with null rule columns.
    """
    joined = []
    for chunk in rule_chunks(rules, max_broadcast_rules, MAX_SEARCHED_RULE_BYTES):
        groups = members = None
        if k > 0 and condition is None:
            # Testing for edits is slow, so only patterns of rules for the packet's protocol and port are tested.
            groups = F.array(*[F.concat_ws(" ", "protocol", port.cast("string")) for port in (F.col("dst_port"), F.lit(NO_PORT_BUCKET))])
            found = chunk.select("pattern", F.concat_ws(" ", "rule_protocol", F.col("port_bucket").cast("string")).alias("group")).distinct().collect()
            places = {pattern: i for i, pattern in enumerate(dict.fromkeys(bytes(r.pattern) for r in found))}
            patterns, members = list(places), {}
            for r in found:
                members.setdefault(r.group, set()).add(places[bytes(r.pattern)])
        else:
            patterns = [bytes(r.pattern) for r in chunk.select("pattern").distinct().collect()]
        # For a plain explode Spark infers a filter on the array and searches every payload a second time for it.
        search = patterns_in(F.col("payload"), patterns, k, fold_case, groups, members)
        probes = packets.withColumn("found", search).withColumn("found", F.explode_outer("found"))
        applies = whole_header_applies() if condition is None else condition
        joined.append(probes.join(F.broadcast(chunk), (F.col("found") == F.col("pattern")) & applies, how))
    return reduce(DataFrame.unionByName, joined)


def inspectable(packets: DataFrame) -> DataFrame:
    return packets.filter(F.col("status") == "ok")


def header_join(packets: DataFrame, compiled_rules: DataFrame) -> DataFrame:
    """Every (inspectable packet, usable rule) pair whose header applies.

    ``file_id, offset, feed, line_no, sid, src_ip, rule_src_port, dst_ip,
    rule_dst_port``; addresses come from the packet, ports are the rule's
    tokens as written.
    """
    pairs = join_rules(inspectable(packets), rule_side(compiled_rules), header_applies())
    return pairs.select(*JOIN_COLUMNS)


def match_signatures(packets: DataFrame, compiled_rules: DataFrame, k: int = 0, max_pattern_len: int | None = None) -> DataFrame:
    """Alerts: one row per inspectable packet and usable rule whose header and pattern apply."""
    rules = rule_side(compiled_rules, max_pattern_len)
    # Other packets have no payload, so they match nothing; a filter would decode every frame twice.
    return match_patterns(packets, rules, k=k).select(*ALERT_COLUMNS)


def count_alerts(alerts: DataFrame) -> DataFrame:
    """Alerts per ``(sid, src_ip, rule_src_port, dst_ip, rule_dst_port)`` as ``num_detected``.

    Plans as a partial aggregation before the shuffle, so a hot host pair is
    pre-counted on every task instead of landing whole in one task.
    """
    return alerts.groupBy(*COUNT_KEY).agg(F.count(F.lit(1)).alias("num_detected"))


# Reference statements in DuckDB SQL, used by the tests.  DuckDB has no
# byte-wise ``contains`` on BLOBs, so payload and pattern are compared as hex
# text with a space after every byte, which keeps matches byte-aligned.

def _alerts_cte(max_pattern_len: int | None = None) -> str:
    from packetlens.operators.decode import PACKETS_CTE
    from packetlens.operators.rules import RULES_CTE
    from packetlens.sources.captures import SCAN_CTE

    length_filter = "" if max_pattern_len is None else f" AND pattern_len <= {int(max_pattern_len)}"
    return f"""{SCAN_CTE}{PACKETS_CTE},{RULES_CTE},
pk AS (SELECT *, regexp_replace(hex(payload), '(..)', '\\1 ', 'g') AS spaced FROM packets WHERE status = 'ok'),
ru AS (SELECT *, regexp_replace(hex(pattern), '(..)', '\\1 ', 'g') AS spaced FROM rules WHERE status = 'ok'{length_filter}),
pairs AS (
  SELECT p.file_id, p."offset", p.ts, r.feed, r.line_no, r.sid, p.src_ip, r.src_port AS rule_src_port,
    p.dst_ip, r.dst_port AS rule_dst_port, p.spaced AS payload_text, r.spaced AS pattern_text
  FROM pk p JOIN ru r ON p.protocol = r.protocol
    AND (lower(r.src_ip) = 'any' OR r.src_ip = p.src_ip)
    AND (lower(r.dst_ip) = 'any' OR r.dst_ip = p.dst_ip)
    AND (lower(r.src_port) = 'any' OR r.src_port = p.src_port::VARCHAR)
    AND (lower(r.dst_port) = 'any' OR r.dst_port = p.dst_port::VARCHAR)),
alerts AS (
  SELECT file_id, "offset", ts, feed, line_no, sid, src_ip, rule_src_port, dst_ip, rule_dst_port
  FROM pairs WHERE contains(payload_text, pattern_text))"""


ALERTS_CTE = _alerts_cte()

RULE_HEADER_JOIN_SQL = f"""WITH {ALERTS_CTE}
SELECT file_id, "offset", feed, line_no, sid, src_ip, rule_src_port, dst_ip, rule_dst_port FROM pairs"""

SIGNATURE_MATCH_SQL = f"WITH {ALERTS_CTE} SELECT * FROM alerts"

ALERT_COUNTS_SQL = f"""WITH {ALERTS_CTE}
SELECT sid, src_ip, rule_src_port, dst_ip, rule_dst_port, count(*) AS num_detected
FROM alerts GROUP BY sid, src_ip, rule_src_port, dst_ip, rule_dst_port"""

ALERT_COUNTS_PARITY_SQL = f"""WITH {_alerts_cte(32)}
SELECT sid, src_ip, rule_src_port, dst_ip, rule_dst_port, count(*) AS num_detected
FROM alerts GROUP BY sid, src_ip, rule_src_port, dst_ip, rule_dst_port"""
