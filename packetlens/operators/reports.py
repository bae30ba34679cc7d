"""Summaries of alerts, rules and rule text.

Every summary is a ``groupBy`` with partial aggregation, so hot keys (a busy
host pair, a wildcard signature) are pre-counted on each task before the
shuffle.  Distinct counts are planned by Spark as a two-level aggregation
(shuffle on group key plus the distinct column, then on the group key).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from packetlens.operators.detect import ALERTS_CTE, MAX_BROADCAST_RULES
from packetlens.session import broadcast_if_bounded

HOUR_MICROS = 3_600_000_000
WORD_SEPARATOR = r"[ \t\n\r\f]+"


def signature_totals(alerts: DataFrame) -> DataFrame:
    """Per sid: ``alerts``, distinct ``packets`` and distinct source and destination hosts."""
    return alerts.groupBy("sid").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count_distinct("file_id", "offset").alias("packets"),
        F.count_distinct("src_ip").alias("src_hosts"),
        F.count_distinct("dst_ip").alias("dst_hosts"),
    )


def top_signatures(totals: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` sids with the most alerts, ranked 1..n; ties broken by sid in byte order.

    A top-k over one row per sid: Spark plans ``orderBy + limit`` as
    ``TakeOrderedAndProject``, which keeps only ``n`` rows per task.
    """
    ordered = totals.select("sid", "alerts").orderBy(F.col("alerts").desc(), F.encode("sid", "UTF-8")).limit(n)
    w = Window.orderBy(F.col("alerts").desc(), F.encode("sid", "UTF-8"))
    # The window runs over at most n rows, after the limit.
    return ordered.select(F.row_number().over(w).cast("int").alias("rank"), "sid", "alerts")


def host_pair_alerts(alerts: DataFrame) -> DataFrame:
    """Per directional ``(src_ip, dst_ip)``: alerts, distinct sids and distinct packets."""
    return alerts.groupBy("src_ip", "dst_ip").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count_distinct("sid").alias("sids"),
        F.count_distinct("file_id", "offset").alias("packets"),
    )


def utc_hour(ts: str = "ts"):
    """Start of the UTC hour of a timestamp, independent of the session time zone."""
    micros = F.unix_micros(F.col(ts))
    return F.timestamp_micros(F.floor(micros / HOUR_MICROS).cast("long") * HOUR_MICROS)


def alerts_by_hour(alerts: DataFrame) -> DataFrame:
    """Alerts per ``(sid, hour)`` with hour the UTC hour of the packet's capture time."""
    return alerts.groupBy("sid", utc_hour().alias("hour")).agg(F.count(F.lit(1)).alias("alerts"))


def alerts_by_sensor(alerts: DataFrame, files: DataFrame) -> DataFrame:
    """Alerts per ``(sensor, sid)``; sensor is the catalogue's sensor of the packet's file.

    ``files`` holds one row per file (``file_id, sensor``).  The sensor is
    attached after counting per ``(file_id, sid)``, so the join sees one row
    per file and signature instead of one per alert.
    """
    per_file = alerts.groupBy("file_id", "sid").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_file.join(files.select("file_id", "sensor"), "file_id")
        .groupBy("sensor", "sid")
        .agg(F.sum("n").cast("long").alias("alerts"))
    )


def alerts_by_protocol(alerts: DataFrame, compiled: DataFrame) -> DataFrame:
    """Alerts per ``(sid, protocol)``: which transport each signature fired on.

    The protocol is the matched rule's, which the header join makes equal to
    the packet's.  Alerts are counted per rule line first, so the join with
    the rule table sees one row per fired rule line, and the rule table is
    broadcast only below a checked row count.
    """
    per_rule = alerts.groupBy("feed", "line_no", "sid").agg(F.count(F.lit(1)).alias("n"))
    rules, _ = broadcast_if_bounded(compiled.select("feed", "line_no", "protocol"), MAX_BROADCAST_RULES)
    return (
        per_rule.join(rules, ["feed", "line_no"])
        .groupBy("sid", "protocol")
        .agg(F.sum("n").cast("long").alias("alerts"))
    )


def rules_never_fired(compiled: DataFrame, alerts: DataFrame) -> DataFrame:
    """Usable rule rows with no alert: ``feed, line_no, sid, pattern_len``."""
    fired = alerts.select("feed", "line_no").distinct()
    usable = compiled.filter(F.col("status") == "ok").select("feed", "line_no", "sid", "pattern_len")
    return usable.join(fired, ["feed", "line_no"], "left_anti")


def word_count(lines: DataFrame, column: str = "value") -> DataFrame:
    """Occurrences of each white-space-separated token, compared exactly."""
    words = lines.select(F.explode(F.split(F.col(column), WORD_SEPARATOR)).alias("word"))
    return words.filter(F.col("word") != "").groupBy("word").agg(F.count(F.lit(1)).alias("count"))


# Reference statements in DuckDB SQL, used by the tests.

SIGNATURE_TOTALS_SQL = f"""WITH {ALERTS_CTE}
SELECT sid, count(*) AS alerts, count(DISTINCT (file_id, "offset")) AS packets,
  count(DISTINCT src_ip) AS src_hosts, count(DISTINCT dst_ip) AS dst_hosts
FROM alerts GROUP BY sid"""

TOP_SIGNATURES_SQL = f"""WITH {ALERTS_CTE}
SELECT row_number() OVER (ORDER BY count(*) DESC, encode(sid)) ::INTEGER AS rank, sid, count(*) AS alerts
FROM alerts GROUP BY sid ORDER BY rank LIMIT 10"""

HOST_PAIR_ALERTS_SQL = f"""WITH {ALERTS_CTE}
SELECT src_ip, dst_ip, count(*) AS alerts, count(DISTINCT sid) AS sids, count(DISTINCT (file_id, "offset")) AS packets
FROM alerts GROUP BY src_ip, dst_ip"""

ALERTS_BY_HOUR_SQL = f"""WITH {ALERTS_CTE}
SELECT sid, make_timestamp((epoch_us(ts) // 3600000000) * 3600000000) AS hour, count(*) AS alerts
FROM alerts GROUP BY ALL"""

ALERT_COUNTS_BY_SENSOR_SQL = f"""WITH {ALERTS_CTE}
SELECT a.sensor, s.sid, count(*) AS alerts FROM alerts s JOIN audit a USING (file_id) GROUP BY a.sensor, s.sid"""

ALERTS_BY_PROTOCOL_SQL = f"""WITH {ALERTS_CTE}
SELECT a.sid, r.protocol, count(*) AS alerts FROM alerts a JOIN rules r USING (feed, line_no) GROUP BY a.sid, r.protocol"""

RULE_NEVER_FIRED_SQL = f"""WITH {ALERTS_CTE}
SELECT feed, line_no, sid, pattern_len FROM rules r WHERE status = 'ok'
  AND NOT EXISTS (SELECT 1 FROM alerts a WHERE a.feed = r.feed AND a.line_no = r.line_no)"""
