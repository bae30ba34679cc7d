"""Flow records and port scans from decoded packets.

Both rest on sessions: events of one key that follow each other without a longer
pause.  Events that fall into the same time slot, as long as the pause, always
belong together.  They are first summed up per slot, on every task, so a busy key
sends one row per slot to the next step, however many events it has.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from packetlens.functions.running import running_total
from packetlens.operators.decode import PACKETS_CTE
from packetlens.session import cut_lineage
from packetlens.sources.captures import SCAN_CTE

FLOW_KEY = ["protocol", "src_ip", "src_port", "dst_ip", "dst_port"]
TARGET = ["protocol", "dst_ip", "dst_port"]

IDLE = timedelta(seconds=60)
SCAN_WINDOW = timedelta(hours=1)
SCAN_TARGETS = 20


def _micros(span: timedelta) -> int:
    return span // timedelta(microseconds=1)


def sessions(events: DataFrame, key: list[str], pause: timedelta, **sums: Column) -> DataFrame:
    """``key``, ``first`` and ``last`` (microseconds since 1970) and ``sums`` of each session.

    ``events`` has a time ``ts``.  A session ends where the next event of its key
    comes more than ``pause`` after the one before.
    """
    at = F.unix_micros("ts")
    slot = F.floor(at / F.lit(max(_micros(pause), 1))).alias("slot")
    slots = events.groupBy(*key, slot).agg(F.min(at).alias("first"), F.max(at).alias("last"), *[F.sum(c).alias(n) for n, c in sums.items()])
    in_time = W.partitionBy(*key).orderBy("slot")
    begins = F.coalesce(F.col("first") - F.lag("last").over(in_time) > _micros(pause), F.lit(True))
    marked = slots.withColumn("begins", begins.cast("int")).withColumn("session", F.sum("begins").over(in_time))
    return marked.groupBy(*key, "session").agg(F.min("first").alias("first"), F.max("last").alias("last"), *[F.sum(n).alias(n) for n in sums]).drop("session")


def flow_table(packets: DataFrame, idle: timedelta = IDLE) -> DataFrame:
    """Flow records: packets with equal protocol, addresses and ports, without a pause longer than ``idle``.

    ``packets`` are inspectable packets with ``FLOW_KEY, ts, orig_len,
    payload_len``.  Replies are flows of their own.
    """
    flows = sessions(packets, FLOW_KEY, idle, packets=F.lit(1), wire_bytes=F.col("orig_len"), payload_bytes=F.col("payload_len").cast("bigint"))
    return flows.select(*FLOW_KEY, F.timestamp_micros("first").alias("first_ts"), F.timestamp_micros("last").alias("last_ts"), "packets", "wire_bytes", "payload_bytes")


def port_scans(packets: DataFrame, window: timedelta = SCAN_WINDOW, least_targets: int = SCAN_TARGETS) -> DataFrame:
    """Sources that reach ``least_targets`` or more targets within a ``window`` that starts at one of their packets.

    A target is a protocol, address and port.  ``src_ip, targets, window_start,
    hosts, ports, packets`` describe the source's earliest window with the most
    targets.  ``packets`` has ``FLOW_KEY`` and ``ts``.

    A target is seen by all windows that start less than their length before one
    of its packets.  Without longer pauses these starts form one stretch per
    session of the target, so the number of targets that a window sees is the
    number of stretches open at its start: a running total of their ends.
    """
    length = _micros(window)
    packets = cut_lineage(packets.select(*FLOW_KEY, "ts"))
    seen = sessions(packets, ["src_ip", *TARGET], window)
    ends = F.inline(F.array(
        F.struct((F.col("first") - length + 1).alias("at"), F.lit(1).alias("step")),
        F.struct((F.col("last") + 1).alias("at"), F.lit(-1).alias("step")),
    ))
    steps = seen.select("src_ip", ends).groupBy("src_ip", "at").agg(F.sum("step").alias("step"))
    counted = running_total(steps, ["src_ip"], ["at"], F.col("step"), "before").withColumn("targets", F.col("before") + F.col("step"))
    most = counted.groupBy("src_ip").agg(F.max(F.struct("targets", (-F.col("at")).alias("back"))).alias("most")).where(F.col("most.targets") >= least_targets)
    most = cut_lineage(most.select("src_ip", F.col("most.targets").alias("targets"), (-F.col("most.back")).alias("since")))

    at = F.unix_micros("ts")
    start = packets.join(most, "src_ip").where(at >= F.col("since")).groupBy("src_ip", "targets").agg(F.min("ts").alias("window_start"))
    inside = (at >= F.unix_micros("window_start")) & (at < F.unix_micros("window_start") + length)
    return packets.join(cut_lineage(start), "src_ip").where(inside).groupBy("src_ip", "targets", "window_start").agg(
        F.count_distinct("dst_ip").alias("hosts"), F.count_distinct("dst_port").alias("ports"), F.count(F.lit(1)).alias("packets")
    ).select("src_ip", "targets", "window_start", "hosts", "ports", "packets")


# Reference statements in DuckDB SQL, used by the tests.

FLOW_TABLE_SQL = f"""WITH {SCAN_CTE}{PACKETS_CTE},
p AS (SELECT * FROM packets WHERE status = 'ok'),
marked AS (SELECT *, CASE WHEN ts - lag(ts) OVER w <= INTERVAL 60 SECONDS THEN 0 ELSE 1 END AS begins FROM p
  WINDOW w AS (PARTITION BY protocol, src_ip, src_port, dst_ip, dst_port ORDER BY ts, file_id, "offset")),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY protocol, src_ip, src_port, dst_ip, dst_port ORDER BY ts, file_id, "offset" ROWS UNBOUNDED PRECEDING) AS flow FROM marked)
SELECT protocol, src_ip, src_port, dst_ip, dst_port, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS packets,
  CAST(sum(orig_len) AS BIGINT) AS wire_bytes, CAST(sum(payload_len) AS BIGINT) AS payload_bytes
FROM numbered GROUP BY protocol, src_ip, src_port, dst_ip, dst_port, flow"""

# Tries every window of every source.
PORT_SCAN_SQL = f"""WITH {SCAN_CTE}{PACKETS_CTE},
p AS (SELECT protocol, src_ip, dst_ip, dst_port, ts FROM packets WHERE status = 'ok'),
windows AS (SELECT a.src_ip, a.ts AS window_start, count(DISTINCT (b.protocol, b.dst_ip, b.dst_port)) AS targets,
    count(DISTINCT b.dst_ip) AS hosts, count(DISTINCT b.dst_port) AS ports, count(*) AS packets
  FROM (SELECT DISTINCT src_ip, ts FROM p) a JOIN p b ON a.src_ip = b.src_ip AND b.ts >= a.ts AND b.ts < a.ts + INTERVAL 1 HOUR
  GROUP BY a.src_ip, a.ts)
SELECT src_ip, targets, window_start, hosts, ports, packets FROM windows WHERE targets >= 20
QUALIFY row_number() OVER (PARTITION BY src_ip ORDER BY targets DESC, window_start) = 1"""
