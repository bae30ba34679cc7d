"""How an attack moved through the network: which host passed it to which, and where it began."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packetlens.operators.detect import ALERTS_CTE
from packetlens.session import cut_lineage


def first_contacts(alerts: DataFrame) -> DataFrame:
    """Per signature and host: when it was first seen, and ``parent``, the host that first attacked it.

    Hosts that attacked no later than they were attacked have no parent.  A
    parent attacks before its victim does, so parents never form a circle.
    """
    sent = alerts.groupBy("sid", F.col("src_ip").alias("host")).agg(F.min("ts").alias("sent"))
    received = alerts.groupBy("sid", F.col("dst_ip").alias("host")).agg(F.min(F.struct("ts", "src_ip")).alias("received"))
    hosts = sent.join(received, ["sid", "host"], "full")
    passed_on = F.col("received").isNotNull() & (F.col("sent").isNull() | (F.col("sent") > F.col("received.ts")))
    return hosts.select(
        "sid", "host", F.least("sent", "received.ts").alias("first_seen"), F.when(passed_on, F.col("received.src_ip")).alias("parent")
    )


def attack_spread(alerts: DataFrame) -> DataFrame:
    """Chains of infection per signature, from alerts (``sid, ts, src_ip, dst_ip``).

    Columns ``sid, host, first_seen, parent, level, origin, reached``: the host's
    distance from the origin of its chain, and how many hosts were attacked
    through it, directly or not.

    Each pass doubles the distance that a host looks up its chain, so a chain
    of a million hosts takes 20 passes, and every pass handles one row per host.
    """
    contacts = cut_lineage(first_contacts(alerts))
    # ``up`` is the ancestor ``steps`` above, or the origin if that is nearer;
    # ``held`` counts the host and those less than ``reach`` below it.
    reach = 1
    hosts = cut_lineage(
        contacts.select(
            "sid", "host", F.coalesce("parent", "host").alias("up"), F.col("parent").isNotNull().cast("int").alias("steps"),
            F.lit(1).cast("bigint").alias("held"),
        )
    )
    while not hosts.where(F.col("steps") == reach).isEmpty():
        above = hosts.select("sid", F.col("host").alias("up"), F.col("up").alias("next_up"), F.col("steps").alias("more"))
        below = hosts.where(F.col("steps") == reach).groupBy("sid", F.col("up").alias("host")).agg(F.sum("held").alias("gained"))
        hosts = cut_lineage(
            hosts.join(above, ["sid", "up"])
            .join(below, ["sid", "host"], "left")
            .select(
                "sid", "host", F.col("next_up").alias("up"), (F.col("steps") + F.col("more")).alias("steps"),
                (F.col("held") + F.coalesce("gained", F.lit(0))).alias("held"),
            )
        )
        reach *= 2
    chains = hosts.select("sid", "host", F.col("steps").alias("level"), F.col("up").alias("origin"), (F.col("held") - 1).alias("reached"))
    return contacts.join(chains, ["sid", "host"]).select("sid", "host", "first_seen", "parent", "level", "origin", "reached")


# Reference statement in DuckDB SQL, used by the tests.
ATTACK_SPREAD_SQL = f"""WITH RECURSIVE {ALERTS_CTE},
sent AS (SELECT sid, src_ip AS host, min(ts) AS sent FROM alerts GROUP BY ALL),
received AS (SELECT sid, dst_ip AS host, min(ts) AS received, min((ts, src_ip)) AS first FROM alerts GROUP BY sid, dst_ip),
hosts AS MATERIALIZED (
  SELECT sid, host, least(sent, received) AS first_seen,
    CASE WHEN received IS NOT NULL AND (sent IS NULL OR sent > received) THEN first[2] END AS parent
  FROM sent FULL JOIN received USING (sid, host)),
chain AS (
  SELECT sid, host, host AS ancestor, parent AS next, 0 AS up FROM hosts
  UNION ALL
  SELECT c.sid, c.host, h.host, h.parent, c.up + 1 FROM chain c JOIN hosts h ON h.sid = c.sid AND h.host = c.next)
SELECT h.sid, h.host, h.first_seen, h.parent, o.up AS level, o.ancestor AS origin, r.reached
FROM hosts h
JOIN chain o ON o.sid = h.sid AND o.host = h.host AND o.next IS NULL
JOIN (SELECT sid, ancestor, count(*) - 1 AS reached FROM chain GROUP BY sid, ancestor) r ON r.sid = h.sid AND r.ancestor = h.host"""
