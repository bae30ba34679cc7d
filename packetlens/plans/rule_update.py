"""What a new rule set changes: alert counts on stored captures, before and after.

Most rules are the same in both sets.  Only those that differ are matched, and
those that count under the same key as one that differs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packetlens.operators.detect import COUNT_KEY, RULE_SIDE_COLUMNS, rule_side
from packetlens.plans.detection import alert_hits, compiled_rules, resolve_alerts
from packetlens.session import cut_lineage

# Columns of a rule that decide what it fires on and under which key it counts.
MEANING = [c for c in RULE_SIDE_COLUMNS if c not in ("feed", "line_no")]
KEY_TOKENS = ["sid", "rule_src_port", "rule_dst_port"]


def differing_rules(old_lines: DataFrame, new_lines: DataFrame) -> DataFrame:
    """Rules that can change a count: rule-side columns with how often each set has the rule (``in_old, in_new``).

    Rules that mean the same are one row, named by one of their lines.
    """
    sides = [rule_side(compiled_rules(lines)).withColumn("new", F.lit(new)) for new, lines in enumerate([old_lines, new_lines])]
    rules = sides[0].unionByName(sides[1]).groupBy(*MEANING).agg(
        F.min(F.struct("feed", "line_no")).alias("line"), F.count_if(F.col("new") == 0).alias("in_old"), F.count_if(F.col("new") == 1).alias("in_new")
    )
    rules = cut_lineage(rules.select("line.feed", "line.line_no", *MEANING, "in_old", "in_new"))
    changed = rules.where("in_old != in_new").select(*KEY_TOKENS).distinct()
    return cut_lineage(rules.join(changed, KEY_TOKENS, "left_semi"))


def rule_update_impact(catalogue: DataFrame, records: DataFrame, old_lines: DataFrame, new_lines: DataFrame) -> DataFrame:
    """Keys of ``alert_counts`` whose count differs between two rule sets: the key, ``old_count`` and ``new_count``."""
    rules = differing_rules(old_lines, new_lines)
    hits = cut_lineage(alert_hits(records, rules.select(*RULE_SIDE_COLUMNS)))
    alerts = resolve_alerts(hits, catalogue).join(rules.select("feed", "line_no", "in_old", "in_new"), ["feed", "line_no"])
    counts = alerts.groupBy(*COUNT_KEY).agg(F.sum("in_old").alias("old_count"), F.sum("in_new").alias("new_count"))
    return counts.where("old_count != new_count")
