"""Capture-time steps between consecutive records of each capture file.

A sensor's clock should move forward from one record to the next.  A step
back, or a jump forward longer than ``jump_seconds``, points at a clock
reset, a merged or reordered capture, or a lost stretch of traffic.

Scale notes
-----------
"The previous record" is a per-file ordering, but a busy file may hold a
large share of all records, so the files are not ordered whole in one task:

* each file is cut into segments of ``segment_bytes`` file bytes (by record
  offset), and ``lag`` runs within ``(file_id, segment)``;
* the first record of a segment takes its predecessor from the last record
  of the file's previous non-empty segment: a table with one row per
  segment, built with partial aggregation and ordered per file (a file of
  ``n`` bytes has ``n / segment_bytes`` rows there);
* the hand-over is joined on ``(file_id, segment)``, the key the window has
  already partitioned the records by.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SEGMENT_BYTES = 64 * 1024 * 1024
JUMP_SECONDS = 3600

GAP_COLUMNS = ["file_id", "offset", "prev_offset", "prev_ts", "ts", "step_seconds", "kind"]


def record_steps(frames: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """Every record with its predecessor in file order: ``file_id, offset, ts, prev_offset, prev_ts``.

    ``frames`` are scanned records (key ``file_id, offset``).  The first
    record of a file has NULL ``prev_offset`` and ``prev_ts``.
    """
    rows = frames.select(
        "file_id", "offset", "ts", F.floor(F.col("offset") / F.lit(segment_bytes)).cast("long").alias("segment")
    )
    within = Window.partitionBy("file_id", "segment").orderBy("offset")
    stepped = rows.withColumns({"prev_offset": F.lag("offset").over(within), "prev_ts": F.lag("ts").over(within)})
    last = rows.groupBy("file_id", "segment").agg(
        F.max("offset").alias("carry_offset"), F.max_by("ts", "offset").alias("carry_ts")
    )
    following = F.lead("segment").over(Window.partitionBy("file_id").orderBy("segment"))
    handover = last.select("file_id", following.alias("segment"), "carry_offset", "carry_ts").filter(
        F.col("segment").isNotNull()
    )
    joined = stepped.join(handover, ["file_id", "segment"], "left")
    first = F.col("prev_offset").isNull()
    return joined.select(
        "file_id",
        "offset",
        "ts",
        F.when(first, F.col("carry_offset")).otherwise(F.col("prev_offset")).alias("prev_offset"),
        F.when(first, F.col("carry_ts")).otherwise(F.col("prev_ts")).alias("prev_ts"),
    )


def capture_gaps(frames: DataFrame, jump_seconds: float = JUMP_SECONDS, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """Records whose capture time steps back, or forward by more than ``jump_seconds``.

    ``file_id, offset, prev_offset, prev_ts, ts, step_seconds, kind`` with
    ``kind`` ``back`` or ``jump``; ``step_seconds`` is ``ts - prev_ts``.
    """
    steps = record_steps(frames, segment_bytes).filter(F.col("prev_ts").isNotNull())
    step = (F.unix_micros("ts") - F.unix_micros("prev_ts")) / F.lit(1_000_000.0)
    kind = F.when(step < 0, "back").when(step > F.lit(float(jump_seconds)), "jump")
    return steps.select(*GAP_COLUMNS[:-2], step.alias("step_seconds"), kind.alias("kind")).filter(F.col("kind").isNotNull())


def gap_summary(gaps: DataFrame, files: DataFrame) -> DataFrame:
    """Steps back and jumps per capture sensor and UTC day: ``sensor, day, steps_back, jumps``.

    ``gaps`` are :func:`capture_gaps` rows; ``files`` holds one row per file
    (``file_id, sensor``).  The day is that of the later record, in UTC
    whatever the session time zone.  Gaps are counted per file and day
    first, so the join with the files sees one row per file and day.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("ts") / F.lit(86_400_000_000)).cast("int"))
    per_file = gaps.groupBy("file_id", day.alias("day")).agg(
        F.count_if(F.col("kind") == "back").alias("back"), F.count_if(F.col("kind") == "jump").alias("jump")
    )
    return (
        per_file.join(files.select("file_id", "sensor"), "file_id")
        .groupBy("sensor", "day")
        .agg(F.sum("back").cast("long").alias("steps_back"), F.sum("jump").cast("long").alias("jumps"))
    )


def _gaps_cte() -> str:
    """DuckDB CTEs ending in ``gaps``: a plain per-file ``lag`` over the scanned records."""
    from packetlens.sources.captures import SCAN_CTE

    return f"""{SCAN_CTE},
steps AS (
  SELECT file_id, "offset", ts, lag("offset") OVER w AS prev_offset, lag(ts) OVER w AS prev_ts
  FROM scan WINDOW w AS (PARTITION BY file_id ORDER BY "offset")),
gaps AS (
  SELECT *, (epoch_us(ts) - epoch_us(prev_ts)) / 1000000.0 AS step_seconds FROM steps
  WHERE prev_ts IS NOT NULL
    AND ((epoch_us(ts) - epoch_us(prev_ts)) < 0 OR (epoch_us(ts) - epoch_us(prev_ts)) / 1000000.0 > {float(JUMP_SECONDS)}))"""


# Reference statements in DuckDB SQL, used by the tests.
CAPTURE_GAPS_SQL = f"""WITH {_gaps_cte()}
SELECT file_id, "offset", prev_offset, prev_ts, ts, step_seconds,
  CASE WHEN step_seconds < 0 THEN 'back' ELSE 'jump' END AS kind
FROM gaps"""

CAPTURE_GAP_SUMMARY_SQL = f"""WITH {_gaps_cte()}
SELECT a.sensor, DATE '1970-01-01' + CAST(floor(epoch_us(g.ts) / 86400000000) AS INTEGER) AS day,
  count(*) FILTER (WHERE g.step_seconds < 0) AS steps_back,
  count(*) FILTER (WHERE g.step_seconds >= 0) AS jumps
FROM gaps g JOIN audit a USING (file_id)
GROUP BY a.sensor, day"""
