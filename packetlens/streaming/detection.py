"""The packet count and the detection job over capture records arriving as a stream.

Capture records are read with Structured Streaming from a folder that the
collector keeps adding Parquet files to, in any order and batch size, with
redelivered rows; the catalogue and the rule lines are static tables.  The
stream's progress (which files were taken into which micro-batch) is saved
in a checkpoint folder, so a stopped job restarts where it left off.

Every micro-batch runs in ``foreachBatch``:

1. the row-wise part of the job runs on the new records only: record keys
   with a corrupt flag (packet count), or rule hits plus a marker row per
   corrupt record (detection, see ``packetlens.plans.detection``);
2. those rows are written to ``<out>/rows/batch=<id>`` with ``overwrite``,
   so replaying a batch after a crash leaves them unchanged;
3. the files the batch touched are re-resolved from all their rows so far:
   copies removed, the first corrupt record of each file found (even if it
   arrived after later records), unreadable files dropped; their counts
   replace those files' rows in a per-file table (see ``keyed_tables``), so
   counts are taken back where a late corrupt record ends a file earlier.

Readers sum up the per-file table.

Only the rows of touched files are re-read in step 3 (a semi-join with the
touched file ids, whose count is checked before it is broadcast), and the
per-file table is small (one row per file and count key), so a batch costs
in proportion to the files it touches, not to the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from packetlens.operators.detect import COUNT_KEY, MAX_BROADCAST_RULES, rule_side
from packetlens.plans.detection import alert_hits, compiled_rules, resolve_alerts
from packetlens.session import cut_lineage, row_count_at_most
from packetlens.sources.captures import MAX_BROADCAST_FILES, before_stop, corrupt, per_file_side, readable_files
from packetlens.streaming import keyed_tables

ROWS = "rows"
ROW_BUCKETS = 64  # stored rows are partitioned by a hash of file_id into this many buckets
RESULT_SCHEMA = "sid string, src_ip string, rule_src_port string, dst_ip string, rule_dst_port string, num_detected bigint"
PER_FILE = "per_file"


def _bucket() -> F.Column:
    return F.pmod(F.xxhash64("file_id"), F.lit(ROW_BUCKETS)).cast("int")


def _files(batch_rows: DataFrame) -> DataFrame:
    """The files that ``batch_rows`` touched, with their buckets."""
    return batch_rows.select("file_id", "bucket").distinct()


def _touched(spark: SparkSession, rows_root: str, batch_rows: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """All rows so far of the files that ``batch_rows`` touched (``files``, where they are at hand).

    Only the buckets of the touched files are read.  Spark does not leave out the
    others for the join alone, so they are named (there are at most ``ROW_BUCKETS``).
    """
    files = _files(batch_rows) if files is None else files
    buckets = [r.bucket for r in files.select("bucket").distinct().collect()]
    touched = files.select("file_id")
    if row_count_at_most(touched, MAX_BROADCAST_FILES):
        touched = F.broadcast(touched)
    # A batch without rows leaves no file to take a schema from.
    schema = StructType([*batch_rows.schema.fields, StructField("batch", LongType())])
    so_far = spark.read.schema(schema).parquet(rows_root).where(F.col("bucket").isin(buckets))
    return so_far.join(touched, "file_id", "left_semi").drop("batch", "bucket")


def _write_batch_rows(rows: DataFrame, out_dir: str, batch_id: int) -> tuple[str, DataFrame]:
    rows_root = f"{out_dir.rstrip('/')}/{ROWS}"
    target = f"{rows_root}/batch={batch_id}"
    bucketed = rows.withColumn("bucket", _bucket())
    # Rows are gathered by bucket first.  Otherwise every task writes a file for each
    # bucket, and later batches spend their time on opening small files.  Spark
    # splits a bucket that is too large for one task.
    bucketed.hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket").parquet(target)
    return rows_root, rows.sparkSession.read.schema(bucketed.schema).parquet(target)


# Packet count


def packet_count_batch(catalogue: DataFrame, out_dir: str):
    """``foreachBatch`` handler of the running packet count."""
    base = out_dir.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        keys = batch.select(
            "file_id", F.col("rec_offset").alias("offset"), corrupt(F.col("incl_len"), F.col("data")).alias("corrupt")
        ).distinct()
        rows_root, written = _write_batch_rows(keys, base, batch_id)
        touched = cut_lineage(_files(written))
        # One row per record.  Stops and counts both use all of its columns, so Spark
        # reads and shuffles the stored keys once for both.
        flag = F.coalesce(F.max("corrupt"), F.lit(False)).alias("corrupt")
        rows = _touched(spark, rows_root, written, touched).groupBy("file_id", "offset").agg(flag)
        stops = rows.groupBy("file_id").agg(F.min(F.when(F.col("corrupt"), F.col("offset"))).alias("stop_offset"))
        files = stops.join(readable_files(catalogue).select("file_id"), "file_id")
        files = per_file_side(files, row_count_at_most(touched, MAX_BROADCAST_FILES))
        per_file = (
            rows.filter(~F.col("corrupt"))
            .join(files, "file_id")
            .filter(before_stop(F.col("offset"), F.col("stop_offset")))
            .groupBy("file_id")
            .agg(F.count(F.lit(1)).alias("packets"))
        )
        keyed_tables.upsert(spark, f"{base}/{PER_FILE}", batch_id, per_file, ["file_id"], replaced=touched)

    return handle


def start_packet_count(
    records: DataFrame, catalogue: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start the running packet count over the streaming DataFrame ``records``."""
    writer = records.writeStream.foreachBatch(packet_count_batch(catalogue, out_dir)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="0 seconds")
    return writer.start()


def read_packet_count(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current packet count (one row, ``packets``); 0 before any batch."""
    per_file = keyed_tables.read_table(spark, f"{out_dir.rstrip('/')}/{PER_FILE}", ["file_id"])
    if per_file is None:
        return spark.range(1).select(F.lit(0).cast("long").alias("packets"))
    return per_file.agg(F.coalesce(F.sum("packets"), F.lit(0)).cast("long").alias("packets"))


# Detection


def detection_batch(catalogue: DataFrame, rules: DataFrame, out_dir: str, k: int = 0, max_broadcast_rules: int = MAX_BROADCAST_RULES):
    """``foreachBatch`` handler of the streaming detection job (``rules`` are rule-side rows)."""
    base = out_dir.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        hits = alert_hits(batch, rules, k, max_broadcast_rules)
        rows_root, written = _write_batch_rows(hits, base, batch_id)
        touched = cut_lineage(_files(written))
        # A batch without hits still touches the files of its records, whose
        # counts stay as they were; only files with hits need resolving.
        alerts = resolve_alerts(_touched(spark, rows_root, written, touched), catalogue)
        per_file = alerts.groupBy("file_id", *COUNT_KEY).agg(F.count(F.lit(1)).alias("num_detected"))
        keyed_tables.upsert(spark, f"{base}/{PER_FILE}", batch_id, per_file, ["file_id"], replaced=touched)

    return handle


def start_detection(
    records: DataFrame,
    catalogue: DataFrame,
    rule_lines: DataFrame,
    out_dir: str,
    checkpoint: str,
    k: int = 0,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the streaming detection job over the streaming DataFrame ``records``."""
    rules = cut_lineage(rule_side(compiled_rules(rule_lines)))
    handler = detection_batch(catalogue, rules, out_dir, k)
    writer = records.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="0 seconds")
    return writer.start()


def read_detection_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current alert counts per key (``alert_counts`` columns)."""
    per_file = keyed_tables.read_table(spark, f"{out_dir.rstrip('/')}/{PER_FILE}", ["file_id"])
    if per_file is None:
        return spark.createDataFrame([], RESULT_SCHEMA)
    return per_file.groupBy(*COUNT_KEY).agg(F.sum("num_detected").cast("long").alias("num_detected"))
